"""Tests for the CLI, job output locations and materialized results."""

from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from closebell.cli import jobs, main
from closebell.workspace import (
    materialize_for_join,
    resolve_output_dir,
    ensure_checkpoint_dir,
)
from tests.support import make_quote_history, write_feeds


def test_cli_passes_options_to_job_and_never_overwrites_output(spark, tmp_path):
    listings = [{"country": "chile", "symbol": "A"}]
    source = write_feeds(
        tmp_path / "source",
        listings_raw=listings,
        quotes_raw=make_quote_history("A.SN", [2.0] * 3),
    )
    arguments = [
        "stale_price_runs",
        "--source",
        source,
        "--country",
        "chile",
        "--suffix",
        ".SN",
        "--min-rows",
        "2",
    ]
    arguments += [
        "--start",
        "2022-01-04",
        "--format",
        "csv",
        "--save-to",
        str(tmp_path / "result"),
    ]
    main(arguments)
    lines = {
        line
        for path in (tmp_path / "result").glob("*.csv")
        for line in path.read_text().splitlines()
    }
    assert lines == {
        "ticker,run_start,run_end,n_rows,close,total_volume",
        "A.SN,2022-01-04,2022-01-05,2,2.0,200",
    }
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(arguments)


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert (
        {"run_etl", "scan_quotes"}
        <= jobs().keys()
        <= set(capsys.readouterr().out.split())
    )


def make_session_without_checkpoints(master, conf):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_requires_shared_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(make_session_without_checkpoints("yarn", {}))

    cluster_session = make_session_without_checkpoints(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    first_dir = resolve_output_dir(cluster_session)
    second_dir = resolve_output_dir(cluster_session)
    assert first_dir != second_dir and first_dir.startswith("hdfs:///shared/closebell-")
    assert cluster_session.sparkContext.getCheckpointDir() == "hdfs:///shared/"


@pytest.mark.parametrize(
    ("text_length", "is_broadcast"), [(10, True), (1_000_000, False)]
)
def test_materialized_result_is_broadcast_only_below_size_threshold(
    spark, text_length, is_broadcast
):
    materialized_df, _ = materialize_for_join(
        spark.range(20).selectExpr(f"repeat(string(id), {text_length}) AS text")
    )
    assert (
        "broadcast" in materialized_df._jdf.queryExecution().analyzed().toString()
    ) == is_broadcast
