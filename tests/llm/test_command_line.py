"""Tests for listing and running corpus jobs from the command line."""

import pytest

from closebell.llm.__main__ import main
from tests.support import get_data_dir


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert "near_duplicate_groups" in help_text and "read_table" not in help_text


def test_job_accepts_options_and_saves_result(spark, tmp_path):
    options = ["--k", "3", "--query-every", "100", "--save-to", f"{tmp_path}/found"]
    main(["nearest_vectors", "--source", get_data_dir("sf0.001"), *options])
    assert spark.read.parquet(f"{tmp_path}/found").count() == 15
