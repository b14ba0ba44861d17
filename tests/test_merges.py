"""Tests that merges are idempotent and independent of input batching and order."""

import pytest

from closebell.merges.prices import revised_prices_table
from closebell.plans import upkeep
from tests.messy_market import generate_messy_feeds
from tests.support import assert_same_rows, write_feeds, run_reference_sql


@pytest.mark.parametrize(
    ("job", "feed"),
    [
        (upkeep.merge_quote_revisions, "quote_revisions"),
        (upkeep.refresh_prices, "quote_revisions"),
        (upkeep.upsert_registry, "profiles_raw"),
    ],
)
def test_merge_handles_out_of_order_and_replayed_batches(spark, tmp_path, job, feed):
    feeds = generate_messy_feeds(seed=2)
    rows = [{"src_seq": seq, **row} for seq, row in enumerate(feeds[feed], start=1)]
    output = str(tmp_path / "tables")
    job(
        spark,
        write_feeds(tmp_path / "first", **{**feeds, feed: rows[2::3]}),
        output=output,
    )
    for batch_id, batch in enumerate([rows[1::3], rows[::3] + rows[2::3]]):
        batch_source = write_feeds(
            tmp_path / f"later{batch_id}",
            listings_raw=feeds["listings_raw"],
            **{feed: batch},
        )
        result = job(spark, batch_source, output=output)
    assert_same_rows(
        result,
        run_reference_sql(write_feeds(tmp_path / "whole", **feeds), job.__name__),
    )


def test_repeated_refresh_writes_no_rows(spark, tmp_path, messy_source):
    for _ in range(2):
        upkeep.refresh_prices(spark, messy_source, output=str(tmp_path))
    table = revised_prices_table(spark, f"{tmp_path}/revised_prices")
    initial_count, first_count, second_count = (
        table.written_in(version).count() for version in range(3)
    )
    assert initial_count > first_count > second_count == 0


def test_repeated_backfill_preserves_origin_column(spark, tmp_path, messy_source):
    for _ in range(2):
        result = upkeep.backfill_quotes(spark, messy_source, output=str(tmp_path))
    expected = run_reference_sql(messy_source, "backfill_quotes")
    assert set(expected["origin"].to_pylist()) == {"stored", "inserted", "repaired"}
    assert_same_rows(result, expected)
