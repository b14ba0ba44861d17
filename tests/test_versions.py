"""Tests for the quote version history table and point-in-time queries."""

import math
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from closebell import Market
from closebell.merges.versions import get_quotes_as_of
from closebell.plans import sql, upkeep
from tests.support import (
    assert_same_rows,
    get_data_dir,
    write_feeds,
    listed,
    rows_of,
    run_sql,
)

KEY = {"ticker": "A.SA", "date": date(2022, 1, 3)}


def timestamp_at_hour(hour):
    return datetime(2024, 1, 2) + timedelta(hours=hour)


def make_download(src_seq, hour, close):
    return {
        **KEY,
        "src_seq": src_seq,
        "fetched_at": timestamp_at_hour(hour),
        "close": close,
    }


def make_revision(revision_id, hour, change_type, close=None):
    return {
        **KEY,
        "revision_id": revision_id,
        "received_at": timestamp_at_hour(hour),
        "change_type": change_type,
        "close": close,
    }


def test_version_history_matches_hand_computed_values(spread_out, tmp_path):
    superseded_downloads = [
        make_download(100 + i, 2 + i, float(i)) for i in range(2000)
    ]
    downloads = [
        make_download(9, 0, math.nan),
        make_download(8, 1, None),
        make_download(7, 2, 7.0),
        make_download(6, 2, 6.0),
        *superseded_downloads,
    ]
    revisions = [
        make_revision(10, 3, "upsert", 6.0),
        *[make_revision(20, 4, "delete")] * 2,
        make_revision(15, 5, "upsert", 15.0),
        make_revision(99, 5, "UPSERT", 99.0),
        make_revision(30, 6, "upsert", 6.0),
        make_revision(40, 7, "delete"),
        make_revision(50, 7, "upsert", 6.0),
        {**make_revision(60, 1, "delete"), "date": date(2022, 1, 4)},
    ]
    source = write_feeds(
        tmp_path,
        listings_raw=listed("A"),
        quotes_raw=downloads,
        quote_revisions=revisions,
    )
    versions_df = upkeep.point_in_time_quotes(spread_out, source)
    expected = [
        (1, None, timestamp_at_hour(0), timestamp_at_hour(2)),
        (2, 6.0, timestamp_at_hour(2), timestamp_at_hour(4)),
        (3, 6.0, timestamp_at_hour(6), None),
    ]
    assert (
        rows_of(versions_df, "version_no", "close", "known_from", "known_to")
        == expected
    )
    as_of_closes = [
        rows_of(get_quotes_as_of(versions_df, timestamp_at_hour(hour)), "close")
        for hour in (-1, 0, 2, 4, 6)
    ]
    assert as_of_closes == [[], [(None,)], [(6.0,)], [], [(6.0,)]]


def test_as_of_query_matches_merge_of_feeds_up_to_cutoff(spark):
    source = get_data_dir("sf0.01")
    versions_df = upkeep.point_in_time_quotes(spark, source)
    min_received_at, max_received_at = (
        Market(spark, source)
        .feed("quote_revisions")
        .agg(F.min("received_at"), F.max("received_at"))
        .first()
    )
    for cutoff in (
        datetime(2022, 8, 1),
        min_received_at + (max_received_at - min_received_at) / 2,
        max_received_at,
    ):
        reference_query = f"""
            WITH quotes_raw AS (FROM main.quotes_raw WHERE fetched_at <= '{cutoff}'),
                 quote_revisions AS (FROM main.quote_revisions WHERE received_at <= '{cutoff}')
            SELECT ticker, date, close, volume FROM ({sql.build_statement("merge_quote_revisions")})"""
        assert_same_rows(
            get_quotes_as_of(versions_df, cutoff), run_sql(source, reference_query)
        )
