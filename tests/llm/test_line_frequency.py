"""Tests for text metrics and boilerplate filtering against hand-computed values and reference SQL."""

import random

from pyspark.sql import functions as F

from closebell.llm import jobs
from closebell.llm.filters.line_frequency import (
    FilterThresholds,
    evaluate_documents,
    remove_boilerplate,
)
from closebell.llm.statements import LINE_RULE_VERDICTS_SQL
from tests.llm.corpus import (
    collect_sorted_by_id,
    documents,
    prose,
    run_corpus_sql,
    table,
)
from tests.support import assert_same_rows, get_data_dir, rows_of


def test_job_matches_reference_sql(spark):
    source_dir = get_data_dir("sf0.01")
    expected = run_corpus_sql(source_dir, LINE_RULE_VERDICTS_SQL)
    assert sum(expected["n_removed_lines"].to_pylist()) > 0
    assert_same_rows(jobs.line_rule_verdicts(spark, source_dir), expected)


def test_computes_text_metrics(spark):
    expected = {
        None: (0, 0, 0, 0, 0, True),
        " \n\n \n": (0, 0, 0, 0, 0, True),
        "é😀\u00a0x <b>\x0b#1": (3, 9, 3, 0, 0, True),
        "a\na\n\n\na \nA\na\r\na": (6, 6, 0, 2, 0, True),
        "a b c d": (4, 4, 0, 0, 0, True),
        "a b c d e X a b c d e": (11, 11, 0, 0, 10, True),
        "a a a a a a " + " ".join("bcdefghijklmnopqrstuvwxy"): (30, 30, 0, 0, 6, False),
        "word\n" * 300_000: (300_000, 1_200_000, 0, 299_999, 300_000, True),
    }
    assert [
        tuple(row[1:7])
        for row in collect_sorted_by_id(evaluate_documents(documents(spark, expected)))
    ] == list(expected.values())


def test_removes_lines_by_distinct_text_count_per_host(spread_out):
    rng = random.Random(1)
    bodies = [prose(rng, 20) for _ in range(8)]
    footer = "all rights reserved since {} by the makers of this fine page"
    rows = [
        (0, "a", f"{bodies[0]}\n\n{footer.format(1999)}"),
        (1, "a", f"{footer.format(7).upper()}\n{bodies[1]}\n  {footer.format(2001)}\r"),
        (2, "a", f"{prose(rng, 9)}\n{footer.format(2002)}"),
        *[(3 + i, "b", f"{bodies[3]}\n{footer.format(1999)}") for i in range(3)],
        *[(6 + i, None, f"{footer.format(0)}\n{bodies[4 + i]}") for i in (0, 1, 2, 2)],
    ]
    docs = table(spread_out, rows, "doc_id long, source string, text string")
    docs = docs.withColumns({"lines": F.lit("mine"), "cleaned": F.lit(0)})
    thresholds = FilterThresholds(max_documents=2)
    assert rows_of(
        evaluate_documents(docs, thresholds),
        "doc_id",
        "kept",
        "n_words_left",
        "removed_lines",
    ) == [
        *[(0, True, 20, [2]), (1, False, 20, [0, 2]), (2, False, 9, [1])],
        *[(doc_id, True, 32, []) for doc_id in (3, 4, 5)],
        *[(doc_id, True, 20, [0]) for doc_id in (6, 7, 8, 8)],
    ]
    cleaned_rows = collect_sorted_by_id(remove_boilerplate(docs, thresholds))
    assert [row.cleaned for row in cleaned_rows] == [
        f"{bodies[0]}\n",
        *[rows[3][2]] * 3,
        *bodies[4:7],
        bodies[6],
    ]
    assert cleaned_rows[0].lines == "mine"


def test_removes_rare_line_only_above_threshold(spark):
    rng = random.Random(2)
    texts = [
        f"{prose(rng, 20)}\n{'rare' if i < 4 else 'common'} line" for i in range(40)
    ]
    results = collect_sorted_by_id(
        evaluate_documents(documents(spark, texts), FilterThresholds(max_documents=2))
    )
    assert [row.removed_lines for row in results] == [[1]] * 40
    results = collect_sorted_by_id(
        evaluate_documents(documents(spark, texts), FilterThresholds(max_documents=4))
    )
    assert [row.removed_lines for row in results] == [[]] * 4 + [[1]] * 36


def test_unrelated_documents_from_same_host_do_not_affect_results(spark):
    rng = random.Random(3)
    notice = prose(rng, 60)
    menu = "\n".join(prose(rng, 2) for _ in range(30))
    boilerplate_df = documents(
        spark,
        [f"{prose(rng, 15)}\n{shared}" for shared in (notice, menu) for _ in range(50)],
    )
    unique_word = F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")
    unrelated_df = (
        spark.range(100, 100_100)
        .select("id", F.lit("web"), unique_word)
        .toDF("doc_id", "source", "text")
    )
    expected = [(False, 15, [1])] * 50 + [(False, 15, list(range(1, 31)))] * 50
    for docs in (
        boilerplate_df,
        boilerplate_df.unionByName(unrelated_df, allowMissingColumns=True),
    ):
        results = collect_sorted_by_id(
            evaluate_documents(docs).filter("doc_id < 100 OR size(removed_lines) > 0")
        )
        assert [
            (row.kept, row.n_words_left, row.removed_lines) for row in results
        ] == expected
