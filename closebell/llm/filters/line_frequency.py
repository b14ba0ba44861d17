"""Quality rules that remove per-host boilerplate lines and reject documents left with too little content.

Lines are compared by a hash of their words, lowercased and with every number replaced by 0, so footers that differ
only by date still match. Only these hashes are shuffled. To handle skew, such as a line found in a third of all
documents, counts are partially aggregated before the shuffle and the join is salted.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.llm import ragged
from closebell.llm.columns import (
    pack_columns,
    text_of,
    unpack_columns,
    with_arrow_columns,
)
from closebell.llm.words import Lines, Words, hash_spans
from closebell.operators.joins import join_group_aggregates, salt_bitmask
from closebell.workspace import materialize_as_table

SYMBOLS = b"#*$%&|<>"

_REPEAT_WINDOW = 5

_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_LINE_SCHEMA = "struct<line: long, number: int, size: int>"


@dataclass(frozen=True)
class FilterThresholds:
    """Thresholds for detecting boilerplate lines and rejecting documents.

    Attributes:
        max_documents: A line is boilerplate if it appears in more than this many documents from one host, regardless
            of the host's total document count. Documents with identical text count once.
        min_words: Minimum word count per document, both before and after boilerplate removal.
        max_repeat_percent: Maximum percentage of a document's words that are in 5-grams repeated within it.
        max_removed_percent: Maximum percentage of a document's words that are boilerplate.
    """

    max_documents: int = 5
    min_words: int = 10
    max_repeat_percent: int = 20
    max_removed_percent: int = 50


def evaluate_documents(
    docs: DataFrame,
    thresholds: FilterThresholds = FilterThresholds(),
    key_col: str = "doc_id",
    host_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Return one row of quality metrics and filter results per document, without shuffling any text.

    Null text has no words and is therefore rejected. Documents with a null host are grouped as a single host.

    Returns:
        ``doc_id``; ``n_words``; ``word_chars`` (code points in words); ``n_symbols`` (code points in `SYMBOLS`);
        ``n_dup_lines`` (non-blank lines that duplicate an earlier line in the document); ``n_repeat_words`` (words in
        5-grams repeated within the document); ``base_failed`` (rejected before boilerplate removal); ``kept``;
        ``n_words_left``; and ``removed_lines`` (zero-based boilerplate line numbers, in ascending order).
    """
    return _evaluate_rules(docs, thresholds, key_col, host_col, text_col).drop(
        "row_key"
    )


def remove_boilerplate(
    docs: DataFrame,
    thresholds: FilterThresholds = FilterThresholds(),
    key_col: str = "doc_id",
    host_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Return the documents that pass `evaluate_documents`, adding their boilerplate-free text as ``cleaned``."""
    accepted_docs = (
        _evaluate_rules(docs, thresholds, key_col, host_col, text_col)
        .filter("kept")
        .select("row_key", "removed_lines")
        .distinct()
    )
    df = pack_columns(docs, row_key=_row_key(key_col, host_col, text_col)).join(
        accepted_docs, "row_key"
    )
    df = df.withColumn("lines", F.split(text_of(f"row.{text_col}"), "\n"))
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed_lines"
    )
    return unpack_columns(
        df,
        cleaned=F.array_join(
            F.transform(retained_indices, lambda index: F.col("lines")[index]), "\n"
        ),
    )


def _evaluate_rules(
    docs: DataFrame,
    thresholds: FilterThresholds,
    key_col: str,
    host_col: str,
    text_col: str,
) -> DataFrame:
    keyed_docs = docs.select(
        F.col(key_col).alias("doc_id"),
        text_of(text_col).alias("text"),
        F.xxhash64(host_col).alias("host"),
        F.xxhash64(text_of(text_col)).alias("text_key"),
        _row_key(key_col, host_col, text_col).alias("row_key"),
    )
    schema = ", ".join(
        [*(f"{name} long" for name in _METRIC_COLUMNS), f"lines array<{_LINE_SCHEMA}>"]
    )
    doc_metrics = materialize_as_table(
        with_arrow_columns(
            keyed_docs, _compute_text_metrics, schema, F.col("text")
        ).drop("text")
    )
    lines = doc_metrics.select("row_key", "host", "text_key", F.inline("lines"))

    boilerplate = materialize_as_table(
        lines.groupBy("host", "line")
        .agg(F.count_distinct("text_key").alias("n_documents"), salt_bitmask("row_key"))
        .filter(F.col("n_documents") > thresholds.max_documents)
        .select("host", "line", "salts")
    )
    removal_stats = (
        join_group_aggregates(
            lines.drop("text_key"), boilerplate, ["host", "line"], "row_key"
        )
        .select("row_key", "number", "size")
        .distinct()
        .groupBy("row_key")
        .agg(
            F.sum("size").alias("n_removed"),
            F.sort_array(F.collect_list("number")).alias("numbers"),
        )
    )

    n_words = F.col("n_words")
    n_removed = F.nvl("n_removed", F.lit(0))
    base_failed = (n_words < thresholds.min_words) | (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    failed_after_removal = (n_words - n_removed < thresholds.min_words) | (
        100 * n_removed > thresholds.max_removed_percent * n_words
    )
    return doc_metrics.join(removal_stats, "row_key", "left").select(
        "doc_id",
        *_METRIC_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & ~failed_after_removal).alias("kept"),
        (n_words - n_removed).alias("n_words_left"),
        F.nvl("numbers", F.array().cast("array<int>")).alias("removed_lines"),
        "row_key",
    )


def _row_key(key_col: str, host_col: str, text_col: str) -> Column:
    return F.xxhash64(key_col, F.xxhash64(host_col), text_of(text_col))


def _compute_text_metrics(texts: pa.Array) -> list:
    words = Words(texts)
    lines = Lines(words)
    word_chars = ragged.sums(
        words.ends - words.starts, words.offsets
    ) - words.count_bytes(words.data & 0xC0 == 0x80)
    n_symbols = words.count_bytes(np.isin(np.arange(256), list(SYMBOLS))[words.data])
    exact_line_hashes = ragged.hash64(
        hash_spans(words.data, lines.starts, lines.ends), lines.owners
    )
    n_dup_lines = ragged.sums(
        ~ragged.first_occurrences(exact_line_hashes), lines.offsets
    )

    # Neither normalisation step adds or removes ASCII whitespace, so words and lines stay aligned with the original.
    normalised_words = Words(
        pc.replace_substring_regex(pc.utf8_lower(texts), "[0-9]+", "0")
    )
    positional_hashes = ragged.hash64(
        normalised_words.hashes(), ragged.concat_ranges(0, lines.n_words)
    )
    line_hashes = ragged.sums(
        positional_hashes, ragged.lengths_to_offsets(lines.n_words)
    ).view(np.int64)
    line_structs = pa.StructArray.from_arrays(
        [line_hashes, lines.numbers, lines.n_words], ["line", "number", "size"]
    )
    metrics = (
        words.counts,
        word_chars,
        n_symbols,
        n_dup_lines,
        _count_repeated_words(words),
    )
    return [*metrics, ragged.to_lists(line_structs, lines.offsets)]


def _count_repeated_words(words: Words) -> np.ndarray:
    ngram_hashes, ngram_counts = words.windows(words.hashes(), _REPEAT_WINDOW)
    ngram_ids = ragged.factorize(
        ragged.hash64(ngram_hashes, ragged.parent_indices(ngram_counts))
    )
    repeat_starts = ragged.concat_ranges(words.offsets[:-1], ngram_counts)[
        np.bincount(ngram_ids)[ngram_ids] > 1
    ]
    repeat_mask = np.zeros(len(words.starts), bool)
    for offset in range(_REPEAT_WINDOW):
        repeat_mask[repeat_starts + offset] = True
    return ragged.sums(repeat_mask, words.offsets)
