"""Tests that token IDs, decoded text and prefix counts match the tokenizers library."""

import hashlib
import json
import random
import string
import struct
import tracemalloc
from functools import cache
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from closebell.llm import jobs
from closebell.llm.tokens import bpe, prefix_counts
from closebell.llm.tokens.vocabulary import (
    compile_pattern,
    read_vocabulary,
    tokenizer_path,
)
from tests.llm.corpus import collect_sorted_by_id, documents, table
from tests.support import get_data_dir, rows_of

BYTES = "byte_bpe_50k.json"
WORD_ENDS = "word_bpe_49k.json"

# Synthetic, deliberately garbled fragments that target edge cases in pre-tokenization and normalization.
FRAGMENTS = [
    *"a aa l e the ing 1 23 . !! - = ' 's 'll 're 've é e\u0301 İ ΑΣ 日本 😀 \U000323b0".split(),
    *[" ", "  ", "\n", "\n\n", "\t", "\u00a0", "\u2003", "\x85", "\x1c", "\x00"],
    *["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|endof"],
]


@cache
def both(name: str) -> tuple:
    return read_vocabulary(tokenizer_path(name)), Tokenizer.from_file(
        tokenizer_path(name)
    )


def generate_edge_case_texts(count: int) -> list[str | None]:
    rng = random.Random(1)
    random_texts = (
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 14))) for _ in range(count)
    )
    return [
        None,
        "",
        " ",
        "<|endof",
        "text|>",
        "a" * 301,
        "=" * 300 + "ab" * 99,
        *random_texts,
    ]


@pytest.mark.parametrize("name", [BYTES, WORD_ENDS])
def test_encode_and_decode_match_reference_on_edge_case_and_long_texts(spark, name):
    vocabulary, tokenizer = both(name)
    long_word = "".join(random.Random(2).choices(string.ascii_lowercase, k=100_000))
    texts = [
        *generate_edge_case_texts(1500),
        long_word,
        "a" * 100_001,
        "many words, " * 50_000,
    ]
    rows = collect_sorted_by_id(
        bpe.decode(bpe.encode(documents(spark, texts), vocabulary), vocabulary)
    )
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]
    assert [row.token_ids for row in rows] == expected
    assert [row.n_tokens for row in rows] == list(map(len, expected))
    assert [row.decoded for row in rows] == tokenizer.decode_batch(
        expected, skip_special_tokens=False
    )


def test_byte_level_encoding_round_trips_with_binary_ids(spark):
    vocabulary, _ = both(BYTES)
    encoded_df = bpe.encode(
        documents(spark, generate_edge_case_texts(200)), vocabulary, as_bytes=True
    )
    assert all(
        row.decoded == (row.text or "")
        for row in bpe.decode(encoded_df, vocabulary).collect()
    )


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    vocabulary, tokenizer = both(BYTES)
    partial_emoji_ids = tokenizer.encode("😀").ids[:1]
    id_lists = [None, [], [64, None, -1, 99_999, 65], partial_emoji_ids]
    df = table(spark, enumerate(id_lists), "doc_id long, token_ids array<int>")
    assert [
        row.decoded for row in collect_sorted_by_id(bpe.decode(df, vocabulary))
    ] == ["", "", "ab", tokenizer.decode(partial_emoji_ids)]


def test_prefix_counts_match_encoding_each_prefix_separately(spark):
    vocabulary, tokenizer = both(BYTES)
    counts_df = prefix_counts.count_tokens(
        documents(spark, generate_edge_case_texts(1500)),
        vocabulary,
        limit=4,
        keep_table=True,
    )
    for row in counts_df.collect():
        text = row.text or ""
        counts = [
            len(encoding.ids)
            for encoding in tokenizer.encode_batch(
                [text[:end] for end in range(len(text) + 1)]
            )
        ]
        assert row.prefix_tokens == counts[1:], repr(text)
        assert (row.n_tokens, row.over_limit) == (counts[-1], counts[-1] > 4)
        assert row.fitting_chars == max(
            end for end, count in enumerate(counts) if count <= 4
        )


def test_stored_prefix_table_supports_truncation_and_counts_without_tokenizer(spark):
    vocabulary, tokenizer = both(BYTES)
    text = "The international situation"
    assert (
        len(tokenizer.encode("The internationa").ids)
        > len(tokenizer.encode("The international").ids)
        == 2
    )
    counts_df = prefix_counts.count_tokens(
        documents(spark, [text]), vocabulary, limit=1024, keep_table=True
    )
    prefix_tokens = F.col("prefix_tokens")
    truncated_texts = (
        prefix_counts.truncate(F.col("text"), prefix_tokens, F.lit(budget))
        for budget in (0, 2, 9)
    )
    counts = (
        prefix_counts.tokens_in_prefix(prefix_tokens, F.lit(n_chars))
        for n_chars in (0, 3, 17, 999)
    )
    assert tuple(counts_df.select(*truncated_texts, *counts).first()) == (
        "",
        "The international",
        text,
        0,
        1,
        2,
        3,
    )


def test_counts_tokens_in_very_long_word(spark):
    vocabulary, tokenizer = both(BYTES)
    text = "".join(random.Random(3).choices(string.ascii_lowercase, k=200_000))
    counts_df = prefix_counts.count_tokens(documents(spark, [text]), vocabulary, 1024)
    assert counts_df.first().n_tokens == len(tokenizer.encode(text))


def test_rejects_unsupported_tokenizers(spark, tmp_path):
    with pytest.raises(ValueError, match="byte-level"):
        prefix_counts.count_tokens(documents(spark, []), both(WORD_ENDS)[0], 1024)
    spec = json.loads(Path(tokenizer_path(BYTES)).read_text("utf-8"))
    (tmp_path / "other.json").write_text(
        json.dumps({**spec, "normalizer": {"type": "Strip"}})
    )
    with pytest.raises(ValueError, match="normalizer"):
        read_vocabulary(str(tmp_path / "other.json"))


def test_token_count_and_digest_jobs_match_reference(spark):
    source = get_data_dir("sf0.001")
    texts = rows_of(jobs.read_table(spark, source, "documents"), "doc_id", "text")
    counts = {doc_id: len(both(BYTES)[1].encode(text)) for doc_id, text in texts}
    assert rows_of(
        jobs.token_counts(spark, source), "doc_id", "n_bytes", "n_tokens", "over_limit"
    ) == [
        (doc_id, len(text.encode()), counts[doc_id], counts[doc_id] > 1024)
        for doc_id, text in texts
    ]

    tokenizer = both(WORD_ENDS)[1]
    for (doc_id, text), row in zip(
        texts, rows_of(jobs.encoding_digests(spark, source)), strict=True
    ):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        assert row == (
            doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )


def test_character_class_expands_over_all_unicode_with_bounded_memory():
    tracemalloc.start()
    uppercase_pattern = compile_pattern(r"\p{Lu}")
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 5 << 20
    assert uppercase_pattern.findall("aAσΣ1\uff41\uff21\U0001d41a\U0001d400") == [
        "A",
        "Σ",
        "\uff21",
        "\U0001d400",
    ]
