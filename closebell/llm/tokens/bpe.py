"""Vectorized BPE encoding and decoding.

Texts are processed per partition without a shuffle. Each task reads a block of texts at a time, flattens the bytes of
its distinct words into one array, and applies merges to all of them in batched rounds. Token ids and decoded texts
match the ``tokenizers`` library without added special tokens, truncation or padding.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.llm import ragged, words
from closebell.llm.columns import text_of, with_arrow_columns
from closebell.llm.tokens.vocabulary import FIRST_MERGE, Vocabulary

_NO_MERGE = np.iinfo(np.int32).max

# Larger blocks have a lower fraction of distinct words, so they benefit more from deduplication.
_BLOCK_BYTES = 1 << 22


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    as_bytes: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each text in full and add ``token_ids`` and ``n_tokens``. Null and empty texts have no tokens.

    Args:
        as_bytes: Pack the ids into one binary value of little-endian 32-bit integers, the format training jobs
            read, instead of an array.
        round_trip: Also decode the ids in the same pass and add the result as ``decoded`` (see `decode`).
    """

    def encode_block(texts: pa.Array) -> list:
        ids, offsets = _encode_texts(texts, vocabulary)
        decoded = [_decode_ids(ids, offsets, vocabulary)] if round_trip else []
        return [
            _to_bytes(ids, offsets) if as_bytes else ragged.to_lists(ids, offsets),
            np.diff(offsets),
            *decoded,
        ]

    schema = (
        f"token_ids {'binary' if as_bytes else 'array<int>'}, n_tokens long"
        + ", decoded binary" * round_trip
    )
    encoded = with_arrow_columns(
        docs, encode_block, schema, text_of(text), block_size=_BLOCK_BYTES
    )
    return encoded.withColumn("decoded", text_of("decoded")) if round_trip else encoded


def decode(
    df: DataFrame, vocabulary: Vocabulary, token_ids: str = "token_ids"
) -> DataFrame:
    """Decode token ids, in either the array or binary format from `encode`, into a ``decoded`` text column.

    Special tokens are kept in the output. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """

    def decode_block(column: pa.Array) -> list:
        if pa.types.is_list(column.type):
            offsets = ragged.lengths_to_offsets(
                column.value_lengths().fill_null(0).to_numpy()
            )
            return [
                _decode_ids(
                    column.flatten().fill_null(-1).to_numpy(), offsets, vocabulary
                )
            ]
        data, byte_offsets = words.get_utf8_buffers(column.fill_null(b""))
        if np.any(byte_offsets % 4):
            raise ValueError("Token ids given as bytes must have four bytes each.")
        return [_decode_ids(data.view("<u4"), byte_offsets // 4, vocabulary)]

    decoded = with_arrow_columns(df, decode_block, "decoded binary", F.col(token_ids))
    return decoded.withColumn("decoded", text_of("decoded"))


def _encode_texts(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened token ids and per-text offsets, processing each distinct chunk and piece only once."""
    chunks, chunk_indices, text_offsets = vocabulary.cut(texts)
    chunk_pieces = pa.array(_pre_tokenize(chunks, vocabulary), pa.list_(pa.string()))
    pieces = chunk_pieces.flatten().dictionary_encode()
    symbols, offsets = _apply_merges(pieces.dictionary, vocabulary)

    special_ids = pa.array(
        [[token_id] for token_id in vocabulary.specials.values()], pa.list_(pa.int32())
    )
    id_lookup = pa.concat_arrays(
        [special_ids, ragged.to_lists(vocabulary.ids[symbols], offsets)]
    )
    special_indices = pc.index_in(
        pieces.dictionary, pa.array(vocabulary.specials, pa.string())
    ).take(pieces.indices)
    ids, offsets = ragged.from_lists(
        id_lookup.take(
            pc.coalesce(special_indices, pc.add(pieces.indices, len(special_ids)))
        )
    )

    ids, offsets = ragged.from_lists(
        ragged.to_lists(ids, offsets[chunk_pieces.offsets.to_numpy()]).take(
            chunk_indices
        )
    )
    return ids, offsets[text_offsets]


def _pre_tokenize(chunks: list[str], vocabulary: Vocabulary) -> list[list[str]]:
    """Split each chunk into normalized pieces. A special token can only end a chunk and is kept as a verbatim piece."""
    special_tokens = tuple(vocabulary.specials)

    def split_with_special_token(chunk: str) -> list[str]:
        special_token = max(filter(chunk.endswith, special_tokens), key=len)
        return [*vocabulary.pieces(chunk.removesuffix(special_token)), special_token]

    return [
        (
            split_with_special_token(chunk)
            if chunk.endswith(special_tokens)
            else vocabulary.pieces(chunk)
        )
        for chunk in chunks
    ]


def _apply_merges(
    pieces: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges until none remain, and return the resulting symbols and per-piece offsets.

    Each round merges the lowest-ranked pairs in every piece. A merge can only be preempted by a lower-ranked one within
    two token widths, so long pieces are divided into segments of that size and merged in parallel.
    """
    data, byte_offsets = words.get_utf8_buffers(pieces)
    lengths = np.diff(byte_offsets)
    symbols = data.astype(np.int32)
    if vocabulary.marks_word_ends:
        symbols[byte_offsets[1:] - 1] += 256

    # A symbol's position is that of its first byte. An empty padding segment separates consecutive pieces.
    segment_bits = int(2 * vocabulary.widths.max()).bit_length()
    piece_starts = (
        ragged.lengths_to_offsets((lengths >> segment_bits) + 2) << segment_bits
    )
    positions = ragged.concat_ranges(piece_starts[:-1], lengths)
    merge_table = _MergeTable(vocabulary)
    ranks = np.full(len(symbols), _NO_MERGE, np.int32)
    stale = np.arange(len(symbols) - 1)
    final_positions = [positions[:0]]
    final_symbols = [symbols[:0]]
    while len(symbols):
        left = symbols[stale]
        is_adjacent = positions[stale] + vocabulary.widths[left] == positions[stale + 1]
        ranks[stale] = np.where(
            is_adjacent, merge_table.merged(left, symbols[stale + 1]), _NO_MERGE
        )
        ranks[-1] = _NO_MERGE

        min_ranks = _local_min_ranks(ranks, positions >> segment_bits)
        active = min_ranks != _NO_MERGE
        final_positions.append(positions[~active])
        final_symbols.append(symbols[~active])

        merge_indices = _drop_overlapping_pairs(
            np.flatnonzero(active & (ranks == min_ranks)), ranks
        )
        symbols[merge_indices] = ranks[merge_indices]
        active[merge_indices + 1] = False
        changed = np.zeros(len(symbols), bool)
        changed[merge_indices] = changed[merge_indices - 1] = True
        remaining = np.flatnonzero(active)
        symbols = symbols[remaining]
        positions = positions[remaining]
        ranks = ranks[remaining]
        stale = np.flatnonzero(changed[remaining[:-1]])

    positions = np.concatenate(final_positions)
    order = np.argsort(positions, kind="stable")
    return np.concatenate(final_symbols)[order], np.searchsorted(
        positions[order], piece_starts
    )


class _MergeTable:
    """Lookup table of BPE merges, sorted by pair key for binary search."""

    def __init__(self, vocabulary: Vocabulary):
        keys = self._keys(*vocabulary.merges.T)
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.symbols = np.append(FIRST_MERGE + order, _NO_MERGE).astype(np.int32)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merged symbol, which is also its rank, or ``_NO_MERGE`` if there is none."""
        keys = self._keys(left, right)
        indices = np.searchsorted(self.keys, keys)
        return np.where(self.keys[indices] == keys, self.symbols[indices], _NO_MERGE)

    @staticmethod
    def _keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right


def _local_min_ranks(ranks: np.ndarray, segment_ids: np.ndarray) -> np.ndarray:
    """Return, for each symbol, the minimum rank across its segment and the two adjacent segments."""
    segment_starts = np.flatnonzero(ragged.run_starts(segment_ids))
    segment_mins = np.minimum.reduceat(ranks, segment_starts)
    min_ranks = segment_mins.copy()
    adjacent = np.flatnonzero(np.diff(segment_ids[segment_starts]) == 1)
    min_ranks[adjacent] = np.minimum(min_ranks[adjacent], segment_mins[adjacent + 1])
    min_ranks[adjacent + 1] = np.minimum(
        min_ranks[adjacent + 1], segment_mins[adjacent]
    )
    return np.repeat(min_ranks, np.diff(segment_starts, append=len(ranks)))


def _drop_overlapping_pairs(candidates: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Keep alternate pairs from the left in a run of one symbol, or none if the run's first pair is not a candidate."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(candidates, prepend=-2) > 1, candidates, 0)
    )
    return candidates[
        ((candidates - run_starts) & 1 == 0)
        & (ranks[run_starts - 1] != ranks[run_starts])
    ]


def _decode_ids(
    ids: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> pa.Array:
    token_bytes = vocabulary.spellings.take(
        pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.spellings)))
    )
    if token_bytes.null_count:
        offsets = ragged.lengths_to_offsets(
            token_bytes.is_valid().to_numpy(zero_copy_only=False)
        )[offsets]
        token_bytes = token_bytes.drop_null()
    return pc.binary_join(ragged.to_lists(token_bytes, offsets), vocabulary.separator)


def _to_bytes(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(4 * offsets), pa.py_buffer(ids.astype("<u4"))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
