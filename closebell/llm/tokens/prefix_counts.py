"""Compute the exact token count of every prefix of a text using dynamic programming.

Dropping the last token from a piece's encoding gives the encoding of a shorter prefix. It is therefore enough to derive
each prefix's last token from earlier prefixes and apply ``count[end] = count[end - width of the last token] + 1``,
without encoding the text. Texts are processed per partition without a shuffle, and the stored counts support
truncation and token budget queries in plain SQL.

Counts match the ``tokenizers`` library on the prefix alone, without added special tokens. They are not monotonic:
the count can decrease when an additional character completes a word.
"""

import re
from collections import defaultdict
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.llm import ragged, words
from closebell.llm.columns import text_of, with_arrow_columns
from closebell.llm.tokens.vocabulary import (
    BYTE_LEVEL_PATTERN,
    FIRST_MERGE,
    Vocabulary,
    compile_pattern,
)

# Contractions that the byte-level pattern splits into two pieces when their last letter is truncated.
_LONG_CONTRACTIONS = (b"'re", b"'ve", b"'ll")

_BLOCK_BYTES = 1 << 22


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    limit: int,
    text: str = "text",
    keep_table: bool = False,
) -> DataFrame:
    """Add ``n_tokens``, ``over_limit``, and ``fitting_chars``, the length of the longest prefix within ``limit``.

    Null and empty texts have no tokens.

    Args:
        vocabulary: Must be byte-level with no normalizer, so that a prefix of the text is a prefix of its pieces.
        keep_table: Also add ``prefix_tokens``, where element ``n`` (1-based) is the token count of the first ``n``
            code points. Used by `tokens_in_prefix`, `fitting_chars` and `truncate`.
    """
    is_byte_level = vocabulary.splitter == compile_pattern(BYTE_LEVEL_PATTERN)
    if not is_byte_level or vocabulary.normalizer or vocabulary.marks_word_ends:
        raise ValueError(
            "Prefix counts need a byte-level tokenizer that neither normalizes nor marks word ends."
        )
    counter = _PrefixCounter(vocabulary, blank_run=compile_pattern(r"\s\s+"))

    def count_block(texts: pa.Array) -> list:
        deltas, offsets = counter.steps(texts)
        n_tokens = ragged.sums(deltas, offsets)
        prefix_counts = np.cumsum(deltas, dtype=np.int32)
        prefix_counts -= np.repeat(
            ragged.lengths_to_offsets(n_tokens)[:-1].astype(np.int32), np.diff(offsets)
        )
        max_chars = _last_flag_positions(prefix_counts <= limit, offsets)
        return [
            n_tokens,
            n_tokens > limit,
            max_chars,
            *([ragged.to_lists(prefix_counts, offsets)] if keep_table else []),
        ]

    schema = (
        "n_tokens long, over_limit boolean, fitting_chars long"
        + ", prefix_tokens array<int>" * keep_table
    )
    return with_arrow_columns(
        docs, count_block, schema, text_of(text), block_size=_BLOCK_BYTES
    )


def tokens_in_prefix(prefix_counts: Column, n_chars: Column) -> Column:
    """Return the token count of the first ``n_chars`` code points, or of the whole text if it is shorter."""
    return F.nvl(
        F.get(prefix_counts, F.least(n_chars, F.size(prefix_counts)).cast("int") - 1),
        F.lit(0),
    )


def fitting_chars(prefix_counts: Column, max_tokens: Column) -> Column:
    """Return the length of the longest prefix with at most ``max_tokens`` tokens."""
    lengths = F.transform(
        prefix_counts, lambda count, index: F.when(count <= max_tokens, index + 1)
    )
    return F.nvl(F.array_max(lengths), F.lit(0))


def truncate(text: Column, prefix_counts: Column, max_tokens: Column) -> Column:
    """Truncate the text to its longest prefix with at most ``max_tokens`` tokens."""
    return F.left(text, fitting_chars(prefix_counts, max_tokens))


def _last_flag_positions(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the 1-based position of the last true flag in each list, or 0 if there is none."""
    is_run_end = flags.copy()
    is_run_end[:-1] &= ~flags[1:]
    last_indices = offsets[1:][np.diff(offsets) > 0] - 1
    is_run_end[last_indices] = flags[last_indices]
    run_ends = np.concatenate([[0], np.flatnonzero(is_run_end) + 1])
    return np.maximum(
        run_ends[np.searchsorted(run_ends, offsets[1:], side="right") - 1]
        - offsets[:-1],
        0,
    )


class _PrefixCounter:
    """Computes the change (delta) in the prefix token count at each code point of a text."""

    def __init__(self, vocabulary: Vocabulary, blank_run: re.Pattern):
        self.vocabulary = vocabulary
        self.blank_run = blank_run
        self.widths = vocabulary.widths.tolist()
        self.right_parts = [-1] * FIRST_MERGE + vocabulary.merges[:, 1].tolist()
        self.merges_ending_in = defaultdict(dict)
        for merged, (left, right) in enumerate(
            vocabulary.merges.tolist(), start=FIRST_MERGE
        ):
            self.merges_ending_in[right][left] = merged

    def steps(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token count deltas and per-text offsets, processing each distinct chunk only once."""
        chunks, chunk_indices, text_offsets = self.vocabulary.cut(texts)
        deltas, offsets = ragged.from_lists(
            self._chunk_steps(chunks).take(chunk_indices)
        )
        return deltas, offsets[text_offsets]

    def _chunk_steps(self, chunks: list[str]) -> pa.ListArray:
        pieces = [piece for chunk in chunks for piece in self.vocabulary.pieces(chunk)]
        counts = ragged.lengths_to_offsets(self._piece_steps(pieces)[0])
        offsets = ragged.lengths_to_offsets(
            np.fromiter(map(len, chunks), np.int64, len(chunks))
        )

        # A whitespace run is split before its last character when text follows, but is one piece at the end of a prefix.
        runs = [
            (offsets[i] + run.start(), run[0])
            for i, chunk in enumerate(chunks)
            if self.blank_run.search(chunk)
            for run in self.blank_run.finditer(chunk)
        ]
        for (start, run), n_tokens in zip(
            runs, ragged.sums(*self._piece_steps([run for _, run in runs]))
        ):
            counts[start + len(run)] = counts[start] + n_tokens

        # An incomplete special token is counted as ordinary text. It becomes a single token at its last character.
        deltas = np.diff(counts).astype(np.int32)
        special_tokens = tuple(self.vocabulary.specials)
        for end, chunk in zip(offsets[1:].tolist(), chunks):
            if chunk.endswith(special_tokens):
                width = max(map(len, filter(chunk.endswith, special_tokens)))
                deltas[end - 1] = counts[end - width] + 1 - counts[end - 1]
        return ragged.to_lists(deltas, offsets)

    def _piece_steps(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        dict_encoded = pa.array(pieces, pa.string()).dictionary_encode()
        order = pc.sort_indices(dict_encoded.dictionary)
        distinct = dict_encoded.dictionary.take(order)
        counts = np.array(
            self._byte_prefix_counts(
                distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
            ),
            np.int32,
        )

        data, _ = words.get_utf8_buffers(distinct)
        counts = counts[np.roll(data & 0xC0 != 0x80, -1)]
        offsets = ragged.lengths_to_offsets(pc.utf8_length(distinct).to_numpy())
        deltas = np.diff(counts, prepend=np.int32(0))
        deltas[offsets[:-1]] = counts[offsets[:-1]]
        return ragged.from_lists(
            ragged.to_lists(deltas, offsets).take(
                pc.sort_indices(order).take(dict_encoded.indices)
            )
        )

    def _byte_prefix_counts(self, sorted_pieces: Iterable[bytes]) -> list[int]:
        """Return the token count at each byte of each piece, reusing the prefix shared with the previous piece.

        Each new byte is merged with tokens to its left until no merge applies. During merging, its left neighbor
        starts as a byte and grows through tokens that each have the previous one as their right part, up to the last
        token of the prefix ending there. A pair merges if its rank is lower than that of the neighbor's next merge.
        """
        widths = self.widths
        right_parts = self.right_parts
        merges_ending_in = self.merges_ending_in
        no_merge = len(widths)
        prefix_counts = []
        previous = b""
        last_tokens = [-1]
        counts = [0]
        for piece in sorted_pieces:
            while not piece.startswith(previous):
                previous = previous[:-1]
            end = len(previous)
            del last_tokens[end + 1 :], counts[end + 1 :]
            for candidate in piece[end:]:
                end += 1
                token = -1
                while candidate != token:
                    token = candidate
                    start = end - widths[token]
                    merges = merges_ending_in[token]
                    neighbor = last_tokens[start]
                    rank_limit = no_merge
                    while neighbor >= 0 and rank_limit > token:
                        if merges.get(neighbor, no_merge) < rank_limit:
                            candidate = merges[neighbor]
                        neighbor, rank_limit = right_parts[neighbor], neighbor
                last_tokens.append(token)
                counts.append(counts[start] + 1)
            prefix_counts += counts[1:]
            if piece in _LONG_CONTRACTIONS:
                prefix_counts[-2] = 2
            previous = piece
        return prefix_counts
