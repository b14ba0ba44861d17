"""Find and hash the words and lines in a block of texts directly on UTF-8 buffers, without creating Python strings.

A word is a sequence of characters other than ASCII whitespace.
"""

import numpy as np
import pyarrow as pa

from closebell.llm import ragged

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' bytes, along with their offsets. The input must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading it in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_chunks(positions: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
        return ragged.hash64(
            uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(n_remaining, 8)],
            n_remaining,
        )

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, n_tail_chunks)
    chunk_offsets = 8 * ragged.concat_ranges(1, n_tail_chunks)
    tail_hashes = hash_chunks(
        starts[span_indices] + chunk_offsets, lengths[span_indices] - chunk_offsets
    )
    hashes[long_spans] += ragged.sums(
        tail_hashes, ragged.lengths_to_offsets(n_tail_chunks)
    )
    return hashes


class Words:
    """The word spans in a block of texts, in order.

    Attributes:
        data, bounds: The texts' bytes and offsets.
        starts, ends: The span of each word in ``data``.
        offsets, counts: Each text's offset into the word arrays, and its word count.
        owners: The index of the text containing each word.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.bounds = get_utf8_buffers(texts)
        is_word_byte = np.zeros(len(self.data) + 2, bool)
        is_word_byte[1:-1] = (self.data != 0x20) & (
            self.data - np.uint8(0x09) > 0x0D - 0x09
        )
        is_boundary = is_word_byte[:-1] != is_word_byte[1:]
        is_boundary[self.bounds] = True
        self.starts = np.flatnonzero(is_boundary & is_word_byte[1:])
        self.ends = np.flatnonzero(is_boundary & is_word_byte[:-1])
        self.offsets = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.offsets)
        self.owners = ragged.parent_indices(self.counts)

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def count_bytes(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def windows(self, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of every n-gram of ``width`` words, and the n-gram count per text.

        A text with fewer than ``width`` words produces one n-gram of all its words, or none if it has no words.
        """
        padded = np.zeros(len(hashes) + width * (len(self.counts) + 1), np.uint64)
        padded[np.arange(len(hashes)) + width * self.owners] = hashes
        combined = padded[:-width].copy()
        for shift in range(1, width):
            combined *= ragged.GOLDEN_GAMMA
            combined += padded[shift : shift - width]
        ngram_counts = np.maximum(self.counts - width + 1, np.minimum(self.counts, 1))
        text_starts = self.offsets[:-1] + width * np.arange(len(self.counts))
        return (
            ragged.hash64(combined[ragged.concat_ranges(text_starts, ngram_counts)]),
            ngram_counts,
        )


class Lines:
    """The non-blank lines in a block of texts, split on line feeds.

    Attributes:
        starts, ends: The span of each line in the texts' bytes.
        owners, numbers: The index of the text containing each line, and its 0-based line number, counting blank lines.
        n_words: The number of words in each line.
        offsets: Each text's offset into the line arrays.
    """

    def __init__(self, words: Words):
        newlines = np.flatnonzero(words.data == 0x0A)
        n_lines = np.diff(np.searchsorted(newlines, words.bounds)) + 1
        starts = np.sort(np.concatenate([words.bounds[:-1], newlines + 1]))
        ends = np.sort(np.concatenate([words.bounds[1:], newlines]))
        n_words = np.searchsorted(words.starts, ends) - np.searchsorted(
            words.starts, starts
        )
        has_words = n_words > 0
        self.starts = starts[has_words]
        self.ends = ends[has_words]
        self.n_words = n_words[has_words]
        self.owners = ragged.parent_indices(n_lines)[has_words]
        self.numbers = ragged.concat_ranges(0, n_lines)[has_words]
        self.offsets = np.searchsorted(self.owners, np.arange(len(n_lines) + 1))
