"""The two feature views used by the quality classifiers, each a vector of values in [0, 1] quantized to bytes.

The *content* view describes the text itself: its words, word shapes and repetition. The *metadata* view describes what
a crawl index would record about the page: its origin and its raw and compressed sizes.
"""

import numpy as np
import pyarrow as pa

from closebell.llm import ragged
from closebell.llm.words import Words, get_utf8_buffers

_WORD_BUCKETS = 64
_CATEGORY_BUCKETS = 64

# Byte classes, numbered from 1. Class 0 covers all other bytes.
_BYTE_CLASSES = (
    bytes(range(ord("a"), ord("z") + 1)) + bytes(range(0x80, 0x100)),
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    b".,;:'\"()-",
    b"!?",
)
_N_CLASSES = len(_BYTE_CLASSES) + 1

# Bin edges for piecewise linear encoding: each size gets one feature per bin, rising from 0 to 1 across that bin.
_SIZE_BIN_EDGES = {
    "bytes": np.geomspace(4, 2**18, 9),
    "lines": np.geomspace(1, 2**12, 7),
    "bytes_per_line": np.geomspace(8, 2**12, 10),
    "bytes_per_word": np.geomspace(2.5, 16, 17),
    "compression": np.linspace(0, 1.2, 17),
}

VIEW_DIMENSIONS = (
    _WORD_BUCKETS + _N_CLASSES**2 + 3,
    _CATEGORY_BUCKETS + sum(len(edges) - 1 for edges in _SIZE_BIN_EDGES.values()),
)


def extract_views(
    texts: pa.Array, category_hashes: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the content view, the metadata view, and a mask of the texts that contain at least one word."""
    words = Words(texts)
    return (
        _quantize_to_uint8(_content_features(words)),
        _quantize_to_uint8(_metadata(words, category_hashes)),
        words.counts > 0,
    )


def to_column(view: np.ndarray) -> pa.Array:
    """Serialize a view to an Arrow array with one binary value per document."""
    return pa.Array.from_buffers(
        pa.binary(view.shape[1]), len(view), [None, pa.py_buffer(view.ravel())]
    )


def from_column(column: pa.Array, width: int) -> np.ndarray:
    """Deserialize the output of `to_column` into a feature matrix."""
    return get_utf8_buffers(column)[0].reshape(len(column), width)


def _quantize_to_uint8(features: np.ndarray) -> np.ndarray:
    return np.rint(255 * features).astype(np.uint8)


def _content_features(words: Words) -> np.ndarray:
    n_texts = len(words.counts)
    hashes = words.hashes()
    class_lookup = np.zeros(256, np.int8)
    for class_id, members in enumerate(_BYTE_CLASSES, start=1):
        class_lookup[list(members)] = class_id
    word_shapes = (
        class_lookup[words.data[words.starts]] * _N_CLASSES
        + class_lookup[words.data[words.ends - 1]]
    )

    doc_word_hashes = ragged.hash64(hashes, words.owners)
    trigram_hashes = (
        doc_word_hashes
        + np.roll(doc_word_hashes, 1) * ragged.GOLDEN_GAMMA
        + (np.roll(doc_word_hashes, 2) >> np.uint64(1))
    )
    masks = (
        ~ragged.run_starts(doc_word_hashes),
        ~ragged.first_occurrences(trigram_hashes),
        words.ends - words.starts > 24,
    )
    fractions = [
        ragged.sums(mask, words.offsets) / np.maximum(words.counts, 1) for mask in masks
    ]
    return np.column_stack(
        [
            ragged.histograms(
                words.owners,
                ragged.hash_to_bucket(hashes, _WORD_BUCKETS),
                n_texts,
                _WORD_BUCKETS,
            ),
            np.sqrt(
                ragged.histograms(words.owners, word_shapes, n_texts, _N_CLASSES**2)
            ),
            *fractions,
        ]
    )


def _metadata(words: Words, category_hashes: pa.Array) -> np.ndarray:
    hashes, offsets = ragged.from_lists(category_hashes)
    buckets = ragged.hash_to_bucket(hashes.view(np.uint64), _CATEGORY_BUCKETS)
    category_features = ragged.histograms(
        ragged.parent_indices(np.diff(offsets)),
        buckets,
        len(category_hashes),
        _CATEGORY_BUCKETS,
    )

    n_bytes = np.diff(words.bounds)
    n_lines = words.count_bytes(words.data == 0x0A) + 1
    codec = pa.Codec("snappy")
    compressed_sizes = np.array(
        [codec.compress(text).size for text in np.split(words.data, words.bounds[1:-1])]
    )
    sizes = {
        "bytes": n_bytes,
        "lines": n_lines,
        "bytes_per_line": n_bytes / n_lines,
        "bytes_per_word": n_bytes / np.maximum(words.counts, 1),
        "compression": compressed_sizes / np.maximum(n_bytes, 1),
    }
    size_features = [
        (sizes[name][:, None] - edges[:-1]) / np.diff(edges)
        for name, edges in _SIZE_BIN_EDGES.items()
    ]
    return np.column_stack([category_features, *size_features]).clip(0, 1)
