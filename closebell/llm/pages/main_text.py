"""Extract the main text of web pages by labelling each page's sequence of blocks with a bidirectional LSTM.

No manual labels are needed. The model is trained on sampled pages whose markup identifies the article, plus synthetic
pages from `layouts`. Spark samples and featurizes the crawled pages, then runs inference on all pages without a shuffle.

See Leonhardt, Anand and Khosla, "Boilerplate Removal using a Neural Sequence Labeling Model" (2020).
"""

from collections.abc import Iterable
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from closebell.llm import ragged
from closebell.llm.columns import (
    bounded_sample,
    map_blocks,
    text_of,
    with_arrow_columns,
)
from closebell.llm.pages.blocks import (
    BITS,
    N_FEATURES,
    ROLE_WORDS,
    Block,
    block_vectors,
    parse_blocks,
)
from closebell.llm.pages.layouts import generate_synthetic_pages
from closebell.llm.pages.lstm import BiLstm

_CONTENT_MASK = BITS["article"] | BITS["main"]
_HEADER_MASK = BITS["header"] | BITS[".header"]
_BOILERPLATE_MASK = sum(
    BITS[name]
    for name in (
        "nav",
        "menu",
        "header",
        "footer",
        "aside",
        "dialog",
        "form",
        "button",
        "label",
        "select",
    )
    + tuple(f".{role}" for role in ROLE_WORDS if role != "content")
)

_BLOCK_BYTES = 1 << 20


def train_block_labeller(
    pages: DataFrame,
    html_col: str = "html",
    max_pages: int = 400,
    max_blocks: int = 150,
    n_synthetic_pages: int = 1200,
    n_steps: int = 400,
) -> BiLstm:
    """Train the block labeller on sampled and synthetic pages.

    Args:
        max_pages: Maximum number of pages to sample for training.
        max_blocks: Maximum number of blocks per sampled page. Longer pages are truncated to their first and last
            blocks for training. Extraction always uses every block.
    """

    def featurize_batch(html_batch: pa.Array) -> list:
        parsed_pages = (parse_blocks(page) for page in html_batch.to_pylist())
        half = max_blocks // 2
        truncated = (
            blocks if len(blocks) <= max_blocks else blocks[:half] + blocks[-half:]
            for blocks in parsed_pages
        )
        vectors, lengths, labels = _build_training_examples(
            (blocks, _labels_from_markup(blocks)) for blocks in truncated
        )
        offsets = ragged.lengths_to_offsets(lengths)
        return [
            ragged.to_lists(vectors.ravel(), N_FEATURES * offsets),
            ragged.to_lists(labels, offsets),
        ]

    sample_df = bounded_sample(pages.select(text_of(html_col).alias("html")), max_pages)
    sample_table = map_blocks(
        sample_df,
        featurize_batch,
        "vectors array<float>, labels array<float>",
        _BLOCK_BYTES,
    ).toArrow()
    (vectors, _), (labels, offsets) = (
        ragged.from_lists(column.combine_chunks()) for column in sample_table.columns
    )
    crawl_examples = vectors.reshape(-1, N_FEATURES), np.diff(offsets), labels

    model = BiLstm(N_FEATURES)
    model.fit(
        *map(
            np.concatenate,
            zip(
                crawl_examples,
                _build_training_examples(generate_synthetic_pages(n_synthetic_pages)),
            ),
        ),
        n_steps,
    )
    return model


def extract_main_text(
    pages: DataFrame, model: BiLstm, html_col: str = "html"
) -> DataFrame:
    """Add each page's main ``text``, ``n_chars`` (its length in code points), ``n_blocks`` and ``n_kept_blocks``.

    Main text blocks are joined in page order with two newlines. Null pages and pages with no main text blocks produce
    an empty string.
    """

    def extract_batch(html_batch: pa.Array) -> list:
        parsed_pages = [parse_blocks(page) for page in html_batch.to_pylist()]
        lengths = np.array([len(blocks) for blocks in parsed_pages])
        is_main_text = (
            model.log_odds(
                block_vectors(list(chain.from_iterable(parsed_pages))), lengths
            )
            > 0
        )
        offsets = ragged.lengths_to_offsets(lengths)
        texts = [
            "\n\n".join(block.text for block in compress(blocks, predictions))
            for blocks, predictions in zip(
                parsed_pages, np.split(is_main_text, offsets[1:])
            )
        ]
        return [
            texts,
            [len(text) for text in texts],
            lengths,
            ragged.sums(is_main_text, offsets),
        ]

    schema = "text string, n_chars long, n_blocks long, n_kept_blocks long"
    return with_arrow_columns(
        pages, extract_batch, schema, text_of(html_col), block_size=_BLOCK_BYTES
    )


def _labels_from_markup(blocks: list[Block]) -> list[bool]:
    """Label blocks as main text if they are inside an ``article`` or ``main`` element and outside any boilerplate.

    An ``h1`` headline in the article's own header also counts as main text.
    """
    paths = (
        block.path & ~_HEADER_MASK if block.path & BITS["h1"] else block.path
        for block in blocks
    )
    return [
        bool(path & _CONTENT_MASK) and not path & _BOILERPLATE_MASK for path in paths
    ]


def _build_training_examples(
    labelled_pages: Iterable[tuple[list[Block], list[bool]]],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return block feature vectors, sequence lengths and labels, skipping pages with no labelled main text."""
    examples = [(blocks, labels) for blocks, labels in labelled_pages if any(labels)]
    return (
        block_vectors([block for blocks, _ in examples for block in blocks]),
        np.array([len(blocks) for blocks, _ in examples], np.int64),
        np.array([label for _, labels in examples for label in labels], np.float32),
    )
