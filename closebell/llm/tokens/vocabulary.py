"""A byte-level BPE tokenizer file of the ``tokenizers`` library, read into tables that tasks can work with.

Inside, a token is a *symbol*, numbered by when it comes into being: first the bytes, then the bytes that end a word,
then one symbol per merge in the order of the merges. So a lower symbol is also a better rank.
"""

import json
import os
import re
import sys
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Regex, Tokenizer, normalizers

from closebell.llm import words

FIRST_MERGE = 512

# Unicode is searched in stretches, since all of it at once takes over 100 MB. The surrogates make up one stretch.
_SURROGATES = range(0xD800, 0xE000)
_CODE_POINT_BATCH_SIZE = len(_SURROGATES)

# How the byte-level pre-tokenizer splits a text into the pieces that are merged on their own.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Normalizer steps under which the two sides of a space can't affect each other, and plain lower-case ASCII stays.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


@dataclass(frozen=True)
class Vocabulary:
    """What encoding, decoding and counting need to know of a tokenizer. Its size is set by the file alone.

    Attributes:
        merges: For each merge, best first, its left and right symbol.
        ids: The token id of each symbol.
        widths: The number of bytes in each symbol.
        marks_word_ends: Whether the last byte of a piece has a symbol of its own.
        specials: The ids of the strings that are one token wherever they stand.
        splitter, ascii_splitter: Find the pieces of a normalized text. The second is quicker, for ASCII alone.
        spellings: The bytes that each token id decodes to, null for an unused id.
        separator: What decoding puts between tokens.
    """

    merges: np.ndarray
    ids: np.ndarray
    widths: np.ndarray
    marks_word_ends: bool
    specials: dict[str, int]
    normalizer: normalizers.Normalizer | None
    splitter: re.Pattern
    ascii_splitter: re.Pattern
    spellings: pa.Array
    separator: bytes

    def cut(self, texts: pa.Array) -> tuple[list[str], pa.Array, np.ndarray]:
        """Cut texts into chunks of about a word, where the two sides can't affect each other's tokens.

        That is before a space that follows a visible ASCII character, and after a special string. Returns the
        distinct chunks, which of them stands at each place, and the offsets of the texts among those places.
        """
        data, bounds = words.get_utf8_buffers(texts)
        is_cut = np.zeros(len(data) + 1, bool)
        is_cut[1:-1] = (data[1:] == 0x20) & (data[:-1] - np.uint8(0x21) < 0x7F - 0x21)
        is_cut[bounds] = True
        for special in self.specials:
            found = [
                match.span()
                for match in re.finditer(re.escape(special.encode()), data.data)
            ]
            starts, ends = np.array(found, np.int64).reshape(-1, 2).T
            is_cut[
                ends[ends <= bounds[np.searchsorted(bounds, starts, side="right")]]
            ] = True
        cuts = np.flatnonzero(is_cut)
        chunks = pa.Array.from_buffers(
            pa.large_string(),
            len(cuts) - 1,
            [None, pa.py_buffer(cuts), pa.py_buffer(data)],
        )
        chunks = chunks.dictionary_encode()
        return (
            chunks.dictionary.to_numpy(zero_copy_only=False).tolist(),
            chunks.indices,
            np.searchsorted(cuts, bounds),
        )

    def pieces(self, chunk: str) -> list[str]:
        """The normalized pieces of a chunk, with special strings read as ordinary text."""
        if self.normalizer and not (
            chunk.isascii()
            and chunk.islower()
            and chunk.isprintable()
            and "  " not in chunk
        ):
            chunk = self.normalizer.normalize_str(chunk)
        return (self.ascii_splitter if chunk.isascii() else self.splitter).findall(
            chunk
        )


def tokenizer_path(name: str) -> str:
    """The path of a tokenizer file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> Vocabulary:
    """Read a ``tokenizer.json``. Only the submitting machine needs the file.

    Raises:
        ValueError: If the file asks for something that would make our tokens differ from the library's.
    """
    spec = json.loads(Path(path).read_text("utf-8"))
    model = spec["model"]
    _check_supported(spec)
    suffix = model["end_of_word_suffix"] or ""
    alphabet = _build_byte_alphabet()
    tokens = [*alphabet, *(letter + suffix for letter in alphabet)]
    symbols = {token: symbol for symbol, token in reversed(list(enumerate(tokens)))}
    widths, merges = [1] * FIRST_MERGE, []
    for merge in model["merges"]:
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        if left not in symbols or right not in symbols or left + right in symbols:
            raise ValueError(
                f"The merge of {left!r} and {right!r} must make a new token from earlier ones."
            )
        symbols[left + right] = len(tokens)
        tokens.append(left + right)
        merges.append((symbols[left], symbols[right]))
        widths.append(widths[symbols[left]] + widths[symbols[right]])

    specials = {added["content"]: added["id"] for added in spec["added_tokens"]}
    to_bytes = {ord(letter): byte for byte, letter in enumerate(alphabet)}
    spellings = {
        token_id: (
            token.translate(to_bytes).encode("latin-1")
            if spec["decoder"]
            else token.encode()
        )
        for token, token_id in model["vocab"].items()
        if token not in specials
    } | {token_id: special.encode() for special, token_id in specials.items()}
    return Vocabulary(
        merges=np.array(merges, np.int32).reshape(-1, 2),
        ids=np.array([model["vocab"][token] for token in tokens], np.int32),
        widths=np.array(widths, np.int32),
        marks_word_ends=bool(suffix),
        specials=specials,
        normalizer=_build_normalizer(spec),
        splitter=compile_pattern(_get_split_pattern(spec)),
        ascii_splitter=compile_pattern(_get_split_pattern(spec), last=0x7F),
        spellings=pa.array(
            [spellings.get(token_id) for token_id in range(max(spellings) + 1)],
            pa.binary(),
        ),
        separator=b"" if spec["decoder"] else b" ",
    )


def compile_pattern(pattern: str, last: int = sys.maxunicode) -> re.Pattern:
    """Compile a tokenizer's pattern with its character classes spelt out as the library understands them.

    Regular expression engines follow different Unicode versions, and so disagree on what a letter is.

    Args:
        last: The highest code point that the pattern will meet.
    """
    named = r"\\p\{\w+\}|\\s"

    def spell_out(match: re.Match) -> str:
        members = re.sub(
            named, lambda name: _char_class_ranges(name[0], last), match[0]
        )
        return members if match[0].startswith("[") else f"[{members}]"

    return re.compile(
        re.sub(rf"\[[^\]]*\]|{named}", spell_out, pattern.replace(r"\S", r"[^\s]"))
    )


@cache
def _char_class_ranges(name: str, last: int) -> str:
    mark_others = normalizers.Replace(Regex(f"[^{name}]+"), "\0")
    starts = (
        start
        for start in range(0, last + 1, _CODE_POINT_BATCH_SIZE)
        if start not in _SURROGATES
    )
    stretches = (
        "".join(map(chr, range(start, min(start + _CODE_POINT_BATCH_SIZE, last + 1))))
        for start in starts
    )
    runs = "".join(map(mark_others.normalize_str, stretches)).split("\0")
    return "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in runs if run)


def _build_normalizer(spec: dict) -> normalizers.Normalizer | None:
    """The file's normalizer, from a tokenizer with an empty model, so that no second vocabulary is built."""
    bare = {
        "normalizer": spec["normalizer"],
        "model": {"type": "BPE", "vocab": {}, "merges": []},
    }
    return Tokenizer.from_str(json.dumps(bare)).normalizer


def _build_byte_alphabet() -> list[str]:
    """The character that stands for each byte: itself if visible, else the next one from U+0100 on."""
    stand_ins = iter(range(0x100, 0x200))
    return [
        chr(byte if chr(byte).isprintable() and byte != 0x20 else next(stand_ins))
        for byte in range(256)
    ]


def _get_split_pattern(spec: dict) -> str:
    match spec["pre_tokenizer"]:
        case {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}:
            return BYTE_LEVEL_PATTERN
        case {
            "pretokenizers": [
                {
                    "type": "Split",
                    "pattern": {"Regex": pattern},
                    "behavior": "Removed",
                    "invert": True,
                },
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]
        } if " " not in pattern and not compile_pattern(pattern).search(" "):
            return pattern
    raise ValueError(
        "The pre-tokenizer must be the byte-level one, alone or after a split that drops white space."
    )


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    normalizer = spec["normalizer"] or {"normalizers": []}
    if model["type"] != "BPE" or any(
        map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    ):
        raise ValueError("The model must be plain BPE.")
    if not all(
        step in _LOCAL_NORMALIZERS
        for step in normalizer.get("normalizers", [normalizer])
    ):
        raise ValueError(
            "The normalizer may only compose, decompose, lower the case and collapse white space."
        )
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        raise ValueError("The decoder must be the byte-level one, or none.")
    for added in spec["added_tokens"]:
        if " " in added["content"] or any(
            map(added.get, ("single_word", "lstrip", "rstrip", "normalized"))
        ):
            raise ValueError(
                f"The added token {added['content']!r} must be a plain string without spaces."
            )
