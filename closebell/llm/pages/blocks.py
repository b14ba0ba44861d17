"""Parse HTML, including malformed HTML, into leaf text blocks and encode each block as a feature vector.

A block's *path* is a bitmask describing its ancestor elements. It has one bit per known tag, one per role inferred from
a class, id or role attribute, and a few hashed bits for all other words in those attributes.
"""

import html
import re
import zlib
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from closebell.llm import ragged
from closebell.llm.words import Words

# Elements that begin a new block.
BLOCK_TAGS = """
    address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html label legend li main menu nav ol option p pre section select
    summary table tbody td tfoot th thead tr ul
    """.split()

# Void elements, and elements whose content (raw text or nestable markup) is never rendered as text.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = "script style title textarea noscript iframe".split()
EMBEDDING_TAGS = "template svg object canvas audio video".split()

# Maps elements with an optional end tag to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "option": {"option"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "p": set(BLOCK_TAGS) - {"button", "label", "select"},
}

# Keywords in class, id and role attributes that identify a page section's role.
ROLE_WORDS = {
    "content": "article content entry main post story",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination toc toolbar",
    "header": "banner header masthead topbar",
    "footer": "colophon contentinfo copyright foot footer",
    "sidebar": "aside complementary recommended related share side sidebar social widget",
    "notice": "alert consent cookie cookies dialog gdpr modal newsletter notice popup subscribe",
    "advert": "ad ads advert advertisement adverts promo sponsor sponsored",
    "comments": "comment comments discussion replies reply respond",
    "form": "form login search signup",
    "hidden": "hidden",
}

BITS = {
    name: 1 << index
    for index, name in enumerate([*BLOCK_TAGS, *(f".{role}" for role in ROLE_WORDS)])
}

_ROLE_BITS = {
    word: BITS[f".{role}"]
    for role, words in ROLE_WORDS.items()
    for word in words.split()
}
_ANY_ROLE = sum(set(_ROLE_BITS.values()))
_HIDDEN = BITS[".hidden"]
_EXCLUDED_MASK = _HIDDEN | BITS[".advert"]

# Ancestors of a <main> element are treated as plain wrappers, regardless of their names.
_WRAPPER_MASK = _ANY_ROLE - _HIDDEN - BITS[".content"] + BITS["form"]

_PATH_BYTES = 9
_N_HASHED_BITS = 8 * _PATH_BYTES - len(BITS)
_WORD_BUCKETS = 32
N_FEATURES = 8 * _PATH_BYTES + _WORD_BUCKETS + 4

_MARKUP = re.compile(
    r"""<(?:
        (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?  # a tag and its attributes
        | !-- (?: -?> | .*?(?:-->|\Z) )                                                    # a comment
        | [!?/] [^>]*+ >?                                                                  # a declaration
    )""",
    re.DOTALL | re.VERBOSE,
)
_NON_RENDERED_TAG_PATTERNS = {
    tag: re.compile(rf"<({slash}){tag}(?![\w-])[^>]*>?", re.IGNORECASE)
    for slash, tags in (("/", RAW_TEXT_TAGS), ("/?", EMBEDDING_TAGS))
    for tag in tags
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(
    r"(?<![\w-])(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.IGNORECASE
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STATE_NAME = re.compile(
    r"^(?:has|with|no|tag|category)[-_]|[-_](?:open|closed|enabled|disabled)$"
)
_SPACES = re.compile(r"[\x20\x09-\x0D]+")
_OVERLONG_NUMBER = re.compile(r"&#0*(\d{1,8})\d*")


class Block(NamedTuple):
    """A span of text with no nested block elements."""

    text: str
    path: int
    link_share: float


def parse_blocks(page: str) -> list[Block]:
    """Parse a page into ordered blocks, decoding character references and collapsing and trimming ASCII whitespace.

    Hidden inline elements and inline ads are excluded from the block text.
    """
    parser, position = _BlockParser(), 0
    while match := _MARKUP.search(page, position):
        parser.add_text(page[position : match.start()])
        position = match.end()
        is_end_tag, tag, attributes = match.groups("")
        tag = tag.lower()
        if tag in _NON_RENDERED_TAG_PATTERNS:
            if not is_end_tag and not attributes.endswith("/"):
                position = _find_non_rendered_end(page, tag, position)
        elif not (bits := _tag_bits(tag)):
            parser.pass_inline(tag, attributes, bool(is_end_tag))
        elif is_end_tag:
            parser.leave(tag)
        else:
            parser.enter(
                tag,
                bits if tag in ("html", "body") else bits | _attribute_bits(attributes),
            )
    parser.add_text(page[position:])
    parser.end_block()
    return parser.blocks


def block_vectors(blocks: list[Block]) -> np.ndarray:
    """Build each block's features: path bits, hashed term frequencies, length, link density and final punctuation."""
    paths = np.frombuffer(
        b"".join(block.path.to_bytes(_PATH_BYTES, "little") for block in blocks),
        np.uint8,
    )
    words = Words(
        pc.ascii_lower(pa.array([block.text for block in blocks], pa.large_string()))
    )
    buckets = ragged.hash_to_bucket(words.hashes(), _WORD_BUCKETS)
    columns = [
        np.unpackbits(paths, bitorder="little").reshape(len(blocks), 8 * _PATH_BYTES),
        ragged.histograms(words.owners, buckets, len(blocks), _WORD_BUCKETS),
        np.minimum(np.log1p(words.counts) / 4, 1.5),
        words.counts < 4,
        [block.link_share for block in blocks],
        np.isin(words.data[words.bounds[1:] - 1], list(b".!?")),
    ]
    return np.column_stack([np.asarray(column, np.float32) for column in columns])


class _BlockParser:
    """Accumulates page text into blocks and tracks the open block elements, tolerating missing end tags."""

    def __init__(self):
        self.blocks, self.leaves = [], []
        self.stack, self.n_open = [("", 0)], Counter()
        self.in_link, self.link_chars = False, 0
        self.muting_tag, self.muting_depth = "", 0

    def add_text(self, text: str) -> None:
        if text and not self.muting_depth:
            self.leaves.append(
                html.unescape(_OVERLONG_NUMBER.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self.link_chars += self.in_link * len(self.leaves[-1])

    def pass_inline(self, tag: str, attributes: str, is_end_tag: bool) -> None:
        if tag == "br":
            self.add_text(" ")
        elif tag == "a":
            self.in_link = not is_end_tag and "href" in attributes.lower()
        if tag in VOID_TAGS or attributes.endswith("/"):
            return
        if self.muting_depth:
            self.muting_depth += (tag == self.muting_tag) * (-1 if is_end_tag else 1)
        elif not is_end_tag and _attribute_bits(attributes) & _EXCLUDED_MASK:
            self.muting_tag, self.muting_depth = tag, 1

    def enter(self, tag: str, bits: int) -> None:
        self.end_block()
        while tag in _IMPLICITLY_CLOSED_BY.get(self.stack[-1][0], ()):
            self._close()
        if tag not in VOID_TAGS:
            parent_bits = self.stack[-1][1]
            self.stack.append(
                (
                    tag,
                    (parent_bits & ~_WRAPPER_MASK if tag == "main" else parent_bits)
                    | bits,
                )
            )
            self.n_open[tag] += 1

    def leave(self, tag: str) -> None:
        self.end_block()
        self.in_link = self.in_link and tag.startswith("h")
        while self.n_open[tag] and self._close() != tag:
            pass

    def end_block(self) -> None:
        raw_text = "".join(self.leaves)
        text = (
            _SPACES.sub(" ", raw_text)
            if "  " in raw_text or not raw_text.isprintable()
            else raw_text
        ).strip(" ")
        if text.strip():
            self.blocks.append(
                Block(text, self.stack[-1][1], self.link_chars / len(raw_text))
            )
        self.leaves.clear()
        self.link_chars = self.muting_depth = 0

    def _close(self) -> str:
        tag, _ = self.stack.pop()
        self.n_open[tag] -= 1
        return tag


def _find_non_rendered_end(page: str, tag: str, position: int) -> int:
    """Return the end offset of the element whose start tag ends at ``position``."""
    depth = 1
    for match in _NON_RENDERED_TAG_PATTERNS[tag].finditer(page, position):
        depth += -1 if match[1] else not match[0].endswith("/>")
        if not depth:
            return match.end()
    return len(page)


def _tag_bits(tag: str) -> int:
    """Return a tag's path bits, or 0 for an inline element.

    A custom element whose name implies a role, such as ``cookie-banner``, is treated as a ``div`` with that role.
    """
    if "-" in tag and (name_bits := _name_bits([tag])) & _ANY_ROLE:
        return BITS["div"] | name_bits
    return BITS.get(tag, 0)


def _attribute_bits(attributes: str) -> int:
    """Return the path bits for an element's class, id, role and visibility.

    A class must be exactly ``hidden`` to mark the element as hidden, so ``overflow-hidden`` does not count.
    """
    if not attributes:
        return 0
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    classes = values.get("class", "").split()
    is_hidden = (
        "hidden" in values
        or "hidden" in classes
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(values.get("style", "")) is not None
    )
    return (
        _name_bits([*classes, values.get("id"), values.get("role")]) & ~_HIDDEN
        | _HIDDEN * is_hidden
    )


def _name_bits(names: list[str | None]) -> int:
    """Map the words in ``names`` to path bits, skipping state names such as ``has-sidebar`` or ``comments-open``."""
    bits = 0
    for name in names:
        if name and not _STATE_NAME.search(name):
            for word in map(str.lower, _NAME_WORD.findall(name)):
                bits |= (
                    _ROLE_BITS.get(word)
                    or 1 << len(BITS) + zlib.crc32(word.encode()) % _N_HASHED_BITS
                )
    return bits
