"""Synthetic training pages with ground-truth main text labels.

Crawled pages can only be labelled if their markup identifies their sections. Synthetic pages add layouts that the crawl
may lack: sections identified only by class, sections with no semantic markup, articles containing ads, forms and
comments, and pages wrapped in a single form.
"""

import random
import string
from collections.abc import Iterator

from closebell.llm.pages.blocks import ROLE_WORDS, Block, parse_blocks

# Prefix that marks each main text block. It is stripped after parsing.
_MARKER = "\N{PILCROW SIGN}"

# Typical boilerplate text for each role.
_STOCK_PHRASES = {
    "menu": ("Home", "About us", "Contact", "News", "Log in", "Next page"),
    "header": ("Skip to content", "Welcome to our site", "Sign in"),
    "footer": ("&copy; 2020 All rights reserved.", "Privacy policy", "Terms of use"),
    "sidebar": ("Related articles", "Most read", "Share this", "Follow us"),
    "notice": (
        "We use cookies to improve your experience.",
        "Subscribe to our newsletter",
        "Accept all",
    ),
    "advert": ("Advertisement", "Sponsored", "Buy now and save!"),
    "comments": ("Leave a reply", "3 comments", "Reply"),
    "form": ("Search", "Your email address", "Submit"),
    "hidden": ("Loading",),
}

# Semantic tags that imply a role without needing a class.
_ROLE_TAGS = {
    "content": ("article", "article", "main"),
    "menu": ("nav", "nav", "menu"),
    "header": ("header",),
    "footer": ("footer",),
    "sidebar": ("aside",),
    "notice": ("dialog",),
    "form": ("form", "form", "button", "label", "select"),
}

# Nested tag paths that wrap an article's text blocks.
_TEXT_TAG_PATHS = (
    *["p"] * 14,
    "h2",
    "h2",
    "h3",
    "h4",
    "h5",
    "h6",
    "div",
    "section p",
    "div p",
    "ul li",
    "ul li",
    "ol li",
    "pre",
    "blockquote",
    "blockquote p",
    "table tbody tr td",
    "table thead tr th",
    "table tr td",
    "table tfoot tr td",
    "table caption",
    "dl dt",
    "dl dd",
    "figure figcaption",
    "details summary",
    "hgroup h2",
    "center",
    "address",
)


def generate_synthetic_pages(
    n_pages: int, seed: int = 0
) -> Iterator[tuple[list[Block], list[bool]]]:
    """Yield the blocks and labels of each synthetic page, where True marks main text."""
    generator = _PageGenerator(seed)
    for _ in range(n_pages):
        blocks = parse_blocks(generator.page())
        unmarked_blocks = [
            block._replace(text=block.text.removeprefix(_MARKER)) for block in blocks
        ]
        yield unmarked_blocks, [block.text.startswith(_MARKER) for block in blocks]


class _PageGenerator(random.Random):
    """Generates HTML pages of random words.

    ``naming`` controls how the current page identifies its sections: by tag, by class or not at all.
    """

    def __init__(self, seed: int):
        super().__init__(seed)
        self.words = [
            "".join(self.choices(string.ascii_lowercase, k=self.randint(4, 9)))
            for _ in range(2000)
        ]
        self.naming, self.is_one_form = "tags", False

    def page(self) -> str:
        self.naming = self.choices(("tags", "classes", "none"), (5, 4, 1))[0]
        self.is_one_form = self.random() < 0.12
        before = self._some(
            header=0.6,
            notice=0.3,
            menu=0.8,
            form=0.2,
            advert=0.4,
            sidebar=0.2,
            hidden=0.1,
        )
        after = self._some(
            advert=0.2,
            comments=0.4,
            form=0.2,
            sidebar=0.5,
            menu=0.2,
            footer=0.8,
            notice=0.2,
        )
        if self.random() < 0.12:
            before = after = []
        splits = self.randint(0, len(before)), self.randint(0, len(after))
        content = "".join([*before[splits[0] :], self._article(), *after[: splits[1]]])
        content = (
            self._part("content", content)
            if self.random() < 0.25 and splits[0]
            else self._wrapped(content)
        )
        page = self._wrapped(
            "".join([*before[: splits[0]], content, *after[splits[1] :]])
        )
        if self.is_one_form:
            page = f'<form id="{self.choice(("form1", "pageForm", "mainForm", ""))}">{page}</form>'
        return f"<html><body>{page}</body></html>" if self.random() < 0.85 else page

    def _some(self, **probabilities: float) -> list[str]:
        return [
            self._furniture(role)
            for role, probability in probabilities.items()
            if self.random() < probability
        ]

    def _article(self) -> str:
        has_role_markup = self.naming != "none"
        title = self._nest("h1", _MARKER + self._prose(1, 12))
        fragments = [
            (
                self._part("header", title)
                if self.naming == "tags" and self.random() < 0.2
                else title
            )
        ]
        fragments = fragments[: self.random() < 0.8]
        for _ in range(self.choice((1, 1, 2, 3, 5, 8, 12, 24))):
            text = (
                self._prose(1, 12)
                if has_role_markup and self.random() < 0.3
                else self._prose(12, 90)
            )
            if self.random() < 0.15:
                text += f" {self._link()} {self._prose(2, 9)}"
            fragments.append(self._nest(self.choice(_TEXT_TAG_PATHS), _MARKER + text))
            if has_role_markup and self.random() < 0.12:
                fragments.append(
                    self._furniture(
                        self.choice(sorted(_STOCK_PHRASES.keys() - {"header"}))
                    )
                )
        if not self.is_one_form and self.random() < 0.25:
            form_html = self._nest(
                self.choice(("form", "form p", "form p", "form div", "form h3")),
                self._prose(3, 40),
            )
            fragments.insert(self.randint(0, len(fragments)), form_html)
        body = "".join(fragments)
        return (
            self._wrapped(body)
            if self.naming == "classes" and self.random() < 0.3
            else self._part("content", body)
        )

    def _furniture(self, role: str) -> str:
        def sample_phrase() -> str:
            return self.choice(_STOCK_PHRASES[role])

        if role == "form" and self.is_one_form:
            return self._nest(
                self.choice(("button", "label", "select")), sample_phrase()
            )
        if role == "menu" or self.random() < (0.8 if self.naming == "none" else 0.2):
            links = [
                self._link(sample_phrase() if self.random() < 0.4 else "")
                for _ in range(self.randint(1, 7))
            ]
            list_html = self._nest("ul", "".join(f"<li>{link}" for link in links))
            return self._part(
                role, list_html if self.random() < 0.7 else " | ".join(links)
            )
        if self.naming == "none":
            return self._part(role, f"{sample_phrase()} {self._link()}")
        texts = [
            self.choice((sample_phrase(), self._prose(2, 20), self._prose(15, 90)))
            for _ in range(self.randint(1, 3))
        ]
        tag_paths = (
            "",
            "",
            "p",
            "p",
            "div",
            "h1",
            "h3",
            "ul li",
            "blockquote",
            *["article p"] * (role != "header"),
        )
        return self._part(
            role, "".join(self._nest(self.choice(tag_paths), text) for text in texts)
        )

    def _part(self, role: str, inner_html: str) -> str:
        if self.naming == "none":
            return f"<div{self._any_name()}>{inner_html}</div>"
        if self.naming == "tags" and role in _ROLE_TAGS and self.random() < 0.85:
            tag = self.choice(_ROLE_TAGS[role])
            return f"<{tag}{self._any_name()}>{inner_html}</{tag}>"
        class_name = self.choice(ROLE_WORDS[role].split())
        if role != "hidden" and self.random() < 0.4:
            class_name += "-" + self.choice(
                (self.choice(self.words), self.choice(ROLE_WORDS["content"].split()))
            )
        tag = self.choice(("div", "div", "div", "section"))
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _wrapped(self, inner_html: str) -> str:
        return (
            f"<div{self._any_name()}>{inner_html}</div>"
            if self.random() < 0.4
            else inner_html
        )

    def _any_name(self) -> str:
        return f' class="{self.choice(self.words)}"' if self.random() < 0.4 else ""

    def _link(self, text: str = "") -> str:
        return f'<a href="/">{text or self._prose(1, 4)}</a>'

    def _prose(self, min_words: int, max_words: int) -> str:
        vocabulary = self.words if self.random() < 0.9 else self.sample(self.words, 2)
        return " ".join(
            self.choices(vocabulary, k=self.randint(min_words, max_words))
        ) + self.choice((".", ".", ".", ""))

    @staticmethod
    def _nest(tag_path: str, inner_html: str) -> str:
        for tag in reversed(tag_path.split()):
            inner_html = f"<{tag}>{inner_html}</{tag}>"
        return inner_html
