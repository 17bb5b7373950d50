"""Parse an HTML page into text blocks and hashed element subtrees. Tolerates malformed markup."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterable
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Tag categories, and the class, id or role keywords that identify boilerplate.
_BLOCK_TAGS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption"
    " figure h1 h2 h3 h4 h5 h6 hgroup legend li main ol p pre section summary table tbody td tfoot"
    " th thead tr ul".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_SKIPPED_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
_VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)
_AD_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement sponsor sponsored".split()
)
_BOILERPLATE_KEYWORDS = _AD_KEYWORDS | frozenset(
    "alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie"
    " cookies copyright dialog footer masthead menu modal nav navbar navigation newsletter notice"
    " pagination popup promo related replies search share sharing sidebar social subscribe"
    " toolbar".split()
)

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "tr": ("td", "th", "tr"),
}
_IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), ("td", "th"))

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    r"|(script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


class Block(NamedTuple):
    text: str
    is_mostly_links: bool
    is_title: bool


@dataclass(slots=True)
class Subtree:
    """An element spanning blocks [start, end). `slot` hashes its DOM path; `digest` adds its content."""

    tag: str
    start: int
    slot: int
    digest: int
    in_article: bool = False
    is_prose: bool = False
    is_furniture: bool = False
    end: int = 0

    @property
    def blocks(self) -> range:
        return range(self.start, self.end)


class _Tag(NamedTuple):
    """Element properties parsed from a start tag."""

    signature: bytes
    is_plain: bool
    is_main: bool
    is_furniture: bool
    is_unread: bool


class Page:
    """A parsed page, with its text `blocks` in document order and its non-empty `subtrees`."""

    def __init__(self, html: str) -> None:
        self.blocks: list[Block] = []
        self.subtrees: list[Subtree] = []
        self._mains: list[Subtree] = []
        self._open = [Subtree("", 0, 0, 0)]
        self._depths: Counter[str] = Counter()
        self._text: list[str] = []
        self._linked, self._in_link = 0, False
        self._unread: list[str] = []
        parts = iter(_MARKUP.split(html))
        self._add_text(next(parts))
        for _, slash, tag, attributes, text in zip(*[parts] * 5):
            if slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            if text and not self._unread:
                self._add_text(text)
        self._close_through("")

    def main_text(self, template_digests: Container[int] = ()) -> str:
        """Extract the main text, excluding boilerplate and subtrees listed in `template_digests`.

        Without an article or main element, fall back to all remaining blocks except link lists.
        """
        remaining = set(range(len(self.blocks)))
        title_indices = {i for i in remaining if self.blocks[i].is_title}
        articles = [subtree for subtree in self.subtrees if subtree.tag == "article"]
        for subtree in self.subtrees:
            if subtree.digest in template_digests or (
                subtree.is_furniture and not self._wraps_content(subtree, title_indices)
            ):
                remaining.difference_update(subtree.blocks)
        titled_articles = [
            article
            for article in articles
            if not title_indices.isdisjoint(article.blocks)
        ]
        for roots in (titled_articles, articles, self._mains):
            content_indices = remaining.intersection(
                i for root in roots for i in root.blocks
            )
            is_teaser = roots is articles and 4 * self._length(
                content_indices
            ) < self._length(remaining)
            if content_indices and not is_teaser:
                preceding_titles = sorted(
                    title_indices.intersection(remaining, range(min(content_indices)))
                )
                remaining = (
                    content_indices
                    if content_indices & title_indices
                    else content_indices.union(preceding_titles[-1:])
                )
                break
        else:
            remaining = {
                i
                for i in remaining
                if i in title_indices or not self.blocks[i].is_mostly_links
            }
        return "\n".join(self.blocks[i].text for i in sorted(remaining))

    def _length(self, block_indices: Iterable[int]) -> int:
        return sum(len(self.blocks[i].text) for i in block_indices)

    def _wraps_content(self, subtree: Subtree, title_indices: set[int]) -> bool:
        """Return whether apparent boilerplate wraps the main content, e.g. a page-wide form."""
        if any(
            main.blocks and main.start in subtree.blocks for main in self._mains[:1]
        ):
            return subtree.end >= self._mains[0].end
        has_title = (
            not title_indices.isdisjoint(subtree.blocks) and len(subtree.blocks) > 1
        )
        return has_title and 2 * self._length(subtree.blocks) > self._length(
            range(len(self.blocks))
        )

    def _add_text(self, text: str) -> None:
        self._text.append(
            unescape(_OVERLONG_REFERENCE.sub("�", text)) if "&" in text else text
        )
        if self._in_link:
            self._linked += len(self._text[-1].strip())

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS:
            return
        if tag in ("br", "hr"):
            if not self._unread:
                self._end_block()
        elif self._unread:
            self._unread += [] if attributes.endswith("/") else [tag]
        elif tag in _BLOCK_TAGS or tag in _BOILERPLATE_TAGS or "-" in tag:
            self._open_element(tag, _parse_tag(tag, attributes))
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif _parse_tag(tag, attributes).is_unread and not attributes.endswith("/"):
            self._unread.append(tag)

    def _end_tag(self, tag: str) -> None:
        if tag in self._unread:
            while self._unread.pop() != tag:
                pass
        elif self._depths[tag]:
            self._unread.clear()
            self._close_through(tag)
        elif tag == "a":
            self._in_link = False
        elif tag == "p":
            self._end_block()

    def _open_element(self, tag: str, tag_info: _Tag) -> None:
        self._end_block()
        while self._open[-1].tag == "p" or self._open[-1].tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close_through(self._open[-1].tag)
        parent = self._open[-1]
        path_hash = xxh3_64_intdigest(tag_info.signature, parent.slot) >> 1
        element = Subtree(tag, len(self.blocks), path_hash, path_hash)
        element.in_article = parent.in_article or tag_info.is_main or tag == "article"
        element.is_prose = element.in_article and (
            tag_info.is_plain or not parent.in_article
        )
        element.is_furniture = tag_info.is_furniture and not (
            tag == "header" and parent.in_article
        )
        if tag_info.is_main:
            self._mains.append(element)
        self._open.append(element)
        self._depths[tag] += 1

    def _close_through(self, tag: str) -> None:
        self._end_block()
        while self._open:
            element = self._open.pop()
            element.end = len(self.blocks)
            self._depths[element.tag] -= 1
            if element.end > element.start and self._open:
                self.subtrees.append(element)
                self._absorb(element.digest.to_bytes(8))
            if element.tag == tag:
                return

    def _end_block(self) -> None:
        if not self._text:
            return
        if text := " ".join("".join(self._text).split()):
            self.blocks.append(
                Block(text, 2 * self._linked > len(text), self._depths["h1"] > 0)
            )
            self._absorb(text.encode())
        self._text, self._linked = [], 0

    def _absorb(self, content: bytes) -> None:
        self._open[-1].digest = xxh3_64_intdigest(content, self._open[-1].digest) >> 1


@lru_cache(maxsize=4096)
def _parse_tag(tag: str, attributes: str) -> _Tag:
    attr_values = {
        name: "".join(groups)
        for name, *groups in _ATTRIBUTE.findall(attributes.lower())
    }
    identifiers = " ".join(
        attr_values.get(name, "") for name in ("class", "id", "role")
    )
    # Ignore <body> classes, which describe the whole page and vary between pages.
    keywords = re.findall("[a-z]+", identifiers) if tag != "body" else []
    is_hidden = "hidden" in attr_values or bool(
        _HIDDEN_STYLE.search(attr_values.get("style", ""))
    )
    is_main = tag == "main" or attr_values.get("role") == "main"
    has_boilerplate_keyword = not _BOILERPLATE_KEYWORDS.isdisjoint(
        keywords
    ) or keywords[:1] == ["header"]
    return _Tag(
        signature=" ".join([tag, *keywords]).encode(),
        is_plain=not keywords,
        is_main=is_main,
        is_furniture=not is_main
        and (tag in _BOILERPLATE_TAGS or is_hidden or has_boilerplate_keyword),
        is_unread=tag != "html"
        and (
            tag in _SKIPPED_TAGS or is_hidden or not _AD_KEYWORDS.isdisjoint(keywords)
        ),
    )
