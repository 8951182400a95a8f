"""Parse a page's HTML into lines of text, one per block."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple
from zlib import crc32

from wanderscore.llm.html_regions import (
    PROSE_TAGS,
    BoilerplateLikelihood,
    Region,
    select_content_regions,
)

_BLOCK_TAGS = PROSE_TAGS | set(
    """address article aside body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr html li main menu nav ol section summary table tbody td
    tfoot th thead tr ul""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = set("li dd dt tr td th".split())

# HTMLParser fails on unknown marked sections and on character references with thousands of digits.
_UNPARSABLE_PATTERN = re.compile(r"(<!)\[|&#[0-9]{100,};?")


class Line(NamedTuple):
    """A block's text, and whether it is marked up as an article paragraph or heading.

    A link-only line outside the article also has a ``slot``: an identifier for its DOM path, which
    stays stable when a site rotates its menu entries.
    """

    text: str
    is_marked_prose: bool
    slot: str | None


def parse_html_lines(html: str) -> list[Line]:
    """Return a page's visible blocks in order, excluding those marked up as boilerplate.

    Boilerplate covers menus, page headers, footers, sidebars, forms, elements named as ads, notices
    or comments, and the content around an unambiguously marked article (see ``html_regions``).
    Character references are decoded and whitespace is collapsed. Unclosed tags are tolerated.
    """
    parser = _BlockParser()
    # Don't call close(), so an unterminated tag or comment is dropped, as in a browser.
    parser.feed(_UNPARSABLE_PATTERN.sub(_replace_unparsable, html) + " ")
    parser.end_line()

    article_regions, content_regions = select_content_regions(
        parser.page, list(parser.regions)
    )
    blocks = (
        [fragment for fragment in block if fragment[1].region in content_regions]
        for block in parser.blocks
    )
    return [
        line
        for fragments in blocks
        if fragments and (line := _build_line(fragments, article_regions)).text
    ]


def _build_line(
    fragments: list[tuple[str, _Element]], article_regions: set[Region]
) -> Line:
    _, block, region, path_hash, _ = fragments[-1][1]
    is_menu_entry = (
        block not in PROSE_TAGS
        and region not in article_regions
        and all(element.is_link or data.isspace() for data, element in fragments)
    )
    text = " ".join("".join([data for data, _ in fragments]).split())
    slot = f"\nlinks at {path_hash}" if is_menu_entry else None
    return Line(text, region in article_regions and block in PROSE_TAGS, slot)


def _replace_unparsable(found: re.Match) -> str:
    """Return a comment opener or the replacement character, matching browser behaviour."""
    return "<! [" if found[1] else "\N{REPLACEMENT CHARACTER}"


class _Element(NamedTuple):
    tag: str
    block: str
    region: Region
    path_hash: int
    is_link: bool


class _BlockParser(HTMLParser):
    """Collects each block's text fragments with their enclosing elements and regions."""

    def __init__(self) -> None:
        super().__init__()
        self.page = Region()
        self.regions: dict[Region, None] = {}
        self.blocks: list[list[tuple[str, _Element]]] = [[]]
        self._open = [_Element("", "", self.page, 0, False)]
        self._n_open: Counter[str] = Counter()
        self._under_title: Region | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
            block = self._open[-1].block
            if block == "p" or (block == tag and tag in _IMPLICITLY_CLOSED_TAGS):
                self.handle_endtag(block)
        if tag == "br":
            self.handle_data(" ")
        if tag not in _VOID_TAGS:
            parent = self._open[-1]
            block = tag if tag in _BLOCK_TAGS else parent.block
            path_hash = crc32(tag.encode(), parent.path_hash)
            region = parent.region.enter(tag, dict(attrs), path_hash)
            # An unclosed <a> must not turn subsequent blocks into links.
            is_link = tag == "a" or (parent.is_link and tag not in _BLOCK_TAGS)
            self._open.append(_Element(tag, block, region, path_hash, is_link))
            self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        target_depth = self._n_open[tag] - 1
        while self._n_open[tag] > max(target_depth, 0):
            self._n_open[self._open.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        region = element.region
        if region.doubt >= BoilerplateLikelihood.CERTAIN:
            return
        self.blocks[-1].append((data, element))
        if not (size := len(data.strip())):
            return
        self.regions[region] = None
        region.size += size
        if element.block == "h1":
            region.has_title, self._under_title = True, region
        elif region is self._under_title and element.block in PROSE_TAGS:
            region.story_size += size
        else:
            self._under_title = None

    def end_line(self) -> None:
        if self.blocks[-1]:
            self.blocks.append([])
