"""Select the regions of a page that may contain its main text.

Some tags always indicate boilerplate. A class name or a form is only a hint: sites wrap whole pages
in ``<form>``, and name layouts after their sidebars. ``<article>`` is not conclusive either, as
teasers and replies use it too. A page is therefore first split into *regions*, which are compared
once all their text has been parsed.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from enum import IntEnum

PROSE_TAGS = set("p h1 h2 h3 h4 h5 h6 blockquote pre".split())

# Tags that contribute no page text, followed by tags and name keywords that indicate boilerplate.
_INVISIBLE_TAGS = set(
    "script style title noscript template svg iframe textarea select button".split()
)
_BOILERPLATE_TAGS = set("nav menu aside footer dialog".split())
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"""(?<![^-_])
    (?:ads?|adverts?|advertisement|sponsored|promo|banner|nav|navbar|navigation|menu|breadcrumbs?
    |sidebar|complementary|footer|contentinfo|masthead|cookies?|consent|notice|newsletter|comments?)
    (?![^-_])""",
    re.VERBOSE | re.IGNORECASE,
)
_PAGE_MODIFIER_PATTERN = re.compile("(?:has|with|no)[-_]", re.IGNORECASE)

# An article at least this many times as long as the first is not treated as a reply to it.
_DOMINANT_SIZE_RATIO = 4


class BoilerplateLikelihood(IntEnum):
    """How strongly the markup indicates that an element is boilerplate."""

    NONE = 0
    # A form, or a name containing a boilerplate keyword, such as ``site-footer`` or ``tag-cookies``.
    SLIGHT = 1
    # A name starting with a boilerplate keyword, such as ``comments`` or ``cookie-bar``.
    STRONG = 2
    CERTAIN = 3
    HIDDEN = 4


@dataclass(eq=False)
class Region:
    """The page, a ``main``, an ``article`` or suspected boilerplate, excluding nested regions.

    ``size`` is its character count, and ``story_size`` is the character count of the paragraphs
    directly after its title.
    """

    kind: str = "page"
    doubt: BoilerplateLikelihood = BoilerplateLikelihood.NONE
    parent: Region | None = None
    path_hash: int = 0
    is_marked: bool = False
    main: Region | None = None
    size: int = 0
    story_size: int = 0
    has_title: bool = False

    def enter(
        self, tag: str, attributes: dict[str, str | None], path_hash: int
    ) -> Region:
        """Return a child element's region, or ``self`` if the element does not start a new one."""
        if (
            self.doubt == BoilerplateLikelihood.HIDDEN
            or tag in _INVISIBLE_TAGS
            or "hidden" in attributes
        ):
            return Region(tag, BoilerplateLikelihood.HIDDEN)
        if tag == "main" or attributes.get("role") == "main":
            main = Region("main", is_marked=True)
            main.main = main
            return main
        if tag in _BOILERPLATE_TAGS or (tag == "header" and not self.is_marked):
            return Region(tag, BoilerplateLikelihood.CERTAIN)
        likelihood = max(
            _boilerplate_likelihood_by_name(tag, attributes),
            (
                BoilerplateLikelihood.SLIGHT
                if tag == "form"
                else BoilerplateLikelihood.NONE
            ),
        )
        if self.doubt == BoilerplateLikelihood.CERTAIN or not (
            likelihood or tag == "article"
        ):
            return self
        is_marked = self.is_marked or tag == "article"
        return Region(
            tag, max(likelihood, self.doubt), self, path_hash, is_marked, self.main
        )


def select_content_regions(
    page: Region, regions: list[Region]
) -> tuple[set[Region], set[Region]]:
    """Return the regions marked as the article, and all regions to keep.

    ``regions`` lists the regions that contain text, in document order. Regions that are kept but
    not marked are ambiguous, and are resolved later by diffing against neighbouring pages.
    """
    main_regions = {region.main for region in regions if region.main}
    roots = main_regions or {page}
    regions = [region for region in regions if region.main or not main_regions]
    root_size = sum(root.size for root in roots)

    def is_content_candidate(region: Region) -> bool:
        is_long = region.size > root_size
        if region.doubt == BoilerplateLikelihood.STRONG:
            return region.has_title and (is_long or region.kind == "article")
        return (
            is_long
            or region.doubt == BoilerplateLikelihood.NONE
            or region.kind == "article"
        )

    candidates = [
        region
        for region in regions
        if region not in roots and is_content_candidate(region)
    ]
    articles = _select_main_articles(
        [region for region in candidates if region.kind == "article"]
    )
    if not articles:
        longest = sorted(candidates, key=lambda region: region.size)[-1:]
        return main_regions, roots | _with_ancestors(set(longest))

    enclosing = _with_ancestors(articles) - articles | roots
    article_size = sum(article.size for article in articles)
    has_title = any(article.has_title for article in articles)
    if not has_title and any(region.story_size > article_size for region in enclosing):
        return main_regions, enclosing
    if sum(region.size for region in enclosing) > article_size:
        return articles if has_title else set(), articles | enclosing
    return articles, articles | main_regions


def _select_main_articles(articles: list[Region]) -> set[Region]:
    """Return the first top-ranked article and any tied with it, excluding likely replies."""
    if not articles:
        return set()

    def rank_key(article: Region) -> tuple:
        return not article.has_title, article.doubt

    best = min(articles, key=rank_key)
    return {
        article
        for article in articles
        if rank_key(article) == rank_key(best)
        and (
            article.path_hash == best.path_hash
            or article.size >= _DOMINANT_SIZE_RATIO * best.size
        )
    }


def _with_ancestors(regions: set[Region]) -> set[Region]:
    visited = set()
    for region in regions:
        while region and region not in visited:
            visited.add(region)
            region = region.parent
    return visited


def _boilerplate_likelihood_by_name(
    tag: str, attributes: dict[str, str | None]
) -> BoilerplateLikelihood:
    if not attributes or tag in ("html", "body"):
        return BoilerplateLikelihood.NONE
    # Heading and paragraph ids are generated from their text, so they do not indicate a role.
    keys = ("class", "role") if tag in PROSE_TAGS else ("class", "role", "id")
    names = " ".join(attributes.get(key) or "" for key in keys).split()
    if tag == "article":
        # Require a full match: longer names describe topics and settings, like ``comments-open``.
        return (
            BoilerplateLikelihood.STRONG
            if any(map(_BOILERPLATE_NAME_PATTERN.fullmatch, names))
            else BoilerplateLikelihood.NONE
        )
    if any(map(_BOILERPLATE_NAME_PATTERN.match, names)):
        return BoilerplateLikelihood.STRONG
    keyword_matches = (
        _BOILERPLATE_NAME_PATTERN.search(name)
        and not _PAGE_MODIFIER_PATTERN.match(name)
        for name in names
    )
    return (
        BoilerplateLikelihood.SLIGHT
        if any(keyword_matches)
        else BoilerplateLikelihood.NONE
    )
