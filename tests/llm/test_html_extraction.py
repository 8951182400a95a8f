"""Test main text extraction against the articles used to build the HTML pages."""

import html
import random
import re
from collections import defaultdict
from functools import cache

import pytest

from tests.llm.corpus import generate_text, sample, with_conflicting_columns
from tests.support import make_df, values
from wanderscore.llm.alignment import find_lcs_indices
from wanderscore.llm.html_extraction import extract_main_text
from wanderscore.llm.html_lines import parse_html_lines
from wanderscore.llm.queries import page_main_texts


def extract_texts(spark, pages: list[tuple]) -> list[tuple]:
    pages_df = with_conflicting_columns(
        make_df(spark, "page_id long, url string, html string", pages)
    )
    return values(extract_main_text(pages_df), "page_id", "text")


def article(seed: int) -> list[str]:
    return [generate_text(10 * seed + part, 11) for part in range(3)]


def make_non_semantic_page(section: str, blocks: list[str]) -> str:
    """Build a page with no semantic markup to distinguish the article from boilerplate."""
    lines = [
        "Home",
        f"All about {section}",
        blocks[0],
        "Buy now",
        *blocks[1:],
        "Home",
        "Imprint",
    ]
    return "".join(f"<div>{line}</div>" for line in lines)


def test_extracts_articles_from_sample_pages(spark, medium_data):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            r"</?(?:p|h1)>", re.search("<article>(.*)</article>", page)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = sample(medium_data, "pages")
    expected = [
        (page["page_id"], page["url"], extract_article_text(page["html"]))
        for page in pages
    ]
    actual = values(
        page_main_texts(spark, medium_data), "page_id", "url", "text", "n_chars"
    )
    assert actual == sorted((*row, len(row[2])) for row in expected)


def test_diffing_removes_boilerplate_without_semantic_markup(spark):
    pages = [
        (
            n,
            f"https://{section}.test/{n:03d}?from=feed",
            make_non_semantic_page(section, article(n)),
        )
        for n, section in enumerate(["cats"] * 200 + ["dogs"] * 2)
    ]
    # Add duplicate articles: one with a different query string and one at an adjacent path.
    pages += [
        (5, "http://CATS.test/005#top", pages[5][2]),
        (7, "x://cats.test/007/", pages[7][2]),
    ]
    assert extract_texts(spark, pages) == sorted(
        (n, "\n\n".join(article(n))) for n, _, _ in pages
    )


def test_diffing_removes_non_semantic_menus_with_varying_entries(spark):
    def make_page(n: int) -> str:
        menu = "".join(
            f"<li><a href=/><b>story {n}-{entry}</b></a> " for entry in range(40)
        )
        title, middle, last = article(n)
        body = f"<h1><a>{title}</a></h1><div><a>See</a> {middle}</div><a name=end><div>{last}</div>"
        return f"<ul>{menu}</ul>{body}"

    pages = [(n, f"http://a.test/{n}", make_page(n)) for n in range(4)]
    expected = [(n, "{}\n\nSee {}\n\n{}".format(*article(n))) for n in range(4)]
    assert extract_texts(spark, pages) == expected


def test_keeps_article_paragraphs_and_removes_embedded_widgets(spark):
    page = "<p>Outside</p><article><p>Quoted by all</p><div>Share this</div><p>{}</p></article>"
    pages = [
        (n, f"http://a.test/{n}", page.format(generate_text(n, 9))) for n in range(3)
    ]
    assert extract_texts(spark, pages) == [
        (n, f"Quoted by all\n\n{generate_text(n, 9)}") for n in range(3)
    ]


@pytest.mark.parametrize("n_pages", [2, 5])
def test_removes_large_template_around_short_article(spark, n_pages):
    template = [f"<div>{generate_text(1000 + n, 11)}</div>" for n in range(100)]
    pages = [
        (
            n,
            f"http://a.test/{n}",
            "".join([*template[:60], f"<div>Note {n}</div>", *template[60:]]),
        )
        for n in range(n_pages)
    ]
    assert extract_texts(spark, pages) == [(n, f"Note {n}") for n in range(n_pages)]


def test_near_duplicates_keep_article_and_are_diffed_against_distinct_pages(spark):
    def make_blocks(n: int) -> list[str]:
        return [
            " ".join(generate_text(n if n in (0, 9) else 1, 60).split()),
            f"Seen {n} times",
        ]

    pages = [
        (n, f"http://a.test/{n}", make_non_semantic_page("cats", make_blocks(n)))
        for n in range(10)
    ]
    assert extract_texts(spark, pages) == [
        (n, "\n\n".join(make_blocks(n))) for n in range(10)
    ]


def test_generated_sites_match_reference_boilerplate_removal(spark, source):
    rng, sites = random.Random(11), defaultdict(dict)
    for n in range(300):
        host, section = (
            f"site{min(rng.randrange(30), rng.randrange(30))}.test",
            rng.choice("abc"),
        )
        template = [
            f"{scope} line {line}" for line in range(6) for scope in (host, section)
        ]
        lines = [line for line in template if rng.random() < 0.9]
        for block in article(n):
            lines.insert(rng.randint(0, len(lines)), block)
        sites[host][f"/{section}/{n}"] = lines

    pages, expected = [], []
    for host, site in sites.items():
        paths = sorted(site)
        for index, path in enumerate(paths):
            neighbors = [
                site[p] for p in paths[max(index - 1, 0) : index + 2] if p != path
            ]
            # Template lines keep their order, so every shared line is in the common subsequence.
            content = [
                line
                for line in site[path]
                if not neighbors or any(line not in neighbor for neighbor in neighbors)
            ]
            url = f"http://{host}{path}"
            pages.append((index, url, "".join(f"<p>{line}</p>" for line in site[path])))
            expected.append((url, "\n\n".join(content)))
    pages_df = make_df(spark, "page_id long, url string, html string", pages)
    pages_df.write.parquet(f"{source}/pages.parquet")
    assert values(page_main_texts(spark, source), "url", "text") == sorted(expected)


ARTICLE_HTML = "<h1>Title</h1><p>The story, which goes on for a while.</p>"
REPLY_HTML = "<article><p>A made-up reply, which happens to be longer than the story is.</p></article>"


@pytest.mark.parametrize(
    "story", [ARTICLE_HTML, ARTICLE_HTML.replace("h1", "h2")], ids=["h1", "h2"]
)
@pytest.mark.parametrize(
    "page",
    [
        "<article class='post tag-cookies'>{}</article>",
        "<article class='post comments-open'>{}</article>",
        "<div class='post tag-cookies'>{}</div><div class=site-footer>Imprint</div>",
        "<div class=layout-sidebar-right><article>{}</article><div class=sidebar>More</div></div>",
        "<form id=aspnetForm><nav>Home</nav><article>{}</article></form>",
        "<form id=aspnetForm><div>{}</div><div class=ad>Buy</div></form>",
        f"<article>{{}}</article><section>{REPLY_HTML * 3}</section>",
        f"<main><article>{{}}<section>{REPLY_HTML}</section></article></main>",
        f"<div>{{}}</div><ol class=comment-list><li>{REPLY_HTML}</ol>",
    ],
)
def test_extracts_article_without_replies_from_common_layouts(page, story):
    lines = [line.text for line in parse_html_lines(page.format(story))]
    assert lines == ["Title", "The story, which goes on for a while."]


def test_teaser_does_not_replace_non_semantic_article():
    teaser = "<article><p>Read on</p></article>"
    assert parse_html_lines(f"<div>{ARTICLE_HTML}</div>{teaser}") == parse_html_lines(
        ARTICLE_HTML
    )
    # With no title to identify the main article, both candidates are passed on to page diffing.
    lines = parse_html_lines(f"{teaser}<div>The story, without a title.</div>")
    assert [line.is_marked_prose for line in lines] == [False, False]


def test_handles_edge_case_pages(spark):
    def make_large_page(seed: int) -> str:
        return "".join(f"<p>menu {n}<p>{seed}-{n}" for n in range(20_000))

    pages = [
        (None, "http://alone.test/", "<p>Home<p>alone"),
        (1, None, "<p>Home<p>one"),
        (2, "no address", "<p>Home<p>two"),
        (3, "http://a.test/3", None),
        (4, "http://a.test/4", ""),
        (5, "http://a.test/5", "plain"),
        (5, "http://a.test/5", "plain"),
        (6, "http://huge.test/6", make_large_page(6)),
        (6, "http://huge.test/7", make_large_page(7)),
    ]
    expected = ["Home\n\nalone", "Home\n\none", "Home\n\ntwo", "", "", "plain", "plain"]
    expected += ["\n\n".join(f"{seed}-{n}" for n in range(20_000)) for seed in (6, 7)]
    assert extract_texts(spark, pages) == [
        (page[0], text) for page, text in zip(pages, expected)
    ]


@pytest.mark.parametrize(
    ("page", "lines"),
    [
        ("<p>a &amp;lt; <b>b</b>c&#x1F600;<br>\n d<p>e", ["a &lt; bc😀 d", "e"]),
        (
            "<title>t</title><script>x='</p>'</script><!-- <p>c --><style>p{}</style>a",
            ["a"],
        ),
        (
            "<header>h</header><nav><li>m<li>n</nav>a<aside>s</aside><form>f</form>",
            ["a"],
        ),
        (
            "<div class='x cookie-bar'>c</div><p class=ad>b<p class=shadow>a<p role=banner>",
            ["a"],
        ),
        (
            "<div id=comments><article>c</article></div><div class=has-sidebar>a</div>",
            ["a"],
        ),
        (
            "o<article><header><h1 id=on-ads>t</h1></header>a<footer>f</article>",
            ["t", "a"],
        ),
        ("<form><main>a <span class=ad>b</span> c</main>d</form>", ["a c"]),
        ("</div></p>a<![odd[ x ]]> < b" + "<i>" * 50_000, ["a < b"]),
        ("a &amp b<div cla" + "<a " * 50_000, ["a & b"]),
        ("&#" + "9" * 5000 + "; R&D", ["\ufffd R&D"]),
    ],
    ids=lambda value: str(value)[:20],
)
def test_parses_html_into_lines(page, lines):
    assert [line.text for line in parse_html_lines(page)] == lines


def test_alignment_is_longest_common_subsequence():
    @cache
    def lcs_length(left: tuple, right: tuple) -> int:
        if not left or not right:
            return 0
        if left[0] == right[0]:
            return 1 + lcs_length(left[1:], right[1:])
        return max(lcs_length(left[1:], right), lcs_length(left, right[1:]))

    rng = random.Random(7)
    for _ in range(500):
        left, right = (
            tuple(rng.choices(range(6), k=rng.randint(0, 14))) for _ in range(2)
        )
        indices, right_iter = find_lcs_indices(left, right), iter(right)
        assert len(set(indices)) == lcs_length(left, right)
        assert all(left[index] in right_iter for index in indices)
