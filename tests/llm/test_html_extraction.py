"""Tests for HTML main-text extraction. All pages, including the malformed ones, are synthetic."""

import random
import re
from string import ascii_lowercase

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seasonlake.llm.html_extraction import extract_main_text
from seasonlake.storage.scratch import ScratchFolder
from tests.compare import collect_multiset
from tests.llm.corpus import prose, table, with_clashing_columns
from tests.llm.plain_wrapper import extract

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

# One HTML template per host. Placeholders: + is random article text, - is random text outside the
# article, @ is a token unique to the page, and [brackets] enclose fixed article text.
SITE_TEMPLATES = {
    "topic in a class": '<article class="post tag-cookies"><h2>+</h2><p>+<p>+</article><p>-',
    "sponsored article": '<nav>-</nav><article class="post sponsored"><h2>+</h2><p>+</article>',
    "header of an article": "<header>-</header><article><header><h2>+</h2></header><p>+</article>",
    "topics in ids": """<article><h1>+</h1><p>+<h2 id="related-work">[Related work]</h2><p>+
        <section id="social-impact"><p>+</section><section id="cookies"><p>+</section></article>""",
    "topics in ids of plain divs": """<div><h1>+</h1><p>+<p class=notice>+<p>+
        <div id="social-impact"><h2>+</h2><p>+</div></div><div class="cookie-bar"><p>-</div>""",
    "unclosed anchor": "<a name=top><div><h1>+</h1><p>+<p>+</div>",
    "unclosed link": "<a href=/>Home<div><h1>+</h1><p>+<p>+</div><a href=/up>Up</a>",
    "links around blocks": "<div><h1>+</h1><p>+</p><a href=/x><div class=card><p>-<p>-</div></a>",
    "body in two divs": """<div><div class=lead><p>+</div><div class=ad>-</div>
        <div class=rest><p>+<p>+<p>+</div><div class=legal><p>All rights are reserved by the owners
        of this site, for ever.</div></div>""",
    "body in wrapped divs": "<div class=a><div><p>+<p>+</div></div><div class=b><div><p>+",
    "unclosed divs": "<div><p>+<div><p>+<div><p>+<p>+<div><p>+<footer>-",
    "shared captions": """<div><h1>+</h1><p>+<h2>[Ingredients]</h2><ul><li>+<li>+</ul>
        <table><tr><th>[Time]<td>+</table><h2>More</h2><ol><li><a href=/>-</a></ol></div>""",
    "own ids": '<div id="post-@"><h1>+</h1><p id=@>+<p id=@>+<p id=@>Tell your friends!</div>',
    "own classes": '<div class="@ @"><div class="story @"><p>+<p>Tell your friends!</div></div>',
    "furniture within the article": """<article><div class=entry-header><h2>+</h2></div><p>+
        <div class=share-buttons><p>Pass it on</div><p>+<div class=ad-slot>-</div><p>+
        <div class=related-reading><h3>-</h3><p><a href=/>-</a></div>
        <div class=reader-comments><p>-</div></article>""",
    "misnamed wrapper": """<div><h1>The Site</h1></div>
        <div class=content-menu-wrap><h2>+</h2><p>+<p>+</div>""",
    "varying furniture without names": "<div>-</div><div><h1>+</h1><p>+<p>+</div><div>-</div>",
    **{
        f"depth {depth}": "<div>" * depth
        + "<aside><p>-</aside><h1>+</h1><p>+<p>Bye<footer><p>-"
        for depth in (10, 5_000)
    },
}


def render_page(template: str, rng: random.Random) -> tuple[str, str]:
    """Render one of the ``SITE_TEMPLATES`` and return the HTML and expected article text."""
    article_parts = []

    def replace_placeholder(match: re.Match) -> str:
        if match[0] == "@":
            return "".join(rng.choices(ascii_lowercase, k=9))
        text = match[1] or prose(rng, rng.randrange(20, 30))
        article_parts.extend([text] * (match[0] != "-"))
        return re.sub(
            r" (\w+) ", r' <span class="share-price">\1</span> ', text, count=1
        )

    return re.sub(
        r"@|(?<=>)[+-]|\[(.*?)\]", replace_placeholder, template
    ), "\n\n".join(article_parts)


@pytest.fixture(scope="module")
def extracted_sites(spark) -> dict[str, list[tuple[str, str]]]:
    """Return (extracted, expected) text pairs for eight pages of each site template."""
    rng = random.Random(39)
    samples = [
        (name, *render_page(template, rng))
        for name, template in SITE_TEMPLATES.items()
        for _ in range(8)
    ]
    rows = [
        (n, f"https://site{n // 8}.example/{n}", html)
        for n, (_, html, _) in enumerate(samples)
    ]
    with ScratchFolder(spark) as scratch:
        result_df = extract_main_text(
            table(spark, rows, PAGE_SCHEMA), part_layouts=3, scratch=scratch
        )
        texts = dict(result_df.select("page_id", "text").collect())
    return {
        site: [
            (texts[n], article)
            for n, (name, _, article) in enumerate(samples)
            if name == site
        ]
        for site in SITE_TEMPLATES
    }


@pytest.mark.parametrize("site", SITE_TEMPLATES)
def test_extracts_full_article_without_boilerplate(extracted_sites, site):
    actual, expected = zip(*extracted_sites[site], strict=True)
    assert actual == expected


def test_selects_first_container_on_tie():
    assert extract("<div class=a><p>one</div><div class=b><p>two</div>") == ["one"]


def make_unmarked_page(rng: random.Random) -> tuple[str, str]:
    """Return an HTML page with no semantic markup hints and its expected article text."""
    title, *paragraphs = [
        prose(rng, rng.randrange(5, 60)) for _ in range(rng.randrange(2, 9))
    ]
    comments = "".join(
        f"<div><div>{prose(rng, 1)}</div><p>{prose(rng, rng.randrange(40))}</p></div>"
        for _ in range(rng.randrange(4))
    )
    cookie_banner = "<div class=k7><p>We bake biscuits.</p></div>" * rng.randrange(2)
    return (
        f"{cookie_banner}<div><h1>The Site</h1><ul><li><a href=/>{prose(rng, 2)}</a></ul></div>"
        f"<div><h2>{title}</h2><div><p>{'<p>'.join(paragraphs)}<p>Tell your friends!"
        f"<ul><li><a href=/a>{prose(rng, 9)}</a></ul></div></div><div>{comments}</div>"
        f"<div><p>{'Long small print. ' * 80}</p><p>{prose(rng, 8)}</p></div>",
        "\n\n".join([title, *paragraphs]),
    )


def test_wrapper_induction_needs_multiple_pages_to_extract_unmarked_article():
    rng = random.Random(15)
    pages, articles = zip(*(make_unmarked_page(rng) for _ in range(12)), strict=True)
    assert extract(*pages) == list(articles)
    assert extract(pages[0]) != [articles[0]]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a &amp;amp;\n b&#233;&nbsp;<i>c</i>d<br>e<br> <br>f",
            "a &amp; bé cd e\n\nf",
        ),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- c --><p>a",
            "a",
        ),
        (
            "<article><p><b>a<br><p>b</b></p></i>c<ul><li>d<li>e</ul></article>",
            "a|b|c|d|e",
        ),
        (
            "<nav>n</nav><div class='topAd'>x</div><p>a</p><aside>s</aside><footer>f",
            "a",
        ),
        ("<header><h1>s</h1></header><article><header><h1>t</h1></header><p>a", "t|a"),
        (
            "<article><h1>t</h1><p>a</p><section id=comments><p>long remark</section>",
            "t|a",
        ),
        (
            "<form><div class=has-sidebar><main><p>a<input><button>b</button></main></form>",
            "a",
        ),
        (
            "<p>a <span hidden>b</span>c<p style='display: none'>d<p>e<svg><p>f</svg>",
            "a c|e",
        ),
        (
            "<h1>t</h1><div><section><p>long one</section><section><p>b</section>",
            "t|long one|b",
        ),
        ("<pre>x <span class=comment># y</span></pre><![bogus[ z ]]>", "x # y"),
        ("<div class='page page--with-sidebar'><h2>t</h2><p>a</p></div>", "t|a"),
        (
            "<div><h1>t</h1><div><p>long one</div><div><p>b</div></div><p>c",
            "t|long one|b",
        ),
        ("<div class=c1><p>long one<p>b</div><div class=c2><p>c</div>", "long one|b"),
        ("<div>" * 5_000 + "deep", "deep"),
        ("plain text", "plain text"),
        ("<ul><li><a href=/>only links</a></ul>", ""),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_text_from_single_page(html, text):
    assert extract(html) == [text.replace("|", "\n\n")]


def test_selects_article_over_many_unmarked_comments():
    rng = random.Random(23)
    articles = [prose(rng, 80) for _ in range(4)]
    threads = [
        "".join(f"<div><p>{prose(rng, 40)}</div>" for _ in range(9)) for _ in articles
    ]
    assert (
        extract(*map("<div><p>{}</div><div>{}</div>".format, articles, threads))
        == articles
    )


def test_duplicate_and_near_duplicate_articles_are_not_treated_as_boilerplate():
    template = (
        "<article><h1>Title</h1><p>A long first paragraph.</p><p>{}</p></article>"
    )
    expected = "Title\n\nA long first paragraph.\n\n{}"
    for endings in ("aaaa", "abcd"):
        assert extract(*map(template.format, endings)) == list(
            map(expected.format, endings)
        )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                "<p> </p> <div> </div> <a> </a> <h1> <li> <nav> <article> <main> <svg> <td> <! < & x y".split()
            )
        ).map("".join),
        max_size=4,
    )
)
def test_handles_arbitrary_malformed_html(pages):
    assert len(extract(*pages)) == len(pages)


def test_handles_skewed_hosts_and_edge_case_rows(spark, no_broadcast):
    rng = random.Random(16)
    samples = [make_unmarked_page(rng) for _ in range(150)]
    urls = [
        f"https://{'hot' if n % 10 else 'small'}.example/{n}"
        for n in range(len(samples))
    ]
    rows = [(n, urls[n], html) for n, (html, _) in enumerate(samples)]
    expected = {(n, urls[n], text, len(text)): 1 for n, (_, text) in enumerate(samples)}
    paragraphs = [prose(rng, 20) for _ in range(10_000)]
    rows += [
        (200, None, "<p>" + "<p>".join(paragraphs)),
        (201, "x", None),
        (202, urls[1], ""),
    ]
    rows += [(None, None, "<p>\U0001f600")] * 2
    expected |= {
        (200, None, "\n\n".join(paragraphs), len("\n\n".join(paragraphs))): 1,
        (201, "x", "", 0): 1,
    }
    expected |= {(202, urls[1], "", 0): 1, (None, None, "\U0001f600", 1): 2}
    assert (
        collect_multiset(
            extract_main_text(
                with_clashing_columns(table(spark, rows, PAGE_SCHEMA)), 30
            )
        )
        == expected
    )


def extract_single_host_texts(spark, pages, group_size: int) -> list[str]:
    rows = [(n, f"https://large.example/{n}", html) for n, html in enumerate(pages)]
    result_df = extract_main_text(
        table(spark, rows, PAGE_SCHEMA).repartition(3), group_size, group_size
    )
    return [row.text for row in sorted(result_df.collect())]


@pytest.mark.parametrize("size", [2, 100, 1_000])
def test_extracts_rare_layout_on_large_host_for_any_cohort_and_partition_size(
    spark, size
):
    rng = random.Random(17)
    rare_template = (
        "<div class=story><p>{}<p>Printed on recycled pixels.</div>"
        f"<div class=terms><p>{'Other small print. ' * 80}</div>"
    )
    samples = [make_unmarked_page(rng) for _ in range(396)]
    samples += [
        (rare_template.format(article), article)
        for article in [prose(rng, 40) for _ in range(4)]
    ]
    pages, articles = zip(*samples, strict=True)
    assert extract_single_host_texts(spark, pages, size) == list(articles)


def test_host_with_many_layouts_matches_single_wrapper_reference(spark):
    rng = random.Random(18)
    fragments = "<p>|<div>|<div class=a>|</div>|<a>|</a>|<h1>|<li>|<nav>|<article>|<p>ok<p>".split(
        "|"
    )
    pages = [
        "".join(
            rng.choice(fragments) + prose(rng, rng.randrange(3), 30) for _ in range(12)
        )
        for _ in range(300)
    ]
    pages += pages[:20] * 3
    assert extract_single_host_texts(spark, pages, 30) == extract(*pages)


def test_empty_input(spark):
    assert extract_main_text(table(spark, [], PAGE_SCHEMA)).count() == 0
