"""Tests for wrapper induction and article text extraction. All pages are synthetic."""

import html
import random
import re
from functools import reduce

import pytest

from roadpulse.llm import jobs
from roadpulse.llm.html_article import Slot, extract_article_text
from roadpulse.llm.html_extraction import extract_main_text
from roadpulse.llm.html_tokens import parse_page
from roadpulse.llm.html_wrappers import MAX_TERMS, Term
from roadpulse.runtime import create_local_dataframe
from tests.llm.corpus import make_paragraph, make_sentence

LAYOUTS = {
    "labelled": """<header><h1>Site</h1></header><nav>{links}</nav>
        <div class="cookie-bar">{fixed}</div>
        <main><article><header><h1>{title}</h1></header>{body}<div class="ad">{noise}</div>
        <form>{noise}</form><section id="comments">{comments}</section></article>
        <aside><p>{noise}</p></aside></main><footer>{noise}</footer>""",
    "meaningless names": """<div class="q">{links}</div><div class="w"><p>{fixed}</p></div>
        <div class="e"><div class="r"><h1>{title}</h1>{body}<p class="u">{fixed}</p>
        <div class="i">{links}</div><div class="y">{comments}</div></div>
        <div class="t"><p>{noise}</p></div></div><div class="o">{noise}</div>""",
    "no names": """<div>{links}</div><div><h1>{title}</h1>{body}<p>{fixed}</p></div>
        <div>{comments}</div><div>{noise}</div>""",
    "table in a form": """<form><table><tr><td>{links}<td><h1>{title}</h1>{body}
        <tr><td>{noise}</table></form>""",
    "title apart": """<div id="top"><h1>Site</h1></div><div class="post has-sidebar">
        <h1>{title}</h1><div class="by">{noise}</div><div class="text">{body}</div></div>""",
    "divided by an advert": """<div>{links}</div><h2>{title}</h2><div class="k">{opening}</div>
        <div class="z">{noise}</div><div class="k">{rest}</div><div class="c">{comments}</div>""",
    "divs as paragraphs": """<div class="side"><p>{noise}<p>{noise}<p>{noise}<p>{noise}</div>
        <div class="story"><h1>{title}</h1>{divs}</div>""",
    "misleading class": """<article class="post comments-open"><h1>{title}</h1>{body}</article>
        <article class="comment">{comments}</article>""",
}


def make_page_and_article(layout, seed):
    paragraphs = [make_paragraph(f"{seed}.{n}", 3) for n in range(2 + seed % 3)]
    comments = [
        (make_sentence(f"who {seed}{n}", 2), make_paragraph(f"says {seed}{n}", 3))
        for n in range(6)
    ]
    page = LAYOUTS[layout].format(
        title=make_sentence(seed),
        body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        opening=f"<p>{paragraphs[0]}</p>",
        rest="<br><br>".join(paragraphs[1:]),
        divs="".join(f"<div>{paragraph}</div>" for paragraph in paragraphs),
        links="".join(
            f'<a href="/{n}">{make_sentence(f"link {seed}{n}", 3)}</a> '
            for n in range(9)
        ),
        fixed=make_paragraph("notice", 4),
        noise=make_sentence(f"noise {seed}"),
        comments="".join(
            f"<div><h4>{author}</h4><p>{comment}</p></div>"
            for author, comment in comments
        ),
    )
    return page, "\n".join([make_sentence(seed), *paragraphs])


def induce_wrapper(pages):
    return reduce(
        lambda wrapper, page: wrapper.absorb([parse_page(page)]), pages, Term()
    )


def test_mismatches_generalize_to_slots_optionals_and_repeats():
    wrapper = induce_wrapper(
        [
            "<h1>Shop</h1><p>tea</p><dl><dt>a<dd>b</dl>",
            "<h1>Shop</h1><h2>Sale</h2><p>jam<p>oil<dl><dt>c<dd>d<dt>e<dd>f</dl>",
        ]
    )
    assert wrapper.pattern() == (
        "<body><h1>#text</h1>(<h2>#text</h2>)?(<p>#text</p>)+"
        "<dl>(<dt>#text</dt><dd>#text</dd>)+</dl></body>"
    )
    assert [bool(term.terms[0].fixed) for term in wrapper.terms[::2]] == [True, False]


def test_wrapper_matches_source_pages_regardless_of_merge_order():
    rng = random.Random(0)
    for _ in range(300):
        tags_per_page = [
            rng.choices(["p", "h1", "h2", "pre"], k=rng.randrange(5)) for _ in range(4)
        ]
        pages = [
            "".join(f"<{tag}>#text</{tag}>" for tag in tags) for tags in tags_per_page
        ]
        merged = Term.from_json(induce_wrapper(pages[:2]).to_json()).merge(
            induce_wrapper(pages[2:])
        )
        for wrapper in (induce_wrapper(pages), merged):
            assert all(
                re.fullmatch(wrapper.pattern(), f"<body>{page}</body>")
                for page in pages
            )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    pages, articles = zip(*[make_page_and_article(layout, seed) for seed in range(6)])
    wrapper = Slot(induce_wrapper(pages))
    assert (
        tuple(extract_article_text(parse_page(page), wrapper) for page in pages)
        == articles
    )


@pytest.mark.parametrize(
    "middle",
    [
        '<span class="ad"><span>Buy</span> now</span>two',
        '<b hidden>not</b><a href="/x" style="display: none">nor</a>two',
        "<svg><svg/><svg></svg><text>icon</text></svg>two",
        "<template><template>not</template>nor</template>two",
        '<script>"<script>"</script>two',
        '<img hidden><i aria-hidden="true"/>two',
        '<a class="related" href="/x">two</a>',
        '<span class="ad">Buy<br>now</span>two',
        '<span style="visibility: hidden">not</span>two',
        "<amp-ad>Buy</amp-ad><local-time>two</local-time>",
    ],
)
def test_removes_inline_ads_and_hidden_elements_but_keeps_surrounding_text(middle):
    page = parse_page(f"<article><p>one {middle} three</p></article>")
    assert extract_article_text(page, None) == "one two three"


@pytest.mark.parametrize(
    "inset",
    [
        '<ins class="adsbygoogle"><div><p>Buy</p></div> now</ins>',
        '<span class="ad"><div><span>Buy</div> now</span>',
        '<div><span class="ad">never closed</div>',
        "<cookie-banner><p>Accept all</p></cookie-banner>",
        '<div class="adSlot">Buy now</div>',
        '<div id="NewsletterBox"><p>Sign up</p></div>',
        '<div class="sideBar">More</div><div class="pop-up">Wait</div>',
    ],
)
def test_removes_boilerplate_regardless_of_nesting_or_naming_style(inset):
    page = parse_page(
        f'<article><p>one</p>{inset}<p class="hasAds readMore">two</p></article>'
    )
    assert extract_article_text(page, None) == "one\ntwo"


def test_preserves_article_after_unclosed_ad_tag():
    page = parse_page('<span class="ad">Buy now<article><p>one</p><p>two</p></article>')
    assert extract_article_text(page, None) == "one\ntwo"


def test_extracts_article_with_no_wrapper_duplicate_pages_or_mismatched_layout():
    page, article = make_page_and_article("labelled", 0)
    other_layout_pages = [
        make_page_and_article("no names", seed)[0] for seed in range(3)
    ]
    for wrapper in (
        None,
        Slot(induce_wrapper([page] * 9)),
        Slot(induce_wrapper(other_layout_pages)),
    ):
        assert extract_article_text(parse_page(page), wrapper) == article


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p>a &amp;\n <B>b</B>c&nbsp;&#233;&lt;i&gt;<br>d", "a & bc é<i>\nd"),
        (
            '<p title="a>b">1 < 2<script>"</p>"</script><!-- <p>no --> yes</p>',
            "1 < 2 yes",
        ),
        ("<div>" * 5_000 + "deep" + "</div>" * 5_000, "deep"),
        ("<p>cut off<a href='", "cut off"),
        ("<p>shown</p><p hidden>not</p><ul><li>one<li>two</ul>", "shown\none\ntwo"),
        ("<nav>menu</nav><footer>end</footer>", ""),
    ],
    ids=["references", "not markup", "deep", "cut off", "lists", "no article"],
)
def test_parses_markup_like_a_browser(page, text):
    assert extract_article_text(parse_page(page), None) == text


def test_wrapper_size_is_bounded_when_all_pages_differ():
    pages = [
        f'<div class="{make_sentence(n, 1)}">{"<div>" * 9}text' for n in range(500)
    ]
    assert induce_wrapper(pages).trim().to_json().count('"kind"') <= MAX_TERMS + 1


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = {}
    for page in spark.read.parquet(f"{sample_dir}/pages.parquet").collect():
        parts = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected[page.page_id] = (page.page_id, page.url, text, len(text))
    assert {
        row[0]: tuple(row) for row in jobs.page_texts(spark, sample_dir).collect()
    } == expected


def test_handles_edge_case_rows_and_host_skew(spark, as_if_large):
    cases = [
        ("https://HOT.example/a", *make_page_and_article("no names", n))
        for n in range(40)
    ]
    long_text = make_paragraph("long", 5_000)
    cases += [
        (None, None, ""),
        ("no host", "", ""),
        ("//b.example", f"<p>{long_text}", long_text),
    ]
    records = [(n, url, page) for n, (url, page, _) in enumerate(cases)]
    pages = create_local_dataframe(
        spark, [*records, records[0]], "page_id long, url string, html string"
    )
    pages = pages.selectExpr(
        "*", "'mine' AS host", "'mine' AS wrapper", "'mine' AS text"
    )
    texts = [
        row.text
        for row in sorted(extract_main_text(pages).collect(), key=lambda r: r[0])
    ]
    assert texts == [text for _, _, text in [cases[0], *cases]]
    assert extract_main_text(pages.limit(0)).isEmpty()
