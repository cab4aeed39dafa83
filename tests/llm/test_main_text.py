"""Tests for per-host wrapper induction and article extraction. All pages are synthetic."""

import random

import pytest

from sensorgrid.llm.article import extract_article_blocks
from sensorgrid.llm.corpus import read_table
from sensorgrid.llm.html_terms import parse_page
from sensorgrid.llm.main_text import extract_main_text, infer_wrappers
from sensorgrid.llm.reports import page_articles
from sensorgrid.llm.wrappers import FrozenTerm, Term, generalise
from sensorgrid.runtime import checkpoint
from tests.llm.support import random_text
from tests.support.compare import create_df, rows

PAGES_SCHEMA = "page_id long, url string, html string"

# Each layout is a tuple of (page, paragraph, comment) HTML templates.
LAYOUTS = {
    "semantic": (
        """<header><h1>The site</h1></header><nav>{menu}</nav><div class="cookie-notice">{notice}</div><main><article>
        <header><h1>{title}</h1></header>{body}<div class="ad-slot">{advert}</div></article><section id="comments">
        {comments}</section></main><aside><p>{advert}</p></aside><form><label>Mail</label></form><footer>{notice}""",
        "<p>{}</p>",
        "<article><p>{}</p></article>",
    ),
    "nameless": (
        """<div class=q>{menu}</div><div class=w>{notice}</div><div class=e><div class=r><h1>{title}</h1><div class=t>
        {body}<div class=y>Pass this on to a friend</div></div><div class=u><h3>Readers say</h3>{comments}</div></div>
        <div class=i>{advert}</div></div><div class=o>{notice}</div>""",
        "<p>{}",
        "<div class=p><b>someone</b><p>{}</p></div>",
    ),
    "bare": (
        "<div><ul><li>{menu}</ul></div><div><h1>{title}</h1>{body}</div><div>{advert}</div><div><p>{notice}</div>",
        "<div>{}</div>",
        "",
    ),
    "table": (
        "<table><tr><td>{notice}<tr><td><ul><li>{menu}</ul><td><h2>{title}</h2>{body}<tr><td>{notice}</table>",
        "{}<br><br>",
        "",
    ),
    "wrapped": (
        """<form><div class="page has-sidebar"><div id=menu>{menu}</div><div class="post post-{number}"><h1>{title}</h1>
        {body}<p class=more><a href=/next>{advert}</a></p></div><ol>{comments}</ol></div></form>""",
        "<p>{}</p>",
        "<li><p>{}</p></li>",
    ),
}


def make_page(layout, seed):
    """Return a page's HTML and its expected article text. Some articles are shorter than a comment."""
    rng, (page_template, paragraph_template, comment_template) = (
        random.Random(seed),
        LAYOUTS[layout],
    )
    title, *body = (
        random_text(rng.random(), size)
        for size in [5, *[rng.choice([4, 60, 90])] * rng.randint(2, 6)]
    )
    html = page_template.format(
        number=seed,
        title=title,
        body="".join(map(paragraph_template.format, body)),
        menu=" | ".join(
            f'<a href="/{word}">{word}</a>' for word in random_text(seed, 8).split()
        ),
        notice=random_text(-1, 150),
        advert=random_text(rng.random(), 12),
        comments="".join(
            comment_template.format(random_text(rng.random(), 40))
            for _ in range(rng.randrange(8))
        ),
    )
    return html, "\n".join([title, *body])


def make_class_name(number):
    """Encode a number as a unique CSS class name. Uses letters because digits do not distinguish class names."""
    return "x" + "".join(chr(ord("a") + int(digit)) for digit in str(number))


def make_empty_divs(numbers):
    return "".join(f"<div class={make_class_name(number)}></div>" for number in numbers)


def make_pages_df(spark, test_pages):
    return create_df(
        spark,
        PAGES_SCHEMA,
        [
            (n, f"http://{host}.example/{n}", html)
            for n, (host, html, _) in enumerate(test_pages)
        ],
    )


def count_mismatches(extracted_df, test_pages):
    return sum(
        text != expected
        for (_, text), (*_, expected) in zip(
            rows(extracted_df, "page_id", "text"), test_pages, strict=True
        )
    )


def get_wrapper_expression(*pages):
    wrapper, *samples = map(parse_page, pages)
    for sample in samples:
        generalise(wrapper, sample)
    return (
        Term.from_json(wrapper.to_json())
        .expression()
        .removeprefix("<page>")
        .removesuffix("</>")
    )


def test_mismatches_generalise_to_text_slots_optionals_and_repeats():
    assert (
        get_wrapper_expression("<h1>Books</h1><p>one</p>", "<h1>Books</h1><p>two</p>")
        == "<h1>#fixed</><p>#text</>"
    )
    assert (
        get_wrapper_expression("<h1>a</h1><p>c", "<h1>a</h1><h2>b</h2><p>c")
        == "<h1>#fixed</>(<h2>#fixed</>)?<p>#fixed</>"
    )
    assert (
        get_wrapper_expression("<ul><li>a</ul>", "<ul><li>b<li>c</ul>", "<ul></ul>")
        == "<ul>(<li>#text</>)*</>"
    )
    assert (
        get_wrapper_expression("<dt>a<dd>b", "<dt>c<dd>d<dd>e<dt>f<dd>g")
        == "(<dt>#text</>(<dd>#text</>)+)+"
    )
    assert (
        get_wrapper_expression("<h2>a</h2><p>b<h2>c</h2>")
        == "(<h2>#text</>(<p>#fixed</>)?)+"
    )


def test_extracts_articles_from_every_layout(spark):
    hosts = [(layout, [layout]) for layout in LAYOUTS] + [
        ("mixed", ["semantic", "nameless", "wrapped"])
    ]
    test_pages = [
        (host, *make_page(layouts[n % len(layouts)], n))
        for host, layouts in hosts
        for n in range(30)
    ]
    pages = create_df(
        spark,
        PAGES_SCHEMA,
        [
            (n, f"http://{host}.example/{n}", html)
            for n, (host, html, _) in enumerate(test_pages)
        ],
    )
    assert [
        text
        for _, text in rows(extract_main_text(pages.repartition(5)), "page_id", "text")
    ] == [text for *_, text in test_pages]
    assert rows(infer_wrappers(pages.repartition(5))) == rows(
        infer_wrappers(pages.coalesce(1))
    )


def test_extracts_articles_from_unmatched_and_duplicate_pages(spark):
    def make_html(seed):
        return f"<div class={random_text(seed, 3).replace(' ', '-')}><article><p>text {seed}</article></div>"

    pages = [(n, "http://varied.example/", make_html(n)) for n in range(60)]
    pages += [(n, "http://copies.example/", make_html(60)) for n in range(60, 65)] + [
        (65, None, make_html(65))
    ]
    pages = create_df(spark, PAGES_SCHEMA, pages)
    extracted_df = extract_main_text(pages, infer_wrappers(pages, max_terms=20))
    assert rows(extracted_df, "page_id", "text") == [
        (n, f"text {60 if 60 <= n < 65 else n}") for n in range(66)
    ]


@pytest.mark.parametrize("max_terms", [600, 10**6])
def test_wrapper_covers_host_with_many_layouts(spark, max_terms):
    test_pages = [("small", *make_page("nameless", n)) for n in range(10)]
    for n in range(300):
        html, text = make_page(["nameless", "table"][n % 2], n)
        template_class = make_class_name(n % 60)
        unique_div = make_empty_divs([100 + n])
        test_pages.append(
            (
                "varied",
                f"<div class={template_class}>{html}<div class=z>{unique_div}</div></div>",
                text,
            )
        )
    pages = make_pages_df(spark, test_pages).repartition(5)
    wrappers = checkpoint(infer_wrappers(pages, max_terms))
    assert count_mismatches(extract_main_text(pages, wrappers), test_pages) == 0
    small, varied = (
        Term.from_json(wrapper_json)
        for _, wrapper_json in rows(wrappers, "host", "wrapper")
    )
    assert (small.seen, varied.seen) == (10, 300) and varied.size() > 600


def test_extracts_articles_from_large_templates(spark):
    base_pages = [
        (layout, *make_page(layout, n))
        for layout in ("nameless", "table")
        for n in range(30)
    ]
    test_pages = [
        (host, f"{html}<div class=z>{make_empty_divs(range(700))}</div>", text)
        for host, html, text in base_pages
    ]
    assert all(parse_page(html).size() > 600 for _, html, _ in test_pages)
    assert (
        count_mismatches(
            extract_main_text(make_pages_df(spark, test_pages)), test_pages
        )
        == 0
    )


@pytest.mark.parametrize("n_boxes", [20, 200, 5000])
def test_aligns_sibling_lists_of_any_length(n_boxes):
    # Only some pages include these divs, and the first one has the same label as the article element.
    optional_divs = (
        f"<div><ol><li>On offer</ol></div>{make_empty_divs(range(10_000, 10_012))}"
    )
    test_pages = [make_page("bare", n) for n in range(8)]
    pages = [
        make_empty_divs(range(n_boxes)) + optional_divs * (n % 2) + html
        for n, (html, _) in enumerate(test_pages)
    ]
    wrapper, *samples = map(parse_page, pages)
    for sample in samples:
        generalise(wrapper, sample)
    extracted_texts = [
        "\n".join(extract_article_blocks(parse_page(html), wrapper)) for html in pages
    ]
    assert (
        sum(
            text != expected for text, (_, expected) in zip(extracted_texts, test_pages)
        )
        == 0
    )
    assert [term.seen for term in wrapper.children] == [8] * n_boxes + [4] * 13 + [
        8
    ] * 4


@pytest.mark.parametrize(
    "article",
    [("Same title", "Another body, {}"), ("Title {}", "The very same body each time")],
)
def test_keeps_title_or_body_shared_across_articles(article):
    html = "<article><h1>{}</h1><p>{}</article>".format(*article)
    wrapper = parse_page(html.format(0))
    for number in range(1, 5):
        generalise(wrapper, parse_page(html.format(number)))
    assert extract_article_blocks(parse_page(html.format(2)), wrapper) == [
        part.format(2) for part in article
    ]


@pytest.mark.parametrize(
    "html, expected",
    [
        ("", []),
        ("<nav>menu</nav><footer>only furniture</footer>", []),
        (
            "plain  text\n&amp;amp; 1 < 2 &#x1F600; &copy",
            ["plain text &amp; 1 < 2 😀 ©"],
        ),
        (
            '<P title="a>b">in<B>line</B><script>x="</p>"</script> <!-- <p>no --> end<br>next',
            ["inline end", "next"],
        ),
        (
            "<p>shown<span hidden>no</span><button>no</button></p></div></b><p>too<style>p{}",
            ["shown", "too"],
        ),
        ("<div>" * 5000 + "deep" + "</div>" * 5000, ["deep"]),
        (
            "<article>" + "<p>again</p><h2>head</h2>" * 20_000,
            ["again", "head"] * 20_000,
        ),
        ("<p>cut off <a href='x", ["cut off"]),
        (
            "<h1>title</h1><p><a href=/>link</a><pre>x <span class=comment># y</span>",
            ["title", "link", "x # y"],
        ),
    ],
    ids=range(9),
)
def test_handles_malformed_and_very_long_pages(html, expected):
    assert extract_article_blocks(parse_page(html), None) == expected


WHOLE_ARTICLES = {
    "fixed headings": (
        "<article><h1>{0}</h1><p>{1}<section class=a><h2>Ingredients</h2><ul><li>{2}</ul></section><section class=b>"
        "<h2>Method</h2><p>{3}</section><div class=c><h2>Tell a friend</h2><p>Thank you</div></article>",
        "{0}|{1}|Ingredients|{2}|Method|{3}",
    ),
    "one fixed heading": (
        "<article><h1>{0}</h1><p>{1}<h2>Method</h2><p>{3}</article>",
        "{0}|{1}|Method|{3}",
    ),
    "siblings in main": (
        "<main><h1>{0}</h1><div class=lead>{1}</div><div class=body><p>{3}</div><div class=end><p>{2}</div>"
        "<div class=u><div class=v><b>someone</b><p>{4}</div><div class=v><b>else</b><p>{4}</div></div></main>",
        "{0}|{1}|{3}|{2}",
    ),
    "siblings of the title": (
        "<div><h1>{0}</h1><div class=lead><p>{1}</div><div class=body><p>{3}</div><div class=x>{4}</div></div>",
        "{0}|{1}|{3}",
    ),
    "anchors": (
        "<article><h1>{0}</h1><h2 id=social-impact>{1}</h2><p>{3}<section id=binary-search><p>{2}</section>"
        "<section id=reader-comments><p>{4}</section><div id=acme-widget><p>{4}</div></article>",
        "{0}|{1}|{3}|{2}",
    ),
    "inline links": (
        "<article><p>{3} See <a class=related-link href=/>this study</a> for more<p><b class=ad>{4}</b></article>",
        "{3} See this study for more",
    ),
    "a distant title": (
        "<h1>{0}</h1>" + "<div>" * 9 + "<p>{3}" + "</div>" * 9,
        "{0}|{3}",
    ),
    "long classes": (
        f"<div class={'x' * 40}a><p>{{3}}</div><div class={'x' * 40}b><p>{{4}}</div>",
        "{3}",
    ),
    "great depth": (
        "<div>" * 5000
        + "<nav>{4}</nav><article><h1>{0}</h1><p>{3}</article><div class=comments><p>{4}</div>",
        "{0}|{3}",
    ),
}


@pytest.mark.parametrize("case", WHOLE_ARTICLES)
def test_extracts_full_article_without_boilerplate(case):
    layout, expected_template = WHOLE_ARTICLES[case]
    texts = [
        [
            random_text(10 * n + part, size)
            for part, size in enumerate([5, 20, 30, 90, 15])
        ]
        for n in range(10)
    ]
    pages = [
        f"<nav><a href=/>Home</a></nav>{layout.format(*page_texts)}<footer>The end</footer>"
        for page_texts in texts
    ]
    wrapper, *samples = map(parse_page, pages)
    for sample in samples:
        generalise(wrapper, sample)
    frozen_wrapper = FrozenTerm.from_json(wrapper.to_json())
    assert frozen_wrapper.expression() == wrapper.expression()
    assert "|".join(
        extract_article_blocks(parse_page(pages[3]), frozen_wrapper)
    ) == expected_template.format(*texts[3])


def test_collapses_repeated_group_of_any_width():
    assert parse_page(make_empty_divs(range(30)) * 4).size() == 1 + 30


def test_wrapper_size_does_not_grow_with_unique_anchor_ids(spark):
    def make_anchored_page(host, n):
        extra_div = f"<div id={make_class_name(n)}-search><p>more {n}</div>"
        html = f"<div class=q>Welcome</div><article><h2 id={make_class_name(n)}>head {n}</h2><p>the text {n}{extra_div}</article>"
        return host, html, f"head {n}\nthe text {n}\nmore {n}"

    test_pages = [
        make_anchored_page(host, n)
        for host, size in [("large", 5000), ("medium", 100), ("small", 10)]
        for n in range(size)
    ]
    pages = make_pages_df(spark, test_pages)
    wrappers = checkpoint(infer_wrappers(pages))
    large, medium, _ = (
        Term.from_json(wrapper_json)
        for _, wrapper_json in rows(wrappers, "host", "wrapper")
    )
    assert large.seen == 5000 and large.size() == medium.size() < 15
    assert count_mismatches(extract_main_text(pages, wrappers), test_pages) == 0


def test_realistic_page_articles_match_source_documents(spark, realistic_corpus):
    texts = {
        " ".join(text.split())
        for (text,) in rows(read_table(spark, realistic_corpus, "documents"), "text")
    }
    for text, n_chars in rows(
        page_articles(spark, realistic_corpus), "text", "n_chars"
    ):
        title, *body = text.split("\n")
        assert (
            " ".join(body) in texts
            and body[0].startswith(title)
            and n_chars == len(text)
        )
