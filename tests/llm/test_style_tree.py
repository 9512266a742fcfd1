"""Test main text extraction on synthetic sites with known article content."""

import pytest

from stockaudit.llm.outline import FURNITURE, outline
from stockaudit.llm.style_tree import PruningConfig, extract_main_text
from tests.builders import values
from tests.llm.samples import pages, generate_text, with_conflicting_columns

# Synthetic HTML, some of it intentionally malformed.
HTML_TO_TEXT_CASES = {
    "<p>a&amp;b &#233;&nbsp;\n c</p><p>un<b>bro</b>ken<br>line": "a&b é c unbroken line",
    "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- c --><p hidden>h<p>shown": "shown",
    "<nav>n</nav><header>h</header><p class='cookieNotice'>c<p>text<form>f</form><footer>f": "text",
    "<div>teaser</div><article><h1>T</h1><p>a<div class=ad>x</div>b<section id=comments><article>c": "T a b",
    "<ul><li><a href=/>home</a><li><a href=/>about</a></ul><div>read <a href=/>this</a> now</div>": "read this now",
    "<form><div class=has-sidebar><main><h1>T</h1>a</main><div class=sidebar>s</div></div></form>": "T a",
    "<div>a long text beside a small card</div><article>card</article>": "a long text beside a small card card",
    "<article><table><tr><td>a<td>b<tr><td>c</table><span class=ad><span>x</span>y</span>d</article>": "a b c d",
    "</div><![odd]>a <![ b>c&#" + "9" * 5_000 + ";<p": "a c\ufffd",
    "<article><header><h1>T</h1>By me</header><h2 class=header>H</h2><pre><i class=comment>c</i></pre>": "T H c",
    "<div>" * 5_000 + "deep": "deep",
}


@pytest.mark.parametrize("html", HTML_TO_TEXT_CASES, ids=range(len(HTML_TO_TEXT_CASES)))
def test_markup_heuristics_remove_boilerplate(html):
    page = outline("a.test", html)
    assert (
        " ".join(
            text
            for branch_index, text in page["blocks"]
            if page["branches"][branch_index][3] != FURNITURE
        )
        == HTML_TO_TEXT_CASES[html]
    )


def line(seed, n_words=15):
    return generate_text(seed, n_words).replace("\n", " ")


def generate_non_semantic_site(host, n_pages):
    """Yield (url, html, expected text) for pages built from plain divs.

    Each page has a menu, rotating ads and a page counter. Every article ends with the same line.
    """
    for page_number in range(n_pages):
        blocks = [
            *(
                line(f"{host} {page_number} {part}")
                for part in range(2 + page_number % 4)
            ),
            line(host),
        ]
        article = f"<h2>{blocks[0]}</h2>" + "".join(
            f"<p>{block}</p>" for block in blocks[1:]
        )
        sidebar = f"<div>{line(page_number % 2)}</div><div>{line(7, 60)}</div>"
        footer = f"<div>{line(8, 40)}</div><div>{line(page_number, 1)}</div>Page {page_number}"
        html = f"<body><div>{line(9)}</div><div><div>{article}</div><div>{sidebar}</div></div><div>{footer}</div>"
        yield f"http://{host}/{page_number}", html, " ".join(blocks)


def test_entropy_pruning_alone_removes_site_templates(spark):
    site_pages = [
        *generate_non_semantic_site("a.test", 40),
        *generate_non_semantic_site("b.test", 12),
    ]
    site_pages += [site_pages[0]] * 60
    site_pages += [
        ("http://c.test/", f"<body><div>{line(9)}</div><div></div><div></div>", line(9))
    ]
    rows = [(page_id, url, html) for page_id, (url, html, _) in enumerate(site_pages)]
    result_df = extract_main_text(pages(spark, rows), PruningConfig(use_markup=False))
    assert [text for _, text in sorted(values(result_df, "page_id", "text"))] == [
        text for *_, text in site_pages
    ]


def test_removes_rotating_ads_even_when_every_article_is_duplicated(spark):
    template = "<div>{}</div><div>{}</div>"
    rows = [
        (n, "http://a.test/", template.format(line(f"ad {n % 41}"), line(n // 4, 40)))
        for n in range(400)
    ]
    actual = sorted(
        values(
            extract_main_text(pages(spark, rows), PruningConfig(use_markup=False)),
            "page_id",
            "text",
        )
    )
    assert actual == [(n, line(n // 4, 40)) for n in range(400)]


@pytest.mark.parametrize(
    "n_pages, opening", [(1, "<table>"), (12, "<table>"), (12, "<main><table>")]
)
def test_removes_unlabeled_comments_and_teasers_outside_headline_branch(
    spark, n_pages, opening
):
    rows, expected = [], []
    for page_id in range(n_pages):
        title, body, continuation, *noise = (
            line(f"{page_id} {part}", n_words)
            for part, n_words in enumerate([4, 60, 9, 20, 30, 30])
        )
        article = f"<div class=x><h1>{title}</h1><div class=y><p>{body}</div></div><div class=x>{continuation}</div>"
        comments = "".join(f"<div class=z>{text}</div>" for text in noise[1:])
        rows.append(
            (
                page_id,
                "http://a.test/",
                f"{opening}<tr><td>{noise[0]}<td>{article}<div>{comments}</div>",
            )
        )
        expected.append((page_id, f"{title} {body} {continuation}"))
    assert (
        sorted(values(extract_main_text(pages(spark, rows)), "page_id", "text"))
        == expected
    )


def test_removes_boilerplate_inside_articles_but_keeps_article_shared_by_all_pages(
    spark,
):
    template = "<article><p>{}</p><div class=box>Thanks for reading</div></article>"
    rows = [
        (page_id, "http://a.test/", template.format(line(page_id)))
        for page_id in range(8)
    ]
    rows += [
        (
            page_id,
            "http://b.test/",
            f"<nav>{line(page_id)}</nav><article>Same</article>",
        )
        for page_id in range(8, 16)
    ]
    actual = sorted(values(extract_main_text(pages(spark, rows)), "page_id", "text"))
    assert [text for _, text in actual] == [*map(line, range(8)), *["Same"] * 8]


def test_returns_one_row_per_edge_case_page(spark):
    long_text = line(1, 200_000)
    rows = [
        (1, None, None),
        (1, None, None),
        (None, "", ""),
        (2, "http://a.test/", f"<p>{long_text}"),
    ]
    rows += [(3, None, f"<div>shared</div><div>{i}</div>") for i in range(6)]
    expected = [
        (1, None, ""),
        (1, None, ""),
        (None, "", ""),
        (2, "http://a.test/", long_text),
    ]
    expected += [(3, None, f"shared {i}") for i in range(6)]
    assert values(
        extract_main_text(with_conflicting_columns(pages(spark, rows))), "*"
    ) == sorted(expected, key=repr)
    assert extract_main_text(pages(spark, [])).collect() == []
