"""Test main text extraction and wrapper induction on pages rendered from known articles."""

import html
import random
import re
import time

import pytest

from millrace.llm import queries, wrappers
from millrace.llm.extraction import extract_main_text, infer_wrappers
from millrace.llm.main_text import article_blocks
from millrace.llm.page_tokens import Text, page_tokens
from tests.brute_force import read_table
from tests.compare import assert_rows, collect_rows
from tests.llm.odd_rows import prose

# One layout per site. Some use semantic markup; in others, only repetition identifies boilerplate.
SITE_TEMPLATES = {
    "semantic": """<header><h1><a href=/>Site</a></h1><nav>{menu}</nav></header>
        <div id=cookie-bar>{notice}</div><main><article><header><h1>{title}</h1><p>{short}</header>
        {paragraphs}<div class="ad slot">{short}</div><form><p>{short}<input></form>
        <section id=comments>{comments}</section></article></main>
        <aside><p>{other}</aside><footer>{legal}</footer>""",
    "classes": """<div class=masthead>{short}</div><div class=menu>{menu}</div>
        <div class="page has-sidebar"><div class="post post-{number}"><h1>{title}</h1>
        <div class=entry-content>{paragraphs}</div><div class=shareBar>{short}</div></div>
        <div class=comment-list>{comments}</div><div class=sidebar><p>{other}</div></div>""",
    "obfuscated": """<div class=q1>{menu}</div>{optional_notice}<div class=q2><div class=q3>
        <h1>{title}</h1>{paragraphs}<div class=q4>{short}</div><p class=q5>Tell your friends</div>
        <div class=q6>{comments}</div></div><div class=q7><p>{legal}</div>""",
    "nameless": """<div>{menu}</div>{optional_notice}<div><h1>{title}</h1></div>
        <div>{paragraphs}</div><div>{comments}</div><div><p>{legal}</div>""",
    "table": """<form><table><tr><td colspan=2>{legal}<tr><td>{menu}<td><h1>{title}</h1>
        {paragraphs}<tr><td>{short}</table></form>""",
    "divisions": """<div class=a>{menu}</div><div class=b><h1>{title}</h1>{divisions}</div>
        <div class=c>{legal}</div>""",
    "breaks": "<div id=l>{menu}</div><div id=r><h1>{title}</h1>{lines}</div><p>{legal}",
    "sections": """<div>{menu}</div><div><h1>{title}</h1>{sections}</div><div>{legal}</div>""",
    "grid": """<div class=row>{menu}</div><div class=row><div class=col-8><h1>{title}</h1>
        {paragraphs}</div><div class=col-4><p>{short}</div></div><div class=row><p>{legal}</div>""",
    "replies": """<article><h1>{title}</h1><div class=text>{sections}</div></article>
        <ol class=commentlist><li><article><p>{other}</article></ol>""",
}


def render_page(site: str, page_number: int) -> tuple[str, str]:
    """Render a page from a site template and return its HTML and expected article text."""
    rng = random.Random(f"{site} {page_number}")

    def generate_text(min_words: int, max_words: int) -> str:
        return prose(rng.randrange(10**9), rng.randint(min_words, max_words))

    title = generate_text(3, 6)
    blocks = [generate_text(30, 70) for _ in range(rng.randint(1, 6))]
    links = [
        f"<li><a href='/{n}'>{generate_text(1, 3)}</a>"
        for n in range(rng.randint(2, 7))
    ]
    comment_template = "<div><div><b>{}</b></div><p>{}</p></div>"
    comments = [
        comment_template.format(generate_text(1, 2), generate_text(10, 60))
        for _ in range(rng.randint(0, 7))
    ]
    body = SITE_TEMPLATES[site].format(
        number=page_number,
        title=title,
        paragraphs="".join(f"<p>{block}{rng.choice(['</p>', ''])}" for block in blocks),
        divisions="".join(f"<div class=t>{block}</div>" for block in blocks),
        sections="".join(f"<section><p>{block}</section>" for block in blocks),
        lines="<br><br>".join(blocks),
        menu=f"<ul>{''.join(links)}</ul>",
        comments="".join(comments),
        short=generate_text(4, 9),
        other=generate_text(60, 200),
        notice=prose(1, 40),
        optional_notice=rng.choice(["", f"<div><p>{prose(1, 40)}</div>"]),
        legal=prose(2, 400),
    )
    return f"<html><head><title>{title}</title></head><body>{body}", "\n".join(
        [title, *blocks]
    )


def induce_wrapper(pages: list[str]) -> wrappers.Node:
    wrapper, *other_patterns = [
        wrappers.build_page_pattern(page_tokens(page))[0] for page in pages
    ]
    for pattern in other_patterns:
        wrappers.generalise(wrapper, pattern)
    return wrappers.from_rows(wrappers.to_rows(wrapper))


def extract_article_text(page: str, wrapper: wrappers.Node | None = None) -> str:
    pattern, blocks = wrappers.build_page_pattern(page_tokens(page))
    if wrapper:
        wrappers.apply_wrapper_stats(pattern, wrapper)
    return "\n".join(blocks[index] for index in article_blocks(pattern))


def to_token_string(page: str) -> str:
    output, open_tags = "", []
    for token in page_tokens(page):
        if token is None:
            tag = open_tags.pop()
            is_empty = output.endswith(f"<{tag}>")
            output = (
                output.removesuffix(f"<{tag}>") if is_empty else f"{output}</{tag}>"
            )
        elif isinstance(token, Text):
            output += "#"
        else:
            open_tags.append(token.tag)
            output += f"<{token.tag}>"
    return output


def test_mismatches_generalise_to_text_slots_and_optional_or_repeated_nodes():
    wrapper = induce_wrapper(
        [
            "<h1>Books</h1><div>New!</div><ul><li>A first title</ul>",
            "<h1>Books</h1><ul><li>A second title<li>A third</ul>",
        ]
    )
    assert (
        wrappers.as_regex(wrapper) == "<h1>#</h1>(<div>#</div>)?<ul>(<li>#</li>)+</ul>"
    )
    slots = [node for _, node in wrapper.walk() if node.element == wrappers.TEXT_SLOT]
    assert [slot.evidence.is_constant for slot in slots] == [True, False, False]


@pytest.mark.parametrize("site", SITE_TEMPLATES)
@pytest.mark.parametrize("count", [4, 40])
def test_wrapper_matches_all_source_pages_and_extracts_articles(site, count):
    pages = dict(render_page(site, n) for n in range(count))
    wrapper = induce_wrapper(list(pages))
    for page, article in pages.items():
        assert re.fullmatch(wrappers.as_regex(wrapper), to_token_string(page))
        assert extract_article_text(page, wrapper) == article


def test_wrapper_matches_source_pages_regardless_of_element_order():
    rng = random.Random(5)
    elements = [
        "<p>a</p>",
        "<h2>b</h2>",
        "<pre>c</pre>",
        "<div class=d>e</div>",
        "<ul><li>f</ul>",
    ]
    for _ in range(1_000):
        pages = ["".join(rng.choices(elements, k=rng.randint(1, 7))) for _ in range(3)]
        regex = wrappers.as_regex(induce_wrapper(pages))
        assert all(re.fullmatch(regex, to_token_string(page)) for page in pages), pages


def test_extraction_without_wrapper_relies_on_semantic_markup():
    page, article = render_page("obfuscated", 0)
    assert extract_article_text(page) != article
    assert (
        extract_article_text(render_page("semantic", 0)[0])
        == render_page("semantic", 0)[1]
    )


def test_duplicate_pages_do_not_mark_article_as_boilerplate():
    page, article = render_page("semantic", 1)
    assert extract_article_text(page, induce_wrapper([page] * 3)) == article


# Synthetic, intentionally malformed HTML.
@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("<nav><a href=/>only a menu</a></nav>", ""),
        ("plain &amp; &#x1F600;&nbsp;\n a < b &lt;p&gt;", "plain & 😀 a < b <p>"),
        (
            "<P>un<b>bro</b>ken<!-- <p>x --><script>'</p>'</script><P>two",
            "unbroken\ntwo",
        ),
        (
            "<p title='a>b'>with a <a href=x>link</a> inside<style>cut off",
            "with a link inside",
        ),
        (
            "<article><p>kept<p hidden>no<p>too <span class=ad>no</span></div></b>",
            "kept\ntoo",
        ),
        (
            "<article><h2 id=comments>A</h2><ul><li>b<li>c</ul><table><td>d<td>e",
            "A\nb\nc\nd\ne",
        ),
        ("<div>" * 5_000 + "deep<nav>menu</nav>er" + "</p>" * 5_000, "deep\ner"),
        ("<p>x&#" + "1" * 5_000 + ";" + "<a " * 20_000, "x�"),
        ("<header><h1>Site</h1></header><div class=sidebar-left><main><p>Text", "Text"),
        (
            "<article><p>one</article><div>x</div><article><p>and two</article>",
            "one\nand two",
        ),
    ],
    ids=range(11),
)
def test_handles_malformed_html(page, text):
    assert extract_article_text(page) == text


@pytest.mark.parametrize(
    ("part", "blocks"),
    [
        ("<h2><a href='#setup'>Setup</a></h2>", ["Setup"]),
        ("<h2><a href=/maker>The maker</a></h2>", ["The maker"]),
        ("<div>Bare</div><center>Centred</center>", ["Bare", "Centred"]),
        (
            "<section><h2>Comments in code</h2><p>help</section>",
            ["Comments in code", "help"],
        ),
        ("<header><p class=standfirst>In brief<p>By nobody</header>", ["In brief"]),
        ("<div class=story__lead>In brief</div>", ["In brief"]),
        ("<pre>x = 1 <span class=hljs-comment># one</span></pre>", ["x = 1 # one"]),
        (
            "<p>Type <code><span class=comment>#</span></code><span class=ad>no</span>",
            ["Type #"],
        ),
        (
            "<div class=s><h2>A</h2><p>b</div><div class=s><h2>C</h2><p>d</div>",
            list("AbCd"),
        ),
        ("<!--><p>one<!---><p>two<!-- no -->", ["one", "two"]),
        (
            "<p>an <svg/>icon<img hidden> and <svg><path d=x><p>more",
            ["an icon and", "more"],
        ),
        (
            "<video src='x'/><amp-ad /><p>a <price-tag>fair</price-tag> deal",
            ["a fair deal"],
        ),
    ],
)
def test_preserves_all_article_content_types(part, blocks):
    page = f"<article><h1>Title</h1><p>{prose(1)}</p>{part}<p>End</article>"
    assert extract_article_text(page).split("\n") == ["Title", prose(1), *blocks, "End"]


@pytest.mark.parametrize(
    "part",
    [
        "<video src=x><p>No video<p>here</video><canvas>none</canvas><object>none</object>",
        "<svg><svg><text>inner</text></svg><text>outer</text></svg>",
        "<p><b hidden>no</b><sup style='display: none'>no</sup>",
        "<amp-ad>Buy</amp-ad><cookie-banner><p>Accept<p>all</cookie-banner>",
        "<label>Email</label><input name=email>",
        "<section><h2>2 Comments</h2><p>Nice one<p>Thanks</section>",
        "<div><h3>Related articles</h3><ul><li><a href=/a>Another</a></ul></div>",
        "<section aria-label=Advertisement><p>Buy</section><div data-ad-slot=3><p>Buy</div>",
        "<div itemprop=comment><p>Nice one</div>",
        "<ul><li><a href=#a>First part</a><li><a href=#b>Second part</a></ul>",
        "<div class=t><h2><a href=/a>Read on</a></h2><p>A teaser</div>" * 2,
    ],
)
def test_removes_boilerplate_inside_article(part):
    page = f"<article><h1>Title</h1><p>{prose(1)}</p>{part}<p>End</article>"
    assert extract_article_text(page).split("\n") == ["Title", prose(1), "End"]


@pytest.mark.parametrize(
    "page",
    [
        "<div class='page sidebar-right'><div><h1>T</h1><p>A<p>B</div><aside>Side</aside></div>",
        "<main><h1>T</h1><div class=one><p>A</div><div class=ad>Buy</div><div class=two><p>B</div>",
        "<article><h1>T</h1><p>A<p>B</article><article><h3><a href=/c>C</a></h3><p>D</article>",
        "<form><div>Hi</div><div><h1>T</h1><p>A<p>B</div></form>",
    ],
)
def test_extracts_exact_article_from_complex_layouts(page):
    assert extract_article_text(page) == "T\nA\nB"


@pytest.mark.parametrize("depth", [60, 119, 5_000])
@pytest.mark.parametrize(
    "unclosed", ["<div>", "<section><div>", "<main>", "<table><td>"]
)
def test_preserves_element_boundaries_after_unclosed_tags(unclosed, depth):
    # Synthetic, intentionally malformed HTML.
    body = """<header><p>Motto</header><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul>
        <article><h1>Title</h1><p>Text<form><p>Sign in</form><p>End</article><div>Legal</div>"""
    assert (
        extract_article_text(unclosed * depth + body)
        == extract_article_text(body)
        == "Title\nText\nEnd"
    )


@pytest.mark.parametrize("site", SITE_TEMPLATES)
def test_extracts_articles_after_unclosed_tags_in_every_layout(site):
    # Synthetic, intentionally malformed HTML.
    pages = {
        "<div>" * 200 + page: text
        for page, text in (render_page(site, n) for n in range(4))
    }
    wrapper = induce_wrapper(list(pages))
    assert {page: extract_article_text(page, wrapper) for page in pages} == pages


def test_handles_deeply_nested_semantic_elements():
    # Synthetic, intentionally malformed HTML.
    page = (
        "<main><ul><li><header><form>" * 2_000
        + "<article><p>Text<form>no</form></article>no"
    )
    assert extract_article_text(page, induce_wrapper([page] * 2)) == "Text"


def test_list_item_closes_previous_item_across_unclosed_tags():
    # Synthetic, intentionally malformed HTML.
    assert (
        to_token_string("<ul><li>a" + "<div>" * 100 + "<li>b")
        == "<ul><li>#</li><li>#</li></ul>"
    )


def test_missing_article_does_not_fall_back_to_header_or_form():
    assert (
        extract_article_text(
            "<header><h1>Site</h1><p>Motto</header><form><p>Sign in<input></form>"
        )
        == ""
    )


def test_random_tag_soup_yields_unique_blocks_in_document_order():
    rng = random.Random(7)
    tags = "article main div p h1 h2 section header form li a nav".split()
    fragments = [
        *[f"<{t}>" for t in tags],
        *[f"</{t}>" for t in tags],
        "<a href=/>",
        *["{} "] * 9,
    ]
    for _ in range(1_000):
        pages = [
            "".join(rng.choices(fragments, k=40)).format(*range(40)) for _ in range(3)
        ]
        wrapper = induce_wrapper(pages)
        for page in pages:
            numbers = [
                int(word) for word in extract_article_text(page, wrapper).split()
            ]
            assert numbers == sorted(set(numbers))


def test_css_state_class_does_not_exclude_article():
    assert (
        extract_article_text("<div class='post comments-open'><h1>Title</h1><p>Text")
        == "Title\nText"
    )


def test_collapses_long_repeated_groups_in_linear_time():
    def time_pattern_build(num_classes: int) -> float:
        tokens = page_tokens(
            "".join(f"<div class=c{n % num_classes}>x</div>" for n in range(12_000))
        )
        start = time.process_time()
        pattern, _ = wrappers.build_page_pattern(tokens)
        assert [node.repeated and node.optional for node in pattern.children] == [
            True
        ] * num_classes
        return time.process_time() - start

    assert time_pattern_build(6_000) < 5 * time_pattern_build(2)


def test_extracts_articles_with_skewed_host_distribution(frame, no_broadcast):
    page_counts = dict.fromkeys(SITE_TEMPLATES, 12) | {"obfuscated": 150}
    rendered = [
        (site, *render_page(site, n))
        for site, count in page_counts.items()
        for n in range(count)
    ]
    rows = [
        (f"http://{site}.example/", page, article, 7)
        for site, page, article in rendered
    ]
    pages_df = frame("url string, html string, wrapper string, text int", *rows)
    wrappers_df = infer_wrappers(pages_df)
    extracted_rows = collect_rows(
        extract_main_text(pages_df, wrappers_df).select("wrapper", "text")
    )
    assert len(extracted_rows) == len(rows) and all(
        expected == text for expected, text in extracted_rows
    )
    assert_rows(infer_wrappers(pages_df.repartition(5)), wrappers_df)


def test_extracts_full_articles_when_wrapper_reaches_max_nodes(frame):
    rendered = dict(render_page("semantic", n) for n in range(6))
    pages_df = frame(
        "url string, html string", *[("http://a/", page) for page in rendered]
    )
    extracted_df = extract_main_text(pages_df, infer_wrappers(pages_df, max_nodes=5))
    assert_rows(extracted_df.select("html", "text"), rendered.items())


def generate_varied_pages(count: int, pages_per_class: int) -> dict[str, str]:
    """Map HTML to article text for pages with no semantic tags and few pages per article class."""
    rendered = (render_page("divisions", n) for n in range(count))
    return {
        page.replace("class=b>", f"class=b{n // pages_per_class}>"): article
        for n, (page, article) in enumerate(rendered)
    }


@pytest.mark.parametrize("count", [40, 5_000])
def test_extracts_articles_with_unique_class_per_page_at_any_host_size(frame, count):
    rendered = generate_varied_pages(count, 1)
    pages_df = frame(
        "url string, html string", *[("http://a/", page) for page in rendered]
    )
    wrappers_df = infer_wrappers(pages_df)
    extracted_rows = collect_rows(
        extract_main_text(pages_df, wrappers_df).select("html", "text")
    )
    assert len(extracted_rows) == count and all(
        rendered[page] == text for page, text in extracted_rows
    )
    assert len(wrappers_df.first()["pattern"]) < 250


def test_large_wrapper_retains_all_shared_nodes(frame, no_broadcast):
    pages_by_host = {
        "a": generate_varied_pages(1_200, 2),
        "b": generate_varied_pages(750, 3),
        "c": generate_varied_pages(9, 9),
    }
    rows = [
        (f"http://{host}/", *page)
        for host, pages in pages_by_host.items()
        for page in pages.items()
    ]
    rows.append((None, *render_page("semantic", 0)))
    pages_df = frame("url string, html string, text string", *rows)
    wrappers_df = infer_wrappers(pages_df)
    sizes_df = wrappers_df.selectExpr("host", "size(pattern)")
    assert_rows(sizes_df, [("a", 7 + 5 * 600), ("b", 7 + 5 * 250), ("c", 7 + 5)])
    extracted_df = extract_main_text(pages_df, wrappers_df)
    assert_rows(extracted_df, rows)
    assert_rows(extracted_df.filter("url = 'http://b/'"), rows[1_200:1_950])


@pytest.mark.parametrize("site", SITE_TEMPLATES)
def test_pruning_unshared_nodes_preserves_applied_stats(site):
    def get_annotated_rows(page: str, wrapper: wrappers.Node) -> list[tuple]:
        pattern, _ = wrappers.build_page_pattern(page_tokens(page))
        wrappers.apply_wrapper_stats(pattern, wrapper)
        return wrappers.to_rows(pattern)

    rng, pages = random.Random(9), []
    for n in range(40):
        page, _ = render_page(site, n)
        offset = rng.choice([tag.start() for tag in re.finditer("<", page)])
        pages.append(
            f"<div class=u{n}>a</div>{page[:offset]}<p class=v{n}>b</p>{page[offset:]}"
        )
    full_wrapper = induce_wrapper(pages)
    pruned_wrapper = induce_wrapper(pages)
    wrappers.prune_unshared_nodes(pruned_wrapper)
    assert len(wrappers.to_rows(pruned_wrapper)) < len(wrappers.to_rows(full_wrapper))
    assert all(
        get_annotated_rows(page, pruned_wrapper)
        == get_annotated_rows(page, full_wrapper)
        for page in pages
    )


def test_very_wide_wrapper_detects_unlabelled_footer():
    rendered = dict(render_page("sections", n) for n in range(6))
    first_page, *other_pages = rendered
    sibling_divs = "".join(f"<div class=w{n}>x</div>" for n in range(15_000))
    wrapper = induce_wrapper([sibling_divs + first_page, *other_pages])
    assert all(
        extract_article_text(page, wrapper) == rendered[page] for page in other_pages
    )


def test_extracts_article_blocks_from_sample_pages(spark, small_dir):
    def get_expected_text(page: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    expected = [
        (p["page_id"], p["url"], get_expected_text(p["html"]))
        for p in read_table(small_dir, "pages")
    ]
    assert_rows(
        queries.page_texts(spark, small_dir), [(*row, len(row[2])) for row in expected]
    )


def test_handles_edge_case_pages_and_empty_input(spark, odd_corpus, empty_corpus):
    texts = collect_rows(
        queries.page_texts(spark, odd_corpus).select("page_id", "text")
    )
    assert len(texts) == len(read_table(odd_corpus, "pages"))
    assert texts.count((3, f"One\n{prose(11)}")) == 2
    assert {(4, ""), (5, ""), (7, " ".join(["long"] * 100_000)), (8, "deep")} <= set(
        texts
    )
    assert queries.page_texts(spark, empty_corpus).isEmpty()
