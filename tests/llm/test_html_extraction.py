import random
import re
from collections import Counter
from functools import reduce

import pytest
from corpus_rows import index_by_id, not_utf8, random_text, table
from hypothesis import given, settings
from hypothesis import strategies as st

from candlewright.llm import html_extraction, wrappers
from candlewright.llm.html_extraction import (
    extract_main_text,
    infer_wrappers,
    extract_page_text,
)
from candlewright.llm.html_tokens import parse

PAGE_SCHEMA = "page_id long, url string, html string"

# Synthetic site layouts.
LAYOUTS = {
    "semantic": """<html><head><title>{short}</title><script>t="</p><p>x"</script></head><body>
        <header><h1>Site</h1></header><nav><ul>{menu}</ul></nav><div class="ad">{long}</div>
        <article>{body}<div class="share-bar">{short}</div><aside>{short}</aside></article>
        <section id="comments">{comments}</section><footer>&copy; {long}</footer>""",
    "named": """<body class="nav-open"><form><div id="cookieNotice"><p>{long}</div>
        <div class="wrap has-sidebar"><main><div class="post post-{number}">{body}</div></main>
        <div class="sidebar"><p>{long}</p></div></div></form><form><p>{short}</p></form>""",
    "nameless": """<div><ul>{menu}</ul></div><div>{long}</div><div>{body}<p>Tell a friend!</p></div>
        <div><h3>Readers say</h3>{comments}</div><div><p>{legal}</p></div>""",
    "scrambled": """<div class=c1>{menu}</div>
        <div class=c2><div class=c3>{body}<ul>{menu}</ul></div>
        <div class=c4>{comments}</div></div><div class=c5><p>{short}<p>{legal}</div>""",
    "table": "<table><tr><td>{menu}<td>{body}<td>{long}<tr><td>{legal}</table>",
}


def make_page(rng, layout, n_paragraphs):
    blocks = [
        random_text(rng, 4),
        *(random_text(rng, rng.randint(5, 90)) for _ in range(n_paragraphs)),
    ]
    comments = (
        f"<div><h5>{random_text(rng, 1)}</h5><p>{random_text(rng, 40)}</div>"
        for _ in range(rng.randint(0, 9))
    )
    html = LAYOUTS[layout].format(
        body=f"<h1>{blocks[0]}</h1>" + "".join(f"<p>{block}" for block in blocks[1:]),
        menu="".join(
            f"<li><a href=/>{random_text(rng, 2)}</a>" for _ in range(rng.randint(2, 7))
        ),
        comments="".join(comments),
        short=random_text(rng, 5),
        long=random_text(rng, 40),
        legal="All rights reserved. " * 100,
        number=rng.randrange(10**5),
    )
    return html, "\n".join(blocks)


def train_wrapper(htmls):
    wrapper = reduce(
        wrappers.generalise, (wrappers.loads(wrappers.dumps(parse(h))) for h in htmls)
    )
    return wrappers.loads(wrappers.dumps(wrapper))


@pytest.mark.parametrize(
    ("htmls", "expression"),
    [
        (["<h1>a</h1><p>b", "<p>c"], "(<h1>#text</h1>)?<p>#text</p>"),
        (["<ul><li>a</ul>", "<ul><li>a<li>b</ul>"], "<ul>(<li>#text</li>)+</ul>"),
        (["<div>a</div><div>b</div>"] * 2, "<div>#text</div><div>#text</div>"),
        (["<div>a</div>" * 2, "<div>a</div>" * 3], "(<div>#text</div>)+"),
        (["<p>a<h2>b</h2>", "<h2>b</h2><p>a"], "((<p>#text</p>)?(<h2>#text</h2>)?)+"),
    ],
)
def test_mismatches_become_optional_and_repeated_groups(htmls, expression):
    assert train_wrapper(htmls).expression() == f"<page>{expression}</page>"


elements = st.recursive(
    st.sampled_from(["<p>#text</p>", "<h2>#text</h2>", "<div>#text</div>"]),
    lambda inner: st.lists(inner, min_size=1, max_size=3).map(
        lambda p: f"<div>{''.join(p)}</div>"
    ),
    max_leaves=4,
)


@settings(deadline=None, derandomize=True, max_examples=300)
@given(st.lists(st.lists(elements, max_size=3).map("".join), min_size=1, max_size=4))
def test_wrapper_matches_all_training_pages(htmls):
    expression = train_wrapper(htmls).expression()
    assert all(re.fullmatch(expression, f"<page>{html}</page>") for html in htmls)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_wrapper_extracts_articles_shorter_than_boilerplate(layout):
    rng = random.Random(1)
    htmls, expected = zip(*(make_page(rng, layout, i % 9) for i in range(40)))
    wrapper = train_wrapper(htmls)
    assert tuple(extract_page_text(html, wrapper) for html in htmls) == expected


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>&amp;lt; <b>b</b>c&#x1F600;&nbsp;\n d<br>e<P title='>'>1 < 2",
            "&lt; bc😀 d\ne\n1 < 2",
        ),
        (
            "<p>a<button>no</button> b<span hidden><span>no</span>no</span>c<!-- <p>no",
            "a bc",
        ),
        (
            "<article><p>a<ul><li>b<li>c</ul><p>d<table><td>e<td>f</table>",
            "a\nb\nc\nd\ne\nf",
        ),
        ("<nav>no</nav><article></article><footer>no", ""),
        ("<nav><a href=/>no</a><article><h1>a</h1><p>long text", "a\nlong text"),
        ("plain text", "plain text"),
        ("<div>" * 5_000 + "deep", "deep"),
        ("<article>" + "<p>a</p><h2>b</h2>" * 20_000, "\n".join("ab" * 20_000)),
    ],
    ids=["inline", "hidden", "order", "empty", "unclosed", "plain", "deep", "long"],
)
def test_extracts_text_from_single_page(html, text):
    assert (
        extract_page_text(html)
        == extract_page_text(html, train_wrapper([html]))
        == text
    )


# Synthetic layouts that split an article across multiple container elements.
SPLIT_LAYOUTS = {
    "own header": """<header><h1>Site</h1></header><article><header><h1>{0}</h1><p>{noise}</header>
        <p>{1}<p>{2}<div class=comments><h1>{noise}</h1></div></article>""",
    "headline outside": "<main><h1>{0}</h1><article><p>{1}<p>{2}</article></main>",
    "headline in a box": """<div><h1>Site</h1></div><div id=story><div class=top><h1>{0}</h1></div>
        <div><p>{1}<p>{2}</div><div><p>{noise}</div></div><div><p>{noise}</div>""",
    "sections": """<div class=post><h1>{0}</h1><section><p>{1}</section><section><p>{2}</section>
        <div><p>{noise}</div></div><section><p>{noise}</section>""",
    "around an advert": """<div><h1>{0}</h1><div class=part><p>{1}</div><div class=x1>{noise}</div>
        <div class=part><p>{2}</div></div>""",
    "long table": "<div><h1>{0}</h1><p>{1}</p><table><tr><td>{2}</table></div><div>{noise}</div>",
    "no headline": """<h1>Site</h1><p>{noise}</p>
        <div><section><h2><a href="#one">{0}</a></h2><p>{1}</section><section><p>{2}</section>""",
}


@pytest.mark.parametrize("layout", SPLIT_LAYOUTS)
def test_extracts_full_article_split_across_containers(layout):
    rng = random.Random(3)
    articles = [[random_text(rng, size) for size in (4, 30, 80)] for _ in range(8)]
    htmls = [
        SPLIT_LAYOUTS[layout].format(*blocks, noise=random_text(rng, 9))
        for blocks in articles
    ]
    wrapper = train_wrapper(htmls)
    assert [extract_page_text(html, wrapper).split("\n") for html in htmls] == articles


@pytest.mark.parametrize(
    "element",
    ["<svg><title/></svg>", '<iframe src="x" />', "<script src=x/>no()</script>"],
)
def test_preserves_content_after_self_closing_element(element):
    assert extract_page_text(f"<article><p>a</p>{element}<p>b</p></article>") == "a\nb"


TAG_SOUP_PATTERN = r"(</?(p|div|a href|svg|td|page|span hidden|span)>|x|<|&){0,20}"


@settings(deadline=None, derandomize=True, max_examples=300)
@given(st.lists(st.from_regex(TAG_SOUP_PATTERN, fullmatch=True), min_size=1))
def test_malformed_html_does_not_raise(htmls):
    wrapper = train_wrapper(htmls[::2])
    assert all(isinstance(extract_page_text(html, wrapper), str) for html in htmls)


def test_handles_long_numeric_entities_and_many_distinct_class_names():
    assert (
        extract_page_text(f"<p>&#{'9' * 5_000}; &#{'0' * 5_000}65;")
        == "\N{REPLACEMENT CHARACTER} A"
    )
    html = "<ul>" + "".join(f"<li><p class=k{i:x}x>a" for i in range(2_000))
    assert extract_page_text(html) == "\n".join("a" * 2_000)


def test_duplicate_articles_are_not_treated_as_boilerplate():
    htmls = [
        f"<div class=ad>{n}</div><article><h1>Title</h1><p>The story.<p>{n}"
        for n in range(9)
    ]
    assert extract_page_text(htmls[0], train_wrapper(htmls)) == "Title\nThe story.\n0"


@pytest.mark.parametrize("n_notices", [1, 70])
def test_removes_notices_when_one_page_has_many_shorter_paragraphs(n_notices):
    rng = random.Random(6)
    articles = [[random_text(rng, 2_000)] for _ in range(7)] + [
        [random_text(rng, 2) for _ in range(400)]
    ]
    notices = "".join(
        f"<p>Subscribe to our made-up letter number {n}." for n in range(n_notices)
    )
    htmls = [
        f"<article><p>{'<p>'.join(blocks)}{notices}</article>" for blocks in articles
    ]
    wrapper = train_wrapper(htmls)
    assert [extract_page_text(html, wrapper).split("\n") for html in htmls] == articles


def test_infers_wrapper_for_large_host_in_multiple_rounds(spark, monkeypatch):
    monkeypatch.setattr(html_extraction, "FAN_IN", 6)
    rng = random.Random(2)
    layouts = [*LAYOUTS] * 10 + ["nameless"] * 50
    samples = [make_page(rng, layout, i % 7) for i, layout in enumerate(layouts)]
    rows = [
        (n, f"http://{layouts[n]}.test/{n}", html)
        for n, (html, _) in enumerate(samples)
    ]
    pages = table(spark, PAGE_SCHEMA, rows)
    wrappers_df = infer_wrappers(pages)
    assert index_by_id(wrappers_df, "wrapper") == index_by_id(
        infer_wrappers(pages.repartition(3)), "wrapper"
    )
    assert index_by_id(extract_main_text(pages, wrappers_df), "text") == {
        n: s[1] for n, s in enumerate(samples)
    }


def random_slug(rng):
    return "".join(rng.choices("bcdfghjklmnpqrstvwxz", k=12))


def extract_host_texts(spark, htmls):
    pages = table(
        spark,
        PAGE_SCHEMA,
        [(n, f"http://a.test/{n}", html) for n, html in enumerate(htmls)],
    )
    wrappers_df = infer_wrappers(pages)
    texts_by_id = index_by_id(extract_main_text(pages, wrappers_df), "text")
    return [texts_by_id[n] for n in range(len(htmls))], wrappers.loads(
        wrappers_df.first().wrapper
    )


def test_page_specific_ids_do_not_affect_extraction_on_small_or_large_hosts(spark):
    rng = random.Random(4)
    htmls, expected = zip(*(make_page(rng, "nameless", i % 9) for i in range(5_000)))
    htmls = [
        f"<div id={random_slug(rng)}>{random_text(rng, 3)}</div>{html}"
        for html in htmls
    ]
    for n_pages in (40, 5_000):
        actual, _ = extract_host_texts(spark, htmls[:n_pages])
        assert sum(text != article for text, article in zip(actual, expected)) == 0


def test_containers_with_page_specific_ids_share_one_wrapper_node(spark):
    rng = random.Random(5)
    articles = [(random_text(rng, 4), random_text(rng, 60)) for _ in range(200)]
    htmls = [
        f"""<div id={random_slug(rng)}>{random_text(rng, 9)}</div><article id={random_slug(rng)}>
        <div id=header-{random_slug(rng)}><h1>{headline}</h1></div><p>{body}<p>Tell a friend!</article>"""
        for headline, body in articles
    ]
    actual, wrapper = extract_host_texts(spark, htmls)
    assert len(wrapper.parts) == 2
    assert actual == ["\n".join(blocks) for blocks in articles]


def test_aligns_and_serializes_wide_elements_without_truncation():
    def make_element(class_ids):
        return wrappers.Part(
            "page", [wrappers.Part(f"div k{n}x ") for n in class_ids], [(1, 2)]
        )

    left = make_element(range(3_000))
    right = make_element(range(1, 3_001))
    matched_pairs = [(n + 1, n) for n in range(2_999)]
    assert wrappers.align(left, right) == [(0, None), *matched_pairs, (None, 2_999)]
    deserialized = wrappers.loads(wrappers.dumps(left))
    assert (len(deserialized.parts), deserialized.loops) == (3_000, [(1, 2)])


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "<p>a"),
        (2, "http://a.test", None),
        *[(None, "http://a.test", "<p>b")] * 2,
    ]
    pages = table(
        spark, f"{PAGE_SCHEMA}, text int, host int", [(*row, 7, 8) for row in rows]
    )
    extracted_df = extract_main_text(pages, infer_wrappers(pages)).select(
        "page_id", "text", "host"
    )
    assert Counter(map(tuple, extracted_df.collect())) == {
        (1, "a", 8): 1,
        (2, "", 8): 1,
        (None, "b", 8): 2,
    }
    assert (
        extract_main_text(pages.limit(0), infer_wrappers(pages.limit(0))).collect()
        == []
    )
    invalid_utf8_df = not_utf8(spark, "html")
    assert (
        extract_main_text(invalid_utf8_df, infer_wrappers(invalid_utf8_df)).first().text
        == "a\ufffd"
    )
