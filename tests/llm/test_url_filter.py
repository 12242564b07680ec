from urllib.parse import urljoin

from corpus_rows import index_by_id, uses_python_udf, table

from candlewright.llm import url_filter
from candlewright.llm.queries import URL_RULES

# All hostnames in these tests are fictional.
LINK_SCHEMA = "url string, target string"


def judge(spark, urls, rules, links=()):
    pages = table(spark, "url string", [[url] for url in urls])
    rules_df = url_filter.create_rule_table(spark, rules)
    return url_filter.apply_url_rules(pages, rules_df, table(spark, LINK_SCHEMA, links))


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://A.Example.ORG/es/1?x#y": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/19": (
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?to=/es/": ("example.org", "", None, "allow"),
        "http://É.com/de/?u=http://b.org/": ("É.com", "/de/", "com/de/", "block"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "http://tie.net/": ("tie.net", "/", "tie.net/", "allow"),
        "file:///de/": ("", "/de/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    verdicts_df = judge(
        spark,
        expected,
        [*URL_RULES, ("block", "tie.net", "/"), ("allow", "tie.net", "/")],
    )
    assert index_by_id(verdicts_df, "host", "path", "rule", "verdict") == expected
    assert not uses_python_udf(verdicts_df)


def test_host_with_many_labels_matches_most_specific_rule(spark):
    urls = [
        f"http://{'a.' * 30_000}{domain}/" for domain in ("good.bad.test", "bad.test")
    ]
    verdicts_df = judge(
        spark, urls, [("block", "bad.test", "/"), ("allow", "good.bad.test", "/")]
    )
    assert index_by_id(verdicts_df, "verdict") == dict(zip(urls, ["allow", "block"]))


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark):
    hops = [f"http://hop.test/{i}" for i in range(6)]
    links = [
        *zip(hops, hops[1:]),
        (hops[-1], "https://www.bad.test/never-crawled"),
        ("http://good.test/", hops[0]),
        ("http://a.test/", "http://b.test/"),
        (None, hops[0]),
        ("no address", hops[0]),
    ]
    blocked = "block", "www.bad.test/never-crawled"
    expected = {
        hops[0]: blocked,
        "https://HOP.test/3#top": blocked,
        "http://hop.test/3?page=2": ("allow", None),
        "http://good.test/": ("allow", None),
        "http://a.test/": ("allow", None),
        "no address": ("allow", None),
    }
    rules = [("block", "bad.test", "/"), ("allow", "good.test", "/")]
    assert (
        index_by_id(judge(spark, expected, rules, links), "verdict", "blocked_alias")
        == expected
    )


def test_extracts_canonical_and_meta_refresh_aliases(spark):
    base_url = "https://a.test/x/y/z.html?q=1"
    targets = [
        "http://b.test/",
        "//c.test/1",
        "/root",
        "near",
        "../up/./f?k",
        "?p=2",
        "../../..",
        ".",
    ]
    htmls = [f'<LINK href="{target}" rel=canonical>' for target in targets] + [
        "<meta content=\"0; URL='/moved?a&amp;b'\" http-equiv='Refresh'>",
        "<!-- <link rel=canonical href=/no> --><script>'<link rel=canonical href=/no>'</script>",
        '<link rel="stylesheet" href="/no"><meta http-equiv=refresh content=30>',
        "<link rel=canonical href=mailto:a><link rel=canonical>" + "<!--" * 50_000,
        None,
    ]
    pages = table(
        spark, "url string, html string", [(base_url, html) for html in htmls]
    )
    actual = [
        row.target
        for row in url_filter.extract_declared_aliases(pages).dropna().collect()
    ]
    assert actual == [urljoin(base_url, target) for target in [*targets, "/moved?a&b"]]


def test_infers_normalized_url_as_alias(spark):
    normalized_urls = {
        "http://me@WWW.a.com.:80/en/../de/index.html?utm_source=x&p=1#top": "https://a.com/de/?p=1",
        "http://m.a.com/de/?gclid=1": "https://a.com/de/",
    }
    urls = [
        *normalized_urls,
        "http://m.com/de/?p=1#top",
        "http://a.com:8080/de/",
        "no address",
        None,
    ]
    pages = table(spark, "url string", [[url] for url in urls])
    assert index_by_id(url_filter.infer_aliases(pages), "target") == normalized_urls


def test_handles_edge_case_rows(spark):
    rows = [(None, "http://a.com/de/" + "x" * 100_000, "old", 7)] * 2
    pages = table(spark, "page_id long, url string, verdict string, address int", rows)
    rules = url_filter.create_rule_table(spark, URL_RULES)
    links = table(spark, LINK_SCHEMA, [])
    verdicts_df = url_filter.apply_url_rules(pages, rules, links)
    assert (
        verdicts_df.select("page_id", "verdict", "address").collect()
        == [(None, "block", 7)] * 2
    )
    assert judge(spark, [], []).count() == 0
