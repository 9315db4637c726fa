"""Tests for URL rules, link extraction and block propagation. All sites and pages are synthetic."""

import random
from dataclasses import astuple
from urllib.parse import urljoin

import pytest
from pyspark.errors import PySparkException

from forecourt.llm import url_filters
from forecourt.llm.queries import URL_RULES
from forecourt.llm.url_filters import (
    ALLOW,
    BLOCK,
    Rule,
    apply_url_rules,
    extract_page_links,
)
from tests.helpers import assert_rows_equal, create_dataframe
from tests.llm.corpus import documents, find_connected_components

LINKS_SCHEMA = "source string, target string"
RULES_SCHEMA = "verdict string, host string, path string, blocks string"
LONG_PATH = "/fr/" + "x" * 100_000


def run_url_screening(spark, urls, links=(), rules=URL_RULES):
    urls_df = documents(spark, enumerate(urls)).withColumnRenamed("text", "url")
    return apply_url_rules(urls_df, rules, create_dataframe(spark, LINKS_SCHEMA, links))


@pytest.fixture(params=["list", "table"])
def given(request, spark):
    """Return a function that converts rules to a list or a DataFrame, depending on the param."""
    if request.param == "list":
        return list
    return lambda rules: create_dataframe(
        spark, RULES_SCHEMA, list(map(astuple, rules))
    )


def test_longest_matching_rule_takes_precedence(spark, given):
    cases = [
        (None, "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        ("a.net/es/", "", "", None, ALLOW),
        ("http://a.com", "a.com", "", None, ALLOW),
        ("http://a.com?x=/y", "a.com", "", None, ALLOW),
        ("http://É.A.COM/P#/q", "É.a.com", "/P", "com/", ALLOW),
        ("http://example.com/en/1", "example.com", "/en/1", "example.com/en/", BLOCK),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", ALLOW),
        (
            "x://a.www.example.com/en/?b",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        ("http://a.net/es", "a.net", "/es", None, ALLOW),
        ("http://a.net:80/es/", "a.net:80", "/es/", None, ALLOW),
        ("http://net/es/\n://b", "net", "/es/\n://b", "net/es/", BLOCK),
        ("http://a.net" + LONG_PATH, "a.net", LONG_PATH, "net/fr/", BLOCK),
    ]
    result = run_url_screening(
        spark, [case[0] for case in cases], rules=given(URL_RULES)
    )
    assert_rows_equal(result.select("url", "host", "path", "rule", "verdict"), cases)
    assert_rows_equal(
        result.select("node", "row", "_key").distinct(), [("node", "row", "_key")]
    )


def test_ties_prefer_longer_host_then_allow(spark, given):
    rules = [
        Rule(BLOCK, "a.org"),
        Rule(ALLOW, "org", "/x/"),
        Rule(BLOCK, "io"),
        Rule(ALLOW, "io"),
    ]
    result = run_url_screening(
        spark, ["http://a.org/x/", "http://b.io/"], rules=given(rules)
    )
    assert_rows_equal(
        result.select("rule", "verdict"), [("a.org/", BLOCK), ("io/", ALLOW)]
    )


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark, given):
    links = [
        ("http://short.org/1", "https://shop.com/"),
        ("http://SHOP.com#top", "http://uncrawled.net/es/"),
        ("http://short.org/1", "http://mirror.org/?p=1"),
        ("http://short.org/2", None),
        (None, "http://uncrawled.net/es/"),
    ]
    expected = [
        ("https://short.org/1#a", BLOCK, "uncrawled.net/es/"),
        ("http://mirror.org/?p=1", BLOCK, "uncrawled.net/es/"),
        ("https://shop.com/", ALLOW, None),
        ("http://mirror.org/?p=2", ALLOW, None),
        ("http://short.org/2", ALLOW, None),
        (None, ALLOW, None),
    ]
    result = run_url_screening(
        spark, [case[0] for case in expected], links, given(URL_RULES)
    )
    assert_rows_equal(result.select("url", "verdict", "blocked_alias"), expected)


@pytest.mark.usefixtures("as_if_huge")
def test_block_propagation_matches_brute_force_on_chains_cycles_and_hub(spark):
    rng = random.Random(0)
    suffixes = rng.choices(["org/", "com/", "net/es/"], [20, 3, 1], k=300)
    urls = [f"http://site.{suffix}{i}" for i, suffix in enumerate(suffixes)]
    links = [(url, urls[0]) for url in urls[:100]] + list(
        zip(urls[100:139], urls[101:140])
    )
    links += [tuple(rng.choices(urls[140:], k=2)) for _ in range(70)]
    components = find_connected_components(urls, links)
    blocked_components = {components[url] for url in urls if ".net" in url}
    blocked = {
        url
        for url in urls
        if components[url] in blocked_components and ".com" not in url
    }
    expected = [(url, BLOCK if url in blocked else ALLOW) for url in urls]
    assert_rows_equal(
        run_url_screening(spark, urls, links).select("url", "verdict"), expected
    )


@pytest.mark.usefixtures("as_if_huge")
def test_large_rule_list_with_host_skew_matches_brute_force(spark):
    rng = random.Random(0)
    hosts = ["org", "big.org", "a.big.org", "b.a.big.org", "xbig.org", "io", "c.io"]

    def sample_host_path(min_length):
        path = "".join(rng.choices("ab/", k=rng.randint(min_length, 8)))
        return rng.choices(hosts, [1, 9, 1, 1, 1, 1, 1])[0], "/" + path

    rule_count = url_filters.MAX_INLINE_RULES + 1
    rules = [
        Rule(rng.choice([ALLOW, BLOCK]), *sample_host_path(3))
        for _ in range(rule_count)
    ]
    host_paths = [sample_host_path(0) for _ in range(200)] + [
        (rules[0].host, rules[0].path)
    ] * 100

    def evaluate_rules(host, path):
        matches = [
            (
                len(rule.name),
                len(rule.host),
                rule.verdict == ALLOW,
                rule.name,
                rule.verdict,
            )
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        return max(matches, default=(None, ALLOW))[-2:]

    result = run_url_screening(
        spark, [f"http://{host}{path}" for host, path in host_paths], rules=rules
    )
    expected = [(*host_path, *evaluate_rules(*host_path)) for host_path in host_paths]
    assert_rows_equal(result.select("host", "path", "rule", "verdict"), expected)


def test_rules_table_handles_nulls_and_rejects_invalid_verdict(spark):
    rules = create_dataframe(
        spark,
        RULES_SCHEMA,
        [(BLOCK, "a.org", None), (None, "b.org", "/"), (BLOCK, None, "/")],
    )
    result = run_url_screening(spark, ["http://a.org/", "http://b.org/"], rules=rules)
    assert_rows_equal(
        result.select("rule", "verdict"), [("a.org/", BLOCK), (None, ALLOW)]
    )
    with pytest.raises(PySparkException, match="Not a rule: deny a.org"):
        run_url_screening(
            spark,
            [],
            rules=create_dataframe(spark, RULES_SCHEMA, [("deny", "a.org", "/")]),
        )


def test_extracts_links_from_html(spark):
    base = "https://a.org/x/y/z?q#f"
    hrefs = ["http://b.org/", "//c.org/p", "/r?a=1", "s", "../t/./u", "../../../v"]
    hrefs += ["..", "?n", "#g"]
    cases = {
        f'<link rel="canonical" href="{href}">': urljoin(base, href) for href in hrefs
    }
    cases |= {
        "<LINK\nHREF='/k?a&amp;b' rel=Canonical >": "https://a.org/k?a&b",
        """<meta content="0; URL='/m'" http-equiv="Refresh"/>""": "https://a.org/m",
    }
    no_link_cases = [
        None,
        "",
        '<link rel="stylesheet" href="/css"><meta http-equiv="refresh" content="30">',
        '<!-- <link rel="canonical" href="/old"> -->',
        '<script>"<link rel=canonical href=/js>"</script>',
        "<link <!--" * 50_000,
    ]
    rows = [(base, html) for html in [*cases, *no_link_cases]] + [
        (None, next(iter(cases)))
    ]
    links = extract_page_links(create_dataframe(spark, "url string, html string", rows))
    assert_rows_equal(links, [(base, target) for target in cases.values()])


def test_handles_empty_inputs_and_rejects_invalid_rules(spark, given):
    assert run_url_screening(spark, [], rules=given(URL_RULES)).collect() == []
    no_rules_result = run_url_screening(spark, ["http://a.net/es/"], rules=given([]))
    assert_rows_equal(no_rules_result.select("verdict"), [(ALLOW,)])
    for fields in [("deny", "a.org"), (BLOCK, "A.org"), (BLOCK, "a.org", "x")]:
        with pytest.raises(ValueError):
            Rule(*fields)
