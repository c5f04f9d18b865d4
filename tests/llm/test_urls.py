import random

import pyarrow as pa
from pyspark.sql import functions as F

from hazeline.llm.queries import URL_RULES
from hazeline.llm.stars import connected_components
from hazeline.llm.urls import classify_urls, build_rule_table
from tests.llm.corpora import make_df, find_connected_components, sort_null_safe

# All sites and pages in this file are synthetic test data.


def make_pages_df(spark, rows):
    pages_df = make_df(
        spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string()
    )
    return pages_df.withColumns(
        {
            name: F.lit(name)
            for name in ("host", "path", "rule", "verdict", "node", "targets")
        }
    )


def canonical_link_html(target):
    return f'<head><LINK href="{target}" rel=canonical></head>'


def test_connected_components_of_chains_and_hubs_match_brute_force(large_data_session):
    rng = random.Random(1)
    chain = rng.sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((199, n) for n in range(100, 160)),
        (300, 301),
        (301, 300),
    ]
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result = connected_components(
        make_df(
            large_data_session, [*edges, (7, 7), (8, None)], a=pa.int64(), b=pa.int64()
        )
    )
    assert sorted(map(tuple, result.collect())) == sorted(
        (node, min(component)) for node, component in components.items()
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://a.Example.COM/en/x?y#z": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?to=x://net/es/": ("example.com", "", None, "allow"),
        "://net/fr/\n1": ("net", "/fr/\n1", "net/fr/", "block"),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
        f"x://{'a.' * 50_000}net/es/": (
            f"{'a.' * 50_000}net",
            "/es/",
            "net/es/",
            "block",
        ),
        "file:///es/": ("", "/es/", None, "allow"),
        "example.net/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(page_id, url, None) for page_id in (1, 1, None) for url in cases]
    result = classify_urls(
        make_pages_df(spark, rows), build_rule_table(spark, URL_RULES)
    ).drop("blocked_alias")
    assert sort_null_safe(result.collect()) == sort_null_safe(
        (page_id, *cases[url]) for page_id, url, _ in rows
    )


def test_block_verdict_propagates_to_aliases_unless_explicitly_allowed(
    large_data_session,
):
    spark = large_data_session
    blocked_url = "https://bad.test/a?x=1&y=2"
    rules = [
        ("block", "BAD.test", "/"),
        ("allow", "good.test", "/"),
        ("block", "good.test", "/"),
        ("block", None, "/"),
    ]
    cases = [
        (
            "http://mirror.test/d/1",
            canonical_link_html(blocked_url.replace("&", "&amp;")),
            "block",
        ),
        ("https://mirror.test/d/1/?utm_source=feed#top", "", "block"),
        ("http://mirror.test/d/2", canonical_link_html("1"), "block"),
        ("http://mirror.test/e/f/3", canonical_link_html("../.././d/2"), "block"),
        (
            "http://mirror.test/4",
            "<meta content='0; URL=/e/f/3' http-equiv='Refresh'>",
            "block",
        ),
        ("http://other.test/", canonical_link_html("//mirror.test/4"), "block"),
        ("http://short.test/s", None, "block"),
        ("http://good.test/", canonical_link_html(blocked_url), "allow"),
        (
            "http://mirror.test/d/1?page=2",
            f'<a href="{blocked_url}"><link rel="next" href="{blocked_url}">',
            "allow",
        ),
        (
            "http://quiet.test/",
            f"<!-- {canonical_link_html(blocked_url)} --><script>'{canonical_link_html(blocked_url)}'</script>",
            "allow",
        ),
        (None, canonical_link_html(blocked_url), "allow"),
    ]
    redirect_rows = [
        ("http://short.test/s", "http://hop.test"),
        ("http://hop.test", "http://other.test/"),
        (None, blocked_url),
    ]
    pages_df = make_pages_df(
        spark, [(n, url, html) for n, (url, html, _) in enumerate(cases)]
    )
    redirects_df = make_df(spark, redirect_rows, url=pa.string(), target=pa.string())
    result = sorted(
        classify_urls(pages_df, build_rule_table(spark, rules), redirects_df).collect()
    )
    assert [row.verdict for row in result] == [verdict for _, _, verdict in cases]
    assert {(row.verdict, row.blocked_alias) for row in result} == {
        ("block", "bad.test/a?x=1&y=2"),
        ("allow", None),
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_urls(make_pages_df(spark, []), build_rule_table(spark, [])).collect()
        == []
    )
