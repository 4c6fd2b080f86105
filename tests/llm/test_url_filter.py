"""Tests for URL rule matching and block propagation through redirects and canonical links."""

import random
from urllib.parse import urljoin

import pytest
from pyspark.sql import functions as F

from plotveil.llm.frames import create_local_df
from plotveil.llm.url_filter import apply_url_rules, extract_page_aliases
from plotveil.llm.urls import normalized_url_key, resolve_url
from tests.llm import brute_force
from tests.llm.support import (
    conflicting_columns_preserved,
    get_physical_plan,
    add_conflicting_columns,
)

RULES = [
    ("block", "bad.test", "/"),
    ("allow", "bad.test", "/fine"),
    ("allow", "good.test", "/"),
]


def run_url_filter(spark, urls, rules=RULES, links=(), **options):
    return apply_url_rules(
        add_conflicting_columns(
            create_local_df(spark, enumerate(urls), "n long, url string"), "host"
        ),
        create_local_df(spark, rules, "action string, host string, path string"),
        create_local_df(spark, links, "source string, target string"),
        **options,
    )


def test_longest_matching_rule_takes_precedence(spark):
    rng = random.Random(0)
    hosts = ["a", "b", "a.b", "b.a", "a.a.b", "ab", "é.b"]
    paths = ["", "/", "/a", "/a/", "/ab", "/a/b/", "/É"]
    rules = [
        tuple(map(rng.choice, (["allow", "block"], hosts, paths))) for _ in range(30)
    ]
    url_parts = [
        "a",
        "b",
        "A",
        ".",
        ".",
        ".b",
        "/",
        "/a",
        "É",
        "é",
        "?",
        "#",
        "://",
        ":80",
        "\n",
    ]
    urls = [
        "x://" + "".join(rng.choices(url_parts, k=rng.randint(0, 8)))
        for _ in range(3000)
    ]
    urls += [None, "", "a.b/a", "x://" + "a." * 50_000 + "b/a" + "/" * 100_000]
    result_df = run_url_filter(spark, urls, rules)
    rows = sorted(result_df.collect())
    expected = [brute_force.match_url_rule(url, rules) for url in urls]
    assert [(r.host, r.path, r.rule, r.rule and r.verdict) for r in rows] == expected
    assert {row.verdict for row in rows if not row.rule} == {"allow"}
    assert len({row.rule for row in rows}) > 8 and conflicting_columns_preserved(rows)
    assert not any(
        node in get_physical_plan(result_df)
        for node in ("Python", "Arrow", "Pandas", "NestedLoop")
    )


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    chain = [f"http://hop.test/{i}" for i in range(60)]
    links = [
        *zip(chain, chain[1:]),
        (chain[-1], "https://www.bad.test/x"),
        (chain[9], chain[2]),
    ]
    links += [
        ("http://good.test/", chain[0]),
        ("http://beyond.test/", "http://good.test/"),
    ]
    links += [("http://safe.test/", "http://bad.test/fine"), ("http://self.test/",) * 2]
    links += [(None, "http://bad.test/"), ("junk", "http://bad.test/"), links[0]]
    links.append(("http://short.test/", "http://BAD.test:80"))
    expected = {
        "http://short.test/": ("block", "bad.test/"),
        chain[30]: ("block", "www.bad.test/x"),
        "HTTPS://Hop.test:443/0?utm_source=x#top": ("block", "www.bad.test/x"),
        "http://beyond.test": ("block", "www.bad.test/x"),
        "https://www.bad.test/x": ("block", None),
        "http://good.test/": ("allow", None),
        "http://hop.test/0?page=2": ("allow", None),
        "http://safe.test/": ("allow", None),
        "http://self.test/": ("allow", None),
        "junk": ("allow", None),
        None: ("allow", None),
    }
    rows = sorted(run_url_filter(spark, [*expected] * 2, links=links).collect())
    assert [(row.verdict, row.blocked_as) for row in rows] == [*expected.values()] * 2


@pytest.mark.parametrize("stop_at_allowed", [False, True])
def test_block_propagation_matches_union_find_on_random_graph(spark, stop_at_allowed):
    rng = random.Random(1)
    hosts = rng.choices(["bad", "good", "other"], [1, 6, 30], k=600)
    urls = [f"http://{host}.test/{i}" for i, host in enumerate(hosts)]
    links = [tuple(rng.choices(urls, k=2)) for _ in range(330)]
    traversable_links = [
        link for link in links if not (stop_at_allowed and "good" in "".join(link))
    ]
    reachable_urls = brute_force.find_blocked_aliases(
        traversable_links, [url for url in urls if "bad" in url]
    )
    rows = run_url_filter(
        spark, urls, links=links, stop_at_allowed=stop_at_allowed
    ).collect()
    blocked_urls = {row.url for row in rows if row.verdict == "block"}
    assert (
        blocked_urls == {url for url in reachable_urls if "good" not in url}
        and 40 < len(blocked_urls) < 400
    )


def test_extracts_aliases_from_canonical_links_and_meta_refresh(spark):
    targets_by_html = {
        '<LINK href="/c?a=1&amp;b=2" REL="canonical">': ["http://s.test/c?a=1&b=2"],
        "<link rel=canonical href=//t.test/x><link rel=icon href=i>": [
            "http://t.test/x"
        ],
        """<meta http-equiv="Refresh" content="0; URL='../up'">""": [
            "http://s.test/up"
        ],
        '<meta http-equiv="refresh" content="30"><link rel="canonical" href="">': [],
        '<!-- <link rel="canonical" href="/no"> --><a rel="canonical" href="/no">': [],
        """<script>"<link rel='canonical' href='/no'>"</script>""": [],
        "<!--<link " * 50_000: [],
        None: [],
    }
    rows = [(f"http://s.test/dir/{i}", html) for i, html in enumerate(targets_by_html)]
    aliases = extract_page_aliases(
        create_local_df(spark, rows, "url string, html string")
    ).collect()
    assert [[r.target for r in aliases if r.source == url] for url, _ in rows] == [
        *targets_by_html.values()
    ]


def test_resolve_url_matches_urljoin(spark):
    bases = ["http://a.test/b/c/d?q#f", "https://a.test", "http://a.test/b/"]
    references = (
        "g ./g g/ /g //g.test ?y g?y#s #s . .. ../ ../../g ../../../g g/./h ftp://o/p"
    )
    pairs = [(base, reference) for base in bases for reference in references.split()]
    pairs_df = create_local_df(spark, pairs, "base string, reference string")
    actual = pairs_df.select(resolve_url(F.col("base"), F.col("reference"))).collect()
    assert [row[0] for row in actual] == [urljoin(*pair) for pair in pairs]


def test_url_key_strips_only_tracking_parameters(spark):
    urls = [
        "http://a/?utm_x=1&b=2&gclid=3",
        "http://a?not_utm_x=1",
        "http://a/#?b",
        "http:///p",
    ]
    keys = (
        create_local_df(spark, zip(urls), "url string")
        .select(normalized_url_key(F.col("url")))
        .collect()
    )
    assert [row[0] for row in keys] == ["a/?b=2", "a/?not_utm_x=1", "a/", None]


def test_handles_malformed_rules_and_empty_inputs(spark):
    malformed_rules = [
        ("BLOCK", "A.test", None),
        (None, "b.test", "/"),
        ("block", None, "/"),
    ]
    urls = ["http://a.test", "http://b.test/"]
    assert [
        row.verdict
        for row in sorted(run_url_filter(spark, urls, malformed_rules).collect())
    ] == ["block", "allow"]
    assert [row.verdict for row in run_url_filter(spark, urls, []).collect()] == [
        "allow",
        "allow",
    ]
    assert run_url_filter(spark, []).count() == 0
    with pytest.raises(ValueError, match="allow or block"):
        run_url_filter(spark, urls, [("deny", "a.test", "/")])
