"""Classify URLs using allow and block rules, and propagate blocks to their aliases.

Redirects and canonical links mark two URLs as aliases of the same page. They form a graph whose
connected components are computed in Spark. A URL with no matching rule is blocked if a rule blocks
any URL in its component. An explicitly allowed URL stays allowed regardless of its aliases.

Only DataFrame functions are used, and neither the rules nor the links need to fit on one machine.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotveil.llm.frames import named, unnest_row, nest_row
from plotveil.llm.urls import (
    normalized_url_key,
    extract_alias_references,
    extract_host,
    extract_path,
    resolve_url,
)
from plotveil.operators.graphs import connected_components
from plotveil.operators.joins import drop_matching, lookup_join
from plotveil.storage import materialize, materialize_with_metrics

ALLOW, BLOCK = "allow", "block"


def extract_page_aliases(
    pages: DataFrame, *, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Return a `source` and `target` URL for each canonical link and meta refresh redirect."""
    references = pages.select(
        named(url_column).alias("source"),
        F.explode_outer(extract_alias_references(named(html_column))).alias(
            "reference"
        ),
    )
    target = resolve_url(F.col("source"), F.col("reference")).alias("target")
    return references.dropna().select("source", target)


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best matching `rule` and its `action` for each `host` and `path` with a match.

    Each URL is expanded to its host suffixes and then, for suffixes that have rules, to one path
    prefix per distinct rule path length. Both steps are equi-joins, so the work doesn't grow with
    the number of rules.
    """
    rules = rules.select(
        extract_host(F.concat(F.lit("://"), "host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
        F.lower("action").alias("action"),
    )
    rules, max_labels, n_invalid_actions = materialize_with_metrics(
        rules.filter("domain != '' AND action IS NOT NULL")
        .groupBy("domain", "prefix")
        .agg(F.min("action").alias("action")),
        "max(size(split(domain, '[.]')))",
        f"count_if(action NOT IN ('{ALLOW}', '{BLOCK}'))",
    )
    if n_invalid_actions:
        raise ValueError(f"a rule's action must be {ALLOW} or {BLOCK}")

    n_labels = F.least(F.size(F.split("host", "[.]")), F.lit(max(max_labels, 1)))
    prefix_lengths = rules.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    domains = (
        urls.distinct()
        .withColumn("n", F.explode(F.sequence(F.lit(1), n_labels)))
        .withColumn("domain", F.expr("substring_index(host, '.', -n)"))
    )
    prefixes = (
        lookup_join(domains, prefix_lengths, "domain")
        .withColumn("length", F.explode("lengths"))
        .filter("length <= length(path)")
        .select("host", "path", "domain", F.left("path", "length").alias("prefix"))
    )
    rule = F.concat("domain", "prefix").alias("rule")
    best_rule = F.max(
        F.struct(F.length(rule), F.col("action") == ALLOW, rule, "action")
    ).alias("best")
    best_matches = (
        lookup_join(prefixes, rules, ["domain", "prefix"])
        .groupBy("host", "path")
        .agg(best_rule)
    )
    return best_matches.select("host", "path", "best.rule", "best.action")


def _url_components(url: Column) -> list[Column]:
    return [
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        normalized_url_key(url).alias("id"),
    ]


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    aliases: DataFrame,
    *,
    url_column: str = "url",
    stop_at_allowed: bool = False,
) -> DataFrame:
    """Add `host`, `path`, the matching `rule`, `verdict` and `blocked_as` columns to `pages`.

    `rules` has `action`, `host` and `path` columns. A rule matches its host and all subdomains by
    path prefix. The longest rule takes precedence, and allow wins ties. `aliases` has `source` and
    `target` URLs, from `extract_page_aliases` or a crawler's redirects, which need not appear in
    `pages`. `blocked_as` is the blocked URL from which a page inherits its verdict. The default
    verdict is allow. With `stop_at_allowed`, blocks don't propagate through explicitly allowed
    URLs, so a blocked page can't get an allowed site's mirrors blocked by linking to that site.

    A null or malformed URL has an empty host and path, and matches no rules or aliases. Rules with
    no host or action are ignored, and a null rule path matches all paths. Duplicate pages are
    preserved, duplicate rules and links count once, and cycles are supported. Any input may be
    empty; empty `pages` returns no rows. Existing columns with the same names are overwritten.
    """
    edges = aliases.select(
        *(
            normalized_url_key(F.col(endpoint)).alias(endpoint)
            for endpoint in ("source", "target")
        )
    )
    edges = materialize(edges).filter("source != target")
    # Match rules against the normalized form of alias URLs, regardless of how a page wrote them.
    vertices = edges.select(F.explode(F.array("source", "target")).alias("key"))
    vertices = vertices.select(*_url_components(F.concat(F.lit("://"), "key")))
    pages = nest_row(pages, *_url_components(named(url_column)))
    urls = pages.select("host", "path").union(vertices.select("host", "path"))
    # Hint a sort-merge join: this grows with `pages` but compresses well enough to look broadcastable.
    rule_matches = materialize(_match_rules(urls, rules)).hint("merge")

    if stop_at_allowed:
        allowed = lookup_join(
            vertices, rule_matches.filter(F.col("action") == ALLOW), ["host", "path"]
        ).select("id")
        allowed = materialize(allowed.distinct())
        for endpoint in ("source", "target"):
            edges = drop_matching(
                edges, allowed.toDF(endpoint), endpoint, are_distinct=True
            )
    components = connected_components(edges)
    blocked = lookup_join(
        vertices, rule_matches.filter(F.col("action") == BLOCK), ["host", "path"]
    )
    min_blocked_id = F.min("id").alias("origin")
    block_origins = (
        lookup_join(blocked, components, "id").groupBy("component").agg(min_blocked_id)
    )
    inherited_blocks = lookup_join(components, block_origins, "component").select(
        "id", "origin"
    )

    joined = lookup_join(
        lookup_join(pages, rule_matches, ["host", "path"], "left"),
        inherited_blocks,
        "id",
        "left",
    )
    alias_verdict = F.when(F.isnull("origin"), ALLOW).otherwise(BLOCK)
    return unnest_row(
        joined,
        {
            "host": F.col("host"),
            "path": F.col("path"),
            "rule": F.col("rule"),
            "verdict": F.coalesce("action", alias_verdict),
            "blocked_as": F.when(F.isnull("action"), F.col("origin")),
        },
    )
