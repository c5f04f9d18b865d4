"""Rule-based URL filtering with alias resolution, using only built-in functions.

A blocklist is easily bypassed by a mirror or a short link. Redirects and canonical links group such aliases into
connected components, and a block on any member propagates to the members that match no rule.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.columns import ColumnOrName
from hazeline.llm.stars import connected_components
from hazeline.operators.joins import lookup_join
from hazeline.operators.layout import with_columns_evaluated_once
from hazeline.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_TRACKING_PARAMETER = r"^(?:utm_\w+|gclid|fbclid)=|^$"

# Group 1 captures link and meta tags. The other branches skip comments and scripts.
_TAG = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
_CANONICAL_TARGET = r"""(?is)^link(?=.*\srel\s*=\s*["']?canonical\b).*?\shref\s*=\s*["']?\s*([^\s"']+)"""
_REFRESH_TARGET = r"""(?is)^meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?[;,]\s*url\s*=\s*["']?([^\s"']+)"""


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a DataFrame from a small collection of (``verdict``, ``host``, ``path``) rules."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_rules = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(typed_rules))


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Classify each row of ``pages`` (``page_id``, ``url``, ``html``) as allowed or blocked.

    A rule (``verdict``, ``host``, ``path``) matches URLs on its host or any subdomain by path prefix. The longest
    match wins, with ties going to allow. Rules with a null field are ignored. A page's own rule takes precedence,
    so an explicit allow overrides any blocked alias. A page with no matching rule is blocked if a rule blocks one
    of its aliases, crawled or not, and is allowed otherwise.

    Aliases come from canonical links and meta refresh redirects in the HTML, from ``redirects`` (``url``, ``target``)
    and from stripping tracking parameters or trailing slashes. Scheme and fragment are ignored when comparing URLs.

    Returns one row per input row, even with null or duplicate ids: ``page_id``, ``host``, ``path``, ``rule``,
    ``verdict`` and the ``blocked_alias`` that caused the block, if any. A URL that is null or lacks ``://`` has an
    empty host and path and is allowed.
    """
    parsed = materialize(
        pages.select(
            "page_id",
            "url",
            _address("url").alias("node"),
            _extract_link_targets().alias("targets"),
        )
    )
    links = parsed.select("url", F.explode("targets").alias("target"))
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    resolved = _with_absolute_target(links)
    link_edges = materialize(
        resolved.select(
            _address("url").alias("a"), _address("absolute").alias("b")
        ).dropna()
    )
    nodes = (
        parsed.select("node")
        .union(link_edges.select("a"))
        .union(link_edges.select("b"))
        .dropna()
        .distinct()
    )
    normalisation_edges = materialize(
        nodes.select(F.col("node").alias("a"), _normalise_address("node").alias("b"))
    )

    matches = materialize(
        _match_best_rules(
            normalisation_edges.select(F.explode(F.array("a", "b")).alias("node")),
            rules,
        )
    )
    components = connected_components(link_edges.union(normalisation_edges))
    blocked = components.join(matches.filter(F.col("verdict") == BLOCK), "node")
    blocked_aliases = materialize(
        blocked.groupBy("component").agg(F.min("node").alias("culprit"))
    )
    inherited_blocks = components.join(blocked_aliases, "component").select(
        "node", "culprit"
    )
    decisions = materialize(matches.join(inherited_blocks, "node", "full"))

    classified = parsed.join(decisions, "node", "left")
    return classified.select(
        "page_id",
        _host("url").alias("host"),
        _url_part("url", 2).alias("path"),
        "rule",
        F.coalesce(
            "verdict", F.when(F.col("culprit").isNull(), ALLOW).otherwise(BLOCK)
        ).alias("verdict"),
        F.when(F.col("rule").isNull(), F.col("culprit")).alias("blocked_alias"),
    )


def _url_part(url: ColumnOrName, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _HOST_PATH_QUERY, group), F.lit(""))


def _ascii_lower(text: ColumnOrName) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _host(url: ColumnOrName) -> Column:
    return _ascii_lower(_url_part(url, 1))


def _with_query(base: Column, query: Column) -> Column:
    return F.concat_ws("?", base, F.nullif(query, F.lit("")))


def _address(url: ColumnOrName) -> Column:
    """Return the URL without its scheme and fragment, or null if it has no host."""
    return F.when(
        _url_part(url, 1) != "",
        _with_query(F.concat(_host(url), _url_part(url, 2)), _url_part(url, 3)),
    )


def _as_url(address: ColumnOrName) -> Column:
    return F.concat(F.lit("://"), address)


def _normalise_address(address: ColumnOrName) -> Column:
    """Strip tracking parameters and trailing slashes from an address."""
    parameters = F.filter(
        F.split(_url_part(_as_url(address), 3), "&"),
        lambda param: ~param.rlike(_TRACKING_PARAMETER),
    )
    return _with_query(
        F.rtrim(F.substring_index(address, "?", 1), F.lit("/")),
        F.array_join(parameters, "&"),
    )


def _extract_link_targets() -> Column:
    """Extract the unresolved targets of canonical links and meta refresh redirects from ``html``."""

    def extract_target(tag: Column) -> Column:
        raw_target = F.concat(
            F.regexp_extract(tag, _CANONICAL_TARGET, 1),
            F.regexp_extract(tag, _REFRESH_TARGET, 1),
        )
        return F.replace(raw_target, F.lit("&amp;"), F.lit("&"))

    return F.array_remove(
        F.transform(F.regexp_extract_all("html", F.lit(_TAG), 1), extract_target), ""
    )


def _with_absolute_target(links: DataFrame) -> DataFrame:
    """Add an ``absolute`` column with ``target`` resolved against ``url``."""
    target = F.col("target")
    origin = _as_url(_url_part("url", 1))
    path = _url_part("url", 2)
    dot_segments = F.regexp_extract(target, r"^(?:\.\.?/)*+", 0)
    depth = (
        F.size(F.split(path, "/")) - 1 - F.regexp_count(dot_segments, F.lit(r"\.\./"))
    )
    base_dir = F.array_join(
        F.slice(F.split(path, "/"), 1, F.greatest(depth, F.lit(1))), "/"
    )
    absolute = (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), F.concat(F.lit(":"), target))
        .when(target.startswith("/"), F.concat(origin, target))
        .when(target.startswith("?"), F.concat(origin, path, target))
        .when(
            target.rlike("^[^#]"),
            F.concat(
                origin,
                base_dir,
                F.lit("/"),
                F.substr(target, F.length(dot_segments) + 1),
            ),
        )
    )
    return with_columns_evaluated_once(links, {"absolute": absolute})


def _match_best_rules(nodes: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best ``rule`` and its ``verdict`` for each ``node`` with a match, joining on host suffixes."""
    valid_rules = rules.select(
        "verdict", _ascii_lower("host").alias("suffix"), F.col("path").alias("prefix")
    ).dropna()
    max_depth = valid_rules.agg(F.max(F.size(F.split("suffix", r"\.")))).first()[0] or 1
    parsed = with_columns_evaluated_once(
        nodes,
        {"host": _url_part(_as_url("node"), 1), "path": _url_part(_as_url("node"), 2)},
    )
    suffixes = F.array_distinct(
        F.array(
            *(
                F.substring_index("host", ".", -depth)
                for depth in range(1, max_depth + 1)
            )
        )
    )
    candidates = lookup_join(
        parsed.withColumn("suffix", F.explode(suffixes)),
        valid_rules,
        ["suffix"],
        "node",
    )
    rule = F.concat("suffix", "prefix")
    priority = F.struct(
        F.length(rule), F.col("verdict") == ALLOW, rule.alias("rule"), "verdict"
    )
    best = (
        candidates.filter(F.col("path").startswith(F.col("prefix")))
        .groupBy("node")
        .agg(F.max(priority).alias("best"))
    )
    return best.select("node", "best.rule", "best.verdict")
