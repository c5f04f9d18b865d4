"""Finding secrets, and credentials that come in several parts, with built-in functions only.

Some strings are findings by themselves. Others, such as a user name, a host or a 40-character key, are common in
harmless text. They are reported only when a complementary part lies anywhere in the same
*scope*: a stretch of text without a blank line or a ``[section]`` header.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.columns import any_of
from hazeline.llm.corpus import row_key, text_or_empty
from hazeline.sources.workspace import materialize


class Pattern(NamedTuple):
    """A regular expression whose only capturing group, the value, ends the match. A shorter value is no finding."""

    kind: str
    regex: str
    min_length: int = 1


STRONG_KINDS = ("assign", "access", "hex")

# Each weak kind, and the kinds that make it worth reporting.
COMPLEMENTS = {
    "identifier": ("assign", "hex", "secret"),
    "secret": ("access", "identifier", "endpoint"),
    "endpoint": ("assign", "access", "hex", "secret"),
}
KINDS = (*STRONG_KINDS, *COMPLEMENTS)

_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""

# A text without any of these has no finding, since every other kind needs one of them.
_SECRET_PATTERNS = (
    Pattern(
        "assign",
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)",
        6,
    ),
    Pattern("access", r"(AKIA[A-Z0-9]{16,})"),
    Pattern("hex", r"([0-9a-f]{24,})"),
    Pattern(
        "secret",
        rf"(?i:pwd|pass(?:phrase)?|[_-]key|accountkey){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=!#$%*@-]+)",
        4,
    ),
    Pattern("secret", r"://[^\s:/@]+:([^\s/@]+)(?=@)"),
    Pattern(
        "secret",
        r"(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=]))(?=[a-z0-9+/]*[A-Z])(.{40})",
    ),
)
_CONTEXT_PATTERNS = (
    Pattern(
        "identifier",
        rf"(?i:(?:client|key|app|user)[_ -]?id|account_?(?:sid|name)|user(?:name)?){_ASSIGNMENT_OPERATOR}([\w.@-]+)",
    ),
    Pattern("identifier", r"://([^\s:/@]+)(?=:[^\s/@]+@)"),
    Pattern("endpoint", r"://(?:[^\s/@]+@)?([A-Za-z0-9][\w.-]*(?::[0-9]+)?)"),
    Pattern(
        "endpoint",
        rf"(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_OPERATOR}([A-Za-z0-9][\w.-]*+(?::[0-9]+)?)(?!://)",
    ),
    Pattern("scope", r"(\n)(?=[\t\r ]*(?:\n|\[[^\]\n]*\][\t\r ]*\n))"),
)


def scan_secrets(docs: DataFrame, reach: int | None = None) -> DataFrame:
    """Find secrets, and the weak parts with a complement in their scope: at any distance, unless ``reach`` sets one.

    Matches are leftmost and do not overlap within one pattern. The strong kinds are always reported: ``assign``,
    a password or token with its name; ``access``, a cloud access key id; and ``hex``, a long hexadecimal run.

    Returns one row per input row, whatever its id: ``doc_id`` and its ``spans`` (``kind``, ``start``, exclusive
    ``end``, in code points from 0), ordered by start and then as in ``KINDS``. Null and empty texts have none.
    A span's ``value_start`` is where the part to redact begins, which for an assignment is after the name.
    """
    if reach is not None and reach < 1:
        raise ValueError("reach must be positive")
    parts = materialize(_find_matches(docs.select(row_key(), text_or_empty())))
    strong = parts.filter(F.col("kind").isin(*STRONG_KINDS))
    weak = parts.filter(F.col("kind").isin(*COMPLEMENTS)).join(
        strong, ["key", "value_start", "end"], "left_anti"
    )
    order = F.array_position(F.lit(list(KINDS)), F.col("kind"))
    ranked = F.struct(
        "start", order, F.struct("kind", "start", "end", "value_start").alias("span")
    )
    reported = strong.unionByName(
        _filter_by_complement_in_scope(weak, parts)
        if reach is None
        else _filter_by_nearby_complement(weak, parts, reach)
    )
    found = reported.groupBy("key").agg(
        F.sort_array(F.collect_set(ranked))["span"].alias("spans")
    )
    scanned = docs.select(row_key()).join(found, "key", "left")
    return scanned.select("key.doc_id", F.coalesce("spans", F.array()).alias("spans"))


def _find_matches(texts: DataFrame) -> DataFrame:
    """Every match as ``key``, ``scope``, ``kind``, ``start``, ``end`` and ``value_start``."""
    suspect = texts.filter(
        any_of(F.col("text").rlike(pattern.regex) for pattern in _SECRET_PATTERNS)
    )
    matches = [
        _matches(pattern, number)
        for number, pattern in enumerate((*_SECRET_PATTERNS, *_CONTEXT_PATTERNS))
    ]
    steps = (
        suspect.select("key", F.inline(F.concat(*matches)))
        .repartition("key")
        .distinct()
    )
    end = F.sum("step").over(Window.partitionBy("key", "pattern").orderBy("ordinal"))
    starts = {
        "start": F.col("end") - F.col("length"),
        "value_start": F.col("end") - F.col("value_length"),
    }
    located = steps.withColumn("end", end).filter("long_enough").withColumns(starts)
    scope = F.count_if(F.col("kind") == "scope").over(
        Window.partitionBy("key").orderBy("start")
    )
    return located.select("key", scope.alias("scope"), "kind", "end", *starts).filter(
        "kind != 'scope'"
    )


def _matches(pattern: Pattern, number: int) -> Column:
    """For each match, the ``length`` of its span and the ``step`` from the end of the match before to its own end."""
    found = F.arrays_zip(
        F.split("text", pattern.regex).alias("gap"),
        F.regexp_extract_all("text", F.lit(pattern.regex), 0).alias("whole"),
        F.regexp_extract_all("text", F.lit(pattern.regex), 1).alias("value"),
    )
    return F.transform(
        F.filter(found, lambda match: match["whole"].isNotNull()),
        lambda match, ordinal: F.struct(
            F.lit(number).alias("pattern"),
            F.lit(pattern.kind).alias("kind"),
            ordinal.alias("ordinal"),
            (F.length(match["gap"]) + F.length(match["whole"])).alias("step"),
            F.length(match["whole" if pattern.kind in STRONG_KINDS else "value"]).alias(
                "length"
            ),
            F.length(match["value"]).alias("value_length"),
            (F.length(match["value"]) >= pattern.min_length).alias("long_enough"),
        ),
    )


def _filter_by_complement_in_scope(weak: DataFrame, parts: DataFrame) -> DataFrame:
    """The ``weak`` parts with a complement in their scope that is not the same piece of text.

    If any part of a kind lies wholly before or after a weak one, so does the first to end or the last to start.
    """
    extremes = F.min("end").alias("first_end"), F.max("start").alias("last_start")
    own = weak.alias("own")
    other = parts.groupBy("key", "scope", "kind").agg(*extremes).alias("other")
    together = [
        F.col(f"own.{name}") == F.col(f"other.{name}") for name in ("key", "scope")
    ]
    apart = (F.col("first_end") <= F.col("own.start")) | (
        F.col("last_start") >= F.col("own.end")
    )
    return own.join(other, [*together, apart, _is_complementary()], "left_semi")


def _filter_by_nearby_complement(
    weak: DataFrame, parts: DataFrame, reach: int
) -> DataFrame:
    """The ``weak`` parts with a complement nearby that is not the same piece of text, possibly more than once.

    Intervals meet in bins as wide as the reach, so a part is held against a bounded number of others.
    """

    def bins(margin: int) -> Column:
        first = F.col("start") - margin
        last = F.col("end") + margin
        return F.explode(F.sequence(F.floor(first / reach), F.floor(last / reach)))

    own = weak.withColumn("bin", bins(reach)).alias("own")
    other = parts.withColumn("bin", bins(0)).alias("other")
    together = [
        F.col(f"own.{name}") == F.col(f"other.{name}")
        for name in ("key", "scope", "bin")
    ]
    gap = F.greatest(
        F.col("own.start") - F.col("other.end"), F.col("other.start") - F.col("own.end")
    )
    return own.join(
        other, [*together, gap.between(0, reach), _is_complementary()], "left_semi"
    ).drop("bin")


def _is_complementary() -> Column:
    pairings = (
        (F.col("own.kind") == kind) & F.col("other.kind").isin(*needs)
        for kind, needs in COMPLEMENTS.items()
    )
    return any_of(pairings)
