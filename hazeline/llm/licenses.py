"""Detect license notices and license texts using only built-in Spark functions.

Each document is split into overlapping windows of three-word shingles, and each template into fragments that fit
the overlap. MinHash LSH retrieves candidate templates for each window. Candidates are verified by containment: the
fraction of the template's shingles found around the window. The cost per word is independent of the number of
templates.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.llm.corpus import row_key, extract_terms, text_or_empty
from hazeline.llm.license_templates import TEMPLATES
from hazeline.operators.layout import with_columns_evaluated_once
from hazeline.sources.workspace import materialize

SHINGLE_WORDS = 3
WINDOW = 12
STRIDE = 8

# Any sequence of this many consecutive shingles is fully contained in some window.
FRAGMENT = WINDOW - STRIDE + 1

# Each band index row is three numbers, so a broadcast of this size is a few dozen megabytes.
_MAX_BROADCAST_KEYS = 1_000_000


def bands_needed(
    fragment_size: int, rows_per_band: int, false_negative_rate: float
) -> int:
    """Return the number of LSH bands needed to miss a fragment with probability at most ``false_negative_rate``.

    A window and a fragment it contains have a Jaccard similarity J >= fragment_size / WINDOW, and share no band
    with probability (1 - J^rows_per_band)^bands.
    """
    return math.ceil(
        math.log(false_negative_rate)
        / math.log1p(-((fragment_size / WINDOW) ** rows_per_band))
    )


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    containment: float = 0.8,
    false_negative_rate: float = 1e-4,
    rows_per_band: int = 1,
) -> DataFrame:
    """Detect licenses by finding passages that contain at least a ``containment`` fraction of a template's shingles.

    Case, punctuation and spacing are ignored. The number of bands is derived from the shortest template, so that a
    passage with one intact fragment is missed with probability at most ``false_negative_rate``. Increasing
    ``rows_per_band`` gives fewer false positives but needs more bands, so it helps only if all templates are long.

    Returns one row per input row, even for null or duplicate ids: ``doc_id``, its ``matches`` (``license``,
    ``containment``) sorted by descending containment and then by name, and the top match's ``license``. Null and
    empty texts have no matches and a null license.
    """
    template_table = _build_template_table(docs.sparkSession, templates)
    num_templates, min_shingles = template_table.agg(
        F.count("*"), F.min(F.size(F.array_distinct("shingles")))
    ).first()
    if not num_templates or num_templates < sum(map(len, templates.values())):
        raise ValueError(
            f"templates are needed, each of at least {SHINGLE_WORDS} words"
        )
    num_bands = bands_needed(
        min(min_shingles, FRAGMENT), rows_per_band, false_negative_rate
    )

    fragments = _band_keys(template_table, FRAGMENT, 1, num_bands, rows_per_band)
    index = materialize(
        fragments.select(
            "band_key", "template", F.size("shingles").alias("length")
        ).distinct()
    )
    template_shingles = template_table.select(
        "template", "license", F.array_distinct("shingles").alias("wanted")
    )
    if index.count() <= _MAX_BROADCAST_KEYS:
        index = F.broadcast(index)
        template_shingles = F.broadcast(template_shingles)

    windows = _band_keys(
        _with_shingles(docs.select(row_key(), text_or_empty())),
        WINDOW,
        STRIDE,
        num_bands,
        rows_per_band,
    )
    margin = F.col("length") + WINDOW
    passage = F.slice(
        "shingles",
        F.greatest(F.col("start") - margin, F.lit(0)) + 1,
        WINDOW + 2 * margin,
    )
    candidates = (
        windows.join(index, "band_key")
        .select("key", "template", passage.alias("passage"))
        .distinct()
    )

    score = F.size(F.array_intersect("wanted", "passage")) / F.size("wanted")
    scored = candidates.join(template_shingles, "template").select(
        "key", "license", score.alias("containment")
    )
    verified = scored.filter(F.col("containment") >= containment)
    best_scores = verified.groupBy("key", "license").agg(
        F.max("containment").alias("containment")
    )
    sortable_match = F.struct(
        -F.col("containment"), F.struct("license", "containment").alias("match")
    )
    matches_by_key = best_scores.groupBy("key").agg(
        F.sort_array(F.collect_list(sortable_match))["match"].alias("matches")
    )
    scanned = docs.select(row_key()).join(matches_by_key, "key", "left")
    matches = F.coalesce("matches", F.array()).alias("matches")
    return scanned.select(
        "key.doc_id", F.get("matches", 0)["license"].alias("license"), matches
    )


def _build_template_table(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    passages = [
        F.struct(F.lit(name), F.lit(text))
        for name, texts in templates.items()
        for text in texts
    ]
    passage_array = F.array(*passages).cast(
        "array<struct<license: string, text: string>>"
    )
    df = spark.range(1, numPartitions=1).select(
        F.posexplode(passage_array).alias("template", "passage")
    )
    return materialize(_with_shingles(df.select("template", "passage.*")))


def _with_shingles(df: DataFrame) -> DataFrame:
    """Replace ``text`` with an ordered array of hashed ``shingles``, dropping rows too short to form a shingle."""
    tokenized = with_columns_evaluated_once(
        df, {"words": extract_terms("text")}
    ).filter(F.size("words") >= SHINGLE_WORDS)
    shingles = F.transform(
        F.slice("words", 1, F.size("words") - (SHINGLE_WORDS - 1)),
        lambda word, pos: F.xxhash64(
            word, *(F.get("words", pos + offset) for offset in range(1, SHINGLE_WORDS))
        ),
    )
    return with_columns_evaluated_once(tokenized, {"shingles": shingles}).drop(
        "text", "words"
    )


def _band_keys(
    df: DataFrame, width: int, stride: int, num_bands: int, rows_per_band: int
) -> DataFrame:
    """Return one row per window ``start`` and band, with its MinHash ``band_key``.

    A short final window is padded with its last shingle. Windows and bands are exploded into rows rather than kept
    in nested arrays, so that all hashing runs in generated code.
    """
    last_index = F.size("shingles") - 1
    starts = F.sequence(
        F.lit(0), F.greatest(last_index - width + stride, F.lit(0)), F.lit(stride)
    )
    shingle_cols = {
        f"member{offset}": F.get(
            "shingles", F.least(F.col("start") + offset, last_index)
        )
        for offset in range(width)
    }
    windows = df.withColumn("start", F.explode(starts)).withColumns(shingle_cols)
    salted = windows.withColumn(
        "salt",
        F.explode(F.array(*(F.xxhash64(F.lit(band)) for band in range(num_bands)))),
    )
    salts = [F.col("salt").bitwiseXOR(row) for row in range(rows_per_band)]
    minhashes = [
        F.least(*(F.xxhash64(F.col(name).bitwiseXOR(salt)) for name in shingle_cols))
        for salt in salts
    ]
    return salted.withColumn("band_key", F.xxhash64(*minhashes)).drop(
        "salt", *shingle_cols
    )
