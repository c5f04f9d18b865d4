"""I-Match document fingerprints with randomised lexicons, with built-in functions only.

A signature is the hash of a document's sorted distinct terms within a lexicon that leaves out the commonest and
the rarest terms. It survives reordering and changes to terms outside the lexicon. Signatures under random subsets
of the lexicon also survive some changes inside it (Kolcz, Chowdhury and Alspector, "Improved Robustness of
Signature-Based Near-Replica Detection via Lexicon Randomization", 2004).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.columns import ColumnOrName
from hazeline.llm.corpus import row_key, extract_terms, text_or_empty
from hazeline.operators.joins import lookup_join
from hazeline.sources.workspace import materialize

# The share of the lexicon in each subset. Large subsets tell near copies, small ones still agree on partial copies.
SUBSET_FRACTIONS = (1.0, *[2 / 3] * 3, *[1 / 8] * 4, *[1 / 32] * 6, *[1 / 128] * 10)

_EMPTY_SIGNATURE = "-"

# A term is one number, so this many are a few dozen megabytes.
_MOST_BROADCAST_TERMS = 1_000_000


def build_lexicon(
    docs: DataFrame, min_idf: float = 2.0, max_idf: float = 8.0
) -> DataFrame:
    """The hashed ``term``s whose ln(rows / rows that hold the term) lies in the band. Every row counts."""
    occurrences = docs.select(
        F.explode(F.array_distinct(extract_terms(text_or_empty()))).alias("word")
    )
    frequencies = occurrences.groupBy(F.xxhash64("word").alias("term")).count()
    idf = F.log(docs.count() / F.col("count"))
    return materialize(frequencies.filter(idf.between(min_idf, max_idf)).select("term"))


def compute_fingerprints(
    docs: DataFrame, lexicon: DataFrame, shares: Sequence[float] = SUBSET_FRACTIONS
) -> DataFrame:
    """One row per distinct id and text, nulls included: ``doc_id``, the text's ``sha256`` and its ``fingerprint``.

    A fingerprint has one hexadecimal signature per subset, parted by colons, with ``-`` where the text has no term
    of the subset. A null text is empty. A text without any lexicon term is signed by its exact content instead, so
    it resembles only its copies. Fingerprints are comparable if made with the same lexicon and shares.
    """
    words = F.posexplode_outer(F.array_distinct(extract_terms("text"))).alias(
        "place", "word"
    )
    texts = docs.select(row_key(), text_or_empty())
    first = F.coalesce("place", F.lit(0)) == 0
    occurrences = texts.select("key", "text", words).select(
        "key.*",
        F.xxhash64("word").alias("term"),
        F.when(first, F.sha2("text", 256)).alias("sha256"),
    )
    codes = lexicon.select("term", F.hash("term").alias("code"))
    if lexicon.count() <= _MOST_BROADCAST_TERMS:
        coded = occurrences.join(F.broadcast(codes), "term", "left")
    else:
        coded = lookup_join(occurrences, codes, ["term"], "version", "left")
    kept = coded.filter("code IS NOT NULL OR sha256 IS NOT NULL").groupBy(
        "doc_id", "version"
    )
    documents = kept.agg(
        F.max("sha256").alias("sha256"),
        F.sort_array(F.collect_set("code")).alias("codes"),
    )

    subsets = F.array(
        *(_lexicon_subset(number, share) for number, share in enumerate(shares))
    )
    signatures = F.transform(
        subsets,
        lambda held: F.when(F.size(held) > 0, _signature(held)).otherwise(
            _EMPTY_SIGNATURE
        ),
    )
    exact = F.array(
        _signature(F.col("sha256")), *[F.lit(_EMPTY_SIGNATURE)] * (len(shares) - 1)
    )
    fingerprint = F.array_join(
        F.when(F.size("codes") > 0, signatures).otherwise(exact), ":"
    )
    return documents.select("doc_id", "sha256", fingerprint.alias("fingerprint"))


def fingerprint_similarity(a: ColumnOrName, b: ColumnOrName) -> Column:
    """From 0 to 1: of the subsets in which either fingerprint has a term, the share with equal signatures."""
    verdicts = F.zip_with(
        F.split(a, ":"),
        F.split(b, ":"),
        lambda x, y: F.when((x != _EMPTY_SIGNATURE) | (y != _EMPTY_SIGNATURE), x == y),
    )
    share = F.try_divide(
        F.array_size(F.filter(verdicts, lambda same: same)),
        F.array_size(F.array_compact(verdicts)),
    )
    return F.coalesce(share, F.equal_null(a, b).cast("double"))


def _lexicon_subset(number: int, share: float) -> Column:
    """The ``codes`` in one random subset of the lexicon, which a hash draws alike for every document."""
    highest = round(share * (2**32 - 1)) - 2**31
    return F.filter("codes", lambda code: F.hash(code, F.lit(number)) <= highest)


def _signature(value: Column) -> Column:
    return F.lpad(F.lower(F.hex(F.xxhash64(value))), 16, "0")
