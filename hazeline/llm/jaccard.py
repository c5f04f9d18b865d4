"""Exact Jaccard similarity self-join on word shingles, using prefix filtering and T-occurrence search.

A document with n shingles must share at least T = ceil(similarity * n) of them with any match, so the match appears
in at least one of its n - T + 1 shortest inverted lists. Spark computes list lengths over the whole corpus and
groups the documents of each short list into a block. Within each block, DivideSkip (``divide_skip``) merges short
lists, probes long ones and keeps the documents with enough overlap. Shingles are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm import arrays
from hazeline.llm.blocks import find_group_representatives, find_scored_pairs
from hazeline.llm.corpus import (
    ROW_KEY_TYPE,
    digest,
    row_key,
    text_or_empty,
    exclude_docs,
)
from hazeline.llm.divide_skip import scored_links, spanning_links
from hazeline.sources.workspace import materialize

# To rule out a document, the prefilter samples this multiple of the number of shingles a match may be missing.
_PREFILTER_MARGIN = Fraction(5, 3)


class SimilarPairs(NamedTuple):
    """A join result in which documents with identical shingle sets form one class, identified by its smallest id.

    ``members`` has one row per input row: ``doc_id``, ``n_shingles``, ``class_id`` and ``n_links``, the number of
    other rows it is similar to. ``pairs`` has one row per pair of similar classes: ``class_a``, ``class_b`` and
    ``similarity``. A class containing only null ids has a null class id and comes second in a pair.
    """

    members: DataFrame
    pairs: DataFrame


def find_similar_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    chunk_members: int = 1024,
) -> DataFrame:
    """Find connected components of documents whose shingle sets have a Jaccard similarity of at least ``similarity``.

    Text is split on ASCII whitespace, with A-Z lowercased. A text of fewer than ``shingle_words`` words forms one
    shingle; a null or blank text has no shingles and matches nothing. The threshold is exact and inclusive.
    ``chunk_members`` limits memory per task and does not affect the result.

    Returns one row per input row, including duplicates: ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest id in the row's component, which is null only if all ids in the component are null.
    """
    threshold = Fraction(similarity).limit_denominator(10**6)
    sketches, candidates, sets = _deduplicate_sets(docs, shingle_words, threshold)
    search = partial(spanning_links, similarity=threshold)
    representatives = find_group_representatives(
        _blocks(sets, threshold), sets, search, chunk_members
    )
    labels = sets.join(representatives, "node", "left").select(
        "content", F.coalesce("leader", "rank").alias("leader")
    )
    labelled = sketches.join(
        candidates.distinct().join(labels, "content"), "key", "left"
    )
    component = F.coalesce("leader", "key.doc_id").alias("component_id")
    return labelled.select("key.doc_id", F.col("size").alias("n_shingles"), component)


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    chunk_members: int = 1024,
) -> SimilarPairs:
    """Find similar pairs, with the same tokenization, null handling and threshold as :func:`find_similar_groups`.

    Exact duplicates are never expanded into pairs. All similar pairs of distinct sets are returned, so the output
    is large when many texts are mutually similar; deduplication needs only the groups.
    """
    threshold = Fraction(similarity).limit_denominator(10**6)
    sketches, candidates, sets = _deduplicate_sets(docs, shingle_words, threshold)
    search = partial(scored_links, similarity=threshold)
    edges = materialize(
        find_scored_pairs(_blocks(sets, threshold), sets, search, chunk_members)
    )
    classes = materialize(
        sets.drop("payload").join(candidates.groupBy("content").count(), "content")
    )

    symmetric_edges = (
        edges.select("a", "b").union(edges.select("b", "a")).toDF("node", "partner")
    )
    neighbors = symmetric_edges.join(
        classes.select(F.col("node").alias("partner"), "count"), "partner"
    )
    neighbor_counts = materialize(
        neighbors.groupBy("node").agg(F.sum("count").alias("reached"))
    )
    labels = materialize(classes.join(neighbor_counts, "node", "left"))
    members = sketches.join(
        candidates.distinct().join(labels, "content"), "key", "left"
    ).select(
        "key.doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("rank", "key.doc_id").alias("class_id"),
        (F.zeroifnull(F.col("count") - 1) + F.zeroifnull("reached")).alias("n_links"),
    )
    sort_keys = classes.select(
        "node", F.struct(F.col("rank").isNull().alias("unnamed"), "rank")
    )
    keyed_edges = edges.join(sort_keys.toDF("a", "one"), "a").join(
        sort_keys.toDF("b", "other"), "b"
    )
    pairs = keyed_edges.select(
        F.least("one", "other")["rank"], F.greatest("one", "other")["rank"], "score"
    )
    return SimilarPairs(members, pairs.toDF("class_a", "class_b", "similarity"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Drop rows whose id belongs to a near-duplicate group containing a smaller id. Null ids sort last."""
    groups = find_similar_groups(docs, shingle_words, similarity)
    return exclude_docs(
        docs, groups.filter(~F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def _deduplicate_sets(
    docs: DataFrame, shingle_words: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return every row's sketch, each candidate row's ``content`` digest, and one shingle set per distinct digest."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError("shingle_words must be positive and similarity in (0, 1]")
    texts = docs.select(row_key(), text_or_empty())
    build_sketches = partial(
        _sketch_sets, size=shingle_words, share=_PREFILTER_MARGIN * (1 - threshold)
    )
    sketches = materialize(
        texts.mapInArrow(
            build_sketches, f"key {ROW_KEY_TYPE}, size bigint, screened array<bigint>"
        )
    )

    candidate_texts = texts.join(
        materialize(_find_unmatchable_keys(sketches, threshold)), "key", "left_anti"
    )
    packed = candidate_texts.mapInArrow(
        partial(_pack_sets, size=shingle_words), f"key {ROW_KEY_TYPE}, payload binary"
    )
    candidates = materialize(packed.withColumn("content", digest("payload")))
    distinct_sets = candidates.groupBy("content").agg(
        F.min("key.doc_id").alias("rank"), F.first("payload").alias("payload")
    )
    sets = materialize(
        distinct_sets.withColumn("node", F.monotonically_increasing_id())
    )
    return sketches, candidates.select("key", "content"), sets


def _required_overlap(threshold: Fraction) -> Column:
    numerator, denominator = threshold.as_integer_ratio()
    return F.expr(f"(size * {numerator} + {denominator - 1}) div {denominator}")


def _find_unmatchable_keys(sketches: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the keys of documents with too many unshared shingles to reach the required overlap.

    Counting one hash range across all documents gives a lower bound on each document's unshared shingles, which is
    enough to prune most documents. The rest proceed to the full search.
    """
    postings = sketches.select("key.*", "size", F.explode("screened").alias("shingle"))
    doc_cols = ["doc_id", "version", "size"]
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("length"), *(F.min(c).alias(c) for c in doc_cols)
    )
    unshared_counts = shingle_stats.filter("length = 1").groupBy(*doc_cols).count()
    unmatchable = unshared_counts.filter(
        F.col("size") - F.col("count") < _required_overlap(threshold)
    )
    return unmatchable.select(F.struct("doc_id", "version").alias("key"))


def _blocks(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign sets to blocks so that any two similar sets share the block of their rarest common shingle.

    At that shingle, the smaller set always has ``reach >= size``, so each inverted list needs only the members
    whose ``reach`` is at least the size of its smallest such set. Lists with the same minimum node id are merged
    into one block.
    """
    prefix_index = materialize(_build_prefix_index(sets, threshold))
    min_size = F.min(F.when(F.col("reach") >= F.col("size"), F.col("size"))).alias(
        "smallest"
    )
    shingle_stats = prefix_index.groupBy("shingle").agg(
        F.min("node").alias("block"), min_size, F.count("*").alias("length")
    )
    members = prefix_index.join(
        materialize(shingle_stats.filter("length > 1")), "shingle"
    ).filter("reach >= smallest")
    return materialize(members.select("block", "node").distinct())


def _build_prefix_index(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Index each set by its rarest shared shingles.

    ``reach`` is the maximum size of a matching set, assuming the two share no rarer shingle.
    """
    unpacked = sets.select("node", "payload").mapInArrow(
        _unpack_sets, "node bigint, shingles array<bigint>"
    )
    postings = unpacked.select(
        "node", F.size("shingles").cast("bigint").alias("size"), F.explode("shingles")
    )
    postings = postings.withColumnRenamed("col", "shingle")
    frequencies = materialize(
        postings.groupBy("shingle")
        .agg(F.count("*").alias("length"))
        .filter("length > 1")
    )
    by_frequency = F.sort_array(F.collect_list(F.struct("length", "shingle")))[
        "shingle"
    ]
    ordered = (
        postings.join(frequencies, "shingle")
        .groupBy("node", "size")
        .agg(by_frequency.alias("shingles"))
    )
    prefix_length = F.greatest(
        F.size("shingles") - _required_overlap(threshold) + 1, F.lit(0)
    ).cast("int")
    prefixes = ordered.select(
        "node",
        "size",
        F.size("shingles").cast("bigint").alias("common"),
        F.posexplode(F.slice("shingles", 1, prefix_length)).alias("place", "shingle"),
    )
    numerator, denominator = threshold.as_integer_ratio()
    max_match_size = F.expr(
        f"(common - place) * {numerator + denominator} div {numerator} - size"
    )
    return prefixes.select("node", "size", "shingle", max_match_size.alias("reach"))


def _shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return the sorted distinct shingle hashes of each text."""
    words = arrays.hash_words(pc.ascii_lower(texts), arrays.NOT_SPACE)
    ngrams = arrays.ngram_hashes(words.hashes, size)
    sets = []
    for start, end in pairwise(words.offsets.tolist()):
        if end - start < size:
            sets.append(arrays.ngram_hashes(words.hashes[start:end], size)[:1])
        else:
            ordered = np.sort(ngrams[start : end - size + 1])
            sets.append(ordered[arrays.run_start_mask(ordered)])
    return sets


def _sketch_sets(
    batches: Iterator[pa.RecordBatch], size: int, share: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield each set's size and a sample of its shingles: those in the lowest ``share`` of the hash range."""
    hash_limit = np.uint64(int(min(share, 1) * (2**64 - 1)))
    for batch in arrays.slice_batches(batches, "text"):
        sets = _shingle_sets(batch["text"], size)
        samples = [shingles[: shingles.searchsorted(hash_limit)] for shingles in sets]
        column = arrays.to_list_array(
            np.concatenate(samples).view(np.int64),
            arrays.counts_to_offsets(list(map(len, samples))),
        )
        yield pa.record_batch(
            {"key": batch["key"], "size": list(map(len, sets)), "screened": column}
        )


def _pack_sets(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches, "text"):
        payloads = [
            shingles.tobytes() for shingles in _shingle_sets(batch["text"], size)
        ]
        yield pa.record_batch({"key": batch["key"], "payload": payloads}).filter(
            list(map(bool, payloads))
        )


def _unpack_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches, "payload"):
        data, offsets = arrays.flatten_bytes(batch["payload"])
        yield pa.record_batch(
            {
                "node": batch["node"],
                "shingles": arrays.to_list_array(data.view(np.int64), offsets // 8),
            }
        )
