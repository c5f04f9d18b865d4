"""Exact substring deduplication: remove every long byte string that occurs more than once in a corpus.

The suffix array of a large corpus does not fit on one machine, so it is built in shards such that identical
*windows* (substrings of the minimum length) always land in the same shard:

1. A window's *anchor* (minimizer) is the smallest hash among its shorter substrings, so identical windows have
   the same anchor. A window whose anchor occurs once in the corpus cannot repeat.
2. The remaining windows are sharded by anchor. Anchors that first occur close together share a shard, so a copied
   passage is shuffled as one contiguous *piece*. Identical pieces are deduplicated and carry a count.
3. Each shard finds its identical windows using the Burrows-Wheeler transform (``burrows_wheeler``).
4. If an anchor is too frequent for one shard, its distinct pieces are resharded by longer anchors. The longest
   anchor is the window itself, which leaves one distinct piece.

Anchor hashes are used only for routing. Windows are compared by their bytes.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_bytes,
    segment_positions,
    slice_batches,
    run_start_mask,
)
from hazeline.llm.burrows_wheeler import string_classes
from hazeline.llm.corpus import digest, row_key, text_or_empty
from hazeline.sources.workspace import materialize

# Anchors that first occur in the same block of this many bytes share a shard. A block has about sixteen anchors.
_STRETCH_BYTES = 2048
_ANCHORS_PER_STRETCH = 16

# Small shards are batched into one index until it reaches this size.
_INDEX_BYTES = 1 << 19

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, shard_pieces: int = 4096
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that also occurs elsewhere in the corpus.

    Texts are compared as UTF-8 bytes, with null treated as empty. All occurrences are removed, including those that
    overlap or are in the same document; matches never cross documents. Each row counts as an occurrence, so
    duplicate rows match each other, and null ids get no special treatment. ``shard_pieces`` bounds per-task memory
    and does not affect the result.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start``, exclusive
    ``end``) and the ``kept`` bytes, which are binary because a span boundary may split a multi-byte character.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = docs.select(row_key(), text_or_empty().cast("binary").alias("data"))
    starts = _find_repeated_starts(
        texts.withColumn("copies", F.lit(1).cast("bigint")), min_bytes, shard_pieces
    )
    span = F.struct(
        F.col("first").alias("start"), (F.col("last") + min_bytes).alias("end")
    )
    spans = materialize(
        starts.groupBy("key").agg(F.sort_array(F.collect_set(span)).alias("spans"))
    )
    with_spans = texts.join(spans, "key", "left").select("key.doc_id", "data", "spans")
    return with_spans.mapInArrow(
        _remove_spans,
        f"doc_id bigint, n_bytes bigint, spans {_SPANS_TYPE}, kept binary",
    )


def _find_repeated_starts(
    texts: DataFrame, window: int, shard_pieces: int, level: int = 0
) -> DataFrame:
    """Find the start offsets of repeated windows in ``texts`` (``key``, ``data``, ``copies``).

    Returns them as inclusive ranges from ``first`` to ``last``.
    """
    anchor_bytes = window - 2 * window // 3 // 8**level
    key_type = texts.schema["key"].dataType.simpleString()
    find_anchors = partial(_extract_anchors, window=window, anchor_bytes=anchor_bytes)
    anchors = materialize(
        texts.mapInArrow(
            find_anchors,
            f"key {key_type}, anchor bigint, first bigint, last bigint, copies bigint",
        )
    )
    routed = anchors.join(
        _assign_shards(anchors, shard_pieces, final=anchor_bytes == window), "anchor"
    )
    routes = materialize(
        routed.groupBy("key").agg(
            F.sort_array(F.collect_set(F.struct("first", "last", "shard"))).alias(
                "routes"
            )
        )
    )
    extracted = texts.join(routes, "key").mapInArrow(
        partial(_extract_pieces, window=window),
        f"key {key_type}, copies bigint, offset bigint, shard bigint, data binary",
    )
    pieces = materialize(extracted.withColumn("piece", digest("data")))

    sharded = (
        _deduplicate_pieces(pieces.filter("shard IS NOT NULL"))
        .repartition("shard")
        .sortWithinPartitions("shard")
    )
    matches = sharded.mapInArrow(
        partial(_search_shards, window=window), "key binary, first bigint, last bigint"
    )
    skewed = pieces.filter("shard IS NULL")
    if not skewed.isEmpty():
        distinct_skewed = materialize(_deduplicate_pieces(skewed).drop("shard"))
        matches = matches.unionByName(
            _find_repeated_starts(distinct_skewed, window, shard_pieces, level + 1)
        )
    joined = pieces.select("key", "offset", "piece").join(
        matches.withColumnRenamed("key", "piece"), "piece"
    )
    return joined.select(
        "key",
        *((F.col("offset") + F.col(bound)).alias(bound) for bound in ("first", "last")),
    )


def _assign_shards(anchors: DataFrame, shard_pieces: int, final: bool) -> DataFrame:
    """Assign a ``shard`` to each anchor that occurs more than once, or null if it needs resharding."""
    block_id = F.shiftleft(F.xxhash64("key"), 20) + F.floor(
        F.col("first") / _STRETCH_BYTES
    )
    anchor_stats = anchors.groupBy("anchor").agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("pieces"),
        F.min(block_id).alias("stretch"),
    )
    shard = F.when(
        F.col("pieces") * _ANCHORS_PER_STRETCH <= shard_pieces, F.col("stretch")
    )
    shard = shard.when(
        (F.col("pieces") <= shard_pieces) | F.lit(final), F.col("anchor")
    )
    return anchor_stats.filter("copies > 1").select("anchor", shard.alias("shard"))


def _deduplicate_pieces(pieces: DataFrame) -> DataFrame:
    """Deduplicate pieces and sum their copies. Identical pieces have the same anchors and thus the same shard."""
    return pieces.groupBy(F.col("piece").alias("key")).agg(
        F.first("shard").alias("shard"),
        F.first("data").alias("data"),
        F.sum("copies").alias("copies"),
    )


def _extract_anchors(
    batches: Iterator[pa.RecordBatch], window: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of windows with the same anchor; ``copies`` counts the anchor's occurrences."""
    for batch in slice_batches(batches, "data"):
        data, offsets = flatten_bytes(batch["data"])
        window_counts = np.diff(offsets) - window + 1
        if window_counts.max() <= 0:
            continue
        hashes = _rolling_hashes(data, anchor_bytes)
        positions = _sliding_argmin(hashes, window - anchor_bytes + 1)
        text_bounds = np.concatenate(
            [offsets, offsets[:-1] + window_counts.clip(0)]
        ).clip(max=len(positions))
        bounds = np.union1d(np.flatnonzero(run_start_mask(positions)), text_bounds)
        row = np.searchsorted(offsets, bounds[:-1], "right") - 1
        first = bounds[:-1] - offsets[row]
        last = bounds[1:] - 1 - offsets[row]
        anchor = hashes[positions[bounds[:-1]]]
        within_text = first < window_counts[row]
        row = row[within_text]
        first = first[within_text]
        last = last[within_text]
        anchor = anchor[within_text]
        # In periodic text the same anchor recurs every few bytes. Merge these runs to limit the row count.
        run_starts = np.flatnonzero(run_start_mask(row, anchor, first // window))
        counts = np.diff(run_starts, append=len(row))
        yield pa.record_batch(
            {
                "key": batch["key"].take(row[run_starts]),
                "anchor": anchor[run_starts].view(np.int64),
                "first": first[run_starts],
                "last": last[run_starts + counts - 1],
                "copies": batch["copies"].to_numpy()[row[run_starts]] * counts,
            }
        )


def _rolling_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Compute the polynomial hash modulo 2**64 of every ``size`` consecutive bytes."""
    powers = np.cumprod(np.full(len(data), GOLDEN_RATIO_64))
    inverses = np.cumprod(
        np.full(len(data) - size + 1, pow(int(GOLDEN_RATIO_64), -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(powers * data, out=prefix_sums[1:])
    hashes = (prefix_sums[size:] - prefix_sums[:-size]) * inverses
    return (hashes ^ (hashes >> 32)) * GOLDEN_RATIO_64


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum of every ``width`` consecutive hashes, comparing the upper 32 bits."""
    index_mask = np.uint64(0xFFFFFFFF)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & index_mask).view(np.int64)


def _extract_pieces(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Extract the bytes of each run of windows assigned to the same shard.

    Runs without a shard are left unmerged so that they deduplicate better.
    """
    for batch in slice_batches(batches, "data"):
        row = np.repeat(np.arange(batch.num_rows), batch["routes"].value_lengths())
        first, last, shards = batch["routes"].flatten().flatten()
        first, last = first.to_numpy(), last.to_numpy()
        is_start = run_start_mask(
            row, shards.fill_null(0).to_numpy()
        ) | shards.is_null().to_numpy(zero_copy_only=False)
        is_start[1:] |= first[1:] != last[:-1] + 1
        row, first, last = row[is_start], first[is_start], last[np.roll(is_start, -1)]
        texts = batch["data"].to_pylist()
        yield pa.record_batch(
            {
                "key": batch["key"].take(row),
                "copies": batch["copies"].take(row),
                "offset": first,
                "shard": shards.filter(is_start),
                "data": [
                    texts[index][start : end + window]
                    for index, start, end in zip(row, first, last)
                ],
            }
        )


def _search_shards(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Search for repeated windows a few complete shards at a time. The input must be sorted by shard."""
    pieces = (
        piece for batch in slice_batches(batches, "data") for piece in batch.to_pylist()
    )
    buffer, size = [], 0
    for _, shard in groupby(pieces, itemgetter("shard")):
        for piece in shard:
            buffer.append(piece)
            size += len(piece["data"])
        if size >= _INDEX_BYTES:
            yield _find_repeated_windows(buffer, window)
            buffer, size = [], 0
    if buffer:
        yield _find_repeated_windows(buffer, window)


def _find_repeated_windows(pieces: list[dict], window: int) -> pa.RecordBatch:
    """Return the ranges of repeated windows in ``pieces``, ignoring windows that cross a piece boundary."""
    sizes = np.array([len(piece["data"]) for piece in pieces])
    text = np.frombuffer(b"".join(piece["data"] for piece in pieces), np.uint8)
    piece_ids = np.repeat(np.arange(len(pieces), dtype=np.int32), sizes)
    offsets = segment_positions(sizes)
    copies = np.array([min(piece["copies"], 2) for piece in pieces], np.int8)[
        piece_ids
    ] * (offsets <= sizes[piece_ids] - window)
    classes = string_classes(text, window)
    repeated = np.flatnonzero(
        (copies > 0) & (np.bincount(classes, copies)[classes] > 1)
    )
    is_start = run_start_mask(repeated - np.arange(len(repeated)), piece_ids[repeated])
    first = repeated[is_start]
    last = repeated[np.roll(is_start, -1)]
    keys = pa.array([piece["key"] for piece in pieces], pa.binary())
    return pa.record_batch(
        {
            "key": keys.take(piece_ids[first]),
            "first": offsets[first],
            "last": offsets[last],
        }
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each text's sorted spans where they overlap or are adjacent, and keep the bytes outside them."""
    for batch in slice_batches(batches, "data"):
        texts, all_spans, cleaned_texts = batch["data"].to_pylist(), [], []
        for text, raw_spans in zip(texts, batch["spans"].to_pylist()):
            spans = []
            for span in raw_spans or ():
                if spans and span["start"] <= spans[-1]["end"]:
                    spans[-1]["end"] = max(spans[-1]["end"], span["end"])
                else:
                    spans.append(span)
            gaps = zip(
                [0, *(span["end"] for span in spans)],
                [*(span["start"] for span in spans), len(text)],
            )
            cleaned_texts.append(b"".join(text[start:end] for start, end in gaps))
            all_spans.append(spans)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": [len(text) for text in texts],
                "spans": pa.array(all_spans, batch["spans"].type),
                "kept": cleaned_texts,
            }
        )
