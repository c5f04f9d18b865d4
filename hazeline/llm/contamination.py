"""Detect benchmark contamination in training documents, allowing for word substitutions.

Both sides are hashed at every word position using a few *spaced seeds*: masks that ignore some positions. The
hashes are used as the join key, and each hit is verified by comparing the surrounding words. A size-limited Bloom
filter of the benchmark hashes removes nearly all training hashes before the join.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.llm import arrays
from hazeline.llm.corpus import ROW_KEY_TYPE, row_key, text_or_empty, exclude_docs
from hazeline.operators.joins import lookup_join
from hazeline.sources.workspace import materialize

_FILTER_BITS_PER_SEED = 128
_MAX_FILTER_BITS = 1 << 27
_PROBE_SHIFTS = (0, 18, 36)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` consecutive words of a benchmark item with at most ``substitutions`` replaced.

    An item shorter than the window must match in full, with ``substitutions`` capped at one. Items with fewer than
    ``min_words`` words are skipped; :func:`find_short_items` lists them.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8

    def __post_init__(self) -> None:
        if (
            self.substitutions < 0
            or not 0 < 2 * self.block <= self.min_words <= self.window
        ):
            raise ValueError(
                "min_words must lie between the seeds' weight, which must be positive, and the window"
            )

    @property
    def block(self) -> int:
        """The block size in words. A window holds ``substitutions`` + 2 blocks, so at least two match exactly."""
        return self.window // (self.substitutions + 2)

    @property
    def gaps(self) -> range:
        """The gap in words between each mask's two blocks. The default masks are ######, ###---###, ###------###."""
        return range(0, (self.substitutions + 1) * self.block, self.block)

    @property
    def half(self) -> int:
        """The length of the short seed, used for items shorter than three blocks.

        Each item starts with two runs of this length, so at least one matches exactly.
        """
        return self.min_words // 2

    @property
    def lead(self) -> int:
        """The maximum number of words that can precede a seed within a window."""
        return max(self.window - 2 * self.block, self.half)


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return word ranges [``start``, ``end``) covering every overlap between a document ``key`` and an ``item_id``.

    Matching ignores case and ASCII punctuation. Null texts are treated as empty. The result may contain duplicates.
    Logs a warning with the number of benchmark items that are too short to search.
    """
    if short_item_count := find_short_items(benchmark, rule).count():
        log.warning(
            "Benchmark items not searched, as they have under %d words: %d",
            rule.min_words,
            short_item_count,
        )
    seed_schema = "seed bigint, place bigint, words bigint, context array<bigint>"
    items = benchmark.select(
        F.col("item_id").cast("bigint").alias("key"), text_or_empty()
    )
    item_seeds = items.mapInArrow(
        partial(_extract_seeds, rule=rule), f"key bigint, {seed_schema}"
    )
    eligible = item_seeds.filter(F.col("words") >= rule.min_words)
    window = F.least("words", F.lit(rule.window)).alias("window")
    benchmark_seeds = materialize(
        eligible.select(
            "seed",
            F.col("key").alias("item_id"),
            window,
            F.col("context").alias("expected"),
        ).distinct()
    )
    find_seeds = partial(
        _extract_seeds, rule=rule, bloom=_build_bloom_filter(benchmark_seeds)
    )
    doc_seeds = docs.select(row_key(), text_or_empty()).mapInArrow(
        find_seeds, f"key {ROW_KEY_TYPE}, {seed_schema}"
    )
    hits = lookup_join(
        doc_seeds.drop("words"), benchmark_seeds, ["seed"], "key", salts=4
    )
    verify = partial(_verify_hits, rule=rule)
    return hits.mapInArrow(
        verify, f"key {ROW_KEY_TYPE}, item_id bigint, start bigint, end bigint"
    )


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Aggregate the results of :func:`find_overlaps` into one row per input row, regardless of its id.

    Returns ``doc_id``, ``contaminated``, the sorted non-null ``item_ids`` and the number of ``leaked_words``.
    If the benchmark is empty, no document is flagged as contaminated.
    """
    positions = F.array_distinct(
        F.flatten(F.collect_set(F.sequence("start", F.col("end") - 1)))
    )
    by_doc = find_overlaps(docs, benchmark, rule).groupBy("key")
    summary = by_doc.agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.size(positions).alias("leaked"),
    )
    return (
        docs.select(row_key())
        .join(summary, "key", "left")
        .select(
            "key.doc_id",
            F.col("leaked").isNotNull().alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.coalesce("leaked", F.lit(0)).cast("bigint").alias("leaked_words"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop every row whose ``doc_id`` has any text that overlaps the benchmark, preserving all columns."""
    return exclude_docs(
        docs, find_overlaps(docs, benchmark, rule).select("key.doc_id").distinct()
    )


def find_short_items(
    benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return the ``item_id`` and number of ``words`` of items too short to rule out a chance match."""
    items = benchmark.select(
        F.col("item_id").cast("bigint").alias("item_id"), text_or_empty()
    )
    return items.mapInArrow(_count_words, "item_id bigint, words bigint").filter(
        F.col("words") < rule.min_words
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches, "text"):
        yield pa.record_batch(
            {
                "item_id": batch["item_id"],
                "words": arrays.hash_normalised_words(batch["text"]).counts,
            }
        )


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter over the ``seed`` column, packed into an array of 64-bit integers."""
    num_bits = min(
        1 << (_FILTER_BITS_PER_SEED * (seeds.count() + 1)).bit_length(),
        _MAX_FILTER_BITS,
    )
    probes = F.array(
        *(
            F.shiftrightunsigned("seed", shift).bitwiseAND(num_bits - 1)
            for shift in _PROBE_SHIFTS
        )
    )
    by_cell = seeds.select(F.explode(probes).alias("bit")).groupBy(
        F.shiftright("bit", 6).alias("cell")
    )
    cells = by_cell.agg(
        F.expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("value")
    ).toArrow()
    bloom = np.zeros(num_bits // 64, np.int64)
    bloom[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    return bloom


def _probe_bloom_filter(seeds: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    """Return the positions of the seeds that pass the Bloom filter."""
    positions = np.arange(len(seeds))
    for shift in _PROBE_SHIFTS:
        bit = seeds >> shift & 64 * len(bloom) - 1
        hit_idx = np.flatnonzero(bloom[bit >> 6] >> (bit & 63) & 1 != 0)
        seeds = seeds[hit_idx]
        positions = positions[hit_idx]
    return positions


def _mask_hashes(
    hashes: np.ndarray, rule: OverlapRule
) -> Iterator[tuple[np.ndarray, int, bool]]:
    """Yield each mask's hashes by word position, its span in words, and whether it is the short seed."""
    block_hashes = arrays.ngram_hashes(hashes, rule.block)
    for gap in rule.gaps:
        shift = rule.block + gap
        seeds = (
            block_hashes[:-shift] * (arrays.GOLDEN_RATIO_64 + np.uint64(2 * gap))
            + block_hashes[shift:]
        )
        yield seeds.view(np.int64), shift + rule.block, False
    yield arrays.ngram_hashes(hashes, rule.half).view(np.int64), rule.half, True


def _extract_seeds(
    batches: Iterator[pa.RecordBatch],
    rule: OverlapRule,
    bloom: np.ndarray | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield each mask's hash at each word position (``place``), with the surrounding word hashes as ``context``.

    The context is zero-padded beyond the text boundaries. Without a ``bloom`` filter, texts are treated as benchmark
    items, which get the short seed only if they are shorter than three blocks.
    """
    for batch in arrays.slice_batches(batches, "text"):
        words = arrays.hash_normalised_words(batch["text"])
        for seeds, span, is_short_seed in _mask_hashes(words.hashes, rule):
            positions = (
                np.arange(len(seeds))
                if bloom is None
                else _probe_bloom_filter(seeds, bloom)
            )
            rows = np.searchsorted(words.offsets, positions, "right") - 1
            is_valid = positions + span <= words.offsets[rows + 1]
            if is_short_seed and bloom is None:
                is_valid &= words.counts[rows] < 3 * rule.block
            if not is_valid.any():
                continue
            positions = positions[is_valid]
            rows = rows[is_valid]
            context_idx = positions[:, None] + np.arange(-rule.lead, rule.window)
            in_bounds = (context_idx >= words.offsets[rows, None]) & (
                context_idx < words.offsets[rows + 1, None]
            )
            yield pa.record_batch(
                {
                    "key": batch["key"].take(rows),
                    "seed": seeds[positions],
                    "place": positions - words.offsets[rows],
                    "words": words.counts[rows],
                    "context": arrays.matrix_to_list_array(
                        words.hashes.view(np.int64).take(context_idx, mode="clip")
                        * in_bounds
                    ),
                }
            )


def _verify_hits(
    batches: Iterator[pa.RecordBatch], rule: OverlapRule
) -> Iterator[pa.RecordBatch]:
    """Yield the word range covered by the matching windows around each hit, dropping hits that have none.

    A window matches if it lies within both texts and does not exceed the substitution limit.
    """
    starts = np.arange(rule.lead + 1)
    for batch in batches:
        actual, expected = (
            batch[name].flatten().to_numpy().reshape(-1, rule.lead + rule.window)
            for name in ("context", "expected")
        )
        window = batch["window"].to_numpy()
        costs = np.where(
            (actual == 0) | (expected == 0), rule.window, actual != expected
        )
        prefix_sums = np.pad(costs.cumsum(axis=1), ((0, 0), (1, 0)))
        mismatches = (
            np.take_along_axis(prefix_sums, starts + window[:, None], axis=1)
            - prefix_sums[:, starts]
        )
        is_match = (
            mismatches
            <= np.where(
                window == rule.window, rule.substitutions, min(rule.substitutions, 1)
            )[:, None]
        )
        positions = batch["place"].to_numpy()
        ranges = {
            "key": batch["key"],
            "item_id": batch["item_id"],
            "start": positions - rule.lead + is_match.argmax(axis=1),
            "end": positions - is_match[:, ::-1].argmax(axis=1) + window,
        }
        yield pa.record_batch(ranges).filter(is_match.any(axis=1))
