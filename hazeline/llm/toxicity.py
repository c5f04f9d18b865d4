"""Toxicity scoring with a factorization machine over hashed terms.

Each term has a weight and a latent vector, and every pair of terms in a document contributes the dot product of
their vectors. This lets the model learn that an insult combined with a group's name is toxic when neither is alone.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm import arrays, factorization
from hazeline.llm.corpus import doc_id, text_or_empty
from hazeline.sources.workspace import materialize

THRESHOLD = 0.3

_SLOT_BITS = 24
_SLOT_MASK = (1 << _SLOT_BITS) - 1

# Word prefixes of these lengths are terms too, so that word forms missing from the training data still count.
_STEM_BYTES = (4, 5, 6, 7, 8)

# A single word may match a stem by chance. A stem shared by several words in a text gets a second slot at this offset.
_SHARED_STEM_OFFSET = 0x9E3779

# A term's feature value grows with its G statistic up to this cap, downweighting chance correlations with the label.
_STRONG_EVIDENCE_THRESHOLD = 20.0


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization ``machine`` whose features are the term hashes in ``slots``."""

    slots: np.ndarray
    machine: factorization.FactorizationMachine

    def score(self, text: Column) -> Column:
        """Return the probability that the whole text is toxic. Null and empty texts are scored as having no terms."""

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            slot_to_feature = np.zeros(1 << _SLOT_BITS, np.int32)
            slot_to_feature[self.slots] = np.arange(1, len(self.slots) + 1)
            for texts in batches:
                scores = [np.empty(0)]
                for chunk in arrays.slice_batches(
                    [pa.record_batch({"text": texts.fill_null("")})], "text"
                ):
                    slots, row_ids = _term_slots(chunk["text"])
                    in_vocab = np.flatnonzero(features := slot_to_feature[slots])
                    scores.append(
                        self.machine.probabilities(
                            features[in_vocab] - 1, row_ids[in_vocab], chunk.num_rows
                        )
                    )
                yield pa.array(np.concatenate(scores))

        return toxicity(text)


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_terms: int = 2048,
    rank: int = 8,
) -> ToxicityModel:
    """Train on the texts in ``labels`` (``doc_id``, ``toxic`` 0 or 1), sampling at most ``max_examples`` by hash.

    Spark hashes the texts and selects the ``max_terms`` most informative terms. The factorization machine is fitted
    on those, with latent vectors of length ``rank``. Null ids and labels are ignored, texts are deduplicated, and
    conflicting labels resolve to toxic. With no training examples, the model scores every text close to 0.
    """
    by_doc = (
        labels.select(doc_id(), F.col("toxic").cast("int")).dropna().groupBy("doc_id")
    )
    sampled = (
        by_doc.agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    texts = docs.select(doc_id(), text_or_empty()).join(F.broadcast(sampled), "doc_id")
    hashed = texts.mapInArrow(_hash_examples, "toxic int, slots array<int>")
    by_example = hashed.groupBy(F.xxhash64("slots").alias("example"))
    examples = materialize(
        by_example.agg(F.max("toxic").alias("toxic"), F.first("slots").alias("slots"))
    )

    terms = (
        _score_terms(examples)
        .orderBy(F.desc("evidence"), "slot")
        .limit(max_terms)
        .toArrow()
        .sort_by("slot")
    )
    slots = terms["slot"].to_numpy()
    g_statistics = terms["evidence"].to_numpy()
    scales = (
        np.minimum(
            g_statistics
            / min(g_statistics.max(initial=1e-9), _STRONG_EVIDENCE_THRESHOLD),
            1,
        )
        ** 2
    )

    def index_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = pc.index_in(batch["slots"].flatten(), pa.array(slots))
            yield batch.drop_columns("slots").append_column(
                "features", arrays.regroup_like(features, batch["slots"])
            )

    rows = (
        examples.mapInArrow(
            index_features, "example bigint, toxic int, features array<int>"
        )
        .toArrow()
        .sort_by("example")
    )
    features = rows["features"].combine_chunks()
    # Append an empty text as a non-toxic example. This also lets the fit succeed when there are no labels.
    counts = np.append(features.value_lengths().to_numpy(), 0)
    targets = np.append(rows["toxic"].to_numpy(), 0)
    machine = factorization.fit(
        features.flatten().to_numpy(),
        arrays.counts_to_offsets(counts),
        targets,
        scales,
        rank,
    )
    return ToxicityModel(slots, machine)


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the ``doc_id`` and toxicity ``score`` of every input row, including those with null or duplicate ids."""
    return docs.select(doc_id(), model.score(F.col("text")).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to the rows that score below ``threshold``, preserving all columns."""
    return docs.filter(model.score(F.col("text")) < threshold)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the deterministic 25% holdout set used to measure accuracy."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def _score_terms(examples: DataFrame) -> DataFrame:
    """Compute ``evidence`` per ``slot``: the G statistic of its documents' labels against the base rate."""
    total_count, toxic_count = examples.agg(
        F.count("*"), F.count_if(F.col("toxic") == 1)
    ).first()
    base_rate = (toxic_count + 1) / (total_count + 2)
    occurrences = examples.select("toxic", F.explode("slots").alias("slot"))
    counts = occurrences.groupBy("slot").agg(
        F.count("*").alias("seen"), F.sum("toxic").alias("toxic")
    )

    def g_component(observed: Column, rate: float) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.log(observed / (F.col("seen") * rate))
        ).otherwise(0.0)

    g_statistic = g_component(F.col("toxic"), base_rate) + g_component(
        F.col("seen") - F.col("toxic"), 1 - base_rate
    )
    return counts.select("slot", g_statistic.alias("evidence"))


def _term_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word, stem and shared-stem slots and their row indices, sorted by row and slot."""
    data, offsets = arrays.flatten_bytes(pc.utf8_lower(texts))
    starts, lengths = arrays.word_spans(data, offsets, arrays.ALPHANUMERIC)
    row_ids = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )

    def pack_row_slots(word_indices: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        hashes = arrays.span_hashes(data, starts[word_indices], sizes)
        return row_ids[word_indices] << _SLOT_BITS | (hashes >> 64 - _SLOT_BITS).view(
            np.int64
        )

    words, unique_indices = np.unique(
        pack_row_slots(np.arange(len(starts)), lengths), return_index=True
    )
    stem_indices, word_indices = np.nonzero(
        lengths[unique_indices] > np.array(_STEM_BYTES)[:, None]
    )
    stems = pack_row_slots(
        unique_indices[word_indices], np.take(_STEM_BYTES, stem_indices)
    )
    terms, counts = np.unique(np.append(words, stems), return_counts=True)
    shared = terms[counts > 1]
    terms = np.sort(
        np.append(
            terms, shared & ~_SLOT_MASK | (shared + _SHARED_STEM_OFFSET) & _SLOT_MASK
        )
    )
    terms = terms[arrays.run_start_mask(terms)]
    return terms & _SLOT_MASK, terms >> _SLOT_BITS


def _hash_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches, "text"):
        slots, row_ids = _term_slots(batch["text"])
        offsets = np.searchsorted(row_ids, np.arange(batch.num_rows + 1))
        yield pa.record_batch(
            {
                "toxic": batch["toxic"],
                "slots": arrays.to_list_array(slots.astype(np.int32), offsets),
            }
        )
