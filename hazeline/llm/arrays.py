"""NumPy views of Arrow text batches, and hashes of their words, for use inside tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working arrays are many times the size of their text. At this size they stay in the processor's cache.
SLICE_BYTES = 1 << 18

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Which bytes belong to a word: all but ASCII white space, or only letters, digits and non-ASCII characters.
NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
ALPHANUMERIC = np.array([byte >= 128 or bytes([byte]).isalnum() for byte in range(256)])


class Words(NamedTuple):
    """The words of several texts in one array: those of text ``i`` are ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str,
    size: int = SLICE_BYTES,
    measure: Callable[[pa.Array], pa.Array] = pc.binary_length,
) -> Iterator[pa.RecordBatch]:
    """The same rows in parts whose ``column`` measures about ``size``, by default in bytes. A row is never cut."""
    for batch in batches:
        cuts = np.flatnonzero(
            run_start_mask(
                counts_to_offsets(measure(batch[column]).to_numpy())[:-1] // size
            )
        )
        for start, end in pairwise([*cuts, batch.num_rows]):
            yield batch.slice(start, end - start)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings end to end, and the offsets that part them."""
    _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive parts of the given sizes start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def segment_positions(counts: np.ndarray) -> np.ndarray:
    """0, 1, ..., count - 1 for each of ``counts`` in turn."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first or differs from the one before it in any of ``columns``."""
    first = np.zeros(len(columns[0]), bool)
    first[:1] = True
    for column in columns:
        first[1:] |= column[1:] != column[:-1]
    return first


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum modulo 2**64 of each part of ``values``, zero for an empty one."""
    running = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=running[1:])
    return np.diff(running[offsets])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """An Arrow list column of the parts of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """A binary column of the bytes of ``values``, cut at the rows ``starts``."""
    offsets = np.append(starts, len(values)) * values[:1].nbytes
    buffers = map(pa.py_buffer, (offsets.astype(np.int32), values.tobytes()))
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, *buffers])


def regroup_like(values: pa.Array, like: pa.ListArray) -> pa.ListArray:
    """``values``, which has one for each item of the lists ``like``, in those lists and without its nulls."""
    kept_before = counts_to_offsets(values.is_valid().to_numpy(zero_copy_only=False))
    return to_list_array(
        values.drop_null(),
        kept_before[counts_to_offsets(like.value_lengths().to_numpy())],
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """An Arrow list column of the rows of ``matrix``."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def mix(values: np.ndarray) -> np.ndarray:
    """A permutation of the 64-bit numbers in which every output bit depends on every input bit."""
    mixed = values >> 30
    mixed ^= values
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def sequence_hashes(
    values: np.ndarray, counts: np.ndarray, seed: int = 1
) -> np.ndarray:
    """One hash for each part of ``values``, which depends on the order within the part."""
    salts = mix(
        np.arange(counts.max(initial=0), dtype=np.uint64) * GOLDEN_RATIO_64
        + np.uint64(seed)
    )
    return segment_sums(
        mix(values ^ salts[segment_positions(counts)]), counts_to_offsets(counts)
    )


def word_spans(
    data: np.ndarray, borders: np.ndarray, in_word: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of every maximal run of ``in_word`` bytes that crosses none of the ``borders``."""
    return true_spans(in_word[data], borders)


def true_spans(marks: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of every maximal run of true ``marks`` that crosses none of the ``borders``."""
    inside = np.concatenate([[False], marks, [False]])
    joined = inside[:-1] & inside[1:]
    joined[borders] = False
    starts = np.flatnonzero(inside[1:] & ~joined)
    return starts, np.flatnonzero(inside[:-1] & ~joined) - starts


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """A 64-bit hash of each span of ``data``, read eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    chunks = (lengths + 7) // 8
    skipped = 8 * segment_positions(chunks)
    surplus_bits = 8 * np.maximum(8 + skipped - np.repeat(lengths, chunks), 0)
    values = eights[np.repeat(starts, chunks) + skipped] << surplus_bits.astype(
        np.uint64
    )
    return sequence_hashes(values, chunks) + lengths.astype(np.uint64) * GOLDEN_RATIO_64


def hash_words(texts: pa.Array, in_word: np.ndarray) -> Words:
    """The runs of ``in_word`` bytes of each text."""
    data, offsets = flatten_bytes(texts)
    starts, lengths = word_spans(data, offsets, in_word)
    return Words(
        span_hashes(data, starts, lengths), lengths, np.searchsorted(starts, offsets)
    )


def hash_normalised_words(texts: pa.Array) -> Words:
    """The words of each text regardless of case, ASCII punctuation and spacing."""
    return hash_words(pc.utf8_lower(texts), ALPHANUMERIC)


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """For each place, a hash of the ``size`` words from there. Callers drop those that run past their text."""
    grams = padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    width = 1
    # Each binary digit of the size doubles the width, and a one adds a word.
    for digit in f"{size:b}"[1:]:
        wider = grams[:-width] * np.uint64(pow(int(GOLDEN_RATIO_64), width, 1 << 64))
        wider += grams[width:]
        grams, width = wider, 2 * width
        if digit == "1":
            grams = grams[:-1]
            grams *= GOLDEN_RATIO_64
            grams += padded[width:]
            width += 1
    return mix(grams[: len(hashes)])
