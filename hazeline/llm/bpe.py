"""Byte-pair encoding (BPE) and decoding using word and token lookup tables.

Tasks split the texts into words, each distinct word is encoded once, and the token ids are joined back by position.
The most frequent words, which are also the hot keys, use a size-limited broadcast join. Only occurrences of the
remaining words are shuffled, and each document is shuffled once, compressed, to join with their token ids.

Both broadcast joins, word to ids and id to token, operate on each document's whole array; the second uses the dense
ids as array indices. Exploding to one row per token would cost several times as much and require reaggregation.
"""

import os
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hazeline.functions.columns import array_literal
from hazeline.llm import arrays
from hazeline.llm.corpus import ROW_KEY_TYPE, doc_id, row_key, text_or_empty
from hazeline.sources.workspace import materialize

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_SAMPLE_TEXT = "One, two.\n three"
_SAMPLE_WORDS = ["One", ",", "two", ".", "three"]

# Lookup table of whether a pair of UTF-8 bytes ends in an ASCII letter or encodes a two-byte Latin-1 letter.
_ENDS_WITH_LETTER = np.tile([bytes([byte]).isalpha() for byte in range(256)], (256, 1))
_ENDS_WITH_LETTER[0xC3, 0x80:0xC0] = [
    chr(code).isalpha() for code in range(0xC0, 0x100)
]

_MAX_BROADCAST_WORD_LENGTH = 32
_TIERS_PER_DOUBLING = 8
_IDS = pa.list_(pa.int32())

# Each lookup rebuilds its hash table, so use large batches to amortize that cost.
_BYTES_PER_LOOKUP = 1 << 22

# Keep batches small, since the tokenizer holds on the order of a hundred bytes per token in a call.
_BYTES_PER_ENCODING = 1 << 14


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load an end-of-word BPE tokenizer from a ``tokenizers`` JSON file, by default in ``TOKENIZER_DIR``.

    Truncation and padding are disabled. Raises ``ValueError`` if the tokenizer preserves whitespace or has a decoder.
    """
    tokenizer = Tokenizer.from_file(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    text_encoding = tokenizer.encode(_SAMPLE_TEXT, add_special_tokens=False)
    word_encoding = tokenizer.encode(
        _SAMPLE_WORDS, is_pretokenized=True, add_special_tokens=False
    )
    if text_encoding.ids != word_encoding.ids or tokenizer.decoder is not None:
        raise ValueError("the tokenizer must drop white space and have no decoder")
    return tokenizer


def build_word_table(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each distinct ``word`` in the corpus with its ``count`` and token ``ids``."""
    partial_counts = docs.select(text_or_empty()).mapInArrow(
        _count_words, "word string, count bigint"
    )
    counts = partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    encode_words = partial(_encode_words, definition=tokenizer.to_str())
    return counts.mapInArrow(encode_words, "word string, count bigint, ids array<int>")


def encode(
    docs: DataFrame, tokenizer: Tokenizer, max_broadcast_words: int = 400_000
) -> DataFrame:
    """Tokenize each text, returning ``doc_id`` and token ``ids`` for every input row, regardless of its id.

    The ids match ``tokenizer.encode(text, add_special_tokens=False)``; a null text yields an empty array.
    ``max_broadcast_words`` limits how much of the word table is broadcast and does not affect the result.
    """
    word_table = materialize(build_word_table(docs, tokenizer))
    is_frequent = _is_frequent(word_table, max_broadcast_words)
    frequent_words = docs.sparkSession.sparkContext.broadcast(
        word_table.filter(is_frequent).select("word", "ids").toArrow()
    )

    texts = docs.select(row_key(), text_or_empty())
    rare_words = texts.mapInArrow(
        partial(_find_rare_words, head=frequent_words),
        f"key {ROW_KEY_TYPE}, position int, word string",
    )
    ordered_ids = F.sort_array(F.collect_set(F.struct("position", "ids")))["ids"]
    rare_ids = materialize(
        rare_words.join(word_table.filter(~is_frequent), "word")
        .groupBy("key")
        .agg(ordered_ids.alias("rare"))
    )

    compressed = texts.mapInArrow(
        _compress_texts, f"key {ROW_KEY_TYPE}, size bigint, packed binary"
    )
    joined = compressed.join(rare_ids, "key", "left").select(
        "key.doc_id", "size", "packed", "rare"
    )
    return joined.mapInArrow(
        partial(_concat_token_ids, head=frequent_words), "doc_id bigint, ids array<int>"
    )


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the decoded ``text`` for each row of ``encoded``.

    The text matches ``tokenizer.decode(ids, skip_special_tokens=False)``: the tokens joined by spaces. Unknown and
    null ids are skipped, and a null array is treated as empty. The broadcast is bounded by the vocabulary size.
    """
    id_to_token = {
        token_id: token
        for token, token_id in tokenizer.get_vocab(with_added_tokens=True).items()
    }
    vocab = array_literal(
        [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
        "string",
    )
    tokens = encoded.select(
        doc_id(), F.coalesce("ids", F.array()).cast("array<int>").alias("ids")
    )
    return tokens.withColumn(
        "text",
        F.array_join(F.transform("ids", lambda token_id: F.get(vocab, token_id)), " "),
    )


def _is_frequent(word_table: DataFrame, max_words: int) -> Column:
    """Build a predicate that selects at most ``max_words`` of the most frequent short words."""
    is_short = F.octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH
    tier = F.floor(F.log2("count") * _TIERS_PER_DOUBLING)
    tier_sizes = dict(
        sorted(
            word_table.filter(is_short).groupBy(tier).count().collect(), reverse=True
        )
    )
    top_tiers = [
        level
        for level, total in zip(tier_sizes, accumulate(tier_sizes.values()))
        if total <= max_words
    ]
    return is_short & (tier >= top_tiers[-1]) if top_tiers else F.lit(False)


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, returning a flat word array and each text's offsets into it.

    Splits on ASCII whitespace and before a period or comma that follows a Latin-1 letter. Neither tokens nor
    Unicode normalisation cross these boundaries. Any further splitting is left to the tokenizer.
    """
    data, offsets = arrays.flatten_bytes(texts)
    punct_idx = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    boundaries = np.concatenate(
        [
            offsets,
            punct_idx[_ENDS_WITH_LETTER[data[punct_idx - 2], data[punct_idx - 1]]],
        ]
    )
    starts, lengths = arrays.word_spans(data, boundaries, arrays.NOT_SPACE)
    buffers = (
        arrays.counts_to_offsets(lengths).astype(np.int32),
        data[arrays.NOT_SPACE[data]],
    )
    return pa.StringArray.from_buffers(
        len(starts), *map(pa.py_buffer, buffers)
    ), np.searchsorted(starts, offsets)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches, "text", _BYTES_PER_LOOKUP):
        yield pa.record_batch(
            _split_words(batch["text"])[0].value_counts().flatten(), ["word", "count"]
        )


def _encode_words(
    batches: Iterator[pa.RecordBatch], definition: str
) -> Iterator[pa.RecordBatch]:
    tokenizer = Tokenizer.from_str(definition)
    for batch in arrays.slice_batches(batches, "word", _BYTES_PER_ENCODING):
        encoding = tokenizer.encode(
            batch["word"].to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(batch.num_rows + 1))
        yield batch.append_column(
            "ids", arrays.to_list_array(np.array(encoding.ids, np.int32), offsets)
        )


def _find_rare_words(
    batches: Iterator[pa.RecordBatch], head: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield every occurrence of the words missing from ``head``, the broadcast table of frequent words."""
    for batch in arrays.slice_batches(batches, "text", _BYTES_PER_LOOKUP):
        words, offsets = _split_words(batch["text"])
        rare_idx = np.flatnonzero(
            ~pc.is_in(words, head.value["word"]).to_numpy(zero_copy_only=False)
        )
        rows = np.searchsorted(offsets, rare_idx, "right") - 1
        positions = (rare_idx - offsets[rows]).astype(np.int32)
        yield pa.record_batch(
            {
                "key": batch["key"].take(rows),
                "position": positions,
                "word": words.take(rare_idx),
            }
        )


def _compress_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codec = pa.Codec("zstd")
    for batch in arrays.slice_batches(batches, "text"):
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        compressed = [codec.compress(text, asbytes=True) for text in texts]
        yield pa.record_batch(
            {"key": batch["key"], "size": list(map(len, texts)), "packed": compressed}
        )


def _concat_token_ids(
    batches: Iterator[pa.RecordBatch], head: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Concatenate each document's token ids. Words missing from ``head`` take their ids from ``rare``, in order."""
    codec = pa.Codec("zstd")
    frequent_ids = head.value["ids"].combine_chunks().cast(_IDS)
    for batch in arrays.slice_batches(
        batches, "size", _BYTES_PER_LOOKUP, measure=lambda sizes: sizes
    ):
        compressed = zip(batch["packed"].to_pylist(), batch["size"].to_pylist())
        words, offsets = _split_words(
            pa.array(
                [
                    codec.decompress(data, size, asbytes=True)
                    for data, size in compressed
                ]
            )
        )
        lookup_idx = pc.index_in(words, head.value["word"]).fill_null(-1).to_numpy()
        lookup_idx = np.where(
            lookup_idx < 0,
            len(frequent_ids) - 1 + np.cumsum(lookup_idx < 0),
            lookup_idx,
        )
        ids = pa.concat_arrays([frequent_ids, batch["rare"].flatten().cast(_IDS)]).take(
            lookup_idx
        )
        doc_token_ids = arrays.to_list_array(
            ids.values, ids.offsets.to_numpy()[offsets]
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": doc_token_ids})
