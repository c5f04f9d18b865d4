"""Small synthetic corpora for testing the corpus operators."""

import os
import random
from collections.abc import Hashable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names the operators use internally, added to inputs to expose name collisions.
CLASHING_COLUMNS = (
    "key",
    "node",
    "size",
    "lines",
    "words",
    "removed",
    "rest",
    "spans",
    "score",
    "ids",
    "col",
    "pos",
)


def sample_folder(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def random_text(seed: int, num_words: int) -> str:
    """Generate a sequence of random words that is distinct for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéñ", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def replace_words(text: str, positions: Iterable[int], tag: object = "") -> str:
    """Replace the words of ``text`` at ``positions`` with placeholder words."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"x{tag}y{position}"
    return " ".join(words)


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    """Edit ``text`` at random word positions, cycling through insertion, deletion and substitution."""
    rng, words = random.Random(seed), text.split(" ")
    for edit_index, position in enumerate(
        sorted(rng.sample(range(len(words)), num_edits), reverse=True), seed
    ):
        new_word = random_text(rng.getrandbits(64), 1)
        words[position : position + 1] = ([new_word, words[position]], [], [new_word])[
            edit_index % 3
        ]
    return " ".join(words)


def edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, wordless and very long texts, a null id, a duplicate row and a duplicate id."""
    texts = [
        None,
        "",
        " \t\r\n\n",
        "?!",
        "one",
        "İstanbul ΟΔΟΣ 😀 é\x00",
        random_text(901, 50_000),
        "z" * 5000,
    ]
    duplicates = [(first_id + 20, random_text(902, 90))] * 2 + [
        (first_id + 21, random_text(903, 30)),
        (first_id + 21, random_text(904, 30)),
    ]
    return [
        *enumerate(texts, first_id),
        *duplicates,
        (None, random_text(905, 30)),
        (-(2**63), random_text(906, 30)),
    ]


def make_df(
    spark: SparkSession, rows: Sequence[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Build a DataFrame from ``rows`` with the given column names and Arrow types."""
    columns = {
        name: pa.array([row[index] for row in rows], dtype)
        for index, (name, dtype) in enumerate(column_types.items())
    }
    return spark.createDataFrame(pa.table(columns))


def documents(
    spark: SparkSession, rows: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a documents DataFrame that also includes ``CLASHING_COLUMNS``."""
    df = make_df(spark, rows, doc_id=pa.int64(), text=pa.string())
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def sort_null_safe(rows: Iterable[Iterable]) -> list[tuple]:
    """Return the rows as tuples, sorted by ``repr`` so that nulls are comparable."""
    return sorted(map(tuple, rows), key=repr)


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple[Hashable, Hashable]]
) -> dict[Hashable, frozenset]:
    """Map each node to its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components
