"""Find connected components of similar items, given *blocks* such that every similar pair shares a block.

A task searches a block and emits only enough edges to connect its similar items, rather than all pairs. A block
too large for one task is split into overlapping chunks, which connects any large component in a single pass.
Only members outside the block's largest component are then compared against every chunk, so no connection is
missed. To list the edges themselves from the same blocks, use :func:`find_scored_pairs`.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby, islice
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.arrays import slice_batches
from hazeline.operators.graph import connected_components
from hazeline.sources.workspace import materialize

Search = Callable[..., Iterable[tuple]]
Scope = tuple[int, list[str]]

# When sizing chunks, an item counts as one member plus one per _BYTES_PER_MEMBER of payload. The weight is capped
# so that chunks still hold enough members to overlap.
_BYTES_PER_MEMBER = 4096
_MAX_MEMBERS_PER_ITEM = 32

# One in this many members of a split block is also assigned to a second chunk.
_OVERLAP_EVERY = 4

_LINKS_PER_BATCH = 10_000


class _Member(NamedTuple):
    block: int
    tile: int
    node: int
    letters: str
    payload: bytes


def find_group_representatives(
    members: DataFrame,
    items: DataFrame,
    search: Search,
    chunk_size: int,
    batch_bytes: int = 0,
) -> DataFrame:
    """Return each linked ``node`` with its ``leader``, the lowest ``rank`` in its connected component.

    ``members`` has distinct (``block``, ``node``) rows and ``items`` has (``node``, ``rank``, binary ``payload``).
    Both are read several times, so they should be materialized. ``search`` takes a list of payloads and yields
    index pairs that connect the similar ones. ``chunk_size`` limits its input size and does not affect the result.

    Set ``batch_bytes`` if ``search`` benefits from batching. Each call then receives about that many bytes of
    payload lists, one list per argument, and yields indices into their concatenation. It also receives ``scopes``:
    each list's block and a string of single-letter tags per member. Members that share a tag are compared in
    another list, so the search may skip that pair.
    """
    chunked = _with_chunks(members, items, chunk_size)
    overlap_chunk = F.when(
        F.pmod(F.xxhash64("node"), _OVERLAP_EVERY) == 0, _chunk_id("chunks", seed=1)
    )
    chunk_ids = F.array_distinct(
        F.array_compact(F.array(_chunk_id("chunks"), overlap_chunk))
    )
    tiles = chunked.select(
        "block", F.explode(chunk_ids).alias("tile"), "node", F.lit("").alias("letters")
    )
    components = connected_components(_find_links(tiles, items, search, batch_bytes))

    split_members = chunked.filter("chunks > 1")
    if not split_members.isEmpty():
        tiles = materialize(_outside_largest_group_tiles(split_members, components))
        if not tiles.isEmpty():
            components = connected_components(
                _find_links(tiles, items, search, batch_bytes).union(components)
            )

    ranked = components.join(items.select("node", "rank"), "node")
    representatives = ranked.groupBy("component").agg(F.min("rank").alias("leader"))
    return components.join(materialize(representatives), "component").select(
        "node", "leader"
    )


def find_scored_pairs(
    members: DataFrame, items: DataFrame, search: Search, chunk_size: int
) -> DataFrame:
    """Return each distinct edge as nodes ``a`` < ``b`` with its ``score``.

    Arguments are as for :func:`find_group_representatives`, but ``search`` must yield every edge with a score.
    Each pair of chunks in a split block is compared in one tile.
    """
    chunked = _with_chunks(members, items, chunk_size).withColumn(
        "own", _chunk_id("chunks")
    )
    chunk_pairs = chunked.withColumn("other", _explode_range("chunks")).filter(
        "own != other OR chunks = 1"
    )
    tiles = chunk_pairs.withColumn(
        "tile", F.least("own", "other") * F.col("chunks") + F.greatest("own", "other")
    )
    edges = _find_links(
        tiles.withColumn("letters", F.lit("")), items, search, scores=["score"]
    )
    return edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "score"
    ).distinct()


def _with_chunks(members: DataFrame, items: DataFrame, chunk_size: int) -> DataFrame:
    """Add each member's ``load`` (its fraction of a chunk's capacity) and the number of ``chunks`` in its block."""
    load = (
        F.least(
            1 + F.length("payload") / _BYTES_PER_MEMBER, F.lit(_MAX_MEMBERS_PER_ITEM)
        )
        / chunk_size
    )
    weighted_members = members.join(items.select("node", load.alias("load")), "node")
    return materialize(
        weighted_members.join(_chunk_counts(weighted_members, "chunks"), "block")
    )


def _chunk_counts(members: DataFrame, output_col: str) -> DataFrame:
    """Count the chunks each block needs. Materialized because a floating-point sum can differ on task retry."""
    return materialize(
        members.groupBy("block").agg(F.ceil(F.sum("load")).alias(output_col))
    )


def _chunk_id(count_col: str, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64("node", "block", F.lit(seed)), F.col(count_col))


def _explode_range(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))


def _outside_largest_group_tiles(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Build tiles that compare each member outside its block's largest component with the block's other chunks.

    Only pairs of a probe member (tag ``a``) and a candidate (tag ``d``) are new. Two members that are both outside
    the largest component would be compared twice, so the tag ``s`` lets the search skip one of those comparisons.
    """
    nodes = materialize(
        members.join(components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
    )
    sizes = nodes.groupBy("block", "component").count()
    largest = sizes.groupBy("block").agg(
        F.max(F.struct("count", "component"))["component"].alias("component")
    )
    nodes = materialize(
        nodes.join(
            largest.withColumn("settled", F.lit(True)), ["block", "component"], "left"
        )
    )
    remaining = nodes.filter("settled IS NULL")
    counts = _chunk_counts(remaining, "stray_chunks")
    probes = (
        remaining.join(counts, "block")
        .withColumn("row", _chunk_id("stray_chunks"))
        .withColumn("col", _explode_range("chunks"))
    )
    candidates = (
        nodes.join(counts, "block")
        .withColumn("row", _explode_range("stray_chunks"))
        .withColumn("col", _chunk_id("chunks"))
    )
    probes = probes.filter(F.col("col") != _chunk_id("chunks"))
    probes = probes.withColumn(
        "letters", F.when(F.col("col") > _chunk_id("chunks"), "a").otherwise("as")
    )
    candidates = candidates.withColumn(
        "letters", F.when(F.col("settled"), "d").otherwise("ds")
    )
    tile_id = F.col("row") * F.col("chunks") + F.col("col")
    return probes.unionByName(candidates).select(
        "block", tile_id.alias("tile"), "node", "letters"
    )


def _find_links(
    tiles: DataFrame,
    items: DataFrame,
    search: Search,
    size: int = 0,
    scores: Sequence[str] = (),
) -> DataFrame:
    members = tiles.join(items, "node").select(*_Member._fields)
    sorted_members = members.repartition("block", "tile").sortWithinPartitions(
        "block", "tile", "node"
    )
    schema = ", ".join(["a bigint", "b bigint", *(f"{name} double" for name in scores)])
    return sorted_members.mapInArrow(
        partial(_search_tiles, search=search, size=size, names=("a", "b", *scores)),
        schema,
    )


def _iter_tile_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[list[list[_Member]]]:
    """Yield complete tiles, deduplicated by node, in batches of about ``size`` bytes.

    The size estimate is the payload bytes plus four bytes per pair of members in a tile.
    """
    columns = (
        batch.select(_Member._fields).columns
        for batch in slice_batches(batches, "payload")
    )
    member_batches = (
        map(_Member, *(c.to_numpy(zero_copy_only=False).tolist() for c in cols))
        for cols in columns
    )
    buffered_tiles, buffered_bytes = [], 0
    for _, rows in groupby(
        chain.from_iterable(member_batches), attrgetter("block", "tile")
    ):
        buffered_tiles.append(
            tile := list({member.node: member for member in rows}.values())
        )
        buffered_bytes += (
            sum(len(member.payload) for member in tile) + 2 * len(tile) ** 2
        )
        if buffered_bytes >= size:
            yield buffered_tiles
            buffered_tiles, buffered_bytes = [], 0
    if buffered_tiles:
        yield buffered_tiles


def _search_tiles(
    batches: Iterator[pa.RecordBatch], search: Search, size: int, names: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    def iter_edges() -> Iterator[dict[str, float]]:
        for tiles in _iter_tile_batches(batches, size):
            nodes = [member.node for tile in tiles for member in tile]
            scopes = [
                (tile[0].block, [member.letters for member in tile]) for tile in tiles
            ]
            search_fn = partial(search, scopes=scopes) if size else search
            for a, b, *scores in search_fn(
                *([member.payload for member in tile] for tile in tiles)
            ):
                yield dict(zip(names, (nodes[a], nodes[b], *scores)))

    edges = iter_edges()
    while edge_batch := list(islice(edges, _LINKS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(edge_batch)
