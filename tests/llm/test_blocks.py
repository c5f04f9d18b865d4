from itertools import combinations

from pyspark.sql import functions as F

from hazeline.llm import blocks


def test_node_outside_largest_group_is_paired_once_with_each_node_in_other_chunks(
    spark,
):
    split_block_df = spark.range(40).selectExpr(
        "7L AS block", "id AS node", "0.1D AS load", "4L AS chunks"
    )
    groups_df = spark.range(15).selectExpr("id AS node", "0L AS component")
    chunk_by_node = dict(
        split_block_df.select("node", blocks._chunk_id("chunks")).collect()
    )
    tiles_df = (
        blocks._outside_largest_group_tiles(split_block_df, groups_df)
        .groupBy("tile")
        .agg(F.collect_list(F.struct("node", "letters")))
    )
    tile_pairs = [
        pair
        for _, members in tiles_df.collect()
        for pair in combinations(sorted(members), 2)
    ]
    candidate_pairs = sorted(
        (a.node, b.node) for a, b in tile_pairs if set(a.letters).isdisjoint(b.letters)
    )
    assert candidate_pairs == [
        (a, b)
        for a, b in combinations(range(40), 2)
        if b >= 15 and chunk_by_node[a] != chunk_by_node[b]
    ]
