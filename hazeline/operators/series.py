"""Ordered per-key computations, run in two phases so that no task holds a key's entire series.

The caller splits each series into blocks with an expression that is non-decreasing in the sort order. Rows are
processed per key and block; only block summaries are combined across a key's blocks.

Blocks come from :class:`hazeline.operators.skew.TimeBlocks` for a series with one row per timestamp, and from
:func:`hazeline.operators.ranking.with_range_block` otherwise.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hazeline.functions.columns import ColumnOrName, column, alias_columns

AggregateFn = Callable[[str], Column]
LagFn = Callable[[str], Column]


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[str],
    aggregates: Mapping[str, tuple[AggregateFn, ColumnOrName]],
    backwards: bool = False,
) -> DataFrame:
    """Add per-key running aggregates over strictly preceding rows, or strictly following rows if ``backwards``.

    ``aggregates`` maps each output column to ``F.sum``, ``F.min`` or ``F.max`` and the value to aggregate. The
    aggregate of all preceding blocks is prepended to each block as a seed row.
    """
    direction = F.desc if backwards else F.asc
    preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)
    cross_block_window = preceding_frame.partitionBy(*keys).orderBy(direction("_block"))
    block_window = preceding_frame.partitionBy(*keys, "_block").orderBy(
        F.desc("_head"), *map(direction, order_by)
    )
    agg_exprs = {name: agg_fn(name) for name, (agg_fn, _) in aggregates.items()}

    inputs = df.withColumns(
        {"_block": block}
        | {name: column(value) for name, (_, value) in aggregates.items()}
    )
    seed_rows = (
        inputs.groupBy(*keys, "_block")
        .agg(*alias_columns(agg_exprs))
        .withColumns(
            {name: expr.over(cross_block_window) for name, expr in agg_exprs.items()}
            | {"_head": F.lit(True)}
        )
    )
    return (
        inputs.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            {name: expr.over(block_window) for name, expr in agg_exprs.items()}
        )
        .filter("_head is null")
        .drop("_block", "_head")
    )


def merge_runs(
    intervals: DataFrame,
    keys: Sequence[str],
    block: str,
    continues: Callable[[LagFn], Column],
    totals: Mapping[str, Column],
    keep: Column,
    eligible: Column | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Merge each key's consecutive intervals into maximal runs (gaps and islands) and filter them by ``keep``.

    Intervals and runs have the same columns: the keys, ``started``, ``ended`` and one for each associative
    aggregate in ``totals``. ``continues(previous)`` tests whether an interval extends the preceding one, whose
    columns it reads via ``previous(name)``. ``eligible`` prefilters intervals that cannot belong to a returned
    run, and must be constant within a run. ``tasks``, if given, sets the partition count for the cross-block merge.
    """
    agg_exprs = alias_columns(
        {"started": F.min("started"), "ended": F.max("ended"), **totals}
    )
    eligible = F.lit(True) if eligible is None else eligible

    def assign_run_id(window: WindowSpec) -> Column:
        return F.sum(F.when(F.col("_joins"), 0).otherwise(1)).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    block_window = Window.partitionBy(*keys, block).orderBy("started")
    flags = {
        "_joins": eligible & continues(lambda name: F.lag(name).over(block_window)),
        "_first": F.lag("started").over(block_window).isNull(),
        "_last": F.lead("started").over(block_window).isNull(),
    }
    at_boundary = F.col("_first") | F.col("_last")
    local_runs = (
        intervals.withColumns(flags)
        .filter(eligible | at_boundary)
        .withColumns(
            {
                "_run": assign_run_id(block_window),
                "_joined": F.lead("_joins").over(block_window),
            }
        )
        .filter(F.col("_joins") | F.col("_joined") | at_boundary | keep)
        .groupBy(*keys, block, "_run")
        .agg(*agg_exprs, F.max("_first").alias("_first"), F.max("_last").alias("_last"))
        .filter(at_boundary | keep)
    )

    # Only runs at a block boundary can span blocks. They share a null _lane; the rest stay partitioned by block.
    cross_block_window = Window.partitionBy(*keys, "_lane").orderBy("started")
    crosses_boundary = F.lag("_last").over(cross_block_window) & F.col("_first")
    keyed_runs = local_runs.withColumn("_lane", F.when(~at_boundary, F.col(block)))
    return (
        (keyed_runs.repartition(tasks, *keys, "_lane") if tasks else keyed_runs)
        .withColumn(
            "_joins",
            crosses_boundary
            & continues(lambda name: F.lag(name).over(cross_block_window)),
        )
        .withColumn("_run", assign_run_id(cross_block_window))
        .groupBy(*keys, "_lane", "_run")
        .agg(*agg_exprs)
        .filter(keep)
        .drop("_lane", "_run")
    )
