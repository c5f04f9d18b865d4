"""Replay a stored table in batches to backfill or test a streaming job."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazeline.sources.topic import BATCH_MESSAGES, FolderLog


def split_by_key_range(
    df: DataFrame, key: str, min_batches: int, most_rows: int = BATCH_MESSAGES
) -> Iterator[DataFrame]:
    """Split ``df`` into consecutive, similarly sized ranges of the non-null ``key``, each up to about ``most_rows`` rows."""
    num_batches = max(min_batches, -(-df.count() // most_rows))
    quantiles = F.percentile_approx(
        key, [index / num_batches for index in range(num_batches)], 100 * num_batches
    )
    bounds = df.agg(quantiles).first()[0] or [0] * num_batches
    for at_most_lower, at_most_upper in pairwise(
        [F.lit(False), *(F.col(key) <= bound for bound in bounds[1:]), F.lit(True)]
    ):
        yield df.filter(at_most_upper & ~at_most_lower)


def feed_batches(
    query: StreamingQuery, log: FolderLog, batches: Iterable[DataFrame]
) -> None:
    """Append each batch to ``log`` and wait for the running ``query`` to process it. Stop the query at the end."""
    try:
        query.processAllAvailable()
        for batch in batches:
            log.append(batch)
            # Wait twice: a trigger that listed the log just before the append can end the first wait and miss the batch.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
