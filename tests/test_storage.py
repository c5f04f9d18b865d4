"""Tests for table storage, the shared workspace and the database warehouse."""

from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from hazeline.schema import READINGS
from hazeline.sources.replay import split_by_key_range
from hazeline.sources.table import Batch, ConcurrentWriteError, Table
from hazeline.sources.warehouse import FactLogs
from hazeline.sources.workspace import materialize, get_shared_root, short_lived_stages
from tests.rows import readings, values


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: Table(spark, str(tmp_path), F.col("id") % 2, "id bigint")


def test_append_is_idempotent_per_batch_id(spark, open_table):
    for batch_id in (
        Batch("a", 0),
        Batch("a", 1),
        Batch("a", 0),
        Batch("a", 1),
        Batch("b", 0),
    ):
        open_table().append(spark.range(1), batch_id)
    assert open_table().read().count() == 3


def test_merge_rewrites_only_affected_partitions(spark, open_table):
    table = open_table()
    table.append(spark.range(4))
    even_partition_dirs = table.manifest().folders_of({"0"})
    table.merge(
        spark.range(3, 7, 2),
        lambda existing_df, updates_df: existing_df.union(updates_df).distinct(),
    )
    assert values(table.read(), "id") == [0, 1, 2, 3, 5]
    assert table.manifest().folders_of({"0"}) == even_partition_dirs


def test_append_casts_rows_to_declared_schema(spark, tmp_path):
    table = Table(
        spark, str(tmp_path), schema="id bigint, pm25 decimal(8,2), note string"
    )
    table.append(spark.range(1).selectExpr("1.005D AS pm25", "7 AS id"))
    assert [tuple(row) for row in table.read().collect()] == [
        (7, Decimal("1.01"), None)
    ]


def test_failed_write_leaves_table_unchanged(spark, open_table):
    table = open_table()
    table.append(spark.range(2))
    with pytest.raises(SparkRuntimeException):
        table.replace(
            spark.range(9).select(F.expr("if(id < 8, id, raise_error('broken')) AS id"))
        )
    assert values(table.read(), "id") == [0, 1]


def test_update_preserves_concurrent_append_but_fails_on_concurrent_replace(
    spark, open_table
):
    def update_with_concurrent_write(concurrent_write):
        def transform(existing_df):
            concurrent_write(spark.range(8, 9))
            return existing_df.select((F.col("id") + 2).alias("id"))

        open_table().update(transform)

    open_table().append(spark.range(1))
    update_with_concurrent_write(open_table().append)
    assert values(open_table().read(), "id") == [2, 8]
    with pytest.raises(ConcurrentWriteError):
        update_with_concurrent_write(open_table().replace)
    assert values(open_table().read(), "id") == [8]


def test_cleanup_deletes_only_files_written_by_same_instance(
    spark, open_table, tmp_path
):
    (tmp_path / "notes.txt").write_text("keep me")
    open_table().replace(spark.range(1))
    [preexisting_dir] = tmp_path.glob("data=*")
    table = open_table()
    for _ in range(4):
        table.replace(spark.range(1))
    table.release_replaced()
    assert table.unused_folders() == [str(preexisting_dir)]
    assert (tmp_path / "notes.txt").exists()


def test_compaction_merges_files_without_changing_rows(spark, open_table, tmp_path):
    for _ in range(3):
        open_table().append(spark.range(2))
    Table(spark, str(tmp_path)).compact()
    assert len(open_table().read().inputFiles()) == 2
    assert [values(open_table().read({partition}), "id") for partition in "01"] == [
        [0] * 3,
        [1] * 3,
    ]


def test_key_range_splits_are_balanced_despite_outlier_key(spark):
    df = spark.range(299).union(spark.range(2**62, 2**62 + 1))
    assert [
        part.count() for part in split_by_key_range(df, "id", 2, most_rows=100)
    ] == pytest.approx([100] * 3, abs=2)


def test_materialize_writes_under_shared_root(spark):
    [file] = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert (
        Path(get_shared_root(spark).removeprefix("file:"))
        in Path(file.removeprefix("file:")).parents
    )


def test_short_lived_stages_deletes_only_data_materialized_in_scope(spark):
    retained_df = materialize(spark.range(1))
    with short_lived_stages():
        [file] = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert not Path(file.removeprefix("file:")).exists()
    assert retained_df.count() == 1


def test_fact_log_ignores_replayed_batch(spark, tmp_path):
    logs = FactLogs(spark, str(tmp_path))
    for record_id in (1, 2, 2, 2):
        logs.append(READINGS, readings(spark, {"record_id": record_id}))
    assert values(logs.read(READINGS), "record_id") == [1, 2]


def test_shared_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))
