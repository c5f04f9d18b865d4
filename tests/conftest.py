import os
from collections.abc import Callable, Iterator

import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from hazeline.operators.skew import GROUP_ROWS_SETTING
from hazeline.session import build_session
from hazeline.sources.dataset import Dataset
from tests.awkward_tables import write_edge_case_tables

pytest.register_assert_rewrite("tests.comparison")

# Disable automatic broadcast joins, split hot keys, and force multiple shuffle partitions and Arrow batches.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    GROUP_ROWS_SETTING: "40",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a session with unusual UTC offsets and daylight saving time, since no result may depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.default.parallelism": "3",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-Duser.timezone=America/New_York -XX:+UseParallelGC",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark SQL settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.unset(key)
        if value is not None:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure: Callable[[dict[str, str]], None]) -> None:
    """Force the large-input code paths for one test."""
    configure(LARGE_INPUT_SETTINGS)


@pytest.fixture
def metered(
    spark: SparkSession,
) -> Callable[[DataFrame], tuple[DataFrame, Accumulator]]:
    """Return a function that instruments a DataFrame with an accumulator counting the rows read."""

    def track_rows_read(df: DataFrame) -> tuple[DataFrame, Accumulator]:
        rows_read = spark.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                rows_read.add(batch.num_rows)
                yield batch

        return df.mapInArrow(count_rows, df.schema), rows_read

    return track_rows_read


@pytest.fixture(scope="session")
def large_data_session(spark: SparkSession) -> SparkSession:
    """Create a separate session that always uses the large-input code paths."""
    session = spark.newSession()
    for key, value in LARGE_INPUT_SETTINGS.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def sample(spark: SparkSession) -> Dataset:
    """Return a realistic dataset of sixty cities."""
    return Dataset(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Dataset:
    """Return a small edge-case dataset with ties, nulls, boundary values and malformed records."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return Dataset(spark, str(data_dir))
