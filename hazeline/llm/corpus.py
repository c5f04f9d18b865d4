"""Column expressions and transformations shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.columns import ColumnOrName

ROW_KEY_TYPE = "struct<doc_id: bigint, version: bigint>"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to bigint."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit("")).alias("text")


def row_key() -> Column:
    """Build a key for joining results back to input rows, even when ids are null or reused for different texts.

    The join is null-safe because structs compare null fields as equal. Rows with the same id and text share a key,
    and therefore a result.
    """
    return F.struct(doc_id(), F.xxhash64(text_or_empty()).alias("version")).alias("key")


def digest(value: ColumnOrName) -> Column:
    """Return the first 16 bytes of a string or binary value's SHA-256 hash, for use in equality comparisons."""
    return F.substring(F.unhex(F.sha2(value, 256)), 1, 16)


def extract_terms(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase alphanumeric terms, preserving order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def exclude_docs(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Remove the ``rejected`` ids from ``docs`` with a null-safe anti join on ``doc_id``, keeping all columns."""
    rejected_ids = rejected.select("doc_id").alias("gone")
    return docs.alias("docs").join(
        rejected_ids, F.col("docs.doc_id").eqNullSafe(F.col("gone.doc_id")), "left_anti"
    )
