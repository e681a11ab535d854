"""Readers for a data directory that stores each input table as ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from attemptlake import schema


def read_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored history: one row per attempt, with its id."""
    return _read_table(spark, data_dir, "attempts", schema.STORED_ATTEMPT_SCHEMA)


def read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the validated batches staged for loading, including duplicates."""
    return _read_table(spark, data_dir, "staged_attempts", schema.STAGED_ATTEMPT_SCHEMA)


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read unvalidated API records as JSON strings."""
    return _read_table(spark, data_dir, "raw_attempts", schema.RAW_RECORD_SCHEMA)


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read saved API responses, one row per request or retry."""
    return _read_table(spark, data_dir, "api_responses", schema.API_RESPONSE_SCHEMA)


def read_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the report sheet from earlier runs, including manual edits."""
    return _read_table(spark, data_dir, "report_sheet", schema.SHEET_ROW_SCHEMA)


def read_skill_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the skill tags that course authors assigned to blocks, one row per edit."""
    return _read_table(spark, data_dir, "skill_tags", schema.SKILL_TAG_SCHEMA)


def read_landed(
    spark: SparkSession, path: str, ddl: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a Parquet or JSON Lines file or directory, failing on malformed records."""
    return spark.read.load(path, file_format, ddl, mode="FAILFAST")


def _read_table(spark: SparkSession, data_dir: str, table: str, ddl: str) -> DataFrame:
    return read_landed(spark, f"{data_dir}/{table}.parquet", ddl)


def create_summary_df(
    spark: SparkSession, rows: Iterable[Mapping], ddl: str
) -> DataFrame:
    """Create a small job summary DataFrame, using Arrow to avoid starting a Python worker."""
    spark_schema = StructType.fromDDL(ddl)
    table = pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))
    return spark.createDataFrame(table, spark_schema).coalesce(1)
