"""Readers for the input tables, each a Parquet file or directory named `<table>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vehiclepaths.schemas import INPUT_SCHEMAS


def read_input_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet data at any path with the schema of an input table."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(path)


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_input_table(spark, f"{data_dir}/{table_name}.parquet", table_name)


def stream_files(
    spark: SparkSession,
    input_dir: str,
    schema: str,
    files_per_batch: int | None,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream files from a directory, oldest first. Without a limit, each batch reads all available files."""
    reader = (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )
    return reader.load(input_dir, file_format, schema).select(
        StructType.fromDDL(schema).names
    )


def stream_input_table(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream files from a directory with the schema of an input table."""
    return stream_files(spark, input_dir, INPUT_SCHEMAS[table_name], files_per_batch)
