"""Batch and streaming readers that apply the declared schema instead of inferring one."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from radlens.sources.schemas import SCHEMAS


def table_path(source_dir: str, table: str) -> str:
    """Path of a table's Parquet data inside ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one table of ``source_dir`` under its declared schema.

    Column pruning and filter pushdown still reach the Parquet scan because the
    schema is applied by the reader itself, not by a later cast.
    """
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(source_dir, table))


def read_tables(spark: SparkSession, source_dir: str, *tables: str) -> list[DataFrame]:
    """Several tables of ``source_dir``, each under its declared schema."""
    return [read_table(spark, source_dir, t) for t in tables]


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A job's own table under ``schema``; without rows before the first run has written it."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def read_stream(spark: SparkSession, source_dir: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table's files in ``source_dir`` as a stream.

    New files of the table (``<table>*.parquet``, single files or folders of
    part files) landing in the folder are picked up by later micro-batches; the
    checkpoint remembers which files were already read.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{source_dir.rstrip('/')}/{table}*.parquet")
