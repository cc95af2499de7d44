"""Typed reads of the landing and state tables.

Every read passes an explicit schema, so an export with surprising content
can never change the plan's types, and Parquet column pruning plus filter
pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rollcall.schemas import TABLE_SCHEMAS
from rollcall.settings import path_exists


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables with its fixed schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_optional_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Like :func:`read_table`, but a missing table reads as an empty one."""
    path = table_path(tables_dir, name)
    if not path_exists(spark, path):
        return spark.createDataFrame([], TABLE_SCHEMAS[name])
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


class Tables:
    """Lazy accessors for the tables of one landing folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            if name in ("name_mappings", "session_types"):
                return read_optional_table(self.spark, self.tables_dir, name)
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
