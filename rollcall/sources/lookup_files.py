"""Lookup files: comma-delimited UTF-8 text with a header and CRLF line ends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.settings import path_exists
from rollcall.sources.delimited import csv_reader, delimited_line, header_line, write_single_text_file

NAME_MAPPING_HEADER = ("raw_session_name", "parsed_session_name")
SESSION_TYPE_HEADER = ("session_name", "category")


def write_lookup(lookup: DataFrame, path: str, header: tuple[str, str] = NAME_MAPPING_HEADER) -> None:
    """Write resolved ``(key, value)`` pairs as one file sorted by key (binary order).

    Lookups are small dimension tables, so the single file is written by one task.
    """
    spark = lookup.sparkSession
    head = spark.createDataFrame([(0, None, header_line(header, ","))],
                                 "_part int, _key string, value string")
    body = lookup.select(F.lit(1).alias("_part"), F.col("key").alias("_key"),
                         delimited_line([F.col("key"), F.col("value")], ",").alias("value"))
    lines = head.unionByName(body).select(F.struct("_part", "_key").alias("_order"), "value")
    write_single_text_file(lines, path, "\r\n")


def read_lookup_file(spark: SparkSession, path: str,
                     header: tuple[str, str] = NAME_MAPPING_HEADER) -> DataFrame:
    """Lines of a lookup file: ``(line_no, <key>, <value>)``, ``line_no`` from 1 after the header.

    A missing file is an empty table.  The file is read whole by one task
    (``multiLine``), so the row order is the file order.
    """
    schema = T.StructType([T.StructField(header[0], T.StringType()),
                           T.StructField(header[1], T.StringType())])
    out_schema = T.StructType([T.StructField("line_no", T.IntegerType())] + schema.fields)
    if not path_exists(spark, path):
        return spark.createDataFrame([], out_schema)
    rows = csv_reader(spark, schema, ",").csv(path).withColumn("_seq", F.monotonically_increasing_id())
    return rows.select(F.row_number().over(Window.orderBy("_seq")).cast("int").alias("line_no"),
                       header[0], header[1])
