"""Small made-up sheet rows shared by the tests."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.schemas import EXPORT_FILES, SHEET_ROWS



def wide_export(file_id: int, rows: list[list], header: list, names: list) -> list[tuple]:
    out = [(file_id, 0, header), (file_id, 1, names)]
    out += [(file_id, i + 2, r) for i, r in enumerate(rows)]
    return out


def sheet_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SHEET_ROWS)


def export_files(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, EXPORT_FILES)
