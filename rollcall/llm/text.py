"""Column helpers and Arrow text handling that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLICE_BYTES = 4_000_000


def fold(key: Column, folds: int) -> Column:
    """Fold of a row, from the CRC-32 of its key's text; a missing key is in fold 1."""
    return F.coalesce(F.crc32(key.cast("string")) % folds, F.lit(1))


def extended(df: DataFrame, columns: str) -> StructType:
    """The schema of ``df`` with more columns at its end."""
    return StructType([*df.schema.fields, *StructType.fromDDL(columns).fields])


@contextmanager
def record_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Send at most ``rows`` rows at once to Python in the jobs that run inside the block."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, rows)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def slices(batches: Iterator[pa.RecordBatch], column: str,
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``max_bytes`` of text in each piece.

    A longer single text is a piece of its own, so memory follows the longest
    text and not the number of rows in a batch.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, row after row, and the row boundaries; null counts as empty."""
    filled = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(filled.buffers()[1], np.int64)[filled.offset:filled.offset + len(filled) + 1]
    data = filled.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def from_utf8(raw: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Texts of UTF-8 bytes and row boundaries, the inverse of ``utf8``."""
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [
        None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(np.ascontiguousarray(raw))])


def lower_ascii(raw: np.ndarray) -> np.ndarray:
    """Lower-case A-Z in UTF-8 bytes and leave every other character alone."""
    return raw + ((raw >= 65) & (raw <= 90)).view(np.uint8) * np.uint8(32)


def words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words between ASCII white space, row after row, and the boundaries of the rows' words."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    bounds = lists.offsets.to_numpy().astype(np.int64)
    values = lists.values
    filled = pc.greater(pc.binary_length(values), 0).to_numpy(zero_copy_only=False)
    if not filled.all():
        bounds = np.concatenate([[0], np.cumsum(filled)])[bounds]
        values = values.filter(pa.array(filled))
    return values, bounds


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between each pair of neighbouring boundaries; 0 for an empty stretch."""
    total = np.concatenate([np.zeros((1, *values.shape[1:]), np.float64 if values.dtype.kind == "f" else np.int64),
                            np.cumsum(values, axis=0, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]
