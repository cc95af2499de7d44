"""Token files: a corpus as subword ids in document order, entropy-coded in blocks.

A token folder holds ``table`` (each id that occurs and its scaled frequency)
and ``blocks`` (whole documents, encoded one block after another).  Spark
writes and commits both, so a lost executor leaves no half-written file.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall import settings
from rollcall.llm import ans, subwords, text

BLOCK_TOKENS = 1 << 20
BLOCK = ("part long, start long, doc_ids array<long>, doc_tokens array<long>, size long, lanes int, every int,"
         " words binary, places array<long>, states binary, crc32 long")


def tokens(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Subword ids of every whole text with the end id: (doc_id, ids in the narrowest type)."""
    kind = subwords.id_type(tokenizer)

    def encode(batches):
        encoder = subwords.encoder(tokenizer)
        for batch in text.slices(batches, "text", subwords.SLICE_BYTES):
            ids, bounds = encoder(batch.column("text"))
            yield pa.record_batch([batch.column("doc_id"), subwords.id_lists(ids, bounds, kind)], ["doc_id", "ids"])

    return (documents.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(encode, "doc_id long, ids binary"))


def frequencies(encoded: DataFrame, kind: str) -> ans.Table:
    """The shared table over all documents; its size is bounded by the tokenizer's vocabulary."""
    def count(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            ids, _ = subwords.from_id_lists(batch.column("ids"), kind)
            more = np.bincount(ids, minlength=len(total))
            more[:len(total)] += total
            total = more
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found), pa.array(total[found])], ["id", "n"])

    rows = encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    if rows.empty:
        rows.loc[0] = [subwords.END_ID, 1]
    return ans.table(rows["id"].to_numpy(), rows["n"].to_numpy())


def write(documents: DataFrame, folder: str, tokenizer: str) -> None:
    """Write all documents' ids to a token folder in ascending doc_id order.

    Null texts count as empty; an empty text is its end id alone.  A document
    always lies whole in one block.
    """
    spark, kind = documents.sparkSession, subwords.id_type(tokenizer)
    encoded = settings.checkpointed(tokens(documents, tokenizer))
    shared = frequencies(encoded, kind)
    spark.createDataFrame(pa.table({"id": shared.symbols.astype(np.int64), "n": shared.frequencies.astype(np.int64)})) \
        .coalesce(1).write.parquet(f"{folder}/table")

    def pack(batches):
        part, start, rows, size, width = TaskContext.get().partitionId(), 0, [], 0, int(kind[-1])

        def block():
            ids = np.frombuffer(b"".join(x for _, x in rows), kind)
            coded = ans.encode(ids, shared)
            return pa.RecordBatch.from_pylist([vars(coded) | {
                "part": part, "start": start, "doc_ids": [k for k, _ in rows],
                "doc_tokens": [len(x) // width for _, x in rows]}], schema=schema)

        schema = pa.schema([("part", pa.int64()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                            ("doc_tokens", pa.list_(pa.int64())), ("size", pa.int64()), ("lanes", pa.int32()),
                            ("every", pa.int32()), ("words", pa.binary()), ("places", pa.list_(pa.int64())),
                            ("states", pa.binary()), ("crc32", pa.int64())])
        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist()):
                rows.append((doc_id, ids))
                size += len(ids) // width
                if size >= BLOCK_TOKENS:
                    yield block()
                    start, rows, size = start + size, [], 0
        if rows:
            yield block()

    (encoded.select("doc_id", "ids").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(pack, BLOCK).write.option("compression", "uncompressed").parquet(f"{folder}/blocks"))


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Decode a token folder: (doc_id, start, ids), with start the number of ids of all documents before it.

    Ids are little-endian 32-bit integers.
    """
    rows = spark.read.parquet(f"{folder}/table").toPandas().sort_values("id")
    shared = ans.Table(rows["id"].to_numpy().astype(np.uint32), rows["n"].to_numpy().astype(np.uint64))
    blocks = spark.read.schema(BLOCK).parquet(f"{folder}/blocks")
    # One row for each written partition, so the running total needs little room.
    before = (blocks.groupBy("part").agg(F.max(F.col("start") + F.col("size")).alias("total"))
              .select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before")))

    def unpack(batches):
        for batch in batches:
            for row in batch.to_pylist():
                block = ans.Block(*(row[x] for x in ("size", "lanes", "every", "words", "places", "states", "crc32")))
                ids = ans.decode(block, shared)
                ends = np.cumsum([0, *row["doc_tokens"]])
                yield pa.record_batch([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(row["before"] + row["start"] + ends[:-1]),
                    subwords.id_lists(ids, ends, "<u4"),
                ], ["doc_id", "start", "ids"])

    return blocks.join(F.broadcast(before), "part").mapInArrow(unpack, "doc_id long, start long, ids binary")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the documents table as token files, read them back, and describe each document's ids."""
    folder = settings.new_run_dir(spark, "tokens")
    write(spark.read.parquet(f"{tables_dir}/documents.parquet"), folder, subwords.default_tokenizer())
    return read(spark, folder).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
