"""Near-duplicate documents by SimHash fingerprints that differ in at most two bits.

Candidates follow the pigeonring principle.  A fingerprint is a ring of three
segments.  If two fingerprints differ in at most two bits, then from some
segment on every run of ``l`` neighbouring segments differs in at most
``2 * l / 3`` bits: not at all in the first segment, in one bit in the first
two.  So pairs are joined on one equal segment, must keep within these budgets
round the ring, and only then count in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall import settings
from rollcall.llm import text
from rollcall.llm.components import components

SHINGLE_WORDS = 3
SEED = 42
MAX_DISTANCE = 2
SEGMENTS = ((1 << 22) - 1, ((1 << 21) - 1) << 22, -1 << 43)
FULL_SEGMENT = 256
EVERY_BYTE = np.uint64(0x0101010101010101)


def majority_bits(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each row of hashes, the bits that are set in over half of them.

    Eight bit counts share a 64-bit integer, a byte each, so at most 255
    hashes are summed at a time.
    """
    sizes = np.diff(bounds)
    chunks = -(-sizes // 255)
    rows = np.concatenate([[0], np.cumsum(chunks)])
    starts = np.repeat(bounds[:-1] - 255 * rows[:-1], chunks) + 255 * np.arange(rows[-1])
    result = np.zeros(len(sizes), np.uint64)
    for bit in range(8) if len(starts) else ():
        packed = np.add.reduceat(hashes >> np.uint64(bit) & EVERY_BYTE, starts)
        counts = text.row_sums(packed.view(np.uint8).reshape(-1, 8), rows)
        set_bits = (2 * counts > sizes[:, None]).astype(np.uint64)
        result |= (set_bits << np.arange(bit, 64, 8, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return result


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """SimHash of each whole text: (doc_id, fingerprint), the fingerprint as a signed 64-bit integer.

    A text with fewer words is one shingle; a text without words, or null, has fingerprint 0.
    """
    def fingerprint(batches):
        for batch in text.slices(batches, "text"):
            raw, bounds = text.utf8(batch.column("text"))
            words, rows = text.words(text.from_utf8(text.lower_ascii(raw), bounds))
            spaced, ends = text.utf8(pc.binary_join_element_wise(
                words, *(pa.scalar(x, pa.large_string()) for x in ("", " "))))
            sizes = np.diff(rows)
            shingles = np.where(sizes, np.maximum(1, sizes - shingle_words + 1), 0)
            bounds = np.concatenate([[0], np.cumsum(shingles)])
            first = np.arange(bounds[-1]) + np.repeat(rows[:-1] - bounds[:-1], shingles)
            last = np.minimum(first + shingle_words, np.repeat(rows[1:], shingles))
            raw, digest = spaced.tobytes(), xxhash.xxh64_intdigest
            hashes = np.fromiter((digest(raw[a:b], SEED) for a, b in zip(ends[first].tolist(), (ends[last] - 1).tolist())),
                                 np.uint64, len(first))
            yield pa.record_batch([batch.column("doc_id"), pa.array(majority_bits(hashes, bounds).view(np.int64))],
                                  ["doc_id", "fingerprint"])

    return (documents.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(fingerprint, "doc_id long, fingerprint long"))


def links(distinct: DataFrame, full_segment: int = FULL_SEGMENT) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints that connect all that differ in at most two bits.

    A segment value shared by more than ``full_segment`` fingerprints would
    give too many pairs.  Those fingerprints meet at their neighbours instead:
    two of them differ in at most two bits exactly if some value is within one
    bit of both, and at most 65 fingerprints are within one bit of a value.
    """
    parts = distinct.select("fingerprint", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in SEGMENTS])).alias("segment", "value"))
    sizes = parts.groupBy("segment", "value").agg(F.count("*").alias("size")).where("size > 1")
    parts = settings.checkpointed(parts.join(sizes, ["segment", "value"]))

    some = parts.where(F.col("size") <= full_segment).drop("size")
    a, b = some.alias("a"), some.alias("b")
    differing = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    after = F.lit(None)
    for segment in range(3):
        after = F.when(F.col("a.segment") == segment,
                       F.bit_count(differing.bitwiseAND(F.lit(SEGMENTS[(segment + 1) % 3])))).otherwise(after)
    pairs = (a.join(b, (F.col("a.segment") == F.col("b.segment")) & (F.col("a.value") == F.col("b.value"))
                    & (F.col("a.fingerprint") < F.col("b.fingerprint"))
                    & (after <= 2 * MAX_DISTANCE // 3) & (F.bit_count(differing) <= MAX_DISTANCE))
             .select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b")))

    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << bit if bit < 63 else -1 << 63).cast("long") for bit in range(64)])
    near = (parts.where(F.col("size") > full_segment).select("fingerprint").distinct()
            .select("fingerprint", F.explode(flips).alias("flip"))
            .groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("middle"))
            .agg(F.collect_set("fingerprint").alias("around")).where(F.size("around") > 1)
            .select(F.explode("around").alias("a"), F.array_min("around").alias("b")).where("a <> b"))
    return pairs.union(near)


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Fingerprint and component of each document: (doc_id, fingerprint, component_id).

    ``component_id`` is the smallest doc_id that links lead to, the document's own included.
    """
    prints = settings.checkpointed(fingerprints(documents, shingle_words))
    distinct = settings.checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = components(links(distinct)).withColumnsRenamed({"node": "fingerprint", "component": "root"})
    rooted = distinct.join(groups, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(lowest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of the documents table, with fingerprints in hexadecimal."""
    found = near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
