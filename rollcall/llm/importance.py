"""Draw documents whose words are distributed like those of a target corpus.

Words and runs of words are hashed into buckets.  A document weighs the more,
the more common its buckets are in the target than among all documents, and
random noise with a Gumbel distribution turns the highest scores into a random
draw by weight.

An Aho-Corasick dictionary finds the words.  Each entry is a word between
blanks and carries the word's CRC-32 and length, so a scan gives the hash of
every word, and the hashes of neighbours combine into that of their run without
reading the text again.
"""

from __future__ import annotations

import functools
import math
import re
import zlib

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall import settings
from rollcall.llm import subwords, text

# Words in a worker's dictionary. The others are hashed one by one.
KEPT_WORDS = 200_000
POLYNOMIAL = 0xEDB88320
LENGTH_BITS = 31


@functools.cache
def zero_steps(power: int) -> np.ndarray:
    """What 2**power zero bytes do to a CRC-32, for each value of each of its four bytes."""
    values = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    if power:
        return moved(moved(values, power - 1), power - 1)
    for _ in range(8):
        values = values >> 1 ^ (values & 1) * np.uint32(POLYNOMIAL)
    return values


def moved(codes: np.ndarray, power: int) -> np.ndarray:
    """CRC-32 codes after 2**power more zero bytes."""
    steps = zero_steps(power)
    return steps[0][codes & 255] ^ steps[1][codes >> 8 & 255] ^ steps[2][codes >> 16 & 255] ^ steps[3][codes >> 24]


def joined(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of two texts in a row, from that of each and the second one's length in bytes."""
    for power in range(int(length.max(initial=0)).bit_length()):
        longer = (length >> power & 1).astype(bool)
        first = np.where(longer, moved(first, power), first)
    return first ^ second


class Dictionary:
    """Words met so far, up to ``kept_words``, each with its CRC-32 and length."""

    def __init__(self, kept_words: int = KEPT_WORDS):
        self.automaton = ahocorasick.Automaton()
        self.kept_words = kept_words

    def learn(self, words: set[bytes]) -> None:
        room = self.kept_words - len(self.automaton)
        for word in sorted(words)[:room]:
            self.automaton.add_word(f" {word.decode('latin-1')} ", zlib.crc32(word) << LENGTH_BITS | len(word))
        self.automaton.make_automaton()

    def scan(self, raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """End, length and CRC-32 of each word of a text that has blanks between, before and after its words."""
        found = self.automaton.iter(raw.tobytes().decode("latin-1")) if len(self.automaton) else ()
        found = np.fromiter(found, np.dtype((np.int64, 2))).reshape(-1, 2)
        end, length = found[:, 0], found[:, 1] & (1 << LENGTH_BITS) - 1
        known = np.zeros(len(raw) + 1, np.int8)
        known[end - length] += 1
        known[end] -= 1
        rest = np.where(np.cumsum(known[:-1], dtype=np.int8) > 0, np.uint8(32), raw).tobytes()
        others = [(x.end(), x[0]) for x in re.finditer(rb"[^ ]+", rest)]
        if others and len(self.automaton) < self.kept_words and 20 * len(others) > len(end):
            self.learn({word for _, word in others})
        more = np.array([(at, len(word), zlib.crc32(word)) for at, word in others], np.int64).reshape(-1, 3)
        rows = np.concatenate([np.stack([end, length, found[:, 1] >> LENGTH_BITS], axis=1), more])
        rows = rows[np.argsort(rows[:, 0], kind="stable")] if others else rows
        return rows[:, 0], rows[:, 1], rows[:, 2].astype(np.uint32)


@functools.cache
def dictionary() -> Dictionary:
    """One dictionary in a worker process."""
    return Dictionary()


def buckets_of(texts: pa.Array, words: Dictionary, run: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all runs of up to ``run`` words, row after row, the row boundaries, and each row's number of words."""
    raw, bounds = text.utf8(texts)
    raw = text.lower_ascii(raw)
    kept = ((raw >= 48) & (raw <= 57)) | ((raw >= 97) & (raw <= 122)) | (raw >= 128)
    raw = np.insert(np.where(kept, raw, np.uint8(32)), bounds, np.uint8(32))
    end, length, codes = words.scan(raw)
    row = np.searchsorted(bounds + np.arange(len(bounds)), end, side="left") - 1
    code, found, rows = codes, [codes % buckets], [row]
    blank = np.uint32(zlib.crc32(b" "))
    for size in range(2, run + 1):
        whole = row[:-1][:len(row) - size + 1] == row[size - 1:]
        code = joined(joined(code[:-1], blank, np.ones(max(len(code) - 1, 0), np.int64)), codes[size - 1:], length[size - 1:])
        found.append((code % buckets)[whole])
        rows.append(row[size - 1:][whole])
    rows = np.concatenate(rows)
    order = np.argsort(rows, kind="stable") if run > 1 else slice(None)
    return (np.concatenate(found)[order], np.searchsorted(rows[order], np.arange(len(bounds))),
            np.bincount(row, minlength=len(bounds) - 1))


def hashed(rows: DataFrame, run: int, buckets: int) -> DataFrame:
    """Store n_words and the buckets of each row's features beside its doc_id."""
    kind = "<u2" if buckets <= 1 << 16 else "<u4"

    def scan(batches):
        for batch in text.slices(batches, "text"):
            found, bounds, words = buckets_of(batch.column("text"), dictionary(), run, buckets)
            yield pa.record_batch([batch.column("doc_id"), pa.array(words, pa.int64()), subwords.id_lists(found, bounds, kind)],
                                  ["doc_id", "n_words", "buckets"])

    return settings.checkpointed(rows.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, n_words long, buckets binary"))


def bucket_counts(stored: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs in all stored rows."""
    kind = "<u2" if buckets <= 1 << 16 else "<u4"

    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(subwords.from_id_lists(batch.column("buckets"), kind)[0], minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in stored.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed share in the target to that in the corpus, rounded down."""
    size, in_target, in_corpus = len(corpus), float(target.sum()), float(corpus.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (in_corpus + size) / ((s + 1) * (in_target + size))))
                     for t, s in zip(target.tolist(), corpus.tolist())], np.int64)


def draw(documents: DataFrame, target: DataFrame, percent: int, run: int = 2, buckets: int = 10_000,
         least_words: int = 20, seed: str = "2024") -> DataFrame:
    """Draw ``percent`` of the documents that have ``least_words`` words, by how well they fit the target's texts.

    Returns (doc_id, n_words, n_features, weight, score, rank) for every row of
    ``documents``; rank counts from 1 in the order of the scores, ties to the
    smaller doc_id, and is null for rows not drawn.  A null text is empty: it
    has no features and weight 0.  The noise follows from seed and doc_id, so a
    draw can be repeated; a null doc_id counts as an empty one, and repeated
    rows are drawn each for itself.
    """
    stored = hashed(documents, run, buckets)
    goal = hashed(target.select(F.lit(0).alias("doc_id"), "text"), run, buckets)
    gain = gains(bucket_counts(goal, buckets), bucket_counts(stored, buckets))
    kind = "<u2" if buckets <= 1 << 16 else "<u4"

    def weigh(batches):
        for batch in batches:
            found, bounds = subwords.from_id_lists(batch.column("buckets"), kind)
            yield pa.record_batch([batch.column("doc_id"), batch.column("n_words"), pa.array(np.diff(bounds)),
                                   pa.array(text.row_sums(gain[found], bounds))], ["doc_id", "n_words", "n_features", "weight"])

    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(uniform))).cast("long")
    scored = stored.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long").withColumn("score", F.col("weight") + noise)
    return ranked(scored, F.col("n_words") >= least_words, percent)


def ranked(scored: DataFrame, eligible, percent: int) -> DataFrame:
    """Number the eligible rows by score, and keep the number of the best ``percent`` of them.

    Rows are sorted in ranges; each range adds the sizes of those before it,
    so no task sees all rows.
    """
    order = [eligible.desc(), F.desc("score"), F.asc("doc_id")]
    placed = settings.checkpointed(scored.repartitionByRange(*order).sortWithinPartitions(*order)
                                   .withColumn("place", F.monotonically_increasing_id()))
    drawn, before, sizes = placed.where(eligible).count() * percent // 100, 0, []
    for part, size in sorted(placed.groupBy(F.shiftright("place", 33)).count().collect()):
        sizes.append((part, before))
        before += size
    # One row for each range.
    starts = F.broadcast(scored.sparkSession.createDataFrame(sizes, "part long, before long"))
    numbered = placed.join(starts, F.shiftright("place", 33) == F.col("part"))
    rank = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return numbered.select(*scored.columns, F.when(rank <= drawn, rank).alias("rank"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a tenth of the documents by single words, towards the texts of the benchmark table."""
    found = draw(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                 spark.read.parquet(f"{tables_dir}/benchmark.parquet"), percent=10, run=1)
    return found.select("doc_id", "n_features", "weight", "score", "rank")
