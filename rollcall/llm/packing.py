"""Packing documents into training sequences beside the documents they share rare words with.

Documents are sorted by a key of their strongest ids, so that likely neighbours
from the whole corpus meet in one shard.  A shard holds a BM25 inverted index
of its documents.  A seed document opens a window, the index returns its best
unused neighbours, and these fill the window one after another; the document
that crosses the end of the window is cut there, and seeds the next one.  So
full windows hold no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall import settings
from rollcall.llm import subwords, text

WINDOW = 2048
SHARD_TOKENS = 1_000_000
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
KEY_IDS = 4


def document_terms(ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each document's distinct ids and how often it has them: (document, id, times), sorted."""
    owner = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    keys, times = np.unique(owner << np.uint64(32) | ids, return_counts=True)
    return (keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(0xFFFFFFFF)).astype(np.int64), times


def bm25(rarity: np.ndarray, times: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Weight of ids in documents of the given length, which is 1 for the mean."""
    return rarity * times * (SATURATION + 1) / (
        times + SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * length))


class Index:
    """BM25 postings of one shard; ids in more than half of its documents carry no weight."""

    def __init__(self, ids: np.ndarray, bounds: np.ndarray):
        count, sizes = len(bounds) - 1, np.diff(bounds)
        docs, terms, times = document_terms(ids, bounds)
        found = np.bincount(terms)
        rarity = np.log((count - found + 0.5) / (found + 0.5))
        useful = rarity[terms] > 0
        docs, terms, times = docs[useful], terms[useful], times[useful]
        self.terms, self.rows = terms, np.searchsorted(docs, np.arange(count + 1))
        length = sizes / max(1, sizes.mean())
        weight = bm25(rarity[terms], times, length[docs])
        order = np.argsort(terms, kind="stable")
        self.docs, self.weights = docs[order], weight[order]
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(terms, minlength=len(found)))])

    def scores(self, seed: int) -> np.ndarray:
        """BM25 score of every document for the distinct ids of ``seed``."""
        terms = self.terms[self.rows[seed]:self.rows[seed + 1]]
        lists = [slice(*ends) for ends in zip(self.starts[terms].tolist(), self.starts[terms + 1].tolist())]
        if not lists:
            return np.zeros(len(self.rows) - 1)
        return np.bincount(np.concatenate([self.docs[part] for part in lists]),
                           np.concatenate([self.weights[part] for part in lists]), len(self.rows) - 1)


def best_first(scores: np.ndarray, first: int = 16) -> Iterator[int]:
    """Places of the scores from high to low, ties in order; only as many are sorted as the caller takes."""
    done = 0
    while done < len(scores):
        wanted = min(len(scores), max(first, 4 * done))
        least = np.partition(scores, len(scores) - wanted)[len(scores) - wanted]
        near = np.flatnonzero(scores >= least)
        near = near[np.argsort(-scores[near], kind="stable")]
        yield from near[done:].tolist()
        done = len(near)


def packing_order(ids: np.ndarray, bounds: np.ndarray, filled: int, window: int) -> np.ndarray:
    """Order in which a shard's documents fill windows, the first of which holds ``filled`` ids already."""
    index, sizes = Index(ids, bounds), np.diff(bounds)
    unused, order, first = np.ones(len(sizes), bool), [], 0
    seed = None
    while len(order) < len(sizes):
        if seed is None:
            while not unused[first]:
                first += 1
            seed = first
            unused[seed] = False
            order.append(seed)
            filled += sizes[seed]
        room = -filled % window
        if not room:
            seed = None
            continue
        left = np.flatnonzero(unused)
        near = best_first(index.scores(seed)[left])
        seed = None
        for neighbour in map(left.__getitem__, near):
            unused[neighbour] = False
            order.append(neighbour)
            filled += sizes[neighbour]
            room -= sizes[neighbour]
            if room <= 0:
                seed = neighbour if room else None
                break
    return np.array(order, np.int64)


def closing_cuts(size: int) -> list[int]:
    """Cut what is left in the last window into lengths that are powers of two, which need no padding."""
    cuts = [1 << bit for bit in range(size.bit_length() - 1, -1, -1) if size >> bit & 1]
    return np.cumsum(cuts).tolist()[:-1]


def content_keys(ids: np.ndarray, bounds: np.ndarray, rarity: np.ndarray, mean_size: float) -> pa.Array:
    """The ``KEY_IDS`` strongest ids of each document, mixed and in ascending order, as sortable bytes.

    As in a MinHash, two documents start with the same id as likely as they
    share one of their strongest.  The other ids split what has the same start.
    """
    docs, terms, times = document_terms(ids, bounds)
    weight = bm25(rarity[terms], times, (np.diff(bounds) / mean_size)[docs]).astype(np.float32)
    # Positive floats sort like their bits, so the largest number holds the strongest id.
    ranked = np.where(weight > 0, weight.view(np.uint32).astype(np.uint64) << np.uint64(32) | terms.astype(np.uint64), np.uint64(0))
    starts = np.searchsorted(docs, np.arange(len(bounds) - 1))
    strongest = np.zeros((len(starts), KEY_IDS), np.uint64)
    for place in range(KEY_IDS if len(starts) else 0):
        strongest[:, place] = np.maximum.reduceat(ranked, starts)
        ranked[ranked == strongest[docs, place]] = 0
    mixed = (strongest & np.uint64(0xFFFFFFFF)) * np.uint64(0x9E3779B1) & np.uint64(0xFFFFFFFF)
    mixed[strongest == 0] = 0xFFFFFFFF
    return subwords.id_lists(np.sort(mixed, axis=1).ravel(), np.arange(len(starts) + 1) * KEY_IDS, ">u4")


def by_content(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Rows (doc_id, ids), sorted and dealt to tasks by content; ids are as narrow as the tokenizer allows."""
    kind, size = subwords.id_type(tokenizer), subwords.encoder(tokenizer).tokenizer.get_vocab_size()

    def encode(batches):
        encoder = subwords.encoder(tokenizer)
        for batch in text.slices(batches, "text", subwords.SLICE_BYTES):
            yield pa.record_batch([batch.column("doc_id"), subwords.id_lists(*encoder(batch.column("text")), kind)],
                                  ["doc_id", "ids"])

    def count(batches):
        subwords.encoder.cache_clear()  # this worker may have encoded texts before; its words take much room
        found, total = np.zeros(size, np.int64), np.zeros(size, np.int64)
        for batch in text.slices(batches, "ids"):
            _, terms, times = document_terms(*subwords.from_id_lists(batch.column("ids"), kind))
            found += np.bincount(terms, minlength=size)
            total += np.bincount(terms, times, size).astype(np.int64)
        used = np.flatnonzero(found)
        yield pa.record_batch([pa.array(used), pa.array(found[used]), pa.array(total[used])], ["id", "found", "total"])

    encoded = settings.checkpointed(
        documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"), "text")
        .mapInArrow(encode, "doc_id long, ids binary").withColumn("row", F.monotonically_increasing_id()))
    counts = (encoded.select("ids").mapInArrow(count, "id long, found long, total long")
              .groupBy("id").agg(F.sum("found").alias("found"), F.sum("total").alias("total")).toArrow())
    found = np.zeros(size)
    found[counts["id"].to_numpy()] = counts["found"].to_numpy()
    rows = found[subwords.END_ID]
    mean_size = counts["total"].to_numpy().sum() / max(1, rows)
    # An id of a single document, or of more than half of them, leads to no neighbour.
    rarity = np.where(found > 1, np.maximum(0, np.log((rows - found + 0.5) / (found + 0.5))), 0)

    def add_keys(batches):
        subwords.encoder.cache_clear()
        for batch in text.slices(batches, "ids"):
            keys = content_keys(*subwords.from_id_lists(batch.column("ids"), kind), rarity, mean_size)
            yield pa.record_batch([*batch.columns, keys], [*batch.schema.names, "key"])

    # The row number splits documents with equal keys.
    return (encoded.mapInArrow(add_keys, text.extended(encoded, "key binary"))
            .repartitionByRange("key", "row").sortWithinPartitions("key", "row").select("doc_id", "ids"))


def pack(documents: DataFrame, tokenizer: str, window: int = WINDOW, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Pack all documents; one row for each piece of a document in a sequence.

    Returns doc_id, start (ids of the document before the piece), length, ids
    (little-endian 32-bit integers), doc_tokens (with the end id), sequence_id
    and offset in the sequence.  A null or empty text is its end id alone, and
    repeated rows are packed as often as they occur.  Sequences hold
    ``window`` ids, but for at most a few of each task that hold a smaller
    power of two.
    """
    kind = subwords.id_type(tokenizer)

    def shards(batches):
        kept, size = [], 0
        for batch in text.slices(batches, "ids"):
            ids, bounds = subwords.from_id_lists(batch.column("ids"), kind)
            doc_ids, sizes = batch.column("doc_id").to_numpy(zero_copy_only=False), np.diff(bounds)
            shard = (size + bounds[1:]) // shard_tokens
            cuts = [0, *(np.flatnonzero(np.diff(shard)) + 1), len(sizes)]
            for first, last in zip(cuts, cuts[1:]):
                if kept and first:
                    yield tuple(map(np.concatenate, zip(*kept)))
                    kept = []
                kept.append((doc_ids[first:last], ids[bounds[first]:bounds[last]], sizes[first:last]))
            size = int((size + bounds[-1]) % shard_tokens)
        if kept:
            yield tuple(map(np.concatenate, zip(*kept)))

    def fill(batches):
        subwords.encoder.cache_clear()
        sequence, filled, waiting = TaskContext.get().partitionId() << 32, 0, None
        for shard in shards(batches):
            if waiting:
                batch, sequence, filled = pieces(*waiting, sequence, filled, window, last=False)
                yield batch
            waiting = shard
        if waiting:
            yield pieces(*waiting, sequence, filled, window, last=True)[0]

    return by_content(documents, tokenizer).mapInArrow(
        fill, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def pieces(doc_ids: np.ndarray, ids: np.ndarray, sizes: np.ndarray, sequence: int, filled: int, window: int,
           last: bool) -> tuple[pa.RecordBatch, int, int]:
    """The pieces of one shard, and the sequence that stays open with the number of ids in it."""
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    order = packing_order(ids, bounds, filled, window)
    ids, _ = subwords.repeated(ids, bounds[:-1], sizes, order)
    doc_ids, sizes = doc_ids[order], sizes[order]
    ends = filled + np.cumsum(sizes)
    total = int(ends[-1])
    opened = np.arange(0, total, window)
    if last and total % window:
        opened = np.concatenate([opened, opened[-1] + np.array(closing_cuts(total % window), np.int64)])
    cuts = np.union1d(ends - sizes, opened[opened > filled])
    doc = np.searchsorted(ends, cuts, side="right")
    place = np.searchsorted(opened, cuts, side="right") - 1
    lengths = np.diff(cuts, append=total)
    at = np.concatenate([cuts, [total]]) - filled
    batch = pa.record_batch([
        pa.array(doc_ids[doc], pa.int64()), pa.array(cuts - (ends - sizes)[doc]), pa.array(lengths),
        subwords.id_lists(ids, at, "<u4"),
        pa.array(sizes[doc]), pa.array(sequence + place), pa.array(cuts - opened[place]),
    ], ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
    return batch, sequence + total // window, total % window


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the documents table and describe the ids of every piece."""
    packed = pack(spark.read.parquet(f"{tables_dir}/documents.parquet"), subwords.default_tokenizer())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
