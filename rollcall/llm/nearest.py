"""Exact search for the largest inner products with an index of pivot distances.

One more component gives all vectors the same length, so that the largest
inner product belongs to the nearest vector.  The index sorts vectors by their
nearest pivot and their distance from it.  A search visits rings of such
vectors from the most to the least promising, and leaves out every ring that
by the triangle inequality holds nothing nearer than what it has already.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall import settings

PIVOTS = 32
SAMPLE_ROWS = 4096
RING_ROWS = 1024
QUERY_BLOCK = 8192


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column as a matrix; shorter vectors end in zeros."""
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    result = np.zeros((len(vectors), width))
    result[np.arange(width) < sizes[:, None]] = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return result


def lifted(vectors: np.ndarray, length: float) -> np.ndarray:
    """Give all vectors the same length by one more component."""
    return np.column_stack([vectors, np.sqrt(np.maximum(0, length**2 - (vectors**2).sum(axis=1)))])


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T))


def spread_out(sample: np.ndarray, count: int) -> np.ndarray:
    """Pick pivots one by one, each the farthest from those before it."""
    chosen, nearest = [0], distances(sample, sample[:1])[:, 0]
    while len(chosen) < min(count, len(sample)) and nearest.max() > 0:
        chosen.append(int(np.argmax(nearest)))
        nearest = np.minimum(nearest, distances(sample, sample[chosen[-1:]])[:, 0])
    return sample[chosen]


class Best:
    """The ``k`` best (score, smallest id) candidates of each query so far."""

    def __init__(self, query_ids: np.ndarray, k: int):
        self.query_ids, self.k = query_ids, k
        self.scores = np.full((len(query_ids), k), -np.inf)
        self.ids = np.full((len(query_ids), k), np.iinfo(np.int64).max)

    def add(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Offer vectors, in ascending order of id, to some of the queries."""
        worst, last = self.scores[queries, -1:], self.ids[queries, -1:]
        better = ((scores > worst) | ((scores == worst) & (ids < last))) & (ids != self.query_ids[queries, None])
        row, column = np.nonzero(better)
        if not len(row):
            return
        touched, row = np.unique(row, return_inverse=True)
        slots = queries[touched]
        row = np.concatenate([np.repeat(np.arange(len(slots)), self.k), row])
        score = np.concatenate([self.scores[slots].ravel(), scores[better]])
        found = np.concatenate([self.ids[slots].ravel(), ids[column]])
        order = np.lexsort((found, -score, row))
        row = row[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        order = order[rank < self.k]
        self.scores[slots], self.ids[slots] = score[order].reshape(-1, self.k), found[order].reshape(-1, self.k)


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10, pivots: int = PIVOTS,
                       query_block: int = QUERY_BLOCK) -> DataFrame:
    """For each query the ``k`` vectors with the highest inner product: (query_id, rank, vec_id, score).

    Both tables hold vec_id and vector (array<long>, without nulls).  A vector
    is no candidate for the query of the same vec_id.  Rows without vec_id take
    no part.  A repeated vec_id is one query, with the smallest of its vectors,
    but as many candidates as it has rows.  Equal scores go to the smaller vec_id.  Products are exact while they stay below 2**53.  Pivots
    come from a bounded sample; every vector is indexed, and queries go
    through the index in blocks of about ``query_block``.
    """
    spark = vectors.sparkSession
    queries = queries.where("vec_id is not null").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    vectors = settings.checkpointed(vectors.where("vec_id is not null").select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>")))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    rows, width, square = vectors.agg(F.count("*"), F.max(F.size("vector")), F.max(squares)).first()
    if not rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    length = float(np.sqrt(square)) * (1 + 1e-9)
    sample = (vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) <= 1e6 * SAMPLE_ROWS / rows)
              .limit(2 * SAMPLE_ROWS).toArrow().sort_by("vec_id"))
    if not len(sample):
        sample = vectors.limit(1).toArrow()
    known, known_ids = matrix(sample["vector"].combine_chunks(), width), sample["vec_id"].to_numpy()
    centres = spread_out(lifted(known, length), pivots)

    def place(batches):
        for batch in batches:
            apart = distances(lifted(matrix(batch.column("vector"), width), length), centres)
            nearest = np.argmin(apart, axis=1)
            yield pa.record_batch([*batch.columns, pa.array(nearest, pa.int32()),
                                   pa.array(apart[np.arange(len(apart)), nearest])],
                                  ["vec_id", "vector", "pivot", "distance"])

    index = settings.checkpointed(
        vectors.mapInArrow(place, "vec_id long, vector array<double>, pivot int, distance double")
        .repartitionByRange("pivot", "distance", "vec_id").sortWithinPartitions("pivot", "distance", "vec_id"))

    found = None
    blocks = queries.count() // query_block + 1
    for block in range(blocks):
        asked = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).select(
            F.col("vec_id").cast("long"), F.col("vector").cast("array<double>")).toArrow()
        if len(asked):
            part = index.mapInArrow(
                searcher(asked["vec_id"].to_numpy(), matrix(asked["vector"].combine_chunks(), width), length, centres,
                         known_ids, known, k), "query_id long, vec_id long, score long")
            part = settings.checkpointed(part) if blocks > 1 else part
            found = part if found is None else found.union(part)
    if found is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def searcher(query_ids: np.ndarray, queries: np.ndarray, length: float, centres: np.ndarray, known_ids: np.ndarray,
             known: np.ndarray, k: int):
    """A function that searches index batches for a block of queries.

    The best of the sample give every task a first bound; a task returns only
    its own vectors, so nothing is counted twice.
    """
    floor = Best(query_ids, k)
    order = np.argsort(known_ids)
    floor.add(np.arange(len(queries)), known_ids[order], queries @ known[order].T)
    bound = floor.scores[:, -1]
    level = np.column_stack([queries, np.zeros(len(queries))])
    apart, squares = distances(level, centres), (queries**2).sum(axis=1) + length**2

    def search(batches):
        best = Best(query_ids, k)
        for batch in batches:
            ids, pivots = batch.column("vec_id").to_numpy(), batch.column("pivot").to_numpy()
            distance, vectors = batch.column("distance").to_numpy(), matrix(batch.column("vector"), queries.shape[1])
            # Files of the index come in any order, so a batch can go on with smaller distances from the same pivot.
            breaks = np.flatnonzero((np.diff(pivots) != 0) | (np.diff(distance) < 0)) + 1
            starts = np.unique(np.concatenate([np.arange(0, len(ids), RING_ROWS), breaks])).astype(np.int64)
            rings = []
            for start, end in zip(starts, np.append(starts[1:], len(ids))):
                own, within = apart[:, pivots[start]], distance[start:end]
                nearest = np.maximum(0, np.maximum(within.min() - own, own - within.max()))
                rings.append((nearest.min(), start, end, nearest))
            for _, start, end, nearest in sorted(rings, key=lambda ring: ring[:2]):
                radius = np.sqrt(np.maximum(0, squares - 2 * np.maximum(bound, best.scores[:, -1])))
                open_queries = np.flatnonzero(nearest <= radius * (1 + 1e-9) + 1e-3)
                if len(open_queries):
                    ring = start + np.argsort(ids[start:end])
                    best.add(open_queries, ids[ring], queries[open_queries] @ vectors[ring].T)
        row, column = np.nonzero((best.scores >= bound[:, None]) & (best.scores > -np.inf))
        yield pa.record_batch([pa.array(query_ids[row]), pa.array(best.ids[row, column]),
                               pa.array(best.scores[row, column].astype(np.int64))], ["query_id", "vec_id", "score"])

    return search


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best inner products of every hundredth embedding, in steps of 1/1024.

    Vectors that are null or hold a null or non-finite component take no part.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = (spark.read.parquet(f"{tables_dir}/embeddings.parquet").where(F.col("embedding").isNotNull() & finite)
               .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector")))
    return top_inner_products(vectors, vectors.where("vec_id % 100 = 0"))
