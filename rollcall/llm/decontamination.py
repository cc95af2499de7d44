"""Finding benchmark passages in documents by a prefix-filtered join of word windows.

A window of a benchmark item can only occur in a document that holds all its
words, so its rarest word is all that has to be looked up.  Each occurrence of
such a word gives candidate windows at a fixed distance.  Those that don't fit
between the document's first and last word are dropped, and the others are
compared word by word.
"""

from __future__ import annotations

import dataclasses

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall import settings
from rollcall.llm import subwords, text

WINDOW_WORDS = 10
PART_BYTES = 64_000_000


def plain_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words of lower-case letters, digits and non-ASCII characters, and the rows' boundaries."""
    raw, bounds = text.utf8(texts)
    raw = text.lower_ascii(raw)
    kept = ((raw >= 48) & (raw <= 57)) | ((raw >= 97) & (raw <= 122)) | (raw >= 128)
    return text.words(text.from_utf8(np.where(kept, raw, np.uint8(32)), bounds))


@dataclasses.dataclass
class Windows:
    """Distinct windows of benchmark items, found by their rarest word."""

    vocabulary: pa.Array
    words: np.ndarray      # a row of word ids for each window, -1 after a short one
    sizes: np.ndarray
    anchors: np.ndarray    # place of the rarest word in each window
    order: np.ndarray      # windows by their rarest word
    starts: np.ndarray     # first place and number in ``order`` for each word
    counts: np.ndarray
    items: np.ndarray      # item names, window after window
    item_bounds: np.ndarray


def windows(item_ids: list[str], texts: pa.Array, size: int) -> Windows:
    """Index the windows of all items that have words."""
    found, bounds = plain_words(texts)
    coded = found.dictionary_encode()
    ids = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    frequency = np.bincount(ids, minlength=len(coded.dictionary))
    owners: dict[tuple[int, ...], set[str]] = {}
    for item, first, last in zip(item_ids, bounds, bounds[1:]):
        for start in range(first, max(first + 1, last - size + 1) if last > first else first):
            owners.setdefault(tuple(ids[start:min(last, start + size)].tolist()), set()).add(item)
    words = np.full((len(owners), size), -1, np.int64)
    for row, window in zip(words, owners):
        row[:len(window)] = window
    rarity = np.where(words >= 0, np.append(frequency, 0)[words], np.iinfo(np.int64).max)
    anchors = np.argmin(rarity, axis=1) if len(words) else np.zeros(0, np.int64)
    keys = words[np.arange(len(words)), anchors]
    counts = np.bincount(keys, minlength=len(frequency))
    return Windows(coded.dictionary, words, (words >= 0).sum(axis=1), anchors, np.argsort(keys, kind="stable"),
                   np.cumsum(counts) - counts, counts,
                   np.array([x for items in owners.values() for x in sorted(items)], object),
                   np.cumsum([0, *map(len, owners.values())]))


def occurrences(words: pa.Array, bounds: np.ndarray, index: Windows) -> tuple[np.ndarray, np.ndarray]:
    """First word and window of every exact occurrence."""
    ids = pc.fill_null(pc.index_in(words, value_set=index.vocabulary), -1).to_numpy(zero_copy_only=False)
    anchored = np.flatnonzero((ids >= 0) & (np.append(index.counts, 0)[ids] > 0))
    found, sizes = subwords.repeated(index.order, index.starts, index.counts, ids[anchored])
    start = np.repeat(anchored, sizes) - index.anchors[found]
    row = np.repeat(np.searchsorted(bounds, anchored, side="right") - 1, sizes)
    fits = (start >= bounds[row]) & (start + index.sizes[found] <= bounds[row + 1])
    start, found = start[fits], found[fits]
    for place in range(index.words.shape[1]):
        wanted = index.words[found, place]
        same = (wanted < 0) | (ids[np.minimum(start + place, len(ids) - 1)] == wanted)
        start, found = start[same], found[same]
    return start, found


def matches(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
            part_bytes: int = PART_BYTES) -> DataFrame:
    """Add to each document n_words, hits (stretches of words that lie in benchmark windows) and items.

    An item with fewer than ``window`` words is one window; items and
    documents that are null or hold no word match nothing.  A benchmark larger than ``part_bytes`` is
    searched in several passes, so that no task holds more of it at once.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("item_id is not null and text is not null")
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = total // part_bytes + 1
    found = documents.withColumns({
        "n_words": F.lit(0).cast("long"), "hits": F.lit(None).cast("array<struct<start:long,end:long>>"),
        "items": F.lit(None).cast("array<string>")})
    for part in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part).toArrow()
        index = windows(rows["item_id"].to_pylist(), rows["text"].combine_chunks(), window)
        found = found.mapInArrow(marker(index), found.schema)
        if part + 1 < passes:
            found = settings.checkpointed(found)
    return found


def marker(index: Windows):
    """A function that adds one index's occurrences to record batches."""
    def mark(batches):
        for batch in text.slices(batches, "text"):
            words, bounds = plain_words(batch.column("text"))
            start, window = occurrences(words, bounds, index)
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, start, 1)
            np.add.at(change, start + index.sizes[window], -1)
            row = np.searchsorted(bounds, start, side="right") - 1
            names, sizes = subwords.repeated(index.items, index.item_bounds[:-1], np.diff(index.item_bounds), window)
            items = list(zip(np.repeat(row, sizes).tolist(), names.tolist()))
            earlier = batch.column("hits").to_pylist() if batch.column("hits").null_count < len(batch) else []
            for i, hits in enumerate(earlier):
                for hit in hits or ():
                    change[bounds[i] + hit["start"]] += 1
                    change[bounds[i] + hit["end"]] -= 1
                items += [(i, name) for name in batch.column("items")[i].as_py() or ()]
            edges = np.diff(np.cumsum(change[:-1]) > 0, prepend=False, append=False) if len(words) else np.zeros(1, bool)
            # A stretch that runs over a row's end is cut there.
            inside = np.cumsum(change) > 0
            begin = np.flatnonzero(inside[:-1] & (edges[:-1] | np.isin(np.arange(len(words)), bounds)))
            end = np.searchsorted(np.union1d(np.flatnonzero(edges), bounds), begin, side="right")
            end = np.union1d(np.flatnonzero(edges), bounds)[end]
            row = np.searchsorted(bounds, begin, side="right") - 1
            items = sorted(set(items))
            results = {
                "n_words": pa.array(np.diff(bounds)),
                "hits": pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(row, np.arange(len(batch) + 1)), pa.int32()),
                    pa.StructArray.from_arrays([pa.array(begin - bounds[row]), pa.array(end - bounds[row])], ["start", "end"])),
                "items": pa.ListArray.from_arrays(
                    pa.array(np.searchsorted([i for i, _ in items], np.arange(len(batch) + 1)), pa.int32()),
                    pa.array([name for _, name in items], pa.string())),
            }
            yield pa.record_batch([results.get(name, batch.column(name)) for name in batch.schema.names],
                                  batch.schema.names)

    return mark


def hit_words(hits: str = "hits"):
    """Number of words in the stretches of a ``hits`` column."""
    return F.aggregate(hits, F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document lies in benchmark windows, and of which items."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = matches(documents, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", hit_words().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))
