"""Align the tokens of two tokenizers over the same texts, and count which ids go together.

Both token lists of a text end at growing byte offsets.  Each end of the shorter
list is looked up in the longer one by galloping: steps that double until they
pass it, then a binary search in the last step.  Offsets where both lists have
an end cut the tokens into groups, and the distance between the places of two
neighbouring ends tells how many tokens of the longer list a token overlaps.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rollcall import settings
from rollcall.llm import subwords, text

KEPT_WORDS = 250_000
LINE_WORDS = 500
# Counts of the most frequent id pairs go to every task. Those of rarer pairs are joined.
SENT_PAIRS = 1_000_000
# Texts are cut at blanks, which no token crosses if they follow a character other than white space. Other texts,
# and those that end with a blank, are encoded whole.
UNSAFE_BLANK = r"^ | $|[\x00-\x20\x7F\x{80}-\x{A0}\p{Z}] "
# Text encoded at once, and stored ids whose links are listed at once.
TEXT_BYTES = 1_000_000
ID_BYTES = 1_000_000
ANCHOR = 16
STORED = "row long, doc_id long, a binary, b binary, spans binary"
LINK_COUNTS = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long"


class ByteLevel:
    """A byte-level tokenizer file; texts get a blank in front."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        # Bytes that have no visible character of their own are written as U+0100 and on.
        visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [x for x in range(256) if x not in visible]
        byte = {chr(x): x for x in visible} | {chr(0x100 + i): x for i, x in enumerate(hidden)}
        self.spelling = [b""] * self.tokenizer.get_vocab_size()
        for token, i in self.tokenizer.get_vocab().items():
            self.spelling[i] = bytes(byte[c] for c in token) if byte.keys() >= set(token) else token.encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast([" " + x for x in texts], add_special_tokens=False)]


class Pieces:
    """A sentencepiece model, which puts a blank in front of texts by itself."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(i) for i in range(len(self.model))]
        self.spelling = [bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode()
                         for i, name in enumerate(names)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


class Pair:
    """Two tokenizers that encode each distinct word once; ``kept_words`` bounds the words in memory."""

    def __init__(self, paths: tuple[str, str], kept_words: int = KEPT_WORDS):
        self.tokenizers = [Pieces(path) if path.endswith(".model") else ByteLevel(path) for path in paths]
        self.sizes = [np.array([len(x) for x in t.spelling], np.int64) for t in self.tokenizers]
        self.kept_words = kept_words
        self.forget()

    def forget(self) -> None:
        self.words = pa.array([], pa.large_string())
        self.ids = [np.zeros(0, np.int64)] * 2
        self.counts = [np.zeros(0, np.int64)] * 2

    def encode(self, words: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and their number for each word, by each tokenizer; none if either doesn't spell the word with its blank."""
        parts = []
        lines = [words[i:i + LINE_WORDS] for i in range(0, len(words), LINE_WORDS)]
        found = [t.encode([" ".join(line) for line in lines]) for t in self.tokenizers]
        for line, *both in zip(lines, *found):
            spelled = [b" " + word.encode() for word in line]
            ends = np.cumsum([len(x) for x in spelled])
            part = []
            for ids, tokenizer, sizes in zip(both, self.tokenizers, self.sizes):
                ids = np.array(ids, np.int64)
                token_ends = np.cumsum(sizes[ids])
                if b"".join([tokenizer.spelling[i] for i in ids]) == b"".join(spelled) and np.isin(ends, token_ends).all():
                    part.append((ids, np.diff(np.searchsorted(token_ends, ends) + 1, prepend=0)))
            if len(part) == 2:
                parts.append(part)
            elif len(line) == 1:
                parts.append([(np.zeros(0, np.int64), np.zeros(1, np.int64))] * 2)
            else:
                half = len(line) // 2
                parts += [self.encode(line[:half]), self.encode(line[half:])]
        return [tuple(np.concatenate([part[side][x] for part in parts]) if parts else np.zeros(0, np.int64) for x in (0, 1))
                for side in (0, 1)]

    def __call__(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of all texts, row after row, and the row boundaries, by each tokenizer."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        whole = pc.match_substring_regex(texts, UNSAFE_BLANK).to_numpy(zero_copy_only=False)
        empty = pc.equal(texts, "").to_numpy(zero_copy_only=False)
        lists = pc.split_pattern(texts.filter(pa.array(~whole & ~empty)), " ")
        coded = lists.values.dictionary_encode()
        place = pc.index_in(coded.dictionary, value_set=self.words)
        if place.null_count:
            if len(self.words) + place.null_count > self.kept_words:
                self.forget()
                place = pa.nulls(len(place), pa.int32())
            unseen = coded.dictionary.filter(pc.is_null(place))
            for side, (ids, counts) in enumerate(self.encode(unseen.to_pylist())):
                self.ids[side] = np.concatenate([self.ids[side], ids])
                self.counts[side] = np.concatenate([self.counts[side], counts])
            self.words = pa.concat_arrays([self.words, unseen])
            place = pc.index_in(coded.dictionary, value_set=self.words)
        order = place.to_numpy(zero_copy_only=False)[coded.indices.to_numpy(zero_copy_only=False)] if len(coded) else np.zeros(0, np.int64)
        words = lists.offsets.to_numpy()
        # A word that can't be spelled takes its whole text out.
        spelled = text.row_sums((self.counts[0][order] == 0).astype(np.int64), words) == 0
        others = [self.encode([x]) for x in texts.filter(pa.array(whole & ~empty)).to_pylist()]
        results = []
        for side in (0, 1):
            ids, counts = subwords.repeated(self.ids[side], np.cumsum(self.counts[side]) - self.counts[side], self.counts[side], order)
            starts = np.concatenate([[0], np.cumsum(counts)])[words]
            more = [x[side][0] for x in others]
            ids = np.concatenate([ids, *more])
            sizes = np.zeros(len(texts), np.int64)
            begin = np.zeros(len(texts), np.int64)
            sizes[~whole & ~empty], begin[~whole & ~empty] = np.diff(starts) * spelled, starts[:-1]
            sizes[whole & ~empty] = [len(x) for x in more]
            begin[whole & ~empty] = starts[-1] + np.cumsum([0, *map(len, more)])[:-1]
            results.append((subwords.repeated(ids, begin, sizes, np.arange(len(texts)))[0], np.concatenate([[0], np.cumsum(sizes)])))
        return results


@functools.cache
def pair(paths: tuple[str, str]) -> Pair:
    """One pair of tokenizers in a worker process."""
    return Pair(paths)


def gallop(wanted: np.ndarray, ends: np.ndarray, start: np.ndarray) -> np.ndarray:
    """First place in ``ends``, from each start on, whose value is not below the wanted one; there always is one."""
    low, high = start - 1, start.copy()
    open_, step = np.flatnonzero(ends[high] < wanted), 1
    while len(open_):
        low[open_] = high[open_]
        high[open_] = np.minimum(high[open_] + step, len(ends) - 1)
        open_, step = open_[ends[high[open_]] < wanted[open_]], step * 2
    open_ = np.flatnonzero(high - low > 1)
    while len(open_):
        middle = (low[open_] + high[open_]) // 2
        below = ends[middle] < wanted[open_]
        low[open_[below]], high[open_[~below]] = middle[below], middle[~below]
        open_ = open_[high[open_] - low[open_] > 1]
    return high


def overlaps(short, long, rows):
    """For the tokens of some rows: first overlapping token of the other list, their number, and whether both end together."""
    (ends, bounds), (others, other_bounds) = short, long
    sizes = np.diff(bounds)
    wanted, taken = subwords.repeated(ends, bounds[:-1], sizes, rows)
    start = np.repeat(other_bounds[rows], taken)
    # Every ANCHOR-th end is looked up from its row's start, and those after it from where it was found.
    anchors = gallop(wanted[::ANCHOR], others, start[::ANCHOR])
    place = gallop(wanted, others, np.maximum(start, np.repeat(anchors, ANCHOR)[:len(start)]))
    common = others[place] == wanted
    first = np.roll(place + common, 1)
    begins = np.cumsum(taken) - taken
    first[begins] = start[begins]
    return first, place - first + 1, common


def spans(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Twice the number of b tokens that each a token overlaps, plus one if a b token ends with it.

    Each list is given by its byte ends over all rows and its row boundaries.
    """
    count, cut = np.zeros(len(a[0]), np.int64), np.zeros(len(a[0]), np.int64)
    sizes = np.diff(a[1]), np.diff(b[1])
    rows = np.flatnonzero((sizes[0] <= sizes[1]) & (sizes[0] > 0))
    own = subwords.repeated(np.arange(len(a[0])), a[1][:-1], sizes[0], rows)[0]
    _, count[own], cut[own] = overlaps(a, b, rows)
    first, links, common = overlaps(b, a, np.flatnonzero(sizes[0] > sizes[1]))
    touched = subwords.repeated(np.arange(len(a[0])), first, links, np.arange(len(first)))[0]
    count += np.bincount(touched, minlength=len(count))
    cut[(first + links - 1)[common]] = 1
    return 2 * count + cut


def align(documents: DataFrame, first: str, second: str) -> DataFrame:
    """Store each row's ids by both tokenizer files and the spans of the first one's tokens.

    Columns: row (a number of its own), doc_id, and a, b and spans as 16-bit or
    32-bit integers (see ``id_types``).  A text that is null or empty, or that
    either tokenizer doesn't spell byte for byte, has no ids.
    """
    kinds = id_types(first, second)

    def encode(batches):
        both = pair((first, second))
        for batch in text.slices(batches, "text", TEXT_BYTES):
            (a, a_bounds), (b, b_bounds) = both(batch.column("text"))
            found = spans((np.cumsum(both.sizes[0][a]), a_bounds), (np.cumsum(both.sizes[1][b]), b_bounds))
            yield pa.record_batch([batch.column("row"), batch.column("doc_id"), subwords.id_lists(a, a_bounds, kinds[0]),
                                   subwords.id_lists(b, b_bounds, kinds[1]), subwords.id_lists(found, a_bounds, "<u2")],
                                  ["row", "doc_id", "a", "b", "spans"])

    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    return settings.checkpointed(rows.mapInArrow(encode, STORED))


def id_types(first: str, second: str) -> tuple[str, str]:
    """The integer types in which ``align`` stores the ids of two tokenizer files."""
    return tuple("<u2" if len(sizes) <= 1 << 16 else "<u4" for sizes in pair((first, second)).sizes)


def stored_links(batch: pa.RecordBatch, kinds: tuple[str, str]):
    """Ids, row boundaries and spans of stored rows, and the two token places of each link."""
    a, a_bounds = subwords.from_id_lists(batch.column("a"), kinds[0])
    b, b_bounds = subwords.from_id_lists(batch.column("b"), kinds[1])
    found = subwords.from_id_lists(batch.column("spans"), "<u2")[0].astype(np.int64)
    count, cut = found >> 1, found & 1
    first = np.cumsum(count - 1 + cut) - (count - 1 + cut)
    left = np.repeat(np.arange(len(a)), count)
    right = np.arange(len(left)) + np.repeat(first - np.cumsum(count) + count, count)
    return (a, a_bounds), (b, b_bounds), count, cut, left, right


def pair_counts(aligned: DataFrame, kinds: tuple[str, str]) -> DataFrame:
    """In how many rows each pair of ids is linked: (a, b, n)."""
    def count(batches):
        for batch in text.slices(batches, "a", ID_BYTES):
            (a, a_bounds), (b, _), links, _, left, right = stored_links(batch, kinds)
            row = np.repeat(np.arange(len(batch)), text.row_sums(links, a_bounds))
            # Rows of a slice take the lowest bits, so that equal pairs lie side by side.
            bits = len(batch).bit_length()
            code = np.unique((a[left].astype(np.int64) << 21 | b[right]) << bits | row) >> bits
            begin = np.flatnonzero(np.diff(code, prepend=-1))
            yield pa.record_batch([pa.array(code[begin] >> 21), pa.array(code[begin] & (1 << 21) - 1),
                                   pa.array(np.diff(begin, append=len(code)))], ["a", "b", "n"])

    return aligned.select("a", "b", "spans").mapInArrow(count, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


def link_counts(aligned: DataFrame, kinds: tuple[str, str], sent_pairs: int = SENT_PAIRS) -> DataFrame:
    """Each row's tokens, groups and links, and how common its links are.

    n_best counts the links whose pair is the most frequent of its first id,
    ties included, and count_sum adds up the frequencies of all links.
    """
    counts = settings.checkpointed(pair_counts(aligned, kinds))
    # One row for each id of the first tokenizer, and one for each power of two.
    best = np.zeros(1 << 21, np.int64)
    for row in counts.groupBy("a").agg(F.max("n").alias("n")).collect():
        best[row.a] = row.n
    powers = sorted(counts.groupBy((F.length(F.bin("n")) - 1).alias("power")).count().collect(), reverse=True)
    least, sent = 1 << 62, 0
    for power, size in powers:
        sent += size
        if sent > sent_pairs:
            break
        least = 1 << power
    frequent = counts.where(F.col("n") >= least).toArrow()
    codes = frequent["a"].to_numpy() << 21 | frequent["b"].to_numpy()
    order = np.argsort(codes)
    codes, numbers = np.append(codes[order], -1), np.append(frequent["n"].to_numpy()[order], 0)

    def measure(batches):
        for batch in text.slices(batches, "a", ID_BYTES):
            (a, a_bounds), (_, b_bounds), links, cut, left, right = (found := stored_links(batch, kinds))
            code = a[left].astype(np.int64) << 21 | found[1][0][right]
            place = np.searchsorted(codes[:-1], code)
            known = codes[place] == code
            number = numbers[place] * known
            bounds = np.concatenate([[0], np.cumsum(links)])[a_bounds]
            row = np.repeat(np.arange(len(batch)), np.diff(bounds))[~known]
            rare, times = np.unique(np.stack([row, code[~known]]), axis=1, return_counts=True) if len(row) else (np.zeros((2, 0), np.int64), row)
            pairs = pa.StructArray.from_arrays([pa.array(rare[1] >> 21), pa.array(rare[1] & (1 << 21) - 1), pa.array(times)], ["a", "b", "times"])
            yield pa.record_batch([
                batch.column("row"), batch.column("doc_id"), pa.array(np.diff(a_bounds)), pa.array(np.diff(b_bounds)),
                pa.array(text.row_sums(cut, a_bounds)), pa.array(np.diff(bounds)),
                pa.array(text.row_sums((known & (number == best[a[left]])).astype(np.int64), bounds)),
                pa.array(text.row_sums(number, bounds)),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(rare[0], np.arange(len(batch) + 1)), pa.int32()), pairs)],
                ["row", "doc_id", *re.findall(r"(\w+) long", LINK_COUNTS), "rare"])

    measured = settings.checkpointed(aligned.mapInArrow(
        measure, f"row long, doc_id long, {LINK_COUNTS}, rare array<struct<a:long,b:long,times:long>>"))
    most = counts.groupBy("a").agg(F.max("n").alias("most"))
    rest = (measured.select("row", F.inline("rare")).join(counts.where(F.col("n") < least), ["a", "b"]).join(most, "a")
            .groupBy("row").agg(F.sum(F.when(F.col("n") == F.col("most"), F.col("times")).otherwise(0)).alias("more_best"),
                                F.sum(F.col("n") * F.col("times")).alias("more_sum")))
    return measured.join(rest, "row", "left").select(
        "row", "doc_id", "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"))


@functools.cache
def decimals(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The digits of all numbers below ``size``, a row each with room for one more sign, and how many there are."""
    digits = np.arange(size).astype("S")
    signs = np.zeros((size, digits.dtype.itemsize + 1), np.uint8)
    signs[:, :-1] = digits.view(np.uint8).reshape(size, -1)
    return signs[:, :np.flatnonzero(signs.any(axis=0))[-1] + 2].copy(), (signs > 0).sum(axis=1)


def group_texts(aligned: DataFrame, kinds: tuple[str, str]) -> DataFrame:
    """Each row's groups as text: ``a1,a2|b1;a3|b2,b3``, with the ids in decimal."""
    most = 1 << 16 if kinds == ("<u2", "<u2") else 1 << 21

    def write(batches):
        for batch in text.slices(batches, "a", ID_BYTES):
            (a, a_bounds), (b, b_bounds), count, cut, _, _ = stored_links(batch, kinds)
            last = np.cumsum(count - 1 + cut) - cut
            b_cut = np.zeros(len(b), np.int64)
            b_cut[last[cut > 0]] = 1
            a_ends, b_ends = (np.concatenate([[0], np.flatnonzero(x) + 1]) for x in (cut, b_cut))
            ids, mark = np.zeros((2, len(a) + len(b)), np.int64)
            for values, cuts, places, sign in (
                    (a, cut, np.arange(len(a)) + b_ends[np.cumsum(cut) - cut], "|"),
                    (b, b_cut, np.arange(len(b)) + a_ends[np.cumsum(b_cut) - b_cut + 1] if len(b) else np.zeros(0, np.int64), ";")):
                ids[places], mark[places] = values, np.where(cuts, ord(sign), ord(","))
            bounds = a_bounds + b_bounds
            signs, sizes = (x[ids] for x in decimals(most))
            signs[np.arange(len(ids)), sizes] = mark
            sizes += 1
            filled = np.diff(bounds) > 0
            sizes[bounds[1:][filled] - 1] -= 1
            raw = signs[np.arange(signs.shape[1]) < sizes[:, None]]
            yield pa.record_batch([batch.column("row"), text.from_utf8(raw, np.concatenate([[0], np.cumsum(sizes)])[bounds]).cast(pa.string())],
                                  ["row", "groups"])

    return aligned.select("row", "a", "b", "spans").mapInArrow(write, "row long, groups string")


def document_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align a byte-level and a sentencepiece tokenizer over the documents table."""
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned, kinds = align(spark.read.parquet(f"{tables_dir}/documents.parquet"), *paths), id_types(*paths)
    digests = group_texts(aligned, kinds).select("row", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"))
    return link_counts(aligned, kinds).join(digests, "row").drop("row")
