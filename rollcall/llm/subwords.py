"""Subword ids of whole texts by a public tokenizer file, encoding each distinct word once.

The tokenizer never joins characters across white space, so a text's ids are
the ids of its words in order.  Words repeat often; each worker therefore
keeps the ids of the words it has met, up to a fixed number.
"""

from __future__ import annotations

import functools
import itertools
import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer, pre_tokenizers

from rollcall.llm import text

END_ID = 1
KEPT_WORDS = 1_000_000
# Text encoded at once: larger pieces look fewer words up twice, smaller ones take less memory.
SLICE_BYTES = 8_000_000

WESTERN = "^[!-~À-ÖØ-öø-ÿ]+$"
# Byte-level tokenizers write a line feed as U+010A, and the bytes 0x80-0xA0 and 0xAD as U+0122 and on.
BYTE_SYMBOLS = np.arange(256, dtype="<u4")
BYTE_SYMBOLS[10] = 0x10A
BYTE_SYMBOLS[[*range(0x80, 0xA1), 0xAD]] = 0x122 + np.arange(34)


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def word_cutter(path: str):
    """The function that cuts lower-case words, a line each, as the tokenizer file does, or None for other kinds of file."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    lowers = [x["type"] for x in (spec["normalizer"] or {}).get("normalizers", [])] == ["NFC", "Replace", "Lowercase"]
    if not lowers or [x["type"] for x in steps] != ["Split", "ByteLevel"] or steps[1]["add_prefix_space"]:
        return None
    return regex.compile(steps[0]["pattern"]["Regex"] + "|\n").findall


def repeated(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray,
             order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given stretches of ``values``, taken in ``order``, and the size of each stretch taken."""
    taken = sizes[order]
    return values[np.arange(taken.sum()) + np.repeat(starts[order] - np.cumsum(taken) + taken, taken)], taken


class Encoder:
    """Encodes Arrow texts; ``kept_words`` bounds the words whose ids stay in memory."""

    def __init__(self, path: str, kept_words: int = KEPT_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.kept_words = kept_words
        self.cut = word_cutter(path)
        # The same merges without cutting and normalising, and the ids that close a piece.
        self.merger = Tokenizer(self.tokenizer.model)
        self.merger.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        self.words = pa.array([], pa.large_string())
        self.ids = np.zeros(0, np.uint32)
        self.bounds = np.zeros(1, np.int64)

    def learn(self, words: pa.Array) -> None:
        """Add the ids of new words.

        Words of printable ASCII and western European letters are cut here by
        the tokenizer's own pattern and each distinct piece goes straight to
        the merge model, which is several times faster and gives the same
        ids.  Other words, and every word of a tokenizer file that is built in
        another way, take the full way.
        """
        simple = pc.and_(pc.match_substring_regex(words, WESTERN), pc.invert(pc.match_substring(words, "<|")))
        if self.cut is None:
            simple = pc.and_(simple, False)
        western, others = words.filter(simple), words.filter(pc.invert(simple))
        ids, sizes = self.merge(western) if len(western) else (np.zeros(0, np.uint32), np.zeros(0, np.int64))
        found = [x.ids for x in self.tokenizer.encode_batch_fast(others.to_numpy(zero_copy_only=False).tolist(), add_special_tokens=False)]
        sizes = np.concatenate([sizes, np.fromiter(map(len, found), np.int64, len(found))])
        self.words = pa.concat_arrays([self.words, western, others])
        self.ids = np.concatenate([self.ids, ids, np.fromiter(itertools.chain.from_iterable(found), np.uint32)])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(sizes)])

    def merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of simple words, one after another, and the number of ids of each word."""
        pieces = pa.array(self.cut("\n".join(words.to_numpy(zero_copy_only=False)).lower()), pa.large_string()).dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        breaks = np.asarray(pc.equal(pieces.dictionary, "\n"))
        symbols = BYTE_SYMBOLS[np.frombuffer(" ".join(distinct).encode(), np.uint8)].tobytes().decode("utf-32-le").split(" ")
        lines = [" ".join(symbols[i:i + 500]) for i in range(0, len(symbols), 500)]
        merged = np.concatenate([np.array(x.ids, np.uint32) for x in
                                 self.merger.encode_batch_fast(lines, add_special_tokens=False)])
        ends = np.flatnonzero(self.closes[merged]) + 1
        sizes = np.diff(ends, prepend=0)
        sizes[breaks] = 0
        order = pieces.indices.to_numpy(zero_copy_only=False)
        flat, sizes = repeated(merged, ends - sizes, sizes, order)
        word = np.cumsum(breaks[order])
        return flat, np.bincount(word, sizes, len(words)).astype(np.int64)

    def __call__(self, texts: pa.Array, end: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, row after row, and the row boundaries; ``end`` closes each row with END_ID."""
        words, rows = text.words(texts.cast(pa.large_string()))
        coded = words.dictionary_encode()
        place = pc.index_in(coded.dictionary, value_set=self.words)
        if place.null_count:
            if len(self.words) + place.null_count > self.kept_words:
                self.forget()
                place = pa.nulls(len(place), pa.int32())
            unseen, learned = coded.dictionary.filter(pc.is_null(place)), len(self.words)
            self.learn(unseen)
            added = pc.add(pc.index_in(unseen, value_set=self.words.slice(learned)), pa.scalar(learned, pa.int32()))
            place = pc.replace_with_mask(place, pc.is_null(place), added)
        place = place.to_numpy(zero_copy_only=False)[coded.indices.to_numpy(zero_copy_only=False)] \
            if len(words) else np.zeros(0, np.int64)
        ids, sizes = repeated(self.ids, self.bounds[:-1], np.diff(self.bounds), place)
        bounds = np.concatenate([[0], np.cumsum(sizes)])[rows]
        if end:
            ids = np.insert(ids, bounds[1:], END_ID)
            bounds = bounds + np.arange(len(bounds))
        return ids, bounds


@functools.cache
def encoder(path: str) -> Encoder:
    """One encoder for each tokenizer file in a worker process."""
    return Encoder(path)


def id_type(path: str) -> str:
    """The narrowest little-endian type that holds every id of a tokenizer file."""
    return "<u2" if encoder(path).tokenizer.get_vocab_size() <= 1 << 16 else "<u4"


def id_lists(ids: np.ndarray, bounds: np.ndarray, kind: str) -> pa.Array:
    """Ids of each row as bytes."""
    return text.from_utf8(ids.astype(kind).view(np.uint8), bounds * int(kind[-1])).view(pa.large_binary()).cast(pa.binary())


def from_id_lists(lists: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of ``id_lists``."""
    raw, bounds = text.utf8(lists.cast(pa.large_binary()).view(pa.large_string()))
    return np.ascontiguousarray(raw).view(kind), bounds // int(kind[-1])
