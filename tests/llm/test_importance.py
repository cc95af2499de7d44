"""Importance resampling against a plain Python version; all texts are made up."""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from rollcall.llm import importance

WORDS = "[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def runs(text, run):
    words = re.findall(WORDS, re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
    return words, [" ".join(words[i:i + n]) for n in range(1, run + 1) for i in range(len(words) - n + 1)]


def texts(count, seed):
    draw = random.Random(seed)
    names = [f"{a}{b}" for a in ("ka", "É", "x", "日本", "Zoo") for b in ("", "1", "ß", "lm", "ne" * 30)]
    return [draw.choice([" ", ", ", "\n--"]).join(draw.choices(names, k=draw.randint(0, 60))) for _ in range(count)]


@pytest.mark.parametrize("run, percent", [(1, 10), (3, 50)])
def test_draw_matches_plain_python(spark, run, percent):
    documents = [*enumerate(texts(120, 1)), (500, None), (501, ""), (502, " .\x00! "), (503, "word " * 30_000), (7, "again"), (7, "again")]
    target = [*texts(9, 2), None, ""]
    rows = importance.draw(spark.createDataFrame(documents, "doc_id long, text string").repartition(5),
                           spark.createDataFrame([(t, 1.0) for t in target], "text string, score double"), percent, run, 97).collect()

    def counts(all_texts):
        found = [0] * 97
        for feature in (f for t in all_texts for f in runs(t, run)[1]):
            found[zlib.crc32(feature.encode()) % 97] += 1
        return found

    s, t = counts(text for _, text in documents), counts(target)
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + 97) / ((a + 1) * (sum(t) + 97)))) for a, b in zip(s, t)]
    wanted = []
    for doc_id, text in documents:
        words, features = runs(text, run)
        weight = sum(gain[zlib.crc32(f.encode()) % 97] for f in features)
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        wanted.append((doc_id, len(words), len(features), weight, weight + noise))
    best = sorted((r for r in wanted if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    ranks = {r[0]: i + 1 for i, r in enumerate(best[:percent * len(best) // 100])}
    assert sorted((*r[:5], r["rank"] or 0) for r in rows) == sorted((*r, ranks.get(r[0], 0)) for r in wanted)


def test_no_documents_and_no_ids(spark):
    documents = spark.createDataFrame([(None, "word " * 25), (None, "word " * 25)], "doc_id long, text string")
    assert importance.draw(documents.where("false"), documents, 10).count() == 0
    assert sorted(r["rank"] for r in importance.draw(documents, documents.where("false"), 100).collect()) == [1, 2]


def test_words_beyond_the_dictionary_are_hashed_all_the_same():
    rows = pa.array(texts(40, 3))
    full, small = importance.Dictionary(), importance.Dictionary(kept_words=4)
    for _ in range(3):
        found = [importance.buckets_of(rows, words, 2, 10_007) for words in (full, small)]
        assert all((a == b).all() for a, b in zip(*found))
    assert len(small.automaton) == 4 and len(full.automaton) > 4


def test_hashes_of_neighbours_combine():
    parts = [(b"ab" * i, b"\xff c" * i * 50) for i in range(9)]
    codes = [np.array([zlib.crc32(p[i]) for p in parts], np.uint32) for i in (0, 1)]
    assert importance.joined(*codes, np.array([len(b) for _, b in parts])).tolist() == [zlib.crc32(a + b) for a, b in parts]
