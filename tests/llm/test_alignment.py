"""Token alignment against a plain comparison of all token pairs; all texts are made up."""

import collections
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from rollcall.llm import alignment

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def token_ranges(tokenizer, text):
    """Ids with their byte ranges, or none if the tokens don't spell the text."""
    ids = tokenizer.encode([text])[0] if text else []
    if b"".join(tokenizer.spelling[i] for i in ids) != (" " + (text or "")).encode():
        return []
    ends = np.cumsum([len(tokenizer.spelling[i]) for i in ids]).tolist()
    return list(zip(ids, [0, *ends], ends))


def plain_alignment(texts):
    both = alignment.Pair(tuple(PATHS)).tokenizers
    rows = []
    for text in texts:
        a, b = (token_ranges(t, text) for t in both)
        a, b = (a, b) if a and b else ([], [])
        links = [(i, j) for i, start, end in a for j, begin, stop in b if start < stop and begin < end]
        cuts = sorted({end for *_, end in a} & {end for *_, end in b})
        groups = [[",".join(str(i) for i, start, end in side if low <= start and end <= high) for side in (a, b)]
                  for low, high in zip([0, *cuts], cuts)]
        rows.append((len(a), len(b), len(groups), links, ";".join("|".join(g) for g in groups)))
    counts = collections.Counter(pair for row in rows for pair in set(row[3]))
    best = collections.defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    return [(*row[:3], len(row[3]), sum(counts[p] == best[p[0]] for p in row[3]), sum(counts[p] for p in row[3]), row[4]) for row in rows]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(8)
    words = ["Tomorrow", "isn't", "quixotically", "naïve", "日本語", "x=1;", "12345", "🙂!", "the", "\nline", "zzyzx", "a\tb", "é", "--", "Ünïcödé"]
    made = [" ".join(draw.choices(words, k=draw.randint(1, 40))) for _ in range(60)]
    return made + [None, "", " ", "\n", " two  blanks   and  more ", "end ", "nbsp    here", "a▁b odd", "<|endoftext|> </s> <0x0A>",
                   "　 wide  blank", "\x00 \x1c \x85 x", "word " * 3000, "x" * 5000, made[0], made[0]]


@pytest.mark.parametrize("sent_pairs", [10**6, 40, 0])
def test_alignment_matches_all_pairs(spark, texts, sent_pairs):
    table = spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(texts)], "doc_id long, text string, a string, row int")
    aligned, kinds = alignment.align(table.repartition(3), *PATHS), alignment.id_types(*PATHS)
    groups = {r.row: r.groups for r in alignment.group_texts(aligned, kinds).collect()}
    found = {r.doc_id: (*r[2:], groups[r.row]) for r in alignment.link_counts(aligned, kinds, sent_pairs).collect()}
    assert [found[i] for i in range(len(texts))] == plain_alignment(texts)


def test_words_are_forgotten_beyond_the_bound(texts):
    small, large = alignment.Pair(tuple(PATHS), kept_words=5), alignment.Pair(tuple(PATHS))
    for part in (texts[:20], texts[20:], texts):
        for few, many in zip(small(pa.array(part)), large(pa.array(part))):
            assert all((x == y).all() for x, y in zip(few, many))


def test_galloping_finds_the_first_place_not_below():
    ends = np.cumsum(np.random.default_rng(1).integers(1, 9, 500))
    wanted = np.arange(1, ends[-1] + 1)
    place = np.searchsorted(ends, wanted)
    for start in (np.zeros_like(place), place, place // 2):
        assert (alignment.gallop(wanted, ends, start) == place).all()


def test_no_documents(spark):
    table = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.link_counts(alignment.align(table, *PATHS), alignment.id_types(*PATHS)).count() == 0
