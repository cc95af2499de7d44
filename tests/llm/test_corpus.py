"""Corpus operators on small made-up rows, against brute force, exact round trips or held-out accuracy."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from rollcall.llm import (ans, components, decontamination, language, nearest, packing,
                          quality, simhash, subwords, token_files)

TEXTS = "doc_id long, text string, lang string, score double, ids string"
SYLLABLES = {"a": ["ka", "to", "mi", "shu"], "b": ["bel", "grun", "ost", "vick"],
             "c": ["zwy", "qir", "fex", "dju"], "g": ["λο", "γη", "πα", "νε"]}


def made_up(lang, words, seed):
    """Made-up prose of syllables that only one of the made-up languages has."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def odd(spark):
    """Documents with missing, empty, repeated, very short and very long texts, and columns that operators also write."""
    rows = [(i, made_up("ab"[i % 2], 5 + i * 7 % 90, i), "ab"[i % 2], 0.5, "x") for i in range(40)]
    rows += [(100, None, "a", None, None), (101, "", None, None, None), (102, " \n\t ", "b", 1.0, ""),
             (103, "...!!", None, None, None), (104, made_up("a", 9000, 1), "a", 0.1, "y"), (105, rows[3][1], "b", 0.1, "y"),
             (106, rows[3][1], "b", 0.1, "y"), (107, "Émile <|endoftext|> don't 日本 x̸", None, 0.0, None)]
    return spark.createDataFrame(rows + rows[:1], TEXTS).repartition(3)


@pytest.fixture(scope="module")
def empty(odd):
    return odd.where("false").coalesce(1)


@pytest.fixture(scope="module")
def expected_ids(odd):
    tokenizer = Tokenizer.from_file(subwords.default_tokenizer())
    return sorted((r.doc_id, tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1]) for r in odd.collect())


def test_entropy_coder_round_trip_and_checkpoints():
    ids = (np.random.default_rng(0).zipf(1.3, 70_000) % 5000).astype(np.uint32)
    shared = ans.table(*np.unique(ids, return_counts=True))
    for size in (0, 1, 63, 70_000):
        assert (ans.decode(ans.encode(ids[:size], shared), shared) == ids[:size]).all()
    block = ans.encode(ids, shared, lanes=64, every=100)
    assert (ans.decode_part(block, shared, 3) == ids[3 * 6400:4 * 6400]).all()
    block.words = block.words[:400] + bytes(4) + block.words[404:]
    with pytest.raises(ValueError):
        ans.decode(block, shared)


def test_token_files_give_the_tokenizers_ids_back(spark, odd, empty, expected_ids, tmp_path):
    token_files.write(odd, f"{tmp_path}/tokens", subwords.default_tokenizer())
    rows = token_files.read(spark, f"{tmp_path}/tokens").orderBy("start").collect()
    assert sorted((r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in rows) == expected_ids
    assert [r.doc_id for r in rows] == [doc_id for doc_id, _ in expected_ids]
    assert [r.start for r in rows] == [0, *itertools.accumulate(len(r.ids) // 4 for r in rows[:-1])]
    token_files.write(empty, f"{tmp_path}/none", subwords.default_tokenizer())
    assert token_files.read(spark, f"{tmp_path}/none").count() == 0


def test_packing_places_every_id_once(odd, empty, expected_ids):
    rows = packing.pack(odd, subwords.default_tokenizer(), window=64, shard_tokens=3000).collect()
    sequences, documents = {}, {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0) and r.length == len(r.ids) // 4 > 0
        sequences[r.sequence_id] = r.offset + r.length
        documents.setdefault(r.doc_id, []).append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
    assert all(size & size - 1 == 0 and size <= 64 for size in sequences.values())
    wanted = {}
    for doc_id, ids in expected_ids:
        wanted.setdefault(doc_id, []).extend(ids)
    assert {k: sorted(i for _, ids in v for i in ids) for k, v in documents.items()} == {
        k: sorted(v) for k, v in wanted.items()}
    assert [i for _, ids in sorted(documents[104]) for i in ids] == wanted[104]
    assert packing.pack(empty, subwords.default_tokenizer()).count() == 0


def test_packing_puts_similar_documents_together():
    topics = [np.arange(1, 30) + 100 * (i % 4) for i in range(16)]
    order = packing.packing_order(np.concatenate(topics).astype(np.uint32), np.arange(17) * 29, 0, 58)
    assert all(a % 4 == b % 4 for a, b in zip(order[::2], order[1::2]))


def test_packing_joins_similar_documents_of_distant_files(spark):
    """Made-up texts on 16 topics; every file has one text on each."""
    names = ("apple bread cheese butter river lake ocean island king queen castle sword train station ticket engine "
             "doctor nurse hospital medicine piano guitar violin concert summer winter autumn spring horse sheep goat cow "
             "teacher school student lesson planet star moon rocket hammer nail wood saw shirt trousers hat shoe "
             "football goal referee stadium bank money loan credit forest tree leaf root painter canvas museum colour").split()
    draw = random.Random(5)
    rows = [(i, " ".join(draw.choices(names[i % 16 * 4:i % 16 * 4 + 4], k=60))) for i in range(256)]
    files = spark.createDataFrame(rows, "doc_id long, text string").repartitionByRange(16, "doc_id")
    sequences = {}
    for r in packing.pack(files, subwords.default_tokenizer(), window=256, shard_tokens=1000).collect():
        sequences.setdefault(r.sequence_id, set()).add(r.doc_id)
    pairs = [a % 16 == b % 16 for docs in sequences.values() for a, b in itertools.combinations(docs, 2)]
    assert sum(pairs) > 0.6 * len(pairs)


def test_language_held_out(odd, empty, spark):
    model = language.fit(odd.where("doc_id < 20"))
    rows = {r.doc_id: r for r in language.identify(odd, model).collect()}
    assert all(rows[i].lang_pred == "ab"[i % 2] and 0 <= rows[i].score <= 1 for i in range(20, 40))
    assert [rows[i].lang_pred for i in (100, 101, 102, 103)] == ["und"] * 4 and rows[104].lang_pred == "a"
    assert {r.lang_pred for r in language.identify(odd, language.fit(empty)).collect()} == {"und"}
    assert language.identify(empty, model).count() == 0


def test_texts_in_languages_never_learned_are_dropped(spark):
    learned = [(i, made_up("ab"[i % 2], 60, i), "ab"[i % 2] if i < 100 else None) for i in range(120)]
    others = [(200 + i, made_up("cg"[i % 2], 60, i), None) for i in range(10)]
    rows = corpus_pipeline.keep_known_languages(
        spark, spark.createDataFrame(learned + others, "doc_id long, text string, lang string"), "").collect()
    assert sorted((r.doc_id, r.lang) for r in rows) == [(i, "ab"[i % 2]) for i in range(120)]


def test_small_languages_keep_their_words_and_rare_characters_are_no_spaces(spark):
    """Made-up texts: one language has 60 times the rows of the other."""
    rows = [(i, made_up("a" if i % 60 else "b", 60, i), "a" if i % 60 else "b") for i in range(240)]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"), known_words=60)
    learned = {word for word in model.words.to_pylist()}
    assert len(learned & set(" ".join(text for _, text, lang in rows if lang == "b").split())) == 30
    words = pa.array(["a\U00020020b", "cd"], pa.large_string())
    assert set(language.grams(words, 2)[1][-3:]) == {1} and len(language.grams(words, 1)[0]) == 5


def test_every_labelled_row_teaches_its_words(spark):
    """Made-up texts, more than 20,000: each has a word of its own, and all of them are learned."""
    rows = spark.range(25_000).selectExpr("id as doc_id", "concat('ka ', translate(id, '0123456789', 'abcdefghij')) as text", "'a' as lang")
    assert len(language.fit(rows).words) == 25_001
    kept = language.most_frequent(spark.createDataFrame(
        [("a", w, n) for w, n in zip("vwxyz", (5, 1, 3, 3, 3))] + [("b", "v", 1)], "lang string, word string, n long"), 3)
    assert sorted(kept.collect()) == [("a", "v", 5), ("a", "x", 3), ("a", "y", 3), ("b", "v", 1)]


def test_quality_held_out(spark, odd, empty):
    """Made-up spoilt texts: capitals with marks, or one word again and again."""
    good = [(i, made_up("ab"[i % 2], 150, i)) for i in range(120)]
    bad = [(200 + i, " ".join(w.upper() + "!!" if i % 2 else "ost" for w in made_up("b", 150, i).split())) for i in range(120)]
    documents = spark.createDataFrame(good + bad, "doc_id long, text string")
    labels = documents.select("doc_id", (F.col("doc_id") < 200).cast("int").alias("quality"))
    network = quality.fit(documents, labels.where("doc_id % 4 > 0"))
    rows = quality.judge(documents, network).where("doc_id % 4 = 0").collect()
    assert all((r.quality_score >= 0.5) == (r.doc_id < 200) for r in rows)
    assert all(0 <= r.quality_score <= 1 for r in quality.judge(odd, network).collect())
    assert quality.judge(empty, quality.fit(documents, labels.where("false"))).count() == 0


def test_simhash_links_match_brute_force(spark, odd, empty):
    draw = random.Random(3)
    prints = {draw.getrandbits(64) for _ in range(60)}
    prints |= {x ^ 1 << draw.randrange(64) ^ 1 << draw.randrange(64) for x in list(prints) for _ in range(4)}
    near = [0x123456789 ^ 1 << a ^ 1 << b for a in range(30, 40) for b in range(40, 50)]
    values = sorted({x - (1 << 64) if x >> 63 else x for x in [*prints, *near]})
    parent = {x: x for x in values}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in itertools.combinations(values, 2):
        if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2:
            parent[max(root(a), root(b))] = min(root(a), root(b))
    for full in (8, 1000):
        links = simhash.links(spark.createDataFrame([(x,) for x in values], "fingerprint long"), full)
        found = {r.node: r.component for r in components.components(links).collect()}
        assert {x: found.get(x, x) for x in values} == {x: root(x) for x in values}
    rows = {r.doc_id: r for r in simhash.near_duplicates(odd).collect()}
    assert rows[105].component_id == rows[106].component_id == 3 and rows[100].fingerprint == 0
    assert rows[101].component_id == rows[102].component_id == 100
    hashes = [xxhash.xxh64_intdigest("...!!", 42)]
    assert rows[103].fingerprint % (1 << 64) == hashes[0]
    assert simhash.near_duplicates(empty).count() == 0


def test_decontamination_matches_brute_force(spark, odd, empty):
    items = [(1, made_up("a", 9000, 1)[300:420]), (2, "Émile"), (3, None), (4, "--"), (11, made_up("b", 30, 3)), (11, "nothing like it")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))

    for part_bytes in (1 << 20, 100):
        for row in decontamination.matches(odd, benchmark, 4, part_bytes).collect():
            document, hit, names = words(row.text), set(), set()
            for item, text in items:
                item_words = words(text)
                for at in range(max(1, len(item_words) - 3) if item_words else 0):
                    window = item_words[at:at + 4]
                    for start in range(len(document) - len(window) + 1):
                        if document[start:start + len(window)] == window:
                            hit |= set(range(start, start + len(window)))
                            names.add(str(item))
            assert row.n_words == len(document) and sorted(row["items"]) == sorted(names)
            assert {i for x in row.hits for i in range(x.start, x.end)} == hit
    assert decontamination.matches(empty, benchmark).count() == 0
    assert decontamination.matches(odd, benchmark.where("false")).where("size(hits) > 0").count() == 0


def test_largest_inner_products_match_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = [(i, draw.integers(-5, 6, 6).tolist()) for i in range(300)] + [(i, [3] * 6) for i in range(300, 400)]
    table = spark.createDataFrame([*vectors, (900, [4, 4]), (901, [])], "vec_id long, vector array<long>")
    found = nearest.top_inner_products(table, table.where("vec_id % 50 = 0"), k=5, pivots=4, query_block=3).collect()
    padded = {i: np.array([*v, *[0] * (6 - len(v))]) for i, v in [*vectors, (900, [4, 4]), (901, [])]}
    wanted = []
    for q in (i for i in padded if i % 50 == 0):
        ranked = sorted((-int(padded[q] @ v), i) for i, v in padded.items() if i != q)[:5]
        wanted += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(ranked)]
    assert sorted(map(tuple, found)) == sorted(wanted)
    assert nearest.top_inner_products(table.where("false"), table).count() == 0
    odd = table.where("vec_id < 60").union(spark.createDataFrame([(None, [9] * 6), (50, vectors[50][1])], table.schema))
    twice = nearest.top_inner_products(odd, odd.where("vec_id = 50 or vec_id is null"), k=5).collect()
    assert [(r.query_id, r.rank) for r in sorted(twice)] == [(50, rank) for rank in range(1, 6)]
    assert len({r.vec_id for r in twice} - {50, None}) == 5


def test_search_finds_near_copies_in_index_files_of_any_order():
    draw = np.random.default_rng(4)
    vectors = np.rint(1000 * np.repeat(draw.normal(size=(40, 8)), 50, axis=0) + draw.normal(size=(2000, 8)))
    length = np.sqrt((vectors**2).sum(axis=1).max()) * (1 + 1e-9)
    centres = nearest.lifted(vectors[:1], length)
    distance = nearest.distances(nearest.lifted(vectors, length), centres)[:, 0]
    files = np.array_split(np.argsort(distance), 7)
    ids = np.concatenate(files[::-1])
    batch = pa.record_batch([pa.array(ids), pa.array(vectors[ids].tolist()), pa.array(np.zeros(2000, np.int32)),
                             pa.array(distance[ids])], ["vec_id", "vector", "pivot", "distance"])
    asked = np.arange(0, 2000, 50)
    search = nearest.searcher(asked, vectors[asked], length, centres, np.arange(2000)[::20], vectors[::20], 5)
    found = {(r["query_id"], r["vec_id"]) for part in search([batch]) for r in part.to_pylist()}
    for q in asked:
        scores = vectors @ vectors[q]
        assert {(q, i) for i in sorted(set(range(2000)) - {q}, key=lambda i: (-scores[i], i))[:5]} <= found


def test_encoder_forgets_words_beyond_its_bound():
    encoder = subwords.Encoder(subwords.default_tokenizer(), kept_words=5)
    texts = ["one two three", "four five six", "One two, seven!"]
    for text in texts * 2:
        ids, _ = encoder(pa.array([text]), end=False)
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_pipeline_stages_keep_columns_and_lose_no_text(spark, tmp_path):
    """Made-up documents with every column name that stages use inside, and with missing and repeated ids."""
    clashing = ["score", "least", "familiarity", "lang_pred", "quality_score", "n_words", "hits", "items", "others", "document"]
    texts = [made_up("ab"[i % 2], 80, i) for i in range(60)]
    rows = [(i, text, "ab"[i % 2], *[f"{i}"] * len(clashing)) for i, text in enumerate(texts)]
    rows += [(7, made_up("a", 80, 901), "a", *["x"] * len(clashing)), (None, made_up("b", 80, 902), "b", *["y"] * len(clashing)),
             (None, texts[3], "b", *["z"] * len(clashing))]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, lang string, {', '.join(c + ' string' for c in clashing)}")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, texts[5])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
        found = {tuple(r) for r in kept.collect()}
        assert found <= set(rows), name
        gone = {r[1] for r in rows} - {r[1] for r in found}
        assert gone == ({texts[5]} if name == "decontamination" else set()), name
    assert kept.count() == 61 and kept.select("text").distinct().count() == 61
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.select("doc_id").distinct().count() == 60
