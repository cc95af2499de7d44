"""Language identification: known words first, shorter and shorter character n-grams for the rest.

Each known word adds its log frequency in every learned language.  An unseen
word is scored by its n-grams of the longest order of which the model knows
any, from four characters down to one.
"""

from __future__ import annotations

import dataclasses

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall import settings
from rollcall.llm import text

UNDETERMINED = "und"
KNOWN_WORDS = 200_000
ORDERS = (4, 3, 2, 1)
# Least familiarity of a text, as a share of what 99 of 100 held-out texts of its language reach.
FAMILIAR_SHARE = 0.9


def letter_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lower-case words of letters, and the rows' boundaries; non-ASCII characters count as letters."""
    raw, bounds = text.utf8(pc.utf8_lower(pc.fill_null(texts, "")))
    kept = ((raw >= 97) & (raw <= 122)) | (raw >= 128)
    return text.words(text.from_utf8(np.where(kept, raw, np.uint8(32)), bounds))


def grams(words: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of the words, with a mark before and after each word, and the word that each is from."""
    line = " " + " ".join(words.to_numpy(zero_copy_only=False)) + " "
    codes = np.frombuffer(line.encode("utf-32-le", "replace"), np.uint32)
    # Keys have 16 bits for each character; rarer ones share the places of private characters.
    codes = np.where(codes > 0xFFFF, 0xE000 + codes % 0x1900, codes).astype(np.uint64)
    size = len(codes) - order + 1
    keys, inner = np.zeros(max(0, size), np.uint64), np.zeros(max(0, size), bool)
    for place in range(order if size > 0 else 0):
        part = codes[place:place + size]
        keys = keys << np.uint64(16) | part
        inner |= (part == 32) & (0 < place < order - 1)
    word = np.cumsum(codes == 32)[:max(0, size)] - 1
    # A gram that starts with a mark belongs to the word after it; one over two words to neither.
    kept = ~inner & (keys != 32) & (word < len(words))
    return keys[kept], word[kept]


@dataclasses.dataclass
class Model:
    languages: list[str]
    prior: np.ndarray
    words: pa.Array
    word_scores: np.ndarray
    gram_keys: dict[int, np.ndarray]
    gram_scores: dict[int, np.ndarray]

    def scores(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Log frequency of each word in each language, backing off for unseen words, and how familiar each word is.

        A known word counts 1, an unseen one the share of its longest n-grams that are known.
        """
        place = pc.fill_null(pc.index_in(words, value_set=self.words), -1).to_numpy(zero_copy_only=False)
        result = self.word_scores[place]
        unseen = np.flatnonzero(place < 0)
        result[unseen] = 0
        familiar = (place >= 0).astype(np.float64)
        for order in ORDERS:
            if not len(unseen) or not len(self.gram_keys[order]):
                continue
            keys, word = grams(words.take(pa.array(unseen)), order)
            at = np.minimum(np.searchsorted(self.gram_keys[order], keys), len(self.gram_keys[order]) - 1)
            known = self.gram_keys[order][at] == keys
            if order == ORDERS[0]:
                familiar[unseen] = np.bincount(word, known, len(unseen)) / np.maximum(1, np.bincount(word, minlength=len(unseen)))
            at, word = at[known], word[known]
            count = np.bincount(word, minlength=len(unseen))
            for language in range(len(self.languages)):
                total = np.bincount(word, self.gram_scores[order][at, language], len(unseen))
                result[unseen, language] = total / np.maximum(1, count)
            unseen = unseen[count == 0]
        return result, familiar


def log_frequency(keys: np.ndarray, languages: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, and the smoothed log frequency of each in each language."""
    distinct, place = np.unique(keys, return_inverse=True)
    table = np.zeros((len(distinct), size))
    np.add.at(table, (place, languages), counts)
    return distinct, np.log((table + 0.5) / (table.sum(axis=0) + 0.5 * max(1, len(distinct)))).astype(np.float32)


def with_language(labelled: DataFrame) -> DataFrame:
    return labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")


def most_frequent(words: DataFrame, size: int) -> DataFrame:
    """The ``size`` most frequent words of each language, from stored (lang, word, n) rows; ties go to the first word.

    Only words as frequent as the last ones kept are sorted, not a language's whole vocabulary.
    """
    down_to = F.sum("words").over(Window.partitionBy("lang").orderBy(F.desc("n")))
    least = (words.groupBy("lang", "n").agg(F.count("*").alias("words")).withColumn("down_to", down_to)
             .where(F.col("down_to") >= size).groupBy("lang").agg(F.max("n").alias("least")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    return (words.join(F.broadcast(least), "lang", "left").where("least is null or n >= least")
            .withColumn("place", place).where(F.col("place") <= size).select("lang", "word", "n"))


def fit(labelled: DataFrame, known_words: int = KNOWN_WORDS) -> Model:
    """Learn from all (doc_id, text, lang) rows; rows without text or language are passed over.

    The model keeps ``known_words`` words; each language has an equal share of
    them for its most frequent ones, however few rows it has.
    """
    labelled = with_language(labelled)

    def count(batches):
        for batch in text.slices(batches, "text"):
            words, bounds = letter_words(batch.column("text"))
            languages = batch.column("lang").take(pa.array(np.repeat(np.arange(len(batch)), np.diff(bounds))))
            counted = pa.table({"lang": languages, "word": words.cast(pa.string())}).group_by(
                ["lang", "word"]).aggregate([([], "count_all")])
            yield from counted.rename_columns(["lang", "word", "n"]).combine_chunks().to_batches()

    shares = dict(labelled.groupBy("lang").count().toArrow().to_pandas().itertuples(index=False))
    languages = sorted(shares)
    counted = settings.checkpointed(labelled.mapInArrow(count, "lang string, word string, n long")
                                    .groupBy("lang", "word").agg(F.sum("n").alias("n")))
    learned = most_frequent(counted, known_words // max(1, len(languages))).toArrow()
    prior = np.log(np.array([shares[x] for x in languages], float)) if languages else np.zeros(0)
    language = pc.index_in(learned["lang"], value_set=pa.array(languages, pa.string())).to_numpy()
    counts, words = learned["n"].to_numpy(), learned["word"].combine_chunks().cast(pa.large_string())
    coded = words.dictionary_encode()
    _, word_scores = log_frequency(coded.indices.to_numpy(), language, counts, len(languages))
    keys, scores = {}, {}
    for order in ORDERS:
        found, word = grams(words, order)
        keys[order], scores[order] = log_frequency(found, language[word], counts[word], len(languages))
    return Model(languages, prior, coded.dictionary, np.vstack([word_scores, np.zeros((1, len(languages)), np.float32)]),
                 keys, scores)


def identify(documents: DataFrame, model: Model) -> DataFrame:
    """Add lang_pred, score and familiarity (both 0 to 1) from the whole text.

    The score compares the learned languages with each other; familiarity is
    the mean over the text's words, and low in a language that was not learned.
    A text that is null or holds no letter is ``und`` with score 0, and so is
    every text if nothing could be learned.
    """
    def predict(batches):
        for batch in text.slices(batches, "text"):
            texts = batch.column("text")
            words, bounds = letter_words(texts)
            coded = words.dictionary_encode()
            scores, familiar = model.scores(coded.dictionary)
            place = coded.indices.to_numpy(zero_copy_only=False)
            total = text.row_sums(scores[place], bounds) + model.prior
            familiarity = np.minimum(1, text.row_sums(familiar[place], bounds) / np.maximum(1, np.diff(bounds)))
            lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False)
            if model.languages:
                best = np.argmax(total, axis=1)
                certainty = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
                named = pa.array(model.languages).take(pa.array(best))
            else:
                certainty, named = np.zeros(len(batch)), pa.array([UNDETERMINED] * len(batch))
            yield pa.record_batch([*batch.columns, pc.if_else(lettered, named, UNDETERMINED),
                                   pc.if_else(lettered, pa.array(certainty), 0.0), pa.array(familiarity)],
                                  [*batch.schema.names, "lang_pred", "score", "familiarity"])

    kept = documents.drop("lang_pred", "score", "familiarity")
    return kept.mapInArrow(predict, text.extended(kept, "lang_pred string, score double, familiarity double"))


def least_familiarity(labelled: DataFrame) -> DataFrame:
    """Limits (lang_pred, least) under which a text is hardly in the language that it was given.

    They come from all held-out texts, judged by what the other labelled rows
    teach, so they suit languages with many rare words and small tables too.  A
    language without held-out texts has no limit.
    """
    labelled = with_language(labelled).withColumn("held_out", text.fold(F.col("doc_id"), 5) == 0)
    judged = identify(labelled.where("held_out"), fit(labelled.where("not held_out")))
    # Four digits keep the number of different values small, however many texts there are.
    return (judged.where("lang = lang_pred").groupBy("lang_pred")
            .agg((F.percentile(F.round("familiarity", 4), 0.01) * FAMILIAR_SHARE).alias("least")))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the documents table."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").withColumn("held_out", text.fold(F.col("doc_id"), 5) == 0)
    model = fit(documents.where("not held_out"))
    return identify(documents.select("doc_id", "text", "held_out"), model).select(
        "doc_id", "held_out", "lang_pred", "score")
