"""Document quality by attention over passages, learned from labels of whole documents.

A document is a bag of passages.  Each passage is encoded from its make-up:
kinds of characters, word lengths and repetition.  Gated attention weighs the
passages, and the weighted sum gives the document's score, so one spoilt
passage in a long text can count.  Only the network is fitted on a bounded sample.
"""

from __future__ import annotations

import dataclasses

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm import text

PASSAGE_WORDS = 64
TRAINING_ROWS = 10_000
THRESHOLD = 0.3

# Kinds of bytes: each ASCII mark is a kind of its own; small letters, capitals,
# digits, control characters and non-ASCII bytes are one kind each.
KINDS = np.zeros(256, np.int64)
KINDS[128:], KINDS[97:123], KINDS[65:91], KINDS[48:58] = 1, 2, 3, 4
_marks = [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]
KINDS[_marks] = 5 + np.arange(len(_marks))
KIND_COUNT = 5 + len(_marks)
WIDTH = KIND_COUNT + 5


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The make-up of each passage, text after text, and the texts' boundaries; each text has one at least."""
    words, bounds = text.words(texts.cast(pa.large_string()))
    sizes = np.diff(bounds)
    counts = np.maximum(1, -(-sizes // PASSAGE_WORDS))
    rows = np.concatenate([[0], np.cumsum(counts)])
    place = np.arange(len(words)) - np.repeat(bounds[:-1], sizes)
    passage = np.repeat(rows[:-1], sizes) + place // PASSAGE_WORDS
    total = int(rows[-1])

    raw, ends = text.utf8(words)
    lengths = np.diff(ends)
    kinds = np.bincount(np.repeat(passage * KIND_COUNT, lengths) + KINDS[raw], minlength=total * KIND_COUNT)
    kinds = kinds.reshape(total, KIND_COUNT)
    codes = words.dictionary_encode().indices.to_numpy(zero_copy_only=False)

    def share(chosen: np.ndarray) -> np.ndarray:
        return np.bincount(passage[chosen], minlength=total) / np.maximum(1, size)

    size = np.bincount(passage, minlength=total)
    again = np.zeros(len(words), bool)
    again[1:] = (codes[1:] == codes[:-1]) & (place[1:] > 0)
    made = np.column_stack([
        np.sqrt(kinds / np.maximum(1, kinds.sum(axis=1, keepdims=True))), size / PASSAGE_WORDS, size == 0,
        np.bincount(passage, lengths, total) / np.maximum(1, size) / 10, share(again), share(lengths == 1)])
    return made.astype(np.float32), rows


@dataclasses.dataclass
class Network:
    """Passage encoder, gated attention and document score."""

    weights: dict[str, np.ndarray]

    @staticmethod
    def fresh(hidden: int = 16, gates: int = 8) -> Network:
        draw = np.random.default_rng(0).normal
        return Network({"encode": draw(0, 0.3, (WIDTH, hidden)), "shift": np.zeros(hidden),
                        "look": draw(0, 0.3, (hidden, gates)), "gate": draw(0, 0.3, (hidden, gates)),
                        "attend": draw(0, 0.3, gates), "judge": draw(0, 0.3, hidden), "bias": np.zeros(1)})

    def forward(self, made: np.ndarray, rows: np.ndarray) -> dict[str, np.ndarray]:
        w, bag = self.weights, np.repeat(np.arange(len(rows) - 1), np.diff(rows))
        encoded = np.tanh(made @ w["encode"] + w["shift"])
        look, gate = np.tanh(encoded @ w["look"]), 1 / (1 + np.exp(-encoded @ w["gate"]))
        energy = (look * gate) @ w["attend"]
        weight = np.exp(energy - np.maximum.reduceat(energy, rows[:-1])[bag])
        weight /= np.add.reduceat(weight, rows[:-1])[bag]
        document = np.add.reduceat(encoded * weight[:, None], rows[:-1])
        score = 1 / (1 + np.exp(-np.clip(document @ w["judge"] + w["bias"], -30, 30)))
        return {"bag": bag, "encoded": encoded, "look": look, "gate": gate, "weight": weight,
                "document": document, "score": score}

    def gradients(self, made: np.ndarray, rows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss."""
        w, x = self.weights, self.forward(made, rows)
        error = (x["score"] - labels) / len(labels)
        pull = np.outer(error, w["judge"])[x["bag"]]
        gain = (x["encoded"] * pull).sum(axis=1)
        energy = x["weight"] * (gain - np.add.reduceat(x["weight"] * gain, rows[:-1])[x["bag"]])
        gated = np.outer(energy, w["attend"])
        look = gated * x["gate"] * (1 - x["look"]**2)
        gate = gated * x["look"] * x["gate"] * (1 - x["gate"])
        encoded = (x["weight"][:, None] * pull + look @ w["look"].T + gate @ w["gate"].T) * (1 - x["encoded"]**2)
        return {"encode": made.T @ encoded, "shift": encoded.sum(axis=0), "look": x["encoded"].T @ look,
                "gate": x["encoded"].T @ gate, "attend": (x["look"] * x["gate"]).T @ energy,
                "judge": x["document"].T @ error, "bias": error.sum(keepdims=True)}


def train(made: np.ndarray, rows: np.ndarray, labels: np.ndarray, epochs: int = 30, batch: int = 64) -> Network:
    """Fit a network with Adam on bags in a fixed random order."""
    network, random, step = Network.fresh(), np.random.default_rng(1), 0
    mean = {name: np.zeros_like(x) for name, x in network.weights.items()}
    spread = {name: np.zeros_like(x) for name, x in network.weights.items()}
    for _ in range(epochs):
        order = random.permutation(len(labels))
        for chosen in np.split(order, range(batch, len(order), batch)):
            sizes = np.diff(rows)[chosen]
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            places = np.arange(bounds[-1]) + np.repeat(rows[chosen] - bounds[:-1], sizes)
            step += 1
            for name, slope in network.gradients(made[places], bounds, labels[chosen]).items():
                mean[name] += 0.1 * (slope - mean[name])
                spread[name] += 0.001 * (slope**2 - spread[name])
                network.weights[name] -= 0.01 * (mean[name] / (1 - 0.9**step)) / (
                    np.sqrt(spread[name] / (1 - 0.999**step)) + 1e-8)
    return network


def fit(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Network:
    """Learn from the whole texts of about ``rows`` labelled documents at most, picked by a hash of doc_id.

    Without any label the network stays as it was drawn, with scores near one half.
    """
    labels = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
    share = rows / max(rows, labels.count())
    sample = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)

    def describe(batches):
        for batch in text.slices(batches, "text"):
            made, bounds = passages(batch.column("text"))
            flat = made.astype("<f4").view(np.uint8).ravel()
            yield pa.record_batch([
                batch.column("doc_id"), batch.column("quality"),
                text.from_utf8(flat, bounds * WIDTH * 4).view(pa.large_binary()).cast(pa.binary())],
                ["doc_id", "quality", "made"])

    # The sample has a fixed bound on its rows, so it can go to every task.
    known = (documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
             .select(F.col("doc_id").cast("long"), F.col("quality").cast("int"), "text")
             .mapInArrow(describe, "doc_id long, quality int, made binary").toArrow().sort_by("doc_id"))
    if not len(known):
        return Network.fresh()
    made = [np.frombuffer(x, "<f4").reshape(-1, WIDTH) for x in known["made"].to_pylist()]
    return train(np.concatenate(made), np.cumsum([0, *map(len, made)]), known["quality"].to_numpy().astype(float))


def judge(documents: DataFrame, network: Network) -> DataFrame:
    """Add quality_score (0 to 1) from the whole text; null counts as empty, and both get a score."""
    def score(batches):
        for batch in text.slices(batches, "text"):
            scores = network.forward(*passages(batch.column("text")))["score"]
            yield pa.record_batch([*batch.columns, pa.array(scores.astype(np.float64))],
                                  [*batch.schema.names, "quality_score"])

    kept = documents.drop("quality_score")
    return kept.mapInArrow(score, text.extended(kept, "quality_score double"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of four fifths of the documents table."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", "text", (text.fold(F.col("doc_id"), 5) == 0).alias("held_out"))
    network = fit(documents.where("not held_out"), spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return judge(documents, network).select(
        "doc_id", "held_out", F.col("quality_score").alias("score"),
        (F.col("quality_score") >= THRESHOLD).cast("int").alias("predicted"))
