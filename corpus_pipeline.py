"""From raw documents to training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and works on all that its
predecessor kept.  All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall import settings
from rollcall.llm import decontamination, language, packing, quality, simhash, subwords

LEAST_CERTAINTY = 0.5
# The columns that stages work on; all others travel through a stage in one struct, where no name can clash.
TEXT_COLUMNS = ("doc_id", "text", "lang")


def with_others_apart(docs: DataFrame) -> DataFrame:
    """Put all columns but the text columns into one struct named ``others``."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in TEXT_COLUMNS]
    return docs.select(*[c for c in docs.columns if c in TEXT_COLUMNS], *([F.struct(*others).alias("others")] if others else []))


def with_columns_of(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, from a result on ``with_others_apart``."""
    return found.select(*[F.col(c if c in TEXT_COLUMNS else f"others.`{c}`") for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a language that the model knows and is fairly sure of, and fill in missing languages."""
    found = language.identify(with_others_apart(docs), language.fit(docs))
    found = found.join(F.broadcast(language.least_familiarity(docs)), "lang_pred", "left")
    kept = found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_CERTAINTY)
                       & (F.col("familiarity") >= F.coalesce("least", F.lit(0.0))))
    return with_columns_of(docs, kept.withColumn("lang", F.coalesce("lang", "lang_pred")))


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality model, learned from the labels table, rejects."""
    network = quality.fit(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    judged = quality.judge(with_others_apart(docs), network)
    return with_columns_of(docs, judged.where(F.col("quality_score") >= quality.THRESHOLD))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: that with the smallest doc_id.

    Where doc_ids are missing or repeated they can't tell documents apart.
    Rows then get numbers of their own, and the first row of each group stays, if possible one with a doc_id.
    """
    groups = settings.checkpointed(simhash.near_duplicates(docs))
    if groups.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
    number = F.monotonically_increasing_id() + F.when(F.col("doc_id").isNull(), F.lit(1 << 62)).otherwise(F.lit(0))
    rows = settings.checkpointed(docs.select(number.alias("doc_id"), "text",
                                             F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")))
    others = simhash.near_duplicates(rows).where("doc_id <> component_id").select("doc_id")
    return rows.join(others, "doc_id", "left_anti").select("document.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark table."""
    found = decontamination.matches(with_others_apart(docs), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return with_columns_of(docs, found.where(F.size("hits") == 0))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut and pack the documents into training sequences of subword ids."""
    return packing.pack(docs, subwords.default_tokenizer())


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over the documents table; each stage's result is written before the next one reads it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = settings.checkpointed(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
