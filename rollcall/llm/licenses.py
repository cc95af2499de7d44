"""Licences of files: from their own headers, else from the nearest directory above that has a licence file.

Lines that speak of a licence, and licence files as a whole, are compared with
known wordings by the cosine of their TF-IDF vectors.  The vectors are sparse
rows of (text, word, weight) and are multiplied by a join on the word.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_COSINE = 0.6
# Usual wordings of licence headers, by SPDX identifier.
WORDINGS = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, version 2.0"),
    ("BSD-3-Clause", "Licensed under the 3-clause BSD License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
]
# Every wording holds one of these, so other lines need no comparison.
SIGNAL = "(?i)licen[sc]e|permission"
LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying)(\.[a-z]+)?$"
WORD = "[a-z0-9]+(?:[.-][a-z0-9]+)*"


def wording_weights() -> tuple[list[tuple[int, str, str, float, float]], float]:
    """Unit vectors of the wordings (number, licence, word, weight, rarity), and the weight of a word in none of them."""
    counted = [Counter(re.findall(WORD, text.lower())) for _, text in WORDINGS]
    found = Counter(word for words in counted for word in words)
    rarity = {word: math.log((1 + len(counted)) / (1 + n)) + 1 for word, n in found.items()}
    rows = []
    for number, words in enumerate(counted):
        length = math.sqrt(sum((n * rarity[word])**2 for word, n in words.items()))
        rows += [(number, WORDINGS[number][0], word, n * rarity[word] / length, rarity[word]) for word, n in words.items()]
    return rows, math.log(1 + len(counted)) + 1


def own_licences(files: DataFrame) -> DataFrame:
    """Best matching licence in each path's text, where one is close enough: (path, license, score)."""
    spark = files.sparkSession
    rows, unknown = wording_weights()
    wordings = F.broadcast(spark.createDataFrame(rows, "number int, license string, word string, weight double, rarity double"))
    rarity = F.broadcast(wordings.select("word", "rarity").distinct())
    lines = F.filter(F.split("text", r"\R"), lambda line: line.rlike(SIGNAL))
    units = F.when(F.col("path").rlike(LICENCE_FILE), F.concat(lines, F.array("text"))).otherwise(lines)
    words = (files.where(F.col("path").isNotNull() & F.col("text").rlike(SIGNAL))
             .select("path", F.explode(F.array_distinct(units)).alias("unit"))
             .select("path", F.xxhash64("unit").alias("unit"),
                     F.explode(F.regexp_extract_all(F.lower("unit"), F.lit(WORD), F.lit(0))).alias("word"))
             .groupBy("path", "unit", "word").agg(F.count("*").alias("n")).join(rarity, "word", "left")
             .withColumn("own", F.col("n") * F.coalesce("rarity", F.lit(unknown))).drop("rarity"))
    lengths = words.groupBy("path", "unit").agg(F.sqrt(F.sum(F.col("own") * F.col("own"))).alias("length"))
    cosines = (words.join(wordings, "word").groupBy("path", "unit", "number", "license")
               .agg(F.sum(F.col("own") * F.col("weight")).alias("product"))
               .join(lengths, ["path", "unit"]).withColumn("score", F.least(F.lit(1.0), F.col("product") / F.col("length"))))
    best = F.max(F.struct("score", (-F.col("number")).alias("first"), "license")).alias("best")
    return (cosines.where(F.col("score") >= LEAST_COSINE).groupBy("path").agg(best)
            .select("path", "best.license", "best.score"))


def parent(path: Column) -> Column:
    """Directory of a path; the root is an empty text."""
    return F.regexp_replace(path, "/?[^/]*$", "")


def licences(files: DataFrame) -> DataFrame:
    """Licence of each row of (path, text): adds license, score and inherited_from, and leaves text out.

    A file without a licence of its own takes that of the nearest directory
    above it whose licence file is known, which inherited_from names.  Null
    or empty texts can only inherit; a null path has no licence.
    """
    own = own_licences(files)
    paths = files.drop("text", "license", "score", "inherited_from").join(own, "path", "left")
    known = (own.where(F.col("path").rlike(LICENCE_FILE)).groupBy(parent(F.col("path")).alias("directory"))
             .agg(F.max(F.struct("score", "license")).alias("found")))
    steps = F.split(parent(F.col("path")), "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    nearest = (paths.where("license is null and path is not null").select("path").distinct()
               .select("path", F.explode(F.array_distinct(above)).alias("directory")).join(known, "directory")
               .groupBy("path").agg(F.max_by(F.struct("directory", "found"), F.length("directory")).alias("near")))
    return paths.join(nearest, "path", "left").withColumns({
        "license": F.coalesce("license", "near.found.license"), "score": F.coalesce("score", "near.found.score"),
        "inherited_from": F.col("near.directory")}).drop("near")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence of every document, with its source as the directory it lies in."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    files = documents.select("doc_id", F.concat_ws("/", "source", "doc_id").alias("path"), "text")
    return licences(files).select("doc_id", "license", "score", "inherited_from")
