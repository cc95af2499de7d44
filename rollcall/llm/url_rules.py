"""Block and allow rules for page URLs, looked up in a cascade of Bloom filters.

A rule is a host and the start of a path.  Each URL can only fit a few rule
keys, cut from its own host and path.  The first filter of a cascade holds the
listed keys, the next one the keys of the corpus that the first takes for
listed by mistake, the next one the listed keys that the second mistakes, and
so on until no mistake is left.  As every key of the corpus went through it,
the cascade answers exactly, and the pages are never joined with the rules.
"""

from __future__ import annotations

import functools
import math
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall import settings

# A cascade takes about four bytes for each listed key. Longer lists are looked up in several passes.
CASCADE_KEYS = 5_000_000
# Chance of a mistake in all filters but the first, whose chance follows from the size of the corpus.
CHANCE = 1 / 16
UNLISTED = "allow"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both are empty if it is null or has no ``://``."""
    pattern = "(?s)^.*?://([^/?#]*)([^?#]*)"
    known = F.coalesce(url, F.lit(""))
    return (F.translate(F.regexp_extract(known, pattern, 1), string.ascii_uppercase, string.ascii_lowercase),
            F.regexp_extract(known, pattern, 2))


def labels(host: Column) -> Column:
    """Number of dot-separated names in a host."""
    return F.when(host == "", 0).otherwise(F.size(F.split(host, "[.]")))


def bloom_filter(keys: DataFrame, count: int, chance: float, level: int) -> Callable[[Column], Column]:
    """A Bloom filter of the ``key`` column, as a function from a key to a condition."""
    hashes = max(1, round(-math.log2(chance)))
    words = math.ceil(count * hashes / math.log(2) / 64)

    def place(key: Column, i: Column) -> Column:
        code = F.xxhash64(F.lit(level), key)
        return (code.bitwiseAND(F.lit(0xFFFFFFFF)) + i * F.shiftrightunsigned(code, 32)) % (64 * words)

    set_bits = (keys.select(F.explode(F.transform(F.sequence(F.lit(0), F.lit(hashes - 1)), lambda i: place(F.col("key"), i))).alias("place"))
                .select(F.floor(F.col("place") / 64).alias("word"), F.expr("shiftleft(1L, int(place % 64))").alias("bits")))
    every_word = keys.sparkSession.range(words).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
    rows = set_bits.union(every_word).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    listed = F.transform(F.array_sort(F.collect_list(F.struct("word", "bits"))), lambda x: x["bits"].cast("string"))
    # The optimizer turns the text into a constant array once, before any task runs.
    table = F.split(F.lit(rows.agg(F.array_join(listed, ",")).first()[0]), ",").cast("array<bigint>")

    def holds(key: Column) -> Column:
        return F.forall(F.sequence(F.lit(0), F.lit(hashes - 1)), lambda i: F.getbit(
            F.get(table, F.floor(place(key, i) / 64).cast("int")), (place(key, i) % 64).cast("int")) == 1)

    return holds


def cascade(listed: DataFrame, corpus: DataFrame, chance: float = CHANCE) -> Callable[[Column], Column]:
    """Exact membership of the listed keys for every key of the corpus, as a function from a key to a condition.

    Both tables have a ``key`` column; the corpus may repeat keys.
    """
    inside, outside, filters = listed, corpus, []
    different = corpus.agg(F.approx_count_distinct("key")).first()[0]
    while count := inside.count():
        least = min(chance, count / max(different, 1)) if not filters else chance
        holds = bloom_filter(inside, count, least, len(filters))
        mistakes = settings.checkpointed(outside.where(holds(F.col("key"))).select("key").distinct().subtract(inside))
        filters.append(holds)
        inside, outside = mistakes, inside
    return lambda key: functools.reduce(lambda after, holds: holds(key) & ~after, reversed(filters), F.lit(False))


def judge(pages: DataFrame, rules: DataFrame, cascade_keys: int = CASCADE_KEYS, chance: float = CHANCE) -> DataFrame:
    """Add to each page its host, path, the rule that decides on it and the verdict.

    ``rules`` has a verdict (allow or block), a host and the start of a path:
    empty, or from its first slash.  A rule fits its host and all hosts below
    it, and an empty host fits all.  The longest rule that fits decides; of
    equally long ones that with the longer host, and block before allow.  A
    page that no rule fits is allowed and its rule is null, as with a null URL.
    Rules with a null are left out, and pages' own columns of these four names
    are replaced.
    """
    host = F.translate("host", string.ascii_uppercase, string.ascii_lowercase)
    usable = rules.where("verdict in ('allow', 'block') and host is not null and (path = '' or path like '/%')").select(
        "verdict", F.concat("verdict", F.lit(" "), host, "path").alias("key"),
        labels(F.col("host")).alias("labels"), F.length("path").alias("length"))
    usable = settings.checkpointed(usable.distinct())
    # Rules differ in few ways in their number of names and length of path.
    shapes = F.array(*[F.struct(F.lit(r.verdict).alias("verdict"), F.lit(r.labels).alias("labels"), F.lit(r.length).alias("length"))
                       for r in usable.select("verdict", "labels", "length").distinct().collect()])
    host, path = url_parts(F.col("url"))
    found = pages.withColumns({"host": host, "path": path}).withColumn(
        "rule", F.lit(None).cast("struct<size:int,host:int,verdict:string,text:string>"))
    passes = usable.count() // cascade_keys + 1
    if usable.isEmpty():
        return found.withColumns({"rule": F.col("rule.text"), "verdict": F.lit(UNLISTED)})

    def keys(part: int) -> Column:
        fitting = F.filter(shapes, lambda x: (x["labels"] <= labels(F.col("host"))) & (x["length"] <= F.length("path")))
        cut = F.transform(fitting, lambda x: F.concat(
            x["verdict"], F.lit(" "), F.call_function("substring_index", "host", F.lit("."), -x["labels"]),
            F.substring("path", F.lit(1), x["length"])))
        return cut if passes == 1 else F.filter(cut, lambda key: in_part(key, part))

    def in_part(key: Column, part: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(passes)) == part

    def described(key: Column) -> Column:
        text = F.substring(key, F.lit(7), F.length(key))
        return F.struct(F.length(text).alias("size"), F.length(F.substring_index(text, "/", 1)).alias("host"),
                        F.substring(key, 1, 5).alias("verdict"), text.alias("text"))

    for part in range(passes):
        listed = usable.where(in_part(F.col("key"), part)).select("key")
        is_listed = cascade(listed, found.select(F.explode(keys(part)).alias("key")), chance)
        longest = F.array_max(F.transform(F.filter(keys(part), is_listed), described))
        found = found.withColumn("rule", F.greatest("rule", longest))
        if part + 1 < passes:
            found = settings.checkpointed(found)
    return found.withColumn("verdict", F.coalesce("rule.verdict", F.lit(UNLISTED))).withColumn("rule", F.col("rule.text"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every page by a short list of top-level domains and language sections."""
    rules = spark.sql("""SELECT * FROM VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
                         ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/') AS rules(verdict, host, path)""")
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    return judge(pages, rules).select("page_id", "host", "path", "rule", "verdict")


PAGE_VERDICTS_SQL = r"""
WITH rules(verdict, host, path) AS (VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
                                           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')),
     p AS (SELECT row_number() OVER () AS n, page_id, coalesce(regexp_extract(url, '^.*?://([^/?#]*)', 1, 's'), '') AS h,
                  coalesce(regexp_extract(url, '^.*?://[^/?#]*([^?#]*)', 1, 's'), '') AS path
           FROM pages),
     l AS (SELECT * REPLACE (translate(h, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS h) FROM p)
SELECT l.page_id, l.h AS host, l.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM l LEFT JOIN rules r ON ('.' || l.h) LIKE ('%.' || r.host) AND starts_with(l.path, r.path)
QUALIFY row_number() OVER (PARTITION BY l.n ORDER BY length(r.host || r.path) DESC) = 1"""
