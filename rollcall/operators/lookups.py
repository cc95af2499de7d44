"""Name mappings and session types: resolution, renaming, categories, audits.

Lookups are small dimension tables.  They are broadcast only after a bounded
count proves their size (``settings.bounded_broadcast``); otherwise the joins
shuffle like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.settings import bounded_broadcast, checkpointed

SKIP = "__SKIP__"
NAME_LOOKUP = "name_mappings"
TYPE_LOOKUP = "session_types"
FALLBACK_CATEGORY = "Other"


def resolve_lookup(lines: DataFrame, key: str, value: str, lookup: str) -> DataFrame:
    """``(lookup, key, value)`` with one row per non-null key: the value on its last line."""
    return (lines.where(F.col(key).isNotNull())
            .groupBy(F.col(key).alias("key"))
            .agg(F.max_by(F.col(value), F.col("line_no")).alias("value"))
            .select(F.lit(lookup).alias("lookup"), "key", "value"))


def name_lookup(name_mappings: DataFrame) -> DataFrame:
    """Resolved name mappings (``__SKIP__`` and NULL values included)."""
    return resolve_lookup(name_mappings, "raw_session_name", "parsed_session_name", NAME_LOOKUP)


def type_lookup(session_types: DataFrame) -> DataFrame:
    """Resolved session types."""
    return resolve_lookup(session_types, "session_name", "category", TYPE_LOOKUP)


def read_lookups(name_mappings: DataFrame, session_types: DataFrame) -> DataFrame:
    """Both resolved lookups in one table."""
    return name_lookup(name_mappings).unionByName(type_lookup(session_types))


def active_mappings(lookup: DataFrame) -> DataFrame:
    """``(key, value)`` pairs that rename: NULL and ``__SKIP__`` values dropped."""
    return lookup.where(F.col("value").isNotNull() & (F.col("value") != SKIP)).select("key", "value")


def apply_name_mappings(detail: DataFrame, lookup: DataFrame, column: str = "session_name") -> DataFrame:
    """Rename ``column`` in one exact pass; unmapped and skipped names stay, no row is dropped."""
    pairs = bounded_broadcast(active_mappings(lookup)
                              .select(F.col("key").alias("_key"), F.col("value").alias("_value")))
    joined = detail.join(pairs, detail[column] == pairs["_key"], "left")
    return joined.select(*[F.coalesce(F.col("_value"), detail[c]).alias(c) if c == column else detail[c]
                           for c in detail.columns])


def changed_mappings(before: DataFrame, after: DataFrame) -> DataFrame:
    """``(key, old, new)`` of the session names that two lookups rename differently."""
    old, new = (active_mappings(lookup).withColumnRenamed("value", name) for lookup, name in ((before, "old"), (after, "new")))
    both = old.join(new, "key", "full").select(
        "key", F.coalesce("old", "key").alias("old"), F.coalesce("new", "key").alias("new"))
    return both.where("old <> new")


def attach_category(summary: DataFrame, types: DataFrame) -> DataFrame:
    """Add ``category`` by exact session name; missing, empty or ``NA`` gives ``Other``."""
    cats = bounded_broadcast(types.select(F.col("key").alias("_key"), F.col("value").alias("_category")))
    joined = summary.join(cats, summary["session_name"] == cats["_key"], "left")
    category = (F.when(F.col("_category").isNull() | F.col("_category").isin("", "NA"),
                       F.lit(FALLBACK_CATEGORY))
                .otherwise(F.col("_category")))
    return joined.select(*[summary[c] for c in summary.columns], category.alias("category"))


def canonical_names(session_types: DataFrame) -> DataFrame:
    """Distinct non-null session names of the session types."""
    return session_types.where(F.col("session_name").isNotNull()).select("session_name").distinct()


def find_unmapped_names(detail: DataFrame, name_mappings: DataFrame, canonical: DataFrame) -> DataFrame:
    """Names with neither a mapping (any value) nor a canonical entry, with teams and rows.

    Counting is two-level (per name and team, then per name), so partial
    aggregation absorbs popular names before the shuffle.
    """
    per_team = detail.groupBy("session_name", "team_id").agg(F.count(F.lit(1)).alias("_rows"))
    per_name = per_team.groupBy("session_name").agg(
        F.count(F.lit(1)).alias("teams"), F.sum("_rows").alias("rows"))
    keys = bounded_broadcast(name_mappings.where(F.col("raw_session_name").isNotNull())
                             .select(F.col("raw_session_name").alias("session_name")).distinct())
    known = bounded_broadcast(canonical)
    return (per_name.join(keys, "session_name", "left_anti")
            .join(known, "session_name", "left_anti"))


def unmapped_names(names: DataFrame, name_mappings: DataFrame, canonical: DataFrame) -> DataFrame:
    """Distinct names with neither a mapping (any value) nor a canonical entry; names only."""
    keys = bounded_broadcast(name_mappings.where(F.col("raw_session_name").isNotNull())
                             .select(F.col("raw_session_name").alias("session_name")).distinct())
    return (names.select("session_name").distinct()
            .join(keys, "session_name", "left_anti")
            .join(bounded_broadcast(canonical), "session_name", "left_anti"))


def find_uncategorized_names(mapped_detail: DataFrame, lookup: DataFrame, canonical: DataFrame) -> DataFrame:
    """Mapped names that are not canonical and not a skipped mapping key."""
    skipped = bounded_broadcast(lookup.where(F.col("value") == SKIP)
                                .select(F.col("key").alias("session_name")))
    known = bounded_broadcast(canonical)
    return (mapped_detail.select("session_name").distinct()
            .join(known, "session_name", "left_anti")
            .join(skipped, "session_name", "left_anti"))


def lookup_key_conflicts(lines: DataFrame, key: str, value: str, lookup: str) -> DataFrame:
    """Keys listed on two or more lines, with line span and the winning value."""
    return (lines.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_distinct(F.struct(F.col(value))).alias("distinct_values"),
                 F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"),
                 F.max_by(F.col(value), F.col("line_no")).alias("winner"))
            .where(F.col("lines") >= 2)
            .select(F.lit(lookup).alias("lookup"), "key", "lines", "distinct_values",
                    "first_line", "last_line", "winner"))


def mapping_chains(lookup: DataFrame, max_steps: int | None = None) -> DataFrame:
    """Mappings whose value is itself a key, and where repeated renaming ends.

    Walks all chains together, one join per step, until every walk reaches a
    name that is no key or revisits a name (a cycle).  The number of steps is
    bounded by the number of mappings.
    """
    pairs = (active_mappings(lookup).where(F.col("key") != F.col("value")))
    pairs = bounded_broadcast(pairs)
    step = pairs.select(F.col("key").alias("_from"), F.col("value").alias("_to"))
    starts = pairs.join(step, pairs["value"] == step["_from"], "left_semi")
    walks = starts.select(
        F.col("key").alias("raw_session_name"), F.col("value").alias("parsed_session_name"),
        F.col("value").alias("final"), F.lit(1).alias("steps"),
        F.array(F.col("key"), F.col("value")).alias("_seen"),
        F.lit(False).alias("cycle"), F.lit(False).alias("_done"))
    limit = max_steps if max_steps is not None else pairs.count() + 1
    for _ in range(limit):
        nxt = walks.join(step, walks["final"] == step["_from"], "left")
        revisit = F.array_contains(F.col("_seen"), F.col("_to"))
        moving = ~F.col("_done") & F.col("_to").isNotNull()
        walks = nxt.select(
            "raw_session_name", "parsed_session_name",
            F.when(moving, F.col("_to")).otherwise(F.col("final")).alias("final"),
            F.when(moving, F.col("steps") + 1).otherwise(F.col("steps")).alias("steps"),
            F.when(moving, F.array_append("_seen", F.col("_to"))).otherwise(F.col("_seen")).alias("_seen"),
            (F.col("cycle") | (moving & revisit)).alias("cycle"),
            (F.col("_done") | ~moving | revisit).alias("_done"))
        walks = checkpointed(walks)
        if walks.where(~F.col("_done")).limit(1).count() == 0:
            break
    return walks.select("raw_session_name", "parsed_session_name", "final",
                        F.col("steps").cast("int").alias("steps"), "cycle")
