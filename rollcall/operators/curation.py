"""Curation of session names and categories without blocking on a person.

Suggestions come from two places: free-text answers of an outside suggestion
tool (parsed into rows here) and a similarity join against the known names.
Nothing is applied until a review decision says so; decisions are upserted
into the lookups.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.functions.cells import strip_space
from rollcall.functions.names import cleaned_name, normalised_name, similarity, trigrams
from rollcall.operators.lookups import FALLBACK_CATEGORY, NAME_LOOKUP, SKIP, TYPE_LOOKUP
from rollcall.settings import bounded_broadcast

# A suggestion below this similarity proposes a new cleaned name instead.
NAME_MATCH_THRESHOLD = 0.7
# Below this similarity a category comes from word votes instead.
CATEGORY_MATCH_THRESHOLD = 0.6

_FENCED = "(?s)```(?:json)?(.*?)```"
_ENTRY = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])
_PARSED = T.StructType([T.StructField("ok", T.BooleanType()),
                        T.StructField("entries", T.ArrayType(_ENTRY))])


def _strict_object(text):
    """Members of ``text`` if it is exactly one strict JSON object, else None."""
    if text is None:
        return None

    def no_constants(name):
        raise ValueError(name)

    try:
        value = json.loads(text, parse_constant=no_constants)
    except (ValueError, RecursionError):  # nesting beyond the parser's depth is no answer either
        return None
    if not isinstance(value, dict):
        return None
    return [{"key": k, "value": v if isinstance(v, str) or v is None else json.dumps(v, ensure_ascii=False)}
            for k, v in value.items()]


@F.pandas_udf(_PARSED)
def _parse_candidates(whole: pd.Series, fenced: pd.Series, braces: pd.Series) -> pd.DataFrame:
    """First candidate text that is exactly one strict JSON object (Python's strict parser)."""
    ok, entries = [], []
    for candidates in zip(whole, fenced, braces):
        found = None
        for text in candidates:
            found = _strict_object(text)
            if found is not None:
                break
        ok.append(found is not None)
        entries.append(found)
    return pd.DataFrame({"ok": ok, "entries": entries})


def parse_suggestion_responses(responses: DataFrame) -> DataFrame:
    """One row per member of the JSON object in each answer; answers without one are rejected.

    The candidates are the trimmed text, the first fenced block and the span
    from the first ``{`` to the last ``}``, tried in that order.  A rejected
    answer gives one row with NULL key and value and ``ok`` false; an empty
    object gives no rows.
    """
    text = strip_space(F.col("text"))
    fenced = F.when(text.rlike(_FENCED), strip_space(F.regexp_extract(text, _FENCED, 1)))
    first, last = F.instr(text, "{"), F.length(text) - F.instr(F.reverse(text), "}") + 1
    braces = F.when((first > 0) & (F.instr(text, "}") > 0) & (last >= first),
                    text.substr(first, last - first + 1))
    parsed = responses.select("response_id", "kind", "requested_at",
                              _parse_candidates(text, fenced, braces).alias("p"))
    good = parsed.where("p.ok").select("response_id", "kind", "requested_at",
                                       F.inline("p.entries"), F.lit(True).alias("ok"))
    bad = parsed.where(~F.col("p.ok")).select(
        "response_id", "kind", "requested_at", F.lit(None).cast("string").alias("key"),
        F.lit(None).cast("string").alias("value"), F.lit(False).alias("ok"))
    return good.unionByName(bad)


def latest_decisions(decisions: DataFrame) -> DataFrame:
    """Per (kind, key): the decision decided last (ties: larger decision_id), with its action.

    ``action`` is ``accept`` (empty or blank response), ``skip`` (``s``/``S``)
    or ``override``; ``value`` is what to store (NULL for a category skip).
    """
    last = decisions.groupBy("kind", "key").agg(
        F.max_by(F.struct("suggested", "response"), F.struct("decided_at", "decision_id")).alias("d"))
    answer = strip_space(F.coalesce(F.col("d.response"), F.lit("")))
    action = (F.when(answer == "", F.lit("accept"))
              .when(answer.isin("s", "S"), F.lit("skip"))
              .otherwise(F.lit("override")))
    value = (F.when(action == "accept", F.col("d.suggested"))
             .when(action == "override", answer)
             .when(F.col("kind") == "name", F.lit(SKIP)))
    return last.select("kind", "key", F.col("d.suggested").alias("suggested"), action.alias("action"),
                       value.alias("value"))


def upsert(lookup: DataFrame, changes: DataFrame) -> DataFrame:
    """Replace or add the keys of ``changes`` (``key, value``) in a resolved lookup."""
    kept = lookup.join(changes.select("key"), "key", "left_anti")
    return kept.select("key", "value").unionByName(changes.select("key", "value"))


def apply_review_decisions(decisions: DataFrame, name_lookup: DataFrame, type_lookup: DataFrame) -> DataFrame:
    """Both lookups after upserting the reviewer's answers.

    Names: accepted and overridden values, and ``__SKIP__`` for skips.
    Categories: accepted and overridden values; skips store nothing.
    """
    latest = latest_decisions(decisions)
    names = latest.where((F.col("kind") == "name") & F.col("value").isNotNull())
    cats = latest.where((F.col("kind") == "category") & (F.col("action") != "skip"))
    return (upsert(name_lookup, names).select(F.lit(NAME_LOOKUP).alias("lookup"), "key", "value")
            .unionByName(upsert(type_lookup, cats).select(F.lit(TYPE_LOOKUP).alias("lookup"), "key", "value")))


def latest_tool_suggestions(parsed: DataFrame, kind: str, wanted: DataFrame) -> DataFrame:
    """Per wanted name: the parsed tool suggestion requested last (ties: larger response_id)."""
    rows = (parsed.where((F.col("kind") == kind) & F.col("ok"))
            .join(wanted.select(F.col("session_name").alias("key")), "key", "left_semi"))
    best = rows.groupBy("key").agg(
        F.max_by(F.struct("value", "response_id"), F.struct("requested_at", "response_id")).alias("s"))
    return best.select("key", F.col("s.value").alias("suggested"), F.col("s.response_id").alias("response_id"))


def _candidates(names: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs (input name, known name) sharing a 3-gram of their normalised forms.

    Blocking on 3-grams keeps the join to pairs that can be similar; every
    input explodes to a handful of 3-grams and the known names are a small
    lookup, so no pair set grows with the square of the data.  An input that
    equals a known name exactly is not paired with itself.
    """
    left = names.select("input", normalised_name(F.col("input")).alias("in_norm"),
                        cleaned_name(F.col("input")).alias("in_clean"))
    right = known.select("known", normalised_name(F.col("known")).alias("kn_norm"), *[
        c for c in known.columns if c != "known"])
    lg = left.select("input", F.explode(trigrams(F.col("in_norm"))).alias("g")).distinct()
    rg = bounded_broadcast(right.select("known", F.explode(trigrams(F.col("kn_norm"))).alias("g")).distinct())
    pairs = lg.join(rg, "g").select("input", "known").distinct().where(F.col("input") != F.col("known"))
    return pairs.join(left, "input").join(bounded_broadcast(right), "known")


def _candidates_by_length(names: DataFrame, known: DataFrame, threshold: float) -> DataFrame:
    """Pairs (input name, known name) whose normalised lengths allow a similarity of ``threshold``.

    An edit distance is never below the difference in length, so no pair is
    lost.  The known names are a small lookup of labels.
    """
    left = names.select("input", normalised_name(F.col("input")).alias("in_norm"),
                        cleaned_name(F.col("input")).alias("in_clean"))
    right = known.select("known", normalised_name(F.col("known")).alias("kn_norm"), *[
        c for c in known.columns if c != "known"])
    size = F.length("in_norm")
    fitting = F.sequence(F.floor(size * threshold).cast("int"), F.ceil(size / threshold).cast("int"))
    return (left.withColumn("length", F.explode(fitting))
            .join(bounded_broadcast(right.withColumn("length", F.length("kn_norm"))), "length")
            .where(F.col("input") != F.col("known")).drop("length"))


def _best(pairs: DataFrame) -> DataFrame:
    """Per input: highest similarity, then closest case-sensitive spelling, then first name."""
    score = similarity(F.col("in_norm"), F.col("kn_norm"))
    spelling = F.levenshtein(F.col("in_clean"), F.col("known"))
    ranked = pairs.select("*", score.alias("score"), spelling.alias("spelling"))
    rest = [c for c in ranked.columns if c not in ("input", "score", "spelling", "known")]
    best = ranked.groupBy("input").agg(F.min(F.struct(
        (-F.col("score")).alias("neg"), F.col("spelling"), F.col("known"), *[F.col(c) for c in rest])).alias("b"))
    return best.select("input", (-F.col("b.neg")).alias("score"), "b.*").drop("neg", "spelling")


def suggest_name_mappings(unmapped: DataFrame, canonical: DataFrame,
                          threshold: float = NAME_MATCH_THRESHOLD) -> DataFrame:
    """Per unmapped raw name: the most similar canonical name, or a cleaned new name.

    ``score`` is the similarity of the chosen canonical name, or, for a new
    name, one minus the best similarity found (1.0 when nothing was close).
    """
    names = unmapped.select(F.col("session_name").alias("input")).distinct()
    known = canonical.select(F.col("session_name").alias("known")).distinct()
    best = _best(_candidates(names, known))
    joined = names.join(best, "input", "left")
    matched = F.coalesce(F.col("score") >= F.lit(threshold), F.lit(False))
    return joined.select(
        F.col("input").alias("raw_session_name"),
        F.when(matched, F.col("known")).otherwise(cleaned_name(F.col("input"))).alias("suggested"),
        (~matched).alias("is_new"),
        F.when(matched, F.col("score")).otherwise(F.lit(1.0) - F.coalesce(F.col("score"), F.lit(0.0)))
        .cast("double").alias("score"))


def category_labels(type_lookup: DataFrame) -> DataFrame:
    """Labelled names: session types with NULL, empty or ``NA`` read as ``Other``."""
    category = F.when(F.col("value").isNull() | F.col("value").isin("", "NA"),
                      F.lit(FALLBACK_CATEGORY)).otherwise(F.col("value"))
    return type_lookup.select(F.col("key").alias("known"), category.alias("category"))


def _word_votes(labels: DataFrame) -> DataFrame:
    """Share of each category among the labelled names containing a word."""
    words = labels.select(F.explode(F.split(normalised_name(F.col("known")), " ")).alias("word"), "category") \
        .where(F.col("word") != "")
    per = words.groupBy("word", "category").agg(F.count(F.lit(1)).alias("n"))
    return per.select("word", "category", "n")


def suggest_categories(uncategorized: DataFrame, type_lookup: DataFrame,
                       threshold: float = CATEGORY_MATCH_THRESHOLD) -> DataFrame:
    """Per uncategorised name: the category of the most similar labelled name.

    When no labelled name is similar enough, the words of the name vote with
    the categories of the labelled names sharing them; with no vote at all the
    name gets ``Other``.  ``score`` is the similarity, or the winning vote
    share scaled to at most 0.5.
    """
    labels = category_labels(type_lookup)
    names = uncategorized.select(F.col("session_name").alias("input")).distinct()
    best = _best(_candidates_by_length(names, labels, threshold))
    votes = _word_votes(labels)
    words = names.select("input", F.explode(F.split(normalised_name(F.col("input")), " ")).alias("word"))
    tallied = words.join(bounded_broadcast(votes), "word").groupBy("input", "category") \
        .agg(F.sum("n").alias("n"))
    total = tallied.groupBy("input").agg(F.sum("n").alias("total"))
    voted = tallied.join(total, "input").groupBy("input").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("category"), (F.col("n") / F.col("total")).alias("share")))
        .alias("v"))
    joined = names.join(best, "input", "left").join(voted, "input", "left")
    matched = F.coalesce(F.col("score") >= F.lit(threshold), F.lit(False))
    category = (F.when(matched, F.col("category"))
                .when(F.col("v").isNotNull(), F.col("v.category"))
                .otherwise(F.lit(FALLBACK_CATEGORY)))
    score = (F.when(matched, F.col("score"))
             .when(F.col("v").isNotNull(), F.col("v.share") * 0.5)
             .otherwise(F.lit(0.0)))
    return joined.select(F.col("input").alias("session_name"), category.alias("category"),
                         score.cast("double").alias("score"))


def pending(suggestions: DataFrame, decisions: DataFrame, kind: str, key: str = "key") -> DataFrame:
    """Suggestions that still wait for a decision of ``kind``."""
    decided = decisions.where(F.col("kind") == kind).select(F.col("key").alias(key)).distinct()
    return suggestions.join(decided, key, "left_anti")
