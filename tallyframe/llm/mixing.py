"""Mixing documents to target weights by iterative proportional fitting.

Tokens are summed per source, language and topic.  The table of these sums is
raked: it is scaled in turn to the target of every source, language and topic
until all three hold at once.  No cell can give more tokens than it has, so
scarce values are taken whole, the others share the rest in their target ratio,
and full cells are held at their tokens while the others are scaled.  The ratio
between a cell's raked weight and its tokens is the probability with which each
of its documents is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm.expressions import bound, words
from tallyframe.session import written
from tallyframe.sources.tables import read_table

MARGINS = ("source", "lang", "topic")
# Words that speak for a topic; a text's topic is the one with most of its words present.
TOPIC_WORDS = {
    "finance": ["bank", "credit", "economy", "inflation", "invest", "loan", "market", "profit", "stock", "tax"],
    "health": ["clinic", "disease", "doctor", "health", "hospital", "medicine", "nurse", "patient", "symptom", "vaccine"],
    "law": ["clause", "contract", "copyright", "court", "judge", "law", "lawyer", "legal", "licensed", "rights"],
    "science": ["biology", "chemistry", "energy", "experiment", "laboratory", "physics", "planet", "research", "science", "theory"],
    "software": ["algorithm", "code", "compiler", "computer", "database", "function", "license", "server", "software", "version"],
    "sport": ["ball", "championship", "coach", "football", "goal", "league", "match", "player", "season", "team"],
}
_SEED = 4_242
# Raking rounds between two looks at how far the sums are off.
_ROUNDS_AT_ONCE = 4


def _topic(all_words: Column) -> Column:
    """The topic with most of its words in the text, the first by name among equals, else 'general'."""
    lower = F.transform(F.array_distinct(all_words), lambda w: F.regexp_replace(F.lower(w), r"[^a-z]", ""))
    listed = F.array_intersect(lower, F.array(*(F.lit(w) for ws in TOPIC_WORDS.values() for w in ws)))
    return bound(listed, lambda found: F.when(F.size(found) == 0, F.lit("general")).otherwise(F.array_min(F.array(*(
        F.struct((-F.size(F.array_intersect(found, F.array(*map(F.lit, ws))))).alias("score"), F.lit(topic).alias("topic"))
        for topic, ws in TOPIC_WORDS.items())))["topic"]))


def described(documents: DataFrame) -> DataFrame:
    """``documents`` with n_tokens and topic; own columns of these names are kept as they are.

    Tokens are estimated as a quarter of the text's bytes, at least 1, which also
    holds for scripts that put no blanks between words.
    """
    missing = [c for c in ("n_tokens", "topic") if c not in documents.columns]
    if not missing:
        return documents
    found = bound(words(F.col("text")), lambda w: F.struct(
        F.greatest(F.ceil(F.octet_length("text") / 4), F.lit(1)).cast("long").alias("n_tokens"), _topic(w).alias("topic")))
    return documents.select("*", F.inline(F.array(found)).alias("_n_tokens", "_topic")).withColumnsRenamed(
        {f"_{c}": c for c in missing}).drop("_n_tokens", "_topic")


def reachable_targets(cells: DataFrame, flatten: float, keep: float) -> DataFrame:
    """(margin, value, target): the tokens wanted of every source, language and topic.

    They are in the ratio of the value's tokens raised to the power ``flatten``,
    except that none is above what the value has, and sum to ``keep`` of all
    tokens for each margin.
    """
    value = F.explode(F.array(*(F.struct(F.lit(m).alias("margin"), F.col(m).alias("value")) for m in MARGINS)))
    held = written(cells.select(value.alias("of"), "tokens").groupBy("of.margin", "of.value").agg(F.sum("tokens").alias("held")).withColumn(
        "wish", F.pow("held", F.lit(flatten))), "held-tokens")
    # The factor on wishes at which enough is kept, first in steps of 3 %, then exactly from the values that are not full.
    start = held.groupBy("margin").agg((keep * F.sum("held") / F.sum("wish")).alias("start"), (keep * F.sum("held")).alias("needed"))
    steps = held.join(start, "margin").withColumn("factor", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(400)), lambda k: F.col("start") * F.pow(F.lit(1.03), k))))
    enough = steps.groupBy("margin", "needed", "factor").agg(F.sum(F.least("held", F.col("wish") * F.col("factor"))).alias("kept")).where(
        F.col("kept") >= F.col("needed") * (1 - 1e-9)).groupBy("margin", "needed").agg(F.min("factor").alias("factor"))
    is_full = F.col("held") <= F.col("wish") * F.col("factor")
    exact = held.join(enough, "margin").groupBy("margin", "factor").agg(
        ((F.max("needed") - F.sum(F.when(is_full, F.col("held")).otherwise(0))) / F.sum(F.when(~is_full, F.col("wish")))).alias("exact"))
    return held.join(exact, "margin").select("margin", "value", F.when(is_full, F.col("held")).otherwise(
        F.least("held", F.col("wish") * F.col("exact"))).cast("double").alias("target"))


def rake(cells: DataFrame, targets: dict[str, Column], tolerance: float = 5e-3, most_rounds: int = 50) -> DataFrame:
    """``cells`` with a column ``weight``, at most the cell's tokens, whose sums meet every margin's target.

    ``cells`` has one row per combination of the margins and their ``tokens``;
    ``targets`` gives, for each margin, an expression of the row's target sum.
    Raking ends when no sum is off by more than ``tolerance`` of its target.
    Targets that no weights can meet together stop at the closest found, when
    rounds gain nothing or after ``most_rounds``.

    The sums over documents are already taken: there are as many cells as
    combinations of a source, language and topic, however many documents.  They
    stay in one partition, so that a round needs no shuffle.
    """
    state = cells.coalesce(1).select("*", *(t.alias(f"target_{m}") for m, t in targets.items()), F.col("tokens").cast("double").alias("weight"))
    before = None
    for _ in range(0, most_rounds, _ROUNDS_AT_ONCE):
        for margin in [*targets] * _ROUNDS_AT_ONCE:
            held = F.sum("weight").over(Window.partitionBy(margin))
            state = state.withColumn("weight", F.least(F.col("tokens").cast("double"), F.col("weight") * F.col(f"target_{margin}") / held))
        off = [F.abs(F.sum("weight").over(Window.partitionBy(m)) / F.col(f"target_{m}") - 1) for m in targets]
        state = written(state.withColumn("off", F.greatest(*off)), "raked").coalesce(1)
        worst = state.agg(F.max("off")).first()[0]
        if worst is None or worst <= tolerance or before is not None and worst > 0.99 * before:
            break
        before = worst
    return state.drop("off")


def mix_documents(documents: DataFrame, flatten: float = 0.7, keep: float = 0.6) -> DataFrame:
    """The sampled documents, with n_tokens, topic and their sampling ``probability``.

    ``documents`` needs ``doc_id``, ``text``, ``source`` and ``lang``.  The targets
    of sources, languages and topics are in the ratio of their tokens raised to
    the power ``flatten``, which gives small ones more weight; those too scarce
    for that are kept whole.  About ``keep`` of all tokens are kept.  A document is kept by a
    hash of its doc_id, so a rerun keeps the same ones.  A null source or
    language is a value of its own; an empty text counts as one token; an empty
    table gives an empty result.  An own column ``probability`` is replaced.
    """
    every = described(documents.drop("probability"))
    keys = [F.coalesce(m, F.lit("")).alias(f"_{m}") for m in MARGINS]
    cells = written(every.groupBy(*keys).agg(F.sum("n_tokens").alias("tokens")).withColumnsRenamed({f"_{m}": m for m in MARGINS}), "cells")
    targets = written(reachable_targets(cells, flatten, keep), "targets")
    wide = cells
    for m in MARGINS:
        wide = wide.join(targets.where(F.col("margin") == m).select(F.col("value").alias(m), F.col("target").alias(f"wanted_{m}")), m)
    raked = rake(wide, {m: F.col(f"wanted_{m}") for m in MARGINS})
    probabilities = raked.select(*(F.col(m).alias(f"_{m}") for m in MARGINS), (F.col("weight") / F.col("tokens")).alias("probability"))
    place = F.pmod(F.xxhash64("doc_id", F.lit(_SEED)), F.lit(1 << 30)) / float(1 << 30)
    on = [F.coalesce(every[m], F.lit("")) == probabilities[f"_{m}"] for m in MARGINS]
    return every.join(probabilities, on).drop(*(f"_{m}" for m in MARGINS)).where(place < F.col("probability"))


def mix_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored documents sampled to flattened source, language and topic weights."""
    return mix_documents(read_table(spark, data_dir, "documents")).select("doc_id", "source", "lang", "topic", "n_tokens", "probability")
