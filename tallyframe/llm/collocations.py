"""Phrases whose words stand together more often than their parts suggest.

Phrases of up to a few words are counted per language.  Each task first counts
its own texts and lists the words that follow a phrase with it, so only distinct
phrases are shuffled, the longest ones folded up.  The counts are then kept as
streams of sorted rows: a phrase meets the count of its first part in prefix
order, that of its rest in suffix order, and those of the phrases that extend it
by a word on either side, all by merge joins of sorted streams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.session import written
from tallyframe.sources.tables import read_table

# A phrase never runs over one of these; words are what blanks and tabs leave between them.
_STOPS = b".,;:!?\n\x0b\x0c\r"
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + _STOPS, b"abcdefghijklmnopqrstuvwxyz " + b"\n" * len(_STOPS))
# Text counted at a time, which bounds a task's memory; a longer text is counted by itself.
_BLOCK_BYTES = 4 << 20
# Parts into which a language's phrases are dealt to find its best ones.
_PARTS = 64


def _counted_items(words: pa.Array, counts: np.ndarray) -> pa.Array:
    counted = pc.binary_join_element_wise(words, pa.array(counts).cast(pa.string()).cast(pa.binary()), b"\t")
    return pc.if_else(pa.array(counts == 1), words, counted)


def phrase_counts(texts: list[bytes], longest: int) -> Iterator[tuple[pa.Array, pa.Array]]:
    """(distinct phrases, their items) for every phrase size below ``longest``; the empty phrase stands for all words.

    Items are joined by blanks.  Each is a word that follows the phrase and, if
    it does more than once, a tab and how often; the item without a word counts
    the phrase itself.  Words that follow are given for the longest of these
    phrases only.
    """
    raw = np.frombuffer(b"\n".join(texts).translate(_FOLD), np.uint8)
    gap = (raw == 32) | (raw == 10)
    edges = np.flatnonzero(np.diff(gap, prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    empty = pa.array([b""], pa.binary())
    yield empty, _counted_items(empty, np.array([len(starts)]))
    if not len(starts):
        return
    piece = np.cumsum(raw == 10, dtype=np.int32)[starts]
    offsets = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int32)
    all_words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(raw[~gap])]).dictionary_encode()
    vocabulary, word = all_words.dictionary, all_words.indices.to_numpy().astype(np.int64)
    at, phrases, names = np.arange(len(word)), word, vocabulary
    for size in range(2, longest + 1):
        items = _counted_items(pa.repeat(empty[0], len(names)), np.bincount(phrases, minlength=len(names)))
        # A phrase goes on with the next word of its piece.
        on = np.flatnonzero(at + size - 1 < len(word))
        on = on[piece[at[on] + size - 1] == piece[at[on]]]
        at = at[on]
        longer = pa.array(phrases[on] * len(vocabulary) + word[at + size - 1]).dictionary_encode()
        first, last = np.divmod(longer.dictionary.to_numpy(), len(vocabulary))
        phrases, last = longer.indices.to_numpy().astype(np.int64), vocabulary.take(pa.array(last))
        if size == longest:
            owner = np.concatenate((np.arange(len(names)), first))
            every = pa.concat_arrays([items, _counted_items(last, np.bincount(phrases, minlength=len(last)))]).take(pa.array(np.argsort(owner, kind="stable")))
            bounds = np.concatenate(([0], np.cumsum(np.bincount(owner)))).astype(np.int32)
            items = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds), every), b" ")
        # Neighbours in prefix order are alike, which keeps the shuffled rows small.
        order = pc.array_sort_indices(names)
        yield names.take(order), items.take(order)
        names = pc.binary_join_element_wise(names.take(pa.array(first)), last, b" ")


def _counted(longest: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: dict[str, list[bytes]] = {}
            size = 0
            for k, (lang, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1)), 1):
                held.setdefault(lang, []).append(text.as_py())
                size += len(held[lang][-1])
                if size < _BLOCK_BYTES and k < batch.num_rows:
                    continue
                for name, texts in held.items():
                    for phrases, items in phrase_counts(texts, longest):
                        yield pa.RecordBatch.from_arrays([pa.repeat(name, len(phrases)), phrases.view(pa.string()), items.view(pa.string())],
                                                         names=["lang", "phrase", "items"])
                held, size = {}, 0
                pa.default_memory_pool().release_unused()
    return count


def _first(words: int | str) -> Column:
    return F.expr(f"substring_index(phrase, ' ', {words})")


def _last(words: int | str) -> Column:
    return F.expr(f"substring_index(phrase, ' ', -({words}))")


def collocations(documents: DataFrame, longest: int = 3, least: int = 10, extended_percent: int = 50, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases: lang, rank, phrase, a, l, r, n, score.

    ``documents`` needs ``lang`` (null: 'und') and ``text``; other columns are
    ignored and repeated rows count each time.  Texts are lower-cased from A to
    Z; phrases have 2 to ``longest`` words and at least ``least`` occurrences
    (``a``).  For a cut into a first part with ``l`` and a rest with ``r``
    occurrences the score is the floor of 1,000,000 a a / (l r); the cut that
    scores lowest counts.  A phrase is left out if one that extends it has at
    least ``extended_percent`` of its occurrences.  ``n`` is the number of all
    words of the language.  Equal scores are ranked by ``a``, then by phrase.
    Null and empty texts have no words; an empty table gives an empty result.
    Products are exact up to 38 digits, for counts up to 10^15.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    times = F.when(F.contains("item", F.lit("\t")), F.substring_index("item", "\t", -1).cast("long")).otherwise(1)
    counts = written(
        texts.mapInArrow(_counted(longest), "lang string, phrase string, items string")
        # Tasks have counted their texts already and rare phrases are most of the rest, so nothing is gained by adding up before the shuffle.
        .repartition("lang", "phrase").select("lang", "phrase", F.explode(F.split("items", " ")).alias("item"))
        .groupBy("lang", "phrase", F.substring_index("item", "\t", 1).alias("next")).agg(F.sum(times).alias("count"))
        # Parts of a phrase are at least as frequent as the phrase, so rarer ones are never asked for.
        .where((F.col("count") >= least) | (F.col("phrase") == ""))
        .select("lang", F.when(F.col("next") == "", F.col("phrase")).otherwise(F.concat_ws(" ", "phrase", "next")).alias("phrase"), "count")
        .withColumn("size", F.when(F.col("phrase") != "", F.size(F.split("phrase", " "))).otherwise(0)), "phrase-counts")
    found = counts.where("size > 1")

    extended = (found.where("size > 2").select("lang", "count", F.explode(F.array(_first("size - 1"), _last("size - 1"))).alias("phrase"))
                .groupBy("lang", "phrase").agg(F.max("count").alias("extended")))
    whole = found.join(extended.hint("merge"), ["lang", "phrase"], "left").where(
        F.col("extended").isNull() | (100 * F.col("extended") < extended_percent * F.col("count")))

    cuts = whole.select("lang", "phrase", F.col("count").alias("a"), "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    parts = counts.where("size between 1 and " + str(longest - 1))
    in_prefix_order = parts.select("lang", F.col("phrase").alias("first"), F.col("count").alias("l")).hint("merge")
    in_suffix_order = parts.select("lang", F.col("phrase").alias("rest"), F.col("count").alias("r")).hint("merge")
    scored = (cuts.withColumn("first", _first("cut")).withColumn("rest", _last("size - cut"))
              .join(in_prefix_order, ["lang", "first"]).join(in_suffix_order, ["lang", "rest"])
              .withColumn("score", F.expr("(1000000 * (cast(a as decimal(16,0)) * cast(a as decimal(16,0)))) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest"))
              .select("lang", "phrase", "a", "lowest.l", "lowest.r", "lowest.score"))

    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # A language may hold most phrases, so its best are first found among parts of them.
    part = F.pmod(F.xxhash64("phrase"), F.lit(_PARTS))
    ranked = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*best))).where(F.col("rank") <= top)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    words = counts.where("size = 0").select("lang", F.col("count").alias("n"))
    return ranked.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of every language in the stored documents."""
    return collocations(read_table(spark, data_dir, "documents"))
