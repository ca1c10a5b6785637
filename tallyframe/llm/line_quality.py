"""Line-first cleaning: drop lines that are not prose, then documents that lose too much.

Every line is judged by its own punctuation, by signs of navigation and by
boilerplate phrases.  Lines that fail are removed, and a document is rejected
when they held more than a given share of its text, or when it is too short
or repeats itself too much as a whole.  All of it is Spark expressions over
one row, so a document never leaves its task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.expressions import WHITE_SPACE, bound, word_runs, words
from tallyframe.sources.tables import read_table

_SYMBOLS = "#*$%&|<>"
_WINDOW = 5
# Lower-case phrases that mark a short line as page furniture.
_BOILERPLATE = ("accept cookies|cookie policy|cookie settings|privacy policy|terms of use|terms of service|all rights reserved"
                "|enable javascript|sign in|log in|subscribe to our|click here|read more|share this|skip to content|back to top")
_BOILERPLATE_WORDS = 20
# Marks that end a sentence or introduce one, in the scripts of many languages.
_ENDS = ".!?…:。！？।॥؟۔։።။"
# A line of prose as long as this that ends without such a mark was wrapped and goes on with the next one.
# Looking back from the line's end alone spares every other character the search.
_WRAPPED = rf"( ?\r?)\n(?<=[^\n]{{39}}[^\s{_ENDS}\"”’»)\]] ?\r?\n)(?=\S)"
_JOINT = "\x1e"


def is_prose(line: Column) -> Column:
    """Whether a line passes the punctuation, navigation and boilerplate rules; blank lines pass."""
    def passes(line: Column, n_words: Column) -> Column:
        symbols = F.length(line) - F.length(F.translate(line, _SYMBOLS + "{}[]\\~^»›•·", ""))
        no_sentence = ~line.rlike(rf"[{_ENDS}][\"'”’»)\]]*(\s|$)")
        shouted = (n_words > 3) & (F.length(F.regexp_replace(line, r"[^\p{Lu}]+", "")) * 2 > F.length(F.regexp_replace(line, r"[^\p{L}]+", "")))
        furniture = (n_words <= _BOILERPLATE_WORDS) & F.lower(line).rlike(_BOILERPLATE)
        return (n_words == 0) | ~(no_sentence | (symbols * 5 > n_words) | shouted | furniture)

    return bound(line, lambda one: bound(F.size(words(one)), lambda n_words: passes(one, n_words)))


def _repeated_words(all_words: Column) -> Column:
    """Words inside five-word windows that occur twice or more, each word counted once."""
    def covered(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = bound(placed, lambda p: F.sort_array(F.transform(
            F.filter(p, lambda x, k: (x["h"] == F.get(p, k - 1)["h"]) | (x["h"] == F.get(p, k + 1)["h"])), lambda x: x["i"])))
        return bound(starts, lambda s: F.aggregate(
            F.transform(s, lambda at, k: F.least(F.lit(_WINDOW), F.coalesce(F.get(s, k + 1) - at, F.lit(_WINDOW)))),
            F.lit(0), lambda total, n: total + n))

    return bound(word_runs(all_words, _WINDOW), lambda runs: F.when(
        F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0)).otherwise(covered(runs)))


def _repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return bound(F.filter(F.split(text, "\n"), lambda x: F.translate(x, WHITE_SPACE, "") != ""),
                 lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def line_quality(documents: DataFrame, most_lost_percent: int = 50) -> DataFrame:
    """``documents`` with its measures, its ``cleaned`` text and whether it is ``kept``.

    Needs a ``text`` column; columns named like an added one are replaced.

    Added: n_words, word_chars (characters in words), n_symbols, n_dup_lines,
    n_repeat_words, base_failed (under ten words, or more than a fifth of them
    in repeated five-word windows), cleaned (the text without failed lines),
    lost_chars (word characters removed with them) and kept.  A document is
    kept if it has not base_failed and lost at most ``most_lost_percent`` of its
    word characters.  A null, empty or blank text has zeros and is not kept.
    """
    text = F.coalesce("text", F.lit(""))

    def letters(x: Column) -> Column:
        return F.length(F.translate(x, WHITE_SPACE, ""))

    def measures(w: Column) -> Column:
        # Wrapped lines are judged as the one line that they were.
        joined = F.regexp_replace(text, _WRAPPED, f"$1{_JOINT}")
        kept = F.filter(F.split(joined, "\n"), lambda line: is_prose(F.translate(line, _JOINT, " ")))
        cleaned = F.translate(F.array_join(kept, "\n"), _JOINT, "\n")
        return F.struct(
            F.size(w).cast("long").alias("n_words"), letters(text).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, _SYMBOLS, ""))).cast("long").alias("n_symbols"),
            _repeated_lines(text).cast("long").alias("n_dup_lines"), _repeated_words(w).cast("long").alias("n_repeat_words"),
            cleaned.alias("cleaned"))

    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "cleaned"]
    # inline() keeps filters on the measures above them, so nothing is measured twice.
    measured = documents.drop(*added, "base_failed", "lost_chars", "kept").select("*", F.inline(F.array(bound(words(text), measures))))
    return (measured.withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
            .withColumn("lost_chars", F.col("word_chars") - letters(F.col("cleaned")))
            .withColumn("kept", ~F.col("base_failed") & (100 * F.col("lost_chars") <= most_lost_percent * F.col("word_chars"))))


def line_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every stored document."""
    return line_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_chars")
