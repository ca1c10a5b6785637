"""Licence notices in documents, found by diagonal voting.

Every run of words in every document is hashed and joined to the same runs of
a small list of known phrases.  A match votes for the offset between document
and phrase, its diagonal.  A whole phrase puts all its votes on one diagonal;
words added or dropped move the rest to a neighbouring one, so neighbouring
diagonals are merged.  A span counts when its matches cover enough of the
phrase's words and it is not much longer than the phrase.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm.expressions import ascii_lower, bound, word_runs, words
from tallyframe.sources.tables import read_table

# Short phrases that count wherever they stand complete, with their labels.
PHRASES = [
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
]
# Opening sentences of common notices; they may be found with small changes.
NOTICES = [
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
            "License as published by the Free Software Foundation"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("public-domain", "This is free and unencumbered software released into the public domain"),
]
# Words without which a short notice does not speak of its licence.
_NAMES = {"apache", "nc", "mit", "mozilla"}
# In a notice of few words one of these must match beside the name, which may also be a university's.
_GRANTS, _FEW_WORDS = {"cc", "licensed", "license", "released"}, 8
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RUN = 2
# Diagonals this close belong to one occurrence; share of the phrase's words that must match,
# and words that a span may have beyond twice the phrase.
_NEIGHBOUR, _LEAST_COVER, _EXTRA = 3, 0.6, 5


def _known_runs(spark: SparkSession) -> DataFrame:
    """(run, phrase, place, label, exact, runs, name, grant): every run of every known phrase.

    ``name`` and ``grant`` have a bit set for each place of a naming or granting word.
    """
    rows = [(k, label, [w for w in re.split(_BETWEEN, text.lower()) if w], exact)
            for k, (label, text, exact) in enumerate([(*p, True) for p in PHRASES] + [(*n, False) for n in NOTICES])]
    rows = [(*row, *(sum(1 << i for i, w in enumerate(row[2]) if w in kind) for kind in (_NAMES, _GRANTS if len(row[2]) <= _FEW_WORDS else _NAMES))) for row in rows]
    known = spark.createDataFrame(rows, "phrase int, label string, w array<string>, exact boolean, name long, grant long")
    return known.withColumn("r", word_runs(F.col("w"), _RUN)).select(
        "phrase", "label", "exact", F.size("r").alias("runs"), "name", "grant", F.posexplode("r").alias("place", "run"))


def licence_notices(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    ``documents`` needs ``doc_id`` (unique) and ``text``; other columns are
    ignored.  Words are runs of a-z, 0-9 and non-ASCII characters after
    lower-casing A to Z.  n_base counts all places where a phrase of PHRASES
    stands; first_word and last_word are the smallest and largest of their
    starts, from 0, or null.  base_labels are the labels of those phrases,
    labels also those of the notices found, each distinct, sorted and joined
    by commas.  score is the greatest share of a phrase or notice found, 0
    without any.  A null or empty text has no words and no labels.
    """
    spark = documents.sparkSession

    def runs(w):
        # The first row carries the document itself, with its word count as its place.
        return F.concat(F.array(F.struct(F.size(w).alias("at"), F.lit(None).cast("long").alias("run"))),
                        F.transform(word_runs(w, _RUN), lambda h, i: F.struct(i.alias("at"), h.alias("run"))))

    every = documents.select("doc_id", F.inline(bound(words(ascii_lower(F.col("text")), _BETWEEN), runs)))
    # The known runs are a fixed list of some hundred rows, so they are sent to every task.
    known = F.broadcast(_known_runs(spark).unionByName(spark.range(1).select(
        F.lit(-1).alias("phrase"), F.lit(None).cast("string").alias("label"), F.lit(False).alias("exact"), F.lit(1).alias("runs"),
        F.lit(0).cast("long").alias("name"), F.lit(0).cast("long").alias("grant"),
        F.lit(0).alias("place"), F.lit(None).cast("long").alias("run"))))
    hits = every.join(known, every.run.eqNullSafe(known.run)).select(
        "doc_id", "phrase", "label", "exact", "runs", "name", "grant", "at", F.expr("shiftleft(3L, place)").alias("matched"), (F.col("at") - F.col("place")).alias("diagonal"))

    diagonals = hits.repartition("doc_id").groupBy("doc_id", "phrase", "label", "exact", "runs", "name", "grant", "diagonal").agg(
        F.count("*").alias("votes"), F.bit_or("matched").alias("matched"), F.min("at").alias("first"), F.max("at").alias("last"))
    order = Window.partitionBy("doc_id", "phrase").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal", 1, -1_000_000).over(order) > _NEIGHBOUR)
    spans = (diagonals.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(order))
             .groupBy("doc_id", "phrase", "label", "exact", "runs", "name", "grant", "span")
             .agg(F.sum("votes").alias("votes"), F.bit_or("matched").alias("matched"), F.min("diagonal").alias("start"), (F.max("last") - F.min("first") + 1).alias("length")))
    cover = F.bit_count("matched") / (F.col("runs") + _RUN - 1)
    found = spans.withColumn("cover", cover).where(
        F.when(F.col("phrase") < 0, True).when(F.col("exact"), F.col("votes") == F.col("runs"))
        .otherwise((F.col("cover") >= _LEAST_COVER) & (F.col("length") <= 2 * F.col("runs") + _EXTRA)
                   & ((F.col("name") == 0) | ((F.col("matched").bitwiseAND(F.col("name")) != 0) & (F.col("matched").bitwiseAND(F.col("grant")) != 0)))))
    base, known_label = F.col("exact"), F.col("phrase") >= 0

    def joined(condition):
        return F.array_join(F.sort_array(F.collect_set(F.when(condition, F.col("label")))), ",")

    return found.groupBy("doc_id").agg(
        F.max(F.when(~known_label, F.col("start"))).cast("long").alias("n_words"), F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"), F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        joined(base).alias("base_labels"), joined(known_label).alias("labels"),
        F.coalesce(F.max(F.when(known_label, F.col("cover"))), F.lit(0.0)).alias("score"))


def licence_notices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of all stored documents."""
    return licence_notices(read_table(spark, data_dir, "documents"))
