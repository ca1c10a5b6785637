r"""Conversations formatted as training text with a loss mask.

A conversation becomes one text.  A header ``### role: `` opens every run of
turns by one role, and ``</turn>`` with a newline closes every turn, so runs
are merged yet each turn can be told apart again.  Inside roles and texts a
backslash keeps control strings apart: ``\`` is written ``\\``, ``##`` is
written ``#\#`` and ``</`` is written ``<\/`` (in roles also ``:`` as ``\:``).
``read_turns`` undoes all of it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.expressions import bound

HEADER, HEADER_END, TURN_END = "### ", ": ", "</turn>\n"


def _escaped(text: Column) -> Column:
    for plain, written in (("\\", "\\\\"), ("##", "#\\#"), ("</", "<\\/")):
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def format_conversations(conversations: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted, mask.

    ``conversations`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns are ignored.  Rows are put in order of turn (null first), rows of
    one turn by role and text; repeated rows are all formatted.  A null role
    or text is empty.  ``mask`` holds runs of (chars, loss) that cover
    ``formatted`` from its start; only the texts of ``trained_role`` count for
    the loss.  An empty table gives an empty result.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))

    def parts(t: Column) -> Column:
        return F.transform(t, lambda x, i: F.struct(
            F.when((i > 0) & (F.get(t, i - 1)["role"] == x["role"]), F.lit("")).otherwise(
                F.concat(F.lit(HEADER), F.replace(_escaped(x["role"]), F.lit(":"), F.lit("\\:")), F.lit(HEADER_END))).alias("header"),
            _escaped(x["text"]).alias("text"), (x["role"] == trained_role).alias("loss")))

    def runs(x: Column) -> Column:
        def run(chars, loss):
            return F.struct(chars.cast("long").alias("chars"), loss.alias("loss"))
        return F.array(run(F.length(x["header"]), F.lit(False)), run(F.length(x["text"]), x["loss"]), run(F.lit(len(TURN_END)), F.lit(False)))

    return turns.select("conv_id", F.inline(F.array(bound(parts(F.col("turns")), lambda p: F.struct(
        F.array_join(F.transform(p, lambda x: F.concat(x["header"], x["text"], F.lit(TURN_END))), "").alias("formatted"),
        F.flatten(F.transform(p, runs)).alias("mask"))))))


def _plain(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    turns = []
    for run in formatted.split(HEADER)[1:]:
        role, texts = re.match(r"((?:\\.|[^\\:])*): (.*)", run, flags=re.S).groups()
        turns += [(_plain(role), _plain(text)) for text in texts.split(TURN_END)[:-1]]
    return turns


def read_trained_text(formatted: str, mask: list[dict]) -> str:
    """All text that counts for the loss, as it was before formatting."""
    at, found = 0, []
    for run in mask:
        if run["loss"]:
            found.append(_plain(formatted[at:at + run["chars"]]))
        at += run["chars"]
    return "".join(found)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    for batch in batches:
        rows = []
        for conv_id, formatted, mask in zip(*(batch.column(i) for i in range(3))):
            text = formatted.as_py()
            turns, trained = read_turns(text), read_trained_text(text, mask.as_py())
            rows.append((conv_id.as_py(), len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(trained), digest(trained), len(text)))
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 6, kinds)], names=names)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations: turn count, digests of all turns and of the trained text."""
    return formatted.select("conv_id", "formatted", "mask").mapInArrow(
        _digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
