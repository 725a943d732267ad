"""Logged conversations as training text, each once and at full length, in DataFrame functions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinerlake.session import cut_lineage

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"


def _prefix_hashes(turns: Column) -> Column:
    """One hash per turn, over all turns up to it. Each takes in the hash before it, the role and the text."""
    def following(hashes: Column, turn: Column) -> Column:
        said = [F.coalesce(F.concat(F.lit("+"), turn[c]), F.lit("-")) for c in ("role", "text")]
        before = F.coalesce(F.try_element_at(hashes, F.lit(-1)), F.lit(""))
        return F.concat(hashes, F.array(F.md5(F.concat_ws("\x1f", before, F.md5(said[0]), said[1]))))

    return F.aggregate(turns, F.array().cast("array<string>"), following)


def _rendered(turns: Column) -> Column:
    """The turns in order, marked off by control strings; such strings inside a turn are broken up."""
    def plain(value: Column) -> Column:
        return F.replace(F.coalesce(value, F.lit("")), F.lit("<|"), F.lit("< |"))

    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit(TURN_START), plain(t["role"]), F.lit("\n"), plain(t["text"]), F.lit(TURN_END + "\n"))), "")


def chat_texts(turns: DataFrame) -> DataFrame:
    """``conv_id, n_turns, n_logs, text`` of every conversation in ``turns(conv_id, turn, role, text)`` worth keeping.

    Chat systems log a conversation again after every turn, so most logs are
    prefixes of a longer one. A conversation that is a prefix of a longer one
    is left out; of equal ones the smallest ``conv_id`` stays and ``n_logs``
    counts them all. Turns are ordered by number, then role and text; repeated
    rows are one turn. A null role or text is written as empty but differs from an empty one when conversations
    are compared. Rows without a ``conv_id`` are one conversation. Other columns are ignored.

    Prefixes are found by equal rolling hashes, never by comparing conversations
    with each other, so a first turn that very many share costs nothing extra.
    """
    turn = F.struct("turn", F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    whole = turns.select("conv_id", turn.alias("said")).groupBy("conv_id").agg(
        F.sort_array(F.collect_set("said")).alias("said"))
    marks = cut_lineage(whole.select("conv_id", _prefix_hashes(F.col("said")).alias("hashes")))
    last = F.element_at("hashes", -1)
    prefixes = marks.select(F.explode(F.slice("hashes", F.lit(1), F.size("hashes") - 1)).alias("hash")).distinct()
    kept = marks.groupBy(last.alias("hash")).agg(F.min("conv_id").alias("_kept"), F.count(F.lit(1)).alias("n_logs")).join(
        prefixes, "hash", "left_anti")
    return whole.join(kept, F.col("conv_id").eqNullSafe(F.col("_kept"))).select(
        "conv_id", F.size("said").alias("n_turns"), "n_logs", _rendered(F.col("said")).alias("text"))
