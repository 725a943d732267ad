"""Quality of texts by the perplexity of an interpolated modified Kneser-Ney character model."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerlake.operators.shaping import broadcast_if_small
from dinerlake.session import cut_lineage, shared_folder

# Characters in an n-gram. Each takes BITS bits, so that an n-gram is one integer, its ending a
# remainder and its context a shifted integer.
ORDER = 5
BITS = 10
# Characters of texts that are looked up in the model together, so that each n-gram is asked for once.
BLOCK_CHARS = 16_000_000
# Characters that are turned into n-grams at once.
PART_CHARS = 1_000_000
# Parts of the model, and blocks that one copy of a part answers.
SHARDS = 64
BLOCKS_PER_COPY = 128
# A text is rejected when it is more perplexing than this share of the trusted texts of its
# language by more than the margin.
TRUSTED_QUANTILE = 0.99
MARGIN = 1.25
# Characters of ordinary text that every text is averaged with, so that a few odd ones don't decide on a short text.
PRIOR_CHARS = 100

# Stands before the first character of every text.
_START = "\x02"


def _ending(grams, length: int):
    return grams & ((1 << BITS * length) - 1)


def text_grams(texts: list[str]) -> np.ndarray:
    """The n-gram that ends at each character of each text.

    Characters up to U+03FF are told apart; later ones share the upper half of the codes.
    """
    before = _START * (ORDER - 1)
    codes = np.frombuffer("".join(before + text for text in texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    codes = np.where(codes < 1 << BITS, codes, (1 << BITS - 1) + codes % (1 << BITS - 1))
    grams = reduce(lambda found, i: found << BITS | codes[i:len(codes) - ORDER + 1 + i], range(ORDER), np.int64(0)) if len(codes) else codes
    lengths = np.array([len(text) for text in texts], np.int64)
    return grams[np.arange(lengths.sum()) + np.repeat(np.arange(len(texts)) * (ORDER - 1), lengths)]


def _parts(texts: pd.Series) -> Iterator[tuple[int, list[str]]]:
    """Neighbouring texts of about PART_CHARS characters in all, each time with the place of the first."""
    start, size = 0, 0
    for end, text in enumerate(texts, 1):
        size += len(text or "")
        if size >= PART_CHARS or end == len(texts):
            yield start, [text or "" for text in texts.iloc[start:end]]
            start, size = end, 0


def _gram_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of a whole partition's n-grams, handed on together to save repeats."""
    found, times = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        for _, texts in _parts(batch["text"]):
            grams, counts = np.unique(text_grams(texts), return_counts=True)
            found, where = np.unique(np.concatenate([found, grams]), return_inverse=True)
            times = np.bincount(where, np.concatenate([times, counts]), len(found)).astype(np.int64)
    yield pd.DataFrame({"gram": found, "n": times})


class Basis(NamedTuple):
    """What all parts of the model share."""

    cuts: list[list[float]]  # by order from 1: what n-grams seen once, twice and more often give up
    pairs: np.ndarray  # the probability of each second character after each first one


def _smoothed(grams: np.ndarray, counts: np.ndarray, cuts: list[float], asked: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """The probability of the last character of ``asked`` n-grams, from the sorted ones that are known and the probabilities one order lower."""
    if not len(grams):
        return lower
    cut = np.array([0.0, *cuts])
    before, first = np.unique(grams >> BITS, return_index=True)
    total, spared = np.add.reduceat(counts, first), np.add.reduceat(cut[np.minimum(counts, 3)], first)
    at = np.minimum(np.searchsorted(grams, asked), len(grams) - 1)
    times = np.where(grams[at] == asked, counts[at], 0)
    context = np.minimum(np.searchsorted(before, asked >> BITS), len(before) - 1)
    found = (times - cut[np.minimum(times, 3)] + spared[context] * lower) / total[context]
    return np.where(before[context] == asked >> BITS, found, lower)


def train(trusted: DataFrame) -> tuple[DataFrame, Basis]:
    """The counts ``gram, n`` of all n-grams of ``trusted(text)``, and the model's basis.

    Counts of the highest order are those of the texts; a lower order counts in how
    many ways its n-grams are continued to the left, which follows from the order
    above. The counts grow with the texts, so they stay a table; of pairs of characters there can't be
    more than ``4 ** BITS``.
    """
    spark, path = trusted.sparkSession, shared_folder(trusted.sparkSession, "grams")
    trusted.select("text").mapInPandas(_gram_counts, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).write.parquet(path)
    counts = spark.read.schema("gram long, n long").parquet(path)
    orders = [counts]
    for length in range(ORDER - 1, 0, -1):
        orders.insert(0, orders[0].groupBy(F.col("gram").bitwiseAND(F.lit((1 << BITS * length) - 1)).alias("gram")).agg(
            F.count(F.lit(1)).alias("n")))
    cuts = []
    for grams in orders:
        seen = grams.agg(*[F.count_if(F.col("n") == i) for i in range(1, 5)]).first()
        n = [max(1, times) for times in seen]
        share = n[0] / (n[0] + 2 * n[1])
        cuts.append([min(i + 0.9, max(0.1, i + 1 - (i + 2) * share * n[i + 1] / n[i])) for i in range(3)])
    chars, pairs = (grams.orderBy("gram").toPandas().to_numpy(np.int64).reshape(-1, 2) for grams in orders[:2])
    each = np.arange(1 << BITS)
    single = _smoothed(chars[:, 0], chars[:, 1], cuts[0], each, np.full(len(each), 1.0 / len(each)))
    double = _smoothed(pairs[:, 0], pairs[:, 1], cuts[1], np.arange(1 << 2 * BITS), np.tile(single, len(each)))
    return counts, Basis(cuts, double.astype(np.float32))


def surprises(asked: np.ndarray, grams: np.ndarray, counts: np.ndarray, basis: Basis) -> np.ndarray:
    """Minus the log-probability of the last character of ``asked`` n-grams.

    ``grams`` (sorted) and their ``counts`` must hold all that share the two characters before the last with one that is asked for.
    """
    levels = [(grams, counts)]
    for length in range(ORDER - 1, 2, -1):
        levels.append(np.unique(_ending(levels[-1][0], length), return_counts=True))
    p = basis.pairs[_ending(asked, 2)].astype(np.float64)
    for length, (known, times) in enumerate(reversed(levels), 3):
        p = _smoothed(known, times, basis.cuts[length - 1], _ending(asked, length), p)
    return -np.log(p)


def _shard(grams):
    """The part of the model that knows an n-gram and all its endings: by the two characters before the last."""
    middle = grams // (1 << BITS) % (1 << 2 * BITS)
    return middle * 7919 % 65_521 % SHARDS


def _distinct(texts: pd.Series) -> np.ndarray:
    """The different n-grams of a block, by shard and size."""
    grams = reduce(lambda found, part: np.union1d(found, text_grams(part[1])), _parts(texts), np.empty(0, np.int64))
    return grams[np.argsort(_shard(grams), kind="stable")]


def _asked(block: pd.DataFrame) -> pd.DataFrame:
    grams = _distinct(block["text"])
    ends = np.searchsorted(_shard(grams), np.arange(SHARDS + 1))
    rows = [(shard, grams[a:b].tobytes()) for shard, (a, b) in enumerate(zip(ends, ends[1:])) if b > a]
    return pd.DataFrame(rows, columns=["shard", "grams"]).assign(block=block["block"].iloc[0])


def _answered(basis: Basis) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def run(asked: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
        model = model.sort_values("gram")
        wanted = [np.frombuffer(grams, np.int64) for grams in asked["grams"]]
        each = np.unique(np.concatenate(wanted)) if wanted else np.empty(0, np.int64)
        found = surprises(each, model["gram"].to_numpy(np.int64), model["n"].to_numpy(np.int64), basis).astype(np.float32)
        return pd.DataFrame({"block": asked["block"], "shard": asked["shard"], "surprises": [found[np.searchsorted(each, grams)].tobytes() for grams in wanted]})
    return run


def _scored(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
    grams, found = _distinct(block["text"]), b"".join(answers.sort_values("shard")["surprises"])
    order = np.argsort(grams)
    grams, found = grams[order], np.frombuffer(found, np.float32)[order]
    sums, chars = np.zeros(len(block)), np.array([len(text or "") for text in block["text"]], np.int64)
    for start, texts in _parts(block["text"]):
        running = np.concatenate([[0.0], np.cumsum(found[np.searchsorted(grams, text_grams(texts))], dtype=np.float64)])
        sums[start:start + len(texts)] = np.diff(running[np.cumsum([0, *map(len, texts)])])
    return pd.DataFrame({"doc_id": block["doc_id"], "lang": block["lang"], "surprise": sums, "chars": chars})


def text_surprises(docs: DataFrame, model: DataFrame, basis: Basis) -> DataFrame:
    """``doc_id, lang, surprise, chars`` for every row of ``docs(doc_id, text, lang)``.

    Texts are dealt into blocks. The different n-grams of a block are sent once, each to the part of
    the model that knows it and all its endings, and only their surprises come back.
    """
    blocks = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = blocks // BLOCK_CHARS + 1
    dealt = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))
    asked = dealt.groupBy("block").applyInPandas(_asked, "shard long, grams binary, block long").withColumn("copy", F.floor(F.col("block") / BLOCKS_PER_COPY))
    # A part that very many blocks ask has several copies.
    middle = F.shiftright("gram", BITS) % (1 << 2 * BITS)
    parts = model.withColumn("shard", middle * 7919 % 65_521 % SHARDS).withColumn(
        "copy", F.explode(F.sequence(F.lit(0).cast("long"), F.lit((blocks - 1) // BLOCKS_PER_COPY).cast("long"))))
    answers = asked.groupBy("shard", "copy").cogroup(parts.groupBy("shard", "copy")).applyInPandas(
        _answered(basis), "block long, shard long, surprises binary")
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(_scored, "doc_id long, lang string, surprise double, chars long")


def quality_report(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """``doc_id, lang, perplexity, threshold, kept`` for every row of ``docs(doc_id, text, lang)``.

    The model is trained on the texts whose ``doc_id`` is in ``trusted_ids``.
    ``perplexity`` is that of a text's characters, averaged with a short stretch
    of ordinary text. ``threshold`` is the ``TRUSTED_QUANTILE`` of the trusted texts in
    the same language times ``MARGIN``; a language without trusted texts (or null) takes
    the largest threshold of all. Texts above it are rejected, as are null and empty ones,
    whose perplexity is null. Without any trusted text nothing else is rejected.
    Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.col("lang").cast("string").alias("lang"))
    ids = trusted_ids.select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    scored = cut_lineage(text_surprises(docs, *train(docs.join(broadcast_if_small(ids), "doc_id", "left_semi"))))
    usual = scored.agg(F.sum("surprise") / F.sum("chars")).first()[0] or 0.0
    mean = (F.col("surprise") + F.lit(usual * PRIOR_CHARS)) / (F.col("chars") + PRIOR_CHARS)
    scored = scored.withColumn("perplexity", F.when(F.col("chars") > 0, F.exp(mean)))
    limits = cut_lineage(scored.join(ids, "doc_id", "left_semi").groupBy("lang").agg(
        (F.percentile_approx("perplexity", TRUSTED_QUANTILE, 10_000) * MARGIN).alias("threshold")))
    highest = limits.agg(F.max("threshold")).first()[0]
    return scored.join(limits.withColumnRenamed("lang", "_lang"), F.col("lang") == F.col("_lang"), "left").select(
        "doc_id", "lang", "perplexity", F.coalesce("threshold", F.lit(highest).cast("double"), F.lit(float("inf"))).alias("threshold")
    ).withColumn("kept", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(False)))
