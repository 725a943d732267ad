"""Document fingerprints by consistent weighted sampling, in DataFrame functions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Samples in a fingerprint. The likeness of two fingerprints is off by 1 / (2 * sqrt(SAMPLES)) at most, on average.
SAMPLES = 64


def _uniforms(bits: Column, *widths: int) -> list[Column]:
    """Numbers strictly between 0 and 1 from neighbouring bits of a 64-bit hash, the lowest first."""
    found, shift = [], 0
    for width in widths:
        part = F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit((1 << width) - 1))
        found.append((part + F.lit(0.5)) / F.lit(float(1 << width)))
        shift += width
    return found


def _ticket(k: int) -> Column:
    """A term's ticket in draw ``k``; the least wins.

    r and c are gamma(2, 1) draws and b a uniform one that hang on the term and k
    alone. The weight w only enters through t = floor(ln w / r + b), so a term
    keeps its ticket while its weight changes little, and the winner of two
    documents is the same with the probability of their generalised Jaccard
    similarity: the sum of the smaller weights over the sum of the larger ones.
    Tickets of different terms or t differ, so a ticket also tells who won.
    """
    u1, u2 = _uniforms(F.xxhash64("term", F.lit(2 * k)), 32, 32)
    v1, v2, b = _uniforms(F.xxhash64("term", F.lit(2 * k + 1)), 21, 21, 22)
    r = -F.log(u1 * u2)
    return F.log(-F.log(v1 * v2)) - r * (F.floor(F.col("log_weight") / r + b) - b + F.lit(1.0))


def fingerprints(texts: DataFrame, *columns: str) -> DataFrame:
    """``id`` and, for each of the text ``columns``, an array of ``SAMPLES`` 32-bit samples under its name.

    A text's terms are its words between blanks and control characters 9 to 13,
    each weighted by how often it occurs; equal texts have equal samples. Null,
    empty and blank texts have the fingerprint of no words: zeros. Comes with one row
    per ``id``; of rows that repeat an ``id`` the largest text counts.

    Rows are brought together by ``id`` before they are split into words, so
    texts are moved at most once and words never. A term that several texts of a row
    hold equally often is drawn once for all of them.
    """
    texts = texts.groupBy("id").agg(*[F.max(c).alias(c) for c in columns])
    each = F.explode(F.array(*[F.struct(F.lit(i).alias("part"), F.col(c).alias("text")) for i, c in enumerate(columns)]))
    words = texts.select("id", each.alias("one")).select(
        "id", "one.part", F.explode(F.split("one.text", r"[\x20\x09-\x0D]+")).alias("word")).where("word <> ''")
    terms = words.groupBy("id", F.xxhash64("word").alias("term"), "part").agg(F.count(F.lit(1)).alias("weight"))
    shared = terms.groupBy("id", "term", "weight").agg(F.sum(F.expr("shiftleft(1, part)")).alias("parts")).withColumn(
        "log_weight", F.log("weight"))
    drawn = shared.groupBy("id", "parts").agg(*[F.min(_ticket(k)).alias(f"s{k}") for k in range(SAMPLES)])
    parts = F.array_compact(F.array(*[F.when(F.col("parts").bitwiseAND(F.lit(1 << i)) > 0, F.lit(i)) for i in range(len(columns))]))
    least = drawn.withColumn("part", F.explode(parts)).groupBy("id", "part").agg(*[F.min(f"s{k}").alias(f"s{k}") for k in range(SAMPLES)])
    found = F.array(*[F.hash(f"s{k}") for k in range(SAMPLES)])
    by_text = least.select("id", "part", found.alias("found")).groupBy("id").agg(
        *[F.max(F.when(F.col("part") == i, F.col("found"))).alias(c) for i, c in enumerate(columns)])
    none = F.array_repeat(F.lit(0), SAMPLES)
    return texts.select("id").join(by_text, "id", "left").select("id", *[F.coalesce(c, none).alias(c) for c in columns])


def likeness(one: Column, other: Column) -> Column:
    """The share of equal samples, an estimate of the similarity of the two texts (0 to 1)."""
    return F.size(F.filter(F.zip_with(one, other, lambda a, b: a == b), lambda same: same)) / F.size(one)


def as_text(samples: Column) -> Column:
    """A fingerprint as 8 hexadecimal digits per sample."""
    return F.array_join(F.transform(samples, lambda s: F.lpad(F.lower(F.hex(s.cast("long").bitwiseAND(F.lit((1 << 32) - 1)))), 8, "0")), "")
