"""Language of texts: the language family first, then one-versus-one linear SVMs within it."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerlake.operators.shaping import broadcast_if_small
from dinerlake.session import cut_lineage

# Families by language code. A language that is missing here is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}
UNKNOWN = "und"
# Texts to learn each language from, about; chosen by a hash of their id.
TEXTS_PER_LANGUAGE = 1000
# Character triples are counted in so many buckets.
BUCKETS = 1024
ITERATIONS = 30


def family(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), language)


def features(text: str) -> np.ndarray | None:
    """Square roots of the triples' shares, by bucket; their length is one. None without any letter."""
    if not any(map(str.isalpha, text[:200])) and not any(map(str.isalpha, text)):
        return None
    codes = np.frombuffer(f"  {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint32)
    triples = (codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1]) * np.uint32(0x85EBCA77) + codes[2:]
    counts = np.bincount((triples * np.uint32(0xC2B2AE3D)) >> np.uint32(22), minlength=BUCKETS)
    return np.sqrt(counts / counts.sum())


def _featured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [features(text or "") for text in batch["text"]]
        some = [f is not None for f in found]
        yield pd.DataFrame({"lang": batch["lang"][some], "found": [f for f in found if f is not None]})


def _separator(sample: DataFrame, label) -> tuple[np.ndarray, float]:
    """Weights and offset of a linear SVM that is positive where ``label`` is 1."""
    model = LinearSVC(maxIter=ITERATIONS, regParam=1e-4, standardization=False).fit(
        sample.select(array_to_vector("found").alias("features"), label.cast("double").alias("label")))
    return model.coefficients.toArray(), model.intercept


def train(texts: DataFrame) -> dict:
    """SVMs for ``texts(doc_id, text, lang)``: one for each family against the others, one for each two languages in a family."""
    # One row per language goes to the texts, which stay where they are.
    counts = broadcast_if_small(texts.groupBy("lang").agg(F.count(F.lit(1)).alias("texts")))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(1 << 30)
    chosen = texts.join(counts, "lang").where(draw * F.col("texts") < TEXTS_PER_LANGUAGE).select("text", "lang")
    sample = cut_lineage(chosen.mapInPandas(_featured, "lang string, found array<double>"))
    languages = sorted(r.lang for r in sample.select("lang").distinct().collect())
    families = {name: [x for x in languages if family(x) == name] for name in sorted(set(map(family, languages)))}
    model = {"families": families, "of_family": {}, "between": {}}
    if len(families) == 2:
        one, other = families
        weights, offset = _separator(sample, F.col("lang").isin(families[one]))
        model["of_family"] = {one: (weights, offset), other: (-weights, -offset)}
    elif len(families) > 2:
        model["of_family"] = {name: _separator(sample, F.col("lang").isin(members)) for name, members in families.items()}
    for members in families.values():
        for a, b in combinations(members, 2):
            model["between"][a, b] = _separator(sample.where(F.col("lang").isin(a, b)), F.col("lang") == a)
    return model


def predict(model: dict, text: str | None) -> tuple[str, float]:
    """The language of a text and how clearly it won, from 0 to 1."""
    found = features(text or "")
    if found is None or not model["families"]:
        return UNKNOWN, 0.0
    margins = {name: found @ weights + offset for name, (weights, offset) in model["of_family"].items()}
    name = max(margins, key=margins.get) if margins else next(iter(model["families"]))
    least = margins.get(name, np.inf)
    wins, closest = dict.fromkeys(model["families"][name], 0), dict.fromkeys(model["families"][name], np.inf)
    for a, b in combinations(model["families"][name], 2):
        weights, offset = model["between"][a, b]
        margin = found @ weights + offset
        winner = a if margin > 0 else b
        wins[winner] += 1
        closest[winner] = min(closest[winner], abs(margin))
    language = max(wins, key=lambda x: (wins[x], closest[x]))
    return language, float(1 / (1 + np.exp(-4 * min(least, closest[language], 10))))


def _predicted(shared) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [predict(shared.value, text) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "held_out": batch["held_out"],
                                "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]})
    return run


def identify_languages(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every row of ``docs(doc_id, text, lang, held_out)``.

    Learns from texts with a ``lang`` that are not ``held_out``, at most about
    ``TEXTS_PER_LANGUAGE`` of each language, and predicts from the text alone.
    ``score`` tells how clearly a language won (0 to 1). Null texts and texts
    without a letter are ``und`` with score 0, as is everything when there is
    nothing to learn from. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.col("lang").cast("string").alias("lang"), F.coalesce("held_out", F.lit(False)).alias("held_out"))
    model = train(docs.where("not held_out and lang is not null and text is not null"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("doc_id", "text", "held_out").mapInPandas(
        _predicted(shared), "doc_id long, held_out boolean, lang_pred string, score double")
