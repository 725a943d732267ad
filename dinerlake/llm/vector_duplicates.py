"""Near-duplicate embeddings: int8 tile products with error bounds, settled in full precision."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerlake.llm.components import connected_components, joined
from dinerlake.session import cut_lineage

LINK_COSINE = 0.9
# Vectors in a tile: a pair of tiles is one task's unit of work, so this bounds its memory.
TILE_ROWS = 4096
# Tiles that meet in one task are read in two parts of about so many bytes.
PART_BYTES = 64 << 20
# Rows of links that a task gathers before it merges those of the same vector.
GATHERED_LINKS = 1_000_000
# Rounding slack of the float32 bound arithmetic, far above its real error for vectors of length one.
_SLACK = 1e-5

_TILE = "tile long, ids binary, vectors binary, size long"
_LINKED = "id long, n_links long, other long"


def _usable(vector: np.ndarray) -> bool:
    """Whether the vector has a direction."""
    return bool(len(vector) and np.isfinite(vector).all() and vector.any())


def _packer(kind: str) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """All usable vectors of a tile as packed arrays of the numpy type ``kind``, one row per vector length."""
    def pack(tile: pd.DataFrame) -> pd.DataFrame:
        found = [(i, v) for i, v in zip(tile["id"], (np.asarray(v, kind) for v in tile["vector"])) if _usable(v)]
        rows = []
        for size in sorted({len(v) for _, v in found}):
            same = [(i, v) for i, v in found if len(v) == size]
            rows.append((tile["tile"].iloc[0], np.array([i for i, _ in same], np.int64).tobytes(),
                         np.array([v for _, v in same]).tobytes(), size))
        return pd.DataFrame(rows, columns=["tile", "ids", "vectors", "size"])
    return pack


def _units(vectors: bytes, kind: str, size: int) -> np.ndarray:
    """Packed vectors at length one in double precision."""
    found = np.frombuffer(vectors, kind).reshape(-1, size).astype(np.float64)
    found /= np.abs(found).max(axis=1)[:, None]  # keeps the squares of extreme components finite
    return found / np.sqrt(np.einsum("ij,ij->i", found, found))[:, None]


def quantise(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Int8 codes, the scale of each vector, and the exact length of what rounding lost of it."""
    scale = np.abs(units).max(axis=1) / 127
    codes = np.rint(units / scale[:, None]).astype(np.int8)
    lost = np.linalg.norm(units - codes * scale[:, None], axis=1)
    return codes, scale, lost


def linked(left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs of unit vectors have a cosine of at least ``threshold``, as a boolean matrix.

    The products of the int8 codes are whole numbers below 2 ** 24 for up to 1,000
    dimensions, so a float32 matrix product computes them exactly; longer vectors
    use float64. With x = x' + e and y = y' + f, the cosine differs from x'y' by at
    most |e| + |f| + |e||f|. Only pairs whose bounds enclose the threshold are computed from the
    full vectors.
    """
    (a, scale_a, lost_a), (b, scale_b, lost_b) = quantise(left), quantise(right)
    kind = np.float32 if left.shape[1] <= 1000 else np.float64
    rough = (a.astype(kind) @ b.astype(kind).T) * scale_a.astype(kind)[:, None]
    rough *= scale_b.astype(kind)
    bound = (lost_a[:, None] + lost_b + lost_a[:, None] * lost_b + _SLACK).astype(kind)
    links = rough - bound >= threshold
    rows, columns = np.nonzero((rough + bound >= threshold) & ~links)
    for start in range(0, len(rows), 1 << 16):
        r, c = rows[start:start + (1 << 16)], columns[start:start + (1 << 16)]
        links[r, c] = np.einsum("ij,ij->i", left[r], right[c]) >= threshold
    return links


def _spanning(links: np.ndarray, ids_a: np.ndarray, ids_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every row and column with a link, the smallest id it reaches inside this pair of tiles."""
    low_a, low_b = ids_a.copy(), ids_b.copy()
    rows_left, columns_left = links.any(axis=1), links.any(axis=0)
    for start in np.nonzero(rows_left)[0]:
        if not rows_left[start]:
            continue
        rows, columns = np.array([start]), np.empty(0, int)
        rows_left[start] = False
        all_rows, all_columns = [rows], []
        while len(rows):
            columns = np.nonzero(links[rows].any(axis=0) & columns_left)[0]
            columns_left[columns] = False
            rows = np.nonzero(links[:, columns].any(axis=1) & rows_left)[0]
            rows_left[rows] = False
            all_rows.append(rows)
            all_columns.append(columns)
        rows, columns = np.concatenate(all_rows), np.concatenate(all_columns)
        least = min(ids_a[rows].min(), ids_b[columns].min())
        low_a[rows], low_b[columns] = least, least
    return low_a, low_b


def _merged(found: list[pd.DataFrame]) -> pd.DataFrame:
    """Links in one row per vector: their number, and the smallest id that it reaches over them."""
    rows = pd.concat(found)
    reached = pd.concat(joined([rows[["id", "other"]]])).set_index("id")["component_id"]
    counts = rows.groupby("id", as_index=False)["n_links"].sum()
    return counts.assign(other=reached.loc[counts["id"]].to_numpy())


def _comparer(kind: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Links between the vectors of two tiles (or within one), as counts and one link for each vector of a task."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, n = [], 0
        for pair in chain.from_iterable(batch.itertuples() for batch in batches):
            within = pair.tile == pair.tile_b
            ids_a, ids_b = np.frombuffer(pair.ids, np.int64), np.frombuffer(pair.ids_b, np.int64)
            links = linked(_units(pair.vectors, kind, pair.size), _units(pair.vectors_b, kind, pair.size), LINK_COSINE)
            if within:
                np.fill_diagonal(links, False)
            if not links.any():
                continue
            low_a, low_b = _spanning(links, ids_a, ids_b)
            for ids, counts, low in [(ids_a, links.sum(axis=1), low_a)] + [(ids_b, links.sum(axis=0), low_b)] * (not within):
                some = counts > 0
                found.append(pd.DataFrame({"id": ids[some], "n_links": counts[some], "other": low[some]}))
                n += len(found[-1])
            if n > GATHERED_LINKS:
                found, n = [_merged(found)], 0
        if found:
            yield _merged(found)
    return compare


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors(vec_id, embedding)``.

    Two vectors are linked when their cosine is at least 0.9; ``n_links`` counts
    the others a vector is linked with, ``component_id`` is the smallest
    ``vec_id`` reachable over links and ``kept`` marks that vector. Vectors that
    are null, empty, all zero or hold a null or non-finite component, and vectors
    of different lengths, are not linked. Rows that repeat a ``vec_id`` are one vector (the first of
    equals) and come out as often as they came in. Other columns are ignored.

    Vectors are dealt into tiles of bounded size and every two tiles are compared
    once, as a matrix product. The tiles are stored once, and each task reads two parts of them from there, so
    the disk space grows with the vectors and not with the pairs of tiles. A task returns at most one row per
    vector, however many links it finds.
    """
    single = vectors.schema["embedding"].dataType.simpleString() == "array<float>"
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                          F.col("embedding").cast("array<float>" if single else "array<double>").alias("vector"))
    kind = "f4" if single else "f8"
    count, longest = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    n_tiles = max(1, -(-count // TILE_ROWS))
    # Every two parts are a task: enough of them to keep all cores busy, and each small enough to be held.
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    parts = max(min(n_tiles, math.ceil(2 * math.sqrt(cores))), -(-count * max(longest, 1) * np.dtype(kind).itemsize // PART_BYTES))
    # Rows of one vector share their tile, so that one shuffle serves both groupings.
    dealt = rows.where("vector is not null").select(F.col("vec_id").alias("id"), "vector", F.pmod(F.xxhash64("vec_id"), F.lit(n_tiles)).alias("tile"))
    alone = dealt.repartition(parts, "tile").groupBy("tile", "id").agg(F.min("vector").alias("vector"))
    tiles = cut_lineage(alone.groupBy("tile").applyInPandas(_packer(kind), _TILE)).coalesce(parts)
    others = tiles.select(*[F.col(c).alias(f"{c}_b") for c in tiles.columns])
    pairs = tiles.hint("shuffle_replicate_nl").join(others, F.expr("size = size_b and tile <= tile_b"))
    found = cut_lineage(pairs.mapInPandas(_comparer(kind), _LINKED))
    counts = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    told = counts.join(groups, "id", "left").withColumnRenamed("id", "vec_id")
    return rows.select("vec_id").join(told, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))
