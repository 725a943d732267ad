"""Connected components of a link table that is too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerlake.session import cut_lineage

# Links that one task joins up; it takes seconds and some 100 MB, where the steps for more links take dozens of shuffles.
FEW_LINKS = 1_000_000


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component_id)`` for every id in ``links(a, b)``: the smallest id it reaches.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to the smallest node it knows, then its smaller ones, so that each
    component shrinks to a star around its smallest id in a logarithmic number of
    steps. The smallest neighbour is a ``min`` aggregate joined back, never a list
    of neighbours, so a node with very many links is no single task's work. Each
    step is stored in the checkpoint folder. Once there are at most ``FEW_LINKS``, one task does the
    rest. Null ends and self-links are ignored; an empty table gives an empty result.
    """
    edges = cut_lineage(links.select("a", "b").where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _summary(edges)
    while state[0] > FEW_LINKS:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Larger neighbours go to the smallest node known.
        large = _to_smallest(both, "b > a")
        # What is left points down; smaller neighbours and the node itself go to the smallest one.
        edges = cut_lineage(_to_smallest(large, "b < a", include_self=True))
        before, state = state, _summary(edges)
        if state == before:
            break
    else:
        return edges.coalesce(1).mapInPandas(joined, "id long, component_id long")
    roots = edges.select(F.col("b").alias("id")).distinct().withColumn("component_id", F.col("id"))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(roots)


def _to_smallest(pairs: DataFrame, which: str, include_self: bool = False) -> DataFrame:
    """For each ``a``, link the neighbours ``b`` chosen by ``which`` to the smallest of ``a`` and its neighbours."""
    least = pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = pairs.join(least, "a").where(which).select(F.col("b").alias("a"), F.col("m").alias("b"))
    if include_self:
        moved = moved.unionByName(least.select("a", F.col("m").alias("b")))
    return moved.where("a <> b").distinct()


def _summary(edges: DataFrame) -> tuple:
    """Row count and an order-free checksum: equal for equal edge tables."""
    return tuple(edges.agg(F.count(F.lit(1)), F.coalesce(F.bit_xor(F.xxhash64("a", "b")), F.lit(0))).first())


def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The smallest id that each id of some links reaches."""
    links = np.concatenate([np.empty((0, 2), np.int64), *[batch.to_numpy(np.int64) for batch in batches]])
    ids, ends = np.unique(links, return_inverse=True)
    ends, least = ends.reshape(-1, 2), np.arange(len(ids))
    while True:
        # Both ends' smallest known ids point to the smaller one; then all pointers are followed to their end.
        a, b = least[ends[:, 0]], least[ends[:, 1]]
        if (a == b).all():
            break
        np.minimum.at(least, np.maximum(a, b), np.minimum(a, b))
        while (least[least] != least).any():
            least = least[least]
    yield pd.DataFrame({"id": ids, "component_id": ids[least]})
