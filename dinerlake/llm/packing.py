"""Documents as token ids, packed into as few training sequences of one length as possible."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dinerlake.session import shared_folder

# Ids in a training sequence, and the id that ends every document.
SEQUENCE_LENGTH = 1024
END_ID = 2
# Texts encoded before their pieces are handed on.
TEXTS_AT_ONCE = 200
# How byte-level vocabularies of this family split a text before pairs are merged.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"

PIECES = "doc_id long, piece int, start long, length int, ids binary, part int, nth long"


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary of a ``tokenizers`` JSON file, whose ids are the ranks of its merges.

    Printable Latin-1 characters stand for their own byte in the file, the other
    bytes for the characters from 256 on.
    """
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {token["content"]: token["id"] for token in model["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): rank for token, rank in model["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def _cut(path: str, size: int, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, seen = encoding(path).encode_to_numpy, TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for batch in batches:
            for begin in range(0, len(batch), TEXTS_AT_ONCE):
                few = batch.slice(begin, TEXTS_AT_ONCE)
                rows, numbers, starts, lengths, pieces, nth = [], [], [], [], [], []
                for row, text in enumerate(few.column("text").to_pylist()):
                    ids = np.append(encode(text or "", allowed_special="all"), end_id).astype("<u4")
                    # Only the first piece may be shorter than a sequence.
                    cuts = [0, *range(len(ids) % size or size, len(ids), size), len(ids)]
                    for number, (start, end) in enumerate(zip(cuts, cuts[1:])):
                        rows.append(row)
                        numbers.append(number)
                        starts.append(start)
                        lengths.append(end - start)
                        pieces.append(ids[start:end].tobytes())
                        nth.append(seen[end - start])
                        seen[end - start] += 1
                yield pa.RecordBatch.from_arrays([
                    few.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32()), pa.array(starts, pa.int64()),
                    pa.array(lengths, pa.int32()), pa.array(pieces, pa.binary()), pa.array([part] * len(rows), pa.int32()),
                    pa.array(nth, pa.int64())], names=["doc_id", "piece", "start", "length", "ids", "part", "nth"])
    return run


def token_pieces(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_LENGTH, end_id: int = END_ID) -> DataFrame:
    """The ids of every row of ``docs(doc_id, text)``, cut where they are longer than ``size``.

    ``doc_id, piece, start, length, ids``: ``ids`` holds little-endian 32-bit integers,
    ``start`` is how many of the document's ids come before. ``vocabulary`` is the path of
    a ``tokenizers`` JSON file. Strings of its special tokens become those tokens. A null text
    counts as empty and is ``end_id`` alone; null and repeated ids stay as they are, each row being a document.
    ``part`` and ``nth`` number the pieces of each length. The pieces are stored in the
    checkpoint folder, so that a lost executor can't number them anew.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    path = shared_folder(docs.sparkSession, "pieces")
    texts.mapInArrow(_cut(vocabulary, size, end_id), PIECES).write.parquet(path)
    return docs.sparkSession.read.schema(PIECES).parquet(path)


def fullest(left: dict[int, int], size: int) -> dict[int, int]:
    """How often to take each length so that the longest one left and others fill ``size`` best.

    ``left`` says how many pieces of each length there are. Bit ``n`` of a bitset says
    whether some of the lengths looked at so far add up to ``n``; a number of
    equal pieces is offered as 1, 2, 4, ... and the rest of them at once. Longer pieces are offered first, so
    short ones are left for later gaps.
    """
    first = max(left)
    room, taken = size - first, {first: 1}
    sums, before = 1, []
    for length in sorted(left, reverse=True):
        many, group = min(left[length] - (length == first), room // length), 1
        while many > 0 and not sums >> room & 1:
            group = min(group, many)
            before.append((length, group, sums))
            sums |= sums << length * group & (2 << room) - 1
            many, group = many - group, group * 2
        if sums >> room & 1:
            break
    total = sums.bit_length() - 1
    for length, group, without in reversed(before):
        if not without >> total & 1:
            taken[length] = taken.get(length, 0) + group
            total -= length * group
    return taken


def packing_plan(counts: dict[int, int], size: int = SEQUENCE_LENGTH) -> np.ndarray:
    """Rows ``length, first, times, sequence, offset``: pieces of a length from its ``first`` on go, ``times`` at a time,
    into the sequences from ``sequence`` on, each time from ``offset`` on.

    Sequences are filled one after another with the fullest combination of what is
    left. It stays the fullest while there are enough pieces for it, so it is
    repeated at once. The plan's size depends on the number of different
    lengths alone, however many pieces there are.
    """
    left, used, rows, sequence = {k: n for k, n in counts.items() if n}, dict.fromkeys(counts, 0), [], 0
    while left:
        taken = fullest(left, size)
        repeats, offset = min(left[length] // times for length, times in taken.items()), 0
        for length, times in taken.items():
            rows.append((length, used[length], times, sequence, offset))
            offset += length * times
            used[length] += repeats * times
            left[length] -= repeats * times
            if not left[length]:
                del left[length]
        sequence += repeats
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _placed(plan: np.ndarray, column: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    # Ranks are below 2^50 and lengths small, so one number orders the plan by both.
    keys = (plan[:, 0] << 50) + plan[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("length", "_rank"))
            row = plan[np.searchsorted(keys, (length << 50) + rank, side="right") - 1]
            after = rank - row[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:column], pa.array(row[:, 3] + after // row[:, 2]), pa.array(row[:, 4] + after % row[:, 2] * length)],
                names=[*batch.schema.names[:column], "sequence_id", "offset"])
    return run


def pack(pieces: DataFrame, size: int = SEQUENCE_LENGTH) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` at which each one lies; sequences have no gaps.

    Needs ``length``, ``part`` and ``nth`` as ``token_pieces`` gives them; the latter two are
    dropped and all other columns kept. Only the number of pieces per length, at most ``size`` rows,
    is planned with; each piece then finds its place from its number among those of its length.
    An empty table gives an empty result.
    """
    counts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    totals = {row.length: row.n for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_start"))
    kept = [c for c in pieces.columns if c not in ("part", "nth")]
    ranked = pieces.join(starts, ["length", "part"]).select(*kept, (F.col("_start") + F.col("nth")).alias("_rank"))
    schema = ranked.drop("_rank").schema.add("sequence_id", "long").add("offset", "long")
    return ranked.mapInArrow(_placed(packing_plan(totals, size), len(kept)), schema)


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, ids``: the packed pieces joined to the training sequences, as little-endian 32-bit integers."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select("sequence_id", F.expr(
        "aggregate(parts, cast('' as binary), (all, part) -> concat(all, part.ids))").alias("ids"))
