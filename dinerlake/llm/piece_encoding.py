"""Encoding texts with a SentencePiece vocabulary by n-best search over the piece lattice, and decoding them."""

from __future__ import annotations

import heapq
import math
import re
from array import array
from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

# Words remembered per worker process, and the characters of text taken at once.
CACHED_WORDS = 1_500_000
BULK_CHARS = 2_000_000

# A word with the blanks before it, a line end, or other blanks. No piece reaches across such a boundary.
_CHUNK = re.compile(" *[^ \n]+|\n| +")


class Vocabulary(NamedTuple):
    """Pieces by id as bytes, blanks as blanks; ids and scores by text; ids of the 256 single bytes."""

    pieces: tuple[bytes, ...]
    known: dict[str, tuple[int, float]]
    single_bytes: tuple[int, ...]
    longest: int


class Segmentation(NamedTuple):
    score: float
    ids: tuple[int, ...]


def load_vocabulary(model_path: str) -> Vocabulary:
    """Read a SentencePiece model file that has byte pieces.

    Scores of a unigram model are log-probabilities and taken as they are. A BPE
    model only has ranks (0, -1, -2, ...) in order of falling frequency; by Zipf's
    law a piece of rank r then has a probability in proportion to 1 / (r + 2).
    """
    model = SentencePieceProcessor(model_file=model_path)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    ranked = min(model.get_score(i) for i in plain if model.get_score(i) > -1e8) < -1000
    total = math.log(sum(1 / (rank + 2) for rank in range(len(plain))))
    pieces, known = [b""] * len(ids), {}
    for rank, i in enumerate(plain):
        text = model.id_to_piece(i).replace("▁", " ")
        pieces[i] = text.encode("utf-8")
        known[text] = (i, -math.log(rank + 2) - total if ranked else model.get_score(i))
    single_bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    for byte, i in enumerate(single_bytes):
        pieces[i] = bytes([byte])
    return Vocabulary(tuple(pieces), known, tuple(single_bytes), max(map(len, known)))


class _Remembered(dict):
    """Places of chunks in arrays of their best segmentations; new chunks are searched when they are first asked for."""

    def __init__(self, encoder: Encoder):
        self._encoder = encoder
        self._forget()

    def _forget(self) -> None:
        self.clear()
        self._new = []
        # Ids of all chunks in a row; by place where those of a chunk start and end, its score, and how much worse the second best is.
        self._ids, self._starts, self._ends, self._scores, self._gaps = array("i"), array("q"), array("q"), array("d"), array("d")

    def __missing__(self, chunk: str) -> int:
        self._new.append(chunk)
        place = self[chunk] = len(self)
        return place

    def _search(self) -> None:
        """Find the best segmentations of new chunks, in order: each takes over the lattice of the one before as far as both begin alike."""
        for values in (self._starts, self._ends, self._scores, self._gaps):
            values.frombytes(bytes(8 * len(self._new)))
        for chunk in sorted(self._new):
            place, (best, *others) = self[chunk], self._encoder.segment(chunk, 2)
            self._starts[place] = len(self._ids)
            self._ids.extend(best.ids)
            self._ends[place] = len(self._ids)
            self._scores[place] = best.score
            self._gaps[place] = best.score - others[0].score if others else math.inf
        self._new.clear()

    def look_up(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all ``chunks`` in a row; for each chunk where its ids end, its score, and how much worse the second best is."""
        if len(self) > CACHED_WORDS:
            self._forget()
        places = np.fromiter(map(self.__getitem__, chunks), np.int64, len(chunks))
        self._search()
        all_ids, starts, ends, scores, gaps = map(np.asarray, (self._ids, self._starts, self._ends, self._scores, self._gaps))
        lengths = ends[places] - starts[places]
        id_ends = np.cumsum(lengths)
        rows = np.arange(lengths.sum()) + np.repeat(ends[places] - id_ends, lengths)
        return all_ids[rows], id_ends, scores[places], gaps[places]


class Encoder:
    """Segments texts into the pieces of a vocabulary. Texts come back exactly from ``decode``."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._spelled = 2 * min(score for _, score in vocabulary.known.values())
        # Endings of pieces are there too, without ids, to tell where no longer piece can end.
        self._pieces = dict.fromkeys((text[start:] for text in vocabulary.known for start in range(1, len(text))), (-math.inf, ()))
        self._pieces |= {text: (score, (i,)) for text, (i, score) in vocabulary.known.items()}
        self._pieces |= {text: self._in_bytes(text) for text, (_, ids) in self._pieces.items() if len(text) == 1 and not ids}
        # The lattice of the chunk searched last: for every position the best score, the arcs that end there, and the best of them.
        self._chunk, self._best, self._arcs, self._best_arcs = "", [0.0], [[]], [None]
        self._remembered = _Remembered(self)

    def _in_bytes(self, character: str) -> tuple[float, tuple[int, ...]]:
        return self._spelled, tuple([self.vocabulary.single_bytes[b] for b in character.encode("utf-8")])

    def _build_lattice(self, chunk: str) -> None:
        """Make the lattice that of ``chunk``; positions up to where it differs from the last chunk stay as they are."""
        find, best, arcs, best_arcs = self._pieces.get, self._best, self._arcs, self._best_arcs
        same = 0
        for ours, theirs in zip(chunk, self._chunk):
            if ours != theirs:
                break
            same += 1
        del best[same + 1:], arcs[same + 1:], best_arcs[same + 1:]
        self._chunk = chunk
        for end in range(same + 1, len(chunk) + 1):
            highest, best_arc, ending = -math.inf, None, []
            for start in range(end - 1, -1, -1):
                piece = find(chunk[start:end])
                if piece is None:
                    if start < end - 1:
                        break
                    piece = self._in_bytes(chunk[start])
                score, ids = piece
                if ids:
                    score += best[start]
                    arc = score, start, ids
                    ending.append(arc)
                    if score >= highest:
                        highest, best_arc = score, arc
            best.append(highest)
            arcs.append(ending)
            best_arcs.append(best_arc)

    def segment(self, chunk: str, n: int) -> list[Segmentation]:
        """The ``n`` best segmentations of a chunk, best first.

        The lattice gives every position the score of the best way to reach it.
        Searching backwards from the end, that is exactly what a partial path
        can still gain at most, so A* pops complete paths in order of their score.
        Paths are ordered by what they lose against the best one, which is nothing for the best one itself.
        A path loses nothing more by the best arc of each position, so it follows those to the start at once, and only
        the other arcs wait in the queue. None has to wait once the last path wanted is found.
        A character without a piece of its own is spelled in bytes, at a price.
        """
        self._build_lattice(chunk)
        best, arcs, best_arcs, size = self._best, self._arcs, self._best_arcs, len(chunk)
        found, order = [], 0
        paths = [(0.0, size, 0, None)]
        while paths and len(found) < n:
            loss, place, _, tail = heapq.heappop(paths)
            more = len(found) < n - 1
            while place:
                best_arc = best_arcs[place]
                if more:
                    reached = loss + best[place]
                    for arc in arcs[place]:
                        if arc is not best_arc:
                            score, start, ids = arc
                            order += 1
                            heapq.heappush(paths, (reached - score, start, order, (ids, tail)))
                _, place, ids = best_arc
                tail = ids, tail
            ids = []
            while tail:
                ids += tail[0]
                tail = tail[1]
            found.append(Segmentation(best[size] - loss, tuple(ids)))
        return found

    def encode(self, texts: list[str]) -> list[tuple[list[int], float, float | None]]:
        """For each text the piece ids of the best segmentation, its score, and the score of the second best.

        Like SentencePiece, a blank is put before the text. The second best differs
        from the best in the one word where that costs least.
        """
        split = [_CHUNK.findall(f" {text}") if text else [] for text in texts]
        chunk_ends = np.cumsum([len(chunks) for chunks in split], dtype=np.int64)
        ids, id_ends, scores, gaps = self._remembered.look_up(list(chain.from_iterable(split)))
        out, first, first_id = [], 0, 0
        for end in chunk_ends.tolist():
            if end == first:
                out.append(([], 0.0, None))
                continue
            total, gap, end_id = sum(scores[first:end].tolist()), float(gaps[first:end].min()), int(id_ends[end - 1])
            out.append((ids[first_id:end_id].tolist(), total, total - gap if gap < math.inf else None))
            first, first_id = end, end_id
        return out

    def n_best(self, text: str, n: int) -> list[Segmentation]:
        """The ``n`` best segmentations of a whole text, best first."""
        found = [Segmentation(0.0, ())]
        for chunk in _CHUNK.findall(f" {text}") if text else ():
            more = self.segment(chunk, n)
            found = heapq.nlargest(n, (Segmentation(a.score + b.score, a.ids + b.ids) for a in found for b in more))
        return found

    def decode(self, ids: list[int]) -> str:
        """The text of piece ids, without the blank that encoding put before it."""
        return b"".join(map(self.vocabulary.pieces.__getitem__, ids)).decode("utf-8", "replace")[1:]


_encoders: dict[int, Encoder] = {}


def _encoded(shared) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # One encoder, with the words it remembers, serves all tasks of a worker process.
        encoder = _encoders.get(shared.id)
        if not encoder:
            _encoders.clear()
            encoder = _encoders[shared.id] = Encoder(shared.vocabulary.value)
        for batch in batches:
            texts = batch["text"].fillna("")
            for _, part in texts.groupby(texts.str.len().cumsum() // BULK_CHARS):
                rows = [(doc_id, np.array(ids, np.int32), len(ids), score, second, encoder.decode(ids) == text)
                        for doc_id, text, (ids, score, second) in zip(batch["doc_id"][part.index], part, encoder.encode(list(part)))]
                yield pd.DataFrame(rows, columns=["doc_id", "piece_ids", "n_pieces", "score", "second_score", "exact"])
    return run


class _Shared(NamedTuple):
    id: int
    vocabulary: object


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, piece_ids, n_pieces, score, second_score, exact`` for every row of ``docs(doc_id, text)``.

    ``piece_ids`` is the best segmentation of the whole text, ``score`` its
    log-probability and ``second_score`` that of the runner-up (null if there is
    none). ``exact`` tells that decoding the ids gives the text again, character by
    character. Null and empty texts have no pieces. Other columns are ignored.
    ``model_path`` is read where this is called; executors get the vocabulary.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_vocabulary(model_path))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInPandas(
        _encoded(_Shared(shared._jbroadcast.id(), shared)),
        "doc_id long, piece_ids array<int>, n_pieces int, score double, second_score double, exact boolean")
