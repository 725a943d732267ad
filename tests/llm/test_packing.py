"""Token sequences against the tokenizer and a plain packing."""

import os
import random
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

from dinerlake.llm import packing

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Texts made up for the test.
TEXTS = [None, "", " ", "a", "word " * 700, "Über   uns\n\n\tund so \U0001f600", "one<|endoftext|>two", "x" * 5000, "don't stop it's 1234 !!", "a\r\n b "]


def test_pieces_and_sequences(spark):
    rows = [(i % 17 if i % 17 else None, text, i) for i, text in enumerate(TEXTS * 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(5)
    tokenizer = Tokenizer.from_file(VOCABULARY)
    ids = [[*tokenizer.encode(text or "", add_special_tokens=False).ids, 2] for _, text, _ in rows]
    packed = packing.pack(packing.token_pieces(docs, VOCABULARY, 64), 64)
    assert packed.columns == ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]
    found, wanted, ends = [], [], {}
    for r in packed.collect():
        piece = np.frombuffer(r.ids, "<u4").tolist()
        assert len(piece) == r.length
        found.append((r.doc_id or 0, r.piece, r.start, piece))
        ends.setdefault(r.sequence_id, []).append((r.offset, r.offset + r.length))
    for (doc_id, _, _), of in zip(rows, ids):
        first = len(of) % 64 or 64
        cuts = [0, *range(first, len(of), 64), len(of)]
        wanted += [(doc_id or 0, n, a, of[a:b]) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert sorted(found) == sorted(wanted)
    for spans in ends.values():
        spans.sort()
        assert spans[0][0] == 0 and spans[-1][1] <= 64 and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
    assert len(ends) <= sum(map(len, ids)) // 64 + 2
    joined = {r.sequence_id: len(r.ids) // 4 for r in packing.sequences(packed).collect()}
    assert joined == {n: spans[-1][1] for n, spans in ends.items()}


def test_fullest_combination():
    draw = random.Random(5)
    for _ in range(200):
        size = draw.randrange(5, 40)
        pieces = [draw.randrange(1, size + 1) for _ in range(draw.randrange(1, 9))]
        left = {k: pieces.count(k) for k in pieces}
        taken = packing.fullest(left, size)
        assert taken[max(pieces)] >= 1 and all(n <= left[k] for k, n in taken.items())
        pieces.remove(first := max(pieces))
        best = max(sum(some) for n in range(len(pieces) + 1) for some in combinations(pieces, n) if first + sum(some) <= size)
        assert sum(k * n for k, n in taken.items()) == first + best


def test_no_documents(spark):
    assert packing.pack(packing.token_pieces(spark.createDataFrame([], "doc_id long, text string"), VOCABULARY)).collect() == []
