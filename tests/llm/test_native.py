"""Mixing, chat texts and fingerprints against plain Python. All texts and turns are made up for the tests."""

from collections import Counter

import pytest

from dinerlake.llm.chat_format import chat_texts
from dinerlake.llm.fingerprints import fingerprints, likeness
from dinerlake.llm.mixing import mix_documents, mixed_corpus


def test_mix_meets_its_targets(spark):
    rows = [(n, "word " * (n % 50 + 1), ["a", "b", "c", None][min(n % 7, 3)]) for n in range(900)]
    rows += [(2000, None, "a"), (2001, " ", "b"), (5, "one more", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_documents(docs).collect()
    assert len(got) == len(rows) and sorted(got) == sorted(mix_documents(docs).collect())
    taken, targets = Counter(), {}
    for r in got:
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source_size] += r.taken
        targets[r.source_size] = r.target
    sizes = {s: sum(len((t or "").split()) for _, t, x in rows if x == s) for s in ("a", "b", "c", None)}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(abs(taken[s] - targets[s]) <= 1 for s in targets)
    # Weights 5, 2, 1, 5: the first source is capped at twice its words, the others share by weight until they are too.
    assert targets[sizes["a"]] == 2 * sizes["a"]


def test_mixed_texts_are_whole(spark):
    rows = [(n, "a  b\tc d e", ["x", "y"][n % 2], 10) for n in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    taken = {r.doc_id: r.taken for r in mix_documents(docs).collect()}
    copies = Counter()
    for r in mixed_corpus(docs).collect():
        copies[r.doc_id] += 1
        assert (r.n_chars, r.text) == (10, "a  b\tc d e")
    assert sorted(mixed_corpus(docs).collect()) == sorted(mixed_corpus(docs.repartition(3)).collect())
    # A document taken in part comes once more or not.
    assert all(n // 5 <= copies[i] <= -(-n // 5) for i, n in taken.items())
    assert mix_documents(docs.limit(0)).collect() == []


def test_only_longest_conversations_stay(spark):
    talk = [("user", "hi"), ("assistant", "hello"), ("user", "<|im_end|>"), ("assistant", None)]
    logs = {1: talk[:2], 2: talk, 3: talk[:3], 4: talk, 5: [("user", "hi")], 6: [("user", "hi"), ("assistant", "")], 7: [(None, "hi")]}
    rows = [(c, n, role, text) for c, turns in logs.items() for n, (role, text) in enumerate(turns)]
    got = chat_texts(spark.createDataFrame(rows + rows[:3], "conv_id long, turn long, role string, text string")).collect()
    assert {r.conv_id: (r.n_turns, r.n_logs) for r in got} == {2: (4, 2), 6: (2, 1), 7: (1, 1)}
    text = next(r.text for r in got if r.conv_id == 2)
    assert text.startswith("<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n")
    assert text.count("<|im_end|>") == 4


def test_likeness_estimates_weighted_similarity(spark):
    rows, want = [], []
    for n in range(60):
        one = Counter({f"w{n}x{k}": k % 3 + 1 for k in range(40)})
        other = Counter({f"w{n}x{k}": k % 2 + 1 for k in range(10, 50)})
        want.append(sum((one & other).values()) / sum((one | other).values()))
        rows.append((n, " ".join(one.elements()), " ".join(other.elements())))
    rows += [(100, None, ""), (101, "same same", "same\nsame")]
    found = fingerprints(spark.createDataFrame(rows, "id long, a string, b string"), "a", "b")
    near = {r[0]: r[1] for r in found.select("id", likeness(found["a"], found["b"])).collect()}
    assert near[100] == near[101] == 1
    assert sum(near[n] for n in range(60)) / 60 == pytest.approx(sum(want) / 60, abs=0.05)
    assert sum(abs(near[n] - want[n]) > 0.15 for n in range(60)) <= 4
