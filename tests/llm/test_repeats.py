"""Runs of repeated words against a search over all periods."""

import random

from dinerlake.llm import repeats


def plain_runs(words):
    found = set()
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            run = words[i:j + period]
            if j > i and len(run) >= max(12, 2 * period) and not any(
                    all(a == b for a, b in zip(run, run[p:])) for p in range(1, period)):
                found.add((i, len(run), period))
            i = j + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def made_up_texts(n):
    draw = random.Random(3)
    for _ in range(n):
        words = [f"w{draw.randrange(draw.choice([1, 2, 3, 5]))}" for _ in range(draw.randrange(80))]
        if words and draw.random() < 0.6:
            start = draw.randrange(len(words))
            period = 1 + draw.randrange(len(words) - start)
            words = [word if i < start else words[start + (i - start) % period] for i, word in enumerate(words)]
            words[draw.randrange(len(words))] = draw.choice(["odd", "w0"])
        yield words


def test_equals_the_plain_search():
    for words in made_up_texts(2000):
        runs = plain_runs(words)
        assert repeats.text_runs("\t".join(words) + "\n") == (len(words), runs, collapsed(words, runs))


def test_long_texts():
    assert repeats.text_runs("x " * 50_000)[1] == [(0, 50_000, 1)]
    words = [str(i % 999) for i in range(50_000)]
    assert repeats.text_runs(" ".join(["start", *words, "end"]))[1] == [(1, 50_000, 999)]
    assert repeats.text_runs(" ".join(map(str, range(50_000))))[1] == []


def test_rows(spark):
    rows = [(1, "a b " * 6, "x"), (1, "a b " * 6, "x"), (None, None, None), (2, "", ""), (3, " a\u00a0a " * 12, "y"), (4, "a " * 11, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = sorted(((r.doc_id or 0, r.n_words, [tuple(run) for run in r.runs], r.collapsed) for r in repeats.repeated_runs(docs).collect()))
    assert got == [(0, 0, [], ""), (1, 12, [(0, 12, 2)], "a b"), (1, 12, [(0, 12, 2)], "a b"), (2, 0, [], ""),
                   (3, 12, [(0, 12, 1)], " a\u00a0a"), (4, 11, [], " ".join("a" * 11))]
    assert repeats.repeated_runs(docs.limit(0)).collect() == []
