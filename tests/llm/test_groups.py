"""Near duplicates against a comparison of all pairs. All texts and vectors are made up for the tests."""

import random

import numpy as np
import pytest

from dinerlake.llm import components, near_duplicates, vector_duplicates
from dinerlake.llm.near_duplicates import near_duplicate_groups
from dinerlake.llm.vector_duplicates import linked, near_duplicate_vectors
from dinerlake.llm.words import shingles


def _components(ids, links):
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


@pytest.mark.parametrize("few", [0, 30, 10_000])
def test_components(spark, monkeypatch, few):
    monkeypatch.setattr(components, "FEW_LINKS", few)
    rng = random.Random(few)
    links = [(n, n + 1) for n in range(200, 230)] + [(rng.randrange(150), rng.randrange(150)) for _ in range(90)] + [(7, 7), (5, None)]
    got = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    real = [(a, b) for a, b in links if b is not None and a != b]
    assert sorted(map(tuple, got)) == sorted(_components({i for link in real for i in link}, real).items())


def test_text_groups_equal_all_pairs(spark):
    rng = random.Random(3)
    words = [f"w{n}" for n in range(400)]
    rows = []
    for base in range(12):
        text = [rng.choice(words) for _ in range(rng.choice([3, 40, 300]))]
        for _ in range(6):
            copy = list(text)
            for _ in range(rng.randint(0, max(1, len(copy) // 40))):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((len(rows), " ".join(copy), "x"))
    rows += [(1000, None, "x"), (1001, "", "x"), (1002, " \t\n", "x"), (1003, rows[0][1].upper(), "x"), (0, rows[0][1], "x")]
    sets = {i: set(shingles(t).tolist()) for i, t, _ in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = _components(sets, links)
    # Columns that clash with names used inside are ignored.
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string, set_key string")).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), want[i], want[i] == i) for i in sets}


def test_large_group_of_edited_copies(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BUCKET_TEXTS", 100)
    rng = random.Random(8)
    text = [f"w{n}" for n in range(180)]
    rows = []
    for n in range(500):
        copy = list(text)
        for _ in range(rng.randint(1, 7)):
            copy[rng.randrange(len(copy))] = f"new{rng.randrange(1000)}"
        rows.append((n, " ".join(copy)))
    sets = {i: set(shingles(t).tolist()) for i, t in rows}
    want = _components(sets, [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])])
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == want


def test_text_groups_of_nothing(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_vector_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(8, 16))
    vectors = [(centres[n % 8] + 0.18 * rng.normal(size=16)).tolist() for n in range(80)]
    rows = list(enumerate(vectors)) + [(100, None), (101, [0.0] * 16), (102, [float("nan")] * 16), (103, [None] * 16), (104, [1.0, 2.0])]
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    near = units @ units.T >= 0.9
    np.fill_diagonal(near, False)
    want = _components([i for i, _ in rows], np.argwhere(near).tolist())
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {
        i: (int(near[i].sum()) if i < 80 else 0, want[i], want[i] == i) for i, _ in rows}


def test_bounds_settle_pairs_like_full_precision():
    rng = np.random.default_rng(6)
    units = rng.normal(size=(300, 24)) + 2
    units /= np.linalg.norm(units, axis=1)[:, None]
    assert (linked(units, units, 0.9) == (units @ units.T >= 0.9)).all()


def test_vector_tiles_meet_without_a_shuffle(spark, monkeypatch):
    stored, plans = vector_duplicates.cut_lineage, []
    monkeypatch.setattr(vector_duplicates, "TILE_ROWS", 10)
    monkeypatch.setattr(vector_duplicates, "cut_lineage", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or stored(df))
    rng = np.random.default_rng(7)
    rows = [(n, (1 + 0.1 * rng.normal(size=8)).tolist()) for n in range(60)]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {(r.n_links, r.component_id) for r in got} == {(59, 0)}
    assert "CartesianProduct" in plans[1] and "Exchange" not in plans[1]
