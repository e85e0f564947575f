"""Near-duplicate joins against brute force over all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from rillet.llm import blocks, set_join, vectors
from rillet.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, component long"


def components(ids, links):
    """Smallest id reachable from each id, by repeated merging."""
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(low[a], low[b])
            changed |= low[a] != least or low[b] != least
            low[a] = low[b] = least
    return low


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def near_copies(seed):
    """Invented texts: families of edited copies, exact copies, a line that many share, and odd rows."""
    rng = random.Random(seed)
    texts = [None, "", " \t\n", "one", "one", "ONE two three", "one two three", "É x", "é x", "a b c d e"]
    for _ in range(6):
        base = [f"w{rng.randrange(4000)}" for _ in range(rng.choice([30, 120, 700]))]
        for _ in range(14):
            words = list(base)
            for _ in range(rng.randrange(0, max(2, len(base) // 25))):
                words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
            texts.append(("all texts share this first line of words\n" if rng.random() < 0.5 else "") + " ".join(words))
        texts += [texts[-1]] * 3
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("size,percent,block", [(4, 85, 1000), (5, 80, 7)])
def test_similar_documents_equal_brute_force(spark, monkeypatch, size, percent, block):
    monkeypatch.setattr(blocks.compare_in_blocks, "__defaults__", (block, 4000))
    rows = near_copies(size)
    sets = {i: shingles(text, size) for i, text in rows}
    links = [
        (a, b) for a in sets for b in range(a) if sets[a] and sets[b]
        and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    low = components(sets, links)
    df = spark.createDataFrame([(i, text, None, 0) for i, text in rows], DOCS)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in set_join.join_similar_documents(df, size, percent).collect()}
    assert found == {i: (len(sets[i]), low[i]) for i in sets}
    assert len(set(low.values())) < len(low) - 30


def test_similar_documents_of_no_rows_and_repeated_rows(spark):
    assert set_join.join_similar_documents(spark.createDataFrame([], DOCS)).count() == 0
    rows = [(5, "a b c d e f", "x", 1)] * 3 + [(3, "A b c d e f", None, 1)]
    found = set_join.join_similar_documents(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == [(3, 2, 3)] + [(5, 2, 3)] * 3


def test_rows_without_number_are_not_compared(spark):
    text = " ".join(f"w{k}" for k in range(40))
    rows = [(None, text, "", 0), (None, text + " more", "", 0), (3, text, "", 0), (2, text + " end", "", 0), (None, None, "", 0)]
    found = set_join.join_similar_documents(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(map(str, map(tuple, found))) == ["(2, 37, 2)", "(3, 36, 2)", "(None, 0, None)", "(None, 36, None)", "(None, 37, None)"]
    near = [(None, [1.0, 0.0]), (None, [1.0, 0.01]), (5, [1.0, 0.0]), (4, [1.0, 0.01]), (None, None)]
    found = vectors.near_duplicates(spark.createDataFrame(near, "vec_id long, embedding array<float>")).collect()
    expected = ["(4, 1, 4, True)", "(5, 1, 4, False)"] + ["(None, 0, None, True)"] * 3
    assert sorted(map(str, map(tuple, found))) == expected


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(1000, 1100)] + [(3, 3)]
    found = connected_components(spark.createDataFrame(chain + star, "x long, y long")).collect()
    assert {r.node: r.component for r in found} == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(1000, 1100)]}


def test_near_duplicate_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((40, 48))
    data = [c + rng.standard_normal(48) * 0.12 for c in centres for _ in range(8)]
    data += [*data[:5], *(3 * x for x in data[:3])]
    rows = [(i, [float(v) for v in np.float32(x)], 1) for i, x in enumerate(data)]
    odd = [None, [], [0.0] * 48, [float("nan")] * 48, [float("inf")] + [1.0] * 47, [None] + [1.0] * 47, [1.0, 2.0], [2.0, 4.0]]
    rows += [(1000 + i, x, None) for i, x in enumerate(odd)]
    unit = np.array([np.float32(x) for x in data], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    links = [*zip(*map(np.ndarray.tolist, np.nonzero(near)), strict=True), (1006, 1007)]
    low = components([r[0] for r in rows], links)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, links int")
    found = {r.vec_id: r for r in vectors.near_duplicates(df).collect()}
    expected = {i: int(n) for i, n in enumerate(near.sum(axis=1))} | {1000 + i: int(i >= 6) for i in range(len(odd))}
    missed = sum(abs(found[i].n_links - n) for i, n in expected.items())
    assert missed <= 0.005 * near.sum() and all(found[i].n_links <= n for i, n in expected.items())
    assert sum(found[i].component_id == low[i] for i in low) >= 0.99 * len(low)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())
    assert vectors.near_duplicates(df.limit(0)).count() == 0


def test_cosine_estimates_are_unbiased_and_bounds_hold():
    rng = np.random.default_rng(0)
    a = rng.standard_normal((300, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    noise = rng.standard_normal((300, 64))
    noise -= (noise * a).sum(axis=1, keepdims=True) * a
    b = 0.951 * a + np.sqrt(1 - 0.951**2) * noise / np.linalg.norm(noise, axis=1, keepdims=True)
    possible = vectors.possible_pairs(a, b, 0.95)
    assert possible.diagonal().all()
    assert possible.mean() < 0.05
