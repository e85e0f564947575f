"""Repeated passages against a search for every string."""

from __future__ import annotations

import random

import numpy as np

from rillet.llm import blocks, passages


def brute_force(texts, length=passages.PASSAGE_BYTES):
    """Removed bytes of each text as a boolean array; texts in order of their numbers."""
    seen, gone = set(), {}
    for doc, text in sorted(texts, key=lambda row: row[0]):
        data = (text or "").encode()
        mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            string = data[start : start + length]
            if string in seen:
                mask[start : start + length] = True
            seen.add(string)
        gone[doc] = mask
    return gone


def test_removed_bytes_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(blocks.deal_in_blocks, "__defaults__", (5, 4000))
    rng = random.Random(6)
    # invented texts with shared, edited and periodic passages
    def text(n):
        return "".join(rng.choice("abc é") for _ in range(n))

    shared = [text(n) for n in (99, 100, 101, 130, 400, 900)]
    texts = [None, "", "short", "a" * 700, "ab" * 300, "x" + "a" * 300, shared[4], shared[4]]
    for _ in range(60):
        made = "".join(text(rng.randrange(60)) + rng.choice(shared)[rng.randrange(30) :] for _ in range(rng.randrange(1, 6)))
        texts.append(made[: rng.randrange(1, len(made) + 1)])
    rng.shuffle(texts)
    rows = [(3 * k, value) for k, value in enumerate(texts)]
    expected = brute_force(rows)
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as start")
    found = passages.remove_repeated_passages(df).collect()
    assert len(found) == len(rows)
    for row in found:
        data, mask = (dict(rows)[row.doc_id] or "").encode(), expected[row.doc_id]
        got = np.zeros(len(data), bool)
        for span in row.removed:
            got[span.start : span.end] = True
        assert (got == mask).all(), row.doc_id
        assert bytes(row.kept) == bytes(np.frombuffer(data, np.uint8)[~mask])


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    assert passages.remove_repeated_passages(spark.createDataFrame([], schema)).count() == 0
    long = "".join(map(str, range(100)))
    rows = [(None, long), (4, long), (4, long), (5, None)]
    found = passages.remove_repeated_passages(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, len(r.kept)) for r in found) == [(0, len(long)), (4, 0), (4, 0), (5, 0)]


def test_suffix_ranks_order_like_the_strings():
    data = np.frombuffer(b"abracadabra" * 40 + b"zz" * 60, np.uint8)
    ranks = passages.suffix_ranks(data, 100)
    strings = [data[k : k + 100].tobytes() for k in range(len(data) - 99)]
    order = sorted(set(strings))
    place = {string: k for k, string in enumerate(order)}
    assert (np.argsort(ranks[: len(strings)], kind="stable") == np.argsort([place[s] for s in strings], kind="stable")).all()


def test_texts_longer_than_a_part():
    """Equal texts have the same stretches but for those cut at the ends of parts."""
    rng = np.random.default_rng(1)
    data = rng.integers(97, 123, passages.PART_BYTES + 5000).astype(np.uint8)
    first, second = passages.stretches(data), passages.stretches(np.concatenate((data[:50], data)))
    assert first[3].sum() == len(data) - passages.PASSAGE_BYTES + 1
    known = set(zip(*first[:2].tolist(), strict=True))
    assert sum(pair not in known for pair in zip(*second[:2].tolist(), strict=True)) < 8
