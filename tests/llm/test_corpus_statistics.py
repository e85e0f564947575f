"""Source divergence, language-model scores and filter interactions against plain Python versions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rillet.llm import divergence, filter_audit, katz

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
DOCUMENTS = "doc_id long, text string, lang string, source string, n_tokens string"


@pytest.fixture(scope="module")
def documents():
    """Invented texts of few words, with odd rows among them."""
    lot = random.Random(5)
    words = ["the", "of", "Éa", "ÉA", "x1y", "naïve", "汉", "Zed", "$5", "a&b"] + [f"w{chr(97 + i)}" for i in range(26)]
    rows = [
        (i, " ".join(words[min(int(lot.expovariate(0.12)), len(words) - 1)] for _ in range(lot.randrange(1, 60))),
         lot.choice(["en", "fr"]), lot.choice(["a", "b", "c", None]))
        for i in range(120)
    ]
    rows += [(200 + i, rows[3][1], "en", "a") for i in range(15)]
    rows += [
        (300, None, "en", "only empty"), (301, "", None, None), (302, " \t\n ", "en", "b"), (None, "the of the", "en", "a"),
        (None, rows[3][1], "fr", "b"), (4, rows[4][1], "en", "c"), (303, "THE " * 5000, "fr", "c"), (304, "unseen " * 3, "de", "a"),
        (305, "a b\x1cc\x00d", "de", "b"),
    ]
    return [(*row, "extra") for row in rows]


def _divergence(rows, least, top):
    groups, in_documents = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        terms = TERM.findall((text or "").translate(LOWER))
        groups[lang or "", source or ""].update(terms)
        in_documents[lang or ""].update(set(terms))
    found = set()
    for lang, many in in_documents.items():
        kept = [term for term, n in many.items() if n >= least]

        def shares(counts, kept=kept):
            total = sum(counts[term] for term in kept) + 2 * len(kept)
            return {term: 1 + 10**9 * (counts[term] + 2) // total for term in kept}

        def distance(p, q):
            return (p - q) ** 2 // (p + q)

        own = {source: counts for (of, source), counts in groups.items() if of == lang}
        share, whole = {source: shares(counts) for source, counts in own.items()}, shares(sum(own.values(), Counter()))
        for source, p in share.items():
            pairs = [(-sum(distance(p[t], q[t]) for t in kept), other.encode()) for other, q in share.items() if other != source]
            terms = [(-distance(p[t], whole[t]), t.encode()) for t in kept if own[source][t] and p[t] > whole[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found |= {(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(ranked)}
    return found


def test_divergence_equals_plain_version(spark, documents):
    rows = spark.createDataFrame(documents, DOCUMENTS).repartition(5)
    for least, top in ((10, 10), (2, 3), (1000, 10)):
        found = divergence.audit_sources(rows, least, top).collect()
        assert len(found) == len(set(found))
        assert {tuple(row) for row in found} == _divergence(documents, least, top)
    assert divergence.audit_sources(rows.where("false")).count() == 0


def test_shares_of_very_large_counts_are_exact(spark):
    n, total, terms = 8 * 10**17, 9 * 10**17 + 7, 12345
    share = spark.range(1).select(divergence._share(F.lit(n), F.lit(total), F.lit(terms))).first()[0]
    assert share == 1 + 10**9 * (n + 2) // (total + 2 * terms)


def _tokens(text):
    return [word.decode() for word in (text or "").translate(LOWER).encode().split()] + [katz.END]


def _probabilities(counts, factors, total):
    """Discounted probabilities and what is left for unseen words."""
    kept = {word: n * factors.get(n, 1) for word, n in counts.items()}
    freed = sum(n - kept[word] for word, n in counts.items() if factors.get(n, 1) != 1)
    total += not freed
    return {word: n / total for word, n in kept.items()}, (freed or 1) / total


def _factors(counts):
    many, factors = Counter(counts), {}
    for r in range(1, 6):
        try:
            tail = 6 * many[6] / many[1]
            factor = ((r + 1) * many[r + 1] / (r * many[r]) - tail) / (1 - tail)
        except ZeroDivisionError:
            factor = 1
        factors[r] = factor if 0 < factor < 1 else 1
    return factors


def _katz(rows, learn):
    single, pairs = Counter(), defaultdict(Counter)
    for row in filter(learn, rows):
        words = _tokens(row[1])
        single.update(words)
        for before, word in zip([katz.END, *words], words):
            pairs[before][word] += 1
    total = sum(single.values())
    alone, unknown = _probabilities(single, _factors(single.values()), total) if total else ({}, 1.0)
    factors = _factors([n for counts in pairs.values() for n in counts.values()])
    after = {}
    for before, counts in pairs.items():
        seen, left = _probabilities(counts, factors, sum(counts.values()))
        weight = left / (1 - sum(alone[word] for word in seen))
        after[before] = seen, weight
        unseen = unknown + sum(p for word, p in alone.items() if word not in seen)
        assert sum(seen.values()) + weight * unseen == pytest.approx(1)
    found = []
    for row in rows:
        words, score = _tokens(row[1]), 0.0
        for before, word in zip([katz.END, *words], words):
            seen, weight = after.get(before, ({}, 1.0))
            score += math.log10(seen.get(word) or weight * alone.get(word, unknown))
        base = sum(math.log10((single[word] + 1) / (total + len(single) + 1)) for word in words)
        found.append((row[0], bool(learn(row)), len(words), sum(word in single for word in words), total, base, score))
    return found


@pytest.mark.parametrize(("condition", "learn"), [
    ("doc_id % 7 != 2", lambda row: row[0] is not None and row[0] % 7 != 2),
    ("true", lambda row: True),
    ("false", lambda row: False),
])
def test_scores_equal_plain_version(spark, documents, monkeypatch, condition, learn):
    # small parts, so that the model has several and frequent words' pairs are spread over them
    monkeypatch.setattr(katz, "PART_TOKENS", 3000)
    monkeypatch.setattr(katz, "PIECE_TOKENS", 200)
    rows = spark.createDataFrame(documents, DOCUMENTS).repartition(3)
    found = katz.score_texts(rows, F.expr(condition)).collect()
    key = lambda row: (row[0] is None, row[0] or 0, row[2], row[5])
    for row, expected in zip(sorted(found, key=key), sorted(_katz(documents, learn), key=key), strict=True):
        assert tuple(row)[:5] == expected[:5]
        assert tuple(row)[5:] == pytest.approx(expected[5:], rel=1e-9)


def test_scores_of_no_documents(spark):
    assert katz.score_texts(spark.createDataFrame([], DOCUMENTS), F.lit(True)).count() == 0


def test_packed_numbers_come_back():
    for values in ([], [0], [0, 255, 256, 2**40, 7]):
        assert katz.unpack(katz.pack(np.array(values, np.int64))).tolist() == values


def _audit(rows, labels):
    first = {}
    for doc_id, text, *_ in rows:
        order = (doc_id is None, doc_id or 0)
        first[text or ""] = min(first.get(text or "", order), order)
    checked = []
    for doc_id, text, _, source, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": first[text] < (doc_id is None, doc_id or 0),
        }
        checked.append((source or "", {f for f, failed in fails.items() if failed}, labels.get(doc_id, (0, 0))))
    found, total = {}, Counter()
    for part in {part for part, *_ in checked}:
        own = [row[1:] for row in checked if row[0] == part]
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [row for row in left if name in row[0]]
                left = [row for row in left if name not in row[0]]
                failing = sum(name in fails for fails, _ in own)
                found[part, "".join(order), step] = (
                    len(left), len(gone), failing - len(gone), sum(fails == {name} for fails, _ in own),
                    sum(label[0] == 1 for _, label in gone), sum(label[1] == 1 for _, label in gone),
                )
                total[part, name] += len(gone)
    return {key: (*row, total[key[0], key[1][key[2] - 1]]) for key, row in found.items()}


def test_filter_audit_equals_plain_version(spark, documents):
    labels = {i: (i % 2, int(i % 5 == 0)) for i in range(0, 310, 3)}
    judged = spark.createDataFrame([(i, *label) for i, label in labels.items()], "doc_id long, quality int, toxic int")
    rows = spark.createDataFrame(documents, DOCUMENTS).repartition(3)
    found = filter_audit.audit_quality_filters(rows, judged).collect()
    assert {tuple(row)[:3]: tuple(row)[3:] for row in found} == _audit(documents, labels)
    assert len(found) == 120 * 5 * len({row["part"] for row in found})
    assert filter_audit.audit_quality_filters(rows.where("false"), judged).count() == 0


def test_paths_through_every_state_add_up():
    for n in range(1, 7):
        reach, leave = filter_audit.count_paths(n)
        for size in range(n + 1):
            states = [s for s in range(1 << n) if s.bit_count() == size]
            assert sum(reach[s] * leave[s] for s in states) == math.factorial(n)
