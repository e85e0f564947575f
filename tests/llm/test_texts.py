"""Language, personal data, chat formatting and packing on small invented rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rillet.llm import chat, language, packing, personal
from rillet.llm.jobs import TOKENIZER_FILE, held_out, tokenizer_text
from rillet.sources.tables import read_table


def test_languages_of_held_out_documents(spark, data_root):
    documents = read_table(spark, f"{data_root}/sf0.01", "documents")
    profiles = language.learn_profiles(documents.where(~held_out()))
    found = language.identify(documents.where(held_out()), profiles).where("lang is not null").collect()
    known = [r for r in found if r.lang_pred != "und"]
    assert np.mean([r.lang == r.lang_pred for r in known]) > 0.98
    assert all(0 <= r.score <= 1 for r in found)


def test_language_of_odd_texts(spark):
    rows = [(1, "der die das und", "de"), (2, "the and of that", "en"), (3, None, "en"), (4, "12 !?", None), (5, "", "de")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "'x' as score")
    profiles = language.learn_profiles(df)
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(df, profiles).collect()}
    assert [found[i][0] for i in range(1, 6)] == ["de", "en", "und", "und", "und"]
    assert found[3][1] == found[4][1] == 0
    assert language.learn_profiles(df.limit(0)) == {}
    assert language.nearest_profile("words", {}) == ("und", 0.0)
    assert language.identify(df.limit(0), profiles).count() == 0


def listed_by_pattern(text):
    """The patterns as plain regular expressions."""
    def digits(x):
        return re.sub(r"[^0-9]", "", x)

    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(x) <= 255 for x in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        if 14 <= len(digits(m[0])) <= 19 and personal.passes_luhn(digits(m[0])):
            found.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 10 <= len(digits(m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def test_patterns_equal_plain_expressions():
    rng = random.Random(3)
    # invented fragments, some of them spelled like personal data
    pieces = ["a.b", "@", "x-1.de", ".", "1", "25", "300", " ", "-", "+1", "(555)", "4111 1111 1111 1111", "é", "\n",
              "10.0.0.1", "378282246310005", "+44 20 7946 0958", "%"]
    for _ in range(4000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(12)))
        assert [tuple(s) for s in personal.pattern_spans(text)] == listed_by_pattern(text), text


def test_long_runs_take_linear_time():
    for text in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "+1 " * 100_000, "a@" * 150_000):
        personal.pattern_spans(text)


def test_model_adds_spans_beside_the_patterns(spark):
    # invented contacts
    texts = ["call (743) 555-3824 today", "mail jo at corp dot com", "on 2024-05-06 we sold 300 400", None, "",
             "x jo@corp.org y 10.1.2.3"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as base")
    found = {r.doc_id: r for r in personal.summarize(personal.find_personal_data(df)).collect()}
    assert found[0].spans == "phone:5:19" and found[1].spans == "email:5:23"
    assert found[2].spans == found[3].spans == found[4].spans == ""
    assert found[5].spans == "email:2:13,ip:16:24" and (found[5].n_email, found[5].n_ip, found[5].n_card) == (1, 1, 0)
    assert found[5].base_sha256 == hashlib.sha256(found[5].spans.encode()).hexdigest()
    masked = {r.doc_id: r.text for r in personal.mask_personal_data(df).collect()}
    assert masked[5] == "x <email> y <ip>" and masked[2] == texts[2] and masked[3] is None


def test_model_on_new_invented_examples():
    weights = personal.trained_weights()
    hits = found = wanted = 0
    for text, spans in personal.invented_examples(300, seed=77):
        base = personal.pattern_spans(text)
        got = {(s.start, s.end, s.order) for s in base + personal.model_spans(text, base, weights)}
        hits, found, wanted = hits + len(got & set(spans)), found + len(got), wanted + len(spans)
    assert hits / found > 0.9 and hits / wanted > 0.8


def test_formatted_conversations_read_back(spark):
    rng = random.Random(1)
    # invented turns, full of control strings
    pieces = [*chat.CONTROL, "<", "[", "\\", "|", "ok", "é", "𝄞", "\n", ""]
    rows = [
        (conv, turn, rng.choice(["user", "assistant", None, "<|text|>"]),
         None if rng.random() < 0.1 else "".join(rng.choice(pieces) for _ in range(rng.randrange(9))))
        for conv in range(40) for turn in range(rng.randrange(1, 6))
    ] + [(90, None, "user", "first"), (90, 0, "assistant", "a"), (90, 0, "assistant", "a")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as formatted")
    found = {r.conv_id: r for r in chat.digest_conversations(chat.format_conversations(df)).collect()}
    for conv in {r[0] for r in rows}:
        turns = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        trained = "".join(text for role, text in turns if role == "assistant")
        row = found[conv]
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())
    assert chat.format_conversations(df.limit(0)).count() == 0


def test_ordinary_prose_is_left_alone():
    """Sentences written for this test, with words and numbers that also occur in personal data."""
    sentences = [
        "Please look at the dot on the screen.", "She arrived at noon dot was how the telegram went.",
        "Your order number 2024 0815 1234 has been shipped.", "Stand at the line, not at the dot above it.",
        "Look at figure 3 dot 2 for details.", "The item at place 12 dot matters most.", "We met at ten and left at two.",
        "The serial number is 5521 8890 1237.", "Part number 100-200-3000 is sold out.", "At the dot com peak, shares fell.",
        "It costs 1 200 300 dollars at most.", "From 1914 to 1918 and from 1939 to 1945.", "Meet me at 10.30 on 2024-08-15.",
        "Chapter 4 begins at page 120 and ends at page 260.", "The dot at the end is called a full stop.",
        "Rows 1000 2000 3000 4000 were left at the dot mark.", "The polka dot dress hangs at the back.",
    ]
    weights = personal.trained_weights()
    found = {text: personal.model_spans(text, personal.pattern_spans(text), weights) for text in sentences}
    assert {text: spans for text, spans in found.items() if spans} == {}
    for text in ("write jo at corp dot org now", "mail ann(at)corp(dot)museum", "phone number 212 555 0148 please"):
        assert personal.model_spans(text, personal.pattern_spans(text), weights)


def test_first_fit_decreasing_equals_a_plain_search():
    rng = np.random.default_rng(2)
    for n in (0, 1, 2, 7, 200):
        sizes = rng.integers(1, 100, n)
        bins, room = [], []
        for item in np.argsort(-sizes, kind="stable").tolist():
            at = next((k for k, r in enumerate(room) if r >= sizes[item]), len(bins))
            if at == len(bins):
                bins.append([])
                room.append(100)
            bins[at].append(item)
            room[at] -= sizes[item]
        assert packing.first_fit_decreasing(sizes, 100) == bins


def test_small_word_cache_gives_the_same_tokens():
    tokenizer = Tokenizer.from_str(tokenizer_text())
    cache = packing.WordCache(tokenizer, most_words=4)
    texts = [f"often seen word{n % 7} and new{n}, often." for n in range(40)]
    for text in texts:
        (ids,) = packing.encode_texts(packing.split_marks(pa.array([text])), cache, 2).to_pylist()
        assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
    assert len(cache.places) < 20


def test_marks_at_the_ends_of_texts_keep_their_tokens():
    tokenizer = Tokenizer.from_str(tokenizer_text())
    texts = ["", ".", "a.", "a. b", " b", "é. x", "×. x", "a,\nb", "ab, ", "Éa. É, z", "汉. 汉, x", "1. 2, 3", "ab. ", ". a", "ﬁ, x"]
    found = packing.encode_texts(packing.split_marks(pa.array(texts)), packing.WordCache(tokenizer), 2).to_pylist()
    for text, ids in zip(texts, found, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("group", [3, 2000])
def test_packed_sequences_hold_every_token_once(spark, group):
    rng = random.Random(5)
    words = ["It's", "Straße", "x2y", "<|endoftext|>", "é", "ΑΣ", "....", " ", "a b", "\x1c", "ok", "\x85"]
    texts = [None, "", " \n"] + [" ".join(rng.choice(words) for _ in range(rng.choice([1, 40, 3000]))) for _ in range(30)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as ids")
    tokens = packing.tokenize_documents(df, tokenizer_text(), 2)
    pieces = packing.pack_documents(tokens, len(texts), group_documents=group).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    for doc, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = sorted((p for p in pieces if p.doc_id == doc), key=lambda p: p.start)
        assert b"".join(bytes(p.ids) for p in own) == ids.tobytes() and {p.doc_tokens for p in own} == {len(ids)}
        assert all(zlib.crc32(ids[p.start : p.start + p.length].tobytes()) == zlib.crc32(bytes(p.ids)) for p in own)
    padding = 0
    for sequence in {p.sequence_id for p in pieces}:
        at = 0
        for p in sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= packing.SEQUENCE_TOKENS
        padding += 0 if at & (at - 1) == 0 else packing.SEQUENCE_TOKENS - at
    assert padding <= 0.03 * sum(p.length for p in pieces)
    assert packing.pack_documents(tokens.limit(0), 0).count() == 0
