"""The corpus pipeline on small invented rows."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_keep_clean_documents(spark, tmp_path):
    rng = random.Random(0)

    def text(n=60):
        return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(6)) for _ in range(n))

    item, copied, clean = text(20), text(), text()
    rows = [
        (1, clean, "en", "s", 1), (2, copied, "en", "s", 1), (3, copied + " end", None, None, None), (4, None, "en", "s", 0),
        (5, "12 34", "en", "s", 5), (6, f"{text()} {item} {text()}", "en", "s", 1), (7, f"{text()} jo@corp.org", "de", "s", 1),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    df = df.selectExpr("*", "'kept' as component_id")
    df.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, left = df, []
    for _, function in corpus_pipeline.STAGES[:-1]:
        docs = function(spark, docs, str(tmp_path))
        assert docs.columns == df.columns
        left.append({r.doc_id: r.text for r in docs.collect()})
    assert [set(x) for x in left] == [{1, 2, 3, 6, 7}, {1, 2, 6, 7}, {1, 2, 7}, {1, 2, 7}]
    assert left[-1][1] == clean and left[-1][7].endswith(" <email>")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {1, 2, 7}


def test_documents_without_language_labels_stay(spark):
    rows = [(1, "Some words", None), (2, "12 34", None), (3, None, None), (4, "Encore des mots", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_languages(spark, df, "").collect()} == {1, 4}


def test_languages_are_chosen_and_handed_on(spark):
    """Two invented languages with letters of their own."""
    rng = random.Random(1)

    def text(letters, n=80):
        return " ".join("".join(rng.choice(letters) for _ in range(4)) for _ in range(n))

    rows = [(n, text("abcd"), "one") for n in range(5)] + [(10 + n, text("wxyz"), "two") for n in range(5)]
    rows += [(20, text("abcd"), None), (21, text("wxyz"), None), (22, text("klmn"), None), (23, "12 34", "one")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")

    def kept(**options):
        return {row.doc_id: row.lang for row in corpus_pipeline.keep_languages(spark, df, "", **options).collect()}

    everything = kept()
    assert set(everything) == {row[0] for row in rows} - {23}
    assert (everything[20], everything[21]) == ("one", "two")
    assert kept(languages=["one"], least_score=0.1) == {n: "one" for n in (0, 1, 2, 3, 4, 20)}


def test_copies_are_dropped_by_row(spark):
    a, b, c, d = (" ".join(f"{name}{k}" for k in range(30)) for name in "abcd")
    rows = [(5, a), (5, b), (1, a), (7, c), (7, c), (None, d), (None, d), (None, a)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = [tuple(r) for r in corpus_pipeline.drop_similar(spark, df, "").collect()]
    assert len(found) == 4 and set(found) == {(1, a), (5, b), (7, c), (None, d)}


def test_leaked_documents_without_number_are_dropped(spark, tmp_path):
    item, other = (" ".join(f"{name}{k}" for k in range(30)) for name in "ab")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"before {item} after"), (None, other), (1, other), (1, item), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [tuple(row) for row in corpus_pipeline.drop_leaks(spark, docs, str(tmp_path)).collect()]
    assert sorted(found, key=str) == [(1, other), (2, None), (None, other)]


def test_empty_tables(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    empty.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
