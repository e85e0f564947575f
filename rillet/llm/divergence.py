"""How the sources of a language differ in the words they use.

Every group, the documents of one language and source, gives each common word a
share in billionths, computed with whole numbers only.  Two groups are compared
by summing a distance of their shares over the whole vocabulary.

Most words are rare, so the vocabulary is put in an order in which equal shares
lie side by side.  A group is then a column of few runs.  Between the run
boundaries of two columns both shares are constant, so their distance is
computed once and multiplied by the number of words there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.words import count_sorted, number_words, text_pieces
from rillet.session import stage

#: A-Z become a-z; all other ASCII characters but a-z separate words.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))
COUNTS = "lang string, source string, term string, n long, docs long"
DISTANCES = "lang string, a int, b int, value long"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_pieces(batches):
        numbers, sizes, words = number_words(batch.column("text"), LETTERS)
        langs, sources = (batch.column(name).dictionary_encode() for name in ("lang", "source"))
        group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
        in_texts, n = count_sorted(np.repeat(np.arange(len(sizes)), sizes) * len(words) + numbers)
        text, number = np.divmod(in_texts, len(words))
        keys = group[text] * len(words) + number
        order = np.argsort(keys, kind="stable")
        found, docs = count_sorted(keys)
        group, number = np.divmod(found, len(words))
        first = np.cumsum(docs) - docs
        yield pa.record_batch({
            "lang": langs.dictionary.take(pa.array(group // len(sources.dictionary))),
            "source": sources.dictionary.take(pa.array(group % len(sources.dictionary))),
            "term": words.take(pa.array(number)).cast(pa.string()),
            "n": pa.array(np.add.reduceat(n[order], first) if len(first) else first, pa.int64()),
            "docs": pa.array(docs, pa.int64()),
        })


def common_terms(documents: DataFrame, least_documents: int) -> DataFrame:
    """``lang, source, term, n, total`` of the terms in at least so many documents of a language.

    ``n`` counts the term in the source, ``total`` in the whole language.
    """
    # Dealt out once by term: the join and both aggregations need no further shuffle.
    counts = documents.select("lang", "source", "text").mapInArrow(_count_terms, COUNTS).repartition("lang", "term")
    common = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("total"))
    common = common.where(F.col("docs") >= least_documents).drop("docs")
    return counts.join(common.hint("shuffle_hash"), ["lang", "term"]).groupBy("lang", "term", "source", "total").agg(
        F.sum("n").alias("n")
    )


def _share(n: Column | str, all_n: Column | str, n_terms: Column | str) -> Column:
    """One more than the billionths that ``n + 2`` is of all counts, each raised by 2."""
    n, all_n, n_terms = (F.coalesce(x, F.lit(0)).cast("long") for x in (n, all_n, n_terms))
    whole, billion = all_n + 2 * n_terms, F.lit(1_000_000_000)
    # decimals only where the product needs more than 64 bits
    wide = F.call_function("div", (n + 2).cast("decimal(20,0)") * billion.cast("decimal(10,0)"), whole.cast("decimal(20,0)"))
    return F.when(n < 9_000_000_000, F.call_function("div", (n + 2) * billion, whole)).otherwise(wide) + 1


def _distance(p: Column | str, q: Column | str) -> Column:
    p, q = (F.col(x) if isinstance(x, str) else x for x in (p, q))
    return F.call_function("div", (p - q) * (p - q), p + q)


def _add_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each pair of groups, the distance summed over the words of a batch."""
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            rows = batch.filter(pa.array(langs.indices.to_numpy() == code))
            ends = np.concatenate(([0], np.cumsum(rows.column("width").to_numpy())))
            shares = rows.column("shares")
            row = np.repeat(np.arange(len(rows)), np.diff(shares.offsets.to_numpy()))
            entries = shares.flatten()
            unseen = np.array(rows.column("unseen")[0].as_py(), np.int64)
            columns = np.repeat(unseen[:, None], len(rows), 1)
            columns[entries.field("place").to_numpy(), row] = entries.field("p").to_numpy()
            starts = [np.flatnonzero(np.diff(column, prepend=-1)) for column in columns]
            found = []
            for a in range(len(columns)):
                for b in range(a + 1, len(columns)):
                    cuts = np.sort(np.concatenate((starts[a], starts[b])))
                    p, q = columns[a, cuts], columns[b, cuts]
                    length = np.diff(ends[np.append(cuts, len(rows))])
                    found.append((a, b, int(((p - q) ** 2 // (p + q) * length).sum())))
            if found:
                a, b, value = zip(*found, strict=True)
                yield pa.record_batch({
                    "lang": pa.array([lang] * len(found), pa.string()), "a": pa.array(a, pa.int32()),
                    "b": pa.array(b, pa.int32()), "value": pa.array(value, pa.int64()),
                })


def _pair_distances(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, a, b, value`` for each two groups' places, where the language has common terms."""
    columns = entries.groupBy("lang", "term").agg(F.array_sort(F.collect_list(F.struct("place", "p"))).alias("shares"))
    alike = columns.groupBy("lang", "shares").agg(F.count(F.lit(1)).alias("width"))
    ordered = alike.repartitionByRange("lang", "shares").sortWithinPartitions("lang", "shares")
    unseen = groups.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "p_unseen"))).alias("unseen"))
    unseen = unseen.select("lang", F.col("unseen.p_unseen").alias("unseen"))
    return ordered.join(unseen, "lang").mapInArrow(_add_distances, DISTANCES).groupBy("lang", "a", "b").agg(
        F.sum("value").alias("value")
    )


def audit_sources(documents: DataFrame, least_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """Distances between a language's sources, and the terms that set each source apart.

    Output: ``lang, source, part, item, value, rank``.  In part ``pair`` the item
    is another source of the language and the value their distance; in part
    ``term`` it is one of the ``top_terms`` terms that the source uses more than
    its language does, by distance.  Ranks go from 1 per group and part, largest
    value first, equal ones by item.

    Null language, source or text counts as empty.  A group without common terms
    still has its pairs; a language without any has distances of 0.
    """
    rows = documents.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = stage(common_terms(rows, least_documents), "common-terms")
    in_lang = counts.groupBy("lang").agg(F.count_distinct("term").alias("n_terms"), F.sum("n").alias("lang_n"))
    in_group = counts.groupBy("lang", "source").agg(F.sum("n").alias("group_n"))
    groups = rows.select("lang", "source").distinct().join(in_lang, "lang", "left").join(in_group, ["lang", "source"], "left")
    groups = stage(groups.withColumns({
        "place": F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1,
        "p_unseen": F.when(F.col("n_terms") > 0, _share(F.lit(0), "group_n", "n_terms")),
    }), "source-groups")

    entries = counts.join(groups, ["lang", "source"]).withColumn("p", _share("n", "group_n", "n_terms"))
    by_rank = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    more = entries.withColumn("q", _share("total", "lang_n", "n_terms")).where("p > q")
    special = more.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _distance("p", "q").alias("value"))
    special = special.withColumn("rank", F.row_number().over(by_rank)).where(F.col("rank") <= top_terms)

    one, other = (groups.select("lang", F.col("source").alias(name), F.col("place").alias(f"{name}_place")) for name in ("source", "item"))
    pairs = one.join(other, "lang").where("source_place != item_place").withColumns({
        "a": F.least("source_place", "item_place"), "b": F.greatest("source_place", "item_place")
    })
    pairs = pairs.join(_pair_distances(entries, groups.where("n_terms > 0")), ["lang", "a", "b"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0).cast("long")).alias("value")
    )
    return pairs.withColumn("rank", F.row_number().over(by_rank)).unionByName(special)
