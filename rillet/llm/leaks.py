"""Finding benchmark items inside documents.

A document can hold an item only where it shares a word shingle with it, and it
shows one even if only every few shingles are looked up.  In documents that do,
around each shared shingle a window of the item's size is laid so that the shingle has
the same place in both.  Windows and items get 64-bit SimHash fingerprints, and
pairs within a Hamming radius are found through an index: the fingerprint is cut
into blocks, and two fingerprints within the radius differ by at most
``RADIUS // BLOCKS`` bits in at least one of them.  For the pairs found the exact
similarity of the weighted shingles decides.

Everything is DataFrame and SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.tables import staged_side
from rillet.session import stage

SHINGLE_WORDS = 5
#: Fingerprints of texts with a similarity of 0.8 differ by 10 of 64 bits on average and hardly ever by more than 19.
RADIUS = 19
BLOCKS = 10


def words_of(text: Column) -> Column:
    """Lower-cased runs of letters and digits; null texts have none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def shingles_of(words: Column, stride: int = 1, size: int = SHINGLE_WORDS) -> Column:
    """Hashes of the runs of ``size`` words from every ``stride``-th word on.

    Fewer words are one run, no words none.
    """
    runs = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(1)), F.lit(stride)),
        lambda start: F.xxhash64(F.slice(words, start, size)),
    )
    return F.when(F.size(words) > 0, runs).otherwise(F.array().cast("array<bigint>"))


def fingerprint(shingles: str) -> Column:
    """SimHash of a column of shingle hashes: bit ``b`` is set where more than half of the hashes have it set."""
    ones = f"aggregate({shingles}, 0, (n, h) -> n + cast(shiftright(h, b) & 1 as int))"
    return F.expr(
        f"aggregate(sequence(0, 63), 0L, (bits, b) -> bits | if(2 * {ones} > size({shingles}), shiftleft(1L, b), 0L))"
    )


def _block_values(bits: str, flips: bool) -> Column:
    """The blocks of a fingerprint as (number, value) rows, with all values one bit away if ``flips``."""
    edges = [round(64 * k / BLOCKS) for k in range(BLOCKS + 1)]
    values = []
    for number, (low, high) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        value = F.shiftrightunsigned(bits, low).bitwiseAND(F.lit((1 << (high - low)) - 1))
        near = [value.bitwiseXOR(F.lit(1 << bit)) for bit in range(high - low)] if flips else []
        values += [F.struct(F.lit(number).alias("block"), x.alias("value")) for x in (value, *near)]
    return F.inline(F.array(*values))


def weighted_similarity(a: str, b: str) -> Column:
    """Shared over total weight of two shingle columns; a shingle weighs as often as it occurs."""
    shared = (
        f"aggregate(array_intersect({a}, {b}), 0, (n, x) -> "
        f"n + least(size(filter({a}, y -> y = x)), size(filter({b}, y -> y = x))))"
    )
    return F.expr(f"{shared} / (size({a}) + size({b}) - {shared})")


def lossless_stride(least_words: int, similarity: float) -> int:
    """The widest stride at which every window similar to an item still shows a shared shingle.

    A window and an item of ``n`` shingles each share at least
    ``2 * similarity / (1 + similarity) * n`` of them.  So if a stride meets more
    shingles of the window than can differ, it meets a shared one.  Items have at
    least ``least_words`` words.
    """
    differ = 1 - 2 * similarity / (1 + similarity)
    least = max(1, least_words - SHINGLE_WORDS + 1)
    fits = (s for s in range(8, 1, -1) if all(n // s > int(differ * n + 1e-9) for n in range(least, least + 200)))
    return next(fits, 1)


def find_leaks(documents: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id``, ``item_id``, ``first_word``, ``n_words`` and ``similarity`` of each item found in a document.

    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``.  If an item is found at several places, the most similar and then
    the first one is given.  Null and wordless texts match nothing; an item with
    fewer words than a shingle matches a document of just these words.  Documents
    without ``doc_id`` are not searched.
    """
    items = staged_side(
        benchmark.select("item_id", words_of(F.col("text")).alias("words"))
        .where(F.size("words") > 0)
        .select("item_id", F.size("words").alias("n_words"), shingles_of(F.col("words")).alias("item_shingles"))
        .withColumn("item_bits", fingerprint("item_shingles")),
        "benchmark-items",
    )
    places = staged_side(
        items.select("n_words", F.posexplode("item_shingles").alias("place", "shingle")).distinct(), "benchmark-shingles"
    )
    least = items.where(F.col("n_words") >= SHINGLE_WORDS).agg(F.min("n_words")).first()[0] or SHINGLE_WORDS
    # the words are a column of their own, so that they are split once per text and not once per shingle
    sampled = documents.select("doc_id", words_of(F.col("text")).alias("words")).select(
        "doc_id", F.explode(shingles_of(F.col("words"), lossless_stride(least, similarity))).alias("shingle")
    )
    touched = staged_side(sampled.join(places, "shingle", "left_semi").select("doc_id").distinct(), "touched-documents")
    worded = stage(
        documents.select("doc_id", "text").join(touched, "doc_id").select("doc_id", words_of(F.col("text")).alias("words")),
        "touched-texts",
    )
    shared = worded.select("doc_id", F.posexplode(shingles_of(F.col("words"))).alias("at", "shingle")).join(places, "shingle")
    start = F.greatest(F.col("at") - F.col("place"), F.lit(0))
    spots = staged_side(
        shared.groupBy("doc_id").agg(F.collect_set(F.struct(start.alias("first_word"), "n_words")).alias("spots")),
        "shared-shingles",
    )
    windows = (
        worded.join(spots, "doc_id")
        .select("doc_id", "words", F.explode("spots").alias("spot"))
        .select("doc_id", "spot.*", F.slice("words", F.col("spot.first_word") + 1, F.col("spot.n_words")).alias("window"))
        .select("doc_id", "first_word", "n_words", shingles_of(F.col("window")).alias("shingles"))
        .withColumn("bits", fingerprint("shingles"))
    )
    entries = windows.select("*", _block_values("bits", flips=False))
    index = items.select("*", _block_values("item_bits", flips=True))
    near = entries.join(index, ["n_words", "block", "value"]).where(
        F.bit_count(F.col("bits").bitwiseXOR(F.col("item_bits"))) <= RADIUS
    )
    pairs = near.dropDuplicates(["doc_id", "first_word", "item_id"])
    found = pairs.withColumn("similarity", weighted_similarity("shingles", "item_shingles")).where(
        F.col("similarity") >= similarity
    )
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("back"), "n_words")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", (-F.col("best.back")).alias("first_word"), "best.n_words", "best.similarity"
    )
