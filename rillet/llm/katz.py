"""How probable texts are, by a language model of word pairs that backs off to single words.

Counts of up to five are discounted by Good-Turing estimates.  What that frees
after a word is shared out among the words never seen after it, in proportion
to how frequent they are on their own; the weight that does this is exact, so
after every word the probabilities of all words, unknown ones taken as one, add
up to 1.  After a word whose followers are all too frequent to be discounted,
one more observation stands for the unseen ones.

Words are numbered by falling frequency.  A number then tells how often the word
occurs: words of equal count are neighbours, and there are at most as many
different counts as the square root of twice the number of words in the corpus.
That short list is all that every task gets.  Pair counts and backoff weights
are tables in parts.  The pairs of a text go to the parts that know them, where
their logarithms are summed.  A frequent word's pairs are spread over several parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.words import count_sorted, number_words, text_pieces
from rillet.session import run_dir, stage

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: The word that ends each text, and comes before each text's first word.
END = ""
#: Counts above this are trusted as they are.
MOST_DISCOUNTED = 5
BLOCK_BYTES = 8 << 20
#: Pairs in a part of the model, and pairs of one first word that stay together.
PART_TOKENS, PIECE_TOKENS = 2_000_000, 500_000

BLOCK = "block long, doc_ids array<long>, learn array<boolean>, sizes binary, tokens binary"
PAIRS = "part long, firsts binary, seconds binary, n binary"
ASKED = "part long, block long, firsts binary, seconds binary, texts binary"
ANSWERS = "of_block long, texts binary, scores binary"
TEXTS = "doc_id long, learned boolean, n_tokens long, n_known long, base_score double, score double"


def pack(values: np.ndarray) -> bytes:
    """Whole numbers from 0, compressed: first the lowest byte of each, then the next."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = np.ascontiguousarray(values, "<i8").view(np.uint8).reshape(-1, 8)[:, :width]
    return bytes([width]) + len(planes).to_bytes(8, "little") + pa.compress(planes.T.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    """The numbers that :func:`pack` was given."""
    width, many = data[0], int.from_bytes(data[1:9], "little")
    values = np.zeros((many, 8), np.uint8)
    if many:
        planes = pa.decompress(data[9:], width * many, "zstd", asbytes=True)
        values[:, :width] = np.frombuffer(planes, np.uint8).reshape(width, many).T
    return values.view("<i8")[:, 0]


def discounts(how_many: np.ndarray) -> np.ndarray:
    """Good-Turing factor of each count up to ``MOST_DISCOUNTED``, by Katz's formula.

    ``how_many[r]`` words or pairs occur ``r`` times.  Where the estimate is not
    between 0 and 1, as in small corpora, the count is not discounted.
    """
    factors, r = np.ones(MOST_DISCOUNTED + 1), np.arange(1, MOST_DISCOUNTED + 1)
    many = np.asarray(how_many, float)[: MOST_DISCOUNTED + 2]
    with np.errstate(all="ignore"):
        tail = (MOST_DISCOUNTED + 1) * many[-1] / many[1]
        found = ((r + 1) * many[2:] / (r * many[1:-1]) - tail) / (1 - tail)
    factors[1:] = np.where((found > 0) & (found < 1), found, 1)
    return factors


def discounted(n: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Counts after their discount."""
    return n * np.where(n <= MOST_DISCOUNTED, factors[np.minimum(n, MOST_DISCOUNTED)], 1.0)


@dataclass
class WordCounts:
    """Counts and probabilities of words by their number; ``n_words`` stands for all unknown words."""

    counts: np.ndarray  #: the different counts, falling, and 0 at the end
    starts: np.ndarray  #: the first number with each count
    n_tokens: int
    n_words: int
    end: int  #: the number of ``END``

    def __post_init__(self) -> None:
        many = np.diff(self.starts, append=self.n_words + 1)
        few = np.bincount(self.counts[self.counts <= MOST_DISCOUNTED + 1], many[self.counts <= MOST_DISCOUNTED + 1], MOST_DISCOUNTED + 2)
        n = discounted(self.counts, discounts(few))
        freed = float(((self.counts - n) * many).sum())
        self.probabilities = n / max(1, self.n_tokens + (not freed))
        self.probabilities[-1] = (freed or 1) / max(1, self.n_tokens + (not freed))

    def step(self, numbers: np.ndarray) -> np.ndarray:
        """The place of each word's count."""
        return np.searchsorted(self.starts, numbers, "right") - 1

    def part(self, firsts: np.ndarray, seconds: np.ndarray, n_parts: int) -> np.ndarray:
        """The part of the model that holds each pair."""
        pieces = self.counts[self.step(firsts)] // PIECE_TOKENS + 1
        return (firsts + seconds % pieces) % n_parts


def _one_list(values: pa.Array) -> pa.Array:
    """A column whose only row holds all values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_pieces(batches, BLOCK_BYTES):
        numbers, sizes, words = number_words(batch.column("text"), LOWER)
        words = pa.concat_arrays([words.cast(pa.string()), pa.array([END])])
        tokens = np.insert(numbers, np.cumsum(sizes), len(words) - 1)
        learn = batch.column("learn")
        counts = np.bincount(tokens[np.repeat(learn.to_numpy(zero_copy_only=False), sizes + 1)], minlength=len(words))
        yield pa.record_batch({
            "block": batch.column("row").slice(0, 1), "doc_ids": _one_list(batch.column("doc_id")), "learn": _one_list(learn),
            "sizes": pa.array([pack(sizes + 1)]), "tokens": pa.array([pack(tokens)]),
            "words": _one_list(words), "n": _one_list(pa.array(counts, pa.int64())),
        })


def split_texts(documents: DataFrame, learn: Column) -> DataFrame:
    """Blocks of documents, each with its own list of words and its texts as places in that list."""
    rows = documents.select(
        F.col("doc_id").cast("long"), "text", F.coalesce(learn, F.lit(False)).alias("learn"),
        F.monotonically_increasing_id().alias("row"),
    )
    path = run_dir(documents.sparkSession, "text-blocks")
    blocks = rows.mapInArrow(_split, f"{BLOCK}, words array<string>, n array<long>")
    blocks.write.option("compression", "zstd").parquet(path)
    return documents.sparkSession.read.parquet(path)


def rank_words(blocks: DataFrame) -> tuple[DataFrame, WordCounts]:
    """``word, n, number`` of the words to learn from, most frequent first, and what numbers tell."""
    each = blocks.select(F.inline(F.arrays_zip("words", "n"))).where("n > 0")
    counted = each.groupBy(F.col("words").alias("word")).agg(F.sum("n").alias("n"))
    order = [F.desc("n"), F.col("word")]
    # The identifier holds the partition above bit 33 and the row's place in it below.
    ranked = stage(
        counted.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("id", F.monotonically_increasing_id()),
        "ranked-words",
    )
    partition = F.shiftright("id", 33)
    before = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition, so it is scanned in one task and sent to all.
    sizes = ranked.groupBy(partition.alias("partition")).count()
    offsets = sizes.select("partition", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    in_partition = F.col("id") - F.shiftleft(partition, 33)
    words = ranked.join(F.broadcast(offsets), partition == F.col("partition")).select(
        "word", "n", (in_partition + F.col("offset")).alias("number")
    )
    steps = sorted(((row["n"], row["count"]) for row in ranked.groupBy("n").count().collect()), reverse=True)
    counts, many = np.array([*steps, (0, 1)], np.int64).T
    starts = np.cumsum(many) - many
    end = words.where(F.col("word") == END).first()
    summary = WordCounts(counts, starts, int((counts * many).sum()), int(starts[-1]), end["number"] if end else int(starts[-1]))
    return words, summary


def _renumber(block: pa.Table, words: pa.Table) -> pa.Table:
    numbers = np.zeros(len(words), np.int64)
    numbers[words.column("place").to_numpy()] = words.column("number").to_numpy()
    return block.append_column("numbers", pa.array([pack(numbers)]))


def renumber(blocks: DataFrame, words: DataFrame, unknown: int) -> DataFrame:
    """The blocks with ``numbers``, the corpus-wide number of each word in their lists."""
    each = blocks.select(F.col("block").alias("of_block"), F.posexplode("words").alias("place", "word"))
    found = each.join(words.select("word", "number").hint("shuffle_hash"), "word", "left").select(
        "of_block", "place", F.coalesce("number", F.lit(unknown)).alias("number")
    )
    slim = blocks.drop("words", "n")
    joined = slim.groupBy("block").cogroup(found.groupBy("of_block")).applyInArrow(_renumber, f"{BLOCK}, numbers binary")
    return stage(joined, "numbered-blocks")


def _pairs(row: dict, words: WordCounts, learned_only: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all pairs of a block in rising order of their numbers, the text of each, and the numbers in order."""
    numbers = unpack(row["numbers"])
    order = np.argsort(numbers, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    sizes = unpack(row["sizes"])
    tokens, text = rank[unpack(row["tokens"])], np.repeat(np.arange(len(sizes)), sizes)
    # every text ends with END, so the word before a text's first one is END too
    before = np.concatenate((tokens[-1:], tokens[:-1]))
    if learned_only:
        learned = np.array(row["learn"], bool)[text]
        tokens, before, text = tokens[learned], before[learned], text[learned]
    return before * len(numbers) + tokens, text, numbers[order]


def _by_part(part: np.ndarray, columns: dict[str, np.ndarray]) -> Iterator[dict]:
    """A row of packed columns for each part; ``firsts`` are stored as differences."""
    order = np.argsort(part, kind="stable")
    part = part[order]
    columns = {name: values[order] for name, values in columns.items()}
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    ends = np.append(starts, len(part))[1:]
    for start, end in zip(starts, ends, strict=True):
        packed = {name: values[start:end] for name, values in columns.items()}
        packed["firsts"] = np.diff(packed["firsts"], prepend=0)
        yield {"part": int(part[start])} | {name: pack(values) for name, values in packed.items()}


def _arrow(rows: list[dict], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "double": pa.float64(), "boolean": pa.bool_()}
    fields = [field.split() for field in schema.split(", ")]
    return pa.RecordBatch.from_pylist(rows, pa.schema([(name, kinds[kind]) for name, kind in fields]))


def _merge(table: pa.Table) -> pa.Table:
    """The pair counts of one part, each pair once."""
    rows = table.to_pylist()
    firsts = np.concatenate([np.cumsum(unpack(row["firsts"])) for row in rows])
    seconds, n = (np.concatenate([unpack(row[name]) for row in rows]) for name in ("seconds", "n"))
    order = np.lexsort((seconds, firsts))
    firsts, seconds = firsts[order], seconds[order]
    new = np.flatnonzero((np.diff(firsts, prepend=-1) != 0) | (np.diff(seconds, prepend=-1) != 0))
    merged = {
        "part": rows[0]["part"], "firsts": pack(np.diff(firsts[new], prepend=0)), "seconds": pack(seconds[new]),
        "n": pack(np.add.reduceat(n[order], new)),
    }
    return pa.Table.from_batches([_arrow([merged], PAIRS)])


def count_pairs(blocks: DataFrame, words: WordCounts, n_parts: int) -> DataFrame:
    """One row per part of the model: first word, second word and count of its pairs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                keys, _, numbers = _pairs(batch.slice(at, 1).to_pylist()[0], words, True)
                keys, n = count_sorted(keys)
                firsts, seconds = (numbers[x] for x in np.divmod(keys, len(numbers)))
                for row in _by_part(words.part(firsts, seconds, n_parts), {"firsts": firsts, "seconds": seconds, "n": n}):
                    yield _arrow([row], PAIRS)

    return stage(blocks.mapInArrow(count, PAIRS).groupBy("part").applyInArrow(_merge, PAIRS), "word-pairs")


def _few_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many pairs occur once, twice, and so on."""
    for batch in batches:
        for data in batch.column("n").to_pylist():
            n = unpack(data)
            many = np.bincount(n[n <= MOST_DISCOUNTED + 1], minlength=MOST_DISCOUNTED + 2)
            yield pa.record_batch({"n": pa.array(range(len(many)), pa.int64()), "many": pa.array(many, pa.int64())})


def backoff_weights(pairs: DataFrame, words: WordCounts, factors: np.ndarray, n_parts: int) -> DataFrame:
    """For each part the words that pairs may begin with there: ``first``, ``total`` and ``backoff``.

    A pair's probability is its discounted count over ``total``; an unseen pair's is
    that of its second word times ten to the power of ``backoff``.
    """

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                firsts, seconds, n = (unpack(row[name]) for name in ("firsts", "seconds", "n"))
                new = np.flatnonzero(np.append(True, firsts[1:] != 0))
                sums = (n, n - discounted(n, factors), words.probabilities[words.step(seconds)])
                yield pa.record_batch(
                    [pa.array(np.cumsum(firsts)[new]), *(pa.array(np.add.reduceat(x, new)) for x in sums)],
                    names=["first", "n", "freed", "seen"],
                )

    summed = pairs.mapInArrow(shares, "first long, n long, freed double, seen double").groupBy("first").agg(
        F.sum("n").alias("n"), F.sum("freed").alias("freed"), F.sum("seen").alias("seen")
    )
    none_freed = F.col("freed") == 0
    total = F.col("n") + none_freed.cast("int")
    freed = F.when(none_freed, 1.0).otherwise(F.col("freed"))
    unseen = F.greatest(1 - F.col("seen"), F.lit(float(words.probabilities[-1])))
    pieces = F.least(F.floor(F.col("n") / PIECE_TOKENS), F.lit(n_parts - 1))
    return summed.select(
        "first", total.alias("total"), (F.log10(freed / total) - F.log10(unseen)).alias("backoff"),
        F.explode(F.sequence(F.lit(0).cast("long"), pieces)).alias("piece"),
    ).groupBy(((F.col("first") + F.col("piece")) % n_parts).alias("part")).agg(
        F.array_sort(F.collect_list(F.struct("first", "total", "backoff"))).alias("contexts")
    )


def _describe(words: WordCounts):
    """Token counts, add-one score and score of each text."""
    n_all = words.n_tokens + words.n_words + 1

    def describe(block: pa.Table, answers: pa.Table) -> pa.Table:
        (row,) = block.to_pylist()
        n, sizes = words.counts[words.step(unpack(row["numbers"]))][unpack(row["tokens"])], unpack(row["sizes"])
        first, score = np.cumsum(sizes) - sizes, np.zeros(len(sizes))
        for texts, scores in zip(answers.column("texts"), answers.column("scores"), strict=True):
            score[unpack(texts.as_py())] += np.frombuffer(scores.as_py())
        return pa.table({
            "doc_id": pa.array(row["doc_ids"], pa.int64()), "learned": pa.array(row["learn"], pa.bool_()),
            "n_tokens": pa.array(sizes), "n_known": pa.array(np.add.reduceat((n > 0).astype(np.int64), first)),
            "base_score": pa.array(np.add.reduceat(np.log10((n + 1) / n_all), first)), "score": pa.array(score),
        })

    return describe


def _ask(words: WordCounts, n_parts: int):
    """The pairs of each text, for the parts that know them."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                row = batch.slice(at, 1).to_pylist()[0]
                keys, text, numbers = _pairs(row, words, False)
                order = np.argsort(keys, kind="stable")
                firsts, seconds = (numbers[x] for x in np.divmod(keys[order], len(numbers)))
                columns = {"firsts": firsts, "seconds": seconds, "texts": text[order]}
                for found in _by_part(words.part(firsts, seconds, n_parts), columns):
                    yield _arrow([found | {"block": row["block"]}], ASKED)

    return ask


def _answer(words: WordCounts, factors: np.ndarray):
    """The logarithms of one part's pairs, summed for each text."""
    logs = np.log10(words.probabilities)

    def answer(asked: pa.Table, model: pa.Table) -> pa.Table:
        row = model.to_pylist()[0] if len(model) else {"contexts": [], **dict.fromkeys(("firsts", "seconds", "n"), pack(np.zeros(0, np.int64)))}
        contexts = model.column("contexts").combine_chunks().flatten() if len(model) else None
        first, total, backoff = (
            contexts.field(name).to_numpy() if contexts else np.zeros(0, kind)
            for name, kind in (("first", np.int64), ("total", np.int64), ("backoff", float))
        )
        span = words.n_words + 1
        known = np.append(np.searchsorted(first, np.cumsum(unpack(row["firsts"]))) * span + unpack(row["seconds"]), -1)
        n = np.append(discounted(unpack(row["n"]), factors), 1)
        first, total, backoff = np.append(first, -1), np.append(total, 1), np.append(backoff, 0.0)
        found = []
        for block, firsts, seconds, texts in zip(*(asked.column(name) for name in ("block", "firsts", "seconds", "texts")), strict=True):
            firsts, seconds, texts = np.cumsum(unpack(firsts.as_py())), unpack(seconds.as_py()), unpack(texts.as_py())
            context = np.searchsorted(first[:-1], firsts)
            keys = context * span + seconds
            at = np.searchsorted(known[:-1], keys)
            context[first[context] != firsts] = len(first) - 1
            seen = (known[at] == keys) & (first[context] == firsts)
            score = np.where(seen, np.log10(n[at] / total[context]), backoff[context] + logs[words.step(seconds)])
            text = np.flatnonzero(np.bincount(texts))
            found.append({"of_block": block.as_py(), "texts": pack(text), "scores": np.bincount(texts, score)[text].tobytes()})
        return pa.Table.from_batches([_arrow(found, ANSWERS)])

    return answer


def score_texts(documents: DataFrame, learn: Column) -> DataFrame:
    """The log10 probability of each text under a model of the documents that meet ``learn``.

    Words are what ASCII white space separates, with A-Z lower-cased; each text has
    one more, its end.  Output, one row per document: ``doc_id``, ``learned``,
    ``n_tokens``, ``n_known`` (words the model has counts of), ``train_tokens``,
    ``base_score`` (single words, each count raised by one) and ``score``.

    A null text counts as empty.  Rows with the same or no ``doc_id`` are scored each
    by its own text.  With nothing to learn from, all words are one unknown word of
    probability 1.
    """
    blocks = split_texts(documents, learn)
    ranked, words = rank_words(blocks)
    numbered = renumber(blocks, ranked, words.n_words)
    n_parts = words.n_tokens // PART_TOKENS + 1
    pairs = count_pairs(numbered, words, n_parts)
    few = {row["n"]: row["many"] for row in pairs.mapInArrow(_few_counts, "n long, many long").groupBy("n").agg(F.sum("many").alias("many")).collect()}
    factors = discounts(np.array([few.get(r, 0) for r in range(MOST_DISCOUNTED + 2)]))
    model = stage(pairs.join(backoff_weights(pairs, words, factors, n_parts), "part"), "pair-model")

    asked = numbered.mapInArrow(_ask(words, n_parts), ASKED)
    answers = asked.groupBy("part").cogroup(model.groupBy("part")).applyInArrow(_answer(words, factors), ANSWERS)
    return numbered.groupBy("block").cogroup(answers.groupBy("of_block")).applyInArrow(_describe(words), TEXTS).select(
        "doc_id", "learned", "n_tokens", "n_known", F.lit(words.n_tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
