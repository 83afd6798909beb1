"""Phrases of two or three words that keep each other's company, per language.

Phrases grow from their first words, best first. Words and pairs are counted over the
whole corpus. No longer phrase can score above the share of a word's occurrences that
its pair takes up, so a pair's count bounds everything that grows from it. Each round
counts the three-word phrases of the pairs whose bound reaches a score; it lowers that
score until enough phrases above it survive, so that none left out could be among them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.sources.storage import fresh_dir

BREAK = b"\xff"  # in no UTF-8 text
BREAKS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", BREAK * 10)
HELD_WORDS = 1 << 19  # words that a task counts at a time
MARKS = 1 << 25  # places for marked pairs; more pairs share places and only cost time
ONE = 1_000_000  # the score of words that never occur apart
MILLIONTHS = "decimal(15,0)"  # counts, so that products of two and a million are exact


class HeldWords:
    """The words of a task's texts by language, as numbers."""

    def __init__(self) -> None:
        self.first: dict[bytes, int] = {BREAK: 0}  # each word's number
        self.size = 1
        self.texts: dict[str, list[np.ndarray]] = defaultdict(list)

    def add(self, lang: str, text: str) -> None:
        words = (text.encode().lower().translate(BREAKS) + BREAK).replace(BREAK, b" \xff ").split()
        self.texts[lang].append(np.fromiter(map(self.first.setdefault, words, count(self.size)), np.int64, len(words)))
        self.size += len(words)

    def names(self) -> np.ndarray:
        """The word of each number."""
        names = np.empty(self.size, object)
        names[np.fromiter(self.first.values(), np.int64)] = list(self.first)
        return names

    def codes(self, seed: int) -> np.ndarray:
        """The 64-bit code of each number's word, the same in every task."""
        codes = np.zeros(self.size, np.uint64)
        codes[np.fromiter(self.first.values(), np.int64)] = [xxhash.xxh3_64_intdigest(w, seed) for w in self.first]
        return codes.view(np.int64)


def _count_words_and_pairs(held: HeldWords, seed: int) -> Iterator[pa.Table]:
    names, codes = held.names(), held.codes(seed)
    for lang, texts in held.texts.items():
        ids = np.concatenate(texts)
        word, n = np.unique(ids[ids > 0], return_counts=True)
        yield _rows(lang, n, [codes[word], None], names[word])
        pair, n = np.unique((ids[:-1] << 32 | ids[1:])[(ids[:-1] > 0) & (ids[1:] > 0)], return_counts=True)
        yield _rows(lang, n, [codes[pair >> 32], codes[pair & 0xFFFFFFFF]], None)


def _count_triples(held: HeldWords, seed: int, marks: np.ndarray) -> Iterator[pa.Table]:
    codes = held.codes(seed)
    for lang, texts in held.texts.items():
        ids = np.concatenate(texts)
        code, word = codes[ids], ids > 0
        pair = word[:-1] & word[1:]
        at = _mark_place(code[:-1], code[1:])
        found = marks[at >> 5] >> (2 * (at & 31)).astype(np.uint64)
        first, last = (found & np.uint64(1) != 0) & pair, (found & np.uint64(2) != 0) & pair
        both = first & last
        at = np.flatnonzero(pair[:-1] & pair[1:] & ((first[:-1] & last[1:]) | both[:-1] | both[1:]))
        pairs, of = np.unique(ids[at] << 32 | ids[at + 1], return_inverse=True)
        triple, n = np.unique(of << 32 | ids[at + 2], return_counts=True)
        pairs = pairs[triple >> 32]
        yield _rows(lang, n, [codes[pairs >> 32], codes[pairs & 0xFFFFFFFF], codes[triple & 0xFFFFFFFF]])


def _rows(lang: str, n: np.ndarray, codes: list[np.ndarray | None], *names: np.ndarray | None) -> pa.Table:
    """Counted phrases as a table of ``lang``, ``n``, the code of each word and,
    where asked for, the word of single ones."""
    columns = {"lang": pa.repeat(lang, len(n)), "n": pa.array(n, pa.int64())}
    columns |= {f"w{i}": pa.nulls(len(n), pa.int64()) if c is None else pa.array(c) for i, c in enumerate(codes, 1)}
    columns |= {"word": pa.nulls(len(n), pa.string()) if w is None else pa.array(w, pa.binary()).cast(pa.string()) for w in names}
    return pa.table(columns)


def _mark_place(w1, w2):
    """Where a pair of word codes is marked, for numpy arrays."""
    return (w1 ^ w2 >> 31) & MARKS - 1


def _counted(texts: DataFrame, counter: Callable[[HeldWords], Iterator[pa.Table]], schema: str) -> DataFrame:
    """The phrases that ``counter`` finds in ``lang`` and ``text``, with their counts
    in each task's share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = HeldWords()
        # A few texts at a time, so that a batch is not held as Python strings.
        for part in (batch.slice(i, 256) for batch in batches for i in range(0, batch.num_rows, 256)):
            for lang, text in zip(*(column.to_pylist() for column in part.columns)):
                held.add(lang, text)
                if held.size >= HELD_WORDS:
                    for table in counter(held):
                        yield from table.to_batches(max_chunksize=1 << 16)
                    held = HeldWords()
        for table in counter(held):
            yield from table.to_batches(max_chunksize=1 << 16)

    return texts.mapInArrow(run, schema)


def _written(rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    folder = fresh_dir(spark, "phrases")
    rows.write.parquet(folder)
    return spark.read.parquet(folder)


def _count_corpus(texts: DataFrame, least: int) -> tuple[DataFrame, int]:
    """All words, the pairs with ``least`` occurrences, and the seed of their codes,
    under which no two words share one."""
    for seed in count():
        parts = _counted(texts, lambda held: _count_words_and_pairs(held, seed),
                         "lang string, n long, w1 long, w2 long, word string")
        totals = parts.groupBy("lang", "w1", "w2", "word").agg(F.sum("n").alias("n"))
        phrases = _written(totals.where(F.col("w2").isNull() | (F.col("n") >= least)))
        words = phrases.where("w2 IS NULL").groupBy("w1").agg(F.min("word").alias("a"), F.max("word").alias("b"))
        if words.where("a <> b").isEmpty():
            return phrases, seed
    raise AssertionError("unreachable")


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1000000 * a * a / (left * right)), exact."""
    a, left, right = (c.cast(MILLIONTHS) for c in (a, left, right))
    product, parts = (a * a * F.lit(ONE)).cast("decimal(38,0)"), (left * right).cast("decimal(38,0)")
    return F.call_function("div", product, parts)


def _marked(pairs: DataFrame) -> np.ndarray:
    """Two bits per place: pairs that take up enough of their first word, and of
    their last. At most ``MARKS / 32`` rows reach the driver, whatever the corpus."""
    at = F.col("w1").bitwiseXOR(F.shiftright("w2", 31)).bitwiseAND(F.lit(MARKS - 1))
    bits = F.when(F.col("of_first") >= F.col("floor"), 1).otherwise(0) + F.when(F.col("of_last") >= F.col("floor"), 2).otherwise(0)
    placed = pairs.select(F.shiftright(at, 5).alias("at"), at.bitwiseAND(F.lit(31)).cast("int").alias("shift"), bits.cast("long").alias("bits"))
    rows = placed.where("bits > 0").groupBy("at").agg(F.expr("bit_or(shiftleft(bits, 2 * shift))").alias("bits")).toArrow()
    marks = np.zeros(MARKS >> 5, np.int64)
    marks[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return marks.view(np.uint64)


def collocations(docs: DataFrame, limit: int = 2000, least: int = 10, share: int = 50,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """Each language's first ``limit`` phrases by score, count and text: ``lang``,
    ``rank``, ``phrase``, its count ``a``, the counts ``l`` and ``r`` of the two parts
    of its lowest-scoring cut, the language's words ``n``, and ``score``.

    Texts are lower-cased (A-Z) and split at ``.,;:!?`` and line ends, then at spaces
    and tabs. A phrase of two or three words needs ``least`` occurrences; its score is
    a million times a * a / (l * r), rounded down. A phrase is left out if a longer one
    with ``least`` occurrences holds it and has ``share`` percent of its count. NULL
    languages count as ``und``, NULL and empty texts as no words; repeated rows count
    each. One row per language reaches the driver each round, so languages should be few.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text")).where(
        F.col("text").isNotNull())
    spark = docs.sparkSession
    phrases, seed = _count_corpus(texts, least)
    all_words = phrases.where("w2 IS NULL")
    sizes = all_words.groupBy("lang").agg(F.sum("n").alias("n"))
    words = all_words.where(F.col("n") >= least).select("lang", F.col("w1").alias("w"), "word", F.col("n").alias("f"))

    def word(i: int) -> DataFrame:
        return words.select("lang", F.col("w").alias(f"w{i}"), F.col("word").alias(f"word{i}"), F.col("f").alias(f"f{i}"))

    pairs = phrases.where("w2 IS NOT NULL").select("lang", "w1", "w2", F.col("n").alias("a"))
    pairs = _written(pairs.join(word(1), ["lang", "w1"]).join(word(2), ["lang", "w2"]).select(
        "*", _score(F.col("a"), F.col("f1"), F.col("f2")).alias("score"),
        F.floor(F.col("a") * ONE / F.col("f1")).alias("of_first"), F.floor(F.col("a") * ONE / F.col("f2")).alias("of_last")))
    counted = pairs.select("lang", "w1", "w2", F.col("a").alias("f"))

    settled: list[DataFrame] = []
    open_langs, wanted = [r.lang for r in sizes.select("lang").collect()], 4 * limit
    while open_langs:
        mine = pairs.where(F.col("lang").isin(open_langs))
        best = Window.partitionBy("lang").orderBy(F.desc("score"))
        top = mine.withColumn("_place", F.row_number().over(best)).where(F.col("_place") <= wanted)
        floors = {r.lang: r.floor if r.n == wanted else 0 for r in top.groupBy("lang").agg(
            F.min("score").alias("floor"), F.count(F.lit(1)).alias("n")).collect()}
        if not floors:
            break
        floor = F.create_map(*[F.lit(x) for item in floors.items() for x in item])[F.col("lang")]
        marks = spark.sparkContext.broadcast(_marked(mine.withColumn("floor", floor)))
        parts = _counted(texts.where(F.col("lang").isin(list(floors))),
                         lambda held: _count_triples(held, seed, marks.value), "lang string, n long, w1 long, w2 long, w3 long")
        triples = parts.groupBy("lang", "w1", "w2", "w3").agg(F.sum("n").alias("a")).where(F.col("a") >= least)
        found = _written(_surviving(mine, triples, counted, word, share).where(F.col("score") >= floor))
        enough = {r.lang for r in found.groupBy("lang").count().where(F.col("count") >= limit).collect()}
        done = [lang for lang, lowest in floors.items() if lang in enough or lowest == 0]
        settled.append(found.where(F.col("lang").isin(done)))
        open_langs, wanted = [lang for lang in floors if lang not in done], 4 * wanted

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    empty = spark.createDataFrame([], "lang string, phrase string, a long, l long, r long, score long")
    every = empty
    for part in settled:
        every = every.unionByName(part)
    ranked = every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def _surviving(pairs: DataFrame, triples: DataFrame, counted: DataFrame,
               word: Callable[[int], DataFrame], share: int) -> DataFrame:
    """All ``triples`` and the ``pairs`` that none of them replaces, scored."""
    triples = _written(triples)
    inside = triples.select("lang", "w1", "w2", "a").unionByName(
        triples.select("lang", F.col("w2").alias("w1"), F.col("w3").alias("w2"), "a"))
    longer = inside.groupBy("lang", "w1", "w2").agg(F.max("a").alias("longer"))
    kept = pairs.join(longer, ["lang", "w1", "w2"], "left").where(
        F.coalesce(F.col("longer") * 100 < F.col("a") * share, F.lit(True)))
    two = kept.select("lang", F.concat_ws(" ", "word1", "word2").alias("phrase"), "a", F.col("f1").alias("l"), F.col("f2").alias("r"), "score")

    head = counted.withColumnRenamed("f", "f12")
    tail = counted.select("lang", F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("f").alias("f23"))
    whole = triples.join(head, ["lang", "w1", "w2"]).join(tail, ["lang", "w2", "w3"])
    whole = whole.join(word(1), ["lang", "w1"]).join(word(2), ["lang", "w2"]).join(word(3), ["lang", "w3"])
    # The first of equal cuts is the one after fewer words.
    cut = F.least(*[F.struct(_score(F.col("a"), F.col(left), F.col(right)).alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))
                    for k, (left, right) in enumerate([("f1", "f23"), ("f12", "f3")])])
    three = whole.select("lang", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), "a", cut.alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    return two.unionByName(three)
