"""Find benchmark texts inside a training corpus with a positional index.

Every benchmark text is cut into phrases of consecutive words. The corpus is
indexed by the terms that matter: for each phrase, the one that is rarest in the
corpus. A posting holds the document, the position and the words around it, so
the other terms of a phrase are intersected at their offsets without fetching
their own, much longer, lists. Everything runs in Spark's own functions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.sources.storage import shared_root

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # of lower-cased text
WORD_ANY_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BROADCAST_ROWS = 100_000


def words_of(text: Column) -> Column:
    """Runs of digits, letters and any non-ASCII characters, with A-Z lower-cased."""
    lower = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase))
    return F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))


def benchmark_phrases(benchmark: DataFrame, n_words: int = 13,
                      id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Distinct (item, phrase) rows: all runs of ``n_words`` words of each item, or
    the whole of a shorter item. Items without words have none."""
    items = benchmark.select(F.col(id_col).cast("string").alias("item"), words_of(F.col(text_col)).alias("w"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - n_words + 1, F.lit(1)))
    phrases = items.where(F.size("w") > 0).select(
        "item", F.explode(F.transform(starts, lambda i: F.slice("w", i, n_words))).alias("phrase"))
    return phrases.distinct().withColumn("phrase_id", F.xxhash64("phrase"))


def _is_small(df: DataFrame) -> bool:
    """Whether the counted rows of ``df`` are few enough to broadcast."""
    return df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS


def rarest_terms(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """For each phrase whose words all occur in the corpus: its rarest term and
    that term's offset. ``docs`` has ``text``; all of it is counted."""
    terms = phrases.select("phrase_id", "phrase").distinct().select("phrase_id", "phrase", F.posexplode("phrase").alias("offset", "term"))
    wanted = terms.select("term").distinct().checkpoint()
    side = F.broadcast(wanted) if _is_small(wanted) else wanted
    counts = docs.select(F.explode_outer(words_of(F.col("text"))).alias("term")).join(side, "term").groupBy(
        "term").agg(F.count(F.lit(1)).alias("n"))
    return terms.join(counts, "term", "left").groupBy("phrase_id").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "term")).alias("r"), F.first("phrase").alias("phrase"),
    ).where("r.n > 0").select("phrase_id", "phrase", "r.offset", "r.term")


def postings(docs: DataFrame, terms: DataFrame, reach: int) -> DataFrame:
    """Positional index of ``docs`` (key, text) for ``terms``: term, key, position
    (from 0) and ``near``, the words up to ``reach`` away, in order."""
    words = docs.select("key", words_of(F.col("text")).alias("w"))
    # The outer form keeps Spark from adding filters that split each text again.
    at = F.posexplode_outer("w").alias("position", "term")
    if _is_small(terms):
        placed = words.select("key", "w", at).join(F.broadcast(terms), "term")
    else:  # Places are shuffled without their text, which they meet again after that.
        places = words.select("key", at).join(terms, "term").groupBy("key").agg(
            F.collect_set(F.struct("position", "term")).alias("places"))
        placed = words.dropDuplicates(["key"]).join(places, "key").select("key", "w", F.inline("places"))
    first = F.greatest(F.col("position") - reach, F.lit(0))
    return placed.select(
        "term", "key", "position", first.alias("first"),
        F.slice("w", first + 1, F.col("position") - first + 1 + reach).alias("near"))


def find_phrases(docs: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Where the phrases occur in ``docs`` (key, text): key, phrase_id, start,
    length and ``exact``. With a ``slop``, inexact matches are places where every
    word of the phrase occurs in its stretch widened by that many words."""
    shared_root(docs.sparkSession)
    rare = rarest_terms(docs, phrases).checkpoint()
    longest = rare.agg(F.max(F.size("phrase"))).first()[0] or 1
    index = postings(docs, rare.select("term").distinct(), longest - 1 + slop).checkpoint()
    start, length = F.col("position") - F.col("offset"), F.size("phrase")
    begin = start - F.col("first")  # of the phrase, within the words around the posting
    found = index.join(rare, "term").where(start >= 0).select(
        "key", "phrase_id", start.alias("start"), length.alias("length"),
        (F.slice("near", F.greatest(begin, F.lit(0)) + 1, length) == F.col("phrase")).alias("exact"),
        F.size(F.array_except("phrase", F.slice(
            "near", F.greatest(begin - slop, F.lit(0)) + 1, length + slop + F.least(begin, F.lit(slop))))).alias("missing"))
    return found.where(F.col("exact") | (F.col("missing") == 0) if slop else F.col("exact")).drop("missing").distinct()


def contamination(docs: DataFrame, benchmark: DataFrame, n_words: int = 13, one_in: int = 20,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How much of each document is benchmark text.

    One row per row of ``docs``: its id, ``key`` (a hash of id and text),
    ``n_words``, ``n_hit`` (words inside any exact occurrence of a benchmark
    phrase), ``items`` (sorted ids of the items met) and ``contaminated``: hit,
    and at least one word in ``one_in`` is. NULL and empty texts have no words.
    Repeated rows get equal results; other columns are left out.
    """
    text = F.col(text_col)
    keyed = docs.select(F.col(id_col), F.xxhash64(id_col, text_col).alias("key"), text.alias("text"))
    phrases = benchmark_phrases(benchmark, n_words)
    hits = find_phrases(keyed.select("key", "text"), phrases).select("key", "phrase_id", "start", "length").checkpoint()
    end = F.col("start") + F.col("length")
    earlier = Window.partitionBy("key").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max(end).over(earlier), F.lit(0))
    covered = hits.select("key", "start", "length").distinct().select(
        "key", F.greatest(end - F.greatest("start", reached), F.lit(0)).alias("new")).groupBy("key").agg(F.sum("new").alias("n_hit"))
    items = hits.select("key", "phrase_id").distinct().join(phrases.select("phrase_id", "item"), "phrase_id").groupBy(
        "key").agg(F.sort_array(F.collect_set("item")).alias("items"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    counted = keyed.select(id_col, "key", F.coalesce(F.regexp_count("text", F.lit(WORD_ANY_CASE)), F.lit(0)).cast("long").alias("n_words"))
    return counted.join(covered.join(items, "key"), "key", "left").select(
        id_col, "key", "n_words", n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (one_in * n_hit >= F.col("n_words"))).alias("contaminated"))
