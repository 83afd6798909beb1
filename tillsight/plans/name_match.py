"""Catalogue products whose names are most like those of unlinked till products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.text import WHITE_SPACE, ustrip
from tillsight.plans.catalog import catalog_current_versions


def name_text(brand: str = "brand", name: str = "name") -> Column:
    """Brand and name in lower case with single spaces; the name alone without a brand."""
    return ustrip(F.regexp_replace(F.lower(F.concat_ws(" ", brand, name)), f"[{WHITE_SPACE}]+", " "))


def trigrams(text: Column) -> Column:
    """The distinct three-character sequences of a text; a shorter text is its own."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - 2, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, F.lit(3))))


def most_similar(asked: DataFrame, known: DataFrame, least: float) -> DataFrame:
    """For each text of ``asked`` that has one, the text of ``known`` with the greatest
    share of common trigrams, at least ``least``: ``text``, ``found``, ``similarity``.

    Two texts that alike share a trigram among the rarest few of each, so only texts
    that meet there, with enough trigrams left to be alike, are compared. How many that
    takes follows from ``least`` and the texts' lengths, which makes the search exact.
    """
    def grams(texts: DataFrame) -> DataFrame:
        return texts.select("text", F.explode(trigrams(F.col("text"))).alias("gram"))

    count = grams(known).groupBy("gram").agg(F.count(F.lit(1)).alias("n"))

    def rarest_first(texts: DataFrame) -> DataFrame:
        counted = grams(texts).join(count, "gram", "left").groupBy("text").agg(
            F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "gram"))).alias("g"))
        return counted.select("text", F.col("g.gram").alias("grams"))

    def heads(texts: DataFrame, name: str) -> DataFrame:
        size = F.size("grams")
        # A little is taken off so that rounding never shortens the head.
        shared = F.ceil(size * F.lit(least) - F.lit(1e-9)).cast("int")
        head = F.slice("grams", 1, size - F.greatest(shared, F.lit(1)) + 1)
        found = texts.select(F.col("text").alias(name), size.alias(f"{name}_size"), F.posexplode(head).alias(f"{name}_at", "gram"))
        # Texts meet many others, so that even small tables are worth dealing to all tasks.
        return found.repartition(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), "gram")

    left, right = rarest_first(asked), rarest_first(known)
    met = heads(left, "text").join(heads(right, "found"), "gram")
    # From the first trigram that both have, enough must be left of each text.
    rest = F.least(F.col("text_size") - F.col("text_at"), F.col("found_size") - F.col("found_at"))
    needed = (F.col("text_size") + F.col("found_size")) * F.lit(least / (1 + least)) - F.lit(1e-9)
    pairs = met.where(rest >= needed).select("text", "found").distinct()
    both = pairs.join(left, "text").join(right.select(F.col("text").alias("found"), F.col("grams").alias("others")), "found")
    common = F.size(F.array_intersect("grams", "others"))
    alike = both.select("text", "found", (common / (F.size("grams") + F.size("others") - common)).alias("similarity"))
    best = F.max(F.struct("similarity", "found")).alias("best")
    return alike.where(F.col("similarity") >= least).groupBy("text").agg(best).select("text", "best.found", "best.similarity")


def unmatched_product_suggestions(mart: DataFrame, entries: DataFrame, min_similarity: float = 0.5) -> DataFrame:
    """Brand and name of the sales table's lines without a catalogue product, how many
    lines they have, and the catalogue product named most alike, if any."""
    sold = mart.where("product_id IS NULL").groupBy("brand", "name").agg(F.count(F.lit(1)).alias("lines")).withColumn("text", name_text())
    known = catalog_current_versions(entries).groupBy(name_text().alias("text")).agg(F.min("product_id").alias("product_id"))
    found = most_similar(sold.select("text").distinct(), known.select("text"), min_similarity)
    named = found.join(known.withColumnRenamed("text", "found"), "found")
    return sold.join(named, "text", "left").select("brand", "name", "lines", "product_id", "similarity")
