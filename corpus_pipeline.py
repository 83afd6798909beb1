"""Turn a raw document table into packed training sequences.

Five stages, each reading what the one before kept: drop texts in no language,
keep one of each group of near duplicates, cut passages that occur repeatedly,
drop documents contaminated by benchmark items, and pack the rest.

    from corpus_pipeline import run
    run(spark, "/data/corpus").write.parquet("/data/sequences")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.decontaminate import contamination
from tillsight.llm.language import UNKNOWN, identify, learn_languages
from tillsight.llm.packing import pack_documents
from tillsight.llm.passage_dedup import drop_repeated_passages
from tillsight.llm.queries import default_tokenizer
from tillsight.llm.repeats import stored
from tillsight.llm.simhash import near_duplicates
from tillsight.sources import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in some language learned from the labelled ones;
    NULL, empty and letterless texts go. If no document has a label, every text
    with a letter stays."""
    model = learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(identify(F.col("text"), model)["lang"] != UNKNOWN)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id,
    or one without an id if the whole group lacks ids. A hash of the text decides
    between documents of one id."""
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"),
                   F.xxhash64("text").alias("text"))
    keyed = docs.withColumn("_row", key)
    first = near_duplicates(keyed, id_col="_row").where("_row = component_id").select("_row").distinct()
    return keyed.join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the 35-word passages that occur more than once."""
    cut = drop_repeated_passages(docs)
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    return cut.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    found = contamination(docs, read_table(spark, sf_dir, "benchmark"))
    bad = found.where("contaminated").select(F.col("key").alias("_key")).distinct()
    return docs.join(bad, F.xxhash64("doc_id", "text") == F.col("_key"), "left_anti")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row per piece of a document, with its training sequence of 2048 tokens."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark contamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder. What each stage keeps
    is written to the shared checkpoint folder before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
