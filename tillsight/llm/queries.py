"""The corpus operators applied to a data folder's tables.

Each function takes ``(spark, data_dir)`` and returns one row per document, page
or piece of the whole table, with digests in place of long contents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.collocations import collocations
from tillsight.llm.decontaminate import contamination
from tillsight.llm.fingerprints import compare_edits
from tillsight.llm.language import identify, learn_languages
from tillsight.llm.packing import pack_documents
from tillsight.llm.passage_dedup import drop_repeated_passages
from tillsight.llm.periodic_runs import collapse_runs, longest_run
from tillsight.llm.piece_codec import encode_and_decode
from tillsight.llm.sharding import shard_rows
from tillsight.llm.simhash import near_duplicates
from tillsight.llm.substring_dedup import drop_repeated_strings
from tillsight.llm.token_counts import count_tokens
from tillsight.llm.warc import read_warc, write_warc
from tillsight.sources import read_table
from tillsight.sources.storage import fresh_dir

SHARDS = 16


def default_tokenizer() -> str:
    """The word-end BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def default_piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of 16 with nearly equal bytes, equal texts together."""
    docs = read_table(spark, data_dir, "documents")
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = docs.select("doc_id", "text", (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text).alias("text_crc32"))
    dealt = shard_rows(rows, SHARDS, F.col("size"), group=F.col("text"), row=F.col("doc_id"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC records, read the archives back and report each record."""
    folder = fresh_dir(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), folder)
    page = r"<urn:page:(\d+)>"
    records = read_warc(spark, folder, payload=False)
    return records.select(
        F.regexp_extract("record_id", page, 1).try_cast("long").alias("page_id"), "payload_bytes", "payload_digest",
        "record_type", F.regexp_extract("refers_to", page, 1).try_cast("long").alias("refers_to"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = learn_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), identify(F.col("text"), model).alias("l"))
    return found.select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words that lie in 13-word phrases of benchmark items."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row per piece."""
    return pack_documents(read_table(spark, data_dir, "documents"), default_tokenizer())


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), max_bits=2, shingle=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's bytes and tokens, and whether it exceeds 2048 tokens."""
    return count_tokens(read_table(spark, data_dir, "documents"), default_tokenizer(), limit=2048)


def repeated_strings_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 400-byte strings that occur more than once."""
    found = drop_repeated_strings(read_table(spark, data_dir, "documents"), length=400)
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 35-word passages that occur more than once."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = drop_repeated_passages(docs, length=35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's paragraph fingerprint beside that of an edited version."""
    found = compare_edits(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                        "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SentencePiece ids with begin and end, and the text they give back."""
    docs = read_table(spark, data_dir, "documents")
    coded = docs.select("doc_id", encode_and_decode(F.col("text"), default_piece_model()).alias("c"))
    return coded.select(
        "doc_id", F.floor(F.octet_length("c.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("c.ids", 256).alias("ids_sha256"), F.sha2(F.col("c.text").cast("binary"), 256).alias("decoded_sha256"))


def run_summary(docs: DataFrame) -> DataFrame:
    """Every document's periodic runs of at least four periods and six words: their
    number, the longest one, and digests of all runs and of the collapsed text."""
    found = collapse_runs(docs, exponent=4, shortest=6).withColumn("run", longest_run(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "run.start", "run.length", "run.period",
        F.floor(F.col("run.length") * 1000 / F.col("run.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("kept").cast("binary"), 256).alias("collapsed_sha256"))


def language_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's 2000 phrases of two or three words that belong together most."""
    return collocations(read_table(spark, data_dir, "documents"), limit=2000, least=10, share=50)
