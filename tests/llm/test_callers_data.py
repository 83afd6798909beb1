"""Operators leave a caller's own columns, files and groups as they are."""

from __future__ import annotations

import gzip

from pyspark.sql import functions as F

from tillsight.llm.passage_dedup import drop_repeated_passages
from tillsight.llm.sharding import shard_rows
from tillsight.llm.warc import read_warc


def test_passages_keep_columns_of_any_name(spark):
    docs = spark.createDataFrame([(1, "a b c d", 7, "x", 9), (2, "z a b c", 8, None, 9), (3, None, 9, "y", 9)],
                                 "doc_id long, text string, key int, spans string, cut int")
    found = drop_repeated_passages(docs, length=3)
    assert found.columns == ["doc_id", "text", "key", "spans", "cut", "n_words", "n_removed", "kept"]
    assert sorted((r.doc_id, r.key, r.spans, r.kept) for r in found.collect()) == [
        (1, 7, "x", "d"), (2, 8, None, "z"), (3, 9, "y", "")]


def test_a_group_that_fits_stays_in_one_shard(spark):
    """One text with 94 percent of a shard's bytes, among many small ones."""
    copies = spark.range(9400).select("id", F.lit("copy").alias("text"))
    others = spark.range(9400, 40000).select("id", F.col("id").cast("string").alias("text"))
    dealt = shard_rows(copies.union(others), 4, F.lit(1), group=F.col("text"), row=F.col("id"))
    assert dealt.where("text = 'copy'").select("shard").distinct().count() == 1
    sizes = [r["count"] for r in dealt.groupBy("shard").count().collect()]
    assert len(sizes) == 4 and max(sizes) - min(sizes) < 1000


def test_archives_of_any_file_name_are_read(spark, tmp_path):
    record = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x:1>\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<p>made up for the test</p>"
    (tmp_path / "crawl-0001.warc.gz").write_bytes(gzip.compress(record % (len(http), http)))
    found = read_warc(spark, str(tmp_path)).collect()
    assert [bytes(r.payload) for r in found] == [b"<p>made up for the test</p>"]
