"""The corpus operators against brute force, round trips and held-out labels, on
small rows made up for the test (NULLs, empty texts, repeated rows, extra columns)."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillsight.llm.decontaminate import benchmark_phrases, contamination, find_phrases
from tillsight.llm.fingerprints import compare_edits, paragraph_digests
from tillsight.llm.language import identify, learn_languages
from tillsight.llm.packing import best_fit, pack_documents
from tillsight.llm.sharding import shard_rows
from tillsight.llm.simhash import near_duplicates
from tillsight.llm.token_counts import count_tokens
from tillsight.llm.warc import read_warc, write_warc

ODD = [None, "", " \n", "a", "'", "it's we'll \"'s 'sx 're1", "ÀÉ œuvre l'été", "Σας İstanbul ﬁ", "x<|endoftext|>y <|startoftext|>",
       "日本語 テスト 🙂", "aaaa" * 300, "a\x1cb\x00 c\xa0d", "１２３ ² ½ 12a3", "THE!! END!!"]


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/word_bpe_49k.json"


def _frame(spark, texts):
    rows = [(i, t, "x", 0) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1], (None, "no id", "x", 0)], "doc_id long, text string, shard string, length int")


def _words(n, seed, letters="abcdefgh"):
    r = random.Random(seed)
    return [r.choice(letters) + r.choice(letters) + r.choice(letters) for _ in range(n)]


def test_tokens_equal_the_library(spark, tokenizer):
    texts = [*ODD, " ".join(_words(5000, 1))]
    docs = _frame(spark, texts)
    library = Tokenizer.from_file(tokenizer)
    ids = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}
    counted = count_tokens(docs, tokenizer, limit=10).where("doc_id IS NOT NULL").collect()
    assert len(counted) == len(texts) + 1
    assert all(r["n_tokens"] == len(ids[r["doc_id"]]) and r["over_limit"] == (r["n_tokens"] > 10) for r in counted)
    pieces = pack_documents(docs.where("doc_id IS NOT NULL").distinct(), tokenizer, with_ids=True).collect()
    found, sequences = defaultdict(dict), defaultdict(list)
    for p in pieces:
        assert p["ids_crc32"] == zlib.crc32(np.array(p["ids"], "<u4"))
        found[p["doc_id"]][p["start"]] = p["ids"]
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    assert {i: sum((x[k] for k in sorted(x)), []) for i, x in found.items()} == {i: [*x, 1] for i, x in ids.items()}
    for s in sequences.values():
        ends = np.cumsum([n for _, n in sorted(s)])
        assert [o for o, _ in sorted(s)] == [0, *ends[:-1]] and ends[-1] <= 2048


def test_best_fit_takes_the_tightest_sequence():
    r = random.Random(2)
    lengths = np.array([r.randrange(1, 65) for _ in range(500)])
    sequence, _, used = best_fit(lengths, 64)
    rooms: list[int] = []
    for n in sorted(lengths.tolist(), reverse=True):
        fits = [room for room in rooms if room >= n]
        rooms.remove(min(fits)) if fits else None
        rooms.append((min(fits) if fits else 64) - n)
    assert sorted(64 - np.bincount(sequence, lengths)) == sorted(rooms) and used == len(rooms)


def test_shards(spark):
    texts = [" ".join(_words(50, i)) for i in range(300)] + ["copy " * 40] * 400 + [None, ""]
    docs = _frame(spark, texts)
    rows = shard_rows(docs, 4, F.octet_length("text") + 1, F.col("text"), F.col("doc_id")).collect()
    assert len(rows) == len(texts) + 2
    size = Counter()
    for s in range(4):
        own = [r for r in rows if r["shard"] == s]
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
        size[s] = sum(len(r["text"] or "") + 1 for r in own)
    assert max(size.values()) < 1.05 * min(size.values())
    assert shard_rows(docs.limit(0), 4, F.lit(1), F.col("text"), F.col("doc_id")).count() == 0


@pytest.mark.parametrize("split", [700, 16 << 20])
def test_archives_round_trip(spark, scratch, split):
    noise = random.Random(3).randbytes(900).hex()
    pages = [(1, "http://a", "<p>ü</p>"), (7, "http://b\r\nX: y", "<p>ü</p>"), (3, None, None), (4, "u", ""), (5, "v", noise),
             (5, "v", noise), (None, "w", noise), (9, "z", "WARC/1.1\r\n\r\n" + noise)]
    write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/warc")
    got = Counter((r["record_id"], r["record_type"], r["refers_to"], r["payload_bytes"], r["payload_digest"])
                  for r in read_warc(spark, f"{scratch}/warc", split).collect())
    top = {"<p>ü</p>": 7, "": 4, noise: 5}
    want = Counter()
    for i, _, html in pages:
        data, first = (html or "").encode(), top.get(html or "", i)
        want[f"<urn:page:{i or ''}>", "response" if first == i else "revisit", None if first == i else f"<urn:page:{first}>",
             len(data), base64.b32encode(hashlib.sha1(data).digest()).decode()] += 1
    assert got == want
    for name in os.listdir(f"{scratch}/warc"):
        if name.startswith("part-"):
            with gzip.open(f"{scratch}/warc/{name}") as f:
                assert f.read()[:4] in (b"WARC", b"")


def test_language_of_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = learn_languages(docs.where(~held))
    right = docs.where(held).select((identify(F.col("text"), model)["lang"] == F.col("lang")).cast("int").alias("r"))
    assert right.agg(F.avg("r")).first()[0] > 0.95
    odd = _frame(spark, [None, "", "12 !!", "the", "A.", "5 x 7"]).select("text", identify(F.col("text"), model).alias("l")).collect()
    assert {r["text"] for r in odd if r["l"]["lang"] == "und"} == {None, "", "12 !!"}
    none = learn_languages(docs.limit(0))
    assert docs.limit(3).select(identify(F.col("text"), none)["lang"]).distinct().first()[0] == "und"


def test_languages_are_learned_from_distinct_texts(spark):
    once = [("aa", " ".join(_words(30, i))) for i in range(20)] + [("bb", " ".join(_words(30, i, "stuvwxyz"))) for i in range(20)]
    copies = [once[0]] * 500 + [once[20]] * 500
    models = [learn_languages(spark.createDataFrame(rows, "lang string, text string"), rows_per_language=20) for rows in (once, once + copies)]
    assert models[0].languages == models[1].languages == ["aa", "bb"]
    assert np.allclose(models[0].prototypes, models[1].prototypes, atol=1e-5)


@pytest.mark.parametrize("broadcast_rows", [0, 100_000])
def test_contamination(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr("tillsight.llm.decontaminate.BROADCAST_ROWS", broadcast_rows)
    item, short = _words(20, 5), ["zig", "zag"]
    bench = spark.createDataFrame([(1, " ".join(item).upper()), (2, "Zig, zag"), (3, None), (4, "--")], "item_id long, text string")
    filler = _words(30, 6)
    texts = [None, "", " ".join(filler), " ".join(filler + item[:13] + filler), " ".join(filler * 20 + item[2:15]),
             " ".join(item[:12]), "zig-zag zig zag", " ".join(item + short)]
    got = {r["doc_id"]: r for r in contamination(_frame(spark, texts), bench).collect()}
    assert [got[i]["n_hit"] for i in range(8)] == [0, 0, 0, 13, 13, 0, 4, 22]
    assert [got[i]["contaminated"] for i in range(8)] == [False, False, False, True, False, False, True, True]
    assert got[7]["items"] == ["1", "2"] and got[0]["n_words"] == 0
    # A phrase with one word moved is near, not exact.
    moved = " ".join([item[0], "new", *item[1:13]])
    docs = spark.createDataFrame([(1, moved)], "key long, text string")
    assert {r["exact"] for r in find_phrases(docs, benchmark_phrases(bench), slop=1).collect()} == {False}


def test_near_duplicates(spark):
    base = _words(400, 7)
    texts = [None, "", " ".join(base), " ".join(base), " ".join([*base[:-1], "other"]), " ".join(_words(50, 8)), "one two", "ONE  two"]
    got = near_duplicates(_frame(spark, texts)).collect()

    def fp(text):
        w = (text or "").encode().lower().split()
        grams = [b" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        hashes = [xxhash.xxh64_intdigest(g, seed=42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fp(t) for i, t in enumerate(texts)}
    root = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            root[i] = min(root[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
    assert {r["doc_id"]: (r["fp"] % 2**64, r["component_id"]) for r in got if r["doc_id"] is not None} == {
        i: (prints[i], root[i]) for i in prints}


def test_fingerprints_of_edits(spark):
    texts = [None, "", "a", *(" ".join(_words(200 * i, i)) for i in range(1, 6)), "same words " * 30]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in compare_edits(docs).collect()}
    for i, t in enumerate(texts):
        t, following = t or "", texts[i - 1] or ""
        cut = len(t) // 3
        assert got[i]["edited"] == t[: len(t) - cut] + following[:cut] and got[i]["n_chars"] == len(t)
    for i in range(3, 8):
        assert got[i]["near_edited"] > 0.3 and got[i]["near_next"] < 0.2
    assert got[0]["near_edited"] == got[2]["near_edited"] == 1
    assert got[0]["fingerprint"] == got[1]["fingerprint"]


def test_fingerprints_cut_texts_of_any_length_alike(spark):
    """An edit that makes a text shorter, or changes a few scattered words of a
    long one, leaves the other paragraphs as they were."""
    long, changed = _words(20_000, 9), _words(20_000, 9)
    for at in range(500, 20_000, 1000):
        changed[at] = "edited"
    rows = [(3, " ".join(_words(240, 11))), (2, "end"), (1, " ".join(long)), (0, " ".join(changed))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r for r in compare_edits(docs).collect()}
    digests = {r["doc_id"]: set(r["d"]) for r in docs.select("doc_id", paragraph_digests(F.col("text")).alias("d")).collect()}
    assert found[3]["near_edited"] > 0.6 and found[1]["near_next"] > 0.95
    for i, r in found.items():
        own, following = digests[i], digests[(i - 1) % 4]
        assert r["near_next"] == pytest.approx(1 - len(own ^ following) / (len(own) + len(following)))
