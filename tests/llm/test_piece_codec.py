"""SentencePiece ids and decoded texts equal those of the library."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillsight.llm import piece_codec, queries
from tillsight.llm.piece_codec import PieceCodec, decode_pieces, encode_pieces

# Made-up texts: spaces in every place, the marker itself, control words, bytes outside the vocabulary.
ODD = ["", " ", "  ", "a", " a", "a ", "a  b   c", "a▁b", "▁", "<s> x </s>", "<0x0A>", "x\x00y", "a\r\n\tb",
       "中文 没有空格的句子", "😀 ȺÉ́", " 　", "word " * 3000, "x" * 5000]


def _mixed(count: int) -> list[str]:
    pick = random.Random(5)
    parts = [" ", "  ", "▁", "the", "ing", "a", "é", "中", "😀", "\n", "\x00", "Ⱥ", "<s>", "."]
    return ["".join(pick.choice(parts) for _ in range(pick.randrange(30))) for _ in range(count)]


def test_ids_equal_the_library():
    model = queries.default_piece_model()
    codec, library = PieceCodec(model), SentencePieceProcessor(model_file=model)
    assert codec.by_word
    texts = ODD + _mixed(3000)
    assert [ids.tolist() for ids in codec.encode(texts)] == library.encode(texts)


def test_a_table_started_anew_changes_nothing(monkeypatch):
    model = queries.default_piece_model()
    monkeypatch.setattr(piece_codec, "GROUP", 40)
    monkeypatch.setattr(piece_codec, "TABLE_CHARS", 60)
    texts = ODD + _mixed(300)
    codec = PieceCodec(model)
    assert [ids.tolist() for ids in codec.encode(texts)] == codec.library.encode(texts)


def test_models_whose_pieces_cross_spaces_take_whole_texts():
    codec = PieceCodec(queries.default_piece_model())
    codec.by_word = False
    assert [ids.tolist() for ids in codec.encode(ODD)] == codec.library.encode(ODD)


def test_columns_round_trip_with_nulls_and_empty_tables(spark):
    model = queries.default_piece_model()
    rows = [(i, t) for i, t in enumerate(ODD)] + [(100, None)]
    docs = spark.createDataFrame(rows, "id long, text string")
    coded = docs.select("id", "text", encode_pieces(F.col("text"), model, begin=False).alias("ids"))
    library = SentencePieceProcessor(model_file=model)
    for row in coded.withColumn("back", decode_pieces(F.col("ids"), model)).collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids == library.encode(row.text or "", add_eos=True)
        assert row.back == library.decode(ids)
    assert coded.limit(0).count() == 0


def test_query_digests(spark, tmp_path):
    rows = [(1, "the cat  sat"), (2, None), (3, "the cat  sat")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    library = SentencePieceProcessor(model_file=queries.default_piece_model())
    found = {r.doc_id: r for r in queries.piece_round_trip(spark, str(tmp_path)).collect()}
    for doc_id, text in rows:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert found[doc_id].n_tokens == len(ids)
        assert found[doc_id].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert found[doc_id].decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
