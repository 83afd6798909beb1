"""SentencePiece encoding and decoding of whole tables of texts.

SentencePiece marks every space with ``▁`` and puts one before the text. Where no
piece of the vocabulary holds a marker after another character, no merge can cross
from a word into the next marker. A text then splits into marked words that are
segmented on their own, so each task keeps a table of the distinct marked words it
has met, segments each of them once, and joins their ids back by position.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

MARK = "▁"
MARKED_WORD = re.compile(f"{MARK}+[^{MARK}]*")
GROUP = 1 << 18  # characters split at once
TABLE_CHARS = 1 << 20  # characters of distinct words after which a task starts its table anew


class _Slots(dict):
    """Numbers marked words in the order in which they are first looked up."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = slot = len(self)
        self.new.append(word)
        return slot


class PieceCodec:
    """Ids of texts exactly as the library gives them for one model file."""

    def __init__(self, path: str):
        self.library = SentencePieceProcessor(model_file=path)
        spec = ModelProto.FromString(self.library.serialized_model_proto())
        rules = spec.normalizer_spec
        self.by_word = (
            rules.name == "identity" and rules.add_dummy_prefix and rules.escape_whitespaces
            and not rules.remove_extra_whitespaces and not spec.trainer_spec.treat_whitespace_as_suffix
            and not any(MARK in p.piece.lstrip(MARK) for p in spec.pieces))
        self._start_table()

    def _start_table(self) -> None:
        self.slots, self.chars = _Slots(), 0
        self.ids, self.at = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _segment_new(self) -> None:
        """Add the ids of the words that the table does not have yet."""
        words, self.slots.new = self.slots.new, []
        # The library puts a marker before each text, so the first one is left
        # out. It adds none to an empty text: a lone marker is read after a letter.
        found = self.library.encode([w[1:] for w in words], num_threads=1)
        for i, word in enumerate(words):
            if word == MARK:
                found[i] = self.library.encode("a ")[len(self.library.encode("a")):]
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), np.uint32))
        self.at = np.append(self.at, self.at[-1] + np.cumsum(list(map(len, found))))
        self.chars += sum(map(len, words))

    def _encode_group(self, texts: list[str]) -> list[np.ndarray]:
        words = [MARKED_WORD.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        which = np.fromiter(map(self.slots.__getitem__, chain.from_iterable(words)), np.int64)
        if self.slots.new:
            self._segment_new()
        size = self.at[which + 1] - self.at[which]
        stop = np.r_[0, np.cumsum(size)]
        ids = self.ids[np.repeat(self.at[which] - stop[:-1], size) + np.arange(stop[-1])]
        if self.chars > TABLE_CHARS:
            self._start_table()
        return np.split(ids, stop[np.cumsum([len(text) for text in words])[:-1]])

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text in turn, without begin and end."""
        if not self.by_word:
            for text in texts:
                yield np.array(self.library.encode(text), np.uint32)
            return
        group, room = [], GROUP
        for text in texts:
            group.append(text)
            room -= len(text) + 1
            if room <= 0:
                yield from self._encode_group(group)
                group, room = [], GROUP
        if group:
            yield from self._encode_group(group)


def _pack(codec: PieceCodec, texts: pd.Series, begin: bool, end: bool) -> list[bytes]:
    before = np.array([codec.library.bos_id()] * begin, "<u4").tobytes()
    after = np.array([codec.library.eos_id()] * end, "<u4").tobytes()
    return [before + ids.astype("<u4").tobytes() + after for ids in codec.encode(texts.tolist())]


def _unpack(library: SentencePieceProcessor, packed: bytes | None) -> str | None:
    return None if packed is None else library.decode(np.frombuffer(packed, "<u4").tolist())


def encode_pieces(text: Column, model: str, begin: bool = True, end: bool = True) -> Column:
    """The ids of a text column, packed as little-endian unsigned 32-bit integers
    (``numpy.frombuffer(ids, "<u4")`` reads them).

    ``model`` is the path of a SentencePiece model on every executor. NULL counts
    as empty; an empty text has only the begin and end ids asked for.
    """

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = PieceCodec(model)
        for texts in batches:
            yield pd.Series(_pack(codec, texts, begin, end), dtype=object)

    return encode(F.coalesce(text, F.lit("")))


def decode_pieces(ids: Column, model: str) -> Column:
    """The text of packed ids; begin and end ids leave nothing, NULL stays NULL."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        library = SentencePieceProcessor(model_file=model)
        for packed in batches:
            yield pd.Series([_unpack(library, p) for p in packed], dtype=object)

    return decode(ids)


def encode_and_decode(text: Column, model: str, begin: bool = True, end: bool = True) -> Column:
    """``ids`` as ``encode_pieces`` packs them and the ``text`` that they give back,
    in one pass and one Python worker a task."""

    @F.pandas_udf("struct<ids: binary, text: string>")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = PieceCodec(model)
        for texts in batches:
            ids = _pack(codec, texts, begin, end)
            yield pd.DataFrame({"ids": ids, "text": [_unpack(codec.library, p) for p in ids]}, dtype=object)

    return both(F.coalesce(text, F.lit("")))
