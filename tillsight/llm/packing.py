"""Pack tokenized documents into fixed-length training sequences.

Overlong documents are first cut into full windows. What is left of each
document is packed by best-fit decreasing: the longest piece first, each into
the open sequence with the least room that still takes it. A segment tree over
remaining capacities finds that sequence in a few steps.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillsight.llm.word_bpe import WordBpe

PIECES_PER_GROUP = 100_000


class OpenSequences:
    """Open sequences by remaining capacity. ``most[node]`` tells whether any
    sequence below a node is open, over a tree whose leaves are capacities."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.held: list[list[tuple[int, int]]] = [[] for _ in range(self.leaves)]

    def add(self, room: int, sequence: tuple[int, int]) -> None:
        self.held[room].append(sequence)
        node = room + self.leaves
        while node:
            self.open[node] += 1
            node >>= 1

    def take(self, length: int) -> tuple[int, tuple[int, int]] | None:
        """Remove and return the tightest sequence with room for ``length``."""
        node = length + self.leaves
        while not self.open[node]:
            while node & 1:  # a right child: the next capacities lie higher up
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        room, up = node - self.leaves, node
        while up:
            self.open[up] -= 1
            up >>= 1
        return room, self.held[room].pop()


def best_fit(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sequence and offset of each piece, and the number of sequences."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    tree, used = OpenSequences(window), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        room, (s, _) = tree.take(n) or (window, (used, 0))
        used += s == used
        sequence[i], offset[i] = s, window - room
        if room > n:
            tree.add(room - n, (s, 0))
    return sequence, offset, used


def cut_pieces(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1,
               id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Every document's token ids, closed by ``end_id``, cut into pieces of at
    most ``window``: id, ``start``, ``length``, ``ids_crc32`` (of little-endian
    32-bit ids), ``doc_tokens`` and, if asked for, the ``ids`` themselves."""
    id_type = docs.select(id_col).schema[0].dataType
    kept = docs.select(F.col(id_col).cast("string").alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    schema = "_id string, start long, length long, ids_crc32 long, doc_tokens long"

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = WordBpe(tokenizer)
        for batch in batches:
            rows: list[tuple] = []
            owner: list[int] = []
            for i, ids in enumerate(bpe.encode(batch["_text"].tolist())):
                data = np.append(ids, end_id).astype("<u4")
                for at in range(0, len(data), window):
                    piece = data[at : at + window]
                    rows.append((at, len(piece), zlib.crc32(piece), len(data), *([piece.astype("int32")] * with_ids)))
                    owner.append(i)
            out = pd.DataFrame(rows, columns=["start", "length", "ids_crc32", "doc_tokens", *["ids"] * with_ids])
            out.insert(0, "_id", batch["_id"].to_numpy()[owner])
            yield out

    pieces = kept.mapInPandas(cut, schema + ", ids array<int>" * with_ids)
    return pieces.select(F.col("_id").cast(id_type).alias(id_col), *pieces.columns[1:])


def pack_pieces(pieces: DataFrame, window: int = 2048) -> DataFrame:
    """``pieces`` (with ``length``) with ``sequence_id``, ``offset`` and
    ``padded_length``. A sequence is padded to the window, except one whose
    tokens number a power of two.

    Full windows are sequences of their own. The rest is packed in groups of
    about 100,000 pieces (10,000 if they carry their ids), dealt by a hash of
    each row, so at most the last few sequences of a group are padded much. An
    empty table stays empty.
    """
    columns = pieces.columns
    groups = max(1, -(-pieces.count() // (PIECES_PER_GROUP // (10 if "ids" in columns else 1))))
    spread = F.pmod(F.xxhash64(*columns, F.monotonically_increasing_id()), F.lit(groups)).cast("int")
    grouped = pieces.withColumn("_group", spread)
    added = [StructField(c, LongType()) for c in ("sequence_id", "offset", "padded_length")]

    def pack(group: pa.Table) -> pa.Table:
        lengths = group["length"].to_numpy()
        sequence, offset, used = best_fit(lengths, window)
        filled = np.bincount(sequence, lengths, minlength=used).astype("int64")
        padded = np.where(filled & (filled - 1) == 0, filled, window)[sequence]
        for name, values in (("sequence_id", sequence), ("offset", offset), ("padded_length", padded)):
            group = group.append_column(name, pa.array(values))
        return group

    packed = grouped.groupBy("_group").applyInArrow(pack, StructType([*grouped.schema, *added]))
    # Interleave the groups' own numbers: unique without a pass to count them.
    return packed.withColumn("sequence_id", F.col("sequence_id") * groups + F.col("_group")).select(
        *columns, "sequence_id", "offset", "padded_length")


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Pack all ``docs`` into sequences: one row per piece, as ``cut_pieces``
    gives them, with its place. NULL and empty texts are one ``end_id``;
    repeated rows are packed each; other columns are left out. The pieces are
    written to the checkpoint folder once, since packing needs their number."""
    pieces = cut_pieces(docs, tokenizer, window, end_id, id_col, text_col, with_ids)
    return pack_pieces(pieces.checkpoint(), window)
