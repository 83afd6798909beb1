"""Near-duplicate documents by SimHash and multi-index hashing.

A text's fingerprint has a bit set where more than half of its word shingles'
hashes have it. Two fingerprints that differ in at most ``2r + 1`` bits differ
in at most ``r`` within one of their two halves. So each half is looked up in a
table with all values of a small Hamming ball around it, and what is found is
verified over all 64 bits.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.operators.components import connected_components
from tillsight.sources.storage import shared_root

SHINGLES_AT_ONCE = 1 << 16
HALF = 32
SEED = 42


def fingerprint_of(text: str, shingle: int = 3) -> int:
    """Unsigned 64-bit fingerprint. A-Z are lower-cased, words are split at
    ASCII white space, repeated shingles count each time. A text of fewer words
    than a shingle is one shingle; one without words has fingerprint 0."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        words, shingle = [b" ".join(words)], 1
    total, n = np.zeros(64, np.int64), len(words) - shingle + 1
    for at in range(0, n, SHINGLES_AT_ONCE):
        part = words[at : at + SHINGLES_AT_ONCE + shingle - 1]
        grams = map(b" ".join, zip(*(part[i:] for i in range(shingle)))) if shingle > 1 else part
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(SEED)), np.uint64).astype(">u8")
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * total > n).tobytes(), "big")


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """Signed long with the bits of ``fingerprint_of``; NULL text has none set."""

    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint_of(t, shingle) for t in texts], np.uint64).view(np.int64))

    return simhash(F.coalesce(text, F.lit("")))


def _ball(value: Column, radius: int) -> Column:
    """Values of ``HALF`` bits that follow from clearing up to ``radius`` bits or
    from moving one set bit for each other, once each."""
    masks = [sum(1 << i for i in c) for n in range(radius + 1) for c in combinations(range(HALF), n)]
    return F.transform(F.array(*[F.lit(m).cast("long") for m in masks]), lambda m: value.bitwiseXOR(m))


def similar_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs ``a < b`` of distinct values of the column ``fp`` that differ in at
    most ``max_bits`` bits, each pair once."""
    one = prints.select("fp").where("fp IS NOT NULL").distinct()
    halves = F.array(
        F.struct(F.lit(0).alias("half"), F.shiftrightunsigned("fp", HALF).alias("bits")),
        F.struct(F.lit(1).alias("half"), F.col("fp").bitwiseAND((1 << HALF) - 1).alias("bits")))
    table = one.select(F.col("fp").alias("b"), F.explode(halves).alias("h")).select("b", "h.half", "h.bits")
    probes = table.select(F.col("b").alias("a"), "half", F.explode(_ball(F.col("bits"), max_bits // 2)).alias("bits"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return probes.join(table, ["half", "bits"]).where((F.col("a") < F.col("b")) & near).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, max_bits: int = 2, shingle: int = 3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, its ``fp`` and ``component_id``, the
    smallest id that a chain of fingerprints at most ``max_bits`` apart leads to.

    Equal fingerprints are folded before the search, so a group of copies costs
    one lookup. Texts without words have fingerprint 0 and link like any other.
    Rows without an id take part, but name no component unless all of it lacks
    ids (then NULL). Other columns are left out.
    """
    shared_root(docs.sparkSession)
    signed = docs.select(F.col(id_col), fingerprint(F.col(text_col), shingle).alias("fp")).checkpoint()
    prints = signed.groupBy("fp").agg(F.min(id_col).alias("least"))
    linked = connected_components(similar_fingerprints(signed, max_bits))
    placed = prints.join(linked, prints.fp == linked.node, "left").select(
        "fp", "least", F.coalesce("component", "fp").alias("component"))
    names = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    return signed.join(placed.join(names, "component").select("fp", "component_id"), "fp").select(
        id_col, "fp", "component_id")
