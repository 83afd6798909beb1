"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. Rotating the vectors by their
place and multiplying them binds three letters into a trigram vector; adding
those bundles a text into one vector. A language's prototype is the bundle of
its training texts, and a text belongs to the nearest prototype by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
SYMBOLS = 64  # a gap between words, a to z, and 37 classes for all other letters
UNKNOWN = "und"
CHUNK = 1 << 20


def _symbols() -> np.ndarray:
    table = np.zeros(0x110000, np.uint8)
    for c in range(0x110000):
        if chr(c).isalpha():
            low = ord(chr(c).lower()[0])
            table[c] = low - 96 if low < 128 else 27 + low * 2654435761 % (1 << 32) % (SYMBOLS - 27)
    return table


class TextVectors:
    """Bundled trigram vectors of texts. Trigram vectors are bound once and kept."""

    def __init__(self) -> None:
        self.symbol = _symbols()
        letters = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (SYMBOLS, DIMENSIONS))
        self.places = [np.roll(letters, 2 - i, axis=1) for i in range(3)]
        self.row = np.full(SYMBOLS**3, -1, np.int32)
        self.bound = np.empty((0, DIMENSIONS), np.float32)

    def _bind(self, trigrams: np.ndarray) -> np.ndarray:
        new = trigrams[self.row[trigrams] < 0]
        if len(new):
            a, b, c = self.places
            made = a[new >> 12] * b[new >> 6 & 63] * c[new & 63]
            self.row[new] = len(self.bound) + np.arange(len(new))
            self.bound = np.concatenate([self.bound, made.astype(np.float32)])
        return self.row[trigrams]

    def _trigrams(self, text: str) -> np.ndarray:
        s = self.symbol[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
        s = np.concatenate([[0], s, [0]]).astype(np.int32)
        s = s[(s > 0) | (np.roll(s, 1) > 0)]  # one gap between words, however wide
        s = np.concatenate([[0], s])
        return s[:-2] << 12 | s[1:-1] << 6 | s[2:] if len(s) > 2 else s[:0]

    def bundle(self, texts: list[str]) -> np.ndarray:
        """One vector per text; texts without a letter get zeros."""
        out = np.zeros((len(texts), DIMENSIONS), np.float32)
        for first in range(0, len(texts), 256):
            grams, owner = [], []
            for i, text in enumerate(texts[first : first + 256]):
                for at in range(0, len(text), CHUNK):  # two characters of overlap: no trigram is lost
                    grams.append(self._count(self._trigrams(text[max(0, at - 2) : at + CHUNK])))
                    owner.append(i)
            present = np.unique(np.concatenate([u for u, _ in grams])) if grams else []
            if not len(present):
                continue
            counts = np.zeros((min(256, len(texts) - first), len(present)), np.float32)
            for i, (u, n) in zip(owner, grams):
                counts[i, np.searchsorted(present, u)] += n
            rows = self._bind(present)
            out[first : first + 256] = counts @ self.bound[rows]
        return out

    @staticmethod
    def _count(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(grams) < 5000:
            return np.unique(grams, return_counts=True)
        n = np.bincount(grams, minlength=SYMBOLS**3)
        u = np.flatnonzero(n)
        return u, n[u]


@dataclass
class LanguageModel:
    """Unit prototypes, one row per language."""

    languages: list[str]
    prototypes: np.ndarray


def learn_languages(labelled: DataFrame, rows_per_language: int = 4000,
                    text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Prototypes from the rows of ``labelled`` that have a text and a language.

    About ``rows_per_language`` distinct whole texts of each language are learned
    from, chosen by a hash of the text; copies of a text count once. The driver gets one vector per language and
    task. Without labelled rows the model is empty and predicts ``und``.
    """
    known = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    texts = known.select("lang", F.xxhash64("text").alias("text")).distinct()
    sizes = {r["lang"]: r["n"] for r in texts.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, DIMENSIONS), np.float32))
    rates = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, rows_per_language / n)])
    draw = F.shiftrightunsigned(F.xxhash64("text", F.lit("draw")), 11) / F.lit(float(1 << 53))

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vectors, total = TextVectors(), {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                v = vectors.bundle(texts.tolist())
                norm = np.linalg.norm(v, axis=1, keepdims=True)
                total[lang] = total.get(lang, 0) + (v / np.maximum(norm, 1)).sum(axis=0, dtype=np.float64)
        yield pd.DataFrame({"lang": list(total), "vector": [v.tolist() for v in total.values()]})

    sample = known.where(draw < F.element_at(rates, F.col("lang"))).distinct().repartition(16)
    bundles: dict[str, np.ndarray] = {}
    for r in sample.mapInPandas(add, "lang string, vector array<double>").collect():
        bundles[r["lang"]] = bundles.get(r["lang"], 0) + np.array(r["vector"])
    languages = sorted(k for k, v in bundles.items() if np.any(v))
    table = np.array([bundles[k] / np.linalg.norm(bundles[k]) for k in languages], np.float32)
    return LanguageModel(languages, table.reshape(len(languages), DIMENSIONS))


def identify(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang`` and ``score`` (the cosine with its prototype, 0 to 1).
    NULL, and texts without any letter, are ``und`` with score 0."""

    @F.pandas_udf("lang string, score double")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        vectors = TextVectors()
        for texts in batches:
            v = vectors.bundle(texts.tolist())
            norm = np.linalg.norm(v, axis=1)
            if not model.languages:
                norm[:] = 0
                cosine = np.zeros((len(v), 1))
            else:
                cosine = v @ model.prototypes.T / np.maximum(norm, 1)[:, None]
            best = cosine.argmax(axis=1) if len(v) else np.zeros(0, int)
            names = np.array([*model.languages, UNKNOWN], object)
            score = np.clip(cosine[np.arange(len(v)), best], 0, 1).astype(float)
            yield pd.DataFrame({"lang": names[np.where(norm > 0, best, len(names) - 1)],
                                "score": np.where(norm > 0, score, 0.0)})

    return nearest(F.coalesce(text, F.lit("")))
