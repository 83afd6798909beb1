"""Count the tokens of every text with a byte-pair vocabulary."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.word_bpe import WordBpe


def token_count(text: Column, tokenizer: str) -> Column:
    """Number of tokens of a text column (long; NULL and empty texts have 0).

    ``tokenizer`` is the path of the vocabulary file on every executor. Words
    of a batch are held as ragged arrays that merge their lowest-ranked pairs
    together, round by round (see ``word_bpe``).
    """

    @F.pandas_udf("bigint")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = WordBpe(tokenizer)
        for texts in batches:
            yield pd.Series([len(ids) for ids in bpe.encode(texts.tolist())], dtype="int64")

    return count(F.coalesce(text, F.lit("")))


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``, repeated rows included: the id, ``n_bytes``
    (UTF-8), ``n_tokens`` and ``over_limit``. Other columns are left out."""
    return docs.select(
        F.col(id_col),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col(text_col), tokenizer).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
