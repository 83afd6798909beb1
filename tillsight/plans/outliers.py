"""Bills whose total is extreme for their store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators.quantiles import exact_quantiles


def bill_total_outliers(bill_totals: DataFrame, fence: float = 3.0) -> DataFrame:
    """Bills above q3 + fence * (q3 - q1) of their store's bill totals.

    The store is the part of the bill number before the first '/'. Quartiles
    are exact, interpolating linearly between ranks, and are found without
    gathering any store's bills in one task (see ``exact_quantiles``).
    """
    b = bill_totals.where(F.col("number").contains("/")).withColumn(
        "store_code", F.substring_index("number", "/", 1)
    )
    q = exact_quantiles(b, ["store_code"], "total", [0.25, 0.75])
    q = q.select("store_code", (F.col("q1") + fence * (F.col("q1") - F.col("q0"))).alias("threshold"))
    return b.join(q, "store_code").where(F.col("total").cast("double") > F.col("threshold")).select(
        "number", "store_code", "total", "threshold"
    )
