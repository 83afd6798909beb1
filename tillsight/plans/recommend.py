"""Products that a customer has not bought yet and is likely to want."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.plans.customers import with_customer
from tillsight.sources.storage import shared_root

PRODUCT = ["category", "brand", "name"]


def customer_products(sales: DataFrame, holdout_days: int = 28) -> tuple[DataFrame, DataFrame]:
    """Lines per customer and product, up to ``holdout_days`` before the latest sale
    and after that day."""
    lines = with_customer(sales).where("date IS NOT NULL").select(
        F.col("customer").alias("customer_display"), *PRODUCT, F.to_date("date").alias("day"))
    last = lines.agg(F.max("day")).first()[0]
    known = F.col("day") <= F.date_sub(F.lit(last).cast("date"), holdout_days)
    keys = ["customer_display", *PRODUCT]
    return tuple(lines.where(part).groupBy(*keys).agg(F.count(F.lit(1)).alias("lines")) for part in (known, ~known))


def _number(*columns: str) -> Column:
    """A number for the factor model. Two products or customers that share one by
    chance only share their factors; everything else goes by the full columns."""
    return F.xxhash64(*columns).bitwiseAND(F.lit(0x7FFFFFFF)).cast("int")


def recommend_products(bought: DataFrame, k: int = 10, groups: int = 8, rank: int = 8, seed: int = 5) -> DataFrame:
    """``customer_display`` and ``rank`` (from 1) of the ``k`` products that suit each
    customer of ``bought`` best among those they have none of.

    Factors of customers and products are learned from who bought what. Customers with
    like factors form one of ``groups`` tastes. Each taste ranks all products once, by
    how well they fit it times how often they sell.
    A customer who has bought n products finds k others among the first k + n of the
    list, so only these are looked up, and customers never meet all products.
    """
    shared_root(bought.sparkSession)
    bought = bought.withColumns({"user": _number("customer_display"), "item": _number(*PRODUCT)}).checkpoint()
    if bought.isEmpty():
        return bought.select("customer_display", F.lit(0).alias("rank"), *PRODUCT)
    model = ALS(rank=rank, maxIter=8, regParam=0.1, implicitPrefs=True, alpha=4.0, seed=seed,
                userCol="user", itemCol="item", ratingCol="lines").fit(bought)
    users = model.userFactors.select(F.col("id").alias("user"), array_to_vector("features").alias("features"))
    tastes = KMeans(k=groups, seed=seed, maxIter=10).fit(users)
    centres = F.array(*[F.struct(F.lit(i).alias("taste"), F.lit([float(x) for x in c]).alias("centre"))
                        for i, c in enumerate(tastes.clusterCenters())])

    products = bought.groupBy(*PRODUCT, "item").agg(F.sum("lines").alias("sold"))
    fit = F.aggregate(F.zip_with("centre", "features", lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
    scored = products.join(model.itemFactors.withColumnRenamed("id", "item"), "item").select(
        *PRODUCT, "sold", "features", F.inline(centres)).withColumn("worth", fit * F.col("sold"))
    best = Window.partitionBy("taste").orderBy(F.desc("worth"), F.desc("sold"), *PRODUCT)
    ranked = scored.select("taste", F.row_number().over(best).alias("place"), *PRODUCT)

    customers = bought.groupBy("customer_display", "user").agg(F.count(F.lit(1)).alias("n"))
    taste = tastes.transform(users).select("user", F.col("prediction").alias("taste"))
    looked_up = customers.join(taste, "user").select(
        "customer_display", "taste", F.explode(F.sequence(F.lit(1), (F.col("n") + k).cast("int"))).alias("place"))
    new = looked_up.join(ranked, ["taste", "place"]).join(bought, ["customer_display", *PRODUCT], "left_anti")
    order = Window.partitionBy("customer_display").orderBy("place")
    return new.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("customer_display", "rank", *PRODUCT)
