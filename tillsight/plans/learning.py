"""Learned models: category texts, daily sales forecasts, customer segments.

Training and scoring run as Spark ML pipelines or as DataFrame aggregates,
so they scale with the cluster like the reports do.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, IndexToString, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions import category_key, category_label
from tillsight.plans.cleaning import category_map
from tillsight.plans.customers import DEFAULT_AS_OF, customer_rfm

OTHER_LABEL = "Other"


def text_tokens(text_col: str) -> F.Column:
    """Tokens of a category text: its lower-case words, the character
    trigrams of each word with boundary marks, and the fixed rules' label."""
    key = category_key(text_col)
    words = F.filter(F.split(key, r"[^\p{L}\p{N}&]+"), lambda w: w != "")
    grams = F.flatten(F.transform(words, lambda w: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(F.concat(F.lit("<"), w, F.lit(">"))) - 2, F.lit(1))),
        lambda i: F.substring(F.concat(F.lit("<"), w, F.lit(">")), i, 3),
    )))
    rule = F.array(F.concat(F.lit("rule="), F.coalesce(category_label(text_col), F.lit("none"))))
    return F.concat(F.transform(words, lambda w: F.concat(F.lit("w="), w)), grams, rule)


def category_text_classifier(labels: DataFrame, raw: DataFrame, holdout_every: int = 5) -> DataFrame:
    """Learn the staff labels of category texts and predict a category for
    the held-out labelled texts and for every till text the rules leave
    unmatched.

    Features are hashed word and character-trigram tokens of the lower-cased
    text, so case never changes a prediction; the model is multinomial
    logistic regression.
    """
    lab = labels.withColumn("tokens", text_tokens("raw_text"))
    # The optimiser passes over the training rows many times; keep them
    # cached instead of re-reading and re-tokenising them on every pass.
    train = lab.where(F.col("text_id") % holdout_every != 0).select("label", "tokens").cache()
    held = lab.where(F.col("text_id") % holdout_every == 0).select("text_id", "raw_text", "tokens")
    unmatched = (
        raw.where(F.col("category").isNotNull() & (F.col("category") != ""))
        .select(F.col("category").alias("raw_text"))
        .distinct()
        .where(category_label("raw_text").isNull())
        .select(F.lit(None).cast("bigint").alias("text_id"), "raw_text", text_tokens("raw_text").alias("tokens"))
    )
    indexer = StringIndexer(inputCol="label", outputCol="y", handleInvalid="keep")
    pipe = Pipeline(stages=[
        indexer,
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 15),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="y", regParam=0.01, maxIter=50),
    ])
    model = pipe.fit(train)
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_label",
                             labels=model.stages[0].labelsArray[0])
    scored = to_label.transform(model.transform(held.unionByName(unmatched)))
    return scored.select("text_id", "raw_text", "predicted_label")


def category_text_review(labels: DataFrame, raw: DataFrame) -> DataFrame:
    """Every till category text that the rules leave unmatched, with its line count
    and the category that the classifier suggests."""
    suggested = category_text_classifier(labels, raw).where("text_id IS NULL").select(
        F.col("raw_text").alias("raw_category"), F.col("predicted_label").alias("suggested_label"))
    unmatched = category_map(raw).where("label IS NULL")
    return unmatched.join(suggested, "raw_category").select("raw_category", "lines", "suggested_label")


def daily_sales_forecast(daily: DataFrame, horizon: int = 14, level_days: int = 28,
                         season_weeks: int = 8) -> DataFrame:
    """Forecast each category's sales for the last ``horizon`` days from the
    days before them: recent daily level times a weekday profile.

    Both parts are aggregates over a zero-filled calendar of each category's
    training days: the level is the mean of the last ``level_days`` days and
    the weekday factor the weekday's mean over the last ``season_weeks``
    weeks against the overall mean of those weeks.
    """
    # The last sale day fixes the calendar; it is one value, read once.
    last_day = daily.agg(F.max("sale_date")).first()[0]
    last = F.lit(last_day)
    cutoff = F.date_sub(last, horizon)
    cats = daily.select("category").distinct()
    span = daily.where(F.col("sale_date") <= cutoff).groupBy("category").agg(F.min("sale_date").alias("d0"))
    season_start = F.date_sub(cutoff, 7 * season_weeks - 1)
    cal = span.select(
        "category", F.explode(F.sequence(F.greatest("d0", season_start), cutoff)).alias("sale_date")
    )
    hist = cal.join(daily.select("category", "sale_date", "total_sales"), ["category", "sale_date"], "left").select(
        "category", "sale_date", F.coalesce(F.col("total_sales").cast("double"), F.lit(0.0)).alias("y")
    )
    recent = F.col("sale_date") > F.date_sub(cutoff, level_days)
    stats = hist.groupBy("category").agg(
        F.avg(F.when(recent, F.col("y"))).alias("level"), F.avg("y").alias("season_mean")
    )
    by_wd = hist.groupBy("category", F.weekday("sale_date").alias("wd")).agg(F.avg("y").alias("wd_mean"))
    future = cats.select("category", F.explode(F.sequence(F.date_add(cutoff, 1), last)).alias("sale_date"))
    f = future.withColumn("wd", F.weekday("sale_date")).join(stats, "category", "left").join(
        by_wd, ["category", "wd"], "left"
    )
    factor = F.when(F.col("season_mean") > 0, F.coalesce("wd_mean", F.lit(0.0)) / F.col("season_mean")).otherwise(1.0)
    return f.select(
        "category", "sale_date",
        (F.coalesce("level", F.lit(0.0)) * factor).cast("double").alias("forecast_sales"),
    )


def customer_segments_kmeans(sales: DataFrame, k: int = 4, seed: int = 7,
                             as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Customers clustered by recency, frequency and spend (k-means on
    standardised log features); customers without a dated line get the
    longest recency seen."""
    rfm = customer_rfm(sales, as_of).cache()
    worst = rfm.agg(F.max("recency_days")).first()[0] or 0
    feats = rfm.select(
        "customer_display", "recency_days", "bills", "lines", "spend",
        F.log1p(F.greatest(F.coalesce(F.col("recency_days"), F.lit(worst)), F.lit(0)).cast("double")).alias("r"),
        F.log1p(F.col("bills").cast("double")).alias("f"),
        F.log1p(F.greatest(F.col("spend").cast("double"), F.lit(0.0))).alias("m"),
    )
    feats = feats.cache()
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=["r", "f", "m"], outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed),
    ])
    model = pipe.fit(feats)
    return model.transform(feats).select(
        "customer_display", "recency_days", "bills", "lines", "spend", F.col("segment").cast("int")
    )


__all__ = [
    "OTHER_LABEL",
    "category_text_classifier",
    "category_text_review",
    "customer_segments_kmeans",
    "daily_sales_forecast",
]
