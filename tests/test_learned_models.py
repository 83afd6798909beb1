"""Quality of the text classifier and the forecast on held-out data, and of the segments."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillsight import queries
from tillsight.plans.cleaning import category_map
from tillsight.plans.learning import category_text_classifier


def test_classifier_on_held_out_labels(spark, data_root):
    """At least 70 percent right with 300 training rows; case makes no difference."""
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/category_labels.parquet")
    assert labels.where("text_id % 5 <> 0").count() >= 300
    raw = queries.raw_lines(spark, folder)
    found = category_text_classifier(labels, raw).cache()
    held = found.join(labels.select("text_id", "label"), "text_id")
    assert held.count() == labels.where("text_id % 5 = 0").count()
    assert held.where("label = predicted_label").count() >= 0.7 * held.count()
    unmatched = category_map(raw).where("label IS NULL").select("raw_category").collect()
    new = [r.raw_text for r in found.where("text_id IS NULL").collect()]
    assert sorted(new) == sorted(r.raw_category for r in unmatched)
    by_case = found.groupBy(F.lower("raw_text")).agg(F.count_distinct("predicted_label").alias("n"))
    assert by_case.where("n > 1").isEmpty()


def test_forecast_of_the_last_two_weeks(spark, data_root):
    """At most 30 percent off for every category with 2,000 lines in these days."""
    folder = f"{data_root}/sf0.1"
    actual = queries.daily_category_sales(spark, folder).cache()
    last = actual.agg(F.max("sale_date")).first()[0]
    forecast = queries.daily_sales_forecast(spark, folder).cache()
    assert forecast.count() == 14 * actual.select("category").distinct().count()
    assert forecast.agg(F.datediff(F.max("sale_date"), F.min("sale_date"))).first()[0] == 13
    assert forecast.agg(F.max("sale_date")).first()[0] == last
    both = forecast.join(actual, ["category", "sale_date"], "left").fillna(0, ["lines"]).withColumn(
        "sales", F.coalesce(F.col("total_sales").cast("double"), F.lit(0.0)))
    sums = both.groupBy("category").agg(
        F.sum("lines").alias("lines"), F.sum("sales").alias("sales"), F.sum(F.abs(F.col("sales") - F.col("forecast_sales"))).alias("off"))
    busy = sums.where("lines >= 2000").collect()
    assert busy and all(r.off <= 0.3 * r.sales for r in busy)


def test_segments_tell_customers_apart(spark, sf001):
    """Every customer has one segment, and segments differ in what they stand for."""
    found = queries.customer_segments_kmeans(spark, sf001).cache()
    rfm = queries.customer_rfm(spark, sf001)
    assert found.count() == found.select("customer_display").distinct().count() == rfm.count()
    groups = found.groupBy("segment").agg(F.count("*").alias("n"), F.avg("spend").alias("spend"), F.avg("recency_days").alias("recency")).collect()
    assert len(groups) == 4 and all(g.n > 0 for g in groups)
    assert max(g.spend for g in groups) > 2 * min(g.spend for g in groups)
