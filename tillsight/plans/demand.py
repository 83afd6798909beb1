"""Why sales moved: products that ran out, prices, volumes and the range on offer,
and which customers will come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.operators import sum0
from tillsight.plans.customers import customer_days


def likely_stockouts(mart: DataFrame, min_missed: float = 5) -> DataFrame:
    """Runs of a store's trading days on which a product it sells regularly did not
    sell, with the sales missed at the product's usual rate.

    A run counts if at least ``min_missed`` selling days were to be expected in it.
    Trading days are numbered per store, so a run is a jump between the numbers of
    two selling days, or from the last one to the store's last trading day.
    """
    lines = mart.where("store_code IS NOT NULL AND sale_date IS NOT NULL")
    store = Window.partitionBy("store_code")
    by_day = store.orderBy("sale_date")
    trading = lines.select("store_code", "sale_date").distinct().select(
        "store_code", "sale_date", F.row_number().over(by_day).alias("n"), F.count(F.lit(1)).over(store).alias("n_last"),
        F.lag("sale_date").over(by_day).alias("day_before"), F.lead("sale_date").over(by_day).alias("day_after"),
        F.max("sale_date").over(store).alias("last_day"))
    sold = lines.where("product_id IS NOT NULL AND quantity > 0").groupBy("store_code", "product_id", "sale_date").agg(
        sum0("totalAmount").alias("sales")).join(trading, ["store_code", "sale_date"])
    product = Window.partitionBy("store_code", "product_id")
    following = product.orderBy("n")
    gaps = sold.select(
        "store_code", "product_id", F.col("day_after").alias("gap_start"),
        F.coalesce(F.lead("day_before").over(following), "last_day").alias("gap_end"),
        (F.coalesce(F.lead("n").over(following), F.col("n_last") + 1) - F.col("n") - 1).cast("long").alias("days"),
        (F.col("n_last") - F.min("n").over(product) + 1).alias("span_days"),
        F.count(F.lit(1)).over(product).alias("selling_days"), F.sum("sales").over(product).alias("sales"))
    return gaps.where((F.col("days") > 0) & (F.col("days") * F.col("selling_days") >= min_missed * F.col("span_days"))).select(
        "store_code", "product_id", "gap_start", "gap_end", "days",
        (F.col("days") * F.col("sales").cast("double") / F.col("span_days")).alias("missed_sales"))


def sales_change_drivers(sales: DataFrame) -> DataFrame:
    """The change of each category's sales from one month to the next, split into
    units sold, price, and products that came or went.

    Every month of a product counts once as this month and once as the month before
    the next one, so both meet by aggregation, without a join.
    """
    products = sales.where("date IS NOT NULL").groupBy(
        F.trunc("date", "month").alias("month"), "category", "brand", "name").agg(
        sum0("totalAmount").alias("s"), sum0("quantity").alias("q"))
    roles = products.select("category", "brand", "name", "s", "q", F.explode(F.array(
        F.struct("month", F.lit(True).alias("now")),
        F.struct(F.add_months("month", 1).alias("month"), F.lit(False).alias("now")))).alias("r"))
    now = F.col("r.now")
    pairs = roles.groupBy("r.month", "category", "brand", "name").agg(
        F.bool_or(now).alias("has1"), F.bool_or(~now).alias("has0"),
        *[sum0(F.when(now if k else ~now, F.col(c))).alias(f"{c}{k}") for c in "sq" for k in (0, 1)])
    both = (F.col("q0") > 0) & (F.col("q1") > 0)
    s0, q0, change = F.col("s0").cast("double"), F.col("q0").cast("double"), F.col("s1") - F.col("s0")
    volume = F.when(both, s0 * (F.col("q1") - F.col("q0")).cast("double") / q0).otherwise(0.0)
    effects = pairs.withColumns({"volume": volume, "price": F.when(both, change.cast("double") - volume).otherwise(0.0)})
    return effects.groupBy("month", "category").agg(
        sum0("s1").alias("sales"), sum0("s0").alias("prev_sales"), F.sum("volume").alias("volume_effect"),
        F.sum("price").alias("price_effect"), sum0(F.when(~both, change)).alias("range_effect"),
        (F.bool_or("has0") & F.bool_or("has1")).alias("two_months")).where("two_months").drop("two_months")


HABIT_DAYS = 84
PRIOR = 20  # customers' worth of the overall rate that each habit's own rate starts from


def _habits(days: DataFrame, until) -> DataFrame:
    """How often and how recently each customer known by a date had bought, in steps."""
    return days.where(F.col("sale_date") <= until).groupBy("customer").agg(
        F.least(F.count_if(F.col("sale_date") > F.date_sub(until, HABIT_DAYS)), F.lit(10)).alias("often"),
        F.least(F.floor(F.datediff(until, F.max("sale_date")) / 14), F.lit(6)).alias("since"))


def customer_return_forecast(sales: DataFrame, horizon: int = 28) -> DataFrame:
    """For each customer known ``horizon`` days before the last sale, the chance of
    buying again in those days, learned from the days before them only.

    One period earlier, customers are grouped by how often and how recently they had
    bought, and the share of each group that came back is counted. Small groups lean
    on the overall share. Without an earlier period to learn from, the chance is 0.5.
    """
    days = customer_days(sales)
    last = F.lit(days.agg(F.max("sale_date")).first()[0]).cast("date")
    known, before = F.date_sub(last, horizon), F.date_sub(last, 2 * horizon)
    came = days.where((F.col("sale_date") > before) & (F.col("sale_date") <= known)).select(
        "customer", F.lit(1).alias("came")).distinct()
    groups = _habits(days, before).join(came, "customer", "left").groupBy("often", "since").agg(
        F.count(F.lit(1)).alias("n"), F.count("came").alias("came"))
    overall = groups.agg(F.sum("came") / F.sum("n")).first()[0]
    overall = 0.5 if overall is None else float(overall)
    rates = groups.select("often", "since", ((F.col("came") + PRIOR * overall) / (F.col("n") + PRIOR)).alias("rate"))
    # At most 77 groups.
    return _habits(days, known).join(F.broadcast(rates), ["often", "since"], "left").select(
        F.col("customer").alias("customer_display"), F.coalesce("rate", F.lit(overall)).alias("return_probability"))
