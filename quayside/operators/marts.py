"""Gold marts over the current silver orders and items, and the dashboard queries on them.

"Completed" always means ``order_status = 'COMPLETED'``, case-sensitive. Money is summed
as exact decimals and returned as double.

Scale notes: every mart is a map-side-combined aggregate, so a hot restaurant or date
costs one partial row per task. Items are summed per order *before* they meet orders, so
the join is one-to-one on ``order_id`` whatever the item fan-out. The only global
(single-partition) steps run on already-aggregated inputs: the rolling window over one row
per calendar day, and top-k lists of k rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MONEY = "decimal(28,10)"
COMPLETED = "COMPLETED"


def _exact_or_double(combine: Callable[[Column], Column], c: Column) -> Column:
    """``combine`` (a sum or mean) over exact decimals; over doubles if a value is too large
    for the decimal type."""
    exact = c.try_cast(MONEY)
    return F.when(F.count(c) == F.count(exact), _round_half_up(combine(exact), 10)).otherwise(combine(c))


def money_total(c: Column) -> Column:
    """The exact sum of an amount, as a double."""
    return _exact_or_double(F.sum, c)


def _mean(c: Column) -> Column:
    return _exact_or_double(lambda values: F.round(F.avg(values), 2), c)


def _completed() -> Column:
    return F.col("order_status") == F.lit(COMPLETED)


def _round_half_up(c: Column, places: int = 2) -> Column:
    """Round a decimal half up and return a double (``round`` on decimals is HALF_UP)."""
    return F.round(c, places).cast("double")


def orders_summary(orders: DataFrame) -> DataFrame:
    """Per ``order_date``: number of orders and revenue over all statuses."""
    return (orders.groupBy("order_date")
            .agg(F.count("order_id").alias("total_orders"),
                 money_total(F.col("amount")).alias("total_revenue")))


def restaurant_performance(orders: DataFrame) -> DataFrame:
    """Per restaurant: orders, completed orders, revenue and mean order value (all
    statuses, rounded half up to 2 places) and the last order date."""
    return (orders.groupBy("restaurant_id")
            .agg(F.count("order_id").alias("total_orders"),
                 F.count_if(_completed()).alias("completed_orders"),
                 money_total(F.col("amount")).alias("total_revenue"),
                 _mean(F.col("amount")).alias("avg_order_value"),
                 F.max("order_date").alias("last_order_date")))


def item_performance(items: DataFrame) -> DataFrame:
    """Per exact item name: quantity sold, revenue (quantity x price) and the unweighted
    mean price. No order is looked up, so items of any order count."""
    return (items.groupBy("item_name")
            .agg(F.sum("quantity").cast("bigint").alias("total_quantity_sold"),
                 money_total(F.col("quantity") * F.col("price")).alias("total_revenue"),
                 _mean(F.col("price")).alias("avg_price")))


def items_per_order(items: DataFrame) -> DataFrame:
    """``(order_id, items, quantity)``: item rows and quantity summed per order."""
    return (items.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("items"),
                 F.sum("quantity").cast("bigint").alias("quantity")))


def daily_business_summary(orders: DataFrame, items: DataFrame) -> DataFrame:
    """The flagship daily mart.

    Per ``order_date``: all orders, completed orders, failed orders (everything not
    completed, PLACED included), gross revenue, net revenue and mean value of completed
    orders (NULL when none), distinct restaurants, and the quantity of all items whose
    order falls on that date. Dates with no such item are left out.
    """
    per_order = items_per_order(items)
    o = orders.select("order_id", "order_date", "order_status", "restaurant_id", "amount")
    joined = o.join(per_order, "order_id", "left")
    completed = _completed()
    amount = F.col("amount")
    daily = (joined.groupBy("order_date")
             .agg(F.count("order_id").alias("total_orders"),
                  F.count_if(completed).alias("completed_orders"),
                  money_total(amount).alias("_gross"),
                  money_total(F.when(completed, amount)).alias("_net"),
                  F.count_distinct("restaurant_id").alias("unique_restaurants"),
                  F.sum("items").alias("_items"),
                  F.sum("quantity").alias("total_items_sold")))
    net = F.col("_net")
    return (daily.filter(F.col("_items") > 0)
            .select("order_date", "total_orders", "completed_orders",
                    (F.col("total_orders") - F.col("completed_orders")).alias("failed_orders"),
                    F.col("_gross").alias("total_revenue"),
                    net.alias("net_revenue"),
                    F.when(F.col("completed_orders") > 0,
                           net / F.col("completed_orders")).alias("avg_order_value"),
                    "unique_restaurants",
                    F.col("total_items_sold").cast("bigint").alias("total_items_sold")))


def customer_activity(orders: DataFrame) -> DataFrame:
    """Per date: distinct customers ordering for the first time, returning, and total.

    Works on distinct (customer, date) pairs, so a customer's rows per partition are
    bounded by the number of dates they ordered on.
    """
    pairs = orders.select("customer_id", "order_date").distinct()
    first = F.min("order_date").over(Window.partitionBy("customer_id"))
    flagged = pairs.withColumn("_new", F.col("order_date") == first)
    return (flagged.groupBy("order_date")
            .agg(F.count_if(F.col("_new")).alias("new_customers"),
                 F.count_if(~F.col("_new")).alias("returning_customers"),
                 F.count(F.lit(1)).alias("total_customers")))


ROLLING_KPIS = (
    ("total_orders", "rolling_7_days_avg_orders"),
    ("net_revenue", "rolling_7_days_avg_revenue"),
    ("avg_order_value", "rolling_7_days_aov"),
    ("completed_orders", "rolling_7_days_completed_orders"),
    ("failed_orders", "rolling_7_days_failed_orders"),
)


def rolling_7_day_kpis(daily: DataFrame) -> DataFrame:
    """Daily KPIs beside their means over the seven calendar days ending that day.

    Absent days are not zeros and NULLs are ignored. The frame is a RANGE over day
    numbers; it runs in one partition over one row per day, which stays small.
    """
    w = (Window.orderBy(F.unix_date(F.col("order_date")))
         .rangeBetween(-6, Window.currentRow))
    means = [F.avg(F.col(src)).over(w).alias(dst) for src, dst in ROLLING_KPIS]
    return (daily.select("order_date", "total_orders", "net_revenue", "avg_order_value",
                         "completed_orders", "failed_orders", *means)
            .orderBy(F.col("order_date").desc()))


def _top(perf: DataFrame, metric: str, k: int) -> DataFrame:
    """Top k by ``metric`` descending, ties by ``restaurant_id``, with a 1-based rank.

    ``orderBy().limit(k)`` plans as a distributed take-ordered; only k rows reach the
    ranking window.
    """
    top = perf.orderBy(F.col(metric).desc(), F.col("restaurant_id").asc()).limit(k)
    w = Window.orderBy(F.col(metric).desc(), F.col("restaurant_id").asc())
    return top.withColumn("rank", F.row_number().over(w))


def top_restaurants(perf: DataFrame, k: int = 10) -> DataFrame:
    """Top k by orders beside top k by revenue, paired by rank."""
    by_orders = _top(perf, "total_orders", k).select(
        "rank", F.col("restaurant_id").alias("order_res_id"), "total_orders")
    by_revenue = _top(perf, "total_revenue", k).select(
        "rank", F.col("restaurant_id").alias("revenue_res_id"), "total_revenue")
    return (by_orders.join(by_revenue, "rank")
            .select("rank", "order_res_id", "total_orders", "revenue_res_id",
                    "total_revenue")
            .orderBy("rank"))


def top_revenue_share(perf: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-revenue restaurants and each one's share of their combined revenue."""
    top = _top(perf, "total_revenue", k)
    total = F.sum("total_revenue").over(Window.partitionBy())
    return (top.select("restaurant_id", "total_revenue",
                       (F.col("total_revenue") * 100.0 / total).alias("share_pct"))
            .orderBy(F.col("total_revenue").desc(), "restaurant_id"))


def top_completion_rate(perf: DataFrame, k: int = 10) -> DataFrame:
    """The k restaurants with the highest completed share, in percent rounded half up."""
    rate = F.round(F.col("completed_orders").cast("decimal(20,0)") * 100
                   / F.col("total_orders").cast("decimal(20,0)"), 2)
    return (perf.filter(F.col("total_orders") > 0)
            .select("restaurant_id", rate.alias("_rate"))
            .orderBy(F.col("_rate").desc(), F.col("restaurant_id").asc())
            .limit(k)
            .select("restaurant_id", F.col("_rate").cast("double").alias("completion_rate")))


def approx_daily_unique_customers(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per date, a HyperLogLog++ estimate of distinct customers (relative sd ``rsd``).

    Sketches merge map-side, so the cost does not grow with a date's order count.
    """
    return (orders.groupBy("order_date")
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double")
                 .alias("approx_customers")))


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per restaurant: exact order count and approximate median and 90th percentile of
    the order amount (rank error at most ``1/accuracy`` of the count)."""
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return (orders.groupBy("restaurant_id")
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
            .select("restaurant_id", "orders", F.col("_q")[0].alias("p50_amount"),
                    F.col("_q")[1].alias("p90_amount")))
