"""Customer order totals, segments and the daily order summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions import mean_as_double, purchase_frequency, segment
from patronage.functions.columns import MONEY_SUM
from patronage.operators.scoring import CUSTOMER_KEY, customer_copies, order_partials

ENRICHED_CUSTOMER_COLUMNS = CUSTOMER_KEY + ["days_since_signup", "email_domain"]

CUSTOMER_ORDERS_COLUMNS = ENRICHED_CUSTOMER_COLUMNS + [
    "total_orders", "total_revenue", "avg_order_value", "first_order_date", "last_order_date",
]

# Status labels counted by the daily summary (exact, case-sensitive).
SUMMARY_STATUSES = ["completed", "pending", "shipped"]
# Size bands counted by the daily summary.
SUMMARY_SIZES = ["large", "medium", "small"]


def customer_orders_from_partials(tuples: DataFrame, partials: DataFrame) -> DataFrame:
    """Per-customer totals from customer tuples (with copy counts) and per-id order partials.

    Customers without orders keep a row with zero totals and NULL dates.
    """
    joined = tuples.join(partials, "customer_id", "left")
    copies = F.col("copies")
    revenue = (F.col("amount_sum") * copies).cast(MONEY_SUM)
    return joined.select(
        *ENRICHED_CUSTOMER_COLUMNS,
        F.coalesce(F.col("ids") * copies, F.lit(0).cast("long")).alias("total_orders"),
        F.coalesce(revenue, F.lit(0).cast(MONEY_SUM)).alias("total_revenue"),
        F.coalesce(mean_as_double(revenue, F.col("amounts") * copies), F.lit(0.0)).alias("avg_order_value"),
        "first_order_date", "last_order_date",
    )


def customer_orders(customers_enriched: DataFrame, orders: DataFrame) -> DataFrame:
    """Order totals per customer record, keeping customers who never ordered.

    ``customers_enriched`` is the enriched customer table, ``orders`` the staged
    orders. Identical repeated customer records form one row whose totals count
    each order once per copy; orders of unknown customers are absent.
    """
    return customer_orders_from_partials(
        customer_copies(customers_enriched, ENRICHED_CUSTOMER_COLUMNS), order_partials(orders))


def customer_orders_from_join(customers_enriched: DataFrame, orders: DataFrame) -> DataFrame:
    """The same totals from the row-level left join (small inputs, checks)."""
    c, o = customers_enriched.alias("c"), orders.alias("o")
    joined = c.join(o, F.col("c.customer_id") == F.col("o.customer_id"), "left")
    total = F.sum("o.order_amount")
    return joined.groupBy(*[F.col(f"c.{k}") for k in ENRICHED_CUSTOMER_COLUMNS]).agg(
        F.count("o.order_id").alias("total_orders"),
        F.coalesce(total, F.lit(0).cast(MONEY_SUM)).alias("total_revenue"),
        F.coalesce(mean_as_double(total, F.count("o.order_amount")), F.lit(0.0)).alias("avg_order_value"),
        F.min("o.order_date").alias("first_order_date"),
        F.max("o.order_date").alias("last_order_date"),
    )


def customer_segments(customer_orders_df: DataFrame) -> DataFrame:
    """A value segment from revenue and a purchase-frequency label from the order count."""
    return customer_orders_df.select(
        "customer_id", "first_name", "last_name", "email",
        "total_orders", "total_revenue", "avg_order_value",
        segment("total_revenue").alias("customer_segment"),
        purchase_frequency("total_orders").alias("purchase_frequency"),
    )


def customer_360(customer_orders_df: DataFrame, lifetime_value: DataFrame, web_sessions: DataFrame) -> DataFrame:
    """Order totals, segment, lifetime-value tier and web activity of every customer, side by side.

    Takes the three marts. Customers without orders have no score or tier, those
    without web events have zeros. Web activity belongs to the id, so records that
    share an id show the same figures.
    """
    scores = lifetime_value.select(*[F.col(k).alias(f"_{k}") for k in CUSTOMER_KEY], "clv_score", "clv_tier")
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in CUSTOMER_KEY]
    activity = web_sessions.select("customer_id", "event_count", "page_views", "add_to_carts", "purchases", "converted")
    return (customer_orders_df.join(scores, same, "left").join(activity, "customer_id", "left")
            .select(*CUSTOMER_KEY, "total_orders", "total_revenue",
                    segment("total_revenue").alias("customer_segment"),
                    purchase_frequency("total_orders").alias("purchase_frequency"), "clv_score", "clv_tier",
                    *[F.coalesce(c, F.lit(0)).alias(c)
                      for c in ["event_count", "page_views", "add_to_carts", "purchases"]],
                    F.coalesce("converted", F.lit(False)).alias("converted")))


def _summary_measures() -> list:
    total = F.sum("order_amount")
    measures = [
        F.count("order_id").alias("total_orders"),
        total.alias("daily_revenue"),
        mean_as_double(total, F.count("order_amount")).alias("avg_order_value"),
    ]
    measures += [F.count_if(F.col("order_status") == F.lit(s)).alias(f"{s}_orders")
                 for s in SUMMARY_STATUSES]
    measures += [F.count_if(F.col("order_size_category") == F.lit(s)).alias(f"{s}_orders")
                 for s in SUMMARY_SIZES]
    return measures


ORDER_SUMMARY_COLUMNS = (["order_date", "unique_customers", "total_orders", "daily_revenue",
                          "avg_order_value"]
                         + [f"{s}_orders" for s in SUMMARY_STATUSES + SUMMARY_SIZES])


def order_summary(orders_enriched: DataFrame) -> DataFrame:
    """One row per order date: distinct buyers, orders, revenue, mean, status and size counts.

    Newest date first; dates without orders are absent. The distinct count is
    exact: Spark plans it as a first aggregation on (date, customer) followed
    by a count per date, so no per-date set is ever held in memory.
    """
    agg = orders_enriched.groupBy("order_date").agg(
        F.count_distinct("customer_id").alias("unique_customers"), *_summary_measures())
    return agg.select(*ORDER_SUMMARY_COLUMNS).orderBy(F.col("order_date").desc_nulls_last())


# log2 of the HLL sketch's register count: a relative standard error near
# 0.4% at any size (a 5% miss would be a 12-sigma event), about 64 KB per day
# at most. Small days stay in the sketch's exact list and set modes.
HLL_LG_CONFIG_K = 16


def approx_daily_unique_customers(orders: DataFrame, lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """Daily order counts with a HyperLogLog estimate of distinct buyers.

    For feeds where an exact distinct count per day is too costly: each task
    builds one sketch per day and only sketches are shuffled and merged, so
    the (day, buyer) pairs never move. Repeated rows never change a sketch.
    """
    return orders.groupBy(F.col("order_date").cast("date").alias("order_date")).agg(
        F.count("order_id").alias("total_orders"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)), F.lit(0))
        .cast("double").alias("approx_unique_customers"),
    )
