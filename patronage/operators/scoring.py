"""Order patterns, customer scores, lifetime-value tiers and the tier report.

The order-level detail join multiplies rows: each customer record pairs with
every order of its id, once per demographic record of that id (or once when
there is none). The per-buyer statistics are computed without building that
join. Orders are first reduced to one partial row per customer id (map-side
combine absorbs hot accounts), customer records to one row per distinct
tuple with its copy count, demographics to a record count per id. The three
small aggregates are joined on the id and each statistic is scaled by
``copies * records``, which gives exactly what grouping the multiplied rows
would give, with one shuffle of the order feed instead of a skewed join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions import (
    clv_score,
    clv_tier,
    clv_weighted_sum,
    completion_rate,
    days_between,
    frequency_score,
    mean_as_double,
    monetary_score,
    reliability_score,
    round_half_away,
)
from patronage.functions.columns import MONEY, MONEY_SUM

CUSTOMER_KEY = ["customer_id", "first_name", "last_name", "email", "signup_date"]

PATTERN_COLUMNS = CUSTOMER_KEY + [
    "order_count", "total_spent", "avg_order_amount", "first_order_date",
    "last_order_date", "order_span_days", "completed_orders", "completed_revenue",
]

COMPLETED = "completed"

#: An account with more than one in this many orders is split into parts of about that size.
LARGEST_SHARE = 1000


def busy_accounts(orders: DataFrame) -> DataFrame:
    """Accounts that hold a large share of all orders, and into how many parts to split each.

    At most ``LARGEST_SHARE`` accounts can exceed that share, so the result is always
    small. The counts come from a frequent-items sketch; they only balance the work.
    """
    counted = orders.where(F.col("customer_id").isNotNull()).agg(
        F.expr(f"approx_top_k(customer_id, {LARGEST_SHARE})").alias("top"), F.count(F.lit(1)).alias("orders"))
    parts = F.ceil(F.col("count") * LARGEST_SHARE / F.col("orders")).cast("int")
    return (counted.select("orders", F.inline("top"))
            .select(F.col("item").alias("customer_id"), parts.alias("parts")).where("parts > 1"))


def int_customer_order_details(customers: DataFrame, orders: DataFrame,
                               demographics: DataFrame) -> DataFrame:
    """Every (customer record, order) pair of one id, with optional demographics.

    ``customers``, ``orders`` and ``demographics`` are the staged tables.
    Customers without orders and orders without a known customer are absent;
    a missing demographic record leaves its four columns NULL.

    Orders of busy accounts are dealt over several parts, and the customer rows of
    those accounts repeated for each part, so no task gets all orders of one account.
    """
    busy = F.broadcast(busy_accounts(orders))
    parts = F.coalesce("parts", F.lit(1))
    o = (orders.join(busy, "customer_id", "left")
         .withColumn("part", F.pmod(F.monotonically_increasing_id(), parts).cast("int")).alias("o"))
    c = (customers.join(busy, "customer_id", "left")
         .withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).alias("c"))
    d = demographics.alias("d")
    joined = (c.join(d, F.col("c.customer_id") == F.col("d.customer_id"), "left")
              .join(o, (F.col("c.customer_id") == F.col("o.customer_id")) & (F.col("c.part") == F.col("o.part"))))
    return joined.select(
        *[F.col(f"c.{k}") for k in CUSTOMER_KEY],
        F.col("d.country"), F.col("d.region"), F.col("d.age_group"), F.col("d.household_income"),
        F.col("o.order_id"), F.col("o.order_date"), F.col("o.order_amount"), F.col("o.order_status"),
        days_between(F.col("o.order_date"), F.col("c.signup_date")).alias("days_from_signup_to_order"),
    )


def order_partials(orders: DataFrame, key: str = "customer_id") -> DataFrame:
    """One partial row per customer id: the additive pieces of every order statistic.

    Orders with a NULL id can join no customer and are dropped first.
    """
    completed = F.col("order_status") == F.lit(COMPLETED)
    return (orders.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count("order_id").alias("ids"),
                 F.sum("order_amount").alias("amount_sum"),
                 F.count("order_amount").alias("amounts"),
                 F.min("order_date").alias("first_order_date"),
                 F.max("order_date").alias("last_order_date"),
                 F.count_if(completed).alias("completed_ids"),
                 F.sum(F.when(completed, F.col("order_amount"))
                       .otherwise(F.lit(0).cast(MONEY))).alias("completed_sum")))


def customer_copies(customers: DataFrame, key: list[str] = CUSTOMER_KEY) -> DataFrame:
    """Distinct customer tuples (NULLs equal) with how many records repeat each.

    Grouped by the whole tuple with map-side combine, so neither repeated
    records nor an id with many different records concentrate in one task;
    the join on the id that follows is left to adaptive skew splitting.
    """
    return customers.groupBy(*key).agg(F.count(F.lit(1)).alias("copies"))


def demographic_records(demographics: DataFrame) -> DataFrame:
    return demographics.groupBy("customer_id").agg(F.count(F.lit(1)).alias("records"))


def patterns_from_partials(tuples: DataFrame, partials: DataFrame,
                           records: DataFrame) -> DataFrame:
    """Scale per-id partials by ``copies * records`` into per-tuple order statistics."""
    joined = (tuples.join(partials, "customer_id", "inner")
              .join(records, "customer_id", "left"))
    weight = F.col("copies") * F.coalesce(F.col("records"), F.lit(1))
    spent = (F.col("amount_sum") * weight).cast(MONEY_SUM)
    return joined.select(
        *CUSTOMER_KEY,
        (F.col("ids") * weight).alias("order_count"),
        spent.alias("total_spent"),
        mean_as_double(spent, F.col("amounts") * weight).alias("avg_order_amount"),
        "first_order_date", "last_order_date",
        days_between("last_order_date", "first_order_date").alias("order_span_days"),
        (F.col("completed_ids") * weight).alias("completed_orders"),
        (F.col("completed_sum") * weight).cast(MONEY_SUM).alias("completed_revenue"),
    )


def int_order_patterns(customers: DataFrame, orders: DataFrame,
                       demographics: DataFrame) -> DataFrame:
    """Per-buyer order statistics over the order-level detail rows.

    One row per distinct customer tuple with at least one order. Equal to
    grouping :func:`int_customer_order_details` by the five customer columns,
    computed from per-id aggregates (see the module notes).
    """
    return patterns_from_partials(customer_copies(customers), order_partials(orders),
                                  demographic_records(demographics))


def order_patterns_from_details(details: DataFrame) -> DataFrame:
    """The same statistics grouped directly from the detail rows (small inputs, checks)."""
    completed = F.col("order_status") == F.lit(COMPLETED)
    total = F.sum("order_amount")
    agg = details.groupBy(*CUSTOMER_KEY).agg(
        F.count("order_id").alias("order_count"),
        total.alias("total_spent"),
        mean_as_double(total, F.count("order_amount")).alias("avg_order_amount"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_if(completed).alias("completed_orders"),
        F.sum(F.when(completed, F.col("order_amount"))
              .otherwise(F.lit(0).cast(MONEY))).alias("completed_revenue"),
    )
    return agg.select(
        *CUSTOMER_KEY, "order_count", "total_spent", "avg_order_amount",
        "first_order_date", "last_order_date",
        days_between("last_order_date", "first_order_date").alias("order_span_days"),
        "completed_orders", "completed_revenue",
    )


def int_customer_scoring(patterns: DataFrame) -> DataFrame:
    """Frequency, monetary and reliability scores (1 to 5) and the completion rate."""
    return patterns.select(
        *PATTERN_COLUMNS,
        frequency_score("order_count").alias("frequency_score"),
        monetary_score("total_spent").alias("monetary_score"),
        completion_rate("completed_orders", "order_count").alias("completion_rate"),
        reliability_score("completed_orders", "order_count").alias("reliability_score"),
    )


def customer_lifetime_value(scoring: DataFrame) -> DataFrame:
    """Each buyer's scores combined into a weighted index (to 2 places) and a tier."""
    weighted = clv_weighted_sum("frequency_score", "monetary_score", "reliability_score")
    return scoring.select(
        *CUSTOMER_KEY,
        "order_count", "total_spent", "avg_order_amount", "first_order_date",
        "last_order_date", "order_span_days", "completed_revenue",
        "frequency_score", "monetary_score", "reliability_score", "completion_rate",
        clv_score(weighted).alias("clv_score"),
        clv_tier(weighted).alias("clv_tier"),
    )


def customer_scoring_report(scoring: DataFrame) -> DataFrame:
    """Buyers per lifetime-value tier with mean scores, mean spend and revenue.

    Ordered by revenue, highest first (NULL last), ties by tier.
    """
    weighted = clv_weighted_sum("frequency_score", "monetary_score", "reliability_score")
    return report_from_tiers(scoring.select(
        clv_tier(weighted).alias("clv_tier"),
        "frequency_score", "monetary_score", "reliability_score", "total_spent"))


def report_from_tiers(tiered: DataFrame) -> DataFrame:
    """The tier report from rows carrying a tier, the three scores and the spend."""

    def mean2(c: str):
        return round_half_away(mean_as_double(F.sum(c), F.count(c)), 2)

    report = tiered.groupBy("clv_tier").agg(
        F.count(F.lit(1)).alias("customer_count"),
        mean2("frequency_score").alias("avg_frequency_score"),
        mean2("monetary_score").alias("avg_monetary_score"),
        mean2("reliability_score").alias("avg_reliability_score"),
        mean2("total_spent").alias("avg_total_spent"),
        F.sum("total_spent").alias("total_revenue"),
    )
    return report.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("clv_tier").asc())
