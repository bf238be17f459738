"""Reports on buyers: tiers by demographics and over time, repeat purchases, cohorts, lost orders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType
from pyspark.sql.window import Window

from patronage.functions import days_between
from patronage.operators.scoring import (
    CUSTOMER_KEY,
    customer_lifetime_value,
    demographic_records,
    int_customer_scoring,
    int_order_patterns,
)

#: Sums over a whole feed.
TOTAL = DecimalType(30, 2)


def clv_tier_by_country(lifetime_value: DataFrame, demographics: DataFrame) -> DataFrame:
    """Buyers per lifetime-value tier within each demographic country and age group.

    Countries are compared without surrounding spaces and in upper case. A buyer with
    different demographic records counts in each of their groups; one without any
    counts in the group where both columns are NULL.
    """
    places = demographics.select("customer_id", F.upper(F.trim("country")).alias("country"), "age_group").distinct()
    tiers = (lifetime_value.select("customer_id", "clv_tier").join(places, "customer_id", "left")
             .groupBy("country", "age_group", "clv_tier").agg(F.count(F.lit(1)).alias("customer_count")))
    group = Window.partitionBy("country", "age_group")
    return tiers.withColumn("tier_share", F.col("customer_count") / F.sum("customer_count").over(group))


def clv_tier_migration(customers: DataFrame, orders: DataFrame, demographics: DataFrame,
                       from_date: dt.date, to_date: dt.date) -> DataFrame:
    """How many buyers moved between tiers from one date to another, and what they spent meanwhile.

    Takes the staged tables. Tiers are those that the orders up to each date give;
    ``from_tier`` is NULL for buyers who had not ordered by ``from_date``.
    """
    def tiers(until: dt.date) -> DataFrame:
        patterns = int_order_patterns(customers, orders.where(F.col("order_date") <= F.lit(until)), demographics)
        return customer_lifetime_value(int_customer_scoring(patterns))

    none, spent = F.lit(None).cast("string"), F.coalesce("total_spent", F.lit(0)).cast(TOTAL)
    before = tiers(from_date).select(*CUSTOMER_KEY, F.col("clv_tier").alias("from_tier"), none.alias("to_tier"),
                                     (-spent).alias("spent"))
    after = tiers(to_date).select(*CUSTOMER_KEY, none.alias("from_tier"), F.col("clv_tier").alias("to_tier"),
                                  spent.alias("spent"))
    buyers = before.union(after).groupBy(*CUSTOMER_KEY).agg(
        F.max("from_tier").alias("from_tier"), F.max("to_tier").alias("to_tier"), F.sum("spent").alias("spent"))
    return buyers.groupBy("from_tier", "to_tier").agg(F.count(F.lit(1)).alias("customer_count"),
                                                      F.sum("spent").cast(TOTAL).alias("spent_between"))


def clv_revenue_reconciliation(customers: DataFrame, orders: DataFrame, demographics: DataFrame) -> DataFrame:
    """Orders and money of the feed against what the lifetime-value mart makes of them.

    An order counts once for every pair of a customer record and a demographic record
    of its customer, so it can be lost (no or an unknown customer) or counted
    repeatedly. Takes the staged tables; NULL amounts count as 0.
    """
    fed = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows"),
                                            F.coalesce(F.sum("order_amount"), F.lit(0)).alias("amount"))
    registered = customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("copies"))
    times = F.coalesce(F.col("copies") * F.coalesce("records", F.lit(1)), F.lit(0))
    outcome = (F.when(F.col("customer_id").isNull(), "no_customer_id").when(F.col("times") == 0, "unknown_customer")
               .when(F.col("times") == 1, "counted_once").otherwise("counted_repeatedly"))
    return (fed.join(registered, "customer_id", "left").join(demographic_records(demographics), "customer_id", "left")
            .withColumn("times", times).groupBy(outcome.alias("outcome"))
            .agg(F.sum("rows").alias("feed_rows"), F.sum("amount").cast(TOTAL).alias("feed_amount"),
                 F.sum(F.col("rows") * F.col("times")).alias("mart_rows"),
                 F.sum(F.col("amount") * F.col("times")).cast(TOTAL).alias("mart_amount")))


def repeat_purchase_intervals(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """The median and longest number of days between a buyer's consecutive order dates.

    Takes the staged tables. Several orders on one day are one date, so even a very busy
    account has no more rows to put in order than there are days.
    """
    dates = (orders.select("customer_id", "order_date").distinct()
             .join(customers.select("customer_id"), "customer_id", "left_semi"))
    before = F.lag("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    return (dates.withColumn("gap", days_between("order_date", before)).groupBy("customer_id")
            .agg(F.count("order_date").alias("order_dates"), F.median("gap").alias("median_gap_days"),
                 F.max("gap").alias("longest_gap_days")))


def signup_cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """The share of each signup month's customers who order in each month relative to it.

    Takes the staged tables. A customer signs up at the earliest date registered for its
    id. Months before the signup are negative; months without orders are absent.
    """
    def month(c: str):
        return F.trunc(c, "month")

    def number(c: str):
        return F.year(c) * 12 + F.month(c)

    signups = (customers.groupBy("customer_id").agg(month(F.min("signup_date")).alias("cohort_month"))
               .where("cohort_month is not null"))
    sizes = signups.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (orders.select("customer_id", month("order_date").alias("month")).where("month is not null").distinct()
              .join(signups, "customer_id")
              .groupBy("cohort_month", (number("month") - number("cohort_month")).alias("months_since_signup"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_since_signup", "active_customers", "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention_rate"))
