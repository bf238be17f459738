"""Per-customer web funnel roll-up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Event types counted by the funnel roll-up (exact, case-sensitive):
# output column and event_type label.
FUNNEL_EVENTS = [("page_views", "page_view"), ("add_to_carts", "add_to_cart"), ("purchases", "purchase")]

#: A visit ends when its customer does nothing for longer than this many minutes.
VISIT_GAP_MINUTES = 30

SESSION_COLUMNS = ["customer_id", "session_start", "session_end", "event_count",
                   "page_views", "add_to_carts", "purchases", "converted"]


def enriched_web_sessions(web_events: DataFrame) -> DataFrame:
    """One row per customer id (one for anonymous NULL): first and last event, counts, conversion.

    ``web_events`` is the staged event table. Repeated deliveries count each
    time. There is no inactivity gap: a row covers the customer's whole
    history. All measures combine map-side, so a very active account costs one
    partial row per partition in the shuffle.
    """
    counts = [F.count_if(F.col("event_type") == F.lit(label)).alias(name)
              for name, label in FUNNEL_EVENTS]
    agg = web_events.groupBy("customer_id").agg(
        F.min("event_timestamp").alias("session_start"),
        F.max("event_timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("event_count"),
        *counts,
    )
    return agg.select(*SESSION_COLUMNS[:-1], (F.col("purchases") > 0).alias("converted"))


def stg_customer_web_activity(sessions: DataFrame) -> DataFrame:
    """The stored web roll-up republished unchanged for downstream readers."""
    return sessions.select(*SESSION_COLUMNS)


def daily_web_funnel(web_events: DataFrame) -> DataFrame:
    """Per event date: events, funnel counts, visitors and converting customers.

    ``web_events`` is the staged event table; the date is the calendar day of
    the zone-less event time (NULL times form one NULL day). Visitors and
    converting customers are exact distinct counts of known customer ids;
    anonymous events are counted apart.

    Two aggregations replace the distinct counts: first per (day, customer),
    combined map-side so the anonymous group and very active accounts fold per
    partition, then per day over those few rows. No row is expanded.
    """
    purchase = F.col("event_type") == F.lit("purchase")
    per_customer = web_events.groupBy(F.to_date("event_timestamp").alias("event_date"), "customer_id").agg(
        F.count(F.lit(1)).alias("events"),
        *[F.count_if(F.col("event_type") == F.lit(label)).alias(name) for name, label in FUNNEL_EVENTS],
        F.count_if(purchase).alias("_purchases"),
    )
    known = F.col("customer_id").isNotNull()
    return per_customer.groupBy("event_date").agg(
        F.sum("events").alias("events"),
        *[F.sum(name).alias(name) for name, _ in FUNNEL_EVENTS],
        F.coalesce(F.sum(F.when(~known, F.col("events"))), F.lit(0)).alias("anonymous_events"),
        F.count_if(known).alias("visitors"),
        F.count_if(known & (F.col("_purchases") > 0)).alias("converting_customers"),
    )


def visit_slots(web_events: DataFrame, gap_minutes: int = VISIT_GAP_MINUTES, **extra: Column) -> DataFrame:
    """Each customer's events, added up by clock slots as long as the gap between visits.

    Events of one slot always belong to one visit. A very active account then has one
    row a slot to put in order, however many events it sends. ``web_events`` is the
    staged event table; events without a customer or a time are left out. ``extra``
    are further aggregates.
    """
    gap = gap_minutes * 60
    at = F.col("event_timestamp")
    slot = F.struct(at.cast("date").alias("day"),
                    F.floor((F.hour(at) * 3600 + F.minute(at) * 60 + F.second(at)) / gap).alias("number"))
    return (web_events.where(F.col("customer_id").isNotNull() & at.isNotNull())
            .groupBy("customer_id", slot.alias("slot"))
            .agg(F.min(at).alias("session_start"), F.max(at).alias("session_end"), F.count(F.lit(1)).alias("event_count"),
                 *[F.count_if(F.col("event_type") == F.lit(label)).alias(name) for name, label in FUNNEL_EVENTS],
                 *[column.alias(name) for name, column in extra.items()])
            .drop("slot"))


def merged_visits(pieces: DataFrame, gap_minutes: int = VISIT_GAP_MINUTES, **extra: Column) -> DataFrame:
    """Visits from pieces of visits (slots, or visits found earlier), which may overlap.

    A visit begins where more than ``gap_minutes`` have passed since the end of all
    earlier pieces, so a late piece can join two visits into one.
    """
    in_order = Window.partitionBy("customer_id").orderBy("session_start", "session_end")
    reached = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = (F.col("session_start") - reached > F.make_dt_interval(mins=F.lit(gap_minutes))).cast("int")
    visits = (pieces.withColumn("begins", F.coalesce(begins, F.lit(0)))
              .withColumn("visit", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy("customer_id", "visit")
              .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                   *[F.sum(name).alias(name) for name in SESSION_COLUMNS[3:-1]],
                   *[column.alias(name) for name, column in extra.items()]))
    return visits.select(*SESSION_COLUMNS[:-1], (F.col("purchases") > 0).alias("converted"), *extra)


def web_visit_sessions(web_events: DataFrame, gap_minutes: int = VISIT_GAP_MINUTES) -> DataFrame:
    """Each customer's events split into visits wherever more than ``gap_minutes`` pass without one."""
    return merged_visits(visit_slots(web_events, gap_minutes), gap_minutes)


def campaign_conversions(web_events: DataFrame, gap_minutes: int = VISIT_GAP_MINUTES) -> DataFrame:
    """Per web campaign: visits, visitors and the share of visits that led to a purchase.

    ``web_events`` is the staged event table. An event's campaign is the parameter
    ``utm_campaign`` of its page address, as written there; a visit's campaign is that
    of its earliest event with one (ties: the first by name). Visits without a
    campaign form the NULL row.
    """
    name = F.regexp_extract("page_url", r"[?&]utm_campaign=([^&#]*)", 1)
    named = F.when(name != "", F.struct("event_timestamp", name.alias("name")))
    visits = merged_visits(visit_slots(web_events, gap_minutes, campaign=F.min(named)), gap_minutes,
                           campaign=F.min("campaign"))
    visitors = (visits.groupBy(F.col("campaign.name").alias("campaign"), "customer_id")
                .agg(F.count(F.lit(1)).alias("visits"), F.count_if("converted").alias("converted_visits")))
    return visitors.groupBy("campaign").agg(
        F.sum("visits").alias("visits"), F.count(F.lit(1)).alias("visitors"),
        F.sum("converted_visits").alias("converted_visits"),
    ).withColumn("conversion_rate", F.col("converted_visits") / F.col("visits"))


def product_web_demand(products: DataFrame, web_events: DataFrame) -> DataFrame:
    """Page views, cart additions and distinct visitors of each product's page.

    ``products`` and ``web_events`` are staged tables. The page of product 12 is
    ``/products/12``, with or without a query string. Products without events have
    zeros. Of a product's listings, the first by name and category gives both.
    """
    page = F.regexp_extract("page_url", r"(?s)^/products/(0|[1-9][0-9]*)(?:\?.*)?\z", 1)
    counted = [(name, label) for name, label in FUNNEL_EVENTS if name != "purchases"]
    visitors = (web_events.withColumn("page", page).where("page != ''").groupBy("page", "customer_id")
                .agg(*[F.count_if(F.col("event_type") == F.lit(label)).alias(name) for name, label in counted]))
    demand = visitors.groupBy("page").agg(*[F.sum(name).alias(name) for name, _ in counted],
                                          F.count("customer_id").alias("visitors"))
    listed = (products.groupBy("product_id").agg(F.min(F.struct("product_name", "category")).alias("listing"))
              .withColumn("page", F.col("product_id").cast("string")))
    return listed.join(demand, "page", "left").select(
        "product_id", "listing.product_name", "listing.category",
        *[F.coalesce(name, F.lit(0)).alias(name) for name in ["page_views", "add_to_carts", "visitors"]])
