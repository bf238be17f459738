"""Streaming upkeep of the stored tables.

Inputs are append-only streams of new files. Every micro-batch names the files
that its rows came from, and the stored tables remember which files they cover:
a replay after a failure, a second stream over the same feed or a batch refresh in
between neither loses nor doubles rows. Marts are kept through the incremental
upkeep classes. There is no watermark: late rows count like any other.

Each job comes in two forms: ``start_*`` returns the running query (for a
long-running deployment with a processing-time trigger, and ages as of today), and the function
named after the table drains everything available and returns the stored
rows. Without an explicit checkpoint location the drain starts a new stream
over an empty table; with one it resumes where that checkpoint stopped
(pass ``new_stream=True`` the first time a location is used).
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patronage.functions.columns import as_of_date, days_between
from patronage.operators import staging
from patronage.plans.incremental import (
    SOURCE_FILE,
    CustomerLifetimeValueUpkeep,
    CustomerOrdersUpkeep,
    CustomerSegmentsUpkeep,
    OrderSummaryUpkeep,
    WebSessionsUpkeep,
    WebVisitsUpkeep,
    scoring_report_from_mart,
)
from patronage.plans.pipeline import REPORTING_DATE
from patronage.session import streaming_checkpoint_root
from patronage.sources import INPUT_SCHEMAS, Warehouse, read_source, read_source_stream

DEFAULT_DATABASE = "analytics"
# Files per micro-batch: a backlog (or a first run over years of files) is
# taken in bounded epochs instead of one huge batch; draining with
# availableNow honours it too.
MAX_FILES_PER_TRIGGER = 1000
# Long-running streams fold their per-epoch partials once every this many epochs
# (hourly at one-minute triggers), so state reads stay bounded.
COMPACT_EVERY = 60


def _stream(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """New files of one input as a stream, at most ``MAX_FILES_PER_TRIGGER`` per micro-batch."""
    stream = read_source_stream(spark, source_dir, table, max_files_per_trigger=MAX_FILES_PER_TRIGGER)
    return stream.select("*", F.col("_metadata.file_path").alias(SOURCE_FILE))


def _trigger(writer, processing_time: str | None):
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer.trigger(availableNow=True)


def _location(spark: SparkSession, name: str, checkpoint_location: str | None,
              new_stream: bool | None = None) -> tuple[str, bool]:
    """The checkpoint to use and whether it starts a new stream over an empty table.

    Without a location the stream is new; with one it resumes unless
    ``new_stream`` says it starts there.
    """
    if checkpoint_location:
        return checkpoint_location, bool(new_stream)
    return f"{streaming_checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}", True


def _drain(query: StreamingQuery) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


# -- appended typed tables ------------------------------------------------------

def _start_append(spark: SparkSession, warehouse: Warehouse, source_dir: str, input_name: str, table: str,
                  build: Callable[[DataFrame], DataFrame], checkpoint_location: str,
                  processing_time: str | None, compact_every: int | None = COMPACT_EVERY) -> StreamingQuery:
    """Append ``build`` of every new file to a stored table that batch jobs may also replace."""
    if not warehouse.exists(table):
        warehouse.write(build(spark.createDataFrame([], INPUT_SCHEMAS[input_name])), table)

    def apply(rows: DataFrame, epoch: int) -> None:
        warehouse.append(rows, table, SOURCE_FILE, build)

    return _start_upkeep(spark, source_dir, input_name, apply, checkpoint_location, processing_time,
                         f"append_{table}", lambda: warehouse.fold(table), compact_every)


def _append_job(spark: SparkSession, source_dir: str, table: str, build: Callable[[DataFrame], DataFrame],
                input_name: str, database: str, checkpoint_location: str | None,
                new_stream: bool | None) -> DataFrame:
    warehouse = Warehouse(spark, database)
    location, new = _location(spark, table, checkpoint_location, new_stream)
    if new:
        # a new stream writes a new table
        warehouse.write(build(spark.createDataFrame([], INPUT_SCHEMAS[input_name])), table)
    _drain(_start_append(spark, warehouse, source_dir, input_name, table, build, location, None))
    return warehouse.read(table)


def start_enriched_orders(spark: SparkSession, source_dir: str, checkpoint_location: str, *,
                          database: str = DEFAULT_DATABASE, as_of: dt.date | str | None = None,
                          processing_time: str | None = "2 minutes") -> StreamingQuery:
    """Append enriched orders as order files land (replaces the two-minute rebuild)."""
    return _start_append(spark, Warehouse(spark, database), source_dir, "raw_orders", "stg_orders_enriched",
                         lambda df: staging.stg_orders_enriched(df, as_of), checkpoint_location, processing_time)


def start_enriched_customers(spark: SparkSession, source_dir: str, checkpoint_location: str, *,
                             database: str = DEFAULT_DATABASE, as_of: dt.date | str | None = None,
                             processing_time: str | None = "2 minutes") -> StreamingQuery:
    """Append enriched customer records as register files land."""
    return _start_append(spark, Warehouse(spark, database), source_dir, "raw_customers", "stg_customers_enriched",
                         lambda df: staging.stg_customers_enriched(df, as_of), checkpoint_location, processing_time)


def start_web_events_ingest(spark: SparkSession, source_dir: str, checkpoint_location: str, *,
                            database: str = DEFAULT_DATABASE,
                            processing_time: str | None = "1 minute") -> StreamingQuery:
    """Append typed tracking events as event files land."""
    return _start_append(spark, Warehouse(spark, database), source_dir, "web_events", "stg_web_events",
                         staging.stg_web_events, checkpoint_location, processing_time)


def stream_enriched_orders(spark: SparkSession, source_dir: str, *, database: str = DEFAULT_DATABASE,
                           as_of: dt.date | str | None = REPORTING_DATE,
                           checkpoint_location: str | None = None,
                           new_stream: bool | None = None) -> DataFrame:
    """Drain the order feed into the enriched order table; return its rows."""
    return _append_job(spark, source_dir, "stg_orders_enriched",
                       lambda df: staging.stg_orders_enriched(df, as_of), "raw_orders",
                       database, checkpoint_location, new_stream)


def stream_enriched_customers(spark: SparkSession, source_dir: str, *, database: str = DEFAULT_DATABASE,
                              as_of: dt.date | str | None = REPORTING_DATE,
                              checkpoint_location: str | None = None,
                              new_stream: bool | None = None) -> DataFrame:
    """Drain the customer register into the enriched customer table; return its rows."""
    return _append_job(spark, source_dir, "stg_customers_enriched",
                       lambda df: staging.stg_customers_enriched(df, as_of), "raw_customers",
                       database, checkpoint_location, new_stream)


def stream_web_events_ingest(spark: SparkSession, source_dir: str, *, database: str = DEFAULT_DATABASE,
                             checkpoint_location: str | None = None,
                             new_stream: bool | None = None) -> DataFrame:
    """Drain tracking events into the typed event table; return its rows."""
    return _append_job(spark, source_dir, "stg_web_events", staging.stg_web_events, "web_events",
                       database, checkpoint_location, new_stream)


# -- marts kept by foreachBatch ---------------------------------------------------

def _start_upkeep(spark: SparkSession, source_dir: str, input_name: str,
                  apply: Callable[[DataFrame, int], None], checkpoint_location: str,
                  processing_time: str | None, name: str,
                  compact: Callable[[], int] | None = None, compact_every: int | None = None) -> StreamingQuery:
    """Run ``apply`` on every micro-batch with the epoch id; fold state every ``compact_every`` epochs."""
    stream = _stream(spark, source_dir, input_name)

    def on_batch(df: DataFrame, epoch: int) -> None:
        apply(df, int(epoch))
        if compact is not None and compact_every and (int(epoch) + 1) % compact_every == 0:
            compact()

    writer = (stream.writeStream.foreachBatch(on_batch)
              .option("checkpointLocation", checkpoint_location)
              .queryName(f"{name}_{uuid.uuid4().hex[:8]}"))
    return _trigger(writer, processing_time).start()


def _upkeep_job(spark: SparkSession, name: str, checkpoint_location: str | None, new_stream: bool | None,
                reset: Callable[[], None], start: Callable[[str], StreamingQuery],
                result: Callable[[], DataFrame]) -> DataFrame:
    location, new = _location(spark, name, checkpoint_location, new_stream)
    if new:
        reset()
    _drain(start(location))
    return result()


def start_order_summary(spark: SparkSession, source_dir: str, checkpoint_location: str, *,
                        database: str = DEFAULT_DATABASE, as_of: dt.date | str | None = None,
                        processing_time: str | None = "1 minute",
                        compact_every: int | None = COMPACT_EVERY) -> StreamingQuery:
    upkeep = OrderSummaryUpkeep(Warehouse(spark, database), as_of=as_of)
    return _start_upkeep(spark, source_dir, "raw_orders", upkeep.apply, checkpoint_location,
                         processing_time, "order_summary", upkeep.compact, compact_every)


def stream_order_summary(spark: SparkSession, source_dir: str, *, database: str = DEFAULT_DATABASE,
                         as_of: dt.date | str | None = REPORTING_DATE,
                         checkpoint_location: str | None = None,
                         new_stream: bool | None = None) -> DataFrame:
    """Keep the daily order summary (exact distinct buyers) current from the order stream."""
    upkeep = OrderSummaryUpkeep(Warehouse(spark, database), as_of=as_of)
    return _upkeep_job(
        spark, "order_summary", checkpoint_location, new_stream, upkeep.reset,
        lambda loc: _start_upkeep(spark, source_dir, "raw_orders", upkeep.apply, loc, None, "order_summary"),
        upkeep.result)


def start_web_sessions(spark: SparkSession, source_dir: str, checkpoint_location: str, *,
                       database: str = DEFAULT_DATABASE,
                       processing_time: str | None = "1 minute",
                       compact_every: int | None = COMPACT_EVERY) -> StreamingQuery:
    upkeep = WebSessionsUpkeep(Warehouse(spark, database))
    return _start_upkeep(spark, source_dir, "web_events", upkeep.apply, checkpoint_location,
                         processing_time, "web_sessions", upkeep.compact, compact_every)


def stream_web_sessions(spark: SparkSession, source_dir: str, *, database: str = DEFAULT_DATABASE,
                        checkpoint_location: str | None = None,
                        new_stream: bool | None = None) -> DataFrame:
    """Keep the per-customer web funnel roll-up current from the event stream."""
    upkeep = WebSessionsUpkeep(Warehouse(spark, database))
    return _upkeep_job(
        spark, "web_sessions", checkpoint_location, new_stream, upkeep.reset,
        lambda loc: _start_upkeep(spark, source_dir, "web_events", upkeep.apply, loc, None, "web_sessions"),
        upkeep.result)


def start_web_visits(spark: SparkSession, source_dir: str, checkpoint_location: str, *,
                     database: str = DEFAULT_DATABASE, processing_time: str | None = "1 minute",
                     compact_every: int | None = COMPACT_EVERY) -> StreamingQuery:
    """Keep the stored web visits current; events that arrive late extend or join visits."""
    upkeep = WebVisitsUpkeep(Warehouse(spark, database))
    if not upkeep.warehouse.exists(upkeep.output):
        upkeep.reset()
    return _start_upkeep(spark, source_dir, "web_events", upkeep.apply, checkpoint_location,
                         processing_time, "web_visits", upkeep.compact, compact_every)


def stream_web_visits(spark: SparkSession, source_dir: str, *, database: str = DEFAULT_DATABASE,
                      checkpoint_location: str | None = None, new_stream: bool | None = None) -> DataFrame:
    """Drain tracking events into the stored web visits; return them."""
    upkeep = WebVisitsUpkeep(Warehouse(spark, database))
    return _upkeep_job(
        spark, "web_visits", checkpoint_location, new_stream, upkeep.reset,
        lambda loc: start_web_visits(spark, source_dir, loc, database=database, processing_time=None),
        upkeep.result)


# -- orders still pending, from Spark's own streaming state ---------------------------

PENDING = "pending_orders"


def pending_orders(warehouse: Warehouse, as_of: dt.date | str | None = None) -> DataFrame:
    """The orders still pending, with their age in days on ``as_of`` (by default today)."""
    return warehouse.read(PENDING).withColumn("days_since_order", days_between(as_of_date(as_of), "order_date"))


def start_pending_orders(spark: SparkSession, source_dir: str, checkpoint_location: str, *,
                         database: str = DEFAULT_DATABASE, processing_time: str | None = "1 minute",
                         compact_every: int | None = COMPACT_EVERY) -> StreamingQuery:
    """Keep the list of orders that are pending on all their rows received so far.

    Spark's streaming state holds the earliest date and the standing of each order, in
    RocksDB on the executors' disks, so it may outgrow their memory. A batch hands over
    only the orders it touched.
    """
    warehouse = Warehouse(spark, database)
    if not warehouse.exists(PENDING):
        _reset_pending(warehouse)
    pending = F.coalesce(F.col("status") == F.lit("pending"), F.lit(False))
    orders = (_stream(spark, source_dir, "raw_orders").where("order_id IS NOT NULL").groupBy("order_id")
              .agg(F.min("order_date").alias("order_date"), F.min(pending).alias("pending")))

    def on_batch(touched: DataFrame, epoch: int) -> None:
        touched = touched.persist()  # read twice, while the state moves on once
        warehouse.upsert(touched.where("pending").drop("pending"), PENDING, touched, "order_id")
        touched.unpersist()
        if compact_every and (int(epoch) + 1) % compact_every == 0:
            warehouse.fold(PENDING)

    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:  # a query keeps the settings that it started with
        writer = (orders.writeStream.outputMode("update").foreachBatch(on_batch)
                  .option("checkpointLocation", checkpoint_location).queryName(f"{PENDING}_{uuid.uuid4().hex[:8]}"))
        return _trigger(writer, processing_time).start()
    finally:
        spark.conf.set(setting, before)


def _reset_pending(warehouse: Warehouse) -> None:
    warehouse.write(warehouse.spark.createDataFrame([], "order_id bigint, order_date date"), PENDING)


def stream_pending_orders(spark: SparkSession, source_dir: str, *, database: str = DEFAULT_DATABASE,
                          as_of: dt.date | str | None = REPORTING_DATE, checkpoint_location: str | None = None,
                          new_stream: bool | None = None) -> DataFrame:
    """Drain the order feed into the list of pending orders; return it with ages on ``as_of``."""
    warehouse = Warehouse(spark, database)
    return _upkeep_job(
        spark, PENDING, checkpoint_location, new_stream, lambda: _reset_pending(warehouse),
        lambda loc: start_pending_orders(spark, source_dir, loc, database=database, processing_time=None),
        lambda: pending_orders(warehouse, as_of))


def _customer_orders_apply(spark: SparkSession, source_dir: str, upkeep: CustomerOrdersUpkeep):
    def apply(orders: DataFrame, epoch: int) -> None:
        upkeep.apply(epoch, orders=orders, customers_whole=read_source(spark, source_dir, "raw_customers"))
    return apply


def start_customer_orders(spark: SparkSession, source_dir: str, checkpoint_location: str, *,
                          database: str = DEFAULT_DATABASE, as_of: dt.date | str | None = None,
                          processing_time: str | None = "1 minute",
                          compact_every: int | None = COMPACT_EVERY) -> StreamingQuery:
    upkeep = CustomerOrdersUpkeep(Warehouse(spark, database), as_of=as_of)
    return _start_upkeep(spark, source_dir, "raw_orders", _customer_orders_apply(spark, source_dir, upkeep),
                         checkpoint_location, processing_time, "customer_orders", upkeep.compact, compact_every)


def stream_customer_orders(spark: SparkSession, source_dir: str, *, database: str = DEFAULT_DATABASE,
                           as_of: dt.date | str | None = REPORTING_DATE,
                           checkpoint_location: str | None = None,
                           new_stream: bool | None = None) -> DataFrame:
    """Keep per-customer order totals current as orders stream in (customers read whole)."""
    upkeep = CustomerOrdersUpkeep(Warehouse(spark, database), as_of=as_of)
    apply = _customer_orders_apply(spark, source_dir, upkeep)
    return _upkeep_job(
        spark, "customer_orders", checkpoint_location, new_stream, upkeep.reset,
        lambda loc: _start_upkeep(spark, source_dir, "raw_orders", apply, loc, None, "customer_orders"),
        upkeep.result)


def start_customer_segments(spark: SparkSession, source_dir: str, checkpoint_location: str, *,
                            database: str = DEFAULT_DATABASE, as_of: dt.date | str | None = None,
                            processing_time: str | None = "1 minute",
                            compact_every: int | None = COMPACT_EVERY) -> StreamingQuery:
    upkeep = CustomerSegmentsUpkeep(Warehouse(spark, database), as_of=as_of)
    return _start_upkeep(spark, source_dir, "raw_orders", _customer_orders_apply(spark, source_dir, upkeep),
                         checkpoint_location, processing_time, "customer_segments", upkeep.compact, compact_every)


def stream_customer_segments(spark: SparkSession, source_dir: str, *, database: str = DEFAULT_DATABASE,
                             as_of: dt.date | str | None = REPORTING_DATE,
                             checkpoint_location: str | None = None,
                             new_stream: bool | None = None) -> DataFrame:
    """Keep value segments and frequency labels current as orders stream in."""
    upkeep = CustomerSegmentsUpkeep(Warehouse(spark, database), as_of=as_of)
    apply = _customer_orders_apply(spark, source_dir, upkeep)
    return _upkeep_job(
        spark, "customer_segments", checkpoint_location, new_stream, upkeep.reset,
        lambda loc: _start_upkeep(spark, source_dir, "raw_orders", apply, loc, None, "customer_segments"),
        upkeep.segments)


def _clv_apply(spark: SparkSession, source_dir: str, upkeep: CustomerLifetimeValueUpkeep,
               after: Callable[[], None] | None = None):
    def apply(orders: DataFrame, epoch: int) -> None:
        upkeep.apply(orders, read_source(spark, source_dir, "raw_customers"),
                     read_source(spark, source_dir, "customer_demographics"), epoch)
        if after is not None:
            after()
    return apply


def start_customer_lifetime_value(spark: SparkSession, source_dir: str, checkpoint_location: str, *,
                                  database: str = DEFAULT_DATABASE,
                                  processing_time: str | None = "1 minute",
                                  compact_every: int | None = COMPACT_EVERY) -> StreamingQuery:
    upkeep = CustomerLifetimeValueUpkeep(Warehouse(spark, database))
    return _start_upkeep(spark, source_dir, "raw_orders", _clv_apply(spark, source_dir, upkeep),
                         checkpoint_location, processing_time, "customer_lifetime_value", upkeep.compact,
                         compact_every)


def stream_customer_lifetime_value(spark: SparkSession, source_dir: str, *, database: str = DEFAULT_DATABASE,
                                   checkpoint_location: str | None = None,
                                   new_stream: bool | None = None) -> DataFrame:
    """Keep lifetime-value scores and tiers current as orders stream in."""
    upkeep = CustomerLifetimeValueUpkeep(Warehouse(spark, database))
    apply = _clv_apply(spark, source_dir, upkeep)
    return _upkeep_job(
        spark, "customer_lifetime_value", checkpoint_location, new_stream, upkeep.reset,
        lambda loc: _start_upkeep(spark, source_dir, "raw_orders", apply, loc, None, "customer_lifetime_value"),
        upkeep.result)


def _rebuild_report(warehouse: Warehouse, upkeep: CustomerLifetimeValueUpkeep) -> None:
    warehouse.write(scoring_report_from_mart(upkeep.result()), "customer_scoring_report")


def start_scoring_report(spark: SparkSession, source_dir: str, checkpoint_location: str, *,
                         database: str = DEFAULT_DATABASE,
                         processing_time: str | None = "1 minute",
                         compact_every: int | None = COMPACT_EVERY) -> StreamingQuery:
    warehouse = Warehouse(spark, database)
    upkeep = CustomerLifetimeValueUpkeep(warehouse)
    apply = _clv_apply(spark, source_dir, upkeep, lambda: _rebuild_report(warehouse, upkeep))
    return _start_upkeep(spark, source_dir, "raw_orders", apply, checkpoint_location, processing_time,
                         "scoring_report", upkeep.compact, compact_every)


def stream_scoring_report(spark: SparkSession, source_dir: str, *, database: str = DEFAULT_DATABASE,
                          checkpoint_location: str | None = None,
                          new_stream: bool | None = None) -> DataFrame:
    """Keep the tier report current: rescore touched buyers, then rebuild the report from the mart."""
    warehouse = Warehouse(spark, database)
    upkeep = CustomerLifetimeValueUpkeep(warehouse)

    apply = _clv_apply(spark, source_dir, upkeep, lambda: _rebuild_report(warehouse, upkeep))

    def reset() -> None:
        upkeep.reset()
        _rebuild_report(warehouse, upkeep)

    def result() -> DataFrame:
        return marts_sorted_report(warehouse.read("customer_scoring_report"))

    return _upkeep_job(
        spark, "scoring_report", checkpoint_location, new_stream, reset,
        lambda loc: _start_upkeep(spark, source_dir, "raw_orders", apply, loc, None, "scoring_report"),
        result)


def marts_sorted_report(report: DataFrame) -> DataFrame:
    """The stored tier report in its order: revenue descending (NULL last), ties by tier."""
    return report.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("clv_tier").asc())


# -- all order tables from one reading of the feed -------------------------------------

#: The tables that one stream keeps, with the column that holds their money.
ORDER_TABLES = {"stg_orders_enriched": "order_amount", "customer_orders": "total_revenue",
                "customer_segments": "total_revenue", "customer_lifetime_value": "total_spent",
                "customer_scoring_report": "total_revenue", "order_summary": "daily_revenue"}


class _OrderTables:
    """The upkeep of all order tables, batch by batch."""

    def __init__(self, spark: SparkSession, source_dir: str, database: str, as_of: dt.date | str | None):
        self.spark, self.source_dir, self.as_of = spark, source_dir, as_of
        self.warehouse = Warehouse(spark, database)
        self.customers = CustomerSegmentsUpkeep(self.warehouse, as_of)
        self.value = CustomerLifetimeValueUpkeep(self.warehouse)
        self.days = OrderSummaryUpkeep(self.warehouse, as_of)

    def _enriched(self, orders: DataFrame) -> DataFrame:
        return staging.stg_orders_enriched(orders, self.as_of)

    def reset(self) -> None:
        self.warehouse.write(self._enriched(self.spark.createDataFrame([], INPUT_SCHEMAS["raw_orders"])),
                             "stg_orders_enriched")
        for upkeep in (self.customers, self.value, self.days):
            upkeep.reset()
        _rebuild_report(self.warehouse, self.value)

    def apply(self, orders: DataFrame, epoch: int) -> None:
        """Bring every table up to date; a replay makes good whatever a stop has left out."""
        customers, demographics = (read_source(self.spark, self.source_dir, name)
                                   for name in ("raw_customers", "customer_demographics"))
        orders = orders.persist()  # one reading of the files serves all tables
        self.warehouse.append(orders, "stg_orders_enriched", SOURCE_FILE, self._enriched)
        self.days.apply(orders, epoch)
        self.customers.apply(epoch, orders=orders, customers_whole=customers)
        self.value.apply(orders, customers, demographics, epoch)
        _rebuild_report(self.warehouse, self.value)
        orders.unpersist()

    def compact(self) -> int:
        self.warehouse.fold("stg_orders_enriched")
        return max(upkeep.compact() for upkeep in (self.customers, self.value, self.days))

    def report(self) -> DataFrame:
        """Rows and money of each table."""
        sums = [self.warehouse.read(table).agg(
            F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
            F.coalesce(F.sum(money), F.lit(0)).cast("decimal(30,2)").alias("revenue"))
            for table, money in ORDER_TABLES.items()]
        return reduce(DataFrame.unionByName, sums)


def start_all_marts(spark: SparkSession, source_dir: str, checkpoint_location: str, *,
                    database: str = DEFAULT_DATABASE, as_of: dt.date | str | None = None,
                    processing_time: str | None = "1 minute",
                    compact_every: int | None = COMPACT_EVERY) -> StreamingQuery:
    """Keep all order tables current from one reading of the order feed."""
    tables = _OrderTables(spark, source_dir, database, as_of)
    if not all(tables.warehouse.exists(name) for name in ORDER_TABLES):
        tables.reset()
    return _start_upkeep(spark, source_dir, "raw_orders", tables.apply, checkpoint_location, processing_time,
                         "all_marts", tables.compact, compact_every)


def stream_all_marts(spark: SparkSession, source_dir: str, *, database: str = DEFAULT_DATABASE,
                     as_of: dt.date | str | None = REPORTING_DATE, checkpoint_location: str | None = None,
                     new_stream: bool | None = None) -> DataFrame:
    """Drain the order feed into all order tables; return the rows and money of each."""
    tables = _OrderTables(spark, source_dir, database, as_of)
    return _upkeep_job(
        spark, "all_marts", checkpoint_location, new_stream, tables.reset,
        lambda loc: _start_upkeep(spark, source_dir, "raw_orders", tables.apply, loc, None, "all_marts"),
        tables.report)
