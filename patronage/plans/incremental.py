"""Incremental upkeep of the stored marts from batches of newly arrived rows.

Each mart keeps its additive state as partial aggregates in tables of their own. A
batch adds its partials under its name (its number, or the source files that its
rows came from), and a name counts once: replaying a batch after a failure changes
nothing, and streams that feed the same mart don't count a file twice. The rows of
the keys that the batch touched are then recomputed from the partials and stored as
an update of the mart; rows of other keys are neither read nor written. A full
rebuild may replace the mart at any time: the next batch goes on from its rows.

Partials are tiny next to the raw rows (one row per key and batch), so the
recomputation reads a fraction of what a full rebuild would. ``compact`` folds them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions import mean_as_double
from patronage.functions.columns import MONEY_SUM
from patronage.operators import lineage, marts, scoring, staging, web
from patronage.operators.marts import ENRICHED_CUSTOMER_COLUMNS
from patronage.session import checkpoint_dir
from patronage.sources import Warehouse, constant_rows
from patronage.sources.schemas import CUSTOMER_DEMOGRAPHICS, RAW_CUSTOMERS, RAW_ORDERS, WEB_EVENTS

#: Column of streamed rows that names the file they came from.
SOURCE_FILE = "source_file"


def _semi(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is in ``keys`` (NULL matches NULL)."""
    k = keys.select(F.col(key).alias("_k")).distinct()
    return df.join(k, df[key].eqNullSafe(k["_k"]), "left_semi")


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


class _Upkeep:
    """Shared mechanics: partials per batch, recomputation of touched keys, upserts into the mart."""

    output: str
    key: str
    # state part -> fold of many batches' partials into one set of partials
    folds: dict[str, str] = {}

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.spark = warehouse.spark

    def _empty(self, schema) -> DataFrame:
        return self.spark.createDataFrame([], schema)

    def _state(self, part: str) -> str:
        return f"{self.output}__{part}"

    def _tables(self) -> list[str]:
        """Further tables of this upkeep that :meth:`compact` folds."""
        return [self.output]

    def compact(self) -> int:
        """Fold the partials of all batches and the updates of the mart; returns the last batch number folded.

        Streams without numbered batches get -1.
        """
        last = -1
        for part, fold in self.folds.items():
            self.warehouse.fold(self._state(part), getattr(self, fold))
            number = F.regexp_extract("input", r"^batch (\d+)$", 1)
            top = self.warehouse.inputs(self._state(part)).where(number != "").agg(F.max(number.cast("long"))).first()[0]
            last = max(last, -1 if top is None else top)
        for table in self._tables():
            self.warehouse.fold(table)
        return last

    # -- batch partials ------------------------------------------------------
    def _add(self, part: str, rows: DataFrame, build: Callable[[DataFrame], DataFrame], batch_id: int) -> None:
        """Store the partials of a batch, unless its source files are in the state already."""
        if SOURCE_FILE not in rows.columns:
            rows = rows.withColumn(SOURCE_FILE, F.lit(f"batch {batch_id}"))
        self.warehouse.append(rows, self._state(part), SOURCE_FILE, build)

    def _partials_of(self, part: str) -> DataFrame:
        return self.warehouse.read(self._state(part))

    def _reset_state(self, part: str, schema_of: DataFrame) -> None:
        self.warehouse.write(schema_of.limit(0), self._state(part))

    def _reset_output(self, schema_of: DataFrame) -> None:
        self.warehouse.write(schema_of.limit(0), self.output)

    def _merge(self, fresh: DataFrame, touched: DataFrame) -> None:
        """Replace the rows of the touched keys by ``fresh`` in the stored table."""
        self.warehouse.upsert(fresh, self.output, touched, self.key)

    def _state_keys(self) -> DataFrame:
        """Every key the partial state knows (for a full recompute)."""
        raise NotImplementedError

    def _recompute(self, touched: DataFrame) -> None:
        raise NotImplementedError

    def rebuild(self) -> None:
        """Recompute every key of the stored mart from the partial state.

        For use after the stored table was lost or changed by hand.
        """
        self._recompute(_cut(self._state_keys()))

    def result(self) -> DataFrame:
        return self.warehouse.read(self.output)


def _order_partials_combined(partials: DataFrame) -> DataFrame:
    """Fold per-batch order partials into one partial per customer id."""
    return partials.groupBy("customer_id").agg(
        F.sum("ids").alias("ids"),
        F.sum("amount_sum").cast(MONEY_SUM).alias("amount_sum"),
        F.sum("amounts").alias("amounts"),
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
        F.sum("completed_ids").alias("completed_ids"),
        F.sum("completed_sum").cast(MONEY_SUM).alias("completed_sum"))


def id_range() -> Column:
    """The range of 32,768 neighbouring ids to which a customer belongs."""
    return F.bitmap_bucket_number("customer_id").alias("ids")


def buyers_in_range() -> Column:
    """A bitmap of the customers of an id range that bought something.

    Bitmaps of different batches can be merged, so distinct buyers stay exact
    without keeping (day, buyer) pairs.
    """
    return F.bitmap_construct_agg(F.bitmap_bit_position("customer_id")).alias("buyers")


def on_days(df: DataFrame, days: Iterable[dt.date | None], column: str = "order_date") -> DataFrame:
    """Rows of some days; the list reaches the scan, which skips row groups of other days."""
    known = ", ".join(f"DATE'{day}'" for day in days if day is not None)
    wanted = f"{column} IN ({known})" if known else "false"
    return df.where(f"{wanted} OR {column} IS NULL" if None in days else wanted)


class OrderSummaryUpkeep(_Upkeep):
    """Keeps ``order_summary`` current: only the dates a batch touches are read and recomputed."""

    output = "order_summary"
    key = "order_date"
    folds = {"days": "_fold_days"}

    @staticmethod
    def _merged(rows: DataFrame) -> DataFrame:
        sums = [c for c in rows.columns if c not in ("order_date", "ids", "buyers", "revenue")]
        return rows.groupBy("order_date", "ids").agg(
            F.bitmap_or_agg("buyers").alias("buyers"), F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
            *[F.sum(c).alias(c) for c in sums]).select(*rows.columns)

    @classmethod
    def _fold_days(cls, rows: DataFrame) -> DataFrame:
        return cls._merged(rows).repartitionByRange("order_date").sortWithinPartitions("order_date")

    def __init__(self, warehouse: Warehouse, as_of: dt.date | str | None = None):
        super().__init__(warehouse)
        self.as_of = as_of

    def _days(self, raw_orders: DataFrame) -> DataFrame:
        return staging.stg_orders_enriched(raw_orders, self.as_of).groupBy("order_date", id_range()).agg(
            buyers_in_range(),
            F.count("order_id").alias("total_orders"),
            F.sum("order_amount").alias("revenue"),
            F.count("order_amount").alias("amounts"),
            *[F.count_if(F.col("order_status") == F.lit(s)).alias(f"{s}_orders") for s in marts.SUMMARY_STATUSES],
            *[F.count_if(F.col("order_size_category") == F.lit(s)).alias(f"{s}_orders") for s in marts.SUMMARY_SIZES])

    def reset(self) -> None:
        """Start from nothing: empty state and an empty stored table."""
        like = self._empty(RAW_ORDERS)
        self._reset_state("days", self._days(like))
        self._reset_output(marts.order_summary(staging.stg_orders_enriched(like, self.as_of)))

    def apply(self, raw_orders: DataFrame, batch_id: int) -> None:
        self._add("days", raw_orders, self._days, batch_id)
        self._recompute(staging.stg_orders(raw_orders).select("order_date"))

    def _state_keys(self) -> DataFrame:
        return self._partials_of("days").select("order_date")

    def _recompute(self, touched: DataFrame) -> None:
        touched = touched.distinct()
        days = [row.order_date for row in touched.collect()]  # no more than the calendar has
        counts = [f"{s}_orders" for s in marts.SUMMARY_STATUSES + marts.SUMMARY_SIZES]
        revenue = F.sum("revenue").cast(MONEY_SUM)
        fresh = self._merged(on_days(self._partials_of("days"), days)).groupBy("order_date").agg(
            F.sum(F.bitmap_count("buyers")).alias("unique_customers"),
            F.sum("total_orders").alias("total_orders"),
            revenue.alias("daily_revenue"),
            mean_as_double(revenue, F.sum("amounts")).alias("avg_order_value"),
            *[F.sum(c).alias(c) for c in counts])
        dates = constant_rows(self.spark, days, "order_date date")
        self._merge(fresh.select(*marts.ORDER_SUMMARY_COLUMNS), dates)

    def result(self) -> DataFrame:
        return super().result().select(*marts.ORDER_SUMMARY_COLUMNS).orderBy(F.col("order_date").desc_nulls_last())


class WebSessionsUpkeep(_Upkeep):
    """Keeps ``enriched_web_sessions`` current: only customers with new events are recomputed."""

    output = "enriched_web_sessions"
    key = "customer_id"
    folds = {"partials": "_fold_partials"}

    @staticmethod
    def _fold_partials(rows: DataFrame) -> DataFrame:
        return rows.groupBy("customer_id").agg(
            F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
            *[F.sum(c).alias(c) for c in ["event_count", "page_views", "add_to_carts", "purchases"]])

    def _partials(self, raw_events: DataFrame) -> DataFrame:
        events = staging.stg_web_events(raw_events)
        return web.enriched_web_sessions(events).drop("converted")

    def reset(self) -> None:
        """Start from nothing: empty state and an empty stored table."""
        like = self._empty(WEB_EVENTS)
        self._reset_state("partials", self._partials(like))
        self._reset_output(web.enriched_web_sessions(staging.stg_web_events(like)))

    def apply(self, raw_events: DataFrame, batch_id: int) -> None:
        self._add("partials", raw_events, self._partials, batch_id)
        self._recompute(_cut(raw_events.select("customer_id").distinct()))

    def _state_keys(self) -> DataFrame:
        return self._partials_of("partials").select("customer_id").distinct()

    def _recompute(self, touched: DataFrame) -> None:
        combined = self._fold_partials(_semi(self._partials_of("partials"), touched, "customer_id"))
        fresh = combined.withColumn("converted", F.col("purchases") > 0).select(*web.SESSION_COLUMNS)
        self._merge(fresh, touched)

    def result(self) -> DataFrame:
        return super().result().select(*web.SESSION_COLUMNS)


class _CustomerSnapshot:
    """A stored copy of a table read whole at each update, to find the ids that changed."""

    def __init__(self, warehouse: Warehouse, name: str, key: str = "customer_id"):
        self.warehouse, self.name, self.key = warehouse, name, key

    def changes(self, snapshot: DataFrame) -> DataFrame:
        """Ids whose rows differ between the stored snapshot and ``snapshot`` (materialised)."""
        previous = self.warehouse.read(self.name, snapshot.schema)
        balance = (previous.withColumn("_n", F.lit(-1)).unionByName(snapshot.withColumn("_n", F.lit(1)))
                   .groupBy(*snapshot.columns).agg(F.sum("_n").alias("_n")))
        return _cut(balance.where("_n != 0").select(self.key).distinct())

    def store(self, snapshot: DataFrame, changed: DataFrame) -> None:
        """Keep the changed rows of ``snapshot`` for the next update. Called only after every
        merge, so a failure in between replays the same changes."""
        if not changed.isEmpty():
            self.warehouse.upsert(_semi(snapshot, changed, self.key), self.name, changed, self.key)

    def read(self, like: DataFrame) -> DataFrame:
        return self.warehouse.read(self.name, like.schema)

    def reset(self, like: DataFrame) -> None:
        self.warehouse.write(like.limit(0), self.name)


class CustomerOrdersUpkeep(_Upkeep):
    """Keeps ``customer_orders`` current as orders, and customer records, arrive.

    Customer records either arrive in batches too (``apply(..., customers=...)``,
    kept per batch) or are read whole at each update
    (``apply(..., customers_whole=...)``, kept as a snapshot whose changed ids
    are recomputed). Customers without orders keep a zero row.
    """

    output = "customer_orders"
    derived: str | None = None
    key = "customer_id"
    folds = {"order_partials": "_fold_orders", "customers": "_fold_customers"}

    @staticmethod
    def _fold_orders(rows: DataFrame) -> DataFrame:
        return _order_partials_combined(rows)

    @staticmethod
    def _fold_customers(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*ENRICHED_CUSTOMER_COLUMNS).agg(F.sum("copies").alias("copies"))

    def __init__(self, warehouse: Warehouse, as_of: dt.date | str | None = None):
        super().__init__(warehouse)
        self.as_of = as_of
        # Tables derived from this mart have a snapshot of their own, so they notice changes by themselves.
        self.snapshot = _CustomerSnapshot(warehouse, f"{self.derived or self.output}__customer_snapshot")

    def _tuples(self, raw_customers: DataFrame) -> DataFrame:
        return scoring.customer_copies(staging.stg_customers_enriched(raw_customers, self.as_of),
                                       ENRICHED_CUSTOMER_COLUMNS)

    def _partials(self, raw_orders: DataFrame) -> DataFrame:
        return scoring.order_partials(staging.stg_orders(raw_orders))

    def reset(self) -> None:
        """Start from nothing: empty state and an empty stored table."""
        orders_like, customers_like = self._empty(RAW_ORDERS), self._empty(RAW_CUSTOMERS)
        self._reset_state("order_partials", self._partials(orders_like))
        self._reset_state("customers", self._tuples(customers_like))
        self.snapshot.reset(self._tuples(customers_like))
        self._reset_output(self._rows(self._tuples(customers_like), self._partials(orders_like)))

    def _rows(self, tuples: DataFrame, partials: DataFrame) -> DataFrame:
        return marts.customer_orders_from_partials(tuples, partials).select(*marts.CUSTOMER_ORDERS_COLUMNS)

    def _tables(self) -> list[str]:
        return [self.output, self.snapshot.name]

    def _state_keys(self) -> DataFrame:
        return (self._partials_of("customers").select("customer_id")
                .unionByName(self.snapshot.read(self._tuples(self._empty(RAW_CUSTOMERS))).select("customer_id"))
                .unionByName(self._partials_of("order_partials").select("customer_id"))
                .where(F.col("customer_id").isNotNull()).distinct())

    def _recompute(self, touched: DataFrame) -> None:
        self._merge(self._touched_rows(touched, None), touched)

    def _touched_rows(self, touched: DataFrame, whole: DataFrame | None) -> DataFrame:
        register = whole if whole is not None else self.snapshot.read(self._tuples(self._empty(RAW_CUSTOMERS)))
        records = self._partials_of("customers").unionByName(register)
        tuples = self._fold_customers(_semi(records, touched, "customer_id"))
        partials = _order_partials_combined(_semi(self._partials_of("order_partials"), touched, "customer_id"))
        return self._rows(tuples, partials)

    def apply(self, batch_id: int, orders: DataFrame | None = None, customers: DataFrame | None = None,
              customers_whole: DataFrame | None = None) -> DataFrame:
        """Apply one batch of orders and/or customer records; returns the touched customer ids."""
        touched = self._empty("customer_id bigint")
        if orders is not None:
            self._add("order_partials", orders, self._partials, batch_id)
            touched = touched.unionByName(orders.select("customer_id"))
        if customers is not None:
            self._add("customers", customers, self._tuples, batch_id)
            touched = touched.unionByName(customers.select("customer_id"))
        whole = changed = None
        if customers_whole is not None:
            whole = _cut(self._tuples(customers_whole))
            changed = self.snapshot.changes(whole)
            touched = touched.unionByName(changed)
        touched = _cut(touched.where(F.col("customer_id").isNotNull()).distinct())
        self._merge(self._touched_rows(touched, whole), touched)
        self._merge_derived(touched)
        if whole is not None:
            self.snapshot.store(whole, changed)
        return touched

    def _merge_derived(self, touched: DataFrame) -> None:
        """Bring tables derived from this mart up to date, before the update counts as done."""


class CustomerSegmentsUpkeep(CustomerOrdersUpkeep):
    """Keeps ``customer_orders`` and the ``customer_segments`` derived from it current."""

    derived = "customer_segments"

    def _tables(self) -> list[str]:
        return [*super()._tables(), self.derived]

    def _merge_derived(self, touched: DataFrame) -> None:
        fresh = marts.customer_segments(_semi(super().result(), touched, "customer_id"))
        if not self.warehouse.exists(self.derived):
            self.warehouse.write(fresh.limit(0), self.derived)
        self.warehouse.upsert(fresh, self.derived, touched, self.key)

    def reset(self) -> None:
        super().reset()
        self.warehouse.write(marts.customer_segments(super().result()).limit(0), self.derived)

    def segments(self) -> DataFrame:
        return self.warehouse.read(self.derived)


class CustomerLifetimeValueUpkeep(_Upkeep):
    """Keeps ``customer_lifetime_value`` current: only buyers touched by new orders,
    or whose customer or demographic records changed, are rescored."""

    output = "customer_lifetime_value"
    key = "customer_id"
    folds = {"order_partials": "_fold_orders"}

    @staticmethod
    def _fold_orders(rows: DataFrame) -> DataFrame:
        return _order_partials_combined(rows)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.customers = _CustomerSnapshot(warehouse, self._state("customer_snapshot"))
        self.demographics = _CustomerSnapshot(warehouse, self._state("demographic_snapshot"))

    @staticmethod
    def _partials(raw_orders: DataFrame) -> DataFrame:
        return scoring.order_partials(staging.stg_orders(raw_orders))

    @staticmethod
    def _tuples(raw_customers: DataFrame) -> DataFrame:
        return scoring.customer_copies(staging.stg_customers(raw_customers))

    @staticmethod
    def _records(raw_demographics: DataFrame) -> DataFrame:
        return scoring.demographic_records(staging.stg_customer_demographics(raw_demographics))

    def _rows(self, tuples: DataFrame, partials: DataFrame, records: DataFrame) -> DataFrame:
        patterns = scoring.patterns_from_partials(tuples, partials, records)
        return scoring.customer_lifetime_value(scoring.int_customer_scoring(patterns))

    def reset(self) -> None:
        """Start from nothing: empty state and an empty stored table."""
        partials = self._partials(self._empty(RAW_ORDERS))
        tuples = self._tuples(self._empty(RAW_CUSTOMERS))
        records = self._records(self._empty(CUSTOMER_DEMOGRAPHICS))
        self._reset_state("order_partials", partials)
        self.customers.reset(tuples)
        self.demographics.reset(records)
        self._reset_output(self._rows(tuples, partials, records))

    def _tables(self) -> list[str]:
        return [self.output, self.customers.name, self.demographics.name]

    def _state_keys(self) -> DataFrame:
        return self._partials_of("order_partials").select("customer_id").distinct()

    def _recompute(self, touched: DataFrame) -> None:
        tuples = self.customers.read(self._tuples(self._empty(RAW_CUSTOMERS)))
        records = self.demographics.read(self._records(self._empty(CUSTOMER_DEMOGRAPHICS)))
        self._merge_rows(touched, tuples, records)

    def _merge_rows(self, touched: DataFrame, tuples: DataFrame, records: DataFrame) -> None:
        combined = _order_partials_combined(_semi(self._partials_of("order_partials"), touched, "customer_id"))
        self._merge(self._rows(_semi(tuples, touched, "customer_id"), combined,
                               _semi(records, touched, "customer_id")), touched)

    def apply(self, orders: DataFrame, customers: DataFrame, demographics: DataFrame,
              batch_id: int) -> DataFrame:
        """Apply one batch of orders, with both registers read whole; returns the touched customer ids."""
        self._add("order_partials", orders, self._partials, batch_id)
        tuples, records = _cut(self._tuples(customers)), _cut(self._records(demographics))
        changed = self.customers.changes(tuples), self.demographics.changes(records)
        touched = _cut(orders.select("customer_id").unionByName(changed[0]).unionByName(changed[1])
                       .where(F.col("customer_id").isNotNull()).distinct())
        self._merge_rows(touched, tuples, records)
        self.customers.store(tuples, changed[0])
        self.demographics.store(records, changed[1])
        return touched


class ActiveBuyersUpkeep(_Upkeep):
    """Keeps ``active_buyers`` current: exact active and new buyers per day, week and month.

    Bitmaps per day give the active buyers of any period; each buyer's first order
    date tells in which periods they are new.
    """

    output = "active_buyers"
    key = "period_start"
    folds = {"days": "_fold_days"}

    @staticmethod
    def _merged(rows: DataFrame) -> DataFrame:
        return rows.groupBy("order_date", "ids").agg(F.bitmap_or_agg("buyers").alias("buyers"))

    @classmethod
    def _fold_days(cls, rows: DataFrame) -> DataFrame:
        return cls._merged(rows).repartitionByRange("order_date").sortWithinPartitions("order_date")

    @staticmethod
    def _days(orders: DataFrame) -> DataFrame:
        return orders.groupBy("order_date", id_range()).agg(buyers_in_range())

    def _tables(self) -> list[str]:
        return [self.output, self._state("first_orders")]

    def reset(self) -> None:
        """Start from nothing: empty state and an empty stored table."""
        self._reset_state("days", self._days(self._empty(RAW_ORDERS)))
        self._reset_state("first_orders", self._empty("customer_id bigint, first_date date"))
        self._reset_output(self._empty("period string, period_start date, active_buyers bigint, new_buyers bigint"))

    def apply(self, raw_orders: DataFrame, batch_id: int) -> None:
        """Apply one batch of orders; rows without a customer or a date are left out."""
        orders = raw_orders.where("customer_id IS NOT NULL AND order_date IS NOT NULL")
        self._add("days", orders, self._days, batch_id)
        known = self._partials_of("first_orders")
        first = orders.groupBy("customer_id").agg(F.min("order_date").alias("date"))
        earlier = _cut(first.join(_semi(known, first, "customer_id"), "customer_id", "left")
                       .where("first_date IS NULL OR date < first_date")
                       .select("customer_id", F.col("date").alias("first_date"), F.col("first_date").alias("before")))
        # No more dates than the calendar has.
        days = {row[0] for row in orders.select("order_date").union(earlier.where("before IS NOT NULL").select("before"))
                .distinct().collect()}
        firsts = known.join(earlier, "customer_id", "left_anti").unionByName(earlier.drop("before"))
        self._recompute_periods(days, firsts)
        # Last, so that a failure before it lets a replay find the same changes.
        self.warehouse.upsert(earlier.drop("before"), self._state("first_orders"), earlier, "customer_id")

    def _state_keys(self) -> DataFrame:
        return self._partials_of("days").select("order_date").distinct()

    def _recompute(self, touched: DataFrame) -> None:
        self._recompute_periods({row[0] for row in touched.collect()}, self._partials_of("first_orders"))

    def _recompute_periods(self, days: set[dt.date], firsts: DataFrame) -> None:
        """Bring the periods that hold any of ``days`` up to date."""
        starts = {start for day in days
                  for start in (day, day - dt.timedelta(day.weekday()), day.replace(day=1))}
        held = {start + dt.timedelta(k) for start in starts
                for k in range(31 if start.day == 1 else 7 if start.weekday() == 0 else 1)}

        def periods(rows: DataFrame, date: str) -> DataFrame:
            found = [F.struct(F.lit(period).alias("period"), F.date_trunc(period, date).cast("date").alias("period_start"))
                     for period in ("day", "week", "month")]
            return on_days(on_days(rows, held, date).select("*", F.inline(F.array(*found))), starts, "period_start")

        active = (periods(self._partials_of("days"), "order_date").groupBy("period", "period_start", "ids")
                  .agg(F.bitmap_count(F.bitmap_or_agg("buyers")).alias("buyers"))
                  .groupBy("period", "period_start").agg(F.sum("buyers").alias("active_buyers")))
        new = periods(firsts, "first_date").groupBy("period", "period_start").agg(F.count(F.lit(1)).alias("new_buyers"))
        fresh = active.join(new, ["period", "period_start"], "left").select(
            "period", "period_start", "active_buyers", F.coalesce("new_buyers", F.lit(0)).alias("new_buyers"))
        self._merge(fresh, constant_rows(self.spark, sorted(starts), "period_start date"))


class WebVisitsUpkeep(_Upkeep):
    """Keeps ``web_visit_sessions`` current: only customers with new events are read and written.

    New events are merged with the visits stored so far, so a late event can extend a
    visit or join two. The table itself remembers the source files that it covers.
    """

    output = "web_visit_sessions"
    key = "customer_id"

    def reset(self) -> None:
        """Start from an empty stored table."""
        self._reset_output(web.web_visit_sessions(staging.stg_web_events(self._empty(WEB_EVENTS))))

    def apply(self, raw_events: DataFrame, batch_id: int) -> None:
        if SOURCE_FILE not in raw_events.columns:
            raw_events = raw_events.withColumn(SOURCE_FILE, F.lit(f"batch {batch_id}"))
        version = self.warehouse.version(self.output)
        fresh, files = self.warehouse.unseen(raw_events, self.output, SOURCE_FILE)
        if not files:
            return
        slots = _cut(web.visit_slots(staging.stg_web_events(fresh)))
        stored = _semi(self.result(), slots, "customer_id").select(slots.columns)
        self.warehouse.upsert(web.merged_visits(stored.unionByName(slots)), self.output, slots, "customer_id",
                              files, version)


class LineageUpkeep(_Upkeep):
    """Keeps ``dataset_lineage``, every dataset's ancestors, current as dependencies are added."""

    output = "dataset_lineage"
    pair = ["dataset_id", "ancestor_id"]

    def reset(self) -> None:
        """Start from an empty stored table."""
        self._reset_output(self._empty("dataset_id string, ancestor_id string, depth int"))

    def apply(self, edges: DataFrame) -> None:
        """Add a batch of dependencies: only pairs that it connects or brings closer are stored."""
        changed = lineage.lineage_changes(self.result(), edges)
        self.warehouse.upsert(changed, self.output, changed, self.pair)


def scoring_report_from_mart(mart: DataFrame) -> DataFrame:
    """The tier report rebuilt from the stored lifetime-value mart (a scan of five columns)."""
    return scoring.report_from_tiers(
        mart.select("clv_tier", "frequency_score", "monetary_score", "reliability_score", "total_spent"))
