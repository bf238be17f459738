"""The table store: round trips, replacement, partition replacement, counts and CSV loads."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from patronage.plans import jobs
from patronage.sources import (
    CSV_FORMAT,
    INPUT_SCHEMAS,
    Warehouse,
    WriteConflict,
    from_rows,
    read_csv,
    read_source,
)
from patronage.sources.schemas import RAW_ORDERS


def test_round_trip_keeps_types_and_replaces(spark, sample):
    wh = Warehouse(spark, "store_test")
    assert wh.write(sample["raw_orders"], "orders") == 8
    back = wh.read("orders")
    assert back.schema == sample["raw_orders"].schema
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, sample["raw_orders"].collect()))
    assert wh.write(sample["raw_orders"].limit(3), "orders") == 3
    assert wh.read("orders").count() == 3
    assert spark.table("store_test.orders").count() == 3


def test_partition_replacement_keeps_other_partitions(spark):
    wh = Warehouse(spark, "store_test")
    rows = spark.range(12).withColumn("p", F.col("id") % 3)
    wh.write(rows, "parts", partition_by=["p"])
    wh.write(spark.range(100, 102).withColumn("p", F.lit(1).cast("long")), "parts",
             partition_by=["p"], replace_partitions=True)
    counts = {r.p: r["count"] for r in wh.read("parts").groupBy("p").count().collect()}
    assert counts == {0: 4, 1: 2, 2: 4}


def test_empty_table_reads_as_no_rows(spark):
    wh = Warehouse(spark, "store_test")
    wh.write(spark.range(3).withColumn("p", F.col("id")).limit(0), "empty", partition_by=["p"])
    assert wh.read("empty").count() == 0


def test_csv_load_fails_on_malformed_records(spark, tmp_path):
    good = tmp_path / "good.csv"
    good.write_text("order_id,customer_id,order_date,amount,status\n101,1,2024-06-01,150.005,completed\n")
    bad = tmp_path / "bad.csv"
    bad.write_text("order_id,customer_id,order_date,amount,status\nxx,1,2024-06-01,150.00,completed\n")
    row = read_csv(spark, str(good), RAW_ORDERS).first()
    assert row.amount == Decimal("150.005") and row.order_date == dt.date(2024, 6, 1)
    with pytest.raises(Exception):
        read_csv(spark, str(bad), RAW_ORDERS).collect()


def test_declared_schema_is_enforced(spark, tmp_path, sample):
    folder = tmp_path / "inputs"
    sample["raw_orders"].withColumn("amount", F.col("amount").cast("double")) \
        .write.parquet(str(folder / "raw_orders.parquet"))
    with pytest.raises(ValueError):
        read_source(spark, str(folder), "raw_orders")


def test_from_rows_builds_typed_table(spark):
    df = from_rows(spark, [(1, 2, dt.date(2024, 1, 1), Decimal("1.5"), None)], RAW_ORDERS)
    assert df.schema == RAW_ORDERS and df.first().status is None


def test_a_held_result_outlives_a_second_write(spark):
    wh = Warehouse(spark, "store_test")
    wh.write(spark.range(5), "held")
    held = wh.read("held")
    wh.write(spark.range(7), "held")
    assert (held.count(), wh.read("held").count()) == (5, 7)
    assert wh.remove_superseded("held") == 1 and wh.read("held").count() == 7


def test_two_writers_of_one_table_both_succeed(spark):
    stores = [Warehouse(spark.newSession(), "store_test") for _ in range(2)]
    with ThreadPoolExecutor(2) as pool:
        rows = list(pool.map(lambda k: stores[k].write(stores[k].spark.range(10 + k), "shared"), range(2)))
    assert rows == [10, 11]
    assert stores[0].read("shared").count() in rows


def test_an_upsert_stores_only_what_it_touches(spark):
    wh = Warehouse(spark, "store_test")
    wh.write(spark.range(1000).select((F.col("id") % 500).alias("k"), F.lit("old").alias("v")), "keyed")
    before = wh.read("keyed")
    fresh = spark.createDataFrame([(7, "new"), (None, "new")], "k long, v string")
    touched = spark.createDataFrame([(7,), (8,), (None,)], "k long")
    assert wh.upsert(fresh, "keyed", touched, "k") == 2
    assert wh.upsert(fresh.where("k IS NULL"), "keyed", touched.where("k IS NULL"), "k") == 1

    def expect():
        rows = wh.read("keyed")
        assert rows.count() == 1000 - 4 + 2  # two rows of 7 became one, those of 8 are gone
        assert sorted(rows.where("v = 'new'").collect(), key=str) == [(7, "new"), (None, "new")]

    expect()
    assert wh.fold("keyed") and not wh.fold("keyed")
    expect()
    assert before.count() == 1000  # readers of the old version are not disturbed
    assert spark.table("store_test.keyed").count() == 998
    assert wh.remove_superseded("keyed") == 3
    expect()


def test_rows_of_a_source_file_are_added_once(spark):
    wh = Warehouse(spark, "store_test")
    rows = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, "c")], "id long, file string")
    wh.write(rows.drop("file").limit(0), "fed")
    assert wh.append(rows.where("file = 'a'"), "fed", "file") == 2
    assert wh.append(rows.where("file IN ('a', 'b')"), "fed", "file") == 1
    assert wh.append(rows.where("file = 'a'"), "fed", "file") == 0

    def files(names):
        return spark.createDataFrame([(name,) for name in names], "input string")

    began = wh.version("fed")
    rebuilt = rows.where("file != 'c'").drop("file")
    wh.append(rows.where("file = 'c'"), "fed", "file")  # arrives while the table is rebuilt from a and b
    wh.write(rebuilt, "fed", inputs=files("ab"), since=began)
    assert sorted(row.id for row in wh.read("fed").collect()) == [1, 2, 3, 4]
    assert wh.append(rows, "fed", "file") == 0
    assert wh.fold("fed") and wh.append(rows, "fed", "file") == 0
    began = wh.version("fed")
    wh.append(spark.createDataFrame([(5, "d"), (6, "e")], rows.schema), "fed", "file")  # only d is in the rebuild
    with pytest.raises(WriteConflict):
        wh.write(rows.drop("file"), "fed", inputs=files("abcd"), since=began)


def test_writers_that_add_to_one_table_all_count(spark):
    Warehouse(spark, "store_test").write(spark.range(0), "busy")
    stores = [Warehouse(spark, "store_test") for _ in range(4)]
    with ThreadPoolExecutor(4) as pool:
        added = list(pool.map(lambda k: stores[k].append(
            stores[k].spark.range(3).withColumn("file", F.lit(f"f{k // 2}")), "busy", "file"), range(4)))
    assert sorted(added) == [0, 0, 3, 3] and stores[0].read("busy").count() == 6


def test_values_survive_csv_files(spark, tmp_path):
    # Invented records with everything that CSV files tend to change.
    texts = [" both ends ", 'say "hi", twice', "two\nlines", "", None, "ünï – 漢", "'", "\\", "a\\\"b", ",", "#x", "\t"]
    people = spark.createDataFrame([(k, text, text, text, dt.date(2024, 1, 1 + k)) for k, text in enumerate(texts)],
                                   INPUT_SCHEMAS["raw_customers"])
    orders = spark.createDataFrame([(1, None, None, Decimal("0.005"), " pending"), (None, 2, dt.date(2024, 2, 29), None, "")],
                                   RAW_ORDERS)
    for df, name in [(people, "raw_customers"), (orders, "raw_orders")]:
        df.repartition(2).write.options(**CSV_FORMAT).csv(str(tmp_path / f"{name}.csv"))
    profile = {(row.table_name, row.column_name): tuple(row)[2:]
               for row in jobs.load_csv_seeds(spark, str(tmp_path), database="csv_test").collect()}
    store = Warehouse(spark, "csv_test")
    assert sorted(store.read("raw_customers").collect()) == sorted(people.collect())
    assert sorted(store.read("raw_orders").collect(), key=str) == sorted(orders.collect(), key=str)
    assert profile["raw_customers", "email"] == (12, 1, 11) and profile["raw_orders", "amount"] == (2, 1, 1)
    assert len(profile) == 10
