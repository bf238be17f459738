"""Column expressions: bands, rounding, money, dates, domains and scores."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from patronage import functions as fx
from patronage.functions.columns import ORDER_SIZE_BANDS, ORDER_SIZE_DEFAULT


def one_column(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_size_band_reads_raw_amount(spark):
    df = one_column(spark, [Decimal("99.99"), Decimal("99.996"), Decimal("100"), Decimal("300"), None],
                    "decimal(18,3)")
    out = df.select(fx.band("v", ORDER_SIZE_BANDS, ORDER_SIZE_DEFAULT).alias("b"),
                    fx.money("v").alias("m")).collect()
    assert [r.b for r in out] == ["small", "small", "medium", "large", "small"]
    assert out[1].m == Decimal("100.00")


def test_money_rounds_half_away_from_zero(spark):
    df = one_column(spark, [Decimal("99.995"), Decimal("-20.005"), Decimal("1.004"), None], "decimal(18,3)")
    assert [r.m for r in df.select(fx.money("v").alias("m")).collect()] == [
        Decimal("100.00"), Decimal("-20.01"), Decimal("1.00"), None]


def test_email_domain(spark):
    df = one_column(spark, ["ab", "a@b@c", None, "x@Y.EXAMPLE "], "string")
    assert [r.e for r in df.select(fx.email_domain("v").alias("e")).collect()] == ["", "b", None, "Y.EXAMPLE "]


def test_completion_rate_rounds_from_binary_value(spark):
    df = spark.createDataFrame([(23, 40), (1, 8), (0, 0), (26, 29), (2, 3)], "c long, n long")
    out = df.select(fx.completion_rate("c", "n").alias("r"),
                    fx.reliability_score("c", "n").alias("s")).collect()
    assert [r.r for r in out] == [0.57, 0.13, 0.0, 0.9, 0.67]
    # 26/29 rounds to 0.90 but the unrounded ratio is below 0.9
    assert [r.s for r in out] == [3, 1, 1, 4, 3]


def test_frequency_and_monetary_scores(spark):
    df = spark.createDataFrame([(0, None), (1, Decimal("49.99")), (2, Decimal("50")), (3, Decimal("150")),
                                (5, Decimal("300")), (9, Decimal("500"))], "n long, t decimal(20,2)")
    out = df.select(fx.frequency_score("n").alias("f"), fx.monetary_score("t").alias("m")).collect()
    assert [r.f for r in out] == [1, 2, 3, 4, 5, 5]
    assert [r.m for r in out] == [1, 1, 2, 3, 4, 5]


def test_clv_tiers_from_unrounded_score(spark):
    df = spark.createDataFrame([(2, 2, 2), (3, 3, 3), (4, 4, 4), (2, 2, 1), (4, 4, 5)], "f int, m int, r int")
    w = fx.clv_weighted_sum("f", "m", "r")
    out = df.select(fx.clv_score(w).alias("s"), fx.clv_tier(w).alias("t")).collect()
    assert [r.t for r in out] == ["silver", "gold", "platinum", "bronze", "platinum"]
    assert out[4].s == Decimal("4.20")


def test_segments_and_frequency_labels(spark):
    df = spark.createDataFrame([(Decimal("-20"), 1), (Decimal("0"), 0), (Decimal("0.01"), 2),
                                (Decimal("200"), 3), (Decimal("500"), 1)], "r decimal(20,2), n long")
    out = df.select(fx.segment("r").alias("s"), fx.purchase_frequency("n").alias("p")).collect()
    assert [r.s for r in out] == ["no_purchases", "no_purchases", "low_value", "medium_value", "high_value"]
    assert [r.p for r in out] == ["occasional", "inactive", "occasional", "frequent", "occasional"]


def test_local_timestamp_keeps_fraction_and_ignores_session_zone(spark):
    df = one_column(spark, ["2024-03-01 10:00:00.250", "2024-03-01 10:00:00", None], "string")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        out = [r.t for r in df.select(fx.to_local_timestamp("v").alias("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert out == [dt.datetime(2024, 3, 1, 10, 0, 0, 250000), dt.datetime(2024, 3, 1, 10, 0), None]


def test_days_between_is_signed(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1), dt.date(2024, 1, 5))], "a date, b date")
    out = df.select(fx.days_between("a", "b").alias("x"), fx.days_between(F.col("b"), F.col("a")).alias("y")).first()
    assert (out.x, out.y) == (-4, 4)
