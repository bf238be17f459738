"""Column expressions shared by the transforms.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation. Band lists are first-match-wins and a NULL input
falls through to the default label.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(10, 2)
MONEY_SUM = DecimalType(20, 2)

# Order size from the raw (unrounded) amount: (lower bound, label), else 'small'.
ORDER_SIZE_BANDS = [(300, "large"), (100, "medium")]
ORDER_SIZE_DEFAULT = "small"

# Frequency score from the order count: >= 5 -> 5, >= 3 -> 4, >= 2 -> 3, = 1 -> 2, else 1.
FREQUENCY_BANDS = [(5, 5), (3, 4), (2, 3)]
FREQUENCY_SINGLE_ORDER = 2
FREQUENCY_DEFAULT = 1

# Monetary score from total spend: (lower bound, score), else 1.
MONETARY_BANDS = [(500, 5), (300, 4), (150, 3), (50, 2)]
MONETARY_DEFAULT = 1

# Reliability score from the completed share of orders: (lower bound, score), else 1.
RELIABILITY_BANDS = [(Decimal("0.9"), 5), (Decimal("0.7"), 4), (Decimal("0.5"), 3), (Decimal("0.3"), 2)]
RELIABILITY_DEFAULT = 1

# Lifetime-value index weights for the frequency, monetary and reliability scores.
CLV_WEIGHTS = (Decimal("0.35"), Decimal("0.45"), Decimal("0.20"))

# Lifetime-value tier from the unrounded index: (lower bound, tier), else 'bronze'.
CLV_TIERS = [(Decimal("4.0"), "platinum"), (Decimal("3.0"), "gold"), (Decimal("2.0"), "silver")]
CLV_TIER_DEFAULT = "bronze"

# Value segment from total revenue; the last band is strictly above zero.
SEGMENT_BANDS = [(500, "high_value"), (200, "medium_value")]
SEGMENT_POSITIVE = "low_value"
SEGMENT_DEFAULT = "no_purchases"

# Purchase-frequency label from the order count: (lower bound, label), else 'inactive'.
PURCHASE_FREQUENCY_BANDS = [(3, "frequent"), (1, "occasional")]
PURCHASE_FREQUENCY_DEFAULT = "inactive"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """Amount as money to the cent; ties round away from zero (99.995 -> 100.00)."""
    return _col(c).cast(MONEY)


def as_of_date(as_of: dt.date | str | None) -> Column:
    """The reporting date: the given date, or today's date when None."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    if isinstance(as_of, dt.datetime):
        as_of = as_of.date()
    return F.lit(as_of)


def days_between(end: Column | str, start: Column | str) -> Column:
    """Whole days from ``start`` to ``end`` as a long (negative when end is earlier)."""
    return F.datediff(_col(end), _col(start)).cast("long")


def email_domain(email: Column | str) -> Column:
    """Text after the first '@' up to the next '@' or the end; '' without '@'; NULL for NULL."""
    return F.split_part(_col(email), F.lit("@"), F.lit(2))


def to_local_timestamp(c: Column | str) -> Column:
    """Zone-less timestamp from `yyyy-MM-dd HH:mm:ss[.fraction]` text, independent of the session zone."""
    return _col(c).cast("timestamp_ntz")


def band(value: Column | str, bands: Sequence[tuple[object, object]], default: object) -> Column:
    """Searched CASE over ``value >= bound`` in the order given; NULL takes the default."""
    value = _col(value)
    expr = None
    for bound, label in bands:
        cond = value >= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def mean_as_double(total: Column, count: Column) -> Column:
    """Exact sum divided by the non-null count, as a double; NULL when the count is 0."""
    return F.when(count > 0, total.cast("double") / count.cast("double"))


def round_half_away(x: Column, places: int = 2) -> Column:
    """Round a double to ``places`` decimals from its binary value, ties away from zero.

    0.575 is stored as 0.57499999... and so rounds to 0.57, while 0.125 is
    exact and rounds to 0.13.
    """
    scale = float(10 ** places)
    scaled = x * F.lit(scale)
    return (F.signum(scaled) * F.floor(F.abs(scaled) + F.lit(0.5))) / F.lit(scale)


def frequency_score(order_count: Column | str) -> Column:
    """Score from the order count; exactly one order scores 2, none scores 1."""
    n = _col(order_count)
    cases = None
    for bound, score in FREQUENCY_BANDS:
        cond = n >= F.lit(bound)
        cases = F.when(cond, F.lit(score)) if cases is None else cases.when(cond, F.lit(score))
    return (cases.when(n == F.lit(1), F.lit(FREQUENCY_SINGLE_ORDER))
            .otherwise(F.lit(FREQUENCY_DEFAULT)).cast("int"))


def monetary_score(total_spent: Column | str) -> Column:
    return band(total_spent, MONETARY_BANDS, MONETARY_DEFAULT).cast("int")


def completion_rate(completed: Column | str, total: Column | str) -> Column:
    """Completed share as a double rounded to 2 places; 0 when there are no orders."""
    completed, total = _col(completed), _col(total)
    ratio = completed.cast("double") / total.cast("double")
    return F.when(total > 0, round_half_away(ratio, 2)).otherwise(F.lit(0.0))


def reliability_score(completed: Column | str, total: Column | str) -> Column:
    """Score from the exact completed share; 1 when there are no orders.

    ``completed / total >= bound`` is evaluated as ``completed >= total * bound``
    in exact decimals, so no rounded quotient can cross a band edge.
    """
    completed = _col(completed).cast("decimal(20,0)")
    total = _col(total)
    exact_total = total.cast("decimal(20,0)")
    cases = None
    for bound, score in RELIABILITY_BANDS:
        cond = completed >= exact_total * F.lit(bound)
        cases = F.when(cond, F.lit(score)) if cases is None else cases.when(cond, F.lit(score))
    scored = cases.otherwise(F.lit(RELIABILITY_DEFAULT))
    return F.when(total == 0, F.lit(RELIABILITY_DEFAULT)).otherwise(scored).cast("int")


def clv_weighted_sum(frequency: Column | str, monetary: Column | str,
                     reliability: Column | str,
                     weights: Sequence[Decimal] = CLV_WEIGHTS) -> Column:
    """Exact decimal index: w_f * frequency + w_m * monetary + w_r * reliability."""
    terms = [
        _col(score).cast("decimal(10,0)") * F.lit(Decimal(w))
        for score, w in zip((frequency, monetary, reliability), weights)
    ]
    return terms[0] + terms[1] + terms[2]


def clv_score(weighted: Column) -> Column:
    return F.round(weighted, 2).cast(DecimalType(18, 2))


def clv_tier(weighted: Column) -> Column:
    """Tier from the unrounded index."""
    return band(weighted, CLV_TIERS, CLV_TIER_DEFAULT)


def segment(total_revenue: Column | str) -> Column:
    revenue = _col(total_revenue)
    cases = None
    for bound, label in SEGMENT_BANDS:
        cond = revenue >= F.lit(bound)
        cases = F.when(cond, F.lit(label)) if cases is None else cases.when(cond, F.lit(label))
    return cases.when(revenue > F.lit(0), F.lit(SEGMENT_POSITIVE)).otherwise(F.lit(SEGMENT_DEFAULT))


def purchase_frequency(total_orders: Column | str) -> Column:
    return band(total_orders, PURCHASE_FREQUENCY_BANDS, PURCHASE_FREQUENCY_DEFAULT)
