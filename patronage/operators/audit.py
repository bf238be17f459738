"""Key audit of the raw inputs: NULL keys, repeated keys and exact repeated rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The key each raw input is expected to carry: (table, key column).
AUDITED_KEYS = [
    ("raw_customers", "customer_id"),
    ("raw_orders", "order_id"),
    ("customer_demographics", "customer_id"),
    ("product_catalog", "product_id"),
    ("web_events", "event_id"),
]

AUDIT_COLUMNS = ["table_name", "key_column", "row_count", "null_keys", "distinct_keys",
                 "repeated_keys", "repeated_rows"]


def key_audit(df: DataFrame, table_name: str, key_column: str) -> DataFrame:
    """One audit row for one table and key.

    Rows are first grouped whole, which folds exact repeats before the only
    shuffle of whole rows; the groups are then added up by key, and the keys into
    one row.
    """
    key, n = F.col(key_column), F.col("n")
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    per_key = per_row.groupBy(key_column).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
        F.coalesce(F.sum(F.when(key.isNull(), n)), F.lit(0)).alias("null_keys"),
        F.count(key).alias("distinct_keys"),
        F.count_if(key.isNotNull() & (n > 1)).alias("repeated_keys"),
        F.coalesce(F.sum(n - F.col("distinct_rows")), F.lit(0)).alias("repeated_rows"),
    ).select(F.lit(table_name).alias("table_name"), F.lit(key_column).alias("key_column"), *AUDIT_COLUMNS[2:])


def source_key_audit(tables: dict[str, DataFrame],
                     keys: Sequence[tuple[str, str]] = AUDITED_KEYS) -> DataFrame:
    """Audit rows for every (table, key) whose table is given."""
    parts = [key_audit(tables[t], t, k) for t, k in keys if t in tables]
    return reduce(DataFrame.unionByName, parts)


def column_profile(df: DataFrame) -> DataFrame:
    """Rows, NULLs and distinct values of each column, compared as text.

    Values are counted by column and text first, combined before the shuffle, so a
    value that fills a column costs one row per task.
    """
    cells = F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(name).cast("string").alias("value"))
                      for name in df.columns])
    values = df.select(F.inline(cells)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    return values.groupBy("column_name").agg(
        F.sum("rows").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("rows"))), F.lit(0)).alias("null_count"),
        F.count("value").alias("distinct_values"))
