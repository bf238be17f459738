"""Sales by product, from the order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REVENUE = "decimal(30,2)"
# Rows of order lines, or of orders, that one task brings together.
ROWS_PER_TASK = 100_000


def category_revenue(order_lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, units and orders per month and product category, with the category's share of the month.

    ``order_lines`` is the raw table, ``orders`` and ``products`` are staged. Repeated
    deliveries of a line count once. The month is that of the order's earliest date, the
    category the first by name of those listed for the product; either is NULL if there
    is none. Lines taken back reduce revenue and units.

    Almost every line and order has an id of its own, so grouping them where they are read
    would hold all of a task's input in memory and merge nothing. They are dealt out by
    id first, to as many tasks as their number asks for.
    """
    tasks = 1 + max(order_lines.count(), orders.count()) // ROWS_PER_TASK
    lines = order_lines.repartition(tasks, "line_id").dropDuplicates(["line_id"])
    months = (orders.where("order_id IS NOT NULL").repartition(tasks, "order_id").groupBy("order_id")
              .agg(F.trunc(F.min("order_date"), "month").alias("order_month")))
    categories = products.groupBy("product_id").agg(F.min("category").alias("category"))
    amount = F.coalesce(F.col("quantity") * F.col("unit_price"), F.lit(0)).cast(REVENUE)
    # First by order, then by category: orders are counted without expanding the lines.
    by_order = (lines.join(months, "order_id", "left").join(categories, "product_id", "left")
                .groupBy("order_month", "category", "order_id")
                .agg(F.sum(amount).cast(REVENUE).alias("revenue"), F.sum(F.coalesce("quantity", F.lit(0))).alias("units")))
    total = F.sum("revenue").over(Window.partitionBy("order_month"))
    return (by_order.groupBy("order_month", "category")
            .agg(F.sum("revenue").cast(REVENUE).alias("revenue"), F.sum("units").alias("units"),
                 F.count("order_id").alias("orders"))
            .withColumn("revenue_share", F.when(total != 0, F.col("revenue").cast("double") / total.cast("double"))))
