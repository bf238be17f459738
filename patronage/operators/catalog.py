"""Product catalog summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions import mean_as_double


def product_category_summary(products: DataFrame) -> DataFrame:
    """Listings, distinct products and price range per category of the typed catalog.

    One row per category as listed (case kept; one row for NULL). Repeated and
    re-priced listings count as listings; ``distinct_products`` counts ids.
    """
    return products.groupBy("category").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct("product_id").alias("distinct_products"),
        F.count("price").alias("priced_listings"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        mean_as_double(F.sum("price"), F.count("price")).alias("avg_price"),
    )
