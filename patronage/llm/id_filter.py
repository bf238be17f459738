"""A small filter for ids, so that only rows that may match need a join."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter: 4 MB, whatever the number of ids.
BITS = 1 << 25


def may_hold(ids: DataFrame, column: str, bits: int = BITS) -> Callable[[Column], Column]:
    """A test for columns of ids: false means that ``ids`` doesn't hold the id.

    True may be wrong and calls for an exact join. NULL is never held. With far
    more ids than bits the test is nearly always true, and all rows take the join.
    """
    slot = F.pmod(F.xxhash64(column), F.lit(bits))
    words = (ids.where(F.col(column).isNotNull()).select(slot.alias("slot"))
             .groupBy((F.col("slot") / 32).cast("int").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 32 as int))")).alias("marks")).toPandas())
    table = np.zeros(bits // 32, dtype=np.uint32)
    table[words["word"]] = words["marks"].astype(np.uint32)
    marks = ids.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def marked(slots: pd.Series) -> pd.Series:
        at = slots.to_numpy()
        return pd.Series((marks.value[at // 32] >> (at % 32).astype(np.uint32)) & 1 == 1)

    return lambda value: value.isNotNull() & marked(F.pmod(F.xxhash64(value), F.lit(bits)))
