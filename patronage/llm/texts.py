"""Running a function over the texts of a table, batch by batch.

Every text operator reads two columns, an id and a text, and ignores all
others, so extra columns (whatever their names) never clash with what the
operators add. A row in gives a row out: repeated ids and NULL ids included.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Bytes of text handed to a function at once; a longer text comes alone.
SLICE_BYTES = 2_000_000


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes of text each."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_pylist()
    start = held = 0
    for row, size in enumerate(sizes):
        if held and held + size > limit:
            yield start, row
            start, held = row, 0
        held += size
    if start < len(sizes):
        yield start, len(sizes)


def map_texts(docs: DataFrame, make: Callable[[], Callable[[list], dict]], schema: str,
              id_col: str = "doc_id", text_col: str = "text", binary: bool = False,
              slice_bytes: int = SLICE_BYTES, finish: Callable[[], None] = lambda: None) -> DataFrame:
    """One row per row of ``docs``: its id and the columns of ``schema``.

    ``make()`` runs once in each task and returns the function that turns a
    list of texts (``None`` for NULL; bytes if ``binary``) into a dict of
    columns of the same length. It gets about ``slice_bytes`` of text at a time.
    ``finish()`` runs when a task has read all its texts: Python workers live on
    for other tasks, and what they still hold counts against those.
    """
    picked = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = picked.schema["id"].dataType.simpleString()

    types = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns_of = make()
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            if binary:
                texts = texts.cast(pa.binary() if texts.type == pa.string() else pa.large_binary())
            for start, end in slices(texts, slice_bytes):
                columns = columns_of(texts[start:end].to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [ids[start:end], *(pa.array(columns[field.name], field.type) for field in types)],
                    names=[id_col, *types.names])
        finish()

    return picked.mapInArrow(run, f"`{id_col}` {id_type}, {schema}")


def text_test(test: Callable[[list[str | None]], list[bool]], text: Column) -> Column:
    """Whether each text passes ``test``, as a column: rows can be filtered without a join.

    ``test`` gets the texts slice by slice, so that what it holds for a text adds
    up over a few megabytes only, however many rows a batch has.
    """
    @F.arrow_udf("boolean")
    def passes(texts: pa.Array) -> pa.Array:
        return pa.array([passed for start, end in slices(texts) for passed in test(texts[start:end].to_pylist())],
                        pa.bool_())

    return passes(text.cast("string"))


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A table of the source folder: one Parquet file or a folder of them."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def held_out(id_col: str = "doc_id", folds: int = 3, fold: int = 1):
    """Whether a document is kept back from learning, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))


def learnable(id_col: str = "doc_id", folds: int = 3, fold: int = 1):
    """Whether models may learn from a document: it has an id and is not held out."""
    return F.crc32(F.col(id_col).cast("string")) % folds != fold
