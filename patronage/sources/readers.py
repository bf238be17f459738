"""Readers for the raw inputs: Parquet, headed CSV, literal rows and streams.

Each input is read with its declared schema. A file whose own schema does not
fit the declaration fails the load instead of being coerced, and CSV records
that do not parse fail the read (FAILFAST).
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patronage.sources.schemas import INPUT_SCHEMAS


def source_path(source_dir: str, table: str) -> str:
    """Location of one input table under a source folder (one Parquet file or folder per table)."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def _check_fits(actual: StructType, declared: StructType, where: str) -> None:
    found = {f.name: f.dataType for f in actual.fields}
    for field in declared.fields:
        if field.name not in found:
            raise ValueError(f"{where}: column {field.name!r} is missing")
        if found[field.name] != field.dataType:
            raise ValueError(
                f"{where}: column {field.name!r} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")


def read_source(spark: SparkSession, source_dir: str, table: str,
                schema: StructType | None = None) -> DataFrame:
    """Scan one input table with its declared schema.

    Only the Parquet footers are inspected to validate the types; the scan
    itself stays lazy, so column pruning and filter pushdown still reach it.
    """
    schema = schema or INPUT_SCHEMAS[table]
    path = source_path(source_dir, table)
    _check_fits(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


#: How CSV files are written and read, so that every value comes back unchanged: quotes are doubled,
#: spaces at either end and line breaks kept, and NULL (nothing) told from empty text (two quotes).
CSV_FORMAT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Load CSV files with a header and a declared schema; a malformed record fails the read."""
    return (spark.read.schema(schema)
            .options(**CSV_FORMAT)
            .option("multiLine", True)
            .option("nullValue", "\0")  # what the reader puts where nothing is written; no text may equal it
            .option("mode", "FAILFAST")
            .option("enforceSchema", False)
            .csv(path))


def from_rows(spark: SparkSession, rows: Iterable[tuple], schema: StructType) -> DataFrame:
    """Build a small table from literal rows (fixtures and lookups; large inputs come from files)."""
    return spark.createDataFrame(list(rows), schema)


def constant_rows(spark: SparkSession, values: list, column: str) -> DataFrame:
    """A short list of values as a table of one column (``name type``), built without a Python worker."""
    schema = StructType.fromDDL(column)
    array = pa.array(values, to_arrow_schema(schema).field(0).type)
    return spark.createDataFrame(pa.table([array], names=schema.names), schema)


def read_source_stream(spark: SparkSession, source_dir: str, table: str,
                       schema: StructType | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one input table as an append-only stream of new files.

    The table is ``<table>.parquet``, one file or a folder in which new files
    land; every file is read once. Tables with similar names are left alone.
    """
    schema = schema or INPUT_SCHEMAS[table]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # As a pattern, the path may come into being after the stream has started.
    return reader.parquet(source_path(source_dir, f"[{table[0]}]{table[1:]}"))
