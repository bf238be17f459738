"""Input schemas, readers and the table store."""

from patronage.sources.readers import (
    CSV_FORMAT,
    constant_rows,
    from_rows,
    read_csv,
    read_source,
    read_source_stream,
    source_path,
)
from patronage.sources.schemas import INPUT_SCHEMAS
from patronage.sources.warehouse import Warehouse, WriteConflict

__all__ = [
    "CSV_FORMAT",
    "INPUT_SCHEMAS",
    "Warehouse",
    "WriteConflict",
    "constant_rows",
    "from_rows",
    "read_csv",
    "read_source",
    "read_source_stream",
    "source_path",
]
