"""The table store: a database of Parquet tables that batch jobs and streams share.

The files of a table lie in parts, one folder for each write. A manifest lists the
parts that make up the table; every change publishes the next manifest under a new
number, which only one writer can take. A table is changed in three ways:

* :meth:`Warehouse.write` replaces it.
* :meth:`Warehouse.append` adds rows. The part remembers the source files that the
  rows came from, and rows of a file that the table already covers are left out.
  So each file counts once, whether a stream or a batch job brought it.
* :meth:`Warehouse.upsert` stores new rows for some keys. Readers drop the older rows
  of those keys, so an update costs what it touches.

:meth:`Warehouse.fold` merges the parts of a table into one. A result that still
reads an older version stays readable until its parts are removed.

Tables are registered in the session catalog as external tables of one database, so
that SQL users can query them by name; there, appended and upserted rows show once
they are folded. Without ``spark.sql.warehouse.dir`` Spark puts the database under
the working directory; on a cluster the setting must name shared storage.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Sequence
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patronage.session import joined_by_size
from patronage.sources.readers import constant_rows

#: Folders inside a part: the source files that it covers, and the keys whose older rows it replaces.
INPUTS, KEYS = "_inputs", "_keys"


class WriteConflict(RuntimeError):
    """A table changed while it was being rebuilt, in a way that only another rebuild can take in."""


class Warehouse:
    """A named database of stored tables."""

    def __init__(self, spark: SparkSession, database: str = "analytics",
                 location: str | None = None):
        self.spark = spark
        self.database = database
        if location is None:
            root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
            location = f"{root}/{database}.db"
        self.location = location.rstrip("/")
        self._ensured = False
        self._written: dict[str, list[str]] = {}
        self._retired: dict[str, list[str]] = {}

    # -- namespace -------------------------------------------------------
    def ensure_namespace(self) -> None:
        """Create the database if it is absent."""
        if not self._ensured:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.location}'")
            self._ensured = True

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    # -- manifests -------------------------------------------------------
    def _folder(self, path: str):
        """(file system, Hadoop path) of a location."""
        context = self.spark.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        return folder.getFileSystem(context._jsc.hadoopConfiguration()), folder

    def version(self, name: str) -> int:
        """The number of a table's newest manifest; 0 if it was never written."""
        files, folder = self._folder(f"{self.location}/{name}/_manifests")
        if not files.exists(folder):
            return 0
        names = [entry.getPath().getName() for entry in files.listStatus(folder)]
        return max((int(name) for name in names if name.isdigit()), default=0)

    def _manifest(self, name: str, version: int | None = None) -> dict[str, Any]:
        """Schema, key and parts (oldest first) of a table."""
        version = self.version(name) if version is None else version
        if not version:
            return {"version": 0, "parts": []}
        files, path = self._folder(f"{self.location}/{name}/_manifests/{version:012d}")
        stream = files.open(path)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return json.loads(text) | {"version": version}

    def _publish(self, name: str, manifest: dict[str, Any], after: int) -> bool:
        """Make a manifest the table's newest one, unless another writer was faster."""
        folder = f"{self.location}/{name}/_manifests"
        files, draft = self._folder(f"{folder}/.{uuid.uuid4().hex}")
        stream = files.create(draft, True)
        stream.write(bytearray(json.dumps(manifest).encode()))
        stream.close()
        context = self.spark.sparkContext
        hadoop = context._jvm.org.apache.hadoop.fs
        whole = context._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)  # without overwriting
        try:
            hadoop.FileContext.getFileContext(draft.toUri(), context._jsc.hadoopConfiguration()).rename(
                draft, hadoop.Path(f"{folder}/{after + 1:012d}"), whole)
        except Py4JJavaError as error:
            files.delete(draft, False)
            if "FileAlreadyExists" in str(error.java_exception):
                return False
            raise
        return True

    def _new_part(self, name: str) -> str:
        part = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        self._written.setdefault(name, []).append(part)
        return part

    def _path(self, name: str, part: str) -> str:
        return f"{self.location}/{name}/{part}"

    # -- writes ----------------------------------------------------------
    def _store(self, df: DataFrame, path: str, partition_by: Sequence[str] = (), dynamic: bool = False) -> int:
        """Write rows as files and count them on the way."""
        observation = Observation(f"rows_{uuid.uuid4().hex}")
        writer = (df.observe(observation, F.count(F.lit(1)).alias("rows"))
                  .write.mode("overwrite").format("parquet"))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if dynamic:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.save(path)
        return int(observation.get.get("rows", 0))

    def write(self, df: DataFrame, name: str, partition_by: Sequence[str] = (), replace_partitions: bool = False,
              inputs: DataFrame | None = None, since: int | None = None) -> int:
        """Store ``df`` as table ``name`` and return the number of rows written.

        With ``replace_partitions`` only the partitions that occur in ``df`` are
        replaced, inside the current version (dynamic partition overwrite); the
        others keep their files.

        ``inputs`` names the source files (``input``) that ``df`` covers. Parts appended or
        upserted after version ``since`` (by default the one at the start of the
        write) stay in the table, unless all their source files are covered.
        """
        self.ensure_namespace()
        old = self._manifest(name)
        ordered = [c for c in df.columns if c not in partition_by] + list(partition_by)
        if replace_partitions and len(old["parts"]) == 1:
            return self._store(df, self._path(name, old["parts"][0]["folder"]), partition_by, dynamic=True)
        part = self._new_part(name)
        rows = self._store(df, self._path(name, part), partition_by)
        entry = {"folder": part, INPUTS: inputs is not None, KEYS: False}
        if inputs is not None:
            self._store(inputs, f"{self._path(name, part)}/{INPUTS}")
        known = self._manifest(name, old["version"] if since is None else since)["parts"]
        while True:
            now = self._manifest(name)
            later = [p for p in now["parts"] if p not in known and (p[INPUTS] or p[KEYS])]
            kept = self._not_covered(name, later, part) if inputs is not None else [p for p in later if p[KEYS]]
            manifest = {"schema": df.select(*ordered).schema.jsonValue(), "partitioned": list(partition_by),
                        "key": now.get("key"), "parts": [entry, *kept]}
            if self._publish(name, manifest, now["version"]):
                self._register(name, df.select(*ordered).schema, partition_by, part)
                return rows

    def _not_covered(self, name: str, parts: list[dict], by: str) -> list[dict]:
        """The parts that hold none of the source files of part ``by``; the others must hold no further ones."""
        kept = []
        covered = self._inputs(name, [{"folder": by}])
        for part in parts:
            own = self._inputs(name, [part])
            new = own.join(covered, "input", "left_anti").count()
            if new and new < own.count():
                raise WriteConflict(f"{name}: source files arrived during the rebuild; run it again")
            if new:
                kept.append(part)
        return kept

    def inputs(self, name: str) -> DataFrame:
        """The source files (``input``) that the appended parts of a table cover."""
        parts = [part for part in self._manifest(name)["parts"] if part[INPUTS]]
        return self._inputs(name, parts) if parts else self.spark.createDataFrame([], "input string")

    def _inputs(self, name: str, parts: list[dict]) -> DataFrame:
        paths = [f"{self._path(name, part['folder'])}/{INPUTS}" for part in parts]
        return self.spark.read.schema("input string").parquet(*paths)

    def append(self, df: DataFrame, name: str, source: str,
               build: Callable[[DataFrame], DataFrame] = lambda df: df) -> int:
        """Add what ``build`` makes of the source files that the table doesn't cover yet; returns the rows added.

        Column ``source`` of ``df`` names the file of each row and isn't stored.
        """
        while True:
            version = self.version(name)
            fresh, files = self.unseen(df, name, source)
            rows = 0
            part = self._new_part(name)
            if files:
                rows = self._store(build(fresh), self._path(name, part))
            if not rows:
                self._remove(name, part)
                return 0
            if self._add_part(name, part, version, files):
                return rows
            self._remove(name, part)  # another writer may have added the same files

    def unseen(self, df: DataFrame, name: str, source: str) -> tuple[DataFrame, list[str]]:
        """The rows of ``df`` from source files that a table doesn't cover yet, and the names of those files.

        The driver holds no more names than the listing of the source had.
        """
        files = [row[0] for row in df.select(source).distinct().collect()]
        ledger = [part for part in self._manifest(name)["parts"] if part[INPUTS]]
        seen: set[str] = set()
        if ledger and files:
            listed = F.broadcast(constant_rows(self.spark, files, "input string"))
            seen = {row.input for row in self._inputs(name, ledger).join(listed, "input", "left_semi").collect()}
        fresh = df.where(~F.col(source).isin(list(seen))) if seen else df
        return fresh.drop(source), [file for file in files if file not in seen]

    def _add_part(self, name: str, part: str, after: int | None = None, files: list[str] | None = None,
                  key: list[str] | None = None, touched: int = 0) -> bool:
        """Publish a further part, with the source files that it covers or the key whose rows it replaces.

        ``touched`` is the number of replaced keys.

        Fails if the table has changed since version ``after``.
        """
        if files is not None:
            self._store(constant_rows(self.spark, files, "input string"), f"{self._path(name, part)}/{INPUTS}")
        while True:
            now = self._manifest(name)
            if after is not None and now["version"] != after:
                return False
            entry = {"folder": part, INPUTS: files is not None, KEYS: key is not None, "touched": touched}
            changed = now | {"parts": [*now["parts"], entry], "key": key or now.get("key")}
            if self._publish(name, changed, now["version"]):
                return True

    def upsert(self, df: DataFrame, name: str, touched: DataFrame, key: str | Sequence[str],
               files: list[str] | None = None, after: int | None = None) -> int:
        """Replace the rows of all ``touched`` keys by those of ``df``; returns the rows written.

        Keys without a row in ``df`` have none afterwards. NULL is a key like any other.
        Rows that were computed from the table itself and from source ``files`` (see
        :meth:`unseen`) only count if it hasn't changed since version ``after``.
        """
        keys = [key] if isinstance(key, str) else list(key)
        part = self._new_part(name)
        rows = self._store(df, self._path(name, part))
        replaced = self._store(touched.select(*keys).distinct(), f"{self._path(name, part)}/{KEYS}")
        if not self._add_part(name, part, after, files, keys, replaced):
            self._remove(name, part)
            raise WriteConflict(f"{name}: the table changed during the update; run it again")
        return rows

    def fold(self, name: str, combine: Callable[[DataFrame], DataFrame] = lambda df: df) -> bool:
        """Merge the parts of a table into one; whether there was anything to merge.

        ``combine`` may add up rows of different parts that belong together.

        Parts that the fold before this one replaced are removed, as far as this
        object wrote them: readers have from one fold to the next to finish.
        """
        now = self._manifest(name)
        if len(now["parts"]) < 2:
            return False
        part = self._new_part(name)
        self._store(combine(self.read(name, version=now["version"])), self._path(name, part))
        ledger = [p for p in now["parts"] if p[INPUTS]]
        if ledger:
            self._store(self._inputs(name, ledger).distinct(), f"{self._path(name, part)}/{INPUTS}")
        entry = {"folder": part, INPUTS: bool(ledger), KEYS: False}
        while True:
            latest = self._manifest(name)
            if latest["parts"][:len(now["parts"])] != now["parts"]:  # replaced in the meantime
                self._remove(name, part)
                return False
            if self._publish(name, latest | {"parts": [entry, *latest["parts"][len(now["parts"]):]]}, latest["version"]):
                break
        for old in self._retired.pop(name, []):
            self._remove(name, old)
        self._retired[name] = [p["folder"] for p in now["parts"] if p["folder"] in self._written[name]]
        self._register(name, StructType.fromJson(now["schema"]), (), part)
        return True

    def _remove(self, name: str, part: str) -> None:
        """Delete a part that this object wrote."""
        self._written[name].remove(part)
        files, folder = self._folder(self._path(name, part))
        files.delete(folder, True)

    def remove_superseded(self, name: str) -> int:
        """Delete the parts of a table that this object wrote and that have since been replaced.

        Call it when no earlier result of the table is still in use.
        """
        current = {part["folder"] for part in self._manifest(name)["parts"]}
        old = [part for part in self._written.get(name, []) if part not in current]
        for part in old:
            self._remove(name, part)
        self._retired.pop(name, None)
        return len(old)

    def _register(self, name: str, schema: StructType, partition_by: Sequence[str], part: str) -> None:
        """Point the catalog entry at a part."""
        table = self.qualified(name)
        columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema.fields)
        partitioned = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")  # an external table's files stay
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet{partitioned} "
            f"LOCATION '{self._path(name, part)}'")
        if partition_by:
            self.spark.catalog.recoverPartitions(table)

    # -- reads -----------------------------------------------------------
    def exists(self, name: str) -> bool:
        """Whether the table was ever written."""
        return self.version(name) > 0

    def read(self, name: str, schema: StructType | str | None = None, version: int | None = None) -> DataFrame:
        """A scan of the stored table (partition columns included), by default of its newest version.

        A table that was never written reads as no rows if ``schema`` is given.
        """
        manifest = self._manifest(name, version)
        parts = [part["folder"] for part in manifest["parts"]]
        if not parts:
            if schema is None:
                raise ValueError(f"table {self.database}.{name} was never written")
            return self.spark.createDataFrame([], schema)
        stored = self.spark.read.schema(schema or StructType.fromJson(manifest["schema"])).parquet(
            *[self._path(name, part) for part in parts])
        keyed = [part for part in manifest["parts"] if part[KEYS]]
        if not keyed:
            return stored
        return self._newest(name, stored, manifest["key"], parts, keyed)

    def _newest(self, name: str, stored: DataFrame, keys: list[str], parts: list[str], keyed: list[dict]) -> DataFrame:
        """The rows of each key from the latest part that replaced them."""
        number = F.array_position(F.array(*[F.lit(part) for part in parts]),
                                  F.regexp_extract("_metadata.file_path", r"/(v\d{20}-\w{8})/", 1))
        names = [f"_{key}" for key in keys]
        replaced = (self.spark.read.schema(stored.select(*keys).schema)
                    .parquet(*[f"{self._path(name, part['folder'])}/{KEYS}" for part in keyed])
                    .select(*[F.col(key).alias(own) for key, own in zip(keys, names)], number.alias("_since"))
                    .groupBy(*names).agg(F.max("_since").alias("_since")))
        replaced = joined_by_size(replaced, sum(part.get("touched", 0) for part in keyed))
        rows = stored.select("*", number.alias("_part"))
        same = [rows[key].eqNullSafe(replaced[own]) for key, own in zip(keys, names)]
        return rows.join(replaced, same, "left").where("_since IS NULL OR _part >= _since").select(*stored.columns)

    def publish_view(self, df: DataFrame, name: str) -> DataFrame:
        """Name a query without storing rows (a session temporary view)."""
        df.createOrReplaceTempView(name)
        return df

    def preview(self, name: str, n: int = 20) -> tuple[int, list]:
        """Row count and at most ``n`` rows of a stored table, for run reports."""
        df = self.read(name)
        return df.count(), df.limit(n).collect()
