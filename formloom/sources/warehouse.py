"""A folder of tenant tables with whole-table replacement that survives a stop at any point.

Layout under the root::

    <schema>/<table>/v-<run id>/part-*.parquet   one folder per written version
    <schema>/<table>/_current                    name of the live version folder

A write puts the data in a new version folder (Spark's committer makes the folder complete or
absent) and then swaps ``_current`` by writing a side file and renaming it over the pointer.
Readers only follow ``_current``, so a table is never seen half-replaced.  A restarted run with
the same run id finds its finished tables already pointing at ``v-<run id>`` and skips them;
a version folder it left without a pointer is written again.  Earlier versions stay as history
for rollback; the library never deletes folders it did not create in the same run.

File operations use the Hadoop FileSystem API of the session, so the root can be any shared
file system the cluster can reach.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


# Points of one table's replacement at which a run may stop.
REPLACE_STEPS = 4


class RunInterrupted(RuntimeError):
    """Raised by a deliberate stop point; the run can be started again with the same run id."""


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, stop_after: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._steps = 0
        self._stop_after = stop_after

    # ---- paths ----------------------------------------------------------------------------
    def table_dir(self, schema: str, table: str) -> str:
        """Folder of a table; a name too long for a file system is replaced by its hash."""
        folder = table if len(table.encode()) <= 200 else hashlib.sha256(table.encode()).hexdigest()
        return f"{self.root}/{schema}/{folder}"

    def _pointer(self, schema: str, table: str) -> str:
        return f"{self.table_dir(schema, table)}/_current"

    # ---- small file helpers ---------------------------------------------------------------
    def _exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def _read_text(self, path: str) -> str | None:
        p = self._Path(path)
        if not self._fs.exists(p):
            return None
        stream = self._fs.open(p)
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(str(line))
                line = reader.readLine()
            return "\n".join(lines) if lines else None
        finally:
            stream.close()

    def _write_text(self, path: str, text: str) -> None:
        out = self._fs.create(self._Path(path), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def _step(self) -> None:
        self._steps += 1
        if self._stop_after is not None and self._steps > self._stop_after:
            raise RunInterrupted(f"stopped before step {self._steps}")

    # ---- tables ---------------------------------------------------------------------------
    def version(self, schema: str, table: str) -> str | None:
        """Name of the live version folder of a table, None when the table does not exist.

        A replacement stopped between dropping the old pointer and renaming the new one in
        leaves only the side file; it is completed here before anything reads the table.
        """
        pointer = self._pointer(schema, table)
        v = self._read_pointer(pointer)
        if v is not None:
            return v[0]
        table_dir = self._Path(self.table_dir(schema, table))
        if not self._fs.exists(table_dir):
            return None
        sides = sorted(
            str(st.getPath().getName())
            for st in self._fs.listStatus(table_dir)
            if str(st.getPath().getName()).startswith("_current.")
        )
        if not sides:
            return None
        self._fs.rename(self._Path(f"{self.table_dir(schema, table)}/{sides[-1]}"), self._Path(pointer))
        v = self._read_pointer(pointer)
        return None if v is None else v[0]

    def _read_pointer(self, pointer: str) -> tuple[str, str | None, str] | None:
        """Version folder, schema and table name in a pointer file."""
        text = self._read_text(pointer)
        if text is None:
            return None
        folder, schema_json, name = [*text.split("\n"), "", ""][:3]
        return folder, (schema_json or None), name

    def exists(self, schema: str, table: str) -> bool:
        return self.version(schema, table) is not None

    def written_by(self, schema: str, table: str, run_id: str) -> bool:
        """True when the live version of a table comes from this run, so there is nothing to redo."""
        return self.version(schema, table) == f"v-{run_id}"

    def read(self, schema: str, table: str) -> DataFrame | None:
        v = self.version(schema, table)
        if v is None:
            return None
        # The pointer carries the table schema (with column comments), so no footer is read
        # to infer it.
        saved = self._read_pointer(self._pointer(schema, table))
        reader = self.spark.read
        if saved is not None and saved[1]:
            reader = reader.schema(StructType.fromJson(json.loads(saved[1])))
        return reader.parquet(f"{self.table_dir(schema, table)}/{v}")

    def replace(self, df: DataFrame, schema: str, table: str, run_id: str, partition_by: list[str] | None = None) -> bool:
        """Replace a table as a whole with ``df``; returns False when this run already did."""
        folder = f"v-{run_id}"
        if self.version(schema, table) == folder:
            return False
        self._step()
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.table_dir(schema, table)}/{folder}")
        self._step()
        side = f"{self._pointer(schema, table)}.{run_id}"
        # Only a complete side file gets the name that a later run may finish.
        begun = f"{self.table_dir(schema, table)}/_begun.{run_id}"
        self._write_text(begun, "\n".join([folder, df.schema.json(), table]))
        self._step()
        self._fs.delete(self._Path(side), False)
        self._fs.rename(self._Path(begun), self._Path(side))
        self._fs.delete(self._Path(self._pointer(schema, table)), False)
        self._step()
        self._fs.rename(self._Path(side), self._Path(self._pointer(schema, table)))
        return True

    def tables(self) -> list[tuple[str, str]]:
        """Every (schema, table) with a live version."""
        out = []
        root = self._Path(self.root)
        if not self._fs.exists(root):
            return out
        for s in self._fs.listStatus(root):
            if not s.isDirectory() or s.getPath().getName().startswith("_"):
                continue
            for t in self._fs.listStatus(s.getPath()):
                pointer = self._read_pointer(f"{t.getPath().toString()}/_current") if t.isDirectory() else None
                if pointer is not None:
                    out.append((str(s.getPath().getName()), pointer[2] or str(t.getPath().getName())))
        return sorted(out)
