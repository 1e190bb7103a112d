"""Versioned output tables with atomic commits.

A versioned table is a folder of immutable parquet versions plus a ``_commits`` folder. Each commit
writes its data under a fresh folder first and then publishes one small JSON commit file by an atomic
rename; readers only ever see committed versions, so a job that stops half way leaves the previous
version intact, and a restarted job simply commits again. A commit may hold several named parts (for
example the keyed rows of a stream and its result table) so they change together, and it carries
metadata such as the ids of the batches already applied, which makes re-applying a batch a no-op.

A commit can also add rows to a part. The rows of earlier commits then stay where they are, and those that it
replaces are left out on reading, so its cost depends on what changes, not on the size of the table.

All file access goes through the Hadoop FileSystem of the session, so the same code works on a local
folder, HDFS or an object store path that supports rename.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MOST_PIECES = 32


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``)."""
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return path.rstrip("/")


def new_work_root(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared work folder for one run of a job."""
    return f"{shared_work_dir(spark)}/tablewright/{name}-{uuid.uuid4().hex[:12]}"


class _Files:
    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._root = jvm.org.apache.hadoop.fs.Path(root)
        self._fs = self._root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def path(self, rel: str):
        return self._jvm.org.apache.hadoop.fs.Path(self._root, rel)

    def list_names(self, rel: str) -> list[str]:
        folder = self.path(rel)
        if not self._fs.exists(folder):
            return []
        return [status.getPath().getName() for status in self._fs.listStatus(folder)]

    def read_text(self, rel: str) -> str:
        stream = self._fs.open(self.path(rel))
        try:
            reader = self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def publish_text(self, rel: str, text: str) -> None:
        """Write text to a temporary file, then rename it into place; fails if the target exists."""
        target = self.path(rel)
        self._fs.mkdirs(target.getParent())
        tmp = self._jvm.org.apache.hadoop.fs.Path(target.getParent(), f".tmp-{uuid.uuid4().hex}")
        out = self._fs.create(tmp, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if self._fs.exists(target) or not self._fs.rename(tmp, target):
            self._fs.delete(tmp, False)
            raise RuntimeError(f"concurrent commit detected at {target.toString()}")


def _pieces(entry: dict | None) -> list[dict]:
    """The entries of all commits that hold rows of a part, the last one first."""
    found = []
    while entry:
        found.append(entry)
        entry = entry.get("earlier")
    return found


class VersionedTable:
    """A table that changes one atomic commit at a time. Its parts are replaced whole or get more rows."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = _Files(spark, self.root)

    def state(self) -> dict | None:
        """The last commit: ``{"version", "parts": {name: {"path", "schema"}}, "meta"}``, or None.

        A part that got more rows also has ``earlier``, the entry before that, and, where rows were replaced,
        ``without``, the entry of their keys."""
        versions = [int(n[:-5]) for n in self._files.list_names("_commits")
                    if n.endswith(".json") and n[:-5].isdigit()]
        if not versions:
            return None
        return json.loads(self._files.read_text(f"_commits/{max(versions):010d}.json"))

    def meta(self) -> dict:
        state = self.state()
        return state["meta"] if state else {}

    def read(self, part: str = "data") -> DataFrame | None:
        state = self.state()
        if not state or part not in state["parts"]:
            return None
        return self._rows(state["parts"][part])

    def _files_of(self, *entries: dict) -> DataFrame:
        schema = StructType.fromJson(json.loads(entries[0]["schema"]))
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{entry['path']}" for entry in entries])

    def _rows(self, entry: dict) -> DataFrame:
        """All pieces of a part, each without the rows whose key was replaced by a later one."""
        pieces = _pieces(entry)
        replaced = [self._files_of(p["without"]).withColumn("_since", F.lit(age)) for age, p in enumerate(pieces) if "without" in p]
        if not replaced:
            return self._files_of(*pieces)
        key = replaced[0].columns[0]
        newest = reduce(DataFrame.unionByName, replaced).groupBy(F.col(key).alias("_key")).agg(F.min("_since").alias("_since"))
        rows = reduce(DataFrame.unionByName, [self._files_of(p).withColumn("_age", F.lit(age)) for age, p in enumerate(pieces)])
        later = F.col(key).eqNullSafe(F.col("_key")) & (F.col("_age") > F.col("_since"))
        return rows.join(newest, later, "left_anti").drop("_age")

    def commit(self, parts: dict, meta: dict | None = None,
               partition_by: dict[str, list[str]] | None = None, csv_copy: bool = False,
               adds: dict[str, str] | None = None) -> int:
        """Write the given parts as the next version; parts not given carry over unchanged.

        A part is a DataFrame, or a function that receives the parts written so far in this commit
        (read back from their new files) and returns one, so a derived part is computed from the
        written data instead of re-running its lineage. With ``csv_copy``, each part is also written as
        a CSV folder with header, which belongs to the same commit.

        A part named in ``adds`` keeps its earlier rows, except those whose key is in the part of this commit that
        ``adds`` names for it: a table with the key as its only column, always the same one for a part. After
        ``MOST_PIECES`` such commits the part is written whole again.
        """
        state = self.state()
        version = state["version"] + 1 if state else 1
        entries = dict(state["parts"]) if state else {}
        attempt = f"v{version:010d}-{uuid.uuid4().hex[:8]}"
        written: dict[str, DataFrame] = {}
        for name, part in parts.items():
            df = part(written) if callable(part) else part
            rel = f"{attempt}/{name}"
            writer = df.write.mode("errorifexists")
            if partition_by and partition_by.get(name):
                writer = writer.partitionBy(*partition_by[name])
            writer.parquet(f"{self.root}/{rel}")
            entries[name] = {"path": rel, "schema": df.schema.json()}
            written[name] = self.spark.read.schema(df.schema).parquet(f"{self.root}/{rel}")
            if csv_copy:
                entries[name]["csv"] = f"{rel}-csv"
                written[name].write.mode("errorifexists").option("header", True).csv(f"{self.root}/{rel}-csv")
        for name, keys in (adds or {}).items():
            if state and name in state["parts"]:
                entries[name]["earlier"] = state["parts"][name]
                if not written[keys].isEmpty():
                    entries[name]["without"] = entries[keys]
                if len(_pieces(entries[name])) > MOST_PIECES:
                    whole = self._rows(entries[name])
                    whole.write.mode("errorifexists").parquet(f"{self.root}/{attempt}/{name}-whole")
                    entries[name] = {"path": f"{attempt}/{name}-whole", "schema": whole.schema.json()}
        record = {"version": version, "parts": entries, "meta": meta if meta is not None else
                  (state["meta"] if state else {})}
        self._files.publish_text(f"_commits/{version:010d}.json", json.dumps(record))
        return version

    def path_of(self, part: str = "data", kind: str = "path") -> str | None:
        """The folder of a part in the last commit; with kind "csv", that of its CSV copy."""
        state = self.state()
        if not state or kind not in state["parts"].get(part, {}):
            return None
        return f"{self.root}/{state['parts'][part][kind]}"
