"""Where operators keep what later steps read again."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from tablewright.sources.versioned import new_work_root

_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(frame: DataFrame, name: str, *, replaces: DataFrame | None = None) -> DataFrame:
    """Write ``frame`` as Parquet under the session's shared work folder and read it back.

    This cuts the lineage at a place that outlives lost executors, compressed and by column. ``replaces`` is
    a frame that this function has returned before and that nothing needs any more; its files are removed.
    """
    spark, path = frame.sparkSession, new_work_root(frame.sparkSession, name)
    frame.write.option("compression", "zstd").parquet(path)
    if replaces is not None and replaces in _FOLDERS:
        old = spark._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(replaces))
        old.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(old, True)
    back = spark.read.schema(frame.schema).parquet(path)
    _FOLDERS[back] = path
    return back
