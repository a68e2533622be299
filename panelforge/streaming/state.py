"""Keyed upserts into partitioned Parquet tables, and a log of merged batches.

A batch touches a few partitions of a table (a few months, a few runs). The
upsert reads only those partitions, merges them with the batch by key,
checkpoints the merged rows where the table exists (so the write no longer
depends on the files it replaces) and overwrites exactly those partitions with dynamic partition
overwrite. Merges are written so that applying the same batch twice gives
the same table, which makes a rerun after a failure safe.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.session import work_root

LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("high_water", T.TimestampNTZType()),
        T.StructField("second_high_water", T.TimestampNTZType()),
    ]
)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def upsert_partitions(
    spark: SparkSession,
    table_path: str,
    updates: DataFrame,
    part_col: str,
    schema: T.StructType,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
) -> int:
    """Merge ``updates`` into the table, rewriting only partitions the updates touch.

    ``merge(old, updates)`` returns the new rows of the touched partitions
    with the table's columns. Rows are gathered by partition before the write,
    large partitions over several tasks, so each gets few files. Returns the
    number of partitions rewritten.
    """
    work_root(spark)
    updates = updates.persist()  # read to find the partitions and again to merge
    parts = [r[0] for r in updates.select(part_col).distinct().collect()]
    if not parts:
        updates.unpersist()
        return 0
    old = read_or_empty(spark, table_path, schema).where(F.col(part_col).isin(parts))
    merged = merge(old, updates).select(*[f.name for f in schema.fields])
    if path_exists(spark, table_path):
        merged = merged.checkpoint(eager=True)
    (
        merged.hint("rebalance", part_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(part_col)
        .parquet(table_path)
    )
    updates.unpersist()
    return len(parts)


class BatchLog:
    """Batches merged into a stored table, with the latest times they held.

    How far a batch reaches is written down before it is merged. After a stop
    in between, the next run can so repeat exactly that batch.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _latest(self, path: str) -> tuple[int, object, object]:
        if not path_exists(self.spark, path):
            return -1, None, None
        row = self.spark.read.schema(LOG_SCHEMA).parquet(path).orderBy(F.col("batch_id").desc()).first()
        return (-1, None, None) if row is None else tuple(row)

    def _append(self, path: str, batch_id: int, high_water, second_high_water) -> None:
        row = self.spark.createDataFrame([(batch_id, high_water, second_high_water)], LOG_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(path)

    def last(self) -> tuple[int, object, object]:
        """(batch_id, high_water, second_high_water) of the last merged batch; -1 when none."""
        return self._latest(self.path)

    def unfinished(self) -> tuple[object, object] | None:
        """The high-water times of a batch that was begun and not recorded as merged."""
        begun = self._latest(f"{self.path}_begun")
        return begun[1:] if begun[0] > self.last()[0] else None

    def begin(self, batch_id: int, high_water, second_high_water=None) -> None:
        self._append(f"{self.path}_begun", batch_id, high_water, second_high_water)

    def record(self, batch_id: int, high_water, second_high_water=None) -> None:
        self._append(self.path, batch_id, high_water, second_high_water)


def _later(rows: DataFrame, time: str, low: dt.datetime | None) -> DataFrame:
    return rows if low is None else rows.where(F.col(time) > F.lit(low))


def merge_batches(
    log: BatchLog,
    feeds: list[tuple[DataFrame, str]],
    cutoff: dt.datetime,
    merge: Callable[[int, list[DataFrame]], None],
    stop_after: int | None = None,
) -> None:
    """Hand each feed's new rows to ``merge(batch_id, rows)``, in time order.

    A feed is a table and its arrival time. The first batch holds all rows
    before ``cutoff``, each later one those of a calendar month, as far as they
    are there; rows that arrive later in that month make one more batch. A batch
    left unfinished by a stop comes first, with the same rows and the same id.
    ``stop_after`` ends the run after that batch id.

    Rows after the first batch are few, but lie anywhere in the tables. They are
    set aside in one pass, and later batches read them from there.
    """
    done, *high = log.last()
    high = high[: len(feeds)]
    newest = max((t for t in (rows.agg(F.max(time)).first()[0] for rows, time in feeds) if t is not None), default=None)
    planned = [log.unfinished()] if log.unfinished() else []
    ends = [cutoff, *(end for _, end in monthly_edges(cutoff, newest))] if newest is not None else []
    with ExitStack() as aside:
        set_aside = False
        for end in [*planned, *ends]:
            if done >= 0 and not set_aside:
                feeds = [(_later(rows, time, low).persist(), time) for (rows, time), low in zip(feeds, high)]
                for rows, _ in feeds:
                    aside.callback(rows.unpersist)
                set_aside = True
            if isinstance(end, tuple):
                upto = list(end[: len(feeds)])
            else:
                upto = []
                for (rows, time), low in zip(feeds, high):
                    if low is not None and low >= end:
                        upto.append(low)
                        continue
                    new = _later(rows.where(F.col(time) < F.lit(end)), time, low)
                    upto.append(new.agg(F.max(time)).first()[0] or low)
                if upto == high:
                    continue
                log.begin(done + 1, *upto)
            batch = []
            for (rows, time), low, top in zip(feeds, high, upto):
                new = rows.where(F.col(time) <= F.lit(top)) if top is not None else rows.limit(0)
                batch.append(_later(new, time, low))
            merge(done + 1, batch)
            done, high = done + 1, upto
            log.record(done, *high)
            if stop_after is not None and done >= stop_after:
                return


def monthly_edges(start: dt.datetime, stop: dt.datetime) -> list[tuple[dt.datetime, dt.datetime]]:
    """Half-open windows of a calendar month each, from ``start`` until past ``stop``."""
    edges, low = [], start
    while low <= stop:
        high = dt.datetime(low.year + low.month // 12, low.month % 12 + 1, 1)
        edges.append((low, high))
        low = high
    return edges


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path a file stream source accepts for ``path``.

    A folder is used as it is. A single file is turned into a glob that
    matches only that file, because the file source lists a folder (or a
    glob) for new files rather than opening one file.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return path
    return f"{path[:-1]}[{path[-1]}]"
