"""Reading, storing and joining tables for the text operators, and running vectorised functions over texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from panelforge.llm.words import text_slices
from panelforge.session import new_run_folder

# Rows of two long columns that may be broadcast: some tens of megabytes in each executor.
BROADCAST_ROWS = 1_000_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so later steps never recompute it."""
    folder = new_run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def small_enough(df: DataFrame, rows: int) -> DataFrame:
    """``df`` marked for broadcast if its counted ``rows`` allow it; else Spark shuffles for the join."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def map_texts(
    docs: DataFrame,
    text_column: str,
    carry: list[str],
    make: Callable[[], Callable[[pa.Array], list[pa.Array]]],
    fields: StructType,
    slice_bytes: int = 1 << 20,
) -> DataFrame:
    """Add ``fields``, computed from whole texts in Arrow batches, to the columns in ``carry``.

    The result has the carried columns in a struct named ``document``, so that
    their names cannot clash with the new ones, and then the new columns.
    ``make`` runs once in each task and returns the function of a text array;
    that function gets about ``slice_bytes`` of text at a time, or one longer text.
    """
    document = F.struct(*[docs[f"`{c}`"] for c in carry]).alias("document")
    text_at = carry.index(text_column) if text_column in carry else None
    inputs = [document] if text_at is not None else [document, docs[f"`{text_column}`"].alias("text")]
    names = [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            texts = batch.column(0).field(text_at) if text_at is not None else batch.column(1)
            for start, end in text_slices(texts, slice_bytes):
                made = function(texts.slice(start, end - start))
                rows = batch.column(0).slice(start, end - start)
                yield pa.RecordBatch.from_arrays([rows, *made], ["document", *names])

    frame = docs.select(*inputs)
    schema = StructType([StructField("document", frame.schema["document"].dataType, False), *fields])
    return frame.mapInArrow(run, schema)

