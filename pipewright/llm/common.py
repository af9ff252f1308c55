"""Helpers shared by the corpus operators: written intermediate tables, row numbers, vector sums."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewright.session import run_folder, ship_library

ROW = "__row"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read back.

    Cuts the lineage: a lost executor costs the tasks it ran, not the steps
    before, and values that depend on the order of rows stay as they are.
    """
    path = f"{run_folder(df.sparkSession, 'corpus')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df`` with a unique number per row in ``__row``, written so that the numbers stay."""
    return written(df.withColumn(ROW, F.monotonically_increasing_id()), name)


def tasks(spark: SparkSession) -> int:
    """Partitions for CPU-heavy steps over rows that a shuffle has to deal out anyway."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column, each text followed by a line feed, and the texts' bounds.

    Null counts as empty. Text ``i`` lies in ``data[bounds[i]:bounds[i + 1] - 1]``.
    """
    import pyarrow.compute as pc
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    texts = pc.binary_join_element_wise(pc.fill_null(column.cast(pa.large_string()), pa.scalar("", pa.large_string())),
                                        *(pa.scalar(x, pa.large_string()) for x in ("\n", "")))
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def in_slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of at most ``max_bytes`` of text, or one row where a text is longer."""
    import pyarrow.compute as pc
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        start, total = 0, 0
        for i, n in enumerate(sizes):
            if total and total + n > max_bytes:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += int(n) + 1
        if start < len(sizes):
            yield batch.slice(start)


def sum_vectors(parts: DataFrame, dtype: str, fan_in: int = 64) -> DataFrame:
    """Element-wise sums of binary vectors, per value of ``slot``.

    ``parts`` has ``slot`` int, ``part`` int and ``payload`` binary. Parts meet
    ``fan_in`` at a time, so that no task has to hold the vectors of all partitions.
    """
    def add(table: pa.Table) -> pa.Table:
        total = None
        for x in table.column("payload"):
            v = np.frombuffer(x.as_buffer(), dtype)
            total = v.copy() if total is None else total + v
        return pa.table({"slot": table.column("slot")[:1], "part": pa.array([table.column("part")[0].as_py() // fan_in], pa.int32()),
                         "payload": pa.array([total.tobytes()], pa.binary())})

    ship_library(parts.sparkSession)
    parts = written(parts, "vectors")
    most = parts.agg(F.max("part")).first()[0] or 0
    while True:
        parts = parts.groupBy("slot", F.floor(F.col("part") / fan_in)).applyInArrow(add, "slot int, part int, payload binary")
        most //= fan_in
        if most == 0:
            return parts.select("slot", "payload")
