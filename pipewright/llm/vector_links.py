"""Near-duplicate vectors by an epsilon grid order join.

Vectors of length 1 with a cosine of at least t lie within eps = sqrt(2 - 2t)
of each other. They are sorted by the cells of a grid of that width on their
leading principal dimensions. Intervals of the sequence are then joined
recursively, and a pair of intervals whose bounding boxes lie farther apart
than eps is skipped with all it holds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipewright.llm.common import ROW, numbered, written
from pipewright.llm.components import connected_components, local_roots
from pipewright.session import ship_library

FAN_OUT = 8


def unit_rows(column: pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors scaled to length 1 in double precision, one per row, padded with zeros or cut to ``width``."""
    sizes = np.array([len(x) for x in column], int)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(sizes), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    out /= np.abs(out).max(axis=1, keepdims=True)
    out /= np.linalg.norm(out, axis=1, keepdims=True)
    return out if width is None else np.pad(out, ((0, 0), (0, max(0, width - out.shape[1]))))[:, :width]


def principal_axes(vectors: DataFrame, n_axes: int, sample_rows: int) -> np.ndarray:
    """Leading principal directions of about ``sample_rows`` vectors, as columns; only speed depends on them."""
    n = vectors.count()
    if not n:
        return np.zeros((1, 1))
    share = int((1 << 20) * min(1.0, sample_rows / n)) + 1
    sample = vectors.where(F.pmod(F.xxhash64(ROW), F.lit(1 << 20)) < share).select("vector").toArrow().column("vector").combine_chunks()
    if not len(sample):
        sample = pa.array([[1.0]])
    rows = unit_rows(sample)
    return np.linalg.eigh(np.cov(rows, rowvar=False).reshape(rows.shape[1], -1))[1][:, ::-1][:, :n_axes]


def blocks_in_grid_order(vectors: DataFrame, eps: float, axes: np.ndarray, block_rows: int) -> DataFrame:
    """Blocks of ``block_rows`` vectors that follow each other in grid order, with bounds ``l0``, ``h0``, ... on every axis."""
    n_axes = axes.shape[1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                at = unit_rows(batch.column("vector"), len(axes)) @ axes
                yield pa.record_batch({**{c: batch.column(c) for c in (ROW, "vector")}, "at": pa.array(list(at), pa.list_(pa.float64())),
                                       "cell": pa.array(list(np.floor(at / eps).astype(np.int32)), pa.list_(pa.int32()))})

    vector_type = vectors.schema["vector"].dataType.simpleString()
    placed = vectors.select(ROW, "vector").mapInArrow(place, f"{ROW} long, vector {vector_type}, at array<double>, cell array<int>")
    ordered = written(placed.repartitionByRange("cell", "at", ROW).sortWithinPartitions("cell", "at", ROW)
                      .withColumn("rank", F.monotonically_increasing_id()), "grid_order")
    # A row's number is its place in its partition after the rows of the partitions before.
    part, place_in_part = F.shiftright("rank", 33), F.col("rank").bitwiseAND((1 << 33) - 1)
    offsets, total = [], 0
    for r in ordered.groupBy(part.alias("part")).count().orderBy("part").collect():
        offsets.append((r["part"], total))
        total += r["count"]
    offsets = vectors.sparkSession.createDataFrame(offsets, "part long, before long")

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("rank")
        at = np.stack(table.column("at").to_pylist())
        bounds = {f"{side}{k}": [float(x)] for side, row in (("l", at.min(axis=0)), ("h", at.max(axis=0))) for k, x in enumerate(row)}
        return pa.table({"block": table.column("block")[:1], "rows": pa.array([table.column(ROW).to_pylist()], pa.list_(pa.int64())),
                         "vectors": pa.array([table.column("vector").to_pylist()], pa.list_(table.column("vector").type)), **bounds})

    bounds = ", ".join(f"{side}{k} double" for side in "lh" for k in range(n_axes))
    numbered_blocks = (ordered.withColumn("part", part).join(offsets, "part")
                       .withColumn("block", F.floor((F.col("before") + place_in_part) / block_rows).cast("long")).drop("part", "before", "cell"))
    return written(numbered_blocks.groupBy("block").applyInArrow(
        pack, f"block long, rows array<long>, vectors array<{vector_type}>, {bounds}"), "blocks")


def near_blocks(blocks: DataFrame, eps: float, n_axes: int) -> DataFrame:
    """Pairs ``a`` <= ``b`` of blocks that may hold vectors within ``eps``, by halving the sequence's intervals level by level."""
    boxes = blocks.select("block", *[f"{side}{k}" for side in "lh" for k in range(n_axes)])
    last = boxes.agg(F.max("block")).first()[0]
    levels = 0 if not last else math.floor(math.log(last, FAN_OUT) + 1e-9) + 1
    pairs = boxes.sparkSession.createDataFrame([(0, 0)], "a long, b long")
    for level in range(levels - 1, -1, -1):
        box = boxes.groupBy(F.floor(F.col("block") / FAN_OUT ** level).cast("long").alias("node")).agg(
            *[F.min(f"l{k}").alias(f"l{k}") for k in range(n_axes)], *[F.max(f"h{k}").alias(f"h{k}") for k in range(n_axes)])
        child = lambda c: F.explode(F.sequence(F.col(c) * FAN_OUT, F.col(c) * FAN_OUT + FAN_OUT - 1))
        x, y = box.select(*[F.col(c).alias(f"{side}{c}") for side in "x" for c in box.columns]), box.select(*[F.col(c).alias(f"y{c}") for c in box.columns])
        gap: Column = F.lit(0.0)
        for k in range(n_axes):
            between = F.greatest(F.lit(0.0), F.col(f"xl{k}") - F.col(f"yh{k}"), F.col(f"yl{k}") - F.col(f"xh{k}"))
            gap = gap + between * between
        pairs = (pairs.select(child("a").alias("a"), "b").select("a", child("b").alias("b")).where("a <= b")
                 .join(x, F.col("a") == F.col("xnode")).join(y, F.col("b") == F.col("ynode")).where(gap <= eps * eps * (1 + 1e-9)).select("a", "b"))
        pairs = written(pairs, "near_blocks")
    return pairs


def link_blocks(first: tuple, second: tuple | None, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows with a link between two blocks (or inside one), their smallest relatives there, and their numbers of links."""
    sides = [first] if second is None else [first, second]
    rows = np.concatenate([r.to_numpy() for r, _ in sides])
    width = max(int(max(len(x) for x in v)) for _, v in sides)
    units = [unit_rows(v, width) for _, v in sides]
    sizes = np.concatenate([[len(x) for x in v] for _, v in sides])
    a, b, shift = units[0], units[-1], 0 if second is None else len(units[0])
    rough = a.astype(np.float32) @ b.astype(np.float32).T
    i, j = np.nonzero(rough >= threshold - 1e-4)
    if second is None:
        i, j = i[i < j], j[i < j]
    exact = np.concatenate([np.zeros(0), *[np.einsum("ij,ij->i", a[i[k:k + 50_000]], b[j[k:k + 50_000]]) for k in range(0, len(i), 50_000)]])
    j = j + shift
    close = (exact >= threshold) & (sizes[i] == sizes[j])
    i, j = i[close], j[close]
    links = np.bincount(i, minlength=len(rows)) + np.bincount(j, minlength=len(rows))
    root, linked = local_roots(len(rows), i, j), np.flatnonzero(links)
    return rows[linked], rows[root[linked]], links[linked]


def link_vectors(vectors: DataFrame, row_id: str = "vec_id", vector: str = "vec", threshold: float = 0.9, n_axes: int = 8,
                 block_rows: int = 2_048, sample_rows: int = 10_000) -> DataFrame:
    """``row_id``, ``n_links``, ``component_id`` and ``kept`` for every vector.

    Two vectors of equal dimension are linked where their cosine is ``threshold`` or more in
    double precision. ``n_links`` counts the other rows linked to a row,
    ``component_id`` is the lowest id that links lead to, and ``kept`` marks rows with that id.

    Vectors that are null, all zero, or hold a null or a number that isn't finite link with
    nothing. Repeated rows link with each other; null ids rank last.
    """
    ship_library(vectors.sparkSession)
    rows = numbered(vectors.select(F.col(row_id).alias("id"), F.col(vector).alias("vector")), "vectors")
    if rows.schema["vector"].dataType.elementType.simpleString() not in ("float", "double"):
        rows = rows.withColumn("vector", F.col("vector").cast("array<double>"))
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    valid = rows.where(F.col("vector").isNotNull() & ~odd & F.exists("vector", lambda x: x != 0))
    eps = math.sqrt(2 - 2 * threshold)
    axes = principal_axes(valid, n_axes, sample_rows)
    blocks = blocks_in_grid_order(valid, eps, axes, block_rows)
    pairs = near_blocks(blocks, eps, axes.shape[1])

    def link(table: pa.Table) -> pa.Table:
        sides = {c: (table.column(f"rows{c}"), table.column(f"vectors{c}")) for c in "ab"}
        out = [(np.zeros(0, np.int64),) * 3]
        for k, (a, b) in enumerate(zip(table.column("a").to_pylist(), table.column("b").to_pylist())):
            first, second = ((r[k].values, v[k].values) for r, v in (sides["a"], sides["b"]))
            out.append(link_blocks(first, None if a == b else second, threshold))
        a, b, links = (np.concatenate(x).astype(np.int64) for x in zip(*out))
        return pa.table({"a": a, "b": b, "links": links})

    side = lambda c: blocks.select(F.col("block").alias(c), F.col("rows").alias(f"rows{c}"), F.col("vectors").alias(f"vectors{c}"))
    # One group per pair: a task holds two blocks at a time.
    links = written(pairs.join(side("a"), "a").join(side("b"), "b").groupBy("a", "b").applyInArrow(link, "a long, b long, links long"), "vector_links")
    ids = rows.select(ROW, "id")
    tied = connected_components(links.select("a", "b")).select(F.col("node").alias(ROW), "component").join(ids, ROW)
    lowest = tied.groupBy("component").agg(F.min("id").alias("lowest"))
    found = tied.select(ROW, "component").join(lowest, "component").join(links.groupBy(F.col("a").alias(ROW)).agg(F.sum("links").alias("links")), ROW)
    component = F.coalesce("lowest", "id")
    return ids.join(found, ROW, "left").select(F.col("id").alias(row_id), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                                               component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))
