"""The prefix trie of conversations: which opening turns are shared, and what sharing them saves.

Each conversation is laid out in blocks of eight turn columns. ROLLUP over these
columns aggregates every prefix of every block in one pass; the block after it is
keyed by the node that its conversation has reached, so all blocks of long
conversations are aggregated together.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pipewright.llm.common import tasks, written
from pipewright.session import ship_library

BLOCK = 8
TURNS = [f"t{k}" for k in range(1, BLOCK + 1)]
SAID = "struct<words:binary,chars:long>"


class Trie(NamedTuple):
    nodes: DataFrame
    members: DataFrame


def number_turns(conversations: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """``conversation``, ``step`` from 1 and ``said``, the digest and length of each turn.

    Turns are ordered by ``turn``, null first, and equal ones by digest; each
    repeated row is a turn of its own. Null roles and texts count as empty. Rows
    without a conversation id belong to none and are left out. Texts stay where
    they are: only digests are sorted, over the whole cluster, so a conversation
    of any length is spread over tasks.
    """
    spark = conversations.sparkSession
    ship_library(spark)
    who, what = (F.coalesce(F.col(c), F.lit("")) for c in (role, text))
    words = F.unhex(F.md5(F.concat(F.length(who).cast("string"), F.lit(":"), who, what).cast("binary")))
    said = F.struct(words.alias("words"), F.length(what).cast("long").alias("chars")).alias("said")
    order = ["conversation", "turn", "said"]
    ordered = (conversations.where(F.col(conversation).isNotNull())
               .select(F.col(conversation).cast("long").alias("conversation"), F.col(turn).alias("turn"), said)
               .repartitionByRange(tasks(spark), *order).sortWithinPartitions(*order)
               .select("conversation", F.spark_partition_id().alias("part"), "said"))

    def count_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, seen = None, 0
        for batch in batches:
            ids = batch.column("conversation").to_numpy()
            if not len(ids):
                continue
            first = np.concatenate([[True], ids[1:] != ids[:-1]])
            at = np.arange(len(ids))
            steps = at - np.maximum.accumulate(np.where(first, at, 0)) + 1
            if ids[0] == last:
                steps[ids == last] += seen
            last, seen = ids[-1], int(steps[-1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(steps)], names=["conversation", "part", "said", "step"])

    steps = written(ordered.mapInArrow(count_on, f"conversation long, part int, said {SAID}, step long"), "turns")
    # One row per partition: where a conversation runs over a partition's end, the next one counts on.
    ends = steps.groupBy("part").agg(F.min("conversation").alias("first"), F.max(F.struct("conversation", "step")).alias("last")).orderBy("part")
    offsets, current, count = [], None, 0
    for row in ends.collect():
        carried = count if row["first"] == current else 0
        if carried:
            offsets.append((row["part"], current, carried))
        current, count = row["last"]["conversation"], row["last"]["step"] + (carried if row["last"]["conversation"] == current else 0)
    carry = spark.createDataFrame(offsets, "part int, conversation long, earlier long")
    return steps.join(F.broadcast(carry), ["part", "conversation"], "left").select(
        "conversation", (F.col("step") + F.coalesce("earlier", F.lit(0))).alias("step"), "said")


def _either(a: Column, b: Column) -> Column:
    return a.bitwiseXOR(b)


def _earlier(blocks: DataFrame, names: list[str], fold: Callable, join: Callable, span: int) -> DataFrame:
    """``blocks`` with ``names`` replaced by their fold over the earlier blocks of the same conversation.

    ``span`` blocks are folded at a time and then the results of such spans, so no
    task needs a whole conversation.
    """
    before = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    spans = blocks.withColumn("__span", F.floor(F.col("block") / span))
    near = before("conversation", "__span").orderBy("block")
    far = before("conversation").orderBy("__span")
    totals = (spans.groupBy("conversation", "__span").agg(*[fold(n).alias(n) for n in names])
              .select("conversation", "__span", *[fold(n).over(far).alias(f"__far_{n}") for n in names]).where("__span > 0"))
    return (spans.withColumns({n: F.coalesce(fold(n).over(near), F.lit(0)) for n in names})
            .join(totals, ["conversation", "__span"], "left")
            .withColumns({n: join(F.col(n), F.coalesce(f"__far_{n}", F.lit(0))) for n in names})
            .drop("__span", *[f"__far_{n}" for n in names]))


def _marks(step: Column, said: Column) -> list[Column]:
    """Two 64-bit hashes of a turn at its step; the exclusive or over a prefix names its node."""
    return [F.when(said.isNotNull(), F.xxhash64(F.lit(seed), step, said["words"], said["chars"])).otherwise(0) for seed in (1, 2)]


def _prefixes(rows: DataFrame, *measures: Column) -> DataFrame:
    """``measures`` over all rows below each prefix of the turn columns, one row per node."""
    level = F.col("__level")
    # ROLLUP also gives the groups of columns past a conversation's end, and of later blocks' first nodes: these are repeats.
    real = functools.reduce(Column.__or__, [(level == 2 ** (BLOCK - k) - 1) & F.col(t).isNotNull() for k, t in enumerate(TURNS, 1)])
    return (rows.rollup("reached", *TURNS).agg(F.grouping_id().alias("__level"), *measures)
            .where(real | (level == 2 ** BLOCK - 1) & (F.col("reached.block") == 0)).drop("__level"))


def _named(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``node``, the name of each, and ``last``, its last turn."""
    names = [F.col("reached.a"), F.col("reached.b")]
    for k, t in enumerate(TURNS, 1):
        names = [_either(n, m) for n, m in zip(names, _marks(F.col("reached.block") * BLOCK + k, F.col(t)))]
    depth = F.col("reached.block") * BLOCK + sum(F.col(t).isNotNull().cast("long") for t in TURNS)
    return nodes.select("*", F.struct(names[0].alias("a"), names[1].alias("b"), depth.alias("depth")).alias("node"),
                        F.coalesce(*reversed(TURNS)).alias("last"))


def prefix_trie(turns: DataFrame, span: int = 1024) -> Trie:
    """The trie of all distinct prefixes of the conversations in ``turns``, from ``number_turns``.

    A conversation's steps run from 1 without gaps; a row with step 0 and null
    ``said`` stands for one without turns. ``nodes``: ``node``; ``conversation``,
    the smallest id of its members, the conversations that start with it;
    ``depth``; ``parent_conversation``, null at the root; ``n_convs`` members;
    ``n_children``; ``n_leaves``, childless nodes in its subtree; ``saved_chars``,
    the characters that its subtree stores once instead of once per member.
    ``members``: the node at which each ``conversation`` ends. No rows give no nodes.
    """
    marks = _marks(F.col("step"), F.col("said"))
    rows = turns.select("conversation", "step", "said", F.floor((F.greatest("step", F.lit(1)) - 1) / BLOCK).alias("block"),
                        marks[0].alias("a"), marks[1].alias("b"))
    blocks = rows.groupBy("conversation", "block").agg(
        F.array_sort(F.collect_list(F.when(F.col("said").isNotNull(), F.struct("step", "said")))).alias("said"),  # at most eight
        F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    blocks = written(_earlier(blocks, ["a", "b"], F.bit_xor, _either, span).select(
        "conversation", F.struct("block", "a", "b").alias("reached"),
        *[F.try_element_at("said", F.lit(k))["said"].alias(t) for k, t in enumerate(TURNS, 1)]), "blocks")
    more = blocks.where("reached.block > 0").select("conversation", (F.col("reached.block") - 1).alias("block"), F.lit(1).alias("more"))
    reach = sum(F.col(t).isNotNull().cast("int") for t in TURNS) + F.coalesce("more", F.lit(0))
    laid = (blocks.withColumn("block", F.col("reached.block")).join(more, ["conversation", "block"], "left")
            .select("conversation", "reached", *TURNS, reach.alias("reach")))

    counted = _named(_prefixes(laid, F.min("conversation").alias("conversation"), F.count("*").alias("n_convs"), F.max("reach").alias("reach")))
    inside = F.col("node.depth") - F.col("reached.block") * BLOCK
    up = [_either(F.col(f"node.{n}"), m).alias(n) for n, m in zip("ab", _marks(F.col("node.depth"), F.col("last")))]
    nodes = written(counted.select(
        "node", F.when(F.col("node.depth") > 0, F.struct(*up, (F.col("node.depth") - 1).alias("depth"))).alias("parent"), "conversation", "n_convs",
        (F.col("reach") == inside).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.coalesce("last.chars", F.lit(0))).alias("saved_chars"), "reached", *TURNS), "nodes")

    # A node lies on the path of its smallest member. There its figures count for all nodes above it:
    # within its block by ROLLUP, in earlier blocks through one row that holds the sum of all later ones.
    sums = ["n_leaves", "saved_chars"]
    own = nodes.where("reached.block > 0").groupBy("conversation", F.col("reached.block").alias("block")).agg(*[F.sum(s).alias(s) for s in sums])
    totals = own.groupBy("conversation").agg(*[F.sum(s).alias(f"all_{s}") for s in sums])
    paths = (blocks.withColumn("block", F.col("reached.block")).join(totals, "conversation").join(own, ["conversation", "block"], "left")
             .withColumns({s: F.coalesce(s, F.lit(0)) for s in sums}).withColumns({f"here_{s}": F.col(s) for s in sums}))
    below = _earlier(paths, sums, F.sum, Column.__add__, span).select(
        "reached", *TURNS, *[(F.col(f"all_{s}") - F.col(s) - F.col(f"here_{s}")).alias(s) for s in sums]).where("n_leaves > 0 OR saved_chars > 0")
    subtrees = _named(_prefixes(nodes.select("reached", *TURNS, *sums).unionByName(below), *[F.sum(s).alias(s) for s in sums])).select("node", *sums)

    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conversation").alias("parent_conversation"))
    full = (nodes.select("node", "parent", "conversation", "n_convs").join(subtrees, "node").join(children, "node", "left").join(parents, "parent", "left")
            .select("node", "conversation", F.col("node.depth").alias("depth"), "parent_conversation", "n_convs",
                    F.coalesce("n_children", F.lit(0)).alias("n_children"), *sums))
    return Trie(full, _named(laid.where(F.col("reach") <= BLOCK)).select("conversation", "node"))
