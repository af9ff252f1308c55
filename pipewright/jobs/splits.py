"""Repeatable split jobs over listings: holdout, stratified holdout and folds."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewright.jobs.common import ROW_KEYS
from pipewright.operators import split
from pipewright.sources.sinks import write_table
from pipewright.sources.tables import listings

log = logging.getLogger(__name__)


def split_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 holdout of listings with a price, seed 42; counts logged, tagged table written."""
    df = listings(spark, data_dir).where(F.col("price").isNotNull())
    tagged, counts = split.holdout_split(df, 0.2, 42, target="price")
    log.info("split_holdout: %d train, %d test", counts["n_train"], counts["n_test"])
    out = tagged.select(*ROW_KEYS, "price", "_split")
    write_table(out, "split_holdout", "tagged")
    return out


def split_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 holdout keeping the sold/unsold shares in both parts."""
    df = listings(spark, data_dir)
    tagged, _ = split.stratified_split(df, "sold_90d", 0.2, 42)
    return tagged.select(*ROW_KEYS, "sold_90d", "_split")


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five stratified cross-validation folds by the sold label, seed 42."""
    df = listings(spark, data_dir).where(F.col("sold_90d").isNotNull())
    return split.assign_folds(df, 5, stratify="sold_90d", seed=42).select(
        *ROW_KEYS, "sold_90d", F.col("fold").cast("int").alias("fold"))
