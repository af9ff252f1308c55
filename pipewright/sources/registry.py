"""A lasting registry of datasets: one record per dataset, replaced when a later upload is registered.

The table is a log that is only appended to. Spark makes an append visible as a
whole or not at all, so a failed write leaves the registry as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD = ("dataset_id bigint, upload_id bigint, received_at timestamp_ntz, n_records bigint, n_columns int, "
          "columns array<struct<column_no:int,column_name:string,kind:string>>")


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """The current record of every dataset: the latest upload registered, ties to the larger upload id.

    A registry that nothing was written to yet is empty.
    """
    log = spark.createDataFrame([], RECORD)
    log.write.mode("ignore").parquet(path)
    log = spark.read.schema(RECORD).parquet(path)
    return (log.groupBy("dataset_id").agg(F.max_by(F.struct(*log.columns), F.struct("received_at", "upload_id")).alias("r"))
            .select("r.*"))


def upsert(records: DataFrame, path: str) -> int:
    """Register ``records`` (at most one per dataset) where they are later than what is registered; returns how many were."""
    spark = records.sparkSession
    current = read_registry(spark, path).select("dataset_id", F.struct("received_at", "upload_id").alias("known"))
    newer = (records.alias("n").join(current.alias("c"), F.col("n.dataset_id").eqNullSafe(F.col("c.dataset_id")), "left")
             .where(F.col("known").isNull() | (F.struct("n.received_at", "n.upload_id") > F.col("known")))
             .select(*[f"n.{c}" for c in spark.createDataFrame([], RECORD).columns]).cache())
    try:
        n = newer.count()
        if n:
            newer.write.mode("append").parquet(path)
        return n
    finally:
        newer.unpersist()
