"""Saved pipeline drawings: structural validation and execution order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewright.plans.graphs import check_graph
from pipewright.session import run_folder
from pipewright.sources.tables import read_table, spread


def validate_saved_graphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity, the first failed check and the step order of every saved graph version.

    The result is written; graphs marked invalid there are the ones a runner refuses.
    """
    graphs = (read_table(spark, data_dir, "saved_graphs").select("graph_id", "version", "graph_json")
              .dropDuplicates(["graph_id", "version"]))
    graphs = spread(graphs)
    checked = graphs.select("graph_id", "version", check_graph(F.col("graph_json")).alias("c"))
    out = checked.select("graph_id", "version", "c.valid", "c.reason", "c.step_order")
    folder = run_folder(spark, "validate_saved_graphs")
    out.write.parquet(f"{folder}/validation")
    return spark.read.parquet(f"{folder}/validation")
