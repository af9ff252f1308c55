"""Jobs that apply models trained elsewhere, read from tables beside the listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewright.jobs.common import ROW_KEYS
from pipewright.operators import inference
from pipewright.sources.tables import listings, read_table

ENCODER_SIZE = 32
ACTIVITY = ["views", "saves", "enquiries"]


def _first_model(df: DataFrame, model_id: str) -> DataFrame:
    """The rows of the model with the smallest id, should a table hold several."""
    first = df.agg(F.min(model_id)).first()[0]
    return df.where(F.col(model_id) == F.lit(first))


def embed_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing descriptions as mean vectors of the words that the supplied encoder knows."""
    encoder = _first_model(read_table(spark, data_dir, "encoder_tokens"), "encoder_id")
    return inference.embed_words(listings(spark, data_dir).select(*ROW_KEYS, "description"), "description", encoder, ENCODER_SIZE).drop("description")


def score_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities of each listing from its weekly visitor counts, by the supplied recurrent network."""
    network = inference.read_network(_first_model(read_table(spark, data_dir, "network_weights"), "network_id"))
    scored = inference.score_sequences(read_table(spark, data_dir, "listing_activity"), "listing_id", "week", ACTIVITY, network)
    best = F.array_position("probabilities", F.array_max("probabilities")) - 1
    return scored.select("listing_id", F.col("n_steps").alias("n_weeks"), best.cast("int").alias("prediction"), "probabilities")
