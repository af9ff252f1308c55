"""Column groups of the listings table and the train/test cut-off used by its jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Identity columns carried through row-level outputs (listing_id alone repeats).
ROW_KEYS = ["listing_id", "listed_at", "ingested_at"]

# Numeric listing columns profiled by the reports.
NUMERIC_COLUMNS = ["price", "area", "bedrooms", "bathrooms", "stories", "parking",
                   "lot_frontage", "sold_90d"]

# Text listing columns profiled by the categorical reports.
TEXT_COLUMNS = ["region_code", "mainroad", "guestroom", "basement", "hotwaterheating",
                "airconditioning", "prefarea", "furnishingstatus", "year_built_raw", "description"]

# Yes/no and furnishing columns that the showcase flows one-hot encode.
CATEGORY_COLUMNS = ["mainroad", "guestroom", "basement", "hotwaterheating",
                    "airconditioning", "prefarea", "furnishingstatus"]

HOUSE_COUNTS = ["area", "bedrooms", "bathrooms", "stories", "parking"]

# Listings before this instant are the training rows of the time-based split.
TRAIN_CUTOFF = dt.datetime(2026, 1, 1)
TRAIN_CUTOFF_SQL = "TIMESTAMP '2026-01-01 00:00:00'"


def is_train(listed_at: Column | None = None) -> Column:
    """Listed before the cut-off; the literal is time-zone free like the column."""
    c = F.col("listed_at") if listed_at is None else listed_at
    return c < F.lit(TRAIN_CUTOFF.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def tag_time_split(df: DataFrame) -> DataFrame:
    """Add ``_split``: 'train' before the cut-off, else 'test'."""
    return df.withColumn("_split", F.when(is_train(), "train").otherwise("test"))
