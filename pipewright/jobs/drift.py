"""Whether live requests still look like the listings that the models learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewright.functions.prefix import running_totals
from pipewright.sources.tables import listings, read_table

NUMERIC = ["area", "bedrooms", "bathrooms", "stories", "parking"]
CATEGORICAL = ["mainroad", "guestroom", "basement", "hotwaterheating", "airconditioning", "prefarea", "furnishingstatus"]

REQUEST_DRIFT_SQL = """
WITH one AS (SELECT request_id, min((received_at, sent_at, inputs)) AS m FROM predict_requests GROUP BY request_id),
req AS (SELECT row_number() OVER () AS n, m[3] AS i FROM one),
cells AS (
""" + " UNION ALL ".join(
    f"""SELECT '{c}' AS feature, '{kind}' AS kind, 0 AS side, {c}::VARCHAR AS v FROM listings
    UNION ALL SELECT '{c}', '{kind}', 1, (i.{c})::VARCHAR FROM req"""
    for kind, names in (("numerical", NUMERIC), ("categorical", CATEGORICAL)) for c in names) + """),
sides AS (SELECT feature, kind, count(*) FILTER (side = 0) AS rows0, count(*) FILTER (side = 1) AS rows1,
                 count(v) FILTER (side = 0) AS n0, count(v) FILTER (side = 1) AS n1 FROM cells GROUP BY ALL),
counted AS (SELECT feature, kind, v, count(*) FILTER (side = 0) AS c0, count(*) FILTER (side = 1) AS c1
            FROM cells WHERE v IS NOT NULL GROUP BY ALL),
gaps AS (SELECT c.feature, abs(c0 / n0 - c1 / n1) AS apart,
                abs(sum(c0) OVER w / n0 - sum(c1) OVER w / n1) AS below
         FROM counted c JOIN sides USING (feature)
         WINDOW w AS (PARTITION BY c.feature ORDER BY CASE WHEN c.kind = 'numerical' THEN v::DOUBLE END, v))
SELECT feature, kind, (rows0 - n0) / rows0 AS null_share_listings, (rows1 - n1) / rows1 AS null_share_requests,
       CASE WHEN n0 > 0 AND n1 > 0 THEN CASE kind WHEN 'numerical' THEN most ELSE half END END AS distance
FROM sides LEFT JOIN (SELECT feature, max(below) AS most, sum(apart) / 2 AS half FROM gaps GROUP BY feature) USING (feature)
"""


def compare_distributions(reference: DataFrame, live: DataFrame, numeric: list[str], categorical: list[str]) -> DataFrame:
    """One row per feature: the share of nulls on both sides and the distance between the values' distributions.

    The distance of numbers is the largest gap between the cumulative shares (Kolmogorov-Smirnov), that
    of categories half the summed gaps between the shares (total variation). Both lie in 0 to 1. Shares are null for a
    side without rows, distances where a side has no value. Equal values are counted before
    anything is ordered, so a value that most rows hold costs one row.
    """
    def values(df: DataFrame, side: int) -> DataFrame:
        cell = lambda c, kind, number, text: F.struct(F.lit(c).alias("feature"), F.lit(kind).alias("kind"), number.alias("number"), text.alias("text"))
        none = F.lit(None)
        cells = [*[cell(c, "numerical", F.col(c).cast("double"), none.cast("string")) for c in numeric],
                 *[cell(c, "categorical", none.cast("double"), F.col(c).cast("string")) for c in categorical]]
        return df.select(F.inline(F.array(*cells))).withColumns({"a": F.lit(1 - side), "b": F.lit(side)})

    counts = (values(reference, 0).unionByName(values(live, 1)).groupBy("feature", "kind", "number", "text")
              .agg(F.sum("a").alias("a"), F.sum("b").alias("b")).cache())
    known = F.coalesce(F.col("number").cast("string"), F.col("text")).isNotNull()
    total = lambda c, where: F.coalesce(F.sum(F.when(where, F.col(c))), F.lit(0))
    sizes = counts.groupBy("feature", "kind").agg(
        F.sum("a").alias("rows_a"), F.sum("b").alias("rows_b"), total("a", known).alias("n_a"), total("b", known).alias("n_b"))
    share = lambda c: F.try_divide(F.col(c), F.col(f"n_{c[-1]}"))
    below = (running_totals(counts.where(F.col("number").isNotNull()), "number", ["a", "b"], "feature").join(sizes.drop("kind"), "feature")
             .groupBy("feature").agg(F.max(F.abs(share("cum_a") - share("cum_b"))).alias("distance")))
    apart = (counts.where(F.col("text").isNotNull()).join(sizes.drop("kind"), "feature")
             .groupBy("feature").agg((F.sum(F.abs(share("a") - share("b"))) / 2).alias("distance")))
    every = reference.sparkSession.createDataFrame(
        [(c, "numerical") for c in numeric] + [(c, "categorical") for c in categorical], "feature string, kind string")
    nulls = lambda side: F.try_divide(F.col(f"rows_{side}") - F.col(f"n_{side}"), F.col(f"rows_{side}"))
    return (every.join(sizes.drop("kind"), "feature", "left").join(below.unionByName(apart), "feature", "left")
            .select("feature", "kind", nulls("a").alias("null_share_listings"), nulls("b").alias("null_share_requests"), "distance"))


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance between all listings and the live requests, feature by feature; a resent request counts once."""
    requests = (read_table(spark, data_dir, "predict_requests").groupBy("request_id")
                .agg(F.min(F.struct("received_at", "sent_at", "inputs")).alias("first")).select("first.inputs.*"))
    return compare_distributions(listings(spark, data_dir), requests, NUMERIC, CATEGORICAL)
