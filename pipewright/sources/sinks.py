"""Writing job outputs to the shared output folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pipewright.session import run_folder


def write_table(df: DataFrame, job: str, name: str, fmt: str = "parquet",
                folder: str | None = None) -> str:
    """Write ``df`` under a fresh run folder of ``job`` and return the path."""
    base = folder or run_folder(df.sparkSession, job)
    path = f"{base}/{name}"
    df.write.mode("errorifexists").format(fmt).save(path)
    return path
