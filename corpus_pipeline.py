"""A training corpus from raw documents: five stages, each written as Parquet and read again by the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewright.llm import decontaminate, language, packing, secret_scan, shingle_join
from pipewright.llm.queries import tokenizer_path
from pipewright.session import run_folder
from pipewright.sources.tables import read_table


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the known languages; texts without letters and doubtful ones go."""
    model = language.fit_language_model(docs)
    found = language.predict_language(docs, model)
    return found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= 0.5)).select(*docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return shingle_join.keep_one(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that benchmark passages don't cover to a twentieth or more."""
    marked = decontaminate.mark_contaminated(docs, read_table(spark, data_dir, "benchmark"))
    return marked.where(~F.col("contaminated")).select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with every secret in their texts replaced by a mark."""
    found, _ = secret_scan.scan_versions(docs)
    clean = secret_scan.redact(F.col("text"), F.col("findings"))
    return found.withColumns({"text": clean, "n_chars": F.when(F.size("findings") > 0, F.length(clean)).otherwise(F.col("n_chars")).cast("long")}).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of all documents in sequences of 2048 tokens."""
    return packing.pack_documents(docs.select("doc_id", "text"), tokenizer_path())


STAGES = [
    ("language", keep_identified),
    ("near_copies", keep_distinct),
    ("benchmark", keep_uncontaminated),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed sequences of the documents that every stage keeps."""
    docs = read_table(spark, data_dir, "documents")
    folder = run_folder(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
