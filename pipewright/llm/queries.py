"""Queries over the corpus tables: each applies one operator to a whole table and derives digests from its output."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewright.llm import (collocations, decontaminate, language, packing, prefix_trie, secret_scan, sentence_spans, shards, shingle_join,
                            text_score, token_counts, token_grammar, vector_links)
from pipewright.session import run_folder
from pipewright.sources.tables import read_table

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"


def tokenizer_path(name: str = BYTE_BPE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(row_id: str, folds: int) -> Column:
    """A fixed fold of each row: CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.coalesce(F.col(row_id).cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with the share of their words that benchmark passages cover."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    marked = decontaminate.mark_contaminated(documents, read_table(spark, data_dir, "benchmark"))
    return marked.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def equal_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents dealt into 16 shards of nearly equal bytes."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64("text").alias("content"))
    return shards.shard_by_bytes(rows, 16, "size", "content", "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with their token counts, and whether they exceed a context of 512 tokens."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(documents, tokenizer_path()).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with the credentials found in them, as kind:start:end."""
    found, _ = secret_scan.scan_versions(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    spans = F.array_join(F.transform("findings", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *[count(k) for k in ("assign", "access", "hex")], F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with their predicted language; a third of them is never learned from."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held = fold("doc_id", 3) == 1
    model = language.fit_language_model(documents.where(~held))
    return language.predict_language(documents.drop("lang"), model).select("doc_id", held.alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of the tokenized documents with their places in sequences of 2048 tokens."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return packing.pack_documents(documents, tokenizer_path(), keep_ids=False).drop("ids")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings with the number of others at a cosine of 0.9 or more and the group that such links form."""
    return vector_links.link_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", 0.9).select(
        "vec_id", "n_links", "component_id", "kept")


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with their language-model scores; a seventh of them is never learned from."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held = fold("doc_id", 7) == 2
    model = text_score.fit_text_model(documents.where(~held))
    return text_score.score_texts(documents, model).select(
        "doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def unrepeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document holds too."""
    return sentence_spans.remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_sentences", "n_removed", "seen_in", "text")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with the group of near copies each belongs to and the number of its direct links."""
    return shingle_join.near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "component_id", "n_links", "kept")


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language with their counts."""
    return collocations.mine_phrases(read_table(spark, data_dir, "documents"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with the place and checksum of their token ids, read back from compressed files written in order of ``doc_id``."""
    folder = f"{run_folder(spark, 'tokens')}/ids"
    token_grammar.write_tokens(read_table(spark, data_dir, "documents"), tokenizer_path(WORD_BPE), folder)
    return token_grammar.read_tokens(spark, folder, keep_ids=False).drop("ids")


def digest_members(members: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined, ascending ``conversation`` ids at each ``node``.

    Ids are sorted by Spark and hashed as they stream by, so memory doesn't grow with a node's members.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            ids, names, done = batch.column("conversation").to_pylist(), batch.column("name").to_pylist(), []
            for name, i in zip(names, ids):
                if name == current:
                    state.update(b",%d" % i)
                    continue
                if state is not None:
                    done.append((current, state.hexdigest()))
                current, state = name, hashlib.sha256(b"%d" % i)
            yield pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], pa.string()) for k in (0, 1)], names=["name", "ends_sha256"])
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (current, state.hexdigest())], names=["name", "ends_sha256"])

    named = members.select(node_name().alias("name"), "conversation").repartition("name").sortWithinPartitions("name", "conversation")
    return named.mapInArrow(digests, "name string, ends_sha256 string")


def node_name() -> Column:
    return F.concat_ws(":", "node.depth", "node.a", "node.b")


def conversation_prefixes(turns: DataFrame) -> DataFrame:
    """Every distinct opening of the numbered conversations, with how many share it and what storing it once saves."""
    trie = prefix_trie.prefix_trie(turns)
    return trie.nodes.withColumn("name", node_name()).join(digest_members(trie.members), "name", "left").select(
        F.col("conversation").alias("conv_id"), "depth", F.col("parent_conversation").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        F.col("saved_chars").alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
