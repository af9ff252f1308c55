"""Benchmark passages inside documents, by a prefix-filtered set join.

A passage window occurs in a document only if its rarest word does. So each
window is looked up by that one word, the position of the word fixes where the
window would have to lie, and the words there are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipewright.llm.common import written

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Words of ASCII letters, digits and non-ASCII characters, with A-Z in lower case; null has none."""
    # lower() also changes capitals outside A-Z, so texts that hold such take the slower translate().
    foreign = text.rlike(r"[\p{javaUpperCase}\p{Lt}&&[^A-Z]]")
    lowered = F.when(foreign, F.translate(text, UPPER, LOWER)).otherwise(F.lower(text))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), SEPARATORS), "")


def item_windows(benchmark: DataFrame, item_id: str, text: str, window: int) -> DataFrame:
    """Each distinct run of ``window`` words with the items that hold it; a shorter item is one run."""
    size = F.least(F.size("words"), F.lit(window))
    return (benchmark.select(F.col(item_id).cast("string").alias("item"), words_of(F.col(text)).alias("words")).where(F.size("words") > 0)
            .select("item", F.explode(F.transform(F.sequence(F.lit(1), F.size("words") - size + 1), lambda i: F.slice("words", i, size))).alias("window"))
            .groupBy("window").agg(F.collect_set("item").alias("items")))


def find_passages(documents: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
                  window: int = 13, block_rows: int = 100_000) -> DataFrame:
    """Every occurrence of a benchmark window: the columns of ``documents`` but the text, ``start`` (word, from 0), ``size`` and ``items``.

    Windows are ordered by the number of times their words occur in the
    documents, and joined by the rarest. At most ``block_rows`` windows are sent to the
    executors at once; a larger benchmark takes more passes over the documents.
    Texts without words, on either side, have no occurrences.
    """
    windows = written(item_windows(benchmark, item_id, item_text, window), "windows")
    n_blocks = max(1, -(-windows.count() // block_rows))
    block = lambda df, by, i: F.broadcast(df.where(F.pmod(F.xxhash64(by), F.lit(n_blocks)) == i) if n_blocks > 1 else df)
    words = documents.select(F.explode(words_of(F.col(text))).alias("word"))
    vocabulary = windows.select(F.explode("window").alias("word")).distinct()
    counts = None
    for i in range(n_blocks):
        part = words.join(block(vocabulary, "word", i), "word").groupBy("word").count()
        counts = part if counts is None else counts.unionByName(part)
    numbers = windows.withColumn("id", F.xxhash64("window"))
    rarest = (numbers.select("id", F.posexplode("window").alias("at", "word")).join(written(counts, "word_counts"), "word", "left")
              .groupBy("id").agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word", "at")).alias("first")))
    # A window with a word that no document holds can't occur.
    prefixes = written(numbers.join(rarest, "id").where(F.col("first.count") > 0)
                       .select(F.col("first.word").alias("word"), F.col("first.at").alias("at"), "window", "items"), "prefixes")
    kept = [c for c in documents.columns if c != text]
    placed = (documents.select(*kept, words_of(F.col(text)).alias("__words"))
              .select(*kept, "__words", F.posexplode("__words").alias("__at", "word")))
    found = None
    for i in range(n_blocks):
        start = F.col("__at") - F.col("at")
        part = (placed.join(block(prefixes, "word", i), "word")
                .where((start >= 0) & (start + F.size("window") <= F.size("__words")))
                .where(F.slice("__words", F.greatest(start, F.lit(0)) + 1, F.size("window")) == F.col("window"))
                .select(*kept, start.alias("start"), F.size("window").alias("size"), "items"))
        found = part if found is None else found.unionByName(part)
    return found


def mark_contaminated(documents: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                      item_text: str = "text", window: int = 13, share: int = 20) -> DataFrame:
    """``documents`` with ``n_words``, ``n_hit``, ``items`` and ``contaminated``.

    ``n_hit`` counts the words inside any occurrence of a window, ``items`` holds
    the sorted ids of the items with such windows (null ids left out), and a document is
    contaminated where one word in ``share`` is hit. Null and empty texts have no words
    and stay clean. Rows are judged one by one, repeated ids too; columns with
    the names of the results are replaced.
    """
    documents = documents.drop("n_words", "n_hit", "items", "contaminated")
    # Equal texts get equal results, so texts are keyed by content and the hits joined back to every copy.
    key = F.sha2(F.coalesce(F.col(text), F.lit("")), 256)
    occurrences = find_passages(documents.select(text, key.alias("__text")), benchmark, text, item_id, item_text, window)
    spans = occurrences.groupBy("__text", "start").agg(F.max("size").alias("size"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    covered = F.aggregate(F.array_sort(F.collect_list(F.struct("start", "size"))), F.struct(F.lit(0).alias("to"), F.lit(0).alias("n")),
                          lambda done, s: F.struct(F.greatest(done["to"], s["start"] + s["size"]).alias("to"),
                                                   (done["n"] + F.greatest(F.lit(0), s["start"] + s["size"] - F.greatest(done["to"], s["start"]))).alias("n")))
    hits = written(spans.groupBy("__text").agg(covered["n"].alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")), "hits")
    n_words = F.size(words_of(F.col(text))).cast("long")
    return (documents.withColumn("__text", key).withColumn("n_words", n_words).join(hits, "__text", "left").drop("__text")
            .withColumn("n_hit", F.coalesce(F.col("n_hit"), F.lit(0)).cast("long"))
            .withColumn("items", F.coalesce("items", F.array().cast("array<string>")))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))))
