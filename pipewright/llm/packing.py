"""Best-fit packing of tokenized documents into sequences of fixed length.

Bulk-synchronous: documents are taken in ranges of length, longest first. In
each round the documents of one range and the open gaps that can hold them are
sorted by size over the whole cluster and dealt to tasks by rank, so that every
task sees the same mix of sizes. There each document goes to its successor, the
smallest gap that holds it; rank settles conflicts, and the gaps that remain go
to the next round.
"""

from __future__ import annotations

import struct
import zlib
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipewright.llm.common import ROW, numbered, written
from pipewright.llm.token_counts import WordEncoder, load_tokenizer, load_word_encoder, tokenizer_file, words_of
from pipewright.session import ship_library

PIECES = "array<struct<piece:int,start:long,length:long,ids_crc32:long,ids:binary>>"


def token_pieces(documents: DataFrame, tokenizer_path: str, text: str = "text", capacity: int = 2048, end_id: int = 0,
                 keep_ids: bool = True) -> DataFrame:
    """``documents`` without the text, one row per piece of at most ``capacity`` tokens.

    ``end_id`` follows the ids of every text, so null and empty texts have one
    token. A longer document is cut into full pieces, the first of which may be
    shorter. ``ids`` holds little-endian unsigned 32-bit numbers, or null
    without ``keep_ids``; ``ids_crc32`` is their checksum either way.
    """
    spark = documents.sparkSession
    ship_library(spark)
    shared = spark.sparkContext.broadcast(tokenizer_file(tokenizer_path))
    as_bytes = lambda ids: struct.pack(f"<{len(ids)}I", *ids)

    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode, specials = load_tokenizer(shared.value)
        encode_word = load_word_encoder(shared.value)
        cache = WordEncoder(lambda word: as_bytes(encode_word(word)), {})
        look_up, end = cache.__getitem__, as_bytes([end_id])

        def pieces(value) -> list[dict]:
            parts = words_of(value, specials) if value and specials is not None else None
            ids = as_bytes(encode(value or "")) if parts is None else as_bytes(encode(parts[0])) + b"".join(map(look_up, parts[1]))
            ids += end
            total = len(ids) // 4
            bounds = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
            return [{"piece": i, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[4 * a:4 * b]), "ids": ids[4 * a:4 * b] if keep_ids else None}
                    for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]

        for batch in batches:
            yield pd.Series([pieces(x) for x in batch], dtype=object)

    others = [c for c in documents.columns if c not in (text, "piece", "start", "length", "ids_crc32", "ids")]
    return documents.select(*others, F.explode(F.pandas_udf(cut, PIECES)(F.col(text))).alias("__piece")).select(*others, "__piece.*")


def sweep(items: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Best fit of documents (``length`` set) into gaps (``free`` set), longest document first.

    Gives a row per document with its sequence and offset, and a row per gap that
    is left. A document without a gap opens a sequence that has its number.
    """
    gaps: dict[int, list[int]] = defaultdict(list)
    open_gaps = items[items["free"] > 0].sort_values(["free", "item"], ascending=False)
    for free, item in zip(open_gaps["free"].tolist(), open_gaps["item"].tolist()):
        gaps[free].append(item)
    sizes = sum(1 << free for free in gaps)  # a set of bits: the gap sizes at hand
    placed = []
    documents = items[items["length"] > 0].sort_values(["length", "item"], ascending=[False, True])
    for length, item in zip(documents["length"].tolist(), documents["item"].tolist()):
        above = sizes >> length
        if above:
            free = length + (above & -above).bit_length() - 1
            sequence = gaps[free].pop()
            if not gaps[free]:
                sizes ^= 1 << free
        else:
            free, sequence = capacity, item
        placed.append((item, sequence, capacity - free, 0))
        if free > length:
            gaps[free - length].append(sequence)
            sizes |= 1 << (free - length)
    left = [(-1, sequence, 0, free) for free, members in gaps.items() for sequence in members]
    return pd.DataFrame(placed + left, columns=["item", "sequence", "offset", "free"]).astype("int64")


def best_fit(lengths: DataFrame, item: str, length: str, capacity: int, lane_rows: int = 100_000) -> DataFrame:
    """``item``, ``sequence_id`` and ``offset`` for items of 1 to ``capacity`` tokens, in few sequences.

    Each round halves the lengths it takes, so there are log2(capacity) rounds at most. A task
    gets about ``lane_rows`` documents and gaps.
    """
    items = lengths.select(F.col(item).alias("item"), F.col(length).cast("long").alias("length"))
    tier = lambda n: F.floor(F.log2(F.lit(float(capacity)) / n))
    counts = {int(r["tier"]): r["count"] for r in items.groupBy(tier(F.col("length")).alias("tier")).count().collect()}
    alone = items.where(F.col("length") * 2 > capacity)
    done = [alone.select("item", F.col("item").alias("sequence"), F.lit(0).cast("long").alias("offset"))]
    gaps = alone.select(F.col("item").alias("sequence"), (capacity - F.col("length")).alias("free")).where("free > 0")
    high, opened = capacity // 2, counts.get(0, 0)
    while high:
        # Short documents share the last round: there is room for them everywhere.
        low = high // 2 if high > 64 else 0
        taken = items.where((F.col("length") <= high) & (F.col("length") > low))
        n = sum(c for t, c in counts.items() if low < capacity / 2 ** t and capacity / 2 ** (t + 1) < high)
        if n:
            both = (taken.select("item", "length", F.lit(0).cast("long").alias("free"))
                    .unionByName(gaps.where(F.col("free") > low).select(F.col("sequence").alias("item"), F.lit(0).cast("long").alias("length"), "free")))
            lanes = -(-(n + opened) // lane_rows)
            order = [F.col("length") > 0, F.col("length") + F.col("free"), F.col("item")]
            ranked = both.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("rank", F.monotonically_increasing_id())
            out = written(ranked.groupBy(F.pmod("rank", F.lit(lanes))).applyInPandas(
                lambda rows: sweep(rows, capacity), "item long, sequence long, offset long, free long"), "round")
            done.append(out.where("item >= 0").select("item", "sequence", "offset"))
            gaps = gaps.where(F.col("free") <= low).unionByName(out.where("item < 0").select("sequence", "free"))
            opened += n
        high = low
    placed = done[0]
    for part in done[1:]:
        placed = placed.unionByName(part)
    return placed.select(F.col("item").alias(item), F.col("sequence").alias("sequence_id"), "offset")


def pack_documents(documents: DataFrame, tokenizer_path: str, text: str = "text", capacity: int = 2048, end_id: int = 0,
                   keep_ids: bool = True) -> DataFrame:
    """The pieces of ``token_pieces`` with the sequence that each lies in and its offset there.

    Sequences are filled from 0 without gaps. Repeated rows are packed one by
    one; an empty table gives an empty result; columns named as the results are
    replaced.
    """
    pieces = numbered(token_pieces(documents.drop("sequence_id", "offset"), tokenizer_path, text, capacity, end_id, keep_ids), "pieces")
    return pieces.join(best_fit(pieces, ROW, "length", capacity), ROW).drop(ROW)
