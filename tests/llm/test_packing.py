import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from pipewright.llm.packing import best_fit, pack_documents
from tests.llm.rows import ODD_TEXTS, PROSE, documents


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def check(pieces, texts, path, capacity):
    from tokenizers import Tokenizer
    encode = Tokenizer.from_file(path).encode
    sequences, ids = defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
        ids[p.doc_id].append(p)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    for i, text in texts.items():
        parts = sorted(ids[i], key=lambda p: p.piece)
        assert [p.piece for p in parts] == list(range(len(parts))) and all(p.length == capacity for p in parts[1:])
        whole = np.asarray(encode(text or "", add_special_tokens=False).ids + [0], "<u4").tobytes()
        assert b"".join(p.ids for p in parts) == whole
        assert all(p.ids_crc32 == zlib.crc32(whole[4 * p.start:4 * (p.start + p.length)]) for p in parts)
    return len(sequences)


def test_round_trip_of_odd_texts(spark, tokenizer):
    texts = dict(enumerate([*ODD_TEXTS, PROSE * 40, PROSE]))
    rows = documents(spark, list(texts.values())).withColumnRenamed("n_chars", "offset")
    check(pack_documents(rows, tokenizer, capacity=64).collect(), texts, tokenizer, 64)
    assert pack_documents(rows.limit(0), tokenizer).collect() == []


def test_table_fills_sequences(spark, tokenizer, sf_dir):
    rows = spark.read.parquet(f"{sf_dir}/documents.parquet")
    pieces = pack_documents(rows, tokenizer).collect()
    n = check(pieces, {r.doc_id: r.text for r in rows.collect()}, tokenizer, 2048)
    assert n <= 1.03 * sum(p.length for p in pieces) / 2048 + 1


def test_many_lanes_and_small_items(spark):
    lengths = spark.range(30_000).selectExpr("id", "1 + pmod(xxhash64(id), 90) as n")
    out = best_fit(lengths, "id", "n", 100, lane_rows=2_000).join(lengths, "id").collect()
    used = defaultdict(int)
    for r in out:
        used[r.sequence_id] += r.n
    assert len(out) == 30_000 and max(used.values()) <= 100
    assert len(used) <= 1.03 * sum(used.values()) / 100
