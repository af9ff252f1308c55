import os
import zlib

import numpy as np
import pytest

from pipewright.llm.token_grammar import compress, decode, expansions, read_tokens, write_tokens
from tests.llm.rows import ODD_TEXTS, PROSE, documents


def shard(ids, end_id):
    first, left, right, symbols = compress(ids, end_id, min_count=2)
    parts = {"left": left, "right": right, "lengths": expansions(first, left, right), "symbols": symbols}
    return {"first_rule": first, "n_tokens": len(ids), **{k: v.astype(np.int32).tobytes() for k, v in parts.items()}}, symbols


@pytest.mark.parametrize("seed", range(4))
def test_any_range_decodes_to_the_original_ids(seed):
    draw = np.random.default_rng(seed)
    phrases = [draw.integers(0, 50, draw.integers(1, 12)) for _ in range(20)]
    ids = np.concatenate([phrases[i] for i in draw.integers(0, 20, 600)]).astype(np.int32)
    row, symbols = shard(ids, 2)
    assert len(symbols) < len(ids) / 2
    assert (decode(row) == ids).all()
    for start, stop in draw.integers(0, len(ids) + 1, (50, 2)):
        assert decode(row, start, stop).tolist() == ids[start:stop].tolist()


def test_repeated_symbols_and_short_inputs_decode():
    for ids in ([], [2], [7] * 1000, [2] * 50, [1, 2] * 300):
        ids = np.array(ids, np.int32)
        assert decode(shard(ids, 2)[0]).tolist() == ids.tolist()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_files_give_back_every_document_in_order(spark, tmp_path, name):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = ODD_TEXTS + ["it's.'s x.'ve DON'T.", "<|EndOfText|> A<|endoftext|>B", "a.—b e.́ é.é, É.", "a\x1cb\x85c\xa0d", PROSE * 300]
    ids = [5 * i % 31 - 3 for i in range(len(texts))]
    write_tokens(documents(spark, [*zip(ids, texts), (None, "no id"), (2, "again")]), path, f"{tmp_path}/tokens", shard_bytes=300)
    got = read_tokens(spark, f"{tmp_path}/tokens").orderBy("start").collect()
    assert [r["doc_id"] for r in got] == [None, *sorted([*ids, 2])]
    tokenizer, start, plain = Tokenizer.from_file(path), 0, dict(zip(ids, texts))
    for row in got:
        assert row["start"] == start and row["ids_crc32"] == zlib.crc32(row["ids"]) and len(row["ids"]) == 4 * row["n_tokens"]
        start += row["n_tokens"]
        if row["doc_id"] is not None and row["doc_id"] != 2:
            expected = [*tokenizer.encode(plain[row["doc_id"]] or "", add_special_tokens=False).ids, 2]
            assert np.frombuffer(row["ids"], "<u4").tolist() == expected


def test_no_documents_give_no_rows(spark, tmp_path):
    write_tokens(documents(spark, []), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), f"{tmp_path}/tokens")
    assert read_tokens(spark, f"{tmp_path}/tokens").collect() == []
