import os

from pipewright.llm.token_counts import count_tokens
from tests.llm.rows import ODD_TEXTS, PROSE, documents


def library_counts(path, texts):
    if path.endswith(".model"):
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return [len(model.encode(t or "")) for t in texts]
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    return [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]


def test_counts_equal_the_library(spark):
    texts = [*ODD_TEXTS, PROSE * 300]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"):
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        got = {r.doc_id: r.n_tokens for r in count_tokens(documents(spark, texts), path).collect()}
        assert [got[i] for i in range(len(texts))] == library_counts(path, texts), name


def test_counts_on_a_table(spark, sf_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet").limit(300), path, table_size=100, sample_rows=50).collect()
    assert [r.n_tokens for r in rows] == library_counts(path, [r.text for r in rows])


def test_table_size_does_not_change_counts_and_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = documents(spark, ODD_TEXTS).withColumnRenamed("n_chars", "n_tokens")
    small = count_tokens(rows, path, table_size=0)
    assert sorted(small.collect(), key=str) == sorted(count_tokens(rows, path).collect(), key=str)
    assert count_tokens(rows.limit(0), path).collect() == []
