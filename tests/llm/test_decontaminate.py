import re

from pipewright.llm.decontaminate import mark_contaminated
from tests.llm.rows import ODD_TEXTS, PROSE, documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def brute(text, items, window=13):
    w, hit, found = words(text), set(), set()
    for item, t in items:
        q = words(t)
        size = min(window, len(q))
        for win in {tuple(q[i:i + size]) for i in range(len(q) - size + 1)} if q else ():
            for i in range(len(w) - size + 1):
                if tuple(w[i:i + size]) == win:
                    hit |= set(range(i, i + size))
                    found.add(str(item))
    return len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w)


def test_hits_match_a_plain_search(spark):
    long = " ".join(f"w{i % 17}" for i in range(60))
    items = [(1, PROSE), (2, "ÉCOLE über"), (10, None), (11, "..."), (12, long), (13, long), (14, "a a a"), (15, "never seen words here")]
    texts = [*ODD_TEXTS, PROSE * 3, "x " * 300 + PROSE, "y " * 600 + PROSE[:90], "a A a a b a a", long + " " + long, "école ÜBER École über", "w1 w2 w3"]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = documents(spark, texts).withColumnRenamed("n_chars", "n_hit")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in mark_contaminated(rows, benchmark).collect()}
    assert [got[i] for i in range(len(texts))] == [brute(t, items) for t in texts]
    assert mark_contaminated(rows.limit(0), benchmark).collect() == []
    assert all(r.n_hit == 0 for r in mark_contaminated(rows, benchmark.limit(0)).collect())


def test_hits_on_tables(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    benchmark = spark.read.parquet(f"{data_root}/sf0.001/benchmark.parquet")
    items = [tuple(r) for r in benchmark.select("item_id", "text").collect()]
    got = mark_contaminated(rows, benchmark).collect()
    assert len(got) == rows.count() and any(r.contaminated for r in got)
    for r in got:
        text = " ".join(words(r.text))
        close = [(i, t) for i, t in items if any(" ".join(words(t)[k:k + 13]) in text for k in range(max(1, len(words(t)) - 12)))]
        assert (r.n_words, r.n_hit, r["items"], r.contaminated) == brute(r.text, close)
