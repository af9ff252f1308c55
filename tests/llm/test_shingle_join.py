import re
from collections import defaultdict

import numpy as np

from pipewright.llm.shingle_join import keep_one, near_duplicates
from tests.llm.rows import ODD_TEXTS, documents


def shingles(text):
    # Kana and Chinese characters are words of their own.
    words = re.findall(r"[\u3040-\u9fff]|[0-9a-z\x80-\u303f\ua000-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    return runs or ({text} if text else set())


def brute(rows):
    """Links of all pairs: id -> (component, number of links)."""
    sets = [shingles(t) for _, t in rows]
    near = defaultdict(set)
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                near[i].add(j)
                near[j].add(i)
    out = {}
    for i in range(len(rows)):
        seen, todo = {i}, [i]
        while todo:
            for j in near[todo.pop()] - seen:
                seen.add(j)
                todo.append(j)
        out[rows[i][0]] = (min(rows[j][0] for j in seen), len(near[i]))
    return out


def agrees(frame, rows):
    got = near_duplicates(frame).collect()
    assert {r.doc_id: (r.component_id, r.n_links) for r in got} == brute(rows) and len(got) == len(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def variants(rng, n_groups, n_copies, n_words=60):
    texts = []
    for g in range(n_groups):
        base = [f"w{g}x{k}" for k in range(n_words)]
        for _ in range(n_copies):
            words = list(base)
            for k in rng.integers(0, n_words, rng.integers(0, 4)):
                words[k] = f"edit{rng.integers(1e6)}"
            texts.append(" ".join(words))
    return texts


def test_matches_brute_force(spark):
    rows = list(enumerate([*ODD_TEXTS, *variants(np.random.default_rng(2), 30, 6), "Five Words Are One Run", "five words, are one run!"]))
    frame = documents(spark, rows).withColumnRenamed("n_chars", "n_links")
    agrees(frame, rows)
    kept = keep_one(frame)
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, (c, _) in brute(rows).items() if i == c)
    assert near_duplicates(frame.limit(0)).collect() == [] and keep_one(frame.limit(0)).collect() == []


def test_table_matches_brute_force(spark, data_root):
    frame = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    agrees(frame, [(r.doc_id, r.text) for r in frame.collect()])


def test_large_group_is_compared_in_parts(spark):
    # 1,050 variants of one text: more than one comparison may hold
    rows = list(enumerate(variants(np.random.default_rng(4), 1, 1_050, 90)))
    agrees(documents(spark, rows), rows)


def test_scripts_without_spaces(spark):
    # Random characters, made up for the test.
    letters = list(map(chr, np.random.default_rng(8).integers(0x4E00, 0x9FA0, 600)))
    texts = ["".join(letters[:300]), "".join([*letters[:150], "一", *letters[151:300]]), "".join(letters[300:])]
    assert [r.component_id for r in near_duplicates(documents(spark, texts)).orderBy("doc_id").collect()] == [0, 0, 2]


def test_repeated_rows_and_null_ids(spark):
    rows = [(None, "the same few words here"), (3, "the same few words here"), (3, "the same few words here"), (None, None), (None, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r.component_id or 0, r.n_links, r.kept) for r in near_duplicates(frame).collect()) == [
        (0, 0, True), (0, 0, True), (3, 2, False), (3, 2, True), (3, 2, True)]
    assert sorted((r.doc_id or 0, r.text or "") for r in keep_one(frame).collect()) == [(0, ""), (0, ""), (3, rows[1][1])]
