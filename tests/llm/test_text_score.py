import itertools
import math
import re
from collections import Counter

import pytest

from pipewright.llm.text_score import fit_text_model, score_texts
from tests.llm.rows import ODD_TEXTS, documents


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def check_base(rows, training, common):
    """Token counts and base scores against plain counting."""
    counts = Counter(t for text in training for t in tokens(text))
    total = sum(counts.values())
    for text, r in rows:
        found = tokens(text)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(found), sum(t in counts for t in found), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in found), rel=1e-9, abs=1e-9)
        assert r.score < 0 and r.bits_per_byte > 0


def test_odd_rows(spark):
    texts = [*ODD_TEXTS, "x" * 5_000]
    frame = documents(spark, texts).withColumnRenamed("n_chars", "score")
    model = fit_text_model(frame.where("doc_id % 2 = 0"), common_words=5)
    got = {r.doc_id: r for r in score_texts(frame, model).collect()}
    check_base([(t, got[i]) for i, t in enumerate(texts)], texts[::2], 5)
    assert score_texts(frame.limit(0), model).collect() == []
    nothing = score_texts(frame, fit_text_model(frame.limit(0))).collect()
    assert len(nothing) == len(texts) and all(r.n_known == 0 and r.train_tokens == 0 for r in nothing)


def test_probabilities_of_words_sum_to_one_at_most(spark):
    model = fit_text_model(documents(spark, ["a b ab ba aa", "ab ab b"]))
    total = 0.0
    singles = [bytes([x]) for x in range(256) if x != 32]
    total += (10 ** model.log10_words([b"", *singles])).sum()
    assert total < 1
    pairs = [x + y for x in singles for y in singles]
    total += (10 ** model.log10_words(pairs)).sum()
    # longer words have the rest
    assert 0.5 < total <= 1 + 1e-9


def test_rare_words_are_known_whole(spark):
    # Words made up for the test: both halves have the same short runs of letters, so only the whole beginning tells them apart.
    words = ["".join(s) for s in itertools.product(("kato", "mato", "nato", "rato"), repeat=5)]
    seen, unseen = ([w for w in words if (w.count("k") + w.count("m")) % 2 == odd] for odd in (0, 1))
    model = fit_text_model(documents(spark, [" ".join(seen[i::8]) for i in range(8)] * 6), common_words=5)
    met, new = (model.log10_words([w.encode() for w in part]).mean() for part in (seen, unseen))
    assert met > new + 0.5


def test_tables_grow_with_the_corpus(spark):
    small, large = (fit_text_model(documents(spark, [" ".join(f"{i * 7919 % 1000003:x}q{i}" for i in range(n))])) for n in (100, 20_000))
    assert len(large.tables[-1]) > 4 * len(small.tables[-1])


def test_held_out_texts_beat_the_base(spark, sf_dir):
    frame = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held = "crc32(cast(doc_id as string)) % 7 = 2"
    model = fit_text_model(frame.where(f"not ({held})"), common_words=20_000)
    rows = score_texts(frame.where(held), model).collect()
    texts = {r.doc_id: r.text for r in frame.collect()}
    check_base([(texts[r.doc_id], r) for r in rows], [t for i, t in texts.items() if i not in {r.doc_id for r in rows}], 20_000)
    # The base gives every unseen word the chance of a single one, whatever its letters; spelling them makes it a distribution.
    training = Counter(t for i, text in texts.items() if i not in {r.doc_id for r in rows} for t in tokens(text))
    letters = Counter()
    for word, n in training.items():
        for byte in (word or "").encode() + b" ":
            letters[byte] += n
    spelled = sum(math.log10((letters[b] + 1) / (sum(letters.values()) + 256))
                  for r in rows for t in tokens(texts[r.doc_id]) if t not in training for b in t.encode() + b" ")
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows) + spelled


def test_scrambled_words_score_lower(spark, sf_dir):
    frame = spark.read.parquet(f"{sf_dir}/documents.parquet").where("n_chars between 200 and 2000").select("doc_id", "text")
    model = fit_text_model(frame.where("doc_id % 2 = 0"))
    held = frame.where("doc_id % 2 = 1")
    plain, scrambled = (sum(r.score for r in score_texts(f, model).collect()) for f in (held, held.selectExpr("doc_id", "reverse(text) as text")))
    assert plain > 0.9 * scrambled


def test_weights_are_learned_from_every_word(spark, monkeypatch):
    from pipewright.llm import text_score
    monkeypatch.setattr(text_score, "GROUP_WORDS", 500)
    # Words made up for the test.
    words = [f"w{i * 7919 % 10007:x}q" for i in range(3_000)]
    model = fit_text_model(documents(spark, [" ".join(words), " ".join(words[:100])]), common_words=5)
    # Each bit of each occurrence, the end of both texts included, is in the table that corrects the mixed values.
    assert model.hits.sum() == 8 * (sum(len(w) + 1 for w in [*words, *words[:100]]) + 2)
