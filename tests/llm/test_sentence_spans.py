import random
import re

import pyarrow as pa

from pipewright.llm.sentence_spans import remove_repeats, sentence_starts
from tests.llm.rows import ODD_TEXTS, documents

PASSAGE = ("Ships from every port came in that week, laden with salt and timber. The market filled by noon. "
           "Children ran between the stalls, and an old man sold kites, which nobody bought until the wind rose over the hill that evening.")


def other(i, n=40):
    return " ".join(f"u{i}x{k}" + ("." if k % 7 == 6 else "") for k in range(n)) + "."


def test_only_later_occurrences_go(spark):
    texts = [other(0) + " " + PASSAGE, other(1) + " glued " + PASSAGE + " " + other(2), other(3), PASSAGE, other(4) + " The market filled by noon. " + other(5)]
    got = {r.doc_id: r for r in remove_repeats(documents(spark, texts)).collect()}
    assert got[0].text == texts[0] and got[2].text == texts[2] and got[4].text == texts[4]
    assert "kites" not in got[1].text and "Children" not in got[1].text and other(1)[:60] in got[1].text and other(2).strip() in got[1].text
    assert got[3].text == "" and got[3].seen_in == [0] and got[3].n_removed == got[3].n_sentences


def test_repeats_within_a_document_and_odd_rows(spark):
    texts = [PASSAGE + " " + other(9) + " " + PASSAGE, *ODD_TEXTS]
    rows = documents(spark, texts).withColumnRenamed("n_chars", "seen_in")
    got = {r.doc_id: r for r in remove_repeats(rows).collect()}
    assert got[0].text.count("kites") == 1 and got[0].n_removed > 0
    for i, text in enumerate(texts[1:-1], 1):
        if text is None or len(set(text.split())) < 20:
            assert got[i].text == text
    assert got[len(texts) - 1].text == "" and got[len(texts) - 2].text == texts[-2]
    assert remove_repeats(rows.limit(0)).collect() == []
    null_ids = remove_repeats(spark.createDataFrame([(None, PASSAGE), (1, PASSAGE)], "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in null_ids) == [(0, PASSAGE), (1, "")]


def test_fifty_words_without_punctuation(spark):
    # Words and characters made up for the test.
    word = lambda i, k: f"w{(i * 100 + k) * 7919 % 100003}"
    passages = [" ".join(word(i, k) for k in range(50)) for i in range(40)]
    texts = [" ".join([*(f"a{i}x{side}x{k}" for k in range(9)), p, *(f"b{i}x{side}x{k}" for k in range(9))]) for side in (0, 1) for i, p in enumerate(passages)]
    got = {r.doc_id: r for r in remove_repeats(documents(spark, texts)).collect()}
    for i, p in enumerate(passages):
        later = got[i + 40]
        assert got[i].text == texts[i] and later.seen_in == [i]
        assert sum(w in later.text.split() for w in p.split()) < 20
        assert all(f"{c}{i}x1x{k}" in later.text.split() for c in "ab" for k in range(9))


def test_scripts_with_their_own_full_stops(spark):
    # Random characters, made up for the test.
    letters = lambda i, low, high, n: "".join(map(chr, random.Random(i).choices(range(low, high), k=n)))
    chinese = lambda i: "。".join(letters(i * 10 + k, 0x4E00, 0x9FA0, 12) for k in range(5)) + "。"
    hindi = lambda i: "".join(letters(i * 100 + k, 0x0915, 0x0939, 5) + ("। " if k % 9 == 8 else " ") for k in range(60))
    for script in (chinese, hindi):
        texts = [script(1) + script(2), script(3) + script(2) + script(4)]
        first, later = (r for r in sorted(remove_repeats(documents(spark, texts)).collect(), key=lambda r: r.doc_id))
        assert first.text == texts[0]
        assert later.seen_in == [0] and script(3)[:30] in later.text and script(4)[-30:] in later.text and script(2)[20:-20] not in later.text
        assert len(later.text) < len(texts[1]) - 0.6 * len(script(2))


def plain_runs(text):
    """Start, end and words of every shortest run of three sentences and 25 words; cuts come from the library, the search for repeats doesn't."""
    (_, first, _), = sentence_starts(pa.array([text]))
    words = re.findall(r"[0-9a-z]+", text.lower())
    for at in range(len(first) - 1):
        end = next((e for e in range(at + 3, len(first)) if first[e] - first[at] >= 25), None)
        if end:
            yield at, end, tuple(words[first[at]:first[end]])


def test_removed_sentences_match_a_plain_search(spark):
    # Words made up for the test; the last texts hold words longer than most texts.
    rng = random.Random(5)
    passages = [" ".join(f"p{i}w{rng.randrange(40)}" + rng.choice(["", "", "", ".", ","]) for _ in range(45)) for i in range(12)]
    texts = [" ".join(rng.choice([rng.choice(passages), other(rng.randrange(10 ** 6), 20)]) for _ in range(6)) for _ in range(60)]
    texts += [f"{c * 9_000} " + other(i, 30) + " " + passages[i] for i, c in enumerate("abcde")]
    seen, expected = {}, {}
    for i, text in enumerate(texts):
        gone, where = set(), set()
        for at, end, words in plain_runs(text):
            if words in seen:
                gone.update(range(at, end))
                where.add(seen[words])
            seen.setdefault(words, i)
        expected[i] = (len(gone), sorted(where))
    rows = documents(spark, texts).coalesce(1)
    assert {r.doc_id: (r.n_removed, r.seen_in) for r in remove_repeats(rows).collect()} == expected
    blank = rows.unionByName(documents(spark, [(-1, " " * (1 << 20))])).orderBy("doc_id").coalesce(1)
    assert {r.doc_id: (r.n_removed, r.seen_in) for r in remove_repeats(blank).where("doc_id >= 0").collect()} == expected
