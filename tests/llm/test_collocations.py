import random
import re
from collections import Counter

from pipewright.llm import collocations
from pipewright.llm.collocations import mine_phrases
from tests.llm.rows import ODD_TEXTS


def expected(rows, min_count, most=2000):
    """The same phrases by plain counting."""
    out = []
    for lang in {lang or "und" for lang, _ in rows}:
        f, n = Counter(), 0
        for own, text in rows:
            if (own or "und") == lang:
                lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
                for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
                    words = re.findall(r"[^ \t]+", piece)
                    n += len(words)
                    f.update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
        candidates = [p for p in f if len(p) > 1 and f[p] >= min_count]
        longer = Counter()
        for p in candidates:
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    longer[p[i:i + k]] = max(longer[p[i:i + k]], f[p])
        rank = []
        for p in candidates:
            if 100 * longer[p] < 80 * f[p]:
                score, _, l, r = min((2000000 * f[p] // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                rank.append((-score, -f[p], " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(rank)[:most], 1)]
    return sorted(out)


def texts(seed, n=300):
    """Random word lists made up for the test, in which some phrases recur."""
    draw = random.Random(seed)
    fixed = ["new york city", "the old stone wall", "à la carte", "of the", "日本 語"]
    return [" ".join(draw.choice(fixed + ["Of", "the", "a.", "wall,", "x\ty", "é", "city"]) for _ in range(draw.randrange(30))) for _ in range(n)]


def mined(spark, rows, **options):
    return sorted(tuple(r) for r in mine_phrases(spark.createDataFrame(rows, "lang string, text string"), **options).collect())


def test_phrases_match_plain_counting(spark):
    rows = [(("en", None, "fr")[i % 3], t) for i, t in enumerate(texts(5) + ODD_TEXTS * 8)]
    assert mined(spark, rows, min_count=7) == expected(rows, 7)
    assert mined(spark, rows, min_count=7, most=3) == expected(rows, 7, 3)


def test_long_texts_are_counted_across_blocks(spark, monkeypatch):
    rows = [("en", " ".join(texts(6, 400))), ("en", "word " * 500)]
    whole = expected(rows, 5)
    monkeypatch.setattr(collocations, "_BLOCK", 100)
    runs = list(collocations._word_runs(iter(spark.createDataFrame(rows, "lang string, text string").toArrow().to_batches())))
    assert len(runs) > 20
    monkeypatch.undo()
    assert mined(spark, rows, min_count=5) == whole


def test_full_filter_changes_nothing(spark, monkeypatch):
    import numpy as np
    rows = [("en", t) for t in texts(7)]
    monkeypatch.setattr(collocations, "frequent_runs", lambda *_: np.full(collocations._FILTER_BITS // 8, 255, np.uint8))
    assert mined(spark, rows, min_count=7) == expected(rows, 7)


def test_no_documents_give_no_phrases(spark):
    assert mined(spark, []) == mined(spark, [("en", None), ("en", "")]) == []
