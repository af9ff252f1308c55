import re

import numpy as np

from pipewright.llm.words import hash_words, marks, run_hashes, shingle_hashes


def test_equal_words_and_runs_have_equal_hashes():
    rng = np.random.default_rng(3)
    vocabulary = ["a", "b", "ab", "ba", "École", "école", "x1", "1x", "日本", "longer", "longed"]
    text = " ".join(rng.choice(vocabulary, 5_000)) + "; THE End"
    words = re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower())
    hashes, starts, ends = hash_words(np.frombuffer(text.encode(), np.uint8))
    assert [text.encode()[a:b].lower() for a, b in zip(starts, ends)] == words
    assert len(set(zip(words, hashes.tolist()))) == len(set(words)) == len(set(hashes.tolist()))
    grams = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    for found in (shingle_hashes(hashes, 5), run_hashes(hashes, np.arange(len(grams)), np.arange(len(grams)) + 5)):
        assert len(set(zip(grams, found.tolist()))) == len(set(grams)) == len(set(found.tolist()))


def test_words_are_whole_wherever_they_lie():
    # Words made up for the test: one far longer than a block, and short ones at the ends of blocks.
    text = ("start " + "long" * 700_000 + " Mid日本dle " + "x" * 9_000 + " end").encode()
    alone = np.frombuffer(text, np.uint8)
    expected, starts, ends = hash_words(alone, *marks(alone)[1:])
    assert len(expected) == 8 and ends[1] - starts[1] == 2_800_000
    for shift in (1, (1 << 20) - 3, (1 << 20) - 9_000):
        moved = np.frombuffer(b" " * shift + text, np.uint8)
        got, at, _ = hash_words(moved, *marks(moved)[1:])
        assert (got == expected).all() and (at == starts + shift).all()
        assert len(hash_words(moved)[0]) == 5
