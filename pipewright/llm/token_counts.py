"""Token counts of documents by a two-tier lookup, without shuffling any piece of text.

The lengths of frequent words reach every Python worker in one broadcast table;
other words are encoded once and kept in the worker's own bounded cache.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipewright.session import ship_library

# White space beside a space: there a cut before the space could part a token.
_LOOSE_SPACE = re.compile(r"\s \s|\s \Z|\A \s")
# A quick look for a space before other white space spares most texts the search for the pattern.
_SPACE_FIRST = [" " + c for c in map(chr, range(0x3001)) if c.isspace()]
_ASCII_SPACE_FIRST = [pair for pair in _SPACE_FIRST if pair.isascii()]

# How byte-level BPE of this family splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class WordEncoder(dict):
    """What ``encode`` makes of each word with the space before it, kept for up to ``most`` words.

    A byte-level BPE splits text before every single space that stands between
    two other characters, so a text's tokens are those of its words in turn.
    """

    def __init__(self, encode, known: dict, most: int = 400_000):
        super().__init__(known)
        self.encode, self.known, self.most = encode, known, most

    def __missing__(self, word: str):
        if len(self) >= self.most:
            self.clear()
            self.update(self.known)
        value = self.encode(" " + word)
        if len(word) < 64:
            self[word] = value
        return value


def words_of(text: str, specials: tuple[str, ...]) -> tuple[str, list[str]] | None:
    """The text's first word and the others, or None where the text has to be encoded whole."""
    suspect = text.endswith(" ") or any(pair in text for pair in (_ASCII_SPACE_FIRST if text.isascii() else _SPACE_FIRST))
    if suspect and _LOOSE_SPACE.search(text) or any(s in text for s in specials):
        return None
    first, *rest = text.split(" ")
    return first, rest


def load_tokenizer(file: tuple[str, bytes]):
    """``encode(text) -> ids`` and the special strings of a tokenizers .json or sentencepiece .model file.

    Files reach the workers as bytes. Special strings inside texts are handled as
    the library does by default; nothing is added, cut off or padded.
    """
    name, content = file
    if name.endswith(".model"):
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda text: model.encode(text), None
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(content.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    specials = tuple(t.content for t in tokenizer.get_added_tokens_decoder().values())
    by_words = type(tokenizer.pre_tokenizer).__name__ == "ByteLevel" and tokenizer.normalizer is None
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids, specials if by_words else None


def load_word_encoder(file: tuple[str, bytes]):
    """``encode(text) -> ids`` for words without special strings, several times as fast where the merges allow it.

    Ids of a byte-level BPE that follow the order of its merges are ranks, which tiktoken takes.
    """
    encode = load_tokenizer(file)[0]
    if file[0].endswith(".model"):
        return encode
    content = json.loads(file[1])
    model, splitter = content["model"], content.get("pre_tokenizer") or {}
    if model["type"] != "BPE" or splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space") or not splitter.get("use_regex", True):
        return encode
    pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
    ids = [model["vocab"]["".join(pair)] for pair in pairs]
    # Byte-level vocabularies write each byte as one printable character: itself, or one from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {**{chr(b): b for b in printable}, **{chr(256 + i): b for i, b in enumerate(others)}}
    special = {t["content"] for t in content.get("added_tokens", [])}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    if ids != sorted(ids) or len(ranks) != len(ids) + 256 or max(ranks[bytes([b])] for b in range(256)) > min(ids, default=256):
        return encode
    import tiktoken
    return tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def tokenizer_file(path: str) -> tuple[str, bytes]:
    """Name and content of a tokenizer file on the driver, small enough to broadcast."""
    with open(path, "rb") as f:
        return path, f.read()


def frequent_words(documents: DataFrame, text: str, most: int, sample_rows: int) -> list[str]:
    """The commonest words of about ``sample_rows`` documents; only speed depends on them."""
    n = documents.count()
    if not n:
        return []
    sample = documents.select(text).where(F.col(text).isNotNull())
    if n > sample_rows:
        sample = sample.where(F.pmod(F.xxhash64(text), F.lit(1 << 20)) < int((1 << 20) * sample_rows / n) + 1)
    rows = (sample.select(F.explode(F.split(text, " ")).alias("word")).where(F.length("word") < 64)
            .groupBy("word").count().orderBy(F.desc("count"), "word").limit(most).collect())
    return [r["word"] for r in rows]


def count_tokens(documents: DataFrame, tokenizer_path: str, text: str = "text", output: str = "n_tokens",
                 table_size: int = 20_000, sample_rows: int = 2_000) -> DataFrame:
    """``documents`` with the number of tokens of each whole text in ``output``.

    The ``table_size`` commonest words of ``sample_rows`` documents fill the
    broadcast table; every other word is encoded where it occurs. The counts are
    the library's own whatever the table holds. Null and empty texts have no
    tokens; an existing column named ``output`` is replaced; rows stay as they are.
    """
    spark = documents.sparkSession
    ship_library(spark)
    file = tokenizer_file(tokenizer_path)
    encode, specials = load_tokenizer(file)
    words = frequent_words(documents, text, table_size, sample_rows) if specials is not None else []
    shared = spark.sparkContext.broadcast((file, {w: len(encode(" " + w)) for w in words}))

    def lengths(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        file, known = shared.value
        encode, specials = load_tokenizer(file)
        encode_word = load_word_encoder(file)
        cache = WordEncoder(lambda word: len(encode_word(word)), known)
        look_up = cache.__getitem__

        def count(value) -> int:
            if not value:
                return 0
            parts = words_of(value, specials) if specials is not None else None
            return len(encode(value)) if parts is None else len(encode(parts[0])) + sum(map(look_up, parts[1]))

        for batch in batches:
            yield pd.Series([count(x) for x in batch], dtype="int64")

    return documents.withColumn(output, F.pandas_udf(lengths, "long")(F.col(text)))
