"""Token ids of a corpus in compressed files that give any range back without decoding the rest.

Documents are written in order of their ids, in shards of some megabytes of text. Each
shard has its own Re-Pair grammar: pairs of neighbouring symbols that occur often become
one new symbol, again and again. A file row holds the rules, the number of ids that each
rule stands for, and the symbols left.
"""

from __future__ import annotations

import array
import json
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewright.llm.common import in_slices, tasks, text_bytes
from pipewright.llm.token_counts import load_tokenizer, tokenizer_file
from pipewright.session import ship_library

SHARD = ("part int, tokens_before long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, first_rule int, "
         "left binary, right binary, lengths binary, symbols binary")

_SLOT_BITS = 20
_MARKS = "!#$%&*+,-./:;=?@"
# A word whose tokens follow from its letters and its closing marks alone, whatever the normalisation.
_PLAIN = re.compile(f"([A-Za-zÀ-ÖØ-öø-ÿ]*)([{re.escape(_MARKS)}]*)")
# Bytes at which a word ends (0), letters and marks between which one does as well (1, 2), and others (3).
_KINDS = np.full(256, 3, np.uint8)
_KINDS[list(b" \t\n\v\f\r")] = 0
_KINDS[[b for b in range(128) if chr(b).isalpha()]] = 1
_KINDS[list(_MARKS.encode())] = 2
_STARTS = np.array([b > 0 and (a == 0 or {a, b} == {1, 2}) for a in range(4) for b in range(4)])


def gather(flat: np.ndarray, sizes: np.ndarray, which: np.ndarray) -> np.ndarray:
    """The runs ``which`` one after another, where run i is ``sizes[i]`` long and follows run i - 1 in ``flat``."""
    starts = np.cumsum(sizes) - sizes
    taken = sizes[which]
    ends = np.cumsum(taken)
    return flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[which] - ends + taken, taken)]


class WordIds(dict):
    """Token ids of words as bytes, kept for up to ``most`` words."""

    def __init__(self, file: tuple[str, bytes], most: int = 1_000_000):
        super().__init__()
        from tokenizers import Tokenizer, pre_tokenizers
        self.most, self.encode = most, load_tokenizer(file)[0]
        self.specials = [t["content"].lower().encode() for t in json.loads(file[1]).get("added_tokens", [])]
        tokenizer = Tokenizer.from_str(file[1].decode())
        self.model = tokenizer.model
        self.letters = {c: pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(c)[0][0]
                        for c in map(chr, range(0x21, 0x100)) if _PLAIN.fullmatch(c)}

    def __missing__(self, word: str) -> bytes:
        plain = _PLAIN.fullmatch(word)
        if plain:
            parts = (plain[1].lower(), plain[2])
            ids = [t.id for part in parts if part for t in self.model.tokenize("".join(map(self.letters.__getitem__, part)))]
        else:
            ids = self.encode(word)
        if len(self) >= self.most:
            self.clear()
        value = array.array("i", ids).tobytes()
        if len(word) < 64:
            self[word] = value
        return value


def drops_blanks(file: tuple[str, bytes]) -> bool:
    """Whether this is a lower-casing byte-level BPE with word ends, whose tokens never span white space."""
    if not file[0].endswith(".json"):
        return False
    content = json.loads(file[1])
    steps = [s["type"] for s in (content.get("normalizer") or {}).get("normalizers", [])]
    splits = (content.get("pre_tokenizer") or {}).get("pretokenizers", [])
    return (steps == ["NFC", "Replace", "Lowercase"] and content["model"].get("end_of_word_suffix") == "</w>" and len(splits) == 2
            and splits[0].get("behavior") == "Removed" and splits[0].get("invert") and r"[\p{L}]+|" in splits[0]["pattern"].get("Regex", "")
            and splits[1]["type"] == "ByteLevel" and not any(re.search(rf"[\s{re.escape(_MARKS)}]", t["content"]) for t in content.get("added_tokens", [])))


def encode_texts(column: pa.Array, words: WordIds, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, each followed by ``end_id``, and how many every text has. Each distinct word is looked up once."""
    data, bounds = text_bytes(column)
    lower = data.tobytes().lower()
    if not any(special in lower for special in words.specials):  # these keep their case
        data = np.frombuffer(lower, np.uint8)
    kinds = _KINDS[data]
    before = np.concatenate([np.zeros(1, np.uint8), kinds[:-1]])[:len(kinds)]
    starts = np.flatnonzero(_STARTS[before * np.uint8(4) + kinds])
    letters = data[kinds > 0]
    offsets = np.append((np.cumsum(kinds > 0, dtype=np.int32) - 1)[starts].astype(np.int64), len(letters))
    found = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters)).dictionary_encode()
    codes = found.indices.to_numpy()
    ids = [words[w] for w in found.dictionary.to_numpy(zero_copy_only=False)]
    sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    total = np.concatenate([[0], np.cumsum(sizes[codes])])[np.searchsorted(starts, bounds)]
    return np.insert(gather(np.frombuffer(b"".join(ids), np.int32), sizes, codes), total[1:], end_id), np.diff(total) + 1


def compress(ids: np.ndarray, end_id: int, min_count: int = 16, min_gain: float = 0.02) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """First rule's symbol, the left and right symbols of all rules, and the symbols that ``ids`` shrink to.

    Every round replaces all pairs that occur ``min_count`` times or more; where two
    overlap, the more frequent one wins. It ends when a round saves less than
    ``min_gain``. No rule goes on after ``end_id``, so none spans two documents.
    """
    symbols = ids.astype(np.int32)
    first = int(ids.max(initial=end_id)) + 1
    closed = np.zeros(first, bool)
    closed[end_id] = True
    lefts, rights = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)]
    while len(symbols) > 1:
        a, b = symbols[:-1], symbols[1:]
        slot = ((a.view(np.uint32) * np.uint32(0x9E3779B1) + b.view(np.uint32) * np.uint32(0x85EBCA77)) >> np.uint32(32 - _SLOT_BITS)).astype(np.intp)
        count = np.bincount(slot, minlength=1 << _SLOT_BITS).astype(np.int32)
        pair = a.astype(np.int64) << 32 | b
        owner = np.zeros(1 << _SLOT_BITS, np.int64)  # the pair that each slot counts for: the last of those that meet there
        owner[slot] = pair
        left, right = (owner >> 32).astype(np.int32), owner.astype(np.int32)
        count[(count < min_count) | closed[left]] = 0
        weight = np.zeros(len(symbols) + 1, np.int32)
        np.multiply(count.take(slot), owner.take(slot) == pair, out=weight[1:-1])
        picked = np.flatnonzero((weight[1:-1] > weight[:-2]) & (weight[1:-1] >= weight[2:]))
        chosen = slot[picked]
        often = np.bincount(chosen, minlength=1 << _SLOT_BITS) >= min_count
        picked, rules = picked[often[chosen]], np.flatnonzero(often)
        if len(picked) <= min_gain * len(symbols):
            break
        name = np.zeros(1 << _SLOT_BITS, np.int32)
        name[rules] = np.arange(len(closed), len(closed) + len(rules))
        keep = np.ones(len(symbols), bool)
        keep[picked + 1] = False
        replaced = symbols.copy()
        replaced[picked] = name[slot[picked]]
        symbols = replaced[keep]
        lefts.append(left[rules])
        rights.append(right[rules])
        closed = np.concatenate([closed, closed[right[rules]]])
    return first, np.concatenate(lefts), np.concatenate(rights), symbols


def expansions(first: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many ids each rule stands for. A rule refers to earlier ones only."""
    sizes = [1] * first
    for a, b in zip(left.tolist(), right.tolist()):
        sizes.append(sizes[a] + sizes[b])
    return np.array(sizes[first:], np.int32)


def decode(shard: dict, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids of a shard's row, or those from ``start`` to ``stop`` only: no other symbol is expanded."""
    left, right, lengths, symbols = (np.frombuffer(shard[c], np.int32) for c in ("left", "right", "lengths", "symbols"))
    first, stop = shard["first_rule"], shard["n_tokens"] if stop is None else min(stop, shard["n_tokens"])
    if start >= stop:
        return np.zeros(0, np.int32)
    sizes = np.concatenate([np.ones(first, np.int64), lengths])
    ends = np.cumsum(sizes[symbols])
    low, high = np.searchsorted(ends, [start, stop - 1], "right")
    taken, skipped = symbols[low:high + 1], int(ends[low] - sizes[symbols[low]])
    used, places = np.unique(taken, return_inverse=True)
    flat = used
    while (rule := flat >= first).any():
        pairs = np.repeat(flat, 1 + rule)
        at = np.flatnonzero(rule) + np.arange(rule.sum())
        pairs[at], pairs[at + 1] = left[flat[rule] - first], right[flat[rule] - first]
        flat = pairs
    return gather(flat, sizes[used], places)[start - skipped:stop - skipped]


def write_tokens(documents: DataFrame, tokenizer_path: str, folder: str, doc_id: str = "doc_id", text: str = "text", end_id: int = 2,
                 shard_bytes: int = 8 << 20) -> None:
    """Write the token ids of all documents to ``folder``, which must not exist, in ascending order of ``doc_id``.

    ``end_id`` follows the ids of every text, so null and empty texts have one. Null
    document ids come first; repeated rows are written each time. A shard holds about
    ``shard_bytes`` of text, or one longer text. No documents give a table without rows.
    """
    spark = documents.sparkSession
    ship_library(spark)
    shared = spark.sparkContext.broadcast(tokenizer_file(tokenizer_path))
    ordered = (documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
               .repartitionByRange(tasks(spark), "doc_id").sortWithinPartitions("doc_id")
               .select("doc_id", "text", F.spark_partition_id().alias("part")))

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_words = drops_blanks(shared.value)
        words, encode, before = WordIds(shared.value) if by_words else None, load_tokenizer(shared.value)[0], 0
        for batch in in_slices(batches, "text", shard_bytes):
            if by_words:
                ids, sizes = encode_texts(batch.column("text"), words, end_id)
            else:
                lists = [np.array([*encode(t or ""), end_id], np.int32) for t in batch.column("text").to_pylist()]
                ids, sizes = np.concatenate(lists), np.array([len(x) for x in lists])
            first, left, right, symbols = compress(ids, end_id)
            parts = [left, right, expansions(first, left, right), symbols]
            row = [batch.column("part")[0].as_py(), before, len(ids), batch.column("doc_id").to_pylist(), sizes.tolist(), first, *(p.tobytes() for p in parts)]
            yield pa.RecordBatch.from_pylist([dict(zip(names, row))], schema=schema)
            before += len(ids)

    names = [c.split()[0] for c in SHARD.split(", ")]
    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32(), *[pa.binary()] * 4]
    schema = pa.schema(list(zip(names, kinds)))
    ordered.mapInArrow(shards, SHARD).write.parquet(folder)


def read_tokens(spark: SparkSession, folder: str, keep_ids: bool = True) -> DataFrame:
    """``doc_id``, ``start`` (the ids of all documents before it), ``n_tokens``, ``ids_crc32`` and ``ids`` of each document.

    ``ids`` holds little-endian unsigned 32-bit numbers, or null without ``keep_ids``;
    ``ids_crc32`` is their checksum either way.
    """
    ship_library(spark)
    table = spark.read.schema(SHARD).parquet(folder)
    starts, total = [], 0
    for row in table.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect():  # one row per written partition
        starts.append((row["part"], total))
        total += row["n"]
    placed = table.join(F.broadcast(spark.createDataFrame(starts, "part int, part_start long")), "part")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                shard = batch.slice(i, 1).to_pylist()[0]
                ids, sizes = memoryview(decode(shard).astype("<u4").tobytes()), np.array(shard["doc_tokens"], np.int64)
                ends = np.cumsum(sizes)
                own = [ids[4 * a:4 * b] for a, b in zip((ends - sizes).tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays([
                    pa.array(shard["doc_ids"], pa.int64()), pa.array(ends - sizes + shard["part_start"] + shard["tokens_before"]), pa.array(sizes),
                    pa.array([zlib.crc32(x) for x in own], pa.int64()), pa.array([bytes(x) if keep_ids else None for x in own], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32", "ids"])

    return placed.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary")
