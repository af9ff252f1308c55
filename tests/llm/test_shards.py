from collections import Counter, defaultdict

from pyspark.sql import functions as F

from pipewright.llm.shards import find_splitters, shard_by_bytes
from tests.llm.rows import ODD_TEXTS, documents


def sized(rows):
    return rows.withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)) + 1)


def test_shards_are_even_and_slots_gapless(spark, sf_dir):
    rows = sized(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    for range_bytes in (64 << 20, 20_000):
        got = shard_by_bytes(rows, 4, "size", "text", "doc_id", range_bytes=range_bytes).collect()
        assert Counter(r.doc_id for r in got) == Counter(r.doc_id for r in rows.collect())
        sums, slots = Counter(), defaultdict(list)
        for r in got:
            sums[r.shard] += r.size
            slots[r.shard].append(r.slot)
        assert set(sums) == {0, 1, 2, 3} and max(sums.values()) - min(sums.values()) <= 0.01 * sum(sums.values()) + 2 * max(r.size for r in got)
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_a_text_with_a_third_of_the_rows_is_parted(spark):
    rows = sized(documents(spark, ["same text"] * 400 + [f"text {i}" for i in range(800)]))
    sums = Counter()
    for r in shard_by_bytes(rows, 16, "size", "text", "doc_id").collect():
        sums[r.shard] += r.size
    assert len(sums) == 16 and max(sums.values()) < 1.2 * min(sums.values())


def test_odd_rows_and_empty_table(spark):
    rows = sized(documents(spark, ODD_TEXTS + [(None, None), (3, "tie"), (3, "tie")])).withColumnRenamed("n_chars", "shard")
    assert shard_by_bytes(rows, 16, "size", "text", "doc_id").count() == len(ODD_TEXTS) + 3
    assert shard_by_bytes(rows.limit(0), 16, "size", "text", "doc_id").collect() == []


def test_splitters_bound_the_wanted_sums(spark):
    sizes = spark.range(5000).select((F.pmod(F.xxhash64("id"), F.lit(1 << 60))).alias("key"), (F.col("id") % 9 + 1).alias("size"))
    rows = [(r.key, r.size) for r in sizes.collect()]
    for target, end in zip((100, 9000, 20_000), find_splitters(sizes, [100, 9000, 20_000], 0)):
        assert abs(sum(s for k, s in rows if k < end) - target) <= 9
