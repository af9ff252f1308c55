"""Secret scans with a ledger of what was already scanned.

Every version of a file is addressed by its content, so equal versions are one
blob. A run scans only pairs of a blob and a rule version that the ledger does
not hold, then joins the findings back to every path.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipewright.llm.common import written


@dataclass(frozen=True)
class Rule:
    """A pattern for Java's regular expressions; ``value`` is the group whose length must reach ``least``."""
    kind: str
    version: int
    pattern: str
    value: int = 0
    least: int = 1


# Credentials assigned to a name, cloud access keys, and long hexadecimal strings, in order of rank.
RULES = (
    Rule("assign", 1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
)


def spans_of(text: Column, rule: Rule) -> Column:
    """Leftmost non-overlapping matches of a rule as an array of (start, end) in code points.

    The text between matches comes from ``split``, the matches from
    ``regexp_extract_all``; their lengths add up to the positions.
    """
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
                         F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("size"),
                         F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.value)), F.length).alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:int>>").alias("spans"))

    def step(done: Column, piece: Column) -> Column:
        begin = done["at"] + piece["gap"]
        end = begin + F.coalesce(piece["size"], F.lit(0))
        span = F.struct(begin.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(piece["size"].isNull(), done["spans"]).otherwise(
            F.concat(done["spans"], F.array(span))).alias("spans"))

    spans = F.filter(F.aggregate(found, start, step)["spans"], lambda s: s["value"] >= rule.least)
    spans = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
    return F.when(text.rlike(rule.pattern), spans).otherwise(F.array().cast("array<struct<start:int,end:int>>"))


def scan_versions(versions: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES,
                  ledger: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Findings of every version, and the ledger that the next run takes.

    The first result is ``versions`` with ``blob`` (SHA-256 of the text) and
    ``findings``, an array of (start, rank, kind, end) by start and then by the
    rule's place in ``rules``. The ledger has one row per blob, rule and
    rule version with its spans; give it back as ``ledger`` and only new texts
    and new rules are scanned. Null texts count as empty; equal texts are
    scanned once; rows stay as they are, and columns named ``blob`` or
    ``findings`` are replaced.
    """
    addressed = versions.withColumn("blob", F.sha2(F.coalesce(F.col(text), F.lit("")), 256))
    blobs = addressed.groupBy("blob").agg(F.max(text).alias("text")).where(F.length("text") > 0)
    if ledger is None:
        todo = blobs.withColumn("known", F.array().cast("array<string>"))
    else:
        todo = blobs.join(ledger.groupBy("blob").agg(F.collect_set(F.concat_ws(":", "kind", "version")).alias("known")),
                          "blob", "left").withColumn("known", F.coalesce("known", F.array().cast("array<string>")))
    scans = F.filter(F.array(*[
        F.when(~F.array_contains("known", f"{r.kind}:{r.version}"),
               F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"), spans_of(F.col("text"), r).alias("spans")))
        for r in rules]), lambda s: s.isNotNull())
    fresh = written(todo.select("blob", F.explode(scans).alias("s")).select("blob", "s.*"), "scans")
    known = fresh if ledger is None else ledger.select("blob", "kind", "version", "spans").unionByName(fresh)
    rank = F.coalesce(*[F.when((F.col("kind") == r.kind) & (F.col("version") == r.version), F.lit(i)) for i, r in enumerate(rules)])
    findings = (known.where(F.size("spans") > 0).withColumn("rank", rank).where(F.col("rank").isNotNull())
                .select("blob", F.explode("spans").alias("s"), "rank", "kind")
                .groupBy("blob").agg(F.array_sort(F.collect_list(F.struct("s.start", "rank", "kind", "s.end"))).alias("findings")))
    joined = addressed.drop("findings").join(findings, "blob", "left")
    empty = F.array().cast(findings.schema["findings"].dataType)
    return joined.withColumn("findings", F.coalesce("findings", empty)), known


def redact(text: Column, findings: Column, mark: str = "[REDACTED]") -> Column:
    """``text`` with every found span replaced by ``mark``; overlapping spans make one mark."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, s: Column) -> Column:
        kept = F.substring(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= done["at"], F.concat(done["out"], kept, F.lit(mark))).otherwise(done["out"]).alias("out"))

    return F.when(F.size(findings) == 0, text).otherwise(F.aggregate(
        findings, start, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))))
