"""Secret scans over every historical version of a file, with a ledger of scanned contents.

Each version is addressed by the SHA-256 of its text.  The ledger has one row for
each scan of a content: the rules it was scanned with (name@revision) and what
they found.  A scan takes up only the contents and rules that the ledger lacks,
each content once however many paths and versions hold it, and findings are
joined back to all of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEDGER = "blob binary, rules array<string>, findings array<struct<rule:string,start:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """hints: a text without any of them (compared in lower case) has no match.

    least: characters that the match, or its group 2 if it has one, must have.
    Raise revision with every change, so that known contents are scanned again.
    """

    name: str
    pattern: str
    hints: tuple[str, ...] = ()
    least: int = 1
    revision: int = 1

    @property
    def label(self) -> str:
        return f"{self.name}@{self.revision}"


ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: What stands between the lines of a key: white space, quotes and commas, also as written in code or JSON.
_BETWEEN = r"""(?:[\s"'`,>]|\\[nrt\\]|\+(?=\s))*+"""
#: A BEGIN line, header lines, long runs of Base64, a last short one before the padding or the END line, and that line.
#: Without a long run it is a mention, no key.
PRIVATE_KEY = (
    rf"-----BEGIN [A-Z ]{{0,40}}PRIVATE KEY-----{_BETWEEN}"
    rf"(?:(?:Proc-Type|DEK-Info|Version|Comment):[^\n\\]*+{_BETWEEN})*+[A-Za-z0-9+/=]{{16,}}+(?:{_BETWEEN}[A-Za-z0-9+/=]{{16,}}+)*+"
    rf"(?:{_BETWEEN}[A-Za-z0-9+/]{{1,15}}+(?:==?|(?={_BETWEEN}-----END )))?+"
    rf"(?:{_BETWEEN}-----END [A-Z ]{{0,40}}PRIVATE KEY-----)?+"
)
#: From the start of a run of token characters only, so that no run is read again from each place in it.
WEB_TOKEN = r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+"
RULES = (
    Rule("assign", ASSIGNED, ("password", "passwd", "secret", "token", "apikey", "api_key"), 6),
    Rule("access", r"AKIA[A-Z0-9]+", ("akia",), 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", PRIVATE_KEY, ("private key",), revision=3),
    Rule("web_token", WEB_TOKEN, ("eyj",), revision=2),
    Rule("host_token", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,})", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "xox")),
)


def find(text: str, rules: tuple[Rule, ...] = RULES) -> list[tuple[str, int, int]]:
    """(rule, start, end) of the non-overlapping matches of each rule, by start, then rule as listed."""
    lower, found = text.lower(), []
    for place, rule in enumerate(rules):
        if rule.hints and not any(hint in lower for hint in rule.hints):
            continue
        pattern = re.compile(rule.pattern, re.ASCII)
        group = 2 if pattern.groups >= 2 else 0
        for m in pattern.finditer(text):
            if len(m[group]) >= rule.least:
                found.append((m.start(), place, rule.name, m.end()))
    return [(name, start, end) for start, _, name, end in sorted(found)]


def blob(text: Column) -> Column:
    """Content address of a text; a null text is the empty one."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def scan_unseen(
    versions: DataFrame, ledger: DataFrame | None = None, text: str = "text", rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """New ledger rows: contents of versions scanned with the rules that the ledger lacks for them.

    Append them to the ledger.  An empty table, or one that is known already, gives none.
    """
    contents = versions.select(blob(F.col(text)).alias("blob"), F.coalesce(F.col(text), F.lit("")).alias("text")).distinct()
    wanted = F.array(*[F.lit(rule.label) for rule in rules])
    if ledger is None:
        contents = contents.withColumn("rules", wanted)
    else:
        seen = ledger.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
        missing = F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>")))
        contents = contents.join(seen, "blob", "left").select("blob", "text", missing.alias("rules")).where(F.size("rules") > 0)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text_, labels in zip(batch.column(1), batch.column(2), strict=True):
                due = tuple(rule for rule in rules if rule.label in labels.as_py())
                found.append([{"rule": r, "start": s, "end": e} for r, s, e in find(text_.as_py(), due)])
            kind = pa.list_(pa.struct([("rule", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(found, kind)], ["blob", "rules", "findings"])

    return contents.select("blob", "text", "rules").mapInArrow(scan, LEDGER)


def bring_up_to_date(versions: DataFrame, path: str, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The ledger stored under path after the scans that it lacked for versions were appended.

    path may be new.  An interrupted run appends nothing, and what two runs scan at the
    same time is stored twice but counts once.
    """
    spark = versions.sparkSession
    try:
        ledger = spark.read.schema(LEDGER).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        ledger = None
    scan_unseen(versions, ledger, text, rules).write.mode("append").parquet(path)
    return spark.read.schema(LEDGER).parquet(path)


def join_findings(
    versions: DataFrame, ledger: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES, to: str = "findings"
) -> DataFrame:
    """versions with an array of findings (rule, start, end in characters), by start, then rule as listed.

    Only scans by the given revisions of the rules count.  A column of versions
    with the name of the new one is replaced.
    """
    place = {rule.label: i for i, rule in enumerate(rules)}
    current = F.array(*[F.lit(label) for label in place])
    order = F.create_map(*[F.lit(x) for i, rule in enumerate(rules) for x in (rule.name, i)])
    # A scan counts for the rules it ran; each content and rule revision was scanned once.
    ran = F.transform(F.array_intersect("rules", current), lambda label: F.substring_index(label, "@", 1))
    found = (
        ledger.where(F.size("findings") > 0)
        .select("blob", F.explode(F.filter("findings", lambda f: F.array_contains(ran, f["rule"]))).alias("f"))
        .groupBy("blob")
        .agg(F.array_sort(F.collect_set(F.struct(F.col("f.start"), F.element_at(order, F.col("f.rule")), F.col("f.rule"), F.col("f.end")))).alias("__found"))
        .withColumnRenamed("blob", "__blob")
    )
    ordered = F.transform("__found", lambda f: F.struct(f["rule"].alias("rule"), f["start"].alias("start"), f["end"].alias("end")))
    empty = F.array().cast("array<struct<rule:string,start:int,end:int>>")
    kept = [F.col(f"`{c}`") for c in versions.columns if c != to]
    addressed = versions.withColumn("__blob", blob(F.col(text)))
    return addressed.join(found, "__blob", "left").select(*kept, F.coalesce(ordered, empty).alias(to))


def redact(text: Column, findings: Column, mark: str = "[secret]") -> Column:
    """The text with its findings replaced by a mark; overlapping ones become one mark."""
    state = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    cut = F.aggregate(
        findings,
        state,
        lambda s, f: F.struct(
            F.when(f["start"] >= s["at"], F.concat(s["done"], F.substring(text, s["at"] + 1, f["start"] - s["at"]), F.lit(mark)))
            .otherwise(s["done"]).alias("done"),
            F.greatest(s["at"], f["end"]).alias("at"),
        ),
        lambda s: F.concat(s["done"], F.substring(text, s["at"] + 1, F.char_length(text))),
    )
    return F.when(F.size(findings) > 0, cut).otherwise(text)
