"""Scan every version of every file for secrets, each content once.

A version's content is named by its SHA-256.  A ledger (a Parquet table that
only grows) says which contents were scanned under which rule versions, and
what was found; a run scans only pairs of content and rule version that the
ledger lacks, however many paths or versions hold that content, and joins the
findings back to all of them.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourlens.llm.tables import documents
from hourlens.session import work_dir


class Rule(NamedTuple):
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters.

    ``hint`` is a cheap pattern that every text with a finding matches.  Raise
    ``version`` whenever a rule changes, so that old contents are scanned again.
    """

    kind: str
    version: int
    pattern: str
    group: int
    least: int
    hint: str


RULES = (
    Rule("assign", 1, r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*"
                      r"[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6,
         r"(?i)(?:passw|secret|token|api_?key)"),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 20, r"AKIA[A-Z0-9]{16}"),
    Rule("hex", 1, r"[0-9a-f]{24,}", 0, 24, r"[0-9a-f]{24}"),
)
LEDGER = "blob string, rules array<string>, findings array<struct<rule:string,kind:string,begin:int,end:int>>"


def _name(rule: Rule) -> str:
    return f"{rule.kind}-{rule.version}"


def _pieces(text: Column, rule: Rule) -> Column:
    """Lengths of the rule's matches in ``text``, of the gap before each and of the checked group.

    NULL if there is certainly no finding.
    """
    lengths = lambda strings: F.transform(strings, F.length)
    return F.when(text.rlike(rule.hint), F.arrays_zip(
        lengths(F.split(text, rule.pattern, -1)).alias("gap"),
        lengths(F.regexp_extract_all(text, F.lit(rule.pattern), 0)).alias("match"),
        lengths(F.regexp_extract_all(text, F.lit(rule.pattern), rule.group)).alias("value")))


def scanned(blobs: DataFrame, rules=RULES) -> DataFrame:
    """``blob, rules, findings`` for every row of ``blobs`` (``blob, text, rules``, one row per blob).

    Findings are spans in code points, end exclusive.  Gaps and matches alternate,
    so a running sum of their lengths gives each match its place.
    """
    found = F.array(*(F.struct(F.lit(_name(r)).alias("rule"), F.lit(r.kind).alias("kind"), F.lit(r.least).alias("least"),
                               F.when(F.array_contains("rules", _name(r)), _pieces(F.col("text"), r)).alias("pieces"))
                      for r in rules))
    each = (blobs.select("blob", "rules", F.explode_outer(F.filter(found, lambda f: f["pieces"].isNotNull())).alias("f"))
            .select("blob", "rules", "f.rule", "f.kind", "f.least", F.posexplode_outer("f.pieces").alias("no", "piece")))
    before = Window.partitionBy("blob", "rule").orderBy("no")
    end = F.sum(F.col("piece.gap") + F.coalesce("piece.match", F.lit(0))).over(before).cast("int")
    span = F.struct("rule", "kind", (F.col("end") - F.col("piece.match")).alias("begin"), "end")
    return (each.withColumn("end", end).groupBy("blob")
            .agg(F.first("rules").alias("rules"),
                 F.collect_list(F.when(F.col("piece.value") >= F.col("least"), span)).alias("findings")))


def _blob(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """The ledger at ``ledger``; a new one is created empty."""
    (spark.range(0).select(*(F.lit(None).cast(kind).alias(name) for name, kind in (
        part.split(" ", 1) for part in LEDGER.split(", ")))).write.mode("append").parquet(ledger))
    return spark.read.schema(LEDGER).parquet(ledger)


def scan_unseen(versions: DataFrame, ledger: str, rules=RULES) -> None:
    """Scan what the ledger at ``ledger`` lacks of the contents of ``versions``, and add it.

    ``versions`` has a column ``text``; NULL counts as empty.  A run that breaks
    off adds nothing, and a repeated run scans nothing.
    """
    spark = versions.sparkSession
    wanted = F.array(*(F.lit(_name(r)) for r in rules))
    done = (read_ledger(spark, ledger).select("blob", F.explode("rules").alias("rule"))
            .groupBy("blob").agg(F.collect_set("rule").alias("done")))
    text = F.coalesce("text", F.lit(""))
    missing = F.array_except(wanted, F.coalesce("done", F.array().cast("array<string>")))
    unseen = (versions.select(_blob(F.col("text")).alias("blob"), text.alias("text"))
              .join(done, "blob", "left")
              .select("blob", "text", missing.alias("rules")).where(F.size("rules") > 0)
              .dropDuplicates(["blob"]))
    scanned(unseen, rules).write.mode("append").parquet(ledger)


def blob_findings(spark: SparkSession, ledger: str, rules=RULES) -> DataFrame:
    """``blob, findings`` of every content with a finding under ``rules``, by start and kind."""
    names, kinds = [_name(r) for r in rules], F.array(*(F.lit(r.kind) for r in rules))
    key = F.struct("f.begin", F.array_position(kinds, F.col("f.kind")).alias("order"),
                   "f.end", "f.kind")
    return (read_ledger(spark, ledger).select("blob", F.explode("findings").alias("f"))
            .where(F.col("f.rule").isin(names))
            .groupBy("blob").agg(F.array_sort(F.collect_set(key)).alias("findings")))


def secrets_by_path(versions: DataFrame, ledger: str, rules=RULES) -> DataFrame:
    """Every row of ``versions`` with its content's name and findings.

    Adds ``blob`` and ``findings`` (empty where nothing was found) to the other
    columns, less ``text``; columns that have these names already are replaced.
    Repeated rows stay.
    """
    scan_unseen(versions, ledger, rules)
    found = blob_findings(versions.sparkSession, ledger, rules)
    none = F.array().cast(found.schema["findings"].dataType)
    rest = [c for c in versions.columns if c not in ("text", "blob", "findings")]
    return (versions.select(*rest, _blob(F.col("text")).alias("blob"))
            .join(found, "blob", "left")
            .select(*rest, "blob", F.coalesce("findings", none).alias("findings")))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of the corpus: how many secrets of each kind, and where.

    Spans are written ``kind:start:end`` in code points, by start and kind;
    ``base_sha256`` is the digest of that list.
    """
    docs = documents(spark, tables_dir).select("doc_id", "text")
    found = secrets_by_path(docs, work_dir(spark, "secret-ledger"))
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")
    spans = F.array_join(F.transform("findings", lambda f: F.concat_ws(
        ":", f["kind"], f["begin"].cast("string"), f["end"].cast("string"))), ",")
    return found.select("doc_id", *(count(r.kind).alias(f"n_{r.kind}") for r in RULES),
                        F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))
