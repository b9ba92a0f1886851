"""Secret scans with an incremental ledger of text contents.

Every version of a text is named by the SHA-256 of its content. The ledger has
a row per content and scan with the rules that were applied and the spans they
found, each with the version of its rule. A scan looks only at contents and rule versions that the ledger lacks,
once per content however many paths hold it, and findings are joined back to
all paths.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitflow.llm.id_filter import rows_of_ids
from hitflow.llm.spans import match_spans
from hitflow.session import materialize
from hitflow.sinks.tables import table_exists


class Rule(NamedTuple):
    """``head`` and ``value`` are joined; leftmost matches that do not overlap
    count if the value has at least ``least`` characters."""
    kind: str
    head: str
    value: str
    least: int = 1

    @property
    def version(self) -> str:
        return hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:16]


BASE_RULES = (
    Rule("assign", r"(?:(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?)",
         r"[A-Za-z0-9+/_.=-]+", 8),
    Rule("access", "", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", "", r"[0-9a-f]{32,}"),
)
# A key runs to its END line. If that is missing, it runs through header lines,
# lines of base64 and a shorter last line, which may be quoted or indented.
_KEY_TO_END = r"[^-]*+(?:-(?!----)[^-]*+)*+-----+END [A-Z ]*PRIVATE KEY-----"
_KEY_GAP = r"[\s\\\"'>|#*,+-]*+"
_KEY_LINES = (r"(?:\s*+[A-Z][A-Za-z-]*+:\x20[^\n]*+)*+"
              rf"(?:{_KEY_GAP}[A-Za-z0-9+/=]{{16,}}+)*+"
              rf"(?:{_KEY_GAP}[A-Za-z0-9+/=]++(?=[^\S\n]*+(?:[\n\\\"']|\z)))?+")
RULES = BASE_RULES + (
    Rule("private_key", "", rf"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:{_KEY_TO_END}|{_KEY_LINES})"),
    Rule("github", "", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)
SPANS = "array<struct<start:int,end:int,rank:int,kind:string,rule:string>>"


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """All spans of one rule: character positions from 0, end exclusive."""
    pattern = F.lit(rf"{rule.head}({rule.value})")
    long_enough = lambda m: F.length(F.regexp_extract(m["value"], rf"{rule.head}({rule.value})", 1)) >= rule.least
    found = match_spans(text, pattern)
    found = F.filter(found, long_enough) if rule.least > 1 else found
    spans = F.transform(found, lambda m: F.struct(m["start"], m["end"], F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"),
                                                  F.lit(rule.version).alias("rule")))
    return F.when(text.rlike(rule.head + rule.value), spans.cast(SPANS)).otherwise(F.array().cast(SPANS))


def with_content_id(versions: DataFrame) -> DataFrame:
    """Adds ``content_id``, the SHA-256 of ``text`` (null: empty)."""
    return versions.withColumn("content_id", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)))


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None,
                rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """New ledger rows (content_id, rules, spans) for the contents of
    ``versions`` (column text) that ``ledger`` has not seen under all rules.

    Spans are sorted by start, then by the rule's place in ``rules``. Texts
    without findings get a row with no spans.
    """
    versions = with_content_id(versions.select("text"))
    seen = F.array().cast("array<string>")
    if ledger is not None:
        done = ledger.groupBy("content_id").agg(
            F.array_distinct(F.flatten(F.collect_list("rules"))).alias("seen"))
        complete = done.where(F.size(F.array_except(
            F.array(*[F.lit(r.version) for r in rules]), "seen")) == 0)
        fresh = materialize(versions.select("content_id").distinct().join(complete, "content_id", "left_anti"))
        versions = rows_of_ids(versions, "content_id", fresh).join(fresh, "content_id", "left_semi")
    contents = versions.groupBy("content_id").agg(F.first("text").alias("text"))
    if ledger is not None:
        contents = contents.join(done, "content_id", "left")
        seen = F.coalesce("seen", seen)
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast(SPANS)
    found = [F.when(F.array_contains(seen, r.version), none).otherwise(_spans(text, r, i))
             for i, r in enumerate(rules)]
    return contents.select(
        "content_id",
        F.array_except(F.array(*[F.lit(r.version) for r in rules]), seen).alias("rules"),
        F.array_sort(F.concat(*found)).alias("spans"))


def scan_into(versions: DataFrame, folder: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger stored in ``folder`` lacks, add it there, and return
    the whole ledger. An empty or missing folder starts a new one."""
    spark = versions.sparkSession
    known = spark.read.parquet(folder) if table_exists(spark, folder) else None
    scan_unseen(versions, known, rules).write.mode("append").parquet(folder)
    return spark.read.parquet(folder)


def findings(versions: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``versions`` with the column ``spans``: what the ledger knows about their
    content by the present version of each of ``rules``, an empty array where
    nothing was found. Findings of other versions of a rule don't count."""
    present = F.filter("spans", lambda s: s["rule"].isin([r.version for r in rules]))
    known = (ledger.select("content_id", present.alias("spans")).where("size(spans) > 0").groupBy("content_id")
             .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("spans")))
    columns = [c for c in versions.columns if c not in ("content_id", "spans")]
    return (with_content_id(versions).join(materialize(known), "content_id", "left")
            .select(*columns, F.coalesce("spans", F.array().cast(SPANS)).alias("spans")))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with each found span, or run of overlapping spans, replaced."""
    def cut(state: Column, span: Column) -> Column:
        fresh = F.concat(state["out"], F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit(mask))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= state["at"], fresh).otherwise(state["out"]).alias("out"))

    whole = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut,
                        lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
