"""Scan every version of every file for secrets, each distinct content only once.

Contents are addressed by their SHA-256. A ledger holds which contents have been
scanned under which version of the rules, with the findings. A run scans only the
pairs that the ledger lacks, and findings are joined back to all paths.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.sources.storage import ensure_checkpoint_dir

FINDING = "struct<start:int,kind:int,end:int>"


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches count if ``group`` has at least ``min_chars`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


#: In the order in which kinds are listed; the first three are the base rules.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("repository_token", r"\bgh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
BASE_KINDS = 3
RULE_VERSION = 1


def scan_versions(versions: DataFrame, ledger: DataFrame | None = None, path_column: str = "doc_id", text_column: str = "text") -> tuple[DataFrame, DataFrame]:
    """Findings by path, and the ledger rows that this run adds.

    ``versions`` has a row for each version of each path. The first result has
    ``path``, ``blob`` and ``findings`` for every row: spans in code points, by
    start, then kind (a place in ``RULES``). ``ledger`` has the columns ``blob``,
    ``rule_version`` and ``findings``, as returned by earlier runs. A null text
    counts as empty. Repeated rows give repeated results.
    """
    ensure_checkpoint_dir(versions.sparkSession)
    text = F.coalesce(versions[text_column], F.lit(""))
    rows = versions.select(versions[path_column].alias("path"), F.sha2(text, 256).alias("blob"), text.alias("text"))
    blobs = rows.groupBy("blob").agg(F.first("text").alias("text"))
    known = None
    if ledger is not None:
        known = ledger.where(F.col("rule_version") == RULE_VERSION).select("blob", "findings").dropDuplicates(["blob"])
        blobs = blobs.join(known, "blob", "left_anti")
    added = blobs.select("blob", F.lit(RULE_VERSION).alias("rule_version"), find_secrets(F.col("text")).alias("findings")).checkpoint()
    scanned = added.select("blob", "findings")
    found = (scanned if known is None else scanned.unionByName(known)).where(F.size("findings") > 0)
    nothing = F.array().cast(f"array<{FINDING}>")
    return rows.select("path", "blob").join(found, "blob", "left").select("path", "blob", F.coalesce("findings", nothing).alias("findings")), added


def find_secrets(text: Column) -> Column:
    """All spans that the rules find in ``text``, sorted by start, then kind."""
    return F.array_sort(F.concat(*[_spans(text, kind, rule) for kind, rule in enumerate(RULES)]))


def _spans(text: Column, kind: int, rule: Rule) -> Column:
    """The leftmost non-overlapping matches of a rule; their places follow from the texts between them."""
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    checked = F.regexp_extract_all(text, pattern, F.lit(rule.group))
    parts = F.arrays_zip(F.split(text, rule.pattern).alias("gap"), matches.alias("match"), checked.alias("checked"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end")))
        valid = F.length(part["checked"]) >= rule.min_chars
        return F.struct(end.alias("at"), F.when(valid, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    empty = F.array().cast(f"array<{FINDING}>")
    spans = F.aggregate(parts, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda state: state["spans"])
    return F.when(text.rlike(rule.pattern), spans).otherwise(empty)


def listed(findings: Column) -> Column:
    """Findings as text: ``kind:start:end``, comma-joined."""
    kinds = F.array(*[F.lit(rule.kind) for rule in RULES])
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", F.get(kinds, f["kind"]), f["start"], f["end"])), ",")
