"""Incremental credential scanning using only built-in Spark functions.

Each version of a text is a *blob*, content-addressed by its SHA-256. A ledger records which rule
versions have been applied to each blob, along with the findings. A run scans only the (blob, rule)
pairs missing from the ledger: new content against all rules, and existing content against new or
modified rules. The ledger and the result store only the offsets of secrets, never their values.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.errors import ConfigurationError
from orderloom.filesystem import Location
from orderloom.llm.corpus import (
    ROW_KEY,
    document_operator,
    join_on_row_key,
    with_row_key,
)
from orderloom.llm.expressions import located_matches, text_or_empty
from orderloom.plans.joins import join_lookup
from orderloom.plans.scratch import ScratchTable, materialize
from orderloom.sinks.batches import AppendTable


@dataclass(frozen=True)
class SecretRule:
    """A regex whose matches are secrets if capture ``group`` is at least ``min_chars`` long."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 0

    @property
    def version(self) -> str:
        """An identifier that changes whenever any field of the rule changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


# Assignments to sensitive names, cloud access key ids and long hex keys, followed by the published
# formats of private keys, JWTs, passwords in URLs and service-specific tokens.
RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
    SecretRule(
        "private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"
    ),
    SecretRule(
        "web_token",
        r"eyJ[A-Za-z0-9_-]{10,500}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}",
    ),
    SecretRule("url_password", r"://[A-Za-z0-9_.%+-]{1,64}:[^\x00-\x20/@]{4,128}@"),
    SecretRule(
        "service_token", r"(?:gh[pousr]_|xox[abprs]-|sk_live_|AIza)[A-Za-z0-9_-]{24,}"
    ),
)


def secret_ledger_table(spark: SparkSession, path: Location) -> AppendTable:
    """Return the scan ledger, which holds the applied rules and findings per blob and run."""
    findings_ddl = "findings array<struct<rule: string, start: int, end: int>>"
    return AppendTable(
        spark, str(path), f"blob string, rules array<string>, {findings_ddl}"
    )


@document_operator
def scan_secrets(
    docs: DataFrame, ledger: AppendTable, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Replace each row's text with ``blob`` and ``secrets``, and append new scans to the ledger.

    Each row is one version of a text. Other columns, such as path or revision, pass through, so a
    finding is reported for every location that has held the content. ``secrets`` lists the
    ``kind``, ``start`` and exclusive ``end`` of each full match in code points, sorted by start and
    then by rule order. Matches of the same rule never overlap; matches of different rules may.

    Null text is treated as the empty blob. Ids do not affect results and may be null or duplicated.
    """
    if not rules:
        raise ConfigurationError("a scan needs at least one rule")
    hashed_docs = with_row_key(docs).withColumn("blob", F.sha2(text_or_empty(), 256))
    doc_versions = materialize(hashed_docs.drop("text"))

    pending = ScratchTable(_find_pending_scans(doc_versions, ledger.read(), rules))
    if pending.n_rows:
        blobs = join_on_row_key(docs.select("doc_id", "text"), pending.rows, "inner")
        findings = F.concat(*map(_apply_rule, rules)).alias("findings")
        ledger.add(blobs.select("blob", "rules", findings).distinct())

    secrets = materialize(_aggregate_secrets_per_blob(ledger.read(), rules))
    with_secrets = join_lookup(doc_versions.drop(ROW_KEY), secrets, "blob", "left")
    return with_secrets.withColumn("secrets", F.coalesce("secrets", F.array()))


def _find_pending_scans(
    doc_versions: DataFrame, scans: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return the blobs to scan, each with its pending ``rules`` and a representative row key."""
    applied = scans.groupBy("blob").agg(
        F.flatten(F.collect_list("rules")).alias("seen")
    )
    pending = F.array_except(
        F.lit([rule.version for rule in rules]), F.coalesce("seen", F.array())
    )
    blobs = doc_versions.groupBy("blob").agg(F.min(ROW_KEY).alias(ROW_KEY))
    blob_rules = blobs.join(applied, "blob", "left").select(
        ROW_KEY, "blob", pending.alias("rules")
    )
    return blob_rules.filter(F.size("rules") > 0)


def _apply_rule(rule: SecretRule) -> Column:
    """Return the rule's findings, or an empty array if it is not in the row's ``rules``."""

    def is_secret(match: Column) -> Column:
        value = F.regexp_extract(match["value"], rule.pattern, rule.group)
        return F.length(value) >= rule.min_chars

    def to_finding(match: Column) -> Column:
        span = (match[name].alias(name) for name in ("start", "end"))
        return F.struct(F.lit(rule.version).alias("rule"), *span)

    findings = F.transform(
        F.filter(located_matches(F.col("text"), rule.pattern), is_secret), to_finding
    )
    return F.when(F.array_contains("rules", rule.version), findings).otherwise(
        F.array()
    )


def _aggregate_secrets_per_blob(
    scans: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Collect each blob's findings for the current rules, ignoring obsolete rule versions."""
    precedence = F.array_position(
        F.lit([rule.version for rule in rules]), F.col("rule")
    )
    kind = F.element_at(F.lit([rule.kind for rule in rules]), precedence.cast("int"))
    secret = F.struct(kind.alias("kind"), "start", "end").alias("secret")
    sorted_findings = F.sort_array(F.collect_set(F.struct("start", precedence, secret)))
    current_findings = scans.select("blob", F.inline("findings")).filter(precedence > 0)
    return current_findings.groupBy("blob").agg(
        sorted_findings["secret"].alias("secrets")
    )
