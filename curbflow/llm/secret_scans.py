"""Incremental secret scanning over all versions of all texts, deduplicated by content.

Texts are identified by their SHA-256, and rules by a hash of their definition. A ledger records which rule versions
have been applied to each blob and where they matched. It stores only offsets, never the secrets. Each run scans only
the missing (blob, rule version) pairs, so new versions, duplicates and rule changes never repeat earlier work.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    collect_set,
    element_at,
    flatten,
    inline,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from curbflow.llm.workspace import workspace
from curbflow.storage import HadoopFileSystem, stored


@dataclass(frozen=True)
class Rule:
    """A detection rule: leftmost, non-overlapping `pattern` matches whose `group` meets the length and entropy minimums.

    The pattern must behave identically in RE2, which prefilters the texts, and in Python's `re` in
    ASCII mode. `min_entropy` is in bits per character.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0
    min_entropy: float = 0.0

    @property
    def version(self) -> str:
        return f"{self.kind}@{hashlib.sha256(json.dumps(vars(self)).encode()).hexdigest()[:16]}"

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            value = match[self.group] or ""
            if len(value) >= self.min_length and _entropy(value) >= self.min_entropy:
                yield match.span()


GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
RULES = (
    *GENERIC_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY( BLOCK)?-----"),
    Rule(
        "web_token", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{16,}"
    ),
    Rule(
        "prefixed",
        r"\b(gh[opsur]_|glpat-|xox[abprs]-|[sr]k_live_)([A-Za-z0-9_-]{20,})",
        2,
        min_entropy=3.0,
    ),
    Rule("url_password", r"://[^\s/:@]+:([^\s/@]{4,})@", 1),
)

_FINDINGS_TYPE = pa.list_(
    pa.struct([("rule", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)
_LEDGER_SCHEMA = pa.schema(
    [
        ("blob", pa.binary()),
        ("rules", pa.list_(pa.string())),
        ("findings", _FINDINGS_TYPE),
    ]
)


def scan_secrets(
    versions: DataFrame,
    ledger_path: str,
    *,
    keys: Sequence[str] = ("doc_id",),
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Incrementally scan the `text` of `versions`, update the ledger at `ledger_path`, and return each row's findings.

    `keys` identify a version, such as a path and a commit. They are returned with the text's `blob` hash and its
    `findings`: structs of `kind`, `start` and exclusive `end` in code points, sorted by start and then by position in
    `rules`. Findings from other rule versions are not reported. The ledger is append-only and its rows are
    self-contained, so a failed run is safe to retry.

    Null text is treated as empty, and texts are not truncated. Duplicate rows and rows with null keys are preserved,
    and empty input returns no rows. Extra columns are ignored.
    """
    spark = versions.sparkSession
    versions = versions.select(
        struct(*keys).alias("keys"), coalesce("text", lit("")).alias("text")
    )
    # Use a join key that differs between copies of a text, so heavily duplicated blobs do not cause skew.
    join_key = xxhash64("keys", "text").alias("ticket")
    version_hashes = stored(versions.select("keys", _blob_hash(), join_key))
    rule_versions = lit([rule.version for rule in rules]).cast("array<string>")

    with workspace(spark) as store:
        completed_scans = (
            read_ledger(spark, ledger_path)
            .groupBy("blob")
            .agg(flatten(collect_set("rules")).alias("seen"))
        )
        pending_scans = store(
            version_hashes.groupBy("blob")
            .agg(F.min("ticket").alias("ticket"))
            .join(completed_scans, "blob", "left")
            .select(
                "ticket",
                coalesce(array_except(rule_versions, "seen"), rule_versions).alias(
                    "rules"
                ),
            )
            .where(size("rules") > 0)
        )
        if not pending_scans.isEmpty():
            pending_texts = (
                versions.select(join_key, "text")
                .join(pending_scans, "ticket")
                .select(_blob_hash(), "rules", "text")
            )
            scans = pending_texts.mapInArrow(
                partial(_scan_batches, rules=rules), from_arrow_schema(_LEDGER_SCHEMA)
            )
            scans.write.mode("append").parquet(ledger_path)

    def build_finding(match: Column) -> Column:
        kind = element_at(
            lit([rule.kind for rule in rules]).cast("array<string>"), match.order
        )
        return struct(
            kind.alias("kind"), match.start.alias("start"), match.end.alias("end")
        )

    findings = (
        read_ledger(spark, ledger_path)
        .select("blob", inline("findings"))
        .withColumn("order", array_position(rule_versions, col("rule")).cast("int"))
        .where(col("order") > 0)
        .groupBy("blob")
        .agg(
            transform(
                sort_array(collect_set(struct("start", "order", "end"))), build_finding
            ).alias("findings")
        )
    )
    report = version_hashes.join(stored(findings), "blob", "left")
    return report.select(
        "keys.*", "blob", coalesce("findings", array()).alias("findings")
    )


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Return one row per scan of a `blob`, with the versions of the `rules` applied and their `findings`."""
    schema = from_arrow_schema(_LEDGER_SCHEMA)
    if not HadoopFileSystem(spark, ledger_path).exists(ledger_path):
        return spark.range(0).select(
            *(lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
    return spark.read.schema(schema).parquet(ledger_path)


def _blob_hash() -> Column:
    return unhex(sha2("text", 256)).alias("blob")


def _scan_batches(
    batches: Iterator[pa.RecordBatch], rules: Sequence[Rule]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"]
        findings = [[] for _ in range(batch.num_rows)]
        pending_rules = batch["rules"].flatten()
        row_indices = pc.list_parent_indices(batch["rules"])
        for rule in rules:
            pending_rows = row_indices.filter(
                pc.equal(pending_rules, rule.version)
            ).to_numpy()
            pending_texts = (
                texts if len(pending_rows) == len(texts) else texts.take(pending_rows)
            )
            for row in pending_rows[
                np.asarray(pc.match_substring_regex(pending_texts, rule.pattern))
            ]:
                text = texts[row].as_buffer().to_pybytes().decode(errors="replace")
                findings[row] += [(rule.version, *span) for span in rule.spans(text)]
        yield batch.drop_columns("text").append_column(
            "findings", pa.array(findings, _FINDINGS_TYPE)
        )


def _entropy(value: str) -> float:
    return sum(
        count / len(value) * math.log2(len(value) / count)
        for count in Counter(value).values()
    )
