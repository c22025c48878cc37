"""Secret scanning over an append-only ledger of text blobs.

Every version of a text is addressed by the SHA-256 of its content.  The ledger
holds one row per blob and rule version that has been scanned, whether or not
anything was found, so a later run scans only blobs it has not seen, or all of
them once after the rules change.  Findings are then joined back to every path
that holds the blob.

Copies cost nothing extra: blobs are made distinct within each task before they
are shuffled, and the join back to the paths carries hashes and spans, not text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RULE_VERSION = "3"

# A private key from its BEGIN line to its END line.  If the END line is missing, the
# header fields and base64 lines that follow belong to the key; line breaks may be escaped.
PRIVATE_KEY = re.compile(
    r"""
    -----BEGIN\x20[A-Z0-9\x20]{0,40}PRIVATE\x20KEY(?:\x20BLOCK)?-----
    (?:
        (?:(?!-----BEGIN\x20)[\s\S])*?-----END\x20[A-Z0-9\x20]{0,40}PRIVATE\x20KEY(?:\x20BLOCK)?-----
    |
        (?:(?:\s|\\[nrt])++[A-Za-z-]+:\x20(?:(?!\\[nr])[^\r\n])*+)*+
        (?:
            (?:(?:\s|\\[nrt]|[>"'])++[A-Za-z0-9+/=]{16,}+)++
            (?:(?:\r?\n|\\n)[\x20\t]*+[A-Za-z0-9+/=]++(?=\s*?(?:[\r\n"'\\]|\Z)))?
        )?
    )
    """,
    re.VERBOSE,
)

# (kind, pattern, group whose length counts, least length), in the order in
# which kinds with the same start are listed.
RULES = (
    (
        "assign",
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        2,
        6,
    ),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
    ("private_key", PRIVATE_KEY, 0, 1),
)

SPANS = "array<struct<kind:string,start:int,end:int>>"
LEDGER_SCHEMA = f"blob binary, rule_version string, spans {SPANS}"


def find_spans(text: str) -> list[dict]:
    """Spans of every rule in ``text`` in code points, by start and then by rule order."""
    found = []
    for order, (kind, pattern, group, least) in enumerate(RULES):
        for match in pattern.finditer(text):
            if match.end(group) - match.start(group) >= least:
                found.append((match.start(), order, match.end(), kind))
    found.sort()
    return [{"kind": kind, "start": start, "end": end} for start, _, end, kind in found]


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        found = [find_spans(text.as_py()) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("blob"), pa.array([RULE_VERSION] * len(found), pa.string()), pa.array(found, spans)],
            names=["blob", "rule_version", "spans"],
        )


def blob_id(text: Column) -> Column:
    """The content address of a text; null counts as the empty text."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def scan_blobs(versions: DataFrame, ledger: str, text: str = "text") -> DataFrame:
    """Scan the blobs of ``versions`` that ``ledger`` lacks; return ``blob`` and ``spans`` of all with findings.

    The new ledger rows are appended in one commit.  Two runs that overlap may both
    scan a blob, which is why its rows are made distinct when they are read.
    """
    spark = versions.sparkSession
    blobs = versions.select(blob_id(F.col(text)).alias("blob"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    spark.createDataFrame([], LEDGER_SCHEMA).write.mode("append").parquet(ledger)
    seen = read_ledger(spark, ledger).select("blob")
    unseen = blobs.dropDuplicates(["blob"]).join(seen, "blob", "left_anti")
    unseen.mapInArrow(_scan_batches, LEDGER_SCHEMA).write.mode("append").parquet(ledger)
    return read_ledger(spark, ledger).filter(F.size("spans") > 0).dropDuplicates(["blob"]).select("blob", "spans")


def scan_versions(versions: DataFrame, ledger: str, path: str = "path", text: str = "text") -> DataFrame:
    """Bring ``ledger`` up to date with ``versions`` and return the findings of every row.

    ``versions`` has one row per historical version of a path.  Returns ``path``,
    ``blob`` and ``spans``, one row per input row: repeated rows are kept, a null
    path stays null, and null or empty texts have no spans.  An empty table gives
    an empty result, and other columns are ignored, whatever their names.
    """
    findings = scan_blobs(versions, ledger, text)
    paths = versions.select(F.col(path).alias("path"), blob_id(F.col(text)).alias("blob"))
    nothing = F.array().cast(SPANS)
    return paths.join(findings, "blob", "left").select("path", "blob", F.coalesce("spans", nothing).alias("spans"))


def mask_secrets(docs: DataFrame, ledger: str) -> DataFrame:
    """``docs`` with all its columns and rows, with each secret in ``text`` replaced by a mark."""
    findings = scan_blobs(docs, ledger).select(F.col("blob").alias("_blob"), F.col("spans").alias("_spans"))
    joined = docs.join(findings, blob_id(F.col("text")) == F.col("_blob"), "left")
    masked = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(mask_spans(F.col("text"), F.col("_spans")))
    return joined.select([masked.alias(name) if name == "text" else F.col(f"`{name}`") for name in docs.columns])


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """Ledger rows of the current rule version."""
    stored = spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
    return stored.filter(F.col("rule_version") == RULE_VERSION)


def mask_spans(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with each stretch covered by ``spans`` (sorted by start) replaced by ``mark``."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        fresh = span["start"] >= state["at"]
        return F.struct(
            F.when(fresh, F.concat(state["done"], gap, F.lit(mark))).otherwise(state["done"]).alias("done"),
            F.greatest(state["at"], span["end"]).alias("at"),
        )

    def finish(state: Column) -> Column:
        return F.concat(state["done"], F.substring(text, state["at"] + 1, F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, finish)).otherwise(text)
