"""Find credentials in texts, scanning every distinct text once per rule version.

A text is addressed by its SHA-256. A ledger folder remembers which addresses were scanned
under which rule version and what was found, so a later run reads only texts it has not seen;
findings are joined back to every document, path or version that holds the text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.tables import Phases, text_or_empty
from tabprep.sources.tables import read_table

RULE_VERSION = 1
# Kind, pattern, the group whose length counts, its least length, and lower-case words of which
# a text must hold one for the pattern to match at all.
RULES = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                          r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII), 2, 6,
     ("passw", "secret", "token", "api")),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20, ("akia",)),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24, ()),
    ("private_key", re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[^-]*-----END [A-Z ]*"
                               r"PRIVATE KEY-----)?"), 0, 1, ("private key",)),
    ("web_token", re.compile(r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"), 0, 1,
     ("eyj",)),
    ("host_token", re.compile(r"gh[pousr]_[A-Za-z0-9]{36,}"), 0, 1, ("gh",)),
]
KINDS = [rule[0] for rule in RULES]
BASE_KINDS = ["assign", "access", "hex"]
FINDINGS = "array<struct<start:int,kind:int,end:int>>"


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` in code points, ``end`` exclusive, sorted."""
    low, found = text.lower(), []
    for kind, (_, pattern, group, least, needs) in enumerate(RULES):
        if not needs or any(word in low for word in needs):
            found += [(m.start(), kind, m.end()) for m in pattern.finditer(text)
                      if m.end(group) - m.start(group) >= least]
    return sorted(found)


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        found = [[dict(zip(("start", "kind", "end"), f)) for f in find_secrets(text.as_py())]
                 for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("blob"), pa.array(found, kind)],
                                         names=["blob", "findings"])


def _rule_folder(ledger: str) -> str:
    return os.path.join(ledger, f"rule_version={RULE_VERSION}")


def _read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """Scanned addresses with their findings; before the first run an empty ledger is made."""
    schema = f"blob binary, findings {FINDINGS}"
    spark.createDataFrame([], schema).write.mode("ignore").parquet(_rule_folder(ledger))
    return spark.read.schema(schema).parquet(_rule_folder(ledger))


def _address(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _scan_unseen(versions: DataFrame, ledger: str, key: str) -> tuple[DataFrame, DataFrame]:
    """Scan the texts that ``ledger`` does not know.

    Returns the address of every row by ``key``, and the findings of every address with some.
    """
    spark = versions.sparkSession
    texts = versions.select(key, text_or_empty()).withColumn("blob", _address(F.col("text")))
    blobs = Phases(spark, "secret_scan").keep(texts.select(key, "blob"), "blobs")
    unseen = blobs.groupBy("blob").agg(F.min(key).alias("picked")).join(
        _read_ledger(spark, ledger).select("blob"), "blob", "left_anti").withColumnRenamed(
        "blob", "unseen")
    # Keys may be null or repeat with other texts, so the address is compared as well.
    fresh = texts.join(unseen, F.col(key).eqNullSafe(F.col("picked"))
                       & (F.col("blob") == F.col("unseen")))
    fresh.select("blob", "text").mapInArrow(
        _scan_batches, f"blob binary, findings {FINDINGS}").dropDuplicates(["blob"]).write.mode(
        "append").parquet(_rule_folder(ledger))
    return blobs, _read_ledger(spark, ledger).where(F.size("findings") > 0).select(
        "blob", "findings")


def scan_versions(versions: DataFrame, ledger: str, key: str = "doc_id") -> DataFrame:
    """``versions`` by ``key`` with the ``findings`` in each text.

    ``ledger`` is a folder on shared storage; texts it knows under the current rules are not
    scanned again, new ones are scanned once, however many keys hold them, and added. Null
    texts count as empty. Of each new text one key is picked before any text is moved, so a
    text that many keys repeat does not gather in one task.
    """
    blobs, known = _scan_unseen(versions, ledger, key)
    return blobs.join(known, "blob", "left").select(key, F.coalesce(
        "findings", F.array().cast(FINDINGS)).alias("findings"))


def _spans(findings: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(findings), lambda f: F.concat_ws(
        ":", F.get(names, f["kind"]), f["start"], f["end"])), ",")


def _masked(text: Column, findings: Column) -> Column:
    """The text with each found span, or run of overlapping spans, replaced by ``[SECRET]``."""
    done = F.aggregate(
        F.array_sort(findings), F.struct(F.lit("").alias("out"), F.lit(0).alias("at")),
        lambda a, f: F.struct(
            F.when(f["end"] <= a["at"], a["out"])
            .when(f["start"] < a["at"], a["out"])
            .otherwise(F.concat(a["out"], F.substring(text, a["at"] + 1, f["start"] - a["at"]),
                                F.lit("[SECRET]"))).alias("out"),
            F.greatest(a["at"], f["end"]).alias("at")))
    return F.when(F.size(findings) == 0, text).otherwise(F.concat(
        done["out"], F.substring(text, done["at"] + 1, F.char_length(text))))


def mask_secrets(docs: DataFrame, ledger: str) -> DataFrame:
    """``docs`` with every secret in its texts replaced by ``[SECRET]``; no row is dropped.

    Findings belong to a text, not to its ``doc_id``, which may be null or repeat.
    """
    _, found = _scan_unseen(docs, ledger, "doc_id")
    masked = docs.select(F.struct(*docs.columns).alias("doc")).join(
        found, _address(F.col("doc.text")) == F.col("blob"), "left")
    text = F.when(F.col("findings").isNull(), F.col("doc.text")).otherwise(
        _masked(F.col("doc.text"), F.col("findings")))
    return masked.select(*[text.alias(c) if c == "text" else F.col("doc").getField(c).alias(c)
                           for c in docs.columns])


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of credentials in every document, scanned into a new ledger."""
    ledger = Phases(spark, "secret_ledger").folder
    found = scan_versions(read_table(spark, folder, "documents"), ledger)
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == KINDS.index(kind))
                                ).cast("long").alias(f"n_{kind}")
    base = F.filter("findings", lambda f: f["kind"] < len(BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS),
                        F.sha2(_spans(base), 256).alias("base_sha256"),
                        _spans(F.col("findings")).alias("spans"))
