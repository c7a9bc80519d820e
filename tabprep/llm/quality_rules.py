"""Text quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores what was measured and one
bit per failed rule, so a new policy, or the effect of leaving one rule out, is worked out
from the bits without reading the texts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.tables import let, text_or_empty
from tabprep.sources.tables import read_table

SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
POSITION_BITS = 28
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

# Rule name and the condition under which a document fails it; a rule's bit is its place here,
# so new rules go to the end.
RULES = [
    ("few_words", "n_words < 50"),
    ("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    ("symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "4 * n_dup_lines > 3 * n_lines"),
    ("word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
]
# Rules that reject a document, per policy version.
POLICIES = {
    "base": ["few_words", "repeated_words"],
    "v1": ["few_words", "repeated_words", "symbols", "repeated_lines", "word_length"],
}


def policy_mask(policy: str) -> int:
    names = [name for name, _ in RULES]
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def _repeated_window_words(words: Column) -> Column:
    """Words that lie in a three-word window found at least twice in the array.

    Windows are sorted as single longs, 36 hash bits above 28 position bits, and neighbours
    with equal hash bits are compared again by a full hash, so few windows need the second look.
    """
    window = lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
    starts = F.when(F.size(words) >= 3, F.sequence(F.lit(0), F.size(words) - 3)).otherwise(
        F.array().cast("array<int>"))
    keys = F.sort_array(F.transform(starts, lambda i: F.shiftleft(
        window(i), POSITION_BITS).bitwiseOR(i.cast("long"))))
    alike = let(keys, lambda k: F.filter(k, lambda key, i: (
        F.shiftright(key.bitwiseXOR(F.coalesce(F.get(k, i + 1), F.bitwise_not(key))), POSITION_BITS) == 0)
        | (F.shiftright(key.bitwiseXOR(F.coalesce(F.get(k, i - 1), F.bitwise_not(key))), POSITION_BITS) == 0)))
    full = let(alike, lambda k: F.array_sort(F.transform(k, lambda key: let(
        key.bitwiseAND((1 << POSITION_BITS) - 1).cast("int"),
        lambda i: F.struct(window(i).alias("window"), i.alias("start"))))))
    repeated = let(full, lambda s: F.filter(s, lambda w, i: (
        F.coalesce(w["window"] == F.get(s, i - 1)["window"], F.lit(False))
        | F.coalesce(w["window"] == F.get(s, i + 1)["window"], F.lit(False)))))
    covered = F.flatten(F.transform(repeated, lambda w: F.array(
        w["start"], w["start"] + 1, w["start"] + 2)))
    return F.size(F.array_distinct(covered))


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with its measures in a struct column ``measures``.

    Words are runs of anything but ASCII white space; lines end at ``\\n`` and count when they
    hold a word. A null or empty text measures zero throughout. Windows are compared by 64-bit
    hashes within one text. Other columns are kept as they are.
    """
    words = F.split(F.btrim(text_or_empty(), F.lit(SPACES)), SPACE_RUN)
    words = F.when(F.btrim(text_or_empty(), F.lit(SPACES)) == "",
                   F.array().cast("array<string>")).otherwise(words)
    lines = F.filter(F.split(text_or_empty(), "\n"),
                     lambda line: F.btrim(line, F.lit(SPACES)) != "")
    of_words = let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_window_words(w).cast("long").alias("n_repeat_words")))
    of_lines = let(lines, lambda n: F.struct(
        F.size(n).cast("long").alias("n_lines"),
        (F.size(n) - F.size(F.array_distinct(n))).cast("long").alias("n_dup_lines")))
    both = let(F.struct(of_words.alias("w"), of_lines.alias("l")), lambda m: F.struct(
        m["w"]["n_words"].alias("n_words"), m["w"]["word_chars"].alias("word_chars"),
        F.regexp_count(text_or_empty(), F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        m["l"]["n_lines"].alias("n_lines"), m["l"]["n_dup_lines"].alias("n_dup_lines"),
        m["w"]["n_repeat_words"].alias("n_repeat_words")))
    return docs.withColumn("measures", both)


def rule_ledger(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, the measures and ``failed_rules`` (a bit per rule).

    Repeated rows stay repeated; an empty table gives an empty ledger.
    """
    measured = measure(docs.select("doc_id", "text")).select("doc_id", "measures.*")
    bits = [F.when(F.expr(fails), F.lit(1 << bit).cast("long")).otherwise(F.lit(0).cast("long"))
            for bit, (_, fails) in enumerate(RULES)]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return measured.withColumn("failed_rules", total)


def passes(policy: str) -> Column:
    """Whether a ledger row passes the policy."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy_mask(policy)).cast("long")) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of the policy: documents that fail it, and those that only it rejects.

    The ledger is first counted per bit pattern, of which there are at most 2 ** rules.
    """
    patterns = ledger.groupBy(
        F.col("failed_rules").bitwiseAND(F.lit(policy_mask(policy)).cast("long")).alias("failed")
    ).agg(F.count("*").alias("documents"))
    names = [name for name, _ in RULES]
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"),
                               F.lit(1 << names.index(rule)).cast("long").alias("bit"))
                      for rule in POLICIES[policy]])
    fails = F.col("failed").bitwiseAND(F.col("r.bit")) != 0
    count = lambda cond: F.coalesce(F.sum(F.when(cond, F.col("documents"))), F.lit(0))
    return (patterns.withColumn("r", F.explode(rules))
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(count(fails).alias("n_failed"),
                 count(F.col("failed") == F.col("r.bit")).alias("n_failed_alone")))


def keep_good(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The documents that pass the policy, with the columns of ``docs``."""
    measured = measure(docs.select("text", F.struct(*docs.columns).alias("doc")))
    rejects = " OR ".join(f"({fails})" for name, fails in RULES if name in POLICIES[policy])
    for name in MEASURES:
        rejects = rejects.replace(name, f"measures.{name}")
    return measured.where(~F.expr(rejects)).select("doc.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and the verdict of the current policy for every document."""
    ledger = rule_ledger(read_table(spark, folder, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes("v1").alias("kept"),
        "n_lines", "failed_rules")
