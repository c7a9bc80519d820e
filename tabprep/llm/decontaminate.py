"""Find passages of benchmark items in documents.

An item is looked for in windows of consecutive words. A document can hold a window only if it
holds the window's rarest word, so that word alone is joined (the shortest prefix that exact
containment needs), its place in the window bounds where the window would start, and only
then are the words compared.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.tables import Phases, numbered, text_or_empty
from tabprep.sources.tables import read_table

WINDOW = 10
NO_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of_text() -> Column:
    """Runs of ASCII letters, digits and any non-ASCII characters; null text has none."""
    return F.array_remove(F.split(text_or_empty(), NO_WORD), "")


def _ascii_lower(words: Column) -> Column:
    return F.translate(F.array_join(words, " "), string.ascii_uppercase, string.ascii_lowercase)


def item_windows(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """``item_id, window, length`` for every window of every item, words joined by a space.

    An item of fewer words is one window, one without words has none. Rows that repeat an
    ``item_id`` add to its windows.
    """
    words = items.select("item_id", words_of_text().alias("words")).where(F.size("words") > 0)
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1))))
    return words.select("item_id", "words", starts.alias("start")).select(
        "item_id", _ascii_lower(F.slice("words", F.col("start"), size)).alias("window"),
        F.least(F.size("words"), F.lit(size)).alias("length")).distinct()


def _judge(rows: DataFrame, items: DataFrame, phases: Phases, size: int) -> DataFrame:
    """``row_id, doc_id, n_words, n_hit, item_ids`` for every one of the numbered ``rows``."""
    docs = rows.select("row_id", "doc.doc_id", "doc.text")
    windows = phases.keep(item_windows(items, size), "windows")
    unique = windows.select("window", "length").distinct()
    tokens = unique.select("window", "length", F.posexplode(F.split("window", " ")).alias("at", "w"))
    tokens = tokens.withColumn("token", F.lower("w"))
    vocabulary = phases.keep(tokens.select("token").distinct(), "vocabulary")

    counts = docs.select(F.explode(words_of_text()).alias("w")).select(
        F.lower("w").alias("token")).join(vocabulary, "token").groupBy("token").agg(
        F.count("*").alias("n"))
    counts = phases.keep(counts, "token_counts")
    # A window with a word that no document holds cannot occur: the inner join drops it.
    prefixes = tokens.join(counts, "token", "left").groupBy("window", "length").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "token", "at")).alias("rarest"))
    prefixes = phases.keep(prefixes.where("rarest.n > 0").select(
        "window", "length", "rarest.token", "rarest.at"), "prefixes")

    placed = docs.select("row_id", words_of_text().alias("words")).select(
        "row_id", F.size("words").alias("n_words"), F.posexplode("words").alias("pos", "w"))
    candidates = placed.withColumn("token", F.lower("w")).join(prefixes, "token").where(
        "pos >= at AND pos - at + length <= n_words").groupBy("row_id").agg(F.collect_set(
            F.struct((F.col("pos") - F.col("at")).alias("start"), "length", "window")
        ).alias("candidates"))
    candidates = phases.keep(candidates, "candidates")

    checked = docs.join(candidates, "row_id", "left").select(
        "row_id", "doc_id", words_of_text().alias("words"), "candidates")
    found = F.array_sort(F.filter("candidates", lambda c: _ascii_lower(
        F.slice("words", c["start"] + 1, c["length"])) == c["window"]))
    checked = phases.keep(checked.select(
        "row_id", "doc_id", F.size("words").cast("long").alias("n_words"),
        F.when(F.col("candidates").isNotNull(), found).alias("found")), "checked")
    covered = F.aggregate(
        "found", F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach")),
        lambda so_far, f: F.struct(
            (so_far["n"] + F.greatest(F.lit(0), f["start"] + f["length"]
                                      - F.greatest(f["start"], so_far["reach"]))).alias("n"),
            F.greatest(so_far["reach"], f["start"] + f["length"]).alias("reach")),
        lambda total: total["n"].cast("long"))
    item_ids = checked.select("row_id", F.explode("found.window").alias("window")).distinct().join(
        windows, "window").groupBy("row_id").agg(F.array_sort(F.collect_set(
            F.col("item_id").cast("string"))).alias("item_ids"))
    return checked.withColumn("n_hit", F.coalesce(covered, F.lit(0).cast("long"))).join(
        item_ids, "row_id", "left").select("row_id", "doc_id", "n_words", "n_hit", F.coalesce(
            "item_ids", F.array().cast("array<string>")).alias("item_ids"))


def contamination(docs: DataFrame, items: DataFrame, size: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_hit, item_ids`` for every row of ``docs``.

    ``n_hit`` counts the document words inside any occurrence of any item window; ``item_ids``
    are the items with such windows, sorted as strings. Null and empty texts have no words and
    no hits. Every row is judged by its own text, also if its ``doc_id`` is null or repeats.
    """
    phases = Phases(docs.sparkSession, "decontaminate")
    return _judge(numbered(docs.select("doc_id", "text"), phases), items, phases, size).drop("row_id")


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows whose text holds no window of any item, with the columns of ``docs``."""
    phases = Phases(docs.sparkSession, "decontaminate")
    rows = numbered(docs, phases)
    hit = _judge(rows, items, phases, WINDOW).where("n_hit > 0").select("row_id")
    return rows.join(hit, "row_id", "left_anti").select("doc.*")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items, and which items."""
    found = contamination(read_table(spark, folder, "documents"),
                          read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
