"""Removal of lines that many documents of a host share, and of documents made of them.

Menus, notices and templates repeat over a host's pages. Lines are normalised and
hashed, and each host's distinct documents are counted per line; copies of a document
count once. A line over the limit is removed, and a document that loses most
of its words is rejected. All work is done by SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corank.llm.words import set_aside
from corank.session import broadcast_if_small
from corank.sources.tables import read_table

# A line is removed if more distinct documents of its host hold it, however large the host.
LINE_DOCUMENTS = 20
# Up to so many such lines of a host are looked up as one list; more are joined line by line.
LISTED_LINES = 1_000
# A document is rejected if more than this share of its words is removed.
DEPLETED_SHARE = 0.5

SPACE = "[\\x20\\x09-\\x0D]"
SYMBOL = "[#*$%&|<>]"
MIN_WORDS = 50


def words(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), "")


def normal_lines(text: Column) -> Column:
    """The lines of a text in lower case with single spaces; lines without words are left out."""
    flat = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), "[\\x20\\x09\\x0B-\\x0D]+", " ")
    return F.array_remove(F.transform(F.split(flat, "\n"), F.trim), "")


def distinct_texts(docs: DataFrame, host: str) -> DataFrame:
    """Every distinct text of a host (null included) with the hashes of its lines: host, copy, lines."""
    hashes = F.array_distinct(F.transform(normal_lines(F.col("text")), lambda line: F.xxhash64(line)))
    return docs.select(
        F.col(host).alias("host"), F.xxhash64("text").alias("copy"), hashes.alias("lines")
    ).dropDuplicates(["host", "copy"])


def frequent_lines(texts: DataFrame) -> DataFrame:
    """The hashes of the lines that are over the limit on a host: _host, _line."""
    held = texts.select(F.col("host").alias("_host"), F.explode("lines").alias("_line"))
    counts = held.groupBy("_host", "_line").agg(F.count(F.lit(1)).alias("documents"))
    return counts.where(F.col("documents") > LINE_DOCUMENTS).select("_host", "_line")


def remove_frequent_lines(docs: DataFrame, host: str = "source") -> DataFrame:
    """All columns of ``docs`` with clean_text, n_words, n_removed and depleted.

    ``clean_text`` is the text without frequent lines. Null and empty texts have no
    lines and are not depleted. Repeated rows count as one document of their host and
    get the same result. Input columns of these names are replaced.
    """
    docs, given = set_aside(docs.drop("clean_text", "n_words", "n_removed", "depleted"), host, "text")
    kept = docs.columns
    texts = distinct_texts(docs, host)
    frequent = frequent_lines(texts)
    per_host = frequent.groupBy("_host").agg(F.count(F.lit(1)).alias("lines"))
    total, most = per_host.agg(F.sum("lines"), F.max("lines")).first()
    own = docs.select(*kept, F.xxhash64("text").alias("_text"), normal_lines(F.col("text")).alias("_own"))
    same_host = F.col(host).eqNullSafe(F.col("_host"))
    listed = F.collect_list("_line").alias("_lines")
    if (most or 0) <= LISTED_LINES:
        hosts = frequent.groupBy("_host").agg(listed)
        joined = own.join(broadcast_if_small(hosts, total or 0), same_host, "left")
    else:
        held = texts.select("host", "copy", F.explode("lines").alias("line"))
        found = (
            held.join(
                broadcast_if_small(frequent, total),
                F.col("host").eqNullSafe(F.col("_host")) & (F.col("line") == F.col("_line")),
            )
            .groupBy("_host", F.col("copy").alias("_copy"))
            .agg(listed)
        )
        joined = own.join(found, same_host & (F.col("_text") == F.col("_copy")), "left")
    common = F.array_intersect(F.transform("_own", lambda line: F.xxhash64(line)), F.col("_lines"))
    marked = joined.select(*kept, "_own", F.coalesce(common, F.array().cast("array<long>")).alias("_frequent"))
    removed = F.filter("_own", lambda line: F.array_contains("_frequent", F.xxhash64(line)))

    def normal(line: Column) -> Column:
        return F.coalesce(F.get(normal_lines(line), 0), F.lit(""))

    stays = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("_frequent", F.xxhash64(normal(line))))
    any_frequent = F.size("_frequent") > 0
    return marked.select(
        *kept,
        F.when(any_frequent, F.array_join(stays, "\n")).otherwise(F.col("text")).alias("clean_text"),
        F.size(words(F.col("text"))).cast("long").alias("n_words"),
        F.when(any_frequent, F.size(words(F.array_join(removed, " ")))).otherwise(0).cast("long").alias("n_removed"),
    ).withColumn("depleted", F.col("n_removed") > DEPLETED_SHARE * F.col("n_words")).withColumnsRenamed(given)


def text_statistics(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` with counts of words, symbols and repetition; 0 for null texts.

    Input columns with the names of these counts are replaced.

    ``n_repeat_words`` counts the words in three-word windows that occur at least twice
    in the text. Windows are hashed and sorted with their places; only texts in which
    some hash repeats are sorted at all.
    """
    made = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    docs, given = set_aside(docs.drop(*made), "text")
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    split = docs.withColumn("_words", words(F.col("text"))).withColumn("_lines", lines)
    window = F.transform(
        F.slice("_words", 1, F.greatest(F.size("_words") - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get("_words", i + 1), F.get("_words", i + 2)),
    )
    hashed = split.withColumn("_windows", window)
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
    ordered = hashed.withColumn("_placed", F.when(repeats, placed))
    same = F.filter(
        "_placed",
        lambda w, i: (w["hash"] == F.get("_placed", i + 1)["hash"])
        | ((i > 0) & (w["hash"] == F.get("_placed", F.greatest(i - 1, F.lit(0)))["hash"])),
    )
    covered = F.aggregate(
        F.sort_array(F.transform(same, lambda w: w["place"])),
        F.struct(F.lit(0).alias("total"), F.lit(0).alias("end")),
        lambda done, place: F.struct(
            (done["total"] + place + 3 - F.greatest(done["end"], place)).alias("total"), (place + 3).alias("end")
        ),
        lambda done: done["total"],
    )
    return ordered.select(
        *docs.columns,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
    ).withColumnsRenamed(given)


def judged_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics of every document, and whether it passes them and the line rule."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "source", "text")
    checked = remove_frequent_lines(docs).drop("n_words", "clean_text")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        text_statistics(checked)
        .withColumn("base_failed", failed)
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
            (~F.col("base_failed") & ~F.col("depleted")).alias("kept"),
            F.col("n_removed").alias("n_frequent_words"),
        )
    )
