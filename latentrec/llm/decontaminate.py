"""Benchmark passages in training documents, found by winnowing.

Of every few neighboring hashes of short word runs only the smallest is kept as a fingerprint. Two texts
that share a passage of ``WINDOW`` words always share one of its fingerprints, so the join of fingerprints
misses none. Each hit is then extended word by word, which leaves exactly the shared passages.

Items shorter than a window count as one window of their own length. Every run of that length is then a
fingerprint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latentrec.llm.storage import stored
from latentrec.sources.tables import read_table

WINDOW = 13
RUN = 5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: str) -> Column:
    """Runs of ASCII letters (lower-cased), digits and non-ASCII characters; none for null."""
    spaced = F.regexp_replace(F.translate(text, UPPER, LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")
    return F.coalesce(F.array_remove(F.split(spaced, " "), ""), F.array().cast("array<string>"))


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _per_window(values: Column, length: int, make: Callable[[Column, Column], Column]) -> Column:
    """``make`` of the array and each place where a window of ``length`` values starts; none in shorter arrays."""
    return _named(
        values,
        lambda all_values: F.transform(
            F.slice(all_values, F.lit(1), F.greatest(F.size(all_values) - (length - 1), F.lit(0))),
            lambda _, at: make(all_values, at),
        ),
    )


def windows(words_column: str, length: int) -> Column:
    """A hash of every run of ``length`` words."""
    hashes = F.transform(words_column, lambda word: F.xxhash64(word))
    return _per_window(hashes, length, lambda all_hashes, at: F.xxhash64(F.slice(all_hashes, at + 1, F.lit(length))))


def fingerprints(words_column: str, length: int) -> Column:
    """Distinct fingerprints, of which every passage of ``length`` words holds at least one."""
    run = min(RUN, length)
    runs = windows(words_column, run)
    if length == run:
        return F.array_distinct(runs)
    smallest = _per_window(
        runs, length - run + 1, lambda hashes, at: F.array_min(F.slice(hashes, at + 1, F.lit(length - run + 1)))
    )
    return F.array_distinct(smallest)


def _covered(spans: Column) -> Column:
    """How many words the spans (start, end) cover, overlaps counted once."""
    start = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("reached"))
    return F.aggregate(
        F.array_sort(spans),
        start,
        lambda seen, span: F.struct(
            (seen["covered"] + F.greatest(span["end"] - F.greatest(span["start"], seen["reached"]), F.lit(0))).alias(
                "covered"
            ),
            F.greatest(span["end"], seen["reached"]).alias("reached"),
        ),
        lambda seen: seen["covered"],
    )


def text_key(text: str) -> Column:
    """Stands for a text: copies share it."""
    return F.md5(F.coalesce(text, F.lit("")))


def shared_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """key, n_words, n_hit and item_ids of every different text in ``docs`` that shares a passage with an item.

    n_hit counts the words inside shared passages; item_ids lists the items, sorted as strings. ``docs`` has text;
    ``benchmark`` has item_id and text. Items without words or id match nothing; an id that repeats counts once.
    """
    items = stored(
        benchmark.select(F.col("item_id").alias("id"), words("text").alias("words"))
        .where("id is not null and size(words) > 0")
        .select("id", "words", F.least(F.size("words"), F.lit(WINDOW)).alias("length"))
        .distinct(),
        "benchmark-words",
    )
    # At most WINDOW different lengths.
    lengths = sorted(row["length"] for row in items.select("length").distinct().collect()) or [WINDOW]

    def by_length(make) -> Column:
        """What ``make`` gives for an item's own length."""
        return F.coalesce(*(F.when(F.col("length") == length, make(length)) for length in lengths))

    known_prints = stored(
        items.select(F.explode(by_length(lambda length: fingerprints("words", length))).alias("print")).distinct(),
        "benchmark-fingerprints",
    )
    known_windows = stored(
        items.select("id", "length", F.explode(by_length(lambda length: windows("words", length))).alias("window")).distinct(),
        "benchmark-windows",
    )
    prints = F.array_distinct(F.flatten(F.array(*(fingerprints("words", length) for length in lengths))))
    hits = stored(
        docs.select(text_key("text").alias("key"), words("text").alias("words"))
        .select("key", F.explode(prints).alias("print"))
        .join(known_prints, "print", "left_semi")
        .select("key")
        .distinct(),
        "texts-with-benchmark-fingerprints",
    )
    # Only texts with a hit are read on, each once.
    texts = (
        docs.select(text_key("text").alias("key"), "text")
        .join(hits, "key", "left_semi")
        .groupBy("key")
        .agg(F.first("text").alias("text"))
        .select("key", words("text").alias("words"))
    )

    def placed(length: int) -> Column:
        """Every window of ``length`` words with its place."""
        return F.transform(
            windows("words", length),
            lambda window, at: F.struct(F.lit(length).alias("length"), window.alias("window"), at.alias("start")),
        )

    places = F.flatten(F.array(*map(placed, lengths)))
    found = (
        texts.select("key", F.size("words").alias("n_words"), F.explode(places).alias("place"))
        .select("key", "n_words", "place.*")
        .join(known_windows, ["length", "window"])
        .groupBy("key", "n_words")
        .agg(
            # As many spans as the text has words, at most, for each length.
            F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end"))).alias("spans"),
            F.collect_set(F.col("id").cast("string")).alias("item_ids"),
        )
    )
    return stored(
        found.select("key", "n_words", _covered(F.col("spans")).alias("n_hit"), F.array_sort("item_ids").alias("item_ids")),
        "shared-passages",
    )


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """``row``, n_words, n_hit and item_ids, as in ``shared_passages``, for every document.

    ``row`` holds the columns that ``carry`` names, by default all. Null and empty texts have no words.
    """
    found = shared_passages(docs, benchmark).drop("n_words")
    none = F.array().cast("array<string>")
    return (
        docs.select(
            F.struct(*(carry or docs.columns)).alias("row"), text_key("text").alias("key"), F.size(words("text")).alias("n_words")
        )
        .join(found, "key", "left")
        .select("row", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("item_ids", none).alias("item_ids"))
    )


CONTAMINATED = "n_hit > 0 and 20 * n_hit >= n_words"


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents of which less than a twentieth repeats benchmark passages, with the columns they came with."""
    bad = shared_passages(docs, benchmark).where(CONTAMINATED).select(F.col("key").alias("__contaminated"))
    return docs.join(bad, text_key("text") == F.col("__contaminated"), "left_anti")


def corpus_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document of the corpus."""
    docs, benchmark = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    overlap = benchmark_overlap(docs, benchmark, carry=["doc_id"])
    return overlap.select(
        "row.doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.col("n_hit").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        F.expr(CONTAMINATED).alias("contaminated"),
    )
