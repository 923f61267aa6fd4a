"""Quality rules whose cutoffs are certified against labelled documents.

Every rule compares one share of a text with a cutoff. A cutoff may be used in a stratum only
if an exact binomial test shows that it rejects few good documents there. Cutoffs are tested from
the loosest to the strictest, stopping at the first that fails, and the error level is divided by
the number of rules and strata. All cutoffs chosen therefore hold together at the stated confidence.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latentrec.llm.storage import stored
from latentrec.llm.words import by_slices, space_separated
from latentrec.sources.tables import read_table

WINDOW = 5
MEASURES = (
    "struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_lines:bigint,"
    "n_dup_lines:bigint,n_repeat_words:bigint,n_shouted:bigint>"
)
#: For each rule, the measured share and its cutoffs from the loosest to the strictest.
SHARES = [0.95, 0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.15, 0.1]
RULES = {
    "symbols": ("n_symbols", "n_words", [3.0, 2.5, 2.0, 1.5, 1.0, *SHARES]),
    "shouting": ("n_shouted", "n_words", SHARES),
    "repeated_lines": ("n_dup_lines", "n_lines", SHARES),
    "repeated_phrases": ("n_repeat_words", "n_words", SHARES),
}


def _repeated_window_words(codes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Marks words in a run of ``WINDOW`` words that its text holds at least twice."""
    n = len(codes) - WINDOW + 1
    if n <= 0:
        return np.zeros(len(codes), bool)
    runs = owners[:n]
    for k in range(WINDOW):
        pairs = runs * (int(codes.max()) + 1) + codes[k : k + n]
        runs = pa.array(pairs).dictionary_encode().indices.to_numpy().astype(np.int64)
    inside = owners[:n] == owners[WINDOW - 1 :]
    found = np.flatnonzero(inside & (np.bincount(runs[inside], minlength=runs.max() + 1)[runs] > 1))
    change = np.bincount(found, minlength=len(codes) + 1) - np.bincount(found + WINDOW, minlength=len(codes) + 1)
    return np.cumsum(change)[:-1] > 0


def _measure(texts: pa.Array) -> pa.StructArray:
    texts = pc.fill_null(texts, "")
    words, n = space_separated(texts), len(texts)
    owners = words.owners

    def total(per_value: pa.Array) -> np.ndarray:
        each = per_value.to_numpy(zero_copy_only=False)
        return np.bincount(owners, each[words.codes].astype(float), n) if len(each) else np.zeros(n)

    lines = pc.split_pattern(texts, "\n")
    coded = lines.flatten().dictionary_encode()
    line_owners = np.repeat(np.arange(n), np.diff(lines.offsets.to_numpy()))
    has_word = pc.match_substring_regex(coded.dictionary, r"[^\t-\r ]").to_numpy(zero_copy_only=False)
    codes = coded.indices.to_numpy().astype(np.int64)
    full = has_word[codes] if len(codes) else np.zeros(0, bool)
    _, first = np.unique(line_owners[full] * (len(coded.dictionary) + 1) + codes[full], return_index=True)
    n_lines = np.bincount(line_owners[full], minlength=n)
    shouted = pc.and_(pc.utf8_is_upper(words.values), pc.greater(pc.utf8_length(words.values), 1))
    columns = {
        "n_words": words.counts,
        "word_chars": total(pc.utf8_length(words.values)),
        "n_symbols": pc.count_substring_regex(texts, r"[#*$%&|<>]").to_numpy(zero_copy_only=False),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - np.bincount(line_owners[full][first], minlength=n),
        "n_repeat_words": np.bincount(owners, _repeated_window_words(words.codes, owners).astype(float), n),
        "n_shouted": total(shouted),
    }
    return pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in columns.values()], list(columns))


def _measure_batch(texts: pa.Array) -> pa.Array:
    return by_slices(texts, _measure)


def measures(text: str) -> Column:
    """Counts over each whole text: words, their characters, symbols, lines, repeats and upper-case words.

    A null text counts as empty.
    """
    return F.arrow_udf(_measure_batch, MEASURES)(text)


def base_failed(measured: Column) -> Column:
    """Too short, or more than a fifth of its words in repeated phrases."""
    return (measured["n_words"] < 10) | (100 * measured["n_repeat_words"] > 20 * measured["n_words"])


def few_false_rejections(rejected: int, good: int, risk: float, error: float) -> bool:
    """Exact binomial test: would ``rejected`` or fewer of ``good`` documents be this rare at a true rate of ``risk``?"""
    if not good:
        return False
    k = np.arange(rejected)
    steps = np.log((good - k) / (k + 1.0)) + math.log(risk / (1 - risk))
    logs = good * math.log(1 - risk) + np.concatenate([[0.0], np.cumsum(steps)])
    return float(np.exp(logs - logs.max()).sum()) * math.exp(logs.max()) <= error


def _share(measured: Column, rule: str) -> Column:
    part, whole, _ = RULES[rule]
    return F.coalesce(F.try_divide(measured[part], measured[whole]), F.lit(0.0))


def certified_cutoffs(
    measured: DataFrame, labels: DataFrame, risk: float = 0.02, confidence: float = 0.95
) -> dict[str, dict[str, float]]:
    """For each rule, the cutoff of every stratum in which one could be certified.

    ``measured`` has doc_id, stratum (null counts as "") and measures; ``labels`` has doc_id and quality
    (1 is good); null labels are left out. ``risk`` bounds the share of a stratum's good documents that all
    rules together reject. Of the certified cutoffs, the one that best separates bad from good documents is
    taken, the loosest of equals. Only counts by stratum, rule and cutoff come to the driver.
    """
    levels = [
        F.struct(
            F.lit(rule).alias("rule"),
            sum((_share(F.col("measures"), rule) >= cutoff).cast("int") for cutoff in cutoffs).alias("passed"),
        )
        for rule, (_, _, cutoffs) in RULES.items()
    ]
    labelled = labels.where("quality in (0, 1)").select("doc_id", "quality").distinct()
    counts = (
        measured.join(labelled, "doc_id")
        .select(F.coalesce("stratum", F.lit("")).alias("stratum"), "quality", F.explode(F.array(*levels)).alias("level"))
        .groupBy("stratum", "quality", "level.rule", "level.passed")
        .count()
        .collect()
    )
    strata = sorted({row["stratum"] for row in counts})
    error = (1 - confidence) / max(1, len(strata) * len(RULES))
    chosen: dict[str, dict[str, float]] = {rule: {} for rule in RULES}
    for rule, (_, _, cutoffs) in RULES.items():
        for stratum in strata:
            by_level = np.zeros((2, len(cutoffs) + 1), np.int64)
            for row in counts:
                if row["rule"] == rule and row["stratum"] == stratum:
                    by_level[row["quality"], row["passed"]] += row["count"]
            bad, good = by_level.sum(axis=1)
            rejected = by_level[:, ::-1].cumsum(axis=1)[:, ::-1][:, 1:]
            best = 0.0
            for cutoff, (bad_out, good_out) in zip(cutoffs, rejected.T, strict=True):
                if not few_false_rejections(int(good_out), int(good), risk / len(RULES), error):
                    break
                gain = bad_out / max(bad, 1) - good_out / good
                if gain > best:
                    best, chosen[rule][stratum] = gain, cutoff
    return chosen


def kept(measured: Column, stratum: Column, cutoffs: dict[str, dict[str, float]]) -> Column:
    """Whether a document passes the base rules and every rule certified in its stratum."""
    verdict = ~base_failed(measured)
    for rule, by_stratum in cutoffs.items():
        if by_stratum:
            pairs = [F.lit(x) for pair in by_stratum.items() for x in pair]
            cutoff = F.try_element_at(F.create_map(*pairs), F.coalesce(stratum, F.lit("")))
            verdict &= F.coalesce(_share(measured, rule) < cutoff, F.lit(True))
    return verdict


def reject_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with the columns they came with.

    ``docs`` has doc_id, text and lang, which is the stratum. Null and empty texts fail the base rules.
    """
    # Texts are written once beside their measures, so they are neither measured twice nor shuffled.
    measured = stored(
        docs.select(
            F.struct(*docs.columns).alias("row"), "doc_id", F.col("lang").alias("stratum"), measures("text").alias("measures")
        ),
        "measured-documents",
    )
    cutoffs = certified_cutoffs(measured.select("doc_id", "stratum", "measures"), labels)
    return measured.where(kept(F.col("measures"), F.col("stratum"), cutoffs)).select("row.*")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document of the corpus."""
    measured = stored(
        read_table(spark, tables_dir, "documents").select(
            "doc_id", F.col("lang").alias("stratum"), measures("text").alias("measures")
        ),
        "quality-measures",
    )
    cutoffs = certified_cutoffs(measured, read_table(spark, tables_dir, "labels"))
    found = F.col("measures")
    return measured.select(
        "doc_id",
        *(found[x].alias(x) for x in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        base_failed(found).alias("base_failed"),
        kept(found, F.col("stratum"), cutoffs).alias("kept"),
    )
