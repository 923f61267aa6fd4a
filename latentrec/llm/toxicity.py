"""Toxicity by weak supervision.

Many small voters each look for one word or one beginning of a word. Single voters are unreliable and often
see the same thing. A label model therefore estimates how often each voter fires in toxic and in clean
texts, and how strongly voters go together, and turns all votes on a text into one probability. A
linear classifier over the same kind of features learns from these probabilities, and is calibrated on
labelled texts.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latentrec.llm.labelled import held_out, learning_sample
from latentrec.llm.secret_scan import logistic_scale
from latentrec.llm.words import Words, alphanumeric, by_slices
from latentrec.sources.tables import read_table

#: Common English insults, as voters that need no labelled example.
INSULTS = ["idiot", "moron", "scum", "trash", "clown", "loser", "stupid", "pathetic", "worthless", "disgusting"]
#: Lengths of word beginnings that can be voters; 0 stands for the whole word.
BEGINNINGS = (4, 5, 6, 0)
TOXIC_FROM = 0.3


def _terms(values: pa.Array, beginning: int) -> pa.Array:
    """The words, or marked beginnings of longer words."""
    if not beginning:
        return values
    longer = pc.greater(pc.utf8_length(values), beginning)
    cut = pc.binary_join_element_wise(pc.utf8_slice_codeunits(values, 0, beginning), "*", "")
    return pc.if_else(longer, cut, pa.scalar(None, pa.string()))


def _present(words: Words, terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text and term numbers of every term that a text holds, once each."""
    owners, found = [], []
    for beginning in BEGINNINGS:
        at = pc.fill_null(pc.index_in(_terms(words.values, beginning), terms), -1).to_numpy(zero_copy_only=False)
        each = at[words.codes] if len(at) else np.zeros(0, np.int64)
        owners.append(words.owners[each >= 0])
        found.append(each[each >= 0])
    pairs = np.unique(np.concatenate(owners).astype(np.int64) * max(1, len(terms)) + np.concatenate(found))
    return np.divmod(pairs, max(1, len(terms)))


def _votes(texts: list[str], terms: pa.Array) -> np.ndarray:
    words = alphanumeric(pc.utf8_lower(pa.array(texts, pa.string())))
    votes = np.zeros((len(texts), len(terms)), np.float32)
    votes[_present(words, terms)] = 1
    return votes


def candidate_terms(texts: list[str], labels: np.ndarray, limit: int) -> pa.Array:
    """Insults and the terms that most favor toxic texts."""
    counts = [Counter(), Counter()]
    for text, label in zip(texts, labels, strict=True):
        values = pc.unique(alphanumeric(pc.utf8_lower(pa.array([text]))).values)
        for beginning in BEGINNINGS:
            counts[int(label)].update(set(_terms(values, beginning).to_pylist()) - {None, ""})
    toxic, clean = max(1, int(labels.sum())), max(1, int((1 - labels).sum()))
    odds = {
        term: np.log((n + 0.1) / toxic) - np.log((counts[0][term] + 0.1) / clean)
        for term, n in counts[1].items()
        if n >= 3 and n / toxic > 4 * counts[0][term] / clean
    }
    best = sorted(odds, key=lambda term: (-odds[term] * counts[1][term] ** 0.5, term))[:limit]
    return pa.array(list(dict.fromkeys([*INSULTS, *best])), pa.string())


@dataclass
class LabelModel:
    """A generative model of votes: a class, then votes that depend on it and on voters they go along with."""

    prior: float
    rates: np.ndarray  # class x voter
    share: np.ndarray  # how much of a voter's evidence is its own

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        on, off = np.log(self.rates[1] / self.rates[0]), np.log((1 - self.rates[1]) / (1 - self.rates[0]))
        evidence = votes @ (self.share * on) + (1 - votes) @ (self.share * off)
        return 1 / (1 + np.exp(-np.clip(np.log(self.prior / (1 - self.prior)) + evidence, -30, 30)))

    @classmethod
    def fit(cls, votes: np.ndarray, known: np.ndarray, passes: int = 10) -> LabelModel:
        """Expectation maximisation that starts from the labels in ``known`` and then follows the votes."""
        belief = np.where(known > 0, 0.95, 0.05)
        for _ in range(passes):
            both = np.stack([1 - belief, belief])
            totals = both.sum(axis=1, keepdims=True)
            rates = (both @ votes + 0.05) / (totals + 0.1)
            # Votes that stay correlated within a class repeat each other's evidence.
            rest = votes - belief[:, None] * rates[1] - (1 - belief[:, None]) * rates[0]
            spread = np.sqrt((rest**2).sum(axis=0)) + 1e-3
            together = np.abs((rest.T @ rest) / np.outer(spread, spread))
            model = cls(float(np.clip(belief.mean(), 0.01, 0.99)), rates, 1 / np.maximum(together.sum(axis=0), 1))
            belief = 0.5 * model.posterior(votes) + 0.5 * np.where(known > 0, 0.95, 0.05)
        return model


@dataclass
class LinearClassifier:
    terms: pa.Array
    weights: np.ndarray
    bias: float
    scale: tuple[float, float] = (1.0, 0.0)

    def raw(self, texts: pa.Array) -> np.ndarray:
        owners, found = _present(alphanumeric(pc.utf8_lower(texts)), self.terms)
        return np.bincount(owners, self.weights[found], len(texts)) + self.bias

    def scores(self, texts: pa.Array) -> np.ndarray:
        slope, shift = self.scale
        return 1 / (1 + np.exp(-np.clip(slope * self.raw(texts) + shift, -30, 30)))

    @classmethod
    def fit(cls, texts: list[str], labels: list[int], shift: float = 0.0, voters: int = 400) -> LinearClassifier:
        """Three quarters of the texts train, the rest calibrates; ``shift`` is added to the log odds."""
        truth = np.array(labels, float)
        check = np.arange(len(texts)) % 4 == 3
        learn = [x for x, c in zip(texts, check, strict=True) if not c]
        terms = candidate_terms(learn, truth[~check], voters)
        votes = _votes(learn, terms)
        target = LabelModel.fit(votes, truth[~check]).posterior(votes) if learn else truth
        weights, bias = np.zeros(len(terms)), 0.0
        for _ in range(300 if learn else 0):
            error = 1 / (1 + np.exp(-np.clip(votes @ weights + bias, -30, 30))) - target
            weights -= 2 * (votes.T @ error / len(learn) + 1e-4 * weights)
            bias -= 2 * error.mean()
        made = cls(terms, weights, float(bias))
        if check.any():
            rest = pa.array([x for x, c in zip(texts, check, strict=True) if c], pa.string())
            slope, start = logistic_scale(made.raw(rest), truth[check])
            made.scale = slope, start + shift
        return made


def toxicity_scores(docs: DataFrame, labels: DataFrame, limit: int = 2000) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted for every document.

    Learns from at most ``limit`` documents of each label outside the held-out quarter. Null texts score as
    empty ones.
    """
    model = docs.sparkSession.sparkContext.broadcast(
        LinearClassifier.fit(*learning_sample(docs, labels, "toxic", limit))
    )

    def scored(texts: pa.Array) -> pa.Array:
        return by_slices(texts, lambda part: pa.array(model.value.scores(part), pa.float64()))

    return docs.select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), F.arrow_udf(scored, "double")("text").alias("score")
    ).withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def corpus_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity scores of every document of the corpus."""
    return toxicity_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
