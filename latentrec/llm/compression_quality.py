"""Text quality from how well texts compress beside known good and known bad text.

One zstandard dictionary holds good labelled text, another bad labelled text. A text that shrinks more with
the good one is likelier good. The difference of both sizes, divided by their sum, is turned into a
probability on labelled documents that are in neither dictionary.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latentrec.llm.labelled import held_out, learning_sample
from latentrec.llm.secret_scan import logistic_scale
from latentrec.llm.words import by_slices
from latentrec.sources.tables import read_table

DICTIONARY_BYTES = 1 << 20
PART_BYTES = 400
GOOD_FROM = 0.7


def drawn_from_all(texts: list[bytes], room: int) -> bytes:
    """At most ``room`` bytes of the texts: short ones whole, and equal amounts from all over each longer one."""
    left, share = room, 0
    for k, size in enumerate(sorted(len(x) + 1 for x in texts)):
        share = left // (len(texts) - k)
        if size > share:
            break
        left -= size
    else:
        return b"\n".join(texts)
    count = max(1, share // PART_BYTES)
    length = max(0, share // count - 1)
    parts = []
    for x in texts:
        if len(x) < share:
            parts.append(x)
        else:
            starts = np.linspace(0, len(x) - length, count).astype(int).tolist()
            parts += [x[start : start + length] for start in starts]
    return b"\n".join(parts)[:room]


@dataclass
class CompressionClassifier:
    """Scores texts with the raw content of two dictionaries."""

    good: bytes
    bad: bytes
    scale: tuple[float, float] = (1.0, 0.0)

    def __getstate__(self):
        return {"good": self.good, "bad": self.bad, "scale": self.scale}

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        options = {"write_content_size": False, "write_dict_id": False}
        made = []
        for content in (self.good, self.bad):
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=3)
            made.append(zstandard.ZstdCompressor(dict_data=known, **options))
        return made

    def difference(self, text: str) -> float:
        """From -1 (compresses best with bad text) to 1 (with good text); 0 for an empty text.

        Long texts are compressed in parts, else they would soon learn from themselves.
        """
        raw = text.encode()
        sizes = [
            sum(len(x.compress(raw[k : k + PART_BYTES])) for k in range(0, len(raw), PART_BYTES))
            for x in self._compressors
        ]
        return (sizes[1] - sizes[0]) / sum(sizes) if raw else 0.0

    def scores(self, texts: list[str | None]) -> np.ndarray:
        slope, shift = self.scale
        raw = np.array([self.difference(x or "") for x in texts])
        return 1 / (1 + np.exp(-np.clip(slope * raw + shift, -30, 30)))

    @classmethod
    def fit(cls, texts: list[str], labels: list[int], shift: float = 0.0) -> CompressionClassifier:
        """Half of the texts fill the dictionaries, the other half calibrates; ``shift`` is added to the log odds."""

        def content(label: int) -> bytes:
            chosen = [x.encode() for x, y in zip(texts[::2], labels[::2], strict=True) if y == label and x]
            return drawn_from_all(chosen, DICTIONARY_BYTES).ljust(8, b"\n")

        made = cls(content(1), content(0))
        raw = np.array([made.difference(x) for x in texts[1::2]])
        slope, bias = logistic_scale(raw, np.array(labels[1::2], float)) if len(raw) else (1.0, 0.0)
        made.scale = slope, bias + shift
        return made


def quality_scores(docs: DataFrame, labels: DataFrame, limit: int = 2000) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted for every document.

    Learns from at most ``limit`` documents of each quality label outside the held-out quarter. Of those that fill
    a dictionary, at most ``DICTIONARY_BYTES`` (1 MiB) for each label enter it, drawn from all over the texts. Null texts
    score as empty ones.
    """
    model = docs.sparkSession.sparkContext.broadcast(
        CompressionClassifier.fit(*learning_sample(docs, labels, "quality", limit))
    )

    def scored(texts: pa.Array) -> pa.Array:
        return by_slices(texts, lambda part: pa.array(model.value.scores(part.to_pylist()), pa.float64()))

    return docs.select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), F.arrow_udf(scored, "double")("text").alias("score")
    ).withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def corpus_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of every document of the corpus."""
    return quality_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
