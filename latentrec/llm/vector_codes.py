"""Short codes for embedding vectors: each part of a vector is replaced by the number of its nearest codebook entry.

The nearest entry is found in a GNAT over the entries. Every node has a few split points and knows, for each of them
and each child, the least and greatest distance from the point to the child's entries. With the distances from a query to
the split points, whole children can be ruled out by the triangle inequality. A child is skipped only if its entries are
farther away than the best one so far even after rounding; what decides between entries are exact integer distances.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latentrec.llm.embeddings import matrix, with_integers
from latentrec.llm.storage import stored
from latentrec.operators.lookup import lookup
from latentrec.sources.tables import read_table

#: Entries beyond this count as this large, so that squared distances fit in 64 bits.
LARGEST = 1 << 26
SPLITS = 8
LEAF = 16
SLACK = 1e-9


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between the integer rows of ``a`` and ``b``."""
    reach = 2 * max(np.abs(a).max(initial=0), np.abs(b).max(initial=0))
    if a.shape[1] * int(reach) ** 2 < 1 << 53:
        # All sums are whole numbers that a double holds exactly.
        x, y = a.astype(np.float64), b.astype(np.float64)
        return ((x * x).sum(1)[:, None] + (y * y).sum(1)[None, :] - 2 * (x @ y.T)).astype(np.int64)
    return sum((a[:, k, None] - b[None, :, k]) ** 2 for k in range(a.shape[1]))


class EntryTree:
    """Finds the nearest of a codebook's entries; of equally near ones, the first."""

    def __init__(self, entries: np.ndarray, numbers: np.ndarray | None = None):
        numbers = np.arange(len(entries)) if numbers is None else numbers
        self.children: list[EntryTree | None] = []
        self.numbers, self.points = numbers, entries[numbers]
        # Split points far from each other: each next one is the entry farthest from those chosen.
        chosen = [0]
        away = squared_distances(self.points, self.points[:1])[:, 0]
        while len(chosen) < SPLITS and away.any():
            chosen.append(int(away.argmax()))
            away = np.minimum(away, squared_distances(self.points, self.points[chosen[-1:]])[:, 0])
        if len(numbers) <= LEAF or len(chosen) == 1:
            return
        self.numbers = numbers[sorted(chosen)]
        self.points = entries[self.numbers]
        rest = np.setdiff1d(numbers, self.numbers)
        apart = squared_distances(self.points, entries[rest])
        owner = apart.argmin(axis=0)
        self.near = np.zeros((len(self.numbers), len(self.numbers)))
        self.far = np.zeros_like(self.near)
        for child in range(len(self.numbers)):
            own = owner == child
            self.children.append(EntryTree(entries, rest[own]) if own.any() else None)
            if own.any():
                self.near[:, child] = np.sqrt(apart[:, own].min(axis=1))
                self.far[:, child] = np.sqrt(apart[:, own].max(axis=1))

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each query and its squared distance."""
        found = np.full(len(queries), np.iinfo(np.int64).max)
        best = np.full(len(queries), np.iinfo(np.int64).max)
        self._search(queries, np.arange(len(queries)), found, best)
        return found, best

    def _search(self, queries: np.ndarray, rows: np.ndarray, found: np.ndarray, best: np.ndarray) -> None:
        apart = squared_distances(queries[rows], self.points)
        place = apart.argmin(axis=1)
        least, number = apart[np.arange(len(rows)), place], self.numbers[place]
        better = (least < best[rows]) | ((least == best[rows]) & (number < found[rows]))
        best[rows[better]], found[rows[better]] = least[better], number[better]
        away = np.sqrt(apart)
        for child, tree in enumerate(self.children):
            if tree is not None:
                gap = np.maximum(away - self.far[:, child], self.near[:, child] - away).max(axis=1)
                slack = SLACK * (1 + away.max(axis=1) + self.far[:, child].max())
                open_rows = rows[gap - slack <= np.sqrt(best[rows])]
                if len(open_rows):
                    tree._search(queries, open_rows, found, best)


@dataclass
class Codebooks:
    """``entries[part]`` has one row of whole numbers for each entry."""

    entries: list[np.ndarray]

    def __post_init__(self):
        self.trees = [EntryTree(x) for x in self.entries]

    def assign(self, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each part: the vectors' parts, their nearest entries and the squared distances."""
        for part, tree in zip(np.split(vectors, len(self.trees), axis=1), self.trees, strict=True):
            yield part, *tree.nearest(part)

    def digest(self) -> str:
        """SHA-256 of all numbers by part, entry and position, comma-joined."""
        numbers = (str(x) for entries in self.entries for x in entries.ravel().tolist())
        return hashlib.sha256(",".join(numbers).encode()).hexdigest()


def _integers(lists: pa.Array) -> np.ndarray:
    return np.clip(matrix(lists), -LARGEST, LARGEST)


def _part_sums(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """part, entry, n and the sums of all parts nearest to that entry."""
    width = books.entries[0].shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [np.zeros(len(x), np.int64) for x in books.entries]
        sums = [np.zeros_like(x) for x in books.entries]
        for batch in batches:
            if len(batch):
                for part, (values, entry, _) in enumerate(books.assign(_integers(batch["ints"]))):
                    counts[part] += np.bincount(entry, minlength=len(counts[part]))
                    np.add.at(sums[part], entry, values)
        for part, entries in enumerate(counts):
            used = np.flatnonzero(entries)
            columns = [np.full(len(used), part), used, entries[used], *sums[part][used].T]
            yield pa.record_batch([pa.array(x, pa.int64()) for x in columns], names)

    names = ["part", "entry", "n", *(f"s{k}" for k in range(width))]
    partial = vectors.select("ints").mapInArrow(add, ", ".join(f"{x} long" for x in names))
    return partial.groupBy("part", "entry").agg(*(F.sum(x).alias(x) for x in names[2:]))


def learn_codebooks(
    vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, order_by: str = "vec_id"
) -> Codebooks | None:
    """Codebooks for ``parts`` equal consecutive parts of the vectors in ``ints``; None without vectors.

    They start as the parts of the first ``entries`` vectors by ``order_by``. Each round replaces every entry by the
    mean, rounded down, of the parts nearest to it; an entry without any stays. All vectors take part in every round, and
    only one row for each entry comes to the driver.
    """
    first = vectors.select(order_by, "ints").orderBy(F.col(order_by).asc_nulls_last(), "ints").limit(entries).collect()
    if not first:
        return None
    start = np.clip(np.array([row["ints"] for row in first], np.int64), -LARGEST, LARGEST)
    books = Codebooks(np.split(start, parts, axis=1))
    for _ in range(rounds):
        moved = [x.copy() for x in books.entries]
        for part, entry, n, *sums in _part_sums(vectors, books).collect():
            moved[part][entry] = np.array(sums, np.int64) // n
        books = Codebooks(moved)
    return books


def with_codes(vectors: DataFrame, books: Codebooks | None) -> DataFrame:
    """``vectors`` with ``coded``: two hex digits for each part, and the squared distance to the coded vector."""
    kind = "struct<code:string,error:bigint>"
    if books is None:
        return vectors.withColumn("coded", F.lit(None).cast(kind))
    digits = np.array([f"{x:02x}" for x in range(max(map(len, books.entries)))], object)

    def code(lists: pa.Array) -> pa.Array:
        text, error = np.full(len(lists), "", object), np.zeros(len(lists), np.int64)
        if len(lists):
            for _, entry, apart in books.assign(_integers(lists)):
                text, error = text + digits[entry], error + apart
        return pa.StructArray.from_arrays([pa.array(text, pa.string()), pa.array(error)], ["code", "error"])

    return vectors.withColumn("coded", F.arrow_udf(code, kind)("ints"))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all stored embeddings, with the coding error of each vector and of all vectors with its label."""
    vectors = with_integers(read_table(spark, tables_dir, "embeddings"), scale=1024)
    books = learn_codebooks(vectors)
    coded = stored(with_codes(vectors, books).select("vec_id", "label", "coded.code", "coded.error"), "vector-codes")
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    return lookup(coded, by_label, "label").select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest() if books else None).alias("codebooks_sha256")
    )
