"""Blocked all-pairs work: dot-product top-k and distances.

Scoring every user against every item is quadratic, and so are distances between all pairs. One row per pair would shuffle that
quadratic volume. Instead, ids are hashed into blocks, and each block of one side goes to the tasks of the blocks it has
to meet. A task does the arithmetic with NumPy and emits only what the caller needs: the top k per row, the distances
asked for, or a sum. The number of copies is the number of blocks on the other side, so shuffle volume grows with
(rows / block size) rather than with the number of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from latentrec.operators.lineage import new_output_path
from latentrec.operators.ranking import top_k_per_group

DEFAULT_BLOCK = 1024
VECTORS_PER_BLOCK = 16_384
CHUNK = 1024
MOST_PARTITIONS = 10_000
TILE = 32_768
#: Pairs whose squared distance is below this share of the squared length lose digits in a matrix product.
CLOSE = 0.03
ROWS_PER_FILE = 65_536


def block_of(col, n_blocks: int):
    """Block number 0..n_blocks-1 of an integer id, by a 64-bit hash.

    The id is widened to bigint first, so an int column and a bigint column
    holding the same ids agree on their blocks.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.pmod(F.xxhash64(c.cast("long")), F.lit(n_blocks)).cast("int")


def replicate(df: DataFrame, col: str, n: int) -> DataFrame:
    """One copy of each row per value 0..n-1 of ``col``."""
    if n == 1:
        return df.withColumn(col, F.lit(0))
    return df.withColumn(col, F.explode(F.sequence(F.lit(0), F.lit(n - 1))))


def share_blocks(df: DataFrame, block: str, blocks: int) -> str:
    """Write the rows by their ``block`` number into the cluster's shared folder, for :func:`read_block`.

    Where every block has to meet many tasks, this takes the disk space of one copy instead of one for each task.
    """
    folder = new_output_path(df.sparkSession, "blocks")
    dealt = df.repartition(min(blocks, MOST_PARTITIONS), block)
    dealt.write.partitionBy(block).option("maxRecordsPerFile", ROWS_PER_FILE).parquet(f"{folder}/{block}s")
    return f"{folder}/{block}s/{block}="


def read_block(folder: str, block: int, rows: int) -> Iterator[pa.RecordBatch]:
    """The rows of one block of :func:`share_blocks`, at most ``rows`` at a time. A block without rows has none."""
    store, at = fs.FileSystem.from_uri(f"{folder}{block}")
    if store.get_file_info(at).type == fs.FileType.Directory:
        files = ds.dataset(at, filesystem=store, format="parquet")
        yield from files.to_batches(batch_size=rows, batch_readahead=1, fragment_readahead=1, use_threads=False)


def _parallelism(spark: SparkSession) -> int:
    return max(1, spark.sparkContext.defaultParallelism)


def plan_blocks(spark: SparkSession, sizes: list[int], caps: list[int], shrink: list[bool]) -> list[int]:
    """Block counts per dimension: at most ``cap`` rows per block, and enough
    tasks to keep every core busy by shrinking the dimensions marked in ``shrink``."""
    counts = [max(1, math.ceil(n / c)) for n, c in zip(sizes, caps)]
    want = 2 * _parallelism(spark)
    for i, ok in enumerate(shrink):
        if not ok:
            continue
        while math.prod(counts) < want and counts[i] < max(1, sizes[i] // 64):
            counts[i] += 1
    return counts


def feature_columns(prefix: str, dim: int, source: str = "features") -> list:
    """``dim`` plain double columns ``<prefix>0 ..`` from an array column.

    Vectors travel to the Python tasks as separate columns: Arrow moves flat
    doubles far faster than list values, especially when most rows of a side
    carry no vector at all.
    """
    return [F.col(source)[k].cast("double").alias(f"{prefix}{k}") for k in range(dim)]


def null_features(prefix: str, dim: int) -> list:
    return [F.lit(None).cast("double").alias(f"{prefix}{k}") for k in range(dim)]


def matrix(rows: pd.DataFrame | pa.Table | pa.RecordBatch, prefix: str, dim: int) -> np.ndarray:
    """The vectors of a block of rows as an n-by-dim array."""
    return np.column_stack([np.asarray(rows[f"{prefix}{k}"], dtype=np.float64) for k in range(dim)])


def distance_tiles(a: np.ndarray, b: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Euclidean distances of some rows of ``a`` to all of ``b`` at a time, with the place of those rows.

    A tile of at most ``TILE`` distances stays in the processor's cache, and its memory is used again for the next one.
    |a|^2 + |b|^2 - 2ab is one matrix product, but inexact for vectors close to each other. Their coordinates are
    subtracted first, so the distance of a vector to itself is exactly 0.
    """
    if not len(a) or not len(b):
        return
    center = b.mean(axis=0)
    x, y = a - center, b - center
    x_length, y_length = (x * x).sum(axis=1), (y * y).sum(axis=1)
    left = np.column_stack([-2.0 * x, x_length, np.ones(len(x))])
    right = np.ascontiguousarray(np.column_stack([y, np.ones(len(y)), y_length]).T)
    near = CLOSE * x_length[:, None]
    step = max(1, TILE // len(b))
    tile = np.empty((step, len(b)))
    for start in range(0, len(a), step):
        place = slice(start, min(start + step, len(a)))
        squares = np.matmul(left[place], right, out=tile[: place.stop - start])
        close = np.flatnonzero(squares <= near[place])
        if len(close):
            row, col = np.divmod(close, len(b))
            diff = a.take(start + row, axis=0) - b.take(col, axis=0)
            np.put(squares, close, np.einsum("ij,ij->i", diff, diff))
        yield place, np.sqrt(squares, out=squares)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All Euclidean distances between the rows of ``a`` and those of ``b``.

    Coordinates are subtracted one by one, so that equal distances come out equal and the smaller id can decide.
    """
    out = np.zeros((len(a), len(b)))
    for k in range(a.shape[1]):
        diff = a[:, k][:, None] - b[:, k][None, :]
        out += diff * diff
    return np.sqrt(out, out=out)


def settle(x: np.ndarray, digits: int = 12) -> np.ndarray:
    """Round to ``digits`` significant digits.

    BLAS may sum the same terms in a different order for different rows of a
    block, so two scores that are equal in exact arithmetic can differ in the
    last bit. Rounding makes such ties compare equal, so that the documented
    tie-break (smaller id first) decides them.
    """
    x = np.asarray(x, dtype=np.float64)
    with np.errstate(divide="ignore", invalid="ignore"):
        mag = np.floor(np.log10(np.abs(x)))
    mag = np.clip(np.where(np.isfinite(mag), mag, 0.0), -280, 280)
    scale = 10.0 ** (digits - 1 - mag)
    out = np.round(x * scale) / scale
    return np.where(np.isfinite(x), out, x)


def best_per_row(scores: np.ndarray, ids: np.ndarray, k: int, excluded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``k`` best entries of each row, in order: score descending, then id ascending.

    Entries without a score (NaN) come last; excluded ones are left out.
    """
    keys = np.where(np.isnan(scores) | excluded, -np.inf, scores)
    place = max(keys.shape[1] - k, 0)
    least = np.partition(keys, place, axis=1)[:, place]
    # Only what can be among the best is sorted.
    rows, cols = np.nonzero((keys >= least[:, None]) & ~excluded)
    order = np.lexsort((ids[cols], -keys[rows, cols], rows))
    rows, cols = rows[order], cols[order]
    kept = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return rows[kept], cols[kept]


def ordered_groups(rows: DataFrame, keys: list[str], order: list[str], groups: int) -> GroupedData:
    """``rows`` grouped by ``keys``, so that a function that takes batches one by one gets a group's rows in ``order``.

    The number of partitions is explicit, so that Spark doesn't merge small partitions that hold much work.
    """
    return rows.repartition(min(max(groups, 1), MOST_PARTITIONS), *keys).sortWithinPartitions(*keys, *order).groupBy(*keys)


# ---------------------------------------------------------------------------
# Dot-product top-k

USERS_PER_BLOCK = 4096
ITEMS_AT_ONCE = 2048
USERS_AT_ONCE = 256
USER, SEEN, ITEM = range(3)


class _BestItems:
    """The ``k`` best items so far of a block of users."""

    def __init__(self, users: pa.Table, seen: pa.Table | None, dim: int, k: int):
        self.ids, self.x, self.k, self.dim = users["id"].to_numpy(), matrix(users, "x", dim), k, dim
        self.bonus = users["bonus"].to_pandas().to_numpy(dtype=np.float64, na_value=0.0)
        self.group = users["group"].to_pandas().to_numpy(dtype=np.float64, na_value=np.nan)
        self.length = np.sqrt((self.x * self.x).sum(axis=1))
        self.scores = np.full((len(self.ids), k), np.nan)
        self.items = np.full((len(self.ids), k), -1)
        self.compared = 0
        self.seen = pd.DataFrame({"row": [], "item": []}, dtype=np.int64)
        if seen is not None:
            row = pd.Index(self.ids).get_indexer(seen["id"].to_numpy())
            self.seen = pd.DataFrame({"row": row, "item": seen["item"].to_numpy()})[row >= 0].sort_values("item")

    def add(self, items: pa.RecordBatch) -> None:
        """Compare with the next items, none of which is longer than those before."""
        longest = items["length"][0].as_py()
        reach = self.length * longest * (1 + 1e-9) + np.maximum(self.bonus, 0.0)
        # Whoever has k items that no later one can reach is done; a tie might still go to a smaller id.
        least = self.scores[:, -1]
        users = np.flatnonzero(np.isnan(least) | (reach >= least * (1 - 1e-9 * np.sign(least))))
        if not len(users):
            return
        ids = items["id"].to_numpy()
        group = items["group"].to_pandas().to_numpy(dtype=np.float64, na_value=np.nan)
        vectors = matrix(items, "x", self.dim).T
        order = np.argsort(ids)
        begin, end = np.searchsorted(self.seen["item"], [ids[order[0]], ids[order[-1]] + 1])
        near = self.seen.iloc[begin:end]
        place = np.minimum(np.searchsorted(ids[order], near["item"]), len(ids) - 1)
        found = ids[order[place]] == near["item"].to_numpy()
        row, place = near["row"].to_numpy()[found], order[place[found]]
        by_row = np.argsort(row, kind="stable")
        row, place = row[by_row], place[by_row]
        # A few users at a time, so that memory doesn't grow with the block of users.
        for start in range(0, len(users), USERS_AT_ONCE):
            some = users[start : start + USERS_AT_ONCE]
            first, last = np.searchsorted(row, [some[0], some[-1] + 1])
            at = np.minimum(np.searchsorted(some, row[first:last]), len(some) - 1)
            here = some[at] == row[first:last]
            self._compare(some, ids, vectors, group, at[here], place[first:last][here])

    def _compare(self, users: np.ndarray, ids: np.ndarray, vectors: np.ndarray, group: np.ndarray, row: np.ndarray, place: np.ndarray) -> None:
        """Keep the best of what ``users`` have and of the new items, without the seen ones at ``row`` and ``place``."""
        scores = self.x[users] @ vectors
        scores = settle(scores + np.where(self.group[users, None] == group, self.bonus[users, None], 0.0))
        self.compared += scores.size
        scores = np.hstack([self.scores[users], scores])
        known = np.hstack([self.items[users], np.broadcast_to(ids, (len(users), len(ids)))])
        out = np.isnan(scores)
        out[row, self.k + place] = True
        keys = np.where(out, -np.inf, scores)
        bound = np.partition(keys, -self.k, axis=1)[:, -self.k]
        rows, cols = np.nonzero((keys >= bound[:, None]) & ~out)
        best = np.lexsort((known[rows, cols], -keys[rows, cols], rows))
        rows, cols = rows[best], cols[best]
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        rows, cols, rank = rows[rank < self.k], cols[rank < self.k], rank[rank < self.k]
        self.scores[users], self.items[users] = np.nan, -1
        self.scores[users[rows], rank], self.items[users[rows], rank] = scores[rows, cols], known[rows, cols]

    def batch(self) -> pa.RecordBatch:
        rows, rank = np.nonzero(~np.isnan(self.scores))
        found = [self.ids[rows], self.items[rows, rank], self.scores[rows, rank]]
        return pa.record_batch([pa.array(x) for x in found], ["user_id", "item_id", "score"])


def dot_top_k(
    users: DataFrame,
    items: DataFrame,
    dim: int,
    k: int = 5,
    exclude: DataFrame | None = None,
    user_bonus: DataFrame | None = None,
    block_rows: int = USERS_PER_BLOCK,
) -> DataFrame:
    """The ``k`` best items per user by ``user · item``, ranked 1..k.

    ``users`` and ``items`` are (id, features), each id once. ``exclude`` holds (user_id, item_id) pairs that may not be
    returned (seen items). ``user_bonus`` holds (id, bonus, group) for users, and items may carry a ``group`` column: an
    item in the user's group gets the user's bonus added to its score. Ties go to the smaller item id.

    A block of users meets the items in the order of their vectors' length, longest first. No score exceeds the product
    of both lengths, so users drop out as soon as the items left are too short to reach their ``k`` best.
    """
    spark = users.sparkSession
    ub, ib = plan_blocks(spark, [users.count(), items.count()], [block_rows, 1 << 40], [True, True])
    u = users.select("id", "features")
    if user_bonus is not None:
        u = u.join(user_bonus.select("id", "bonus", "group"), "id", "left")
    else:
        u = u.select("*", F.lit(None).alias("bonus"), F.lit(None).alias("group"))

    def rows(df: DataFrame, kind: int, at_u, at_i, vector: list, **given) -> DataFrame:
        kinds = {"id": "long", "item": "long", "length": "double", "bonus": "double", "group": "int"}
        known = [given.get(name, F.lit(None)).cast(type_).alias(name) for name, type_ in kinds.items()]
        return df.select(at_u.alias("ub"), at_i.alias("ib"), F.lit(kind).alias("kind"), *known, *vector)

    vector = feature_columns("x", dim)
    length = F.sqrt(sum((x * x for x in (F.col("features")[k].cast("double") for k in range(dim))), F.lit(0.0)))
    group = F.col("group") if "group" in items.columns else F.lit(None)
    together = rows(
        replicate(u, "__ib", ib), USER, block_of("id", ub), F.col("__ib"), vector,
        id=F.col("id"), bonus=F.col("bonus"), group=F.col("group"),
    ).unionByName(
        rows(replicate(items, "__ub", ub), ITEM, F.col("__ub"), block_of("id", ib), vector, id=F.col("id"), length=length, group=group)
    )
    if exclude is not None:
        at = block_of("user_id", ub), block_of("item_id", ib)
        together = together.unionByName(
            rows(exclude, SEEN, *at, null_features("x", dim), id=F.col("user_id"), item=F.col("item_id"))
        )

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[pa.RecordBatch]] = [[], []]
        best = None
        for batch in batches:
            kinds = batch["kind"].to_numpy()
            starts = np.searchsorted(kinds, [USER, SEEN, ITEM, ITEM + 1])
            for kind in (USER, SEEN):
                if starts[kind + 1] > starts[kind]:
                    if best:
                        raise RuntimeError("items came before the users that they are compared with")
                    held[kind].append(batch.slice(starts[kind], starts[kind + 1] - starts[kind]))
            if held[USER] and starts[ITEM] < len(batch):
                seen = pa.Table.from_batches(held[SEEN]) if held[SEEN] else None
                best = best or _BestItems(pa.Table.from_batches(held[USER]), seen, dim, k)
                for start in range(starts[ITEM], len(batch), ITEMS_AT_ONCE):
                    best.add(batch.slice(start, ITEMS_AT_ONCE))
        if best:
            yield best.batch()

    longest_first = together.withColumn("place", -F.col("length"))
    groups = ordered_groups(longest_first, ["ub", "ib"], ["kind", "place"], ub * ib)
    partial = groups.applyInArrow(task, "user_id long, item_id long, score double")
    ranked = top_k_per_group(partial, ["user_id"], [F.col("score").desc(), F.col("item_id").asc()], k)
    return ranked.select("user_id", F.col("rank").cast("int").alias("rank"), "item_id", "score")


# ---------------------------------------------------------------------------
# Distances


def total_pair_distance(factors: DataFrame, dim: int, block_rows: int = VECTORS_PER_BLOCK) -> DataFrame:
    """One row: ``users``, ``pairs`` = n(n-1)/2 and ``total``, the sum of
    Euclidean distances over unordered pairs of distinct ids.

    The vectors are written once, in blocks. Each pair of blocks is read by one task, so no vector is copied for the
    blocks that it meets, and no pair of ids is ever a row.
    """
    spark = factors.sparkSession
    n = factors.count()
    blocks = plan_blocks(spark, [n], [block_rows], [False])[0]
    while blocks * (blocks + 1) // 2 < 2 * _parallelism(spark) and blocks < n // 64:
        blocks += 1
    folder = share_blocks(factors.select(block_of("id", blocks).alias("block"), *feature_columns("x", dim)), "block", blocks)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in zip(batch["low"].to_pylist(), batch["high"].to_pylist(), strict=True):
                right = [matrix(x, "x", dim) for x in read_block(folder, high, CHUNK)]
                total = 0.0
                for left in read_block(folder, low, CHUNK):
                    x = matrix(left, "x", dim)
                    total += sum(float(tile.sum()) for y in right for _, tile in distance_tiles(x, y))
                yield pa.record_batch([pa.array([total / (2 if low == high else 1)])], ["total"])

    meetings = replicate(spark.range(blocks).select(F.col("id").cast("int").alias("low")), "high", blocks).where("low <= high")
    tasks = min(blocks * (blocks + 1) // 2, MOST_PARTITIONS)
    return meetings.repartition(tasks).mapInArrow(task, "total double").agg(
        F.lit(n).cast("long").alias("users"),
        F.lit(n * (n - 1) // 2).cast("long").alias("pairs"),
        F.coalesce(F.sum("total"), F.lit(0.0)).alias("total"),
    )


_PAIR_SCHEMA = "left_id long, right_id long, distance double"


def all_pair_distances(left: DataFrame, right: DataFrame, dim: int, block_rows: int = DEFAULT_BLOCK) -> DataFrame:
    """Every ordered (left_id, right_id) pair with its Euclidean distance.

    The output itself is quadratic; blocks bound each task's share of it.
    """
    spark = left.sparkSession
    lb, rb = plan_blocks(spark, [left.count(), right.count()], [block_rows, block_rows], [True, True])
    l_side = replicate(left.select(block_of("id", lb).alias("lb"), "id", *feature_columns("x", dim)), "rb", rb)
    r_side = replicate(
        right.select(block_of("id", rb).alias("rb"), F.col("id").alias("r_id"), *feature_columns("r_x", dim)),
        "lb",
        lb,
    )

    def task(key, lpdf: pd.DataFrame, rpdf: pd.DataFrame) -> pd.DataFrame:
        if lpdf.empty or rpdf.empty:
            return pd.DataFrame({"left_id": [], "right_id": [], "distance": []})
        a = lpdf["id"].to_numpy(np.int64)
        b = rpdf["r_id"].to_numpy(np.int64)
        d = distances(matrix(lpdf, "x", dim), matrix(rpdf, "r_x", dim))
        return pd.DataFrame({"left_id": np.repeat(a, len(b)), "right_id": np.tile(b, len(a)), "distance": d.reshape(-1)})

    return (
        l_side.groupBy("lb", "rb")
        .cogroup(r_side.groupBy("lb", "rb"))
        .applyInPandas(task, _PAIR_SCHEMA)
    )


# ---------------------------------------------------------------------------
# Nearest neighbors and sampled pair sums

_NN_SCHEMA = "item_id long, neighbor_id long, distance double"


def nearest_neighbors(factors: DataFrame, dim: int, k: int = 10, block_rows: int = DEFAULT_BLOCK) -> DataFrame:
    """For every id, its ``k`` nearest other ids by Euclidean distance, ranked 1..k.

    Exact: every block pair is compared and each task keeps only the k best
    candidates per row, so at most k rows per id and block leave a task.
    Ties go to the smaller neighbor id. Columns: item_id, rank, neighbor_id,
    distance.
    """
    spark = factors.sparkSession
    n = factors.count()
    lb, rb = plan_blocks(spark, [n, n], [block_rows, 4 * block_rows], [False, True])
    l_side = replicate(factors.select(block_of("id", lb).alias("lb"), "id", *feature_columns("x", dim)), "rb", rb)
    r_side = replicate(
        factors.select(block_of("id", rb).alias("rb"), F.col("id").alias("r_id"), *feature_columns("r_x", dim)),
        "lb",
        lb,
    )

    def task(key, lpdf: pd.DataFrame, rpdf: pd.DataFrame) -> pd.DataFrame:
        if lpdf.empty or rpdf.empty:
            return pd.DataFrame({"item_id": [], "neighbor_id": [], "distance": []})
        a = lpdf["id"].to_numpy(np.int64)
        b = rpdf["r_id"].to_numpy(np.int64)
        d = distances(matrix(lpdf, "x", dim), matrix(rpdf, "r_x", dim))
        d[a[:, None] == b[None, :]] = np.nan
        row, col = best_per_row(-d, b, k, np.isnan(d))
        return pd.DataFrame({"item_id": a[row], "neighbor_id": b[col], "distance": d[row, col]})

    partial = (
        l_side.groupBy("lb", "rb")
        .cogroup(r_side.groupBy("lb", "rb"))
        .applyInPandas(task, _NN_SCHEMA)
    )
    ranked = top_k_per_group(partial, ["item_id"], [F.col("distance").asc(), F.col("neighbor_id").asc()], k)
    return ranked.select("item_id", F.col("rank").cast("int").alias("rank"), "neighbor_id", "distance")


def sampled_total_pair_distance(
    factors: DataFrame,
    dim: int,
    samples: int = 400_000,
    seed: int = 42069,
) -> DataFrame:
    """Estimate of the sum of Euclidean distances over unordered pairs of distinct ids.

    Draws ``samples`` pairs of distinct ids uniformly with replacement, from
    seeded hashes of the sample number, and scales their mean distance by the
    pair count. The relative error is about (coefficient of variation of d) /
    sqrt(samples), whatever the number of ids, so the cost is fixed. Fewer
    than two ids have no pairs and a total of 0. Columns: users, pairs, total.
    """
    from latentrec.functions.hashing import unit_hash
    from latentrec.operators.indexing import ordered_index

    spark = factors.sparkSession
    n = factors.count()
    pairs = n * (n - 1) // 2
    if not pairs:
        return spark.createDataFrame([(n, 0, 0.0)], "users long, pairs long, total double")
    indexed = ordered_index(factors.select("id", "features"), ["id"], "pos")
    draws = spark.range(samples).select(
        F.floor(unit_hash(seed, F.lit("a"), F.col("id")) * F.lit(n)).cast("long").alias("a"),
        F.floor(unit_hash(seed, F.lit("b"), F.col("id")) * F.lit(n - 1)).cast("long").alias("b0"),
    ).withColumn("b", F.when(F.col("b0") >= F.col("a"), F.col("b0") + 1).otherwise(F.col("b0")))
    left = indexed.select(F.col("pos").alias("a"), F.col("features").alias("fa"))
    right = indexed.select(F.col("pos").alias("b"), F.col("features").alias("fb"))
    from latentrec.functions.vectors import distance

    est = draws.join(left, "a").join(right, "b").agg(F.avg(distance("fa", "fb", dim)).alias("m"))
    return est.select(
        F.lit(n).cast("long").alias("users"),
        F.lit(pairs).cast("long").alias("pairs"),
        (F.col("m") * F.lit(float(pairs))).alias("total"),
    )
