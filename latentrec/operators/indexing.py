"""Dense ordered ids and contiguous tiles without a single-task window.

A global ``row_number()`` sorts every row in one task, and ``StringIndexer``
collects the dictionary on the driver. Here rows are range-partitioned on the
order key and sorted within each partition; after one checkpoint, each
partition's row count gives its offset, so the id of a row is its partition
offset plus its position inside the partition. Only one small row per
partition reaches the driver.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latentrec.operators.lineage import materialize

_PART = "__part"
_ROW = "__row"
BLOCK_ROWS = 1_000_000
MOST_BLOCKS = 10_000


def _order(cols) -> list[Column]:
    out = []
    for c in cols:
        out.append(F.col(c).asc_nulls_first() if isinstance(c, str) else c)
    return out


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ordered_index(
    df: DataFrame,
    order_by,
    index_col: str = "idx",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``index_col``: 0..n-1 in the order of ``order_by`` (nulls first).

    Rows equal on the order key get distinct, consecutive ids in an arbitrary
    but fixed order. The result is checkpointed, so the ids stay the same if
    parts of the plan are recomputed.
    """
    order = _order(order_by if isinstance(order_by, (list, tuple)) else [order_by])
    n = _partitions(df, num_partitions)
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_ROW, F.monotonically_increasing_id())
    )
    ranged = materialize(ranged)
    stats = (
        ranged.groupBy(_PART)
        .agg(F.count(F.lit(1)).alias("n"), F.min(_ROW).alias("first"))
        .collect()
    )
    offsets = []
    running = 0
    for row in sorted(stats, key=lambda r: r[_PART]):
        offsets.append((int(row[_PART]), running - int(row["first"])))
        running += int(row["n"])
    spark = df.sparkSession
    shift = spark.createDataFrame(offsets, f"{_PART} int, __shift long")
    return (
        ranged.join(F.broadcast(shift), _PART)
        .withColumn(index_col, F.col(_ROW) + F.col("__shift"))
        .drop(_PART, _ROW, "__shift")
    )


def tile(index: Column, n: int, k: int) -> Column:
    """Contiguous tile 0..k-1 of a dense 0-based index over ``n`` rows.

    The first ``n mod k`` tiles hold ``ceil(n/k)`` rows and the rest
    ``floor(n/k)``, the split of NumPy's ``array_split``.
    """
    q, r = divmod(n, k)
    if q == 0:
        return index.cast("int")
    big = r * (q + 1)
    return (
        F.when(index < F.lit(big), F.floor(index / F.lit(q + 1)))
        .otherwise(F.lit(r) + F.floor((index - F.lit(big)) / F.lit(q)))
        .cast("int")
    )


def contiguous_tiles(
    df: DataFrame,
    order_by,
    k: int,
    tile_col: str = "fold",
    num_partitions: int | None = None,
) -> DataFrame:
    """Cut the rows, in ``order_by`` order, into ``k`` contiguous tiles."""
    indexed = ordered_index(df, order_by, "__idx", num_partitions)
    n = indexed.count()
    return indexed.withColumn(tile_col, tile(F.col("__idx"), n, k)).drop("__idx")


def sequence_within(
    df: DataFrame,
    group_by: list[str],
    order_by,
    seq_col: str = "seq",
    num_partitions: int | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Number rows 1..n inside each group in ``order_by`` order.

    A group may hold a third of all rows, so no group is gathered whole: rows are dealt by group and by blocks of
    the global order. Only groups that reach into another block need their first row looked up, and there are no
    more of them than blocks, at most ``MOST_BLOCKS``.
    """
    order = list(group_by) + list(order_by if isinstance(order_by, (list, tuple)) else [order_by])
    indexed = ordered_index(df, order, "__idx", num_partitions)
    size = max(block_rows, indexed.count() // MOST_BLOCKS + 1)
    keys = [F.col(c).alias(f"__{c}") for c in group_by]
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"__{c}")) for c in group_by))
    cut = indexed.where(F.col("__idx") % size == 0).select(*keys).distinct()
    first = (
        indexed.join(F.broadcast(cut), same, "left_semi").groupBy(*keys).agg(F.min("__idx").alias("__first"))
    )
    in_block = F.min("__idx").over(Window.partitionBy(*group_by, F.floor(F.col("__idx") / size)))
    return (
        indexed.join(F.broadcast(first), same, "left")
        .withColumn(seq_col, F.col("__idx") - F.coalesce("__first", in_block) + F.lit(1))
        .select(*df.columns, seq_col)
    )
