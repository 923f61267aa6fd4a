"""Groups of near-duplicate documents by fast similarity sketching.

Every text becomes a set of word shingles and a sketch. In each round every shingle is placed into a
random bin; a bin keeps its smallest value of the first round that reached it. Later rounds go
through the bins one by one, so that every coordinate is filled however small the set is. Sketches
agree in a coordinate about as often as their sets are similar.

Bands of coordinates bring similar texts together. Candidates are confirmed on their full sets.
Large groups are first tied to one document of each band. Documents which that leaves outside are then
compared with the other groups in their bands, in blocks of bounded size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latentrec.llm.components import connected_components
from latentrec.llm.storage import stored
from latentrec.llm.words import Words, by_slices, space_separated
from latentrec.sources.tables import read_table

BANDS, ROWS = 40, 6
COORDINATES = BANDS * ROWS
BLOCK = 2000
BLOCK_SHINGLES = 1_000_000
SIGNATURE = "struct<n_shingles:bigint,set_digest:binary,bands:array<bigint>,sketch:binary>"
_EMPTY = np.uint64(2**64 - 1)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _joined(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` words."""
    n = len(hashes) - width + 1
    out = np.full(max(n, 0), width, np.uint64)
    for k in range(width if n > 0 else 0):
        out = _mixed(out * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + n])
    return out


def shingle_sets(words: Words, width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text; of fewer words, the whole sequence is one shingle."""
    hashes = words.hashes()
    runs = _joined(hashes, width)
    sets = []
    for start, end in zip(words.starts[:-1].tolist(), words.starts[1:].tolist(), strict=True):
        if end - start >= width:
            sets.append(np.unique(runs[start : end - width + 1]))
        else:
            sets.append(_joined(hashes[start:end], end - start) if end > start else runs[:0])
    return sets


def similarity_sketches(sets: list[np.ndarray], size: int = COORDINATES) -> np.ndarray:
    """One row of ``size`` filled coordinates for every set; empty sets have none and keep the largest number."""
    sketch = np.full((len(sets), size), _EMPTY, np.uint64)
    flat = sketch.reshape(-1)
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    elements = np.concatenate([*sets, np.zeros(0, np.uint64)])
    for turn in range(2 * size):
        if not len(elements):
            break
        values = _mixed(elements + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2**64))
        bins = (values % np.uint64(size)).astype(np.int64) if turn < size else turn - size
        np.minimum.at(flat, owner * size + bins, (np.uint64(turn) << np.uint64(48)) | (values >> np.uint64(16)))
        open_sets = np.zeros(len(sets), bool)
        left = np.unique(owner)
        open_sets[left] = (sketch[left] == _EMPTY).any(axis=1)
        kept = open_sets[owner]
        elements, owner = elements[kept], owner[kept]
    return sketch


def _signatures(texts: pa.Array, width: int) -> pa.StructArray:
    sets = shingle_sets(space_separated(pc.ascii_lower(texts)), width)
    sketch = similarity_sketches(sets)
    bands = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(sets), 1))
    for k in range(ROWS):
        bands = _mixed(bands * np.uint64(0x9E3779B97F4A7C15) + sketch[:, k::ROWS])
    filled = np.array([len(x) > 0 for x in sets], bool)
    starts = np.concatenate([[0], np.cumsum(filled * BANDS)]).astype(np.int32)
    return pa.StructArray.from_arrays(
        [
            pa.array([len(x) for x in sets], pa.int64()),
            pa.array([hashlib.blake2b(x, digest_size=16).digest() if len(x) else None for x in sets], pa.binary()),
            pa.ListArray.from_arrays(starts, bands[filled].reshape(-1).view(np.int64)),
            pa.array([row.tobytes() for row in sketch.astype(np.uint8)], pa.binary()),
        ],
        ["n_shingles", "set_digest", "bands", "sketch"],
    )


def _block_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one block after the other; they come sorted by block."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch["block"].to_numpy()
        starts = np.flatnonzero(np.concatenate([keys[:1] == keys[:1], keys[1:] != keys[:-1]])).tolist()
        for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
            if held and held[-1]["block"][0].as_py() != keys[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def _similar_groups(rows: pa.Table, similarity: float) -> pa.RecordBatch:
    """For each query of a block, the other components in which some sketch is similar enough.

    The sketches' estimate lies under the similarity by four standard errors for one pair in 30,000.
    """
    least = (similarity - 4 * (similarity * (1 - similarity) / COORDINATES) ** 0.5) * COORDINATES
    node, group, n = (rows[x].to_numpy() for x in ("node", "component", "n_shingles"))
    asks = rows["asks"].to_numpy()
    sketch = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint8).reshape(len(rows), COORDINATES)
    targets = np.flatnonzero(~asks)
    queries, groups = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for q in np.flatnonzero(asks):
        sizes = np.minimum(n[targets], n[q]) >= similarity * np.maximum(n[targets], n[q])
        t = targets[(group[targets] != group[q]) & sizes]
        found = np.unique(group[t[(sketch[t] == sketch[q]).sum(axis=1) >= least]])
        queries.append(np.full(len(found), node[q]))
        groups.append(found)
    return pa.record_batch([np.concatenate(queries), np.concatenate(groups)], ["a", "b"])


def _linked_members(rows: pa.Table, similarity: float) -> pa.RecordBatch:
    """For each query of a block, one target whose full shingle set is similar enough, if there is any.

    A block's targets belong to one component, so one link ties the query to all of them.
    """
    node, asks, sets = rows["node"].to_numpy(), rows["asks"].to_numpy(), rows["shingles"].to_pylist()
    targets = np.flatnonzero(~asks)
    sizes = np.array([len(sets[t]) // 8 for t in targets], np.int64)
    shingles = np.frombuffer(b"".join(sets[t] for t in targets), np.uint64)
    order = np.argsort(shingles, kind="stable")
    owners, shingles = np.repeat(np.arange(len(targets)), sizes)[order], shingles[order]
    left, right = [], []
    for q in np.flatnonzero(asks):
        own = np.frombuffer(sets[q], np.uint64)
        first = np.searchsorted(shingles, own, "left")
        n = np.searchsorted(shingles, own, "right") - first
        at = np.repeat(first - (np.cumsum(n) - n), n) + np.arange(n.sum())
        common = np.bincount(owners[at], minlength=len(targets))
        linked = np.flatnonzero(100 * common >= round(100 * similarity) * (sizes + len(own) - common))
        left.extend([node[q]] * len(linked[:1]))
        right.extend(node[targets[linked[:1]]])
    return pa.record_batch([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["a", "b"])


def _in_blocks(
    members: DataFrame,
    details: DataFrame,
    per_block: int,
    compare: Callable[[pa.Table, float], pa.RecordBatch],
    similarity: float,
) -> DataFrame:
    """Distinct pairs (a, b) that ``compare`` finds between the queries and the targets of each key.

    ``members`` has key, node, component, weight and asks (true for queries). Every key is laid out as a grid of
    blocks with a total weight of about ``per_block`` on either side; ``details`` adds what a node is compared by.
    """
    asks = F.col("asks")
    grid = members.groupBy("key").agg(
        F.ceil(F.sum(F.when(asks, F.col("weight"))) / per_block).alias("rows"),
        F.ceil(F.sum(F.when(~asks, F.col("weight"))) / per_block).alias("columns"),
    )

    def cells(count: str, everywhere: Column) -> Column:
        """All cells along one side of the grid, or the node's own."""
        own = F.array(F.pmod(F.xxhash64("node"), count))
        return F.explode(F.when(everywhere, F.sequence(F.lit(0).cast("long"), F.col(count) - 1)).otherwise(own))

    rows = (
        members.join(grid.where("rows > 0 and columns > 0"), "key")
        .withColumn("row", cells("rows", ~asks))
        .withColumn("column", cells("columns", asks))
        .select(F.xxhash64("key", "row", "column").alias("block"), "node", "component", "asks")
        .join(details, "node")
        .repartition("block")
        .sortWithinPartitions("block")
    )
    return rows.mapInArrow(
        lambda batches: (compare(block, similarity) for block in _block_tables(batches)), "a long, b long"
    ).distinct()


def _full_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """``node`` and ``shingles``, the whole set as bytes, of the documents that ``wanted`` names."""

    def sets(texts: pa.Array) -> pa.Array:
        return by_slices(
            texts,
            lambda x: pa.array(
                [s.tobytes() for s in shingle_sets(space_separated(pc.ascii_lower(x)), width)], pa.binary()
            ),
        )

    return (
        docs.join(wanted, docs["id"] == wanted["node"], "left_semi")
        .select(F.col("id").alias("node"), F.arrow_udf(sets, "binary")("text").alias("shingles"))
        .groupBy("node")
        .agg(F.max("shingles").alias("shingles"))
    )


def _confirmed(pairs: DataFrame, docs: DataFrame, width: int, similarity: float) -> DataFrame:
    """The pairs (a, b) of document ids whose full shingle sets are similar enough."""

    def linked(left: pa.Array, right: pa.Array) -> pa.Array:
        found = []
        for a, b in zip(left, right, strict=True):
            x, y = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            common = len(x) + len(y) - len(np.union1d(x, y))
            found.append(100 * common >= round(100 * similarity) * (len(x) + len(y) - common))
        return pa.array(found, pa.bool_())

    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "candidate-documents")
    full = _full_sets(docs, wanted, width)
    return (
        pairs.join(full.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b")
        .join(full.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a")
        .where(F.arrow_udf(linked, "boolean")("left", "right"))
        .select("a", "b")
    )


def _outside_links(
    crowded: DataFrame, nodes: DataFrame, components: DataFrame, docs: DataFrame, width: int, similarity: float
) -> DataFrame:
    """Links (a, b) between components that share a band.

    In every band the documents outside its largest component are compared with all others by their sketches. That
    gives pairs of a document and a component, not of documents. Full sets then decide, one component at a time.
    """
    grouped = nodes.select("node", "n_shingles").join(components, "node", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "node"))
    placed = crowded.select(F.col("band").alias("key"), "node").join(grouped, "node")
    main = (
        placed.groupBy("key", "component")
        .agg(F.count("*").alias("n"))
        .groupBy("key")
        .agg(F.max(F.struct("n", "component"))["component"].alias("main"), F.count("*").alias("parts"))
        .where("parts > 1")
    )
    split = stored(placed.join(main, "key"), "near-duplicate-split-bands")
    members = split.select("key", "node", "component", "main", F.lit(1).alias("weight"), F.lit(False).alias("asks"))
    members = members.unionByName(members.where("component != main").withColumn("asks", F.lit(True)))
    similar = stored(
        _in_blocks(members, nodes.select("node", "n_shingles", "sketch"), BLOCK, _similar_groups, similarity),
        "near-duplicate-outside",
    )
    asked = similar.select(F.col("b").alias("key"), F.col("a").alias("node"), F.lit(True).alias("asks"))
    known = grouped.select(F.col("component").alias("key"), "node", F.lit(False).alias("asks"))
    rivals = stored(
        asked.unionByName(known.join(asked.select("key").distinct(), "key", "left_semi"))
        .join(grouped.select("node", "component", F.col("n_shingles").alias("weight")), "node"),
        "near-duplicate-rivals",
    )
    full = _full_sets(docs, rivals.select("node").distinct(), width)
    return _in_blocks(rivals, full, BLOCK_SHINGLES, _linked_members, similarity)


def near_duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Documents are linked when the Jaccard similarity of their sets of ``width``-word shingles (A-Z in lower
    case) is at least ``similarity``. component_id is the smallest id reachable over links; the document with
    that id is kept. Null, empty and blank texts have no shingles and stand alone. Rows that share an id
    count as one document; rows without an id stand alone and are kept, with a null component_id.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sign = F.arrow_udf(lambda texts: by_slices(texts, lambda x: _signatures(x, width)), SIGNATURE)
    signed = stored(docs.select("id", sign("text").alias("s")).select("id", "s.*"), "near-duplicate-signatures")
    # Texts with equal sets share one node, so exact copies never meet in pairs.
    nodes = stored(
        signed.where("id is not null and n_shingles > 0")
        .groupBy("set_digest")
        .agg(F.min("id").alias("node"), *(F.first(x).alias(x) for x in ("n_shingles", "bands", "sketch"))),
        "near-duplicate-nodes",
    )
    banded = nodes.select("node", "n_shingles", F.explode("bands").alias("band"))
    shared = (
        banded.groupBy("band")
        .agg(F.min(F.struct("node", "n_shingles")).alias("hub"), F.count("*").alias("n"))
        .where("n > 1")
        .select("band", "hub")
    )
    crowded = stored(banded.join(shared, "band"), "near-duplicate-bands")
    sizes_fit = F.least("n_shingles", "hub.n_shingles") >= similarity * F.greatest("n_shingles", "hub.n_shingles")
    to_hubs = stored(
        crowded.where(F.col("node") != F.col("hub.node"))
        .where(sizes_fit)
        .select(F.col("hub.node").alias("a"), F.col("node").alias("b"))
        .distinct(),
        "near-duplicate-hub-pairs",
    )
    components = connected_components(_confirmed(to_hubs, docs, width, similarity))
    links = _outside_links(crowded, nodes, components, docs, width, similarity)
    components = connected_components(
        components.select(F.col("component").alias("a"), F.col("node").alias("b")).unionByName(links)
    )
    # A repeated id can belong to several nodes; copies of one text share the node of the smallest id.
    by_digest = nodes.select("set_digest", "node").join(components, "node", "left")
    return (
        signed.join(
            by_digest.select("set_digest", F.coalesce("component", "node").alias("component")), "set_digest", "left"
        )
        .withColumn("component_id", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")))
        .select(
            F.col("id").alias("doc_id"),
            "n_shingles",
            "component_id",
            F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"),
        )
    )


def drop_near_duplicates(docs: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """One row of each near-duplicate group, with the columns it came with; ``docs`` has doc_id and text.

    Every row counts by its text, also where ids repeat or are missing. The row with the smallest id stays, one
    without an id only if no other has one. Texts without words stay, but only once for each id.
    """
    row = "near_duplicate_row"
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "near-duplicate-rows")
    groups = near_duplicate_groups(rows, row, width=width, similarity=similarity)
    members = groups.withColumnRenamed("doc_id", row).join(rows.select(row, "doc_id"), row)
    worded = F.col("n_shingles") > 0
    members = stored(
        members.select(
            row,
            F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", row).alias("place"),
            F.when(worded | F.col("doc_id").isNull(), F.col("component_id")).alias("component"),
            F.when(~worded, F.col("doc_id")).alias("wordless_id"),
        ),
        "near-duplicate-members",
    )
    kept = members.groupBy("component", "wordless_id").agg(F.min("place")[row].alias(row))
    dropped = stored(members.select(row).join(kept.select(row), row, "left_anti"), "near-duplicate-dropped")
    return rows.join(dropped, row, "left_anti").select(docs.columns)


def corpus_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole corpus on shingles of two words."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), width=2)
