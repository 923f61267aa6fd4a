"""Streams survive a restart and a stop in the middle of a batch; merges don't depend on order or repeats."""

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from latentrec.operators import prepare
from latentrec.sources.tables import read_listens, read_ratings
from latentrec.streaming import listens as streams
from latentrec.streaming import ratings_merge

EVENTS = "user_id long, item_id long, rating double, timestamp long"


def _same(got, want):
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def _arrive(df, source, name):
    """``df`` as one more file of the folder."""
    df.coalesce(1).write.parquet(os.path.join(source, name))


def _parts(df, n):
    tagged = df.withColumn("p", F.pmod(F.xxhash64(*df.columns), F.lit(n)))
    return [tagged.where(F.col("p") == p).drop("p") for p in range(n)]


def test_listen_counts_continue_after_a_stop_in_the_middle_of_a_batch(spark, sf0001, scratch_dir):
    source, progress = os.path.join(scratch_dir, "source"), os.path.join(scratch_dir, "progress")
    parts = _parts(read_listens(spark, sf0001), 4)
    for k in (0, 1):
        _arrive(parts[k], source, f"part={k}")
    streams.start_listen_counts(spark, source, progress, files_per_batch=2).awaitTermination()
    for k in (2, 3):
        _arrive(parts[k], source, f"part={k}")
    # Corrupted for the test: the second batch fails while it reads this file.
    folder = os.path.join(source, "part=3")
    broken = next(os.path.join(folder, x) for x in os.listdir(folder) if x.endswith(".parquet"))
    with open(broken, "rb") as file:
        whole = file.read()
    with open(broken, "wb") as file:
        file.write(b"not Parquet")
    os.remove(os.path.join(folder, f".{os.path.basename(broken)}.crc"))
    with pytest.raises(StreamingQueryException):
        streams.start_listen_counts(spark, source, progress, files_per_batch=2).awaitTermination()
    _same(
        streams.listen_counts_table(spark, progress),
        prepare.label_counts(prepare.clean_listens(parts[0].unionByName(parts[1]))),
    )
    with open(broken, "wb") as file:
        file.write(whole)
    streams.start_listen_counts(spark, source, progress, files_per_batch=2).awaitTermination()
    _same(
        streams.listen_counts_table(spark, progress),
        prepare.label_counts(prepare.clean_listens(read_listens(spark, sf0001))),
    )


def test_cleaning_stream_keeps_or_quarantines_every_row(spark, sf0001, scratch_dir):
    source, out, progress = (os.path.join(scratch_dir, n) for n in ("source", "out", "progress"))
    for k, part in enumerate(_parts(read_listens(spark, sf0001), 4)):
        _arrive(part, source, f"part={k}")
        if k % 2:
            streams.start_listens_cleaning(spark, source, out, progress, files_per_batch=1).awaitTermination()
    clean = streams.cleaned_listens_table(spark, out)
    assert clean.count() + streams.quarantined_listens_table(spark, out).count() == read_listens(spark, sf0001).count()
    _same(clean, prepare.clean_listens(read_listens(spark, sf0001)))


def test_merge_does_not_depend_on_order_or_repeats(spark, sf0001, scratch_dir):
    ratings = read_ratings(spark, sf0001)
    parts = _parts(ratings, 3)
    for name, batches in (("a", parts), ("b", [*parts[::-1], parts[1]])):
        source, progress = os.path.join(scratch_dir, name), os.path.join(scratch_dir, f"{name}-progress")
        for k, batch in enumerate(batches):
            _arrive(batch, source, f"part={k}")
        ratings_merge.start_ratings_merge(spark, source, progress, files_per_batch=1).awaitTermination()
        _same(ratings_merge.interactions_table(spark, progress), prepare.interactions_last(ratings, keep_timestamp=True))


def test_late_older_event_does_not_revive_a_withdrawn_pair(spark, scratch_dir):
    source, progress = os.path.join(scratch_dir, "source"), os.path.join(scratch_dir, "progress")
    for k, rows in enumerate([[(1, 1, 0.0, 20), (1, 3, None, 9)], [(1, 1, 4.0, 10), (1, 2, 3.0, None)]]):
        _arrive(spark.createDataFrame(rows, EVENTS), source, f"part={k}")
        ratings_merge.start_ratings_merge(spark, source, progress).awaitTermination()
    assert [tuple(r) for r in ratings_merge.interactions_table(spark, progress).collect()] == [(1, 2, 3.0, None)]


def test_stream_tables_can_be_read_before_they_hold_rows(spark, scratch_dir):
    out = os.path.join(scratch_dir, "none")
    assert streams.listen_counts_table(spark, out).count() == 0
    assert ratings_merge.interactions_table(spark, out).count() == 0
    assert streams.cleaned_listens_table(spark, out).count() == 0
    assert streams.quarantined_listens_table(spark, out).count() == 0
