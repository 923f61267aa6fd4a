"""Text readers on small invented files with awkward fields."""

import os

from latentrec.functions.listens import parse_listener_id
from latentrec.operators import factorize, recommend
from latentrec.operators.prepare import classify_listens
from latentrec.plans import ingest
from latentrec.sources import text


def _write(path, content: str, encoding="utf-8"):
    with open(path, "w", encoding=encoding, newline="") as f:
        f.write(content)
    return path


def test_catalog_csv_keeps_commas_quotes_and_spaces(spark, scratch_dir):
    # Invented catalog lines.
    path = _write(
        os.path.join(scratch_dir, "movies.csv"),
        'item_id,title,genres\n'
        '1,"Film, The (1995)",Drama\n'
        '2,"He said ""go"" (2001)",Comedy\n'
        '3, Leading space ,Drama\n'
        '4,,Drama\n',
    )
    rows = {r.item_id: r.title for r in text.read_catalog_csv(spark, path).collect()}
    assert rows == {1: "Film, The (1995)", 2: 'He said "go" (2001)', 3: " Leading space ", 4: None}
    out = ingest.ingest_catalog_csv(spark, path, os.path.join(scratch_dir, "out"))
    assert sorted((r.item_id, r.item_idx) for r in out.table.collect()) == [(1, 0), (2, 1), (3, 2), (4, 3)]


def test_pipe_catalog_latin1_and_extra_fields(spark, scratch_dir):
    # Invented catalog lines: 24 fields, one with two extra fields, a Latin-1 title.
    line1 = "1|Café \"Noir\" (1990)|" + "|".join(["0"] * 22)
    line2 = "2||" + "|".join(["0"] * 22) + "|x|y"
    path = _write(os.path.join(scratch_dir, "u.item"), line1 + "\n" + line2 + "\n", encoding="latin-1")
    rows = {r.item_id: r.title for r in text.read_catalog_pipe(spark, path, encoding="ISO-8859-1").collect()}
    assert rows == {1: 'Café "Noir" (1990)', 2: None}


def test_play_log_keeps_an_unmatched_quote(spark, scratch_dir):
    # Invented play-log lines; the second has an empty artist id.
    path = _write(
        os.path.join(scratch_dir, "plays.tsv"),
        'user_000001\t2009-01-01T00:00:00Z\ta1\tAnn\tt1\t"Sun\n'
        "user_000002\t2009-01-01T00:00:00Z\t\tBob\tt2\tMoon\n",
    )
    rows = text.read_play_log(spark, path).collect()
    assert rows[0].traname == '"Sun' and rows[1].artid is None
    out = ingest.ingest_play_log(spark, path, os.path.join(scratch_dir, "out"))
    assert (out.kept, out.rejected) == (1, 1)
    assert out.table.first().label == '"Sun - Ann'


def test_ratings_tsv_and_csv(spark, scratch_dir):
    # Invented rating lines, one with an empty timestamp and one unparseable.
    tsv = _write(os.path.join(scratch_dir, "u.data"), "7\t12\t4\t880000000\n8\t13\t3.5\t\n")
    rows = sorted(tuple(r) for r in text.read_ratings_tsv(spark, tsv).collect())
    assert rows == [(7, 12, 4.0, 880000000), (8, 13, 3.5, None)]
    csv = _write(
        os.path.join(scratch_dir, "ratings.csv"),
        "user_id,item_id,rating,timestamp\n7,42,3.5,1260000000\n8,,4,1\n9,43,x,1\n10,44,0,\n",
    )
    out = ingest.ingest_ratings_csv(spark, csv, os.path.join(scratch_dir, "out"))
    assert sorted(tuple(r) for r in out.table.collect()) == [(7, 42, 3.5, 1260000000), (10, 44, 0.0, None)]
    assert out.rejected == 2


def test_recommend_for_chosen_users(spark):
    rows = [(u, i, float(1 + (u * i) % 5)) for u in range(1, 8) for i in range(1, 9) if (u + i) % 3]
    inter = spark.createDataFrame(rows, "user_id long, item_id long, rating double")
    model = factorize.fit_als_explicit(inter, rank=3)
    recs = recommend.recommend_for_users(model, [2, 99], n=3).collect()
    assert {r.user_id for r in recs} == {2}
    assert [r.rank for r in sorted(recs, key=lambda r: r.rank)] == [1, 2, 3]


def test_typed_ratings_csv(spark, scratch_dir):
    # Invented rating lines; the header names do not matter, positions do.
    path = _write(os.path.join(scratch_dir, "r.csv"), "u,i,r,t\n1,2,4.5,100\n3,x,1,\n")
    rows = sorted(tuple(r) for r in text.read_ratings_csv(spark, path).collect())
    assert rows == [(1, 2, 4.5, 100), (3, None, 1.0, None)]


def test_median_counts_listed_users_without_ratings(spark):
    from latentrec.operators import profile

    inter = spark.createDataFrame([(1, 1, 5.0), (1, 2, 4.0), (2, 1, 3.0)], "user_id long, item_id long, rating double")
    catalog = spark.createDataFrame([(i, "t") for i in range(1, 5)], "item_id long, title string")
    users = spark.createDataFrame([(1,), (2,), (3,)], "user_id long")
    row = profile.median_activity(inter, catalog, users=users).first()
    assert row["users"] == 3 and row["median_items"] == 1.0 and row["share"] == 0.25


def test_blank_play_log_lines_and_odd_listener_ids_are_rejected(spark, scratch_dir):
    path = os.path.join(scratch_dir, "log.tsv")
    with open(path, "w") as out:
        out.write('user_000001\tt\ta\tArtist\tb\t"Song\n\n\t\t\t\t\t\n')
    reasons = [r["reason"] for r in classify_listens(text.read_play_log(spark, path)).collect()]
    assert reasons == [None, "missing_field", "missing_field"]
    odd = spark.createDataFrame([("user_12\n",), ("user_12",)], "userid string")
    assert [r[0] for r in odd.select(parse_listener_id("userid")).collect()] == [None, 12]
