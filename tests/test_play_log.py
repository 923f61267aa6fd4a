"""Play-log cleaning, label dictionary and counts on a hand-made log."""

from latentrec.operators import prepare

# Invented play-log rows.
ROWS = [
    ("user_000001", "2009-01-01T00:00:00Z", "a1", "Ann", "t1", "Sun"),
    ("user_000001", "2009-01-01T00:00:00Z", "a1", "Ann", "t9", "Sun"),
    ("user_000001", "2009-01-01T00:00:00Z", "a2", "Bob", "t2", "Sun"),
    ("user_000002", "2009-01-01T00:00:00Z", "a1", "Ann", "t1", "Sun"),
    ("user_000002", "2009-01-01T00:00:00Z", None, "Bob", "t2", "Sun"),
    ("user_000002", "2009-01-01T00:00:00Z", "a2", "Bob", "t3", "Untitled"),
    ("user_000002", "2009-01-01T00:00:00Z", "a2", "Bob", "t4", "[Untitled]"),
    ("user_000002", "2009-01-01T00:00:00Z", "a2", "Bob", "t5", "untitled"),
    ("anonymous", "2009-01-01T00:00:00Z", "a2", "Bob", "t5", "x"),
    ("user_x1f", "2009-01-01T00:00:00Z", "a2", "Bob", "t5", "x"),
    ("USER_000123", "2009-01-01T00:00:00Z", "a2", "Bob", "t5", "y"),
    ("user_-42", "2009-01-01T00:00:00Z", "a2", "Bob", "t5", "y"),
    (" user_000101", "2009-01-01T00:00:00Z", "a2", "Bob", "t5", "y"),
    ("user_99999999999999999999", "2009-01-01T00:00:00Z", "a2", "Bob", "t5", "y"),
]
SCHEMA = "userid string, timestamp string, artid string, artname string, traid string, traname string"


def test_cleaning_dictionary_and_counts(spark):
    raw = spark.createDataFrame(ROWS[:8], SCHEMA)
    clean = prepare.clean_listens(raw)
    assert clean.count() == 5
    dictionary = {r.label: r.item_id for r in prepare.encode_labels(clean).collect()}
    assert dictionary == {"Sun - Ann": 0, "Sun - Bob": 1, "untitled - Bob": 2}
    counts = sorted(tuple(r) for r in prepare.play_counts(clean, prepare.encode_labels(clean)).collect())
    assert counts == [(1, 0, 2), (1, 1, 1), (2, 0, 1), (2, 2, 1)]


def test_listener_parsing(spark):
    raw = spark.createDataFrame(ROWS, SCHEMA)
    reasons = {r.userid: (r.reason, r.user_id) for r in prepare.classify_listens(raw).collect() if r.traname in ("x", "y")}
    assert reasons["anonymous"][0] == "bad_listener"
    assert reasons["user_x1f"][0] == "bad_listener"
    assert reasons[" user_000101"][0] == "bad_listener"
    assert reasons["user_99999999999999999999"][0] == "bad_listener"
    assert reasons["USER_000123"] == (None, 123)
    assert reasons["user_-42"] == (None, -42)


def test_every_row_kept_or_rejected_once(spark):
    raw = spark.createDataFrame(ROWS, SCHEMA)
    assert prepare.clean_listens(raw).count() + prepare.rejected_listens(raw).count() == len(ROWS)
