"""Physical plans keep filters at the scan, prune columns and stay JVM-side."""

from latentrec.plans import listens, ratings


def _formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_interaction_filters_reach_the_scan(spark, sf001):
    text = _formatted(ratings.current_interactions(spark, sf001))
    assert "PushedFilters: [IsNotNull(item_id), IsNotNull(rating)]" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_title_lookup_reads_two_catalog_columns(spark, sf001):
    text = _formatted(ratings.user_top_rated(spark, sf001))
    assert "ReadSchema: struct<item_id:bigint,title:string>" in text
    assert "WindowGroupLimit" in text


def test_play_log_cleaning_is_jvm_side(spark, sf001):
    text = _formatted(listens.most_played_tracks(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "WindowGroupLimit" in text
