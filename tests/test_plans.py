"""Plan shape and partition invariance of the relational jobs."""

import pytest

from oracle import assert_same_rows
from quarry.operators import lexicon as L
from quarry.operators import reviews as R
from quarry.operators import text as T
from quarry.plans import reviews, text


def test_filters_reach_the_scan(spark, sf001):
    df = reviews.star_totals_in_region(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "StringContains(full_address, TX )" in plan
    assert "ReadSchema: struct<business_id:string,stars:string>" in plan


@pytest.mark.parametrize("parts", [1, 7])
def test_partition_invariance(spark, sf001, parts):
    rv = spark.read.parquet(f"{sf001}/reviews.parquet")
    bz = spark.read.parquet(f"{sf001}/businesses.parquet")
    lex = spark.read.parquet(f"{sf001}/lexicon.parquet")
    base = {
        "summary": R.rating_summary(rv),
        "top": R.top_rated_businesses(rv, bz),
        "profile": T.word_length_profile(rv, L.pos_classes(lex)),
    }
    moved = {
        "summary": R.rating_summary(rv.repartition(parts)),
        "top": R.top_rated_businesses(rv.repartition(parts), bz.repartition(parts)),
        "profile": T.word_length_profile(rv.repartition(parts), L.pos_classes(lex)),
    }
    for k in base:
        assert_same_rows([tuple(r) for r in moved[k].collect()],
                         [tuple(r) for r in base[k].collect()])
