"""Review reports: hand-built rows with junk stars, null keys and repeated
rows, and the full jobs against their reference SQL at sf0.01."""

import pytest

from oracle import check_against_sql
from quarry.operators import reviews as R
from quarry.plans import reviews as P

BUS = "business_id string, full_address string, categories string"
REV = "review_id string, user_id string, business_id string, stars string, text string"
USR = "user_id string, name string"


def test_junk_stars_count_as_zero_in_summary(spark):
    reviews = spark.createDataFrame(
        [("r1", "u1", "b1", "4", "t"), ("r2", "u1", "b1", "x", "t"),
         ("r3", "u2", None, "5", "t")], REV)
    row = R.rating_summary(reviews).collect()
    assert [(r.business_id, r.total_stars, r.review_count, r.avg_text) for r in row] == [
        ("b1", 4.0, 2, "2.00")]


def test_mean_text_rounds_half_even_on_binary_value(spark):
    # 2.005 is stored as 2.00499..., so it rounds down; 0.125 is exact and goes to even.
    reviews = spark.createDataFrame(
        [("r1", "u", "a", "2.005", ""), ("r2", "u", "b", "0.125", "")], REV)
    got = {r.business_id: r.avg_text for r in R.rating_summary(reviews).collect()}
    assert got == {"a": "2.00", "b": "0.12"}


def test_top_rated_skips_unknown_business_and_keeps_k(spark):
    reviews = spark.createDataFrame(
        [("r1", "u", "ghost", "5", ""), ("r2", "u", "b1", " 4 ", ""),
         ("r3", "u", "b2", "3", ""), ("r4", "u", "b2", "five", ""), ("r5", "u", "b3", "4.0", "")],
        REV)
    businesses = spark.createDataFrame(
        [("b1", "1 Main St", None), ("b1", "1 Main St", None), ("b2", "2 Main St", "Food"),
         ("b3", "3 Main St", "Bars")], BUS)
    got = [(r.business_id, r.avg_stars) for r in R.top_rated_businesses(reviews, businesses, 2)
           .collect()]
    assert got == [("b1", 4.0), ("b3", 4.0)]


def test_namesakes_stay_separate_and_case_matters(spark):
    reviews = spark.createDataFrame(
        [("r1", "u1", "b", "4", ""), ("r2", "u2", "b", "2", ""), ("r3", "u3", "b", "5", "")],
        REV)
    users = spark.createDataFrame([("u1", "Ann"), ("u2", "Ann"), ("u3", "ann"), ("u1", "Ann")],
                                  USR)
    got = sorted((r.user_id, r.avg_stars)
                 for r in R.user_average_by_name(reviews, users, "Ann").collect())
    assert got == [("u1", 4.0), ("u2", 2.0)]
    # The default name is the one held by most users.
    assert {r.user_id for r in R.user_average_by_name(reviews, users).collect()} == {"u1", "u2"}


def test_region_needle_needs_both_spaces(spark):
    businesses = spark.createDataFrame(
        [("a", "1 St\nAustin, TX 78701", None), ("b", "2 St Austin, TX", None),
         ("c", "3 St\nTXville, OH", None)], BUS)
    reviews = spark.createDataFrame(
        [("r1", "u", "a", "3", ""), ("r2", "u", "a", "4", ""), ("r3", "u", "b", "5", "")], REV)
    got = [(r.business_id, r.total_stars)
           for r in R.star_totals_in_region(reviews, businesses).collect()]
    assert got == [("a", 7.0)]


def test_zip_token_after_last_blank(spark):
    businesses = spark.createDataFrame(
        [("a", "1 St\nPalo Alto, CA 94301 ", None), ("b", "2 St\nPalo Alto, CA 94301", None),
         ("c", "Montreal, QC H2X 1Y4", None), ("d", None, None)], BUS)
    got = [(r.zip, r.business_count) for r in R.top_zip_codes(businesses).collect()]
    assert got == [("94301", 2), ("1Y4", 1)]


def test_sunnyvale_matches_ny(spark):
    businesses = spark.createDataFrame(
        [("a", "1 St SUNNYVALE, CA", None), ("b", "Albany, ny", None), ("c", None, None)], BUS)
    assert [r.business_id for r in R.businesses_matching(businesses).collect()] == ["a"]


@pytest.mark.parametrize("name", [
    "top_rated_businesses", "user_average_by_name", "reviews_at_location",
    "most_active_reviewers", "star_totals_in_region", "count_by_address",
    "businesses_matching", "top_zip_codes", "highest_average_ratings",
    "lowest_average_ratings", "rating_summary", "tagged_business_reviews",
    "review_length_by_stars", "monthly_reviewer_activity", "business_category_ratings"])
def test_job_matches_reference_sql(spark, sf001, name):
    df = getattr(P, name)(spark, sf001)
    assert check_against_sql(df, sf001, getattr(P, name.upper() + "_SQL")) > 0


def test_all_average_ratings_is_totally_ordered(spark, sf001):
    rows = P.all_average_ratings(spark, sf001).collect()
    keys = [(-r.avg_stars, r.business_id) for r in rows]
    assert keys == sorted(keys)
    assert check_against_sql(P.all_average_ratings(spark, sf001), sf001,
                             P.ALL_AVERAGE_RATINGS_SQL, ordered=True) == len(rows)


def test_tagged_rows_of_a_business_share_one_file(spark, sf001):
    from pyspark.sql import functions as F
    df = P.tagged_business_reviews(spark, sf001).select(
        "business_id", F.col("_metadata.file_path").alias("file"))
    per_key = df.groupBy("business_id").agg(F.countDistinct("file").alias("files"))
    assert per_key.where("files > 1").count() == 0


def test_monthly_activity_running_total(spark):
    import datetime as dt
    rows = [("r1", "u1", dt.date(2024, 1, 5)), ("r2", "u1", dt.date(2024, 1, 9)),
            ("r3", "u1", dt.date(2024, 3, 1)), ("r4", "u2", dt.date(2024, 2, 2))]
    df = spark.createDataFrame(rows, "review_id string, user_id string, review_date date")
    got = sorted((r.user_id, str(r.month), r.reviews, r.running_total)
                 for r in R.monthly_reviewer_activity(df).collect())
    assert got == [("u1", "2024-01-01", 2, 2), ("u1", "2024-03-01", 1, 3),
                   ("u2", "2024-02-01", 1, 1)]


def test_category_ratings_count_each_category_once(spark):
    businesses = spark.createDataFrame(
        [("a", "x", "Food, Bars, Food"), ("a", "x", "Food, Bars, Food"), ("b", "y", None),
         ("c", "z", "Bars")], BUS)
    reviews = spark.createDataFrame(
        [("r1", "u", "a", "4", ""), ("r2", "u", "a", "x", ""), ("r3", "u", "c", "2", ""),
         ("r4", "u", "b", "5", ""), ("r5", "u", "ghost", "1", "")], REV)
    got = sorted((r.category, r.business_count, r.review_count, r.avg_stars)
                 for r in R.business_category_ratings(reviews, businesses).collect())
    assert got == [("Bars", 2, 2, 3.0), ("Food", 1, 1, 4.0)]
