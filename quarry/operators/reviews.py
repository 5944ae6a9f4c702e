"""Reports over a business directory, its reviewers and their reviews.

Inputs are DataFrames shaped like ``businesses(business_id, full_address,
categories)``, ``reviewers(user_id, name)`` and ``reviews(review_id, user_id,
business_id, stars, text)`` with ``stars`` as raw text.

Plan shape used throughout: reviews, the large and skewed table (one business
or one user may own a large share of rows), are aggregated first, so that
partial aggregation collapses hot keys before any shuffle; the dimension
table is de-duplicated and joined to the aggregated rows afterwards. Every
top-k breaks ties on the key ascending, so results are deterministic, and runs
as ``orderBy(...).limit(k)``, which Spark executes as a per-partition bounded
heap (``TakeOrderedAndProject``) rather than a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.stars import star_value
from quarry.functions.text import whitespace_tokens


def _distinct_ids(df: DataFrame, key: str) -> DataFrame:
    return df.select(key).where(F.col(key).isNotNull()).distinct()


def _first_per_key(df: DataFrame, key: str, *cols: str) -> DataFrame:
    """One row per key; rows equal in the key are copies, so any one will do."""
    return df.select(key, *cols).where(F.col(key).isNotNull()).dropDuplicates([key])


def business_star_stats(reviews: DataFrame, on_bad: str = "null") -> DataFrame:
    """Per business id: ``total_stars``, ``rated`` (reviews with a star value),
    ``review_count`` (all rows) and ``avg_stars``. Rows with a null business id
    are ignored. ``on_bad`` is the star policy of :func:`star_value`."""
    s = star_value("stars", on_bad)
    return (
        reviews.where(F.col("business_id").isNotNull())
        .select("business_id", s.alias("s"))
        .groupBy("business_id")
        .agg(F.sum("s").alias("total_stars"), F.count("s").alias("rated"),
             F.count(F.lit(1)).alias("review_count"), F.avg("s").alias("avg_stars"))
    )


def top_rated_businesses(reviews: DataFrame, businesses: DataFrame, k: int = 10) -> DataFrame:
    """The k known businesses with the highest mean stars, with address and categories."""
    means = business_star_stats(reviews).where(F.col("avg_stars").isNotNull())
    dims = _first_per_key(businesses, "business_id", "full_address", "categories")
    return (
        means.join(dims, "business_id")
        .orderBy(F.desc("avg_stars"), F.asc("business_id"))
        .limit(k)
        .select("business_id", "full_address", "categories", "avg_stars")
    )


def most_common_name(reviewers: DataFrame) -> DataFrame:
    """One row, ``name``: the non-null name held by most distinct user ids,
    ties to the smallest name."""
    return (
        reviewers.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.countDistinct("user_id").alias("holders"))
        .orderBy(F.desc("holders"), F.asc("name"))
        .limit(1)
        .select("name")
    )


def user_average_by_name(reviews: DataFrame, reviewers: DataFrame,
                         name: str | None = None) -> DataFrame:
    """Mean stars of every reviewer with exactly ``name``; namesakes stay separate.

    Without a name, the most common one is used; it is found by a one-row
    join, so nothing is collected to the driver.
    """
    named = reviewers.select("user_id", "name").where(F.col("user_id").isNotNull())
    if name is None:
        named = named.join(most_common_name(reviewers), "name")
    else:
        named = named.where(F.col("name") == F.lit(name))
    users = named.dropDuplicates(["user_id"])
    means = (
        reviews.join(users.select("user_id"), "user_id", "left_semi")
        .select("user_id", star_value("stars").alias("s"))
        .where(F.col("s").isNotNull())
        .groupBy("user_id")
        .agg(F.avg("s").alias("avg_stars"))
    )
    return means.join(users, "user_id").select("user_id", "name", "avg_stars")


def reviews_at_location(reviews: DataFrame, reviewers: DataFrame, businesses: DataFrame,
                        needle: str = "Stanford", k: int = 10) -> DataFrame:
    """The k smallest ``(user_id, stars)`` pairs among reviews of businesses
    whose address contains ``needle``, written by known reviewers.

    The selective business filter is applied first, then the reviewer check;
    both are semi joins against de-duplicated ids, so repeated dimension rows
    never multiply reviews.
    """
    places = _distinct_ids(businesses.where(F.col("full_address").contains(needle)),
                           "business_id")
    known = _distinct_ids(reviewers, "user_id")
    return (
        reviews.join(places, "business_id", "left_semi")
        .join(known, "user_id", "left_semi")
        .select("user_id", star_value("stars").alias("stars"))
        .where(F.col("stars").isNotNull())
        .orderBy(F.asc("user_id"), F.asc("stars"))
        .limit(k)
    )


def most_active_reviewers(reviews: DataFrame, reviewers: DataFrame, k: int = 5) -> DataFrame:
    """The k known reviewers with the most review rows, with name and count."""
    counts = reviews.groupBy("user_id").agg(F.count(F.lit(1)).alias("review_count"))
    names = _first_per_key(reviewers, "user_id", "name")
    return (
        counts.join(names, "user_id")
        .orderBy(F.desc("review_count"), F.asc("user_id"))
        .limit(k)
        .select("user_id", "name", "review_count")
    )


def star_totals_in_region(reviews: DataFrame, businesses: DataFrame,
                          needle: str = " TX ") -> DataFrame:
    """Sum of star values per business whose address contains ``needle``."""
    places = _distinct_ids(businesses.where(F.col("full_address").contains(needle)),
                           "business_id")
    sums = business_star_stats(reviews).where(F.col("rated") > 0)
    return sums.join(places, "business_id", "left_semi").select("business_id", "total_stars")


def count_by_address(businesses: DataFrame, needle: str = "Palo Alto") -> DataFrame:
    """Business rows per distinct full address containing ``needle``."""
    return (
        businesses.where(F.col("full_address").contains(needle))
        .groupBy("full_address")
        .agg(F.count(F.lit(1)).alias("business_count"))
    )


def businesses_matching(businesses: DataFrame, needle: str = "NY") -> DataFrame:
    """Id and address of every business row whose address contains ``needle``."""
    return businesses.where(F.col("full_address").contains(needle)).select(
        "business_id", "full_address")


def top_zip_codes(businesses: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent last address tokens (the postcode position)."""
    trimmed = F.regexp_replace("full_address", r"\s+$", "")
    token = F.regexp_extract(trimmed, r"([^ \t\r\n]*)$", 1)
    return (
        businesses.where(F.col("full_address").isNotNull())
        .select(token.alias("zip"))
        .groupBy("zip")
        .agg(F.count(F.lit(1)).alias("business_count"))
        .orderBy(F.desc("business_count"), F.asc("zip"))
        .limit(k)
    )


def average_ratings(reviews: DataFrame, on_bad: str = "null") -> DataFrame:
    """``(business_id, avg_stars)`` for every business id in the reviews."""
    return (business_star_stats(reviews, on_bad)
            .where(F.col("avg_stars").isNotNull())
            .select("business_id", "avg_stars"))


def highest_average_ratings(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The k business ids with the highest mean stars, from reviews alone."""
    return average_ratings(reviews).orderBy(F.desc("avg_stars"), F.asc("business_id")).limit(k)


def lowest_average_ratings(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The k business ids with the lowest mean stars, from reviews alone."""
    return average_ratings(reviews).orderBy(F.asc("avg_stars"), F.asc("business_id")).limit(k)


def all_average_ratings(reviews: DataFrame) -> DataFrame:
    """Every business id by mean stars, descending; junk stars count as 0.0.

    The total order is a range-partitioned sort, so it scales with the data and
    the written part files follow rank order.
    """
    return average_ratings(reviews, on_bad="zero").orderBy(
        F.desc("avg_stars"), F.asc("business_id"))


def rating_summary(reviews: DataFrame) -> DataFrame:
    """Per business id: star sum, row count, mean and the mean as ``#0.00`` text.

    Junk stars count as 0.0. ``format_number`` rounds half to even on the exact
    binary value of the mean.
    """
    stats = business_star_stats(reviews, on_bad="zero")
    mean = F.col("total_stars") / F.col("review_count")
    return stats.select(
        "business_id", "total_stars", "review_count", mean.alias("avg_stars"),
        F.expr("format_number(total_stars / review_count, '#0.00')").alias("avg_text"))


def tagged_business_reviews(reviews: DataFrame, businesses: DataFrame,
                            needle: str = "Palo") -> DataFrame:
    """Bag union of tagged review bodies and tagged businesses whose address
    contains ``needle``: ``rev::<text>`` and ``bus::<categories> <address>``."""
    revs = reviews.where(F.col("business_id").isNotNull()).select(
        "business_id", F.concat(F.lit("rev::"), F.col("text")).alias("tagged"))
    bus = businesses.where(F.col("full_address").contains(needle)).select(
        "business_id",
        F.concat(F.lit("bus::"), F.coalesce(F.col("categories"), F.lit("")), F.lit(" "),
                 F.col("full_address")).alias("tagged"))
    return revs.unionByName(bus)


def review_length_by_stars(reviews: DataFrame) -> DataFrame:
    """Per star value: review rows and the mean number of whitespace tokens of
    their texts, to relate how long reviews are to how they rate. Rows whose
    stars are not a number are left out."""
    return (reviews.select(star_value("stars").alias("stars"),
                           F.size(whitespace_tokens("text")).alias("words"))
            .where(F.col("stars").isNotNull())
            .groupBy("stars")
            .agg(F.count(F.lit(1)).alias("review_count"), F.avg("words").alias("avg_words")))


def monthly_reviewer_activity(reviews: DataFrame) -> DataFrame:
    """Per reviewer and calendar month of ``review_date``: review rows that month
    and the reviewer's running total up to it.

    Rows are first counted per (user, month), so the running-total window only
    sees one row per month of each reviewer, however many reviews a prolific
    reviewer writes.
    """
    monthly = (reviews.select("user_id", F.trunc("review_date", "month").alias("month"))
               .groupBy("user_id", "month").agg(F.count(F.lit(1)).alias("reviews")))
    w = Window.partitionBy("user_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("running_total", F.sum("reviews").over(w))


def business_category_ratings(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Per category name: businesses with at least one rated review, rated
    reviews, and their mean stars. Categories are the ``', '``-separated names
    of each known business (a name repeated in one list counts once), and each
    review counts once for every category of its business.

    Stars are summed per business first; only those per-business sums are
    spread over the (few) categories of each business and summed again, so a
    popular category or a hot business never moves review rows.
    """
    stats = business_star_stats(reviews).where(F.col("rated") > 0).select(
        "business_id", "total_stars", "rated")
    cats = _first_per_key(businesses, "business_id", "categories").select(
        "business_id", F.explode(F.array_distinct(F.filter(
            F.split(F.col("categories"), ", ", -1), lambda c: c != ""))).alias("category"))
    return (stats.join(cats, "business_id")
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("business_count"),
                 F.sum("rated").alias("review_count"),
                 (F.sum("total_stars") / F.sum("rated")).alias("avg_stars")))


def cluster_by_key(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Hash-partition on ``key`` and sort within partitions, so that a write
    puts all rows of one key together in one file."""
    parted = df.repartition(partitions, key) if partitions else df.repartition(key)
    return parted.sortWithinPartitions(key)
