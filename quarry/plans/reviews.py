"""Review-directory jobs over the ``businesses``, ``reviewers`` and ``reviews``
tables stored below ``base_dir``. Each takes ``(spark, base_dir)`` and returns
the result DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import reviews as ops
from quarry.session import checkpoint_root, scratch_path
from quarry.sources.tables import read_table
from quarry.sources.text import write_key_value_text


def _r(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "reviews")


def _b(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "businesses")


def _u(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "reviewers")


def top_rated_businesses(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Ten best-rated known businesses with address and categories."""
    return ops.top_rated_businesses(_r(spark, base_dir), _b(spark, base_dir), k)


def user_average_by_name(spark: SparkSession, base_dir: str,
                         name: str | None = None) -> DataFrame:
    """Mean stars of each reviewer with the given (default: most common) name."""
    return ops.user_average_by_name(_r(spark, base_dir), _u(spark, base_dir), name)


def reviews_at_location(spark: SparkSession, base_dir: str, needle: str = "Stanford",
                        k: int = 10) -> DataFrame:
    """Smallest (user, stars) pairs of reviews at Stanford addresses by known reviewers."""
    return ops.reviews_at_location(_r(spark, base_dir), _u(spark, base_dir),
                                   _b(spark, base_dir), needle, k)


def most_active_reviewers(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Five known reviewers with the most review rows."""
    return ops.most_active_reviewers(_r(spark, base_dir), _u(spark, base_dir), k)


def star_totals_in_region(spark: SparkSession, base_dir: str, needle: str = " TX ") -> DataFrame:
    """Star sums of businesses with ' TX ' in the address."""
    return ops.star_totals_in_region(_r(spark, base_dir), _b(spark, base_dir), needle)


def count_by_address(spark: SparkSession, base_dir: str, needle: str = "Palo Alto") -> DataFrame:
    """Business rows per distinct Palo Alto address."""
    return ops.count_by_address(_b(spark, base_dir), needle)


def businesses_matching(spark: SparkSession, base_dir: str, needle: str = "NY") -> DataFrame:
    """Businesses whose address contains 'NY'."""
    return ops.businesses_matching(_b(spark, base_dir), needle)


def top_zip_codes(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Ten most frequent postcode-position tokens."""
    return ops.top_zip_codes(_b(spark, base_dir), k)


def highest_average_ratings(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Ten business ids with the highest mean stars."""
    return ops.highest_average_ratings(_r(spark, base_dir), k)


def lowest_average_ratings(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Ten business ids with the lowest mean stars."""
    return ops.lowest_average_ratings(_r(spark, base_dir), k)


def all_average_ratings(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Every business by mean stars (junk as zero), also written as tab-separated
    text in rank order across part files."""
    checkpoint_root(spark)
    ranked = ops.all_average_ratings(_r(spark, base_dir)).checkpoint()
    write_key_value_text(ranked, out or scratch_path(spark, "all_average_ratings"),
                         "business_id", ["avg_stars"], sort_within=False)
    return ranked


def rating_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per business: star sum, count, mean and mean as two-decimal text."""
    return ops.rating_summary(_r(spark, base_dir))


def tagged_business_reviews(spark: SparkSession, base_dir: str, needle: str = "Palo",
                            out: str | None = None) -> DataFrame:
    """Tagged reviews and Palo businesses, written clustered by business id."""
    tagged = ops.cluster_by_key(
        ops.tagged_business_reviews(_r(spark, base_dir), _b(spark, base_dir), needle),
        "business_id")
    path = out or scratch_path(spark, "tagged_business_reviews")
    tagged.write.parquet(path)
    return spark.read.parquet(path)


def review_length_by_stars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review count and mean word count per numeric star value."""
    return ops.review_length_by_stars(_r(spark, base_dir))


def monthly_reviewer_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews per reviewer and month, with the reviewer's running total."""
    return ops.monthly_reviewer_activity(_r(spark, base_dir))


def business_category_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean stars, businesses and reviews per business category."""
    return ops.business_category_ratings(_r(spark, base_dir), _b(spark, base_dir))


# Reference SQL (DuckDB dialect) stating what each job returns, over views
# named after the tables. Tests compare the jobs with these.
_STARS = r"TRY_CAST(regexp_replace(stars, '^\s+|\s+$', '', 'g') AS DOUBLE)"

TOP_RATED_BUSINESSES_SQL = f"""
WITH m AS (SELECT business_id, avg({_STARS}) AS avg_stars FROM reviews
           WHERE business_id IS NOT NULL GROUP BY business_id),
     b AS (SELECT DISTINCT business_id, full_address, categories FROM businesses)
SELECT b.business_id, b.full_address, b.categories, m.avg_stars
FROM m JOIN b ON m.business_id = b.business_id
WHERE m.avg_stars IS NOT NULL
ORDER BY m.avg_stars DESC, b.business_id LIMIT 10
"""

USER_AVERAGE_BY_NAME_SQL = f"""
WITH nm AS (SELECT name FROM reviewers WHERE name IS NOT NULL GROUP BY name
            ORDER BY count(DISTINCT user_id) DESC, name LIMIT 1),
     u AS (SELECT DISTINCT r.user_id, r.name FROM reviewers r JOIN nm ON r.name = nm.name)
SELECT u.user_id, u.name, avg({_STARS}) AS avg_stars
FROM reviews v JOIN u ON v.user_id = u.user_id
GROUP BY u.user_id, u.name HAVING count({_STARS}) > 0
"""

REVIEWS_AT_LOCATION_SQL = f"""
SELECT user_id, {_STARS} AS stars FROM reviews
WHERE business_id IN (SELECT business_id FROM businesses WHERE contains(full_address, 'Stanford'))
  AND user_id IN (SELECT user_id FROM reviewers)
  AND {_STARS} IS NOT NULL
ORDER BY user_id, stars LIMIT 10
"""

MOST_ACTIVE_REVIEWERS_SQL = """
WITH c AS (SELECT user_id, count(*) AS review_count FROM reviews GROUP BY user_id),
     u AS (SELECT DISTINCT user_id, name FROM reviewers)
SELECT c.user_id, u.name, c.review_count FROM c JOIN u ON c.user_id = u.user_id
ORDER BY c.review_count DESC, c.user_id LIMIT 5
"""

STAR_TOTALS_IN_REGION_SQL = f"""
SELECT business_id, sum({_STARS}) AS total_stars FROM reviews
WHERE business_id IN (SELECT business_id FROM businesses WHERE contains(full_address, ' TX '))
GROUP BY business_id HAVING count({_STARS}) > 0
"""

COUNT_BY_ADDRESS_SQL = """
SELECT full_address, count(*) AS business_count FROM businesses
WHERE contains(full_address, 'Palo Alto') GROUP BY full_address
"""

BUSINESSES_MATCHING_SQL = """
SELECT business_id, full_address FROM businesses WHERE contains(full_address, 'NY')
"""

TOP_ZIP_CODES_SQL = r"""
SELECT regexp_extract(regexp_replace(full_address, '\s+$', ''), '([^ \t\r\n]*)$', 1) AS zip,
       count(*) AS business_count
FROM businesses WHERE full_address IS NOT NULL
GROUP BY zip ORDER BY business_count DESC, zip LIMIT 10
"""

HIGHEST_AVERAGE_RATINGS_SQL = f"""
SELECT business_id, avg({_STARS}) AS avg_stars FROM reviews WHERE business_id IS NOT NULL
GROUP BY business_id HAVING count({_STARS}) > 0 ORDER BY avg_stars DESC, business_id LIMIT 10
"""

LOWEST_AVERAGE_RATINGS_SQL = f"""
SELECT business_id, avg({_STARS}) AS avg_stars FROM reviews WHERE business_id IS NOT NULL
GROUP BY business_id HAVING count({_STARS}) > 0 ORDER BY avg_stars ASC, business_id LIMIT 10
"""

ALL_AVERAGE_RATINGS_SQL = f"""
SELECT business_id, avg(coalesce({_STARS}, 0.0)) AS avg_stars FROM reviews
WHERE business_id IS NOT NULL GROUP BY business_id ORDER BY avg_stars DESC, business_id
"""

RATING_SUMMARY_SQL = f"""
SELECT business_id, sum(coalesce({_STARS}, 0.0)) AS total_stars, count(*) AS review_count,
       sum(coalesce({_STARS}, 0.0)) / count(*) AS avg_stars,
       printf('%.2f', sum(coalesce({_STARS}, 0.0)) / count(*)) AS avg_text
FROM reviews WHERE business_id IS NOT NULL GROUP BY business_id
"""

TAGGED_BUSINESS_REVIEWS_SQL = """
SELECT business_id, 'rev::' || text AS tagged FROM reviews WHERE business_id IS NOT NULL
UNION ALL
SELECT business_id, 'bus::' || coalesce(categories, '') || ' ' || full_address AS tagged
FROM businesses WHERE contains(full_address, 'Palo')
"""

REVIEW_LENGTH_BY_STARS_SQL = f"""
SELECT {_STARS} AS stars, count(*) AS review_count,
       avg(len(regexp_extract_all(text, '[^ \t\n\r\f]+'))) AS avg_words
FROM reviews WHERE {_STARS} IS NOT NULL GROUP BY 1
"""

MONTHLY_REVIEWER_ACTIVITY_SQL = """
SELECT user_id, month, reviews,
       sum(reviews) OVER (PARTITION BY user_id ORDER BY month) AS running_total
FROM (SELECT user_id, CAST(date_trunc('month', review_date) AS DATE) AS month, count(*) AS reviews
      FROM reviews GROUP BY ALL)
"""

BUSINESS_CATEGORY_RATINGS_SQL = f"""
WITH s AS (SELECT business_id, sum({_STARS}) AS total, count({_STARS}) AS rated FROM reviews
           WHERE business_id IS NOT NULL GROUP BY business_id HAVING count({_STARS}) > 0),
     b AS (SELECT DISTINCT business_id,
                  unnest(list_distinct(list_filter(string_split(categories, ', '),
                                                   lambda c: c <> ''))) AS category
           FROM (SELECT DISTINCT business_id, categories FROM businesses
                 WHERE business_id IS NOT NULL))
SELECT b.category, count(*) AS business_count, sum(s.rated) AS review_count,
       sum(s.total) / sum(s.rated) AS avg_stars
FROM s JOIN b ON s.business_id = b.business_id GROUP BY b.category
"""
