"""Text jobs over the review texts (``reviews.text``) and the ``lexicon`` table
stored below ``base_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import lexicon as lex
from quarry.operators import text as ops
from quarry.session import checkpoint_root, scratch_path
from quarry.sources.tables import read_table
from quarry.sources.text import write_key_value_text


def _reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "reviews")


def _lexicon(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "lexicon")


def word_count(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Case-sensitive whitespace-token counts, also written as ``word<TAB>count``
    files sorted by word within each file (the write fails if ``out`` exists)."""
    checkpoint_root(spark)
    counts = ops.word_count(_reviews(spark, base_dir)).checkpoint()
    write_key_value_text(counts, out or scratch_path(spark, "word_count"), "word",
                         ["occurrences"])
    return counts


def boundary_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-cased word-boundary token counts, punctuation runs included."""
    return ops.boundary_word_count(_reviews(spark, base_dir))


def word_count_without_stopwords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boundary-token counts without the lexicon's stop entries."""
    return ops.word_count_without_stopwords(_reviews(spark, base_dir),
                                            lex.stop_words(_lexicon(spark, base_dir)))


def sentiment_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positive and negative word totals over the review texts."""
    return ops.sentiment_word_counts(_reviews(spark, base_dir),
                                     lex.sentiment_words(_lexicon(spark, base_dir)))


def word_length_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per token length >= 5: occurrences, palindromes and part-of-speech counts."""
    return ops.word_length_profile(_reviews(spark, base_dir),
                                   lex.pos_classes(_lexicon(spark, base_dir)))


def top_words(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Ten most frequent lower-cased words after blanking punctuation."""
    return ops.top_words(_reviews(spark, base_dir), k)


def tag_parts_of_speech(spark: SparkSession, base_dir: str) -> DataFrame:
    """Part-of-speech class of every distinct lower-cased word."""
    return ops.tag_parts_of_speech(_reviews(spark, base_dir),
                                   lex.pos_classes(_lexicon(spark, base_dir)))


def token_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every boundary token occurrence with its review, line and position."""
    return ops.token_table(_reviews(spark, base_dir))


def business_review_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per known business: review rows, mean stars and sentiment hits."""
    return ops.business_review_sentiment(_reviews(spark, base_dir),
                                         read_table(spark, base_dir, "businesses"),
                                         lex.sentiment_words(_lexicon(spark, base_dir)))


# Reference SQL (DuckDB dialect) for the text jobs.
_WS = r"'[^ \t\n\r\f]+'"
_BOUNDARY = r"'[\p{L}\p{Nd}_]+|[^\p{L}\p{Nd}_\s](?:[^\p{L}\p{Nd}_\n]*[^\p{L}\p{Nd}_\s])?'"
_SENT = r"""(SELECT trim(word, ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS word,
                   CASE WHEN bool_or(list = 'positive') THEN 'positive' ELSE 'negative' END AS sentiment
            FROM lexicon WHERE list IN ('positive', 'negative')
            GROUP BY trim(word, ' ' || chr(9) || chr(10) || chr(13) || chr(12)))"""
_POS = """(SELECT word, CASE
             WHEN regexp_matches(c, '[Nph]') THEN 'noun' WHEN contains(c, 'r') THEN 'pronoun'
             WHEN regexp_matches(c, '[Vti]') THEN 'verb' WHEN contains(c, 'v') THEN 'adverb'
             WHEN contains(c, 'A') THEN 'adjective' WHEN contains(c, 'C') THEN 'conjunction'
             WHEN contains(c, 'P') THEN 'preposition' WHEN contains(c, '!') THEN 'interjection'
             ELSE 'other' END AS pos_class
           FROM (SELECT word, string_agg(codes, '') AS c FROM lexicon
                 WHERE list = 'pos' AND codes IS NOT NULL GROUP BY word))"""

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS occurrences
FROM (SELECT unnest(regexp_extract_all(text, {_WS})) AS word FROM reviews) GROUP BY word
"""

BOUNDARY_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS occurrences
FROM (SELECT lower(unnest(regexp_extract_all(text, {_BOUNDARY}))) AS word FROM reviews)
GROUP BY word
"""

WORD_COUNT_WITHOUT_STOPWORDS_SQL = f"""
SELECT word, count(*) AS occurrences
FROM (SELECT lower(unnest(regexp_extract_all(text, {_BOUNDARY}))) AS word FROM reviews)
WHERE word NOT IN (SELECT word FROM lexicon WHERE list = 'stop')
GROUP BY word
"""

SENTIMENT_WORD_COUNTS_SQL = f"""
SELECT s.sentiment, count(*) AS occurrences
FROM (SELECT unnest(regexp_extract_all(lower(text), {_WS})) AS word FROM reviews) t
JOIN {_SENT} s ON t.word = s.word GROUP BY s.sentiment
"""

TOP_WORDS_SQL = f"""
SELECT word, count(*) AS occurrences
FROM (SELECT unnest(regexp_extract_all(
        translate(lower(text), '_|$#<>^=[]*/\\,;.-:()?!"''', '                         '),
        {_WS})) AS word FROM reviews)
GROUP BY word ORDER BY occurrences DESC, word LIMIT 10
"""

TAG_PARTS_OF_SPEECH_SQL = f"""
SELECT t.word, coalesce(p.pos_class, 'other') AS pos_class
FROM (SELECT DISTINCT lower(unnest(regexp_extract_all(text, '[\\p{{L}}\\p{{Nd}}_]+'))) AS word
      FROM reviews) t
LEFT JOIN {_POS} p ON t.word = p.word
"""

WORD_LENGTH_PROFILE_SQL = f"""
SELECT CAST(length(t.word) AS INT) AS length, count(*) AS occurrences,
       count(*) FILTER (WHERE t.word = reverse(t.word)) AS palindromes,
       count(*) FILTER (WHERE p.pos_class = 'noun') AS noun,
       count(*) FILTER (WHERE p.pos_class = 'pronoun') AS pronoun,
       count(*) FILTER (WHERE p.pos_class = 'verb') AS verb,
       count(*) FILTER (WHERE p.pos_class = 'adverb') AS adverb,
       count(*) FILTER (WHERE p.pos_class = 'adjective') AS adjective,
       count(*) FILTER (WHERE p.pos_class = 'conjunction') AS conjunction,
       count(*) FILTER (WHERE p.pos_class = 'preposition') AS preposition,
       count(*) FILTER (WHERE p.pos_class = 'interjection') AS interjection,
       count(*) FILTER (WHERE p.pos_class IS NULL OR p.pos_class = 'other') AS other
FROM (SELECT lower(unnest(regexp_extract_all(text, {_BOUNDARY}))) AS word FROM reviews) t
LEFT JOIN {_POS} p ON t.word = p.word
WHERE length(t.word) >= 5
GROUP BY length(t.word)
"""

BUSINESS_REVIEW_SENTIMENT_SQL = f"""
WITH known AS (SELECT DISTINCT business_id FROM businesses),
     r AS (SELECT * FROM reviews WHERE business_id IN (SELECT business_id FROM known)),
     st AS (SELECT business_id, count(*) AS review_count,
                   avg(TRY_CAST(regexp_replace(stars, '^\\s+|\\s+$', '', 'g') AS DOUBLE)) AS avg_stars
            FROM r GROUP BY business_id),
     h AS (SELECT t.business_id,
                  count(*) FILTER (WHERE s.sentiment = 'positive') AS positive_hits,
                  count(*) FILTER (WHERE s.sentiment = 'negative') AS negative_hits
           FROM (SELECT business_id, unnest(regexp_extract_all(lower(text), {_WS})) AS word FROM r) t
           JOIN {_SENT} s ON t.word = s.word GROUP BY t.business_id)
SELECT st.business_id, st.review_count, st.avg_stars,
       CAST(coalesce(h.positive_hits, 0) AS BIGINT) AS positive_hits,
       CAST(coalesce(h.negative_hits, 0) AS BIGINT) AS negative_hits
FROM st LEFT JOIN h ON st.business_id = h.business_id
"""

TOKEN_TABLE_SQL = r"""
WITH l AS (SELECT review_id, unnest(generate_series(0, len(string_split(text, chr(10))) - 1)) AS line_no,
                  string_split(text, chr(10)) AS parts FROM reviews),
     t AS (SELECT review_id, line_no,
                  regexp_extract_all(parts[line_no + 1],
                    '[\p{L}\p{Nd}_]+|[^\p{L}\p{Nd}_\s](?:[^\p{L}\p{Nd}_]*[^\p{L}\p{Nd}_\s])?') AS toks
           FROM l)
SELECT review_id, CAST(line_no AS INT) AS line_no, CAST(pos - 1 AS INT) AS position, toks[pos] AS token
FROM (SELECT review_id, line_no, toks, unnest(generate_series(1, len(toks))) AS pos FROM t
      WHERE len(toks) > 0)
"""
