"""Corpus statistics: word counts, stop-word removal, lexicon sentiment,
part-of-speech tagging and word-length profiles.

A corpus is any DataFrame with a string column (``text`` by default); every
row counts, so repeated documents count each time. Tokens are produced by
``regexp_extract_all`` + ``explode`` (JVM-side, inside whole-stage codegen),
lexicon lookups are size-checked broadcast joins (map-side, no shuffle of the
token stream), and every count is a ``groupBy`` whose partial aggregation
collapses frequent tokens before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions import text as T
from quarry.operators.lexicon import (POS_CLASSES, pos_classes,
                                      sentiment_words, stop_words)
from quarry.operators.reviews import business_star_stats

# The boundary pattern applied to a whole text: a punctuation run may not
# cross a line feed, which gives the same tokens as cutting lines first.
_BOUNDARY_NO_LF = (T.WORD_RUN
                   + r"|[^\p{L}\p{Nd}_\s](?:[^\p{L}\p{Nd}_\n]*[^\p{L}\p{Nd}_\s])?")


def _count(tokens: DataFrame, col: str = "word") -> DataFrame:
    return tokens.groupBy(col).agg(F.count(F.lit(1)).alias("occurrences"))


def token_rows(docs: DataFrame, mode: str = "boundary", lowercase: bool = False,
               text: str = "text") -> DataFrame:
    """One ``word`` row per token occurrence in ``mode`` ``whitespace``,
    ``boundary``, ``words`` (boundary words only) or ``stripped``."""
    src = F.col(text)
    if mode == "whitespace":
        arr = T.whitespace_tokens(F.lower(src) if lowercase else src)
    elif mode == "stripped":
        arr = T.stripped_tokens(F.lower(src) if lowercase else src)
    elif mode == "boundary":
        arr = F.regexp_extract_all(src, F.lit(_BOUNDARY_NO_LF), 0)
    elif mode == "words":
        arr = T.word_runs(src)
    else:
        raise ValueError(f"unknown token mode {mode!r}")
    tok = F.explode(arr).alias("word")
    out = docs.select(tok)
    if lowercase and mode in ("boundary", "words"):
        out = out.select(F.lower("word").alias("word"))
    return out


def token_table(docs: DataFrame, id_col: str = "review_id", text: str = "text",
                lowercase: bool = False) -> DataFrame:
    """One row per boundary token occurrence: ``(id, line_no, position, token)``,
    lines cut at line feeds and both positions counted from 0."""
    per_line = docs.select(F.col(id_col), F.posexplode(T.lines(F.col(text))).alias(
        "line_no", "line"))
    toks = per_line.select(id_col, "line_no", F.posexplode(T.boundary_tokens("line")).alias(
        "position", "token"))
    tok = F.lower("token") if lowercase else F.col("token")
    return toks.select(id_col, F.col("line_no").cast("int"), F.col("position").cast("int"),
                       tok.alias("token"))


def word_count(docs: DataFrame, text: str = "text") -> DataFrame:
    """Case-sensitive count per whitespace token."""
    return _count(token_rows(docs, "whitespace", False, text))


def boundary_word_count(docs: DataFrame, lowercase: bool = True, text: str = "text") -> DataFrame:
    """Count per boundary token, punctuation runs included."""
    return _count(token_rows(docs, "boundary", lowercase, text))


def word_count_without_stopwords(docs: DataFrame, stopwords: DataFrame,
                                 lowercase: bool = True, text: str = "text") -> DataFrame:
    """Boundary-token counts minus tokens equal to a stop entry (``word``)."""
    counts = boundary_word_count(docs, lowercase, text)
    return counts.join(stopwords.select("word").distinct(), "word",
                       "left_anti")


def top_words(docs: DataFrame, k: int = 10, text: str = "text") -> DataFrame:
    """The k most frequent lower-cased stripped tokens, ties by word."""
    return (_count(token_rows(docs, "stripped", True, text))
            .orderBy(F.desc("occurrences"), F.asc("word")).limit(k))


def sentiment_word_counts(docs: DataFrame, lexicon_words: DataFrame,
                          text: str = "text") -> DataFrame:
    """Corpus totals of positive and negative hits among lower-cased whitespace
    tokens; ``lexicon_words`` is ``(word, sentiment)`` with one row per word."""
    hits = token_rows(docs, "whitespace", True, text).join(
        lexicon_words, "word")
    return hits.groupBy("sentiment").agg(F.count(F.lit(1)).alias("occurrences"))


def tag_parts_of_speech(docs: DataFrame, classes: DataFrame, text: str = "text") -> DataFrame:
    """``(word, pos_class)`` for every distinct lower-cased word token; words with
    no lexicon class are ``other``. ``classes`` is ``(word, pos_class)``."""
    words = token_rows(docs, "words", True, text).distinct()
    return words.join(classes, "word", "left").select(
        "word", F.coalesce("pos_class", F.lit("other")).alias("pos_class"))


def word_length_profile(docs: DataFrame, classes: DataFrame, min_length: int = 5,
                        lowercase: bool = True, text: str = "text") -> DataFrame:
    """Per token length >= ``min_length``: occurrences, palindromes and one count
    per part-of-speech class. Tokens are boundary tokens, punctuation included.

    The class lookup is a broadcast join applied to the token stream, so the
    only shuffle is the final aggregation keyed by length, whose partial
    aggregation leaves one row per length per task.
    """
    toks = token_rows(docs, "boundary", lowercase, text)
    toks = toks.select("word", F.length("word").alias("length")).where(
        F.col("length") >= min_length)
    tagged = toks.join(classes, "word", "left").select(
        "length", (F.col("word") == F.reverse("word")).alias("pal"),
        F.coalesce("pos_class", F.lit("other")).alias("cls"))
    aggs = [F.count(F.lit(1)).alias("occurrences"),
            F.count(F.when(F.col("pal"), 1)).alias("palindromes")]
    aggs += [F.count(F.when(F.col("cls") == c, 1)).alias(c) for c in POS_CLASSES]
    return tagged.groupBy(F.col("length").cast("int").alias("length")).agg(*aggs)


def business_review_sentiment(reviews: DataFrame, businesses: DataFrame,
                              lexicon_words: DataFrame) -> DataFrame:
    """Per known business: review rows, mean stars and positive/negative hits.

    Both measures are aggregated per business before the join with the
    de-duplicated business ids, so a business holding a large share of the
    reviews is reduced by partial aggregation instead of landing in one task.
    """
    stats = business_star_stats(reviews).select("business_id", "review_count", "avg_stars")
    words = reviews.where(F.col("business_id").isNotNull()).select(
        "business_id", F.explode(T.whitespace_tokens(F.lower("text"))).alias("word"))
    hits = (words.join(lexicon_words, "word")
            .groupBy("business_id")
            .agg(F.count(F.when(F.col("sentiment") == "positive", 1)).alias("positive_hits"),
                 F.count(F.when(F.col("sentiment") == "negative", 1)).alias("negative_hits")))
    known = businesses.select("business_id").where(F.col("business_id").isNotNull()).distinct()
    return (stats.join(known, "business_id", "left_semi")
            .join(hits, "business_id", "left")
            .select("business_id", "review_count", "avg_stars",
                    F.coalesce("positive_hits", F.lit(0)).cast("bigint").alias("positive_hits"),
                    F.coalesce("negative_hits", F.lit(0)).cast("bigint").alias("negative_hits")))


__all__ = ["token_rows", "token_table", "word_count", "boundary_word_count",
           "word_count_without_stopwords", "top_words", "sentiment_word_counts",
           "tag_parts_of_speech", "word_length_profile", "business_review_sentiment",
           "stop_words", "sentiment_words", "pos_classes"]
