"""Tokenizers and corpus statistics."""

import pytest

from oracle import check_against_sql
from quarry.operators import lexicon as L
from quarry.operators import text as T
from quarry.plans import text as P

LEX = "word string, list string, codes string"


def docs(spark, *texts):
    return spark.createDataFrame([(f"d{i}", t) for i, t in enumerate(texts)],
                                 "review_id string, text string")


def test_boundary_tokens_keep_punctuation_runs(spark):
    got = [r.token for r in T.token_table(docs(spark, "it's café, ok")).collect()]
    assert got == ["it", "'", "s", "café", ",", "ok"]


def test_punctuation_run_is_one_token_and_lines_split(spark):
    rows = T.token_table(docs(spark, "Hi!? - there\n-- x\n\n")).collect()
    assert [(r.line_no, r.position, r.token) for r in rows] == [
        (0, 0, "Hi"), (0, 1, "!? -"), (0, 2, "there"), (1, 0, "--"), (1, 1, "x")]


def test_boundary_count_matches_per_line_tokens(spark):
    text = "A!? \n- b_1 ...\nc"
    whole = {r.word: r.occurrences for r in T.boundary_word_count(docs(spark, text)).collect()}
    per_line = {}
    for r in T.token_table(docs(spark, text), lowercase=True).collect():
        per_line[r.token] = per_line.get(r.token, 0) + 1
    assert whole == per_line


def test_whitespace_count_is_case_sensitive(spark):
    got = {r.word: r.occurrences for r in T.word_count(docs(spark, "Good good, good\tGood")).collect()}
    assert got == {"Good": 2, "good,": 1, "good": 1}


def test_sentiment_positive_wins_and_punctuation_misses(spark):
    lex = spark.createDataFrame([(" fine ", "positive", None), ("odd", "positive", None),
                                 ("odd", "negative", None)], LEX)
    got = {r.sentiment: r.occurrences for r in T.sentiment_word_counts(
        docs(spark, "Fine fine, odd"), L.sentiment_words(lex)).collect()}
    assert got == {"positive": 2}


def test_pos_priority_and_other(spark):
    lex = spark.createDataFrame([("alpha", "pos", "AvV"), ("beta", "pos", "Av"),
                                 ("beta", "pos", "x"), ("ZUBA", "pos", "N")], LEX)
    got = {r.word: r.pos_class for r in T.tag_parts_of_speech(
        docs(spark, "alpha beta gamma zuba"), L.pos_classes(lex)).collect()}
    assert got == {"alpha": "verb", "beta": "adverb", "gamma": "other", "zuba": "other"}


def test_length_profile_counts_palindromes(spark):
    lex = spark.createDataFrame([("level", "pos", "N")], LEX)
    rows = T.word_length_profile(docs(spark, "Level level apple cat -----"),
                                 L.pos_classes(lex)).collect()
    got = {r.length: (r.occurrences, r.palindromes, r.noun, r.other) for r in rows}
    assert got == {5: (4, 3, 2, 2)}


def test_stop_entries_are_literal(spark):
    lex = spark.createDataFrame([("the", "stop", None), ("THE", "stop", None),
                                 (" a", "stop", None)], LEX)
    got = {r.word for r in T.word_count_without_stopwords(
        docs(spark, "The a the an"), L.stop_words(lex)).collect()}
    assert got == {"a", "an"}


@pytest.mark.parametrize("name", [
    "word_count", "boundary_word_count", "word_count_without_stopwords",
    "sentiment_word_counts", "top_words", "tag_parts_of_speech", "word_length_profile",
    "business_review_sentiment", "token_table"])
def test_job_matches_reference_sql(spark, sf001, name):
    df = getattr(P, name)(spark, sf001)
    assert check_against_sql(df, sf001, getattr(P, name.upper() + "_SQL")) > 0


def test_token_rows_plan_has_no_python(spark, sf001):
    plan = P.word_length_profile(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "CartesianProduct" not in plan
