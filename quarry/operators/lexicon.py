"""Word lists from a lexicon table ``(word, list, codes)``.

``list`` is ``stop``, ``positive``, ``negative`` or ``pos``; ``codes`` holds one
part-of-speech code per character for ``pos`` rows. The lists are dimension
tables joined to token streams; Spark broadcasts them while they are below its
size threshold, otherwise the join shuffles.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.stars import trim_space

# Part-of-speech classes in priority order with their one-character codes:
# noun N p h, pronoun r, verb V t i, adverb v, adjective A, conjunction C,
# preposition P, interjection !
POS_CODES: list[tuple[str, str]] = [
    ("noun", "Nph"),
    ("pronoun", "r"),
    ("verb", "Vti"),
    ("adverb", "v"),
    ("adjective", "A"),
    ("conjunction", "C"),
    ("preposition", "P"),
    ("interjection", "!"),
]
POS_CLASSES: list[str] = [name for name, _ in POS_CODES] + ["other"]


def stop_words(lexicon: DataFrame) -> DataFrame:
    """``word``: stop entries taken literally (not trimmed, not lower-cased)."""
    return lexicon.where(F.col("list") == "stop").select("word").distinct()


def sentiment_words(lexicon: DataFrame) -> DataFrame:
    """``(word, sentiment)``: positive and negative entries trimmed of white
    space, case kept, one row per word; a word on both lists is positive."""
    entries = lexicon.where(F.col("list").isin("positive", "negative")).select(
        trim_space("word").alias("word"), F.col("list"))
    return entries.groupBy("word").agg(
        F.when(F.max(F.col("list") == "positive"), F.lit("positive"))
        .otherwise(F.lit("negative")).alias("sentiment"))


def pos_classes(lexicon: DataFrame, codes: list[tuple[str, str]] = POS_CODES) -> DataFrame:
    """``(word, pos_class)`` per distinct ``pos`` entry (as typed), the first class
    in priority order whose code appears among the pooled codes of its entries;
    words whose codes name no class are absent (callers default them to other)."""
    priority = F.create_map(*chain.from_iterable(
        (F.lit(ch), F.lit(rank)) for rank, (_, chars) in enumerate(codes) for ch in chars))
    names = F.create_map(*chain.from_iterable(
        (F.lit(rank), F.lit(name)) for rank, (name, _) in enumerate(codes)))
    exploded = lexicon.where((F.col("list") == "pos") & F.col("codes").isNotNull()).select(
        "word", F.explode(F.split("codes", "")).alias("code"))
    ranked = exploded.select("word", F.try_element_at(priority, F.col("code")).alias("rank"))
    return (ranked.where(F.col("rank").isNotNull())
            .groupBy("word").agg(F.min("rank").alias("rank"))
            .select("word", F.try_element_at(names, F.col("rank")).alias("pos_class")))
