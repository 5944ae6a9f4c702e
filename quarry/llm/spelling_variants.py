"""Spelling variants of words, found by pivotal grams in Spark SQL.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. A word whose near words include one that is at least ``MORE_OFTEN``
times as frequent is taken for a variant of it, its ``form``; following forms
leads to the ``root`` of a family of spellings.

One edit destroys at most one of two bigrams that don't overlap. So near words
share a bigram that the edit left alone, and all letters on one of its sides.
Bigrams are ordered by how rare they are. A word's gram prefix holds its three
rarest ones and those as rare as the third; from these, dynamic programming
chooses the rarest pair that doesn't overlap, its pivots. Of two near words, the
one whose prefix ends earlier in that order has a pivot in the other's prefix. The
join looks up a pivot together with the letters on its unchanged side, which fixes
its position, and the other word's length. If that side is short, half of the
other side is added, since one edit leaves one of the two halves alone. An edit
distance confirms the rest.

Null words are left out, repeated rows count as often as they stand there, and an
empty table gives an empty result. Words need ``SHORTEST`` letters at least, so
that they have two bigrams that don't overlap whatever their prefix is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import scratch_path

# Joins with a row for each word, or for each key of a word, ask for "merge". Such tables are small as
# files, so Spark would broadcast them, but many times larger in the memory of the driver.
LETTER_RUN = r"([A-Za-zÀ-ÿ]+)"
SHORTEST = 4
PREFIX = 3  # bigrams of a gram prefix: one edit destroys two of them at most
MORE_OFTEN = 2
ENOUGH = 5  # unchanged letters that are looked up without any others
BROADCAST_GRAMS = 200_000  # rows of a few bytes; more bigrams than this are joined by a shuffle


def letter_runs(text: str | Column) -> Column:
    """The maximal runs of Latin letters in a text."""
    return F.regexp_extract_all(text, F.lit(LETTER_RUN), 1)


def lower_ascii(word: str) -> Column:
    """``word`` with A-Z in lower case and all other letters as they are."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(word) == F.char_length(word), F.lower(word)).otherwise(
        F.translate(word, capitals, capitals.lower()))


def rarest_pair(grams: Column) -> Column:
    """The places of the two bigrams that don't overlap and have the smallest sum of frequencies.

    ``grams`` are structs of ``place`` and ``n`` in ascending order. While they are
    read, ``settled`` is the rarest one that a later bigram can't overlap, and
    ``recent`` the last one, which the next may overlap.
    """
    one, two = "struct<n:bigint,place:int>", "struct<n:bigint,first:int,second:int>"
    start = F.struct(F.lit(None).cast(one).alias("settled"), F.lit(None).cast(one).alias("recent"),
                     F.lit(None).cast(two).alias("pair"))

    def read(state: Column, gram: Column) -> Column:
        settled = F.least(state["settled"], state["recent"])
        before = F.when(state["recent"]["place"] < gram["place"] - 1, settled).otherwise(state["settled"])
        pair = F.when(before.isNotNull(), F.struct((before["n"] + gram["n"]).alias("n"), before["place"].alias("first"),
                                                   gram["place"].alias("second")))
        return F.struct(settled.alias("settled"), F.struct(gram["n"].alias("n"), gram["place"].alias("place")).alias("recent"),
                        F.least(state["pair"], pair).alias("pair"))

    best = F.aggregate(grams, start, read)["pair"]
    return F.array(best["first"], best["second"])


def gram_prefixes(words: DataFrame) -> DataFrame:
    """``word``, the places of its ``prefix`` and ``pivots``, and ``last``, the prefix's last bigram in their order."""
    pairs = F.transform(F.sequence(F.lit(1), F.char_length("word") - 1), lambda i: F.substring("word", i, F.lit(2)))
    grams = words.select("word", F.posexplode(pairs).alias("place", "gram"))
    path = scratch_path(words.sparkSession, "bigrams")
    grams.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).write.parquet(path)
    often = words.sparkSession.read.parquet(path)
    often = F.broadcast(often) if often.count() <= BROADCAST_GRAMS else often.hint("merge")
    ranked = grams.join(often, "gram").groupBy("word").agg(F.sort_array(F.collect_list(F.struct("n", "place"))).alias("grams"))
    last = F.get("grams", F.lit(PREFIX - 1))["n"]
    prefix = F.sort_array(F.transform(F.filter("grams", lambda g: g["n"] <= last), lambda g: F.struct(g["place"], g["n"])))
    return ranked.select("word", last.alias("last"), prefix.alias("prefix")).select(
        "word", "last", F.transform("prefix", lambda g: g["place"]).alias("prefix"), rarest_pair(F.col("prefix")).alias("pivots"))


def lookup_keys(place: Column, size: Column) -> Column:
    """What near words of ``size`` letters have in common with ``word`` if the bigram at ``place`` is in both.

    The edit is either behind the bigram or before it. Both words call this with
    the length of the one that is looked up, so they halve its letters alike.
    """
    own, part = F.char_length("word"), lambda start, n: F.substring("word", start + 1, n)
    left, right = place + 2, own - place  # letters up to the bigram's end, and from its start on

    def keys(side: str, same: Column, letters: Column, first: int | Column, end: Column) -> Column:
        """``same`` is unchanged; the edit is in the letters from ``first`` to ``end``, of which the other has ``rest``."""
        rest = size - letters
        half = F.floor(rest / 2).cast("int")
        return F.when(letters >= ENOUGH, F.array(F.xxhash64(F.lit(side), same, size))).otherwise(F.array(
            F.xxhash64(F.lit(side + " first"), same, size, part(first, half)),
            F.xxhash64(F.lit(side + " last"), same, size, part(end - (rest - half), rest - half))))

    return F.concat(keys("behind", part(F.lit(0), left), left, left, own),
                    keys("before", part(place, right), right, F.lit(0), place))


def near_words(words: DataFrame) -> DataFrame:
    """Each pair of near words once, as ``a`` < ``b``. ``words`` holds distinct ``word`` values."""
    path = scratch_path(words.sparkSession, "gram-prefixes")
    gram_prefixes(words).write.parquet(path)
    held, own = words.sparkSession.read.parquet(path), F.char_length("word")
    sizes = F.array(own - 1, own, own + 1)
    sought = F.flatten(F.transform("pivots", lambda p: F.flatten(F.transform(sizes, lambda n: lookup_keys(p, n)))))
    listed = F.flatten(F.transform("prefix", lambda p: lookup_keys(p, own)))
    found = held.select(F.col("word").alias("a"), F.col("last").alias("a_last"), F.explode(F.array_distinct(sought)).alias("key")
                        ).join(held.select(F.col("word").alias("b"), F.col("last").alias("b_last"),
                                           F.explode(F.array_distinct(listed)).alias("key")).hint("merge"), "key")
    near = found.where("a_last <= b_last and a != b").where(F.levenshtein("a", "b", 1) == 1)
    return near.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` of each word with a ``form``; each round doubles the steps followed.

    A form is ``MORE_OFTEN`` times as frequent as its word, so chains are short and have no cycles.
    """
    spark, steps = forms.sparkSession, forms.select("word", F.col("form").alias("root"))
    while True:
        path = scratch_path(spark, "roots")
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps.join(ahead.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                 F.col("next").isNotNull().alias("moved")).write.parquet(path)
        steps = spark.read.parquet(path)
        if steps.where("moved").isEmpty():
            return steps.select("word", "root")


def spelling_variants(words: DataFrame, *, word: str = "word", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Each frequent word with its form, root and near words.

    ``words`` has a row for each occurrence. The result has a row for each distinct
    word of at least ``min_length`` letters and ``min_count`` occurrences: ``word``,
    ``form`` (null if it has none), ``root`` (the word itself if it has no form),
    ``n``, ``n_near`` and ``form_n``.
    """
    if min_length < SHORTEST:
        raise ValueError(f"min_length must be {SHORTEST} or more")
    spark, path = words.sparkSession, scratch_path(words.sparkSession, "words")
    words.select(F.col(word).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(
        (F.char_length("word") >= min_length) & (F.col("n") >= min_count)).write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")
    pairs = near_words(counts)
    both = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near")),
                                          F.struct(F.col("b").alias("word"), F.col("a").alias("near")))).alias("p")).select("p.*")
    near = both.join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")).hint("merge"), "near")
    # The smallest of these structs belongs to the most frequent word, ties to the first in code-point order.
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"),
                                    F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    is_form = -F.col("best.less") >= MORE_OFTEN * F.col("n")
    counts.join(best.hint("merge"), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.less")).alias("form_n")).write.parquet(f"{path}/forms")
    forms = spark.read.parquet(f"{path}/forms")
    return forms.join(follow(forms.where("form is not null")).hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
