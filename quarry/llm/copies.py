"""Which texts are copies of each other, whole or slightly changed, by MinHash in Spark SQL.

Counting in how many documents something occurs needs this: a text that was
copied a thousand times is one document, not a thousand.

A text's sketch is the ``SKETCH_WORDS`` smallest hashes of its distinct words.
It is ordered anew for each of ``BANDS`` keys, which hold the first
``BAND_WORDS`` of that order, so texts that differ in few words share some key
and texts that only have a menu or a licence in common seldom do. Each text goes
to the most frequent key that can be reached from its own keys in two steps;
copies that miss the group's main key get there by another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import scratch_path

SKETCH_WORDS = 64
BANDS, BAND_WORDS = 16, 16
#: Thai to Burmese, Khmer, and East Asian scripts are written without spaces; each character counts as a word.
BETWEEN_WORDS = (r"\s+|(?<=[\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{2E80}-\x{D7FF}\x{F900}-\x{FFEF}"
                 r"\x{20000}-\x{3FFFF}])")


def words_of(text: str) -> Column:
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.split(F.replace(text, F.lit("\n"), F.lit(" ")), " ")).otherwise(F.split(text, BETWEEN_WORDS))


def copy_groups(texts: DataFrame, key: str, text: str) -> DataFrame:
    """``key`` and ``original`` of each text that may have copies; copies share ``original``.

    ``key`` has to be the same for equal texts. Texts without copies may be missing.
    """
    spark, path = texts.sparkSession, scratch_path(texts.sparkSession, "copies")
    sketch = F.slice(F.sort_array(F.array_distinct(F.transform(words_of(text), lambda w: F.xxhash64(w)))), 1, SKETCH_WORDS)
    band = lambda i: F.xxhash64(F.lit(i), F.slice(F.sort_array(F.transform("sketch", lambda x: F.xxhash64(x, F.lit(i)))),
                                                  1, BAND_WORDS))
    texts.select(key, sketch.alias("sketch")).select(key, F.explode(F.array(*map(band, range(BANDS)))).alias("band")).distinct(
        ).write.parquet(path)
    held = spark.read.parquet(path)
    held = held.join(held.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "band")
    nearest = held.groupBy(key).agg(F.max(F.struct("n", "band")).alias("near"))
    reached = held.join(nearest, key).groupBy("band").agg(F.max("near").alias("far"))
    return held.join(reached, "band").groupBy(key).agg(F.max("far")["band"].alias("original"))
