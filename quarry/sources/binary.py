"""Binary key/value container files (Hadoop SequenceFiles) and LIBSVM lines.

SequenceFiles have no DataFrame source, so the two functions here are the
one place that crosses to the RDD API: rows become (key, value) pairs, which
Spark converts to Writables whose classes are recorded in each file header;
reading uses those recorded classes. Python integers would turn into
``IntWritable`` or ``LongWritable`` depending on their size, which a
SequenceFile (one key class per file) rejects, so keys and values are written
as ``Text`` and cast back to the requested types on reading."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_sequence_file(df: DataFrame, path: str, key: str = "key", value: str = "value") -> None:
    """Write two columns as ``Text``/``Text`` SequenceFile pairs (keys need not
    be sorted)."""
    pairs = df.select(F.col(key).cast("string"), F.col(value).cast("string"))
    pairs.rdd.map(lambda r: (r[0], r[1])).saveAsSequenceFile(path)


def read_sequence_file(spark: SparkSession, path: str,
                       schema: str = "key bigint, value string") -> DataFrame:
    """SequenceFile pairs as a table, read with the Writable classes in the
    file headers and cast to ``schema``."""
    target = spark.createDataFrame([], schema).schema
    raw = spark.sparkContext.sequenceFile(path).toDF(["_k", "_v"])
    return raw.select(F.col("_k").cast(target[0].dataType).alias(target[0].name),
                      F.col("_v").cast(target[1].dataType).alias(target[1].name))


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None,
                dense: bool = True) -> DataFrame:
    """``label i:v ...`` lines (1-based indices) as ``label`` and ``features``;
    with ``dense`` the vector becomes an array of doubles in index order."""
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", str(num_features))
    df = reader.load(path)
    if dense:
        df = df.select("label", vector_to_array("features").alias("features"))
    return df


def csv_to_libsvm(spark: SparkSession, src: str, dst: str, label_index: int = 0,
                  header: bool = False) -> DataFrame:
    """Convert numeric CSV rows to ``label i:text`` lines, written to ``dst``.

    Cells stay as written; the label is ``0`` when numerically zero; the
    other cells are numbered from 1 in file order and omitted when empty or
    numerically zero. Rows may differ in length. With ``label_index=-1`` the
    rows have no label: each gets ``1`` and all cells are features. Returns
    the written lines (``line``)."""
    # No row has more cells than its line has commas, plus one.
    widest = spark.read.text(src).agg(F.max(F.size(F.split("value", ",", -1)))).first()[0] or 1
    schema = ", ".join(f"c{i} string" for i in range(widest))
    raw = spark.read.schema(schema).option("header", str(header).lower()).csv(src)
    cells = F.array(*[F.col(c) for c in raw.columns])
    label = F.lit("1") if label_index == -1 else F.get(cells, label_index)
    rest = F.filter(F.transform(cells, lambda c, i: F.struct(c.alias("c"), i.alias("i"))),
                    lambda s: s["i"] != label_index)
    numbered = F.transform(rest, lambda s, j: F.struct(s["c"].alias("c"), (j + 1).alias("n")))
    kept = F.filter(numbered, lambda s: s["c"].isNotNull() & (F.trim(s["c"]) != "")
                    & F.coalesce(s["c"].try_cast("double") != 0, F.lit(True)))
    pairs = F.transform(kept, lambda s: F.concat(s["n"].cast("string"), F.lit(":"), s["c"]))
    label_text = F.when(label.try_cast("double") == 0, F.lit("0")).otherwise(label)
    lines = raw.select(F.array_join(F.concat(F.array(label_text), pairs), " ").alias("line"))
    lines.write.mode("errorifexists").text(dst)
    return spark.read.option("lineSep", "\n").text(dst).withColumnRenamed("value", "line")
