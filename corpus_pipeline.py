"""From raw documents to token ids, stage by stage.

Each stage takes the session, the documents that the stage before it kept, and
the folder with the other tables. ``run`` writes what a stage returns to the
session's shared folder and reads it again for the next one, so a lost executor
costs part of one stage at most. All stages but the last return the columns of
``documents``, whatever names further columns have.

A null text passes as it is and gets no token ids; an empty one likewise. Rows that
repeat are copies of each other, so one stays. An empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import bpe, contamination, line_templates, near_duplicates, toxicity
from quarry.session import arrow_batches, scratch_path

REJECTED = 0.5  # toxicity from which a document goes
BATCH_BYTES = 4 << 20  # of texts and token ids that go to a Python worker at once


def unused(docs: DataFrame, name: str) -> str:
    """``name``, made longer until ``docs`` has no such column."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity below ``REJECTED``; the labels teach the model.

    Texts without words stay: the model also weighs length, and nothing else speaks for or against them.
    """
    model = toxicity.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    column = unused(docs, "toxicity")
    wordless = ~F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))
    return toxicity.score(docs, model, column=column).where((F.col(column) < REJECTED) | wordless).select(
        [f"`{c}`" for c in docs.columns])


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that recur across the corpus; ``n_chars`` follows the text."""
    return with_length(line_templates.drop_recurring_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies: the one with the smallest id, or one without id if none has any.

    Ids may be null or repeated, so rows are told apart by id and text together.
    """
    row = unused(docs, "row")
    rows = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    keys = rows.select(F.col(row).alias("row"), "doc_id", "text")
    groups = near_duplicates.near_duplicates(keys.select("row", "text"), doc_id="row").select(
        F.col("doc_id").alias("row"), "component_id")
    named = groups.distinct().join(keys.select("row", "doc_id").distinct(), "row")
    first = named.groupBy("component_id").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("first"))
    copies = named.join(first.where("n > 1"), "component_id").where("row != first").select(F.col("row").alias(row))
    kept = rows.join(copies, row, "left_anti")
    repeated = keys.groupBy(F.col("row").alias(row)).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(row)
    return kept.join(repeated, row, "left_anti").union(
        kept.join(repeated, row, "left_semi").dropDuplicates([row])).drop(row).select([f"`{c}`" for c in docs.columns])


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark; those that consist of them mostly are dropped."""
    return with_length(contamination.decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, checked by decoding them again."""
    path, folder = bpe.vocabulary_path(), scratch_path(spark, "token-ids")
    coded = bpe.decode(bpe.encode(docs.select("doc_id", "lang", "source", "text"), path), path)
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    # Each core runs a worker for encoding and one for decoding, and all of them hold whole batches.
    with arrow_batches(spark, BATCH_BYTES):
        coded.select("doc_id", "lang", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids",
                     same.alias("decodes_to_text")).write.parquet(folder)
    return spark.read.parquet(folder)


def with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else docs


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate_lines),
    ("MinHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("BPE encoding and decoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents below ``sf_dir`` after all stages."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), scratch_path(spark, "pipeline")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
