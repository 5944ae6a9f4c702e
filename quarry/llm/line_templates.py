"""Lines that recur across documents, found with a log-template tree in Spark SQL.

Navigation bars, licence lines and similar boilerplate differ only in a few
fields. The tree has a fixed depth: a line's leaf is given by its number of
tokens and its ``LEADING`` first tokens, with tokens that hold a digit counted
as variable. A leaf that many documents reach gives each line two templates. In
one, a token stays if ``MIN_KINDS`` lines and ``TOKEN_SHARE`` of the leaf's lines
have it at that place, which tells apart the templates of a mixed leaf. In the
other, it stays if ``LEAF_SHARE`` of the leaf's lines have it there, so that common
values of a field stay variable however large the leaf is. All other tokens are
variable too. Templates that are mostly variable don't count (in the second one the
leading tokens, which all lines of the leaf share, don't speak for it). Such lines,
and those of at most ``LEADING`` tokens, stand for themselves as a whole.

A template recurs if both hold:

* At least ``MIN_KINDS`` unlike documents have it, however many lines each of them
  has of it. Copies of one document, whole or slightly changed, count as one, so a
  text that was copied often isn't taken for boilerplate.
* It has two words or more, and ``BEYOND_CHANCE`` times as many documents have it as
  would if every line drew its words at random, each as often as the corpus has it.
  Short lines of common words meet by chance in a large corpus; these stay.

Blank lines and lines of source code stay, as unlike programs share many of them.

A document without recurring lines keeps its text as it is; null stays null,
and a text of recurring lines alone becomes empty. Rows that share id and text
are treated alike, an empty table gives an empty one, and other columns may have any name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.copies import copy_groups, words_of
from quarry.session import scratch_path

LEADING = 3
MIN_KINDS = 10
LEAF_SHARE, TOKEN_SHARE = 0.25, 0.01
CONSTANT_SHARE = 0.6  # of a template's tokens
VARIABLE = "<*>"
BEYOND_CHANCE = 10
OPENING = 8  # tokens of a template whose frequencies are looked up; more could only make it less likely
NO_WORD = "\t\r\x0b\x0c!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
BLOCKS = ("if", "elif", "for", "while", "with", "class", "except")  # what opens a block that ends its line with a colon


def generalised(token: Column) -> Column:
    return F.when(token.rlike("[0-9]"), F.lit(VARIABLE)).otherwise(token)


def single_spaced(line: Column) -> Column:
    """``line`` with one space for each run of white space, none at its ends."""
    for blank in "\t\r\x0b\x0c":
        line = F.replace(line, F.lit(blank), F.lit(" "))
    return F.trim(F.when(F.contains(line, F.lit("  ")), F.regexp_replace(line, " +", " ")).otherwise(line))


def occurrences(text: Column, char: str) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(char), F.lit("")))


def is_source_code(words: Column, indented: Column) -> Column:
    """Whether a line looks like a statement, a block or an import, or is indented and ends no sentence."""
    first, last = F.substring_index(words, " ", 1), F.right(words, F.lit(1))
    imports = first.isin("import", "#include") | ((first == "from") & F.endswith(F.substring_index(words, " ", 3), F.lit(" import")))
    return (last.isin("{", "}", ";") | F.endswith(words, F.lit("):")) | F.contains(words, F.lit("()"))
            | F.contains(words, F.lit("= ")) | (indented & ~last.isin(".", "!", "?")) | imports
            | ((last == ":") & first.isin(*BLOCKS)))


def shared_leaves(docs: DataFrame, key: str, text: str, min_kinds: int) -> DataFrame:
    """The tokens of each line whose leaf has ``min_kinds`` lines, and ``n``, the leaf's lines."""
    indented = F.startswith("text", F.lit("  ")) | F.startswith("text", F.lit("\t"))
    rows = docs.select(key, F.explode(F.array_distinct(F.split(text, "\n"))).alias("text")).where("trim(text) != ''").select(
        key, F.xxhash64("text").alias("line"), indented.alias("indented"), single_spaced(F.col("text")).alias("words"))
    size, start = occurrences(F.col("words"), " ") + 1, F.split(F.substring_index("words", " ", LEADING), " ")
    path = scratch_path(docs.sparkSession, "lines")
    rows.select("*", is_source_code(F.col("words"), F.col("indented")).alias("code")).select(
        key, "line", "words", "code",
        F.xxhash64("code", size, *(generalised(F.get(start, F.lit(i))) for i in range(LEADING))).alias("leaf")
    ).write.parquet(f"{path}/all")
    rows = docs.sparkSession.read.parquet(f"{path}/all").where("not code")
    # Fewer lines than documents asked for can't do; the documents are counted for the templates.
    # They are written too: where they turn out few, the join needn't shuffle all lines.
    rows.groupBy("leaf").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_kinds).write.parquet(f"{path}/shared")
    return rows.join(docs.sparkSession.read.parquet(f"{path}/shared"), "leaf").select(key, "line", "leaf", "n", F.split("words", " ").alias("tokens"))


def line_templates(rows: DataFrame, key: str, min_kinds: int) -> DataFrame:
    """``key``, ``line``, ``template`` and its ``opening`` of the lines in ``rows``, for each template of a line."""
    at_place = F.xxhash64("place", "token")
    share = F.col("count") / F.col("n")
    # The shares bound both sets by the line's length.
    constant = rows.select("leaf", "n", F.posexplode("tokens").alias("place", "token")).groupBy(
        "leaf", "n", "place", "token").count().where((F.col("count") >= min_kinds) & (share >= TOKEN_SHARE)).groupBy(
        "leaf").agg(F.collect_set(at_place).alias("frequent"),
                    F.collect_set(F.when(share >= LEAF_SHARE, at_place)).alias("usual"))

    def named(*fields: Column | str) -> Column:
        constants = F.slice(F.filter(fields[-1], lambda t: t != VARIABLE), 1, OPENING)
        return F.struct(F.xxhash64(*fields).alias("template"), F.array_join(constants, " ").alias("opening"))

    def fields(constant: str) -> Column:
        return F.transform("tokens", lambda t, i: F.when(F.array_contains(constant, F.xxhash64(i, t)), generalised(t))
                           .otherwise(F.lit(VARIABLE)))

    def template(fields: str, first: int) -> Column:
        """The line's template, or null if it is short or mostly variable from its token ``first`` on."""
        known = F.filter(fields, lambda t, i: (i >= first) & (t != VARIABLE))
        fixed = F.size(known) >= CONSTANT_SHARE * (F.size("tokens") - first)
        return F.when((F.size("tokens") > LEADING) & fixed, named("leaf", F.col(fields)))

    # Columns of their own, so that each is worked out once and not for every use.
    parsed = rows.join(constant, "leaf", "left").select(
        key, "line", "leaf", "tokens", fields("frequent").alias("frequent"), fields("usual").alias("usual"))
    templates = F.array(F.coalesce(template("frequent", 0), named(F.col("tokens"))), template("usual", LEADING))
    return parsed.select(key, "line", F.explode(F.array_distinct(templates)).alias("t")).where(
        "t is not null").select(key, "line", "t.*")


def beyond_chance(templates: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """Those of ``templates`` (``template``, ``opening``, ``n``) that the frequencies of their words don't explain."""
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "word-counts")
    words = lambda rows, column, *others: rows.select(
        *others, F.lower(F.translate(column, NO_WORD, " " * len(NO_WORD))).alias("plain")).select(
        *others, F.explode(words_of("plain")).alias("word")).where("word != ''")
    tokens = docs.select(F.explode(words_of(text)).alias("token")).groupBy("token").count()
    words(tokens, "token", "count").groupBy("word").agg(F.sum("count").alias("count")).write.parquet(path)
    counts = spark.read.parquet(path)
    n_words = counts.agg(F.sum("count")).first()[0]
    n_lines = docs.agg(F.sum(occurrences(F.col(text), "\n") + 1)).first()[0]
    if not n_words:
        return templates.limit(0).select("template")
    likely = words(templates, "opening", "template", "n").join(counts, "word").groupBy("template", "n").agg(
        F.count(F.lit(1)).alias("size"), F.sum(F.log(F.col("count") / n_words)).alias("log_share"))
    return likely.where((F.col("size") > 1) & (F.col("n") >= BEYOND_CHANCE * n_lines * F.exp("log_share"))).select("template")


def recurring_lines(docs: DataFrame, key: str, text: str, min_kinds: int) -> DataFrame:
    """``key`` of each document with recurring lines, and ``recurring``, the hashes of those lines."""
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "line-templates")
    shared_leaves(docs, key, text, min_kinds).write.parquet(f"{path}/leaves")
    line_templates(spark.read.parquet(f"{path}/leaves"), key, min_kinds).write.parquet(f"{path}/templates")
    parsed = spark.read.parquet(f"{path}/templates")
    often = parsed.groupBy("template").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_kinds).select("template")
    parsed.join(often, "template").write.parquet(f"{path}/often")
    parsed = spark.read.parquet(f"{path}/often")
    # Documents without such a template can't change in how many unlike ones it is.
    groups = copy_groups(docs.join(parsed.select(key).distinct(), key, "left_semi"), key, text)
    unlike = parsed.join(groups, key, "left").groupBy("template").agg(
        F.count_distinct(F.coalesce("original", key)).alias("n")).where(F.col("n") >= min_kinds)
    openings = parsed.select("template", "opening").distinct()
    recurring = beyond_chance(openings.join(unlike, "template"), docs, text)
    return parsed.join(recurring, "template").groupBy(key).agg(F.collect_set("line").alias("recurring"))


def drop_recurring_lines(docs: DataFrame, *, text: str = "text", min_kinds: int = MIN_KINDS,
                         counts: bool = False) -> DataFrame:
    """``docs`` with recurring lines taken out of ``text``.

    ``counts`` adds ``n_lines`` and ``n_dropped``, which replace columns of those names.
    """
    names = [c for c in docs.columns if not counts or c.lower() not in ("n_lines", "n_dropped")]
    # The caller's columns travel in a struct, so that their names can't clash with those used here.
    keyed, whole = docs.select(F.xxhash64(text).alias("key"), F.struct("*").alias("doc")), F.col("doc")[text]
    found = recurring_lines(docs.select(F.xxhash64(text).alias("key"), F.col(text).alias("text")).where("text is not null"),
                            "key", "text", min_kinds)
    kept = F.filter(F.split(whole, "\n"), lambda x: ~F.array_contains("recurring", F.xxhash64(x)))
    out = keyed.join(found, "key", "left").select("doc", F.when(F.col("recurring").isNotNull(), kept).alias("kept"))
    n_lines = occurrences(whole, "\n") + 1
    added = [F.coalesce(n_lines, F.lit(0)).cast("long").alias("n_lines"),
             F.coalesce(n_lines - F.size("kept"), F.lit(0)).cast("long").alias("n_dropped")] if counts else []
    return out.select(*(F.coalesce(F.array_join("kept", "\n"), whole).alias(c) if c == text
                        else F.col("doc")[c].alias(c) for c in names), *added)


def documents_without_templates(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without the lines that recur across the corpus, and how many lines each lost."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return drop_recurring_lines(docs, counts=True)
