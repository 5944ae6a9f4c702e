"""The main text of web pages: marked-up articles, and host boilerplate found by repetition.

A page is read once into blocks of text. Elements that never hold the article
(menus, footers, sidebars, forms, scripts and the like, by tag, role or class)
are left out. If the page declares an article or main element, its blocks are
the text.

Other pages are compared with their host. The token streams of all its pages
form one array of suffixes, of which the first ``RUN_TOKENS`` tokens decide the
order; suffixes that agree that far and stand on pages of at least
``LEAST_PAGES`` kinds are template text, and the tokens they cover go. Only
unique runs stay. Spark groups the suffixes by host and first tokens, with
partial counts, so a host with most of the pages is as good as any other. The
copies of one page, whole or slightly changed, are of one kind and don't wipe
each other out.

Null and empty pages have no text. Character references are decoded, white
space within a block becomes one space, and blocks are joined by line feeds.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

from quarry.llm.copies import copy_groups
from quarry.session import scratch_path

RUN_TOKENS = 8
LEAST_PAGES = 3
MARKUP = re.compile(
    r"<!--.*?(?:-->|$)|<[!?][^>]*>|<(script|style|noscript|template|svg|iframe|textarea|title)\b.*?(?:</\1\s*>|$)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)>""", re.S | re.I)
ATTRIBUTE = re.compile(r"""(class|id|role|itemprop|hidden|aria-hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""", re.I)
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
LEFT_OUT = set("nav footer aside form button select dialog menu head object audio video canvas".split())
#: Words of a class, id or role that name something beside the article.
BESIDE = set("ad ads adv advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments cookie "
             "cookies consent disqus footer masthead menu modal nav navbar navigation newsletter notice notices popup "
             "promo promotion related reply replies respond share sharing sidebar signup skip social sponsor sponsored "
             "subscribe subscription toolbar widget complementary contentinfo search alert".split())
#: Words that such a name may hold besides, as in site-footer or comment-list.
NEUTRAL = set("area bar block bottom box button buttons container content group inner item items left link links list main "
              "outer page panel post posts right row section site slot top wrap wrapper".split())
WORDS = re.compile(r"[a-z]+")


def names_beside(value: str) -> bool:
    """Whether a class, id or role names something beside the article as a whole, unlike ``comments-open``."""
    return any(words & BESIDE and words <= BESIDE | NEUTRAL for words in map(set, map(WORDS.findall, value.split())))


def names_of(attributes: str) -> tuple[bool, bool, bool]:
    """Whether the element is beside the article, whether it is hidden, and whether it is declared the main text."""
    beside, hidden, main = False, False, False
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values).lower()
        if name in ("class", "id", "role"):
            beside |= names_beside(value)
            main |= name == "role" and value == "main"
        elif name == "itemprop":
            main |= value == "articlebody"
        else:
            hidden |= name == "hidden" or value == "true"
    return beside, hidden, main


def read_page(page: str) -> tuple[list[str], bool]:
    """The page's text blocks, and whether they come from a declared article."""
    every: list[str] = []
    declared: list[str] = []
    text: list[str] = []
    inside, skipped, depth, main_seen = [], "", 0, False

    def close_block() -> None:
        block = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if block:
            every.append(block)
            if inside:
                declared.append(block)

    at = 0
    for m in MARKUP.finditer(page):
        if not skipped and m.start() > at:
            text.append(page[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if skipped:
            if skipped == "p" and tag not in INLINE:
                depth = 0  # a paragraph ends where the next block starts
            elif tag == skipped and not m[4].endswith("/"):
                depth += -1 if m[2] else 1
            elif tag in ("article", "main") and not m[2] and not main_seen:
                depth = 0  # what was left open before the article ends there
            if depth > 0:
                continue
            closed, skipped = tag == skipped and m[2], ""
            if closed:
                continue
        if tag == "br":
            text.append(" ")
        if tag not in INLINE:
            close_block()
        if m[2]:
            if tag in inside:
                while inside.pop() != tag:
                    pass
            continue
        if tag in VOID:
            continue
        beside, hidden, main = names_of(m[4]) if m[4] else (False, False, False)
        beside &= not main and tag not in ("html", "body", "main", "article") and tag not in INLINE
        if tag in LEFT_OUT or hidden or beside or (tag == "header" and not inside):
            close_block()
            skipped, depth = tag, 1
        elif tag in ("article", "main") or main or (inside and tag == inside[-1]):
            inside.append(tag)
            main_seen = True
    if not skipped:
        text.append(page[at:])
    close_block()
    return (declared, True) if declared else (every, False)


def read_pages(pages: DataFrame, page: str) -> DataFrame:
    """``pages`` with ``blocks`` and ``declared`` in place of the column ``page``."""
    schema = StructType([f for f in pages.schema.fields if f.name != page] + [
        StructField("blocks", ArrayType(StringType())), StructField("declared", BooleanType())])
    place = pages.columns.index(page)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                found = [read_page(x.as_py() or "") for x in part.column(place)]
                kept = [c for k, c in enumerate(part.columns) if k != place]
                yield pa.RecordBatch.from_arrays(
                    [*kept, pa.array([x for x, _ in found], pa.list_(pa.string())), pa.array([x for _, x in found])],
                    schema.names)

    return pages.mapInArrow(run, schema)


def unique_runs(pages: DataFrame, key: str) -> DataFrame:
    """``key`` and ``blocks`` of pages without the runs that recur on their ``host``."""
    groups = copy_groups(pages.select(key, F.array_join("blocks", "\n").alias("text")), key, "text")
    tokens = pages.join(groups, key, "left").withColumn("kind", F.coalesce("original", F.xxhash64("blocks"))).select(
        key, "host", "kind", F.posexplode("blocks").alias("block", "text")).withColumn("tokens", F.split("text", " "))
    run = F.least(F.lit(RUN_TOKENS), F.size("tokens"))
    suffixes = tokens.withColumn("suffixes", F.transform(
        F.sequence(F.lit(0), F.size("tokens") - run), lambda i: F.xxhash64("host", F.slice("tokens", i + 1, run))))
    recurring = suffixes.select("kind", F.explode("suffixes").alias("suffix")).distinct().groupBy("suffix").count().where(
        F.col("count") >= LEAST_PAGES).select("suffix")
    covered = suffixes.select(key, F.explode(F.array_distinct("suffixes")).alias("suffix")).join(
        recurring, "suffix").groupBy(key).agg(F.collect_set("suffix").alias("recurring"))
    last = F.size("suffixes") - 1
    hit = lambda i: F.exists(F.sequence(F.greatest(F.lit(0), i - run + 1), F.least(i, last)), lambda k: F.array_contains(
        "recurring", F.get("suffixes", k)))
    kept = F.when(F.col("recurring").isNull(), F.col("tokens")).otherwise(F.filter("tokens", lambda _, i: ~hit(i)))
    return suffixes.join(covered, key, "left").select(key, "block", F.array_join(kept, " ").alias("text")).where(
        "text != ''").groupBy(key).agg(F.transform(F.array_sort(F.collect_list(F.struct("block", "text"))),
                                                   lambda x: x["text"]).alias("blocks"))


def extract_text(pages: DataFrame, *, url: str = "url", page: str = "html", column: str = "text") -> DataFrame:
    """``pages`` with their main text in ``column`` instead of the markup."""
    spark, path, key = pages.sparkSession, scratch_path(pages.sparkSession, "page-text"), "page_text_key"
    kept = [c for c in pages.columns if c != page and c.lower() != column.lower()]
    # The caller's columns travel as one, so that their names can't clash with those used here.
    rows = pages.select(F.struct(*(f"`{c}`" for c in kept)).alias("row"), F.col(url).cast("string").alias("url"),
                        F.col(page).cast("string").alias("page"))
    read_pages(rows, "page").write.parquet(path)
    read = spark.read.parquet(path)
    join = F.array_join("blocks", "\n").alias(column)
    # Equal pages of one address give equal text, so their hash can stand for them.
    open_pages = read.where("not declared").withColumn(key, F.xxhash64("url", "blocks"))
    host = F.coalesce(F.lower(F.try_parse_url("url", F.lit("HOST"))), F.lit(""))
    hosted = open_pages.where(F.size("blocks") > 0).select(key, "blocks", host.alias("host"))
    runs = unique_runs(hosted.dropDuplicates([key]), key)
    found = open_pages.drop("blocks").join(runs, key, "left").withColumn("blocks", F.coalesce("blocks", F.array()))
    return read.where("declared").select("row.*", join).union(found.select("row.*", join))


def main_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's address and main text, ready to join the corpus, and the text's length."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))
