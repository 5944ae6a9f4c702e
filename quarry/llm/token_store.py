"""Token ids on disk as compressed bit planes.

Ids are cut into blocks of fixed size. Within a block, the lowest bits of all
ids stand together, then the next bits, and so on; each such plane is
compressed with zstandard by itself. High planes of common ids are almost
constant, so they shrink to a few bytes. Whole bytes can form the planes instead.

A store is a folder with two Parquet tables that Spark writes and commits:

``chunks``  one row per group of whole documents: ``part`` and ``chunk`` (their
            order), ``doc_ids``, ``doc_tokens``, ``plane_bits`` (1 or 8),
            ``block_ids``, ``planes`` (the compressed size of each plane, block
            by block), ``block_planes`` (planes in each block), ``payload``.
``index``   one row per chunk: ``part``, ``chunk``, ``first_doc``,
            ``last_doc``, ``start`` (ids before the chunk) and ``n_tokens``.

Documents stand in ascending order of id; rows that share an id keep a fixed
order among themselves. A null or empty text is stored as its end id alone.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.bpe import Encoder, read_vocabulary, vocabulary_path
from quarry.llm.flat_text import pieces
from quarry.session import scratch_path

BLOCK_IDS = 1 << 14
CHUNK_IDS = 1 << 18
KNOWN_WORDS = 1_000_000  # distinct pre-tokens that a Python worker remembers; the library is slow on rare ones
CHUNKS = ("part int, chunk int, doc_ids array<bigint>, doc_tokens array<bigint>, plane_bits int, "
          "block_ids int, block_planes array<int>, planes array<int>, payload binary")


def to_planes(ids: np.ndarray, plane_bits: int) -> np.ndarray:
    """One row of bytes for each plane of a block, lowest first; planes above the largest id are left out."""
    width = max(1, int(ids.max(initial=0)).bit_length())
    kind = np.uint16 if width <= 16 else np.uint32
    table = ids.astype(f"<{np.dtype(kind).str[1:]}").view(np.uint8).reshape(len(ids), -1)
    if plane_bits == 8:
        return np.ascontiguousarray(table[:, :-(-width // 8)].T)
    return np.packbits(np.unpackbits(table, axis=1, count=width, bitorder="little").T, axis=1, bitorder="little")


def from_planes(planes: np.ndarray, count: int, plane_bits: int) -> np.ndarray:
    """The ids of a block of ``count`` ids."""
    if plane_bits == 1:
        bits = np.unpackbits(planes, axis=1, count=count, bitorder="little")
        planes = np.packbits(bits.T, axis=1, bitorder="little").T
    table = np.zeros((count, 4), np.uint8)
    table[:, :len(planes)] = planes.T
    return table.reshape(-1).view("<u4")


def pack(ids: np.ndarray, block_ids: int, plane_bits: int) -> tuple[list[int], list[int], bytes]:
    """Planes in each block, the compressed size of each plane, and the compressed planes."""
    squeeze = zstandard.ZstdCompressor(level=1).compress
    blocks = [to_planes(ids[i:i + block_ids], plane_bits) for i in range(0, len(ids), block_ids)]
    made = [squeeze(plane.tobytes()) for block in blocks for plane in block]
    return [len(b) for b in blocks], [len(x) for x in made], b"".join(made)


def unpack(count: int, block_ids: int, plane_bits: int, block_planes: list[int], planes: list[int],
           payload: bytes) -> np.ndarray:
    """The ``count`` ids that ``pack`` was given."""
    open_up, view = zstandard.ZstdDecompressor().decompress, memoryview(payload)
    out, size, at = np.empty(count, "<u4"), iter(planes), 0
    for k, n in enumerate(block_planes):
        rows = []
        for _ in range(n):
            end = at + next(size)
            rows.append(np.frombuffer(open_up(view[at:end]), np.uint8))
            at = end
        first = k * block_ids
        out[first:first + block_ids] = from_planes(np.stack(rows), min(block_ids, count - first), plane_bits)
    return out


@functools.lru_cache(maxsize=2)
def library_encoder(vocabulary: str) -> Encoder:
    """An encoder that has the tokenizers library encode each distinct pre-token."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_words(raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        data = raw.tobytes()
        words = [data[a:b].decode() for a, b in zip(start.tolist(), end.tolist(), strict=True)]
        found = [x.ids for x in tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return (np.fromiter((i for x in found for i in x), np.int64),
                np.fromiter(map(len, found), np.int64, len(found)))

    return Encoder(encode_words, {x.content: i for i, x in tokenizer.get_added_tokens_decoder().items()},
                   KNOWN_WORDS)


def write_tokens(docs: DataFrame, tokenizer_file: str, path: str, *, doc_id: str = "doc_id", text: str = "text",
                 end_id: int = 0, block_ids: int = BLOCK_IDS, plane_bits: int = 1) -> None:
    """Encode every whole text, put ``end_id`` after each document, and write the store to ``path``."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(read_vocabulary(tokenizer_file))
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    tie = F.xxhash64("text")  # rows that share an id can be dealt to several tasks
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartitionByRange(parts, "doc_id", tie).sortWithinPartitions("doc_id", tie)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = library_encoder(shared.value), TaskContext.get().partitionId()
        names, counts, tokens, chunk = [], [], [], 0

        def made() -> pa.RecordBatch:
            block_planes, planes, payload = pack(np.concatenate(tokens), block_ids, plane_bits)
            row = {"part": part, "chunk": chunk, "doc_ids": sum(names, []), "doc_tokens": sum(counts, []),
                   "plane_bits": plane_bits, "block_ids": block_ids, "block_planes": block_planes,
                   "planes": planes, "payload": payload}
            return pa.RecordBatch.from_pylist([row], schema=CHUNK_FIELDS)

        for batch in batches:
            for first, last, raw, at in pieces(batch.column(1)):
                ids, cut = encoder.encode(raw, at)
                tokens.append(np.insert(ids, cut[1:], end_id))
                names.append(batch.column(0).slice(first, last - first).to_pylist())
                counts.append((np.diff(cut) + 1).tolist())
                if sum(map(len, tokens)) >= CHUNK_IDS:
                    yield made()
                    names, counts, tokens, chunk = [], [], [], chunk + 1
        if tokens:
            yield made()

    rows.mapInArrow(run, CHUNKS).write.parquet(f"{path}/chunks")
    total = F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, b: a + b)
    chunks = spark.read.parquet(f"{path}/chunks").select(
        "part", "chunk", F.element_at("doc_ids", 1).alias("first_doc"), F.element_at("doc_ids", -1).alias("last_doc"),
        total.alias("n_tokens"))
    # One row per written part goes through the ordered sum, whatever the size of the store.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = chunks.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("part").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks.join(bases, "part").withColumn(
        "start", F.col("base") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))
    ).select("part", "chunk", "first_doc", "last_doc", "start", "n_tokens").write.parquet(f"{path}/index")


CHUNK_FIELDS = pa.schema([
    ("part", pa.int32()), ("chunk", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
    ("doc_tokens", pa.list_(pa.int64())), ("plane_bits", pa.int32()), ("block_ids", pa.int32()),
    ("block_planes", pa.list_(pa.int32())), ("planes", pa.list_(pa.int32())), ("payload", pa.binary())])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Each stored document: ``doc_id``, ``start`` (ids before it in the store),
    ``n_tokens`` and ``ids``, its ids as little-endian unsigned 32-bit integers."""
    chunks = spark.read.parquet(f"{path}/chunks").join(
        spark.read.parquet(f"{path}/index").select("part", "chunk", "start"), ["part", "chunk"])
    columns = ["start", "doc_ids", "doc_tokens", "block_ids", "plane_bits", "block_planes", "planes", "payload"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                start, doc_ids, counts, *stored = (c[i].as_py() for c in batch.columns)
                ends = np.cumsum(counts)
                flat = unpack(int(ends[-1]), *stored)
                packed = pa.Array.from_buffers(
                    pa.large_binary(), len(counts),
                    [None, pa.py_buffer(np.concatenate([[0], ends]) * 4), pa.py_buffer(flat)]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(start + ends - counts), pa.array(counts, pa.int64()),
                     packed], ["doc_id", "start", "n_tokens", "ids"])

    return chunks.select(columns).mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def stored_token_checksums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents to a new token store and report, from the files, where
    each document starts, its number of ids and their checksum.

    A trainer that maps the store can compare the checksums to find damaged
    chunks; ``start`` is the offset to seek to.
    """
    path = scratch_path(spark, "tokens")
    write_tokens(spark.read.parquet(f"{base_dir}/documents.parquet"), vocabulary_path(), path)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
