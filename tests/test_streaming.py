"""Streaming jobs on small made-up feed files: landing with a stop and
restart, replayed batches, and windowed counts."""

import datetime as dt
import os
from quarry.streaming import feed

SCHEMA = "post_id bigint, created_at string, text string, lang string, received_at timestamp"


def _rows(start, n):
    """Made-up feed rows: one product mention per post, one per minute."""
    out = []
    for i in range(start, start + n):
        t = dt.datetime(2026, 3, 2, 1, i % 60, 5)
        out.append((i, t.strftime("Mon Mar 02 %H:%M:%S +0000 2026"), f"post {i} about Pyxo",
                    "en", t))
    return out


def _drop(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_land_stream_restart_loses_nothing(spark, tmp_dir):
    inbox, out, ckpt = f"{tmp_dir}/in", f"{tmp_dir}/out", f"{tmp_dir}/ckpt"
    schema = spark.createDataFrame([], SCHEMA).schema
    _drop(spark, _rows(0, 5), inbox)
    feed.land_stream(feed.read_feed_stream(spark, inbox, schema, 1), out, ckpt,
                     available_now=True).awaitTermination()
    _drop(spark, _rows(5, 5) + _rows(5, 1), inbox)
    feed.land_stream(feed.read_feed_stream(spark, inbox, schema, 1), out, ckpt,
                     available_now=True).awaitTermination()
    got = sorted(r.post_id for r in feed.read_landed(spark, out, schema).collect())
    assert got == [0, 1, 2, 3, 4, 5, 5, 6, 7, 8, 9]
    assert sorted(n for n in os.listdir(out) if n.startswith("batch=")) == ["batch=0", "batch=1"]


def test_replayed_batch_is_skipped(spark, tmp_dir):
    df = spark.createDataFrame(_rows(0, 3), SCHEMA)
    feed._publish_once(df, tmp_dir, 7, "json")
    feed._publish_once(df, tmp_dir, 7, "json")
    assert spark.read.json(f"{tmp_dir}/batch=7").count() == 3
