"""Readers and writers on small files written by the tests."""

import gzip
import os

import pytest
from pyspark.sql import functions as F

from quarry.sources import binary, delimited, feed, files
from quarry.sources.text import read_lines, write_key_value_text


def write(path, text, mode="w"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, mode, encoding="utf-8", newline="") as f:
        f.write(text)


def test_split_modes(spark):
    df = spark.createDataFrame([("a^^b^",)], "value string")
    lit = df.select(delimited.split_fields(F.col("value"), "^", "literal")).first()[0]
    anyc = df.select(delimited.split_fields(F.col("value"), "^", "any_char")).first()[0]
    assert lit == ["a", "", "b"] and anyc == ["a", "b"]


def test_field_count_policies(spark):
    df = spark.createDataFrame([("a^b",), ("a^b^c",)], "value string").select(
        delimited.split_fields(F.col("value")).alias("fields"))
    assert delimited.check_field_count(df, 2).count() == 1
    assert delimited.check_field_count(df, 2, at_least=True).count() == 2
    with pytest.raises(Exception):
        delimited.check_field_count(df, 2, on_bad="fail").collect()


def test_read_lines_keeps_carriage_returns_and_empty_lines(spark, tmp_dir):
    write(f"{tmp_dir}/a.txt", "x\r\ny\n\nz\n")
    got = [r.value for r in read_lines(spark, tmp_dir).collect()]
    assert got == ["x\r", "y", "", "z"]


def test_review_dump_quarantines_bad_lines(spark, tmp_dir):
    # Made-up dump lines, including a malformed one and a junk star value.
    write(f"{tmp_dir}/src/a.txt", "r1^u1^b1^4\nr2^u2^b2^\nr3^^b3^ x \nbroken line\n")
    out = delimited.load_review_dump(spark, f"{tmp_dir}/src", f"{tmp_dir}/t", f"{tmp_dir}/q")
    assert sorted(tuple(r) for r in out.collect()) == [("r1", "u1", "b1", 4.0),
                                                       ("r3", "", "b3", None)]
    assert sorted(r.value for r in spark.read.text(f"{tmp_dir}/q").collect()) == [
        "broken line", "r2^u2^b2^"]


def test_read_ratings_fails_on_bad_line(spark, tmp_dir):
    write(f"{tmp_dir}/ok/a.txt", "1::2::3.5::100\n1::3::4::101\n")
    got = [tuple(r) for r in delimited.read_ratings(spark, f"{tmp_dir}/ok").collect()]
    assert got == [(1, 2, 3.5, 100), (1, 3, 4.0, 101)]
    write(f"{tmp_dir}/bad/a.txt", "1::2::3.5::100\n1::x::4::101\n")
    with pytest.raises(Exception):
        delimited.read_ratings(spark, f"{tmp_dir}/bad").collect()


def test_edge_list_skips_comments(spark, tmp_dir):
    write(f"{tmp_dir}/e/a.txt", "# header\n1\t2\n1\t2\n# note\n3\t3\n")
    got = [tuple(r) for r in delimited.read_edge_list(spark, f"{tmp_dir}/e").collect()]
    assert got == [(1, 2, 1), (1, 2, 1), (3, 3, 1)]


def test_path_filters(spark, tmp_dir):
    for d in ["2024/02/01", "2024/03/01", "2024/02/30", "2024/03/02", "undated"]:
        write(f"{tmp_dir}/t/{d}/reviews.txt", d + "\n")
    got = sorted(r.value for r in files.scan_by_path_date(spark, f"{tmp_dir}/t", "2024-02-01",
                                                          "2024-03-01").collect())
    assert got == ["2024/02/01", "2024/03/01"]
    got = sorted(r.value for r in files.scan_by_path_regex(
        spark, f"{tmp_dir}/t", r".*/2024/0[2]/[0-9]{2}/reviews\.txt").collect())
    assert got == ["2024/02/01", "2024/02/30"]
    got = sorted(r.value for r in files.scan_by_path_regex(
        spark, f"{tmp_dir}/t", r"2024/02", include=False).collect())
    assert len(got) == 5


def test_manifest_skips_hidden_and_empty(spark, tmp_dir):
    write(f"{tmp_dir}/r1/a/b.txt", "abc")
    write(f"{tmp_dir}/r1/_SUCCESS", "")
    write(f"{tmp_dir}/r1/empty.txt", "")
    write(f"{tmp_dir}/r2/.hidden", "x")
    write(f"{tmp_dir}/r2/c.txt", "hello")
    got = sorted(tuple(r) for r in files.file_manifest(
        spark, [f"{tmp_dir}/r1", f"{tmp_dir}/r2"]).collect())
    assert got == [("a/b.txt", 1, 3), ("c.txt", 2, 5)]


def test_recompress_mixed_codecs(spark, tmp_dir):
    with gzip.open(f"{tmp_dir}/a.gz", "wt", encoding="utf-8") as f:
        f.write("g1\ng2\n")
    write(f"{tmp_dir}/b.txt", "p1\n")
    out = files.recompress_text(spark, tmp_dir, f"{tmp_dir}-out")
    assert sorted(r.value for r in out.collect()) == ["g1", "g2", "p1"]
    assert not any(n.endswith(".gz") for n in os.listdir(f"{tmp_dir}-out"))


def test_sequence_file_round_trip(spark, tmp_dir):
    df = spark.createDataFrame([(3, "Zoë"), (545460846593, "b"), (1, "a")],
                               "key bigint, value string")
    binary.write_sequence_file(df, f"{tmp_dir}/seq")
    with open([os.path.join(f"{tmp_dir}/seq", n) for n in os.listdir(f"{tmp_dir}/seq")
               if n.startswith("part-")][0], "rb") as f:
        assert f.read(3) == b"SEQ"
    got = sorted(tuple(r) for r in binary.read_sequence_file(spark, f"{tmp_dir}/seq").collect())
    assert got == [(1, "a"), (3, "Zoë"), (545460846593, "b")]


def test_csv_to_libsvm(spark, tmp_dir):
    write(f"{tmp_dir}/c/a.csv", "0.0,5,,0,2.50\n1.5,0.0,-2,x,1e-3\n")
    got = sorted(r.line for r in binary.csv_to_libsvm(spark, f"{tmp_dir}/c",
                                                       f"{tmp_dir}/l").collect())
    assert got == ["0 1:5 4:2.50", "1.5 2:-2 3:x 4:1e-3"]


def test_read_libsvm_dense(spark, tmp_dir):
    write(f"{tmp_dir}/s/a.txt", "1.0 1:1.0 3:2.5 \n0.0 2:4.0\n")
    got = [(r.label, r.features) for r in binary.read_libsvm(spark, f"{tmp_dir}/s", 3).collect()]
    assert got == [(1.0, [1.0, 0.0, 2.5]), (0.0, [0.0, 4.0, 0.0])]


def test_posts_json_infers_schema(spark, tmp_dir):
    # Made-up feed lines; the second lacks created_at.
    write(f"{tmp_dir}/j/a.json", '{"post_id": 1, "created_at": "Mon", "text": "a\\nb \\ud83d\\ude00",'
          ' "received_at": "2026-03-02T00:00:01.000001"}\n{"post_id": 2, "text": "c"}\n')
    df = feed.read_posts_json(spark, f"{tmp_dir}/j")
    assert dict(df.dtypes)["post_id"] == "bigint" and dict(df.dtypes)["received_at"] == "string"
    rows = sorted(df.select("post_id", "created_at", "text").collect())
    assert rows[0].text == "a\nb \U0001F600" and rows[1].created_at is None


def test_key_value_text_sorted_and_refuses_existing(spark, tmp_dir):
    df = spark.createDataFrame([("b", 2), ("a", 1), ("c", 3)], "word string, n bigint").repartition(1)
    write_key_value_text(df, f"{tmp_dir}/kv", "word", ["n"])
    assert [r.value for r in spark.read.text(f"{tmp_dir}/kv").collect()] == ["a\t1", "b\t2", "c\t3"]
    with pytest.raises(Exception):
        write_key_value_text(df, f"{tmp_dir}/kv", "word", ["n"])


def test_mixed_dump_goes_to_two_tables(spark, tmp_dir):
    def record(kind, **fields):
        cells = [fields.get(f"f{i}", "") for i in range(24)]
        return "::".join([*cells[:22], kind, "end"])

    lines = [record("business", f2="b1", f3="1 Main St", f10="Bars, Food"), record("review", f2="b1", f20="good: all of it"),
             record("review", f2="b1", f20="good: all of it"), record("review", f2="b9"), record("user", f2="u1"),
             "review::too::short", ""]
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(f"{tmp_dir}/mixed")
    found = delimited.route_mixed_dump(spark, f"{tmp_dir}/mixed", f"{tmp_dir}/business", f"{tmp_dir}/review")
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, [
        ("business", "b1", "1 Main St", "Bars, Food", None), ("review", "b1", None, None, "good: all of it"),
        ("review", "b1", None, None, "good: all of it"), ("review", "b9", None, None, "")]))
    assert spark.read.parquet(f"{tmp_dir}/review").columns == ["business_id", "text"]
