"""All stages in a row, on small tables made up for the test."""

from pyspark.sql import functions as F

import corpus_pipeline

NAMES = ["toxicity", "row", "n_words", "recurring", "kept_lines", "line_template_key", "hit_spans", "component_id", "n"]


def write_tables(spark, folder, docs, labels):
    tables = {
        "documents": spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string, n_chars bigint"),
        "labels": spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"),
        "benchmark": spark.createDataFrame([("q1", " ".join(f"item{i}" for i in range(14))), ("q2", None), ("q3", "")],
                                           "item_id string, text string"),
    }
    tables["documents"] = tables["documents"].withColumns({c: F.lit(7) for c in NAMES})
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")


def test_each_stage_takes_its_part_and_keeps_the_rest(spark, tmp_path):
    own = lambda i: " ".join(f"w{i}x{k}" for k in range(40))
    passage = " ".join(f"item{i}" for i in range(14))
    docs = [(i, f"{own(i)}\nAll rights reserved.\n{own(-i - 1)}") for i in range(40)]
    docs += [(40 + i, f"{own(40 + i)} you snarfing grobnik") for i in range(40)]
    docs += [(80, own(0) + "\n" + own(-1)), (81, f"{own(81)} {passage} {own(82)}"), (82, passage), (83, None), (84, ""),
             (None, own(85)), (None, own(85)), (86, own(86)), (86, own(86))]
    write_tables(spark, tmp_path, [(i, t, "en", "s", len(t or "")) for i, t in docs],
                 [(i, 1, int(i >= 40)) for i in range(80)])
    kept, result = spark.read.parquet(f"{tmp_path}/documents.parquet"), corpus_pipeline.run(spark, str(tmp_path))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        names, kept = kept.columns, stage(spark, kept, str(tmp_path))
        assert kept.columns == names
        kept = kept.checkpoint()
    assert all(r[c] == 7 for r in kept.collect() for c in NAMES)
    texts = sorted(((r.doc_id or -1, r.text) for r in kept.collect()), key=str)
    clean = [(i or -1, f"{own(i)}\n{own(-i - 1)}") for i in range(40)]
    assert [t.replace("  ", " ") if t else t for _, t in texts] == [t for _, t in sorted(
        [*clean, (81, f"{own(81)} {own(82)}"), (83, None), (84, ""), (-1, own(85)), (86, own(86))], key=str)]
    found = result.collect()
    assert len(found) == len(texts) and all(r.decodes_to_text for r in found)


def test_empty_tables_pass(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
