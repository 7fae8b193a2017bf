"""The corpus pipeline on small tables made up here."""

from __future__ import annotations

import random

import corpus_pipeline

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, shard string"


def _text(seed: int, n: int = 80) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(5000)}" for _ in range(n))


def _write(spark, folder, docs, labels, benchmark):
    for name, rows, schema in (("documents", docs, DOCS), ("labels", labels, "doc_id bigint, toxic int"),
                               ("benchmark", benchmark, "item_id bigint, text string")):
        spark.createDataFrame(rows, schema).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_unwanted_documents_go_and_clean_ones_stay(spark, tmp_path):
    texts = {i: _text(i) for i in range(60)}
    texts |= {100: _text(1) + " one more", 101: _text(1), 102: _text(900) + " " + _text(500, 30), 103: None, 104: "",
              105: "you stupid worthless moron, you pathetic scum"}
    docs = [(i, t, "en", f"s{i % 2}" if i % 7 else None, len(t or ""), "clash") for i, t in texts.items()]
    labels = [(i, 0) for i in range(40)] + [(105, 1), (7, None)]
    location = _write(spark, tmp_path, docs, labels, [(1, _text(500, 30)), (2, None)])
    rows = spark.read.parquet(f"{location}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        stage(spark, rows, location).write.parquet(str(tmp_path / name))
        rows = spark.read.parquet(str(tmp_path / name))
        assert rows.columns == corpus_pipeline.COLUMNS
    assert {r["doc_id"] for r in rows.collect()} == set(texts) - {100, 101, 102, 105}
    out = corpus_pipeline.run(spark, location).toPandas()
    assert set(out.doc_id) <= set(texts) - {100, 101, 102, 105} and len(out) > 60
    sizes = out.groupby("shard").size().reindex(range(24), fill_value=0)
    assert sizes.max() - sizes.min() <= 1


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, _write(spark, tmp_path, [], [], [])).count() == 0
