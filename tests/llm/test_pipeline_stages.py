"""The stages of the corpus pipeline applied to made-up documents, odd rows included."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_the_right_documents(spark, tmp_path):
    rng = random.Random(2)
    words = [f"word{k}" for k in range(400)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    good = {k: text(120) for k in range(60)}
    bad = {k: "#$ " * 40 for k in range(100, 140)}
    near = good[7].split(" ")
    near[-1] = "changed"
    docs = good | bad | {200: good[5], 201: good[5], 202: " ".join(near), 203: None, 204: ""}
    frame = spark.createDataFrame([(k, t, "en", f"s{k % 2}", len(t or "")) for k, t in docs.items()], "doc_id long, text string, lang string, source string, n_chars int")
    frame.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(k, int(k in good), 0) for k in [*good, *bad]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    after, rows = {}, frame
    for name, stage in corpus_pipeline.STAGES[:3]:
        rows = stage(spark, rows, str(tmp_path))
        assert rows.columns == frame.columns
        after[name] = {r.doc_id for r in rows.select("doc_id").collect()}
        rows = rows.select("*")
    assert good.keys() <= after["quality classifier"] and not after["quality classifier"] & bad.keys()
    assert len(after["exact duplicates"] & {5, 200, 201}) == 1
    assert len(after["near duplicates"] & {7, 202}) == 1
    assert after["near duplicates"] >= good.keys() - {5, 7}

    pieces = corpus_pipeline.run(spark, str(tmp_path))
    used = {r.doc_id for r in pieces.select("doc_id").distinct().collect()}
    assert used <= after["near duplicates"] and used
    assert pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).filter("n > 4096").count() == 0
