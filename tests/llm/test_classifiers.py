"""Quality and toxicity on held-out documents, disguised words, and odd rows."""

import numpy as np
import pyarrow as pa
import pytest

from geolake.llm import queries
from geolake.llm.quality_classifier import FactorisationMachine, fit_classifier, quality_score
from geolake.llm.toxicity import Restorer, character_model, fit_toxicity, toxicity_score
from geolake.session import read_table

# Made-up disguises of words that the corpus below contains.
DISGUISED = {"st4t10n": "station", "s t a t i o n": "station", "g@rden": "garden", "gaaaarden": "garden", "g.a.r.d.e.n": "garden", "m0unta1n": "mountain"}
ODD = [(10_001, None, "x"), (10_002, "", "x"), (None, "no id here", None), (10_003, " \n", "x"), (10_004, "long " * 200_000, "x")]


def test_pairs_equal_brute_force():
    rng = np.random.default_rng(0)
    x, w, v = rng.normal(size=(5, 6)), rng.normal(size=6), rng.normal(size=(6, 3))
    want = [0.5 + a @ w + sum(a[i] * a[j] * (v[i] @ v[j]) for i in range(6) for j in range(i)) for a in x]
    assert np.allclose(FactorisationMachine._margin(x, np.array([0.5]), w, v), want)


def test_restores_disguised_words(spark):
    docs = spark.createDataFrame([("the station is near the garden below a mountain " * 50,)], "text string")
    restorer = Restorer(character_model(docs))
    for written, meant in DISGUISED.items():
        assert restorer.restore(f"Near {written}, there.") == f"Near {meant}, there."
    assert restorer.restore("Plain words, 12 of them $5!!") == "Plain words, 12 of them $5!!"


@pytest.mark.parametrize("query, label, least", [(queries.quality_scores, "quality", 0.95), (queries.toxicity_scores, "toxic", 0.93)])
def test_held_out_accuracy(spark, data_root, query, label, least):
    folder = f"{data_root}/sf0.1"
    got = query(spark, folder)
    assert got.count() == read_table(spark, folder, "documents").count()
    held = got.filter("held_out").join(read_table(spark, folder, "labels"), "doc_id").toPandas()
    assert (held["predicted"] == held[label]).mean() > least
    assert held["score"].between(0, 1).all()


def test_disguised_toxic_words_and_odd_rows(spark):
    # Made-up rows: "gruntle" marks toxic documents.
    rows = [(k, f"calm words number {k} of the text {'gruntle ' if k % 4 == 0 else ''}and more", "s") for k in range(400)]
    docs = spark.createDataFrame(rows + ODD, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0), 1) for k in range(300)] + [(None, 1, 1), (5, None, None), (99_999, 1, 0)], "doc_id long, toxic int, quality int")
    model = fit_toxicity(docs, labels)
    probes = spark.createDataFrame([(1, "a gruntle here"), (2, "a gr0ntle gruuuntle here"), (3, "g r u n t l e"), (4, "calm words"), (5, None), (6, "")], "doc_id long, text string")
    score = {r.doc_id: r.s for r in probes.select("doc_id", toxicity_score(model).alias("s")).collect()}
    assert min(score[1], score[2], score[3]) >= 0.3 > max(score[4], score[5], score[6])
    assert docs.select(toxicity_score(model).alias("s")).filter("s between 0 and 1").count() == 405
    quality = fit_classifier(docs, labels)
    assert docs.select(quality_score(quality).alias("s")).filter("s between 0 and 1").count() == 405
    assert fit_classifier(docs, labels.limit(0)) is None
    assert docs.limit(0).select(toxicity_score(fit_toxicity(docs.limit(0), labels)).alias("s")).count() == 0
    assert len(model.score(pa.array([], pa.string()))) == 0
