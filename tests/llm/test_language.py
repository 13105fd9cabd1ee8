"""Gradients against finite differences, accuracy on texts that were not trained on."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedstar.llm import language
from feedstar.llm.language import Direction, document_languages, fit, train

SYLLABLES = {"xx": ["ba", "do", "ki", "lu"], "yy": ["ße", "tra", "öm", "sch"]}


def text(rng, lang, n):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def model():
    rng = random.Random(2)
    labels = ["xx", "yy"] * 150
    return fit([text(rng, lang, 40).encode() for lang in labels], labels)


def test_backpropagation_equals_finite_differences():
    rng = np.random.default_rng(0)
    way = Direction.random(rng, 3, 2)
    way.inputs, way.states = way.inputs.astype(float), way.states.astype(float)
    data, mask = rng.integers(0, 9, (4, 6)), (np.arange(6) < np.array([[6], [3], [6], [1]])).astype(float)
    pull = rng.standard_normal((6, 4, 3)) * mask.T[:, :, None]
    total = lambda: float((way.read(data, mask).astype(float) * pull).sum())
    steps = []
    way.read(data, mask, steps)
    for weights, gradient in zip((way.inputs, way.states), way.gradient(data, mask, steps, pull)):
        for place in [(0, 1, 2), (1, 2, 0), (2, 0, 1), (2, 2, 2)]:
            kept = weights[place]
            weights[place] = kept + 1e-2
            up = total()
            weights[place] = kept - 1e-2
            assert gradient[place] == pytest.approx((up - total()) / 2e-2, abs=2e-3)
            weights[place] = kept


def test_unseen_texts_and_odd_ones(model):
    rng = random.Random(3)
    truth = [rng.choice(["xx", "yy"]) for _ in range(100)]
    assert [lang for lang, _ in model.label([text(rng, lang, rng.randint(5, 300)) for lang in truth])] == truth
    odd = model.label([None, "", "12 34 !", "ß", text(rng, "yy", 60_000)])
    assert [lang for lang, _ in odd] == ["und", "und", "und", "yy", "yy"]
    assert all(0 <= score <= 1 for _, score in odd)


def test_a_text_does_not_depend_on_its_neighbours(model):
    rng = random.Random(4)
    texts = [text(rng, "xx", n) for n in (1, 30, 500)]
    assert model.label(texts) == [pytest.approx(model.label([t])[0]) for t in texts]


def test_tables_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "some text", None), (None, None, "xx")], "doc_id long, text string, lang string")
    untrained = train(docs)
    assert {r[0].lang for r in docs.select(untrained.predict(F.col("text"))).collect()} == {"und"}
    assert train(docs.where("false")).labels == []


def test_held_out_documents_are_labelled_right(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    found = document_languages(spark, tables).where("held_out").join(spark.read.parquet(f"{tables}/documents.parquet"), "doc_id")
    right, n = found.where("lang IS NOT NULL").agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert n > 100 and right / n >= 0.95
    assert language.SAMPLE == 2000
