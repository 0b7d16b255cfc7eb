"""Held-out accuracy of the language and quality models on texts built here."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from shelfwise.llm import language_id
from shelfwise.llm.language_id import identify_languages
from shelfwise.llm.quality import fit_quality, good_documents, score_quality

SYLLABLES = {"aa": ["tion", "the", "ing", "er", "an"], "bb": ["eau", "ère", "oui", "ment", "la"], "cc": ["ung", "sch", "über", "ich", "ein"]}


def prose(draw: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 3))) for _ in range(words))


def test_long_texts_are_coded_in_parts(monkeypatch):
    draw = random.Random(6)
    texts = pa.array([prose(draw, lang, n) for lang, n in (("aa", 9), ("bb", 900), ("cc", 3), ("aa", 400))] + ["", None])
    keys = language_id.context_keys(*language_id.utf8(texts))
    seen, n = np.unique(keys[::2], return_counts=True)
    trees = language_id.ContextTrees(pd.DataFrame({"lang": np.where(seen % 3 == 0, "aa", "bb"), "key": seen.astype(np.int64), "n": n}))
    whole = trees.code_lengths(texts)
    monkeypatch.setattr(language_id, "SLICE", 101)
    assert np.allclose(trees.code_lengths(texts), whole) and whole[1].min() > 0


def test_languages_of_held_out_texts(spark):
    draw = random.Random(4)
    rows = [(i, prose(draw, lang, draw.randint(3, 60)), lang) for i in range(400) for lang in [draw.choice(list(SYLLABLES))]]
    rows += [(1000, None, "aa"), (1001, "12 34 !", None), (1002, "", "bb"), (1002, "", "bb"), (None, "über ich", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identify_languages(docs, learn_from=F.col("doc_id") % 2 == 0)
    predicted = {(r["doc_id"]): r for r in found.collect()}
    assert found.count() == len(rows)
    held_out = [predicted[i]["lang_pred"] == lang for i, _, lang in rows[:400] if i % 2]
    assert np.mean(held_out) > 0.97
    assert [predicted[i]["lang_pred"] for i in (1000, 1001, 1002, None)] == ["und", "und", "und", "cc"]
    assert all(0 <= r["score"] <= 1 for r in predicted.values())
    assert {r["lang_pred"] for r in identify_languages(docs, learn_from=F.lit(False)).collect()} == {"und"}
    assert identify_languages(docs.where("false")).count() == 0


def test_quality_of_held_out_texts(spark):
    draw = random.Random(6)
    rows, labels = [], []
    for i in range(600):
        good = draw.random() < 0.8
        text = prose(draw, "aa", draw.randint(20, 90)).capitalize() + "."
        text = text if good else draw.choice([text.upper().replace(" ", "!! "), text.replace(" ", "### "), " ".join([text[:5]] * 40)])
        rows.append((i, text, 3.5))
        if i % 2:
            labels.append((i, int(good)))
    rows += [(1000, None, None), (1001, "", 0.0), (None, "some words", 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    marks = spark.createDataFrame([*labels, (None, 1), (7, None)], "doc_id long, quality int")
    found = {r["doc_id"]: r for r in score_quality(docs, marks, learn_from=F.col("doc_id") % 5 != 0).collect()}
    assert len(found) == len(rows)
    assert np.mean([found[i]["predicted"] == good for i, good in labels if i % 5 == 0]) > 0.95
    assert all(r["predicted"] == int(r["score"] >= 0.3) for r in found.values())
    kept = {r["doc_id"] for r in good_documents(docs, marks).collect()}
    assert 0.75 < len(kept) / len(rows) < 0.87
    assert {r["score"] for r in score_quality(docs, marks.where("false")).collect()} == {0.5}
    assert score_quality(docs.where("false"), marks).count() == 0


def test_unlabelled_data_alone_reveals_the_negatives():
    draw = np.random.default_rng(1)
    positives, negatives = draw.normal(1.5, 1, (3000, 2)), draw.normal(-1.5, 1, (1000, 2))
    model = fit_quality(positives[:1500], np.vstack([positives[1500:], negatives]), prior=0.6)
    assert (model.scores(positives) > 0.5).mean() > 0.95
    assert (model.scores(negatives) < 0.5).mean() > 0.95
