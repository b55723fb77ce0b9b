"""Every corpus operator on odd rows: nulls, blanks, repeats, long texts, name clashes."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from eventlab.llm import (fingerprints, language_id, likelihood, mixing, near_duplicates, packing, pseudonyms,
                          quality_classifier, quality_rules, toxicity)

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, score double, kept string, target string"
PROSE = "the cat sat on a mat and looked at the moon for a while before it went to sleep in the old red barn"
# Made-up rows; the last columns carry names that operators also use.
ROWS = [(1, PROSE, "en", "a", 100, 9.0, "x", "t"), (1, PROSE, "en", "a", 100, 9.0, "x", "t"), (2, None, None, None, None, None, None, None),
        (3, "", "en", "a", 0, 9.0, "x", "t"), (4, " \n\t ", "de", None, 4, 9.0, "x", "t"), (None, PROSE + " now", "en", "b", 9, 9.0, "x", "t"),
        (5, "wort " * 30_000, "de", "b", 150_000, 9.0, "x", "t"), (6, "x" * 50_000, None, "b", 50_000, 9.0, "x", "t"),
        (7, "12 34 !?", "en", "c", 8, 9.0, "x", "t")]
TOKENIZERS = os.environ["TOKENIZER_DIR"]


def _likelihood(docs):
    return likelihood.score_texts(docs.withColumn("learn", F.lit(True)), f"{TOKENIZERS}/piece_bpe_32k.model", "learn", rounds=1)


def _quality(docs):
    counted = quality_classifier.statistics(docs)
    return quality_classifier.score_quality(counted, quality_classifier.fit_rules(counted.withColumn("y", F.lit(1)), "y"))


def _rules(docs):
    counted = quality_rules.count_signs(docs)
    return quality_rules.judge(counted, quality_rules.language_references(counted))


OPERATORS = {
    "language": lambda d: language_id.identify(d, language_id.fit_language_model(d, steps=5)),
    "quality": _quality,
    "rules": _rules,
    "mixing": lambda d: mixing.mix(d.withColumn("size", F.length("text"))),
    "packing": lambda d: packing.pack(d, f"{TOKENIZERS}/word_bpe_49k.json").where("start = 0"),
    "pseudonyms": lambda d: pseudonyms.pseudonymise(d, "test"),
    "toxicity": lambda d: toxicity.score_toxicity(d, toxicity.fit_toxicity(d, d.select("doc_id", F.lit(1).alias("toxic")))),
    "likelihood": _likelihood,
    "next document": lambda d: fingerprints.with_next(d, "doc_id", {"text": "next_text"}).withColumn(
        "near", fingerprints.likeness(fingerprints.fingerprint(F.col("text")), fingerprints.fingerprint(F.col("next_text")))),
}


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_every_row_gets_a_result(spark, name):
    docs = spark.createDataFrame(ROWS, COLUMNS)
    out = OPERATORS[name](docs)
    assert len(out.columns) == len({c.lower() for c in out.columns})
    assert sorted(str(r.doc_id) for r in out.collect()) == sorted(str(r[0]) for r in ROWS)
    assert OPERATORS[name](docs.limit(0)).collect() == []


def test_similar_documents_on_odd_rows(spark):
    docs = spark.createDataFrame(ROWS, COLUMNS)
    got = sorted((r.doc_id, r.class_id, r.n_links) for r in near_duplicates.similar_documents(docs).collect())
    assert got == [(1, 1, 1), (1, 1, 1), *[(i, i, 0) for i in range(2, 8)]]
    assert near_duplicates.similar_documents(docs.limit(0)).collect() == []


def test_pipeline_stages_on_odd_rows(spark):
    docs = spark.createDataFrame(ROWS, COLUMNS)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").collect() == []
        done = stage(spark, docs, "")
        if name != "packing":
            assert done.columns == docs.columns
        assert done.count() > 0
