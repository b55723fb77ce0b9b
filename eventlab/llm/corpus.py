"""Jobs that apply the corpus operators to a folder of tables.

Each job takes the session and the folder that holds ``documents`` (and ``labels``) and
returns one row per document unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlab.llm import (filter_audit, fingerprints, language_id, likelihood, manifest, mixing, near_duplicates, packing,
                          pseudonyms, quality_classifier, quality_rules, toxicity, vector_search)
from eventlab.llm.text import fold, whole_text, words
from eventlab.session import checkpoint_root, use_job_settings
from eventlab.sources.tables import read_table


def _documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    use_job_settings(spark)
    checkpoint_root(spark)
    return read_table(spark, folder, "documents").select(*columns)


def _training_labels(spark: SparkSession, folder: str, label: str) -> DataFrame:
    return read_table(spark, folder, "labels").where(fold(F.col("doc_id"), 5) != 0).select("doc_id", label)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, from its text alone."""
    docs = _documents(spark, folder, "doc_id", "lang", "text")
    model = language_id.fit_language_model(docs.where(fold(F.col("doc_id"), 5) != 0))
    return language_id.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document from the rule ensemble; 1 is predicted from 0.3 on."""
    counted = quality_classifier.statistics(_documents(spark, folder, "doc_id", "text")).drop("text").checkpoint()
    labels = _training_labels(spark, folder, "quality")
    ensemble = quality_classifier.fit_rules(counted.join(labels, "doc_id"), "quality")
    return quality_classifier.score_quality(counted, ensemble).select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-duplicates that each document belongs to, and how many others are at
    least 0.8 similar to it on five-word n-grams."""
    return near_duplicates.similar_documents(_documents(spark, folder, "doc_id", "text"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from every document."""
    docs = _documents(spark, folder, "doc_id", "source", "text")
    sized = docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size")).checkpoint()
    return mixing.mix(sized).select("doc_id", "size", "source_size", "target", "taken")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and how close it is to an edited copy (last half
    replaced by the next document's start) and to the next document."""
    docs = _documents(spark, folder, "doc_id", "text").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("print", fingerprints.fingerprint(F.col("text")))
    paired = fingerprints.with_next(docs, "doc_id", {"text": "next_text", "print": "next_print"})
    edited = paired.withColumn("edited", fingerprints.half_replaced(F.col("text"), F.col("next_text"))) \
        .withColumn("edited_print", fingerprints.fingerprint(F.col("edited")))
    return edited.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
        fingerprints.as_hex(F.col("print")).alias("fingerprint"),
        fingerprints.as_hex(F.col("edited_print")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        fingerprints.likeness(F.col("print"), F.col("next_print")).alias("near_next"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a document is toxic; 1 is predicted from 0.5 on."""
    docs = _documents(spark, folder, "doc_id", "text")
    model = toxicity.fit_toxicity(docs, _training_labels(spark, folder, "toxic"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts of every document and whether the quality rules keep it."""
    counted = quality_rules.count_signs(_documents(spark, folder, "doc_id", "lang", "text")).drop("text").checkpoint()
    return quality_rules.judge(counted, quality_rules.language_references(counted)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "char_distance", "word_distance")


def document_likelihoods(spark: SparkSession, folder: str, vocabulary_file: str | None = None) -> DataFrame:
    """Log10 probability of every document under a subword model of six sevenths of them."""
    docs = _documents(spark, folder, "doc_id", "text").withColumn("learn", fold(F.col("doc_id"), 7) != 2)
    file = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return likelihood.score_texts(docs, file, "learn").select(
        "doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def packed_sequences(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents cut into power-of-two sequences of at most 2,048 tokens, one row each."""
    docs = _documents(spark, folder, "doc_id", "text")
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(docs, file, with_ids=False)


def pseudonymised_documents(spark: SparkSession, folder: str, secret: str | None = None) -> DataFrame:
    """Every document with its personal numbers, dates and addresses replaced.

    Whoever knows the ``secret`` can link and reverse the pseudonyms; by default it is the
    session's.
    """
    docs = _documents(spark, folder, "doc_id", "text")
    return pseudonyms.pseudonymise(docs, secret or pseudonyms.session_secret(spark)).withColumn("n_replaced", F.size("pii_kinds").cast("long"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source, in every order of applying them.

    A: fewer than 50 words.  B: under 65% distinct words.  C: over 5% capitals A to Z.
    D: holds one of #$%&*|.  E: a document with a smaller id has the same text.
    """
    docs = _documents(spark, folder, "doc_id", "source", "text")
    text, capitals = whole_text(F.col("text")), F.regexp_replace(whole_text(F.col("text")), "[A-Z]+", "")
    counted = docs.select("doc_id", "source", F.sha2(text, 256).alias("digest"), words(text).alias("words"),
                          F.length(text).alias("n_chars"), F.length(capitals).alias("n_others"),
                          text.rlike("[#$%&*|]").alias("D"))
    failed = counted.select(
        "doc_id", "source", "digest", (F.size("words") < 50).alias("A"),
        (100 * F.size(F.array_distinct("words")) < 65 * F.size("words")).alias("B"),
        (100 * (F.col("n_chars") - F.col("n_others")) > 5 * F.col("n_chars")).alias("C"), "D").checkpoint()
    labels = read_table(spark, folder, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    marked = filter_audit.mark_repeats(failed, "doc_id", "digest", "E").join(labels, "doc_id", "left")
    return filter_audit.audit_filters(marked, list("ABCDE"), "source", {
        "good_lost": F.col("quality") == 1, "toxic_lost": F.col("toxic") == 1})


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten embeddings with the largest inner products for every hundredth embedding."""
    use_job_settings(spark)
    return vector_search.top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Digest, proof and root of every document in a Merkle manifest, checked after tampering.

    About a third of the documents, chosen by their id, are checked with the text's capitals
    A to Z in lower case; ``verified`` must be false where that changed the text.
    """
    docs = _documents(spark, folder, "doc_id", "source", "lang", "n_chars", "text")
    row = [F.col(c) for c in docs.columns]
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    leaves = docs.select("doc_id", "lang", manifest.leaf_digest(*row).alias("leaf"), F.when(
        fold(F.col("doc_id"), 3) == 0, manifest.leaf_digest(*row[:-1], lowered)).alias("tampered"))
    proved = manifest.prove_rows(leaves, "lang", "doc_id", "leaf")
    folded = manifest.fold(F.coalesce("tampered", "leaf"), F.col("path"))
    return proved.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("path")).alias("proof_sha256"),
                         folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
