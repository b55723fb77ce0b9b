"""From raw documents to packed training sequences, one written stage after another.

``STAGES`` lists the stages in order.  Each function takes (spark, docs, folder) and
returns a DataFrame; every stage but the last returns the columns it was given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlab.llm import mixing, near_duplicates, packing, pseudonyms, quality_rules
from eventlab.llm.text import words
from eventlab.session import checkpoint_root, scratch_path, use_job_settings
from eventlab.sources.tables import read_table


def _apart(docs: DataFrame, *columns: str) -> DataFrame:
    """The whole row as one struct beside copies of some columns, so that whatever an
    operator adds cannot clash with a column of the documents."""
    return docs.select(F.struct(*docs.columns).alias("row"), *columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject, empty ones included."""
    # Stored once with the rows: references and verdicts both work on the counts.
    counted = quality_rules.count_signs(_apart(docs, "lang", "text")).drop("text").checkpoint()
    judged = quality_rules.judge(counted, quality_rules.language_references(counted))
    return judged.where("kept").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates.

    Repeated ids count as one document.  Documents without an id cannot be told apart and
    all stay.
    """
    groups = near_duplicates.similar_documents(docs)
    kept = groups.where(F.col("class_id") == F.col("doc_id")).select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]) \
        .unionByName(docs.where(F.col("doc_id").isNull()))


def replace_personal_values(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal numbers, dates and addresses by pseudonyms of the same format.

    The secret behind them is the session's, see :func:`pseudonyms.session_secret`.
    """
    replaced = pseudonyms.pseudonymise(_apart(docs, "text"), pseudonyms.session_secret(spark))
    return replaced.select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat, cut or leave out documents so that every source reaches its target."""
    sized = _apart(docs, "doc_id", "source", "text").withColumn("size", F.size(words(F.col("text"))).cast("long"))
    repeated = mixing.repeat_texts(mixing.mix(sized))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return repeated.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of power-of-two length; the tokenizer lies in ``TOKENIZER_DIR``."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("personal values", replace_personal_values),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables.

    Each stage's result is written below the shared checkpoint folder and read again, so a
    lost executor costs at most one stage.
    """
    use_job_settings(spark)
    checkpoint_root(spark)
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, "corpus-" + name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
