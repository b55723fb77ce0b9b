"""Toxicity by class-conditional Kneser-Ney models of the words of a document.

The toxic and the ordinary model both predict a word through its stem, its first five
letters: P(word) = P(stem) P(word | stem).  Counts of stems and words belong to the class;
what they are discounted by goes to backoff counts that both classes share, the number of
distinct words seen with a stem.  A rare expression thus weighs little in either model,
while an inflected form that was never seen is judged by its stem.

Both models read every pair of neighbouring words.  The difference of their log-likelihoods per
word says which one explains the phrase better, and a document is as toxic as its most toxic
phrase: a few insults count the same in a short text and in a long one.

Counts are numbers of documents, so one document that repeats a word does not teach it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlab.llm.text import sample_per_class, slices, word_codes

STEM = 5
PHRASE = 2
# Marks around a word that are not part of it.
_EDGES = ".,;:!?\"'()[]{}#*$%&|<>-"


def _plain(words: pa.Array) -> pa.Array:
    return pc.utf8_trim(pc.utf8_lower(words), characters=_EDGES)


@dataclass(frozen=True)
class Lexicon:
    """Log-likelihoods under the ordinary and the toxic model, one row each with two columns:
    for known words, for new words of known stems, and (a single row) for all others."""

    words: pa.Array
    word_logs: np.ndarray
    stems: pa.Array
    stem_logs: np.ndarray
    other_logs: np.ndarray

    def log_likelihoods(self, plain: pa.Array) -> np.ndarray:
        by_word = pc.index_in(plain, self.words).fill_null(-1).to_numpy(zero_copy_only=False)
        by_stem = pc.index_in(pc.utf8_slice_codeunits(plain, 0, STEM), self.stems).fill_null(-1) \
            .to_numpy(zero_copy_only=False)
        # Index -1, the last row, stands for everything that was not found.
        backed_off = np.vstack([self.stem_logs, self.other_logs])[by_stem]
        return np.where(by_word[:, None] >= 0, np.vstack([self.word_logs, self.other_logs])[by_word], backed_off)

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """The largest difference per word, toxic less ordinary, that any phrase of a text
        reaches.  Texts shorter than a phrase are filled up with neutral words."""
        found, codes, offsets = word_codes(texts)
        plain = _plain(found)
        logs = self.log_likelihoods(plain)
        real = pc.not_equal(plain, "").to_numpy(zero_copy_only=False)[codes]
        sums = np.concatenate([[0.0], np.cumsum((logs[:, 1] - logs[:, 0])[codes[real]])])
        bounds = np.concatenate([[0], np.cumsum(real)])[offsets]
        low, high = bounds[:-1], bounds[1:]
        out = (sums[high] - sums[low]) / PHRASE
        long = high - low > PHRASE
        if long.any():
            phrases = (sums[PHRASE:] - sums[:-PHRASE]) / PHRASE
            # Each long text's range of phrases, followed by a range that is thrown away.
            ranges = np.column_stack([low[long], high[long] - PHRASE + 1]).ravel()
            out[long] = np.maximum.reduceat(np.append(phrases, -np.inf), ranges)[::2]
        return out


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    slope: float
    offset: float

    def probability(self, texts: pa.Array) -> np.ndarray:
        return 1.0 / (1.0 + np.exp(-np.clip(self.slope * self.lexicon.evidence(texts) + self.offset, -50, 50)))


def _document_counts(sample: DataFrame) -> DataFrame:
    """Documents with each word, by label and half: (word, label, half, n)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found, codes, offsets = word_codes(part.column(0))
                plain = _plain(found).dictionary_encode()
                ids = plain.indices.to_numpy()[codes]
                group = np.asarray(part.column(1)).astype(np.int64) * 2 + np.asarray(part.column(2))
                docs = np.repeat(np.arange(part.num_rows), np.diff(offsets))
                size = max(len(plain.dictionary), 1)
                once = np.unique(docs * size + ids)
                pairs, n = np.unique(group[once // size] * size + once % size, return_counts=True)
                yield pa.RecordBatch.from_arrays([plain.dictionary.cast(pa.string()).take(pa.array(pairs % size)),
                                                  pa.array(pairs // size // 2), pa.array(pairs // size % 2),
                                                  pa.array(n)], ["word", "label", "half", "n"])

    return sample.select("text", "label", "half").mapInArrow(run, "word string, label long, half long, n long") \
        .where(F.col("word") != "").groupBy("word", "label", "half").agg(F.sum("n").alias("n"))


def _lexicon(counts: DataFrame, halves: tuple[int, ...], discount: float) -> Lexicon:
    """Kneser-Ney log-likelihoods of both classes, from the counts of some halves."""
    words = counts.where(F.col("half").isin(*halves)).groupBy("word").agg(*[
        F.sum(F.when(F.col("label") == c, F.col("n")).otherwise(0)).cast("double").alias(f"n{c}") for c in (0, 1)]) \
        .withColumn("stem", F.substring("word", 1, STEM))
    stems = words.groupBy("stem").agg(
        *[F.sum(f"n{c}").alias(f"s{c}") for c in (0, 1)],
        *[F.sum(F.least(F.col(f"n{c}"), F.lit(discount))).alias(f"left{c}") for c in (0, 1)], F.count("*").alias("forms"))
    total = stems.agg(*[F.sum(f"s{c}") for c in (0, 1)], *[F.sum(F.least(F.col(f"s{c}"), F.lit(discount))) for c in (0, 1)],
                      F.sum("forms")).first()
    none = pa.array([], pa.large_string())
    if not total[0] or not total[1]:
        return Lexicon(none, np.zeros((0, 2)), none, np.zeros((0, 2)), np.zeros((1, 2)))

    def stem_share(c: int) -> Column:
        own = F.greatest(F.col(f"s{c}") - discount, F.lit(0.0))
        return (own + total[2 + c] * F.col("forms") / total[4]) / total[c]

    def word_share(c: int, own: Column) -> Column:
        """Share of a word among those of its stem; a class without the stem shares evenly."""
        return F.when(F.col(f"s{c}") > 0, (own + F.col(f"left{c}") / F.col("forms")) / F.col(f"s{c}")).otherwise(1 / F.col("forms"))

    def counted(prefix: str) -> Column:
        """Whether a count outlasts the discount.  Where none does, both models back off, and
        their difference is that of a new word or stem, so such rows need not be kept."""
        return F.greatest(f"{prefix}0", f"{prefix}1") > discount

    by_word = words.where(counted("n")).join(stems, "stem").select("word", *[
        F.log(stem_share(c) * word_share(c, F.greatest(F.col(f"n{c}") - discount, F.lit(0.0)))).alias(f"l{c}") for c in (0, 1)]).toPandas()
    by_stem = stems.where(counted("s")).select("stem", *[F.log(stem_share(c) * word_share(c, F.lit(0.0))).alias(f"l{c}") for c in (0, 1)]).toPandas()
    return Lexicon(pa.array(by_word["word"].tolist(), pa.large_string()), by_word[["l0", "l1"]].to_numpy(float),
                   pa.array(by_stem["stem"].tolist(), pa.large_string()), by_stem[["l0", "l1"]].to_numpy(float),
                   np.log([[total[2 + c] / total[c] / total[4] for c in (0, 1)]]))


def fit_line(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3) -> tuple[float, float]:
    """Logistic regression of 0/1 labels on one value, by Newton's method."""
    scale = float(np.std(x)) or 1.0
    design = np.column_stack([x / scale, np.ones_like(x)])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        gradient = design.T @ (p - y) + penalty * len(y) * np.array([w[0], 0.0])
        hessian = (design * (p * (1 - p))[:, None]).T @ design + penalty * len(y) * np.diag([1.0, 1e-6])
        w -= np.linalg.solve(hessian + 1e-9 * np.eye(2), gradient)
    return float(w[0] / scale), float(w[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                 label: str = "toxic", discount: float = 3.0, rows_per_class: int = 6_000) -> ToxicityModel:
    """Learn both models and the line that turns evidence into a probability.

    ``labels`` holds (key, 0/1).  At most ``rows_per_class`` labelled documents of each
    class are used, chosen by a hash of their key.  ``discount`` documents of every word and
    stem go to the shared backoff, so expressions in no more documents than that say nothing
    by themselves; lower it for small samples.  The line is fitted on evidence that each half
    of the sample gets from the other half's model, then moved to the class shares of all
    labels.  Without both classes every probability is 0.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
    shares = {r[0]: r[1] for r in known.groupBy(F.col(label).cast("int")).count().collect()}
    if not shares.get(0) or not shares.get(1):
        none = pa.array([], pa.large_string())
        return ToxicityModel(Lexicon(none, np.zeros((0, 2)), none, np.zeros((0, 2)), np.zeros((1, 2))), 0.0, -50.0)
    picked = sample_per_class(known, key, label, [0, 1], rows_per_class)
    sample = docs.join(picked, key).select(
        F.col(text).alias("text"), F.col(label).cast("int").alias("label"),
        F.pmod(F.xxhash64(F.lit("half"), key), F.lit(2)).alias("half"))
    counts = _document_counts(sample).checkpoint()
    by_half = [_lexicon(counts, (1 - half,), discount) for half in (0, 1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1_000):
                both = np.column_stack([model.evidence(part.column(0)) for model in by_half])
                half = np.asarray(part.column(2)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(both[np.arange(len(half)), half]), part.column(1)], ["x", "label"])

    held = sample.mapInArrow(run, "x double, label int").toPandas()
    y = held["label"].to_numpy(float)
    slope, offset = fit_line(held["x"].to_numpy(float), y)
    offset += math.log(shares[1] / shares[0]) - math.log(max(y.sum(), 1) / max((1 - y).sum(), 1))
    return ToxicityModel(_lexicon(counts, (0, 1), discount), slope, offset)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add the probability that a document is toxic, from its whole text.

    Null, empty and blank texts get the probability of a text without evidence.  A column
    already named like ``score`` is replaced.
    """
    docs = docs.drop(score)
    at = docs.columns.index(text)
    schema = docs.withColumn(score, F.lit(0.0)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [model.probability(part.column(at)) for part in slices(batch, 1_000)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(values or [np.zeros(0)]))],
                                             [f.name for f in schema])

    return docs.mapInArrow(run, schema)
