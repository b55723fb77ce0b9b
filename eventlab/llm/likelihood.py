"""Text likelihood under a subword unigram model, summed over all segmentations.

The pieces come from an existing vocabulary.  A text is a sequence of pieces drawn
independently, closed by an end mark; a word can be cut into pieces in many ways, and its
probability is the sum over all of them, found by a forward pass over the word's lattice
in log space.  Piece probabilities start from the order of the vocabulary and are then
re-estimated from the training words by expectation maximisation.

Pieces never cross white space, so the lattice of every distinct word of the corpus is
solved once, and a document's score is the sum over its words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlab.llm.text import pooled_sums, slices, word_codes

_START = "▁"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(42)
_NEVER = -1e30


def _power(k: int) -> np.uint64:
    return np.uint64(pow(int(_BASE), k, 1 << 64))


def _piece_hash(piece: str) -> int:
    value = 0
    for ch in piece:
        value = (value * int(_BASE) + ord(ch) + 1) % (1 << 64)
    return value


@dataclass(frozen=True)
class UnigramLattice:
    """Piece log-probabilities, looked up by the hash of a piece's characters.

    ``log_probability`` follows the sorted ``keys``; the last two entries are a byte of a
    character outside the vocabulary and the end mark.
    """

    keys: np.ndarray
    log_probability: np.ndarray
    longest: int
    maybe: np.ndarray

    @classmethod
    def from_pieces(cls, pieces: list[str]) -> UnigramLattice:
        """Pieces in vocabulary order, most useful first; their first scores follow
        Zipf's law over that order."""
        ranked: dict[int, int] = {}
        for rank, piece in enumerate(pieces):
            ranked.setdefault(_piece_hash(piece), rank)
        keys = np.array(sorted(ranked), np.uint64)
        weight = 1.0 / (np.array([ranked[int(k)] for k in keys], float) + 10.0)
        weight = np.append(weight, [weight.sum() / 1e4, weight.sum() / 1e3])
        maybe = np.zeros(1 << 22, bool)
        maybe[(keys * _BASE >> _SHIFT).astype(np.int64)] = True
        return cls(keys, np.log(weight / weight.sum()), max(map(len, pieces), default=1), maybe)

    @property
    def end(self) -> float:
        return float(self.log_probability[-1])

    def reestimated(self, expected: np.ndarray, ends: int, prior: float = 0.1) -> UnigramLattice:
        counts = np.append(expected, ends) + prior
        return replace(self, log_probability=np.log(counts / counts.sum()))

    def _groups(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Code points of all words with their start mark, a matrix for each length."""
        texts = words.to_pylist()
        flat = np.frombuffer("".join(_START + w for w in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        starts = np.cumsum(lengths) - lengths
        order = np.argsort(lengths, kind="stable")
        cuts = np.flatnonzero(np.diff(lengths[order])) + 1
        for numbers in np.split(order, cuts) if len(order) else []:
            width = int(lengths[numbers[0]])
            for at in range(0, len(numbers), 4_096):
                part = numbers[at:at + 4_096]
                yield part, flat[starts[part][:, None] + np.arange(width)]

    def _edges(self, codes: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
        """Lattice edges in order of their end: (start, end, words, piece, copies of it)."""
        width = codes.shape[1]
        prefix = np.zeros((width + 1, len(codes)), np.uint64)
        for j in range(width):
            prefix[j + 1] = prefix[j] * _BASE + codes[:, j] + np.uint64(1)
        for end in range(1, width + 1):
            for start in range(max(0, end - self.longest), end):
                key = prefix[end] - prefix[start] * _power(end - start)
                rows = np.flatnonzero(self.maybe[(key * _BASE >> _SHIFT).astype(np.int64)])
                at = np.minimum(np.searchsorted(self.keys, key[rows]), max(len(self.keys) - 1, 0))
                found = self.keys[at] == key[rows] if len(self.keys) else np.zeros(0, bool)
                rows, piece, copies = rows[found], at[found], np.ones(int(found.sum()))
                if end - start == 1:
                    other = np.setdiff1d(np.arange(len(codes)), rows, assume_unique=True)
                    char = codes[other, start]
                    rows = np.concatenate([rows, other])
                    piece = np.concatenate([piece, np.full(len(other), len(self.keys))])
                    copies = np.concatenate([copies, 1.0 + (char > 0x7F) + (char > 0x7FF) + (char > 0xFFFF)])
                if len(rows):
                    yield start, end, rows, piece, copies

    def _forward(self, codes: np.ndarray, edges: list[tuple]) -> np.ndarray:
        reached = np.full((codes.shape[1] + 1, len(codes)), _NEVER)
        reached[0] = 0.0
        for start, end, rows, piece, copies in edges:
            reached[end, rows] = np.logaddexp(reached[end, rows], reached[start, rows] + copies * self.log_probability[piece])
        return reached

    def word_log_probabilities(self, words: pa.Array) -> np.ndarray:
        """Natural log of each word's probability over all its segmentations."""
        out = np.zeros(len(words))
        for numbers, codes in self._groups(words):
            out[numbers] = self._forward(codes, self._edges(codes))[-1]
        return out

    def expected_pieces(self, words: pa.Array, counts: np.ndarray) -> np.ndarray:
        """Expected number of times each piece is used in ``counts`` copies of the words."""
        out = np.zeros(len(self.keys) + 1)
        for numbers, codes in self._groups(words):
            edges = list(self._edges(codes))
            before = self._forward(codes, edges)
            after = np.full_like(before, _NEVER)
            after[-1] = 0.0
            for start, end, rows, piece, copies in reversed(edges):
                passing = after[end, rows] + copies * self.log_probability[piece]
                share = np.exp(before[start, rows] + passing - before[-1, rows])
                out += np.bincount(piece, share * copies * counts[numbers[rows]], len(out))
                after[start, rows] = np.logaddexp(after[start, rows], passing)
        return out


def read_pieces(vocabulary_file: str) -> list[str]:
    """Ordinary pieces of a SentencePiece model file, in vocabulary order."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=vocabulary_file)
    return [model.id_to_piece(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]


def word_counts(docs: DataFrame, text: str, learn: str) -> DataFrame:
    """Every distinct word with its count in all texts (``n``) and in those that the
    boolean ``learn`` marks (``trained``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, codes, offsets = word_codes(batch.column(0), lower=True)
            marked = np.repeat(batch.column(1).to_numpy(zero_copy_only=False).astype(bool), np.diff(offsets))
            yield pa.RecordBatch.from_arrays([found.cast(pa.string()), *[
                pa.array(np.bincount(c, minlength=len(found)).astype(np.int64)) for c in (codes, codes[marked])]],
                ["word", "n", "trained"])

    return docs.select(text, learn).mapInArrow(run, "word string, n long, trained long").where(F.col("word") != "") \
        .groupBy("word").agg(F.sum("n").alias("n"), F.sum("trained").alias("trained"))


def fit_lattice(counted: DataFrame, texts: int, pieces: list[str], rounds: int = 2) -> UnigramLattice:
    """Re-estimate the pieces' probabilities from all training words."""
    lattice = UnigramLattice.from_pieces(pieces)
    trained = counted.where(F.col("trained") > 0).select("word", "trained")
    for _ in range(rounds):
        def run(batches: Iterator[pa.RecordBatch], lattice=lattice) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(lattice.keys) + 1)
            for batch in batches:
                total += lattice.expected_pieces(batch.column(0), batch.column(1).to_numpy().astype(float))
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["piece", "n"])

        sums = trained.mapInArrow(run, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n")).toPandas()
        expected = np.zeros(len(lattice.keys) + 1)
        expected[sums["piece"].to_numpy(np.int64)] = sums["n"].to_numpy(float)
        lattice = lattice.reestimated(expected, texts)
    return lattice


def score_texts(docs: DataFrame, vocabulary_file: str, learn: str, key: str = "doc_id", text: str = "text",
                rounds: int = 2, frequent: int = 200_000) -> DataFrame:
    """Log10 probability of every whole text, learning from the rows ``learn`` marks.

    Words are cut at ASCII white space with A to Z in lower case; one end mark follows.
    Returns key, ``learn``, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (add-one word unigram) and score (the lattice model).  Null and blank texts
    consist of the end mark.  Repeated rows and null keys are scored like any other row.

    About ``frequent`` of the most common words travel with the tasks; rarer ones, which cannot be
    hot keys, are joined, so nothing that grows with the corpus is broadcast.
    """
    rows = docs.select(key, F.col(text).alias("_text"), F.coalesce(F.col(learn), F.lit(False)).alias("_learn"))
    counted = word_counts(rows, "_text", "_learn").checkpoint()
    texts = rows.where("_learn").count()
    words_seen, tokens = counted.agg(F.count_if(F.col("trained") > 0), F.coalesce(F.sum("trained"), F.lit(0))).first()
    train_tokens, distinct = tokens + texts, words_seen + (texts > 0)
    lattice = fit_lattice(counted, texts, read_pieces(vocabulary_file), rounds)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = pa.array(lattice.word_log_probabilities(batch.column(0)) / math.log(10))
            yield pa.RecordBatch.from_arrays([*batch.columns, score], ["word", "n", "trained", "score"])

    solved = counted.mapInArrow(solve, "word string, n long, trained long, score double").select(
        "word", "n", F.log10(F.col("trained") + 1.0).alias("base"), (F.col("trained") > 0).cast("double").alias("known"),
        "score").checkpoint()
    # A quantile of the counts marks them; sorting would send candidates of every task to the driver.
    listed, least = solved.count(), 0
    if listed > frequent:
        least = solved.agg(F.percentile_approx("n", 1 - frequent / listed, 100_000)).first()[0]
    common = solved.where(F.col("n") > least).toPandas()
    common_words = pa.array(common["word"].tolist(), pa.large_string())
    common_values = np.vstack([common[["base", "known", "score"]].to_numpy(float), np.zeros((1, 3))])

    key_type = docs.schema[key].dataType.simpleString()
    schema = f"_row long, `{key}` {key_type}, _learn boolean, word string, n long, base double, known double, score double"
    names = ["_row", key, "_learn", "word", "n", "base", "known", "score"]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in slices(batch, 2_000):
                found, codes, offsets = word_codes(part.column(1), lower=True)
                at = pc.index_in(found, common_words).fill_null(-1).to_numpy(zero_copy_only=False)
                real = pc.not_equal(found, "").to_numpy(zero_copy_only=False)
                sums = pooled_sums(np.column_stack([common_values[at], real]), codes, offsets)
                size = part.num_rows
                # A text's own row carries a word that no text can hold, which spreads these rows.
                own = pa.array([f" {first + i}" for i in range(size)], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(first, first + size)), part.column(0), part.column(2), own,
                     pa.array(sums[:, 3].astype(np.int64)), *[pa.array(sums[:, i]) for i in range(3)]], names)
                rare = (real & (at < 0))[codes]
                row = np.repeat(np.arange(size), np.diff(offsets))[rare]
                pairs, n = np.unique(row * max(len(found), 1) + codes[rare], return_counts=True)
                row, word = pairs // max(len(found), 1), pairs % max(len(found), 1)
                none = pa.nulls(len(pairs), pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(first + row), pa.nulls(len(pairs), part.column(0).type), pa.nulls(len(pairs), pa.bool_()),
                     found.cast(pa.string()).take(pa.array(word)), pa.array(n), none, none, none], names)
                first += size

    rare = solved.select("word", *[F.col(c).alias(f"word_{c}") for c in ("base", "known", "score")])
    parts = rows.mapInArrow(look_up, schema).join(rare.hint("shuffle_hash"), "word", "left")

    def total(name: str) -> Column:
        return F.coalesce(F.sum(F.coalesce(F.col(name), F.col("n") * F.col(f"word_{name}"))), F.lit(0.0))

    own = F.col("base").isNotNull()
    n_tokens = F.sum(F.when(own, F.col("n"))) + 1
    return parts.groupBy("_row").agg(
        F.max(key).alias(key), F.max("_learn").alias(learn), n_tokens.alias("n_tokens"),
        (total("known").cast("long") + int(texts > 0)).alias("n_known"), F.lit(train_tokens).cast("long").alias("train_tokens"),
        (total("base") + math.log10(texts + 1) - n_tokens * math.log10(train_tokens + distinct + 1)).alias("base_score"),
        (total("score") + lattice.end / math.log(10)).alias("score")).drop("_row")
