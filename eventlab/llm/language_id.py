"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads the UTF-8 bytes of one word at a time, with a blank on either side,
and gives every byte position a probability for each language.  A document's
probabilities are the mean over all its positions.  Words recur, so each distinct word of
a batch is read once and its positions count as often as it occurs.

Training is backpropagation through time, written in numpy.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlab.llm.text import pooled_sums, slices, word_codes

UNDETERMINED = "und"
# Longer words are read in stretches of this many bytes.
_STRETCH = 40
_DIRECTIONS = ("forward", "backward")


# Words per matrix product: few enough that all gates stay in the processor's cache.
_ROWS = 1_024


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x = np.multiply(x, 0.5, out=x)
    np.tanh(x, out=x)
    x += 1.0
    x *= 0.5
    return x


def _letters(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words in lower case and without surrounding marks, and where they stand.
    Words without a letter become empty, which gives them no position."""
    found, codes, offsets = word_codes(texts)
    plain = pc.utf8_trim(pc.utf8_lower(found), characters=".,;:!?\"'()[]{}#*$%&|<>-")
    plain = pc.if_else(pc.match_substring_regex(plain, r"\pL"), plain, "").dictionary_encode()
    return plain.dictionary, plain.indices.to_numpy()[codes], offsets


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Byte matrices of all words, one for each length: (word numbers, bytes)."""
    groups: dict[int, tuple[list[int], list[bytes]]] = {}
    for number, word in enumerate(words.cast(pa.large_binary()).to_pylist()):
        for start in range(0, len(word), _STRETCH):
            stretch = b" " + word[start:start + _STRETCH] + b" "
            numbers, parts = groups.setdefault(len(stretch), ([], []))
            numbers.append(number)
            parts.append(stretch)
    for length, (numbers, parts) in sorted(groups.items()):
        yield np.asarray(numbers), np.frombuffer(b"".join(parts), np.uint8).reshape(-1, length)


@dataclass
class LanguageModel:
    """Weights of the network.  For each direction: ``input`` (256 bytes by three gates),
    ``state`` (hidden by three gates) and ``output`` (hidden by languages)."""

    languages: list[str]
    weights: dict[str, np.ndarray]

    def _run(self, codes: np.ndarray, direction: str) -> tuple[np.ndarray, list[tuple]]:
        w_in, w_state = self.weights[f"{direction}_input"], self.weights[f"{direction}_state"]
        hidden = w_state.shape[0]
        h = np.zeros((len(codes), hidden), np.float32)
        states = np.empty((codes.shape[1], len(codes), hidden), np.float32)
        steps = []
        order = range(codes.shape[1]) if direction == "forward" else range(codes.shape[1] - 1, -1, -1)
        for t in order:
            given, recalled = w_in[codes[:, t]], h @ w_state
            gates = _sigmoid(given[:, :2 * hidden] + recalled[:, :2 * hidden])
            reset, keep = gates[:, :hidden], gates[:, hidden:]
            new = np.tanh(given[:, 2 * hidden:] + reset * recalled[:, 2 * hidden:])
            steps.append((t, h, reset, keep, new, recalled[:, 2 * hidden:]))
            h = new + keep * (h - new)
            states[t] = h
        return states, steps

    def positions(self, codes: np.ndarray) -> tuple[np.ndarray, dict]:
        """Language probabilities at every position (position, word, language)."""
        runs = {d: self._run(codes, d) for d in _DIRECTIONS}
        logits = sum(runs[d][0] @ self.weights[f"{d}_output"] for d in _DIRECTIONS) + self.weights["bias"]
        logits = np.exp(logits - logits.max(axis=2, keepdims=True))
        return logits / logits.sum(axis=2, keepdims=True), runs

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross-entropy over all positions and its gradient, through time."""
        probability, runs = self.positions(codes)
        size = codes.size
        picked = probability[:, np.arange(len(codes)), labels]
        error = probability.copy()
        error[:, np.arange(len(codes)), labels] -= 1.0
        error /= size
        out = {"bias": error.sum(axis=(0, 1))}
        for d in _DIRECTIONS:
            states, steps = runs[d]
            w_state, w_out = self.weights[f"{d}_state"], self.weights[f"{d}_output"]
            hidden = w_state.shape[0]
            out[f"{d}_output"] = np.tensordot(states, error, axes=([0, 1], [0, 1]))
            d_input, d_state = np.zeros_like(self.weights[f"{d}_input"]), np.zeros_like(w_state)
            carried = np.zeros((len(codes), hidden), np.float32)
            for t, before, reset, keep, new, recalled in reversed(steps):
                dh = error[t] @ w_out.T + carried
                d_new = dh * (1 - keep) * (1 - new * new)
                d_keep = dh * (before - new) * keep * (1 - keep)
                d_reset = d_new * recalled * reset * (1 - reset)
                through = np.concatenate([d_reset, d_keep, d_new * reset], axis=1)
                np.add.at(d_input, codes[:, t], np.concatenate([d_reset, d_keep, d_new], axis=1))
                d_state += before.T @ through
                carried = dh * keep + through @ w_state.T
            out[f"{d}_input"], out[f"{d}_state"] = d_input, d_state
        return float(-np.log(picked + 1e-9).mean()), out

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Mean probabilities of all positions of each text; zeros without words."""
        found, codes, offsets = _letters(texts)
        sums = np.zeros((len(found), len(self.languages) + 1))
        for numbers, matrix in _by_length(found):
            for start in range(0, len(matrix), _ROWS):
                part = matrix[start:start + _ROWS]
                probability, _ = self.positions(part)
                np.add.at(sums, numbers[start:start + _ROWS],
                          np.column_stack([probability.sum(axis=0), np.full(len(part), part.shape[1])]))
        total = pooled_sums(sums, codes, offsets)
        return total[:, :-1] / np.maximum(total[:, -1:], 1.0)


def train(texts: pa.Array, labels: list[str], hidden: int | None = None, steps: int | None = None, batch: int = 128,
          rate: float = 0.01, seed: int = 11) -> LanguageModel:
    """Fit the network on the words of labelled texts with Adam.

    A word is drawn as often as it occurs in texts of a language, every language equally
    often.  Same texts, same model.  Unless given, ``hidden`` units and ``steps`` grow with
    the number of languages.
    """
    languages = sorted(set(labels))
    hidden = hidden or max(16, 4 * math.isqrt(len(languages)))
    steps = steps or max(800, 15 * len(languages))
    rng = np.random.default_rng(seed)
    shapes = {"bias": (len(languages),)}
    for d in _DIRECTIONS:
        shapes |= {f"{d}_input": (256, 3 * hidden), f"{d}_state": (hidden, 3 * hidden), f"{d}_output": (hidden, len(languages))}
    weights = {n: (rng.standard_normal(s) * (0.0 if n == "bias" else 0.2)).astype(np.float32) for n, s in shapes.items()}
    model = LanguageModel(languages, weights)
    found, codes, offsets = _letters(texts)
    label = np.repeat(np.array([languages.index(x) for x in labels], np.int64), np.diff(offsets))
    pairs, counts = np.unique(label * len(found) + codes, return_counts=True)
    language, word = pairs // max(len(found), 1), pairs % max(len(found), 1)
    share = counts / np.maximum(np.bincount(language, counts, len(languages)), 1)[language]
    groups = []
    position = np.full(len(found), -1)
    for numbers, matrix in _by_length(found):
        position[numbers] = np.arange(len(numbers))
        own = np.flatnonzero(np.isin(word, numbers))
        if len(own):
            groups.append((matrix[position[word[own]]], language[own], np.cumsum(share[own])))
    if not groups or len(languages) < 2:
        return model
    mass = np.array([g[2][-1] for g in groups])
    first = {n: np.zeros_like(w) for n, w in weights.items()}
    second = {n: np.zeros_like(w) for n, w in weights.items()}
    for step in range(1, steps + 1):
        matrix, own, cumulated = groups[rng.choice(len(groups), p=mass / mass.sum())]
        rows = np.minimum(np.searchsorted(cumulated, rng.random(batch) * cumulated[-1]), len(own) - 1)
        _, gradient = model.gradients(matrix[rows], own[rows])
        pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for name, g in gradient.items():
            first[name] = 0.9 * first[name] + 0.1 * g
            second[name] = 0.99 * second[name] + 0.01 * g * g
            weights[name] -= (pace * first[name] / (1 - 0.9 ** step)
                              / (np.sqrt(second[name] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return model


def fit_language_model(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                       rows_per_language: int = 300, **settings) -> LanguageModel:
    """Train on about ``rows_per_language`` documents of every language, chosen by a hash of
    their key.  Rows without text or language are ignored."""
    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    counts = known.groupBy(lang).agg(F.count("*").alias("_n")).checkpoint()
    # Few languages fit into a broadcast, which spares the texts a shuffle; many are joined.
    languages = counts.count()
    counts = F.broadcast(counts) if languages <= 100_000 else counts
    draw = F.pmod(F.xxhash64(key), F.lit(1 << 30)) / (1 << 30)
    sample = known.select(key, lang, text).join(counts, lang).where(draw < rows_per_language / F.col("_n")).select(key, lang, text) \
        .limit(2 * rows_per_language * max(languages, 1)).toPandas().sort_values(key)
    return train(pa.array(sample[text].tolist(), pa.large_string()), sample[lang].tolist(), **settings)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", language: str = "lang_pred",
             score: str = "score") -> DataFrame:
    """Add the most probable language of every whole text and its pooled probability.

    Texts that are null or hold no letter are ``und`` with score 0; so is every text if
    the model has learned no language.  Columns already named like the results are replaced.
    """
    docs = docs.drop(language, score)
    at = docs.columns.index(text)
    schema = docs.withColumns({language: F.lit(""), score: F.lit(0.0)}).schema
    names = np.asarray([*model.languages, UNDETERMINED], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen, certain = [], []
            for part in slices(batch, 10_000):
                texts = part.column(at)
                probability = np.column_stack([model.pooled(texts), np.zeros(len(texts))])
                best = probability.argmax(axis=1)
                letters = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
                best[~letters | (len(model.languages) == 0)] = len(model.languages)
                chosen.append(names[best])
                certain.append(np.minimum(probability[np.arange(len(best)), best], 1.0))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.concatenate(chosen or [[]]), pa.string()),
                 pa.array(np.concatenate(certain or [np.zeros(0)]))], [f.name for f in schema])

    return docs.mapInArrow(run, schema)
