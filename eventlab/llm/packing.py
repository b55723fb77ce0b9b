"""Pack tokenised documents into sequences without padding or crossing documents."""

from __future__ import annotations

import os
import unicodedata
import zlib
from collections import ChainMap
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventlab.llm.text import slices, word_codes


def binary_lengths(tokens: int, longest: int) -> list[int]:
    """Cut a length into pieces of ``longest`` and then falling powers of two."""
    whole, rest = divmod(tokens, longest)
    return [longest] * whole + [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]


def _is_one_letter(ch: str) -> bool:
    """Whether a character is a letter and still a single one after the tokenizer's
    normalisation, which lower-cases it and takes some letters apart."""
    return ch.isalpha() and (ch.isascii() or len(unicodedata.normalize("NFC", ch).lower()) == 1)


class _WordEncoder:
    """Token ids of single words, of which up to ``limit`` are remembered.

    The tokenizer splits at white space and between letters and punctuation, so a word's
    ids do not depend on its neighbours.  New words are encoded many at a time, divided
    by a mark that has an id of its own.
    """

    _MARK = "|"

    def __init__(self, definition: str, limit: int = 700_000):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._limit = limit
        self._known: dict[str, bytes] = {}
        self._mark_id = int(self._encode([self._MARK])[0][0])
        self._stops = {stop: self._encode([stop])[0].tobytes() for stop in ".,"}

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.asarray(e.ids, np.uint32) for e in found]

    def _learn(self, new: list[str]) -> dict[str, bytes]:
        plain = [w for w in new if self._MARK not in w]
        marked = [w for w in new if self._MARK in w]
        learnt = dict(zip(marked, (ids.tobytes() for ids in self._encode(marked))))
        for start in range(0, len(plain), 500):
            group = plain[start:start + 500]
            ids = self._encode([f" {self._MARK} ".join(group)])[0]
            ends = [*np.flatnonzero(ids == self._mark_id).tolist(), len(ids)]
            raw, low = ids.tobytes(), 0
            for word, end in zip(group, ends, strict=True):
                learnt[word] = raw[4 * low:4 * end]
                low = end + 1
        return learnt

    def __call__(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each word has."""
        stems = [w[:-1] if w[-1:] in self._stops and _is_one_letter(w[-2:-1]) else w for w in words]
        fresh = self._learn([w for w in dict.fromkeys(stems) if w not in self._known])
        found = self._known
        if len(found) + len(fresh) <= self._limit:
            found.update(fresh)
        elif fresh:
            found = ChainMap(fresh, found)
        parts = [found[s] if len(s) == len(w) else found[s] + self._stops[w[-1]] for s, w in zip(stems, words)]
        return np.frombuffer(b"".join(parts), np.uint32), np.fromiter(map(len, parts), np.int64, len(parts)) // 4


def _tokenise(encoder: _WordEncoder, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, each text closed by ``end_id``, and their offsets."""
    vocabulary, codes, offsets = word_codes(texts, lower=True)
    flat, lengths = encoder(vocabulary.to_pylist())
    starts = np.cumsum(lengths) - lengths
    per_word = lengths[codes]
    ends = np.cumsum(per_word)
    at = np.repeat(starts[codes] - (ends - per_word), per_word) + np.arange(int(per_word.sum()))
    bounds = np.concatenate([[0], ends])[offsets]
    tokens = np.insert(flat[at], bounds[1:], np.uint32(end_id))
    return tokens, bounds + np.arange(len(bounds))


def pack(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text",
         longest: int = 2048, end_id: int = 1, with_ids: bool = True) -> DataFrame:
    """Cut every document into power-of-two pieces, each a sequence of its own.

    A document is its token ids followed by ``end_id``.  Pieces of ``longest`` tokens come
    first, then one for each binary digit of the rest, so sequences need no padding and
    hold one document only.  Batches are drawn from pieces of equal ``length``; see
    :func:`write_by_length`.

    Returns key, start, length, ids_crc32, doc_tokens, sequence_id, offset and, if
    ``with_ids``, the ids.  Null and blank texts give one piece with the end mark.
    Repeated rows and null keys are packed like any other row.  ``sequence_id`` is unique
    in a result and made from the input partition and position.  ``tokenizer_file`` is
    read where the job starts; tasks get its content.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    key_type = docs.schema[key].dataType.simpleString()
    schema = (f"`{key}` {key_type}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
              "offset long" + (", ids array<int>" if with_ids else ""))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from pyspark import TaskContext

        encoder = _WordEncoder(shared.value)
        sequence = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in slices(batch, 2_000):
                tokens, bounds = _tokenise(encoder, part.column(1), end_id)
                rows, starts, lengths, sums = [], [], [], []
                for row, (low, high) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                    start = low
                    for length in binary_lengths(high - low, longest):
                        rows.append(row)
                        starts.append(start - low)
                        lengths.append(length)
                        sums.append(zlib.crc32(tokens[start:start + length]))
                        start += length
                rows = np.asarray(rows, np.int64)
                columns = [part.column(0).take(pa.array(rows)), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()),
                           pa.array(sums, pa.int64()), pa.array(np.diff(bounds)[rows]),
                           pa.array(np.arange(sequence, sequence + len(rows))), pa.array(np.zeros(len(rows), np.int64))]
                if with_ids:
                    ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(tokens.astype(np.int32))))
                sequence += len(rows)
                names = [key, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
                yield pa.RecordBatch.from_arrays(columns, names[:len(columns)])

    return docs.select(key, text).mapInArrow(run, schema)


def write_by_length(packed: DataFrame, path: str) -> str:
    """Write the sequences to a new table with one folder per length, for equal batches."""
    packed.write.partitionBy("length").parquet(path)
    return path
