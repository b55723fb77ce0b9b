"""Words, folds and samples shared by the corpus operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The six ASCII white-space characters separate words; everything else is part of one.
WORD = r"[^\x20\x09-\x0D]+"


def whole_text(text: Column) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(text.cast("string"), F.lit(""))


def words(text: Column) -> Column:
    """Array of the words of a text; empty for null or blank texts."""
    return F.array_remove(F.split(whole_text(text), r"[\x20\x09-\x0D]+"), "")


def fold(key: Column, folds: int) -> Column:
    """Stable fold number of a row: CRC-32 of its key as text, modulo ``folds``."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def sample_per_class(labels: DataFrame, key: str, label: str, classes: list, rows_per_class: int) -> DataFrame:
    """At most ``rows_per_class`` rows (key, label) of each class, chosen by a hash of
    the key, so the same rows come back whatever the partitioning."""
    picked = None
    for value in classes:
        part = (labels.where(F.col(label) == F.lit(value)).select(key, label)
                .orderBy(F.xxhash64(key), key).limit(rows_per_class))
        picked = part if picked is None else picked.unionByName(part)
    return picked


def word_codes(texts: pa.Array, lower: bool = False) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts into words and number the distinct ones.

    With ``lower``, A to Z are read as a to z.  Returns the distinct words, the word number at every position of the batch and
    the offsets at which each text's positions start.  Texts that start or end with
    white space, and blank ones, carry empty words, which callers give no weight.
    """
    texts = pc.fill_null(texts, "")
    if pa.types.is_string(texts.type):
        texts = texts.cast(pa.large_string())
    parts = pc.ascii_split_whitespace(texts)
    if isinstance(parts, pa.ChunkedArray):
        parts = parts.combine_chunks()
    offsets = parts.offsets.to_numpy().astype(np.int64)
    coded = parts.flatten().dictionary_encode()
    found, codes = coded.dictionary, coded.indices.to_numpy()
    if lower:
        merged = pc.ascii_lower(found).dictionary_encode()
        found, codes = merged.dictionary, merged.indices.to_numpy()[codes]
    return found, codes, offsets - offsets[0]


def pooled_sums(values: np.ndarray, codes: np.ndarray, offsets: np.ndarray, texts: int = 500) -> np.ndarray:
    """Sum the rows ``values[codes]`` over each text's positions, some texts at a time."""
    out = np.zeros((len(offsets) - 1,) + values.shape[1:])
    for start in range(0, len(out), texts):
        bounds = offsets[start:start + texts + 1]
        picked = values[codes[bounds[0]:bounds[-1]]]
        total = np.zeros((len(picked) + 1,) + values.shape[1:])
        np.cumsum(picked, axis=0, out=total[1:])
        out[start:start + texts] = total[bounds[1:] - bounds[0]] - total[bounds[:-1] - bounds[0]]
    return out


def slices(batch: pa.RecordBatch, rows: int = 500):
    """Cut an Arrow batch into short ones, so that working memory stays small."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)
