"""Similarity join of documents on the Jaccard similarity of their word n-grams.

1. MinHash signatures are cut into bands; band and row counts follow from the recall
   wanted at the similarity threshold.  Documents with equal n-gram sets form one class.
2. Class representatives meet on equal band hashes.  Each bucket links its members to its
   smallest one, and connected components of these links gather everything that could be
   similar, without listing pairs.
3. Inside a component all pairs are verified on their full n-gram sets.  Large components
   are cut into blocks, every two blocks meet in one task, and a task reports counts and
   a spanning forest of its links instead of the links themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlab.llm.components import connected_components, with_group_values
from eventlab.llm.text import slices, word_codes

_MIX = np.uint64(0x9E3779B97F4A7C15)


def bands_for(threshold: float, recall: float, rows: int = 6) -> int:
    """Bands of ``rows`` hashes needed to find a pair at the threshold with this recall."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold ** rows))


def _stir(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(words: pa.Array) -> np.ndarray:
    """64-bit hash of every word from its bytes, eight at a time."""
    raw = words.cast(pa.large_binary())
    offsets = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset:raw.offset + len(raw) + 1]
    lengths = np.diff(offsets)
    data = np.frombuffer(raw.buffers()[2] or b"", np.uint8)
    data = np.concatenate([data[offsets[0]:offsets[-1]] if len(lengths) else data[:0], np.zeros(8, np.uint8)])
    starts = offsets[:-1] - (offsets[0] if len(offsets) else 0)
    eights = np.lib.stride_tricks.sliding_window_view(data, 8)
    out = _stir(lengths.astype(np.uint64) + _MIX)
    at, left, rows = starts.copy(), lengths.copy(), np.arange(len(lengths))
    while len(rows := rows[left[rows] > 0]):
        part = np.ascontiguousarray(eights[at[rows]]).view(np.uint64).ravel()
        short = np.minimum(left[rows], 8).astype(np.uint64)
        part = part & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - np.uint64(8) * short))
        out[rows] = _stir(out[rows] * _MIX + part)
        at[rows] += 8
        left[rows] -= 8
    return out


def ngram_hashes(texts: pa.Array, n: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word n-grams of every text, with repeats, and each text's offsets.

    A text of fewer than ``n`` words has one n-gram, all its words; one without words has none.
    """
    found, codes, offsets = word_codes(texts)
    real = np.append(np.fromiter((w != "" for w in found.to_pylist()), bool, len(found)), False)[codes]
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))[real]
    hashes = _word_hashes(found)[codes[real]] if len(found) else np.zeros(0, np.uint64)
    counts = np.bincount(text, minlength=len(texts))
    ends = np.cumsum(counts)
    grams = np.full(len(hashes), _MIX)
    place = np.arange(len(hashes)) - np.repeat(ends - counts, counts)
    left = np.repeat(counts, counts) - place
    for k in range(n):
        inside = np.flatnonzero(left > k)
        grams[inside] = _stir(grams[inside] * _MIX + hashes[inside + k])
    keep = (left >= n) | ((place == 0) & (left > 0))
    return grams[keep], np.concatenate([[0], np.cumsum(np.bincount(text[keep], minlength=len(texts)))])


def _signatures(grams: np.ndarray, offsets: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash per band and text, from ``bands * rows`` MinHash values."""
    out = np.full((bands, len(offsets) - 1), _MIX)
    full = np.flatnonzero(np.diff(offsets))
    seeds = _stir(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64) * _MIX) | np.uint64(1)
    buffer = np.empty_like(grams)
    for band in range(bands if len(full) else 0):
        for row in range(rows):
            k = 2 * (band * rows + row)
            np.multiply(grams, seeds[k], out=buffer)
            buffer += seeds[k + 1]
            least = np.minimum.reduceat(buffer, offsets[:-1][full])
            out[band, full] = _stir(out[band, full] * _MIX + least)
    return out


def _sign(docs: DataFrame, key: str, text: str, n: int, bands: int, rows: int) -> DataFrame:
    """Key, set identity (three numbers) and band hashes of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                grams, offsets = ngram_hashes(part.column(1), n)
                text_of = np.repeat(np.arange(part.num_rows), np.diff(offsets))
                order = np.lexsort((grams, text_of))
                grams, text_of = grams[order], text_of[order]
                fresh = np.ones(len(grams), bool)
                fresh[1:] = (grams[1:] != grams[:-1]) | (text_of[1:] != text_of[:-1])
                grams, sizes = grams[fresh], np.bincount(text_of[fresh], minlength=part.num_rows)
                offsets = np.concatenate([[0], np.cumsum(sizes)])
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(h, dtype=np.uint64)]) for h in (grams, _stir(grams))]
                sums = [(s[offsets[1:]] - s[offsets[:-1]]).view(np.int64) for s in sums]
                bands_of = _signatures(grams, offsets, bands, rows).T.reshape(-1).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes.astype(np.int64)), *map(pa.array, sums),
                     pa.ListArray.from_arrays(pa.array(np.arange(0, len(bands_of) + 1, bands, np.int32)), pa.array(bands_of))],
                    ["id", "size", "sum1", "sum2", "bands"])

    return docs.select(key, text).mapInArrow(run, "id long, size long, sum1 long, sum2 long, bands array<long>")


def _links(grams: list[np.ndarray], weights: np.ndarray, left: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links among texts, given as sorted n-gram sets: how many copies each text is linked
    to, and the lowest-numbered text it is connected to.  Unless ``left`` is 0, only pairs
    of one of the first ``left`` texts and one of the others count."""
    count = len(grams)
    sizes = np.fromiter(map(len, grams), np.float32, count)
    everything, code = np.unique(np.concatenate(grams), return_inverse=True)
    shared = np.bincount(code, minlength=len(everything)) > 1
    column = np.cumsum(shared) - 1
    text = np.repeat(np.arange(count), sizes.astype(np.int64))[shared[code]]
    code = column[code[shared[code]]]
    split = left or count
    common = np.zeros((split, count - left if left else count), np.float32)
    order = np.argsort(code, kind="stable")
    text, code = text[order], code[order]
    width = 2_048
    for start in range(0, int(shared.sum()), width):
        low, high = np.searchsorted(code, [start, start + width])
        dense = np.zeros((count, width), np.float32)
        dense[text[low:high], code[low:high] - start] = 1.0
        common += dense[:split] @ dense[left:].T
    similar = common >= np.float32(threshold - 1e-6) * (sizes[:split, None] + sizes[None, left:] - common)
    if not left:
        np.fill_diagonal(similar, False)
    linked = np.zeros(count)
    linked[:split] += similar @ weights[left:]
    if left:
        linked[left:] += weights[:left] @ similar
    lowest = np.arange(count)
    while True:
        before = lowest.copy()
        np.minimum(lowest[:split], np.where(similar, lowest[None, left:], count).min(axis=1), out=lowest[:split])
        np.minimum(lowest[left:], np.where(similar, lowest[:split, None], count).min(axis=0), out=lowest[left:])
        lowest = lowest[lowest]
        if (lowest == before).all():
            return linked.astype(np.int64), lowest


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5, threshold: float = 0.8,
                      recall: float = 0.999, rows: int = 6, block: int = 1_500,
                      block_grams: int = 2_000_000) -> DataFrame:
    """Group documents by Jaccard similarity of at least ``threshold`` on word n-grams.

    Returns, for every document, ``class_id`` (smallest key it is connected to through
    similar pairs, its own if there is none) and ``n_links`` (number of other documents similar
    to it, copies included).  ``recall`` is the chance that a pair right at the threshold is
    found.  Keys are integers; every row with a key is returned, rows that share one count
    as connected, and rows with a null key are left out.  Candidates are compared in blocks of
    about ``block`` texts or ``block_grams`` n-grams, whichever are fewer texts.  Null, empty and blank texts have
    no n-grams and are similar to nothing.
    """
    bands = bands_for(threshold, recall, rows)
    keyed = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where(F.col("id").isNotNull())
    signed = _sign(keyed, "id", "text", n, bands, rows).checkpoint()
    same_set = ["size", "sum1", "sum2"]
    classes = signed.where(F.col("size") > 0).groupBy(*same_set).agg(
        F.min_by(F.struct("id", "bands"), "id").alias("r"), F.count("*").alias("copies")) \
        .select(*same_set, "copies", F.col("r.id").alias("first"), F.col("r.bands").alias("bands")).checkpoint()

    # Buckets of two or more are few.  Stored first, they leave Spark free to split a hot one in the join.
    placed = classes.select("first", F.posexplode("bands").alias("band", "hash"))
    buckets = placed.groupBy("band", "hash").agg(F.min("first").alias("low"), F.max("first").alias("high")) \
        .where(F.col("low") < F.col("high")).checkpoint()
    edges = placed.join(buckets, ["band", "hash"]).select(F.col("first").alias("a"), F.col("low").alias("b"))
    candidates = connected_components(edges)
    sized = candidates.join(classes.select(F.col("first").alias("node"), "size", "sum1", "copies"), "node")
    placed_in = with_group_values(sized, "component", "node", texts=(F.count("*"), F.sum), grams=(F.sum("size"), F.sum)) \
        .withColumn("blocks", F.ceil(F.greatest(F.col("texts") / block, F.col("grams") / block_grams)).cast("int")) \
        .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    members = placed_in \
        .join(keyed.withColumnRenamed("id", "node"), "node") \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")})

    def verify(table: pa.Table) -> pa.Table:
        # Texts of the block's own side first, each key once and with the text that was signed.
        grams, offsets = ngram_hashes(table["text"].combine_chunks(), n)
        sets = [np.unique(grams[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
        node, own, i, j, size, sum1, copies = (
            table[c].to_numpy() for c in ("node", "own", "i", "j", "size", "sum1", "copies"))
        valid = [len(s) == size[k] and int(s.sum().view(np.int64)) == sum1[k] for k, s in enumerate(sets)]
        order = np.lexsort((node, own != i))
        order = order[np.asarray(valid, bool)[order]]
        order = order[np.sort(np.unique(node[order], return_index=True)[1])]
        left = 0 if i[0] == j[0] else int((own[order] == i[0]).sum())
        if len(order) < 2 or (i[0] != j[0] and left in (0, len(order))):
            linked, lowest = np.zeros(len(order), np.int64), np.arange(len(order))
        else:
            linked, lowest = _links([sets[k] for k in order], copies[order].astype(np.float32), left, threshold)
        return pa.table({"node": node[order], "hub": node[order][lowest], "links": linked})

    verified = members.select("component", "i", "j", "own", "node", "size", "sum1", "copies", "text") \
        .groupBy("component", "i", "j").applyInArrow(verify, "node long, hub long, links long") \
        .where((F.col("links") > 0) | (F.col("node") != F.col("hub"))).checkpoint()
    groups = connected_components(verified.select(F.col("node").alias("a"), F.col("hub").alias("b")))
    links = verified.groupBy("node").agg(F.sum("links").alias("links"))
    found = classes.select(*same_set, "copies", F.col("first").alias("node")).join(groups, "node", "left") \
        .join(links, "node", "left").select(
            *same_set, F.coalesce("component", "node").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return signed.select("id", *same_set).join(found, same_set, "left").select(
        F.col("id").alias(key), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
