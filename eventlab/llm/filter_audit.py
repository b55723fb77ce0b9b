"""How filters interact: what each of them removes in every order of applying them.

A document that fails some of n filters survives every subset of filters that leaves those
out.  The subsets it survives are the set bits of one word of 2^n bits, 32 for five filters.
Counting the set bits at every position over all documents gives the survivors of every
subset, and differences of those counts answer any question about an order of filters.

The counts come from carry-save adders: three words become a word of sums and a word of
carries, so most of the counting is done on 32 positions at once.
"""

from __future__ import annotations

import json
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlab.llm.text import whole_text

MAX_FILTERS = 5


def survival_words(filters: int) -> np.ndarray:
    """For each combination of failed filters, the word of the subsets it survives."""
    subsets = np.arange(1 << filters)
    survives = (subsets[:, None] & subsets[None, :]) == 0
    return (survives * (np.uint64(1) << subsets.astype(np.uint64))).sum(axis=1).astype(np.uint32)


def positional_popcounts(words: np.ndarray, positions: int) -> np.ndarray:
    """How many of the 32-bit words have each of the first ``positions`` bits set."""
    counts, weight = np.zeros(positions, dtype=np.int64), 1
    bits = np.arange(positions, dtype=np.uint32)
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third:2 * third], words[2 * third:3 * third]
            carries.append((a & b) | (c & (a ^ b)))
            words = np.concatenate([a ^ b ^ c, words[3 * third:]])
        counts += weight * ((words[:, None] >> bits) & 1).sum(axis=0, dtype=np.int64)
        words, weight = np.concatenate(carries) if carries else words[:0], 2 * weight
    return counts


def mark_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", name: str = "repeated") -> DataFrame:
    """Add ``name``: whether a document with a smaller key has the identical text.

    ``text`` may also be a digest of the text.  Null texts count as empty ones; documents
    without a key are never marked.  The first key of every text is found by aggregation and
    joined back by key, so many copies of one text don't meet in one task.
    """
    digest = F.sha2(whole_text(F.col(text)), 256)
    rows = docs.drop(name).withColumn("_digest", digest)
    firsts = rows.groupBy("_digest").agg(F.min(key).alias(key)).withColumn("_first", F.lit(True))
    return rows.join(firsts, [key, "_digest"], "left") \
        .withColumn(name, F.col("_first").isNull() & F.col(key).isNotNull()).select(*docs.drop(name).columns, name)


def subset_survivors(docs: DataFrame, filters: list[str], part: str, lost: dict[str, Column]) -> DataFrame:
    """Per part and subset of filters (a bit mask), how many documents survive it: all of
    them as ``survivors``, and those that meet each condition of ``lost`` under its name.

    ``filters`` names boolean columns that are true where a document fails; null counts as
    passed.  Every task adds up its own documents first.
    """
    if len(filters) > MAX_FILTERS:
        raise ValueError(f"at most {MAX_FILTERS} filters fit into a word")
    words, subsets, names = survival_words(len(filters)), 1 << len(filters), ["survivors", *lost]
    failed = sum((F.when(F.col(f), F.lit(1 << i)).otherwise(F.lit(0)) for i, f in enumerate(filters)), F.lit(0))
    rows = docs.select(F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), failed.alias("failed"),
                       *[F.coalesce(c, F.lit(False)).alias(name) for name, c in lost.items()])

    def count(batches):
        for batch in batches:
            parts = batch.column("part").dictionary_encode()
            codes, survived = parts.indices.to_numpy(), words[batch.column("failed").to_numpy()]
            order = np.argsort(codes, kind="stable")
            cuts = np.flatnonzero(np.diff(codes[order], prepend=-1))
            groups = np.split(order, cuts[1:]) if len(order) else []
            chosen = [np.ones(len(codes), dtype=bool)] + [
                batch.column(name).to_numpy(zero_copy_only=False) for name in names[1:]]
            counts = [[positional_popcounts(survived[g[c[g]]], subsets) for g in groups] for c in chosen]
            yield pa.RecordBatch.from_arrays(
                [parts.dictionary.take(pa.array(codes[order][cuts]))] + [pa.array(c, pa.list_(pa.int64())) for c in counts],
                names=["part", *names])

    counted = rows.mapInArrow(count, ", ".join(["part string", *[f"{n} array<long>" for n in names]]))
    return counted.select("part", F.posexplode(F.arrays_zip(*names)).alias("subset", "_n")) \
        .groupBy("part", "subset").agg(*[F.sum(F.col("_n")[n]).alias(n) for n in names])


def audit_filters(docs: DataFrame, filters: list[str], part: str, lost: dict[str, Column]) -> DataFrame:
    """One row per part, order of all filters and step, with what the step's filter does there.

    ``filters`` are one-letter names of boolean columns, true where a document fails.
    ``kept`` documents are left after the step and ``removed`` ones go in it; ``redundant``
    ones fail the filter but were removed before; ``unique_fails`` fail no other filter;
    ``shapley`` is the filter's removals summed over all orders.  Each name in ``lost`` counts
    the removed documents that meet its condition.

    Null parts count as the empty string.  An empty table gives no rows.
    """
    every = (1 << len(filters)) - 1
    steps = []
    for order in permutations(range(len(filters))):
        before = 0
        for i, f in enumerate(order):
            steps.append({"filter_order": "".join(filters[x] for x in order), "step": i + 1, "own": 1 << f,
                          "before": before, "after": before | 1 << f})
            before |= 1 << f
    step_type = "array<struct<filter_order:string,step:int,own:int,before:int,after:int>>"
    survivors = subset_survivors(docs, filters, part, lost)
    by_subset = F.array_sort(F.collect_list(F.struct("subset", "survivors", *lost)))
    rows = survivors.groupBy("part").agg(by_subset.alias("n")) \
        .select("part", "n", F.inline(F.from_json(F.lit(json.dumps(steps)), step_type)))

    def left(subset: Column, name: str = "survivors") -> Column:
        return F.get(F.col("n"), subset)[name]

    failing = left(F.lit(0)) - left(F.col("own"))
    removed = left(F.col("before")) - left(F.col("after"))
    return rows.select(
        "part", "filter_order", "step", "own", left(F.col("after")).alias("kept"), removed.alias("removed"),
        (failing - removed).alias("redundant"),
        (left(F.lit(every) - F.col("own")) - left(F.lit(every))).alias("unique_fails"),
        *[(left(F.col("before"), name) - left(F.col("after"), name)).alias(name) for name in lost],
    ).withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own"))).drop("own")
