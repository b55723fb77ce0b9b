"""Filter interactions against applying every order of filters one after another."""

from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from eventlab.llm import corpus, filter_audit


def test_positional_popcounts_count_every_bit():
    words = np.random.default_rng(3).integers(0, 1 << 32, 1001, dtype=np.uint32)
    for n in (0, 1, 2, 3, 4, 50, 1001):
        expected = [int(((words[:n] >> np.uint32(b)) & 1).sum()) for b in range(32)]
        assert filter_audit.positional_popcounts(words[:n], 32).tolist() == expected


def _one_by_one(rows, filters, lost):
    """rows: (part, {failed filters}, {conditions met}); every order applied literally."""
    out = {}
    for part in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == part]
        removals = dict.fromkeys(filters, 0)
        for order in permutations(filters):
            left = mine
            for step, f in enumerate(order, 1):
                gone, left = [r for r in left if f in r[1]], [r for r in left if f not in r[1]]
                removals[f] += len(gone)
                failing = sum(f in r[1] for r in mine)
                out[part, "".join(order), step] = [len(left), len(gone), failing - len(gone), sum(r[1] == {f} for r in mine),
                                                   *[sum(name in r[2] for r in gone) for name in lost]]
        for (p, order, step), values in out.items():
            if p == part:
                values.append(removals[order[step - 1]])
    return out


def test_every_order_matches_filtering_one_by_one(spark):
    draw = np.random.default_rng(5)
    rows = [(draw.choice(["a", "b", ""]), {f for f in "XYZ" if draw.random() < 0.4}, {c for c in ("good",) if draw.random() < 0.5})
            for _ in range(200)]
    docs = spark.createDataFrame([(p or None, *[f in failed for f in "XYZ"], "good" in met or None) for p, failed, met in rows],
                                 "src string, X boolean, Y boolean, Z boolean, ok boolean")
    got = {tuple(r[:3]): list(r[3:]) for r in filter_audit.audit_filters(docs, list("XYZ"), "src", {"good": F.col("ok")}).collect()}
    assert got == _one_by_one(rows, "XYZ", ["good"])
    assert filter_audit.audit_filters(docs.limit(0), list("XYZ"), "src", {"good": F.col("ok")}).collect() == []


def test_repeats_are_marked_by_smaller_key_only(spark):
    docs = spark.createDataFrame([(1, "a", 0), (2, "a", 0), (2, "a", 0), (3, "b", 0), (None, "a", 0), (4, None, 0), (5, "", 0), (3, "a", 0)],
                                 "doc_id long, text string, repeated int")
    got = sorted((str(r.doc_id), str(r.text), r.repeated) for r in filter_audit.mark_repeats(docs).collect())
    assert got == sorted([("1", "a", False), ("2", "a", True), ("2", "a", True), ("3", "b", False), ("None", "a", False),
                          ("4", "None", False), ("5", "", True), ("3", "a", True)])


def test_audit_of_a_folder_of_tables(spark, tmp_path):
    # Made-up texts; capitals, signs and repeats are placed by hand.
    texts = [None, "", "word " * 60, "ABC def " * 40, " ".join(f"w{i}" for i in range(60)), " ".join(f"w{i}" for i in range(60)), "a|b " * 3]
    rows = [(i, t, "s" if i % 2 else None) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(2, 1, 0), (5, 1, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    seen, judged = set(), []
    for i, text, source in rows:
        text = text or ""
        w = text.split()
        failed = {"A": len(w) < 50, "B": 100 * len(set(w)) < 65 * len(w), "C": 100 * sum(c.isupper() for c in text) > 5 * len(text),
                  "D": any(c in "#$%&*|" for c in text), "E": text in seen}
        seen.add(text)
        met = {2: {"good_lost"}, 5: {"good_lost", "toxic_lost"}}.get(i, set())
        judged.append((source or "", {f for f, bad in failed.items() if bad}, met))
    got = {tuple(r[:3]): list(r[3:]) for r in corpus.filter_interactions(spark, str(tmp_path)).collect()}
    assert len(got) == 2 * 600
    assert got == _one_by_one(judged, "ABCDE", ["good_lost", "toxic_lost"])
