"""Document fingerprints that add up: a homomorphic multiset hash of paragraphs.

A fingerprint is a wide vector.  Every paragraph contributes a hashed vector and the
document's vector is their sum modulo powers of two, so

* documents with the same paragraphs in any order have equal fingerprints,
* adding or removing a paragraph adds or subtracts its vector, without the other text,
* the angle between two vectors estimates how much of their text two documents share.

``exact`` holds four 32-bit sums over whole paragraphs.  ``lanes`` holds 120 counters of
20 bits, three to a number: each run of up to eight words inside a paragraph adds a
hashed 0 or 1 to every counter.  ``pieces`` is the number of such runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlab.llm.text import whole_text

_LANE_BITS = 20
_ONES = (1 << 2 * _LANE_BITS) | (1 << _LANE_BITS) | 1
_ALL = (1 << 3 * _LANE_BITS) - 1
_LOW = (1 << 32) - 1
_RUN = r"\S++(?:[ \t]++\S++){0,7}+"


def _let(value: Column, body) -> Column:
    return F.element_at(F.transform(F.array(value), body), 1)


def _sum(values: Column, mask: int, part) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"),
                       lambda total, v: (total + part(v)).bitwiseAND(F.lit(mask).cast("long")))


def fingerprint(text: Column) -> Column:
    """Fingerprint struct of a text; null is read as empty."""
    paragraphs = F.split(whole_text(text), "\n")
    runs = F.regexp_extract_all(whole_text(text), F.lit(_RUN), F.lit(0))

    def exact(seed: int) -> Column:
        return _let(F.transform(paragraphs, lambda p: F.xxhash64(F.lit(seed), p)), lambda hashes: F.array(
            _sum(hashes, _LOW, lambda h: h.bitwiseAND(F.lit(_LOW))),
            _sum(hashes, _LOW, lambda h: F.shiftrightunsigned(h, 32))))

    def lanes(seed: int) -> Column:
        return _let(F.transform(runs, lambda r: F.xxhash64(F.lit(seed), r)), lambda hashes: F.array(*[
            _sum(hashes, _ALL, lambda h, s=shift: F.shiftright(h, s).bitwiseAND(F.lit(_ONES)))
            for shift in range(_LANE_BITS)]))

    return F.struct(F.concat(exact(1), exact(2)).alias("exact"), F.concat(lanes(3), lanes(4)).alias("lanes"),
                    F.size(runs).cast("long").alias("pieces"))


def insert(whole: Column, part: Column) -> Column:
    """Fingerprint after adding the paragraphs that ``part`` stands for."""
    return _combine(whole, part, lambda a, b: a + b)


def remove(whole: Column, part: Column) -> Column:
    """Fingerprint after taking away the paragraphs that ``part`` stands for."""
    return _combine(whole, part, lambda a, b: a - b)


def _combine(whole: Column, part: Column, op) -> Column:
    def each(name: str, mask: int) -> Column:
        return F.zip_with(whole[name], part[name], lambda a, b: op(a, b).bitwiseAND(F.lit(mask))).alias(name)

    return F.struct(each("exact", _LOW), each("lanes", _ALL), op(whole["pieces"], part["pieces"]).alias("pieces"))


def as_hex(value: Column) -> Column:
    """A fingerprint as lowercase hexadecimal text of fixed length."""
    exact = F.transform(value["exact"], lambda x: F.lpad(F.hex(x), 8, "0"))
    lanes = F.transform(value["lanes"], lambda x: F.lpad(F.hex(x), 15, "0"))
    return F.lower(F.concat(F.array_join(exact, ""), F.array_join(lanes, "")))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common text, 0 to 1: the cosine of the centred counters.

    Equal fingerprints give 1 and unrelated texts values near 0 (standard error 0.09).
    """

    def centred(f: Column) -> Column:
        return F.flatten(F.transform(f["lanes"], lambda x: F.array(*[
            (2 * F.shiftright(x, k * _LANE_BITS).bitwiseAND(F.lit((1 << _LANE_BITS) - 1)) - f["pieces"]).cast("double")
            for k in range(3)])))

    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, v: s + v)

    cosine = _let(F.struct(centred(a).alias("a"), centred(b).alias("b")), lambda v: F.try_divide(
        dot(v["a"], v["b"]), F.sqrt(dot(v["a"], v["a"]) * dot(v["b"], v["b"]))))
    return F.when(a["exact"] == b["exact"], F.lit(1.0)).otherwise(
        F.greatest(F.least(F.coalesce(cosine, F.lit(0.0)), F.lit(1.0)), F.lit(0.0)))


def _previous_keys(keys: DataFrame, direct: int = 10_000, width: int = 1_000) -> DataFrame:
    """Each key ``k`` with the next smaller one as ``before``; the smallest gets the largest.

    Keys are ranked inside ranges of ``width`` values, and the ranges among themselves in
    the same way, so no task sees more than ``direct`` keys however many there are.
    """
    low, high = keys.agg(F.min("k"), F.max("k")).first()
    if low is None or high - low < direct:
        return keys.select("k", F.coalesce(F.lag("k").over(Window.orderBy("k")), F.lit(high).cast("long")).alias("before"))
    ranged = keys.withColumn("r", F.expr(f"k div {width}"))
    last = ranged.groupBy("r").agg(F.max("k").alias("last"))
    before = _previous_keys(last.select(F.col("r").alias("k")), direct, width) \
        .join(last.withColumnRenamed("r", "before"), "before").select(F.col("k").alias("r"), "last")
    inside = F.lag("k").over(Window.partitionBy("r").orderBy("k"))
    return ranged.withColumn("inside", inside).join(before, "r").select("k", F.coalesce("inside", "last").alias("before"))


def with_next(docs: DataFrame, key: str, columns: dict[str, str], width: int = 1_000) -> DataFrame:
    """Add columns of the document that follows in ascending key order (the last is
    followed by the first): ``columns`` maps a column to the name of its copy.

    Documents are grouped by ranges of ``width`` key values, so a window holds at most
    ``width`` documents with distinct keys; the first document of a range is copied to the
    end of the range before it.  Null keys come first.  Repeated keys follow each other.
    """
    placed = docs.withColumn("_key", F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63)))) \
        .withColumn("_range", F.expr(f"_key div {width}")).withColumn("_copied", F.lit(False))
    ranges = placed.select("_key", "_range").groupBy("_range").agg(F.min("_key").alias("_key"))
    targets = ranges.join(_previous_keys(ranges.select(F.col("_range").alias("k"))),
                          F.col("_range") == F.col("k")).select("_key", F.col("before").alias("_target")).checkpoint()
    # Few ranges fit into a broadcast, which spares the texts a shuffle; many are joined.
    if targets.count() <= 200_000:
        targets = F.broadcast(targets)
    copies = placed.join(targets, "_key").withColumn("_range", F.col("_target")) \
        .withColumn("_copied", F.lit(True)).select(placed.columns)
    order = Window.partitionBy("_range").orderBy("_copied", "_key", F.xxhash64(*columns))
    return placed.unionByName(copies) \
        .withColumns({name: F.lead(c).over(order) for c, name in columns.items()}) \
        .where(~F.col("_copied")).drop("_key", "_range", "_copied")


def half_replaced(text: Column, other: Column) -> Column:
    """The text with its last half (rounded down) replaced by as much of ``other``'s start."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - half), F.substring(other, F.lit(1), half))
