"""Mix sources to target weights: capped water-filling and seeded repetitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlab.llm.text import WORD

_SLICES = 1024


def water_fill(sources: DataFrame, size: str, weight: str, max_epochs: int) -> DataFrame:
    """Add ``target``: the words each source gives to a mix as large as all sources together.

    Targets follow the weights but stop at ``max_epochs`` times the source's size, and
    what a capped source cannot give goes to the others by weight.  That is one water
    level: a source is capped when the level at which it would be full is reached before
    the whole mix is filled.  ``sources`` has one row per source.
    """
    everything = Window.partitionBy()
    fuller = Window.orderBy("_full").rangeBetween(Window.unboundedPreceding, 0)
    cap = (F.col(size) * max_epochs).cast("double")
    level = sources.withColumn("_full", cap / F.col(weight)).withColumns({
        "_total": F.sum(size).over(everything), "_weights": F.sum(weight).over(everything),
        "_caps_below": F.sum(cap).over(fuller), "_weights_below": F.sum(weight).over(fuller)})
    capped = F.col("_caps_below") + F.col("_full") * (F.col("_weights") - F.col("_weights_below")) <= F.col("_total")
    level = level.withColumn("_capped", capped).withColumns({
        "_left": F.col("_total") - F.sum(F.when(F.col("_capped"), cap).otherwise(0.0)).over(everything),
        "_open": F.sum(F.when(F.col("_capped"), 0).otherwise(F.col(weight))).over(everything)})
    target = F.when(F.col("_capped"), cap).otherwise(F.least(F.try_divide(
        F.col("_left") * F.col(weight), F.col("_open")), cap))
    return level.withColumn("target", target).select(*sources.columns, "target")


def mix(docs: DataFrame, key: str = "doc_id", source: str = "source", size: str = "size",
        weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = 3, seed: int = 42) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to every document.

    Sources in code-point order, null last, get ``weights`` in turn.  Each document of a
    source is taken a whole number of times, floor(target / source size), and the rest of the
    target is filled by one more pass in a seeded random order; the document at which the
    target is reached is taken in part.  So the taken words of a source equal its target,
    rounded, and no document gives more than ``max_epochs`` times its size.

    Running sums are kept per source and hash slice, so a source with most of the rows is
    spread over 1,024 windows.  Null sizes count as 0; repeated rows are separate documents; columns already named like
    the results are replaced.
    """
    docs = docs.drop("source_size", "target", "taken")
    name = F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))
    rows = docs.withColumns({"_name": name, size: F.coalesce(F.col(size), F.lit(0)).cast("long"),
                             "_draw": F.xxhash64(F.lit(seed), F.col(key))}) \
        .withColumn("_slice", F.pmod("_draw", F.lit(_SLICES)))
    slices = rows.groupBy("_name", "_slice").agg(F.sum(size).alias("_in_slice"))
    by_code_point = Window.orderBy(F.col("_name") == "", "_name")
    turn = F.pmod(F.row_number().over(by_code_point) - 1, F.lit(len(weights)))
    sources = slices.groupBy("_name").agg(F.sum("_in_slice").alias("source_size")) \
        .withColumn("_weight", F.get(F.array(*[F.lit(w) for w in weights]), turn))
    filled = water_fill(sources, "source_size", "_weight", max_epochs)
    whole = F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size"))), F.lit(0)).cast("long")
    earlier = Window.partitionBy("_name").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    plan = slices.join(filled, "_name").withColumn("_whole", whole).select(
        "_name", "_slice", "source_size", "target", "_whole",
        (F.round("target").cast("long") - F.col("_whole") * F.col("source_size")
         - F.coalesce(F.sum("_in_slice").over(earlier), F.lit(0))).alias("_open"))
    before = Window.partitionBy("_name", "_slice").orderBy("_draw", key, size) \
        .rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("_open") - F.coalesce(F.sum(size).over(before), F.lit(0))
    extra = F.greatest(F.least(left, F.col(size)), F.lit(0))
    return rows.join(plan, ["_name", "_slice"]) \
        .withColumn("taken", F.col("_whole") * F.col(size) + extra) \
        .select(*docs.columns, "source_size", "target", "taken")


def repeat_texts(mixed: DataFrame, text: str = "text", size: str = "size") -> DataFrame:
    """One row per repetition of a mixed document: whole texts, then the part of a text
    that a fractional repetition takes (its first words, with the white space before them)."""
    copies = F.ceil(F.try_divide(F.col("taken"), F.col(size))).cast("int")
    rows = mixed.where(F.col("taken") > 0).withColumn("_copy", F.explode(F.sequence(F.lit(1), copies)))
    left: Column = F.col("taken") - (F.col("_copy") - 1) * F.col(size)
    pieces = F.regexp_extract_all(F.col(text), F.lit(r"[\x20\x09-\x0D]*+" + WORD), F.lit(0))
    part = F.array_join(F.slice(pieces, F.lit(1), F.greatest(left, F.lit(1)).cast("int")), "")
    return rows.withColumn(text, F.when(left < F.col(size), part).otherwise(F.col(text))).drop("_copy")
