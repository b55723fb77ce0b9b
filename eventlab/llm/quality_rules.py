"""Quality rules: counts of bad signs and divergence from a language's usual shape.

A document is compared with reference histograms of its language: the shares of
character classes and the shares of common words.  Ordinary prose lies close to the
reference; tables, shouting, symbol noise and word salad do not.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlab.llm.text import WORD, whole_text, words

# What is left after removing the matches are the characters of a class.
CHARACTER_CLASSES: dict[str, str] = {
    "upper": r"[^\p{Lu}]+",
    "stop": r"[^.,;:!?]+",
    "other": r"[\p{L}\p{N}\x20\x09-\x0D.,;:!?]+",
}


def _with(value: Column, body) -> Column:
    """Evaluate ``value`` once and use it several times inside ``body``."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _constant(value: list | dict, kind: str) -> Column:
    """A nested value as one constant, however many languages it covers."""
    return F.from_json(F.lit(json.dumps(value)), kind)


def common_words(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                 per_language: int = 20) -> dict[str, list[str]]:
    """The most frequent words with a letter of each language, counted over all documents."""
    if lang_col not in docs.columns:
        return {}
    counts = docs.where(F.col(lang_col).isNotNull()) \
        .select(F.col(lang_col).alias("lang"), F.explode(words(F.col(text_col))).alias("word")) \
        .groupBy("lang", F.lower("word").alias("word")).agg(F.count("*").alias("n")).where(F.col("word").rlike(r"\p{L}"))
    first = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    top = counts.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= per_language) \
        .groupBy("lang").agg(F.sort_array(F.collect_list("word")).alias("words"))
    return {r["lang"]: r["words"] for r in top.collect()}


def repeated_window_words(tokens: Column) -> Column:
    """Words lying in a window of five words that occurs twice or more in the text."""
    width = 5

    def windows(hashes: Column) -> Column:
        return F.transform(F.slice(hashes, 1, F.size(hashes) - (width - 1)), lambda h, i: F.xxhash64(
            h, *[F.get(hashes, i + k) for k in range(1, width)]))

    def covered(marks: Column) -> Column:
        repeated = F.filter(marks, lambda m, i: (
            ((i > 0) & (F.get(marks, i - 1)["h"] == m["h"])) | F.get(marks, i + 1)["h"].eqNullSafe(m["h"])))
        starts = F.array_sort(F.transform(repeated, lambda m: m["i"]))
        return F.aggregate(
            starts, F.struct(F.lit(-width).alias("last"), F.lit(0).cast("long").alias("n")),
            lambda acc, at: F.struct(at.alias("last"),
                                     (acc["n"] + F.least(F.lit(width), at - acc["last"])).alias("n")),
            lambda acc: acc["n"])

    def count(found: Column) -> Column:
        marks = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0).cast("long")) \
            .otherwise(_with(marks, covered))

    return F.when(F.size(tokens) <= width, F.lit(0).cast("long")).otherwise(
        _with(F.transform(tokens, lambda w: F.xxhash64(w)), lambda hashes: _with(windows(hashes), count)))


def _language(frame: DataFrame, lang_col: str) -> Column:
    return F.col(lang_col) if lang_col in frame.columns else F.lit(None).cast("string")


def count_signs(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Add the counts that the rules work on, over whole texts (null counts as empty).

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines``
    (lines with a word that equal an earlier line) and ``n_repeat_words`` as long;
    ``char_hist`` (characters per class, then all other ones in words) and ``word_hists``
    (for the document's language, or for every one if it is null: occurrences of each
    common word, then of all other words).  Common words are counted first, in a job of
    their own.
    """
    common = common_words(docs, text_col, lang_col)
    spelled = sorted({form for ws in common.values() for w in ws for form in (w, w.capitalize())})
    languages = _constant([{"lang": k, "words": ws} for k, ws in common.items()], "array<struct<lang:string,words:array<string>>>")
    lang = _language(docs, lang_col)
    text = whole_text(F.col(text_col))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))

    def per_language(found: Column) -> Column:
        def hist(entry: Column) -> Column:
            counts = F.transform(entry["words"], lambda w: F.size(found) - F.size(F.array_remove(found, w)))
            return _with(counts, lambda c: F.concat(c, F.array(
                F.size("_words") - F.aggregate(c, F.lit(0), lambda a, b: a + b))))

        return F.transform(F.filter(languages, lambda e: lang.isNull() | (e["lang"] == lang)),
                           lambda e: F.struct(e["lang"].alias("lang"), hist(e).alias("hist")))

    counted = docs.withColumn("_words", words(F.col(text_col))).withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_window_words(F.col("_words")),
        "word_hists": _with(F.transform(F.filter("_words", lambda w: w.isin(spelled)), F.lower), per_language)
        if common else F.lit(None).cast("array<struct<lang:string,hist:array<int>>>"),
        "_classes": F.array(*[F.length(F.regexp_replace(text, outside, "")) for outside in CHARACTER_CLASSES.values()]),
    })
    rest = F.col("word_chars").cast("int") - F.aggregate("_classes", F.lit(0), lambda a, b: a + b)
    return counted.withColumn("char_hist", F.concat("_classes", F.array(F.greatest(rest, F.lit(0))))) \
        .drop("_words", "_classes")


def shares(hist: Column) -> Column:
    """A histogram as shares of its total (all zero for an empty one)."""
    total = F.aggregate(hist, F.lit(0.0), lambda a, b: a + b.cast("double"))
    return _with(total, lambda t: F.transform(hist, lambda x: F.when(t > 0, x / t).otherwise(0.0)))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2, from 0 to 1) between two share arrays."""

    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) / 2, F.lit(0.0)))


def _length_class(n_words: Column) -> Column:
    """0 from 15 words on, 1 from 30, 2 from 60 and so on."""
    return F.floor(F.log2(F.greatest(n_words, F.lit(15)) / 15)).cast("int")


_LENGTH_CLASSES = 32


def _word_distances(references: list[dict]) -> Column:
    """Distance to the common-word shares of each language counted in the document, and the
    limit for texts of its length, as an array of structs."""
    known = _constant({r["lang"]: {"hist": r["word_hist"], "limits": r["limits"]} for r in references},
                      "map<string,struct<hist:array<double>,limits:array<double>>>")
    return F.transform(
        F.filter("word_hists", lambda e: F.map_contains_key(known, e["lang"])),
        lambda e: _with(F.element_at(known, e["lang"]), lambda r: F.struct(
            jensen_shannon(shares(e["hist"]), r["hist"]).alias("distance"),
            F.get(r["limits"], _length_class(F.col("n_words"))).alias("limit"))))


def language_references(counted: DataFrame, lang_col: str = "lang", min_words: int = 50,
                        spread: float = 5.0, min_documents: int = 20) -> list[dict]:
    """Usual shares of each language, and how far from them its common words may lie.

    ``char_hist`` and ``word_hist`` hold the median share of every bin over all documents
    of at least ``min_words`` words.  ``limits`` has one distance per length class: the
    median over all documents of that length plus ``spread`` times the gap between the
    lower quartile and the median, which odd documents hardly move.  A class of fewer
    than ``min_documents`` takes the limit of the next shorter one, if there is one.
    """
    own = F.coalesce(F.get("word_hists", F.lit(0))["hist"], F.array().cast("array<int>"))
    rows = counted.where(F.col(lang_col).isNotNull())
    medians = rows.where(F.col("n_words") >= min_words) \
        .select(F.col(lang_col).alias("lang"), F.posexplode(F.concat(shares(F.col("char_hist")), shares(own))).alias("bin", "share")) \
        .groupBy("lang", "bin").agg(F.percentile_approx("share", 0.5, 1000).alias("share")) \
        .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("bin", "share"))).alias("bins")).orderBy("lang").collect()

    def scaled(values: list[float]) -> list[float]:
        return [x / (sum(values) or 1.0) for x in values]

    n_classes = len(CHARACTER_CLASSES) + 1
    references = [{"lang": r["lang"], "char_hist": scaled([b["share"] for b in r["bins"][:n_classes]]),
                   "word_hist": scaled([b["share"] for b in r["bins"][n_classes:]]),
                   "limits": [None] * _LENGTH_CLASSES} for r in medians]
    if not references:
        return []
    spreads = rows.select(F.col(lang_col).alias("lang"), _length_class(F.col("n_words")).alias("length"),
                          F.get(_word_distances(references), F.lit(0))["distance"].alias("distance")) \
        .where(F.col("distance").isNotNull()).groupBy("lang", "length") \
        .agg(F.count("*").alias("n"), F.percentile_approx("distance", [0.25, 0.5], 1000).alias("q")) \
        .where(F.col("n") >= min_documents).collect()
    limits = {(r["lang"], r["length"]): r["q"][1] + spread * (r["q"][1] - r["q"][0]) for r in spreads}
    for reference in references:
        last = None
        for i in range(_LENGTH_CLASSES):
            last = reference["limits"][i] = limits.get((reference["lang"], i), last)
    return references


def judge(counted: DataFrame, references: list[dict], min_words: int = 10, repeat_percent: int = 20,
          guard_words: int = 30, max_char_distance: float = 0.2, max_word_distance: float = 0.4,
          lang_col: str = "lang") -> DataFrame:
    """Add ``char_distance``, ``word_distance``, ``base_failed`` and ``kept`` to counted rows.

    ``base_failed``: fewer than ``min_words`` words, or more than ``repeat_percent`` per
    cent of the words lie in repeated five-word windows; null, empty and blank texts fail.
    Other documents are kept unless they hold at least ``guard_words`` words (shorter ones
    say too little about shares) and their character classes or common words lie too far
    from the reference of their language.  Character classes may lie ``max_char_distance``
    away; common words as far as the language's limit for texts of that length, or
    ``max_word_distance`` where too few texts gave one.  Without a language the nearest
    reference counts.  A language without a reference takes the nearest one for character
    classes and 0 as word distance, since other languages' words say nothing about it.
    """
    if references:
        shapes = _constant([{"lang": r["lang"], "hist": r["char_hist"]} for r in references], "array<struct<lang:string,hist:array<double>>>")
        own = F.filter(shapes, lambda r: r["lang"] == _language(counted, lang_col))
        char_distance = _with(shares(F.col("char_hist")), lambda p: F.array_min(F.transform(
            F.when(F.size(own) > 0, own).otherwise(shapes), lambda r: jensen_shannon(p, r["hist"]))))
        nearest = F.array_min(_word_distances(references))
    else:
        char_distance, nearest = F.lit(0.0), F.lit(None).cast("struct<distance:double,limit:double>")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > repeat_percent * F.col("n_words"))
    odd = (F.col("n_words") >= guard_words) & (
        (F.col("char_distance") > max_char_distance)
        | (F.col("word_distance") > F.coalesce(F.col("_nearest")["limit"], F.lit(max_word_distance))))
    return counted.withColumns({"char_distance": char_distance, "_nearest": nearest, "base_failed": failed}) \
        .withColumn("word_distance", F.coalesce(F.col("_nearest")["distance"], F.lit(0.0))) \
        .withColumn("kept", ~F.col("base_failed") & ~odd).drop("_nearest")
