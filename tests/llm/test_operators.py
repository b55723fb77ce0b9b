"""Corpus operators against brute force, exact round trips and planted signals."""

import hashlib
import os
import math
import time
import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from eventlab.llm import (fingerprints, language_id, likelihood, mixing, near_duplicates, packing, pseudonyms,
                          quality_classifier, quality_rules, toxicity)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
KEY = hashlib.sha256(b"test").digest()


def _texts(count, seed=5, words=60):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeilmnorst", k=rng.randint(2, 7))) for _ in range(400)]
    return [" ".join(rng.choices(vocabulary, k=rng.randint(5, words))) for _ in range(count)]


def test_repeated_windows_match_brute_force(spark):
    texts = [t + "\n" + " ".join(t.split()[: len(t.split()) // 2]) for t in _texts(30)] + ["a a a a a a a", "a b c d e"]

    def brute(text):
        w = WORD.findall(text)
        at = {}
        for i in range(len(w) - 4):
            at.setdefault(tuple(w[i:i + 5]), []).append(i)
        return len({i + k for places in at.values() if len(places) > 1 for i in places for k in range(5)})

    rows = quality_rules.count_signs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert all(r.n_repeat_words == brute(texts[r.doc_id]) for r in rows)


def test_texts_without_common_words_are_rejected_in_any_language(spark):
    # Made-up languages: half of all words are common ones; the odd texts have none of them.
    rng = random.Random(3)

    def word():
        return "".join(rng.choices("abcdeilmnorst", k=rng.randint(2, 7)))

    rows = []
    for lang in ("xx", "yy"):
        common = [word() for _ in range(20)]
        rows += [(lang, i >= 5, " ".join(rng.choice(common) if i >= 5 and rng.random() < 0.5 else word()
                                         for _ in range(rng.randint(130, 220)))) for i in range(60)]
    counted = quality_rules.count_signs(spark.createDataFrame(rows, "lang string, good boolean, text string")).checkpoint()
    judged = quality_rules.judge(counted, quality_rules.language_references(counted)).collect()
    assert len(judged) == len(rows) and all(r.kept == r.good for r in judged)


def test_similarity_join_matches_brute_force(spark):
    base = _texts(12, words=80)
    texts = base + [t + " end" for t in base] + [" ".join(t.split()[:-1]) for t in base] + base[:3]
    sets = [frozenset(tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))) for w in map(str.split, texts)]
    links = [sum(i != j and len(a & b) >= 0.8 * len(a | b) - 1e-9 for j, b in enumerate(sets)) for i, a in enumerate(sets)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for block in (1_500, 2):
        got = {r.doc_id: r.n_links for r in near_duplicates.similar_documents(docs, recall=0.99999, block=block).collect()}
        assert [got[i] for i in range(len(texts))] == links


def test_mixture_reaches_targets_under_the_cap(spark):
    rows = [(i, s, 5 + i % 7) for i, s in enumerate(["a"] * 200 + ["b"] * 50 + ["c"] * 4 + [None] * 30)]
    out = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, size long")).toPandas()
    total = sum(r[2] for r in rows)
    by = out.groupby(out.source.fillna("~")).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    weights = dict(zip(["a", "b", "c", "~"], [1, 2, 3, 1]))
    want, open_, left = {}, set(weights), float(total)
    while True:
        share = {s: left * weights[s] / sum(weights[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] > 3 * by["size"][s]}
        if not full:
            break
        want |= {s: 3.0 * by["size"][s] for s in full}
        left -= sum(3.0 * by["size"][s] for s in full)
        open_ -= full
    want |= share
    assert all(abs(by.target[s] - want[s]) < 1e-6 and abs(by.taken[s] - want[s]) <= 1 for s in weights)
    assert (out.taken <= 3 * out["size"]).all()


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["It's. |x| a|b é. İstanbul ΑΣ. don't", "a b <|endoftext|> c", " ".join(_texts(60)), ""]
    packed = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), file).toPandas()
    tokenizer = Tokenizer.from_file(file)
    for i, text in enumerate(texts):
        pieces = packed[packed.doc_id == i].sort_values("start")
        assert [t for ids in pieces.ids for t in ids] == tokenizer.encode(text, add_special_tokens=False).ids + [1]
        assert all(n & (n - 1) == 0 and n <= 2048 for n in pieces.length)
    assert packed.sequence_id.is_unique


def test_fingerprints_add_up_and_ignore_order(spark):
    a, b = "first line here\nsecond line", "third line of text"
    prints = [fingerprints.fingerprint(F.lit(t)) for t in (f"{a}\n{b}", f"{b}\n{a}", a, b)]
    row = spark.range(1).select(*[fingerprints.as_hex(p) for p in [
        *prints, fingerprints.insert(prints[2], prints[3]), fingerprints.remove(prints[0], prints[3])]]).first()
    assert row[0] == row[1] == row[4] and row[5] == row[2] != row[3]


def test_next_document_over_sparse_keys(spark):
    keys = [-70_000, -5, 0, 3, 999, 1_000, 52_000, 10**12]
    docs = spark.createDataFrame([(k, str(k)) for k in keys], "doc_id long, text string")
    got = {r.doc_id: int(r.next) for r in fingerprints.with_next(docs, "doc_id", {"text": "next"}).collect()}
    assert got == dict(zip(keys, keys[1:] + keys[:1]))


def test_pseudonyms_are_permutations_of_valid_values():
    assert sorted(pseudonyms.permute(i, 97, KEY, "t") for i in range(97)) == list(range(97))
    # Made-up values: a valid card number, one with a wrong check digit, an impossible date.
    text = "card 4845168114407329 not 4845168114407328, on 2024-02-29 not 2024-02-30, me@mail.example.com +1 (017) 555-7713 1.2.3.4"
    new, kinds = pseudonyms.replace_all(text, KEY)
    assert kinds == ["card", "date", "mail", "phone", "address"] and len(new.split()) == len(text.split())
    card = new.split()[1]
    assert card != "4845168114407329" and pseudonyms.luhn_digit(card[:-1]) == card[-1]
    assert "4845168114407328" in new and "2024-02-30" in new
    assert pseudonyms.replace_all("4845168114407329", KEY)[0] == card


def test_values_are_replaced_beside_other_words_and_numbers():
    # Made-up account and card numbers with valid check digits.
    for value, kind in (("BE68 5390 0754 7034", "account"), ("DE89370400440532013000", "account"),
                        ("4845168114407329", "card"), ("4845 1681 1440 7329", "card")):
        alone = pseudonyms.replace_all(value, KEY)[0]
        assert alone != value
        for before, after in (("", " BIC KREDBEBB"), ("", " 12"), ("", " 2024 AB"), ("AB12 ", ""), ("NO 7 AB12 CD34 ", " X")):
            assert pseudonyms.replace_all(before + value + after, KEY) == (before + alone + after, [kind])


def test_shortest_value_of_each_kind_is_replaced_when_alone(spark):
    # Made-up values, each as short as its kind can be.
    values = {"address": "1.1.1.1", "date": "3.7.1985", "card": "4222222222222", "phone": "+12345678", "social": "123-45-6789",
              "account": "NO9386011117947", "mail": "a@b.de", "secret": "0123456789abcdef" * 2}
    docs = spark.createDataFrame([(k, f"so {v} it is") for k, v in values.items()], "kind string, text string")
    rows = pseudonyms.pseudonymise(docs, "test").collect()
    assert len(rows) == len(pseudonyms.KINDS)
    assert all(r.pii_kinds == [r.kind] and values[r.kind] not in r.text for r in rows)


def test_dates_with_single_digits_keep_their_format():
    for year in (1985, 2024):
        for form, texts in {
            r"[1-9]\.[1-9]\.\d{4}": [f"{d}.{m}.{year}" for d in range(1, 10) for m in range(1, 10)],
            r"[1-9]\.0[1-9]\.\d{4}": [f"{d}.0{m}.{year}" for d in range(1, 10) for m in range(1, 10)],
            r"[1-9]/(1[3-9]|2\d|3[01])/\d{4}": [f"{m}/{d}/{year}" for d in range(13, 29) for m in range(1, 10)],
            r"\d{4}-1[0-2]-[1-9]": [f"{year}-{m}-{d}" for d in range(1, 10) for m in range(10, 13)],
        }.items():
            new = [pseudonyms.replace_all(f"on {t}.", KEY) for t in texts]
            assert all(kinds == ["date"] and re.fullmatch(f"on {form}\\.", text) for text, kinds in new)
            assert len(set(text for text, _ in new)) == len(texts)
    assert pseudonyms.replace_all("31.4.2024 30/2/2024", KEY) == ("31.4.2024 30/2/2024", [])


def test_language_model_learns_held_out_texts():
    rng = random.Random(1)
    endings = {"x": ["tion", "ness", "ing"], "y": ["keit", "ung", "lich"]}
    made = [(k, " ".join(rng.choice("bdfglmpr") + rng.choice("aeiou") + rng.choice(endings[k]) for _ in range(20)))
            for k in "xy" for _ in range(60)]
    rng.shuffle(made)
    model = language_id.train(pa.array([t for _, t in made[:80]]), [k for k, _ in made[:80]], steps=150)
    best = model.pooled(pa.array([t for _, t in made[80:]])).argmax(axis=1)
    assert [model.languages[i] for i in best] == [k for k, _ in made[80:]]


def test_lattice_sums_over_all_segmentations():
    lattice = likelihood.UnigramLattice.from_pieces(["▁a", "▁ab", "b", "c", "bc", "▁", "a"])
    scores = dict(zip(lattice.keys.tolist(), lattice.log_probability))
    p = {piece: np.exp(scores[likelihood._piece_hash(piece)]) for piece in ("▁a", "▁ab", "b", "c", "bc", "▁", "a")}
    want = (p["▁a"] + p["▁"] * p["a"]) * (p["b"] * p["c"] + p["bc"]) + p["▁ab"] * p["c"]
    assert np.isclose(np.exp(lattice.word_log_probabilities(pa.array(["abc"]))[0]), want)


def test_classifiers_find_planted_signals(spark):
    texts = _texts(240)
    rows = [(i, t + (" vile" + "abc"[i % 9 // 3] + " brute" if i % 3 == 0 else ""), int(i % 3 == 0)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, y int")
    model = toxicity.fit_toxicity(docs.select("doc_id", "text"), docs.where("doc_id < 160").select("doc_id", F.col("y").alias("toxic")), discount=0.75)
    held = toxicity.score_toxicity(docs.where("doc_id >= 160"), model).toPandas()
    assert ((held.score >= 0.5) == (held.y == 1)).mean() > 0.95
    noisy = docs.withColumn("text", F.when(F.col("y") == 1, F.upper("text")).otherwise(F.col("text")))
    counted = quality_classifier.statistics(noisy).checkpoint()
    ensemble = quality_classifier.fit_rules(counted.where("doc_id < 160"), "y")
    held = quality_classifier.score_quality(counted.where("doc_id >= 160"), ensemble).toPandas()
    assert ((held.score >= 0.5) == (held.y == 1)).all()


def test_both_toxicity_models_match_plain_counts(spark):
    # Made-up words; stems are their first five letters.
    rows = [(0, "vilest vile calm", 1), (1, "vilest, storm", 1), (2, "calm storms storm", 0), (3, "Calm sea", 0), (4, "storm sea", 0)]
    discount, seen = 0.75, {0: {}, 1: {}}
    for _, text, label in rows:
        for w in {w.strip(",").lower() for w in text.split()}:
            seen[label][w] = seen[label].get(w, 0) + 1
    forms = {}
    for w in set(seen[0]) | set(seen[1]):
        forms.setdefault(w[:5], set()).add(w)

    def plain(word, label):
        counts, stem, n_forms = seen[label], word[:5], sum(map(len, forms.values()))
        by_stem = {s: sum(counts.get(w, 0) for w in ws) for s, ws in forms.items()}
        total, left = sum(by_stem.values()), sum(min(n, discount) for n in by_stem.values())
        share = (max(by_stem.get(stem, 0) - discount, 0) + left * len(forms.get(stem, "x")) / n_forms) / total
        if not by_stem.get(stem):
            return math.log(share / len(forms.get(stem, "x")))
        kept = sum(min(counts.get(w, 0), discount) for w in forms[stem])
        return math.log(share * (max(counts.get(word, 0) - discount, 0) + kept / len(forms[stem])) / by_stem[stem])

    counts = toxicity._document_counts(spark.createDataFrame(rows, "id long, text string, label int").withColumn("half", F.lit(0)))
    lexicon = toxicity._lexicon(counts, (0,), discount)
    asked = ["vilest", "vile", "calm", "sea", "storm", "storms", "stormy", "unheard"]
    assert np.allclose(lexicon.log_likelihoods(pa.array(asked, pa.large_string())), [[plain(w, 0), plain(w, 1)] for w in asked])
    texts = ["calm vilest, sea storm vile !!! calm", " vile ", "", "sea calm storm", None]
    ratio = [[plain(w.strip(","), 1) - plain(w.strip(","), 0) for w in (t or "").split() if w != "!!!"] for t in texts]
    size = toxicity.PHRASE
    best = [max(sum(r[i:i + size]) / size for i in range(max(len(r) - size + 1, 1))) for r in ratio]
    assert np.allclose(lexicon.evidence(pa.array(texts)), best)


def test_more_languages_than_a_few_hundred(spark):
    # Made-up languages: each spells its words with two letters of its own.
    rng = random.Random(9)
    letters = [chr(c) for c in (*range(0x0430, 0x0450), *range(0x05D0, 0x05EB))]
    pairs = rng.sample([(a, b) for a in letters for b in letters if a < b], 210)
    word = lambda pair: "".join(pair) * 2 + "".join(rng.choices(pair, k=rng.randint(1, 3)))
    vocabularies = [[word(pair) for _ in range(30)] for pair in pairs]
    rows = [(40 * i + j, f"l{i}", " ".join(rng.choices(ws, k=60))) for i, ws in enumerate(vocabularies) for j in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    model = language_id.fit_language_model(docs.where("doc_id % 40 < 3"))
    found = language_id.identify(docs.where("doc_id % 40 = 3"), model)
    assert found.where("lang = lang_pred").count() == 210
    assert len(quality_rules.common_words(docs)) == 210
    references = quality_rules.language_references(quality_rules.count_signs(docs))
    assert len(references) == 210


def test_marks_after_any_letter_are_tokenised_as_the_tokenizer_does(spark):
    from tokenizers import Tokenizer

    file = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    rng, letters = random.Random(4), "abzİıßéÉÅक़ख़שׁノ字ªµ1"
    texts = [" ".join("".join(rng.choices(letters, k=rng.randint(1, 5))) + rng.choice([".", ",", "", "!", ".,"]) for _ in range(20))
             for _ in range(100)] + [f"ab{c}{mark} x" for c in letters for mark in ".,"]
    packed = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), file).orderBy("doc_id", "start").collect()
    tokenizer, ids = Tokenizer.from_file(file), {}
    for r in packed:
        ids.setdefault(r.doc_id, []).extend(r.ids)
    assert [ids[i] for i in range(len(texts))] == [tokenizer.encode(t, add_special_tokens=False).ids + [1] for t in texts]


def test_long_lines_are_searched_in_linear_time():
    # Made-up addresses behind runs such as encoded images leave them.
    for run in ("x" * 1_000_000 + " ", "x" * 1_000_000 + "/", "x" * 1_000_000, "ab.c" * 250_000 + "@ "):
        began = time.perf_counter()
        new, kinds = pseudonyms.replace_all(run + "ann.b@site.org", KEY)
        assert kinds == ["mail"] and len(new) == len(run) + 14 and not new.endswith("ann.b@site.org")
        assert time.perf_counter() - began < 5


def test_partly_taken_texts_keep_their_line_breaks(spark):
    mixed = spark.createDataFrame([(1, " one\ntwo\t three\n\nfour five", 5, 8)], "doc_id long, text string, size long, taken long")
    assert [r.text for r in mixing.repeat_texts(mixed).collect()] == [" one\ntwo\t three\n\nfour five", " one\ntwo\t three"]


def test_blocks_of_long_texts_lose_no_link(spark):
    # Made-up near copies; blocks hold few n-grams, so every group is compared in many of them.
    rng = random.Random(12)
    base = [[rng.choice("abcdefgh") * rng.randint(1, 9) for _ in range(300)] for _ in range(4)]
    texts = []
    for words in base:
        for _ in range(12):
            copy = list(words)
            copy[rng.randrange(300)] = "zz"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole = {tuple(r) for r in near_duplicates.similar_documents(docs).collect()}
    split = {tuple(r) for r in near_duplicates.similar_documents(docs, block_grams=900).collect()}
    assert whole == split == {(i, 12 * (i // 12), 11) for i in range(48)}
