"""Phrase mining, vector codes and language profiles against plain versions."""

import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pytest

from marketpulse.llm import language_profiles, phrases, quotient_filters, vector_codes
from marketpulse.llm.frames import table

DOCS = "doc_id long, text string, lang string, part string, level int"


def plain_phrases(rows, least, inside=80, top=2000):
    """Phrases by counting all of them, and cutting and comparing each as the text of ``collocations`` says."""
    total, found = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                found.update((lang, tuple(words[i:i + size])) for i in range(len(words) - size + 1))
    longest = Counter()
    for (lang, words), f in found.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                part = lang, words[i:i + size]
                longest[part] = max(longest[part], f)
    out = {}
    for (lang, words), a in found.items():
        if len(words) > 1 and a >= least and 100 * longest[lang, words] < inside * a:
            cuts = [(found[lang, words[:k]], found[lang, words[k:]]) for k in range(1, len(words))]
            score, k = min((2000000 * a // (l + r), k) for k, (l, r) in enumerate(cuts))
            out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), *cuts[k]))
    return {(lang, rank, w.decode(), -a, l, r, total[lang], -score)
            for lang, own in out.items() for rank, (score, a, w, l, r) in enumerate(sorted(own)[:top], 1)}


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def test_quotient_filters_lose_nothing():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 5000, np.uint64)
    keys = np.concatenate([keys, keys[:2000], np.array([0, 0, 2**64 - 1], np.uint64)])
    distinct, counts = quotient_filters.count(keys)
    halves = [quotient_filters.split(*quotient_filters.count(k), 7) for k in (keys[:3000], keys[3000:])]
    merged = [quotient_filters.merge(list(pair)) for pair in zip(*halves)]
    assert np.array_equal(np.concatenate([m[0] for m in merged]), distinct)
    assert np.array_equal(np.concatenate([m[1] for m in merged]), counts)
    assert set(quotient_filters.unmix(distinct).tolist()) == set(keys.tolist())


def test_phrases_equal_plain_counts(spark, monkeypatch):
    random = np.random.default_rng(5)
    words = ["The", "the", "red", "fox", "ran", "né", "漢字", "x\x00y", "in", "on", "a"]
    texts = [" ".join(random.choice(words, random.integers(0, 60))).replace("ran", random.choice(["ran.", "ran\t", "ran\r\n"])) for _ in range(120)]
    rows = [(i, t, ["en", "de", None, "und", "odd\tlang"][i % 5], "mine", 1) for i, t in enumerate(texts)]
    rows += [(900, None, "en", None, None), (901, "", None, None, None), (902, " .,\n", "xx", None, None),
             (903, "red fox " * 5000, "en", None, None), (903, "red fox " * 5000, "en", None, None)]
    monkeypatch.setattr(phrases, "BLOCK", 1000)
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    for least, top in ((3, 2000), (8, 10)):
        found = rows_of(phrases.collocations(docs, least=least, top=top))
        assert len(found) == len(set(found)) and set(found) == plain_phrases([r[1:3] for r in rows], least, top=top)


def test_phrases_of_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = table(spark, folder, "documents")
    assert set(rows_of(phrases.phrase_report(spark, folder))) == plain_phrases(rows_of(docs.select("text", "lang")), 30)


def test_no_phrases_without_rows(spark):
    assert rows_of(phrases.collocations(spark.createDataFrame([], DOCS))) == []


def plain_codes(rows, entries=64, rounds=2):
    """Codes by comparing every part with every entry in each round."""
    kept = sorted((i, [math.floor(256 * x) for x in v]) for i, v in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // 16
    cut = lambda v: [v[p * width:(p + 1) * width] for p in range(16)]
    parts = [cut(v) for _, v in kept]
    books = [[v[p] for v in parts[:entries]] for p in range(16)]
    near = lambda v, book: min((sum((a - b) ** 2 for a, b in zip(v, e)), k) for k, e in enumerate(book))
    for turn in range(rounds + 1):
        found = [[near(v[p], books[p]) for p in range(16)] for v in parts]
        for p in range(16 if turn < rounds else 0):
            for k in range(len(books[p])):
                own = [v[p] for v, f in zip(parts, found) if f[p][1] == k]
                if own:
                    books[p][k] = [sum(c) // len(own) for c in zip(*own)]
    text = ",".join(str(c) for book in books for entry in book for c in entry)
    return {(i, "".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for (i, _), f in zip(kept, found)}, hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("entries, rounds", [(64, 2), (5, 6)])
def test_codes_equal_full_comparison(spark, entries, rounds):
    random = np.random.default_rng(2)
    rows = [(int(i), [float(x) for x in np.round(random.normal(0, 0.02, 32), 2)]) for i in random.permutation(400)]
    rows += [(1000 + i, rows[i][1]) for i in range(20)]
    rows += [(-1, None), (-2, [None] * 32), (-3, [float("nan")] * 32), (-4, [math.inf] + [0.0] * 31)]
    df = spark.createDataFrame([(i, v, "mine", 7) for i, v in rows], "id long, v array<double>, code string, steps int").repartition(3)
    coded, books = vector_codes.encode(df, "v", "id", entries, rounds)
    found, print_ = plain_codes(rows, entries, rounds)
    assert coded.columns == ["id", "steps", "code", "error"]
    assert set(rows_of(coded.select("id", "code", "error"))) == found and vector_codes.fingerprint(books) == print_


def test_codes_of_embeddings(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    vectors = table(spark, folder, "embeddings")
    found = vector_codes.embedding_codes(spark, folder).toPandas()
    plain, print_ = plain_codes(rows_of(vectors.select("vec_id", "embedding")))
    assert set(zip(found.vec_id, found.code, found.error)) == plain and set(found.codebooks_sha256) == {print_}
    labelled = found.merge(vectors.select("vec_id", "label").toPandas(), on="vec_id")
    assert (labelled.groupby("label", dropna=False).error.transform("sum") == labelled.label_error).all()


def test_codes_of_few_and_large_vectors(spark):
    schema = "id long, v array<float>"
    assert rows_of(vector_codes.encode(spark.createDataFrame([], schema), "v", "id")[0]) == []
    odd = spark.createDataFrame([(1, []), (2, [1.0]), (None, [3e38, -3e38] * 20), (2, [1.0])], schema)
    coded, _ = vector_codes.encode(odd, "v", "id")
    assert {r.error for r in coded.collect()} == {0} and coded.count() == 4


LANGUAGES = {"en": "the cat sat on the mat and looked at the other cats", "de": "die katze saß auf der matte und schaute nach den anderen",
             "fr": "le chat était assis sur le tapis et regardait les autres"}


def test_languages_of_odd_texts(spark):
    learned = language_profiles.learn(spark.createDataFrame([(t, k) for k, t in LANGUAGES.items()] + [(None, "en"), ("ohne", None)], "text string, lang string"))
    assert sorted(learned) == ["de", "en", "fr"]
    rows = [(t, k) for k, t in LANGUAGES.items()]
    rows += [("The OTHER Cats! " * 100_000, "en"), (None, "und"), ("", "und"), ("123 ... \n", "und"), ("der", "de"), ("der", "de")]
    found = language_profiles.identify(spark.createDataFrame([(*r, 1.5) for r in rows], "text string, wanted string, score double"), learned)
    assert found.columns == ["text", "wanted", "lang_pred", "score"]
    assert all(r.lang_pred == r.wanted and 0 <= r.score <= 1 and (r.score > 0) == (r.wanted != "und") for r in found.collect())
    none = language_profiles.identify(spark.createDataFrame([("a",)], "text string"), {})
    assert rows_of(none) == [("a", "und", 0.0)]


def test_profile_is_the_sum_of_bound_letters(monkeypatch):
    vector = language_profiles.letter_vector
    border = vector(0)
    a, b = vector(ord("a")), vector(ord("é"))
    plain = border * np.roll(a, 1) * np.roll(b, 2) + a * np.roll(b, 1) * np.roll(border, 2) + border * np.roll(a, 1) * np.roll(border, 2)
    assert np.array_equal(language_profiles.profile("--AÉ, a"), plain)
    text = "some words, cut anywhere 12 x"
    whole = language_profiles.profile(text)
    for size in (1, 2, 3, 7):
        monkeypatch.setattr(language_profiles, "SLICE", size)
        assert np.array_equal(language_profiles.profile(text), whole)


def test_languages_of_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = language_profiles.document_languages(spark, folder).join(table(spark, folder, "documents").select("doc_id", "lang", "text"), "doc_id").toPandas()
    judged = found[found.held_out & found.lang.notna() & found.text.fillna("").str.contains(r"[^\W\d_]")]
    assert len(judged) > 100 and (judged.lang_pred == judged.lang).mean() > 0.95
