"""The document operators against plain versions on small, odd tables.

All texts are made up for the tests.
"""

import collections
import math
import random
import re
import textwrap
import zlib

import numpy as np
import pytest

from marketpulse.llm import (decontamination, language_scores, licences, near_duplicates, passage_quality, quality_rules,
                             sentencepiece_codec, substring_dedup, suffix_dedup, token_files)

SCHEMA = "doc_id long, text string, source string, part string, n_words string"  # the last two clash with new columns


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows():
    random.seed(5)
    words = ["".join(random.choice("abcdeé") for _ in range(random.randint(2, 7))) for _ in range(400)]
    draw = lambda n: [random.choice(words) for _ in range(n)]
    shared = draw(60)
    texts = [" ".join(draw(random.randint(1, 150))) for _ in range(30)]
    texts += [" ".join(draw(20) + shared + draw(30)) for _ in range(4)]
    base = draw(120)
    for n in (0, 1, 3, 6, 9):
        copy = list(base)
        for _ in range(n):
            copy[random.randrange(len(copy))] = random.choice(words)
        texts.append("\n".join(" ".join(copy[i:i + 12]) for i in range(0, 120, 12)))
    texts += [None, "", "  \n\t", "one", "One", "a b c d", "same line\nsame line\n\nsame line", " ".join(base * 40), "x " * 200, texts[3], texts[3]]
    out = [(i, t, f"s{i % 3}" if i % 5 else None, "p", "n") for i, t in enumerate(texts)]
    return out + [(None, "a row without an id", None, None, None), out[7]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def windows(rows, width):
    return collections.Counter(tuple(w[i:i + width]) for r in rows for w in [split(r[1])] for i in range(len(w) - width + 1))


def repeated(words, count, width):
    gone = [False] * len(words)
    for i in range(len(words) - width + 1):
        if count[tuple(words[i:i + width])] > 1:
            gone[i:i + width] = [True] * width
    return gone


def test_repeated_windows_go(docs, rows, empty):
    count = windows(rows, 35)
    want = []
    for r in rows:
        gone = repeated(split(r[1]), count, 35)
        want.append((r[0], " ".join(w for w, g in zip(split(r[1]), gone) if not g), len(gone), sum(gone)))
    got = substring_dedup.cut_repeats(docs).select("doc_id", "kept_text", "n_words", "n_removed")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert substring_dedup.cut_repeats(empty).count() == 0
    assert substring_dedup.without_repeats(docs).columns == docs.columns


def test_shared_passages(docs, rows, empty):
    count, want = windows(rows, suffix_dedup.LEAST), set()
    for r in rows:
        gone = repeated(split(r[1]), count, suffix_dedup.LEAST)
        edges = [i for i in range(len(gone) + 1) if (gone + [False])[i] != ([False] + gone)[i]]
        want |= {(r[0], a, b) for a, b in zip(edges[::2], edges[1::2])}
    assert set(map(tuple, suffix_dedup.shared_passages(docs).collect())) == want and want
    assert suffix_dedup.shared_passages(empty).count() == 0


def test_near_duplicate_groups(docs, rows, empty):
    sets = []
    for r in rows:
        w = split((r[1] or "").lower())
        sets.append({tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set())
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    want = []
    for i, r in enumerate(rows):
        ids = [rows[k][0] for k in range(len(rows)) if group[k] == group[i] and rows[k][0] is not None]
        least = min(ids) if sets[i] and ids else r[0]
        want.append((r[0], len(sets[i]), least, r[0] == least))
    got = near_duplicates.near_duplicate_groups(docs).drop("row_key")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_large_groups_are_compared_block_by_block(docs, monkeypatch):
    want = sorted(map(str, near_duplicates.near_duplicate_groups(docs).collect()))
    monkeypatch.setattr(near_duplicates, "BLOCK", 2)
    assert sorted(map(str, near_duplicates.near_duplicate_groups(docs).collect())) == want


def test_quality_rules(docs, rows, empty):
    want = []
    for r in rows:
        w, text = split(r[1]), r[1] or ""
        lines = [x for x in text.split("\n") if split(x)]
        n = sum(repeated(w, collections.Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4)), 5))
        want.append((r[0], len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), n,
                     len(w) < 10 or 100 * n > 20 * len(w)))
    got = quality_rules.document_rules(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert quality_rules.keep_good(docs).columns == docs.columns
    assert quality_rules.keep_good(empty).count() == 0


def test_hosts_fail_by_shrunken_rates(spark):
    judged = spark.createDataFrame([(h, i < bad) for h, n, bad in (("good", 400, 20), ("bad", 400, 380), ("tiny", 1, 1), ("fine", 300, 10))
                                    for i in range(n)] + [(None, True)], "host string, base_failed boolean")
    verdicts = {r.host: r for r in quality_rules.host_verdicts(judged, "host").collect()}
    assert [h for h, r in verdicts.items() if r.host_failed and h != "tiny"] == ["bad"]
    assert verdicts["tiny"].failure_rate < 0.9


def test_benchmark_passages_with_edits(spark):
    item = "the quick brown fox jumps over the lazy dog while nobody watches from the old stone bridge at noon"
    near = item.replace("lazy", "lasy").replace("bridge", "bridg")
    rows = [(1, f"Before. {item.upper()} After."), (2, f"so {near} it goes"), (3, "something else entirely " * 5), (4, None), (5, "")]
    docs, bench = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    got = sorted(map(tuple, decontamination.benchmark_passages(docs, bench).collect()))
    assert got == [(1, 7, 8, 8 + len(item), 0), (2, 7, 3, 3 + len(near), 2)]
    assert sorted(r.doc_id for r in decontamination.without_benchmark(docs, bench).collect()) == [3, 4, 5]
    assert decontamination.benchmark_passages(docs, bench.limit(0)).count() == 0


def test_licence_notices(spark):
    rows = [(1, "Some text\nReleased under the MIT license.\nmore"), (2, "We talked about the MIT campus and a licence to drive."), (3, None), (4, "")]
    got = licences.licence_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.line, r.licence) for r in got] == [(1, 2, "MIT")]


def test_licences_across_lines_and_inside_paragraphs(spark):
    # Invented documents around real licence wording.
    texts, notices = dict(licences.TEXTS), dict(licences.NOTICES)
    wrap = lambda t, mark="": "\n".join(mark + line for line in textwrap.wrap(t, 70))
    rows = [(1, "Copyright 2020 Jane Doe. Released under the MIT License."),
            (2, "intro\n\nCopyright (c) 2020 Jane Doe\n\n" + wrap(texts["MIT"])),
            (3, wrap(texts["BSD-3-Clause"], "# ")), (4, wrap(texts["BSD-2-Clause"], " * ")),
            (5, "code\n" + wrap(notices["GPL-3.0-or-later"], "// ")),
            (6, "We like it. This project is licensed under the terms\nof the MIT license. Tell us more.\n\nLicensed under CC BY 4.0."),
            (7, "The software of this campus is licensed to nobody.")]
    got = licences.licence_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.line, r.licence) for r in got) == [
        (1, 1, "MIT"), (2, 5, "MIT"), (3, 1, "BSD-3-Clause"), (4, 1, "BSD-2-Clause"), (5, 2, "GPL-3.0-or-later"),
        (6, 1, "MIT"), (6, 4, "CC-BY-4.0")]


def test_token_ids_equal_the_sentencepiece_library(docs, rows):
    from sentencepiece import SentencePieceProcessor
    model = sentencepiece_codec.read_model()
    library = SentencePieceProcessor(model_proto=model)
    coded = sentencepiece_codec.decode(sentencepiece_codec.encode(docs, model), model).select("doc_id", "text", "token_ids", "decoded")
    for r in coded.collect():
        assert r.token_ids == library.encode(r.text or "") and r.decoded == (r.text or "")
    codec = sentencepiece_codec.Codec(model)
    for text in ("  two  blanks", "日本語 😀\x00", "internationalization, unbelievably!", "aaaaaaaaaaaaaaaa"):
        assert np.frombuffer(codec.ids_of(text), np.int32).tolist() == library.encode(text)


def test_token_files(spark, docs, rows):
    tokenizer = token_files.read_tokenizer()
    library = token_files.WordIds(tokenizer).tokenizer
    files = token_files.write_tokens(docs, tokenizer)
    want, ids = [], []
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        own = np.array(library.encode(r[1] or "", add_special_tokens=False).ids + [2], np.uint32)
        want.append((r[0], len(ids), len(own), zlib.crc32(own.tobytes())))
        ids += own.tolist()
    assert sorted(map(tuple, token_files.read_documents(files).collect()), key=lambda r: r[1]) == want
    at = spark.createDataFrame([(p,) for p in (0, 99, len(ids) - 1, len(ids))], "position long")
    assert {tuple(r) for r in token_files.tokens_at(files, at).collect()} == {(p, ids[p]) for p in (0, 99, len(ids) - 1)}


def test_passage_quality_learns_from_few_bad_passages(spark):
    random.seed(2)
    words = ["".join(random.choice("aeioulmnrst") for _ in range(random.randint(2, 8))) for _ in range(500)]
    text = lambda bad: " ".join(random.choice(words) + ("***" if bad and 64 <= i < 110 else "") for i in range(300))
    rows = [(i, text(i % 2), 1 - i % 2) for i in range(400)]
    data = spark.createDataFrame(rows + [(1000, None, None), (1001, "", None)], "doc_id long, text string, quality int")
    model = passage_quality.learn(data, data.filter("doc_id < 300").select("doc_id", "quality"))
    got = {r.doc_id: r for r in passage_quality.score_documents(data, model).collect()}
    assert sum((got[i].score >= 0.5) == got[i].quality for i in range(300, 400)) >= 95
    assert 0 <= got[1000].score == got[1001].score <= 1


def scores_by_hand(texts, targets):
    """The number of words and the score of each text, with the counts of all other texts."""
    word, pair, total = collections.Counter(), collections.Counter(), collections.Counter()
    own = {i: (collections.Counter(w), collections.Counter(zip(w, w[1:])), len(w)) for i, t in texts.items() for w in [split(t)]}
    for i, (words, pairs, n) in own.items():
        k = i in targets
        total[k] += n
        word.update({(k, x): c for x, c in words.items()})
        pair.update({(k, x): c for x, c in pairs.items()})
    size = len({x for words, _, _ in own.values() for x in words}) + 1

    def loss(i, k, w, at):
        words, pairs, n = own[i] if k == (i in targets) else ({}, {}, 0)
        count = lambda x: word[k, x] - words.get(x, 0)
        share = (count(w[at]) + 1) / (total[k] - n + size)
        if not at:
            return -math.log(share)
        both = (w[at - 1], w[at])
        return -math.log((pair[k, both] - pairs.get(both, 0) + 8 * share) / (count(w[at - 1]) + 8))

    return {i: (len(w), sum(loss(i, False, w, at) - loss(i, True, w, at) for at in range(len(w))) / max(len(w), 1))
            for i, t in texts.items() for w in [split(t)]}


def test_language_scores(spark, docs, rows):
    docs, targets = docs.filter("doc_id is not null").dropDuplicates(["doc_id"]), set(range(0, 40, 3))
    want = scores_by_hand({r[0]: r[1] for r in rows[:-2]}, targets)  # unique ids
    got = language_scores.target_scores(docs, spark.createDataFrame([(i,) for i in targets], "doc_id long")).collect()
    assert len(got) == len(want)
    for r in got:
        assert (r.n_words, r.score) == (want[r.doc_id][0], pytest.approx(want[r.doc_id][1], abs=1e-6))


def test_language_scores_count_every_word_of_a_large_vocabulary(spark):
    # Invented words, more than 2**16 of them, each in all eight documents; the
    # documents of the target have them in another order.
    names = [f"w{i}" for i in range(70_000)]
    texts, targets = {i: " ".join(names if i % 2 else names[::-1]) for i in range(8)}, {1, 3, 5, 7}
    want = scores_by_hand(texts, targets)
    got = language_scores.target_scores(spark.createDataFrame(list(texts.items()), "doc_id long, text string"),
                                        spark.createDataFrame([(i,) for i in targets], "doc_id long")).collect()
    assert {r.doc_id: r.score for r in got} == pytest.approx({i: s for i, (_, s) in want.items()}, abs=1e-6)
