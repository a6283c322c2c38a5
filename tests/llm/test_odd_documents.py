"""Long and odd texts, clashing columns and empty tables, for the document
operators and the pipeline. All texts are made up for the tests."""

import time

import pytest
import sentencepiece

import corpus_pipeline
from marketpulse.llm import decontamination, licences, passage_quality, sentencepiece_codec, substring_dedup, token_files
from marketpulse.llm.frames import documents

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_unknown_characters_without_a_blank_encode(spark):
    model = sentencepiece_codec.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = ["漢" * 100_000, "ab漢字cd" * 5_000, "漢", "a漢", " 漢 b"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    coded = sentencepiece_codec.decode(sentencepiece_codec.encode(docs, model), model).collect()
    assert {r.text: r.token_ids for r in coded} == {t: library.encode(t) for t in texts}
    assert all(r.decoded == r.text for r in coded)


def test_a_score_does_not_depend_on_other_documents(spark):
    good, bad = "Plain words make a sentence that reads well.", "$$ WIN win WIN ## click click click"
    model = passage_quality.fit([f"{good} {i}" for i in range(40)] + [f"{bad} {i}" for i in range(40)], [1] * 40 + [0] * 40)
    texts = [good, "click", "click", "click " * 70, None, "", "click", bad * 3000]
    alone = [passage_quality.score_documents(spark.createDataFrame([(t,)], "text string"), model).first().score for t in texts]
    docs = spark.createDataFrame([(i, t, 7.0) for i, t in enumerate(texts)], "i int, text string, score double").coalesce(1)
    together = passage_quality.score_documents(docs, model).orderBy("i").collect()
    assert [r.score for r in together] == pytest.approx(alone, abs=1e-6)


def test_many_licences_in_one_document(spark):
    bsd = dict(licences.TEXTS)["BSD-2-Clause"]
    rows = [(1, "\n".join([bsd] * 50)), (2, f"notes\n{bsd}\nand more".replace("source", "SOURCE"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    licences.licence_notices(docs.filter("doc_id = 2")).collect()
    start = time.time()
    found = sorted(map(tuple, licences.licence_notices(docs).collect()))
    assert time.time() - start < 10
    lines = bsd.count("\n") + 1
    assert [(r[0], r[1], r[2]) for r in found] == [(1, 1 + i * lines, "BSD-2-Clause") for i in range(50)] + [(2, 2, "BSD-2-Clause")]
    assert all(r[3] == 1 for r in found)


def test_columns_of_the_caller_keep_their_values(spark):
    shared = " ".join(f"w{i}" for i in range(40))
    rows = [(1, f"one {shared}", "mine", "yours"), (2, f"{shared} two", "mine", None), (3, "  as  it was ", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string, kept_text string")
    assert sorted(map(tuple, substring_dedup.without_repeats(docs).collect())) == [
        (1, "one", "mine", "yours"), (2, "two", "mine", None), (3, "  as  it was ", None, None)]
    renamed = docs.drop("n_words").withColumnRenamed("text", "n_words").select("n_words")
    assert sorted(r[0] for r in substring_dedup.without_repeats(renamed, text="n_words").collect()) == ["  as  it was ", "one", "two"]


def sentence(seed, n=60):
    return " ".join(f"{'abcdefghij'[(seed * 7 + i * i) % 10]}{(seed * 31 + i * 17) % 9973}" for i in range(n))


def test_each_stage_of_the_pipeline(spark, tmp_path):
    passage, item = sentence(99, 50), sentence(7, 30)
    rows = [(1, sentence(1), "en", "a", None), (2, sentence(1) + " end", "en", "a", 5), (3, "too short", "en", "b", 9),
            (4, f"{sentence(4)} {passage}", None, None, 1), (5, f"{passage} {sentence(5)}", "de", "c", 1),
            (6, f"{sentence(6)} {item}", "en", "c", 1), (7, None, None, None, None), (8, "same five words again now " * 20, "en", "d", 2)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, kept = documents(spark, str(tmp_path)), []
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path)).persist()
        assert docs.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r.doc_id: r.text for r in docs.collect()})
    assert [sorted(k) for k in kept] == [[1, 2, 4, 5, 6], [1, 4, 5, 6], [1, 4, 5, 6], [1, 4, 5], [1, 4, 5]]
    assert kept[2][4] == sentence(4) and kept[2][5] == sentence(5) and kept[2][1] == sentence(1)
    whole = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id: r.text for r in whole.collect()} == kept[-1] and all(r.token_ids for r in whole.collect())


def test_the_pipeline_on_empty_tables(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    for found in (decontamination.contaminated_documents, licences.licence_scan, token_files.token_index):
        assert found(spark, str(tmp_path)).count() == 0
