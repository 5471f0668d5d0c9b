"""Every stage of the corpus pipeline keeps the documents it should, odd rows included.  All texts are made up."""

import random

import pytest

import corpus_pipeline
from duebook.llm import jobs

WORDS = "river stone window garden letter morning quiet music paper bridge winter apple silver market story table".split()
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, pieces string, copy string, row string, leaks string, words string, document string"


def prose(seed: int, n: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "like", "ful"]) for _ in range(n))


def frame(spark, rows):
    return spark.createDataFrame([(k, text, "en", source, None if text is None else len(text), *"abcdef") for k, text, source in rows], SCHEMA)


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    item = prose(900, 30)
    rows = [(k, prose(k), "ab"[k % 2]) for k in range(30)]
    rows += [(None, prose(100), "a"), (None, prose(101), None), (5, prose(102), "a"), (5, prose(103), "b")]
    rows += [(200, prose(1), "b"), (None, prose(2), "a"), (3, prose(3), "b")]  # copies
    rows += [(300, f"{prose(104)} {item} {prose(105)}", "a"), (301, None, "a"), (302, "", "b")]
    frame(spark, rows).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def texts(df):
    return sorted((r.text or "" for r in df.collect()))


def test_each_stage_keeps_what_it_should(spark, source):
    docs = jobs.table(spark, source, "documents")
    good = corpus_pipeline.keep_good_documents(spark, docs, source)
    assert good.columns == docs.columns
    assert set(texts(docs)) - set(texts(good)) == {""}

    single = corpus_pipeline.keep_one_of_each_class(spark, good, source)
    assert single.columns == docs.columns
    assert texts(single) == sorted(set(texts(good)))
    kept = {r.text: r.doc_id for r in single.collect()}
    assert (kept[prose(1)], kept[prose(2)], kept[prose(100)]) == (1, 2, None)

    clean = corpus_pipeline.drop_benchmark_leaks(spark, single, source)
    assert clean.columns == docs.columns
    assert set(texts(single)) - set(texts(clean)) == {next(t for t in texts(single) if prose(104) in t)}

    mixed = corpus_pipeline.mix_sources(spark, clean, source)
    assert mixed.columns == docs.columns
    used = sum(len(t.split()) for t in texts(mixed))
    taken = jobs.source_mix.mix_sources(clean).groupBy().sum("taken").first()[0]
    assert used == taken
    assert {r.text for r in mixed.collect() if r.doc_id is None} & {prose(100), prose(101)}


def test_no_documents(spark, source):
    docs = jobs.table(spark, source, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, source).count() == 0
