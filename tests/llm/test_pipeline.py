"""The corpus pipeline keeps columns and clean documents, and its result holds every token once."""

import pyarrow as pa
import pytest

import corpus_pipeline
from wattlake.llm.queries import near_copies


def test_stages(spark, small_dir, scratch_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns = docs.dtypes
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        before = docs
        stage(spark, docs, small_dir).write.parquet(f"{scratch_dir}/stage-{k}")
        docs = spark.read.parquet(f"{scratch_dir}/stage-{k}")
        assert docs.dtypes == columns
        assert 0.7 * before.count() < docs.count() <= before.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_near_copies_of_a_folder(spark, small_dir):
    groups = near_copies(spark, small_dir)
    assert groups.where("kept").count() == groups.select("component_id").distinct().count()


def languages_kept(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    return {r["doc_id"] for r in corpus_pipeline.identify_languages(spark, docs, "").collect()}


def test_unlabelled_documents_with_letters_stay(spark):
    assert languages_kept(spark, [(1, "The house", None), (2, "1234 !", None), (3, None, None), (4, "中文", None)]) == {1, 4}


def test_documents_without_a_clear_language_go(spark):
    # Made-up texts; the last one has nothing in common with any of the three languages.
    rows = [(1, "the house and the garden", "en"), (2, "la maison et le jardin", "fr"), (3, "das haus und der garten", "de"), (4, "ø", None)]
    assert languages_kept(spark, rows) == {1, 2, 3}


def odd_documents(spark, rows):
    """Documents with columns whose names the stages use themselves."""
    schema = "doc_id long, text string, lang string, source string, n_chars long, kept string, parts int, node long, component long"
    return spark.createDataFrame([(*r, len(r[1] or ""), "x", 1, 2, 3) for r in rows], schema)


def test_each_stage_takes_odd_documents(spark, small_dir):
    # Made-up texts: null, empty, repeated, very long, and clean ones that must stay.
    clean = [(i, " ".join(f"word{(i * 7919 + k * k) % 9973}x{k}" for k in range(80)), "en", None) for i in range(5)]
    rows = [*clean, (10, None, None, None), (11, "", "en", "s"), (12, clean[0][1], "en", "s"), (13, "long text here " * 60_000, None, None)]
    for docs in (odd_documents(spark, rows), odd_documents(spark, [])):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            found = stage(spark, docs, small_dir)
            assert found.dtypes == docs.dtypes
            ids = {r["doc_id"] for r in found.collect()}
            assert ids >= ({r[0] for r in clean} if docs.count() else set())
        corpus_pipeline.STAGES[-1][1](spark, docs, small_dir).collect()


@pytest.mark.parametrize("allowed", [None, "0", "300"])
def test_python_processes_get_few_documents_at_once(spark, monkeypatch, small_dir, allowed):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(batch)])], names=["n"])

    key = corpus_pipeline.BATCH_KEY
    before, most = spark.conf.get(key), int(allowed or 0) or corpus_pipeline.DOCUMENTS_AT_ONCE
    many = spark.range(2 * most + 1, numPartitions=1)
    monkeypatch.setattr(corpus_pipeline, "near_copy_groups", lambda docs: many.selectExpr("id AS doc_id", "true AS kept"))
    monkeypatch.setattr(corpus_pipeline, "STAGES", [
        ("near copies", corpus_pipeline.drop_near_copies),
        ("sizes", lambda spark, docs, sf_dir: many.mapInArrow(sizes, "n long")),
    ])
    try:
        if allowed:
            spark.conf.set(key, allowed)
        set_by_caller = spark.conf.get(key)
        assert sorted(r["n"] for r in corpus_pipeline.run(spark, small_dir).collect()) == [1, most, most]
        assert spark.conf.get(key) == set_by_caller
    finally:
        spark.conf.set(key, before)
