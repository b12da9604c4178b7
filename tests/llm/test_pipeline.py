"""The corpus pipeline: a stopped run goes on, and every stage takes odd tables."""

from __future__ import annotations

import pytest

import corpus_pipeline
from cartwheel.llm.queries import read


def test_a_stopped_run_goes_on_after_the_last_complete_stage(spark, sf0001, tmp_path, monkeypatch):
    begun = []

    def watched(name, stage):
        def run(spark, docs, source):
            begun.append(name)
            if begun.count("near-duplicates") == 1 and name == "near-duplicates":
                raise KeyboardInterrupt
            return stage(spark, docs, source)

        return name, run

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(*s) for s in stages])
    folder = str(tmp_path / "corpus")
    with pytest.raises(KeyboardInterrupt):
        corpus_pipeline.run(spark, sf0001, folder)
    got = corpus_pipeline.run(spark, sf0001, folder)
    names = [name for name, _ in stages]
    assert begun == names[:3] + names[2:]
    assert 0 < got.count() < read(spark, sf0001, "documents").count()
    assert {tuple(r) for r in corpus_pipeline.run(spark, sf0001, folder).select("doc_id").collect()} == {tuple(r) for r in got.select("doc_id").collect()}
    assert len(begun) == len(stages) + 1


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES, ids=lambda s: s[0])
def test_each_stage_takes_odd_documents(spark, sf0001, stage):
    docs = read(spark, sf0001, "documents")
    good = docs.orderBy("doc_id").limit(5)
    odd = spark.createDataFrame([(None, None, None, None, None), (-1, None, None, None, None), (-2, "", "en", "web", 0), (-2, "", "en", "web", 0)], docs.schema)
    got = stage[1](spark, good.union(good).union(odd), sf0001)
    assert 0 <= got.count() <= 14
    if stage is not corpus_pipeline.STAGES[-1]:
        assert got.schema.names == docs.schema.names
    assert stage[1](spark, docs.limit(0), sf0001).count() == 0
