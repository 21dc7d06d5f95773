import pytest

import corpus_pipeline
from fleetstream.llm import decontamination, simhash
from fleetstream.sources.tables import read_table


def test_stages_take_effect(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.01"
    docs = read_table(spark, folder, "documents")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, folder)
        assert out.columns[:len(columns)] == columns
        out.write.parquet(f"{scratch}/{name}")
        before, docs = docs, spark.read.parquet(f"{scratch}/{name}")
        if name == "near duplicates":
            groups = simhash.near_duplicates(before)
            assert docs.count() == groups.select("component_id").distinct().count() < before.count()
        elif name == "benchmark decontamination":
            leaks = decontamination.leaked_benchmark_items(spark, folder).select("doc_id")
            assert 0 < before.join(leaks, "doc_id", "left_semi").count() == before.count() - docs.count()
            assert docs.join(leaks, "doc_id", "left_semi").count() == 0
    assert docs.where("shard is null").count() == 0
    assert sorted(map(str, docs.select("doc_id", "shard").collect())) == sorted(
        map(str, corpus_pipeline.run(spark, folder).select("doc_id", "shard").collect()))


@pytest.mark.parametrize("stage", range(len(corpus_pipeline.STAGES)))
def test_odd_rows(spark, data_dir, odd_docs, no_docs, stage):
    name, function = corpus_pipeline.STAGES[stage]
    assert function(spark, odd_docs, f"{data_dir}/odd").count() > 0
    assert function(spark, no_docs, f"{data_dir}/odd").count() == 0
