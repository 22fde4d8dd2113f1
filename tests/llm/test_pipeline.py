import corpus_pipeline
from tests.llm.conftest import prose


def test_stages_keep_columns_and_take_effect(spark, table, odd_rows, small_dir):
    near = prose(80, 1500).split()
    rows = [*odd_rows, (90, " ".join(near)), (91, " ".join([*near[:-1], "other"])), (92, "so ### " * 100)]
    docs = table(rows)
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, small_dir)
        assert out.schema.names == docs.schema.names
        docs = out
        left[name] = {r.doc_id for r in docs.collect()}
    assert 92 not in left["quality rules"] and left["line dedup"] == left["quality rules"]
    assert {90, 91} <= left["line dedup"] and left["near-duplicates"] & {90, 91} == {90}
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert {r.doc_id for r in packed.collect()} == left["benchmark decontamination"]


def test_empty_table_and_whole_run(spark, table, small_dir):
    docs = table([])
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small_dir)
    assert docs.count() == 0
    assert corpus_pipeline.run(spark, small_dir).count() > 0
