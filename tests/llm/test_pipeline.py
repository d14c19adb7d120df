"""The pipeline's stages on a small corpus made up for the test."""

import corpus_pipeline
from tests.llm.rows import ODD, documents, sentence


def test_stages_keep_columns_and_clean_documents(spark, tmp_path):
    passage, item = sentence(70, 55), sentence(71, 30)
    rows = ODD + [(20, f"{sentence(30, 80)}\n{passage}"), (21, f"{sentence(31, 80)}\n{passage}"), (22, f"{sentence(32, 40)} {item}")]
    docs = documents(spark, rows)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    now = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        now = stage(spark, now, str(tmp_path))
        assert now.columns == docs.columns, name
    left = {r.doc_id: r.text for r in now.collect()}
    assert left[20] == rows[-3][1] and left[21] == sentence(31, 80)
    assert 22 not in left and 10 not in left and 6 in left
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(left)
