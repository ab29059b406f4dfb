import random

import corpus_pipeline
from tests.llm.tables import DOCUMENTS, documents, sentence


def test_stages_drop_what_they_should(spark, tmp_path):
    rng = random.Random(9)
    clean = [sentence(rng, 60) for _ in range(12)]
    item = sentence(rng, 30)
    texts = clean + [clean[0] + " end", None, "12 34", clean[1][:99] + " " + item]
    docs = documents(spark, texts, sources=["a"] * len(texts), langs=["xx"] * len(texts), extra=False)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    left = [14, 13, 12, 12, 12]
    for (_, stage), n in zip(corpus_pipeline.STAGES, left, strict=True):
        out = stage(spark, docs, str(tmp_path))
        assert out.count() == n
        if stage is not corpus_pipeline.STAGES[-1][1]:
            assert out.schema.simpleString() == docs.schema.simpleString()
            docs = out
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 12
    spark.createDataFrame([], DOCUMENTS).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "none" / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0


def test_texts_stay_if_no_language_is_given(spark, tmp_path):
    docs = documents(spark, ["one two", None, "12 34", "\u4e2d\u6587", ""], extra=False)
    assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, docs, str(tmp_path)).collect()) == [0, 3]
