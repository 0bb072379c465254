from __future__ import annotations

import corpus_pipeline
from texts import documents, odd_documents, saved


def test_stages_take_effect(spark, tmp_path):
    # An invented address stands for personal data.
    rows = odd_documents() + [(5000 + i, f"write to bob{i}@mail.example.com about thing {i} of {i * i} please", "en", "web", 1)
                              for i in range(60)]
    docs = documents(spark, rows)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, str(tmp_path))
        assert after.columns == docs.columns, name
        after.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
    assert docs.where("text LIKE '%example.com%'").count() == 0
    assert docs.where("text LIKE '%[EMAIL]%'").count() > 0
    result = corpus_pipeline.run(spark, saved(documents(spark, rows), tmp_path))
    assert result.count() > 0 and result.where("n_tokens = 0").count() == 0


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, saved(documents(spark, []), tmp_path)).count() == 0
