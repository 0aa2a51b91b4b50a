"""The corpus pipeline over the small tables, stage by stage."""

from __future__ import annotations

import os

import corpus_pipeline
from encore.llm.texts import saved


def test_stages_keep_columns_and_rows(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        after = saved(stage(spark, docs, folder), "stage")
        assert 0 < after.count() <= docs.count(), name
        if name != corpus_pipeline.STAGES[-1][0]:
            assert after.dtypes == docs.dtypes, name
            docs = after
    assert after.count() == docs.count()
