"""The whole pipeline over test tables with odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import table_dir


def test_stages_keep_the_columns_and_clean_documents(spark):
    folder = table_dir("odd")
    # Made-up columns whose names the stages might want for themselves.
    more = {name: F.lit(name) for name in ("toxic", "spans", "_spans", "_id", "_found", "size", "score")}
    docs = before = spark.read.parquet(f"{folder}/documents.parquet").withColumns(more)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.materialize(stage(spark, docs, folder), "stage")
        assert after.dtypes == before.dtypes
        assert 0.5 * docs.count() < after.count() <= docs.count()
        docs = after
    tokens = corpus_pipeline.encode(spark, docs, folder)
    assert tokens.count() == docs.count() and tokens.where("not round_trip").count() == 0
