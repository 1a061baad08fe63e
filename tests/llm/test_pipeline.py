import importlib.util
from pathlib import Path

import pytest
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def pipeline():
    spec = importlib.util.spec_from_file_location("corpus_pipeline", Path(__file__).parents[2] / "corpus_pipeline.py")
    module = importlib.util.module_from_spec(spec)
    spec.loader.exec_module(module)
    return module


def test_stages_decide_on_their_input(spark, root, pipeline):
    docs = spark.read.parquet(f"{root}/documents.parquet").limit(300)
    odd = docs.limit(1).select(*[F.lit(None).cast(t).alias(c) for c, t in docs.dtypes])
    docs = docs.unionByName(docs.limit(3)).unionByName(odd).withColumn("fingerprint", F.lit("clash"))
    for name, stage in pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root)
        assert kept.columns == docs.columns, name
        assert 0 < kept.count() <= docs.count(), name
        assert stage(spark, docs.limit(0), root).count() == 0, name


def test_run_packs_what_the_stages_keep(spark, root, pipeline):
    packed = pipeline.run(spark, root)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.max("n")).first()[0] <= 2048
    assert 0 < packed.select("doc_id").distinct().count() < spark.read.parquet(f"{root}/documents.parquet").count()
