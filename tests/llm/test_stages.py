"""Tests that interrupted runs resume at the unfinished stage and never reuse an unrelated run's output."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from terrace.llm.stages import run_stages
from tests.llm.corpus import to_multiset, make_documents_df


def shout(spark, docs, data_dir):
    return docs.withColumn("text", F.upper("text"))


def drop_first(spark, docs, data_dir):
    return docs.filter("doc_id > 1")


def fail_while_writing(spark, docs, data_dir):
    return docs.filter(F.assert_true(F.col("doc_id") < 3, "made-up crash").isNull())


@pytest.fixture
def data_dir(spark, tmp_path):
    make_documents_df(spark, [(1, "a"), (2, "b"), (3, None)]).write.parquet(
        f"{tmp_path}/data/documents.parquet"
    )
    return f"{tmp_path}/data"


def test_resume_reruns_only_the_unfinished_stage(spark, data_dir, tmp_path):
    with pytest.raises(Exception, match="made-up crash"):
        dict(
            run_stages(
                spark,
                [("loud", shout), ("fewer", fail_while_writing)],
                data_dir,
                f"{tmp_path}/out",
            )
        )
    assert not (tmp_path / "out" / "fewer").exists()

    stages = [("loud", fail_while_writing), ("fewer", drop_first)]
    results = dict(run_stages(spark, stages, f"{data_dir}/", f"{tmp_path}/out"))
    assert to_multiset(results["fewer"].collect()) == to_multiset([(2, "B"), (3, None)])
    assert spark.read.parquet(f"{tmp_path}/out/loud").count() == 3


def test_rejects_output_directories_with_different_lineage(spark, data_dir, tmp_path):
    dict(run_stages(spark, [("loud", shout)], data_dir, str(tmp_path)))
    make_documents_df(spark, []).write.parquet(f"{tmp_path}/other/documents.parquet")
    for stages, source_dir in [
        ([("loud", shout)], f"{tmp_path}/other"),
        ([("fewer", drop_first), ("loud", shout)], data_dir),
        ([("other", shout)], data_dir),
    ]:
        with pytest.raises(FileExistsError):
            dict(run_stages(spark, stages, source_dir, str(tmp_path)))
