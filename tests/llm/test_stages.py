"""Tests that an interrupted pipeline resumes without rerunning completed stages."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import raise_error, upper

import corpus_pipeline
from tests.llm.corpora import collect_sorted_by_id, documents
from tillwatch.llm.stages import run_stages
from tillwatch.sources.workspace import materialize


def with_text(spark, docs, data_dir):
    return docs.filter("text != ''")


def in_capitals(spark, docs, data_dir):
    return docs.withColumn("text", upper("text"))


def failing(spark, docs, data_dir):
    return docs.withColumn("text", raise_error("stopped while writing").cast("string"))


STAGES = [("first", with_text), ("second", in_capitals)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents(spark, ["one", None, "", "two"]).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    return str(corpus_dir)


def test_failed_run_resumes_after_last_completed_stage(spark, tables, tmp_path):
    root = str(tmp_path)
    with pytest.raises(Exception, match="stopped while writing"):
        run_stages(spark, [("first", with_text), ("second", failing)], tables, root)

    results = run_stages(
        spark, [("first", failing), ("second", in_capitals)], tables, root
    )

    assert [(result.name, result.row_count) for result in results] == [
        ("first", 2),
        ("second", 2),
    ]
    assert collect_sorted_by_id(spark.read.parquet(results[-1].path)) == [
        (0, "ONE"),
        (3, "TWO"),
    ]
    assert (
        run_stages(spark, [("first", failing), ("second", failing)], tables, root)
        == results
    )


def test_rejects_output_directory_from_different_run(spark, tables, tmp_path):
    run_stages(spark, STAGES[:1], tables, str(tmp_path))
    for stages, data_dir in [
        (STAGES[::-1], tables),
        ([], tables),
        (STAGES, f"{tables}/other"),
    ]:
        with pytest.raises(ValueError, match="holds a run"):
            run_stages(spark, stages, data_dir, str(tmp_path))


def test_allows_empty_stage_output_and_cleans_up_scratch_files(spark, tables, tmp_path):
    scratch_files = []

    def drop_all_rows(spark, docs, data_dir):
        materialized_df = materialize(docs)
        scratch_files.extend(
            Path(urlparse(uri).path) for uri in materialized_df.inputFiles()
        )
        return materialized_df.filter("doc_id < 0")

    *_, last_result = run_stages(
        spark, [("none", drop_all_rows), STAGES[1]], tables, str(tmp_path)
    )

    assert (spark.read.parquet(last_result.path).columns, last_result.row_count) == (
        ["doc_id", "text"],
        0,
    )
    assert scratch_files and not any(path.exists() for path in scratch_files)


def test_cli_reports_each_stage(spark, tables, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(corpus_pipeline, "STAGES", STAGES)
    corpus_pipeline.main(["--tables", tables, "--root", str(tmp_path)])
    counts, paths = zip(
        *(line.split(" in ") for line in capsys.readouterr().out.splitlines())
    )
    assert counts == ("first: 2 rows", "second: 2 rows")
    assert collect_sorted_by_id(spark.read.parquet(paths[-1])) == [
        (0, "ONE"),
        (3, "TWO"),
    ]
