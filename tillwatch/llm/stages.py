"""Run checkpointed stages on a corpus, resuming interrupted runs after the last completed stage."""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillwatch.llm.inputs import read_corpus_table
from tillwatch.sources.journal import Journal
from tillwatch.sources.measuring import write_with_metrics
from tillwatch.sources.workspace import freeing_scratch

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


@dataclass(frozen=True)
class StageResult:
    """The Parquet output path and row count of a completed stage."""

    name: str
    path: str
    row_count: int

    def __str__(self) -> str:
        return f"{self.name}: {self.row_count} rows in {self.path}"


def run_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Stage]], data_dir: str, root: str
) -> list[StageResult]:
    """Run the named stages on the documents in ``data_dir``, writing each output under ``root``.

    A stage is recorded in the journal once its output is written, and is not rerun for that
    ``root``. Each attempt writes to a new directory, so partial output from an interrupted attempt
    is neither read nor deleted. New stages may be appended. Raises ``ValueError`` if ``root`` holds
    a run with a different ``data_dir`` or different stage names. Changes to the contents of
    ``data_dir`` or to a stage's logic are not detected.
    """
    journal = Journal(spark, f"{root}/_stages")
    checkpoint = journal.last() or {"data_dir": data_dir, "results": []}
    results = [StageResult(**result) for result in checkpoint["results"]]
    expected_names = [name for name, _ in stages[: len(results)]]
    if (
        checkpoint["data_dir"] != data_dir
        or [result.name for result in results] != expected_names
    ):
        raise ValueError(
            f"{root} holds a run over other documents or with other stages"
        )

    for name, stage in stages[len(results) :]:
        if results:
            docs = spark.read.parquet(results[-1].path)
        else:
            docs = read_corpus_table(spark, data_dir)
        with freeing_scratch():
            results.append(_write_stage(stage(spark, docs, data_dir), name, root))
        journal.append(
            data_dir=data_dir, results=[asdict(result) for result in results]
        )
    return results


def _write_stage(df: DataFrame, name: str, root: str) -> StageResult:
    path = f"{root}/{name}/attempt-{uuid4().hex[:12]}"
    metrics = write_with_metrics(df, lambda writer: writer.parquet(path))
    return StageResult(name, path, metrics["row_count"])
