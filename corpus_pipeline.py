"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage reads the previous stage's Parquet output. All stages except the last return the
``documents`` schema and drop any extra input columns. Empty input produces empty output.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from tillwatch.llm.inputs import (
    get_tiktoken_vocabulary_path,
    get_sentencepiece_model_path,
    read_corpus_table,
)
from tillwatch.llm.languages import identify_language, train_dictionaries
from tillwatch.llm.mixing import mix_sources
from tillwatch.llm.near_duplicates import drop_near_duplicates
from tillwatch.llm.pieces import encode
from tillwatch.llm.secret_scan import redact_secrets
from tillwatch.llm.stages import run_stages
from tillwatch.session import build_session, configure
from tillwatch.sources.workspace import ScratchTable

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that do not confidently match any labelled language.

    Documents whose text is null or contains no letters are dropped. If no row has a label, all
    rows are dropped. Unlabelled rows are classified like any other, and labels are not modified.
    """
    configure(spark)
    return (
        identify_language(docs, train_dictionaries(docs))
        .filter("NOT rejected")
        .select(COLUMNS)
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the first document in each group.

    Rows with no words or no ID are never treated as duplicates and are always retained.
    """
    configure(spark)
    return drop_near_duplicates(docs.select(COLUMNS))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars`` in the affected rows. No rows are dropped."""
    configure(spark)
    n_chars = when(col("n_redacted") > 0, length("text")).otherwise(col("n_chars"))
    return (
        redact_secrets(docs, get_tiktoken_vocabulary_path())
        .withColumn("n_chars", n_chars)
        .select(COLUMNS)
    )


def even_out_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the total word count.

    A document sampled twice produces two identical rows. Documents with no words are dropped, and
    a null source is treated as a separate source.
    """
    configure(spark)
    return mix_sources(docs).select(COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each document's text with SentencePiece token ``ids``. Null text yields no tokens."""
    configure(spark)
    n_tokens = size("ids").cast("long").alias("n_tokens")
    return encode(docs, get_sentencepiece_model_path()).select(
        "doc_id", "lang", "source", n_tokens, "ids"
    )


STAGES = [
    ("language_id", keep_clear_languages),
    ("near_dedup", keep_one_of_each),
    ("secret_scan", hide_secrets),
    ("source_mix", even_out_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, deleting intermediate output once consumed."""
    docs = read_corpus_table(spark, sf_dir)
    previous_table = None
    for _, stage in STAGES:
        stage_table = ScratchTable(stage(spark, docs, sf_dir))
        if previous_table:
            previous_table.discard()
        docs = stage_table.rows
        previous_table = stage_table
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Prepare a corpus and persist each stage's output. Reruns resume where the last run stopped."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--tables", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--root", required=True, help="folder for the results of the stages"
    )
    args = parser.parse_args(argv)
    for result in run_stages(
        build_session("corpus pipeline"), STAGES, args.tables, args.root
    ):
        print(result)


if __name__ == "__main__":
    main()
