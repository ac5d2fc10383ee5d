"""Input tables and tokenizer paths for the built-in queries."""

import os

from pyspark.sql import DataFrame, SparkSession

from tillwatch.session import configure


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def get_sentencepiece_model_path(tokenizer_dir: str | None = None) -> str:
    """Return the SentencePiece model path in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"
    )


def get_tiktoken_vocabulary_path(tokenizer_dir: str | None = None) -> str:
    """Return the tiktoken BPE ranks path in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"
    )
