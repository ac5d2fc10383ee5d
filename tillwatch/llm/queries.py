"""Queries that run the corpus operators on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from tillwatch.llm.inputs import (
    get_tiktoken_vocabulary_path,
    get_sentencepiece_model_path,
    read_corpus_table,
)
from tillwatch.llm.language_model import train_model, score_texts
from tillwatch.llm.languages import identify_language, train_dictionaries
from tillwatch.llm.mixing import mix_sources
from tillwatch.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from tillwatch.llm.neighbours import build_index, search
from tillwatch.llm.pieces import decode, encode
from tillwatch.llm.repeats import remove_repeats
from tillwatch.llm.secret_scan import PATTERNS, find_secrets
from tillwatch.llm.sharding import ShardTable, make_shard_names, write_shards
from tillwatch.sources.workspace import new_folder


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each text with SentencePiece, and return digests of both results."""
    model_path = get_sentencepiece_model_path()
    decoded = decode(encode(read_corpus_table(spark, data_dir), model_path), model_path)
    return decoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the 10 nearest neighbours for each id divisible by 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return search(build_index(vectors), vectors.filter(col("vec_id") % 100 == 0))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with at least 80% Jaccard similarity on four-word shingles."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir), SimilarityConfig(shingle_words=4)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 100-byte windows and return removal statistics for each text."""
    return remove_repeats(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        _n_bytes().alias("n_bytes"),
        (_n_bytes() - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secret spans in each text, with counts by kind and a digest of the pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    docs = read_corpus_table(spark, data_dir)
    return find_secrets(
        docs, get_tiktoken_vocabulary_path(), whole_matches=True
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        size(filter_by_kind("random")).cast("long").alias("n_random"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to the same token count with rebalanced sources, one row per sample."""
    mixed = mix_sources(read_corpus_table(spark, data_dir))
    return mixed.select("doc_id", "source", "n_tokens", "weight", "epoch", "progress")


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text with a language model trained on 80% of the documents."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = _is_in_fold(1, folds=5)
    model = train_model(docs.filter(~is_held_out))
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.totals.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's language with dictionaries trained on 75% of the documents."""
    docs = read_corpus_table(spark, data_dir).withColumn(
        "held_out", _is_in_fold(2, folds=4)
    )
    predictions = identify_language(
        docs, train_dictionaries(docs.filter(~col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 64 shards and list the contents of the shard files."""
    shard_table = ShardTable(make_shard_names(64))
    output_dir = new_folder(spark, "shards")
    sharded_docs = write_shards(
        read_corpus_table(spark, data_dir), shard_table, output_dir
    )
    return sharded_docs.select("doc_id", "slot", "shard", _n_bytes().alias("n_bytes"))


def _is_in_fold(fold: int, folds: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` modulo ``folds`` is ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _n_bytes() -> Column:
    return coalesce(octet_length("text"), lit(0)).cast("long")
