"""Helpers for building small synthetic corpora, with words generated from syllables."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "aa": ["ta", "ri", "mo", "ken", "su", "la", "pi", "no"],
    "bb": ["sch", "ung", "ei", "ö", "ver", "pf", "keit", "ach"],
    "cc": ["що", "ні", "ва", "ко", "ли", "ст", "ро", "є"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "x",
    "  two  spaces ",
    "Ünï cödé İ ǅ 漢字 🙂 ▁mark▁▁ed �",
    "nul\x00inside\x00",
    "<s> </s> <unk> <0x41>",
    "1234 !!! ...",
    "line\r\nbreaks;\r\n\r\n",
]


def generate_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def documents(
    spark: SparkSession,
    texts: Sequence,
    ids: Iterable | None = None,
    **string_columns: Sequence,
) -> DataFrame:
    """Build a three-partition DataFrame with ``doc_id``, ``text`` and any extra string columns."""
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        **{
            name: pa.array(values, pa.string())
            for name, values in string_columns.items()
        },
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def add_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add dummy columns with the given names, plus one named ``extra``."""
    return df.withColumns(dict.fromkeys([*column_names, "extra"], lit("unrelated")))


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))
