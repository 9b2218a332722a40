"""Helpers for building and reading small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrate.operators.small_data import create_local_dataframe
from tests.support.compare import collect_records

SCHEMA = "doc_id long, text string, lang string, source string"

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "findings",
    "Found_For",
    "salt",
    "start",
    "words",
    "line",
    "host",
    "block",
    "digest",
    "odd.name",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\n\n\n",
    "one",
    "\x00\x1f  ",
    "İ ÀB́ ß 😀 中文\r\nZ",
    "12 34 !!",
]


def prose(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> str:
    """Generate reproducible random words. Different seeds produce different texts."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def edited(text: str, seed: int, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def create_corpus(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition DataFrame from rows of id, text, and optional language and source."""
    return create_local_dataframe(
        spark, [(*row, None, None)[:4] for row in rows], SCHEMA
    ).repartition(3)


def with_conflicting_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    return docs.withColumns(
        {name: F.lit("mine") for name in (*CONFLICTING_COLUMN_NAMES, *extra_columns)}
    )


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row["doc_id"]: row for row in collect_records(df)}


def read_table_records(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_texts_by_id(data_dir: str) -> dict[int, str | None]:
    return {row["doc_id"]: row["text"] for row in read_table_records(data_dir)}
