"""Shared column names and helpers for corpus operators, including attaching results to the input rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ID = "doc_id"
TEXT = "text"


def text_or_empty() -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(TEXT), F.lit(""))


def select_docs_with_id(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the id, text and ``extra_cols`` from rows with a non-null id."""
    return docs.where(F.col(ID).isNotNull()).select(
        F.col(ID).cast("long").alias(ID), TEXT, *extra_cols
    )


def corpus_position(position_col: str) -> Column:
    """Encode document id and position as one numeric sort key. Unlike a struct, its minimum needs no sort."""
    return F.col(ID).cast("decimal(19,0)") * F.lit(2**31).cast(
        "decimal(10,0)"
    ) + F.col(position_col)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


class Annotated:
    """An input DataFrame with a temporary struct of annotations, from which the result columns are derived.

    Nesting the annotations in a struct prevents name collisions with the input columns.
    """

    def __init__(self, df: DataFrame, name: str):
        self._rows = df
        self._name = name

    @classmethod
    def computed(cls, docs: DataFrame, annotations: Column) -> "Annotated":
        """Attach annotations computed from each row's own columns."""
        name = unique_column_name(docs, "findings")
        return cls(docs.withColumn(name, annotations), name)

    @classmethod
    def joined(cls, docs: DataFrame, annotations: DataFrame) -> "Annotated":
        """Left join annotations that have at most one row per document. Unmatched rows get null annotations."""
        name = unique_column_name(docs, "findings")
        join_key = unique_column_name(docs, "found_for")
        struct_df = annotations.select(
            F.col(ID).alias(join_key),
            F.struct(*annotations.drop(ID).columns).alias(name),
        )
        return cls(
            docs.join(struct_df, F.col(ID) == F.col(join_key), "left").drop(join_key),
            name,
        )

    def __getitem__(self, field: str) -> Column:
        return F.col(self._name)[field]

    def with_columns(self, results: Mapping[str, Column]) -> DataFrame:
        """Return the input rows with the result columns added, replacing existing columns of the same name."""
        return self._rows.withColumns(dict(results)).drop(self._name)
