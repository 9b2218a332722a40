"""Connected components of a document graph, computed by hooking and pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrate.llm.corpus import ID
from centrate.llm.groups import SALT, explode_salts, salt_mask, compute_salt
from centrate.llm.staging import Stage

COMPONENT = "component_id"
EDGE_SCHEMA = f"{ID} long, parent long"


def connected_components(edges: DataFrame, stage: Stage) -> DataFrame:
    """Return ``(doc_id, component_id)`` for each connected document except its component's root (the minimum id).

    An edge is ``(doc_id, parent)`` with the smaller id as parent. Each iteration halves the depth of all trees and
    never adds edges, so even long chains converge quickly. Joins are salted to handle skew from high-degree nodes.
    """
    edges = stage(edges.where(F.col("parent") < F.col(ID)))
    while not _get_parent_ranges(edges).where("least < greatest").isEmpty():
        edges = stage(_compress_paths(edges))
    return edges.groupBy(ID).agg(F.min("parent").alias(COMPONENT))


def _get_parent_ranges(edges: DataFrame) -> DataFrame:
    """Return each node's min and max parent, counting a parent as its own parent. They are equal in a star graph."""

    def build_endpoint(node_col: str, neighbor_col: str):
        return F.struct(
            F.col(node_col).alias("node"),
            "parent",
            compute_salt(neighbor_col).alias(SALT),
        )

    endpoints = edges.select(
        F.inline(F.array(build_endpoint(ID, "parent"), build_endpoint("parent", ID)))
    )
    return endpoints.groupBy("node").agg(
        F.min("parent").alias("least"), F.max("parent").alias("greatest"), salt_mask()
    )


def _compress_paths(edges: DataFrame) -> DataFrame:
    """Point each min-parent edge at the grandparent, and move both endpoints of other edges to their min parents."""
    parents = explode_salts(_get_parent_ranges(edges))
    for node_col, neighbor_col in ((ID, "parent"), ("parent", ID)):
        min_parents = parents.select(
            F.col("node").alias(node_col),
            SALT,
            F.col("least").alias(f"above_{node_col}"),
        )
        edges = (
            edges.withColumn(SALT, compute_salt(neighbor_col))
            .join(min_parents, [node_col, SALT])
            .drop(SALT)
        )
    parent_cols = F.col(f"above_{ID}"), F.col("above_parent")
    child = F.when(F.col("parent") == parent_cols[0], F.col(ID)).otherwise(
        F.greatest(*parent_cols)
    )
    return edges.select(child.alias(ID), F.least(*parent_cols).alias("parent")).where(
        F.col("parent") < F.col(ID)
    )
