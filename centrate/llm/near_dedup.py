"""Near-duplicate detection: LSH candidates are filtered by b-bit signatures and verified on full shingle sets.

Candidate pairs are never materialised as rows. They are compared within *tiles* of bounded size, each of which emits
only a spanning forest of its verified matches.

1. Documents with identical shingle sets are linked directly and reduced to one representative.
2. Each candidate is assigned to a *candidate group*, keyed by the smallest id it shares a band with. Matching within
   these groups takes linear work and resolves almost every duplicate cluster, regardless of size.
3. An LSH bucket is unresolved if it spans multiple components and multiple candidate groups. Members outside its main
   component (*outsiders*) are checked against all of its members, so no candidate pair is missed.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centrate.llm.arrays import run_starts, split_batches
from centrate.llm.components import COMPONENT, EDGE_SCHEMA, connected_components
from centrate.llm.corpus import ID, TEXT, Annotated, select_docs_with_id, text_or_empty
from centrate.llm.groups import (
    SALT,
    SALT_MASK,
    explode_salts,
    salt_mask,
    compute_salt,
    with_group_aggregates,
)
from centrate.llm.minhash import MinHash, shingle_set_digest
from centrate.llm.staging import keep, staging

_SKETCH_SCHEMA = (
    f"{ID} long, n_shingles long, digest binary, bands array<long>, signature binary"
)
_BUCKET_TILE_KEYS = ("bucket", "band", "row_tile", "column_tile")

# Fixed per-document overhead added to the shingle count when sizing tiles. This bounds the documents per tile.
_MEMBER_WEIGHT = 1024


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_shingles: int = 1 << 20
) -> DataFrame:
    """Cluster documents into connected components of near duplicates, as defined by ``minhash``.

    Words are split on ASCII whitespace and compared after ASCII lowercasing. ``tile_shingles`` is the approximate
    number of shingles a task compares at once; it does not affect the result.

    Returns every row, adding or overwriting ``n_shingles``, ``component_id`` (the smallest id in the cluster) and
    ``kept`` (whether the row has that id).

    Null or empty texts have no shingles and match nothing. Rows with a null id are kept, with null in the other two
    columns. Rows sharing an id are treated as one document, with the matches of all their texts and the largest
    shingle count. Texts are never truncated. Empty input returns an empty DataFrame.
    """
    texts = select_docs_with_id(docs).select(
        ID, text_or_empty().cast("binary").alias(TEXT)
    )
    with staging(docs.sparkSession, "near-duplicates") as stage:
        sketches = stage(
            texts.mapInArrow(
                lambda batches: _compute_sketches(batches, minhash), _SKETCH_SCHEMA
            )
        )
        with_parents = stage(_with_exact_duplicate_parent(sketches))
        distinct = with_parents.where(F.col(ID) == F.col("parent")).drop("parent")
        members = stage(_bucket_members(distinct))
        candidates = stage(
            _assign_candidate_groups(members, tile_shingles)
            .join(distinct, ID)
            .join(texts, ID)
        )
        edges = with_parents.select(ID, "parent").union(
            _find_edges_in_candidate_groups(candidates, minhash)
        )
        components = connected_components(edges, stage)
        extra_edges = stage(
            _find_edges_in_unresolved_buckets(
                members, candidates, components, minhash, tile_shingles
            )
        )
        if not extra_edges.isEmpty():
            components = connected_components(extra_edges.union(components), stage)
        sizes = sketches.select(ID, "n_shingles", F.col(ID).alias(COMPONENT))
        merged = sizes.unionByName(components, allowMissingColumns=True).groupBy(ID)
        groups = keep(
            merged.agg(
                F.max("n_shingles").alias("n_shingles"),
                F.min(COMPONENT).alias(COMPONENT),
            ),
            "groups",
        )
    annotated = Annotated.joined(docs, groups)
    is_kept = annotated[COMPONENT].eqNullSafe(F.col(ID))
    return annotated.with_columns(
        {
            "n_shingles": annotated["n_shingles"],
            COMPONENT: annotated[COMPONENT],
            "kept": is_kept,
        }
    )


def _compute_sketches(
    batches: Iterable[pa.RecordBatch], minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, 4 << 20):
        shingle_sets = [minhash.shingles(text) for text in batch[TEXT].to_pylist()]
        minima = np.stack([minhash.minima(shingles) for shingles in shingle_sets])
        bands = minhash.band_keys(minima)
        yield pa.record_batch(
            {
                ID: batch[ID],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [shingle_set_digest(shingles) for shingles in shingle_sets],
                "bands": pa.ListArray.from_arrays(
                    np.arange(len(shingle_sets) + 1) * bands.shape[1], bands.ravel()
                ),
                "signature": [
                    signature.tobytes() for signature in minhash.signatures(minima)
                ],
            }
        )


def _with_exact_duplicate_parent(sketches: DataFrame) -> DataFrame:
    return with_group_aggregates(
        sketches.where("n_shingles > 0"), ["digest"], [F.min(ID).alias("parent")], ID
    )


def _bucket_members(distinct_sketches: DataFrame) -> DataFrame:
    """Return one row per document and shared LSH bucket, with the bucket's smallest id as ``leader``."""
    weight = (F.col("n_shingles") + _MEMBER_WEIGHT).alias("weight")
    bands = distinct_sketches.select(
        ID, weight, F.posexplode("bands").alias("band", "bucket")
    )
    aggregates = [F.min(ID).alias("leader"), F.count("*").alias("n_members")]
    return with_group_aggregates(
        bands, ["bucket"], aggregates, ID, F.col("n_members") > 1
    ).drop("n_members")


def _assign_candidate_groups(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Return each candidate's group key (``leader``) and the number of tiles its group needs."""
    assignments = members.groupBy(ID).agg(
        F.min("leader").alias("leader"), F.max("weight").alias("weight")
    )
    n_tiles = F.ceil(F.sum("weight") / tile_shingles).alias("n_tiles")
    return with_group_aggregates(assignments, ["leader"], [n_tiles], ID).drop("weight")


def _assign_tile(n_tiles_col: str, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64(ID, F.lit(seed)), F.col(n_tiles_col))


def _find_edges_in_candidate_groups(
    candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Find verified edges within each group. Members of large groups are hashed to two tiles to connect the tiles."""
    tiles = F.array_distinct(
        F.array(_assign_tile("n_tiles", 0), _assign_tile("n_tiles", 1))
    )
    grouped = candidates.withColumn("tile", F.explode(tiles)).groupBy("leader", "tile")
    return grouped.applyInArrow(
        lambda rows: _Tile(rows, minhash).confirmed_links(), EDGE_SCHEMA
    )


def _find_edges_in_unresolved_buckets(
    members: DataFrame,
    candidates: DataFrame,
    components: DataFrame,
    minhash: MinHash,
    tile_shingles: int,
) -> DataFrame:
    """Find the remaining edges, filtering on signatures first and joining texts only for members of likely matches."""
    group_key = F.when(F.col("n_tiles") == 1, F.xxhash64("leader")).otherwise(
        F.xxhash64("leader", ID)
    )
    assignments = candidates.select(ID, group_key.alias("circle")).join(
        components, ID, "left"
    )
    members = members.join(assignments, ID).withColumns(
        {COMPONENT: F.coalesce(COMPONENT, ID), SALT: compute_salt(ID)}
    )

    def tiles_along(axis: str, fixed_axis: str, is_outsider: bool) -> Column:
        def build_tile_struct(index: Column) -> Column:
            coords = {axis: index, fixed_axis: _assign_tile(f"n_{fixed_axis}s")}
            return F.struct(
                coords["row"].alias("row_tile"),
                coords["column"].alias("column_tile"),
                F.lit(is_outsider),
            )

        return F.transform(
            F.sequence(F.lit(0), F.col(f"n_{axis}s") - 1), build_tile_struct
        )

    member_tiles = tiles_along("row", "column", False)
    outsider_tiles = tiles_along("column", "row", True)
    tiles = F.when(F.col(COMPONENT) == F.col("main"), member_tiles).otherwise(
        F.concat(member_tiles, outsider_tiles)
    )
    tiled = members.join(
        explode_salts(_find_unresolved_buckets(members, tile_shingles)),
        ["bucket", SALT],
    ).select(
        "bucket",
        "band",
        F.inline(tiles).alias("row_tile", "column_tile", "is_outsider"),
        ID,
        COMPONENT,
        "circle",
    )
    with_signatures = tiled.join(
        candidates.select(ID, "digest", "bands", "signature"), ID
    )
    prefiltered = with_signatures.groupBy(*_BUCKET_TILE_KEYS).applyInArrow(
        lambda rows: _BucketTile(rows, minhash).promising_members(),
        with_signatures.schema,
    )
    with_texts = prefiltered.join(
        candidates.select(ID, "digest", TEXT), [ID, "digest"]
    ).groupBy(*_BUCKET_TILE_KEYS)
    return with_texts.applyInArrow(
        lambda rows: _BucketTile(rows, minhash).confirmed_links(), EDGE_SCHEMA
    )


def _find_unresolved_buckets(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Return each unresolved bucket's main component and tile grid (rows for outsiders, columns for all members)."""
    component_stats = members.groupBy("bucket", COMPONENT).agg(
        F.sum("weight").alias("weight"),
        F.min("circle").alias("low"),
        F.max("circle").alias("high"),
        salt_mask(),
    )
    buckets = component_stats.groupBy("bucket").agg(
        F.max_by(COMPONENT, F.struct("weight", COMPONENT)).alias("main"),
        F.ceil((F.sum("weight") - F.max("weight")) / tile_shingles).alias("n_rows"),
        F.ceil(F.sum("weight") / tile_shingles).alias("n_columns"),
        (F.min("low") < F.max("high")).alias("spans_circles"),
        F.bit_or(SALT_MASK).alias(SALT_MASK),
    )
    return buckets.where("n_rows > 0 AND spans_circles")


class _Tile:
    """A tile of a candidate group, in which any two members that share a band form a candidate pair."""

    def __init__(self, rows: pa.Table, minhash: MinHash):
        self.rows = rows.sort_by(ID).combine_chunks()
        self.minhash = minhash
        self.ids = self.components = self.rows[ID].to_numpy()
        self.bands = (
            self.rows["bands"].chunk(0).flatten().to_numpy().reshape(len(rows), -1)
        )
        signatures = np.frombuffer(
            b"".join(self.rows["signature"].to_pylist()), np.uint64
        )
        self.signatures = signatures.reshape(len(rows), minhash.bits, -1)

    def candidates_of(self, index: int) -> np.ndarray:
        return (
            index
            + 1
            + np.flatnonzero((self.bands[index + 1 :] == self.bands[index]).any(axis=1))
        )

    def promising_partners(self, index: int, components: np.ndarray) -> np.ndarray:
        """Return a member's candidates in other components that pass the signature filter, highest estimate first."""
        candidates = self.candidates_of(index)
        candidates = candidates[components[candidates] != components[index]]
        if not len(candidates):
            return candidates
        estimates = self.minhash.estimates(
            self.signatures[index], self.signatures[candidates]
        )
        return candidates[
            np.argsort(-estimates)[
                : np.count_nonzero(estimates >= self.minhash.min_estimate)
            ]
        ]

    def confirmed_links(self) -> pa.Table:
        """Merge verified matches and return an edge from each merged component to its root. Skips connected pairs."""
        components = self.components.copy()
        shingle_sets = self._full_sets()
        for i in range(len(components)):
            for j in self.promising_partners(i, components):
                if components[j] != components[i] and self.minhash.confirms(
                    shingle_sets[i], shingle_sets[j]
                ):
                    min_id, max_id = sorted(components[[i, j]])
                    components[components == max_id] = min_id
        order = np.argsort(self.components)
        relabelled = order[run_starts(self.components[order])]
        relabelled = relabelled[components[relabelled] != self.components[relabelled]]
        return pa.table(
            {ID: self.components[relabelled], "parent": components[relabelled]}
        )

    def _full_sets(self) -> list[np.ndarray]:
        """Look up each row's shingle set by digest, since rows sharing an id are joined to each other's texts."""
        shingle_sets = map(self.minhash.shingles, set(self.rows[TEXT].to_pylist()))
        by_digest = {
            shingle_set_digest(shingles): shingles for shingles in shingle_sets
        }
        return [by_digest[digest] for digest in self.rows["digest"].to_pylist()]


class _BucketTile(_Tile):
    """A tile pairing outsiders with members of an unresolved bucket. Pairs are compared in their first shared band."""

    def __init__(self, rows: pa.Table, minhash: MinHash):
        super().__init__(rows, minhash)
        self.components, self.circles, self.is_outsider = (
            self.rows[name].to_numpy() for name in (COMPONENT, "circle", "is_outsider")
        )
        self.earlier_bands = self.bands[:, : rows["band"][0].as_py()]

    def candidates_of(self, index: int) -> np.ndarray:
        if not self.is_outsider[index]:
            return np.empty(0, np.intp)
        shares_earlier_band = (self.earlier_bands == self.earlier_bands[index]).any(
            axis=1
        )
        return np.flatnonzero(
            ~self.is_outsider
            & ~shares_earlier_band
            & (self.circles != self.circles[index])
        )

    def promising_members(self) -> pa.Table:
        """Return the rows belonging to at least one pair that passes the signature filter."""
        passes_filter = np.zeros(len(self.ids), bool)
        for index in np.flatnonzero(self.is_outsider):
            candidates = self.promising_partners(index, self.components)
            passes_filter[candidates], passes_filter[index] = True, len(candidates) > 0
        return self.rows.filter(passes_filter)
