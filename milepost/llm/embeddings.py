"""Find near-duplicate embeddings with cross-polytope LSH, verified by exact cosine similarity.

Identical vectors are first deduplicated into a single *point*. Only IDs are shuffled for bucketing;
vectors are joined back for buckets that contain a candidate pair. Oversized buckets are split into
parts, and pairs of parts are distributed across the cluster, so no bucket is truncated and no task
holds more than two parts. Tasks emit each point's link count and one edge that preserves
connectivity, rather than every matching pair.

Dense clusters of near-duplicates would still need a quadratic number of comparisons. However, points
within half the threshold angle of a centroid all match each other, so this *core* of an oversized
bucket is verified against the centroid alone and compared only with points outside the core.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    arrow_udf,
    avg,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from milepost.llm.columns import let
from milepost.llm.cross_polytope import CrossPolytopeLSH, normalize_vectors
from milepost.operators.components import find_local_roots, with_component
from milepost.operators.joins import lookup_join
from milepost.scratch import materialize

_ROUNDING_TOLERANCE = 1e-9


def group_embeddings(
    vectors_df: DataFrame,
    threshold: float = 0.98,
    lsh: CrossPolytopeLSH = CrossPolytopeLSH(),
    part_size: int = 512,
) -> DataFrame:
    """Link rows with the same ``label`` and ``embedding`` cosine similarity >= ``threshold``.

    Returns each row's ``vec_id``, ``n_links`` (the number of other rows linked to it),
    ``component_id`` (the minimum ID in its connected component) and ``kept`` (whether that is its
    own ID). Pairs below the threshold are never linked, identical vectors always are, and ``lsh``
    determines recall for the remaining pairs.

    A row has no links if its ID, label or vector is null, or if the vector is empty, zero or
    contains a null or non-finite value. Vectors of different dimensions are never linked. Duplicate
    rows are linked to each other. Other columns are ignored.
    """
    # Use a 128-bit digest as the join key to map rows to points without shuffling the vectors.
    digest = array(*[xxhash64(lit(seed), "label", "embedding") for seed in (1, 2)])
    points_df = _deduplicate_vectors(vectors_df.where(_can_link()), lsh)
    assignments_df = _assign_candidate_buckets(points_df, lsh.probes)
    cores_df = _find_dense_cores(
        points_df, assignments_df.where(col("crowd") > part_size), threshold
    )
    blocks_df = _build_comparison_blocks(
        points_df,
        assignments_df.join(cores_df.drop("links"), "point", "left"),
        part_size,
    )

    def verify_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                _verified(
                    candidates.values,
                    bucket.as_py(),
                    is_cross_part.as_py(),
                    lsh.tables,
                    threshold,
                )
                for bucket, is_cross_part, candidates in zip(
                    batch["bucket"], batch["across"], batch["guests"]
                )
            ]
            yield pa.record_batch(list(np.hstack(results)), ["point", "root", "links"])

    verified_df = materialize(
        blocks_df.mapInArrow(verify_blocks, "point LONG, root LONG, links LONG")
    )
    verified_df = verified_df.unionByName(cores_df.withColumnRenamed("core", "root"))
    link_counts_df = verified_df.groupBy("point").agg(F.sum("links").alias("links"))
    vertices_df = points_df.select(digest.alias("digest"), "point", "copies").join(
        link_counts_df, "point", "left"
    )
    edges_df = verified_df.select("point", "root").distinct()
    components_df = with_component(vertices_df, "point", edges_df, "least")
    digests_df = vectors_df.select("vec_id", when(_can_link(), digest).alias("digest"))
    n_links = coalesce(col("copies") - 1, lit(0)) + coalesce("links", lit(0))
    component_id = coalesce("least", "vec_id")
    return lookup_join(digests_df, components_df, ["digest"], "left").select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _can_link() -> Column:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    return col("vec_id").isNotNull() & col("label").isNotNull() & is_finite & is_nonzero


def _deduplicate_vectors(vectors_df: DataFrame, lsh: CrossPolytopeLSH) -> DataFrame:
    """Return the distinct vectors per label, with their minimum ID, row count and LSH buckets."""

    def compute_hash_codes(embeddings: pa.Array) -> pa.Array:
        return lsh.buckets(embeddings)

    def build_bucket_key(code: Column, probe_index: Column) -> Column:
        return xxhash64(
            "label", size("embedding"), floor(probe_index / lsh.probes), code
        )

    return materialize(
        vectors_df.groupBy("label", "embedding")
        .agg(F.min("vec_id").cast("long").alias("point"), count("*").alias("copies"))
        .withColumn(
            "buckets", arrow_udf(compute_hash_codes, "array<long>")("embedding")
        )
        .withColumn("buckets", transform("buckets", build_bucket_key))
    )


def _assign_candidate_buckets(points_df: DataFrame, probes: int) -> DataFrame:
    """Return point assignments to buckets with a candidate pair; ``crowd`` is the bucket size."""
    probes_df = points_df.select(
        "point", posexplode("buckets").alias("probe", "bucket")
    )
    has_primary_probe = bool_or(col("probe") % probes == 0).alias("has_resident")
    bucket_stats_df = probes_df.groupBy("bucket").agg(
        count("*").alias("crowd"), has_primary_probe
    )
    candidate_buckets_df = materialize(
        bucket_stats_df.where(col("has_resident") & (col("crowd") > 1))
    )
    return materialize(
        lookup_join(probes_df, candidate_buckets_df, ["bucket"]).select(
            "point", "bucket", "crowd"
        )
    )


def _find_dense_cores(
    points_df: DataFrame, oversized_df: DataFrame, threshold: float
) -> DataFrame:
    """Return the points near the centroid of their largest bucket.

    ``core`` is the minimum point ID in the core, and ``links`` is the point's link count within it.
    """

    def dot(one: Column | str, other: Column | str) -> Column:
        products = zip_with(one, other, lambda x, y: x * y)
        return aggregate(products, lit(0.0), lambda acc, x: acc + x)

    largest_bucket_df = oversized_df.groupBy("point").agg(
        F.max(struct("crowd", "bucket")).alias("home")
    )
    max_abs = array_max(
        transform("embedding", lambda value: F.abs(value).cast("double"))
    )
    members_df = materialize(
        points_df.join(largest_bucket_df, "point").select(
            "point",
            "copies",
            "home.bucket",
            let(
                max_abs, lambda scale: transform("embedding", lambda x: x / scale)
            ).alias("scaled"),
        )
    )
    centroids_df = (
        members_df.select("bucket", posexplode("scaled"))
        .groupBy("bucket", "pos")
        .agg(avg("col").alias("mean"))
        .groupBy("bucket")
        .agg(sort_array(collect_list(struct("pos", "mean")))["mean"].alias("centre"))
    )
    norm_product = sqrt(dot("scaled", "scaled") * dot("centre", "centre"))
    is_near_centroid = (
        dot("scaled", "centre")
        > (math.sqrt((1 + threshold) / 2) + _ROUNDING_TOLERANCE) * norm_product
    )
    core_points_df = lookup_join(members_df, centroids_df, ["bucket"]).where(
        is_near_centroid
    )
    core_points_df = materialize(core_points_df.select("point", "copies", "bucket"))
    core_stats_df = core_points_df.groupBy("bucket").agg(
        F.min("point").alias("core"), F.sum("copies").alias("all")
    )
    link_count = (col("all") - col("copies")).alias("links")
    return materialize(
        lookup_join(core_points_df, core_stats_df, ["bucket"]).select(
            "point", "core", link_count
        )
    )


def _build_comparison_blocks(
    points_df: DataFrame, assignments_df: DataFrame, part_size: int
) -> DataFrame:
    """Build a comparison block for each part of a bucket and for each pair of parts.

    ``guests`` lists a block's candidates, and ``across`` marks blocks that span two parts. A
    bucket's largest core is assigned to the inner parts, which are compared only with outer parts.
    """
    largest_core = F.max(when(isnotnull("core"), struct("count", "core")))
    core_size = coalesce(largest_core["count"], lit(0))
    layouts_df = (
        assignments_df.groupBy("bucket", "core")
        .count()
        .groupBy("bucket")
        .agg(
            largest_core["core"].alias("main_core"),
            ceil(core_size / part_size).alias("inner_parts"),
            ceil((F.sum("count") - core_size) / part_size).alias("outer_parts"),
        )
    )
    in_main_core = col("core") == col("main_core")
    n_outer_parts = col("outer_parts")
    point_hash = xxhash64("point")
    part = when(
        in_main_core, n_outer_parts + pmod(point_hash, "inner_parts")
    ).otherwise(pmod(point_hash, n_outer_parts))
    n_paired_parts = when(in_main_core, n_outer_parts).otherwise(
        n_outer_parts + col("inner_parts")
    )
    core_id = coalesce("core", "point").alias("core")
    candidate = struct(
        "point", "copies", part.alias("part"), core_id, "embedding", "buckets"
    )
    return (
        lookup_join(assignments_df, layouts_df.where(n_outer_parts > 0), ["bucket"])
        .join(points_df, "point")
        .withColumn("partner", explode(sequence(lit(0), n_paired_parts - 1)))
        .groupBy(
            "bucket",
            sort_array(array(part, "partner")).alias("pairing"),
            (part != col("partner")).alias("across"),
        )
        .agg(collect_list(candidate).alias("guests"))
        .drop("pairing")
    )


def _verified(
    candidates: pa.StructArray,
    bucket: int,
    is_cross_part: bool,
    tables: int,
    threshold: float,
) -> np.ndarray:
    """Verify a block's candidate pairs by exact cosine similarity.

    Returns one column per linked point and three rows: point ID, local root ID and link count.
    """
    point_ids, row_counts, parts, core_ids = (
        candidates.field(name).to_numpy()
        for name in ("point", "copies", "part", "core")
    )
    unit_vectors = normalize_vectors(
        candidates.field("embedding").flatten().to_numpy().reshape(len(candidates), -1)
    )
    buckets = (
        candidates.field("buckets")
        .flatten()
        .to_numpy()
        .reshape(len(candidates), tables, -1)
    )
    is_match = (
        (unit_vectors @ unit_vectors.T >= threshold)
        & (point_ids[:, None] < point_ids)
        & (core_ids[:, None] != core_ids)
    )
    if is_cross_part:
        is_match &= parts[:, None] != parts
    left, right = np.nonzero(is_match)
    is_first_bucket = _is_first_shared_bucket(buckets, left, right, bucket)
    left = left[is_first_bucket]
    right = right[is_first_bucket]
    link_counts = np.bincount(left, row_counts[right], len(candidates))
    link_counts += np.bincount(right, row_counts[left], len(candidates))
    roots = point_ids[find_local_roots(len(candidates), left, right)]
    return np.stack([point_ids, roots, link_counts.astype(np.int64)])[
        :, link_counts > 0
    ]


def _is_first_shared_bucket(
    buckets: np.ndarray, one: np.ndarray, other: np.ndarray, bucket: int
) -> np.ndarray:
    """Return whether ``bucket`` is the first bucket in which each pair collides.

    A pair collides when one point probes the other's primary bucket. The check is deterministic
    across tasks, so a pair that collides in several buckets is counted exactly once.
    """
    is_first = np.zeros(len(one), bool)
    pending = np.arange(len(one))
    for table in buckets.swapaxes(0, 1):
        for target, query in ((one, other), (other, one)):
            if not len(pending):
                return is_first
            primary_bucket = table[target[pending], 0]
            collides = (table[query[pending]] == primary_bucket[:, None]).any(axis=1)
            is_first[pending[collides & (primary_bucket == bucket)]] = True
            pending = pending[~collides]
    return is_first
