"""Cluster 64-bit fingerprints by Hamming distance without enumerating all pairs.

Each mask in a family assigns a fingerprint to one bucket, and two fingerprints within the family's
radius are guaranteed to share a bucket. Connected components are then found in two exact steps:

1. Compare each bucket member with its neighbour in sorted order. This costs one comparison per
   member and connects almost all nodes in a cluster of near-duplicates.
2. If a bucket still contains multiple components, compare the members outside its largest component
   with the members of other components. No edge that could merge two components is missed.

Both steps split large buckets into slices to avoid task skew.
"""

from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from emberline.llm.comparison import LineComparator
from emberline.llm.components import connected_components
from emberline.llm.workspace import Workspace
from emberline.operators.lookup import join_lookup

BITS = 64
SLICE_ROWS = 2_000
_SAMPLED_PER_SLICE = 20
_IS_OUTSIDE_LARGEST_COMPONENT = "component != largest"
# With `own` outside the largest component, this matches each cross-component pair exactly once.
_IS_CROSS_COMPONENT = (
    "other.component = other.largest OR other.component < own.component"
)


def signed(bits: int) -> int:
    """Convert an unsigned 64-bit integer to a signed Spark long with the same bits."""
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def covering_masks(radius: int) -> list[int]:
    """Return 2^(radius + 1) - 1 covering LSH masks (Pagh, 2016), each with about half the bits set.

    Each bit and each mask is assigned a non-zero vector of length radius + 1 over GF(2). A mask
    excludes the bits whose vectors are orthogonal to its own. Any `radius` vectors share an
    orthogonal vector, so some mask excludes all the differing bits of a pair within the radius.
    """
    if not 0 <= radius <= 8:
        raise ValueError("the radius must be from 0 to 8 bits")
    vectors = range(1, 2 << radius)
    return [
        sum(
            ((vectors[bit % len(vectors)] & mask_vector).bit_count() & 1) << bit
            for bit in range(BITS)
        )
        for mask_vector in vectors
    ]


def pigeonhole_masks(radius: int, num_blocks: int) -> list[int]:
    """Return a mask for each combination of `num_blocks - radius` blocks.

    Fingerprints within the radius differ in at most `radius` blocks, so they match under some mask.
    """
    if not 0 <= radius < num_blocks <= BITS:
        raise ValueError(
            "there must be more blocks than differing bits, and at most 64"
        )
    block_masks = [
        sum(1 << bit for bit in range(block, BITS, num_blocks))
        for block in range(num_blocks)
    ]
    return [sum(subset) for subset in combinations(block_masks, num_blocks - radius)]


def assign_hamming_buckets(
    nodes: DataFrame, masks: Sequence[int], radius: int, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Return `node` and `fingerprint` once per `bucket` that may contain a node within the radius.

    In small buckets, each distinct fingerprint is compared until its first match and is dropped if
    it has none. A bucket with more than about `slice_rows` fingerprints would cause a straggler
    task, so all its members are passed to `connect_members`, which compares them in slices.
    Materialize `nodes` first, since it is read several times.
    """
    nodes = nodes.select("node", "fingerprint")
    large_buckets = _find_large_buckets(nodes, masks, slice_rows)
    distinct_fingerprints = nodes.groupBy("fingerprint").agg(
        (count("*") > 1).alias("is_shared")
    )
    # Recompute the bucket after the shuffle, since a mask compresses far better than a hash.
    small_bucket_rows = join_lookup(
        _explode_mask_buckets(distinct_fingerprints, masks),
        large_buckets,
        ["bucket"],
        "left_anti",
    ).drop("bucket")

    is_other_node = expr(
        "own.fingerprint != other.fingerprint OR own.is_shared AND other.is_shared"
    )
    is_neighbour = (
        (_bucket("own.") == _bucket("other."))
        & is_other_node
        & _is_within_radius(radius)
    )
    matched = small_bucket_rows.alias("own").join(
        small_bucket_rows.alias("other"), is_neighbour, "left_semi"
    )
    small_bucket_members = nodes.join(
        matched.select("fingerprint", _bucket().alias("bucket")), "fingerprint"
    )
    large_bucket_members = join_lookup(
        _explode_mask_buckets(nodes, masks), large_buckets, ["bucket"], "left_semi"
    )
    return small_bucket_members.unionByName(large_bucket_members.drop("mask"))


def connect_members(
    members: DataFrame,
    radius: int,
    verify: Callable[[DataFrame], DataFrame] = lambda pairs: pairs,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Cluster bucket members, returning the same format as `connected_components`.

    `members` is the materialized output of `assign_hamming_buckets`. `verify` filters candidate
    node pairs (`a`, `b`) to confirmed edges. If it is a `LineComparator`, fewer neighbour pairs are
    verified and cross-component pairs are never materialized.
    """
    workspace = Workspace(members.sparkSession)
    slice_counts = members.groupBy("bucket").agg(
        ceil(count("*") / slice_rows).alias("slices")
    )
    large_buckets = workspace.store("large-buckets", slice_counts.filter("slices > 1"))
    sliced_members = (
        join_lookup(members, large_buckets, ["bucket"], "left")
        .fillna({"slices": 1})
        .withColumn("slice", pmod(xxhash64("node", "bucket"), "slices"))
    )
    neighbour_pairs = _pair_sorted_neighbours(sliced_members, radius)
    if not isinstance(verify, LineComparator):
        components = connected_components(verify(neighbour_pairs.drop("bucket")))
        unresolved_members = _filter_multi_component_buckets(
            _with_components(sliced_members, components), workspace
        )
        return _merged(
            components,
            verify(_find_cross_component_pairs(unresolved_members, radius)),
            workspace,
        )

    # A near-duplicate has a neighbour in each of its buckets, and one is usually enough to link it.
    sampled_pairs = neighbour_pairs.groupBy("a").agg(
        min_by("b", xxhash64("a", "bucket")).alias("b")
    )
    components = connected_components(verify(sampled_pairs))
    labelled_members = _with_components(sliced_members, components).withColumn(
        "node", struct("node", "component")
    )
    cross_component_pairs = _pair_sorted_neighbours(labelled_members, radius).filter(
        "a.component != b.component"
    )
    components = _merged(
        components,
        verify(cross_component_pairs.selectExpr("a.node AS a", "b.node AS b")),
        workspace,
    )

    # Skip single-slice buckets with two members, which were already compared as neighbours.
    unresolved_members = _filter_multi_component_buckets(
        _with_components(members, components), workspace, min(2, slice_rows)
    )
    is_candidate_pair = expr(_IS_CROSS_COMPONENT) & _is_within_radius(radius)
    return _merged(
        components,
        verify.within_buckets(
            unresolved_members, expr(_IS_OUTSIDE_LARGEST_COMPONENT), is_candidate_pair
        ),
        workspace,
    )


def _with_components(members: DataFrame, components: DataFrame) -> DataFrame:
    return join_lookup(members, components, ["node"], "left").withColumn(
        "component", coalesce("component", "node")
    )


def _merged(components: DataFrame, edges: DataFrame, workspace: Workspace) -> DataFrame:
    new_edges = workspace.store("bridges", edges)
    if new_edges.count() == 0:
        return components
    return connected_components(components.toDF("a", "b").unionByName(new_edges))


def _bucket(prefix: str = "") -> Column:
    return expr(f"xxhash64({prefix}mask, {prefix}fingerprint & {prefix}mask)")


def _explode_mask_buckets(df: DataFrame, masks: Sequence[int]) -> DataFrame:
    """Explode each row into one row per `mask` and add its fingerprint's `bucket`."""
    mask_array = array(*[lit(signed(mask)).cast("long") for mask in masks])
    return df.withColumn("mask", explode(mask_array)).withColumn("bucket", _bucket())


def _find_large_buckets(
    nodes: DataFrame, masks: Sequence[int], slice_rows: int
) -> DataFrame:
    """Estimate from a sample which buckets have more than `slice_rows` distinct fingerprints.

    Estimation errors do not affect the resulting components.
    """
    sample_modulus = max(1, slice_rows // _SAMPLED_PER_SLICE)
    sample = (
        nodes.select("fingerprint")
        .filter(xxhash64("fingerprint") % sample_modulus == 0)
        .distinct()
    )
    sample_counts = _explode_mask_buckets(sample, masks).groupBy("bucket").count()
    large_buckets = sample_counts.filter(
        col("count") * sample_modulus > slice_rows
    ).select("bucket")
    return Workspace(nodes.sparkSession).store("large-buckets", large_buckets)


def _is_within_radius(radius: int) -> Column:
    return (
        bit_count(col("own.fingerprint").bitwiseXOR(col("other.fingerprint"))) <= radius
    )


def _pair_sorted_neighbours(sliced_members: DataFrame, radius: int) -> DataFrame:
    """Return sorted-neighbour pairs within the radius for each bucket slice.

    The first node of each fingerprint is paired with the first node of the previous fingerprint.
    Every other node is paired with the first node of its own fingerprint.
    """
    slice_window = Window.partitionBy("bucket", "slice")
    first_node = F.min("node").over(
        slice_window.orderBy("fingerprint").rangeBetween(0, 0)
    )
    previous_row = lag(struct("first", "fingerprint")).over(
        slice_window.orderBy("fingerprint", "node")
    )
    return (
        sliced_members.withColumn("first", first_node)
        .select(
            "bucket",
            struct("node", "fingerprint").alias("own"),
            previous_row.alias("other"),
        )
        .filter(_is_within_radius(radius))
        .select(col("own.node").alias("a"), col("other.first").alias("b"), "bucket")
    )


def _filter_multi_component_buckets(
    labelled_members: DataFrame, workspace: Workspace, max_resolved_size: int = 1
) -> DataFrame:
    """Keep members of multi-component buckets, adding the bucket `size` and `largest` component."""
    largest_component = F.max(struct("count", "component"))["component"]
    multi_component_buckets = (
        labelled_members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            largest_component.alias("largest"),
            count("*").alias("groups"),
            F.sum("count").alias("size"),
        )
        .filter(f"groups > 1 AND size > {max_resolved_size}")
    )
    return join_lookup(
        labelled_members,
        workspace.store("mixed-buckets", multi_component_buckets.drop("groups")),
        ["bucket"],
    )


def _find_cross_component_pairs(
    unresolved_members: DataFrame, radius: int
) -> DataFrame:
    """Return node pairs within the radius that share a bucket but are in different components."""
    minority_members = unresolved_members.filter(
        _IS_OUTSIDE_LARGEST_COMPONENT
    ).withColumn("slice", explode(sequence(lit(0), col("slices") - 1)))
    is_same_slice = expr("own.bucket = other.bucket AND own.slice = other.slice")
    return (
        minority_members.alias("own")
        .join(
            unresolved_members.alias("other"),
            is_same_slice & expr(_IS_CROSS_COMPONENT) & _is_within_radius(radius),
        )
        .select(col("own.node").alias("a"), col("other.node").alias("b"))
    )
