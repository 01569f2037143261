"""Co-occurrence of members in groups, such as items in baskets or merchants in a buyer's history.

A naive self-join is quadratic in the size of the largest group, and a single reseller's basket can
be huge. These operators return exact results without enumerating every pair. They take distinct
``group, member`` rows, where ``member`` is numeric and ``group`` is any orderable type.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    stack,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shoptide.operators.joins import skew_join
from shoptide.operators.ranking import ranking_order, top_k_per_group
from shoptide.session import shuffle_partitions
from shoptide.sources.scratch import materialize

# Approximate number of members along each side of a tile in a group's self-join.
TILE = 256
# Groups larger than this are "wide": the top-k similarity search never enumerates their pairs.
WIDE = 256
PAIR_COUNT_COLUMNS = ["a", "b", "n_both", "n_a", "n_b"]


def with_size_and_degree(memberships: DataFrame) -> DataFrame:
    """Add each group's ``size`` and each member's ``degree`` (its number of groups).

    Singleton groups count towards degrees and are then dropped. The input is scanned three times.
    """
    sizes = memberships.groupBy("group").agg(count("*").alias("size"))
    degrees = memberships.groupBy("member").agg(count("*").alias("degree"))
    with_size = skew_join(memberships, sizes.filter(col("size") > 1), "group")
    return materialize(skew_join(with_size, degrees, "member"))


def repeated_pairs(memberships: DataFrame) -> DataFrame:
    """Return ``a, b, n_both, n_a, n_b`` for member pairs ``a < b`` that share at least two groups.

    Takes the output of :func:`with_size_and_degree` and applies prefix filtering (Chaudhuri, Ganti
    and Kaushik, 2006): each member's largest group is excluded from candidate generation. Members
    that share two groups still co-occur in the smaller one, so no pair is lost. The largest group
    overall yields no candidates, and the second largest pairs only the members of both, all of
    which are true results. At most one of a pair's shared groups is excluded (the smaller of its
    members' largest groups), and one lookup per candidate adds it back to the count.
    """
    group_sort_key = struct("size", "group")
    multi_group = memberships.filter(col("degree") > 1)
    largest_groups = multi_group.groupBy("member").agg(
        F.max(group_sort_key).alias("largest")
    )
    prefixes = skew_join(multi_group, largest_groups, "member").filter(
        group_sort_key != col("largest")
    )
    member_info = struct("member", "degree", "largest")
    cooccurrences = _generate_pairs(
        materialize(prefixes.select("group", member_info.alias("side")))
    )

    a_is_smaller = col("a.largest") <= col("b.largest")

    def choose_column(if_a: str, if_b: str) -> Column:
        return when(a_is_smaller, col(if_a)).otherwise(col(if_b))

    candidates = cooccurrences.groupBy(
        col("a.member").alias("a"),
        col("b.member").alias("b"),
        col("a.degree").alias("n_a"),
        col("b.degree").alias("n_b"),
        choose_column("a.largest.group", "b.largest.group").alias("group"),
        choose_column("b.member", "a.member").alias("member"),
    ).count()
    lookup = multi_group.select("group", "member", lit(1).alias("set_aside"))
    n_both = col("count") + coalesce("set_aside", lit(0))
    return (
        skew_join(candidates, lookup, ["group", "member"], "left")
        .select("a", "b", n_both.alias("n_both"), "n_a", "n_b")
        .filter(col("n_both") > 1)
    )


def spanning_edges(memberships: DataFrame) -> DataFrame:
    """Return a much smaller edge set ``a, b`` with the same connectivity as :func:`repeated_pairs`.

    Takes the output of :func:`with_size_and_degree`. Two members that share two groups form a
    4-cycle. Each cycle is found from its highest-degree vertex (Chiba and Nishizeki, 1985), so a
    membership costs ``min(size, degree)``. If that vertex is a member, the cycle yields one edge.
    If it is a group, the members it shares with another group form a clique, emitted as a star.
    """
    edges = memberships.filter(col("degree") > 1)
    member_is_pivot = col("degree") >= col("size")
    member_sort_key = struct("degree", "member")
    group_sort_key = struct("size", "group")

    other_members = edges.select("group", member_sort_key.alias("other"))
    pair_edges = (
        skew_join(edges.filter(member_is_pivot), other_members, "group")
        .filter(col("other") < member_sort_key)
        .groupBy(col("member").alias("a"), col("other.member").alias("b"))
        .count()
        .filter(col("count") > 1)
    )

    other_groups = edges.select("member", group_sort_key.alias("other"))
    shared_members = (
        skew_join(edges.filter(~member_is_pivot), other_groups, "member")
        .filter(col("other") < group_sort_key)
        .select("group", col("other.group").alias("other"), col("member").alias("a"))
    )
    centres = (
        shared_members.groupBy("group", "other")
        .agg(F.min("a").alias("b"), count("*").alias("count"))
        .filter(col("count") > 1)
    )
    star_edges = skew_join(shared_members, centres, ["group", "other"]).filter(
        col("a") != col("b")
    )
    return pair_edges.select("a", "b").union(star_edges.select("a", "b"))


def top_k_similar_members(memberships: DataFrame, k: int) -> DataFrame:
    """Return each member's exact top ``k`` matches as ``member, rank, other, n_shared, jaccard``.

    Takes the output of :func:`with_size_and_degree`. For a fixed number of shared groups, Jaccard
    similarity decreases as the other member's degree increases, so only a group's ``k + 1``
    lowest-degree members can reach a top ``k`` through that group alone. The same bound applies to
    a ``kind`` (an equivalence class of members with the same wide groups) for pairs that share only
    wide groups. Only pairs that co-occur in a narrow group are enumerated. Duplicate candidates are
    resolved by taking the maximum count, which is the true one.
    """
    multi_group = memberships.filter(col("degree") > 1)
    wide = multi_group.filter(col("size") > WIDE)
    narrow = multi_group.filter(col("size") <= WIDE)
    kinds = materialize(_equivalence_classes(wide))
    representatives = kinds.filter(col("member") == col("kind"))
    representative_rows = skew_join(wide, representatives, "member", "left_semi")
    kind_groups = materialize(representative_rows.select("group", "member"))
    multi_group_pairs = _pairs_from_wide_groups(kinds, kind_groups, k).union(
        _symmetrize_pairs(_pairs_from_narrow_groups(narrow, kinds, kind_groups))
    )

    lowest_degree = top_k_per_group(
        memberships, ["group"], [asc("degree"), asc("member")], k + 1
    )
    candidates = lowest_degree.select(
        "group", col("member").alias("b"), col("degree").alias("n_b")
    )
    single_group_pairs = (
        skew_join(memberships, candidates, "group")
        .filter(col("member") != col("b"))
        .select("member", "b", lit(1), "degree", "n_b")
    )

    n_shared = F.max("n_both")
    similarities = (
        multi_group_pairs.union(single_group_pairs)
        .groupBy(col("a").alias("member"), col("b").alias("other"))
        .agg(
            n_shared.alias("n_shared"),
            (n_shared / (F.max(col("n_a") + col("n_b")) - n_shared)).alias("jaccard"),
        )
    )
    return top_k_per_group(
        similarities, ["member"], ranking_order("jaccard", "other"), k
    )


def _equivalence_classes(wide: DataFrame) -> DataFrame:
    """Return ``member, degree, n_wide, kind``, where ``kind`` is the class's smallest member ID.

    Group sets are compared by 128-bit digest, so no task has to hold a hot member's full set.
    """
    hashes = (
        bit_xor(xxhash64(lit(seed), "group")).alias(f"half_{seed}") for seed in (0, 1)
    )
    members = wide.groupBy("member", "degree").agg(
        count("*").alias("n_wide"), struct(*hashes).alias("digest")
    )
    representatives = members.groupBy("digest").agg(F.min("member").alias("kind"))
    return skew_join(members, representatives, "digest").drop("digest")


def _pairs_from_wide_groups(
    kinds: DataFrame, kind_groups: DataFrame, k: int
) -> DataFrame:
    """Pair each member with the lowest-degree members of classes it shares 2+ wide groups with."""
    self_pairs = kinds.filter("member = kind AND n_wide > 1").select(
        "kind", "member", "n_wide"
    )
    cross_pairs = _symmetrize_pairs(
        repeated_pairs(with_size_and_degree(kind_groups))
    ).select("a", "b", "n_both")
    kind_pairs = cross_pairs.union(self_pairs).toDF("kind", "other_kind", "n_both")
    lowest_degree = top_k_per_group(
        kinds, ["kind"], [asc("degree"), asc("member")], k + 1
    )
    candidates = lowest_degree.select("kind", "member", "degree").toDF(
        "other_kind", "b", "n_b"
    )
    candidate_pairs = skew_join(
        kinds, skew_join(kind_pairs, candidates, "other_kind"), "kind"
    )
    pairs = candidate_pairs.filter(col("member") != col("b"))
    return pairs.select("member", "b", "n_both", "degree", "n_b").toDF(
        *PAIR_COUNT_COLUMNS
    )


def _pairs_from_narrow_groups(
    narrow: DataFrame, kinds: DataFrame, kind_groups: DataFrame
) -> DataFrame:
    """Count all shared groups for pairs that share a narrow group and at least one other group."""
    members = skew_join(narrow, kinds.drop("degree"), "member", "left").fillna(
        0, ["n_wide"]
    )
    member_info = struct("member", "degree", struct("n_wide", "kind").alias("wide"))
    cooccurrences = _generate_pairs(
        materialize(members.select("group", member_info.alias("side")))
    )
    min_kind = least("a.wide", "b.wide")["kind"]
    max_kind = greatest("a.wide", "b.wide")["kind"]
    pairs = materialize(
        cooccurrences.select(
            "a.member", "b.member", "a.degree", "b.degree", min_kind, max_kind
        )
        .toDF("a", "b", "n_a", "n_b", "fewer", "more")
        .groupBy("a", "b", "n_a", "n_b", "fewer", "more")
        .count()
        .filter("count > 1 OR fewer IS NOT NULL")
    )
    # Intersect the two classes' wide groups, probing from the class that has fewer.
    lookups = skew_join(
        pairs.select("fewer", "more").distinct(),
        kind_groups.toDF("group", "fewer"),
        "fewer",
    )
    shared_groups = skew_join(
        lookups, kind_groups.toDF("group", "more"), ["group", "more"], "left_semi"
    )
    wide_counts = shared_groups.groupBy("fewer", "more").agg(count("*").alias("n_wide"))
    return (
        skew_join(pairs, wide_counts, ["fewer", "more"], "left")
        .withColumn("n_both", col("count") + zeroifnull("n_wide"))
        .filter(col("n_both") > 1)
        .select(*PAIR_COUNT_COLUMNS)
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    both_directions = stack(
        lit(2), *PAIR_COUNT_COLUMNS, "b", "a", "n_both", "n_b", "n_a"
    )
    return pairs.select(both_directions).toDF(*PAIR_COUNT_COLUMNS)


def _generate_pairs(members: DataFrame) -> DataFrame:
    """Return the pairs ``a, b`` of ``side`` values within each group, using a tiled self-join.

    Each group is hashed into buckets. Every pair of buckets is a tile with its own join key, which
    distributes a large group across the cluster.
    """
    num_buckets = members.groupBy("group").agg(
        ceil(count("*") / TILE).cast("int").alias("strips")
    )
    member_bucket = pmod(F.hash("side.member"), "strips")
    all_buckets = explode(sequence(lit(0), col("strips") - 1))
    joined = skew_join(members, num_buckets, "group")
    tile_keys = ["group", "row", "column"]

    def replicate(alias: str, row: Column, column: Column) -> DataFrame:
        tiled = joined.select(
            "group", row.alias("row"), column.alias("column"), joined.side.alias(alias)
        )
        # An explicit partition count stops AQE from coalescing tiles by input size, which is a
        # poor predictor of their output size.
        return tiled.repartition(shuffle_partitions(members.sparkSession), *tile_keys)

    pairs = replicate("a", member_bucket, all_buckets).join(
        replicate("b", all_buckets, member_bucket).hint("merge"), tile_keys
    )
    return pairs.filter(col("a.member") < col("b.member")).select("a", "b")
