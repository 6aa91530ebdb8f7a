"""Exact clustering of large groups of similar sets, without all-pairs comparison.

Each bucket member is encoded as its deviations (symmetric difference) from the bucket's centre, the
tokens present in most members. This preserves distances, and two matching members then either

- share no deviation, so both also match the bucket's hub, the member nearest the centre; or
- have a rarest shared deviation, and land in a child bucket for that token, at most half as large.

Deviations that a pair cannot share are deducted from its members' budgets, which quickly prunes
most candidates. All quantities are integers, with each token weighted ``100 + percent``:

- ``budget``: two members match if their combined budgets cover their symmetric difference;
- ``need`` and ``reach``: a member's total token weight, minus and plus its budget. A match requires
  each member's ``need`` to be at most the other's ``reach``.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    size,
    struct,
    xxhash64,
)

from cohortlab.llm.components import connected_components
from cohortlab.operators.joins import lookup_join
from cohortlab.sources.scratch import materialize
from cohortlab.sources.small import create_small_df

# Maximum number of members in a bucket that may each be compared directly with all the others.
_FEW = 8
_MEMBER_COLUMNS = ("crowd", "bucket", "member", "id")


class RefinedBuckets(NamedTuple):
    """The ``(node, root)`` components found so far and the ``(bucket, id)`` rows left to compare.

    Any two matching sets either have the same root or share one of these buckets.
    """

    roots: DataFrame
    buckets: DataFrame


def refine_buckets(
    buckets: DataFrame, shingle_sets: DataFrame, percent: int
) -> RefinedBuckets:
    """Cluster and split materialized ``(bucket, id, n_members)`` until few pairs remain per bucket.

    ``shingle_sets`` holds ``(id, shingles)``. Overlapping buckets are merged into groups, keyed by
    ``crowd``. If splitting a group would cost more than comparing its remaining members, those
    members become a single bucket.
    """
    groups = _merge_overlapping(buckets)
    weight = 100 + percent
    large_groups = materialize(
        groups.groupBy("crowd").count().where(f"count > {_FEW}").drop("count")
    )
    roots = create_small_df(shingle_sets.sparkSession, [], "node bigint, root bigint")
    if large_groups.isEmpty():
        return RefinedBuckets(roots, groups.toDF("bucket", "id"))
    candidate_dfs = [lookup_join(groups, large_groups, ["crowd"], "left_anti", ["id"])]
    large_group_members = materialize(
        lookup_join(groups, large_groups, ["crowd"], "left_semi", ["id"])
    )
    oversized = lookup_join(
        shingle_sets, large_group_members, ["id"], "inner", ["id"]
    ).selectExpr(
        "crowd",
        "crowd as bucket",
        "monotonically_increasing_id() as member",
        "id",
        f"{100 - percent}L * size(shingles) as budget",
        "shingles as tokens",
    )
    while not (oversized := materialize(oversized)).isEmpty():
        members = _encode_deviations(oversized, weight)
        roots = connected_components(roots.union(_hub_links(members, weight)))
        parents = _filter_unresolved_members(with_roots(members, roots))
        candidate_dfs.append(parents.where("not is_crowded").select("bucket", "id"))
        if parents.where("is_crowded").isEmpty():
            break
        oversized, candidates = _split_buckets(parents.where("is_crowded"), weight)
        candidate_dfs.append(candidates)
    return RefinedBuckets(
        roots, reduce(DataFrame.union, candidate_dfs).toDF("bucket", "id")
    )


def with_roots(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each member's component ``root``, defaulting to its own id."""
    joined = lookup_join(members, roots.toDF("id", "root"), ["id"], "left", ["bucket"])
    return joined.withColumn("root", coalesce("root", "id"))


def _merge_overlapping(buckets: DataFrame) -> DataFrame:
    """Return ``(crowd, id)``, mapping each bucket to the largest one containing any of its members.

    Near-duplicates share many buckets, so this consolidates them into a single group.
    """
    largest_bucket = F.max(struct("n_members", "bucket")).alias("home")
    largest_by_id = materialize(buckets.groupBy("id").agg(largest_bucket))
    by_bucket = lookup_join(
        buckets, largest_by_id, ["id"], "inner", ["bucket"]
    ).groupBy("bucket")
    bucket_to_group = materialize(by_bucket.agg(F.max("home")["bucket"].alias("crowd")))
    assigned = lookup_join(buckets, bucket_to_group, ["bucket"], "inner", ["id"])
    return materialize(assigned.select("crowd", "id").distinct())


def _encode_deviations(members: DataFrame, weight: int) -> DataFrame:
    """Replace ``tokens`` with shared deviations, rarest first; deduct the rest from ``budget``."""
    # Append a null token to every member, so its count gives the bucket size.
    exploded = members.selectExpr(
        "bucket", "explode(concat(tokens, array(null))) as token"
    )
    counts = materialize(exploded.groupBy("bucket", "token").count().where("count > 1"))
    sizes = counts.where("token is null").selectExpr("bucket", "count as n_members")
    token_stats = lookup_join(
        counts.where("token is not null"), sizes, ["bucket"], "inner", ["token"]
    )
    majority_tokens = token_stats.where("2 * count > n_members").groupBy("bucket")
    centres = materialize(majority_tokens.agg(collect_list("token").alias("centre")))
    deviation_count_expr = "least(count, n_members - count) as n_deviants"
    deviation_counts = token_stats.selectExpr("bucket", "token", deviation_count_expr)
    shared_deviations = materialize(deviation_counts.where("n_deviants > 1"))

    symmetric_diff_expr = (
        "concat(array_except(tokens, centre), array_except(centre, tokens))"
    )
    deviations = lookup_join(
        members, centres, ["bucket"], "left", ["member"]
    ).selectExpr(
        *_MEMBER_COLUMNS,
        "budget",
        f"explode_outer(coalesce({symmetric_diff_expr}, tokens)) as token",
    )
    shared_tokens_expr = (
        "collect_list(struct(n_deviants, token)) filter (where n_deviants is not null)"
    )
    encoded = (
        lookup_join(
            deviations, shared_deviations, ["bucket", "token"], "left", ["member"]
        )
        .groupBy(*_MEMBER_COLUMNS)
        .agg(
            expr(
                f"min(budget) - {weight} * (count(token) - count(n_deviants)) as budget"
            ),
            expr(f"sort_array({shared_tokens_expr}).token as tokens"),
        )
    )
    total_weight = size("tokens").cast("bigint") * weight
    budget = col("budget")
    return materialize(
        encoded.withColumns(
            {"need": total_weight - budget, "reach": total_weight + budget}
        )
    )


def _hub_links(members: DataFrame, weight: int) -> DataFrame:
    hub = F.min(struct("need", "id", "tokens")).alias("hub")
    hubs = materialize(members.groupBy("bucket").agg(hub))
    paired = lookup_join(members, hubs, ["bucket"], "inner", ["member"])
    overlap_expr = f"{2 * weight}L * size(array_intersect(tokens, hub.tokens))"
    return paired.where(f"need + hub.need <= {overlap_expr}").selectExpr(
        "id", "hub.id as hub_id"
    )


def _filter_unresolved_members(members: DataFrame) -> DataFrame:
    """Materialize the members that could still match another component in their bucket.

    ``outsider`` flags members outside the bucket's largest component, and ``is_crowded`` flags
    buckets with more than ``_FEW`` of them. ``rival_need`` is the minimum ``need`` among a member's
    potential matches.
    """
    components = members.groupBy("bucket", "root").agg(
        count("*").alias("n"),
        F.min("need").alias("need"),
        F.max("reach").alias("reach"),
    )
    bounds_expr = "struct(min(need) as need, max(reach) as reach, count(*) as n)"
    bucket_stats = components.groupBy("bucket").agg(
        expr("max(struct(n, root)).root as main"), expr(f"{bounds_expr} as whole")
    )
    with_bounds = lookup_join(
        members,
        materialize(bucket_stats.where("whole.n > 1")),
        ["bucket"],
        "inner",
        ["id"],
    )
    candidates = with_bounds.where("need <= whole.reach and reach >= whole.need")
    non_main_stats = (
        candidates.where("root != main")
        .groupBy("bucket")
        .agg(expr(f"{bounds_expr} as outside"))
    )
    joined = lookup_join(
        candidates, materialize(non_main_stats), ["bucket"], "inner", ["id"]
    )
    unresolved = joined.where(
        "root != main or need <= outside.reach and reach >= outside.need"
    )
    return materialize(
        unresolved.selectExpr(
            *members.columns,
            "root != main as outsider",
            "if(root != main, whole.need, outside.need) as rival_need",
            "outside.n as n_outsiders",
            f"outside.n > {_FEW} as is_crowded",
        )
    )


def _split_buckets(parents: DataFrame, weight: int) -> tuple[DataFrame, DataFrame]:
    """Split by deviation; return oversized buckets with tokens, and ``(bucket, id)`` for the rest.

    A pair belongs to the bucket of its first shared token, so ``skipped`` tokens count as unshared.
    """
    prefix_expr = f"slice(tokens, 1, int((reach - rival_need) div {2 * weight}) + 1)"
    prefix_tokens = parents.selectExpr(
        "* except (tokens)",
        "size(tokens) as n",
        f"posexplode({prefix_expr}) as (skipped, token)",
    )
    children = _filter_unresolved_members(
        prefix_tokens.selectExpr(
            "crowd",
            "bucket as parent",
            "xxhash64(bucket, token) as bucket",
            "member",
            "id",
            "root",
            "skipped",
            "n - skipped as n_tokens",
            f"need - {weight} as need",
            f"reach - {weight}L * (2 * skipped + 1) as reach",
        )
    )
    flagged = lookup_join(
        children, _worth_splitting(children), ["crowd"], "inner", ["member"]
    )
    unsplit = flagged.where("not pays").select(xxhash64("crowd"), "id").distinct()
    candidates = (
        flagged.where("pays and not is_crowded").select("bucket", "id").union(unsplit)
    )
    parent_tokens = parents.selectExpr(
        "bucket as parent", "member", "budget", "tokens"
    ).hint("merge")
    oversized = flagged.where("pays and is_crowded").join(
        parent_tokens, ["parent", "member"]
    )
    suffix_expr = "slice(tokens, skipped + 2, size(tokens)) as tokens"
    return (
        oversized.selectExpr(
            *_MEMBER_COLUMNS, f"budget - {weight}L * skipped as budget", suffix_expr
        ),
        candidates,
    )


def _worth_splitting(children: DataFrame) -> DataFrame:
    """Set ``pays`` for each group whose child buckets cost less than pairwise comparison."""
    member_costs = children.groupBy("crowd", "member").agg(
        expr("sum(if(is_crowded, n_tokens, n_outsiders)) as work"),
        expr("any(outsider) as outsider"),
    )
    should_split = expr("sum(work) < double(count_if(outsider)) * count(*) as pays")
    return materialize(member_costs.groupBy("crowd").agg(should_split))
