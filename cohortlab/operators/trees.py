"""Binary decision trees grown by information gain, one level per pass over the data.

Spark aggregates class counts per node, feature and value, and selects each node's split from them;
only the best splits are collected to the driver. MLlib's trees are not used because they stop at
zero gain and merge sibling leaves that predict the same class, changing the nodes shown to users.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    broadcast,
    col,
    create_map,
    expr,
    get,
    inline,
    lit,
    percentile_approx,
)
from pyspark.sql.types import DoubleType

from cohortlab.functions.barrier import with_pushdown_barrier
from cohortlab.functions.numbers import to_sql_double
from cohortlab.operators.classes import MAX_CLASSES, ClassLabels, sum_per_class
from cohortlab.operators.joins import lookup_join
from cohortlab.operators.ordering import OrderedGroups, fits_one_task, with_bucket
from cohortlab.sources.scratch import materialize
from cohortlab.sources.small import collect_at_most, typed_literal, create_small_df

MAX_DEPTH = 12
GAIN_TOLERANCE = 1e-12
_SCREENING_BINS = 1024
# Well above GAIN_TOLERANCE and rounding error, so screening never prunes a split tied for best.
_SCREENING_MARGIN = 1e-9


@dataclass(eq=False)
class Node:
    """A tree node with training class counts and an optional split; ``<= threshold`` goes left."""

    class_counts: Sequence[int]
    feature: str | None = None
    threshold: float | None = None
    children: tuple[Node, ...] = ()

    @property
    def n_rows(self) -> int:
        return sum(self.class_counts)

    @property
    def majority(self) -> int:
        """The index of the majority class; ties go to the lowest index."""
        return self.class_counts.index(max(self.class_counts))

    @property
    def entropy(self) -> float:
        probabilities = [count / self.n_rows for count in self.class_counts if count]
        return sum(p * math.log2(1 / p) for p in probabilities)

    def paths(self, ancestors: tuple[Node, ...] = ()) -> Iterator[tuple[Node, ...]]:
        """Yield the path from the root to each node, in pre-order."""
        path = (*ancestors, self)
        yield path
        for child in self.children:
            yield from child.paths(path)

    def route(self, leaf_value: Callable[[Node], int]) -> str:
        """Build a SQL expression that evaluates to ``leaf_value`` of the leaf a row reaches."""
        if not self.children:
            return str(leaf_value(self))
        left, right = (child.route(leaf_value) for child in self.children)
        return (
            f"if(`{self.feature}` <= {to_sql_double(self.threshold)}, {left}, {right})"
        )


class DecisionTree:
    """A fitted tree over numeric ``features``; ``root`` is None if the training set was empty."""

    def __init__(
        self, features: Sequence[str], classes: ClassLabels, root: Node | None
    ):
        self.features = list(features)
        self.classes = classes
        self.root = root
        self._paths = list(root.paths()) if root else []
        self._ids = {path[-1]: node_id for node_id, path in enumerate(self._paths)}

    @classmethod
    def fit(
        cls,
        weighted_df: DataFrame,
        features: Sequence[str],
        label: str,
        max_depth: int = 3,
    ) -> DecisionTree:
        """Fit a tree by exact split search on materialized, null-free rows weighted by ``n_rows``.

        Each impure node takes the split with the highest gain, even if it is zero, at the midpoint
        of two adjacent values. Ties go to the earlier feature, then to the lower threshold.
        """
        if not 0 <= max_depth <= MAX_DEPTH:
            raise ValueError(f"the depth must lie between 0 and {MAX_DEPTH}")
        search = SplitSearch(weighted_df, features, label)
        frontier = [search.root] if search.root else []
        for _ in range(max_depth):
            impure_nodes = [
                node for node in frontier if max(node.class_counts) < node.n_rows
            ]
            if not impure_nodes:
                break
            for split in search.best(impure_nodes):
                node = impure_nodes[split.node]
                right_counts = [
                    total - left for total, left in zip(node.class_counts, split.left)
                ]
                node.feature, node.threshold = features[split.feature], split.threshold
                node.children = (Node(split.left), Node(right_counts))
            frontier = [child for node in impure_nodes for child in node.children]
        return cls(features, search.classes, search.root)

    @classmethod
    def fit_binned(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        max_depth: int = 3,
        max_bins: int = 1024,
    ) -> DecisionTree:
        """Fit a tree on materialized continuous features, using quantiles as candidate thresholds.

        Each level then shuffles a bounded histogram instead of sorting the rows.
        """
        bin_edges = _compute_bin_edges(df, features, max_bins)
        bin_columns = (col(f"_bin_{i}").alias(name) for i, name in enumerate(features))
        binned_df = materialize(
            _with_bins(df, bin_edges).select(
                *bin_columns, label, lit(1).alias("n_rows")
            )
        )

        tree = cls.fit(binned_df, features, label, max_depth)
        for node in tree._ids:
            if node.children:
                right_lower_bound = bin_edges[node.feature][math.floor(node.threshold)]
                node.threshold = math.nextafter(right_lower_bound, -math.inf)
        return tree

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``leaf_id`` and the leaf's class ``predicted``; both null if a feature is null."""
        all_not_null = " and ".join(f"`{name}` is not null" for name in self.features)
        leaf_sql = self.root.route(self._ids.get) if self.root else "int(null)"
        majority_classes = typed_literal(
            [node.majority for node in self._ids], "array<int>"
        )
        return df.withColumn(
            "leaf_id", expr(f"if({all_not_null}, {leaf_sql}, null)")
        ).withColumn("predicted", self.classes.label(get(majority_classes, "leaf_id")))

    def leaf_share(self, label: object) -> Column:
        """Return the fraction of training rows with ``label`` in the leaf given by ``leaf_id``."""
        probabilities = [
            dict(zip(self.classes.labels, node.class_counts)).get(label, 0)
            / node.n_rows
            for node in self._ids
        ]
        return get(typed_literal(probabilities, "array<double>"), "leaf_id")

    def predict_by_depth(self, df: DataFrame, depths: Sequence[int]) -> DataFrame:
        """Return each row once per ``max_depth``, ``predicted`` by the tree truncated there.

        Training is greedy, so a truncated tree is identical to one fitted to that depth.
        """
        predictions = [
            [
                {"max_depth": depth, "_class": path[: depth + 1][-1].majority}
                for depth in depths
            ]
            for path in self._paths
        ]
        predictions_by_leaf = typed_literal(
            predictions, "array<array<struct<max_depth: int, _class: int>>>"
        )
        exploded_df = self.predict(df).select(
            *df.columns, inline(get(predictions_by_leaf, "leaf_id"))
        )
        return exploded_df.withColumn("predicted", self.classes.label("_class")).drop(
            "_class"
        )

    def nodes(self, spark: SparkSession) -> DataFrame:
        """Return one row per node in pre-order, left first, with ``class_counts`` keyed by label."""
        rows = [
            (
                self._ids[node],
                self._ids[ancestors[-1]] if ancestors else None,
                len(ancestors),
                node.feature,
                node.threshold,
                node.entropy,
                node.n_rows,
                list(zip(self.classes.labels, node.class_counts)),
                self.classes.labels[node.majority],
            )
            for *ancestors, node in self._paths
        ]
        label_type = self.classes.label_type
        schema = (
            "node_id int, parent_id int, depth int, feature string, threshold double, "
            f"entropy double, n_rows bigint, class_counts map<{label_type}, bigint>, "
            f"node_class {label_type}"
        )
        return create_small_df(spark, rows, schema)

    @classmethod
    def from_nodes(cls, nodes_df: DataFrame, features: Sequence[str]) -> DecisionTree:
        """Rebuild a tree from the DataFrame returned by :meth:`nodes`."""
        rows = collect_at_most(nodes_df, 2 ** (MAX_DEPTH + 1), "nodes")
        rows.sort(key=lambda row: row.node_id)
        classes = ClassLabels.of(
            nodes_df, "node_class", rows[0].class_counts if rows else []
        )
        nodes = []
        for row in rows:
            counts = [row.class_counts[name] for name in classes.labels]
            nodes.append(Node(counts, row.feature, row.threshold))
            if row.parent_id is not None:
                nodes[row.parent_id].children += (nodes[-1],)
        return cls(features, classes, nodes[0] if nodes else None)


class SplitSearch:
    """Scores candidate splits for the leaves under ``root``, which is None for empty input.

    ``weighted_df`` must be materialized and null-free, with sample weights in ``n_rows``. Results
    identify a node by its index in the given leaves, and a feature by its index in ``features``.
    """

    def __init__(self, weighted_df: DataFrame, features: Sequence[str], label: str):
        totals_df = weighted_df.groupBy(label).agg(F.sum("n_rows"), F.count("*"))
        class_totals = sorted(collect_at_most(totals_df, MAX_CLASSES, "classes"))
        self.classes = ClassLabels.of(
            weighted_df, label, (name for name, _, _ in class_totals)
        )
        self.root = (
            Node([n_rows for _, n_rows, _ in class_totals]) if class_totals else None
        )
        self._features = features
        self._rows = weighted_df.withColumn("_class", self.classes.number(label))
        self._wide = self._has_wide_histograms(
            n_profiles=sum(n for _, _, n in class_totals)
        )
        self._edges = self._screening_edges() if self._wide else None

    def candidates(self, leaves: Sequence[Node]) -> DataFrame:
        """Return ``left`` class counts, sizes and ``gain`` for every split of adjacent values."""
        return self._cuts(self._cells(self._rows, leaves), leaves)

    def best(self, leaves: Sequence[Node]) -> list[Row]:
        """Return the best split ``(node, feature, threshold, left)`` for each splittable leaf."""
        feature_values = (
            self._screened_cells(leaves)
            if self._edges
            else self._cells(self._rows, leaves)
        )
        candidates = self._cuts(feature_values, leaves)
        if self._wide:
            # Safe to broadcast: one row per leaf, so at most 2 ** MAX_DEPTH rows.
            max_gains = candidates.groupBy("node").agg(F.max("gain").alias("top"))
            with_max_gain = candidates.join(broadcast(max_gains), "node")
        else:
            with_max_gain = candidates.withColumn(
                "top", F.max("gain").over(Window.partitionBy("node"))
            )
        midpoint = "value / 2 + above / 2"
        split_sql = f"struct(feature, if({midpoint} < above, {midpoint}, value) as threshold, left)"
        return (
            with_max_gain.where(f"gain >= top - {to_sql_double(GAIN_TOLERANCE)}")
            .groupBy("node")
            .agg(expr(f"min({split_sql}) as best"))
            .select("node", "best.*")
            .collect()
        )

    def _cuts(self, feature_values: DataFrame, leaves: Sequence[Node]) -> DataFrame:
        histograms = self._histograms(feature_values, leaves, self._wide)
        weighted_gain = f"{_weighted_entropy_sql('total')} - {_weighted_entropy_sql('n_left')} - {_weighted_entropy_sql('total - n_left')}"
        return (
            histograms.where("above is not null")
            .groupBy("node", "feature", "value", "above")
            .agg(
                expr("sort_array(collect_list(struct(class, n_left))).n_left as left"),
                expr("sum(n_left) as n_left"),
                expr("sum(total - n_left) as n_right"),
                expr(f"({weighted_gain}) / sum(total) as gain"),
            )
        )

    def _has_wide_histograms(self, n_profiles: int) -> bool:
        """Return whether a node's histogram could have too many rows for a single task."""
        spark = self._rows.sparkSession
        n_classes = len(self.classes)
        if fits_one_task(spark, n_classes * len(self._features) * n_profiles):
            return False
        cardinalities = self._rows.select(
            *map(approx_count_distinct, self._features)
        ).collect()[0]
        return not fits_one_task(spark, n_classes * sum(cardinalities))

    def _screening_edges(self) -> dict[str, list[float]] | None:
        """Return quantile bin edges per feature, or None if even the bins exceed one task."""
        quantiles = _compute_bin_edges(self._rows, self._features, _SCREENING_BINS)
        bin_edges = {
            name: sorted(filter(math.isfinite, quantiles[name])) or [0.0]
            for name in quantiles
        }
        histogram_size = len(self.classes) * sum(
            len(edges) + 1 for edges in bin_edges.values()
        )
        return (
            bin_edges
            if fits_one_task(self._rows.sparkSession, histogram_size)
            else None
        )

    def _screened_cells(self, leaves: Sequence[Node]) -> DataFrame:
        """Return the feature values, collapsing bins that cannot contain a leaf's best split.

        Each such bin is reduced to one representative value. The best split is unchanged, and only
        the values near it need to be sorted.
        """
        bin_values = (
            [math.nextafter(edges[0], -math.inf), *edges]
            for edges in self._edges.values()
        )
        bin_columns = (
            get(typed_literal(values, "array<double>"), f"_bin_{i}")
            for i, values in enumerate(bin_values)
        )
        binned_df = _with_bins(self._rows, self._edges).withColumn(
            "_bins", array(*bin_columns)
        )
        feature_values = self._cells(binned_df, leaves, "_bins").withColumn(
            "bin", get("_bins", "feature")
        )
        bin_histograms = self._histograms(
            feature_values.withColumn("value", col("bin")), leaves, wide=False
        )
        candidate_bins = materialize(
            _filter_candidate_bins(bin_histograms).withColumn("is_promising", lit(True))
        )
        flagged_df = lookup_join(
            feature_values,
            candidate_bins,
            ["node", "feature", "bin"],
            "left",
            row_id=["value"],
        )
        return flagged_df.withColumn("value", expr("if(is_promising, value, bin)"))

    def _cells(
        self, df: DataFrame, leaves: Sequence[Node], *keep_columns: str
    ) -> DataFrame:
        """Unpivot the rows that reach ``leaves`` to one row per ``feature`` with its ``value``."""
        leaf_indices = {leaf: i for i, leaf in enumerate(leaves)}
        node_index = expr(self.root.route(lambda leaf: leaf_indices.get(leaf, -1)))
        values_sql = ", ".join(f"double(`{name}`)" for name in self._features)
        return (
            df.withColumn("node", with_pushdown_barrier(node_index))
            .where("node >= 0")
            .withColumn("cells", create_map("_class", "n_rows"))
            .selectExpr(
                "node",
                "cells",
                *keep_columns,
                f"posexplode(array({values_sql})) (feature, value)",
            )
        )

    def _histograms(
        self, feature_values: DataFrame, leaves: Sequence[Node], wide: bool
    ) -> DataFrame:
        """Count the rows ``n`` of each ``class`` per ``(node, feature, value)``, including zeros.

        ``n_left`` is the cumulative class count up to and including the value, ``total`` is the
        class count for the whole node, and ``above`` is the next distinct value.
        """
        keys = ["node", "feature", "value"]
        class_counts = sum_per_class(
            feature_values, keys, len(self.classes), counts="{v}"
        )
        histograms = class_counts.selectExpr(*keys, "posexplode(counts) as (class, n)")
        groups = OrderedGroups(
            materialize(histograms) if wide else histograms.repartition("node"),
            ["node", "feature", "class"],
            ["value"],
            sliced=wide,
        )
        totals = typed_literal(
            [node.class_counts for node in leaves], "array<array<bigint>>"
        )
        return groups.rows.select(
            *histograms.columns,
            groups.next_row()["value"].alias("above"),
            groups.running_total(col("n")).alias("n_left"),
            get(get(totals, "node"), "class").alias("total"),
        )


def _as_double(feature: str) -> Column:
    return col(f"`{feature}`").cast("double")


def _compute_bin_edges(
    df: DataFrame, features: Sequence[str], n_bins: int
) -> dict[str, list[float]]:
    """Return distinct edges that divide each feature into about ``n_bins`` equal-frequency bins."""
    probabilities = typed_literal(
        [i / n_bins for i in range(1, n_bins)], "array<double>"
    )
    quantile_exprs = (
        percentile_approx(_as_double(name), probabilities, 4 * n_bins)
        for name in features
    )
    quantiles = df.select(*quantile_exprs).collect()[0]
    return {name: sorted(set(edges or [])) for name, edges in zip(features, quantiles)}


def _with_bins(df: DataFrame, bin_edges: dict[str, list[float]]) -> DataFrame:
    """Add bin index columns ``_bin_0``, ``_bin_1``, ... in the feature order of ``bin_edges``."""
    for i, (name, edges) in enumerate(bin_edges.items()):
        df = with_bucket(df, f"_bin_{i}", _as_double(name), edges, DoubleType())
    return df


def _filter_candidate_bins(histograms: DataFrame) -> DataFrame:
    """Return bins where an interior or edge split could match the node's best split between bins.

    Bins are pruned using a lower bound on weighted entropy. Wherever a bin is split, the rows below
    and above it contribute at least their own weighted entropy. Entropy is concave, so each row in
    the bin adds at least the surprisal of the highest proportion that its class can reach.
    """
    sum_template = "sum({}) over (partition by node, feature, value)"
    side_counts = histograms.selectExpr(
        "*", "n_left - n as n_below", "total - n_left as n_above"
    )
    proportions = (
        f"try_divide({side} + n, {sum_template.format(side)} + n)"
        for side in ("n_below", "n_above")
    )
    min_bin_surprisal = "sum(if(n > 0, -n * log2(share), 0))"
    return (
        side_counts.selectExpr("*", f"greatest({', '.join(proportions)}) as share")
        .groupBy("node", "feature", "value")
        .agg(
            expr(
                f"({_weighted_entropy_sql('n_left')} + {_weighted_entropy_sql('n_above')}) / sum(total) as entropy"
            ),
            expr(
                f"({_weighted_entropy_sql('n_below')} + {_weighted_entropy_sql('n_above')} + {min_bin_surprisal}) / sum(total) as bound"
            ),
        )
        .withColumn("reached", F.min("entropy").over(Window.partitionBy("node")))
        .where(f"bound <= reached + {to_sql_double(_SCREENING_MARGIN)}")
        .selectExpr("node", "feature", "value as bin")
    )


def _weighted_entropy_sql(count: str) -> str:
    """Build a SQL aggregate for total count times entropy, given one ``count`` per class."""
    n_log_n = f"sum({count}) * log2(greatest(sum({count}), 1))"
    return f"({n_log_n} - sum(({count}) * log2(greatest({count}, 1))))"
