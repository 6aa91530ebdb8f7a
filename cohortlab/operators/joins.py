"""Equi-joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from cohortlab.sources.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.cohortlab.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20
_PROBE_FRACTION = 0.01
_SALTS_PER_TASK = 8
_PAIRS_PER_TILE = 2**16
_TIERS_PER_DOUBLING = 32
_TABLE_SIZE_CACHE: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum number of bytes an operator may broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame is within the broadcast limit."""
    return estimate_table_bytes(df) <= get_broadcast_limit(df.sparkSession)


def estimate_table_bytes(df: DataFrame) -> int:
    """Estimate a materialized DataFrame's uncompressed size in one scan and cache the result."""
    if df not in _TABLE_SIZE_CACHE:
        size_df = df.selectExpr(f"coalesce(sum({_row_bytes_sql(df)}), 0)")
        (_TABLE_SIZE_CACHE[df],) = size_df.collect()[0]
    return _TABLE_SIZE_CACHE[df]


def _row_bytes_sql(df: DataFrame) -> str:
    field_sizes = (
        _value_bytes_sql(f"`{field.name}`", field.dataType) for field in df.schema
    )
    return f"16L + {' + '.join(field_sizes)}"


def _value_bytes_sql(expr: str, data_type: DataType) -> str:
    """Build SQL that estimates the size of a value in Spark's row format."""
    if isinstance(data_type, (StringType, BinaryType)):
        size_sql = f"octet_length({expr})"
    elif isinstance(data_type, StructType):
        size_sql = " + ".join(
            _value_bytes_sql(f"{expr}.`{f.name}`", f.dataType) for f in data_type
        )
    elif isinstance(data_type, MapType):
        keys_size_sql = _value_bytes_sql(
            f"map_keys({expr})", ArrayType(data_type.keyType)
        )
        size_sql = f"{keys_size_sql} + {_value_bytes_sql(f'map_values({expr})', ArrayType(data_type.valueType))}"
    elif not isinstance(data_type, ArrayType):
        return "8"
    elif isinstance(data_type.elementType, StringType):
        size_sql = f"12L * size({expr}) + octet_length(concat_ws('', {expr}))"
    elif isinstance(data_type.elementType, NumericType):
        size_sql = f"8L * size({expr})"
    else:
        item_size_sql = _value_bytes_sql("item", data_type.elementType)
        size_sql = f"aggregate({expr}, 0L, (total, item) -> total + {item_size_sql})"
    return f"12 + coalesce({size_sql}, 0)"


def lookup_join(
    facts: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    row_id: Sequence[str],
) -> DataFrame:
    """Join ``facts`` to a materialized lookup table without sending a hot key's rows to one task.

    Broadcasts ``lookup_df`` if it fits the broadcast limit, otherwise uses :func:`salted_join`.
    The lookup table should have few rows per key. For many-to-many joins, use :func:`tiled_join`.
    """
    if fits_broadcast(lookup_df):
        return facts.join(broadcast(lookup_df), list(on), how)
    return salted_join(facts, lookup_df, on, how, row_id)


def frequency_lookup_join(
    facts: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    row_id: Sequence[str],
) -> DataFrame:
    """Join like :func:`lookup_join` when a few keys, such as common words, dominate ``facts``.

    If ``lookup_df`` is too large to broadcast, its most frequent keys are still broadcast and only
    the remaining facts are shuffled. Both joins read one materialized copy of ``facts``, which is
    much smaller than its shuffle data. ``lookup_df`` must have one row per key and a ``frequency``
    column, which determines the split and is dropped from the result. ``how`` is ``inner``,
    ``left`` or ``left_semi``.
    """
    if fits_broadcast(lookup_df):
        return facts.join(broadcast(lookup_df.drop("frequency")), list(on), how)
    facts = materialize(facts)
    frequent_df, rare_df = split_by_frequency(lookup_df, on)
    matched_df = facts.join(
        broadcast(frequent_df), list(on), "inner" if how == "left" else how
    )
    unmatched_df = facts.join(broadcast(frequent_df.select(*on)), list(on), "left_anti")
    return matched_df.unionByName(salted_join(unmatched_df, rare_df, on, how, row_id))


def split_by_frequency(df: DataFrame, on: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split into the most frequent rows that can be broadcast and the rest; drop ``frequency``."""
    is_frequent = _is_frequent(df, on)
    return df.where(is_frequent).drop("frequency"), df.where(~is_frequent).drop(
        "frequency"
    )


def salted_join(
    facts: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    row_id: Sequence[str],
    probe: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join, salting each hot key of ``facts`` in proportion to its share of rows.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The ``row_id`` columns identify
    the source rows of ``facts``; they are hashed for sampling and salting, and never affect the
    result. Hot keys are detected on ``probe`` if given: a cheaper DataFrame with the same keys.
    """
    hot_keys = broadcast(_find_hot_keys(facts if probe is None else probe, on, row_id))
    n_salts = coalesce(col("_n_salts"), lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(hot_keys, _key_hash(on) == col("_key_hash"), "left")
        return joined_df.withColumn("_salt", salt).drop(*hot_keys.columns)

    salted_facts = add_salt(facts, pmod(xxhash64(*row_id), n_salts))
    replicated_lookup = add_salt(lookup_df, explode(sequence(lit(0), n_salts - 1)))
    # The merge hint stops Spark from broadcasting either side based on its compressed size.
    return salted_facts.join(replicated_lookup.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], left_id: str, right_id: str
) -> DataFrame:
    """Inner join two materialized DataFrames that may both have many rows per key.

    A hot key's cross product is split into a grid of tiles by hashing the two id columns. The
    number of tiles scales with the number of pairs, so the output is spread evenly across tasks.
    """
    on = list(on)
    tagged_keys = left.selectExpr(*on, "true as _left").union(
        right.selectExpr(*on, "false")
    )
    key_counts = tagged_keys.groupBy(on).agg(
        F.expr("double(count_if(_left)) as _n_left"),
        F.expr("count_if(not _left) as _n_right"),
    )
    n_tiles_sql = f"ceil(_n_left * _n_right / {_PAIRS_PER_TILE})"
    n_rows_sql = f"least({n_tiles_sql}, ceil(sqrt({n_tiles_sql} * _n_left / _n_right)))"
    grid_shape = [
        f"{n_rows_sql} as _row",
        f"ceil({n_tiles_sql} / {n_rows_sql}) as _column",
    ]
    grids = materialize(
        key_counts.where(f"{n_tiles_sql} > 1").selectExpr(*on, *grid_shape)
    )
    n_partitions = get_shuffle_partitions(left.sparkSession)

    def partition_by_tile(
        df: DataFrame, row_id: str, salt_axis: str, replica_axis: str
    ) -> DataFrame:
        joined_df = lookup_join(df, grids, on, "left", [row_id]).fillna(
            1, [salt_axis, replica_axis]
        )
        salted_df = joined_df.withColumn(
            salt_axis, pmod(xxhash64(row_id), col(salt_axis))
        )
        replicated_df = salted_df.withColumn(
            replica_axis, explode(sequence(lit(0), col(replica_axis) - 1))
        )
        # A few input rows can produce many pairs, so AQE must not coalesce these partitions.
        return replicated_df.repartition(n_partitions, *on, "_row", "_column")

    tiled_left = partition_by_tile(left, left_id, "_row", "_column")
    tiled_right = partition_by_tile(right, right_id, "_column", "_row")
    return tiled_left.join(tiled_right.hint("merge"), [*on, "_row", "_column"]).drop(
        "_row", "_column"
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _is_frequent(df: DataFrame, on: Sequence[str]) -> Column:
    """Return a predicate matching the most frequent keys that fit in half the broadcast limit.

    The limit is halved because the keys may be broadcast twice. Keys of similar frequency are
    hashed into tiers so that a subset of them can be selected. One size per tier is collected to
    the driver, and 64-bit counts produce at most 2,048 tiers.
    """
    log2_frequency = F.expr("floor(log2(greatest(frequency, 1)))")
    tier = log2_frequency * _TIERS_PER_DOUBLING + pmod(
        _key_hash(on), lit(_TIERS_PER_DOUBLING)
    )
    tier_sizes = df.groupBy(tier).agg(
        F.expr(f"sum({_row_bytes_sql(df.drop('frequency'))})")
    )
    remaining_bytes = get_broadcast_limit(df.sparkSession) // 2
    for tier_id, tier_bytes in sorted(tier_sizes.collect(), reverse=True):
        if (remaining_bytes := remaining_bytes - tier_bytes) < 0:
            return tier > tier_id
    return lit(True)


def _key_hash(on: Sequence[str]) -> Column:
    """Hash the join key identically on both sides, so a collision only salts a rare key."""
    return xxhash64(*(col(name).cast("string") for name in on))


def _find_hot_keys(
    facts: DataFrame, on: Sequence[str], row_id: Sequence[str]
) -> DataFrame:
    """Return hot key hashes with their salt counts. The result has at most ``salt_budget`` rows."""
    # Unlike ``sample``, this filter is pushed down below the transformations that produce ``facts``.
    sampled_df = facts.where(xxhash64(*row_id) < int((2 * _PROBE_FRACTION - 1) * 2**63))
    key_counts = materialize(
        sampled_df.groupBy(_key_hash(on).alias("_key_hash")).count()
    )
    (sample_size,) = key_counts.selectExpr("coalesce(sum(count), 1)").collect()[0]
    salt_budget = _SALTS_PER_TASK * get_shuffle_partitions(facts.sparkSession)
    n_salts = ceil(col("count") / sample_size * salt_budget).alias("_n_salts")
    return (
        key_counts.where("count > 1").select("_key_hash", n_salts).where("_n_salts > 1")
    )
