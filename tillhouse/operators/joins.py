"""Skew-aware joins between a large fact table and a lookup table with few rows per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.skew import SPLITS, find_hot_keys
from tillhouse.runtime.sizes import fits_broadcast

SALT = "_salt"


def join_on(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    how: str,
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Join (inner, left or anti) on shared column names; ``null_safe`` treats nulls as equal."""
    if not null_safe:
        return left.join(right, list(key), how)
    aliases = {name: f"_right_{name}" for name in key}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to ``lookup`` (inner or left), avoiding skew from hot keys.

    ``lookup`` is broadcast if it is small enough. Otherwise ``facts`` is sampled for hot keys,
    including null, and only those are salted. If ``facts`` is expensive to compute, pass a cheaper
    DataFrame with the same keys as ``keys_from`` to sample instead.
    """
    if fits_broadcast(lookup):
        return join_on(facts, F.broadcast(lookup), key, how, null_safe=null_safe)
    hot_keys = find_hot_keys(facts if keys_from is None else keys_from, key)
    return salted_join(facts, lookup, key, how, hot_keys, null_safe=null_safe)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str,
    hot: DataFrame | None,
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Join after salting the ``hot`` keys in ``facts`` and replicating their ``lookup`` rows."""
    if hot is None:
        return join_on(facts, lookup, key, how, null_safe=null_safe)
    salted = with_salt(facts, key, hot)
    replicated = replicate_for_salts(lookup, key, hot)
    return join_on(salted, replicated, [*key, SALT], how, null_safe=null_safe).drop(
        SALT
    )


def with_salt(df: DataFrame, key: Sequence[str], hot: DataFrame) -> DataFrame:
    """Add a ``SALT`` column: from 1 to the key's split count for ``hot`` keys, otherwise 0."""
    hash_cols = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "array<" not in dtype
    ]
    # The partition id spreads duplicate rows and, unlike rand(), is stable across task retries.
    salt = 1 + F.pmod(F.hash(F.spark_partition_id(), *hash_cols), SPLITS)
    return (
        _with_split_counts(df, key, hot)
        .withColumn(SALT, F.zeroifnull(salt))
        .drop(SPLITS)
    )


def replicate_for_salts(df: DataFrame, key: Sequence[str], hot: DataFrame) -> DataFrame:
    """Replicate each row once per ``SALT`` value that :func:`with_salt` can assign to its key."""
    all_salts = F.explode(F.coalesce(F.sequence(F.lit(1), SPLITS), F.array(F.lit(0))))
    return _with_split_counts(df, key, hot).withColumn(SALT, all_salts).drop(SPLITS)


def flag_matches(
    df: DataFrame,
    other: DataFrame,
    key: Sequence[str],
    flag_col: str,
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether each row's key exists in ``other``."""
    distinct_keys = other.select(*key).distinct().withColumn(flag_col, F.lit(True))
    joined = lookup_join(df, distinct_keys, key, null_safe=null_safe)
    return joined.select(*df.columns, F.col(flag_col).isNotNull().alias(flag_col))


def _with_split_counts(df: DataFrame, key: Sequence[str], hot: DataFrame) -> DataFrame:
    return join_on(df, F.broadcast(hot), key, "left", null_safe=True)
