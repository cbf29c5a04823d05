"""Validate a table against named data quality rules."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import SALT, lookup_join, salted_join, with_salt
from tillhouse.runtime.scratch import ScratchTable
from tillhouse.runtime.sizes import fits_broadcast

FAILED_RULES = "failed_rules"


def flag_orphans(
    rows: DataFrame, parents: Mapping[str, DataFrame], **hot_keys: DataFrame | None
) -> DataFrame:
    """Add ``<fk>_unknown`` for each foreign key: true if it is null or missing from its parent.

    ``parents`` maps each foreign key column to a single-column table of parent keys. For parents
    too large to broadcast, the distinct foreign key values are checked instead, all in one pass.
    Orphans are usually rare, in which case ``rows`` is not shuffled. Pass any known ``hot_keys``
    by foreign key column name to avoid sampling that column again.
    """
    large_parent_fks = [
        fk for fk, parent_keys in parents.items() if not fits_broadcast(parent_keys)
    ]
    if large_parent_fks:
        fk_values = rows.unpivot([], large_parent_fks, "link", "value").distinct()
        parent_dfs = (
            parents[fk].select(F.lit(fk), "*").toDF(*fk_values.columns)
            for fk in large_parent_fks
        )
        unmatched = fk_values.join(
            reduce(DataFrame.union, parent_dfs), fk_values.columns, "anti"
        )
        orphans = ScratchTable(unmatched, "orphans").rows
    for fk, parent_keys in parents.items():
        flag_col = f"{fk}_unknown"
        use_orphans = fk in large_parent_fks
        lookup = (
            orphans.filter(F.col("link") == fk).select("value")
            if use_orphans
            else parent_keys
        )
        lookup = lookup.toDF(fk).distinct().withColumn(flag_col, F.lit(use_orphans))
        if fk in hot_keys and not fits_broadcast(lookup):
            rows = salted_join(
                rows, lookup, [fk], "left", hot_keys[fk], null_safe=use_orphans
            )
        else:
            rows = lookup_join(rows, lookup, [fk], null_safe=use_orphans)
        rows = rows.fillna({flag_col: not use_orphans})
    return rows


def flag_duplicates(
    rows: DataFrame, key_cols: Sequence[str], flag_col: str, hot_keys: DataFrame | None
) -> DataFrame:
    """Add ``flag_col``: true if the row's key occurs more than once, using null-safe equality.

    ``hot_keys`` are known duplicates in ``rows``, so their rows need not share a partition.
    """
    if hot_keys is None:
        return rows.withColumn(
            flag_col, F.count("*").over(Window.partitionBy(*key_cols)) > 1
        )
    is_duplicate = (F.col(SALT) > 0) | (
        F.count("*").over(Window.partitionBy(*key_cols, SALT)) > 1
    )
    return (
        with_salt(rows, key_cols, hot_keys)
        .withColumn(flag_col, is_duplicate)
        .drop(SALT)
    )


def find_failing_rows(
    rows: DataFrame, rules: Mapping[str, Column], columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` of rows that fail any rule, with those rules' names in ``FAILED_RULES``.

    Each rule is a failure condition; a row passes if it evaluates to false or null.
    """
    rule_results = [F.when(condition, name) for name, condition in rules.items()]
    failed_rules = F.split(F.concat_ws("\n", *rule_results), "\n").alias(FAILED_RULES)
    return rows.filter(F.coalesce(*rule_results).isNotNull()).select(
        *columns, failed_rules
    )


def build_rule_report(
    failures: DataFrame, rule_names: Sequence[str], checked_rows: int
) -> DataFrame:
    """Summarize :func:`find_failing_rows` output as checked and failed row counts per rule."""
    counts = [
        F.count_if(F.array_contains(FAILED_RULES, name)).alias(name)
        for name in rule_names
    ]
    return (
        failures.agg(*counts)
        .unpivot([], list(rule_names), "rule_name", "failed_rows")
        .withColumn("checked_rows", F.lit(checked_rows).cast("bigint"))
        .select("rule_name", "checked_rows", "failed_rows")
    )
