"""Skew-aware running aggregates and lag/lead values per key.

A window partitioned by key sorts all rows of a key in a single task. This module splits hot keys
into blocks of consecutive rows. Windows run within each block, and a one-row summary per block
propagates aggregates and lag/lead values across block boundaries. Small keys are not split and
need only a regular window.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.evaluation import evaluate_once
from tillhouse.operators.joins import join_on
from tillhouse.operators.skew import materialize_block_table, sample_blocks

BLOCK = "_block"
IS_SPLIT = "_is_cut"
_BOUNDARIES = "_cuts"
# Catalyst traces join keys by alias substitution, tripling the expression size per inlined step.
_INLINED_STEPS = 4
_SAMPLES_PER_RANGE = 2_000
_MAX_SAMPLE_ROWS = 3_000_000
_SEED = 1


class KeyRangePartitioner:
    """Range-partitions the rows of each hot key into ordered blocks.

    Block boundaries are estimated from a sample of ``rows``. They apply to any DataFrame with the
    ``key`` and ``order`` columns, so they can be computed from a cheap scan and reused after an
    expensive step such as deduplication. Rows are sorted ascending with nulls first, and null is
    a valid key. If ``key`` is empty, all rows form one sequence. Pass an approximate row count as
    ``total`` to skip the counting pass.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        total: int | None = None,
    ) -> None:
        self.key = list(key)
        self.order = list(order)
        self._cuts = self._plan_cuts(rows, total)

    @property
    def has_cuts(self) -> bool:
        """Whether any key is split into blocks."""
        return self._cuts is not None

    def with_blocks(self, rows: DataFrame) -> DataFrame:
        """Add ``BLOCK``, the ordered block index per key, and ``IS_SPLIT``, true for split keys."""
        rows = rows.withColumn(BLOCK, F.lit(0))
        if not self.has_cuts:
            return rows.withColumn(IS_SPLIT, F.lit(False))
        if self.key:
            rows = join_on(
                rows, F.broadcast(self._cuts), self.key, "left", null_safe=True
            )
        else:
            rows = rows.withColumn(_BOUNDARIES, self._cuts.scalar())
        max_boundaries = max(
            row[0] for row in self._cuts.select(F.size(_BOUNDARIES)).collect()
        )
        # Unroll the binary search so that it stays within codegen.
        for step, power in enumerate(
            reversed(range(max_boundaries.bit_length())), start=1
        ):
            candidate_block = F.col(BLOCK) + 2**power
            is_past_boundary = F.get(_BOUNDARIES, candidate_block - 1) < F.struct(
                *self.order
            )
            block = F.when(is_past_boundary, candidate_block).otherwise(F.col(BLOCK))
            rows = rows.withColumn(
                BLOCK, block if step % _INLINED_STEPS else evaluate_once(block)
            )
        return rows.withColumn(IS_SPLIT, F.col(_BOUNDARIES).isNotNull()).drop(
            _BOUNDARIES
        )

    def scan(
        self,
        rows: DataFrame,
        *,
        totals: Mapping[str, Column] | None = None,
        maxima: Mapping[str, Column] | None = None,
        previous: Mapping[str, Column] | None = None,
        following: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add running aggregates and lag/lead columns over each key's ordered rows.

        Each keyword argument maps output column names to input expressions.

        Args:
            totals: the running sum including the current row, treating null as 0.
            maxima: the running maximum including the current row.
            previous: the last non-null value before the current row.
            following: the first non-null value after the current row.
        """
        totals, previous, following = totals or {}, previous or {}, following or {}
        maxima, lag_lead = maxima or {}, {**previous, **following}
        blocks = self.with_blocks(rows.withColumns({**totals, **maxima, **lag_lead}))

        def build_window_exprs(
            partition_cols: list[str], order: list[str], frame_end: int
        ) -> dict[str, Column]:
            frame_start = Window.unboundedPreceding
            asc_window = Window.partitionBy(*partition_cols).orderBy(*order)
            desc_window = Window.partitionBy(*partition_cols).orderBy(
                *map(F.desc, order)
            )
            running_window = asc_window.rowsBetween(frame_start, frame_end)
            exprs = {
                name: F.coalesce(F.sum(name).over(running_window), F.lit(0))
                for name in totals
            }
            exprs |= {name: F.max(name).over(running_window) for name in maxima}
            for name in lag_lead:
                window = asc_window if name in previous else desc_window
                exprs[name] = F.last(name, True).over(
                    window.rowsBetween(frame_start, -1)
                )
            return exprs

        scanned = blocks.withColumns(
            build_window_exprs([*self.key, BLOCK], self.order, Window.currentRow)
        )
        if not self.has_cuts:
            return scanned.drop(BLOCK, IS_SPLIT)

        summaries = (
            blocks.filter(IS_SPLIT)
            .groupBy(*self.key, BLOCK)
            .agg(
                *[F.sum(name).alias(name) for name in totals],
                *[F.max(name).alias(name) for name in maxima],
                *[
                    F.max_by(name, self._place_if_set(name)).alias(name)
                    for name in previous
                ],
                *[
                    F.min_by(name, self._place_if_set(name)).alias(name)
                    for name in following
                ],
            )
        )
        carry_cols = {
            name: f"_carried_{name}" for name in (*totals, *maxima, *lag_lead)
        }
        carry_values = summaries.withColumns(
            build_window_exprs(self.key, [BLOCK], -1)
        ).withColumnsRenamed(carry_cols)
        return (
            join_on(
                scanned,
                F.broadcast(carry_values),
                [*self.key, BLOCK],
                "left",
                null_safe=True,
            )
            .withColumns(
                {name: F.col(name) + F.zeroifnull(carry_cols[name]) for name in totals}
            )
            .withColumns({name: F.greatest(name, carry_cols[name]) for name in maxima})
            .withColumns(
                {name: F.coalesce(name, carry_cols[name]) for name in lag_lead}
            )
            .drop(BLOCK, IS_SPLIT, *carry_cols.values())
        )

    def _place_if_set(self, name: str) -> Column:
        return F.when(F.col(name).isNotNull(), F.struct(*self.order))

    def _plan_cuts(self, rows: DataFrame, total: int | None) -> DataFrame | None:
        sample = sample_blocks(rows.select(*self.key, *self.order), total)
        if sample is None:
            return None
        row_number = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(*self.order)
        )
        return materialize_block_table(
            sample.rows.withColumn("_ends_block", row_number % sample.per_block == 0)
            .filter("_ends_block")
            .groupBy(*self.key)
            .agg(F.sort_array(F.collect_set(F.struct(*self.order))).alias(_BOUNDARIES))
        )


class GlobalRangePartitioner(KeyRangePartitioner):
    """Range-partitions a table of ``total`` rows into ``ranges`` blocks of roughly equal size.

    ``repartitionByRange`` evaluates its entire input a second time to find boundaries. This class
    samples only the ``order`` columns, and skips sampling when there is a single range.
    """

    def __init__(
        self, rows: DataFrame, order: Sequence[str], total: int, ranges: int
    ) -> None:
        self.ranges = ranges
        super().__init__(rows, [], order, total)

    def _plan_cuts(self, rows: DataFrame, total: int) -> DataFrame | None:
        if self.ranges == 1:
            return None
        sample_size = min(_SAMPLES_PER_RANGE * self.ranges, _MAX_SAMPLE_ROWS, total)
        sample = rows.select(*self.order).sample(sample_size / total, _SEED)
        return materialize_block_table(
            sample.withColumn(
                "_range", F.ntile(self.ranges).over(Window.orderBy(*self.order))
            )
            .filter(F.col("_range") < self.ranges)
            .groupBy("_range")
            .agg(F.max(F.struct(*self.order)).alias("_end"))
            .agg(F.sort_array(F.collect_list("_end")).alias(_BOUNDARIES))
        )


def number_rows(
    rows: DataFrame, order: Sequence[str], output_col: str, width: Column | int = 1
) -> DataFrame:
    """Assign 0-based row numbers by the unique ``order`` columns, avoiding a single-task sort.

    Each row reserves ``width`` consecutive numbers and is assigned the first.
    """
    cumulative = KeyRangePartitioner(rows, [], order).scan(
        rows, totals={output_col: F.lit(width)}
    )
    return cumulative.withColumn(output_col, F.col(output_col) - width)
