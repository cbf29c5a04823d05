"""Apply a user-defined Python function to each key's ordered rows."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.operators.ordered import BLOCK, IS_SPLIT, KeyRangePartitioner
from tillhouse.runtime.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

HistoryFunction = Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]]

_OUTPUT_BATCH_ROWS = 10_000


@dataclass(frozen=True)
class BlockwiseSpec:
    """A two-phase equivalent of a history function that processes consecutive blocks in parallel.

    Attributes:
        summarize: aggregates one block into a single row matching ``summary_schema``.
        summary_schema: the schema of a summary row, as a DDL string.
        combine: merges a key's ordered summaries into the rows the history function would yield.
    """

    summarize: HistoryFunction
    summary_schema: str
    combine: HistoryFunction


def apply_to_histories(
    df: DataFrame,
    func: HistoryFunction,
    schema: str,
    key: Sequence[str],
    order: Sequence[str],
    *,
    blockwise: BlockwiseSpec | None = None,
    drop_copies: bool = False,
) -> DataFrame:
    """Call ``func`` once per key and return the key columns followed by its output columns.

    The function receives the key's rows, sorted by ``order``, as an iterator of non-empty Arrow
    batches, and yields tuples matching the DDL ``schema``. Histories are streamed, so they need
    not fit in memory. By default each history is processed sequentially in a single task; pass
    ``blockwise`` to split long histories across tasks.
    Set ``drop_copies`` to deduplicate identical rows first.
    """
    partitioner = KeyRangePartitioner(df, key, order) if blockwise else None
    if drop_copies:
        df = df.distinct()
    if partitioner is None or not partitioner.has_cuts:
        return _apply_per_key(df, func, schema, key, order)

    blocks = partitioner.with_blocks(df)
    unsplit_results = _apply_per_key(
        blocks.filter(~F.col(IS_SPLIT)).drop(BLOCK, IS_SPLIT), func, schema, key, order
    )
    split_rows = blocks.filter(IS_SPLIT).drop(IS_SPLIT)
    summaries = _apply_per_key(
        split_rows, blockwise.summarize, blockwise.summary_schema, [*key, BLOCK], order
    )
    return unsplit_results.unionByName(
        _apply_per_key(summaries, blockwise.combine, schema, key, [BLOCK])
    )


def _apply_per_key(
    df: DataFrame,
    func: HistoryFunction,
    schema: str,
    key: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    output_schema = StructType(
        [*df.select(*key).schema, *StructType.fromDDL(schema)]
    ).toNullable()
    row_type = pa.struct(to_arrow_schema(output_schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        key_slices = (
            key_slice for batch in batches for key_slice in _split_by_key(batch, key)
        )
        results = (
            (*key_values, *row)
            for key_values, history in groupby(key_slices, itemgetter(0))
            for row in func(map(itemgetter(1), history))
        )
        while chunk := list(islice(results, _OUTPUT_BATCH_ROWS)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return (
        df.repartition(*key)
        .sortWithinPartitions(*key, *order)
        .mapInArrow(process_partition, output_schema)
    )


def _split_by_key(
    batch: pa.RecordBatch, key: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    columns = [batch[name] for name in key]
    run_ends = {
        end
        for column in columns
        for end in pc.run_end_encode(column).run_ends.to_pylist()
    }
    for start, end in pairwise([0, *sorted(run_ends)]):
        yield tuple(column[start].as_py() for column in columns), batch.slice(
            start, end - start
        )
