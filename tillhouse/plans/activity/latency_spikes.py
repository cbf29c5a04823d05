"""Latency spikes per account: an example of applying a custom function to event histories."""

from collections.abc import Iterator
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.events import has_account_and_timestamp
from tillhouse.operators.histories import BlockwiseSpec, apply_to_histories
from tillhouse.runtime.shipping import register_pickle_by_value
from tillhouse.sources.tables import read_table

register_pickle_by_value(__name__)

_RESULT_SCHEMA = "event_count bigint, spike_count bigint, final_level bigint"
_SUMMARY_SCHEMA = (
    "event_count bigint, head array<int>, lowest_level bigint, "
    "outcomes array<struct<spikes: bigint, level: bigint>>"
)
_MAX_LATENCY = 2**31 - 1
# Each event shrinks the gap between two exponential moving averages (EMAs) by a quarter, so after
# this many events any two initial values converge to within 3 of each other.
_HEAD_EVENTS = 80
_CHUNK_EVENTS = 10_000


def account_history_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each account's latency spikes: responses slower than three times its latency EMA."""
    events = (
        read_table(spark, data_dir, "activity_log")
        .filter(has_account_and_timestamp() & (F.col("latency_ms") >= 0))
        .select("account_id", "event_ts", "event_id", "latency_ms")
    )
    return apply_to_histories(
        events,
        count_spikes,
        _RESULT_SCHEMA,
        key=["account_id"],
        order=["event_ts", "event_id"],
        blockwise=BlockwiseSpec(summarize_block, _SUMMARY_SCHEMA, combine_blocks),
        drop_copies=True,
    )


def count_spikes(history: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the event count, spike count and final EMA for one history."""
    event_count, spikes, ema = 0, 0, None
    for batch in history:
        batch_spikes, ema = _count_spikes(ema, _latencies(batch))
        event_count = event_count + batch.num_rows
        spikes = spikes + batch_spikes
    yield event_count, spikes, ema


def summarize_block(block: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield a block's leading latencies (its head) and the outcome for each EMA they can produce.

    The EMA at the start of a block is unknown, but converges to a few candidates after the head.
    A block with fewer than ``_HEAD_EVENTS`` events has no outcomes.
    """
    latencies = chain.from_iterable(map(_latencies, block))
    head = list(islice(latencies, _HEAD_EVENTS))
    if len(head) < _HEAD_EVENTS:
        yield len(head), head, None, []
        return
    min_ema, max_ema = (
        _count_spikes(initial_ema, head)[1] for initial_ema in (0, _MAX_LATENCY)
    )
    event_count, outcomes = len(head), [(0, ema) for ema in range(min_ema, max_ema + 1)]
    while chunk := list(islice(latencies, _CHUNK_EVENTS)):
        results = {
            ema: _count_spikes(ema, chunk) for ema in {ema for _, ema in outcomes}
        }
        outcomes = [
            (spikes + results[ema][0], results[ema][1]) for spikes, ema in outcomes
        ]
        event_count += len(chunk)
    yield event_count, head, min_ema, outcomes


def combine_blocks(summaries: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Merge a history's block summaries into the same result as :func:`count_spikes`."""
    event_count, spikes, ema = 0, 0, None
    for block in chain.from_iterable(batch.to_pylist() for batch in summaries):
        head_spikes, ema = _count_spikes(ema, block["head"])
        event_count = event_count + block["event_count"]
        spikes = spikes + head_spikes
        if block["outcomes"]:
            outcome = block["outcomes"][ema - block["lowest_level"]]
            spikes = spikes + outcome["spikes"]
            ema = outcome["level"]
    yield event_count, spikes, ema


def _latencies(batch: pa.RecordBatch) -> list[int]:
    return batch["latency_ms"].to_numpy().tolist()


def _count_spikes(ema: int | None, latencies: list[int]) -> tuple[int, int]:
    """Return the spike count and updated EMA. If ``ema`` is None, start from the first latency."""
    spikes = 0
    ema = latencies[0] if ema is None else ema
    for latency in latencies:
        spikes += latency > 3 * ema
        ema = (3 * ema + latency) // 4
    return spikes, ema
