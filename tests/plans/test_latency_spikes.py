import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillhouse.plans.activity.latency_spikes import (
    combine_blocks,
    count_spikes,
    summarize_block,
)

LATENCIES = st.sampled_from([0, 1, 7, 10, 22, 28, 31, 2**31 - 1])
# Long runs of constant latency are the hard case: different initial baselines never fully converge.
RUNS = st.lists(st.tuples(LATENCIES, st.integers(1, 120)))
BLOCKS = RUNS.filter(bool).map(
    lambda runs: [value for value, count in runs for _ in range(count)]
)


def batches(latencies):
    return iter(pa.table({"latency_ms": latencies}).to_batches(50))


def test_spike_requires_latency_above_three_times_the_baseline():
    assert list(count_spikes(batches([10, 30, 46, 0]))) == [(4, 1, 16)]


@settings(max_examples=300)
@given(st.lists(BLOCKS, min_size=1, max_size=5))
def test_combined_block_summaries_match_single_pass_result(blocks):
    summaries = [
        {
            "event_count": count,
            "head": head,
            "lowest_level": lowest_level,
            "outcomes": [
                {"spikes": spikes, "level": level} for spikes, level in outcomes
            ],
        }
        for block in blocks
        for count, head, lowest_level, outcomes in summarize_block(batches(block))
    ]
    combined = combine_blocks(iter(pa.Table.from_pylist(summaries).to_batches(2)))
    assert list(combined) == list(count_spikes(batches(sum(blocks, []))))
