from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from beatbook.llm.tallies import (
    REQUEST_SCHEMA,
    resolve_count_requests,
    plan_shuffle_stages,
    unpack_totals,
)


@pytest.mark.parametrize("fan_out", [30, 6, 3])
def test_each_block_receives_global_key_counts_regardless_of_fan_out(spark, fan_out):
    rng = np.random.default_rng(0)
    keys = np.append(
        rng.integers(0, 2**64, 300, np.uint64), np.array([0, 2**64 - 1], np.uint64)
    )
    keys_by_block = {i << 33: np.unique(rng.choice(keys, 1 + i**2)) for i in range(40)}
    counts = {
        block: rng.integers(0, 2, len(hashes)) * (block >> 20)
        for block, hashes in keys_by_block.items()
    }
    totals = Counter()
    for block, hashes in keys_by_block.items():
        totals.update(dict(zip(hashes, counts[block], strict=True)))

    first_stage, *remaining_stages = plan_shuffle_stages(27, fan_out)
    requests = pa.Table.from_batches(
        [
            first_stage.questions(block, keys_by_block[block], counts[block])
            for block in keys_by_block
        ]
    )
    responses = resolve_count_requests(
        spark.createDataFrame(requests.combine_chunks(), REQUEST_SCHEMA),
        remaining_stages,
    ).toArrow()
    for block, hashes in keys_by_block.items():
        assert unpack_totals(responses.filter(pc.field("asker") == block)).tolist() == [
            totals[key] for key in hashes
        ]
    assert pc.sum(responses["distinct"]).as_py() == len(+totals)


def test_hot_key_fan_in_is_bounded_per_reducer():
    senders, hot_key = range(0, 10_000 << 33, 1 << 33), np.array([2**63], np.uint64)
    for stage in plan_shuffle_stages(10_000, 25):
        requests_per_reducer = Counter(
            stage.questions(sender, hot_key, np.ones(1, int))["station"][0].as_py()
            for sender in senders
        )
        assert max(requests_per_reducer.values()) < 2 * 25
        senders = list(requests_per_reducer)
    assert len(senders) == 1


@pytest.mark.parametrize(
    ("stations", "hops"), [(1, 1), (1024, 1), (1025, 2), (2**20, 2), (2**30, 3)]
)
def test_plans_minimum_shuffle_stages_for_fan_out(stations, hops):
    stages = plan_shuffle_stages(stations, 1024)
    assert len(stages) == hops and stages[0].ranges <= 1024
    assert stages[-1].ranges >= stations and stages[-1].lanes == 1
