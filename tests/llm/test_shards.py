"""Tests that shard size and per-task fan-in stay bounded when a hot key appears in every shard."""

import numpy as np
import pytest

from chatgauge.llm.arrays import mix64
from chatgauge.llm.scratch import scratch
from chatgauge.llm.shards import ShardingConfig, Shards, unpack_responses
from tests.support import collect_sorted_tuples


@pytest.mark.parametrize(("fan_in", "is_pooled"), [(10_000, False), (20, True)])
def test_hot_key_count_is_exact_with_and_without_intermediate_aggregation(
    spark, fan_in, is_pooled
):
    docs_df = spark.range(9000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id", "repeat('x', 50) AS text"
    )

    def count_keys(rows):
        return np.unique(
            mix64(rows["doc_id"].to_numpy().view(np.uint64)), return_counts=True
        )

    def summarize_shard(_, rows, responses):
        totals = unpack_responses(responses, np.uint32)
        yield {
            "size": [50 * len(rows)],
            "hot": [int(totals[0])],
            "others": [int(totals[1:].max(initial=1))],
        }

    with scratch(spark) as materialize:
        shards = Shards.of(docs_df, materialize, ShardingConfig(3000, fan_in))
        rows = collect_sorted_tuples(
            shards.deliver(
                shards.totals(count_keys),
                summarize_shard,
                "size long, hot long, others long",
            ),
            "*",
        )
    assert (shards.hubs > 1) == is_pooled and shards.key_ranges <= fan_in
    assert max(rows)[0] <= 3000 and sum(row[0] for row in rows) == 9000 * 50
    assert {row[1:] for row in rows if row[0] > 100} == {(3000, 1)}
