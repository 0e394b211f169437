"""Test streaming queries across micro-batch boundaries, restarts and failures. All records are synthetic."""

import json
import os
from dataclasses import replace
from datetime import date

import pytest
from chatgauge.plans import live, live_sql
from chatgauge.streaming import windows
from chatgauge.streaming.drills import run_restart_drill
from chatgauge.streaming.replay import ReplayRate
from chatgauge.streaming.runner import TriggerSchedule, run_stream
from tests.support import (
    assert_same_rows,
    time_at,
    run_sql,
    table,
    collect_sorted_tuples,
)


def list_files_recursive(root_dir):
    return sorted(
        os.path.join(parent, name)
        for parent, _, names in os.walk(root_dir)
        for name in names
    )


def test_batch_metrics_totals_match_input_counts(spark, data_dir):
    totals_df = live.stream_batch_metrics(
        spark, data_dir, ReplayRate(least_triggers=2)
    ).filter("trigger_count IN (1, 2)")
    assert_same_rows(
        totals_df.drop("trigger_count"), run_sql(live_sql.TOPIC_COUNTS, data_dir)
    )


@pytest.mark.parametrize("triggers", [1, 5])
def test_signals_are_independent_of_trigger_count(spark, tiny_dir, triggers):
    signals_df = live.live_signals_stream(
        spark, tiny_dir, ReplayRate(least_triggers=triggers)
    )
    assert_same_rows(signals_df, run_sql(live_sql.BATCH_SIGNALS, tiny_dir))


def collect_offsets_per_trigger(topics, checkpoint_dir, schedule=TriggerSchedule()):
    batches = []
    run_stream(
        topics.stream(),
        lambda batch_df, _: batches.append(
            collect_sorted_tuples(batch_df, "record_offset")
        ),
        checkpoint_dir,
        schedule,
    )
    return [[offset for (offset,) in batch_rows] for batch_rows in batches]
