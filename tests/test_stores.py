"""Test the jobs' output tables and the connectors to external systems. Hostnames and credentials are fake."""

import itertools
import json
import random
import shelve
import statistics
from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import raise_error
from pyspark.sql.streaming import DataStreamReader

from chatgauge.frames import create_empty_df, create_small_df
from chatgauge.functions.labels import TASKS
from chatgauge.functions.times import DAY, HOUR
from chatgauge.operators.episodes import EPISODE_SCHEMA
from chatgauge.sources.storage import new_work_dir
from chatgauge.sources.tables import SCHEMAS
from chatgauge.sources.topics import KafkaTopics
from chatgauge.stores.database import DatabaseTable
from chatgauge.stores.episode_table import EpisodeTable
from chatgauge.stores.periods import plan_rewrite
from chatgauge.stores.signal_table import SignalTable
from chatgauge.stores.snapshot_store import KeyValueSnapshots, SnapshotTable
from chatgauge.stores.tables import AppendTable, CommitId, MergeTable
from tests.support import time_at, table, collect_sorted_tuples

SCHEMA = "ts timestamp, value int"


def days(spark, **values):
    return create_small_df(
        spark,
        [(time_at(days=int(name[1:])), value) for name, value in values.items()],
        SCHEMA,
    )


def read_values(store):
    return [value for (value,) in collect_sorted_tuples(store.read(), "value")]


def make_snapshots_df(spark, *rows):
    return create_small_df(
        spark, rows, "cache_key string, batch_start timestamp, payload string"
    )


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    store = AppendTable(spark, str(tmp_path / "table"), SCHEMA)
    assert read_values(store) == []
    with pytest.raises(Exception, match="made up"):
        store.append(
            days(spark, d0=1).withColumn("value", raise_error("made up").cast("int")),
            CommitId("query", 0),
        )
    assert read_values(store) == []
    for value, commit_id in [
        (2, CommitId("query", 0)),
        (3, CommitId("query", 0)),
        (4, CommitId("other query", 0)),
    ]:
        store.append(days(spark, d0=value), commit_id)
    assert read_values(store) == [2, 4]


def make_arrivals(spark, seconds, num_topics=2_000):
    """Create one synthetic message per topic at each given offset, in seconds from the start of an hour."""
    return spark.range(num_topics).selectExpr(
        "string(id) AS topic",
        f"explode(transform(array({', '.join(map(str, seconds))}), s -> timestamp_seconds({HOUR} + s))) AS arrived_at",
        *(f"'' AS {task}" for task in TASKS),
    )


def test_signal_rows_written_per_trigger_do_not_grow_over_an_hour(spark, tmp_path):
    signal_table = SignalTable(spark, str(tmp_path), ["topic"], 2, "arrived_at")
    trigger_ids = itertools.count()

    def write_and_count_rows(seconds):
        signal_table.add(
            make_arrivals(spark, seconds), CommitId("query", next(trigger_ids))
        )
        return spark.read.parquet(str(max((tmp_path / "data").iterdir()))).count()

    write_and_count_rows(range(0, 8, 2))
    initial_row_count = write_and_count_rows([8])
    write_and_count_rows([*range(10, 3_570, 40), *range(3_570, 3_598, 2)])
    assert write_and_count_rows([3_598]) == initial_row_count == 10_000
    write_and_count_rows([9, 3_599])
    signal_table.add(make_arrivals(spark, [9, 3_599]), CommitId("query", 4))
    totals_df = signal_table.read().groupBy("total_messages").count()
    assert collect_sorted_tuples(totals_df, "*") == [
        (1, 2_000 * (4 + 89 + 14)),
        (2, 2_000 * 2),
    ]


def simulate_commit(periods, timestamps, max_period_seconds):
    """Apply a commit in place to ``periods`` (period start -> timestamps) and return the number of timestamps written."""
    buckets = [
        list(group)
        for _, group in itertools.groupby(sorted(timestamps), lambda ts: ts // 600)
    ]
    plan = plan_rewrite(
        sorted(periods),
        [(bucket[0], bucket[-1], len(bucket)) for bucket in buckets],
        max_period_seconds,
    )
    timestamps_to_write = set(timestamps).union(
        *(periods.pop(start) for start in plan.replaced)
    )
    assert periods.keys().isdisjoint(plan.starts)
    for ts in timestamps_to_write:
        periods.setdefault(
            max(start for start in plan.starts if start <= ts), set()
        ).add(ts)
    return len(timestamps_to_write)


def test_write_amplification_and_period_count_stay_bounded():
    periods = {}
    write_counts = [
        simulate_commit(periods, [ts - 2, ts], HOUR) for ts in range(2, 6 * HOUR, 2)
    ]
    assert statistics.median(write_counts) <= 6 and statistics.mean(write_counts) < 8
    assert len(periods) < 6 + 12 + 20 + 12


@pytest.mark.parametrize("longest", [10, 90, HOUR, DAY])
def test_periods_do_not_overlap_after_out_of_order_commits(longest):
    rng, periods, seen, now = random.Random(longest), {}, set(), -5_000
    for _ in range(1_500):
        now += rng.choice([0, 2, 2, 30, 700, -400, 9_000, -8_000])
        timestamps = [
            now + rng.choice([0, 0, -3, -100, -DAY, 3 * DAY])
            for _ in range(rng.randrange(5))
        ]
        simulate_commit(periods, timestamps, longest)
        seen.update(timestamps)
        assert [
            ts for start in sorted(periods) for ts in sorted(periods[start])
        ] == sorted(seen)


def test_late_episode_rewrites_only_its_daily_partition(spark, tmp_path):
    def make_one_minute_episodes(*starts):
        rows = [
            ("v", "TOXIC ATTACK", start, start + timedelta(minutes=1), 1, 6.0, start)
            for start in starts
        ]
        return create_small_df(spark, rows, EPISODE_SCHEMA)

    episode_table = EpisodeTable(spark, str(tmp_path))
    episode_table.absorb(
        make_one_minute_episodes(*(time_at(10, days=day) for day in range(5))),
        CommitId("query", 0),
    )
    episode_table.absorb(make_one_minute_episodes(time_at(11)), CommitId("query", 1))
    assert [
        count
        for _, count in collect_sorted_tuples(
            episode_table.read(), "episode_start", "minute_count"
        )
    ] == [2, 1, 1, 1, 1]
    assert len(list(max((tmp_path / "data").iterdir()).glob("period=*"))) == 1


def test_merge_replaces_only_target_periods_and_persists_after_reopening(
    spark, tmp_path
):
    def open_table(period_seconds=DAY):
        return MergeTable(spark, str(tmp_path), SCHEMA, "ts", period_seconds)

    open_table().replace([], days(spark, d0=1, d1=2, d2=3), CommitId("query", 0))
    original_df = open_table().read()
    periods = open_table(period_seconds=60).periods_of(days(spark, d1=0, d2=0))
    open_table().draft(periods, days(spark, d1=99), CommitId("query", 1))
    assert read_values(open_table()) == [1, 2, 3]
    for value in (20, 21):
        open_table().replace(periods, days(spark, d1=value), CommitId("query", 1))
    assert read_values(open_table()) == [1, 20]
    assert original_df.count() == 3
    with pytest.raises(ValueError, match="not being replaced"):
        open_table().replace(periods, days(spark, d0=7), CommitId("query", 2))


def test_concurrent_write_conflict_fails_without_losing_a_commit(spark, tmp_path):
    first_writer, second_writer = (
        MergeTable(spark, str(tmp_path), SCHEMA) for _ in range(2)
    )
    pending_commit = second_writer.draft([], days(spark, d0=2), CommitId("second"))
    first_writer.replace([], days(spark, d0=1), CommitId("first"))
    with pytest.raises(FileExistsError):
        pending_commit.publish()
    assert read_values(second_writer) == [1]


def test_retention_deletes_only_superseded_files_from_current_run(spark, tmp_path):
    MergeTable(spark, str(tmp_path), SCHEMA, "ts", DAY).replace(
        [], days(spark, d0=0), CommitId("earlier run")
    )
    store = MergeTable(spark, str(tmp_path), SCHEMA, "ts", DAY, retained=2)
    for trigger_id, batch_df in enumerate(
        [days(spark, d1=1), *(days(spark, d0=value) for value in (2, 3, 4))]
    ):
        store.replace(
            store.periods_of(batch_df), batch_df, CommitId("this run", trigger_id)
        )
    assert read_values(store) == [1, 4]
    assert sorted(int(path.name[:12]) for path in (tmp_path / "data").iterdir()) == [
        1,
        2,
        4,
        5,
    ]
    assert sorted(
        int(path.stem) for path in (tmp_path / "versions").glob("*.json")
    ) == [1, 4, 5]


def test_staged_append_is_invisible_until_published_and_survives_later_commits(
    spark, tmp_path
):
    store = MergeTable(spark, str(tmp_path), SCHEMA, "ts", DAY, retained=1)
    staged_append = store.draft_addition(days(spark, d0=9), CommitId("query", 0))
    assert read_values(store) == []
    staged_append.publish()
    for trigger_id in (1, 2):
        store.replace(
            store.periods(), days(spark, d0=trigger_id), CommitId("query", trigger_id)
        )
    assert read_values(store) == [2, 9]


def test_snapshot_upsert_ignores_older_batches(spark, tmp_path):
    store = SnapshotTable(spark, str(tmp_path))
    store.upsert(
        make_snapshots_df(
            spark,
            ("a", time_at(3), "a1"),
            ("b", time_at(3), "b1"),
            ("c", time_at(3), "c1"),
        ),
        CommitId("query", 0),
    )
    store.upsert(
        make_snapshots_df(
            spark,
            ("a", time_at(1), "a2"),
            ("b", time_at(3), "b2"),
            ("d", time_at(1), "d2"),
        ),
        CommitId("query", 1),
    )
    assert collect_sorted_tuples(store.read(), "payload") == [
        ("a1",),
        ("b2",),
        ("c1",),
        ("d2",),
    ]
    for attempt in ("once", "twice"):
        store.overwrite(
            make_snapshots_df(spark, ("a", time_at(0), "a3")), CommitId(attempt)
        )
        assert collect_sorted_tuples(store.read(), "payload") == [
            ("a3",),
            ("b2",),
            ("c1",),
            ("d2",),
        ]


def test_key_value_snapshots_keep_latest_batch(spark, tmp_path):
    path = str(tmp_path / "values")

    def connect():
        db = shelve.open(path)
        return SimpleNamespace(get=db.get, mset=db.update, close=db.close)

    store = KeyValueSnapshots(connect)
    store.upsert(
        make_snapshots_df(
            spark, ("a", time_at(3), json.dumps(1)), ("b", time_at(3), json.dumps(1))
        ),
        CommitId("query", 0),
    )
    store.upsert(
        make_snapshots_df(
            spark, ("a", time_at(1), json.dumps(2)), ("b", time_at(3), json.dumps(2))
        ),
        CommitId("query", 1),
    )
    with shelve.open(path) as db:
        assert (db["a"], db["b"]) == ("1", "2")


def test_database_rows_include_commit_id(spark, monkeypatch):
    calls = []
    monkeypatch.setattr(
        DataFrameWriter,
        "jdbc",
        lambda writer, *args, **kwargs: calls.append((writer._df, args, kwargs)),
    )
    sink = DatabaseTable(
        "jdbc:postgresql://db.invalid/chat",
        "signals",
        {"password": "made-up"},
        connections=4,
    )
    sink.append(days(spark, d0=1), CommitId("query", 7))
    ((written_df, args, kwargs),) = calls
    assert collect_sorted_tuples(written_df, "value", "stream_id", "trigger_id") == [
        (1, "query", 7)
    ]
    assert args == ("jdbc:postgresql://db.invalid/chat", "signals")
    assert kwargs == {
        "mode": "append",
        "properties": {"numPartitions": "4", "password": "made-up"},
    }
    assert "made-up" not in repr(sink)


def test_kafka_topics_use_connector_schema_and_options(spark, monkeypatch):
    kafka_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    captured = {}

    def fake_load(reader, **options):
        captured.update(options)
        return create_empty_df(spark, kafka_schema)

    def fake_save(writer, **options):
        captured.update(options, sent=writer._df.columns)

    monkeypatch.setattr(DataStreamReader, "load", fake_load)
    monkeypatch.setattr(DataFrameWriter, "save", fake_save)
    topics = KafkaTopics(spark, "broker.invalid:9092", records_per_trigger=16)
    assert (
        topics.stream(["a", "b"]).dtypes
        == create_empty_df(spark, SCHEMAS["chat_wire"]).dtypes
    )
    expected_options = {
        "subscribe": "a,b",
        "startingOffsets": "earliest",
        "failOnDataLoss": False,
        "maxOffsetsPerTrigger": 16,
    }
    assert captured.items() >= expected_options.items()
    topics.publish(table(spark, "chat_wire", []))
    assert (captured["format"], captured["kafka.acks"], captured["sent"]) == (
        "kafka",
        "all",
        ["topic", "key", "value"],
    )


def test_work_dirs_use_checkpoint_dir_and_require_it_on_a_cluster(spark):
    assert new_work_dir(spark, "job").startswith(spark.conf.get("spark.checkpoint.dir"))
    assert new_work_dir(spark, "job") != new_work_dir(spark, "job")
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_work_dir(cluster_session, "job")
