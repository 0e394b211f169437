"""Test chat history reports and maintenance jobs. The hand-written rows are synthetic."""

from chatgauge.jobs.history import (
    copy_history,
    hourly_signal_table,
    load_signals,
    repair_history,
)
from chatgauge.operators import audience, history
from chatgauge.plans.history import approx_unique_chatters
from tests.support import (
    assert_same_rows,
    time_at,
    run_sql,
    table,
    collect_sorted_tuples,
)


def make_history_df(spark, *rows):
    rows_with_defaults = [{"video_id": "v", "ts": time_at(), **row} for row in rows]
    return table(
        spark,
        "chat_history",
        [tuple(map(row.get, history.HISTORY_COLUMNS)) for row in rows_with_defaults],
    )


def date_at(offset):
    return time_at(days=offset).date()


def test_rollup_counts_distinct_minutes_and_distinguishes_null_video_from_subtotal(
    spark,
):
    history_df = make_history_df(
        spark,
        {},
        {},
        {"video_id": None},
        {"ts": time_at(1)},
        {"ts": time_at(2)},
        {"ts": None},
    )
    columns = [
        "grain",
        "chat_day",
        "video_id",
        "active_minutes",
        "total_messages",
        "s1_chat_load",
    ]
    assert collect_sorted_tuples(history.signal_rollup(history_df), *columns) == [
        ("all", None, None, 3, 5, 1.6667),
        ("day", date_at(0), None, 2, 4, 2),
        ("day", date_at(1), None, 1, 1, 1),
        ("video_day", date_at(0), None, 1, 1, 1),
        ("video_day", date_at(0), "v", 2, 3, 1.5),
        ("video_day", date_at(1), "v", 1, 1, 1),
    ]


def test_previous_share_is_zero_for_new_label_and_null_after_unlabelled_day(spark):
    emotions = [
        (0, "Joy "),
        (0, "joy"),
        (1, "joy"),
        (1, "anger"),
        (1, None),
        (2, None),
        (3, "joy"),
    ]
    history_df = make_history_df(
        spark,
        *(
            {"ts": time_at(days=offset), "emotion": emotion}
            for offset, emotion in emotions
        ),
    )
    assert collect_sorted_tuples(
        history.label_trend(history_df), "chat_day", "label", "share", "previous_share"
    ) == [
        (date_at(0), "joy", 1, None),
        (date_at(1), "anger", 0.5, 0),
        (date_at(1), "joy", 0.5, 1),
        (date_at(3), "joy", 1, None),
    ]


def test_returning_audience_compares_names_exactly(spark):
    visits = [(0, "a"), (0, "a"), (0, ""), (1, "a"), (1, "A"), (2, None), (3, "")]
    history_df = make_history_df(
        spark,
        *({"ts": time_at(days=offset), "author": author} for offset, author in visits),
    )
    expected = [
        (date_at(0), 2, 2, 0, 0),
        (date_at(1), 2, 1, 1, 1),
        (date_at(3), 1, 0, 1, 0),
    ]
    assert (
        collect_sorted_tuples(audience.returning_audience(history_df), "*") == expected
    )


def test_approx_chatters_counts_empty_author_and_ignores_null(spark):
    history_df = make_history_df(
        spark,
        {"author": ""},
        {"author": "a"},
        {"video_id": "w", "author": "a"},
        {"video_id": "x"},
    )
    assert collect_sorted_tuples(
        audience.approximate_chatters(history_df),
        "grain",
        "video_id",
        "total_messages",
        "approx_chatters",
    ) == [
        ("all", None, 4, 2),
        ("day", None, 4, 2),
        ("video_day", "v", 2, 2),
        ("video_day", "w", 1, 1),
        ("video_day", "x", 1, 0),
    ]


def test_approx_chatters_is_within_tolerance_at_high_cardinality(spark):
    history_df = spark.range(600_000).selectExpr(
        "string(id % 200000) AS author",
        "string(id div 150000) AS video_id",
        "timestamp_seconds(0) AS ts",
    )
    for grain, estimate in collect_sorted_tuples(
        audience.approximate_chatters(history_df), "grain", "approx_chatters"
    ):
        assert abs(estimate / (150_000 if grain == "video_day" else 200_000) - 1) < 0.03


def test_approx_chatters_is_within_tolerance_on_stored_history(spark, data_dir):
    exact_counts = run_sql(
        """SELECT ['video_day', 'day', '', 'all'][grouping(chat_day, video_id) + 1] AS grain, chat_day, video_id,
                  count(*) AS messages, count(DISTINCT author) AS chatters
           FROM (SELECT *, make_timestamp(epoch_us(ts))::DATE AS chat_day FROM chat_history WHERE ts IS NOT NULL)
           GROUP BY ROLLUP (chat_day, video_id) ORDER BY ALL NULLS FIRST""",
        data_dir,
    )
    for approx_row, exact_row in zip(
        collect_sorted_tuples(approx_unique_chatters(spark, data_dir), "*"),
        exact_counts.to_pylist(),
        strict=True,
    ):
        assert approx_row[:4] == tuple(exact_row.values())[:4]
        assert (
            abs(approx_row[4] - exact_row["chatters"]) <= 0.03 * exact_row["chatters"]
        )


def test_deduplication_keeps_earliest_row_intact_and_is_idempotent(spark):
    history_df = make_history_df(
        spark,
        {"id": "m", "ts": None, "author": "a"},
        {"id": "m", "author": None},
        {"id": "m", "author": "😀", "message": "a"},
        {"id": "m", "author": "ｚ", "message": "b"},
        {"id": "m", "video_id": None},
        *[{"message": "x"}] * 2,
        {"message": "x", "emotion": ""},
    )
    deduplicated_df = history.drop_replayed(history_df)
    assert collect_sorted_tuples(
        deduplicated_df, "id", "video_id", "author", "message", "copies"
    ) == [
        (None, "v", None, "x", 1),
        (None, "v", None, "x", 2),
        ("m", None, None, None, 1),
        ("m", "v", "ｚ", "b", 4),
    ]
    assert_same_rows(
        history.drop_replayed(deduplicated_df).drop("copies"),
        deduplicated_df.drop("copies"),
    )


def test_repair_rewrites_only_affected_partitions_and_is_idempotent(
    spark, keyword_models, tmp_path
):
    valid_row = {
        "message": "noob",
        "emotion": "Joy ",
        "toxicity": "mild",
        "interaction_type": "other",
    }
    history_df = make_history_df(
        spark,
        {**valid_row, "id": "1", "ts": time_at(days=-30)},
        {**valid_row, "id": "2", "toxicity": " Unknown\xa0"},
        {**valid_row, "id": "3", "emotion": None, "ts": None},
        {**valid_row, "id": "4", "toxicity": "unknown", "message": None},
    )
    working_copy = copy_history(history_df, str(tmp_path))
    assert [repair_history(working_copy, keyword_models) for _ in range(2)] == [2, 0]
    assert collect_sorted_tuples(
        working_copy.read(), "id", "emotion", "toxicity", "relabelled"
    ) == [
        ("1", "Joy ", "mild", False),
        ("2", "neutral", "aggressive_toxic", True),
        ("3", "neutral", "aggressive_toxic", True),
        ("4", "Joy ", "unknown", False),
    ]


def test_multi_year_load_writes_one_file_per_partition(spark, tmp_path):
    timestamps = [time_at(days=1_500 * step) for step in range(-20, 20)]
    history_df = make_history_df(
        spark,
        *(
            {"ts": ts, "video_id": video_id}
            for ts in timestamps
            for video_id in "abcde"
        ),
    )
    load_signals(
        hourly_signal_table(spark, str(tmp_path)),
        history_df.repartition(4),
        "everything",
    )
    assert hourly_signal_table(spark, str(tmp_path)).read().count() == 200
    assert len(list(tmp_path.rglob("*.parquet"))) == 40


def test_incremental_loads_merge_into_hourly_aggregates_idempotently(spark, tmp_path):
    loads = {
        "b": make_history_df(
            spark, {"interaction_type": "technical_issue"}, {"ts": None}
        ),
        "a": make_history_df(spark, {}, {}, {"ts": time_at(days=20)}),
    }
    for load_id in ("b", "a", "b", "a"):
        load_signals(hourly_signal_table(spark, str(tmp_path)), loads[load_id], load_id)
    hourly_df = hourly_signal_table(spark, str(tmp_path)).read()
    assert collect_sorted_tuples(
        hourly_df, "window_start", "total_messages", "s1_chat_load", "s2_tech_health"
    ) == [
        (time_at(-58), 3, 0.05, 0.3333),
        (time_at(-58, days=20), 1, 0.0167, 0),
    ]
