"""DuckDB reference queries that compute the final results of :mod:`chatgauge.plans.live` in a single batch."""

from chatgauge.plans.shared_sql import (
    DECODED,
    EPISODES,
    IS_TOXIC,
    LIVE_BATCHES,
    SIGNALS,
    labelled_cte,
    signal_aggregates,
    time_bucket,
)

_ON_TIME = f"""{DECODED}, {labelled_cte("decoded")},
    on_time AS (FROM labelled WHERE arrived_at <= ts + INTERVAL 120 SECOND)"""

_ON_TIME_MINUTES = f"""{_ON_TIME},
    video_minutes AS (
        SELECT video_id, window_start, window_start + INTERVAL 1 MINUTE AS window_end, {signal_aggregates("1")}
        FROM (SELECT *, {time_bucket("ts", 60)} AS window_start FROM on_time) GROUP BY video_id, window_start
    )"""

_TOPIC_TOTALS = f"""{LIVE_BATCHES},
    totals AS (
        FROM (SELECT topic, count(*) AS stored_messages, count(*) FILTER ({IS_TOXIC}) AS toxic_messages
              FROM labelled GROUP BY topic)
        JOIN (SELECT topic, count(*) AS signal_rows, sum(total_messages)::BIGINT AS signal_total,
                     max(batch_start) AS last_batch_start, arg_max(total_messages, batch_start) AS snapshot_total
              FROM batches GROUP BY topic) USING (topic)
    )"""

PARTITION_OFFSETS = """
    SELECT topic, partition_no, count(*) AS record_count, min(record_offset) AS first_offset,
           max(record_offset) AS last_offset, last_offset - first_offset + 1 - record_count AS missing_offsets,
           coalesce(sum(octet_length(record_value)), 0)::BIGINT AS value_bytes
    FROM chat_wire GROUP BY topic, partition_no"""

BATCH_SIGNALS = f"WITH {LIVE_BATCHES} SELECT * FROM batches"

MESSAGE_HISTORY = f"""
    WITH {DECODED}, {labelled_cte("decoded")}
    SELECT id, video_id, author, message, ts, platform, emotion, toxicity, interaction_type FROM labelled"""

LATEST_BATCHES = f"""
    WITH {LIVE_BATCHES}
    SELECT 'live_signals_' || topic AS cache_key, strftime(batch_start, '%H:%M:%S') AS clock, total_messages, {SIGNALS}
    FROM batches QUALIFY batch_start = max(batch_start) OVER (PARTITION BY topic)"""

TOTALS_WITHOUT_RESTARTS = f"WITH {_TOPIC_TOTALS} SELECT * FROM totals"

TOTALS_WITHOUT_FAULTS = f"""
    WITH {_TOPIC_TOTALS}
    SELECT topic, stored_messages, stored_messages AS distinct_records, signal_rows, signal_total FROM totals"""

ON_TIME_MINUTE_SIGNALS = f"WITH {_ON_TIME_MINUTES} SELECT * FROM video_minutes"

SLIDING_SIGNALS = f"""
    WITH {_ON_TIME}
    SELECT topic, window_start, window_start + INTERVAL 1 MINUTE AS window_end, {signal_aggregates("1")}
    FROM (SELECT *, {time_bucket("ts", 5)} - to_seconds(unnest(range(0, 60, 5))) AS window_start FROM on_time)
    GROUP BY topic, window_start"""

ON_TIME_EPISODES = f"WITH {_ON_TIME_MINUTES}, {EPISODES} SELECT * FROM episodes"

DEDUPLICATED_RECORDS = f"""
    WITH {DECODED}
    SELECT * EXCLUDE (is_malformed) FROM decoded WHERE NOT is_malformed
    QUALIFY id IS NULL
         OR row_number() OVER (PARTITION BY video_id, id ORDER BY arrived_at, topic, partition_no, record_offset) = 1"""

# Matches the aggregated metrics log, excluding the trigger count.
TOPIC_COUNTS = f"""
    WITH {DECODED}, {labelled_cte("decoded")}
    SELECT topic, count(*) AS record_count, count(*) FILTER (is_malformed) AS malformed,
           count(*) FILTER ({IS_TOXIC}) AS toxic_messages
    FROM labelled GROUP BY topic"""

TRAILING_BATCHES = f"""
    WITH {LIVE_BATCHES}
    SELECT topic, (row_number() OVER (PARTITION BY topic ORDER BY batch_start))::INT AS point_no, batch_start,
           strftime(batch_start, '%H:%M:%S') AS clock, total_messages, {SIGNALS}
    FROM (FROM batches QUALIFY row_number() OVER (PARTITION BY topic ORDER BY batch_start DESC) <= 60)"""

STREAMED_SIGNAL_ROLLUP = f"""
    WITH {DECODED}, {labelled_cte("decoded")},
    timed AS (SELECT *, ts::DATE AS chat_day, {time_bucket("ts", 60)} AS window_start FROM labelled WHERE ts IS NOT NULL),
    grains AS (
        SELECT 'video_day' AS grain, * FROM timed
        UNION ALL SELECT 'day', * REPLACE (NULL AS video_id) FROM timed
        UNION ALL SELECT 'all', * REPLACE (NULL AS video_id, NULL AS chat_day) FROM timed
    )
    SELECT grain, chat_day, video_id, count(DISTINCT window_start) AS active_minutes, {signal_aggregates("active_minutes")}
    FROM grains GROUP BY grain, chat_day, video_id"""
