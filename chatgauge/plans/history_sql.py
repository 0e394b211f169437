"""DuckDB reference queries for :mod:`chatgauge.plans.history`."""

from chatgauge.plans.shared_sql import (
    HISTORY,
    VIDEO_MINUTES,
    labelled_cte,
    normal,
    signal_aggregates,
    time_bucket,
    to_utc,
)
from chatgauge.plans.text_sql import cleaned_cte

_STORED_ROWS = (
    f"stored_rows AS (SELECT * REPLACE ({to_utc('ts')} AS ts) FROM chat_history)"
)

SIGNAL_ROLLUP = f"""
    WITH {HISTORY},
    grains AS (
        SELECT 'video_day' AS grain, * FROM history
        UNION ALL SELECT 'day', * REPLACE (NULL AS video_id) FROM history
        UNION ALL SELECT 'all', * REPLACE (NULL AS video_id, NULL AS chat_day) FROM history
    )
    SELECT grain, chat_day, video_id, count(DISTINCT window_start) AS active_minutes, {signal_aggregates("active_minutes")}
    FROM grains WHERE ts IS NOT NULL GROUP BY grain, chat_day, video_id"""

VIDEO_SUMMARIES = f"""
    WITH {VIDEO_MINUTES},
    audiences AS (
        SELECT video_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS total_messages,
               count(DISTINCT author) AS chatters
        FROM history WHERE ts IS NOT NULL GROUP BY video_id
    ),
    activity AS (
        SELECT video_id, count(*) AS active_minutes, max(s1_chat_load) AS peak_chat_load,
               first(window_start ORDER BY s1_chat_load DESC, window_start) AS peak_start,
               count(*) FILTER (s1_chat_load > 20) AS s1_alert_minutes,
               count(*) FILTER (s2_tech_health > 0.1) AS s2_alert_minutes,
               count(*) FILTER (s3_demand_pressure > 10) AS s3_alert_minutes,
               count(*) FILTER (s4_backseat_pressure > 0.3) AS s4_alert_minutes,
               count(*) FILTER (s5_toxic_pressure > 5) AS s5_alert_minutes,
               count(*) FILTER (s6_engagement_heat > 15) AS s6_alert_minutes
        FROM video_minutes GROUP BY video_id
    )
    SELECT audiences.*, activity.* EXCLUDE (video_id)
    FROM audiences JOIN activity ON audiences.video_id IS NOT DISTINCT FROM activity.video_id"""

DAILY_LABEL_SHARES = f"""
    WITH {HISTORY},
    shares AS (
        SELECT chat_day, task, label, count(*) AS message_count,
               count(*) / sum(count(*)) OVER (PARTITION BY chat_day, task) AS share
        FROM history UNPIVOT (label FOR task IN (emotion, toxicity, interaction_type))
        WHERE ts IS NOT NULL GROUP BY chat_day, task, label
    )
    SELECT *, (SELECT max(if(earlier.label = s.label, earlier.share, 0)) FROM shares earlier
               WHERE earlier.task = s.task AND earlier.chat_day = s.chat_day - 1) AS previous_share
    FROM shares s"""

DAILY_CHATTERS = f"""
    WITH {HISTORY},
    visits AS (
        SELECT unnest(visit_days) AS chat_day, visit_days
        FROM (SELECT list(DISTINCT chat_day) AS visit_days FROM history
              WHERE ts IS NOT NULL AND author IS NOT NULL GROUP BY author)
    )
    SELECT chat_day, count(*) AS chatters, count(*) FILTER (chat_day = list_min(visit_days)) AS new_chatters,
           chatters - new_chatters AS returning_chatters,
           count(*) FILTER (list_contains(visit_days, chat_day - 1)) AS from_previous_day
    FROM visits GROUP BY chat_day"""

TOP_REQUESTS = f"""
    WITH {HISTORY}, requests AS (FROM history WHERE interaction_type = 'viewer_request'), {cleaned_cte("requests")}
    SELECT video_id, (row_number() OVER (PARTITION BY video_id ORDER BY count(*) DESC, cleaned))::INT AS place,
           cleaned AS request, count(*) AS message_count, count(DISTINCT author) AS author_count
    FROM cleaned_rows WHERE cleaned != '' GROUP BY video_id, cleaned QUALIFY place <= 10"""

HOURLY_SIGNALS = f"""
    WITH {HISTORY}
    SELECT video_id, {time_bucket("ts", 3600)} AS hour_start, {signal_aggregates("60")}
    FROM history WHERE ts IS NOT NULL GROUP BY 1, 2"""

REPAIRED_HISTORY = f"""
    WITH {_STORED_ROWS},
    flagged AS (
        SELECT *, message IS NOT NULL AND (emotion IS NULL OR toxicity IS NULL OR interaction_type IS NULL
                                           OR {normal("toxicity")} = 'unknown') AS relabelled
        FROM stored_rows
    ),
    broken AS (SELECT id, video_id, author, message, ts, platform FROM flagged WHERE relabelled),
    {labelled_cte("broken")}
    SELECT * FROM flagged WHERE NOT relabelled UNION ALL SELECT *, true FROM labelled"""

COMPACTED_HISTORY = f"""
    WITH {_STORED_ROWS}
    SELECT *, count(*) AS copies FROM stored_rows WHERE id IS NULL GROUP BY ALL
    UNION ALL
    SELECT *, count(*) OVER (PARTITION BY video_id, id) FROM stored_rows WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY video_id, id
                               ORDER BY ts, author, message, platform, emotion, toxicity, interaction_type) = 1"""
