"""DuckDB reference queries for :mod:`chatgauge.plans.signals`."""

from chatgauge.plans.ingest_sql import PUBLISHED_MESSAGES
from chatgauge.plans.shared_sql import (
    ALERT_RULES,
    DECODED,
    EPISODES,
    HISTORY,
    IS_ENGAGED,
    IS_TOXIC,
    SIGNALS,
    VIDEO_MINUTES,
    labelled_cte,
    signal_aggregates,
    time_bucket,
)

_SIGNAL_VALUES = f"signal_values AS (FROM video_minutes UNPIVOT (signal_value FOR signal_name IN ({SIGNALS})))"

MESSAGE_FLAGS = f"""
    WITH {HISTORY}
    SELECT id, video_id, ts, emotion, toxicity, interaction_type,
           (interaction_type = 'technical_issue') IS TRUE AS is_technical,
           (interaction_type = 'viewer_request') IS TRUE AS is_request,
           (interaction_type = 'performance_feedback') IS TRUE AS is_backseat,
           ({IS_TOXIC}) IS TRUE AS is_toxic, ({IS_ENGAGED}) IS TRUE AS is_engaged
    FROM history"""

MINUTE_SIGNALS = f"WITH {VIDEO_MINUTES} SELECT * FROM video_minutes"

MINUTE_ALERTS = f"""
    WITH {VIDEO_MINUTES}, {_SIGNAL_VALUES}, {ALERT_RULES}
    SELECT video_id, window_start, signal_name, signal_value, threshold, signal_value > threshold AS is_alert,
           if(is_alert, alerting_status, quiet_status) AS status
    FROM signal_values JOIN rules USING (signal_name)"""

LATEST_MINUTES = f"{MINUTE_SIGNALS} QUALIFY window_start = max(window_start) OVER (PARTITION BY video_id)"

TRAILING_MINUTES = f"""
    SELECT *, (row_number() OVER (PARTITION BY video_id ORDER BY window_start))::INT AS point_no
    FROM ({MINUTE_SIGNALS} QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY window_start DESC) <= 60)"""

ALERT_EPISODES = f"WITH {VIDEO_MINUTES}, {EPISODES} SELECT * FROM episodes"

ATTACK_AUTHORS = f"""
    WITH {VIDEO_MINUTES}, {EPISODES},
    authors AS (
        SELECT e.video_id, episode_start, author, count(*) AS toxic_messages, min(ts) AS first_ts,
               (sum(count(*)) OVER (PARTITION BY e.video_id, episode_start))::BIGINT AS episode_toxic
        FROM episodes e
        JOIN history h ON h.video_id IS NOT DISTINCT FROM e.video_id AND ts >= episode_start AND ts < episode_end
        WHERE alert = 'TOXIC ATTACK' AND {IS_TOXIC} GROUP BY e.video_id, episode_start, author
    )
    SELECT video_id, episode_start,
           (row_number() OVER (PARTITION BY video_id, episode_start ORDER BY toxic_messages DESC, author))::INT
               AS place,
           author, toxic_messages, first_ts, episode_toxic
    FROM authors WHERE author IS NOT NULL QUALIFY place <= 5"""

VIRAL_HIGHLIGHTS = f"""
    WITH {VIDEO_MINUTES}, {EPISODES},
    chats AS (SELECT video_id, min(window_start) AS chat_start FROM video_minutes WHERE video_id != '' GROUP BY 1)
    SELECT video_id, (row_number() OVER (PARTITION BY video_id ORDER BY peak_value DESC, episode_start))::INT AS place,
           episode_start, peak_value, date_diff('second', chat_start, episode_start) AS clip_start_seconds,
           date_diff('second', chat_start, episode_end) AS clip_end_seconds,
           (SELECT count(*) FROM history h WHERE h.video_id = e.video_id AND ts >= episode_start AND ts < episode_end)
               AS total_messages
    FROM episodes e JOIN chats USING (video_id) WHERE alert = 'VIRAL MOMENT' QUALIFY place <= 3"""

ALERTS_PER_THRESHOLD = f"""
    WITH {VIDEO_MINUTES}, {_SIGNAL_VALUES}, {ALERT_RULES},
    sliders AS (SELECT signal_name, maximum, unnest(range(21))::INT AS step_no FROM rules)
    SELECT s.signal_name, step_no, step_no * maximum / 20 AS threshold, count(window_start) AS alert_minutes,
           count(DISTINCT [video_id]) FILTER (window_start IS NOT NULL) AS alert_videos
    FROM sliders s
    LEFT JOIN signal_values v ON v.signal_name = s.signal_name AND signal_value::DECIMAL(18, 4) * 20 > step_no * maximum
    GROUP BY s.signal_name, step_no, maximum"""

PER_SECOND_SIGNALS = f"""
    WITH {DECODED}, {labelled_cte("decoded")}
    SELECT topic, {time_bucket("arrived_at", 60)} AS batch_start, {signal_aggregates("60", "toxicity = 'aggressive_toxic'")}
    FROM labelled GROUP BY 1, 2"""

ARCHIVE_SIGNALS = f"""
    WITH published AS ({PUBLISHED_MESSAGES}), {labelled_cte("published")}
    SELECT *, s5_toxic_pressure > 5 AS toxic_attack, s6_engagement_heat > 15 AS viral_moment
    FROM (SELECT video_id, {time_bucket("ts", 60)} AS window_start, {signal_aggregates("1")} FROM labelled GROUP BY 1, 2)"""
