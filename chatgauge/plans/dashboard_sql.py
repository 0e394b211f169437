"""DuckDB reference queries for :mod:`chatgauge.plans.dashboard`."""

from chatgauge.plans.shared_sql import (
    ALERT_RULES,
    LIVE_BATCHES,
    SIGNALS,
    parse_json_object,
    to_utc,
)


def _extract_number(field: str, sql_type: str = "DOUBLE") -> str:
    is_number = (
        f"json_type(snapshot, '$.{field}') IN ('UBIGINT', 'BIGINT', '{sql_type}')"
    )
    return f"CASE WHEN {is_number} THEN (snapshot ->> '{field}')::{sql_type} ELSE 0 END AS {field.lower()}"


def _format_rate(value: str) -> str:
    return f"{value}::VARCHAR::DECIMAL(38, 2)::VARCHAR"


def _format_percent(value: str) -> str:
    return f"({value}::VARCHAR::DECIMAL(30, 4) * 100)::DECIMAL(38, 2)::VARCHAR || '%'"


DECODED_SNAPSHOTS = f"""
    SELECT poll_id, cache_key, {to_utc("polled_at")} AS polled_at, snapshot ->> 'timestamp' AS clock,
           {_extract_number("total_messages", "BIGINT")}, {_extract_number("S1_Chat_Load")}, {_extract_number("S2_Tech_Health")},
           {_extract_number("S3_Demand_Pressure")}, {_extract_number("S4_Backseat_Pressure")}, {_extract_number("S5_Toxic_Pressure")},
           {_extract_number("S6_Engagement_Heat")}
    FROM (SELECT *, {parse_json_object("payload")} AS snapshot FROM signal_polls) WHERE snapshot IS NOT NULL"""

_RANKED_POLLS = f"""
    polls AS (
        SELECT *, row_number() OVER (PARTITION BY cache_key ORDER BY polled_at DESC, poll_id DESC) AS age
        FROM ({DECODED_SNAPSHOTS})
    )"""

FORMATTED_SNAPSHOTS = f"""
    SELECT poll_id, strftime(polled_at, '%H:%M:%S') AS clock, 'Total: ' || total_messages AS total_text,
           {_format_rate("s1_chat_load")} AS s1_text, {_format_percent("s2_tech_health")} AS s2_text,
           {_format_rate("s3_demand_pressure")} AS s3_text, {_format_percent("s4_backseat_pressure")} AS s4_text,
           {_format_rate("s5_toxic_pressure")} AS s5_text, {_format_rate("s6_engagement_heat")} AS s6_text
    FROM ({DECODED_SNAPSHOTS})"""

DASHBOARD_TILES = f"""
    WITH {_RANKED_POLLS}, {ALERT_RULES}
    SELECT cache_key, signal_name, polled_at, total_messages, signal_value,
           if(maximum = 1, {_format_percent("signal_value")}, {_format_rate("signal_value")}) AS display,
           signal_value > threshold AS is_alert, if(is_alert, alerting_status, quiet_status) AS status
    FROM (FROM polls UNPIVOT (signal_value FOR signal_name IN ({SIGNALS}))) JOIN rules USING (signal_name)
    WHERE age = 1"""

CHART_POINTS = f"""
    WITH {_RANKED_POLLS}
    SELECT cache_key, (row_number() OVER (PARTITION BY cache_key ORDER BY age DESC))::INT AS point_no, poll_id,
           polled_at, {SIGNALS}
    FROM polls WHERE age <= 60"""

MERGED_SNAPSHOTS = f"""
    WITH {_RANKED_POLLS}, {LIVE_BATCHES},
    updates AS (
        SELECT 'live_signals_' || topic AS cache_key, * FROM batches
        QUALIFY batch_start = max(batch_start) OVER (PARTITION BY topic)
    )
    SELECT cache_key, if(cache_key IN (SELECT cache_key FROM polls), 'replaced', 'inserted') AS outcome,
           total_messages, {SIGNALS}
    FROM updates
    UNION ALL
    SELECT cache_key, 'kept', total_messages, {SIGNALS} FROM polls ANTI JOIN updates USING (cache_key) WHERE age = 1"""

SNAPSHOT_AGES = f"""
    WITH ages AS (
        SELECT poll_id, polled_at AS shown_at, true AS readable,
               CASE WHEN regexp_full_match(clock, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                    THEN (date_diff('second', clock::TIME, date_trunc('second', polled_at)::TIME) + 129600) % 86400
                         - 43200 END AS age
        FROM ({DECODED_SNAPSHOTS})
    )
    SELECT cache_key, count(*) AS poll_count, count(*) - count(readable) AS blank_polls,
           count(readable) - count(age) AS undated_polls, count(*) FILTER (age < 5) AS fresh_polls,
           count(*) FILTER (age >= 5) AS stale_polls, max(age) AS max_age_seconds,
           first(shown_at ORDER BY age DESC, shown_at) FILTER (age IS NOT NULL) AS stalest_at
    FROM signal_polls LEFT JOIN ages USING (poll_id) GROUP BY cache_key"""
