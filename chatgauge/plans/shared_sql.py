"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The SQL is a reference implementation that the tests compare with the Spark jobs. It favours clarity over performance
and shares no code or constants with those jobs. Timestamps are returned as timezone-naive UTC.
"""

WHITESPACE_CHARACTERS = r"\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
WORD_CHARACTERS = r"\p{L}\p{N}_"
SIGNALS = "s1_chat_load, s2_tech_health, s3_demand_pressure, s4_backseat_pressure, s5_toxic_pressure, s6_engagement_heat"
IS_TOXIC = "toxicity IN ('aggressive_toxic', 'severe_toxic')"
IS_ENGAGED = "interaction_type = 'reaction' OR emotion = 'excitement'"


def trimmed(text: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^[{WHITESPACE_CHARACTERS}]+|[{WHITESPACE_CHARACTERS}]+$', '', 'g')"


def normal(label: str) -> str:
    """Return SQL that trims and lowercases a label."""
    return f"lower({trimmed(label)})"


def words(text: str) -> str:
    """Return SQL that splits text on whitespace into a list of tokens."""
    return f"regexp_extract_all({text}, '[^{WHITESPACE_CHARACTERS}]+')"


def to_utc(timestamp: str) -> str:
    """Return SQL that converts a timestamp to timezone-naive UTC."""
    return f"make_timestamp(epoch_us({timestamp}))"


def time_bucket(timestamp: str, seconds: int) -> str:
    """Return SQL for the start of the epoch-aligned tumbling window that contains ``timestamp``."""
    return f"time_bucket(INTERVAL {seconds} SECOND, {to_utc(timestamp)}, TIMESTAMP '1970-01-01')"


def parse_json_object(text: str) -> str:
    """Return SQL that evaluates to ``text`` if it is a valid JSON object, and to null otherwise."""
    return f"CASE WHEN try(json_type({text})) = 'OBJECT' THEN {text} END"


def signal_aggregates(window_minutes: str, is_toxic: str = IS_TOXIC) -> str:
    """Return SQL aggregates for the message count and the six signals over a window of ``window_minutes``."""

    def rounded_ratio(condition: str, divisor: str) -> str:
        return (
            f"floor(10000 * count(*) FILTER ({condition}) / ({divisor}) + 0.5) / 10000"
        )

    return f"""
        count(*) AS total_messages,
        {rounded_ratio("true", window_minutes)} AS s1_chat_load,
        {rounded_ratio("interaction_type = 'technical_issue'", "count(*)")} AS s2_tech_health,
        {rounded_ratio("interaction_type = 'viewer_request'", window_minutes)} AS s3_demand_pressure,
        {rounded_ratio("interaction_type = 'performance_feedback'", "count(*)")} AS s4_backseat_pressure,
        {rounded_ratio(is_toxic, window_minutes)} AS s5_toxic_pressure,
        {rounded_ratio(IS_ENGAGED, window_minutes)} AS s6_engagement_heat"""


def scored(text_query: str) -> str:
    """Build the ``class_scores`` and ``top_classes`` CTEs, which score a query's ``text`` with the served models."""
    return f"""
    model_inputs AS (
        SELECT text, row_number() OVER (ORDER BY text) AS text_no, list_slice({words("text")}, 1, 512) AS tokens
        FROM (SELECT DISTINCT text FROM ({text_query}) WHERE text IS NOT NULL)
    ),
    encoders AS (
        SELECT token, task, generate_subscripts(vector, 1) AS dimension, unnest(vector)::DOUBLE AS value
        FROM (SELECT token, 'emotion' AS task, emotion_vector AS vector FROM model_tokens
              UNION ALL SELECT token, 'toxicity', toxicity_vector FROM model_tokens
              UNION ALL SELECT token, 'interaction_type', interaction_vector FROM model_tokens)
    ),
    sentence_vectors AS (
        SELECT text_no, task, dimension, sum(value) / token_count AS value
        FROM (SELECT text_no, len(tokens) AS token_count, unnest(tokens) AS token FROM model_inputs)
        JOIN encoders USING (token)
        GROUP BY text_no, task, dimension, token_count
    ),
    products AS (
        SELECT text_no, task, class_index, sum(weights[dimension]::DOUBLE * value) AS product
        FROM sentence_vectors JOIN model_heads USING (task) GROUP BY ALL
    ),
    class_scores AS (
        SELECT text, task, token_count, class_index, label, bias::DOUBLE + coalesce(product, 0) AS score,
               exp(score) / sum(exp(score)) OVER (PARTITION BY text_no, task) AS probability
        FROM (SELECT text, text_no, len(tokens) AS token_count,
                     unnest(['emotion', 'toxicity', 'interaction_type']) AS task
              FROM model_inputs)
        JOIN (SELECT *, {normal("class_name")} AS label FROM model_heads) USING (task)
        LEFT JOIN products USING (text_no, task, class_index)
    ),
    top_classes AS (
        SELECT * FROM class_scores
        QUALIFY row_number() OVER (PARTITION BY text, task ORDER BY score DESC, class_index) = 1
    )"""


def labelled_cte(messages_table: str) -> str:
    """Build the ``labelled`` CTE, which adds the served models' three predicted labels to ``messages_table``."""
    return f"""
    {scored(f"SELECT lower(message) AS text FROM {messages_table}")},
    labelled AS (
        SELECT m.*, coalesce(e.label, 'neutral') AS emotion, coalesce(t.label, 'unknown') AS toxicity,
               coalesce(i.label, 'other') AS interaction_type
        FROM {messages_table} m
        LEFT JOIN top_classes e ON e.text = lower(m.message) AND e.task = 'emotion'
        LEFT JOIN top_classes t ON t.text = lower(m.message) AND t.task = 'toxicity'
        LEFT JOIN top_classes i ON i.text = lower(m.message) AND i.task = 'interaction_type'
    )"""


def overall_scores_query(predictions_table: str, group_keys: str) -> str:
    """Build a query for accuracy and F1 percentages per group, from the ``label`` and ``predicted`` columns."""
    return f"""
    SELECT {group_keys}, sum(support)::BIGINT AS example_count,
           round(100 * sum(correct) / sum(support), 2) AS accuracy,
           round(100 * avg(f1), 2) AS f1_macro,
           round(100 * sum(support * f1) / sum(support), 2) AS f1_weighted
    FROM (SELECT {group_keys}, count(*) FILTER (label = class) AS support, count(*) FILTER (label = predicted) AS correct,
                 2 * correct / (support + count(*) FILTER (predicted = class)) AS f1
          FROM (SELECT *, unnest(list_distinct([label, predicted])) AS class FROM {predictions_table})
          GROUP BY {group_keys}, class)
    GROUP BY {group_keys}"""


DECODED = rf"""
    documents_on_wire AS (SELECT *, {parse_json_object("try(decode(record_value))")} AS document FROM chat_wire),
    decoded AS (
        SELECT topic, partition_no, record_offset, {to_utc("arrived_at")} AS arrived_at,
               coalesce(document ->> 'id', document ->> 'message_id') AS id,
               document ->> 'video_id' AS video_id, document ->> 'author' AS author, document ->> 'message' AS message,
               CASE WHEN regexp_matches(stamp, '\d:\d\d.*(Z|[+-]\d\d:?\d\d)$')
                        THEN {to_utc("try_cast(stamp AS TIMESTAMPTZ)")}
                    WHEN regexp_matches(stamp, '\d:\d\d') THEN try_cast(stamp AS TIMESTAMP) END AS ts,
               document ->> 'platform' AS platform, document IS NULL AS is_malformed
        FROM (SELECT *, document ->> 'timestamp' AS stamp FROM documents_on_wire)
    )"""

# Signals for each two-second micro-batch of the streaming job.
LIVE_BATCHES = f"""{DECODED}, {labelled_cte("decoded")},
    batches AS (
        SELECT topic, {time_bucket("arrived_at", 2)} AS batch_start, {signal_aggregates("2 / 60")} FROM labelled GROUP BY 1, 2
    )"""

HISTORY = f"""
    history AS (
        SELECT id, video_id, author, message, {to_utc("ts")} AS ts, {to_utc("ts")}::DATE AS chat_day,
               {time_bucket("ts", 60)} AS window_start, {normal("emotion")} AS emotion, {normal("toxicity")} AS toxicity,
               {normal("interaction_type")} AS interaction_type
        FROM chat_history
    )"""

VIDEO_MINUTES = f"""{HISTORY},
    video_minutes AS (
        SELECT video_id, window_start, window_start + INTERVAL 1 MINUTE AS window_end, {signal_aggregates("1")}
        FROM history WHERE ts IS NOT NULL GROUP BY video_id, window_start
    )"""

# Group consecutive alerting windows in ``video_minutes`` into episodes (gaps and islands).
EPISODES = """
    alerting AS (
        SELECT *, 'TOXIC ATTACK' AS alert, s5_toxic_pressure AS value FROM video_minutes WHERE s5_toxic_pressure > 5
        UNION ALL SELECT *, 'VIRAL MOMENT', s6_engagement_heat FROM video_minutes WHERE s6_engagement_heat > 15
    ),
    episodes AS (
        SELECT video_id, alert, min(window_start) AS episode_start, max(window_end) AS episode_end,
               count(*) AS minute_count, max(value) AS peak_value,
               first(window_start ORDER BY value DESC, window_start) AS peak_start
        FROM (SELECT *, epoch(window_start) - 60 * row_number() OVER by_time AS run
              FROM alerting WINDOW by_time AS (PARTITION BY video_id, alert ORDER BY window_start))
        GROUP BY video_id, alert, run
    )"""

ALERT_RULES = """
    rules (signal_name, threshold, maximum, alerting_status, quiet_status) AS (VALUES
        ('s1_chat_load', 20::DOUBLE, 100, 'High Load', 'Normal'),
        ('s2_tech_health', 0.1, 1, 'Critical', 'Stable'),
        ('s3_demand_pressure', 10, 50, 'High Demand', 'Normal'),
        ('s4_backseat_pressure', 0.3, 1, 'Annoying', 'Chill'),
        ('s5_toxic_pressure', 5, 50, 'TOXIC ATTACK', 'Safe'),
        ('s6_engagement_heat', 15, 50, 'VIRAL MOMENT', 'Normal')
    )"""
