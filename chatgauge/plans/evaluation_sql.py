"""DuckDB reference queries for :mod:`chatgauge.plans.evaluation`."""

from chatgauge.plans.shared_sql import (
    ALERT_RULES,
    HISTORY,
    IS_ENGAGED,
    IS_TOXIC,
    SIGNALS,
    labelled_cte,
    normal,
    overall_scores_query,
    scored,
    trimmed,
    to_utc,
    words,
)
from chatgauge.plans.text_sql import cleaned_cte

_EXAMPLES = """
    examples AS (
        SELECT output_id, task, model_name, logits::DOUBLE[] AS logits, label_index AS label,
               list_position(logits, list_max(logits)) - 1 AS predicted
        FROM model_outputs WHERE label_index BETWEEN 0 AND len(logits) - 1
    )"""

_RAW_AND_CLEANED_SCORED = f"""{cleaned_cte("messages")},
    {scored("SELECT unnest([lower(message), cleaned]) AS text FROM cleaned_rows")}"""

MODEL_SCORES = (
    f"WITH {_EXAMPLES} {overall_scores_query('examples', 'task, model_name')}"
)

CLASS_SCORES = f"""
    WITH {_EXAMPLES},
    tallies AS (
        SELECT task, model_name, class_index, count(*) FILTER (label = class_index) AS support,
               count(*) FILTER (predicted = class_index) AS predicted_rows,
               count(*) FILTER (label = class_index AND predicted = class_index) AS correct_rows
        FROM (SELECT *, unnest(range(len(logits)))::INT AS class_index FROM examples) GROUP BY ALL
    )
    SELECT task, model_name, class_index, {trimmed("class_name")} AS class_name, support, predicted_rows, correct_rows,
           correct_rows / greatest(predicted_rows, 1) AS precision_score,
           correct_rows / greatest(support, 1) AS recall_score,
           2 * correct_rows / greatest(support + predicted_rows, 1) AS f1_score
    FROM tallies LEFT JOIN model_heads USING (task, class_index)"""

EXAMPLE_LOSSES = f"""
    WITH {_EXAMPLES}
    SELECT output_id, task, model_name,
           ln(list_sum(list_transform(logits, lambda logit: exp(logit - peak)))) + (peak - logits[label + 1]) AS ce,
           0.2 * pow(1 - exp(-ce), 2) * ce AS focal
    FROM (SELECT *, list_max(logits) AS peak FROM examples)"""

MODEL_LOSSES = f"""
    SELECT task, model_name, count(*) AS example_count, avg(ce) AS ce_mean, sum(ce) AS ce_sum,
           avg(focal) AS focal_mean, sum(focal) AS focal_sum
    FROM ({EXAMPLE_LOSSES}) GROUP BY task, model_name"""

SERVED_MODEL_SCORES = f"""
    WITH messages AS (FROM labeled_chat WHERE message IS NOT NULL), {_RAW_AND_CLEANED_SCORED},
    forms AS (
        SELECT task, {normal("hand_label")} AS hand_label, unnest(['raw', 'cleaned']) AS text_form,
               unnest([lower(message), cleaned]) AS text
        FROM cleaned_rows UNPIVOT (hand_label FOR task IN (emotion, toxicity, interaction_type))
    ),
    examples AS (
        SELECT task, text_form, hand_label AS label, top_classes.label AS predicted
        FROM forms JOIN top_classes USING (task, text)
    )
    {overall_scores_query("examples", "task, text_form")}"""

LABEL_SHIFTS = f"""
    WITH messages AS (SELECT message FROM chat_history WHERE message IS NOT NULL), {_RAW_AND_CLEANED_SCORED}
    SELECT m.task, of_raw.label AS raw_label, of_cleaned.label AS clean_label, count(*) AS message_count
    FROM (SELECT *, unnest(['emotion', 'toxicity', 'interaction_type']) AS task FROM cleaned_rows) m
    LEFT JOIN top_classes of_raw ON of_raw.text = lower(message) AND of_raw.task = m.task
    LEFT JOIN top_classes of_cleaned ON of_cleaned.text = cleaned AND of_cleaned.task = m.task
    GROUP BY ALL"""

_TOKENS = words(
    r"regexp_replace(cleaned, '<(INTENSITY|PROFANITY|LAUGH|SAD)>', ' \0 ', 'g')"
)

UNKNOWN_TOKENS = f"""
    WITH messages AS (SELECT *, row_number() OVER () AS row_no FROM chat_history), {cleaned_cte("messages")}
    SELECT token, count(*) AS occurrences, count(DISTINCT row_no) AS message_count,
           count(DISTINCT author) AS author_count, count(DISTINCT [video_id]) AS video_count,
           min({to_utc("ts")}) AS first_ts, max({to_utc("ts")}) AS last_ts
    FROM (SELECT *, unnest({_TOKENS}) AS token FROM cleaned_rows) ANTI JOIN model_tokens USING (token)
    GROUP BY token"""

_CONDITIONS = f"""[interaction_type = 'technical_issue', interaction_type = 'viewer_request',
                  interaction_type = 'performance_feedback', {IS_TOXIC}, {IS_ENGAGED}]"""

MODEL_SWAP_ALERTS = f"""
    WITH {HISTORY}, {ALERT_RULES},
    messages AS (SELECT video_id, window_start, message, {_CONDITIONS} AS met FROM history WHERE ts IS NOT NULL),
    {labelled_cte("messages")},
    cases AS (
        SELECT video_id, window_start, unnest(string_split('{SIGNALS}', ', ')[2:]) AS signal_name,
               unnest(met) IS TRUE AS met_before, unnest({_CONDITIONS}) IS TRUE AS met_after
        FROM labelled
    ),
    minutes AS (
        SELECT video_id, signal_name, count(*) FILTER (met_before) AS stored_count,
               count(*) FILTER (met_after) AS new_count, count(*) FILTER (met_before != met_after) AS changed_count,
               floor(10000 * stored_count / if(maximum = 1, count(*), 1) + 0.5) / 10000 > threshold AS alerted,
               floor(10000 * new_count / if(maximum = 1, count(*), 1) + 0.5) / 10000 > threshold AS alerts
        FROM cases JOIN rules USING (signal_name) GROUP BY video_id, window_start, signal_name, threshold, maximum
    )
    SELECT video_id, signal_name, count(*) AS active_minutes, sum(stored_count)::BIGINT AS stored_messages,
           sum(new_count)::BIGINT AS new_messages, sum(changed_count)::BIGINT AS changed_messages,
           count(*) FILTER (alerted AND alerts) AS kept_alerts, count(*) FILTER (alerted > alerts) AS lost_alerts,
           count(*) FILTER (alerted < alerts) AS gained_alerts
    FROM minutes GROUP BY ALL"""
