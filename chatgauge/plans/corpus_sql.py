"""DuckDB reference queries for :mod:`chatgauge.plans.corpus`."""

from chatgauge.plans.text_sql import cleaned_cte, token_ids

_CONTENT_COLUMNS = "message, emotion, toxicity, interaction_type"
_HAS_VALID_LABEL = "emotion IS DISTINCT FROM 'viewer_request'"
_IS_FIRST_PER_MESSAGE = "row_id = min(row_id) OVER (PARTITION BY message)"

LOADED_CSV = "SELECT row_id, nullif(COLUMNS(* EXCLUDE (row_id)), '') FROM labeled_chat"

DISTINCT_ROWS = f"SELECT min(row_id) AS row_id, {_CONTENT_COLUMNS}, count(*) AS copies FROM labeled_chat GROUP BY ALL"

FIRST_ROW_PER_MESSAGE = f"SELECT * FROM labeled_chat QUALIFY {_IS_FIRST_PER_MESSAGE}"

VALID_LABEL_ROWS = f"SELECT * FROM labeled_chat WHERE {_HAS_VALID_LABEL}"

LAST_MESSAGES_CLEANED = f"""
    WITH last_rows AS (
        SELECT min(row_id) AS row_id, message FROM ({LOADED_CSV}) WHERE {_HAS_VALID_LABEL}
        GROUP BY {_CONTENT_COLUMNS} ORDER BY 1 DESC LIMIT 200
    ),
    {cleaned_cte("last_rows")}
    SELECT * FROM cleaned_rows"""

PREPARED_CORPUS = f"SELECT * FROM (FROM ({LOADED_CSV}) QUALIFY {_IS_FIRST_PER_MESSAGE}) WHERE {_HAS_VALID_LABEL}"

FIRST_PREPARED_ROWS = f"{PREPARED_CORPUS} ORDER BY row_id LIMIT 13000"

LABEL_FREQUENCIES = """
    WITH cells AS (
        SELECT 'labeled_chat.emotion' AS label_column, emotion AS label FROM labeled_chat
        UNION ALL SELECT 'labeled_chat.toxicity', toxicity FROM labeled_chat
        UNION ALL SELECT 'labeled_chat.interaction_type', interaction_type FROM labeled_chat
        UNION ALL SELECT 'sentiment_corpus.class_label', class_label FROM sentiment_corpus
        UNION ALL SELECT 'emotion_corpus.emotion', emotion FROM emotion_corpus
    )
    SELECT * FROM (SELECT label_column, label, count(*) AS label_rows FROM cells WHERE label IS NOT NULL GROUP BY ALL)
    JOIN (SELECT label_column, count(*) AS table_rows, count(DISTINCT label) AS distinct_labels FROM cells GROUP BY ALL)
    USING (label_column)"""

_EXTERNAL_CORPORA = """
    SELECT 'sentiment', row_id, data_text, class_label, split_name FROM sentiment_corpus
    UNION ALL SELECT 'emotion', row_id, sentence, emotion, NULL FROM emotion_corpus"""

HARMONIZED_ROWS = f"""
    SELECT 'chat' AS dataset, min(row_id) AS row_id, message AS text, emotion AS label, NULL::VARCHAR AS given_split
    FROM labeled_chat GROUP BY message, emotion
    UNION ALL {_EXTERNAL_CORPORA}"""

ENCODED_LABELS = f"""
    SELECT dataset, row_id, label,
           if(label IS NULL, NULL, dense_rank() OVER (PARTITION BY dataset ORDER BY label) - 1)::INT AS label_id,
           (count(DISTINCT label) OVER (PARTITION BY dataset))::INT AS class_count
    FROM ({HARMONIZED_ROWS})"""

LABEL_MAPS = f"SELECT DISTINCT dataset, label, label_id FROM ({ENCODED_LABELS}) WHERE label IS NOT NULL"

# Expected training set rows, excluding the random train/test split assignment.
TRAINING_ROWS = f"""
    WITH sources AS (
        SELECT * FROM (
            SELECT 'chat' AS dataset, row_id, message, emotion AS label, NULL AS given_split FROM ({PREPARED_CORPUS})
            UNION ALL {_EXTERNAL_CORPORA}
        ) WHERE label IS NOT NULL
    ),
    {cleaned_cte("sources")}
    SELECT dataset, row_id, label, (dense_rank() OVER (PARTITION BY dataset ORDER BY label) - 1)::INT AS label_id,
           cleaned, input_ids, attention_mask
    FROM cleaned_rows JOIN ({token_ids("cleaned_rows", "dataset, row_id")}) USING (dataset, row_id)"""
