"""DuckDB reference queries for :mod:`chatgauge.plans.scoring`."""

from chatgauge.plans.shared_sql import (
    DECODED,
    labelled_cte,
    scored,
    time_bucket,
    trimmed,
    words,
)

_SCORED_CORPUS = scored("SELECT lower(message) AS text FROM labeled_chat")


def _aggregate_per_dimension(aggregate: str, vectors: str) -> str:
    values = f"list_transform({vectors}, lambda vector: vector[dimension]::DOUBLE)"
    return f"list_transform(token_vectors[1], lambda _, dimension: coalesce({aggregate}({values}), 0))"


RECORD_LABELS = f"""
    WITH {DECODED}, {labelled_cte("decoded")}
    SELECT topic, partition_no, record_offset, emotion, toxicity, interaction_type FROM labelled"""

RECORD_LABELS_WITH_FALLBACK = f"""
    WITH {DECODED}, {labelled_cte("decoded")}
    SELECT topic, partition_no, record_offset, if(inference_failed, 'neutral', emotion) AS emotion,
           if(inference_failed, 'unknown', toxicity) AS toxicity,
           if(inference_failed, 'other', interaction_type) AS interaction_type, inference_failed
    FROM (SELECT *, bool_or((len({words("message")}) > 512) IS TRUE) OVER batch AS inference_failed
          FROM labelled WINDOW batch AS (PARTITION BY topic, {time_bucket("arrived_at", 2)}))"""

INTERACTION_CLASSES = f"""
    WITH {_SCORED_CORPUS}
    SELECT row_id, token_count::INT AS token_count, class_index, label AS predicted, probability AS confidence
    FROM labeled_chat LEFT JOIN top_classes ON text = lower(message) AND task = 'interaction_type'"""

CLASS_PROBABILITIES = f"""
    WITH {_SCORED_CORPUS}
    SELECT row_id, list(probability ORDER BY class_index) FILTER (task = 'toxicity') AS toxicity_probabilities,
           list(probability ORDER BY class_index) FILTER (task = 'emotion') AS emotion_probabilities
    FROM labeled_chat LEFT JOIN class_scores ON text = lower(message) GROUP BY row_id"""

SENTENCE_VECTORS = f"""
    SELECT output_id, list_sum(attention_mask)::BIGINT AS real_tokens,
           {_aggregate_per_dimension("list_avg", "list_where(token_vectors, attention_mask::BOOLEAN[])")} AS sentence_vector
    FROM model_outputs"""

UNMASKED_POOLS = f"""
    SELECT output_id, token_vectors[1]::DOUBLE[] AS first_token,
           {_aggregate_per_dimension("list_avg", "token_vectors")} AS mean_vector,
           mean_vector || {_aggregate_per_dimension("list_max", "token_vectors")} AS mean_max
    FROM model_outputs"""

SENTENCE_VECTOR_CLASSES = f"""
    SELECT output_id, task, class_index, {trimmed("class_name")} AS predicted
    FROM model_outputs JOIN ({SENTENCE_VECTORS}) USING (output_id) LEFT JOIN model_heads USING (task)
    QUALIFY row_number() OVER (
        PARTITION BY output_id ORDER BY bias + list_dot_product(weights::DOUBLE[], sentence_vector) DESC, class_index
    ) = 1"""

LOGIT_CLASSES = f"""
    WITH weighted AS (
        SELECT *, list_transform(logits, lambda logit: exp(logit::DOUBLE - list_max(logits))) AS odds,
               (list_position(logits, list_max(logits)) - 1)::INT AS class_index
        FROM model_outputs
    )
    SELECT output_id,
           list_transform(odds, lambda odd: if(odd / list_sum(odds) < 1e-300, 0, odd / list_sum(odds)))
               AS probabilities,
           class_index, 1 / list_sum(odds) AS confidence, {trimmed("class_name")} AS predicted
    FROM weighted LEFT JOIN model_heads USING (task, class_index)"""

GROUND_TRUTH_LABEL_NAMES = f"""
    SELECT output_id, o.task, label_index, {trimmed("class_name")} AS label
    FROM model_outputs o LEFT JOIN model_heads h ON h.task = o.task AND class_index = label_index"""
