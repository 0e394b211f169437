"""Compare each deterministic query with its DuckDB reference SQL."""

import pytest

from chatgauge.plans import (
    corpus_sql,
    dashboard_sql,
    evaluation_sql,
    history_sql,
    ingest_sql,
    live_sql,
    scoring_sql,
    signals_sql,
    text_sql,
)
from tests.support import assert_same_rows, run_selected_queries, run_sql

EXPECTED_SQL = {
    "video_id_resolve": ingest_sql.VIDEO_IDS,
    "live_chat_lookup": ingest_sql.LIVE_CHATS,
    "chat_pages_flatten": ingest_sql.PAGE_ITEMS,
    "page_chain_order": ingest_sql.PAGE_CHAINS,
    "capture_health_report": ingest_sql.CAPTURE_HEALTH,
    "chat_ingest_publish": ingest_sql.PUBLISHED_MESSAGES,
    "chat_decode": ingest_sql.DECODED_RECORDS,
    "wire_quality_report": ingest_sql.RECORD_FAULTS,
    "chat_stream_source": live_sql.PARTITION_OFFSETS,
    "live_signals_stream": live_sql.BATCH_SIGNALS,
    "live_chat_history_stream": live_sql.MESSAGE_HISTORY,
    "live_snapshot_stream": live_sql.LATEST_BATCHES,
    "live_dashboard_chart": live_sql.TRAILING_BATCHES,
    "live_history_report": live_sql.STREAMED_SIGNAL_ROLLUP,
    "live_stream_resume": live_sql.TOTALS_WITHOUT_RESTARTS,
    "live_stream_sink_failure": live_sql.TOTALS_WITHOUT_FAULTS,
    "stream_window_signals": live_sql.ON_TIME_MINUTE_SIGNALS,
    "stream_sliding_signals": live_sql.SLIDING_SIGNALS,
    "stream_alert_episodes": live_sql.ON_TIME_EPISODES,
    "stream_dedup_messages": live_sql.DEDUPLICATED_RECORDS,
    "signal_flags": signals_sql.MESSAGE_FLAGS,
    "window_signals": signals_sql.MINUTE_SIGNALS,
    "signal_alerts": signals_sql.MINUTE_ALERTS,
    "latest_signals": signals_sql.LATEST_MINUTES,
    "trailing_history": signals_sql.TRAILING_MINUTES,
    "alert_episodes": signals_sql.ALERT_EPISODES,
    "toxic_attack_authors": signals_sql.ATTACK_AUTHORS,
    "viral_highlights": signals_sql.VIRAL_HIGHLIGHTS,
    "threshold_sweep": signals_sql.ALERTS_PER_THRESHOLD,
    "batch_signals_legacy": signals_sql.PER_SECOND_SIGNALS,
    "archive_replay_signals": signals_sql.ARCHIVE_SIGNALS,
    "snapshot_read": dashboard_sql.DECODED_SNAPSHOTS,
    "signal_format": dashboard_sql.FORMATTED_SNAPSHOTS,
    "dashboard_status": dashboard_sql.DASHBOARD_TILES,
    "dashboard_trailing_history": dashboard_sql.CHART_POINTS,
    "dashboard_freshness": dashboard_sql.SNAPSHOT_AGES,
    "snapshot_upsert": dashboard_sql.MERGED_SNAPSHOTS,
    "history_rollup": history_sql.SIGNAL_ROLLUP,
    "video_summary": history_sql.VIDEO_SUMMARIES,
    "label_trend_daily": history_sql.DAILY_LABEL_SHARES,
    "returning_audience": history_sql.DAILY_CHATTERS,
    "top_viewer_requests": history_sql.TOP_REQUESTS,
    "signal_history_load": history_sql.HOURLY_SIGNALS,
    "history_relabel": history_sql.REPAIRED_HISTORY,
    "history_replay_cleanup": history_sql.COMPACTED_HISTORY,
    "text_basic_normalize": text_sql.BASIC_NORMAL_FORM,
    "strip_urls_mentions": text_sql.WITHOUT_LINKS_AND_MENTIONS,
    "emoticon_tags": text_sql.WITH_EMOTICON_TAGS,
    "char_flood_collapse": text_sql.WITH_COLLAPSED_LETTERS,
    "emoji_flood_collapse": text_sql.WITHOUT_REPEATED_EMOJI,
    "noise_strip": text_sql.WITHOUT_NOISE,
    "word_flood_collapse": text_sql.WITHOUT_REPEATED_WORDS,
    "tag_tighten": text_sql.WITHOUT_TAG_WHITESPACE,
    "slang_tags": text_sql.WITH_SLANG_TAGS,
    "gamer_terms_map": text_sql.WITH_PLAIN_GAMING_TERMS,
    "teencode_map": text_sql.WITH_EXPANDED_ABBREVIATIONS,
    "clean_text": text_sql.CLEANED_MESSAGES,
    "token_encode": text_sql.ENCODED_MESSAGES,
    "labeled_csv_scan": corpus_sql.LOADED_CSV,
    "dedup_rows": corpus_sql.DISTINCT_ROWS,
    "dedup_messages": corpus_sql.FIRST_ROW_PER_MESSAGE,
    "label_exclude": corpus_sql.VALID_LABEL_ROWS,
    "corpus_cleaning_audit": corpus_sql.LAST_MESSAGES_CLEANED,
    "chat_corpus_prepare": corpus_sql.PREPARED_CORPUS,
    "corpus_head": corpus_sql.FIRST_PREPARED_ROWS,
    "label_distribution": corpus_sql.LABEL_FREQUENCIES,
    "dataset_harmonize": corpus_sql.HARMONIZED_ROWS,
    "label_domain": corpus_sql.LABEL_MAPS,
    "label_encode": corpus_sql.ENCODED_LABELS,
    "enrich_messages": scoring_sql.RECORD_LABELS,
    "enrich_fallback": scoring_sql.RECORD_LABELS_WITH_FALLBACK,
    "classify_sequence": scoring_sql.INTERACTION_CLASSES,
    "classify_proba": scoring_sql.CLASS_PROBABILITIES,
    "embedding_mean_pool": scoring_sql.SENTENCE_VECTORS,
    "embedding_pool_modes": scoring_sql.UNMASKED_POOLS,
    "classify_embedding": scoring_sql.SENTENCE_VECTOR_CLASSES,
    "softmax_argmax": scoring_sql.LOGIT_CLASSES,
    "label_decode": scoring_sql.GROUND_TRUTH_LABEL_NAMES,
    "model_report": evaluation_sql.MODEL_SCORES,
    "eval_class_report": evaluation_sql.CLASS_SCORES,
    "eval_example_losses": evaluation_sql.EXAMPLE_LOSSES,
    "eval_loss": evaluation_sql.MODEL_LOSSES,
    "served_model_report": evaluation_sql.SERVED_MODEL_SCORES,
    "raw_vs_clean_labels": evaluation_sql.LABEL_SHIFTS,
    "lexicon_gap_report": evaluation_sql.UNKNOWN_TOKENS,
    "model_swap_backtest": evaluation_sql.MODEL_SWAP_ALERTS,
}


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    return run_selected_queries(request, spark, data_dir)


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_query_matches_sql(results, data_dir, name):
    expected = run_sql(EXPECTED_SQL[name], data_dir)
    assert expected.num_rows > 0
    assert_same_rows(results[name].result(), expected)
