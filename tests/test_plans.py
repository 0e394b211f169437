"""Check the physical plan properties that the jobs rely on to scale."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql.functions import expr

from chatgauge.frames import broadcast_if_small
from chatgauge.jobs.reports import build_live_chart
from chatgauge.models.stored import StoredModels
from chatgauge.operators import chains
from chatgauge.operators.archive import extract_messages
from chatgauge.operators.cleaning import clean_text
from chatgauge.operators.dictionary import MAX_INLINE_ENTRIES, JoinedDictionary
from chatgauge.operators.episodes import attack_authors
from chatgauge.operators.fallback import apply_fallback_labels
from chatgauge.operators.lexicon import load_lexicon
from chatgauge.operators.signals import READING_COLUMNS, window_signals
from chatgauge.operators.snapshots import get_trailing_points
from chatgauge.operators.wire import decode_records
from chatgauge.plans import inputs
from chatgauge.plans.catalog import QUERIES
from chatgauge.sources.storage import Folder
from chatgauge.sources.tables import read_table
from chatgauge.streaming.replay import ReplayRate
from tests.support import assert_same_rows, time_at, settings


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def count_shuffles(plan):
    return len(re.findall(r"(?<!Broadcast)Exchange ", plan))


@pytest.fixture
def at_scale(spark, data_dir, monkeypatch):
    """Yield a function that returns a query's physical plan with each table's size mocked to 1 TiB."""
    monkeypatch.setattr(Folder, "size", lambda folder: 1 << 40)
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1_000}):
        yield lambda name: get_query_plan(QUERIES[name](spark, data_dir))


@pytest.mark.parametrize(
    "name",
    [
        "chat_decode",
        "clean_text",
        "token_encode",
        "augment_keyboard",
        "snapshot_read",
        "softmax_argmax",
        "train_test_split",
    ],
)
def test_row_level_queries_have_no_shuffles_or_python_udfs(at_scale, name):
    plan = at_scale(name)
    assert count_shuffles(plan) == 0 and "Python" not in plan


def test_all_three_models_share_one_arrow_udf_without_shuffling(at_scale):
    plan = at_scale("enrich_messages")
    assert (
        count_shuffles(plan),
        plan.count("ArrowEvalPython"),
        plan.count("pool_token_vectors"),
    ) == (0, 1, 1)


def test_signals_use_column_pruning_filter_pushdown_and_partial_aggregation(at_scale):
    plan = at_scale("signal_alerts")
    assert count_shuffles(plan) == 1 and "partial_count" in plan
    assert (
        "struct<video_id:string,ts:timestamp,emotion:string,toxicity:string,interaction_type:string>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(ts)]" in plan


@pytest.mark.parametrize(
    "name",
    ["dashboard_trailing_history", "top_viewer_requests", "toxic_attack_authors"],
)
def test_top_n_queries_apply_window_group_limit_before_shuffle(at_scale, name):
    assert re.search(r"WindowGroupLimit .*Partial", at_scale(name))


@pytest.mark.parametrize(
    ("name", "costly"),
    [
        ("snapshot_read", "StructField(documents"),
        ("chat_pages_flatten", "StructField(documents"),
        ("top_viewer_requests", "http|www"),
    ],
)
def test_filters_do_not_duplicate_expensive_expressions(at_scale, name, costly):
    assert at_scale(name).count(costly) == 1


@pytest.mark.parametrize(
    ("name", "tables"),
    [("toxic_attack_authors", 1), ("label_trend_daily", 1), ("label_distribution", 3)],
)
def test_self_join_with_aggregate_scans_each_table_once(spark, data_dir, name, tables):
    result = QUERIES[name](spark, data_dir)
    result.collect()
    assert get_query_plan(result).split("Initial Plan")[0].count("FileScan") == tables


def looked_up_texts(rows):
    dictionary = JoinedDictionary(rows.selectExpr("string(id) AS key", "id AS value"))
    return dictionary.look_up(rows, expr("array(string(hot_key))"), "found")


def messages_of_captures(rows):
    response = '{"items": [{"liveStreamingDetails": {"activeLiveChatId": "c"}}]}'
    body = '{"items": [{"id": "%d", "snippet": {}, "authorDetails": {}}]}'
    responses_df = rows.selectExpr(
        "*",
        "200 AS http_status",
        "'v' AS video_input",
        "'t' AS topic",
        "ts AS fetched_at",
    )
    return extract_messages(
        responses_df.selectExpr(
            "*", "id AS capture_id", f"'{response}' AS video_response"
        ),
        responses_df.selectExpr(
            "*",
            "id AS page_id",
            "hot_key AS capture_id",
            f"printf('{body}', id) AS body",
        ),
    )


def authors_of_attacks(rows):
    labels = ["'' AS emotion", "'severe_toxic' AS toxicity", "'' AS interaction_type"]
    return attack_authors(
        rows.selectExpr(
            "string(hot_key) AS video_id", "string(id) AS author", "ts", *labels
        )
    )


def messages_of_failed_batches(rows):
    labelled_df = rows.selectExpr(
        "*", "'' AS emotion", "'' AS toxicity", "'' AS interaction_type"
    )
    return apply_fallback_labels(
        labelled_df, rows.selectExpr("id AS hot_key"), ["hot_key"]
    )


def pages_of_tokens(rows):
    body = """printf('{"nextPageToken": "%d"}', id) AS body"""
    columns = [
        "id AS page_id",
        "0L AS capture_id",
        "string(hot_key) AS page_token",
        "200 AS http_status",
        body,
    ]
    return chains._build_page_links(rows.selectExpr(*columns))


def pages_of_ancestors(rows):
    columns = [
        "id AS page_id",
        "0L AS capture_id",
        "hot_key AS ancestor",
        "1L AS depth",
    ]
    links_df = rows.selectExpr(*columns, "false AS rooted", "false AS from_start")
    return chains._resolve_links_across_blocks(links_df, links_df)


@pytest.mark.parametrize(
    "join",
    [
        looked_up_texts,
        messages_of_captures,
        authors_of_attacks,
        messages_of_failed_batches,
        pages_of_tokens,
        pages_of_ancestors,
    ],
)
def test_aqe_splits_skewed_join_partitions(spark, join):
    skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id div 20) AS hot_key", "timestamp_seconds(0) AS ts"
    )
    scaled_down_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 1.2,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with settings(spark, scaled_down_conf):
        joined_df = join(skewed_df)
        assert joined_df.toArrow().num_rows > 10_000
        assert "skew=true" in get_query_plan(joined_df)


@pytest.mark.parametrize(
    "name", ["classify_embedding", "softmax_argmax", "label_encode"]
)
def test_heads_and_label_maps_are_broadcast_with_auto_broadcast_disabled(
    spark, at_scale, name
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert "SortMergeJoin" not in at_scale(name)


@pytest.mark.parametrize(
    ("value", "is_small"),
    [("'x'", True), ("space(999)", False), ("sequence(1, 999)", False)],
)
def test_broadcast_if_small_accounts_for_row_width(spark, value, is_small):
    lookup_df = broadcast_if_small(
        spark.range(3).selectExpr("id", f"{value} AS value"), max_bytes=1_000
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert (
            "BroadcastHashJoin" in get_query_plan(spark.range(9).join(lookup_df, "id"))
        ) == is_small


@pytest.mark.parametrize(
    ("extra_terms", "max_broadcast_values"), [(0, 1 << 24), (MAX_INLINE_ENTRIES + 1, 1)]
)
def test_streaming_decode_clean_and_label_match_batch_at_any_dictionary_size(
    spark, tiny_dir, tmp_path, extra_terms, max_broadcast_values
):
    # Pad the lexicon with synthetic terms that appear in no message.
    padding_df = spark.range(extra_terms).selectExpr(
        "-1 - id", "'gamer'", "concat('unused_', id)", "'word'"
    )
    lexicon = load_lexicon(read_table(spark, tiny_dir, "lexicon").union(padding_df))
    assert isinstance(lexicon.gamer, JoinedDictionary) == bool(extra_terms)
    model_tables = (
        read_table(spark, tiny_dir, name) for name in ("model_tokens", "model_heads")
    )
    models = StoredModels(*model_tables, max_broadcast_values=max_broadcast_values)
    topics = inputs.open_recorded_topics(spark, tiny_dir, ReplayRate(least_triggers=2))
    writer = models.label(
        clean_text(decode_records(topics.stream()), lexicon)
    ).writeStream.trigger(availableNow=True)
    writer.start(
        str(tmp_path / "out"),
        "parquet",
        checkpointLocation=str(tmp_path / "checkpoint"),
    ).awaitTermination()
    cleaned_df = clean_text(
        decode_records(topics.read()), inputs.read_lexicon(spark, tiny_dir)
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")),
        inputs.load_served_models(spark, tiny_dir).label(cleaned_df),
    )
