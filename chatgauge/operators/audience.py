"""Audience metrics and top viewer requests. Authors are identified by exact display name."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, lag

from chatgauge.frames import filter_without_pushdown, top_n_per_group
from chatgauge.functions.times import utc_date
from chatgauge.operators.cleaning import clean_text
from chatgauge.operators.history import rollup_by_day_and_video
from chatgauge.operators.lexicon import Lexicon
from chatgauge.operators.signals import flag_messages

# 2^14 registers give a standard error of 0.8% in at most 16 KiB per sketch.
SKETCH_BITS = 14


def returning_audience(history: DataFrame) -> DataFrame:
    """Count daily authors: total, new, returning and retained from the previous day.

    Rows are first deduplicated by author and day, so high-volume authors such as bots do not skew the window.
    """
    author_days = (
        history.filter("ts IS NOT NULL AND author IS NOT NULL")
        .select("author", utc_date("ts").alias("chat_day"))
        .distinct()
    )
    return (
        author_days.withColumn(
            "last_visit",
            lag("chat_day").over(Window.partitionBy("author").orderBy("chat_day")),
        )
        .groupBy("chat_day")
        .agg(
            expr("count(*) AS chatters"),
            expr("count_if(last_visit IS NULL) AS new_chatters"),
            expr("count(last_visit) AS returning_chatters"),
            expr("count_if(datediff(chat_day, last_visit) = 1) AS from_previous_day"),
        )
    )


def approximate_chatters(history: DataFrame) -> DataFrame:
    """Estimate distinct authors at three grains by rolling up HyperLogLog sketches built per day and video.

    Author names are hashed because sketches ignore empty strings.
    """
    sketches = (
        history.filter("ts IS NOT NULL")
        .groupBy(utc_date("ts").alias("chat_day"), "video_id")
        .agg(
            expr("count(*) AS messages"),
            expr(
                f"hll_sketch_agg(if(author IS NULL, NULL, xxhash64(author)), {SKETCH_BITS}) AS authors"
            ),
        )
    )
    return rollup_by_day_and_video(
        sketches,
        expr("sum(messages) AS total_messages"),
        expr("hll_sketch_estimate(hll_union_agg(authors)) AS approx_chatters"),
    )


def get_top_requests(
    history: DataFrame, lexicon: Lexicon, top_n: int = 10
) -> DataFrame:
    """Return each video's most frequent viewer requests, grouped by cleaned text to merge spelling variants."""
    requests = clean_text(
        flag_messages(history).filter("is_request"), lexicon, output="request"
    )
    request_counts = (
        filter_without_pushdown(requests, "request != ''")
        .groupBy("video_id", "request")
        .agg(
            expr("count(*) AS message_count"),
            expr("count(DISTINCT author) AS author_count"),
        )
    )
    top_requests = top_n_per_group(
        request_counts, ["video_id"], [desc("message_count"), "request"], top_n
    )
    return top_requests.selectExpr(
        "video_id", "place", "request", "message_count", "author_count"
    )
