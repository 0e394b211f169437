"""Parsing the collector's archive of raw API responses to video lookups and chat polls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, from_json, when

from chatgauge.frames import with_column_no_pushdown
from chatgauge.functions.json_objects import parse_object
from chatgauge.functions.links import VideoSite, video_id
from chatgauge.operators.wire import MESSAGE_COLUMNS

PLATFORM = "youtube"

_VIDEO_SCHEMA = "liveStreamingDetails struct<activeLiveChatId: string>"
_ITEM_SCHEMA = "id string, snippet struct<displayMessage: string>, authorDetails struct<displayName: string>"


def resolve_videos(captures: DataFrame, site: VideoSite = VideoSite()) -> DataFrame:
    """Add the ``video_id`` extracted from each capture's user-entered ``video_input``."""
    return captures.withColumn("video_id", video_id("video_input", site))


def find_live_chats(captures: DataFrame) -> DataFrame:
    """Add each capture's active ``chat_id`` and an ``outcome``: either ``live`` or the reason no chat was found."""
    response = when(
        expr("http_status = 200"), parse_object("video_response", "items array<string>")
    )
    first_video = f"from_json(get(_response.items, 0), '{_VIDEO_SCHEMA}')"
    chat_id = expr(f"nullif({first_video}.liveStreamingDetails.activeLiveChatId, '')")
    outcome = expr("""CASE WHEN _response IS NULL THEN 'api_error'
                WHEN _response.items IS NULL OR size(_response.items) = 0 THEN 'not_found'
                WHEN chat_id IS NULL THEN 'no_chat'
                ELSE 'live' END""")
    parsed = with_column_no_pushdown(captures, "_response", response)
    return (
        parsed.withColumn("chat_id", chat_id)
        .withColumn("outcome", outcome)
        .drop("_response")
    )


def parse_valid_pages(pages: DataFrame, schema: str) -> DataFrame:
    """Parse successful poll responses into a ``page`` struct with the given ``schema``, dropping malformed bodies."""
    parsed = with_column_no_pushdown(
        pages.filter("http_status = 200"), "page", parse_object("body", schema)
    )
    return parsed.filter("page IS NOT NULL").drop("body")


def _is_present(field: str) -> str:
    """Build a SQL presence check for a field. Type mismatches also parse as null, so nulls are re-parsed as strings."""
    return f"(item.{field} IS NOT NULL OR from_json(item_text, '{field} string').{field} IS NOT NULL)"


def flatten_pages(pages: DataFrame) -> DataFrame:
    """Explode valid pages into one message per complete item, with ``page_id``, ``item_no`` and ``capture_id``.

    Pages archived more than once are deduplicated. This happens last to avoid shuffling the large response bodies.
    """
    items = parse_valid_pages(pages, "items array<string>").selectExpr(
        "*", "posexplode(page.items) AS (item_no, item_text)"
    )
    return (
        with_column_no_pushdown(items, "item", from_json("item_text", _ITEM_SCHEMA))
        .filter(
            f"item.id IS NOT NULL AND {_is_present('snippet')} AND {_is_present('authorDetails')}"
        )
        .selectExpr(
            "page_id",
            "item_no",
            "capture_id",
            "item.id AS message_id",
            "item.authorDetails.displayName AS author",
            "item.snippet.displayMessage AS message",
            "fetched_at AS ts",
            f"'{PLATFORM}' AS platform",
        )
        .distinct()
    )


def extract_messages(
    captures: DataFrame, pages: DataFrame, site: VideoSite = VideoSite()
) -> DataFrame:
    """Return all messages from captures with an active chat, along with their destination ``topic``.

    The captures table grows with the archive, so the join has no broadcast hint. Once it is too large to broadcast,
    adaptive query execution splits the skewed partitions of very large captures across tasks.
    """
    live_captures = resolve_videos(
        find_live_chats(captures).filter("chat_id IS NOT NULL"), site
    )
    return (
        flatten_pages(pages)
        .withColumnRenamed("message_id", "id")
        .join(live_captures.select("capture_id", "topic", "video_id"), "capture_id")
        .selectExpr("topic", *MESSAGE_COLUMNS)
    )
