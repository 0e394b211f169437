"""DuckDB reference queries for :mod:`chatgauge.plans.ingest`."""

from chatgauge.plans.shared_sql import DECODED, parse_json_object, trimmed, to_utc

VIDEO_IDS = rf"""
    WITH links AS (
        SELECT *, unnest(regexp_extract({trimmed("video_input")},
                         '^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)([^?#]*)\??([^#]*)', ['host', 'path', 'query']))
        FROM captures
    ),
    parts AS (
        SELECT *, string_split(path, '/') AS segments,
               list_filter(string_split(query, '&'), lambda pair: pair LIKE 'v=_%')[1][3:] AS parameter
        FROM links
    )
    SELECT capture_id,
           CASE WHEN NOT contains(video_input, '/') THEN {trimmed("video_input")}
                WHEN contains(host, 'vidtube.example') THEN
                    CASE WHEN parameter IS NOT NULL THEN url_decode(replace(parameter, '+', ' '))
                         WHEN segments[2] IN ('live', 'shorts') AND len(segments) > 2 THEN segments[3]
                         ELSE video_input END
                WHEN contains(host, 'vdt.example') THEN ltrim(path, '/')
                ELSE video_input END AS video_id
    FROM parts"""

LIVE_CHATS = f"""
    SELECT capture_id, nullif(response ->> '$.items[0].liveStreamingDetails.activeLiveChatId', '') AS chat_id,
           CASE WHEN response IS NULL THEN 'api_error'
                WHEN coalesce(json_array_length(response, '$.items'), 0) = 0 THEN 'not_found'
                WHEN chat_id IS NULL THEN 'no_chat'
                ELSE 'live' END AS outcome
    FROM (SELECT capture_id, CASE WHEN http_status = 200 THEN {parse_json_object("video_response")} END AS response
          FROM captures)"""

_VALID_PAGES = f"""
    good_pages AS (
        SELECT DISTINCT page_id, capture_id, page_token, fetched_at, {parse_json_object("body")} AS page
        FROM chat_pages WHERE http_status = 200 AND page IS NOT NULL
    )"""

PAGE_ITEMS = f"""
    WITH {_VALID_PAGES},
    items AS (
        SELECT *, generate_subscripts(page -> '$.items[*]', 1) - 1 AS item_no, unnest(page -> '$.items[*]') AS item
        FROM good_pages
    )
    SELECT page_id, item_no::INT AS item_no, capture_id, item ->> 'id' AS message_id,
           item ->> '$.authorDetails.displayName' AS author, item ->> '$.snippet.displayMessage' AS message,
           {to_utc("fetched_at")} AS ts, 'youtube' AS platform
    FROM items
    WHERE (item ->> 'id') IS NOT NULL AND (item ->> 'snippet') IS NOT NULL AND (item ->> 'authorDetails') IS NOT NULL"""

PAGE_CHAINS = f"""
    WITH RECURSIVE {_VALID_PAGES},
    links AS (
        SELECT p.page_id, p.capture_id, p.page_token, min(earlier.page_id) AS predecessor
        FROM good_pages p
        LEFT JOIN good_pages earlier
               ON earlier.capture_id = p.capture_id AND nullif(earlier.page ->> 'nextPageToken', '') = p.page_token
        GROUP BY ALL
    ),
    chains AS (
        SELECT page_id, page_id AS first_page_id, 0::BIGINT AS depth, page_token IS NULL AS from_start
        FROM links WHERE predecessor IS NULL
        UNION ALL
        SELECT links.page_id, first_page_id, depth + 1, from_start
        FROM chains JOIN links ON predecessor = chains.page_id
    )
    SELECT page_id, capture_id, first_page_id, depth, coalesce(from_start, false) AS from_start
    FROM links LEFT JOIN chains USING (page_id)"""

PUBLISHED_MESSAGES = f"""
    SELECT topic, nullif(video_id, '') AS record_key, message_id, video_id, author, message, ts, platform
    FROM ({PAGE_ITEMS})
    JOIN captures USING (capture_id) JOIN ({VIDEO_IDS}) USING (capture_id) JOIN ({LIVE_CHATS}) USING (capture_id)
    WHERE outcome = 'live'"""

DECODED_RECORDS = f"WITH {DECODED} SELECT * EXCLUDE (arrived_at) FROM decoded"

RECORD_FAULTS = f"""
    WITH {DECODED}
    SELECT topic, count(*) AS record_count, count(*) FILTER (is_malformed) AS malformed,
           count(*) FILTER (id IS NULL) - malformed AS no_id,
           count(*) FILTER (ts IS NULL) - malformed AS no_ts,
           count(*) FILTER (message IS NULL) - malformed AS no_message,
           count(*) FILTER (video_id IS NULL OR video_id = '') - malformed AS no_video,
           count(*) FILTER (arrived_at > ts + INTERVAL 120 SECOND) AS late,
           count(id) - count(DISTINCT (video_id, id)) FILTER (id IS NOT NULL) AS resent
    FROM decoded GROUP BY topic"""

CAPTURE_HEALTH = f"""
    WITH polls AS (
        SELECT *, page IS NULL AS failed,
               CASE WHEN failed THEN 5000
                    WHEN json_type(page, '$.pollingIntervalMillis') IN ('UBIGINT', 'BIGINT')
                        THEN (page ->> 'pollingIntervalMillis')::BIGINT
                    ELSE 3000 END AS wait
        FROM (SELECT DISTINCT page_id, capture_id, epoch_us(fetched_at) AS micros,
                     CASE WHEN http_status = 200 THEN {parse_json_object("body")} END AS page
              FROM chat_pages)
    ),
    ordered AS (
        SELECT *, lead(micros) OVER by_time - micros - 1000 * wait AS overdue, count(page) OVER by_time AS run
        FROM polls WINDOW by_time AS (PARTITION BY capture_id ORDER BY micros, page_id)
    ),
    polling AS (
        SELECT capture_id, count(*) AS polls, count(*) FILTER (failed) AS failures, max(run_length) AS longest,
               max(overdue) AS max_overdue_micros,
               last(CASE WHEN failed THEN 'failing' WHEN (page ->> 'nextPageToken') != '' THEN 'open' ELSE 'ended' END
                    ORDER BY micros, page_id) AS state
        FROM (SELECT *, count(*) FILTER (failed) OVER (PARTITION BY capture_id, run) AS run_length FROM ordered)
        GROUP BY capture_id
    ),
    messages AS (
        SELECT capture_id, count(*) AS messages, count(DISTINCT message_id) AS ids FROM ({PAGE_ITEMS}) GROUP BY ALL
    )
    SELECT capture_id, outcome, coalesce(polls, 0) AS poll_count, coalesce(failures, 0) AS failed_polls,
           coalesce(longest, 0) AS longest_failure_run, coalesce(messages.messages, 0) AS message_count,
           message_count - coalesce(ids, 0) AS repeated_messages, max_overdue_micros,
           coalesce(state, 'no_polls') AS end_state
    FROM ({LIVE_CHATS}) LEFT JOIN polling USING (capture_id) LEFT JOIN messages USING (capture_id)"""
