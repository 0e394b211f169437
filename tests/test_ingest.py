"""Test ingestion of URLs, archived polls and wire records. All URLs, messages and malformed payloads are synthetic."""

import json
import random
from datetime import datetime, timezone

import pytest
from pyspark.errors import AnalysisException

from chatgauge.functions.links import VideoSite, video_id
from chatgauge.functions.times import parse_timestamp
from chatgauge.jobs.ingest import audit_records, publish_history
from chatgauge.operators.archive import find_live_chats, flatten_pages
from chatgauge.operators.chains import resolve_page_chains
from chatgauge.operators.snapshots import decode_snapshots
from chatgauge.operators.wire import MESSAGE_COLUMNS, decode_records
from chatgauge.plans import ingest
from chatgauge.sources.tables import read_table
from chatgauge.sources.topics import FileTopics
from tests.support import (
    apply_to_texts,
    assert_approx_quantile,
    assert_same_rows,
    time_at,
    collect_dicts,
    settings,
    table,
    collect_sorted_tuples,
)

# Synthetic injection suffixes that try to close any JSON wrapper the parser adds around a payload.
JSON_INJECTION_SUFFIXES = [
    '],"a":[1',
    '],"closed":true} junk',
    ',{"_seal":0}]}',
    ',{"_seal":null}],"documents":[{}',
]

UNCHANGED = object()


def make_wire_df(spark, values):
    encoded = [value.encode() if isinstance(value, str) else value for value in values]
    return table(
        spark,
        "chat_wire",
        [
            ("t", 0, offset, time_at(), b"key", value)
            for offset, value in enumerate(encoded)
        ],
    )


def test_extract_video_id(spark):
    cases = {
        None: None,
        "": "",
        "\xa0 abc\t": "abc",
        "https://www.tube.example/watch?t=5&v=abc#v=x": "abc",
        " //tube.example:8443/watch?q=a b&v=&vv=no&v=a%2Bb+c%C3%A9 ": "a+b cé",
        "https://tube.example/watch?v=100%+%zz%4": "100% %zz%4",
        "https://tube.example/live/abc/more?v=": "abc",
        "https://m.tube.example/shorts/": "",
        "https://tube.example?v=a=b": "a=b",
        "https://tu.example//abc/def?t=5": "abc/def",
        "https://tu.example": "",
        "https://tube.example/live": UNCHANGED,
        "https://tube.example/watch#?v=abc": UNCHANGED,
        "https://tube.example.tu.example/abc": UNCHANGED,
        "https://TUBE.EXAMPLE/watch?v=abc": UNCHANGED,
        " tube.example/watch?v=abc ": UNCHANGED,
        "https://[other/tube.example?v=abc": UNCHANGED,
    }
    video_ids = apply_to_texts(
        spark, video_id("text", VideoSite("tube.example", "tu.example")), list(cases)
    )
    assert video_ids == [
        text if expected is UNCHANGED else expected for text, expected in cases.items()
    ]


def test_chat_lookup_outcomes(spark):
    live_item = '{"liveStreamingDetails": {"activeLiveChatId": " c1 "}}'
    cases = [
        (200, f'{{"items": [{live_item}, 5]}}', " c1 ", "live"),
        (200, f'{{"items": [{{}}, {live_item}]}}', None, "no_chat"),
        (200, f'{{"items": [null, {live_item}]}}', None, "no_chat"),
        (
            200,
            '{"items": [{"liveStreamingDetails": {"activeLiveChatId": ""}}]}',
            None,
            "no_chat",
        ),
        (200, '{"items": [{"liveStreamingDetails": 7}]}', None, "no_chat"),
        (200, '{"items": []}', None, "not_found"),
        (200, f'{{"items": {live_item}}}', None, "not_found"),
        (200, "{}", None, "not_found"),
        (200, f'{{"items": [{live_item}], "pageInfo"', None, "api_error"),
        (200, "[]", None, "api_error"),
        *(
            (200, f'{{"items": [{live_item}]}}{suffix}', None, "api_error")
            for suffix in JSON_INJECTION_SUFFIXES
        ),
        (200, None, None, "api_error"),
        (403, f'{{"items": [{live_item}]}}', None, "api_error"),
        (None, f'{{"items": [{live_item}]}}', None, "api_error"),
    ]
    captures_df = table(
        spark,
        "captures",
        [
            (capture_id, "v", "t", time_at(), *case[:2])
            for capture_id, case in enumerate(cases)
        ],
    )
    actual = collect_sorted_tuples(
        find_live_chats(captures_df), "capture_id", "chat_id", "outcome"
    )
    assert [row[1:] for row in actual] == [case[2:] for case in cases]


def test_flatten_pages_keeps_valid_items_with_original_index(spark):
    valid_item = {
        "id": "m",
        "snippet": {"displayMessage": 'a "b"\n😀'},
        "authorDetails": {"displayName": ""},
    }
    items = [
        None,
        5,
        {**valid_item, "id": None},
        valid_item,
        {"id": "x", "snippet": {}},
        {**valid_item, "snippet": {}},
    ]
    items += [
        {**valid_item, "id": 7, "authorDetails": "hidden"},
        {**valid_item, "authorDetails": None},
    ]
    body = json.dumps({"items": items})
    pages = [
        (1, 200, body),
        (1, 200, body),
        (2, 500, body),
        (3, None, body),
        (4, 200, body[:-1]),
        (5, 200, "{}"),
    ]
    pages += [
        (page_id, 200, body + suffix)
        for page_id, suffix in enumerate(JSON_INJECTION_SUFFIXES, start=6)
    ]
    pages_df = table(
        spark,
        "chat_pages",
        [
            (page_id, 9, None, time_at(), status, text)
            for page_id, status, text in pages
        ],
    )
    assert collect_sorted_tuples(
        flatten_pages(pages_df), "page_id", "item_no", "message_id", "author", "message"
    ) == [
        (1, 3, "m", "", 'a "b"\n😀'),
        (1, 5, "m", "", None),
        (1, 6, "7", None, 'a "b"\n😀'),
    ]


def test_decode_records_flags_anything_but_one_valid_json_object_as_malformed(spark):
    malformed = [
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[]",
        '[{"id": "a"}]',
        '{"id": "a"',
        '{"id": "a",}',
        "{'id': 'a'}",
    ]
    malformed += [
        '{"id": "a"} x',
        '{"id": "a"}}',
        '{"id": "a"}]}',
        '{"id": "a"},{"id": "b"}',
        '{"id": "a"}{"id": "b"}',
    ]
    malformed += [
        '{"id": NaN}',
        '{"id": "a\tb"}',
        '{"id": "a\n}',
        '{"other": "\\q"}',
        '{"id": 01}',
        '\ufeff{"id": "a"}',
    ]
    malformed += [b'{"id": "\xff"}', '{"id": "a"}'.encode("utf-16"), '{"a": ' * 5_000]
    malformed += [f'{{"message":"x"}}{suffix}' for suffix in JSON_INJECTION_SUFFIXES]
    malformed += [
        '{"id": 1.5, 2: 3}',
        '{"id": 1.5, "a": 01}',
        '{"id": 1.}',
        '{"id": 1.5 2}',
        '{"id": [.5]}',
        '{"id": 1e5',
    ]
    decoded_df = decode_records(make_wire_df(spark, malformed))
    assert collect_sorted_tuples(decoded_df, *MESSAGE_COLUMNS, "is_malformed") == [
        (None,) * 6 + (True,)
    ] * len(malformed)


def test_decode_records_extracts_fields_from_valid_json(spark):
    cases = {
        " {}\n": (None, None),
        '{"id": "a", "message_id": "b", "message": ""}': ("a", ""),
        '{"id": null, "message_id": 12, "message": "\\u1ebf\\ud83d\\ude00\\n"}': (
            "12",
            "ế😀\n",
        ),
        '{"ID": "a", "badge": {"id": "b", "message": "c"}, "problem": 1, "closed": 0}': (
            None,
            None,
        ),
        '{"id": true, "message": [1, {"a": null}], "timestamp": {"s": 1}}': (
            "true",
            '[1,{"a":null}]',
        ),
        '{"id": 1.50, "message": 1e3}': ("1.50", "1e3"),
        '{"message_id" : 1e400 , "message": -0}': ("1e400", "-0"),
        '{"id": 12345678901234567890.5, "message": "\\"a\\": 1.50, \\\\"}': (
            "12345678901234567890.5",
            '"a": 1.50, \\',
        ),
        '{"id": 7, "message": [2.0E+1, {"a": -0.10, "b": "1.50"}]}': (
            "7",
            '[2.0E+1,{"a":-0.10,"b":"1.50"}]',
        ),
        '{"id": 0.10, "message": "%s"}' % ("\\n1" * 50_000): ("0.10", "\n1" * 50_000),
        '{"_seal": "x", "id": "a"}': ("a", None),
    }
    decoded = collect_sorted_tuples(
        decode_records(make_wire_df(spark, cases)),
        "record_offset",
        "id",
        "message",
        "ts",
        "is_malformed",
    )
    assert [row[1:] for row in decoded] == [
        (*fields, None, False) for fields in cases.values()
    ]


def test_parse_timestamp(spark):
    expected_ts = datetime(2024, 3, 10, 2, 30, tzinfo=timezone.utc)
    equivalent = [
        "2024-03-10T02:30:00Z",
        "2024-03-10T02:30:00",
        "2024-03-10T09:30:00+07:00",
        "2024-03-09T23:00:00-0330",
    ]
    equivalent += [
        "2024-03-10T02:30",
        "2024-03-10T03:30+01",
        "2024-03-10T02:30:00.0000009Z",
    ]
    equivalent += [
        "20240310T023000Z",
        "2024-03-10t02:30:00,0z",
        "2024-03-10 02:30:00+00:00",
    ]
    invalid = [
        None,
        "",
        "now",
        "2024",
        "1710037800",
        "02:30:00",
        "2024-13-45T25:61:00Z",
        "2024-02-30T00:00:00Z",
    ]
    parsed = apply_to_texts(
        spark,
        parse_timestamp("text"),
        [*equivalent, *invalid, "2024-03-10T02:30:00.000001"],
    )
    assert parsed == [expected_ts] * len(equivalent) + [None] * len(invalid) + [
        expected_ts.replace(microsecond=1)
    ]


def test_published_history_round_trips(spark, data_dir):
    published_df = ingest.chat_publish(spark, data_dir)
    history_df = read_table(spark, data_dir, "chat_history")
    assert_same_rows(
        published_df.select(*MESSAGE_COLUMNS), history_df.select(*MESSAGE_COLUMNS)
    )
    assert all(
        key == (video_id or None)
        for key, video_id in collect_sorted_tuples(
            published_df, "record_key", "video_id"
        )
    )


def test_publish_history_writes_explicit_nulls_and_utc_and_rejects_overwrite(
    spark, tmp_path
):
    history_df = table(
        spark,
        "chat_history",
        [
            (
                None,
                "",
                "a",
                "x\r\n😀",
                time_at(seconds=0.000012),
                None,
                "joy",
                None,
                None,
            )
        ],
    )
    topics = FileTopics(spark, str(tmp_path / "topics"))
    publish_history(history_df, topics, "replays")
    (record,) = collect_dicts(topics.read())
    assert (record["topic"], record["record_key"]) == ("replays", None)
    assert json.loads(record["record_value"]) == {
        "message_id": None,
        "video_id": "",
        "author": "a",
        "message": "x\r\n😀",
        "timestamp": "2024-03-09T23:58:00.000012Z",
        "platform": None,
    }
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        publish_history(history_df, topics)


def test_decode_snapshots_drops_json_with_trailing_content(spark):
    polls = [
        (poll_id, "k", time_at(), "{}" + suffix)
        for poll_id, suffix in enumerate(["", *JSON_INJECTION_SUFFIXES])
    ]
    assert collect_sorted_tuples(
        decode_snapshots(table(spark, "signal_polls", polls)), "poll_id"
    ) == [(0,)]


def test_publish_partitions_by_topic_and_key_in_timestamp_order(spark, tmp_path):
    messages_df = spark.range(600, numPartitions=5).selectExpr(
        "element_at(array('007', 'a/b c', 'x'), int(id % 3) + 1) AS topic",
        "binary(string(id % 20)) AS record_key",
        "binary(string(id)) AS record_value",
        "timestamp_seconds(id * 37 % 600) AS ts",
    )
    topics = FileTopics(spark, str(tmp_path / "topics"))
    topics.publish(messages_df)
    assert len(list((tmp_path / "topics").glob("topic=*"))) == 3
    assert_same_rows(
        topics.read().select("topic", "record_value"),
        messages_df.select("topic", "record_value"),
    )
    stored = collect_sorted_tuples(
        topics.read(),
        "topic",
        "record_key",
        "partition_no",
        "record_offset",
        "arrived_at",
    )
    assert (
        len({row[:3] for row in stored}) == 60
        and len({(row[0], *row[2:4]) for row in stored}) == 600
    )
    assert stored == sorted(stored, key=lambda row: (*row[:2], row[4]))


def test_audit_counts_data_quality_issues_and_quarantines_raw_bytes(spark, tmp_path):
    def make_payload(**overrides):
        return json.dumps(
            {
                "id": "a",
                "video_id": "v",
                "message": "",
                "timestamp": time_at(-2).isoformat(),
                **overrides,
            }
        )

    late_ts = time_at(-2, -0.000001).isoformat()
    values = [
        b"\xff",
        None,
        make_payload(),
        make_payload(timestamp=late_ts),
        "{}",
        "{}",
        make_payload(video_id=""),
    ]
    values += [make_payload(video_id=None)] * 3
    (report,) = collect_dicts(audit_records(make_wire_df(spark, values), str(tmp_path)))
    expected_counts = {
        "malformed": 2,
        "no_id": 2,
        "no_ts": 2,
        "no_message": 2,
        "no_video": 6,
        "late": 1,
        "resent": 3,
    }
    assert report == {"topic": "t", "record_count": 10, **expected_counts}
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert collect_sorted_tuples(quarantine_df, "record_offset", "record_value") == [
        (0, b"\xff"),
        (1, None),
    ]


def test_lag_percentiles_are_within_rank_tolerance(spark, data_dir):
    decoded_df = decode_records(read_table(spark, data_dir, "chat_wire")).filter(
        "ts IS NOT NULL"
    )
    lags_by_topic = {}
    for topic, arrived_at, ts in collect_sorted_tuples(
        decoded_df, "topic", "arrived_at", "ts"
    ):
        lags_by_topic.setdefault(topic, []).append(
            round((arrived_at - ts).total_seconds() * 1e6)
        )
    report = collect_dicts(ingest.delivery_lag_percentiles(spark, data_dir))
    assert sorted(row["topic"] for row in report) == sorted(lags_by_topic)
    for row in report:
        topic_lags = lags_by_topic[row["topic"]]
        assert (row["record_count"], row["under_goal"]) == (
            len(topic_lags),
            sum(lag < 5e6 for lag in topic_lags),
        )
        for percentile in (50, 95, 99):
            assert_approx_quantile(
                row[f"lag_p{percentile}"], topic_lags, percentile / 100
            )


def compute_page_positions(pages):
    """Compute each page's chain root and depth by following page tokens backwards one at a time."""
    parent_by_token = {}
    for page_id, capture_id, _, next_token in sorted(pages, key=lambda page: -page[0]):
        if next_token:
            parent_by_token[capture_id, next_token] = page_id
    request_keys = {
        page_id: (capture_id, token) for page_id, capture_id, token, _ in pages
    }
    positions = []
    for page_id, (capture_id, _) in request_keys.items():
        root_id, depth = page_id, 0
        while request_keys[root_id] in parent_by_token and depth <= len(request_keys):
            root_id = parent_by_token[request_keys[root_id]]
            depth = depth + 1
        position = (
            (root_id, depth, request_keys[root_id][1] is None)
            if depth <= len(request_keys)
            else (None, None, False)
        )
        positions.append((page_id, capture_id, *position))
    return sorted(positions)


@pytest.mark.parametrize("block_rows", [10_000, 7])
def test_resolve_page_chains_matches_reference_traversal(spark, block_rows):
    rng = random.Random(3)
    tokens = [None, "", *(f"t{i}" for i in range(60))]
    links = [
        (1, f"c{step}" if step else None, f"c{step + 1}")
        for step in range(400)
        if step != 300
    ]
    links += [(2, f"c{step}", f"c{(step + 1) % 64}") for step in range(64)] + [
        (2, "c5", "tail"),
        (2, "self", "self"),
    ]
    links += [
        (rng.randrange(3, 6), rng.choice(tokens), rng.choice(tokens))
        for _ in range(200)
    ]
    pages = [
        (page_id, *link)
        for page_id, link in zip(rng.sample(range(10_000), len(links)), links)
    ]
    rows = [
        (*page[:3], time_at(), 200, json.dumps({"nextPageToken": page[3]}))
        for page in pages
    ]
    rows += [*rows[:20], (-1, 1, "c300", time_at(), 500, '{"nextPageToken": "c301"}')]
    rows += [(-2, 1, "c300", time_at(), 200, '{"nextPageToken": "c301", "items": [')]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": block_rows}):
        assert collect_sorted_tuples(
            resolve_page_chains(table(spark, "chat_pages", rows), block_rows), "*"
        ) == compute_page_positions(pages)
