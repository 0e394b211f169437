"""Tests for named queries on small synthetic inputs, with hand-computed expected results."""

import json

import pytest

from chatgauge.plans.catalog import QUERIES
from chatgauge.sources.tables import table_path
from tests.keyword_models import model_tables
from tests.support import time_at, make_wire_record, collect_sorted_tuples, write_rows

LEXICON = [(1, "gamer", "nub", "noob"), (2, "teencode", "pls", "please")]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given tables plus the keyword models and a two-entry lexicon."""

    def run_query(query_name, **tables):
        tokens, heads = (df.collect() for df in model_tables(spark))
        for name, rows in (
            {"model_tokens": tokens, "model_heads": heads, "lexicon": LEXICON} | tables
        ).items():
            write_rows(table_path(tmp_path, name), name, rows)
        return collect_sorted_tuples(QUERIES[query_name](spark, str(tmp_path)), "*")

    return run_query


def make_history_row(
    message="", ts=time_at(), author=None, video="v", toxicity=None, interaction=None
):
    return (None, video, author, message, ts, None, None, toxicity, interaction)


def test_video_summary(run):
    first_minute = [
        make_history_row(ts=time_at(0, 5), author="ann", toxicity=" Severe_Toxic")
    ] * 6
    third_minute = [
        make_history_row(ts=time_at(2), author="Ann", interaction="technical_issue"),
        *[make_history_row(ts=time_at(2, 59))] * 5,
    ]
    history = [
        *first_minute,
        *third_minute,
        make_history_row(ts=None, author="timeless"),
        make_history_row(video=None),
    ]
    assert run("video_summary", chat_history=history) == [
        (None, time_at(), time_at(), 1, 0, 1, 1, time_at(), 0, 0, 0, 0, 0, 0),
        ("v", time_at(0, 5), time_at(2, 59), 12, 2, 2, 6, time_at(0), 0, 1, 0, 0, 1, 0),
    ]


def test_top_viewer_requests(run):
    requests = [("PLS  sing", "ann"), ("please sing", "ann"), ("pls sing @bob", "cy")]
    requests += [(letter, None) for letter in "kjihgfedcba"]
    history = [
        make_history_row(text, author=author, interaction="Viewer_Request")
        for text, author in requests
    ]
    top_requests = run(
        "top_viewer_requests",
        chat_history=[*history, *[make_history_row("z", interaction="other")] * 5],
    )
    tied_requests = [(rank, text, 1) for rank, text in enumerate("abcdefghi", start=2)]
    assert [row[1:4] for row in top_requests] == [(1, "please sing", 3), *tied_requests]


def test_snapshot_upsert(run):
    polls = [
        (
            1,
            "live_signals_quiet",
            time_at(),
            '{"total_messages": 4, "S1_Chat_Load": 120}',
        ),
        (2, "live_signals_quiet", time_at(), '{"total_messages": 5}'),
        (3, "live_signals_quiet", time_at(1), '{"total_messages": 6'),
        (4, "live_signals_t", time_at(days=9), '{"total_messages": 99}'),
        (5, "live_signals_new", time_at(), None),
    ]
    wire_records = [
        make_wire_record(0, "wow", time_at()),
        make_wire_record(1, "lag", time_at(0, 2)),
        make_wire_record(2, "noob", time_at(0, 3)),
    ]
    wire_records += [make_wire_record(0, "wow", time_at(), "new")]
    assert run("snapshot_upsert", signal_polls=polls, chat_wire=wire_records) == [
        ("live_signals_new", "inserted", 1, 30, 0, 0, 0, 0, 30),
        ("live_signals_quiet", "kept", 5, 0, 0, 0, 0, 0, 0),
        ("live_signals_t", "replaced", 2, 60, 0.5, 0, 0, 30, 0),
    ]


def test_served_model_report(run):
    labeled_examples = [
        ("noob", "aggressive_toxic"),
        ("nub", "Aggressive_Toxic "),
        ("hi", "non_toxic"),
    ]
    labeled_examples += [("hi", "mild"), (None, "mild")]
    chat_rows = [
        (row_id, text, None, label, None)
        for row_id, (text, label) in enumerate(labeled_examples)
    ]
    # Per-class F1 scores are 2/3, 1/2 and 0 on raw text, and 1, 2/3 and 0 on cleaned text.
    assert run("served_model_report", labeled_chat=chat_rows) == [
        ("toxicity", "cleaned", 4, 75, 55.56, 66.67),
        ("toxicity", "raw", 4, 50, 38.89, 45.83),
    ]


def test_raw_vs_clean_labels(run):
    history = [
        make_history_row(text) for text in ("nub pls", "nub pls", "NOOB :))", None)
    ]
    assert run("raw_vs_clean_labels", chat_history=history) == [
        ("emotion", "neutral", "joy", 1),
        ("emotion", "neutral", "neutral", 2),
        ("interaction_type", "other", "other", 1),
        ("interaction_type", "other", "viewer_request", 2),
        ("toxicity", "aggressive_toxic", "aggressive_toxic", 1),
        ("toxicity", "non_toxic", "aggressive_toxic", 2),
    ]


def test_corpus_cleaning_audit(run):
    examples = [
        *((f"m{n}", "joy") for n in range(200)),
        ("m0", "joy"),
        ("x", "viewer_request"),
        ('NUB, "a"\nnub', None),
    ]
    chat_rows = [
        (row_id, *row, None, None)
        for row_id, row in enumerate([*examples, ("", "joy"), (None, "joy")])
    ]
    audit = run("corpus_cleaning_audit", labeled_chat=chat_rows)
    assert audit[:-2] == [
        (row_id, f"m{row_id}", f"m{row_id}") for row_id in range(2, 200)
    ]
    assert audit[-2:] == [(202, 'NUB, "a"\nnub', 'nub, "a" noob'), (203, None, "")]


def test_capture_health_report(run):
    def make_page_json(*ids, **fields):
        return json.dumps(
            {
                "items": [
                    {"id": id_, "snippet": {}, "authorDetails": {}} for id_ in ids
                ],
                **fields,
            }
        )

    live_response = '{"items": [{"liveStreamingDetails": {"activeLiveChatId": "c"}}]}'
    captures = [
        (capture_id, "v", "t", time_at(), status, live_response)
        for capture_id, status in enumerate([200, 200, 200, 403])
    ]
    polls = [
        (
            0,
            time_at(1, 50),
            200,
            make_page_json("a", "b", nextPageToken="n", pollingIntervalMillis=1000),
        ),
        (0, time_at(1, 55), 500, make_page_json("lost")),
        (0, time_at(2), 200, "{"),
        (0, time_at(62), None, None),
        (0, time_at(62, 5), 200, make_page_json("b", nextPageToken="")),
        (
            1,
            time_at(),
            200,
            make_page_json(nextPageToken="n", pollingIntervalMillis="soon"),
        ),
        (1, time_at(0, 1), 503, None),
        (2, time_at(), 200, make_page_json(nextPageToken="n")),
    ]
    pages = [
        (page_id, capture_id, None, *response)
        for page_id, (capture_id, *response) in enumerate(polls)
    ]
    assert run(
        "capture_health_report", captures=captures, chat_pages=pages + pages[:2]
    ) == [
        (0, "live", 5, 3, 3, 3, 1, 3_595_000_000, "ended"),
        (1, "live", 2, 1, 1, 0, 0, -2_000_000, "failing"),
        (2, "live", 1, 0, 0, 0, 0, None, "open"),
        (3, "api_error", 0, 0, 0, 0, 0, None, "no_polls"),
    ]


def test_dashboard_freshness(run):
    poll_timings = [
        (4.9, "00:00:00"),
        (3, "23:59:58"),
        (-1, "00:00:07"),
        (65, "00:01:00"),
        (0, "24:00:00"),
        (0, "0:00:00"),
    ]
    polls = [
        ("k", time_at(2, seconds), json.dumps({"timestamp": snapshot_time}))
        for seconds, snapshot_time in poll_timings
    ]
    polls += [
        ("k", time_at(), "{"),
        ("noon", time_at(2), '{"timestamp": "12:00:00"}'),
        ("never", time_at(), None),
    ]
    assert run(
        "dashboard_freshness",
        signal_polls=[(poll_id, *poll) for poll_id, poll in enumerate(polls)],
    ) == [
        ("k", 7, 1, 2, 2, 2, 5, time_at(2, 3)),
        ("never", 1, 1, 0, 0, 0, None, None),
        ("noon", 1, 0, 0, 1, 0, -43_200, time_at(2)),
    ]


def test_lexicon_gap_report(run):
    history = [
        make_history_row("Zed nub zed", author="ann"),
        make_history_row("zed, zed", time_at(5), "ann", None),
    ]
    history += [
        make_history_row("zed", None, None, ""),
        make_history_row(None),
        make_history_row("lag wow " * 99 + "end", None),
    ]
    assert run("lexicon_gap_report", chat_history=history) == [
        ("end", 1, 1, 0, 1, None, None),
        ("zed", 4, 3, 1, 3, time_at(), time_at(5)),
        ("zed,", 1, 1, 1, 1, time_at(5), time_at(5)),
    ]


def test_model_swap_backtest(run):
    history = [make_history_row("noob", time_at(0), toxicity="SEVERE_TOXIC")] * 6 + [
        make_history_row(None, time_at(1), toxicity="severe_toxic")
    ] * 6
    history += [make_history_row("trash", time_at(2))] * 6 + [
        make_history_row("lag", time_at(2), interaction="reaction"),
        make_history_row("noob", None),
    ]
    assert run("model_swap_backtest", chat_history=history) == [
        ("v", "s2_tech_health", 3, 0, 1, 1, 0, 0, 1),
        ("v", "s3_demand_pressure", 3, 0, 0, 0, 0, 0, 0),
        ("v", "s4_backseat_pressure", 3, 0, 0, 0, 0, 0, 0),
        ("v", "s5_toxic_pressure", 3, 12, 12, 12, 1, 1, 1),
        ("v", "s6_engagement_heat", 3, 1, 0, 1, 0, 0, 0),
    ]
