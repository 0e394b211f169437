"""End-to-end tests of the CLI commands, chained as a user would run them."""

import json
import shelve
import sys
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from chatgauge.cli import main
from chatgauge.jobs.reports import REPORTS, build_live_report
from chatgauge.plans.catalog import QUERIES
from tests.support import time_at, make_wire_record, collect_sorted_tuples, write_rows

pytestmark = pytest.mark.usefixtures("spark")


def run(command):
    main(command.split())


def test_list_prints_every_query_with_description(capsys):
    run("list")
    listed = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in listed] == list(QUERIES)


def test_query_writes_or_prints_results(spark, tiny_dir, tmp_path, capsys):
    run(f"query latest_signals --data {tiny_dir} --output {tmp_path}/latest")
    assert (
        spark.read.parquet(f"{tmp_path}/latest").count()
        == QUERIES["latest_signals"](spark, tiny_dir).count()
    )
    run(f"query latest_signals --data {tiny_dir} --rows 1")
    assert "s6_engagement_heat" in capsys.readouterr().out


def test_end_to_end_pipeline_from_crlf_csv_to_chart_metrics_and_reports(
    spark, tiny_dir, tmp_path, caplog
):
    """The training labels and chat messages are synthetic."""
    examples = [
        f"noob {n},anger,severe_toxic,other\r\nhello {n},joy,non_toxic,other\r\n"
        for n in range(5)
    ]
    (tmp_path / "chat.csv").write_bytes(
        "".join(["message,emotion,toxicity,interaction_type\r\n", *examples]).encode()
    )
    (tmp_path / "topics").mkdir()
    records = [
        make_wire_record(n, "noob" if n % 2 else "hello", time_at(seconds=2 * n))
        for n in range(70)
    ]
    write_rows(
        tmp_path / "topics" / "0.parquet",
        "chat_wire",
        [*records, make_wire_record(0, "hello", time_at(), "other")],
    )
    live_dir = f"{tmp_path}/live"

    def run_and_read_output(command):
        output_dir = f"{tmp_path}/{command.split()[0]}"
        run(f"{command} --output {output_dir}")
        return spark.read.parquet(output_dir)

    run(
        f"prepare-corpus --csv {tmp_path}/chat.csv --unnumbered --output {tmp_path}/prepared"
    )
    run(
        f"train --corpus {tmp_path}/prepared --data {tiny_dir} --output {tmp_path}/models"
    )
    run(
        f"live --topics-folder {tmp_path}/topics --trained-models {tmp_path}/models --output {live_dir}"
        f" --checkpoint {tmp_path}/checkpoint --drain"
    )
    chart_df = run_and_read_output(f"chart --live-output {live_dir} --topics t absent")
    assert collect_sorted_tuples(
        chart_df, "topic", "point_no", "batch_start", "s5_toxic_pressure"
    ) == [("t", n - 9, time_at(seconds=2 * n), 30 * (n % 2)) for n in range(10, 70)]
    assert "nothing is stored for the topic 'absent'" in caplog.text
    metrics_df = run_and_read_output(f"metrics --live-output {live_dir}").filter(
        "elapsed_seconds > 0"
    )
    assert collect_sorted_tuples(
        metrics_df, "topic", "record_count", "toxic_messages"
    ) == [("other", 1, 0), ("t", 70, 35)]
    rollup_df = run_and_read_output(
        f"report history_rollup --live-output {live_dir}"
    ).filter("grain = 'day'")
    assert collect_sorted_tuples(
        rollup_df, "active_minutes", "total_messages", "s5_toxic_pressure"
    ) == [(1, 10, 5), (2, 61, 15)]
    run(
        f"compact --live-output {live_dir} --days 2024-03-09 2024-03-10 --output {tmp_path}/archive"
    )
    row_counts = {
        name: build_live_report(spark, f"{tmp_path}/archive", name, tiny_dir).count()
        for name in REPORTS
    }
    assert (
        row_counts["signal_flags"],
        row_counts["window_signals"],
        row_counts["alert_episodes"],
    ) == (71, 3, 1)


def test_train_and_compare_on_custom_csv_files(spark, tiny_dir, tmp_path, capsys):
    (tmp_path / "csv").mkdir()
    # Synthetic exports, one with Windows (CRLF) line endings.
    for label, line_ending in (("bad", "\r\n"), ("good", "\n")):
        lines = ["mood,said", *(f"{label},so {label} {i}" for i in range(20))]
        (tmp_path / "csv" / f"{label}.csv").write_bytes(
            line_ending.join(lines).encode()
        )
    column_args = "--text-column said --label-column mood"
    run(
        f"train-csv --csv {tmp_path}/csv {column_args} --data {tiny_dir} --output {tmp_path}/own"
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/own/report"), "example_count", "accuracy"
    ) == [(8, 100)]
    run(
        f"compare --corpus {tmp_path}/own --data {tiny_dir} --designs naive_bayes --output {tmp_path}/comparison"
    )
    assert "|own    |naive_bayes|32 " in capsys.readouterr().out


def test_live_job_writes_to_redis_and_jdbc_sinks(tiny_dir, tmp_path, monkeypatch):
    """Both sinks are mocked; their URLs and the username are placeholders."""
    store_path = str(tmp_path / "values")
    jdbc_writes = {}

    def fake_from_url(url, **_):
        store = shelve.open(store_path)
        return SimpleNamespace(get=store.get, mset=store.update, close=store.close)

    def fake_jdbc(writer, url, table, mode, properties):
        jdbc_writes[table] = (writer._df.count(), properties["user"])

    monkeypatch.setitem(
        sys.modules,
        "redis",
        SimpleNamespace(Redis=SimpleNamespace(from_url=fake_from_url)),
    )
    monkeypatch.setattr(DataFrameWriter, "jdbc", fake_jdbc)
    monkeypatch.setenv("CHATGAUGE_JDBC_USER", "nobody")
    (tmp_path / "topics").mkdir()
    write_rows(
        tmp_path / "topics" / "0.parquet",
        "chat_wire",
        [make_wire_record(0, "a", time_at()), make_wire_record(1, "b", time_at())],
    )
    run(
        f"live --topics-folder {tmp_path}/topics --model-tables {tiny_dir} --output {tmp_path}/live --drain"
        f" --checkpoint {tmp_path}/checkpoint --redis-url redis://cache.invalid --jdbc-url jdbc:none://db.invalid"
    )
    assert jdbc_writes == {
        "message_history": (2, "nobody"),
        "signal_history": (1, "nobody"),
    }
    with shelve.open(store_path) as store:
        assert json.loads(store["live_signals_t"])["total_messages"] == 2


@pytest.mark.parametrize(
    ("line", "explanation"),
    [
        (
            "dashboard --data {folder} --s2 10",
            "s2_tech_health must lie between 0 and 1",
        ),
        ("dashboard --live-output {folder}", "no live job has stored a snapshot"),
        ("chart --live-output {folder}/absent", "no live job has written"),
        ("report top_viewer_requests --live-output {folder}", "needs a data folder"),
        ("query alert_episode --data {folder}", "the closest are alert_episodes"),
        ("query alert_episodes --data {folder}", "chat_history.parquet"),
    ],
)
def test_invalid_usage_exits_with_error_message(tmp_path, capsys, line, explanation):
    with pytest.raises(SystemExit) as exc_info:
        run(line.format(folder=tmp_path))
    assert exc_info.value.code != 0 and explanation in capsys.readouterr().err


def test_corpus_commands(spark, tiny_dir, tmp_path, capsys):
    # A synthetic export with a duplicate message.
    (tmp_path / "chat.csv").write_text(
        "message,emotion,toxicity,interaction_type\na,joy,,\na,anger,,\nb,joy,,\n"
    )
    run(
        f"prepare-corpus --csv {tmp_path}/chat.csv --unnumbered --output {tmp_path}/prepared"
    )
    assert spark.read.parquet(f"{tmp_path}/prepared/corpus").count() == 2
    run(
        f"training-sets --data {tiny_dir} --datasets sentiment --output {tmp_path}/sets"
    )
    assert [path.name for path in (tmp_path / "sets" / "sets").glob("dataset=*")] == [
        "dataset=sentiment"
    ]
    run(
        f"compare --data {tiny_dir} --datasets sentiment --designs naive_bayes --output {tmp_path}/comparison"
    )
    assert "naive_bayes" in capsys.readouterr().out
