"""Per-stage tests on synthetic inputs and end-to-end tests for the corpus pipeline."""

import os
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from chatgauge.llm.__main__ import main
from chatgauge.llm.scratch import scratch
from chatgauge.llm.tables import read_corpus_table
from tests.llm.plain import compute_contamination, find_jaccard_components
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

CONFLICTING_COLUMN_NAMES = "carried has_text kept removed n_bytes score predicted contaminated hits n_words row shard".split()


def make_documents_with_lengths(spark, rows):
    return make_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def list_work_dirs(spark):
    return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("chatgauge/*"))


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_stage_handles_edge_case_rows_conflicting_columns_and_empty_input(
    spark, tiny_dir, name, stage
):
    high_quality_ids = {
        doc_id
        for doc_id, quality in read_parquet_rows(
            tiny_dir, "labels", "doc_id", "quality"
        )
        if quality
    }
    high_quality_rows = [
        row
        for row in read_parquet_rows(tiny_dir, "documents", "doc_id", "text")
        if row[0] in high_quality_ids
    ][:5]
    docs_df = with_conflicting_columns(
        make_documents_with_lengths(
            spark,
            [*EDGE_CASE_ROWS, *high_quality_rows, (999, generate_text(1, 150_000))],
        ),
        CONFLICTING_COLUMN_NAMES,
    )
    result_df = stage(spark, docs_df, tiny_dir)
    added_columns = (
        ["token_ids", "n_tokens", "round_trips"]
        if stage is corpus_pipeline.encode_tokens
        else []
    )
    assert result_df.drop(*added_columns).dtypes == docs_df.dtypes
    assert set(collect_sorted_tuples(result_df, *CONFLICTING_COLUMN_NAMES)) == {
        ("kept",) * len(CONFLICTING_COLUMN_NAMES)
    }
    assert (
        stage(spark, make_documents_with_lengths(spark, []), tiny_dir).collect() == []
    )


def test_removes_duplicate_passages_and_drops_emptied_documents(spark, tiny_dir):
    passage = generate_text(1, 60)
    rows = [(1, f"ä{passage}é"), (2, f"Ĥ{passage}è"), (3, passage), (4, None), (5, "")]
    deduped_df = corpus_pipeline.cut_repeated_passages(
        spark, make_documents_with_lengths(spark, rows), tiny_dir
    )
    assert collect_sorted_tuples(deduped_df, "*") == [
        (*rows[0], len(passage) + 2),
        (2, "Ĥè", 2),
        (4, None, None),
        (5, "", 0),
    ]


def test_drops_only_benchmark_contaminated_documents(spark, tiny_dir):
    words = read_parquet_rows(tiny_dir, "benchmark", "text")[0][0].split()
    rows = [(1, " ".join(["zz", *words[:10]])), (2, " ".join(words[:9])), (3, None)]
    decontaminated_df = corpus_pipeline.drop_contaminated(
        spark, make_documents_df(spark, rows), tiny_dir
    )
    assert collect_sorted_tuples(decontaminated_df, "*") == rows[1:]


def test_pipeline_filters_deduplicates_tokenizes_and_cleans_up_intermediates(
    spark, data_dir
):
    dirs_before = list_work_dirs(spark)
    result_df = corpus_pipeline.run(spark, data_dir)
    assert len(list_work_dirs(spark) - dirs_before) == 1
    rows = collect_sorted_tuples(result_df, "doc_id", "text")
    original_texts = dict(read_parquet_rows(data_dir, "documents", "doc_id", "text"))
    assert 0.7 * len(original_texts) < len(rows) < 0.9 * len(original_texts)
    assert result_df.filter(
        "round_trips AND n_tokens = size(token_ids) AND n_chars = length(text)"
    ).count() == len(rows)
    assert (
        result_df.join(read_corpus_table(spark, data_dir, "labels"), "doc_id")
        .filter("quality = 0")
        .count()
        <= 2
    )
    assert not any(
        row[3]
        for row in find_jaccard_components(
            [(doc_id, original_texts[doc_id]) for doc_id, _ in rows], 5, 0.8
        )
    )
    assert not any(
        row[2]
        for row in compute_contamination(
            rows, read_parquet_rows(data_dir, "benchmark", "item_id", "text")
        )
    )
    assert Counter(text == original_texts[doc_id] for doc_id, text in rows).keys() == {
        True,
        False,
    }


def test_cli_writes_every_document_to_either_output_or_dropped(
    spark, tiny_dir, tmp_path, capsys
):
    dirs_before = list_work_dirs(spark)
    corpus_pipeline.main(
        f"--data {tiny_dir} --output {tmp_path}/run --dropped {tmp_path}/dropped".split()
    )
    assert (
        "suffix_array_dedup" in capsys.readouterr().out
        and list_work_dirs(spark) == dirs_before
    )
    output_df, dropped_df = (
        spark.read.parquet(f"{tmp_path}/{name}")
        for name in ("run/5_bpe_encoding", "dropped")
    )
    all_ids = collect_sorted_tuples(output_df, "doc_id") + collect_sorted_tuples(
        dropped_df, "doc_id"
    )
    assert sorted(all_ids) == sorted(read_parquet_rows(tiny_dir, "documents", "doc_id"))


def test_scratch_tables_are_deleted_on_error(spark):
    with pytest.raises(ZeroDivisionError), scratch(spark) as materialize:
        files = [
            uri.removeprefix("file://")
            for uri in materialize(spark.range(3)).inputFiles()
        ]
        assert files and all(map(os.path.exists, files))
        raise ZeroDivisionError
    assert not any(map(os.path.exists, files))


def test_report_runs_from_cli(spark, tiny_dir, tmp_path, capsys):
    main(f"license_findings --data {tiny_dir} --output {tmp_path}/found".split())
    assert spark.read.parquet(f"{tmp_path}/found").count() == len(
        read_parquet_rows(tiny_dir, "documents", "doc_id")
    )
    with pytest.raises(SystemExit):
        main(f"license_findings --data {tmp_path}".split())
    assert "documents.parquet" in capsys.readouterr().err
