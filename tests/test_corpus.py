"""Test CSV I/O, cleaning, splitting and encoding of labelled corpora. The hand-written rows are synthetic."""

import gzip
import math
import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, expr

from chatgauge.frames import create_small_df
from chatgauge.jobs.corpus import build_training_sets, prepare_corpus
from chatgauge.operators import corpus
from chatgauge.operators.encoding import encode_labels, build_label_map
from chatgauge.operators.splitting import IS_TEST, split_rows
from chatgauge.plans import corpus_sql
from chatgauge.plans.corpus import corpus_head, train_test_split
from chatgauge.sources.labeled_csv import (
    read_labeled_csv,
    read_unnumbered_csv,
    write_labeled_csv,
)
from chatgauge.sources.tables import read_table
from tests.support import assert_same_rows, run_sql, table, collect_sorted_tuples


def test_csv_round_trip_preserves_every_character(spark, tmp_path):
    rng = random.Random(5)
    fragments = [
        *"\",\\\n\r\t #'\0a",
        "\r\n",
        '""',
        "\xa0",
        "a\u0301",
        "😀",
        "null",
        "\ufeff",
        " ",
    ]
    texts = [
        None,
        "",
        *fragments,
        *("".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(5_000)),
    ]
    rows = [
        (row_id, text, *rng.choices(texts, k=3))
        for row_id, text in enumerate([*texts, "long " * 50_000])
    ]
    write_labeled_csv(
        table(spark, "labeled_chat", rows).repartition(3), str(tmp_path / "csv")
    )
    loaded = collect_sorted_tuples(read_labeled_csv(spark, str(tmp_path / "csv")), "*")
    assert loaded == [
        (row_id, *(value or None for value in values)) for row_id, *values in rows
    ]


def test_spreadsheet_export_gets_row_ids_in_file_order(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_bytes(
        b'\xef\xbb\xbfmessage,emotion,toxicity,interaction_type\r\n"z,\n""y""",joy,,other\r\na,,mild,\r\n'
    )
    assert collect_sorted_tuples(read_unnumbered_csv(spark, str(path)), "*") == [
        (0, 'z,\n"y"', "joy", None, "other"),
        (1, "a", None, "mild", None),
    ]


def test_unnumbered_csv_accepts_extra_and_reordered_columns(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text(
        "toxicity,author,interaction_type,emotion,message\nmild,someone,other,joy,007\n"
    )
    assert collect_sorted_tuples(read_unnumbered_csv(spark, str(path)), "*") == [
        (0, "007", "joy", "mild", "other")
    ]


def test_lf_and_crlf_files_get_row_ids_in_filename_order(spark, tmp_path):
    (tmp_path / "b [1] 100%.csv").write_bytes(
        b'text,the.label\r\n"x\r\ny\nz\r",1\r\n,"2\r"\r\n'
    )
    (tmp_path / "a.csv").write_bytes(b'the.label,text\n3,"x\r\ny"\n4,last')
    (tmp_path / "c.csv").write_bytes(b"")
    (tmp_path / "d.csv").write_bytes(b"text,the.label\r\n")
    (tmp_path / "e.csv.gz").write_bytes(
        gzip.compress(b"text,the.label\r\n" + b"packed,5\r\n" * 2)
    )
    assert collect_sorted_tuples(
        read_unnumbered_csv(
            spark, str(tmp_path), ["text", "the.label"], first_row_id=1
        ),
        "*",
    ) == [
        (1, "x\r\ny", "3"),
        (2, "last", "4"),
        (3, "x\r\ny\nz\r", "1"),
        (4, None, "2\r"),
        (5, "packed", "5"),
        (6, "packed", "5"),
    ]


def test_labeled_csv_rejects_mismatched_header(spark, tmp_path):
    path = tmp_path / "swapped.csv"
    path.write_text(
        "row_id,message,toxicity,emotion,interaction_type\n1,a,mild,joy,other\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        read_labeled_csv(spark, str(path)).collect()


def test_prepare_corpus_drops_message_when_first_occurrence_is_mislabelled(
    spark, tmp_path
):
    rows = [
        (5, "a", "joy"),
        (2, "a", "viewer_request"),
        (7, "b", None),
        (9, "b", "joy"),
        (8, "B", "Viewer_Request"),
    ]
    rows += [(4, None, "joy"), (3, None, "anger")]
    prepared_df = prepare_corpus(
        table(spark, "labeled_chat", [(*row, None, None) for row in rows]),
        str(tmp_path),
    )
    assert collect_sorted_tuples(prepared_df, "row_id", "emotion") == [
        (3, "anger"),
        (7, None),
        (8, "Viewer_Request"),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "profile")), "*"
    ) == [
        ("corpus.emotion", "Viewer_Request", 1, 3, 2),
        ("corpus.emotion", "anger", 1, 3, 2),
    ]


def test_deduplication_uses_exact_match(spark):
    rows = [(4, None), (2, None), (3, ""), (5, "á"), (6, "a\u0301")]
    deduplicated_df = corpus.deduplicate_rows(
        create_small_df(spark, rows, "row_id bigint, message string")
    )
    assert collect_sorted_tuples(deduplicated_df, "row_id", "copies") == [
        (2, 2),
        (3, 1),
        (5, 1),
        (6, 1),
    ]


def test_corpus_head_applies_limit_after_preparation(spark, data_dir):
    expected = run_sql(
        f"{corpus_sql.PREPARED_CORPUS} ORDER BY row_id LIMIT 300", data_dir
    )
    assert_same_rows(corpus_head(spark, data_dir, size=300), expected)


@pytest.mark.parametrize("size", [0, 1, 4, 5, 6, 1_001, 2_000_003])
def test_split_holds_out_exactly_the_lowest_fifth_by_hash(spark, size):
    df = spark.range(size).selectExpr("id * 7 - 1000 AS row_id")
    test_df = split_rows(df).filter(IS_TEST).select("row_id")
    assert test_df.count() == math.ceil(size / 5)
    assert test_df.exceptAll(
        df.orderBy(expr("xxhash64(42L, row_id)")).limit(math.ceil(size / 5))
    ).isEmpty()


def test_split_depends_on_seed_and_fraction_but_not_partitioning(spark):
    df = spark.range(500).toDF("row_id")
    assert_same_rows(split_rows(df.repartition(7)), split_rows(df))
    assert collect_sorted_tuples(split_rows(df, seed=1), "*") != collect_sorted_tuples(
        split_rows(df), "*"
    )
    sizes = [
        split_rows(df, Fraction(numerator, 3)).filter(IS_TEST).count()
        for numerator in range(4)
    ]
    assert sizes == [0, 167, 334, 500]


def test_split_rejects_duplicate_row_ids(spark):
    with pytest.raises(ValueError, match="unique"):
        split_rows(spark.range(10).selectExpr("1L AS row_id"))


def test_split_is_uniform_across_file_order_and_labels(spark, data_dir):
    rows = collect_sorted_tuples(train_test_split(spark, data_dir), "*")
    decile_size = len(rows) // 10
    groups = [
        rows[start : start + decile_size] for start in range(0, len(rows), decile_size)
    ]
    groups += [
        [row for row in rows if row[1] == emotion]
        for emotion in {row[1] for row in rows}
    ]
    for group in (group for group in groups if len(group) >= 100):
        assert abs(
            sum(row[2] == "test" for row in group) / len(group) - 0.2
        ) < 2 / math.sqrt(len(group))


def test_labels_are_encoded_in_code_point_order_per_dataset(spark):
    labels = [
        ("x", "😀"),
        ("x", "ｚ"),
        ("x", "a "),
        ("x", "a"),
        ("x", "Z"),
        ("x", None),
        ("y", "a"),
        ("z", None),
    ]
    df = create_small_df(spark, labels, "dataset string, label string")
    assert collect_sorted_tuples(encode_labels(df, build_label_map(df)), "*") == [
        ("x", None, None, 5),
        *(
            ("x", label, index, 5)
            for index, label in enumerate(["Z", "a", "a ", "ｚ", "😀"])
        ),
        ("y", "a", 0, 1),
        ("z", None, None, 0),
    ]


def test_build_training_sets_writes_splits_and_label_maps(spark, data_dir, tmp_path):
    sets_df = build_training_sets(spark, data_dir, str(tmp_path))
    assert_same_rows(
        sets_df.drop("split_name"), run_sql(corpus_sql.TRAINING_ROWS, data_dir)
    )
    source_df = read_table(spark, data_dir, "sentiment_corpus").filter(
        "class_label IS NOT NULL"
    )
    assert_same_rows(
        *(
            df.select("row_id", "split_name")
            for df in (sets_df.filter("dataset = 'sentiment'"), source_df)
        )
    )
    for name in ("chat", "emotion"):
        test_df = spark.read.parquet(
            str(tmp_path / "sets" / f"dataset={name}" / "split_name=test")
        )
        assert test_df.count() == math.ceil(
            sets_df.filter(col("dataset") == name).count() / 5
        )
    label_maps_df = spark.read.parquet(str(tmp_path / "label_maps"))
    assert_same_rows(
        label_maps_df, sets_df.select("dataset", "label", "label_id").distinct()
    )


def test_build_training_sets_rejects_unknown_dataset(spark, data_dir, tmp_path):
    with pytest.raises(ValueError, match="reviews"):
        build_training_sets(spark, data_dir, str(tmp_path), ["chat", "reviews"])
