"""Run the queries on empty tables and on synthetic dirty data that still satisfies the key constraints."""

import random
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chatgauge.operators.history import HISTORY_COLUMNS
from chatgauge.plans.catalog import QUERIES
from chatgauge.sources.tables import SCHEMAS, table_path
from tests.support import assert_same_rows, run_selected_queries, run_sql
from tests.test_queries_against_sql import EXPECTED_SQL

CATALOG = Path(__file__).parents[1] / "docs" / "queries.md"
NULLABLE_COLUMNS = {
    "chat_wire": ["record_key", "record_value"],
    "chat_history": HISTORY_COLUMNS,
    "captures": ["video_input", "http_status", "video_response"],
    "chat_pages": ["page_token", "http_status", "body"],
    "signal_polls": ["payload"],
    "labeled_chat": ["message", "emotion", "toxicity", "interaction_type"],
    "sentiment_corpus": ["data_text", "class_label"],
    "emotion_corpus": ["sentence", "emotion"],
    "model_outputs": ["label_index"],
}
TABLES_ALLOWING_DUPLICATES = ("chat_history", "chat_pages")
# Queries that return a fixed number of rows regardless of input.
FIXED_ROW_COUNTS = {
    "threshold_sweep": 126,
    "train_focal_loss": 7,
    "train_with_augmentation": 4,
    "compare_models": 9,
}
# Queries that read only tables and need no external model files.
TABLE_QUERIES = [
    name
    for name in QUERIES
    if name not in ("label_with_exported_models", "subword_encode")
]


def write_modified_copy(source_dir, target_dir, transform):
    for name in SCHEMAS:
        if name in NULLABLE_COLUMNS:
            original = pq.read_table(table_path(source_dir, name))
            modified = pa.Table.from_pylist(
                transform(name, original.to_pylist()), original.schema
            )
            pq.write_table(modified, table_path(target_dir, name))
        else:
            shutil.copyfile(table_path(source_dir, name), table_path(target_dir, name))
    return str(target_dir)


def soil(name, rows):
    """Inject nulls, empty values, skew (one value in a third of the rows) and, where allowed, duplicate rows."""
    rng = random.Random(name)
    for column in NULLABLE_COLUMNS[name]:
        hot_value = next(row[column] for row in rows if row[column])
        for row in rows:
            empty_value = hot_value[:0] if isinstance(hot_value, (str, bytes)) else None
            (row[column],) = rng.choices(
                [row[column], hot_value, None, empty_value], [55, 33, 8, 4]
            )
    return rows + rng.choices(
        rows, k=len(rows) // 2 if name in TABLES_ALLOWING_DUPLICATES else 0
    )


@pytest.fixture(scope="module")
def dirty_dir(tiny_dir, tmp_path_factory):
    return write_modified_copy(tiny_dir, tmp_path_factory.mktemp("dirty"), soil)


@pytest.fixture(scope="module")
def dirty_results(request, spark, dirty_dir):
    return run_selected_queries(request, spark, dirty_dir)


@pytest.fixture(scope="module")
def empty_results(request, spark, tiny_dir, tmp_path_factory):
    empty_dir = write_modified_copy(
        tiny_dir, tmp_path_factory.mktemp("empty"), lambda name, rows: []
    )
    return run_selected_queries(request, spark, empty_dir)


@pytest.mark.parametrize("name", TABLE_QUERIES)
def test_query_handles_dirty_tables(dirty_results, dirty_dir, name):
    result = dirty_results[name].result()
    if name in EXPECTED_SQL:
        assert_same_rows(result, run_sql(EXPECTED_SQL[name], dirty_dir))
    else:
        assert result.num_rows > 0


@pytest.mark.parametrize("name", TABLE_QUERIES)
def test_empty_input_returns_expected_row_count_and_documented_columns(
    empty_results, name
):
    result = empty_results[name].result()
    assert result.num_rows == FIXED_ROW_COUNTS.get(name, 0)
    (entry,) = (
        line
        for line in CATALOG.read_text().splitlines()
        if line.startswith(f"| `{name}` |")
    )
    assert entry.endswith(f"| {', '.join(result.column_names)} |")
