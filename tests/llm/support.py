"""Synthetic documents and shared assertions for the operator tests."""

import random

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from chatgauge.frames import create_small_df
from tests.support import collect_sorted_tuples

DOCUMENT_SCHEMA = "doc_id bigint, text string"
# Null, empty and blank texts, a null id, a duplicate row, an id with two texts, and unusual characters.
EDGE_CASE_ROWS = [
    (-5, None),
    (900, ""),
    (901, " \t\r\n\x0b\x0c "),
    (None, "A Text Without An Id"),
    (902, "one row that is there twice"),
    (902, "one row that is there twice"),
    (903, "one id"),
    (903, "with two texts"),
    (904, "İÉ É é\u00a0no\u2003break \x00 nul\x00 😀😀 \x1c"),
    (2**62, "word"),
]


def generate_text(seed, num_words, vocab_size=2000):
    """Generate text from synthetic words with a skewed, Zipf-like frequency distribution."""
    rng = random.Random(seed)
    syllables = "ka lo mi re su na ti ve do pa".split()
    word_ids = (int(vocab_size ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )


def make_documents_df(spark, rows, num_partitions=1):
    df = create_small_df(spark, rows, DOCUMENT_SCHEMA)
    return df if num_partitions == 1 else df.repartition(num_partitions)


def read_parquet_rows(data_dir, table_name, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def with_conflicting_columns(docs, names):
    """Add a constant column for each of ``names``, plus one whose name requires quoting."""
    return docs.withColumns({name: lit("kept") for name in (*names, "odd.`name")})


def assert_adds_columns(spark, operator, added_cols, passthrough_cols=()):
    """Assert that ``operator`` keeps edge-case rows and extra columns, overwrites its own, and accepts empty input."""
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    baseline_df = operator(docs)
    conflict_df = operator(
        with_conflicting_columns(docs, [*added_cols, *passthrough_cols])
    )
    assert baseline_df.columns == [*docs.columns, *added_cols]
    assert collect_sorted_tuples(
        baseline_df, "doc_id", "text"
    ) == collect_sorted_tuples(docs, "*")
    assert sorted(
        map(repr, conflict_df.select(baseline_df.columns).collect())
    ) == sorted(map(repr, baseline_df.collect()))
    assert set(
        collect_sorted_tuples(conflict_df, *passthrough_cols, "`odd.``name`")
    ) == {("kept",) * (len(passthrough_cols) + 1)}
    assert operator(make_documents_df(spark, [])).collect() == []
