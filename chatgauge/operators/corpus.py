"""Clean and deduplicate labelled corpora. ``row_id`` records file order, which Spark does not otherwise preserve.

Duplicates are partially aggregated before the shuffle, so even a message that makes up a third of a corpus is cheap.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr

from chatgauge.frames import filter_without_pushdown, union_all

# An interaction type that annotators sometimes entered in the emotion column.
INVALID_EMOTION_LABEL = "viewer_request"


def _content_columns(corpus: DataFrame) -> list[str]:
    return [name for name in corpus.columns if name != "row_id"]


def deduplicate_rows(corpus: DataFrame) -> DataFrame:
    """Deduplicate on all columns except ``row_id``, keeping the first row and adding the row count as ``copies``."""
    groups = corpus.groupBy(*_content_columns(corpus)).agg(
        expr("min(row_id) AS row_id"), expr("count(*) AS copies")
    )
    return groups.selectExpr(*corpus.columns, "copies")


def deduplicate_by_message(corpus: DataFrame) -> DataFrame:
    """Keep the first row for each ``message``, regardless of its labels."""
    other_columns = ", ".join(name for name in corpus.columns if name != "message")
    first_rows = corpus.groupBy("message").agg(
        expr(f"min_by(struct({other_columns}), row_id) AS first")
    )
    return first_rows.selectExpr(
        *(name if name == "message" else f"first.{name}" for name in corpus.columns)
    )


def drop_mislabelled(corpus: DataFrame) -> DataFrame:
    """Drop rows whose emotion is a known annotation error. Rows with a null emotion are kept."""
    return corpus.filter(~col("emotion").eqNullSafe(INVALID_EMOTION_LABEL))


def prepare_chat_corpus(corpus: DataFrame) -> DataFrame:
    """Deduplicate by message to prevent train/test leakage, then drop mislabelled rows."""
    return drop_mislabelled(deduplicate_by_message(corpus))


def get_first_rows(corpus: DataFrame, size: int) -> DataFrame:
    """Return the first ``size`` rows in file order."""
    return corpus.orderBy("row_id").limit(size)


def get_last_rows(corpus: DataFrame, size: int) -> DataFrame:
    """Return the last ``size`` rows of the file, in reverse order."""
    return corpus.orderBy(desc("row_id")).limit(size)


def label_distribution(
    corpora: Mapping[str, tuple[DataFrame, Sequence[str]]],
) -> DataFrame:
    """Count the occurrences of each raw label. ``corpora`` maps a name to a corpus and its label columns."""
    unpivoted = union_all(
        corpus.select(
            *(col(column).alias(f"{name}.{column}") for column in columns)
        ).unpivot([], None, "label_column", "label")
        for name, (corpus, columns) in corpora.items()
    )
    counts = unpivoted.groupBy("label_column", "label").agg(
        expr("count(*) AS label_rows")
    )
    totals = counts.groupBy("label_column").agg(
        expr("sum(label_rows) AS table_rows"), expr("count(label) AS distinct_labels")
    )
    # Safe to broadcast: the totals have one row per requested label column, regardless of corpus size.
    return filter_without_pushdown(counts, "label IS NOT NULL").join(
        broadcast(totals), "label_column"
    )
