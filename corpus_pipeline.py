"""Convert raw documents to token ids for training: filter, deduplicate, decontaminate, encode.

Each stage takes a session, the previous stage's output, and the data directory containing the labels and the
benchmark. All stages but the last return the same columns as their input, regardless of column names, and every
stage returns an empty table for empty input.

When run as a script, it writes each stage's table under ``--output``. A rerun resumes after the last completed stage.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, when

from chatgauge.llm import bpe
from chatgauge.llm.decontamination import find_contamination
from chatgauge.llm.jaccard import drop_near_duplicates
from chatgauge.llm.quality import score_quality
from chatgauge.llm.queries import fit_default_quality_model, load_default_vocabulary
from chatgauge.llm.scratch import consuming, lasting, scratch
from chatgauge.llm.stages import StagedRun
from chatgauge.llm.substring_dedup import deduplicate_substrings
from chatgauge.llm.tables import pack_columns, read_corpus_table, unpack_columns
from chatgauge.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is scored as an empty string."""
    scored_df = score_quality(
        pack_columns(docs), fit_default_quality_model(spark, sf_dir)
    )
    return unpack_columns(scored_df.filter("predicted = 1"), docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Identical rows are also deduplicated. Documents without words belong to no cluster and are all retained.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier 100-byte substrings, respecting character boundaries, and update ``n_chars``.

    Fully duplicated documents are dropped. Those with nothing removed, including null or empty texts, are unchanged.
    """
    packed_df = pack_columns(docs).withColumn("has_text", col("text").isNotNull())
    deduped_df = deduplicate_substrings(
        packed_df, min_bytes=100, whole_characters=True
    ).filter("n_removed = 0 OR n_removed < n_bytes")
    cleaned_df = deduped_df.withColumn(
        "text", when(col("has_text"), col("kept").cast("string"))
    )
    if "n_chars" in docs.columns:
        n_chars = when(col("n_removed") > 0, length("text")).otherwise(
            col("carried.n_chars")
        )
        cleaned_df = cleaned_df.withColumn(
            "carried", col("carried").withField("n_chars", n_chars)
        )
    return unpack_columns(cleaned_df, docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    flagged_df = find_contamination(
        pack_columns(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return unpack_columns(flagged_df.filter("NOT contaminated"), docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips`` (whether the ids decode to the text; null counts as empty)."""
    encoded_df = bpe.encode(docs, load_default_vocabulary(spark), round_trip=True)
    return encoded_df.withColumn(
        "round_trips", col("decoded") == coalesce("text", lit(""))
    ).drop("decoded")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet for the next.

    Tables are written under ``spark.checkpoint.dir``, and only the final stage's output is retained.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with scratch(spark) as materialize:
        for _, stage in upstream_stages:
            with consuming(spark):
                docs = materialize(stage(spark, docs, sf_dir))
        return lasting(final_stage(spark, docs, sf_dir))


def main(arguments: Sequence[str] | None = None) -> None:
    """Run or resume all stages, and show how many documents and bytes each has left."""
    parser = ArgumentParser(prog="corpus_pipeline", description=main.__doc__)
    parser.add_argument(
        "--data",
        required=True,
        metavar="PATH",
        help="folder with documents, labels and benchmark",
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="PATH",
        help="folder for the table of every stage",
    )
    parser.add_argument(
        "--dropped",
        metavar="PATH",
        help="also write which stage dropped which document",
    )
    args = parser.parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session(parser.prog)
    try:
        pipeline = StagedRun(spark, STAGES, args.data, args.output)
        pipeline.finish()
        pipeline.funnel().show(truncate=False)
        if args.dropped:
            pipeline.dropped().write.parquet(args.dropped)
    except (AnalysisException, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


if __name__ == "__main__":
    main()
