"""Named reports on the corpus tables in a data directory. Each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    sha2,
    size,
)

from chatgauge.llm import bpe
from chatgauge.llm.decontamination import find_contamination
from chatgauge.llm.jaccard import jaccard_join
from chatgauge.llm.license_templates import NAME_TEMPLATES
from chatgauge.llm.licenses import scan_licenses
from chatgauge.llm.lm_scoring import score_texts
from chatgauge.llm.quality import QualityModel, fit_quality, score_quality
from chatgauge.llm.substring_dedup import deduplicate_substrings
from chatgauge.llm.tables import in_fold, read_corpus_table
from chatgauge.llm.top_k import quantize, top_k
from chatgauge.llm.toxicity import score_toxicity
from chatgauge.llm.url_filter import Rule, filter_urls, page_outcomes

VOCABULARY_FILE = "byte_bpe_50k.json"
URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def load_default_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> bpe.Vocabulary:
    """Load the 50,257-token byte-level vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"name the folder that holds {VOCABULARY_FILE}, or set TOKENIZER_DIR"
        )
    base_uri = (
        directory if "://" in directory else f"file://{os.path.abspath(directory)}"
    )
    return bpe.load_vocabulary(spark, f"{base_uri}/{VOCABULARY_FILE}")


def fit_default_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the documents and training labels in ``data_dir``."""
    return fit_quality(
        _read_documents(spark, data_dir), _read_training_labels(spark, data_dir)
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    """Return a predicate for the 20% holdout set, whose labels must not be used for training."""
    return in_fold(0, 5)


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with SHA-256 digests of its token ids and decoded text."""
    vocabulary = load_default_vocabulary(spark, tokenizer_dir)
    encoded = bpe.encode(
        _read_documents(spark, data_dir), vocabulary, packed=True, round_trip=True
    )
    digests = sha2("token_ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return encoded.select("doc_id", "n_tokens", *digests)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each document is to be toxic. Use the ``held_out`` rows to evaluate generalisation."""
    scored = score_toxicity(
        _read_documents(spark, data_dir), _read_training_labels(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        "predicted",
        "n_windows",
        "bytes_saved",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per document, the words covered by benchmark 10-grams and the benchmark items matched."""
    overlaps = find_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    n_items = size("item_ids").cast("bigint").alias("n_items")
    digest = sha2(array_join("item_ids", ","), 256).alias("items_sha256")
    return overlaps.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and edge count, linking at Jaccard similarity >= 0.85 on four-word shingles."""
    return jaccard_join(
        _read_documents(spark, data_dir), shingle_words=4, threshold=0.85
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences in each document. The ``base`` columns cover only matches on a licence family name."""
    name_matches = F.filter(
        "matches",
        lambda match: match["template"].isin(
            [template.name for template in NAME_TEMPLATES]
        ),
    )
    scanned = scan_licenses(_read_documents(spark, data_dir)).withColumn(
        "base", name_matches
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        array_join(array_sort(array_distinct("base.label")), ",").alias("base_labels"),
        array_join("licenses", ",").alias("labels"),
        "score",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours, by quantised inner product, of each embedding whose id is divisible by 50."""
    return top_k(
        quantize(read_corpus_table(spark, data_dir, "embeddings")),
        col("vec_id") % 50 == 0,
        k=5,
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to the outcomes of its host's labelled pages."""
    pages, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("pages", "labels")
    )
    outcomes = page_outcomes(pages, _read_documents(spark, data_dir), labels)
    return filter_urls(pages.select("page_id", "url"), outcomes, URL_RULES).drop("url")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes that duplicate an earlier 100-byte substring, and hash the remaining bytes."""
    result = deduplicate_substrings(_read_documents(spark, data_dir), min_bytes=100)
    n_spans = size("removed").cast("bigint").alias("n_spans")
    return result.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each document is to be high quality. Use the ``held_out`` rows to evaluate generalisation."""
    scored = score_quality(
        _read_documents(spark, data_dir),
        fit_default_quality_model(spark, data_dir),
        threshold=0.3,
    )
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        "predicted",
        "focus_start",
        "focus_end",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a word baseline and a byte model, both trained on 6 of 7 folds."""
    scored = score_texts(_read_documents(spark, data_dir), learn_from=~in_fold(2, 7))
    count_cols = "n_tokens", "n_known", "train_tokens"
    return scored.selectExpr(
        "doc_id",
        "NOT learned AS held_out",
        *count_cols,
        "base_score",
        "score",
        "bits_per_byte",
    )


REPORTS = (
    token_digests,
    toxicity_scores,
    benchmark_contamination,
    near_duplicate_groups,
    license_findings,
    nearest_embeddings,
    url_verdicts,
    repeated_substrings,
    quality_scores,
    language_model_scores,
)
