"""Reports that run each operator on a full table with production settings and omit the text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from creditclose.llm.frames import text_bytes
from creditclose.llm.mixing import mix_sources
from creditclose.llm.neighbours import find_nearest_neighbours
from creditclose.llm.packing import pack_documents
from creditclose.llm.pii import find_personal_data
from creditclose.llm.pii_labelers import BASE_KINDS
from creditclose.llm.quality import score_quality
from creditclose.llm.secret_scan import BASE_DETECTORS, scan_secrets
from creditclose.llm.sharding import assign_shards
from creditclose.llm.simhash import find_near_duplicates
from creditclose.llm.substring_dedup import remove_repeated_words
from creditclose.llm.suffix_dedup import remove_repeated_bytes
from creditclose.llm.tokens import resolve_tokenizer_path
from creditclose.operators.conform import project
from creditclose.sources.folders import PathLike

TOKENIZER_FILENAME = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
NEAR_DUPLICATE_PARAMS = {"shingle_words": 3, "radius": 2}
MIX_PARAMS = {"weights": (5, 2, 1), "budget": 1.5, "max_repeats": 2}


def read_table(spark: SparkSession, data: PathLike, name: str) -> DataFrame:
    return spark.read.parquet(f"{data}/{name}.parquet")


def quality_verdicts(spark: SparkSession, data: PathLike) -> DataFrame:
    """Return each document's signal counts, quality score, and whether it is kept."""
    signal_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored = score_quality(read_table(spark, data, "documents"))
    return scored.select("doc_id", *signal_columns, "base_failed", "kept", "quality")


def secret_findings(spark: SparkSession, data: PathLike) -> DataFrame:
    """Return the secret spans in each document, with counts of live and example secrets."""

    def count_by_verdict(verdict: str) -> Column:
        return _array_size(
            F.filter("secrets", lambda secret: secret["verdict"] == verdict)
        )

    scanned = scan_secrets(read_table(spark, data, "documents"))
    report_columns = _span_report_columns(
        "secrets", [detector.kind for detector in BASE_DETECTORS]
    )
    return project(
        scanned,
        "doc_id",
        **report_columns,
        n_live=count_by_verdict("live"),
        n_example=count_by_verdict("example"),
    )


def source_mix(spark: SparkSession, data: PathLike) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    mixed = mix_sources(read_table(spark, data, "documents"), **MIX_PARAMS)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def repeated_bytes(spark: SparkSession, data: PathLike) -> DataFrame:
    """Return per-document statistics for deduplicating 100-byte substrings, keeping the first copy."""
    deduplicated = remove_repeated_bytes(
        read_table(spark, data, "documents"), length=100
    )
    n_bytes = length(text_bytes()).cast("long")
    return project(
        deduplicated,
        "doc_id",
        n_bytes=n_bytes,
        n_removed=n_bytes - length("kept_bytes"),
        n_spans=_array_size(col("removed")),
        kept_sha256=sha2("kept_bytes", 256),
    )


def shard_layout(spark: SparkSession, data: PathLike) -> DataFrame:
    """Return each document's shard and slot across 24 shards balanced by byte size."""
    sharded = assign_shards(read_table(spark, data, "documents"), shards=24)
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def personal_data_findings(spark: SparkSession, data: PathLike) -> DataFrame:
    """Return the PII spans in each document."""
    annotated = find_personal_data(read_table(spark, data, "documents"))
    return project(
        annotated, "doc_id", **_span_report_columns("personal_data", BASE_KINDS)
    )


def repeated_words(spark: SparkSession, data: PathLike) -> DataFrame:
    """Return per-document statistics for removing all copies of duplicated 35-word passages."""
    deduplicated = remove_repeated_words(
        read_table(spark, data, "documents"), length=35
    )
    n_removed = aggregate(
        "removed", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    kept_sha256 = sha2("kept_text", 256)
    return project(
        deduplicated,
        "doc_id",
        "n_words",
        n_removed=n_removed.cast("long"),
        kept_sha256=kept_sha256,
    )


def packed_pieces(spark: SparkSession, data: PathLike) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    docs = read_table(spark, data, "documents")
    return pack_documents(
        docs, resolve_tokenizer_path(TOKENIZER_FILENAME), SEQUENCE_LENGTH
    ).drop("token_ids")


def nearest_embeddings(spark: SparkSession, data: PathLike) -> DataFrame:
    """Return the five nearest neighbours of each embedding whose id is divisible by 50."""
    vectors = read_table(spark, data, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 50 == 0), k=5
    )


def near_duplicate_groups(spark: SparkSession, data: PathLike) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicates(
        read_table(spark, data, "documents"), **NEAR_DUPLICATE_PARAMS
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def _array_size(values: Column) -> Column:
    return size(values).cast("long")


def _span_report_columns(
    spans_col: str, base_kinds: Sequence[str]
) -> dict[str, Column]:
    """Build counts and a digest of the base spans, and format all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return array_join(formatted, ",")

    def filter_by_kind(kind: str) -> Column:
        return F.filter(base_spans, lambda span: span["kind"] == kind)

    base_spans = F.filter(spans_col, lambda span: span["base"])
    counts = {f"n_{kind}": _array_size(filter_by_kind(kind)) for kind in base_kinds}
    return counts | {
        "base_sha256": sha2(format_spans(base_spans), 256),
        "spans": format_spans(col(spans_col)),
    }
