"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All stages except the last preserve their
input columns, including extra columns of any name. Texts are never truncated, and an empty input
produces an empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from creditclose.llm.frames import apply_preserving_columns
from creditclose.llm.mixing import mix_sources, explode_copies
from creditclose.llm.packing import build_sequences, pack_documents
from creditclose.llm.quality import score_quality
from creditclose.llm.queries import (
    MIX_PARAMS,
    NEAR_DUPLICATE_PARAMS,
    SEQUENCE_LENGTH,
    TOKENIZER_FILENAME,
    read_table,
)
from creditclose.llm.secret_scan import scan_secrets
from creditclose.llm.simhash import drop_near_duplicates
from creditclose.llm.tokens import resolve_tokenizer_path
from creditclose.session import build_session
from creditclose.sources.staging import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, including null and empty texts.

    Only the text is evaluated, so other columns may be null and duplicate rows get the same result.
    """
    return apply_preserving_columns(docs, lambda df: score_quality(df).filter("kept"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group.

    Null ids sort last and ties are broken by a hash, so identical rows collapse to one. Null and
    empty texts form a single group.
    """
    return drop_near_duplicates(docs, **NEAR_DUPLICATE_PARAMS)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in every row and recompute ``n_chars`` where the text changed.

    No rows are dropped, including duplicates. Null and empty texts are unchanged, and all rows
    with a null source count as one owner.
    """
    text = col("redacted_text")
    n_chars = when(text != col("text"), length(text)).otherwise(col("n_chars"))
    return apply_preserving_columns(docs, scan_secrets, text=text, n_chars=n_chars)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Copies keep the original id.

    Null and empty texts are dropped, null is treated as a separate source, and duplicate rows get
    the same number of copies.
    """
    return apply_preserving_columns(
        docs, lambda df: explode_copies(mix_sources(df, **MIX_PARAMS))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its tokens and its position in a sequence.

    Every copy of a row is packed, regardless of id. A null or empty text yields only the separator.
    """
    return pack_documents(
        docs, resolve_tokenizer_path(TOKENIZER_FILENAME), SEQUENCE_LENGTH
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("secret_scans", redact_secrets),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences, as Parquet")
    args = parser.parse_args()
    build_sequences(run(build_session("corpus"), args.data)).write.parquet(args.output)


if __name__ == "__main__":
    main()
