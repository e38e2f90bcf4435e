"""Detect credentials and distinguish widely copied examples from owner-specific secrets."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from creditclose.llm.frames import (
    DOC_KEY_COLUMNS,
    join_on_doc_key,
    doc_key_expressions,
    apply_arrow_udf,
    text_or_empty,
)
from creditclose.llm.spans import redact_spans
from creditclose.operators.conform import project
from creditclose.operators.joins import Join, salted_join
from creditclose.sources.staging import materialize


class Detector(NamedTuple):
    """A regex that captures a secret in its ``value`` group.

    The regex only runs on texts that contain at least one of the ``hints`` substrings.
    """

    kind: str
    pattern: str
    hints: tuple[str, ...] = ("",)
    min_length: int = 1


# Matches from these detectors are always reported.
BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        hints=(":", "="),
        min_length=6,
    ),
    Detector("access", r"(?P<value>AKIA[A-Z0-9]+)", hints=("AKIA",), min_length=20),
    Detector("hex", r"(?P<value>[0-9a-f][0-9a-f]{23,})"),
)

# Matches from these detectors are reported only if they look live and are not widely copied.
# The token prefixes are those published by code hosting, chat, payment and cloud providers.
CANDIDATE_DETECTORS = (
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?P<value>[A-Za-z0-9+/=\s]{40,}+)"
        r"(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
        hints=("-----BEGIN",),
    ),
    Detector(
        "web_token",
        r"(?<![\w-])(?P<value>eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,})",
        hints=("eyJ",),
    ),
    Detector(
        "service_token",
        r"\b(?P<value>(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[\w-]{16,})",
        hints=("_", "-", "AIza"),
    ),
    Detector("url_password", r"://[^\s:/@]++:(?P<value>[^\s/@]{6,}+)@", hints=("://",)),
    Detector("bearer", r"Bearer (?P<value>[\w.~+/-]{16,}=*)", hints=("Bearer ",)),
    Detector(
        "random",
        r"(?<![\w+/-])(?=[\w+/-]{24})(?=[\w+/-]*?\d)(?=[\w+/-]*?[a-z])(?=[\w+/-]*?[A-Z])"
        r"(?P<value>[\w+/-]+={0,2})",
        hints=tuple("0123456789"),
    ),
)

# Common placeholders used instead of a real secret.
_PLACEHOLDER = re.compile(
    r"example|sample|dummy|changeme|placeholder|redacted|password|your[_-]|xxxxx|123456|[<{]",
    re.IGNORECASE,
)
_CHARACTER_RUN = re.compile(r"[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+")

_FINDINGS_SCHEMA = """array<struct<
    start: int, detector: int, end: int, kind: string, base: boolean,
    value_start: int, value_end: int, secret_hash: string, looks_live: boolean>>"""


def scan_secrets(
    docs: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    example_owners: int = 3,
    example_repositories: int = 5,
) -> DataFrame:
    """Detect secrets in each document and classify them by their spread across the corpus.

    A secret's ``verdict`` is ``example`` if it appears under at least ``example_owners`` owners
    and in at least ``example_repositories`` repositories. Otherwise it is ``weak`` if it looks
    like a word or a placeholder, ``live`` if it has a single owner, and ``shared`` if it has
    several. Base detector matches are reported regardless of verdict; candidate matches only if
    they are live or shared. Secrets are hashed before they are shuffled or stored.

    Null and empty texts yield no secrets. Null counts as one distinct owner or repository.
    Duplicate rows are counted once, and each receives the result.

    Args:
        owner: Column identifying the document's publisher.
        repository: Column identifying the document's repository within that owner.

    Returns:
        All input rows with ``secrets``, sorted by start offset and then detector order, and
        ``redacted_text``, in which secret values are replaced by ``[SECRET]``. Each secret has
        ``kind``, ``start``, ``end``, ``base``, its value's offsets and hash, ``owners``,
        ``repositories`` and ``verdict``.
    """
    findings = materialize(_scan_documents(docs, owner, repository))
    owner_counts = materialize(_count_secret_owners(findings))
    classified = salted_join(
        findings, Join(owner_counts, ["secret_hash"], "inner", unique=True)
    )
    classified = classified.withColumn(
        "verdict", _classify_secret(example_owners, example_repositories)
    )

    reported = classified.filter(col("base") | col("verdict").isin("live", "shared"))
    secret = struct(
        *reported.drop(*DOC_KEY_COLUMNS, "owner", "repository", "looks_live").columns
    )
    secrets = reported.groupBy(*DOC_KEY_COLUMNS).agg(
        sort_array(collect_set(secret)).alias("secrets")
    )

    scanned = join_on_doc_key(docs, secrets).withColumn(
        "secrets", coalesce("secrets", array())
    )
    return scanned.withColumn("redacted_text", redact_spans(_value_spans("secrets")))


def _scan_documents(docs: DataFrame, owner: str, repository: str) -> DataFrame:
    findings = apply_arrow_udf(_find_secrets, _FINDINGS_SCHEMA, text_or_empty())
    scanned = project(
        docs,
        **doc_key_expressions(),
        owner=owner,
        repository=repository,
        found=findings,
    )
    return scanned.select(*DOC_KEY_COLUMNS, "owner", "repository", inline("found"))


def _count_secret_owners(findings: DataFrame) -> DataFrame:
    """Count distinct owners and repositories per secret.

    Aggregates in stages so that each shuffle benefits from map-side partial aggregation.
    """
    locations = findings.select("secret_hash", "owner", "repository").distinct()
    by_owner = locations.groupBy("secret_hash", "owner").count()
    return by_owner.groupBy("secret_hash").agg(
        F.count("*").alias("owners"), F.sum("count").alias("repositories")
    )


def _classify_secret(example_owners: int, example_repositories: int) -> Column:
    is_example = (col("owners") >= example_owners) & (
        col("repositories") >= example_repositories
    )
    return (
        when(is_example, "example")
        .when(~col("looks_live"), "weak")
        .when(col("owners") == 1, "live")
        .otherwise("shared")
    )


def _value_spans(secrets_col: str) -> Column:
    def to_span(secret: Column) -> Column:
        bounds = secret["value_start"].alias("start"), secret["value_end"].alias("end")
        return struct(*bounds, lit("secret").alias("kind"))

    return sort_array(transform(secrets_col, to_span))


def _find_secrets(text: str) -> list[dict]:
    """Return all base matches, plus candidates whose value earlier matches do not fully cover."""
    findings, covered = [], bytearray(len(text))
    for index, detector in enumerate(BASE_DETECTORS + CANDIDATE_DETECTORS):
        is_base = index < len(BASE_DETECTORS)
        for match in _iter_matches(detector, text):
            start, end = match.span()
            if is_base or 0 in covered[match.start("value") : match.end("value")]:
                covered[start:end] = b"\x01" * (end - start)
                findings.append(
                    {
                        "start": start,
                        "detector": index,
                        "end": end,
                        "kind": detector.kind,
                        "base": is_base,
                        "value_start": match.start("value"),
                        "value_end": match.end("value"),
                        "secret_hash": hashlib.sha256(
                            match["value"].encode()
                        ).hexdigest(),
                        "looks_live": _looks_live(
                            match["value"], detector.kind != "random"
                        ),
                    }
                )
    return findings


def _iter_matches(detector: Detector, text: str) -> Iterator[re.Match]:
    if any(hint in text for hint in detector.hints):
        for match in re.finditer(detector.pattern, text, re.ASCII):
            if len(match["value"]) >= detector.min_length:
                yield match


def _looks_live(value: str, has_secret_context: bool) -> bool:
    """Return whether a value has the entropy of a generated secret and is not a placeholder.

    Unless its context marks it as a secret, it must also switch between lowercase letters,
    uppercase letters and digits more often than paths and identifiers do.
    """
    probabilities = [count / len(value) for count in Counter(value).values()]
    entropy = -sum(p * math.log2(p) for p in probabilities)
    num_runs = len(_CHARACTER_RUN.findall(value))
    return (
        entropy >= min(3.0, 0.75 * math.log2(len(value)))
        and num_runs >= (2 if has_secret_context else 0.45 * len(value))
        and not _PLACEHOLDER.search(value)
    )
