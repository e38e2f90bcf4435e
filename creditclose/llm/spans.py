"""Redact text spans: structs of ``kind``, ``start`` and exclusive ``end`` in code points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, size, when

from creditclose.llm.frames import apply_arrow_udf, text_or_empty


def redact_spans(spans: Column) -> Column:
    """Replace each span in the text with a placeholder for its kind, such as ``[EMAIL]``.

    Spans must be sorted by start. Overlapping spans are merged and use the first span's kind.
    Text without spans is returned unchanged.
    """
    redacted = apply_arrow_udf(
        _redact_text, "string", when(size(spans) > 0, text_or_empty()), spans
    )
    return coalesce(redacted, col("text").cast("string"))


def _redact_text(text: str | None, spans: list[dict]) -> str | None:
    if text is None:
        return None
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]
