"""Score document quality by combining weighted rule votes, rather than requiring every rule to pass."""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from operator import eq

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, when

from creditclose.llm.frames import apply_arrow_udf, flatten_struct, text_or_empty
from creditclose.llm.label_model import LabelModel, fit_label_model

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20

# The most common function words in English, German, French and Spanish.
FUNCTION_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by at this are from have
    der die das und den von zu mit ist des sich nicht ein eine auf dem für als im
    le la les de et un une du est que qui dans pour pas sur par au
    el los las y en del por con para una se es al lo
    """.encode().split())

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_sentence_lines",
    "n_distinct_words",
    "n_doubled_words",
    "n_function_words",
    "n_letterless_words",
    "n_non_letters",
    "n_capitals",
    "n_exclamations",
)

_WHITESPACE = string.whitespace.encode()
_NON_LETTERS = (string.punctuation + string.digits).encode()
_SENTENCE_END = re.compile(r"(?<![.!?])(?:[.!?]|。|！|？)[\"')\]]?$".encode())


@dataclass(frozen=True)
class Rule:
    """SQL predicates that label a document as bad or good. The rule abstains if neither matches.

    Predicates may reference ``SIGNALS`` and any input column.
    """

    name: str
    bad: str = "false"
    good: str = "false"

    def vote(self) -> Column:
        return when(expr(self.bad), -1).when(expr(self.good), 1).otherwise(0)


RULES = (
    Rule(
        "function_words",
        bad="n_words >= 20 AND n_function_words < 0.03 * n_words",
        good="n_function_words - n_doubled_words BETWEEN 0.08 * n_words AND 0.7 * n_words",
    ),
    Rule(
        "letters",
        bad="n_non_letters > 0.25 * word_chars + 40",
        good="n_non_letters < 0.1 * word_chars",
    ),
    Rule(
        "sentences",
        bad="n_words >= 30 AND n_sentence_lines = 0",
        good="n_sentence_lines > 0.5 * n_lines AND n_non_letters < 0.25 * word_chars",
    ),
    Rule("symbols", bad="n_symbols > 0.1 * n_words"),
    Rule("letterless_words", bad="n_letterless_words > 0.3 * n_words"),
    Rule("capitals", bad="n_capitals > 0.4 * (word_chars - n_non_letters)"),
    Rule("exclamations", bad="n_exclamations > 0.2 * n_words"),
    Rule("word_length", bad="word_chars NOT BETWEEN 2.5 * n_words AND 12 * n_words"),
    Rule("vocabulary", bad="n_distinct_words < pow(n_words, 0.65)"),
    Rule("stutter", bad="n_doubled_words > 0.3 * n_words"),
    Rule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    Rule("repeated_phrases", bad="n_repeat_words > 0.15 * n_words"),
)


def fit_quality_model(docs: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Estimate each rule's accuracy from all documents, without labels.

    Only the vote pattern counts are collected to the driver: at most ``3 ** len(rules)`` rows.
    """
    pattern_counts = _with_votes(docs, rules).groupBy("votes").count().collect()
    return fit_label_model([rule.name for rule in rules], pattern_counts)


def score_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    threshold: float = 0.5,
    model: LabelModel | None = None,
) -> DataFrame:
    """Add each document's posterior probability of being good and a flag for whether to keep it.

    Two hard filters apply regardless of the votes: a document needs at least ten words, and at most
    20% of them may be in repeated 5-grams. Null and empty texts, whose signals are all zero, are
    therefore never kept. Ids are not used. Duplicate rows are counted and scored individually. The
    threshold is inclusive, which matters when all rules abstain.

    Args:
        model: Result of ``fit_quality_model`` for the same rules. Defaults to a model fitted on
            ``docs``, which takes an extra pass over the texts. The text is never shuffled.

    Returns:
        All input rows with the ``SIGNALS`` counts, ``votes`` in rule order, ``quality``,
        ``base_failed`` for the two hard filters, and ``kept``.
    """
    model = model or fit_quality_model(docs, rules)
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    scored = _with_votes(docs, rules).withColumns(
        {"quality": model.probability_column(col("votes")), "base_failed": base_failed}
    )
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= threshold)
    )


def _with_votes(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    schema = ", ".join(f"{name} long" for name in SIGNALS)
    with_signals = flatten_struct(
        docs, apply_arrow_udf(_compute_signals, schema, text_or_empty())
    )
    return with_signals.withColumn("votes", array(*(rule.vote() for rule in rules)))


def _compute_signals(text: str) -> dict[str, int]:
    """Compute ``SIGNALS``, splitting words on ASCII whitespace and counting non-ASCII as letters."""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]

    def count_chars(characters: bytes) -> int:
        return len(data) - len(data.translate(None, characters))

    letters_and_spaces = data.translate(None, _NON_LETTERS)
    return {
        "n_words": len(words),
        "word_chars": len(text) - count_chars(_WHITESPACE),
        "n_symbols": count_chars(b"#*$%&|<>"),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": len(lines),
        "n_sentence_lines": sum(
            bool(_SENTENCE_END.search(line.rstrip()[-6:])) for line in lines
        ),
        "n_distinct_words": len(set(words)),
        "n_doubled_words": sum(map(eq, words, words[1:])),
        "n_function_words": sum(map(FUNCTION_WORDS.__contains__, words)),
        "n_letterless_words": len(words) - len(letters_and_spaces.split()),
        "n_non_letters": len(data) - len(letters_and_spaces),
        "n_capitals": count_chars(string.ascii_uppercase.encode()),
        "n_exclamations": data.count(b"!"),
    }


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[shift:] for shift in range(REPEAT_WINDOW)), strict=False))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    n_repeated = prev_end = 0
    for start, ngram in enumerate(ngrams):
        if counts[ngram] > 1:
            n_repeated += start + REPEAT_WINDOW - max(start, prev_end)
            prev_end = start + REPEAT_WINDOW
    return n_repeated
