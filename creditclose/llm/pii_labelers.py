"""Candidate span extraction and labeling functions for PII detection."""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

from creditclose.llm.gazetteers import (
    CARD_PREFIXES,
    CONTEXT_CUES,
    FAMILY_NAMES,
    GIVEN_NAMES,
    IMPERSONAL_CUES,
    INSTITUTION_WORDS,
    NAME_PREFIX_WORDS,
)

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban", "birth_date", "address", "name")

# Size of the context window on each side of a span, in characters.
CONTEXT_CHARS = 40

_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_BASE_NUMBER_PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

# Looser patterns, whose matches count as PII only if the classifier accepts them.
_LOOSE_NUMBER_PATTERNS = {
    "iban": re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b"),
    "card": re.compile(r"(?<![\w.])[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{3,4}\b"),
    "ssn": re.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
    "phone": re.compile(
        r"(?<![\w.-])(?:(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
        r"|0[0-9]{1,4}(?:[ /.-][0-9]{2,8}){1,4}(?<=[0-9 /.-]{10}))(?![\w-])"
    ),
    "ip": re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![\w:])"),
    "birth_date": re.compile(
        r"\b(?:[0-9]{1,2}[./][0-9]{1,2}[./](?:19|20)[0-9]{2}|(?:19|20)[0-9]{2}(?:-[0-9]{2}){2})\b"
    ),
    "address": re.compile(
        r"\b[0-9]{1,5}(?: [A-Z][a-z]++){1,3} (?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive)\b"
    ),
}
_OBFUSCATED_EMAIL = re.compile(
    r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++"
)
_CAPITALISED_WORDS = re.compile(
    r"[A-ZÀ-Þ](?<!\w.)[a-zß-ÿ]++(?: [A-ZÀ-Þ][a-zß-ÿ]++\b)++"
)
_WORD = re.compile(r"[^\W\d_]+")


class Candidate(NamedTuple):
    """A span with its lowercased context words. A ``base`` span passed validation for its kind."""

    kind: str
    start: int
    end: int
    base: bool
    value: str
    before: list[str]
    after: list[str]
    near_base: bool

    @property
    def words(self) -> list[str]:
        return self.value.lower().split()


def candidates(text: str) -> list[Candidate]:
    """Return all base spans and any loose spans not already covered, sorted by start and then kind."""
    has_digits = any(digit in text for digit in string.digits)
    base_spans = list(_find_base_spans(text, has_digits))
    spans, covered = [], bytearray(len(text))
    for index, (kind, start, end) in enumerate(
        [*base_spans, *_find_loose_spans(text, has_digits)]
    ):
        if index < len(base_spans) or 0 in covered[start:end]:
            spans.append((kind, start, end, index < len(base_spans)))
            covered[start:end] = b"\x01" * (end - start)

    boundaries = sorted(
        offset for _, start, end in base_spans for offset in (start, end)
    )
    results = []
    for kind, start, end, is_base in sorted(
        spans, key=lambda x: (x[1], KINDS.index(x[0]))
    ):
        before = _WORD.findall(text[max(0, start - CONTEXT_CHARS) : start].lower())[-4:]
        after = _WORD.findall(text[end : end + CONTEXT_CHARS].lower())[:2]
        near_base = (
            bisect_left(boundaries, end + CONTEXT_CHARS)
            - bisect_left(boundaries, start - CONTEXT_CHARS)
            > 2 * is_base
        )
        results.append(
            Candidate(
                kind, start, end, is_base, text[start:end], before, after, near_base
            )
        )
    return results


def _find_base_spans(text: str, has_digits: bool) -> Iterator[tuple[str, int, int]]:
    # Scanning backwards from the @ finds the leftmost match without rescanning long runs of letters.
    cursor = 0
    for match in _EMAIL_DOMAIN.finditer(text):
        start = cursor + len(text[cursor : match.start()].rstrip(_EMAIL_LOCAL_CHARS))
        if start < match.start():
            yield "email", start, match.end()
        cursor = match.end() if start < match.start() else match.start()
    for kind, pattern in _BASE_NUMBER_PATTERNS.items() if has_digits else ():
        yield from (
            (kind, *m.span()) for m in pattern.finditer(text) if _is_valid(kind, m[0])
        )


def _find_loose_spans(text: str, has_digits: bool) -> Iterator[tuple[str, int, int]]:
    for kind, pattern in _LOOSE_NUMBER_PATTERNS.items() if has_digits else ():
        yield from ((kind, *match.span()) for match in pattern.finditer(text))
    if "[at]" in text or "(at)" in text:
        yield from (
            ("email", *match.span()) for match in _OBFUSCATED_EMAIL.finditer(text)
        )
    for match in _CAPITALISED_WORDS.finditer(text):
        start = match.start()
        for word in match[0].split()[:-1]:
            if word.lower() not in NAME_PREFIX_WORDS:
                yield "name", start, match.end()
                break
            start += len(word) + 1


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_valid(kind: str, value: str) -> bool:
    if kind == "ip":
        return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))
    digits = _extract_digits(value)
    if kind == "card":
        return 14 <= len(digits) <= 19 and _passes_luhn(digits)
    return 10 <= len(digits) <= 15


def distinctive_form(span: Candidate) -> int:
    """Vote positive for formats that rarely match anything other than PII."""
    if span.kind == "phone" and not span.base:
        return int(bool(re.fullmatch(r"(\(\d{3}\) ?|\d{3}-)\d{3}-\d{4}", span.value)))
    return int(span.base or span.kind in ("email", "ip", "ssn", "iban", "address"))


def check_digits(span: Candidate) -> int:
    """Validate card and IBAN checksums, and check that social security numbers are in issued ranges."""
    if span.kind == "card":
        is_valid = _passes_luhn(_extract_digits(span.value))
    elif span.kind == "iban":
        iban = span.value.replace(" ", "")
        is_valid = (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
    elif span.kind == "ssn":
        is_valid = not re.match(r"000|666|9|.{4}00|.{7}0000", span.value)
    else:
        return 0
    return 1 if is_valid else -1


def filler(span: Candidate) -> int:
    """Vote negative for placeholders: one repeated digit, or a name with repeated or too many words."""
    if span.kind == "name":
        return -int(len(set(span.words)) < len(span.words) or len(span.words) > 4)
    return -int(
        span.kind not in ("email", "address")
        and len(set(_extract_digits(span.value))) == 1
    )


def known_name(span: Candidate) -> int:
    if span.kind != "name":
        return 0
    return int(
        not GIVEN_NAMES.isdisjoint(span.words[:-1]) or span.words[-1] in FAMILY_NAMES
    )


def known_issuer(span: Candidate) -> int:
    return int(span.kind == "card" and span.value.startswith(CARD_PREFIXES))


def institution(span: Candidate) -> int:
    return -int(span.kind == "name" and not INSTITUTION_WORDS.isdisjoint(span.words))


def personal_cue(span: Candidate) -> int:
    return int(not set(CONTEXT_CUES[span.kind].split()).isdisjoint(span.before))


def impersonal_cue(span: Candidate) -> int:
    return -int(not IMPERSONAL_CUES.isdisjoint(span.before[-2:]))


def unannounced(span: Candidate) -> int:
    """Vote negative without a cue, distinctive format or known name, as such spans are rarely PII."""
    return -int(not (personal_cue(span) or distinctive_form(span) or known_name(span)))


def beside_personal_data(span: Candidate) -> int:
    """Vote positive near a base span, since contact and payment details tend to co-occur."""
    return int(span.near_base and span.kind not in ("name", "birth_date"))


# Format, gazetteer and context labelers. Each returns 1 for PII, -1 for not PII, or 0 to abstain.
LABELERS = (
    distinctive_form,
    check_digits,
    filler,
    known_name,
    known_issuer,
    institution,
    personal_cue,
    impersonal_cue,
    unannounced,
    beside_personal_data,
)
