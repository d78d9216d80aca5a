"""Regex detection of PII in standard formats, and validation of the spans the tagger predicts in other formats."""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Iterator

from tunetrail.llm.tagger import Span

PII_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_AT = r"(?: ?[(\[{]at[)\]}] ?| ?@ ?| at (?=.*dot))"
_DOT = r"(?: ?[(\[{]dot[)\]}] ?| dot |\.)"
_OBFUSCATED_EMAIL_PATTERN = re.compile(
    rf"[\w.%+-]+{_AT}[\w-]+(?:{_DOT}[\w-]+)+", re.IGNORECASE
)
_GROUPED_PHONE_PATTERN = re.compile(
    r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{1,5}\) ?)?[0-9]{1,8}(?:[ ./-][0-9]{2,8})+|\+[0-9]+"
)
_MAX_SPAN_LENGTH = 320


def find_standard_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass validation, sorted by kind and then start."""
    spans = list(_find_emails(text)) if "@" in text else []
    if any(digit in text for digit in string.digits):
        detectors = (
            ("ip", _IP_PATTERN, _is_ipv4),
            ("card", _CARD_PATTERN, lambda found: _is_card(found, least_digits=16)),
            (
                "phone",
                _PHONE_PATTERN,
                lambda found: 8 <= len(_extract_digits(found)) <= 15,
            ),
        )
        for kind, pattern, is_valid in detectors:
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return spans


def is_valid_span(text: str, span: Span) -> bool:
    """Return whether a span lies on word boundaries and has the format and checksum that its kind requires."""
    found = text[span.start : span.end]
    adjacent_chars = (
        text[max(span.start - 1, 0) : span.start] + text[span.end : span.end + 1]
    )
    if len(found) > _MAX_SPAN_LENGTH or any(
        char.isascii() and char.isalnum() for char in adjacent_chars
    ):
        return False
    match span.kind:
        case "email":
            return bool(_OBFUSCATED_EMAIL_PATTERN.fullmatch(found))
        case "ip":
            return (
                bool(_IP_PATTERN.fullmatch(found))
                and _is_ipv4(found)
                or _is_ipv6(found)
            )
        case "card":
            return _is_card(found, least_digits=13)
        case "phone":
            return 7 <= len(_extract_digits(found)) <= 15 and bool(
                _GROUPED_PHONE_PATTERN.fullmatch(found)
            )
    return True


def passes_luhn(digits: str) -> bool:
    digit_sums = (
        sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(reversed(digits))
    )
    return sum(digit_sums) % 10 == 0


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning backwards from each domain in linear time; matching the local part first is quadratic."""
    search_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        search_start = domain.end() if start < domain.start() else domain.start()


def _extract_digits(found: str) -> str:
    return re.sub("[^0-9]+", "", found)


def _is_card(found: str, least_digits: int) -> bool:
    digits = _extract_digits(found)
    return least_digits <= len(digits) <= 19 and passes_luhn(digits)


def _is_ipv4(found: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in found.split("."))


def _is_ipv6(found: str) -> bool:
    try:
        return not ipaddress.IPv6Address(found).is_unspecified
    except ValueError:
        return False
