"""Detection of direct identifiers (PII) in text: email addresses, IP addresses, card numbers and phone numbers.

Each kind uses leftmost, non-overlapping matching, and a match that fails validation is discarded entirely. Detection
runs in time linear in the text length, even on long runs of letters or digits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from string import ascii_letters, digits
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART = ascii_letters + digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def find_identifiers(text: str) -> list[Span]:
    """Return identifier spans sorted by start offset, then in ``KINDS`` order. Spans of different kinds may overlap."""
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans += (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )
    return sorted(spans, key=lambda span: span.start)


def canonicalize(text: str, span: Span) -> str:
    """Return the identifier's canonical form, so that formatting variants compare equal."""
    value = text[span.start : span.end]
    return f"{span.kind}:{_extract_digits(value) if span.kind in ('card', 'phone') else value.lower()}"


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans. Scanning left from each @ avoids trying every letter of a long word as a match start."""
    search_start = 0
    for domain in _DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_PART)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        search_start = domain.end() if start < domain.start() else domain.start() + 1


def _extract_digits(value: str) -> str:
    return _NOT_DIGITS.sub("", value)


def _is_ip(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or "0") <= 255 for octet in value.split("."))


def _is_card(value: str) -> bool:
    """Check the length and Luhn checksum: with every second digit from the right doubled, the digit sum ends in 0."""
    number = _extract_digits(value)
    products = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(number))
    )
    return (
        12 <= len(number) <= 19
        and sum(sum(divmod(product, 10)) for product in products) % 10 == 0
    )


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15
