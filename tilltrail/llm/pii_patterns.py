"""Detects PII with regexes and validation checks: email addresses, IP addresses, card numbers and phone numbers.

Matches of the same kind are leftmost and non-overlapping. A match that fails validation is dropped without trying a
shorter one. Every search runs in linear time on any input.
"""

import re
import string
from collections.abc import Iterator

PATTERN_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_RE = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The lookbehind prevents a failed match from being retried at each later digit of the same number.
_IP_RE = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD_RE = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def patterned_spans(text: str) -> list[tuple[str, int, int]]:
    """Return (kind, start, exclusive end) for every valid match, with offsets in code points."""
    return [
        *(("email", *span) for span in _find_email_spans(text)),
        *(("ip", *match.span()) for match in _IP_RE.finditer(text) if _is_ip(match[0])),
        *(
            ("card", *match.span())
            for match in _CARD_RE.finditer(text)
            if _is_card(match[0])
        ),
        *(
            ("phone", *match.span())
            for match in _PHONE_RE.finditer(text)
            if 9 <= len(_extract_digits(match[0])) <= 15
        ),
    ]


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    search_start = 0
    for domain in _EMAIL_DOMAIN_RE.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
        search_start = domain.end() if start < domain.start() else domain.start() + 1


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(
        len(octet) < 3 or (len(octet) == 3 and octet <= "255") for octet in octets
    )


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)
    luhn_doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 12 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(luhn_doubled)) % 10 == 0


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]
