"""Strict matching of definite PII and generation of overlapping candidate spans.

Offsets are in code points and end-exclusive. Every search runs in time linear in the text length.
"""

import ipaddress
import re
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone", "iban", "national_id", "birth_date")
STRICT_KINDS = PII_KINDS[:4]
# Texts that do not match this pattern have no strict or candidate spans.
PREFILTER_PATTERN = (
    r"(?i)[0-9@]|[ \[({]dot[ \])}]|[\[({]at[\])}]| at \S+\.\S|:[a-f]{0,4}:"
)

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_EMAIL_AT_RUN_START = re.compile(r"(?<![A-Za-z0-9._%+-])" + _EMAIL.pattern)
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_AT = r"(?: ?@ ?| ?[\[({](?:at|AT)[\])}] ?| (?:at|AT) )"
_DOT = r"(?:\.| ?[\[({](?:dot|DOT)[\])}] ?| (?:dot|DOT) )"
_LOOSE_EMAIL = re.compile(
    rf"(?<![\w.%+-])(?=([\w%+-]{{1,64}}+(?:{_DOT}[\w%+-]{{1,64}}+){{0,3}}"
    rf"{_AT}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{1,4}}))"
)
_LOOSE_IPV6 = re.compile(r"(?<![\w:])(?:[0-9a-fA-F]{0,4}:){2,7}[0-9a-fA-F]{1,4}(?!\w)")
_LOOSE_IBAN = re.compile(r"(?<!\w)(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}))")
_NUMBER = re.compile(r"[0-9]+(?:[ ()./-]{1,3}[0-9]+)*")
_DIGIT_GROUP = re.compile(r"[0-9]+")
_MAX_DIGIT_GROUPS = 7
# Allowed digit counts for each numeric PII kind.
_DIGIT_COUNTS = {
    "card": range(13, 20),
    "phone": range(7, 16),
    "national_id": range(9, 10),
    "birth_date": range(6, 9),
}


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def find_strict_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping strict matches that pass validation."""
    by_kind = {
        "email": _find_emails(text) if "@" in text else [],
        "ip": [m for m in _IP.finditer(text) if all(map(_is_octet, m[0].split(".")))],
        "card": [
            m
            for m in _CARD.finditer(text)
            if 16 <= len(digits := extract_digits(m[0])) <= 19
            and luhn_remainder(digits) == 0
        ],
        "phone": [
            m for m in _PHONE.finditer(text) if 8 <= len(extract_digits(m[0])) <= 15
        ],
    }
    return [
        Span(kind, *match.span())
        for kind, matches in by_kind.items()
        for match in matches
    ]


def propose(text: str) -> Iterator[Span]:
    """Yield candidate spans that loosely match a PII format, including parts of longer numbers."""
    yield from (Span("email", *match.span(1)) for match in _LOOSE_EMAIL.finditer(text))
    yield from (Span("ip", *match.span()) for match in _LOOSE_IPV6.finditer(text))
    for match in _LOOSE_IBAN.finditer(text):
        ends = range(match.start() + 15, match.end(1) + 1)
        yield from (
            Span("iban", match.start(), e)
            for e in ends
            if not text[e : e + 1].isalnum()
        )
    for number in _NUMBER.finditer(text):
        groups = [group.span() for group in _DIGIT_GROUP.finditer(text, *number.span())]
        for i, (start, _) in enumerate(groups):
            start -= start > 0 and text[start - 1] in "+("
            num_digits = 0
            for group_start, end in groups[i : i + _MAX_DIGIT_GROUPS]:
                num_digits += end - group_start
                yield from (
                    Span(k, start, end)
                    for k, n in _DIGIT_COUNTS.items()
                    if num_digits in n
                )


def is_well_formed(kind: str, value: str) -> bool:
    """Return whether a candidate passes the checksum, format or range checks for its kind."""
    digits = extract_digits(value)
    match kind:
        case "email":
            return re.search(r"\W[^\W\d]{2,}$", value) is not None
        case "ip":
            return _is_ipv6(value)
        case "card":
            return luhn_remainder(digits) == 0
        case "phone":
            return value.count("(") == value.count(")")
        case "iban":
            return iban_remainder(value) == 1
        case "national_id":
            return (
                0 < int(digits[:3]) < 900
                and int(digits[3:5]) > 0
                and int(digits[5:]) > 0
            )
    parts = sorted(int(part) for part in _DIGIT_GROUP.findall(value))
    return (
        len(parts) == 3
        and 1 <= parts[0] <= 12
        and parts[1] <= 31
        and 1900 <= parts[2] <= 2100
    )


def digit_groups(value: str) -> list[str]:
    """Return the runs of consecutive digits in a string."""
    return _DIGIT_GROUP.findall(value)


def extract_digits(value: str) -> str:
    """Return the string with all non-digit characters removed."""
    return "".join(digit_groups(value))


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum, which is 0 for a valid card number."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


def iban_remainder(value: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    compact = value.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _find_emails(text: str) -> Iterator[re.Match]:
    """Yield the leftmost non-overlapping email matches.

    A match can only start where a run of local-part characters starts or the previous match ended.
    """
    end = 0
    while match := _EMAIL.match(text, end) or _EMAIL_AT_RUN_START.search(text, end):
        yield match
        end = match.end()


def _is_octet(part: str) -> bool:
    return len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True
