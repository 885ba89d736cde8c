"""Parsers that expand an anchor in a text to the boundaries of a PII identifier.

Each parser takes the text, the anchor's ``start`` and ``end``, and ``floor``, the end offset of the
previous match of the same kind. It returns None if the surrounding text does not fit the format,
and ``(start, end, is_valid)`` otherwise. An invalid match is not reported, and no part of it is
parsed again for that kind.
"""

from __future__ import annotations

import string
from collections.abc import Container

Match = tuple[int, int, bool] | None

_DIGITS = frozenset(string.digits)
_UPPER_ALPHANUMERIC = _DIGITS | frozenset(string.ascii_uppercase)
_ALPHANUMERIC = _DIGITS | frozenset(string.ascii_letters)
_NAME_CHARS = _ALPHANUMERIC | frozenset("_")
_DOMAIN_LABEL_CHARS = _ALPHANUMERIC | frozenset("-")
_LOCAL_PART_CHARS = _ALPHANUMERIC | frozenset("._%+-")
_PHONE_CHARS = _DIGITS | frozenset(" ().-")
_AUTHORITY_CHARS = _ALPHANUMERIC | frozenset("-._~%!$&*+,;=:@")
_URL_CHARS = _AUTHORITY_CHARS | frozenset("/?#")
_SECRET_CHARS = _ALPHANUMERIC | frozenset("-._~+/=!@#$%^&*")
_TRAILING_PUNCTUATION = ".,;:!?"
# Punctuation and filler words allowed between a keyword and its value: "Account no.: 12345678".
_KEYWORD_PUNCTUATION = frozenset(" \t:#.-")
_KEYWORD_FILLERS = ("number", "nummer", "numéro", "número", "no", "nr")


def email(text: str, start: int, end: int, floor: int) -> Match:
    """Match an email address: a local part, an at-sign and a domain of two or more labels."""
    match_start = _scan_backward(text, start, _LOCAL_PART_CHARS, floor)
    label_ends = _scan_dotted_segments(text, end, _DOMAIN_LABEL_CHARS)
    return (
        (match_start, label_ends[-1], True)
        if match_start < start and len(label_ends) > 1
        else None
    )


def handle(text: str, start: int, end: int, floor: int) -> Match:
    """Match a username of 3 to 30 characters after an at-sign at the start of a word."""
    if start and not (text[start - 1].isspace() or text[start - 1] in "(\"'"):
        return None
    match_end = _scan_forward(text, end, _NAME_CHARS)
    return (
        start,
        match_end,
        3 <= match_end - end <= 30
        and text[end].isalpha()
        and _is_word_end(text, match_end),
    )


def ip_address(text: str, start: int, end: int, floor: int) -> Match:
    """Match an IPv4 address, valid if no octet exceeds 255. The anchor starts at the first dot."""
    match_start = _scan_backward(text, start, _DIGITS, floor)
    octet_ends = _scan_dotted_segments(text, match_start, _DIGITS, most=4)
    if len(octet_ends) < 4:
        return None
    octets = (
        part.lstrip("0") for part in text[match_start : octet_ends[-1]].split(".")
    )
    return (
        match_start,
        octet_ends[-1],
        all((len(octet), octet) <= (3, "255") for octet in octets),
    )


def card(text: str, start: int, end: int, floor: int) -> Match:
    """Match a payment card number, optionally grouped by single spaces or hyphens.

    The match is valid if it has 14 to 19 digits and passes the Luhn check.
    """
    match_end = _scan_separated_groups(text, start, _DIGITS, " -")
    digits = _extract_digits(text[start:match_end])
    if not 14 <= len(digits) <= 19:
        return start, match_end, False
    weighted_digits = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))
    )
    return (
        start,
        match_end,
        sum(sum(divmod(value, 10)) for value in weighted_digits) % 10 == 0,
    )


def phone(text: str, start: int, end: int, floor: int) -> Match:
    """Match a phone number with a leading plus sign, valid if it has 10 to 15 digits."""
    number = text[start : _scan_forward(text, end, _PHONE_CHARS)].rstrip(" ().-")
    return start, start + len(number), 10 <= len(_extract_digits(number)) <= 15


def web_address(text: str, start: int, end: int, floor: int) -> Match:
    """Match a URL from its scheme, valid if the host is dotted or is preceded by a username."""
    if not _is_word_start(text, start):
        return None
    rest = text[end : _scan_forward(text, end, _URL_CHARS)].rstrip(
        _TRAILING_PUNCTUATION
    )
    user, _, host = rest[: _scan_forward(rest, 0, _AUTHORITY_CHARS)].rpartition("@")
    return (
        start,
        end + len(rest),
        len(_scan_dotted_segments(host, 0, _DOMAIN_LABEL_CHARS)) > (0 if user else 1),
    )


def iban(text: str, start: int, end: int, floor: int) -> Match:
    """Match an IBAN after a keyword: the longest run of groups that passes the ISO 13616 check."""
    match_start = _find_value_after_keyword(text, start, end)
    if match_start is None:
        return None
    candidate = text[match_start : match_start + 44]
    candidate = candidate[
        : _scan_separated_groups(candidate, 0, _UPPER_ALPHANUMERIC, " ")
    ]
    while len(number := candidate.replace(" ", "")) >= 15:
        if len(number) <= 34 and number[:2].isalpha() and number[2:4].isdigit():
            if (
                int("".join(str(int(char, 36)) for char in number[4:] + number[:4]))
                % 97
                == 1
            ):
                return match_start, match_start + len(candidate), True
        candidate = candidate.rpartition(" ")[0]
    return None


def account(text: str, start: int, end: int, floor: int) -> Match:
    """Match an account or ID number of 6 to 20 digits after a keyword."""
    match_start = _find_value_after_keyword(text, start, end)
    if match_start is None:
        return None
    match_end = _scan_separated_groups(text, match_start, _DIGITS, " -")
    return (
        match_start,
        match_end,
        6 <= len(_extract_digits(text[match_start:match_end])) <= 20
        and _is_word_end(text, match_end),
    )


def secret(text: str, start: int, end: int, floor: int) -> Match:
    """Match the value assigned to a keyword, valid if it has six or more characters.

    A purely alphabetic value after a colon is treated as prose and is invalid.
    """
    separator_pos = _scan_forward(text, end, " \t\"'")
    if not text.startswith(("=", ":"), separator_pos):
        return None
    match_start = _scan_forward(text, separator_pos + 1, " \t\"'")
    value = text[match_start : _scan_forward(text, match_start, _SECRET_CHARS)].rstrip(
        "."
    )
    is_prose = value.isalpha() and text[separator_pos] == ":"
    return match_start, match_start + len(value), len(value) >= 6 and not is_prose


def access_key(text: str, start: int, end: int, floor: int) -> Match:
    """Match an access key: a vendor prefix followed by at least 16 characters."""
    match_end = _scan_separated_groups(text, end, _NAME_CHARS, "-")
    return start, match_end, match_end - end >= 16 and _is_word_start(text, start)


def _scan_forward(text: str, pos: int, allowed: Container[str]) -> int:
    while pos < len(text) and text[pos] in allowed:
        pos += 1
    return pos


def _scan_backward(text: str, pos: int, allowed: Container[str], floor: int) -> int:
    while pos > floor and text[pos - 1] in allowed:
        pos -= 1
    return pos


def _scan_dotted_segments(
    text: str, pos: int, allowed: frozenset[str], most: int | None = None
) -> list[int]:
    """Return the end offsets of up to ``most`` dot-separated segments of allowed characters."""
    ends = []
    while len(ends) != most and (end := _scan_forward(text, pos, allowed)) > pos:
        ends.append(end)
        if not text.startswith(".", end):
            break
        pos = end + 1
    return ends


def _scan_separated_groups(
    text: str, pos: int, allowed: frozenset[str], separators: str
) -> int:
    """Return the end offset of a run of allowed-character groups joined by single separators."""
    end = _scan_forward(text, pos, allowed)
    while pos < end and text[end + 1 : end + 2] in allowed and text[end] in separators:
        end = _scan_forward(text, end + 1, allowed)
    return end


def _find_value_after_keyword(text: str, start: int, end: int) -> int | None:
    """Return the offset of the value after a keyword, or None if the keyword starts mid-word."""
    if not _is_word_start(text, start):
        return None
    pos = _scan_forward(text, end, _KEYWORD_PUNCTUATION)
    for filler in _KEYWORD_FILLERS:
        if text.startswith((filler, filler.capitalize()), pos):
            return _scan_forward(text, pos + len(filler), _KEYWORD_PUNCTUATION)
    return pos


def _extract_digits(text: str) -> list[str]:
    return [char for char in text if char in _DIGITS]


def _is_word_start(text: str, pos: int) -> bool:
    return pos == 0 or not text[pos - 1].isalnum()


def _is_word_end(text: str, pos: int) -> bool:
    return not text[pos : pos + 1].isalnum()
