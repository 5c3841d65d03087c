"""Regex detection of fixed-format personal data: e-mail and IP addresses, card numbers and international phone numbers."""

import regex

_PREFILTER_PATTERN = regex.compile(r"[0-9@]")
_NON_DIGIT_PATTERN = regex.compile(r"[^0-9]")


def _is_ipv4_address(match: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in match.split(".")
    )


def _is_card_number(match: str) -> bool:
    digits = _NON_DIGIT_PATTERN.sub("", match)
    luhn_terms = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return (
        16 <= len(digits) <= 19
        and sum(value // 10 + value % 10 for value in luhn_terms) % 10 == 0
    )


def _is_phone_number(match: str) -> bool:
    return 8 <= len(_NON_DIGIT_PATTERN.sub("", match)) <= 15


# Anchor each match at the start of a run of local-part characters, or at the end of the previous match (\G). This
# does not change the results, and keeps the search linear on long runs.
_EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_RULES = {
    "email": (regex.compile(_EMAIL_PATTERN), bool),
    "ip": (regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ipv4_address),
    "card": (regex.compile(r"[0-9]++(?:[ -][0-9]++)*+"), _is_card_number),
    "phone": (regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone_number),
}
PATTERN_KINDS = tuple(_RULES)


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for the leftmost, non-overlapping matches of each kind that pass its validator."""
    if not _PREFILTER_PATTERN.search(text):
        return []
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in _RULES.items()
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
