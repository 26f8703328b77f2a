"""Rule-based PII matching, high-recall candidate generation and span feature extraction.

All searches run in time linear in the text length. Offsets are in code points.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone", "ssn", "iban")

# Context keywords that precede each kind of PII (CUES) or non-PII numbers (OTHER_CUES).
CUES = {
    "email": ("email", "e-mail", "mail", "contact", "write to", "courriel", "correo"),
    "ip": ("ip", "address", "host", "client", "server", "login"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social security", "taxpayer"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
}
OTHER_CUES = tuple(
    "order invoice ref id isbn serial tracking version release build section total price "
    "timestamp date token checksum".split()
)

# RE2 prefilter that matches every text that could contain a rule match or a candidate span.
PREFILTER_PATTERN = r"(?i)[0-9@]|[a-f:]:[a-f]*:|[\[({]at[\])}]|[\[({]dot[\])}]| dot "

_MAILBOX = "[A-Za-z0-9._%+-]"
_EMAIL = re.compile(rf"{_MAILBOX}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_EMAIL_AFTER_BREAK = re.compile(f"(?<!{_MAILBOX}){_EMAIL.pattern}")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_DOT = r"(?: ?[\[({]dot[\])}] ?| dot )"
_MAIL_HOST = re.compile(
    rf"(?:@ ?|[\[({{]at[\])}}] ?)[\w-]{{1,63}}(?:(?:\.|{_DOT})[\w-]{{1,63}}){{0,5}}"
    rf"| at [\w-]{{1,63}}(?:{_DOT}[\w-]{{1,63}}){{1,5}}",
    re.IGNORECASE,
)
_MAILBOX_REVERSED = re.compile(r" ?[\w.%+-]+")
_NUMBERS = re.compile(r"[+(]{0,2}[0-9]+(?:[ ().,:/-]{1,3}[0-9]+)*")
_NUMBER_PART = re.compile(r"[+(]{0,2}[0-9]+(?:[().-]+[0-9]+)*")
_IPV6 = re.compile(r"(?<![\w:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b")
_DIGITS = re.compile("[0-9]+")
_DATE = re.compile(
    r"(?:19|20)\d\d([./-]?)[01]\d\1[0-3]\d|[0-3]?\d[./-][0-3]?\d[./-](?:19|20)\d\d"
)
_CUE = re.compile(r"\b(?:{})\b".format("|".join(sum(CUES.values(), OTHER_CUES))))

_DIGIT_COUNTS = {"card": range(12, 20), "phone": range(7, 16), "ssn": range(9, 10)}
_MAX_PARTS = 6
_CONTEXT_CHARS = 24


class Span(NamedTuple):
    """A half-open text range ``[start, end)`` labeled with a PII kind."""

    kind: str
    start: int
    end: int

    def order(self) -> tuple[int, int, int]:
        return self.start, KINDS.index(self.kind), self.end


def passes_luhn(digits: str) -> bool:
    doubled = (2 * int(digit) for digit in digits[-2::-2])
    return (
        sum(map(int, digits[::-2])) + sum(n // 10 + n % 10 for n in doubled)
    ) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum remainder, which is 1 for a valid IBAN."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def is_well_formed(kind: str, value: str) -> bool:
    """Return whether ``value`` passes validation for the given PII kind."""
    groups = _DIGITS.findall(value)
    digits = "".join(groups)
    match kind:
        case "email":
            return bool(_EMAIL.fullmatch(value)) and value.rpartition(".")[2].isalpha()
        case "ip" if ":" in value:
            return _is_ipv6(value)
        case "ip":
            return all(int(group.lstrip("0")[:4] or 0) <= 255 for group in groups)
        case "card":
            return 12 <= len(digits) <= 19 and passes_luhn(digits)
        case "phone":
            return 9 <= len(digits) <= 15
        case "ssn":
            return [len(group) for group in groups] == [3, 2, 4] and "001" <= groups[
                0
            ] < "900"
    return iban_remainder(value.replace(" ", "")) == 1


def _is_ipv6(value: str) -> bool:
    try:
        return ipaddress.ip_address(value).version == 6
    except ValueError:
        return False


def find_rule_spans(text: str) -> list[Span]:
    """Return sorted rule-based matches. Within a kind, matches are leftmost and non-overlapping.

    The rules match email addresses, IPv4 addresses with octets up to 255, card numbers of 12 to 19
    digits that pass the Luhn check, and phone numbers of 9 to 15 digits after a plus sign.
    """
    spans, position = [], 0
    while "@" in text and (
        match := _EMAIL.match(text, position)
        or _EMAIL_AFTER_BREAK.search(text, position)
    ):
        spans.append(Span("email", *match.span()))
        position = match.end()
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        matches = (
            match for match in pattern.finditer(text) if is_well_formed(kind, match[0])
        )
        spans += [Span(kind, *match.span()) for match in matches]
    return sorted(spans, key=Span.order)


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield candidate PII spans. Candidates may overlap, and most are false positives."""
    for host in _MAIL_HOST.finditer(text):
        before = text[max(0, host.start() - 64) : host.start()]
        if mailbox := _MAILBOX_REVERSED.match(before[::-1]):
            yield Span("email", host.start() - mailbox.end(), host.end())
    for kind, pattern in (("ip", _IPV6), ("iban", _IBAN)):
        yield from (Span(kind, *match.span()) for match in pattern.finditer(text))
    for run in _NUMBERS.finditer(text):
        parts = [part.span() for part in _NUMBER_PART.finditer(text, *run.span())]
        for i, (start, _) in enumerate(parts):
            for _, end in parts[i : i + _MAX_PARTS]:
                groups = _DIGITS.findall(text, start, end)
                n_digits = sum(map(len, groups))
                if (
                    len(groups) == 4
                    and n_digits <= 12
                    and text.count(".", start, end) == 3
                ):
                    yield Span("ip", start, end)
                kinds = (
                    kind for kind, counts in _DIGIT_COUNTS.items() if n_digits in counts
                )
                yield from (Span(kind, start, end) for kind in kinds)


def features(text: str, span: Span) -> list[int]:
    """Return a candidate's integer feature vector: format features, then context features."""
    value = text[span.start : span.end]
    groups = _DIGITS.findall(value) or [""]
    sizes = [len(group) for group in groups]
    before = text[max(0, span.start - _CONTEXT_CHARS) : span.start]
    after = text[span.end : span.end + 8]
    cue = next(reversed(_CUE.findall(before.lower())), None)
    return [
        *(span.kind == kind for kind in KINDS),
        is_well_formed(span.kind, value),
        *(
            len(value),
            sum(map(str.isalpha, value)),
            len(value) - len(value.rstrip("0123456789")),
        ),
        *(
            sum(sizes),
            len(sizes),
            sizes[0],
            min(sizes),
            max(sizes),
            int(groups[0][:1] or 10),
        ),
        *map(value.count, " .-(+:@"),
        value.count(",") + value.count("/"),
        sum(separator in value for separator in " .-"),
        value.count("(") != value.count(")"),
        value.lower().count("dot"),
        bool(_DATE.match(value)),
        *_context_features(before[:-9:-1]),
        *_context_features(after),
        cue in CUES[span.kind],
        cue in OTHER_CUES,
    ]


def _context_features(context: str) -> tuple[int, int]:
    """Return the adjacent character's class and the distance to the nearest digit.

    ``context`` is ordered outward from the span. A higher class means a weaker token boundary.
    """
    adjacent = context[:1]
    char_class = (
        3
        if adjacent.isalnum()
        else 2 if adjacent in set("-./+(_") else bool(adjacent.strip())
    )
    digit = _DIGITS.search(context)
    return char_class, digit.start() if digit else 8
