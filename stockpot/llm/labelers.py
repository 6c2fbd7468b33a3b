"""PII candidate extraction and the heuristic labeling functions that vote on each candidate.

No labeler is assumed to be reliable: `personal_data` learns their weights from how they agree.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# `FORMAT_KINDS` are confirmed by pattern and validator alone; the other kinds can only be accepted by a model.
FORMAT_KINDS = ("email", "ip", "card", "phone")
KINDS = (*FORMAT_KINDS, "local_phone", "national_id", "iban", "address", "name")

_CONTEXT_CHARACTERS = 40
_CONTEXT_WORDS = 3

# Common given names and surnames in English, German, French and Spanish.
_GIVEN_NAMES = frozenset("""
    alice amanda ana andrea andrew anna anthony antonio barbara bob brian camille carlos carmen catherine charles
    christopher claire daniel david elena elizabeth emily emma eric francisco george hans helen isabel jacques james
    jane javier jean jennifer jessica john jose joseph juan julia jürgen karen kevin klaus laura linda lisa lucia luis
    manuel margaret maria marie mark mary matthew michael michel monika nancy nicolas olivia patricia paul peter petra
    philippe pierre richard robert sabine sarah sophie stefan steven susan thomas ursula william wolfgang
    """.split())
_SURNAMES = frozenset("""
    anderson bauer becker bernard brown clark davis doe dubois dupont durand fernandez fischer garcia gonzalez harris
    hernandez hoffmann jackson johnson jones koch laurent lee lefebvre leroy lewis lopez martin martinez meyer miller
    moore moreau müller perez petit robinson rodriguez sanchez schmidt schneider schulz smith taylor thompson wagner
    walker weber white williams wilson
    """.split())
# Words found in organisation and place names, and street name suffixes.
_NON_PERSON_WORDS = frozenset(
    "bank city college commons company corporation county foundation group inc institute lake licence license ltd "
    "museum new public saint san school software states the united university version".split()
)
_STREET_SUFFIXES = frozenset(
    "avenue ave boulevard blvd court drive lane place rd road square st street terrace way".split()
)
# Well-known prefixes and suffixes: card issuers, calling codes, IBAN country codes and email top-level domains.
_KNOWN_PREFIXES = {
    "card": ("34", "35", "36", "37", "4", "51", "52", "53", "54", "55", "6011", "65"),
    "phone": (
        "+1",
        "+33",
        "+34",
        "+39",
        "+41",
        "+43",
        "+44",
        "+49",
        "+52",
        "+61",
        "+81",
        "+86",
        "+91",
    ),
    "iban": ("AT", "BE", "CH", "DE", "ES", "FR", "GB", "IT", "NL"),
}
_KNOWN_SUFFIXES = {
    "email": (".com", ".de", ".edu", ".es", ".fr", ".gov", ".io", ".net", ".org", ".uk")
}
# Keywords that typically precede each PII kind, and keywords that precede non-personal numbers.
_PHONE_KEYWORDS = (
    "call cell contact fax mobile phone tel telefon telephone téléphone teléfono"
)
_CONTEXT_KEYWORDS = {
    kind: frozenset(words.split())
    for kind, words in {
        "email": "contact correo courriel email mail mailto write",
        "ip": "address client host ip login user",
        "card": "amex card carte credit debit karte mastercard tarjeta visa",
        "phone": _PHONE_KEYWORDS,
        "local_phone": _PHONE_KEYWORDS,
        "national_id": "insurance security social ssn taxpayer",
        "iban": "account bank compte cuenta iban konto transfer",
        "address": "address deliver home lives resides ship",
        "name": "author contact dear dr frau herr madame monsieur mr mrs ms name patient señor señora signed",
    }.items()
}
_TECHNICAL_KEYWORDS = frozenset(
    "build invoice isbn item model order part release serial sku ticket tracking version".split()
)

_STANDARD_FORMAT = regex.compile(
    r"(\+\d{1,3} )?(\(\d{3}\) |\d{3}-)\d{3}-\d{4}|\d{4}([ -]\d{4}){3}|\d{3}-\d\d-\d{4}|[a-z]+[._][a-z0-9]+@.+"
)
_PLACEHOLDER = regex.compile(
    r"\D*+(\d)(?:\D*+\1)++\D*+|127\.0\.0\.1|\D*+1\D?2\D?3\D*4\D?5\D?6\D?7.*|no-?reply@.+"
)
_WORD = regex.compile(r"\w+")
_NOT_DIGIT = regex.compile(r"[^0-9]")


def _extract_digits(value: str) -> str:
    return _NOT_DIGIT.sub("", value)


def _is_ip_address(value: str) -> bool:
    return all(
        len(octet := digits.lstrip("0")) <= 3 and int(octet or 0) <= 255
        for digits in value.split(".")
    )


def _is_card_number(value: str) -> bool:
    digits = [int(digit) for digit in reversed(_extract_digits(value))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(value: str) -> bool:
    return 10 <= len(_extract_digits(value)) <= 15


def _is_social_security_number(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


# Each outer key is a cheap prefilter regex: the patterns under it only run on texts that match it.
# `(*SKIP)` avoids retrying at every position in a long run of characters; it does not change the matches.
_PATTERNS = {
    "@": {
        "email": regex.compile(
            r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
        )
    },
    "[0-9]": {
        "ip": regex.compile(r"[0-9]++(*SKIP)(\.[0-9]++){3}"),
        "card": regex.compile(r"[0-9](?:[\x20-]?[0-9]){13,}+"),
        "phone": regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
        "local_phone": regex.compile(
            r"(?<![\w+.-])(\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{4}(?![\w-])"
        ),
        "national_id": regex.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        "iban": regex.compile(
            r"\b[A-Z]{2}[0-9]{2}( ?[A-Z0-9]{4}){3,7}( ?[0-9]{1,3})?\b"
        ),
        "address": regex.compile(r"(?<![\w.-])[0-9]{1,5}( \p{Lu}\p{Ll}++){2,4}"),
    },
    r"\p{Lu}\p{Ll}+ \p{Lu}\p{Ll}": {
        # The `span` group captures the candidate. Only its first word is consumed, so a title does not hide the name.
        "name": regex.compile(
            r"\m(?=(?P<span>(?P<first>\p{Lu}\p{Ll}++) (?!(?P=first)\M)\p{Lu}\p{Ll}++\M))\w+"
        ),
    },
}
_VALIDATORS: dict[str, Callable[[str], bool]] = {
    "email": bool,
    "ip": _is_ip_address,
    "card": _is_card_number,
    "phone": _is_phone_number,
    "local_phone": _is_phone_number,
    "national_id": _is_social_security_number,
    "iban": _is_iban,
}


@dataclass(frozen=True)
class Candidate:
    """A potential PII span, with its own words and the surrounding context words lowercased."""

    kind: str
    start: int
    end: int
    value: str
    passes_check: bool | None
    is_embedded: bool
    words: list[str]
    before: list[str]
    after: list[str]

    @classmethod
    def at(cls, text: str, kind: str, start: int, end: int) -> "Candidate":
        """Create a candidate from `text[start:end]`, with offsets in code points."""
        value = text[start:end]
        passes_check = _VALIDATORS[kind](value) if kind in _VALIDATORS else None
        before, after = (
            text[max(start - _CONTEXT_CHARACTERS, 0) : start],
            text[end : end + _CONTEXT_CHARACTERS],
        )
        is_embedded = before[-1:].isalnum() or after[:1].isalnum()
        words, before, after = (
            _WORD.findall(part.lower()) for part in (value, before, after)
        )
        return cls(
            kind,
            start,
            end,
            value,
            passes_check,
            is_embedded,
            words,
            before[-_CONTEXT_WORDS:],
            after[:1],
        )

    @property
    def is_proven(self) -> bool:
        """Whether the pattern and validator alone confirm the candidate as PII."""
        return self.kind in FORMAT_KINDS and bool(self.passes_check)


def find_candidates(texts: pa.Array) -> list[list[Candidate]]:
    """Find the PII candidates in each text. Each kind yields its leftmost matches; within a kind, only names overlap."""
    candidates: list[list[Candidate]] = [[] for _ in range(len(texts))]
    for prefilter, patterns in _PATTERNS.items():
        for row in np.flatnonzero(pc.match_substring_regex(texts, prefilter)):
            text = texts[row].as_py()
            for kind, pattern in patterns.items():
                group = pattern.groupindex.get("span", 0)
                candidates[row] += [
                    Candidate.at(text, kind, *match.span(group))
                    for match in pattern.finditer(text)
                ]
    return candidates


def _to_vote(condition: bool | None) -> int:
    return 0 if condition is None else 1 if condition else -1


# Each labeler votes 1 (PII), -1 (not PII) or 0 (abstain).
LABELERS: dict[str, Callable[[Candidate], int]] = {
    "regex_check": lambda span: _to_vote(span.passes_check),
    "regex_layout": lambda span: int(bool(_STANDARD_FORMAT.fullmatch(span.value))),
    "regex_placeholder": lambda span: -bool(_PLACEHOLDER.fullmatch(span.value)),
    "gazetteer_given_name": lambda span: _to_vote(
        span.words[0] in _GIVEN_NAMES if span.kind == "name" else None
    ),
    "gazetteer_surname": lambda span: int(
        span.kind == "name" and span.words[-1] in _SURNAMES
    ),
    "gazetteer_not_people": lambda span: -(
        span.kind == "name" and not _NON_PERSON_WORDS.isdisjoint(span.words)
    ),
    "gazetteer_street": lambda span: _to_vote(
        not _STREET_SUFFIXES.isdisjoint(span.words) if span.kind == "address" else None
    ),
    "gazetteer_start": lambda span: int(
        span.value.startswith(_KNOWN_PREFIXES.get(span.kind, ()))
    ),
    "gazetteer_end": lambda span: int(
        span.value.lower().endswith(_KNOWN_SUFFIXES.get(span.kind, ()))
    ),
    "context_cue": lambda span: int(
        not _CONTEXT_KEYWORDS[span.kind].isdisjoint(span.before)
    ),
    "context_technical": lambda span: -(
        not _TECHNICAL_KEYWORDS.isdisjoint(span.before)
    ),
    "context_embedded": lambda span: -span.is_embedded,
}
