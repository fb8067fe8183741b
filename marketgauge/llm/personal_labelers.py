"""Exact-format matchers, candidate span extraction and labeling functions for detecting personal data in a text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import regex

PERSONAL, ABSTAIN, HARMLESS = 1, 0, -1
CONTEXT_CHARS, CONTEXT_WORDS = 48, 3

# Gazetteers, in lower case.
GIVEN_NAMES = frozenset(
    "ahmed alice amina ana anna carlos carmen daniel david elena emily emma fatima hans james jane jean john jose "
    "josé juan julia laura linda lukas maria maría marie mary michael mohammed olga paul peter pierre priya robert "
    "sarah sophie thomas wei william".split()
)
SURNAMES = frozenset(
    "ali bernard brown chen davis doe dubois fischer garcia garcía ivanov johnson jones khan kim lee lopez lópez "
    "martin martinez miller müller nguyen patel rodriguez rossi schmidt silva singh smith taylor wang weber "
    "williams wilson".split()
)
STREET_WORDS = frozenset(
    "ave avenue blvd boulevard drive lane rd road st strasse straße street way".split()
)
INSTITUTION_WORDS = frozenset(
    "apache association bank city commons company corporation council foundation general inc institute "
    "international kingdom license ltd national new public republic society software states the united "
    "university".split()
)
# Preceding words that suggest a span is personal data (keyed by span kind), and words that suggest it is not.
PERSONAL_CUES = {
    "name": frozenset(
        "contact dear dr frau herr madame monsieur mr mrs ms name patient señor señora signed".split()
    ),
    "address": frozenset(
        "address adresse deliver dirección home live lives resides ship".split()
    ),
    "contact": frozenset("contact email mail reach write".split()),
    "number": frozenset(
        "account birth born call dob fax iban mobile passport phone ssn tel telefon teléfono".split()
    ),
    "secret": frozenset(
        "apikey bearer key passwd password passwort pwd secret token".split()
    ),
}
NON_PERSONAL_CUES = frozenset(
    "build chapter checksum commit doi hash invoice isbn issue licensed model order page release sha sku "
    "version".split()
)


@dataclass(frozen=True)
class Gazetteers:
    """Lowercase word lists used by the labelers. The defaults are short, so extend them for your locale."""

    given_names: frozenset[str] = GIVEN_NAMES
    surnames: frozenset[str] = SURNAMES
    street_words: frozenset[str] = STREET_WORDS
    institution_words: frozenset[str] = INSTITUTION_WORDS
    harmless_cues: frozenset[str] = NON_PERSONAL_CUES
    personal_cues: Mapping[str, frozenset[str]] = field(
        default_factory=PERSONAL_CUES.copy
    )

    def extended(
        self,
        personal_cues: Mapping[str, Iterable[str]] | None = None,
        **lists: Iterable[str],
    ) -> Gazetteers:
        """Return a copy with words lowercased and added to the named lists. ``personal_cues`` is keyed by span kind."""

        def merge_words(
            existing: frozenset[str], words: Iterable[str]
        ) -> frozenset[str]:
            return existing.union(map(str.lower, words))

        merged_cues = {
            kind: merge_words(self.personal_cues[kind], words)
            for kind, words in (personal_cues or {}).items()
        }
        merged_lists = {
            name: merge_words(getattr(self, name), words)
            for name, words in lists.items()
        }
        return replace(
            self, personal_cues={**self.personal_cues, **merged_cues}, **merged_lists
        )


DIGIT_PATTERN = regex.compile("[0-9]")
LETTERS_PATTERN = regex.compile(r"\p{L}+")


def passes_luhn(digits: list[str]) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) < 3 or len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card(value: str) -> bool:
    digits = DIGIT_PATTERN.findall(value)
    return 16 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(value: str) -> bool:
    return 8 <= len(DIGIT_PATTERN.findall(value)) <= 15


# Formats that are personal data regardless of votes. ``(*SKIP)`` avoids retrying a failed match at every offset.
EXACT_FORMATS = {
    "email": (
        regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]+){3}"), _is_ip),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9]++)++"), _is_card),
    "phone": (regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}

# Patterns for possible personal data. They deliberately favour recall; the votes filter out false positives.
CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}{1,20}"
SALUTATION_PATTERN = "|".join(sorted(map(str.capitalize, PERSONAL_CUES["name"])))
CANDIDATE_PATTERNS = {
    "contact": regex.compile(
        r"\b[\w.]{1,40} ?[(\[]at[)\]] ?[\w-]{1,40}(?:(?: ?[(\[]dot[)\]] ?|\.)[\w-]{1,40}){1,4}"
    ),
    "address": regex.compile(
        rf"\b[0-9]{{1,5}}(?: {CAPITALISED_WORD_PATTERN}){{2,4}}\b"
    ),
    "number": regex.compile(r"(?:\b[A-Z]{2}|\(|\b)[0-9](?:[ ()./-]{0,2}[0-9]){6,30}\b"),
    "secret": regex.compile(
        r"\b(?=\w{0,127}(?:[0-9][A-Za-z]|[A-Za-z][0-9]|[A-Z]{12}))\w{12,128}\b",
        regex.ASCII,
    ),
    "name": regex.compile(
        rf"\b{CAPITALISED_WORD_PATTERN}(?= \p{{Lu}})(?<!\b(?:{SALUTATION_PATTERN}))(?: {CAPITALISED_WORD_PATTERN}){{1,2}}\b"
    ),
}
# A text must match this for any pattern above to match. Written for Arrow's much faster regex engine (RE2).
PREFILTER_PATTERN = r"[0-9@]|[(\[]at[)\]]|[A-Z]{12}|\p{Lu}\p{Ll}+ \p{Lu}\p{Ll}"

# Social security, local phone and bank account numbers, access keys, and obfuscated email addresses.
KNOWN_FORMAT_PATTERN = regex.compile(
    r"\d{3}-\d{2}-\d{4}|\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}|[A-Z]{2}\d{2}(?: ?\d){11,28}"
    r"|AKIA[0-9A-Z]{16}|(?:ghp|sk)_\w{16,}|.+[(\[]at[)\]].+"
)
# Decimals, numbers with thousands separators, year ranges and ISBNs.
PLAIN_NUMBER_PATTERN = regex.compile(
    r"\d+\.\d+|\d{1,3}(?:[ .]\d{3})+|\(?[12]\d{3} ?[-/] ?[12]\d{3}|97[89](?:-?\d){10}"
)
HEX_PATTERN = regex.compile("[0-9a-f]+|[0-9A-F]+")


class Candidate(NamedTuple):
    kind: str
    start: int
    end: int
    value: str
    words: list[str]
    before: list[str]
    after: list[str]


def find_exact_spans(text: str) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for each exact format's leftmost, non-overlapping matches that pass validation."""
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in EXACT_FORMATS.items()
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def find_candidate_spans(
    text: str, excluded_spans: list[tuple[str, int, int]]
) -> Iterator[Candidate]:
    """Yield candidate spans with their context, skipping any that overlap an excluded span or an earlier candidate."""
    covered_mask = bytearray(len(text))
    for _, start, end in excluded_spans:
        covered_mask[start:end] = b"\1" * (end - start)
    for kind, pattern in CANDIDATE_PATTERNS.items():
        for match in pattern.finditer(text):
            start, end = match.span()
            if not any(covered_mask[start:end]):
                covered_mask[start:end] = b"\1" * (end - start)
                before, after = (
                    text[max(0, start - CONTEXT_CHARS) : start],
                    text[end : end + CONTEXT_CHARS],
                )
                words, before, after = (
                    LETTERS_PATTERN.findall(part.lower())
                    for part in (match[0], before, after)
                )
                yield Candidate(
                    kind,
                    start,
                    end,
                    match[0],
                    words,
                    before[-CONTEXT_WORDS:],
                    after[:CONTEXT_WORDS],
                )


def _vote(is_personal: object, is_harmless: object) -> int:
    return bool(is_personal) - bool(is_harmless)


def by_format(span: Candidate, _: Gazetteers) -> int:
    return _vote(
        KNOWN_FORMAT_PATTERN.fullmatch(span.value),
        PLAIN_NUMBER_PATTERN.fullmatch(span.value),
    )


def by_randomness(span: Candidate, _: Gazetteers) -> int:
    """Vote for secrets that alternate letters and digits like generated keys, and against words with a numeric suffix.

    Abstains on hexadecimal strings: they could equally be checksums or commit hashes, so only context can decide.
    """
    if span.kind != "secret" or HEX_PATTERN.fullmatch(span.value):
        return ABSTAIN
    return _vote(
        len(span.words) >= 4,
        regex.fullmatch(r"[A-Za-z][a-z_]{7,}[0-9]{1,4}", span.value),
    )


def by_given_name(span: Candidate, lists: Gazetteers) -> int:
    return _vote(
        span.kind == "name" and lists.given_names.intersection(span.words[:-1]), False
    )


def by_surname(span: Candidate, lists: Gazetteers) -> int:
    if span.kind != "name":
        return ABSTAIN
    return _vote(
        span.words[-1] in lists.surnames,
        lists.institution_words.intersection(span.words),
    )


def by_street(span: Candidate, lists: Gazetteers) -> int:
    if span.kind != "address":
        return ABSTAIN
    return PERSONAL if lists.street_words.intersection(span.words) else HARMLESS


def by_personal_context(span: Candidate, lists: Gazetteers) -> int:
    return _vote(lists.personal_cues[span.kind].intersection(span.before), False)


def by_harmless_context(span: Candidate, lists: Gazetteers) -> int:
    return _vote(False, lists.harmless_cues.intersection(span.before))


LABELERS: tuple[Callable[[Candidate, Gazetteers], int], ...] = (
    by_format,
    by_randomness,
    by_given_name,
    by_surname,
    by_street,
    by_personal_context,
    by_harmless_context,
)
