"""Detect and mask email addresses, IP addresses, card numbers and phone numbers, including obfuscated ones.

The detectors run on the original text, and again after a chain of transducers has normalised homoglyphs, spelled-out
digits and obfuscated ``@`` and ``.``. Each transducer records its edits, so a span in the normalised text maps back
to its exact source characters. All steps run in time linear in the text length, and no shuffle is required.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from edgewise.llm.homoglyphs import UNUSUAL_CHARACTER, AsciiFoldingTable
from edgewise.llm.per_text import map_texts

PII_TYPES = ("email", "ip", "card", "phone")
SPANS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, disguised: boolean>>"
)

MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The lookbehind does not affect the matches. It stops the search from restarting at each digit of a long number.
IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Standard card formats: contiguous digits, or groups of 4-4-4-4 or 4-6-5 starting with an issuer's first digit.
FORMATTED_CARD = re.compile(
    r"(?<![0-9-])(?=([0-9]{13,19}|[3-6][0-9]{3}(?:(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{5}))(?![0-9-]))"
)
# The longest phone number at the start of a run of digits that is followed by a space.
LEADING_PHONE = re.compile(r"\+[0-9](?:[ ().-]{0,3}[0-9]){8,14}(?=[).]{0,2} )")

DIGIT_NAMES = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)
SPOKEN_DIGITS = (*DIGIT_NAMES, "oh")
# Common top-level domains. The plain word "at" counts as an obfuscated "@" only if the domain ends in one of these.
TOP_LEVEL_DOMAINS = "com org net edu gov info biz io co uk de fr es nl eu ca au ch ru cn jp br example".split()

# The names of "@" and "." in English, German, French and Spanish.
AT_NAMES = ("at", "ät", "arobase", "arroba")
DOT_NAMES = ("dot", "punkt", "point", "punto")
REPEAT_COUNTS = {"double": 2, "triple": 3}
# Letters that look like digits.
DIGIT_HOMOGLYPHS = str.maketrans("OoIl", "0011")

_DIGIT_NAME = "|".join(SPOKEN_DIGITS)
_REPEAT, _AT_NAME, _DOT_NAME = map("|".join, (REPEAT_COUNTS, AT_NAMES, DOT_NAMES))
_BRACKET = r"[\[({<]"
_BRACKETED = rf" {{0,3}}{_BRACKET} ?(?:%s) ?[\])}}>] {{0,3}}"
_DOT = _BRACKETED % rf"{_DOT_NAME}|\." + rf"| (?:{_DOT_NAME}|\.) |_dot_|-dot-"
# A domain label stops at "-dot-" to avoid exponential backtracking on a long chain of them.
_LABEL = "(?:(?!-dot-)[a-z0-9-]){1,63}"
_DOMAIN = rf"(?:{_LABEL}(?:\.|{_DOT})){{1,8}}(?:{'|'.join(TOP_LEVEL_DOMAINS)})\b"
SPELLED_DIGIT = re.compile(
    rf"\b(?:({_REPEAT})[ -])?({_DIGIT_NAME})\b(?:,?[ -](?=(?:(?:{_REPEAT})[ -])?(?:{_DIGIT_NAME})\b))?",
    re.IGNORECASE,
)
LETTERED_NUMBER = re.compile(r"\b[OoIl]*[0-9][0-9OoIl]*\b")
SPELLED_PLUS = re.compile(r"\bplus ?(?=[0-9])", re.IGNORECASE)
BRACKETED_AT = re.compile(_BRACKETED % f"{_AT_NAME}|@", re.IGNORECASE)
SPACED_AT = re.compile(rf"([ _-])({_AT_NAME}|@)\1(?=({_DOMAIN}))", re.IGNORECASE)
OBFUSCATED_DOT = re.compile(_DOT, re.IGNORECASE)

Span = tuple[int, int]
# Offsets of one transducer replacement: (output start, output end, input start, input end).
Edit = tuple[int, int, int, int]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``spans``, the detected PII, and ``masked``, the text with PII replaced by tags such as ``[EMAIL]``.

    Each span has a kind, a start and an exclusive end in code points of the original text, and a ``disguised`` flag
    for values obfuscated by their spelling or by an adjacent number. Spans are sorted by start, then in ``PII_TYPES``
    order. Spans may overlap, in which case they are masked with a single tag.

    Returns one row per input row, including rows with null or duplicate ids. A null or empty text has no spans and is
    copied to ``masked`` unchanged. Existing columns with the output names are replaced, and empty input produces an
    empty result.
    """
    detections = map_texts(
        "text",
        lambda: partial(_detect_and_mask, build_transducers()),
        f"spans {SPANS_SCHEMA}, masked string",
    )
    annotated = docs.drop("spans", "masked").select(
        struct("*").alias("row"), detections.alias("found")
    )
    return annotated.selectExpr(
        "row.*", "found.spans", "coalesce(found.masked, row.text) AS masked"
    )


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans by scanning outwards from ``@``, as a left-to-right search is quadratic on long words."""
    lower_bound = 0
    for domain in AT_DOMAIN.finditer(text):
        start = lower_bound + len(
            text[lower_bound : domain.start()].rstrip(MAILBOX_CHARACTERS)
        )
        lower_bound = domain.start()
        if start < domain.start():
            lower_bound = domain.end()
            yield start, domain.end()


def _is_ip(match: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in match.split(".")
    )


def _is_card(match: str) -> bool:
    digits = match.replace(" ", "").replace("-", "")
    luhn_terms = (
        sum(divmod(int(digit) * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits))
    )
    return 12 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15


def detect_pii(text: str) -> list[list[Span]]:
    """Return the leftmost non-overlapping matches for each of ``PII_TYPES``, excluding those that fail validation."""
    numeric_detectors = ((IP, _is_ip), (CARD, _is_card), (PHONE, _is_phone))
    valid_spans = [
        [match.span() for match in pattern.finditer(text) if is_valid(match[0])]
        for pattern, is_valid in numeric_detectors
    ]
    return [list(_find_emails(text)), *valid_spans]


def _find_adjoining_numbers(text: str) -> Iterator[tuple[int, Span]]:
    """Yield (PII type index, span) for card and phone numbers that fail validation due to an adjacent number."""
    for run in CARD.finditer(text):
        if " " in run[0] and not _is_card(run[0]):
            cards = FORMATTED_CARD.finditer(text, *run.span())
            yield from (
                (PII_TYPES.index("card"), card.span(1))
                for card in cards
                if _is_card(card[1])
            )
    for run in PHONE.finditer(text):
        if not _is_phone(run[0]) and (phone := LEADING_PHONE.match(text, *run.span())):
            yield PII_TYPES.index("phone"), phone.span()


class Transducer:
    """Replaces every match of a pattern and records the edits that shift offsets.

    The optional lowercase ``cues`` act as a fast prefilter, so every match must contain at least one of them.
    """

    def __init__(
        self, pattern: re.Pattern, replacement: Callable[[re.Match], str], *cues: str
    ):
        self.pattern = pattern
        self.replacement = replacement
        self.cues = [re.compile(cue.encode()) for cue in cues]

    def apply(self, text: str) -> tuple[str, list[Edit]]:
        edits: list[Edit] = []
        if self.cues:
            lowered = text.encode().lower()
            if not any(cue.search(lowered) for cue in self.cues):
                return text, edits

        def replace(match: re.Match) -> str:
            new_text = self.replacement(match)
            if len(new_text) != len(match[0]):
                start = match.start() + (edits[-1][1] - edits[-1][3] if edits else 0)
                edits.append((start, start + len(new_text), *match.span()))
            return new_text

        return self.pattern.sub(replace, text), edits


def build_transducers() -> list[Transducer]:
    """Build the chain of deobfuscation transducers in execution order."""
    folding_table = AsciiFoldingTable()
    return [
        Transducer(
            re.compile(UNUSUAL_CHARACTER), lambda match: folding_table[ord(match[0])]
        ),
        Transducer(
            SPELLED_DIGIT,
            _replace_spelled_digit,
            *(rf"{name}\b" for name in SPOKEN_DIGITS),
        ),
        Transducer(
            LETTERED_NUMBER,
            lambda match: match[0].translate(DIGIT_HOMOGLYPHS),
            "[0-9](?:[oil]|(?<=[oil].))",
        ),
        Transducer(SPELLED_PLUS, lambda _: "+", "plus"),
        Transducer(BRACKETED_AT, lambda _: "@", _BRACKET),
        Transducer(SPACED_AT, _replace_spaced_at),
        Transducer(
            OBFUSCATED_DOT,
            lambda _: ".",
            *(f"{name}[ _-]" for name in DOT_NAMES),
            r" \. ",
            _BRACKET,
        ),
    ]


def _replace_spelled_digit(match: re.Match) -> str:
    repeat, name = (word.lower() for word in match.groups(""))
    name = "zero" if name == "oh" else name
    return (
        str(DIGIT_NAMES.index(name)) * REPEAT_COUNTS.get(repeat, 1)
        if name in DIGIT_NAMES
        else match[0]
    )


def _replace_spaced_at(match: re.Match) -> str:
    """Replace an obfuscated ``@``. A plain "at" needs more evidence, to skip prose like "look at example.com"."""
    previous_word = match.string[max(0, match.start() - 64) : match.start()].rpartition(
        " "
    )[2]
    is_plain_at = match[2] in ("at", "At")
    is_likely_email = (
        not is_plain_at
        or OBFUSCATED_DOT.search(match[3])
        or re.search(r"[a-z][0-9._]+\w", previous_word)
    )
    return "@" if is_likely_email else match[0]


def _map_offset_to_input(offset: int, edits: Sequence[Edit]) -> Span:
    """Map a character offset in a transducer's output to the input span that produced it."""
    index = bisect_right(edits, offset, key=lambda edit: edit[0])
    if index:
        _, end, source_start, source_end = edits[index - 1]
        if offset < end:
            return source_start, source_end
        offset += source_end - end
    return offset, offset + 1


def _map_span_to_original(span: Span, edit_history: Sequence[Sequence[Edit]]) -> Span:
    start, end = span
    for edits in reversed(edit_history):
        start = _map_offset_to_input(start, edits)[0]
        end = _map_offset_to_input(end - 1, edits)[1]
    return start, end


def _is_covered(span: Span, sorted_spans: Sequence[Span]) -> bool:
    index = bisect_right(sorted_spans, span[0], key=lambda other: other[0])
    return index > 0 and sorted_spans[index - 1][1] >= span[1]


def _detect_and_mask(
    chain: Iterable[Transducer], text: str
) -> tuple[list[tuple], str | None]:
    """Return the PII spans and the masked text, which is None if there are no spans."""
    normalised, edit_history = text, []
    for transducer in chain:
        normalised, edits = transducer.apply(normalised)
        edit_history.append(edits)
    plain_spans = detect_pii(text)
    detections = {
        (start, kind, end, False)
        for kind, spans in enumerate(plain_spans)
        for start, end in spans
    }
    normalised_spans = list(_find_adjoining_numbers(normalised))
    if normalised != text:
        normalised_spans += [
            (kind, span)
            for kind, spans in enumerate(detect_pii(normalised))
            for span in spans
        ]
    mapped_spans = (
        (kind, _map_span_to_original(span, edit_history))
        for kind, span in normalised_spans
    )
    detections.update(
        (span[0], kind, span[1], True)
        for kind, span in mapped_spans
        if not _is_covered(span, plain_spans[kind])
    )
    sorted_spans = [
        (PII_TYPES[kind], start, end, is_obfuscated)
        for start, kind, end, is_obfuscated in sorted(detections)
    ]
    return sorted_spans, _mask(text, sorted_spans) if sorted_spans else None


def _mask(text: str, spans: Iterable[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
