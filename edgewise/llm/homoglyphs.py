"""Mappings from Unicode homoglyphs to their ASCII equivalents."""

from __future__ import annotations

import re
import unicodedata

# Matches any character except ASCII and accented Latin letters, which occur in normal spelling and are preserved.
UNUSUAL_CHARACTER = r"[^\x00-\x7f\xc0-İĲ-ž]"
# A ``str.translate`` table that strips accents from those letters without changing the text length.
UNACCENTED = [
    ord(unicodedata.normalize("NFD", chr(code))[0]) for code in range(ord("ž") + 1)
]

# Matches the names of styled letters that Unicode normalization leaves unchanged.
STYLED_NAME = re.compile(
    "(?:LATIN LETTER SMALL CAPITAL|NEGATIVE (?:CIRCLED|SQUARED) LATIN CAPITAL LETTER) ([A-Z])"
)
# Combining underline, strikethrough and slash marks.
COMBINING_STROKES = "\u0332\u0333\u0334\u0335\u0336\u0337\u0338"

# Cyrillic, Greek, phonetic and punctuation homoglyphs, keyed by the ASCII character they resemble.
HOMOGLYPHS = {
    "a": "аαɑ",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еε",
    "g": "ɡ",
    "h": "һ",
    "i": "іιı",
    "j": "ј",
    "k": "кκ",
    "l": "ӏ",
    "m": "м",
    "n": "η",
    "o": "оο",
    "p": "рρ",
    "q": "ԛ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
    "A": "АΑ",
    "B": "ВΒ",
    "C": "СϹ",
    "E": "ЕΕ",
    "H": "НΗ",
    "I": "ІΙ",
    "J": "Ј",
    "K": "КΚ",
    "M": "МΜ",
    "N": "Ν",
    "O": "ОΟ",
    "P": "РΡ",
    "S": "Ѕ",
    "T": "ТΤ",
    "X": "ХΧ",
    "Y": "УΥ",
    "Z": "Ζ",
    ".": "。｡",
    "-": "‐‑‒–−",
}


class AsciiFoldingTable(dict):
    """A ``str.translate`` table that computes and caches each character's mapping on first lookup.

    Homoglyphs, digits of any script and styled forms (full-width, bold, circled, small capitals) are folded to ASCII.
    Invisible format characters and combining strokes are removed. All other characters are unchanged.
    """

    def __init__(self) -> None:
        super().__init__(
            {
                ord(glyph): ascii_char
                for ascii_char, glyphs in HOMOGLYPHS.items()
                for glyph in glyphs
            }
        )

    def __missing__(self, code: int) -> str:
        character = chr(code)
        normalized = unicodedata.normalize("NFKC", character)
        if unicodedata.category(character) == "Cf" or character in COMBINING_STROKES:
            self[code] = ""
        elif styled_match := STYLED_NAME.fullmatch(unicodedata.name(character, "")):
            self[code] = styled_match[1].lower()
        elif character.isdecimal():
            self[code] = str(unicodedata.decimal(character))
        else:
            self[code] = normalized if normalized.isascii() else character
        return self[code]
