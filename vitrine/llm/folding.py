"""Normalise text to lower-case words so that obfuscated spellings match their plain forms."""

import re
import unicodedata

# Lower-case Cyrillic, Greek and phonetic letters that resemble each Latin letter in either case.
_HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вβ",
    "c": "с",
    "d": "ԁ",
    "e": "еε",
    "g": "ɡ",
    "h": "нһ",
    "i": "іιı",
    "j": "ј",
    "k": "кκ",
    "l": "ӏ",
    "m": "м",
    "n": "η",
    "o": "оο",
    "p": "рρ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
}
_TO_LATIN = {
    ord(glyph): letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}

# Digits and symbols used in place of letters. Two tables are needed because 1 can mean i or l.
_LEETSPEAK_TABLES = [
    str.maketrans("01345789@$!", f"o{letter}eastbgasi") for letter in "il"
]
_LEETSPEAK_CHAR_PATTERN = re.compile(r"[0-9@$!]")
_LEETSPEAK_WORD_PATTERN = re.compile(r"(?<![\w@$!])[^\W0-9]*+[0-9@$!][\w@$!]*")


class _LazyTranslationTable(dict):
    """A ``str.translate`` table that computes and caches each mapping on first lookup."""

    def __missing__(self, codepoint: int) -> str:
        category = unicodedata.category(chr(codepoint))
        if category == "Cf":
            replacement = ""
        elif category[0] in "LMN":
            replacement = (
                unicodedata.normalize("NFKC", chr(codepoint))
                .casefold()
                .translate(_TO_LATIN)
            )
        else:
            replacement = " "
        self[codepoint] = replacement
        return replacement


_TRANSLATION_TABLE = _LazyTranslationTable()


def normalise_words(text: str | None) -> list[str]:
    """Split text into words, normalising case, homoglyphs, invisible characters and punctuation.

    Accents are preserved because they distinguish words. A word that mixes letters with digits or
    symbols is followed by its leetspeak decodings: ``1d10t`` also yields ``idiot``. Plain numbers
    are not decoded.
    """
    text = unicodedata.normalize("NFC", text or "")
    if _LEETSPEAK_CHAR_PATTERN.search(text):
        text = _LEETSPEAK_WORD_PATTERN.sub(_expand_leetspeak, text)
    return text.translate(_TRANSLATION_TABLE).split()


def _expand_leetspeak(match: re.Match) -> str:
    word = match[0].rstrip("!")
    if not any(map(str.isalpha, word)):
        return match[0]
    return " ".join(dict.fromkeys([word, *map(word.translate, _LEETSPEAK_TABLES)]))
