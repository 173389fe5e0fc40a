"""Character folding to normalize spellings that evade word filters: case, accents, homoglyphs and leetspeak."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa

from starmart.llm.arrays import SPACE, CharacterMap, CodePointBatch, find_run_starts

# Cyrillic, Greek and phonetic letters, keyed by the Latin letter they resemble. Since "1", "I" and "|" can each stand
# for either "i" or "l", those two letters are folded together.
HOMOGLYPHS = {
    "a": "аАαΑɑᴀ",
    "b": "вВьЬβΒʙ",
    "c": "сСϲϹᴄ",
    "d": "ԁđᴅ",
    "e": "еЕєεΕᴇ",
    "g": "ɡɢ",
    "h": "нНһΗʜ",
    "i": "lLłʟіІιΙıɪӏ",
    "j": "јЈϳᴊ",
    "k": "кКκΚᴋ",
    "m": "мМΜᴍ",
    "n": "пηΝɴ",
    "o": "оОοΟσøᴏ",
    "p": "рРρΡᴘ",
    "q": "ԛԚ",
    "r": "гʀ",
    "s": "ѕЅꜱ",
    "t": "тТτΤᴛ",
    "u": "υμսᴜ",
    "v": "νѵᴠ",
    "w": "ԝԜωѡᴡ",
    "x": "хХχΧ",
    "y": "уУγΥʏ",
    "z": "Ζᴢ",
}
# Digits and symbols, keyed by the letter they replace.
LEET_SUBSTITUTIONS = {
    "a": "4@",
    "b": "8",
    "e": "3€",
    "g": "69",
    "i": "1!|",
    "o": "0",
    "s": "5$",
    "t": "7",
}
# At the end of a word these are treated as punctuation, as is any run of more than two leetspeak characters.
_CLOSING_PUNCTUATION = [ord(character) for character in "!|"]
_MAX_SUFFIX_LENGTH = 2

_INVISIBLE = "\0"
_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_LEET_TO_LETTER = {
    substitute: letter
    for letter, substitutes in LEET_SUBSTITUTIONS.items()
    for substitute in substitutes
}


def _fold_character(character: str) -> str:
    """Fold a letter to its canonical lowercase form, leaving leetspeak digits and symbols undecoded.

    Non-spacing marks, enclosing marks and format characters map to ``_INVISIBLE``. Any other character that is not a
    letter or mark maps to a space.
    """
    if unicodedata.category(character) in ("Mn", "Me", "Cf"):
        return _INVISIBLE
    normalized = unicodedata.normalize("NFKC", character)
    if character not in _HOMOGLYPH_TO_LATIN and len(normalized) == 1:
        character = normalized
    if character in _LEET_TO_LETTER:
        return character
    if unicodedata.category(character)[0] not in "LM":
        return " "
    lower = character.lower()[0]
    return _HOMOGLYPH_TO_LATIN.get(character) or _HOMOGLYPH_TO_LATIN.get(lower, lower)


_FOLD_MAP = CharacterMap(_fold_character)
_LEET_MAP = CharacterMap(lambda character: _LEET_TO_LETTER.get(character, character))
_STRIP_ACCENTS_MAP = CharacterMap(
    lambda character: _fold_character(unicodedata.normalize("NFD", character)[0])
)


def strip_accents(batch: CodePointBatch) -> CodePointBatch:
    """Remove accents from folded characters, preserving their offsets."""
    return CodePointBatch(_STRIP_ACCENTS_MAP(batch.points), batch.bounds)


def fold_texts(texts: pa.Array) -> tuple[CodePointBatch, np.ndarray]:
    """Return the texts as folded, single-spaced words, along with each character's offset in its original text.

    Digits and symbols are decoded only when adjacent to a letter, so numbers never become words. Accents are
    preserved because they distinguish words in many languages.
    """
    original = CodePointBatch.of(texts, _FOLD_MAP)
    visible_indices = np.flatnonzero(original.points != ord(_INVISIBLE))
    batch = original.at(visible_indices)
    points = batch.points

    leet_indices = np.flatnonzero(_LEET_MAP(points) != points)
    run_starts = find_run_starts(leet_indices - np.arange(len(leet_indices)))
    run_lengths = np.diff(run_starts, append=len(leet_indices))
    precedes_letter = points[leet_indices[run_starts] + run_lengths] != SPACE
    is_short_suffix = (points[leet_indices[run_starts] - 1] != SPACE) & (
        run_lengths <= _MAX_SUFFIX_LENGTH
    )
    is_letter = np.repeat(precedes_letter, run_lengths) | (
        np.repeat(is_short_suffix, run_lengths)
        & ~np.isin(points[leet_indices], _CLOSING_PUNCTUATION)
    )
    points[leet_indices] = np.where(is_letter, _LEET_MAP(points[leet_indices]), SPACE)

    retained_indices = batch.single_spaced()
    batch = batch.at(retained_indices)
    return batch, visible_indices[retained_indices] - np.repeat(
        original.bounds[:-1] + 1, np.diff(batch.bounds)
    )
