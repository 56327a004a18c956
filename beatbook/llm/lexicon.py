"""A weighted lexicon and a matcher that handles obfuscated spellings."""

import re
import unicodedata
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import ahocorasick

# Common English insults, keyed by confidence (0 to 1) that they are abusive. A trailing * matches any suffix.
_INSULTS = {
    1.0: "asshole*, bitch*, cunt*, dickhead*, dumbass*, fuck you, go to hell, kill yourself, motherfuck*, scumbag*",
    0.7: "bastard*, cretin*, dimwit*, fuck*, idiot*, imbecile*, jackass*, moron*, nitwit*, scum, shithead*",
    0.35: "dumb, jerk, loser, losers, pathetic, shit, shut up, stupid, worthless",
    0.2: "clown, creep, disgusting, fool, freak, garbage, trash, ugly",
}

# Harmless phrases that contain one of the words above.
_EXCEPTION_PHRASES = (
    "circus clown, clown fish, dumb luck, feature creep, freak accident, garbage can, garbage collection, "
    "garbage collector, idiot proof, jerk chicken, knee jerk, pathetic fallacy, pond scum, scope creep, soap scum, "
    "take out the trash, trash bag, trash bin, trash can, ugly duckling"
)

# Cyrillic, Greek and digit homoglyphs of each Latin letter. Because 1 can stand for either i or l, both letters are
# normalised to i.
_HOMOGLYPHS = {
    "a": "аАαΑ4",
    "b": "вВΒ8",
    "c": "сСϲ",
    "d": "ԁ",
    "e": "еЕεΕ3",
    "g": "ɡ9",
    "h": "һнНΗ",
    "i": "lLіІιΙıӏ1",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "оОοΟ0",
    "p": "рРρΡ",
    "s": "ѕЅ5",
    "t": "тТτΤ7",
    "u": "υ",
    "v": "ν",
    "x": "хХχΧ",
    "y": "уУγΥ",
    "z": "Ζ",
}
_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}
_SYMBOL_TO_LETTER = str.maketrans("@$!", "asi")
_LEETSPEAK_PATTERN = re.compile("[0-9@$!][0-9@$!]*")


@dataclass(frozen=True)
class Lexicon:
    """The ``weights`` of words, phrases and stems (``idiot*``), and the exception phrases that suppress a match."""

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = ()


ENGLISH_INSULTS = Lexicon(
    {term: weight for weight, terms in _INSULTS.items() for term in terms.split(", ")},
    tuple(_EXCEPTION_PHRASES.split(", ")),
)


class TextNormaliser(dict):
    """Normalises text to lower-case words separated by single spaces.

    Strips accents and invisible characters, and folds width variants and homoglyphs. Digits are decoded as leetspeak
    when adjacent to a letter, and symbols when followed by one, so ``1d10t`` and ``$tupid`` become words but ``455``
    does not.
    """

    def __missing__(self, code_point: int) -> str:
        normalised = ""
        for char in unicodedata.normalize(
            "NFKD", _HOMOGLYPH_TO_LATIN.get(chr(code_point), chr(code_point))
        ):
            category = unicodedata.category(char)
            if category[0] in "LN":
                normalised += _HOMOGLYPH_TO_LATIN.get(char) or "".join(
                    _HOMOGLYPH_TO_LATIN.get(folded, folded)
                    for folded in char.casefold()
                )
            elif category[0] != "M" and category != "Cf":
                normalised += " "
        self[code_point] = normalised
        return normalised

    def __call__(self, text: str) -> str:
        return " ".join(
            _LEETSPEAK_PATTERN.sub(_normalise_leetspeak, text).translate(self).split()
        )


def _normalise_leetspeak(run: re.Match) -> str:
    text, (start, end) = run.string, run.span()
    follows_letter = text[start - 1 : start].isalpha()
    if text[end : end + 1].isalpha():
        if run[0].endswith("!") and (
            not follows_letter or text[start - 1].islower() and text[end].isupper()
        ):
            return run[0]
        return run[0].translate(_SYMBOL_TO_LETTER)
    return run[0] if follows_letter else " "


class LexiconMatcher:
    """Finds all terms and exception phrases of a lexicon in one pass, with an Aho-Corasick automaton."""

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str] = ()):
        self.fold = TextNormaliser()
        self._automaton = ahocorasick.Automaton()
        for pattern, term in [
            *((term, term) for term in terms),
            *((phrase, None) for phrase in exceptions),
        ]:
            if normalised := self.fold(pattern):
                needle = (
                    f" {normalised}" if pattern.endswith("*") else f" {normalised} "
                )
                _, existing_terms = self._automaton.get(needle, (0, ()))
                self._automaton.add_word(needle, (len(needle), (*existing_terms, term)))
        self._automaton.make_automaton()

    def __call__(self, text: str) -> tuple[list[str], int]:
        """Return the term of every match outside the exception phrases, and the word count of ``text``."""
        normalised = self.fold(text)
        raw_matches = (
            self._automaton.iter(f" {normalised} ") if len(self._automaton) else ()
        )
        matches = sorted(
            (end - length, None not in terms, end, terms)
            for end, (length, terms) in raw_matches
        )
        matched_terms, exception_end = [], -1
        for _, is_term, end, terms in matches:
            if not is_term:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                matched_terms += terms
        return matched_terms, normalised.count(" ") + bool(normalised)
