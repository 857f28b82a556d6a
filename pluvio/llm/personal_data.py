"""Personal data in texts, also where it is disguised.

Four kinds are found: e-mail addresses, IP addresses, payment-card numbers and phone numbers.
A second pass undoes common disguises: letters of other scripts that look Latin, full-width
characters, spelled-out digits, and "at" or "dot" in words or brackets.  Every rewrite records
which source characters it stands for, so an identifier found in the rewritten text is
reported at its place in the original.
"""

from __future__ import annotations

import functools
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match starts where a run of digits starts; saying so keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile("[^0-9]+")


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> list[Span]:
    """Searches from the @ signs, which are rare, and widens to the left."""
    found, free_from = [], 0
    for match in _AT_DOMAIN.finditer(text):
        start = match.start()
        while start > free_from and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            free_from = match.end()
            found.append(("email", start, free_from))
    return found


def _matches(kind: str, pattern: re.Pattern, valid: Callable[[str], bool], text: str) -> list[Span]:
    return [(kind, m.start(), m.end()) for m in pattern.finditer(text) if valid(m.group())]


def _small_parts(ip: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in ip.split("."))


def _card_number(card: str) -> bool:
    digits = _NOT_DIGIT.sub("", card)
    return 13 <= len(digits) <= 19 and _luhn(digits)


def _phone_number(phone: str) -> bool:
    return 9 <= len(_NOT_DIGIT.sub("", phone)) <= 15


def plain_spans(text: str) -> list[Span]:
    """(kind, start, end) of undisguised identifiers, by kind in the order of KINDS, then start."""
    return (
        _emails(text)
        + _matches("ip", _IP, _small_parts, text)
        + _matches("card", _CARD, _card_number, text)
        + _matches("phone", _PHONE, _phone_number, text)
    )


# Cyrillic letters, then Greek ones, and the Latin letters that they look like.
LOOKALIKES = dict(
    zip(
        "АВЕЅІЈКМНОРСТУХҮԚԜѴ" "авеѕіјкмнорстухүԛԝѵԁһӏ" "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ" "αεηικνορτυχγϲϳ",
        "ABESIJKMHOPCTYXYQWV" "abesijkmhopctyxyqwvdhl" "ABEZHIKMNOPTYX" "aenikvoptuxycj",
        strict=True,
    )
)
#: Full stops of other scripts.
STOPS = "。｡․۔"
DIGIT_WORDS = ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine")
_DIGITS = {word: str(value) for value, word in enumerate(DIGIT_WORDS)}

_WORD = "(?:" + "|".join(DIGIT_WORDS) + ")"
_OPENED = re.compile(r"[\[({<] *[ad][to]")
_BRACKETED = re.compile(r"(?i) *[\[({<] *(at|dot) *[\])}>] *")
# "name at host dot tld": an "at" in words counts only before a host with a "dot" in words.
_SPOKEN = re.compile(
    r"(?i)(?<=[a-z0-9])( +at +)(?=[a-z0-9-]{1,63}(?: +dot +[a-z0-9-]{1,63})+)|(?<=[a-z0-9])( +dot +)(?=[a-z0-9])"
)
_SPELLED = re.compile(rf"(?i)\b(?:plus[ -]+)?{_WORD}(?:[ ,-]+{_WORD})*+\b")
# Between a short run of spelled digits and what shows that it is part of a number.
_BETWEEN = r"[][(){}<> ,.-]{0,4}"
_NUMBER_BEFORE = re.compile(rf"(?i)(?:[0-9]|\bdot|\b{_WORD}){_BETWEEN}\Z")
_NUMBER_AFTER = re.compile(rf"(?i){_BETWEEN}(?:[0-9]|dot\b|{_WORD}\b)")


def _may_hide(text: str) -> bool:
    """Cheap test that only texts without any disguise in ASCII fail."""
    text = text.lower()
    if " dot " in text or _OPENED.search(text):
        return True
    for mark in "-,.()[]{}<>":
        text = text.replace(mark, " ")
    return not _DIGITS.keys().isdisjoint(text.split())


def normal_character(char: str) -> str:
    """What a character outside ASCII stands for in an identifier; most stand for themselves."""
    if char in LOOKALIKES:
        return LOOKALIKES[char]
    if char in STOPS:
        return "."
    if unicodedata.category(char) == "Cf":  # invisible, such as soft hyphens and joiners
        return ""
    if unicodedata.category(char) == "Pd":
        return "-"
    if unicodedata.decomposition(char).startswith(("<super>", "<sub>")):  # notes and exponents
        return char
    if unicodedata.digit(char, None) is not None:
        return str(unicodedata.digit(char))
    plain = unicodedata.normalize("NFKC", char)  # full-width, circled and mathematical letters
    return plain if len(plain) == 1 and "!" <= plain <= "~" else char


@functools.cache
def _normal_characters() -> tuple[re.Pattern, dict[str, str]]:
    """All characters that stand for others, as a pattern and with what they stand for."""
    common = {char: normal_character(char) for char in map(chr, (*range(0x80, 0xD800), *range(0xE000, 0x10000)))}
    normal = {char: new for char, new in common.items() if new != char}
    # Beyond these only the block of mathematical letters counts; as one range it keeps the pattern fast.
    pattern = re.compile(f"[{re.escape(''.join(normal))}\U0001d400-\U0001d7ff]")
    return pattern, normal | {char: normal_character(char) for char in map(chr, range(0x1D400, 0x1D800))}


def _spelled_digits(match: re.Match) -> str:
    """Figures for a run of spelled digits; up to three count only beside a figure, a "dot" or another run."""
    words = re.split("[ ,-]+", match.group().lower())
    if len(words) - (words[0] == "plus") < 4:
        text, start, end = match.string, match.start(), match.end()
        if not _NUMBER_AFTER.match(text, end) and not _NUMBER_BEFORE.search(text[max(0, start - 10) : start]):
            return match.group()
    return "".join("+" if word == "plus" else _DIGITS[word] for word in words)


class Rewritten:
    """A text under rewrites that remember the source characters behind every character."""

    def __init__(self, text: str):
        self.text = text
        self._starts, self._sources, self._ends = [0], [0], [None]  # runs: place here, source, source end if rewritten

    def rewrite(self, pattern: re.Pattern, by: Callable[[re.Match], str]) -> None:
        """Replaces every match by ``by(match)``."""
        parts, starts, sources, ends, length, last = [], [], [], [], 0, 0

        def copy(start: int, end: int) -> None:
            """Carries the runs of [start, end) over, shifted."""
            nonlocal length
            if start == end:
                return
            run = bisect_right(self._starts, start) - 1
            while run < len(self._starts) and self._starts[run] < end:
                inside = max(start, self._starts[run])
                shift = 0 if self._ends[run] is not None else inside - self._starts[run]
                starts.append(length + inside - start)
                sources.append(self._sources[run] + shift)
                ends.append(self._ends[run])
                run += 1
            parts.append(self.text[start:end])
            length += end - start

        for match in pattern.finditer(self.text):
            new = by(match)
            if new == match.group():
                continue
            copy(last, match.start())
            last = match.end()
            if new and match.end() > match.start():
                starts.append(length)
                sources.append(self.source(match.start())[0])
                ends.append(self.source(match.end() - 1)[1])
                parts.append(new)
                length += len(new)
        copy(last, len(self.text))
        if parts:
            self.text, self._starts, self._sources, self._ends = "".join(parts), starts, sources, ends

    def source(self, place: int) -> tuple[int, int]:
        """Start and end, in the source, of what the character at ``place`` stands for."""
        run = bisect_right(self._starts, place) - 1
        if self._ends[run] is not None:
            return self._sources[run], self._ends[run]
        start = self._sources[run] + place - self._starts[run]
        return start, start + 1


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers that show only once disguises are undone: no span of ``plain`` of their kind covers them."""
    foreign, normal = _normal_characters()
    is_foreign = not text.isascii() and foreign.search(text)
    if not is_foreign and not _may_hide(text):
        return []
    view = Rewritten(text)
    if is_foreign:
        view.rewrite(foreign, lambda m: normal[m.group()])
    view.rewrite(_SPELLED, _spelled_digits)
    view.rewrite(_BRACKETED, lambda m: "@" if m[1].lower() == "at" else ".")
    view.rewrite(_SPOKEN, lambda m: "@" if m[1] else ".")
    if view.text == text:
        return []
    found, known = [], sorted(plain)
    for kind, start, end in plain_spans(view.text):
        start, end = view.source(start)[0], view.source(end - 1)[1]
        # Spans of one kind don't overlap, so only the last one to start by here can cover this one.
        before = bisect_right(known, (kind, start, len(text) + 1))
        if not before or known[before - 1][0] != kind or known[before - 1][2] < end:
            found.append((kind, start, end))
    return found


def find_personal_data(text: Column) -> Column:
    """Struct of ``plain`` and ``disguised``: arrays of (kind, start, end) in code points, end exclusive.

    Both are ordered by kind (email, ip, card, phone), then start.  A null or empty text has none.
    """
    spans = "array<struct<kind: string, start: int, end: int>>"

    @F.pandas_udf(f"plain {spans}, disguised {spans}")
    def find(texts: pd.Series) -> pd.DataFrame:
        plain = [plain_spans(text) if text else [] for text in texts]
        disguised = [disguised_spans(text, known) if text else [] for text, known in zip(texts, plain)]
        as_rows = lambda found: [[dict(zip(("kind", "start", "end"), span)) for span in spans] for spans in found]
        return pd.DataFrame({"plain": as_rows(plain), "disguised": as_rows(disguised)})

    return find(text)
