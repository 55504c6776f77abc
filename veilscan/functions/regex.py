"""Word boundaries in the ASCII sense, for built-in and user rules.

Java decides ``\\b`` with Unicode letters, so ``é`` counts as a word character there but not in
``\\w``. Rules are meant with ASCII words.
"""

from __future__ import annotations

import re
from string import ascii_letters, digits

# A word character in the ASCII sense, as \w without Unicode classes. Java looks up listed characters much faster than ranges.
_WORD = f"[{ascii_letters}{digits}_]"
ASCII_BOUNDARY = f"(?:(?<={_WORD})(?!{_WORD})|(?<!{_WORD})(?={_WORD}))"
# Cheaper forms of the same boundary for a place that a word character follows (or ends).
WORD_START = f"(?<!{_WORD})"
WORD_END = f"(?!{_WORD})"

_TOKEN = re.compile(r"\\Q.*?(?:\\E|\Z)|\[(?:\\.|[^\]\\])*\]|\\.", re.DOTALL)


def plain_boundaries(pattern: str) -> str:
    r"""Replace each ``\b`` by an ASCII word boundary and leave all else as written."""
    return _TOKEN.sub(lambda m: ASCII_BOUNDARY if m[0] == r"\b" else m[0], pattern)


def without_boundaries(pattern: str) -> str | None:
    r"""``pattern`` without its ``\b``, which is cheaper to search and matches wherever ``pattern`` does.

    None when it has no ``\b``, when it has parts that may match less when what they hold matches more (negative
    lookarounds, atomic groups and possessive quantifiers), and when it repeats groups, which only ``\b`` may keep cheap.
    """
    tokens = [m[0] for m in _TOKEN.finditer(pattern)]
    if r"\b" not in tokens or re.search(r"\(\?(?:!|<!|>)|[*+?}]\+|(?:\)|\\b)[*+?{]", pattern):
        return None
    return _TOKEN.sub(lambda m: "" if m[0] == r"\b" else m[0], pattern)


def holds_digit(pattern: str) -> bool:
    r"""Whether each match of ``pattern`` is sure to hold an ASCII digit, as it has a ``\d`` that is neither optional nor in a group.

    False when in doubt: with alternatives, classes inside classes and flags other than ``i``.
    """
    rest = _TOKEN.sub(lambda m: "\0" if m[0] == r"\d" else "" if m[0] == r"\b" else "x", pattern)
    if re.search(r"[]|\\]|\(\?i*[a-hj-zA-Z-]", rest) or r"\c" in pattern:
        return False
    groups = 1
    while groups:
        rest, groups = re.subn(r"\([^()]*\)", "x", rest)
    return re.search(r"\0(?![*?]|\{0)", rest) is not None


def keeps_off_plain_words(pattern: str) -> bool:
    r"""Whether each word of every match of ``pattern`` is sure to hold a ``\d`` or a capital, with one space between words.

    False when in doubt: only characters, simple classes, ``\d``, ``\b``, quantifiers and a leading ``(?i)`` are understood.
    """

    def kind(m: re.Match) -> str:
        if m[0] in (r"\d", r"\b"):
            return "\0" if m[0] == r"\d" else ""
        return "x" if re.fullmatch(r"\[[A-Za-z0-9_./#-]+\]|\\[./#-]", m[0]) else "\1"

    rest = _TOKEN.sub(kind, pattern.removeprefix("(?i)"))
    if pattern.startswith("(?i)"):
        rest = rest.lower()
    if not re.fullmatch(r"(?:[\0A-Za-z0-9_/#:@-](?:\{\d+(?:,\d*)?\}|[?*+])*| )+", rest):
        return False
    return all(re.search(r"[\0A-Z](?![?*]|\{0)", word) for word in rest.split(" "))


def list_characters(pattern: str) -> str:
    """``pattern`` with classes of only ASCII letters, digits and their ranges written as lists, which Java looks up faster."""

    def each(m: re.Match) -> str:
        return "".join(map(chr, range(ord(m[1]), ord(m[2]) + 1)))

    def listed(m: re.Match) -> str:
        simple = re.fullmatch(r"\[\^?(?:[a-z]-[a-z]|[A-Z]-[A-Z]|[0-9]-[0-9]|[A-Za-z0-9])+\]", m[0])
        return re.sub("([A-Za-z0-9])-([A-Za-z0-9])", each, m[0]) if simple else m[0]

    return _TOKEN.sub(listed, pattern)


def words(pattern: str) -> str:
    r"""Write out ``\<``, where a word starts, and ``\>``, where one ends."""
    return pattern.replace(r"\<", WORD_START).replace(r"\>", WORD_END)
