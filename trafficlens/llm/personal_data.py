"""Personal data in text: plain identifiers, and those written in disguise.

Plain identifiers are found by their patterns in the text as it is.  Disguised
ones (``jane [at] mail [dot] example``, digits spelled out, look-alike letters)
are found after a chain of transducers has rewritten the text.  Every
transducer keeps a list of its edits, so a span found in the rewritten text is
mapped back through the chain to the characters of the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, looked up from each ``@`` so that time stays linear."""
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        match = DOMAIN.match(text, at + 1) if start < at else None
        if match:
            free = match.end()
            yield start, free
        free = max(free, at + 1)
        at = text.find("@", free)


def _is_ip(found: str) -> bool:
    return all(len(part := x.lstrip("0")) < 4 and int(part or 0) <= 255 for x in found.split("."))


def _is_card(found: str) -> bool:
    digits = NOT_DIGIT.sub("", found)
    if not 16 <= len(digits) <= 19:
        return False
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _is_phone(found: str) -> bool:
    return 8 <= len(NOT_DIGIT.sub("", found)) <= 15


def identifiers(text: str) -> list[Span]:
    """Plain identifiers by kind, then by start; spans of one kind never overlap."""
    found = [Span("email", a, b) for a, b in _emails(text)]
    for kind, pattern, right in (("ip", IP, _is_ip), ("card", CARD, _is_card), ("phone", PHONE, _is_phone)):
        found += [Span(kind, *m.span()) for m in pattern.finditer(text) if right(m[0])]
    return found


# Letters of other scripts that look like Latin ones, and what they stand for.
LOOKALIKES = str.maketrans(
    "авеіјкмнорсԁѕтухһАВЕІЈКМНОРСЅТУХ" + "αεικνορτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
    "abeijkmhopcdstyxhABEIJKMHOPCSTYX" + "aeikvoptuxABEZHIKMNOPTYX",
)
# Full-width forms but the dot, mathematical ones, other scripts' digits, and the letters above.
DISGUISED_CHAR = re.compile("[！-－／-～\U0001d400-\U0001d7ff٠-٩۰-۹०-९" + "".join(map(chr, LOOKALIKES)) + "]")
INVISIBLE = re.compile("[­​-‏⁠﻿]+")

NUMBERS = dict(zip(("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine"), "0123456789"))
_NUMBER = "(?:zero|one|two|three|four|five|six|seven|eight|nine)"
# Three or more digits spelled out in a row, with "dot" between them and "plus" in front where they belong.
SPELLED = re.compile(rf"(?i)(?<![^\W_])(?:plus[ -]+)?{_NUMBER}(?:[ ,-]+(?:dot[ -]+)?{_NUMBER}){{2,}}(?![^\W_])")
SPELLED_PART = re.compile(rf"(?i)plus|dot|{_NUMBER}")
# What is left of them once dots are plain: two in a row are one number next to written digits, else each stands alone.
# One that follows a full stop or a dash and a space begins a new phrase.
SPELLED_FEW = re.compile(
    rf"(?i)(?<![^\W_])(?<![.-] )(?:(?:plus[ -]+)?{_NUMBER}(?:[ ,-]+{_NUMBER})?(?=[ .()-]{{1,2}}[0-9])"
    rf"|(?<=[0-9][ .-]){_NUMBER}[ ,-]+{_NUMBER}(?![^\W_]|@)|{_NUMBER}(?![^\W_]))"
)

# "name at host dot tld": a disguised dot is needed in the host, as "at" alone is ordinary prose.
SPOKEN_AT = re.compile(
    r"(?i)(?<=[a-z0-9]) at (?=[a-z0-9-]++(?:\.[a-z0-9-]++)*+(?: dot |．| ?[\[({<] ?(?:dot|[.．]) ?[\])}>] ?)[a-z0-9])"
)
BRACKETED = re.compile(r"(?i) ?[\[({<] ?(at|dot|@|[.．]) ?[\])}>] ?|．")
SPOKEN_DOT = re.compile(r"(?i)(?<=[a-z0-9]) dot (?=[a-z0-9])")


def _plain_char(match: re.Match) -> str:
    char = match[0]
    plain = unicodedata.normalize("NFKC", char).translate(LOOKALIKES)
    digit = unicodedata.digit(char, None)
    return str(digit) if digit is not None else plain


def _spelled(match: re.Match) -> str:
    signs = NUMBERS | {"plus": "+", "dot": "."}
    return "".join(signs[x.lower()] for x in SPELLED_PART.findall(match[0]))


def _sign(match: re.Match) -> str:
    return "@" if "at" in match[0].lower() or "@" in match[0] else "."


#: Applied in this order: characters, rows of digits, at and dot, then single digits.
TRANSDUCERS: tuple[tuple[re.Pattern, Callable[[re.Match], str]], ...] = (
    (INVISIBLE, lambda m: ""),
    (DISGUISED_CHAR, _plain_char),
    (SPELLED, _spelled),
    (SPOKEN_AT, _sign),
    (BRACKETED, _sign),
    (SPOKEN_DOT, _sign),
    (SPELLED_FEW, _spelled),
)


class Edits:
    """What one transducer replaced, to map its output's positions to its input's."""

    def __init__(self, edits: list[tuple[int, int, int, int]]):
        self.edits = edits  # start and end in the output, start and end in the input
        self.starts = [e[0] for e in edits]

    def source(self, start: int, end: int) -> tuple[int, int]:
        return self._position(start, 2), self._position(end - 1, 3)

    def _position(self, at: int, side: int) -> int:
        k = bisect_right(self.starts, at) - 1
        if k < 0:
            return at + (side == 3)
        edit = self.edits[k]
        return edit[side] if at < edit[1] else edit[3] + at - edit[1] + (side == 3)


def rewrite(text: str, pattern: re.Pattern, replace: Callable[[re.Match], str]) -> tuple[str, Edits]:
    """Replace every match and remember where it was."""
    out, edits, done, length = [], [], 0, 0
    for match in pattern.finditer(text):
        new = replace(match)
        length += match.start() - done
        out += text[done : match.start()], new
        edits.append((length, length + len(new), *match.span()))
        length, done = length + len(new), match.end()
    return "".join(out) + text[done:], Edits(edits)


def disguised_identifiers(text: str) -> list[Span]:
    """Identifiers that appear only once the text is normalised, as spans of ``text``."""
    plain, chain = text, []
    for pattern, replace in TRANSDUCERS:
        if not pattern.search(plain):
            continue
        plain, edits = rewrite(plain, pattern, replace)
        chain.append(edits)
    found = []
    for kind, start, end in identifiers(plain) if chain else ():
        for edits in reversed(chain):
            start, end = edits.source(start, end)
        found.append(Span(kind, start, end))
    return found


def find_personal_data(text: str | None) -> tuple[list[Span], list[Span]]:
    """Plain spans, and those that the transducers add.

    An added span is one that no plain span of its kind covers.  Both lists are
    sorted by kind, then start.  A missing text counts as empty.
    """
    plain = identifiers(text or "")
    known = {kind: [s for s in plain if s.kind == kind] for kind in KINDS}
    starts = {kind: [s.start for s in spans] for kind, spans in known.items()}

    def covered(span: Span) -> bool:
        # Plain spans of a kind do not overlap, so only the last one that starts in time can reach far enough.
        k = bisect_right(starts[span.kind], span.start) - 1
        return k >= 0 and span.end <= known[span.kind][k].end

    added = [s for s in disguised_identifiers(text or "") if not covered(s)]
    return plain, added


def personal_data(text: Column) -> Column:
    """Array of ``(kind, start, end, added)`` for each text, in code points, end exclusive.

    Sorted by kind in the order of ``KINDS``, then by start.
    """

    @F.pandas_udf("array<struct<kind: string, start: int, end: int, added: boolean>>")
    def spans(texts: pd.Series) -> pd.Series:
        rows = []
        for text in texts:
            plain, added = find_personal_data(text)
            both = [(*s, False) for s in plain] + [(*s, True) for s in added]
            both.sort(key=lambda s: (KINDS.index(s[0]), s[1]))
            rows.append([dict(zip(("kind", "start", "end", "added"), s)) for s in both])
        return pd.Series(rows, dtype=object)

    return spans(text)


def mask(text: str, spans: list[Span]) -> str:
    """``text`` with every span replaced by its kind in angle brackets; overlaps merge."""
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s.start, -s.end)):
        if start >= done:
            out += text[done:start], f"<{kind}>"
        done = max(done, end)
    return "".join(out) + text[done:]


def masked_text(text: Column) -> Column:
    """``text`` with plain and disguised identifiers masked; NULL stays NULL."""

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else mask(t, sum(find_personal_data(t), [])) for t in texts], dtype=object)

    return masked(text)
