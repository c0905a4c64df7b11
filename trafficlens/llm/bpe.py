"""BPE encoding and decoding of whole texts by tree concatenation.

A text is cut in halves until the parts are short, wherever the cuts fall.  The parts of many
texts are encoded at once and then joined pairwise.  A cut spoils only what lies next to
it, so a growing window around it is encoded again until both sides agree with it.

That happens on two levels.  Texts are joined at words, whose ids are remembered, so
common words are encoded once.  A long run without white space (a data URI, a base64
block, a script written without spaces) is one word and a tree of its own: its parts
are joined at tokens, since a row of BPE tokens is valid exactly when every two neighbours are.
"""

from __future__ import annotations

import functools
import hashlib
from array import array
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from trafficlens.llm.tokens import CHARS_AT_ONCE, REMEMBERED, WORD, TextEncoder

#: Longest text, in characters, that is encoded in one part; also the longest word.
LEAF_CHARS = 2048
#: Characters on each side of a cut in the first window.
FIRST_WINDOW = 32

Token = tuple[int, int, int]  # id, start, end in the text


def _tokens(encoding, at: int) -> list[Token]:
    return [(i, at + a, at + b) for i, (a, b) in zip(encoding.ids, encoding.offsets)]


def _anchors(tokens: list[Token]) -> dict[Token, int]:
    """Positions of tokens that share no character with their neighbours."""
    last = len(tokens) - 1
    return {
        t: k
        for k, t in enumerate(tokens)
        if t[1] < t[2] and (k == 0 or tokens[k - 1][2] <= t[1]) and (k == last or t[2] <= tokens[k + 1][1])
    }


def _join(tokenizer, text: str, left: tuple, right: tuple) -> tuple:
    """Join the tokens of two neighbouring spans ``(start, end, tokens)``."""
    start, cut, before = left
    _, end, after = right
    width = FIRST_WINDOW
    while True:
        a, b = max(start, cut - width), min(end, cut + width)
        window = _tokens(tokenizer.encode(text[a:b], add_special_tokens=False), a)
        if (a, b) == (start, end):
            return start, end, window
        near = _anchors(window)
        # Only tokens inside the window can serve as anchors: its own cuts spoil the outermost ones.
        on_left = {t: k for t, k in _anchors(before[-2 * width :]).items() if 0 < near.get(t, 0)}
        on_right = {t: k for t, k in _anchors(after[: 2 * width]).items() if near.get(t, len(window)) < len(window) - 1}
        if a == start or on_left:
            if b == end or on_right:
                first = min(on_left, key=near.get) if a > start else None
                last = max(on_right, key=near.get) if b < end else None
                i = near[first] if first else 0
                j = near[last] if last else len(window)
                if i <= j:
                    head = before[: len(before) - len(before[-2 * width :]) + on_left[first]] if first else []
                    tail = after[on_right[last] :] if last else []
                    return start, end, head + window[i:j] + tail
        width *= 2


def encode_unsplit(tokenizer, text: str, leaf_chars: int = LEAF_CHARS) -> list[int]:
    """Ids of one long text: leaves in parallel, then joined two by two."""
    starts = range(0, len(text), leaf_chars)
    leaves = tokenizer.encode_batch([text[a : a + leaf_chars] for a in starts], add_special_tokens=False)
    parts = [(a, min(a + leaf_chars, len(text)), _tokens(e, a)) for a, e in zip(starts, leaves)]
    while len(parts) > 1:
        joined = [_join(tokenizer, text, *parts[k : k + 2]) for k in range(0, len(parts) - 1, 2)]
        parts = joined + parts[2 * len(joined) :]
    return [t[0] for t in parts[0][2]] if parts else []


def leaves(text: str, leaf_chars: int = LEAF_CHARS) -> list[str]:
    """``text`` cut in halves, and those again, until no part has more than ``leaf_chars`` characters."""
    if len(text) <= leaf_chars:
        return [text]
    middle = len(text) // 2
    return leaves(text[:middle], leaf_chars) + leaves(text[middle:], leaf_chars)


def join_words(left: list[str], right: list[str]) -> list[str]:
    """The words of two neighbouring parts of a text, read together.

    The window takes one more word from each side until its first and last words are
    those of the sides.  Words end where white space begins, so everything beyond is right too.
    """
    width = 1
    while True:
        before, after = left[-width:], right[:width]
        window = WORD.findall("".join(before + after))
        whole_left, whole_right = width >= len(left), width >= len(right)
        if len(window) > 1 or whole_left and whole_right:
            if (whole_left or window[0] == before[0]) and (whole_right or window[-1] == after[-1]):
                return left[:-width] + window + right[width:]
        width *= 2


def join_leaves(parts: list[list[str]]) -> list[str]:
    """The words of a whole text from those of its leaves, joined two by two."""
    while len(parts) > 1:
        joined = [join_words(*parts[k : k + 2]) for k in range(0, len(parts) - 1, 2)]
        parts = joined + parts[2 * len(joined) :]
    return parts[0]


class TreeEncoder(TextEncoder):
    """Encodes the leaves of whole texts, then the windows around their joins.

    Special tokens written out in a text count as the library counts them, so
    a long word that holds one is left to the library.
    """

    def __init__(self, path: str, leaf_chars: int = LEAF_CHARS):
        super().__init__(path, self._encode_with_long)
        self.leaf_chars = leaf_chars
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def _encode_with_long(self, words: list[str]) -> list[list[int]]:
        long = {
            w: encode_unsplit(self.tokenizer, w, self.leaf_chars)
            for w in words
            if len(w) > self.leaf_chars and not any(s in w for s in self.special)
        }
        short = [w for w in words if w not in long]
        ids = dict(zip(short, self._encode_words(short))) | long
        return [ids[w] for w in words]

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text, in order.  A missing text counts as empty."""
        waiting, chars = [], 0
        for text in texts:
            waiting.append([WORD.findall(part) for part in leaves(text or "", self.leaf_chars)])
            chars += len(text or "")
            if chars >= CHARS_AT_ONCE:
                yield from self._join(waiting)
                waiting, chars = [], 0
        yield from self._join(waiting)

    def _join(self, texts: list[list[list[str]]]) -> Iterator[bytes]:
        new = self._learn(part for parts in texts for part in parts)
        whole = [join_leaves(parts) for parts in texts]
        new += self._learn(whole)
        for words in whole:
            yield b"".join(map(self.known.__getitem__, words))
        if len(self.known) > REMEMBERED:  # frequent words came first, so the latest ones go
            for word in new:
                del self.known[word]

    def _learn(self, rows: Iterable[list[str]]) -> list[str]:
        """Encode the words that are not known yet, and return them."""
        new = list(set().union(*rows).difference(self.known))
        for word, ids in zip(new, self.encode_words(new)):
            self.known[word] = array("I", ids).tobytes()
        return new


@functools.cache
def tree_encoder(path: str) -> TreeEncoder:
    """One encoder for each tokenizer file and Python worker."""
    return TreeEncoder(path)


def encode_text(text: Column, tokenizer_path: str) -> Column:
    """``array<int>`` of the token ids of ``text``; a NULL text has none."""

    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import numpy as np

        encoder = tree_encoder(tokenizer_path)
        for texts in batches:
            yield pd.Series([np.frombuffer(x, dtype="<i4") for x in encoder.encode(texts)], dtype=object)

    return ids(text)


def decode_ids(ids: Column, tokenizer_path: str) -> Column:
    """The text of token ids, special tokens written out; NULL ids give an empty text."""

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = tree_encoder(tokenizer_path).tokenizer
        for rows in batches:
            yield pd.Series([tokenizer.decode([] if x is None else list(x), skip_special_tokens=False) for x in rows])

    return text(ids)


def round_trip_digests(text: Column, tokenizer_path: str) -> Column:
    """Struct of token count and digests of a text's ids and of the text they decode to.

    Encodes and decodes in one pass, so that ids never leave the Python worker.
    ``ids_sha256`` covers the decimal ids joined by single spaces.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        import numpy as np

        encoder = tree_encoder(tokenizer_path)
        for texts in batches:
            rows = []
            for packed in encoder.encode(texts):
                ids = np.frombuffer(packed, dtype="<u4").tolist()
                decoded = encoder.tokenizer.decode(ids, skip_special_tokens=False)
                rows.append((len(ids), _sha256(" ".join(map(str, ids))), _sha256(decoded)))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text)


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
