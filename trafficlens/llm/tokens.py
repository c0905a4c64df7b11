"""Token ids of texts, as the tokenizers library gives them, remembered by word.

A tokenizer that splits text before it merges never merges across the place
where white space follows a word, so a text's ids are those of its words in a
row.  Words repeat; each is encoded once and looked up afterwards.
"""

from __future__ import annotations

import functools
import json
import re
from array import array
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa

#: Characters with Unicode's White_Space property.
SPACE = "\t-\r \x85\xa0  -     　"
#: White space and the word behind it, or white space at the end of a text.
WORD = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")

#: Runs of white space that are too long for tiktoken, which gives up at a million characters.
LONG_SPACE = 100_000
LONG_SPACES = re.compile(rf"(?<!\s)\s{{{LONG_SPACE}}}")

#: Words that one Python worker remembers, and text it looks at in one go.
REMEMBERED = 1_000_000
CHARS_AT_ONCE = 500_000
#: Documents whose ids one Arrow batch carries.
ROWS_AT_ONCE = 1000


def load_tokenizer(path: str):
    """The tokenizer of a file, without the truncation and padding that the file may ask for."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids without special tokens.

    ``encode_words`` may replace the way new words are encoded; it takes a list
    of words and returns their id lists.
    """

    def __init__(self, path: str, encode_words: Callable | None = None):
        self.tokenizer = load_tokenizer(path)
        self.encode_words = encode_words or self._encode_words
        self.known: dict[str, bytes] = {}

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text, in order.  A missing text counts as empty."""
        waiting: list[list[str]] = []
        chars = 0
        for text in texts:
            waiting.append(WORD.findall(text or ""))
            chars += len(text or "")
            if chars >= CHARS_AT_ONCE:
                yield from self._flush(waiting)
                waiting, chars = [], 0
        yield from self._flush(waiting)

    def _flush(self, texts: list[list[str]]) -> Iterator[bytes]:
        import numpy as np

        new = list(set().union(*texts).difference(self.known))
        for word, ids in zip(new, self.encode_words(new)):
            self.known[word] = np.array(ids, dtype="<u4").tobytes()
        for words in texts:
            yield b"".join(map(self.known.__getitem__, words))
        if len(self.known) > REMEMBERED:  # frequent words came first, so the latest ones go
            for word in new:
                del self.known[word]


def smaller(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``ROWS_AT_ONCE``, so that few ids are held at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(at, ROWS_AT_ONCE)


class ByteEncoder:
    """The same ids for byte-level BPE files, several times faster, through tiktoken.

    It needs a vocabulary whose ids rise in the order of the merges, as they then serve
    as ranks.  Special tokens written out in a text count, as they do in the library.
    The rare text with a very long run of white space is left to the library itself.
    """

    PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, path: str, spec: dict):
        import tiktoken

        self.path = path
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        bytes_of = _byte_alphabet()
        ranks = {bytes(bytes_of[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.coding = tiktoken.Encoding("bytes", pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.special = list(special)

    @functools.cached_property
    def library(self):
        return load_tokenizer(self.path)

    @staticmethod
    def reads(spec: dict) -> bool:
        """Whether a tokenizer file is of the kind that this class can stand in for."""
        model, split = spec["model"], spec["pre_tokenizer"] or {}
        if spec["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"]:
            return False
        if model["type"] != "BPE" or model["end_of_word_suffix"] or any(not t["special"] for t in spec["added_tokens"]):
            return False
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        ids = [model["vocab"]["".join(pair)] for pair in pairs]
        return all(a < b for a, b in zip(ids, ids[1:])) and min(ids, default=256) >= 256

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text, in order.  A missing text counts as empty."""
        for text in texts:
            if text and len(text) >= LONG_SPACE and LONG_SPACES.search(text):
                ids = self.library.encode(text, add_special_tokens=False).ids
            elif text and any(s in text for s in self.special):
                ids = self.coding.encode(text, allowed_special="all")
            else:
                ids = self.coding.encode_ordinary(text or "")
            yield array("I", ids).tobytes()


def _byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: printable ones for themselves."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


@functools.cache
def shared_encoder(path: str) -> TextEncoder | ByteEncoder:
    """One encoder for each tokenizer file and Python worker, the faster one if it fits the file."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    return ByteEncoder(path, spec) if ByteEncoder.reads(spec) else TextEncoder(path)
