"""Token ids of whole texts, by a byte-level tokenizer file of the ``tokenizers`` library.

Such a tokenizer never merges across the space before a word, so a text's ids are those of its
words in a row. Each worker lets the library merge a word once and looks it up afterwards, which is
several times faster than encoding every text from the start. The file's added tokens, such as an
end-of-text mark, have ids of their own, and texts are split at them first.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable

import numpy as np

# White space as the tokenizer's split pattern sees it.
SPACE = "\t-\r \x85\xa0  -     　"
_RUN = re.compile(f"[{SPACE}] ")
_CHUNK = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
# The split pattern that byte-level tokenizers share.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LATIN_END = "\u0250"
MAX_HELD = 200_000
_encoders: dict[str, TextEncoder] = {}


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _fast_encoding(vocabulary: dict[str, int], alphabet: dict[int, int]) -> Callable[[str], list[int]] | None:
    """A several times faster encoder of single words by the same vocabulary.

    It merges by the ids of the results. None unless those follow the order of the merges, which puts the 256 bytes first.
    """
    import tiktoken

    byte_of = {chr(c): b for b, c in alphabet.items()}
    if sorted(vocabulary[c] for c in byte_of if c in vocabulary) != list(range(256)):
        return None
    ranks = {bytes([byte_of[c] for c in token]): i for token, i in vocabulary.items() if all(c in byte_of for c in token)}
    return tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, holding the ids of words seen lately.

    The ids are those of the library's ``encode`` without the special tokens that it would put around a text.
    """

    def __init__(self, path: str):
        import regex
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        if type(tokenizer.pre_tokenizer).__name__ != "ByteLevel":
            raise ValueError(f"{path} is not a byte-level tokenizer")
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.whole = tokenizer.encode
        added = tokenizer.get_added_tokens_decoder()
        self.added = {t.content: i.to_bytes(4, "little") for i, t in added.items()}
        self.split_added = re.compile(f"({'|'.join(map(re.escape, sorted(self.added, key=len, reverse=True)))})").split
        # Tokens that take in white space or need a word's end are left to the library.
        self.plain = not any(t.lstrip or t.rstrip or t.single_word or t.normalized for t in added.values())
        self.merge = tokenizer.model.tokenize
        self.split = regex.compile(PATTERN).findall
        # Their alphabet: printable bytes stand for themselves, the others follow from code point 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        self.alphabet = {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}
        self.fast = _fast_encoding(tokenizer.get_vocab(with_added_tokens=False), self.alphabet)
        # Words of late, and those before them, which are dropped unless they come up again.
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def piece(self, piece: str) -> bytes:
        """The ids of one match of the split pattern."""
        merged = self.merge(piece.encode("utf-8", "surrogatepass").decode("latin-1").translate(self.alphabet))
        return b"".join([t.id.to_bytes(4, "little") for t in merged])

    def chunk(self, chunk: str) -> bytes:
        """The ids of a stretch of text that starts at a word's white space and ends after a word."""
        # Beyond the Latin blocks the two libraries may know different letters.
        if self.fast and max(chunk) < LATIN_END:
            return array("I", self.fast(chunk)).tobytes()
        return b"".join([self.piece(p) for p in self.split(chunk)])

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        if any(token in text for token in self.added):
            if not self.plain:
                return np.array(self.whole(text, add_special_tokens=False).ids, "<u4").tobytes()
            return b"".join([self.added.get(part) or self.ordinary(part) for part in self.split_added(text) if part])
        return self.ordinary(text)

    def ordinary(self, text: str) -> bytes:
        """The ids of a text that is not empty and holds no added token."""
        if _RUN.search(text):  # a run of white space is split otherwise than word by word
            return b"".join([self.chunk(c) for c in _CHUNK.findall(text)])
        first, *rest = text.split(" ")
        words = self.words
        try:
            ids = [words[w] for w in rest]
        except KeyError:
            if len(words) > MAX_HELD:
                self.older, self.words = words, {}
                words = self.words
            for word in set(rest).difference(words):
                words[word] = self.older.get(word) or self.chunk(" " + word)
            ids = [words[w] for w in rest]
        return (self.chunk(first) if first else b"") + b"".join(ids)


def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file, loaded once."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]


def as_array(ids: bytes) -> np.ndarray:
    """Encoded ids as numbers."""
    return np.frombuffer(ids, "<u4")
