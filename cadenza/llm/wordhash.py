"""Word boundaries and 64-bit word hashes for many texts at once, as numpy arrays.

Words are maximal runs of bytes other than space and the controls 9-13, so they
equal the matches of ``[^\\x20\\x09-\\x0D]+`` in the text. A text is never cut:
``text_chunks`` only decides how many whole texts one numpy pass takes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

U64 = np.uint64
CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: spreads every input bit over the whole word."""
    x = x ^ (x >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> U64(27))
    x = x * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=U64) * U64(0x9E3779B97F4A7C15))
_powers = {"up": np.ones(1, U64), "down": np.ones(1, U64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(n + 1024, base, U64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=U64)
    return _powers["up"], _powers["down"]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums, from which ``span_hashes`` hashes any span in constant time."""
    up, _ = _power_tables(len(data) + 1)
    out = np.zeros(len(data) + 1, U64)
    np.cumsum(_BYTE_VALUES[data] * up[:len(data)], out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans [start, end); equal bytes give equal hashes wherever they stand."""
    _, down = _power_tables(len(prefix))
    return mix((prefix[ends] - prefix[starts]) * down[starts] + (ends - starts).astype(U64))


def text_chunks(texts: Sequence[str | None], max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of whole texts as UTF-8 of about ``max_bytes`` together, with the index of the first."""
    first, size, held = 0, 0, []
    for i, text in enumerate(texts):
        data = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
        if held and size + len(data) > max_bytes:
            yield first, held
            first, size, held = i, 0, []
        held.append(data)
        size += len(data)
    if held:
        yield first, held


class Words:
    """The words of a run of texts.

    ``data`` holds the texts joined by newlines, ``text_start`` and ``text_end`` where
    each lies; ``start``, ``end``, ``text`` and ``hash`` describe the words in order.
    """

    def __init__(self, texts: list[bytes], lower: bool = False):
        self.n_texts = len(texts)
        self.data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        if lower:
            self.data = LOWER_ASCII[self.data]
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.text_end = np.cumsum(lengths + 1) - 1
        self.text_start = self.text_end - lengths
        inside = np.zeros(len(self.data) + 1, np.int8)
        inside[1:] = ~IS_SPACE[self.data]
        edges = np.flatnonzero(np.diff(inside))
        self.start, self.end = edges[::2], edges[1::2]
        self.text = np.searchsorted(self.text_end, self.start, side="right")
        self.prefix = prefix_hashes(self.data)
        self.hash = span_hashes(self.prefix, self.start, self.end)

    def per_text(self, values: np.ndarray | None = None) -> np.ndarray:
        """Words per text, or the sum of ``values`` over each text's words."""
        return np.bincount(self.text, values, self.n_texts).astype(np.int64)

    def windows(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every run of ``k`` words within one text, and the index of its first word."""
        n = len(self.hash) - k + 1
        if n <= 0:
            return np.zeros(0, U64), np.zeros(0, np.int64)
        first = np.flatnonzero(self.text[:n] == self.text[k - 1:])
        out = np.full(len(first), k, U64)
        for j in range(k):
            out = mix(out * U64(_BASE) + self.hash[first + j])
        return out, first
