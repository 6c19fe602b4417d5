"""Plain-Python statements of the catalogue rules, used as brute-force references."""

from __future__ import annotations

import math
import re
import unicodedata


def fold(s):
    return "".join(c for c in unicodedata.normalize("NFKD", s) if not unicodedata.combining(c))


def k1(x):
    x = "" if x is None else x
    x = fold(x.lower().strip())
    x = x.replace("&", " and ")
    x = re.sub(r"[^\w\s]", " ", x)
    return " ".join(x.split())


def k2(x):
    x = "" if x is None else x
    return " ".join(x.lower().split())


def lower_trim(x):
    return None if x is None else x.lower().strip()


def fold_name(x):
    return None if x is None else fold(x.lower().strip())


_ITEM = r"""\s*(?:"((?:[^"\\]|\\.)*)"|'((?:[^'\\]|\\.)*)'|(\d+))\s*"""


def quoted_items(text, quotes="\"'0123456789"):
    """The elements of a bracketed list of quoted strings and numbers, or None for any other text."""
    if not re.fullmatch(rf"(?s)\s*\[(?:{_ITEM}(?:,{_ITEM})*|\s*)\]\s*", text):
        return None
    found = [m for m in re.finditer(rf"(?s){_ITEM}", text.strip()[1:-1])]
    if any(m[0].strip()[0] not in quotes for m in found):
        return None
    return [re.sub(r"\\(.)", r"\1", next(g for g in m.groups() if g is not None)) for m in found]


def credited(text):
    """Every credited artist of a song."""
    if text is None:
        return []
    items = quoted_items(text)
    return [text.strip()] if items is None else items


def looked_up(text):
    """The artist a release-date lookup names: the first of a JSON list, else what stands before a comma."""
    items = quoted_items(text or "", quotes='"')
    if items:
        return items[0].strip()
    return text.partition(",")[0].strip() if text and "," in text else None


def leading(text):
    """The first list element or the one quoted string, else the text as it is."""
    if text is None:
        return None
    items = quoted_items(text)
    if items is None and text.strip()[:1] in ("'", '"'):
        items = quoted_items(f"[{text}]")
        return items[0] if items and len(items) == 1 else text
    return items[0] if items else text


def clean(x):
    if x is None:
        return None
    x = fold(x).lower().replace("’", "'")
    out = []
    for i, c in enumerate(x):
        if c == "'":
            ok = 0 < i < len(x) - 1 and x[i - 1].isalnum() and x[i + 1].isalnum()
            out.append(c if ok else " ")
        elif c.isalnum() or c.isspace():
            out.append(c)
        else:
            out.append(" ")
    return " ".join("".join(out).split())


def analyze(x, contractions, stop_words, stem):
    if x is None:
        return []
    tokens = clean(x).split()
    expanded = [w for t in tokens for w in contractions.get(t, t).split()]
    stop = set(stop_words)
    return [stem(t) for t in expanded if t not in stop]


def bm25(query_terms, postings, dl, n_docs, avgdl, k1_=1.2, b=0.75):
    """postings: {term: {doc: tf}}; returns {doc: score} for docs holding a term."""
    scores = {}
    for t in set(query_terms):
        plist = postings.get(t, {})
        df = len(plist)
        idf = math.log(1 + (n_docs - df + 0.5) / (df + 0.5))
        for d, tf in plist.items():
            scores[d] = scores.get(d, 0.0) + idf * tf * (k1_ + 1) / (tf + k1_ * (1 - b + b * dl[d] / avgdl))
    return scores
