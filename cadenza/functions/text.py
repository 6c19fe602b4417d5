"""Name and text normalizers as Spark column expressions.

Everything but the Unicode decomposition runs JVM-side inside whole-stage
code generation. The decomposition is an Arrow UDF fed only values that hold
a non-ASCII character; ASCII text is already in NFKD form.

Four keys serve different joins and must not be merged:

* ``match_key`` (K1) links songs to reviews by album and artist.
* ``light_key`` (K2) identifies (track, main artist) lookup pairs.
* ``lower_trim`` (L) is the combiner's join key.
* ``fold_name`` (F) names warehouse members.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadenza.functions.udfs import fold_marks_udf, fold_marks_value

# White space as Python's str.isspace sees it: the ASCII controls Java's \s
# covers, plus the information separators 0x1c-0x1f, NEL, no-break space and
# the Unicode spaces. The extra ones are first mapped to a plain space with a
# single-pass translate, so the regular expressions can use the fast \s.
_EXTRA_WS = "\x1c\x1d\x1e\x1f\x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000"
WS = "\\s" + _EXTRA_WS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unify_ws(c) -> Column:
    """Map every non-ASCII or separator white-space character to a plain space."""
    return F.translate(_col(c), _EXTRA_WS, " " * len(_EXTRA_WS))


def strip_ws(c) -> Column:
    """Remove white space at both ends (Spark's trim only removes spaces)."""
    return F.regexp_replace(_col(c), "^[" + WS + "]+|[" + WS + "]+$", "")


def collapse_ws(c) -> Column:
    """Replace every white-space run by one space."""
    return F.regexp_replace(unify_ws(c), "\\s+", " ")


def _fold_tables():
    """Rule-built JVM fold for Latin letters and general punctuation.

    For every code point in U+0080-U+024F and U+2000-U+206F, NFKD without
    combining marks either leaves it unchanged (kept), maps it to one
    character (translated) or deletes it. Code points whose fold is several
    characters, and everything outside these blocks, go to the Arrow UDF.
    """
    src, dst, kept = [], [], []
    for cp in list(range(0x80, 0x250)) + list(range(0x2000, 0x2070)):
        ch = chr(cp)
        folded = fold_marks_value(ch)
        if folded == ch:
            kept.append(ch)
        elif len(folded) == 1:
            src.append(ch)
            dst.append(folded)
        elif folded == "":
            src.append(ch)
    # translate() deletes source characters beyond the end of the target string,
    # so the one-character mappings come first and deletions last.
    order = sorted(range(len(src)), key=lambda i: i >= len(dst))
    src = [src[i] for i in order]
    handled = "".join(kept) + "".join(src)
    return "".join(src), "".join(dst), handled


_FOLD_FROM, _FOLD_TO, _FOLD_HANDLED = _fold_tables()


def _char_ranges(chars: str) -> str:
    """A regex character-class body covering ``chars`` as code-point ranges."""
    cps = sorted({ord(c) for c in chars})
    parts, i = [], 0
    while i < len(cps):
        j = i
        while j + 1 < len(cps) and cps[j + 1] == cps[j] + 1:
            j += 1
        parts.append("\\x{%x}" % cps[i] if i == j else "\\x{%x}-\\x{%x}" % (cps[i], cps[j]))
        i = j + 1
    return "".join(parts)


# The first part rules out an ASCII character at once, before it is compared with dozens of ranges.
_NEEDS_UDF = "[\\x{80}-\\x{10ffff}&&[^" + _char_ranges(_FOLD_HANDLED) + "]]"


def fold_marks(c) -> Column:
    """NFKD decomposition without combining marks; null stays null.

    Text made of ASCII and common Latin letters folds JVM-side with one
    translate; only values holding other characters reach the Arrow UDF.
    """
    c = _col(c)
    return F.coalesce(fold_marks_udf(F.when(c.rlike(_NEEDS_UDF), c)), F.translate(c, _FOLD_FROM, _FOLD_TO))


def match_key_tail(folded) -> Column:
    """The part of K1 after folding: '&' -> ' and '; punctuation -> space; collapse; strip."""
    c = F.replace(_col(folded), F.lit("&"), F.lit(" and "))
    c = F.regexp_replace(unify_ws(c), "[^\\p{L}\\p{N}_\\s]+", " ")
    return F.trim(collapse_ws(c))


def match_key(c) -> Column:
    """K1: null -> ''; lower; strip; fold; '&' -> ' and '; punctuation -> space; collapse; strip."""
    return match_key_tail(fold_name(F.coalesce(_col(c), F.lit(""))))


def light_key(c) -> Column:
    """K2: null -> ''; lower; strip; collapse inner white space. Keeps accents and punctuation."""
    c = F.coalesce(_col(c), F.lit(""))
    return F.trim(collapse_ws(F.lower(c)))


def lower_trim(c) -> Column:
    """L: lower and strip both ends; inner spacing stays; null stays null."""
    return strip_ws(F.lower(_col(c)))


def fold_name(c) -> Column:
    """F: lower, strip, fold accents; null stays null."""
    return fold_marks(strip_ws(F.lower(_col(c))))


def clean_text(c) -> Column:
    """C: fold; lower; curly to straight apostrophe; keep apostrophes only
    between letters or digits; other punctuation to space; collapse; strip."""
    c = F.lower(fold_marks(_col(c)))
    c = F.replace(c, F.lit("’"), F.lit("'"))
    c = F.regexp_replace(c, "(?<![\\p{L}\\p{N}])'|'(?![\\p{L}\\p{N}])", " ")
    c = F.regexp_replace(unify_ws(c), "[^\\p{L}\\p{N}\\s']+", " ")
    return F.trim(collapse_ws(c))


def split_tokens(clean: Column) -> Column:
    """Split cleaned text at spaces, dropping empty pieces; null gives []."""
    parts = F.split(F.coalesce(clean, F.lit("")), " ")
    return F.filter(parts, lambda t: t != "")


def word_count(c) -> Column:
    """Maximal runs of non-white-space characters in raw text; null gives 0."""
    return F.coalesce(F.regexp_count(unify_ws(c), F.lit("\\S+")), F.lit(0)).cast("int")
