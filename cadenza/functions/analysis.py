"""The text analyzer shared by the index and every search.

A(x): null gives []; clean (fold, lower, punctuation); split at spaces;
expand contractions with map M; drop stop words of list S; stem with
Porter's algorithm. Everything up to the stop words runs JVM-side; stemming
is a memoizing Arrow UDF. ``terms`` gives A as an ordered array per value;
``term_counts`` gives the same terms with their counts per row.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions.lexicon import CONTRACTIONS, english_stop_words
from cadenza.functions.text import clean_text, split_tokens
from cadenza.functions.udfs import TERM_COUNTS, porter_stem_array_udf, term_counts_udf


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


@dataclass
class Analyzer:
    """Analyzer settings: contraction map M, stop-word list S, stemming on or off.

    ``stop_words=None`` means Spark ML's English list.
    """

    contractions: dict = field(default_factory=lambda: dict(CONTRACTIONS))
    stop_words: list | None = None
    stem: bool = True

    def _stop_words(self) -> list[str]:
        return english_stop_words() if self.stop_words is None else list(self.stop_words)

    def tokens(self, c) -> Column:
        """Cleaned tokens split at spaces (tokenize step)."""
        return split_tokens(clean_text(_col(c)))

    def expand(self, tokens: Column) -> Column:
        """Replace whole tokens that are keys of M by the words of their expansion."""
        if not self.contractions:
            return tokens
        pairs = []
        for k, v in self.contractions.items():
            pairs += [F.lit(k), F.lit(v)]
        mapping = F.create_map(*pairs)
        return F.flatten(
            F.transform(tokens, lambda t: F.coalesce(F.split(F.try_element_at(mapping, t), " "), F.array(t)))
        )

    def drop_stop_words(self, tokens: Column) -> Column:
        """Remove members of S, keeping order and repeats of the rest."""
        stop = self._stop_words()
        if not stop:
            return tokens
        return F.filter(tokens, lambda t: ~t.isin(stop))

    def unstemmed(self, c) -> Column:
        return self.drop_stop_words(self.expand(self.tokens(c)))

    def terms(self, c) -> Column:
        """A(x): the final search terms of a text column, in text order."""
        t = self.unstemmed(c)
        return porter_stem_array_udf(t) if self.stem else t

    def term_counts(self, fields: list[tuple[str, int]], counted: str | None = None) -> Column:
        """(term, w) of each distinct term in a row's weighted text columns: its occurrences in A, times their column's weight.

        The form of A for counting. A text's repeated terms are added up before anything leaves its row. ``counted`` names a
        column of terms that were counted before, which are added to the row's own.
        """
        count = term_counts_udf(dict(self.contractions), self._stop_words(), self.stem, [w for _, w in fields])
        none = F.array().cast(TERM_COUNTS)
        texts = F.array(*[clean_text(F.col(c)) for c, _ in fields]).cast("array<string>")
        return count(texts, F.coalesce(F.col(counted), none) if counted else none)


DEFAULT_ANALYZER = Analyzer()
