"""Session-name normalisation used only for suggesting mappings and categories.

Renaming itself is exact; these expressions only decide which known names a
new raw name resembles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollcall.functions.cells import strip_space

# Decorations added to session names in exports: a bracketed note such as
# "(coached)", a ", members only" suffix and a " - old" suffix.
_BRACKETED = "\\s*\\([^)]*\\)"
_MEMBERS_ONLY = "(?i),\\s*members only\\s*\\z"
_OLD = "(?i)\\s+-\\s+old\\s*\\z"
# Emoji and other pictographs, variation selectors and joiners, and quotes.
_SYMBOLS = "[\\p{So}\\p{Sk}\\p{Cf}\\x{FE0E}\\x{FE0F}\"“”‘’]"


def cleaned_name(raw: Column) -> Column:
    """The raw name without outer spaces, emoji, quotes, trailing stars and decoration; case kept."""
    text = F.regexp_replace(raw, _SYMBOLS, "")
    for pattern in (_OLD, _MEMBERS_ONLY, _BRACKETED):
        text = F.regexp_replace(text, pattern, "")
    text = F.regexp_replace(strip_space(text), "\\*+\\z", "")
    return F.regexp_replace(strip_space(text), "(?U)\\s+", " ")


def normalised_name(raw: Column) -> Column:
    """Lower-case cleaned name with punctuation other than ``&`` turned into single spaces."""
    text = F.lower(cleaned_name(raw))
    return strip_space(F.regexp_replace(text, "[^\\p{L}\\p{N}&]+", " "))


def trigrams(text: Column) -> Column:
    """Distinct character 3-grams of `` text `` (padded with one space each side)."""
    padded = F.concat(F.lit(" "), text, F.lit(" "))
    n = F.length(padded)
    starts = F.sequence(F.lit(1), F.greatest(n - 2, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: padded.substr(i, F.lit(3))))


def similarity(a: Column, b: Column) -> Column:
    """1 minus the edit distance over the longer length (1.0 for equal texts)."""
    longest = F.greatest(F.length(a), F.length(b), F.lit(1))
    return F.lit(1.0) - F.levenshtein(a, b) / longest
