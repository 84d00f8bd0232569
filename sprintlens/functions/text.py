"""Native text expressions: composing survey answers, normalising, tokenising.

White space is spelled out as the ASCII set a Unicode-aware tokenizer splits
on (space, tab, LF, VT, FF, CR and the separators 0x1C-0x1F), because the
regex engines disagree about which of these ``\\s`` covers.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_CLASS = "\\t\\n\\x0B\\f\\r\\x1C\\x1D\\x1E\\x1F "
WHITESPACE_RUN = f"[{WHITESPACE_CLASS}]+"
# Listed one by one: Java looks single characters up in a table, but tests ranges one after another.
KEPT_CLASS = f"{string.ascii_letters}{string.digits}_'${WHITESPACE_CLASS}"

# Symbol rewrites applied after lower-casing, in order.
DEFAULT_REPLACEMENTS = (("&", " and "), ("£", "$ "))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_text(c: Column | str) -> Column:
    """True when a text field is null or the empty string."""
    x = _col(c)
    return x.isNull() | (x == F.lit(""))


def compose_text(fields: list[tuple[str, Column | str]], sep: str = "\n") -> Column:
    """Join text fields as ``name: value`` sections separated by ``sep``.

    A missing field contributes an empty value but keeps its heading, and
    field text is copied as it stands.
    """
    parts = [F.concat(F.lit(f"{name}: "), F.coalesce(_col(c), F.lit(""))) for name, c in fields]
    return F.concat_ws(sep, *parts)


def normalize_text(
    text: Column | str, replacements: tuple[tuple[str, str], ...] = DEFAULT_REPLACEMENTS
) -> Column:
    """Clean text before tokenising.

    In order: lower-case; apply ``replacements`` (``&`` to `` and ``, ``£`` to
    ``$ ``); collapse runs of spaces, then runs of two or more dots, to one
    space; delete everything but ASCII letters and digits, ``_``, white
    space, apostrophes and ``$``.  A ``/`` is deleted unless a replacement
    for it is given.
    """
    x = F.lower(_col(text))
    for old, new in replacements:
        x = F.replace(x, F.lit(old), F.lit(new))
    x = F.regexp_replace(x, "[ ]{2,}", " ")
    x = F.regexp_replace(x, "[.]{2,}", " ")
    return F.regexp_replace(x, f"[^{KEPT_CLASS}]+", "")


def tokenize_whitespace(text: Column | str) -> Column:
    """Split on runs of white space, dropping empty tokens."""
    return F.filter(F.split(_col(text), WHITESPACE_RUN), lambda t: t != F.lit(""))


def rule_tokens(text: Column | str) -> Column:
    """Re-tokenise processed text by rule.

    Splits white space first, then cuts currency signs, quotes and
    contractions off words: ``$9`` gives ``$``, ``9``; ``can't`` gives ``ca``,
    ``n't``; ``bob's`` gives ``bob``, ``'s``; any other quote becomes its own
    token.  The tokens of a word joined again are the word.
    """
    pattern = r"\$|n't$|'(?:s|re|ve|ll|d|m)$|'|(?:(?!n't$)[^$'])+"
    words = tokenize_whitespace(text)
    pieces = F.transform(words, lambda w: F.regexp_extract_all(w, F.lit(pattern), 0))
    return F.filter(F.flatten(pieces), lambda t: t != F.lit(""))
