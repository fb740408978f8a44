"""Column expressions that turn a line of text into words or letters.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation and never leaves the JVM.

Two tokenizers exist on purpose and must not be merged:

* ``stripped_words`` deletes every character other than ASCII letters, the
  space, CR and LF, then takes maximal runs of letters.  ``don't`` becomes
  ``dont`` and ``tab<TAB>here`` becomes ``tabhere``; case is kept.  A line
  break always ends a word.
* ``lowercase_words`` splits at every character that is not an ASCII letter
  and lower-cases the pieces: ``don't`` gives ``don`` and ``t``.

Letters are ASCII only, and they are chosen *before* lower-casing, so the
Kelvin sign (U+212A) and the dotted capital I (U+0130) never count as ``k``
or ``i``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept by the stripping tokenizer: ASCII letters, space, CR, LF.
STRIP_PATTERN = r"[^a-zA-Z \r\n]"
# A word is a maximal run of ASCII letters.
WORD_PATTERN = "[a-zA-Z]+"
# A single ASCII letter.
LETTER_PATTERN = "[a-zA-Z]"
# Everything that is not an ASCII letter.
NON_LETTER_PATTERN = "[^a-zA-Z]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stripped_words(text: str | Column) -> Column:
    """Array of case-kept words after deleting all but letters, space, CR and LF.

    Null text gives a null array, which ``explode`` turns into no rows.
    """
    stripped = F.regexp_replace(_col(text), STRIP_PATTERN, "")
    return F.regexp_extract_all(stripped, F.lit(WORD_PATTERN), 0)


def lowercase_words(text: str | Column) -> Column:
    """Array of lower-cased maximal runs of ASCII letters."""
    words = F.regexp_extract_all(_col(text), F.lit(WORD_PATTERN), 0)
    return F.transform(words, F.lower)


def ascii_letters(text: str | Column) -> Column:
    """Array of the row's ASCII letters, lower-cased, in order."""
    letters = F.regexp_extract_all(_col(text), F.lit(LETTER_PATTERN), 0)
    return F.transform(letters, F.lower)


def letters_only(text: str | Column) -> Column:
    """The row's ASCII letters as one lower-case string (empty if none)."""
    return F.lower(F.regexp_replace(_col(text), NON_LETTER_PATTERN, ""))
