"""Note text normalization as a Spark Column expression.

The extraction rules match on a cleaned form of each note: no surrounding
white space, lower case, ASCII digits, and every character other than a
letter, a number, '_', white space or one of ``. : % / + -`` replaced by a
space, with each run of white space collapsed to one space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (the characters for which Python's str.isspace() is true).
WHITESPACE_CLASS = (
    r"\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

# The 16 Thai combining marks (vowel signs above/below and tone marks):
# U+0E31, U+0E34-U+0E3A, U+0E47-U+0E4E.
THAI_MARKS_CLASS = r"\x{0E31}\x{0E34}-\x{0E3A}\x{0E47}-\x{0E4E}"

# Thai digits zero to nine and their ASCII counterparts.
THAI_DIGITS = "๐๑๒๓๔๕๖๗๘๙"
ASCII_DIGITS = "0123456789"

# Punctuation kept by the cleaner besides letters, numbers, '_' and white space.
KEPT_PUNCTUATION = r".:%/+\-"


def kept_class(keep_marks: bool = True) -> str:
    """Regex character-class body of the characters the cleaner keeps."""
    body = r"\p{L}\p{N}_" + WHITESPACE_CLASS + KEPT_PUNCTUATION
    if keep_marks:
        body += THAI_MARKS_CLASS
    return body


def strip_pattern() -> str:
    return f"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$"


def normalize_text(note: Column | str, keep_marks: bool = True) -> Column:
    """Cleaned note text; NULL becomes ''.

    ``keep_marks=False`` also turns the Thai vowel and tone marks into
    spaces: the legacy cleaning, kept for comparison with older results,
    under which Thai keywords that contain those marks never match.
    """
    col = F.col(note) if isinstance(note, str) else note
    t = F.coalesce(col, F.lit(""))
    t = F.regexp_replace(t, F.lit(strip_pattern()), F.lit(""))
    t = F.lower(t)
    t = F.translate(t, THAI_DIGITS, ASCII_DIGITS)
    t = F.regexp_replace(t, F.lit(f"[^{kept_class(keep_marks)}]"), F.lit(" "))
    t = F.regexp_replace(t, F.lit(f"[{WHITESPACE_CLASS}]+"), F.lit(" "))
    return t


def is_blank(note: Column | str) -> Column:
    """True when the text is NULL, empty or only Unicode white space."""
    col = F.col(note) if isinstance(note, str) else note
    return col.isNull() | F.regexp_like(col, F.lit(f"^[{WHITESPACE_CLASS}]*$"))


def normalize_sql(expr: str, keep_marks: bool = True) -> str:
    """The same cleaning as :func:`normalize_text`, as DuckDB SQL text."""
    return (
        "regexp_replace(regexp_replace(translate(lower(regexp_replace("
        f"coalesce({expr}, ''), '{strip_pattern()}', '', 'g')), '{THAI_DIGITS}', '{ASCII_DIGITS}'), "
        f"'[^{kept_class(keep_marks)}]', ' ', 'g'), '[{WHITESPACE_CLASS}]+', ' ', 'g')"
    )


def blank_sql(expr: str) -> str:
    return f"({expr} IS NULL OR regexp_full_match({expr}, '[{WHITESPACE_CLASS}]*'))"
