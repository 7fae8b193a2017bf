"""Text column functions, all JVM-side regular expressions (no Python UDFs).

Java's ``\\s`` is ASCII-only, so white space follows the Unicode set that
Python's ``str.isspace`` uses, spelled out as one character class.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's white-space characters (what ``str.isspace`` accepts), by code point:
# U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WS_CODE_POINTS = [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                  0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
WS_CHARS = "".join(map(chr, WS_CODE_POINTS))
WS_CLASS = (r"\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
            r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")
WS = f"[{WS_CLASS}]"
NON_WS = f"[^{WS_CLASS}]"

FENCE = "```"


def col_or_empty(c) -> Column:
    """The column with NULL read as the empty string."""
    return F.coalesce(_col(c), F.lit(""))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove Unicode white space at both ends (Python's ``str.strip``)."""
    return F.btrim(_col(c), F.lit(WS_CHARS))


def clean_text(c) -> Column:
    """NULL to '', CRLF and CR to LF, drop NUL, runs of 3+ LF to two, then strip."""
    x = col_or_empty(c)
    x = F.regexp_replace(x, "\r\n", "\n")
    x = F.regexp_replace(x, "\r", "\n")
    x = F.regexp_replace(x, "\u0000", "")
    x = F.regexp_replace(x, "\n{3,}", "\n\n")
    return strip(x)


def fence_count(c) -> Column:
    """Non-overlapping occurrences of three backticks (NULL as '')."""
    return F.regexp_count(col_or_empty(c), F.lit(FENCE)).cast("int")


def closed_code_blocks(c) -> Column:
    """Fenced blocks counting closed pairs only: floor(fences / 2)."""
    return F.floor(fence_count(c) / 2).cast("int")


def split_code_blocks(c) -> Column:
    """Fenced blocks counting an unclosed fence as a block: ceil(fences / 2)."""
    return F.ceil(fence_count(c) / 2).cast("int")


def linked_issue_count(c) -> Column:
    """Non-overlapping '#' + Unicode decimal digits matches, repeats included."""
    return F.regexp_count(col_or_empty(c), F.lit(r"#\p{Nd}+")).cast("int")


def code_point_length(c) -> Column:
    """Length in code points (NULL as 0)."""
    return F.length(col_or_empty(c)).cast("int")


def non_ascii_ratio(c) -> Column:
    """Share of code points above 127, over max(length, 1)."""
    x = col_or_empty(c)
    return F.regexp_count(x, F.lit(r"[^\x00-\x7F]")) / F.greatest(F.length(x), F.lit(1))


def repo_from_url(c) -> Column:
    """Last two '/'-separated segments after dropping trailing slashes; '' for NULL or empty."""
    trimmed = F.regexp_replace(col_or_empty(c), "/+$", "")
    return F.when(trimmed == "", F.lit("")).otherwise(F.substring_index(trimmed, "/", -2))


def split_owner(full: Column) -> tuple[Column, Column]:
    """(owner, name) split at the first '/'; both '' without a '/'."""
    has = F.instr(full, "/") > 0
    owner = F.when(has, F.substring_index(full, "/", 1)).otherwise(F.lit(""))
    name = F.when(has, F.regexp_extract(full, r"^[^/]*/(.*)$", 1)).otherwise(F.lit(""))
    return owner, name


def normalize_for_model(c) -> Column:
    """Lower-case, blank URLs, fenced blocks to ' code ', keep a-z 0-9 white space - _, collapse, strip."""
    x = F.lower(col_or_empty(c))
    x = F.regexp_replace(x, f"http{NON_WS}+", " ")
    x = F.regexp_replace(x, r"(?s)```.*?```", " code ")
    x = F.regexp_replace(x, f"[^a-z0-9{WS_CLASS}\\-_]", " ")
    x = F.regexp_replace(x, f"{WS}+", " ")
    return strip(x)


def model_text(title, body, body_chars: int = 500) -> Column:
    """Normalized title three times, then the first ``body_chars`` of the normalized body, stripped."""
    t = normalize_for_model(title)
    b = F.substring(normalize_for_model(body), 1, body_chars)
    return strip(F.concat(F.repeat(F.concat(t, F.lit(" ")), F.lit(3)), b))


def last_path_segment(c) -> Column:
    """Last '/'-separated segment after dropping trailing slashes."""
    return F.substring_index(F.regexp_replace(col_or_empty(c), "/+$", ""), "/", -1)


def contains_any(c: Column, phrases: list[str]) -> Column:
    """True when the column contains any of the literal phrases."""
    out = F.lit(False)
    for p in phrases:
        out = out | F.contains(c, F.lit(p))
    return out
