"""String expressions with the exact semantics the service applies.

All are built from JVM-side Spark functions so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: U+0009-000D, U+001C-0020, U+0085,
# U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
_WHITESPACE_CODES = (
    list(range(0x09, 0x0E)) + list(range(0x1C, 0x21)) + [0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B)) + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
WHITESPACE = "".join(chr(c) for c in _WHITESPACE_CODES)

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: Column | str) -> Column:
    """Lower-case only A-Z; every other character keeps its case."""
    return F.translate(col(c), _UPPER, _LOWER)


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space, as str.strip() does."""
    return F.btrim(col(c), F.lit(WHITESPACE))


def strip_or_empty(c: Column | str) -> Column:
    """strip(c) with NULL read as the empty string."""
    return F.coalesce(strip(c), F.lit(""))


def blank_to_null(c: Column | str) -> Column:
    return F.nullif(col(c), F.lit(""))


def contains_pattern(term: Column | str) -> Column:
    """The LIKE pattern '%term%' with '%' and '_' live and no escape character.

    Spark's LIKE escapes with a backslash, so every backslash in the term is
    doubled to keep it a literal character.
    """
    escaped = F.replace(col(term), F.lit("\\"), F.lit("\\\\"))
    return F.concat(F.lit("%"), escaped, F.lit("%"))


def like(value: Column | str, pattern: Column) -> Column:
    return F.like(col(value), pattern)


def normalize_alnum(c: Column | str) -> Column:
    """Unicode lower case, then keep only a-z and 0-9."""
    return F.regexp_replace(F.lower(F.coalesce(col(c), F.lit(""))), "[^a-z0-9]", "")


def is_hex24(c: Column | str) -> Column:
    """Exactly 24 hexadecimal digits of either case, nothing else."""
    return F.coalesce(col(c).rlike(r"\A[0-9a-fA-F]{24}\z"), F.lit(False))


def integer_text(c: Column | str) -> Column:
    """The integer a string spells with optional white space and sign, as a
    decimal(38,0); NULL when it is not such a string. Numbers of over 37 digits
    count as 10^37 with their sign."""
    s = strip(c)
    digits = F.length(F.regexp_replace(s, "^[+-]?0*", ""))
    huge = F.concat(F.when(s.startswith("-"), F.lit("-")).otherwise(F.lit("")), F.lit("1" + "0" * 37))
    return F.when(s.rlike(r"\A[+-]?[0-9]+\z"), F.when(digits > 37, huge).otherwise(s).try_cast("decimal(38,0)"))


# The same folding and stripping written as DuckDB SQL, for reference queries.
SQL_WHITESPACE = "||".join(f"chr({c})" for c in _WHITESPACE_CODES)
SQL_UPPER, SQL_LOWER = f"'{_UPPER}'", f"'{_LOWER}'"


def sql_fold(expr: str) -> str:
    return f"translate({expr}, {SQL_UPPER}, {SQL_LOWER})"


def sql_strip(expr: str) -> str:
    return f"trim({expr}, {SQL_WHITESPACE})"
