"""Regular-expression matching of track attributes against policy patterns.

A policy pattern is an unanchored search: ``'2'`` matches ``'12'``. Matching
is case-sensitive unless the pattern itself sets ``(?i)``, which then folds
case by Unicode rules; look-ahead is allowed; ``.`` does not match ``\\n``
and ``$`` matches at the end or just before a final ``\\n``.

These rules are Java's ``java.util.regex`` with the ``UNIX_LINES`` and
``UNICODE_CHARACTER_CLASS`` flags, which is what Spark's ``regexp_like``
runs, so matching stays inside the JVM and inside whole-stage codegen.

When a column of patterns is matched, Spark compiles the pattern again for
every row. ``PatternSet`` instead knows all patterns beforehand and finds the
one to use by a tree of comparisons, whose leaves are literal regexes. Each is
compiled once per task, and a thousand patterns cost ten comparisons.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inline flags put in front of every policy pattern: 'd' (UNIX_LINES: only
# '\n' ends a line) and 'U' (Unicode character classes and Unicode case
# folding for an inline '(?i)').
PATTERN_FLAGS = "(?dU)"

# Patterns that are told apart one by one at a leaf of the tree.
LEAF = 4


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def match_value(value, pattern) -> Column:
    """True when ``pattern`` is found in ``value``; null when either is null.

    ``pattern`` may be a column or a Python string.
    """
    if isinstance(pattern, str):
        return F.regexp_like(_col(value), F.lit(PATTERN_FLAGS + pattern))
    return F.regexp_like(_col(value), F.concat(F.lit(PATTERN_FLAGS), _col(pattern)))


def pattern_compiles(pattern) -> Column:
    """True when the pattern compiles with the matching flags.

    Runs ``java.util.regex.Pattern.compile`` through ``try_reflect``, which
    gives null instead of failing the task, so validation is a plain column
    expression evaluated on executors.
    """
    compiled = F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"),
                             F.concat(F.lit(PATTERN_FLAGS), _col(pattern)))
    return _col(pattern).isNotNull() & compiled.isNotNull()


class PatternSet:
    """Matching against a known, bounded set of pattern texts.

    Patterns outside the set are compiled for each row.
    """

    def __init__(self, patterns):
        self.patterns = sorted({p for p in patterns if p is not None}, key=lambda p: p.encode())

    def match(self, value, pattern) -> Column:
        """``match_value`` of a value and a column of pattern texts."""
        return self._among(self.patterns, _col(value), _col(pattern))

    def _among(self, patterns: list[str], value: Column, pattern: Column) -> Column:
        if len(patterns) > LEAF:
            middle = len(patterns) // 2
            return (F.when(pattern < F.lit(patterns[middle]), self._among(patterns[:middle], value, pattern))
                    .otherwise(self._among(patterns[middle:], value, pattern)))
        found = match_value(value, pattern)
        for p in reversed(patterns):
            found = F.when(pattern == F.lit(p), match_value(value, p)).otherwise(found)
        return found
