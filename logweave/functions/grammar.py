"""The request-log line grammar.

A line is ``stamp level sep type requestId [method sep {payload}]``::

    stamp   = exactly 17 digits (yyyyMMddHHmmssSSS)
    level   = word, greedy but giving characters back so the line can match
    sep     = optional whitespace, optional '-', optional whitespace
    type    = 'R' or one or more digits
    uuid    = lower-case hex 8-4-4-4-12
    method  = word
    payload = any text without a line terminator, up to the '}' ending the line
    word    = one or more ASCII letters, digits or '_'

Spark evaluates regular expressions with ``java.util.regex``, whose ``\\s``,
``\\w``, ``\\d`` and ``.`` classes are exactly the classes the grammar is
defined with.  ``rlike`` searches rather than matching the whole string, so the
pattern is anchored with ``\\A`` and ``\\z``: unlike ``^``/``$`` they do not let a
trailing newline through.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The full-line grammar.  Groups: 1 stamp, 2 level, 3 event type, 4 request id,
# 5 optional call, 6 method name, 7 payload between the braces.
LOG_LINE_PATTERN = r"\A(\d{17})\s+(\w+)\s*-?\s*(R|\d+)\s+([0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12})(\s+(\w+)\s*-?\s*\{(.*?)\})?\z"

# The same grammar for request ids in either case, which lines are repaired with.
ANY_CASE_LINE_PATTERN = LOG_LINE_PATTERN.replace("[0-9a-f]", "[0-9a-fA-F]")

# One key-value pair inside a payload; pairs are found left to right and
# everything between them is skipped.
ARG_PAIR_PATTERN = r"\"?(\w+)\"?\s*:\s*\"?(\w+)\"?"

# No group of the grammar can hold a line feed (the payload excludes line
# terminators), so it safely separates the groups of one match.
_SEP = "\n"
_PARTS_TEMPLATE = _SEP.join(["$1", "$2", "$3", "$4", "$6", "$7"])

#: Positions of the fields in the array returned by :func:`line_parts`.
STAMP, LEVEL, TYPE, REQUEST_ID, METHOD, PAYLOAD = range(6)


def is_valid_line(line: Column) -> Column:
    """True when the whole line matches the grammar; never NULL."""
    return F.coalesce(line.rlike(LOG_LINE_PATTERN), F.lit(False))


def rewrite_groups(line: Column, pattern: str = LOG_LINE_PATTERN) -> Column:
    """The line's groups joined by line feeds, or the line unchanged if it does not match.

    For a matching line the result always differs from the line: without a
    call it ends in two line feeds (empty method and payload) while the line
    ends in a hex digit; with a call the braces are dropped, so it is shorter
    than the line could be.  Hence ``rewrite_groups(line) != line`` is exactly
    :func:`is_valid_line` (NULL for a NULL line), and one regex pass both
    validates and extracts.
    """
    return F.regexp_replace(line, pattern, _PARTS_TEMPLATE)


def split_groups(rewritten: Column) -> Column:
    """``array(stamp, level, type, requestId, method, payload)`` from :func:`rewrite_groups`."""
    return F.split(rewritten, _SEP)


def line_parts(line: Column) -> Column:
    """All groups of a *valid* line from a single regex evaluation.

    Returns ``array(stamp, level, type, requestId, method, payload)`` where the
    method and payload are empty strings when the line has no call.  Apply it
    after :func:`is_valid_line` has filtered the rows; materialise the result
    in its own projection so that the regex runs once per line.
    """
    return F.split(F.regexp_replace(line, LOG_LINE_PATTERN, _PARTS_TEMPLATE), _SEP)
