"""Regex patterns and column expressions shared by the scan, audit and log mining jobs."""

import re
import warnings
from collections.abc import Iterable
from itertools import groupby, islice
from math import isqrt
from os.path import commonprefix

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property, for btrim; trim only strips spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Regex flags: Unicode character classes, and LF as the only line terminator for "." and "$".
UNICODE_FLAGS = "(?dU)"

# Matches one line ending in LF, CRLF or CR. A trailing terminator does not add an empty line.
LINE_PATTERN = r"(?!\z)([^\r\n]*+)\r?\n?"

# Captures the parent directory of a path: everything before the last slash.
PARENT_DIR_PATTERN = r"(?s)\A(.*)/"

# Matches an ANSI escape sequence, such as a terminal colour code.
ANSI_ESCAPE_PATTERN = r"\x1B\[[0-?]*[ -/]*[@-~]"

# Log timestamp components. An ISO string that sorts before MIN_YEAR is empty or in year 0.
DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
TIME_MILLIS_PATTERN = TIME_PATTERN + r"\.[0-9]{3}"
MIN_YEAR = "0001"

# Marks a variable in a log template.
PLACEHOLDER = "<*>"

# A variable is a word containing a digit or underscore, or words joined as in a host, path or
# address. A closing tag's name is not treated as a path.
_VARIABLE_PATTERN = (
    r"(?U)(?<!\w)(?!(?<=<)/\p{L}++>)"
    r"\p{L}*+(?:[\d_]|(?=(?:[.@/\\]|:[/\\]++)\w))\w*+(?:[-+.:@/\\]++\w++)*+"
)
_PLACEHOLDER_LIST_PATTERN = r"<\*>(?:[ ,]++<\*>)++"
_LEADING_TIMESTAMP_PATTERN = (
    r"\A\s*+\[?(?:[\w-]++ |[\d-]++T)?\d\d:\d\d:\d\d[^\s\]]*+\]?"
)

# Syntax that differs between the Perl, Python and Java regex dialects.
_PERL_ESCAPE = r"""
      \\(?P<sign>[pP])(?:\{(?P<property>\w+)\}|(?P<category>[A-Za-z]))
    | (?P<perl_only>\\[zhHRe]|\\x\{[0-9A-Fa-f]+\})
"""
_DIALECT_TOKEN = re.compile(
    _PERL_ESCAPE + r"""
    | (?P<end_of_text>\\Z)
    | \\k<(?P<reference>\w+)> | \(\?P=(?P<python_reference>\w+)\)
    | (?P<unchanged>\\.|\{\d+(?:,\d*)?\})
    | (?P<at_most>\{,\d+\})
    | (?P<literal>\{)
    | \(\?P?<(?P<named_group>\w+)>
    | \[(?P<class_body>\^?\]?(?:\\.|[^\]\\])*)\]
    """,
    re.VERBOSE | re.DOTALL,
)
# Java treats "[" and "&&" inside a character class as set operations.
_CLASS_TOKEN = re.compile(
    _PERL_ESCAPE + r"| \\. | (?P<literal>[\[&])", re.VERBOSE | re.DOTALL
)

# Trie nodes with more branches than this first check which range the next character falls in.
_MAX_PLAIN_BRANCHES = 8
# Prefilter length: a position is only tried if each of the next N characters occurs at the same
# offset in some search string.
_PREFILTER_CHARACTERS = 8
# The JVM compiles nested groups recursively, so the trie is flattened beyond this depth.
_MAX_BRANCH_DEPTH = 50

# The most common characters in lowercased logs, in ascending order of frequency.
_CHARACTERS_BY_FREQUENCY = "kvywfbgh.pmu-_dlc9876543:nsirao210te "
# Minimum length of the phrase suffix used as a prefilter.
_MIN_SUFFIX_LENGTH = 3


def any_of(conditions: Iterable[Column]) -> Column:
    """OR the conditions left to right, using a balanced tree to limit expression depth."""
    conditions = list(conditions)
    if len(conditions) <= 1:
        return conditions[0] if conditions else F.lit(False)
    middle = len(conditions) // 2
    return any_of(conditions[:middle]) | any_of(conditions[middle:])


def contains_phrase(text: Column, phrase: str) -> Column:
    """Equivalent to ``text.contains(phrase)``, but faster when most rows do not match.

    Substring search runs a comparison wherever the first character matches. Prefiltering on the
    suffix that starts at the phrase's rarest character rejects most rows with few comparisons.
    """
    offsets = range(len(phrase) - _MIN_SUFFIX_LENGTH + 1)
    start = min(
        offsets, key=lambda i: _CHARACTERS_BY_FREQUENCY.find(phrase[i]), default=0
    )
    return (
        text.contains(phrase[start:]) & text.contains(phrase)
        if start
        else text.contains(phrase)
    )


def trim_whitespace(text: Column) -> Column:
    """Trim Unicode whitespace, skipping ``btrim`` when both ends are visible ASCII characters."""
    first_byte, last_byte = (
        F.substring(text.cast("binary"), pos, 1) for pos in (1, -1)
    )
    is_trimmed = first_byte.between(b"!", b"~") & last_byte.between(b"!", b"~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def extract_first_group(text: Column, pattern: str) -> Column:
    """Return the trimmed first group of the leftmost match: null if no match, '' if it is empty.

    ``regexp_extract`` alone returns '' in both cases, but the audit needs to distinguish them.
    """
    captured = F.btrim(
        F.regexp_extract(text, UNICODE_FLAGS + pattern, 1), F.lit(WHITE_SPACE)
    )
    return F.when(text.rlike(UNICODE_FLAGS + pattern), captured)


def wording(line: Column) -> Column:
    """Normalize a log line to its lowercase template, without the leading timestamp.

    Each variable or list of variables is replaced with one ``PLACEHOLDER``.
    """
    without_ansi = F.regexp_replace(line, ANSI_ESCAPE_PATTERN, "")
    message = F.regexp_replace(
        without_ansi, UNICODE_FLAGS + _LEADING_TIMESTAMP_PATTERN, ""
    )
    normalized = F.lower(F.btrim(message, F.lit(WHITE_SPACE)))
    return F.regexp_replace(
        F.regexp_replace(normalized, _VARIABLE_PATTERN, PLACEHOLDER),
        _PLACEHOLDER_LIST_PATTERN,
        PLACEHOLDER,
    )


def build_trie_pattern(literals: Iterable[str]) -> str:
    """Build a Java regex that matches wherever any of the literals occurs. Requires at least one.

    Common prefixes are factored into a trie, so testing a position takes one step per matched
    character rather than one per literal.
    """

    def escape(text: str) -> str:
        return re.sub("[^a-z0-9 ]", lambda match: rf"\x{{{ord(match[0]):x}}}", text)

    def build_trie(suffixes: list[str], depth: int) -> str:
        prefix = commonprefix([suffixes[0], suffixes[-1]])
        if prefix == suffixes[0]:
            # This literal is a prefix of all the others, so matching it is sufficient.
            return escape(prefix)
        suffixes = [suffix[len(prefix) :] for suffix in suffixes]
        if depth == _MAX_BRANCH_DEPTH:
            return f"{escape(prefix)}(?:{'|'.join(map(escape, suffixes))})"
        by_first_char = groupby(suffixes, lambda suffix: suffix[0])
        return escape(prefix) + build_alternation(
            [(char, build_trie([*group], depth + 1)) for char, group in by_first_char]
        )

    def build_alternation(branches: list[tuple[str, str]]) -> str:
        alternatives = [pattern for _, pattern in branches]
        if len(branches) > _MAX_PLAIN_BRANCHES:
            step = isqrt(len(branches)) + 1
            ranges = [branches[i : i + step] for i in range(0, len(branches), step)]
            alternatives = [
                f"(?=[{escape(r[0][0])}-{escape(r[-1][0])}]){build_alternation(r)}"
                for r in ranges
            ]
        return f"(?:{'|'.join(alternatives)})"

    literals = sorted(set(literals))
    chars_by_offset = islice(zip(*literals), _PREFILTER_CHARACTERS)
    prefilter = "".join(
        f"[{escape(''.join(sorted(set(chars))))}]" for chars in chars_by_offset
    )
    return f"(?={prefilter}){build_trie(literals, 0)}"


def to_java_pattern(spark: SparkSession, pattern: str) -> str | None:
    r"""Translate a user's Perl-style regex to Java syntax for Spark, or return ``None`` if invalid.

    Accepts Python's ``re`` syntax plus these Perl constructs: ``\z``, ``\h``, ``\H``, ``\R``,
    ``\e``, ``\x{...}``, ``(?<name>...)``, ``\k<name>``, and case-insensitive Unicode category and
    script names, such as ``\p{L}`` or ``\p{greek}``.
    """

    def to_java_token(token: re.Match) -> str:
        value = token[token.lastgroup or 0]
        match token.lastgroup:
            case "property" | "category":
                name = value.capitalize() if len(value) <= 2 else f"Is{value}"
                return "\\" + token["sign"] + "{" + name + "}"
            case "end_of_text":
                return r"\z"
            case "at_most":
                return "{0" + value[1:]
            case "literal":
                return "\\" + value
            # Java group names may only contain ASCII letters and digits.
            case "named_group":
                return f"(?<g{value.encode().hex()}>"
            case "reference" | "python_reference":
                return rf"\k<g{value.encode().hex()}>"
            case "class_body":
                return f"[{_CLASS_TOKEN.sub(to_java_token, value)}]"
            case _:
                return token[0]

    def to_python_token(token: re.Match) -> str:
        """Replace Perl constructs so ``re`` can validate the syntax, as Java misses some errors."""
        match token.lastgroup:
            case "property" | "category" | "perl_only":
                return r"\x00"
            case "named_group":
                return f"(?P<{token['named_group']}>"
            case "reference":
                return f"(?P={token['reference']})"
            case "class_body":
                return f"[{_CLASS_TOKEN.sub(to_python_token, token['class_body'])}]"
            case _:
                return token[0]

    java_pattern = _DIALECT_TOKEN.sub(to_java_token, pattern)
    try:
        with warnings.catch_warnings(action="ignore", category=FutureWarning):
            re.compile(_DIALECT_TOKEN.sub(to_python_token, pattern))
        spark._jvm.java.util.regex.Pattern.compile(java_pattern)
    except (re.error, OverflowError, IllegalArgumentException):
        return None
    return java_pattern
