"""The N-Triples statement grammar as Spark Column expressions.

A line, after dropping one trailing CR and trimming spaces and tabs, is *skipped* when it is
empty or starts with ``#``. Otherwise it is a *statement* only when it is exactly::

    subject  whitespace  predicate  whitespace  object  [whitespace]  "."

with subject an IRI or blank node, predicate an IRI, and object any term. Anything else is
*rejected*. Terms keep their raw text: nothing is unescaped or case folded, so ``"é"`` and
``"\\u00E9"`` stay different terms.

Everything here is a built-in expression (``regexp_extract`` / ``rlike``), so parsing runs
inside whole-stage code generation on the executors. The literal pattern is written in the
"unrolled loop" form with possessive quantifiers, so multi-kilobyte literals neither
backtrack nor recurse deeply in ``java.util.regex``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Term grammar (java.util.regex syntax).
IRI = r'<[^<>" \t]*+>'
BLANK_NODE = r"_:[A-Za-z0-9_.\-]*[A-Za-z0-9_\-]"
LANGUAGE_TAG = r"@[A-Za-z]++(?:-[A-Za-z0-9]++)*+"
LITERAL = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"(?:' + LANGUAGE_TAG + r"|\^\^" + IRI + r")?"

SUBJECT = "(?:" + IRI + "|" + BLANK_NODE + ")"
PREDICATE = IRI
OBJECT = "(?:" + IRI + "|" + BLANK_NODE + "|" + LITERAL + ")"

# Whole line: optional outer spaces/tabs, three terms, the final dot, one optional CR.
STATEMENT = (
    r"(?s)^[ \t]*(" + SUBJECT + r")[ \t]++(" + PREDICATE + r")[ \t]++(" + OBJECT + r")"
    r"[ \t]*+\.[ \t]*+\r?\z"
)

# Lines that carry no statement: blank (after trimming) or a '#' comment.
SKIPPED = r"^[ \t]*+(?:#|\r?\z)"


# A matching line is rewritten to MARK + "s p o": subject and predicate never contain a
# space, so splitting at the first two spaces recovers the three terms exactly. A line that
# does not match stays unchanged and cannot start with MARK unless it did before.
MARK = "\u0000"


def mark_statement(line: Column) -> Column:
    """The line rewritten to MARK + "s p o" when it is a statement, else unchanged."""
    return F.regexp_replace(line, STATEMENT, MARK + "$1 $2 $3")


def parts_of_marked(line: Column, marked: Column) -> Column:
    """``array(s, p, o)`` from a line and its :func:`mark_statement` value, or null."""
    matched = marked.startswith(MARK) & ~line.startswith(MARK)
    return F.when(matched, F.split(F.substring(marked, 2, 1 << 30), " ", 3))


def statement_parts(line: Column) -> Column:
    """``array(s, p, o)`` of a statement line, or null."""
    return parts_of_marked(line, mark_statement(line))


def is_skipped(line: Column) -> Column:
    """True for blank and comment lines."""
    return line.rlike(SKIPPED)


def is_var(term: Column) -> Column:
    """A pattern term is a variable when it starts with '?'."""
    return term.startswith("?")


def is_var_text(term: str) -> bool:
    """Python-side twin of :func:`is_var` for pattern lists."""
    return term.startswith("?")


def var_name(term: str) -> str:
    """Column name of a variable: the term without its '?'."""
    return term[1:]
