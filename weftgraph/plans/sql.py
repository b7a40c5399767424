"""Reference SQL (DuckDB dialect) for the jobs, used by the test-suite as an independent check.

The SQL reads the same input tables registered as views under their names. The statement
grammar is restated in RE2 syntax; it accepts exactly the lines of
``weftgraph.functions.terms.STATEMENT``.
"""

from __future__ import annotations

from collections.abc import Sequence

# N-Triples statement grammar in RE2 syntax: groups 1, 2, 3 are subject, predicate, object.
STATEMENT_RE2 = (
    r"""(?s)^[ \t]*(<[^<>" \t]*>|_:[A-Za-z0-9_.\-]*[A-Za-z0-9_\-])[ \t]+(<[^<>" \t]*>)"""
    r"""[ \t]+(<[^<>" \t]*>|_:[A-Za-z0-9_.\-]*[A-Za-z0-9_\-]|"(?:[^"\\]|\\.)*\""""
    r"""(?:@[A-Za-z]+(?:-[A-Za-z0-9]+)*|\^\^<[^<>" \t]*>)?)[ \t]*\.[ \t]*\r?$"""
)
SKIPPED_RE2 = r"^[ \t]*(?:#|\r?$)"

# Parsed lines and the distinct triple set T, as CTEs to start a query with.
STATEMENTS_CTE = f"""
parsed as (
  select line_id, file_name, line_no, line,
         regexp_extract(line, '{STATEMENT_RE2}', 1) as s,
         regexp_extract(line, '{STATEMENT_RE2}', 2) as p,
         regexp_extract(line, '{STATEMENT_RE2}', 3) as o
  from nt_lines),
stmts as (select line_id, file_name, line_no, s, p, o from parsed where s <> ''),
t as (select distinct s, p, o from stmts)"""

TRIPLE_SET_SQL = f"with {STATEMENTS_CTE}\nselect s, p, o from t"


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def bgp_sql_body(patterns: Sequence[Sequence[str]], table: str = "t") -> str:
    """``select distinct`` of a BGP as a self-join of ``table``, variables in first-appearance order."""
    first: dict[str, str] = {}
    order: list[str] = []
    where: list[str] = []
    for i, (s, p, o) in enumerate(patterns):
        where.append(f"t{i}.p = {_q(p)}")
        for col, term in (("s", s), ("o", o)):
            ref = f"t{i}.{col}"
            if term.startswith("?"):
                if term in first:
                    where.append(f"{ref} = {first[term]}")
                else:
                    first[term] = ref
                    order.append(term)
            else:
                where.append(f"{ref} = {_q(term)}")
    tables = ", ".join(f"{table} t{i}" for i in range(len(patterns)))
    if order:
        cols = ", ".join(f"{first[v]} as {v[1:]}" for v in order)
    else:
        cols = "1 as matched"
    return f"select distinct {cols} from {tables} where " + " and ".join(where)


def bgp_sql(patterns: Sequence[Sequence[str]]) -> str:
    """Complete SQL statement of one BGP over the triple set of ``nt_lines``."""
    return f"with {STATEMENTS_CTE}\n{bgp_sql_body(patterns)}"
