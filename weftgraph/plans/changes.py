"""Jobs over the change feed: the changed graph, the graph as of a time, the delta, quarantine."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from weftgraph.operators.changes import apply_changes, change_delta
from weftgraph.plans.inputs import graph, table
from weftgraph.plans.sql import STATEMENT_RE2, STATEMENTS_CTE, bgp_sql_body
from weftgraph.plans.streams import STUDENT_TEACHER
from weftgraph.session import fresh_dir, store_tables
from weftgraph.sources.changes import rejected_changes as _rejected

# Default point in time of ``triples_as_of``.
DEFAULT_AS_OF = datetime(2026, 3, 1, tzinfo=timezone.utc)


def apply_triple_changes(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The loaded triple set with every valid change applied in change-time order.

    Written to ``triples`` below ``out`` (a new folder without one), beside ``rejected``: the
    changes with an unknown operation or a malformed statement.
    """
    changes = table(spark, data_dir, "triple_changes")
    tables = {"rejected": _rejected(changes), "triples": apply_changes(graph(spark, data_dir), changes)}
    return store_tables(spark, tables, out or fresh_dir(spark, "changed-graph"))["triples"]


def triples_as_of(spark: SparkSession, data_dir: str, at: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The triple set as it stood at ``at``: only changes made up to that time are applied."""
    return apply_changes(graph(spark, data_dir), table(spark, data_dir, "triple_changes"), as_of=at)


def triple_change_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triples the change feed adds to or removes from the loaded graph."""
    return change_delta(graph(spark, data_dir), table(spark, data_dir, "triple_changes"))


def rejected_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change rows with an unknown operation or a malformed statement."""
    return _rejected(table(spark, data_dir, "triple_changes"))


# Reference SQL.
_CHANGES_CTE = f"""{STATEMENTS_CTE},
ch as (select distinct change_id, changed_at, op, statement, lower(trim(op)) as op_n,
         regexp_extract(statement, '{STATEMENT_RE2}', 1) as cs,
         regexp_extract(statement, '{STATEMENT_RE2}', 2) as cp,
         regexp_extract(statement, '{STATEMENT_RE2}', 3) as co
       from triple_changes),
v as (select * from ch where op_n in ('add', 'delete') and cs <> '')"""


def _applied_sql(where: str = "") -> str:
    return f"""{_CHANGES_CTE},
last as (select cs as s, cp as p, co as o, op_n as op from (
  select *, row_number() over (partition by cs, cp, co order by changed_at desc, change_id desc) as rk
  from v {where}) where rk = 1),
a as (select t.s, t.p, t.o from t left join last l on l.s = t.s and l.p = t.p and l.o = t.o
      where l.op is null or l.op = 'add'
      union select s, p, o from last where op = 'add')"""


APPLY_CHANGES_SQL = f"with {_applied_sql()}\nselect s, p, o from a"
TRIPLES_AS_OF_SQL = (
    f"with {_applied_sql(chr(10) + '  where changed_at <= TIMESTAMPTZ ' + repr('2026-03-01 00:00:00+00'))}"
    "\nselect s, p, o from a"
)
CHANGE_DELTA_SQL = f"""with {_applied_sql()}
select s, p, o, 'added' as change from (select s, p, o from a except select s, p, o from t)
union all
select s, p, o, 'removed' from (select s, p, o from t except select s, p, o from a)"""
REJECTED_CHANGES_SQL = f"""with {_CHANGES_CTE}
select change_id, op, statement from ch where not (op_n in ('add', 'delete') and cs <> '')"""

# Students with teachers of a course they take, over the graph after all changes.
STUDENT_TEACHER_AFTER_CHANGES_SQL = f"""with {_applied_sql()},
changed as (select s, p, o from a)
{bgp_sql_body(STUDENT_TEACHER, table="changed")}"""
