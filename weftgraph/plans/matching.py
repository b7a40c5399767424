"""Vertex-centric matching jobs for a two-pattern workload, and result-shaping jobs.

Workload ADVISOR_TEACHES: pattern 0 = ``?x advisor ?p``, pattern 1 = ``?p teacherOf ?c``
(students, their advisors, and courses the advisors teach). The jobs expose each step of
message-passing evaluation: candidates, pruned graph, per-vertex state, messages, merged
state and the combination of match sets that meet at a vertex.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftgraph.operators import candidates as cd
from weftgraph.operators import dataflow as df_ops
from weftgraph.operators.partial import best_matches as _best
from weftgraph.operators.partial import partial_bgp
from weftgraph.operators.results import answer_blocks as _blocks
from weftgraph.operators.results import match_blocks, read_tsv, to_long, write_blocks, write_tsv
from weftgraph.plans.inputs import answer, stored_graph, table, un
from weftgraph.plans.loading import load_graph_store
from weftgraph.plans.patterns import ADVISOR_PATH2, ADVISOR_PATH3
from weftgraph.plans.sql import STATEMENTS_CTE
from weftgraph.session import cut_lineage, fresh_dir
from weftgraph.operators.dataflow import message_passing_bgp as _message_passing

ADVISOR_TEACHES = [("?x", un("advisor"), "?p"), ("?p", un("teacherOf"), "?c")]


def _workload_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_graph(spark, data_dir, {p for _, p, _ in ADVISOR_TEACHES})


def _cands(spark: SparkSession, data_dir: str) -> DataFrame:
    return cd.candidates(_workload_graph(spark, data_dir), ADVISOR_TEACHES)


def _inbox_and_own(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    cands = _cands(spark, data_dir)
    own = cd.own_state(cands)
    return df_ops.send_to_neighbours(cd.pruned_edges(cands), own), own


def candidate_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every triple that can fill each workload pattern, with its variable bindings."""
    return _cands(spark, data_dir)


def pruned_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges that match at least one workload pattern."""
    return cd.pruned_edges(_cands(spark, data_dir))


def pruned_graph_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subjects of matching edges."""
    return cd.pruned_sources(_cands(spark, data_dir))


def matches_by_vertex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates grouped by their subject vertex."""
    return cd.matches_by_vertex(_cands(spark, data_dir))


def neighbour_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each vertex receives when every vertex sends its state along its matching edges."""
    inbox, _ = _inbox_and_own(spark, data_dir)
    return inbox


def inbox_with_own_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receivers with their own match state (nulls for receivers without one)."""
    inbox, own = _inbox_and_own(spark, data_dir)
    return df_ops.with_own_state(inbox, own)


def pattern_terminal_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects of matching edges that never start a matching edge."""
    return df_ops.terminal_vertices(_cands(spark, data_dir))


def induced_frontier_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matching edges whose two endpoints both received messages."""
    cands = _cands(spark, data_dir)
    inbox = df_ops.send_to_neighbours(cd.pruned_edges(cands), cd.own_state(cands))
    return df_ops.induced_edges(cd.pruned_edges(cands), inbox)


def merged_vertex_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Own match sets united with received ones."""
    inbox, own = _inbox_and_own(spark, data_dir)
    return df_ops.merge_states(inbox, own)


def seed_match_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Own match sets, or the received ones for vertices without their own."""
    inbox, own = _inbox_and_own(spark, data_dir)
    return df_ops.seed_tables(inbox, own)


def colocated_extensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pattern-0 and pattern-1 match sets that meet at a vertex and agree on ?p."""
    inbox, own = _inbox_and_own(spark, data_dir)
    return df_ops.extend_at_vertex(df_ops.merge_states(inbox, own), ADVISOR_TEACHES, 0, 1)


def active_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices where at least one combined table formed."""
    return colocated_extensions(spark, data_dir).select("v").distinct()


def colocated_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combined tables flattened to a global answer set without repeats."""
    return colocated_extensions(spark, data_dir).select("x", "p", "c").distinct()


def message_passing_bgp(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three-hop advisor path evaluated by supersteps of table growth."""
    triples = stored_graph(spark, data_dir, {p for _, p, _ in ADVISOR_PATH3})
    return _message_passing(triples, ADVISOR_PATH3)


def partial_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete and maximal partial matches of the advisor/teaches workload."""
    return partial_bgp(_workload_graph(spark, data_dir), ADVISOR_TEACHES)


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the largest matches of the advisor/teaches workload."""
    return _best(partial_matches(spark, data_dir))


def answers_long_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advisor-path answers as one row per answer, variable and value."""
    return to_long(answer(spark, data_dir, ADVISOR_PATH2), ["x", "p", "d"])


def answer_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advisor-path answers in the status / variable names / values layout."""
    return _blocks(answer(spark, data_dir, ADVISOR_PATH2), ["x", "p", "d"])


def write_answers_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write advisor-path answers as TSV with a header (overwriting) and return them read back."""
    out = f"{fresh_dir(spark, 'answers-tsv')}/answers"
    write_tsv(answer(spark, data_dir, ADVISOR_PATH2), out)
    return read_tsv(spark, out, ["x", "p", "d"])


def stored_graph_answer_file(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store the whole graph, answer the advisor/teaches workload from it and write the matches as text.

    The graph goes to ``graph`` and the blocks of complete and incomplete matches to ``answers``
    below ``out`` (a new folder without one), replacing those of an earlier run.
    """
    out = out or fresh_dir(spark, "answer-file")
    triples = load_graph_store(spark, table(spark, data_dir, "nt_lines"), f"{out}/graph")
    blocks = cut_lineage(match_blocks(partial_bgp(triples, ADVISOR_TEACHES), ["x", "p", "c"]), "blocks")
    write_blocks(blocks, f"{out}/answers")
    return blocks


# Reference SQL.
_W_CTE = f"""{STATEMENTS_CTE},
cand as (
  select 0 as pattern_id, s, p, o, concat('?x=', s, chr(9), '?p=', o) as binding
  from t where p = '{un("advisor")}'
  union all
  select 1, s, p, o, concat('?p=', s, chr(9), '?c=', o) from t where p = '{un("teacherOf")}'),
pe as (select distinct s, p, o from cand),
own as (select s as v, pattern_id, s, o from cand),
inbox as (select distinct e.o as v, own.pattern_id, own.s, own.o
          from pe e join own on own.v = e.s),
merged as (select * from inbox union select * from own),
pairs as (select distinct a.v, a.s as x, a.o as p, b.o as c
          from merged a join merged b on a.v = b.v and a.pattern_id = 0 and b.pattern_id = 1
          and a.o = b.s)"""

CANDIDATES_SQL = f"with {_W_CTE}\nselect pattern_id::int as pattern_id, s, p, o, binding from cand"
PRUNED_EDGES_SQL = f"with {_W_CTE}\nselect s, p, o from pe"
PRUNED_SOURCES_SQL = f"with {_W_CTE}\nselect distinct s as v from cand"
MATCHES_BY_VERTEX_SQL = f"""with {_W_CTE}
select s as v, count(*) as n_matches,
  string_agg(concat(pattern_id, '|', p, '|', o), chr(9) order by concat(pattern_id, '|', p, '|', o)) as matches
from cand group by s"""
INBOX_SQL = f"with {_W_CTE}\nselect v, pattern_id::int as pattern_id, s, o from inbox"
INBOX_WITH_OWN_SQL = f"""with {_W_CTE}
select distinct r.v, own.pattern_id::int as own_pattern_id, own.o as own_o
from (select distinct v from inbox) r left join own on own.v = r.v"""
PATTERN_TERMINALS_SQL = f"with {_W_CTE}\nselect distinct o as v from cand where o not in (select s from cand)"
INDUCED_EDGES_SQL = f"""with {_W_CTE}
select distinct s, p, o from pe where s in (select v from inbox) and o in (select v from inbox)"""
MERGED_SQL = f"with {_W_CTE}\nselect v, pattern_id::int as pattern_id, s, o from merged"
SEED_SQL = f"""with {_W_CTE}
select v, pattern_id::int as pattern_id, s, o from own
union
select v, pattern_id::int, s, o from inbox where v not in (select v from own)"""
COLOCATED_SQL = f"with {_W_CTE}\nselect v, x, p, c from pairs"
ACTIVE_VERTICES_SQL = f"with {_W_CTE}\nselect distinct v from pairs"
COLOCATED_ANSWERS_SQL = f"with {_W_CTE}\nselect distinct x, p, c from pairs"
_PARTS_CTE = f"""{_W_CTE},
a as (select s as x, o as p from t where p = '{un("advisor")}'),
b as (select s as p, o as c from t where p = '{un("teacherOf")}'),
parts as (
  select a.x, a.p, b.c, 2 as matched_patterns from a join b on a.p = b.p
  union all
  select x, p, null, 1 from a where p not in (select p from b)
  union all
  select null, p, c, 1 from b where p not in (select p from a))"""
PARTIAL_MATCHES_SQL = f"""with {_PARTS_CTE}
select x, p, c, matched_patterns::int as matched_patterns, matched_patterns = 2 as is_complete from parts"""
BEST_MATCHES_SQL = f"""with {_PARTS_CTE}
select x, p, c, matched_patterns::int as matched_patterns, matched_patterns = 2 as is_complete from parts
where matched_patterns = (select max(matched_patterns) from parts)"""
_P2 = f"""{STATEMENTS_CTE},
ans as (select a.s as x, a.o as p, b.o as d from t a join t b on a.o = b.s
        where a.p = '{un("advisor")}' and b.p = '{un("worksFor")}')"""
ANSWERS_LONG_SQL = f"""with {_P2}
select concat(x, chr(9), p, chr(9), d) as answer, '?x' as variable, x as value from ans
union all select concat(x, chr(9), p, chr(9), d), '?p', p from ans
union all select concat(x, chr(9), p, chr(9), d), '?d', d from ans"""
ANSWER_BLOCKS_SQL = f"""with {_P2}
select 'Complete query' as status, concat('?x', chr(9), '?p', chr(9), '?d') as keys,
  concat(x, chr(9), p, chr(9), d) as vals from ans"""
ANSWERS_TSV_SQL = f"with {_P2}\nselect x, p, d from ans"
MESSAGE_PASSING_SQL = f"""with {STATEMENTS_CTE}
select distinct a.s as x, a.o as p, b.o as d, c.o as u from t a, t b, t c
where a.p = '{un("advisor")}' and b.p = '{un("worksFor")}' and c.p = '{un("subOrganizationOf")}'
  and b.s = a.o and c.s = b.o"""
ANSWER_FILE_SQL = f"""with {_PARTS_CTE}
select case when matched_patterns = 2 then 'Complete query' else 'Incomplete query' end as status,
  concat_ws(chr(9), case when x is not null then '?x' end, '?p', case when c is not null then '?c' end) as keys,
  concat_ws(chr(9), x, p, c) as vals from parts"""
