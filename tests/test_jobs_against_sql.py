"""Every named job with reference SQL, run on the smallest table folder and compared with DuckDB."""

from __future__ import annotations

import pytest
from helpers import bag, duck, duck_bag

from weftgraph.plans import changes, loading, matching, patterns

JOBS = {
    "knows": (patterns.bgp_single_pattern, patterns.KNOWS_SQL),
    "graduate_students": (patterns.bgp_constant_object, patterns.GRADUATE_STUDENTS_SQL),
    "courses_of_student0": (patterns.bgp_constant_subject, patterns.COURSES_OF_STUDENT0_SQL),
    "student0_is_student": (patterns.bgp_ground_pattern, patterns.STUDENT0_IS_STUDENT_SQL),
    "named_university": (patterns.bgp_literal_with_space, patterns.NAMED_UNIVERSITY_SQL),
    "graduate_star": (patterns.bgp_star, patterns.GRADUATE_STAR_SQL),
    "advisor_path2": (patterns.bgp_path2, patterns.ADVISOR_PATH2_SQL),
    "advisor_path3": (patterns.bgp_path3, patterns.ADVISOR_PATH3_SQL),
    "student_teacher": (patterns.bgp_object_object, patterns.STUDENT_TEACHER_SQL),
    "friend_of_friend": (patterns.bgp_same_predicate, patterns.FRIEND_OF_FRIEND_SQL),
    "knows_triangle": (patterns.bgp_triangle, patterns.KNOWS_TRIANGLE_SQL),
    "degree_cycle": (patterns.bgp_degree_cycle, patterns.DEGREE_CYCLE_SQL),
    "advisor_snowflake": (patterns.bgp_snowflake, patterns.ADVISOR_SNOWFLAKE_SQL),
    "knows_self": (patterns.bgp_self_loop, patterns.KNOWS_SELF_SQL),
    "universities_and_heads": (patterns.bgp_disconnected, patterns.UNIVERSITIES_AND_HEADS_SQL),
    "unused_predicate": (patterns.bgp_no_match, patterns.UNUSED_PREDICATE_SQL),
    "address_city": (patterns.bgp_blank_node_join, patterns.ADDRESS_CITY_SQL),
    "age_21": (patterns.bgp_typed_literal, patterns.AGE_21_WITH_DEPARTMENT_SQL),
    "taught_by_head": (patterns.bgp_taught_by_head, patterns.TAUGHT_BY_HEAD_SQL),
    "acquainted_classmates": (patterns.bgp_acquainted_classmates, patterns.ACQUAINTED_CLASSMATES_SQL),
    "taught_by_alumni": (patterns.bgp_taught_by_alumni, patterns.TAUGHT_BY_ALUMNI_SQL),
    "load": (loading.load_ntriples, loading.TRIPLES_SQL),
    "statements": (loading.read_ntriple_statements, loading.STATEMENTS_SQL),
    "rejected_lines": (loading.rejected_ntriple_lines, loading.REJECTED_LINES_SQL),
    "triple_count": (loading.triple_count, loading.TRIPLE_COUNT_SQL),
    "node_set": (loading.node_set, loading.NODE_SET_SQL),
    "node_dictionary": (loading.node_dictionary, loading.NODE_DICTIONARY_SQL),
    "encode_edges": (loading.encode_edges, loading.ENCODE_EDGES_SQL),
    "decode_triplets": (loading.decode_triplets, loading.DECODE_TRIPLETS_SQL),
    "predicate_join_selectivity": (loading.predicate_join_selectivity, loading.PREDICATE_JOINS_SQL),
    "predicate_profile": (loading.predicate_profile, loading.PREDICATE_PROFILE_SQL),
    "predicate_sets": (loading.subject_predicate_sets, loading.PREDICATE_SETS_SQL),
    "terminal_vertices": (loading.terminal_vertices, loading.TERMINAL_VERTICES_SQL),
    "vertex_degrees": (loading.vertex_degrees, loading.VERTEX_DEGREES_SQL),
    "class_instances": (loading.class_instance_counts, loading.CLASS_INSTANCE_COUNTS_SQL),
    "by_predicate": (loading.write_triples_by_predicate, loading.TRIPLES_SQL),
    "repeated_statements": (loading.repeated_statement_report, loading.REPEATED_STATEMENTS_SQL),
    "file_line_counts": (loading.file_line_count_check, loading.FILE_LINE_COUNT_SQL),
    "answer_file": (matching.stored_graph_answer_file, matching.ANSWER_FILE_SQL),
    "candidates": (matching.candidate_matches, matching.CANDIDATES_SQL),
    "pruned_edges": (matching.pruned_graph_edges, matching.PRUNED_EDGES_SQL),
    "pruned_sources": (matching.pruned_graph_sources, matching.PRUNED_SOURCES_SQL),
    "matches_by_vertex": (matching.matches_by_vertex, matching.MATCHES_BY_VERTEX_SQL),
    "inbox": (matching.neighbour_messages, matching.INBOX_SQL),
    "inbox_with_own": (matching.inbox_with_own_state, matching.INBOX_WITH_OWN_SQL),
    "pattern_terminals": (matching.pattern_terminal_vertices, matching.PATTERN_TERMINALS_SQL),
    "induced": (matching.induced_frontier_edges, matching.INDUCED_EDGES_SQL),
    "merged": (matching.merged_vertex_states, matching.MERGED_SQL),
    "seed": (matching.seed_match_tables, matching.SEED_SQL),
    "colocated": (matching.colocated_extensions, matching.COLOCATED_SQL),
    "active": (matching.active_vertices, matching.ACTIVE_VERTICES_SQL),
    "colocated_answers": (matching.colocated_answers, matching.COLOCATED_ANSWERS_SQL),
    "message_passing": (matching.message_passing_bgp, matching.MESSAGE_PASSING_SQL),
    "partial": (matching.partial_matches, matching.PARTIAL_MATCHES_SQL),
    "best": (matching.best_matches, matching.BEST_MATCHES_SQL),
    "long_form": (matching.answers_long_form, matching.ANSWERS_LONG_SQL),
    "blocks": (matching.answer_blocks, matching.ANSWER_BLOCKS_SQL),
    "tsv": (matching.write_answers_tsv, matching.ANSWERS_TSV_SQL),
    "apply_changes": (changes.apply_triple_changes, changes.APPLY_CHANGES_SQL),
    "as_of": (changes.triples_as_of, changes.TRIPLES_AS_OF_SQL),
    "delta": (changes.triple_change_delta, changes.CHANGE_DELTA_SQL),
    "rejected_changes": (changes.rejected_changes, changes.REJECTED_CHANGES_SQL),
}


@pytest.fixture(scope="module")
def con(small_dir):
    return duck(small_dir)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_equals_sql(spark, con, small_dir, name):
    job, sql = JOBS[name]
    assert bag(job(spark, small_dir)) == duck_bag(con, sql)


@pytest.mark.parametrize("name", ["load", "rejected_lines", "apply_changes", "delta", "file_line_counts"])
def test_job_equals_sql_on_odd_rows(spark, odd_dir, name):
    job, sql = JOBS[name]
    assert bag(job(spark, odd_dir)) == duck_bag(duck(odd_dir), sql)
