"""Stock graph-pattern jobs over the university graph, one per query shape.

Each job parses only the lines of its own predicates (a substring test before the regex),
de-duplicates them into triples and evaluates its BGP with :func:`weftgraph.bgp`.
The pattern lists are module constants so the reference SQL below is built from the same text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weftgraph.operators.cycle_join import cyclic_bgp
from weftgraph.operators.semi_join import reduced_bgp
from weftgraph.plans.inputs import RDF_TYPE, answer, stored_graph, un
from weftgraph.plans.sql import bgp_sql

STUDENT0 = "<http://data.example/p0/u0/d0/student0>"

# Who knows whom: one pattern, two variables.
KNOWS = [("?x", un("knows"), "?y")]
# All instances of a class: a constant, highly shared object.
GRADUATE_STUDENTS = [("?x", RDF_TYPE, un("GraduateStudent"))]
# Courses one given student takes: a constant subject.
COURSES_OF_STUDENT0 = [(STUDENT0, un("takesCourse"), "?c")]
# Existence of one fully constant triple.
STUDENT0_IS_STUDENT = [(STUDENT0, RDF_TYPE, un("Student"))]
# A literal constant containing spaces.
NAMED_UNIVERSITY = [("?u", un("name"), '"University of Norvale 0"')]
# Star: graduate students with department and age.
GRADUATE_STAR = [
    ("?x", RDF_TYPE, un("GraduateStudent")),
    ("?x", un("memberOf"), "?d"),
    ("?x", un("age"), "?a"),
]
# Two-hop path: student, advisor, advisor's department.
ADVISOR_PATH2 = [("?x", un("advisor"), "?p"), ("?p", un("worksFor"), "?d")]
# Three-hop path up to the university.
ADVISOR_PATH3 = ADVISOR_PATH2 + [("?d", un("subOrganizationOf"), "?u")]
# Object-object join: students and teachers of a course they take.
STUDENT_TEACHER = [("?x", un("takesCourse"), "?c"), ("?t", un("teacherOf"), "?c")]
# Friend of a friend: one predicate twice.
FRIEND_OF_FRIEND = [("?x", un("knows"), "?y"), ("?y", un("knows"), "?z")]
# Closed triangles of knows.
KNOWS_TRIANGLE = FRIEND_OF_FRIEND + [("?x", un("knows"), "?z")]
# Staff working in a department of the university that granted their degree.
DEGREE_CYCLE = [
    ("?p", un("worksFor"), "?d"),
    ("?d", un("subOrganizationOf"), "?u"),
    ("?p", un("degreeFrom"), "?u"),
]
# Graduate students taking a course taught by their own advisor, with the university.
ADVISOR_SNOWFLAKE = [
    ("?x", RDF_TYPE, un("GraduateStudent")),
    ("?x", un("advisor"), "?p"),
    ("?p", un("teacherOf"), "?c"),
    ("?x", un("takesCourse"), "?c"),
    ("?p", un("worksFor"), "?d"),
    ("?d", un("subOrganizationOf"), "?u"),
]
# Acquaintances who take a course together: popular courses are hot vertices of the cycle.
ACQUAINTED_CLASSMATES = KNOWS + [("?x", un("takesCourse"), "?c"), ("?y", un("takesCourse"), "?c")]
# Students taught by someone with a degree of the student's own university: a cycle of five.
TAUGHT_BY_ALUMNI = [
    ("?x", un("memberOf"), "?d"),
    ("?d", un("subOrganizationOf"), "?u"),
    ("?p", un("degreeFrom"), "?u"),
    ("?p", un("teacherOf"), "?c"),
    ("?x", un("takesCourse"), "?c"),
]
# Acquaintances who take a course of a department head: the selective pattern is at the far end.
TAUGHT_BY_HEAD = FRIEND_OF_FRIEND[:1] + [
    ("?y", un("takesCourse"), "?c"),
    ("?t", un("teacherOf"), "?c"),
    ("?t", un("headOf"), "?d"),
]
# Resources that know themselves: a repeated variable.
KNOWS_SELF = [("?x", un("knows"), "?x")]
# Two unrelated patterns: universities times department heads.
UNIVERSITIES_AND_HEADS = [("?u", RDF_TYPE, un("University")), ("?h", un("headOf"), "?d")]
# A predicate that is not used anywhere.
UNUSED_PREDICATE = [("?x", un("nosuch"), "?y")]
# Join through blank nodes: staff and the city of their address.
ADDRESS_CITY = [("?p", un("address"), "?a"), ("?a", un("city"), "?c")]
# A datatyped literal constant.
AGE_21_WITH_DEPARTMENT = [
    ("?x", un("age"), '"21"^^<http://vocab.example/xsd#integer>'),
    ("?x", un("memberOf"), "?d"),
]


def bgp_single_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who knows whom."""
    return answer(spark, data_dir, KNOWS)


def bgp_constant_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """All graduate students (instances of one class)."""
    return answer(spark, data_dir, GRADUATE_STUDENTS)


def bgp_constant_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Courses taken by one given student."""
    return answer(spark, data_dir, COURSES_OF_STUDENT0)


def bgp_ground_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row ``matched = 1`` when the fully constant triple exists."""
    return answer(spark, data_dir, STUDENT0_IS_STUDENT)


def bgp_literal_with_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resources named by a literal containing spaces."""
    return answer(spark, data_dir, NAMED_UNIVERSITY)


def bgp_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graduate students with their department and age."""
    return answer(spark, data_dir, GRADUATE_STAR)


def bgp_path2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students, their advisors and the advisors' departments."""
    return answer(spark, data_dir, ADVISOR_PATH2)


def bgp_path3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student, advisor, department and university."""
    return answer(spark, data_dir, ADVISOR_PATH3)


def bgp_object_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students paired with teachers of a course they take."""
    return answer(spark, data_dir, STUDENT_TEACHER)


def bgp_same_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Friends of friends."""
    return answer(spark, data_dir, FRIEND_OF_FRIEND)


def bgp_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed triangles of the knows relation."""
    return answer(spark, data_dir, KNOWS_TRIANGLE)


def bgp_degree_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff in a department of the university that granted their degree."""
    return answer(spark, data_dir, DEGREE_CYCLE)


def bgp_snowflake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graduate students taught by their own advisor, with the advisor's university."""
    return answer(spark, data_dir, ADVISOR_SNOWFLAKE)


def bgp_self_loop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resources that know themselves."""
    return answer(spark, data_dir, KNOWS_SELF)


def bgp_disconnected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every university with every department head (a product by definition)."""
    return answer(spark, data_dir, UNIVERSITIES_AND_HEADS)


def bgp_no_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """An unused predicate: an empty answer with columns x and y."""
    return answer(spark, data_dir, UNUSED_PREDICATE)


def bgp_blank_node_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff with the city of their (blank node) address."""
    return answer(spark, data_dir, ADDRESS_CITY)


def bgp_typed_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students aged exactly ``"21"^^xsd:integer`` with their department."""
    return answer(spark, data_dir, AGE_21_WITH_DEPARTMENT)


def bgp_taught_by_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who knows someone that takes a course of a department head; triples of no answer are left out before the joins."""
    triples = stored_graph(spark, data_dir, {p for _, p, _ in TAUGHT_BY_HEAD})
    return reduced_bgp(triples, TAUGHT_BY_HEAD)


def bgp_acquainted_classmates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who knows someone that takes the same course, without pairing all students of a course."""
    return cyclic_bgp(stored_graph(spark, data_dir, {p for _, p, _ in ACQUAINTED_CLASSMATES}), ACQUAINTED_CLASSMATES)


def bgp_taught_by_alumni(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students with the courses they take from graduates of their own university."""
    return cyclic_bgp(stored_graph(spark, data_dir, {p for _, p, _ in TAUGHT_BY_ALUMNI}), TAUGHT_BY_ALUMNI)


# Reference SQL of each job, built from the same pattern lists.
KNOWS_SQL = bgp_sql(KNOWS)
GRADUATE_STUDENTS_SQL = bgp_sql(GRADUATE_STUDENTS)
COURSES_OF_STUDENT0_SQL = bgp_sql(COURSES_OF_STUDENT0)
STUDENT0_IS_STUDENT_SQL = bgp_sql(STUDENT0_IS_STUDENT)
NAMED_UNIVERSITY_SQL = bgp_sql(NAMED_UNIVERSITY)
GRADUATE_STAR_SQL = bgp_sql(GRADUATE_STAR)
ADVISOR_PATH2_SQL = bgp_sql(ADVISOR_PATH2)
ADVISOR_PATH3_SQL = bgp_sql(ADVISOR_PATH3)
STUDENT_TEACHER_SQL = bgp_sql(STUDENT_TEACHER)
FRIEND_OF_FRIEND_SQL = bgp_sql(FRIEND_OF_FRIEND)
KNOWS_TRIANGLE_SQL = bgp_sql(KNOWS_TRIANGLE)
DEGREE_CYCLE_SQL = bgp_sql(DEGREE_CYCLE)
ADVISOR_SNOWFLAKE_SQL = bgp_sql(ADVISOR_SNOWFLAKE)
KNOWS_SELF_SQL = bgp_sql(KNOWS_SELF)
UNIVERSITIES_AND_HEADS_SQL = bgp_sql(UNIVERSITIES_AND_HEADS)
UNUSED_PREDICATE_SQL = bgp_sql(UNUSED_PREDICATE)
ADDRESS_CITY_SQL = bgp_sql(ADDRESS_CITY)
AGE_21_WITH_DEPARTMENT_SQL = bgp_sql(AGE_21_WITH_DEPARTMENT)
TAUGHT_BY_HEAD_SQL = bgp_sql(TAUGHT_BY_HEAD)
ACQUAINTED_CLASSMATES_SQL = bgp_sql(ACQUAINTED_CLASSMATES)
TAUGHT_BY_ALUMNI_SQL = bgp_sql(TAUGHT_BY_ALUMNI)
