"""Stored SPARQL queries (one row per text line) to a pattern table, as one Spark job.

A query log holds many queries as ``(query_id, line_no, line)``. Each query's lines, with CR
and outer spaces/tabs removed and blank or ``#`` lines skipped, are read in ``line_no``
order. ``PREFIX name: <iri>`` (keyword in any case) declares a prefix. The body is the lines
after the first line holding ``{`` up to the next line equal to ``}``; each body line must be
three whitespace-separated terms plus an optional final ``.``. A prefixed name
``name:local`` (a term not starting with ``<``, ``?``, ``"`` or ``_:``) splits at its first
``:`` and becomes ``<iri local>`` with the query's own declaration, else the shared prefix
table. A query is *supported* when every body line is such a pattern, no predicate is a
variable, every prefix resolves and it has at least one pattern.

Per-query steps (body bounds, pattern positions) are windows over the lines of one query,
so the log is shuffled once by ``query_id``; prefix resolution is two equi-joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

UNSUPPORTED_LINE = "unsupported_line"
VARIABLE_PREDICATE = "variable_predicate"
UNKNOWN_PREFIX = "unknown_prefix"
NO_PATTERNS = "no_patterns"

PREFIX_DECLARATION = r"(?i)^prefix[ \t]+([^ \t:<>]*):[ \t]*<([^<>]*)>$"


def clean_lines(query_lines: DataFrame) -> DataFrame:
    """``(query_id, line_no, text)`` of meaningful lines: copies dropped, trimmed, no blanks/comments."""
    text = F.regexp_replace(F.col("line"), r"^[ \t\r]+|[ \t\r]+$", "")
    return (
        query_lines.dropDuplicates(["query_id", "line_no"])
        .select("query_id", "line_no", text.alias("text"))
        .filter((F.col("text") != "") & ~F.col("text").startswith("#"))
    )


def prefix_declarations(lines: DataFrame) -> DataFrame:
    """``(query_id, prefix, iri)`` declared inside each query (first declaration wins)."""
    decl = lines.select(
        "query_id",
        "line_no",
        F.regexp_extract("text", PREFIX_DECLARATION, 1).alias("prefix"),
        F.regexp_extract("text", PREFIX_DECLARATION, 2).alias("iri"),
        F.col("text").rlike(PREFIX_DECLARATION).alias("_is_decl"),
    ).filter("_is_decl")
    return decl.groupBy("query_id", "prefix").agg(F.min_by("iri", "line_no").alias("iri"))


def body_lines(lines: DataFrame) -> DataFrame:
    """Body lines ``(query_id, pattern_id, text, tokens, is_pattern)`` of every query."""
    per_query = Window.partitionBy("query_id")
    opened = lines.withColumn(
        "_open", F.min(F.when(F.instr("text", "{") > 0, F.col("line_no"))).over(per_query)
    )
    closed = opened.withColumn(
        "_close",
        F.min(F.when((F.col("text") == "}") & (F.col("line_no") > F.col("_open")), F.col("line_no"))).over(
            per_query
        ),
    )
    body = closed.filter(
        (F.col("line_no") > F.col("_open")) & (F.col("_close").isNull() | (F.col("line_no") < F.col("_close")))
    )
    pos = F.row_number().over(Window.partitionBy("query_id").orderBy("line_no")) - 1
    tokens = F.split(F.col("text"), r"[ \t]+")
    n = F.size(tokens)
    three_terms = (
        (F.get(tokens, 0) != ".") & (F.get(tokens, 1) != ".") & (F.get(tokens, 2) != ".")
    )
    is_pattern = ((n == 3) | ((n == 4) & (F.get(tokens, 3) == "."))) & three_terms
    return body.select(
        "query_id",
        pos.cast("int").alias("pattern_id"),
        "text",
        tokens.alias("tokens"),
        F.coalesce(is_pattern, F.lit(False)).alias("is_pattern"),
    )


def _is_prefixed(term: Column) -> Column:
    starts = term.startswith("<") | term.startswith("?") | term.startswith('"') | term.startswith("_:")
    return ~starts & (F.instr(term, ":") > 0)


def expanded_terms(body: DataFrame, declarations: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Terms of pattern lines in long form ``(query_id, pattern_id, pos, term, prefixed, expanded)``.

    ``expanded`` is the term itself for non-prefixed terms, the full IRI for a resolved
    prefixed name, and null for a prefixed name whose prefix is declared nowhere.
    """
    terms = body.filter("is_pattern").select(
        "query_id",
        "pattern_id",
        F.posexplode(F.slice("tokens", 1, 3)).alias("pos", "term"),
    )
    terms = terms.withColumn("prefixed", _is_prefixed(F.col("term")))
    terms = terms.withColumns(
        {
            "_name": F.when(F.col("prefixed"), F.substring_index("term", ":", 1)),
            "_local": F.when(F.col("prefixed"), F.expr("substr(term, instr(term, ':') + 1)")),
        }
    )
    own = declarations.select("query_id", F.col("prefix").alias("_name"), F.col("iri").alias("_own_iri"))
    shared = prefixes.select(F.col("prefix").alias("_name"), F.col("iri").alias("_shared_iri"))
    joined = terms.join(own, ["query_id", "_name"], "left").join(shared, "_name", "left")
    iri = F.coalesce("_own_iri", "_shared_iri")
    expanded = F.when(
        F.col("prefixed"), F.when(iri.isNotNull(), F.concat(F.lit("<"), iri, F.col("_local"), F.lit(">")))
    ).otherwise(F.col("term"))
    return joined.select("query_id", "pattern_id", "pos", "term", "prefixed", expanded.alias("expanded"))


@dataclass
class ParsedLog:
    """Everything the parser derives from one query log."""

    patterns: DataFrame  # (query_id, pattern_id, s, p, o) of supported queries
    rejected: DataFrame  # (query_id, reason) of unsupported queries
    expansions: DataFrame  # (query_id, term, expanded) of prefixed names in pattern lines


def parse_query_log(query_lines: DataFrame, prefixes: DataFrame) -> ParsedLog:
    """Validate every query of the log and build its pattern table (see module docs)."""
    lines = clean_lines(query_lines)
    body = body_lines(lines)
    terms = expanded_terms(body, prefix_declarations(lines), prefixes)

    by_pattern = terms.groupBy("query_id", "pattern_id").agg(
        F.max(F.when(F.col("pos") == 0, F.col("expanded"))).alias("s"),
        F.max(F.when(F.col("pos") == 1, F.col("expanded"))).alias("p"),
        F.max(F.when(F.col("pos") == 2, F.col("expanded"))).alias("o"),
        F.max(F.col("prefixed") & F.col("expanded").isNull()).alias("_unknown"),
        F.max((F.col("pos") == 1) & F.col("term").startswith("?")).alias("_varpred"),
    )
    line_flags = body.groupBy("query_id").agg(
        F.max(~F.col("is_pattern")).alias("_unsupported"), F.count("*").alias("_n")
    )
    pattern_flags = by_pattern.groupBy("query_id").agg(
        F.max("_varpred").alias("_varpred"), F.max("_unknown").alias("_unknown")
    )
    all_queries = query_lines.select("query_id").distinct()
    flags = all_queries.join(line_flags, "query_id", "left").join(pattern_flags, "query_id", "left")
    reason = (
        F.when(F.coalesce("_unsupported", F.lit(False)), F.lit(UNSUPPORTED_LINE))
        .when(F.coalesce("_varpred", F.lit(False)), F.lit(VARIABLE_PREDICATE))
        .when(F.coalesce("_unknown", F.lit(False)), F.lit(UNKNOWN_PREFIX))
        .when(F.coalesce("_n", F.lit(0)) == 0, F.lit(NO_PATTERNS))
    )
    verdict = flags.select("query_id", reason.alias("reason"))
    rejected = verdict.filter(F.col("reason").isNotNull())
    supported = verdict.filter(F.col("reason").isNull()).select("query_id")
    patterns = by_pattern.join(supported, "query_id", "left_semi").select(
        "query_id", "pattern_id", "s", "p", "o"
    )
    expansions = terms.filter("prefixed").select("query_id", "term", "expanded").distinct()
    return ParsedLog(patterns=patterns, rejected=rejected, expansions=expansions)


def term_kinds(patterns: DataFrame) -> DataFrame:
    """Per pattern: whether s and o are variables and how many of the three terms are constants."""
    s_var = F.col("s").startswith("?")
    p_var = F.col("p").startswith("?")
    o_var = F.col("o").startswith("?")
    n_const = (
        F.when(s_var, 0).otherwise(1) + F.when(p_var, 0).otherwise(1) + F.when(o_var, 0).otherwise(1)
    )
    return patterns.select(
        "query_id",
        "pattern_id",
        s_var.alias("s_is_var"),
        o_var.alias("o_is_var"),
        n_const.cast("int").alias("n_constants"),
    )


def query_variables(patterns: DataFrame) -> DataFrame:
    """``(query_id, position, name)``: each query's variables in order of first appearance."""
    slots = patterns.select(
        "query_id",
        F.explode(
            F.array(
                F.struct((F.col("pattern_id") * 2).alias("_at"), F.col("s").alias("_term")),
                F.struct((F.col("pattern_id") * 2 + 1).alias("_at"), F.col("o").alias("_term")),
            )
        ).alias("_slot"),
    ).select("query_id", "_slot._at", "_slot._term")
    first = (
        slots.filter(F.col("_term").startswith("?"))
        .groupBy("query_id", "_term")
        .agg(F.min("_at").alias("_first"))
    )
    position = F.row_number().over(Window.partitionBy("query_id").orderBy("_first")) - 1
    return first.select(
        "query_id", position.cast("int").alias("position"), F.expr("substr(_term, 2)").alias("name")
    )
