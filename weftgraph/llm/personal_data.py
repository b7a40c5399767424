"""Personal data in texts: spans by pattern, and terms that give a protected entity away.

Beside mail and network addresses, card and phone numbers, a text can name a person by other
words. How much a term reveals is estimated from the corpus: the share of an entity's information
content that is known once the term is read. Terms above a threshold are generalised, above a
higher one removed. All steps are DataFrame expressions and joins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftgraph.session import cut_lineage

#: Shares of an entity's information from which a term is generalised or removed.
GENERALISE, REMOVE = 0.9, 0.97
#: Different surroundings in which a term must stand beside an entity before it counts.
SURROUNDINGS = 3
#: Words on each side of an entity that count as beside it.
BESIDE = 4
#: Words on each side of a place that make up its surroundings; places with equal ones are copies.
#: Wider than a signature, so that one below different letters is no copy.
AROUND = 16
#: One in so many texts is searched first for terms that are too frequent to reveal anything.
SAMPLED = 64
MARK, JOINT, DOT, OTHER = "\x01", "\x03", "\x04", "\x05"

LOCAL = rf"A-Za-z0-9._%+{DOT}-"
#: Every pattern runs in linear time and without recursion. Separators inside numbers and dots
#: inside domains are first turned into JOINT and DOT, of one character too, so that places stay.
PATTERNS = {
    "email": rf"(?:(?<![{LOCAL}])|\G)[{LOCAL}]++@[A-Za-z0-9-]++{DOT}[A-Za-z0-9{DOT}-]++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": rf"[0-9][0-9{JOINT}]{{15,}}",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
PREPARED = {"email": (r"(?<=[A-Za-z0-9-])\.(?=[A-Za-z0-9-])", DOT), "card": (r"(?<=[0-9])[ -](?=[0-9])", JOINT)}
WORDS = r"[^\p{L}]+"


def _running_sums(numbers: Column, width: int = 256) -> Column:
    """Sum of all numbers before each place; in two levels, so that long arrays stay cheap."""

    def sums(values: Column) -> Column:
        start = F.array(F.lit(0))
        return F.aggregate(values, start, lambda a, x: F.concat(a, F.array(F.element_at(a, -1) + x)))

    starts = F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(width))
    blocks = F.transform(starts, lambda i: sums(F.slice(numbers, i, width)))
    before = sums(F.transform(blocks, lambda b: F.element_at(b, -1)))
    return F.flatten(
        F.transform(blocks, lambda b, i: F.transform(F.slice(b, 1, F.size(b) - 1), lambda x: x + F.get(before, i)))
    )


def _found(text: Column, pattern: Column | str, kind: str) -> Column:
    """Places of a pattern's matches: array of (kind, start, end, value)."""
    marked = F.regexp_replace(text, F.lit(pattern) if isinstance(pattern, str) else pattern, F.lit(f"{MARK}$0{MARK}"))
    # a one-element array gives the parts and their sums a name, so that each is computed once
    parts = F.transform(
        F.array(F.split(marked, MARK)),
        lambda p: F.struct(p.alias("p"), _running_sums(F.transform(p, F.length)).alias("at")),
    )

    def spans(x: Column) -> Column:
        def span(i: Column) -> Column:
            value, start = F.get(x["p"], i), F.get(x["at"], i)
            return F.struct(
                F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(value)).alias("end"),
                value.alias("value"),
            )

        odd = F.filter(F.sequence(F.lit(0), F.size(x["p"]) - 1), lambda i: i % 2 == 1)
        return F.transform(odd, span)

    return F.flatten(F.transform(parts, spans))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a number of digits passes the Luhn check."""
    places = F.sequence(F.lit(1), F.length(digits))
    places = F.transform(places, lambda i: F.substr(F.reverse(digits), i, F.lit(1)).cast("int"))
    doubled = F.transform(places, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + d) % 10 == 0


UP_TO_255 = "^0*(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])$"
VALID = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: F.forall(F.split(v, r"\."), lambda p: F.regexp_like(p, F.lit(UP_TO_255))),
    "card": lambda v: F.length(_digits(v)).between(16, 19) & _luhn(_digits(v)),
    "phone": lambda v: F.length(_digits(v)).between(8, 15),
}
#: A text without this character class has no span of the kind.
NEEDS = {"email": "@", "phone": "+"}


def pattern_spans(text: Column) -> Column:
    """Spans of mail and IP addresses, card and phone numbers, by kind and start, in code points.

    Per kind the leftmost matches that do not overlap; of these, those that hold: IP parts at most
    255, 16 to 19 card digits with a right check digit, 8 to 15 phone digits. Null counts as empty.
    """
    clean = F.translate(F.coalesce(text, F.lit("")), MARK + "\x02" + JOINT + DOT, OTHER * 4)
    kinds = []
    for kind, pattern in PATTERNS.items():
        ready = F.regexp_replace(clean, *PREPARED[kind]) if kind in PREPARED else clean
        spans = F.filter(_found(ready, pattern, kind), lambda s: VALID[kind](s["value"]))
        if kind in NEEDS:
            spans = F.when(F.contains(clean, F.lit(NEEDS[kind])), spans)
        kinds.append(F.coalesce(spans, F.array().cast(SPANS)))
    return F.concat(*kinds)


SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"


def _around(words: Column, i: Column) -> Column:
    """Hash of the words around place ``i`` (from 0); copies of a passage have equal ones."""
    first = F.greatest(i - AROUND, F.lit(0))
    return F.xxhash64(F.slice(words, first + 1, i + AROUND + 1 - first), i - first)


def _term_places(text: Column) -> Column:
    """Every word of a text with its surroundings: array of (term, around)."""
    words = F.array(F.array_remove(F.split(F.lower(text), WORDS), ""))
    return F.flatten(
        F.transform(words, lambda w: F.transform(w, lambda t, i: F.struct(t.alias("term"), _around(w, i).alias("around"))))
    )


def _entity_places(text: Column, spans: Column) -> Column:
    """Every entity of a text: array of (entity, around, beside), beside: (term, around) of the words next to it."""

    def bounds(s: Column) -> Column:
        # the entity's hash in letters only, so that it stays one word
        name = F.translate(F.hex(F.xxhash64(s["kind"], F.lower(s["value"]))), "0123456789", "GHIJKLMNOP")
        return F.concat(F.lit(f" {MARK}"), name, F.lit(" "), s["value"], F.lit(f" {MARK} "))

    marked = _replaced(text, spans, bounds)
    tokens = F.array_remove(F.split(F.lower(marked), rf"[^\p{{L}}{MARK}]+"), "")
    parts = F.transform(
        F.array(tokens),
        lambda t: F.struct(
            F.filter(t, lambda w: ~F.startswith(w, F.lit(MARK))).alias("words"),
            F.filter(
                F.transform(t, lambda w, i: F.struct(w.alias("name"), i.alias("at"))),
                lambda m: F.startswith(m["name"], F.lit(MARK)),
            ).alias("marks"),
        ),
    )

    def places(x: Column) -> Column:
        def place(m: Column, k: Column) -> Column:
            # the marks before a place are no words of the text
            first, after = m["at"] - k, F.get(x["marks"], k + 1)["at"] - k - 1
            near = F.concat(*(F.array(first - n, after + n - 1) for n in range(1, BESIDE + 1)))
            near = F.filter(near, lambda j: (j >= 0) & (j < F.size(x["words"])))
            near = F.transform(
                near, lambda j: F.struct(F.get(x["words"], j).alias("term"), _around(x["words"], j).alias("around"))
            )
            near = F.filter(near, lambda w: F.length(w["term"]) > 2)
            return F.struct(m["name"].alias("entity"), _around(x["words"], first).alias("around"), near.alias("beside"))

        return F.filter(F.transform(x["marks"], place), lambda p: p["entity"] != MARK)

    return F.flatten(F.transform(parts, places))


def revealing_terms(found: DataFrame) -> DataFrame:
    """(term, share) of the terms that reveal an entity, from ``found`` (text, spans).

    With P(e) an entity's part of all surroundings and P(e | t) its part of all places of term t,
    the term reveals 1 - log P(e | t) / log P(e) of the entity's information: nothing if the term
    stands anywhere, all if it stands only beside the entity. Places with equal surroundings count
    once, those of entities and those of terms, so copies of a text or passage change nothing.
    """
    beside = found.where(F.size("spans") > 0).withColumn("text", F.translate("text", MARK, OTHER))
    beside = beside.select(F.inline(_entity_places(F.col("text"), F.col("spans"))))
    beside = cut_lineage(beside.distinct(), "surroundings")
    places = beside.select("entity", "around").distinct()
    entities = places.groupBy("entity").agg(F.count("*").alias("n_entity")).where(F.col("n_entity") >= SURROUNDINGS)
    pairs = beside.select("entity", F.col("around").alias("place"), F.explode("beside").alias("t"))
    pairs = pairs.groupBy("entity", "t.term").agg(
        F.count_distinct("t.around").alias("count"), F.count_distinct("place").alias("places")
    )
    pairs = cut_lineage(pairs.where(F.col("places") >= SURROUNDINGS).join(entities, "entity"), "pairs")
    part = F.least(F.col("n_entity") / F.lit(max(2, places.count())), F.lit(0.5))
    # with more places than this a term's share is below GENERALISE
    most = F.max(F.ceil(F.col("count") / F.pow(part, F.lit(1 - GENERALISE)))).alias("most")
    rare = cut_lineage(pairs.groupBy("term").agg(most), "candidates")

    def counted(texts: DataFrame, terms: DataFrame) -> DataFrame:
        each = texts.select(F.inline(_term_places(F.col("text")))).join(terms, "term", "left_semi")
        return each.distinct().groupBy("term").agg(F.count("*").alias("n_term"))

    sample = counted(found.where(F.pmod(F.xxhash64("text"), F.lit(SAMPLED)) == 0), rare)
    frequent = sample.join(rare, "term").where(F.col("n_term") > F.col("most"))
    rare = cut_lineage(rare.join(frequent, "term", "left_anti"), "rare")
    words = counted(found, rare)
    known = F.least(F.col("count") / F.col("n_term"), F.lit(1.0))
    share = 1 - F.log2(known) / F.log2(part)
    terms = pairs.join(words, "term").groupBy("term").agg(F.max(share).alias("share"))
    return cut_lineage(terms.where(F.col("share") >= GENERALISE), "terms")


def personal_spans(docs: DataFrame) -> DataFrame:
    """``row`` (all columns of ``docs``) and ``spans``, all personal data of its text by kind and start.

    ``docs`` has doc_id and text. Kind "term" marks terms to generalise, "name" those to remove.
    Null and empty texts have no spans. Rows that repeat a doc_id are each searched.
    """
    found = docs.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    found = found.withColumn("spans", pattern_spans(F.col("text")))
    terms = revealing_terms(found)
    # a row's terms follow from its text, so rows that share this key, or have no doc_id, can't mix them up
    each = F.explode(F.array_distinct(F.split(F.lower("text"), WORDS))).alias("term")
    words = docs.select(F.xxhash64("doc_id", "text").alias("key"), each)
    kind = F.when(F.col("share") >= REMOVE, "name").otherwise("term")
    named = words.join(terms, "term").groupBy("key").agg(
        *(
            F.array_join(F.sort_array(F.collect_set(F.when(kind == k, F.col("term")))), "|").alias(k)
            for k in ("term", "name")
        )
    )
    found = found.withColumn("key", F.xxhash64("row.doc_id", "row.text")).join(cut_lineage(named, "named"), "key", "left")
    clean = F.translate("text", MARK, OTHER)
    for k in ("term", "name"):
        pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.col(k), F.lit(r")(?!\p{L})"))
        more = F.when(F.length(k) > 0, _found(clean, pattern, k))
        found = found.withColumn("spans", F.concat("spans", F.coalesce(more, F.array().cast(SPANS))))
    return found.select("row", "spans")


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets, and terms of kind "name" removed.

    Spans that overlap become one, named for the first. A null text stays null.
    """
    return _replaced(
        text,
        spans,
        lambda s: F.when(s["kind"] == "name", "").otherwise(F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))),
    )


def _replaced(text: Column, spans: Column, label: Callable[[Column], Column]) -> Column:
    """``text`` with each span replaced by its label; spans that overlap become one, the first."""
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"], s["value"])))
    named = F.transform(
        F.array(ordered), lambda o: F.struct(o.alias("o"), F.transform(o, lambda s: s["end"]).alias("ends"))
    )

    def rebuilt(x: Column) -> Column:
        def piece(s: Column, i: Column) -> Column:
            done = F.coalesce(F.array_max(F.slice(x["ends"], F.lit(1), i)), F.lit(0))
            kept = F.substr(text, done + 1, s["start"] - done)
            return F.when(s["start"] >= done, F.concat(kept, label(s))).otherwise("")

        rest = F.substr(text, F.array_max(x["ends"]) + 1)
        return F.concat(F.array_join(F.transform(x["o"], piece), ""), rest)

    return F.when(F.size(spans) > 0, F.get(F.transform(named, rebuilt), F.lit(0))).otherwise(text)
