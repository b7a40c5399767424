"""Toxic texts: a learned lexicon, misspellings found by an automaton, and the context of each hit.

The lexicon is learned from labelled texts. A Levenshtein automaton runs in step with the
lexicon's trie, so one walk over a word finds every term within its edit distance. A hit inside a
quotation, or right after a word of reporting, weighs less than one that addresses the reader.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftgraph.llm.sampling import labelled_sample
from weftgraph.session import cut_lineage

WORD = re.compile(r"[^\W\d_]+")
#: Words with single digits or signs between them, as in misspellings that put one in a letter's place.
TOKEN = re.compile(r"[^\W\d_]+(?:\S[^\W\d_]+)*")
#: Longer tokens are not kept in memory; they are rarely met again.
KEPT_TOKEN = 40
REPEATED = re.compile(r"(.)\1+")
#: (start, end, term, distance); the distance is 0 for the term, MISSPELT or ANOTHER.
Hit = tuple[int, int, str, int]
#: Terms from this length on also match words that are one edit away.
FUZZY_LENGTH = 5
#: One edit away, by a sign, digit or repeated letter; or by other letters, which may make another word.
MISSPELT, ANOTHER = 1, 2
#: How likely a near miss that no labelled text has is meant as its term.
UNSEEN = {MISSPELT: 0.9, ANOTHER: 0.25}
#: Characters on each side of a hit that are searched for signs of quotation.
CONTEXT = 60
OPENING, CLOSING = "\"'“„«‘", "\"'”“»’"
#: Words that speak about the one right after them.
REPORTING = re.compile(r"\b(said|says|wrote|writes|called|calls|quote|quoted|quoting|word|term|insult|slur):?\s+$", re.I)
#: What is left of a hit's weight if it is quoted.
QUOTED = 0.3


class LexiconAutomaton:
    """The product of a lexicon's trie and the automaton of words within one edit.

    A state is a set of (trie node, edits so far). States and steps are made when a word first
    needs them and kept, so a known prefix costs one lookup for each letter.
    """

    #: Steps kept before the automaton starts anew; bounds its memory.
    KEPT = 500_000

    def __init__(self, terms: Iterable[str]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[str | None] = [None]
        for term in terms:
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.ends.append(None)
                node = self.children[node][letter]
            self.ends[node] = term
        self.start = self._closed({0: 0})
        self.steps: dict[tuple[frozenset, str], frozenset] = {}
        self.hits: dict[frozenset, tuple[str, int] | None] = {}

    def _closed(self, state: dict[int, int]) -> frozenset:
        """With the states that a letter missing from the word leads to."""
        for node in [n for n, edits in state.items() if edits == 0]:
            for child in self.children[node].values():
                state[child] = min(1, state.get(child, 1))
        return frozenset(state.items())

    def _step(self, state: frozenset, letter: str) -> frozenset:
        new: dict[int, int] = {}
        for node, edits in state:
            if letter in self.children[node]:
                child = self.children[node][letter]
                new[child] = min(edits, new.get(child, 1))
            if edits == 0:  # another letter in place of the term's, or one too many
                for child in (*self.children[node].values(), node):
                    new.setdefault(child, 1)
        return self._closed(new)

    def find(self, word: str) -> tuple[str, int] | None:
        """The nearest term and its distance, 0 or 1; of several at distance 1 the first by letters."""
        if len(self.steps) > self.KEPT:
            self.steps, self.hits = {}, {}
        state = self.start
        for letter in word:
            key = (state, letter)
            following = self.steps.get(key)
            if following is None:
                following = self.steps[key] = self._step(state, letter)
            if not following:
                return None
            state = following
        if state not in self.hits:
            ends = ((edits, self.ends[node]) for node, edits in state if self.ends[node])
            best = min(((e, t) for e, t in ends if e == 0 or len(t) >= FUZZY_LENGTH), default=None)
            self.hits[state] = best and (best[1], best[0])
        return self.hits[state]


def quoted(text: str, start: int, end: int) -> bool:
    """Whether the words around text[start:end] show that it is quoted or spoken about."""
    before, after = text[max(0, start - CONTEXT) : start], text[end : end + CONTEXT]
    for opening, closing in zip(map(re.escape, OPENING), map(re.escape, CLOSING)):
        if re.search(rf"(^|\s){opening}[^{opening}]*$", before) and re.search(rf"{closing}(\W|$)", after):
            return True
    return bool(REPORTING.search(before))


def kind_of_miss(word: str, term: str) -> int:
    """Whether a word one edit away from a term is a misspelling, or may well be another word."""
    alike = not word.isalpha() or REPEATED.sub(r"\1", word) == REPEATED.sub(r"\1", term)
    return MISSPELT if alike else ANOTHER


@dataclass
class ToxicityModel:
    """``weights``: for each (term, distance) how likely a text with such a hit is toxic."""

    weights: dict[tuple[str, int], float]
    base: float = 0.01
    _automaton: LexiconAutomaton | None = field(default=None, repr=False)

    def _inside(self, token: str) -> list[Hit]:
        """Hits in a token: its words, and neighbouring words together with the sign between them."""
        words = [m.span() for m in WORD.finditer(token)]
        joined = [(a, d) for (a, _), (_, d) in pairwise(words)]
        found = ((a, b, self._automaton.find(token[a:b])) for a, b in words + joined)
        return [(a, b, hit[0], hit[1] and kind_of_miss(token[a:b], hit[0])) for a, b, hit in found if hit]

    def hits(self, text: str, seen: dict[str, list[Hit]]) -> list[Hit]:
        """Every hit in a text; ``seen`` keeps what is known of tokens."""
        if self._automaton is None:
            self._automaton = LexiconAutomaton(sorted({term for term, _ in self.weights}))
        lower = text.lower()
        tokens, long = set(TOKEN.findall(lower)), {}
        for token in tokens.difference(seen):
            (seen if len(token) <= KEPT_TOKEN else long)[token] = self._inside(token)
        if not any(map(seen.get, tokens)) and not any(long.values()):
            return []
        at = ((m.start(), seen.get(m[0]) or long.get(m[0], ())) for m in TOKEN.finditer(lower))
        return [(start + a, start + b, term, distance) for start, found in at for a, b, term, distance in found]

    def score_text(self, text: str, seen: dict[str, list[Hit]]) -> float:
        """1 minus the chance that none of the hits is meant; only a hit's strongest use counts."""
        best: dict[tuple[str, int], float] = {}
        for start, end, term, distance in self.hits(text, seen):
            weight = self.weights.get((term, distance), 0.0)
            if weight > best.get((term, distance), 0.0):
                weight *= QUOTED if quoted(text, start, end) else 1.0
                best[term, distance] = max(weight, best.get((term, distance), 0.0))
        return 1 - (1 - self.base) * math.prod(1 - w for w in best.values())

    def score(self, docs: DataFrame, only_below: float | None = None) -> DataFrame:
        """(doc_id, score) of every row of ``docs`` (doc_id, text), higher if a text is likelier toxic.

        With ``only_below``, the rows of ``docs`` whose score is lower, with all their columns.
        Null and empty texts get the score of a text without hits.
        """

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen: dict[str, list[Hit]] = {}
            for batch in batches:
                scores = []
                for text in batch.column("text"):
                    if len(seen) > 1_000_000:
                        seen.clear()
                    scores.append(self.score_text(text.as_py() or "", seen))
                scores = pa.array(scores, pa.float64())
                if only_below is None:
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])
                else:
                    yield batch.filter(pa.compute.less(scores, only_below))

        if only_below is None:
            return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
        return docs.mapInArrow(run, docs.schema)


def learn_lexicon(texts: list[set[str]], support: int = 2) -> list[str]:
    """A small set of words that explains the toxic ``texts``, each given by its suspicious words.

    Words are chosen one after the other: the one in most texts that are not explained yet, until
    none is in ``support`` of them. Words that merely share texts with a term, as in copies of one
    text, so never get in.
    """
    often = Counter(w for words in texts for w in words)
    lexicon = []
    while left := Counter(w for words in texts for w in words):
        term, n = min(left.items(), key=lambda x: (-x[1], -often[x[0]], x[0]))
        if n < support:
            break
        lexicon.append(term)
        texts = [words for words in texts if term not in words]
    return lexicon


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, rows: int = 10_000, purity: float = 0.9, support: int = 2
) -> ToxicityModel:
    """Learn the lexicon and its weights from about ``rows`` labelled documents at most.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (1: toxic). A word is suspicious if
    it is in ``support`` toxic texts and a part of ``purity`` of its texts is toxic. Only
    suspicious words and counts reach the driver. Without toxic examples the lexicon is empty and
    every text scores low.
    """
    sample = F.broadcast(labelled_sample(labels, "toxic", rows)).withColumnRenamed("doc_id", "id")
    known = docs.select("doc_id", "text").join(sample, F.col("doc_id") == F.col("id")).where("text is not null")
    known = known.select("id", "text", (F.col("label") == 1).cast("int").alias("bad")).dropDuplicates(["text", "bad"])
    known = cut_lineage(known, "labelled")
    words = known.select("id", "bad", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word"))
    counts = words.where("word != ''").groupBy("word").agg(F.sum("bad").alias("n_bad"), F.count("*").alias("n"))
    suspicious = counts.where((F.col("n_bad") >= support) & (F.col("n_bad") >= purity * F.col("n")))
    suspicious = cut_lineage(suspicious, "suspicious")
    texts = words.where("bad = 1").join(suspicious, "word").groupBy("id").agg(F.collect_set("word").alias("words"))
    lexicon = learn_lexicon([set(r["words"]) for r in texts.select("words").collect()], support)
    model = ToxicityModel({(term, 0): 0.0 for term in lexicon})

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, list[Hit]] = {}
        for batch in batches:
            found = []
            for text, bad in zip(batch.column(0), batch.column(1).to_pylist()):
                hits = {hit[2:] for hit in model.hits(text.as_py(), seen)}
                exact = {hit for hit in hits if hit[1] == 0}  # beside one, near misses prove nothing
                found += [(*hit, bad) for hit in exact or hits]
            kinds = (pa.string(), pa.int32(), pa.int32())
            columns = [pa.array([x[k] for x in found], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["term", "distance", "bad"])

    hits = known.select("text", "bad").mapInArrow(run, "term string, distance int, bad int")
    rows_ = hits.groupBy("term", "distance").agg(F.sum("bad"), F.count("*")).collect()
    seen = {(term, distance): (bad, n) for term, distance, bad, n in rows_}
    for term in lexicon:
        bad, n = seen.get((term, 0), (0, 0))
        model.weights[term, 0] = (bad + 0.5) / (n + 1)
        for miss, likely in UNSEEN.items() if len(term) >= FUZZY_LENGTH else ():
            bad, n = seen.get((term, miss), (0, 0))
            model.weights[term, miss] = (bad + likely) / (n + 1)
    return ToxicityModel(model.weights)
