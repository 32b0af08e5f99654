"""Toxicity scores from a weighted finite-state grammar over clauses.

Small transducers read a clause's word classes: one for insults, one for
threats, one for whom they are aimed at, one for negation and one for reported
speech.  Composed, they give every clause a weight, so an insult that is aimed
at someone counts more than one that is denied or quoted.  Which words insult is
learned from labelled texts, besides a few well-known ones.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.llm.staging import stage
from cellar.llm.words import shingle_sets, text_groups

# Word classes of the grammar, in English, German, French and Spanish.
INSULTS = """idiot idiots moron morons stupid scum loser losers pathetic worthless disgusting bastard bitch asshole
    dumbass idiota imbécile imbécil connard salaud arschloch dummkopf hurensohn pendejo cabrón""".split()
THREATS = """kill hurt destroy beat shoot stab burn töten umbringen schlagen tuer frapper matar golpear""".split()
TARGETS = """you your yours u he she they them him her dich dir du euch ihr tu toi te vous ti usted ustedes""".split()
NEGATIONS = "not never isn't aren't don't no nicht kein keine nie pas jamais nunca".split()
REPORTS = """said says told called wrote quoted allegedly sagte nannte schrieb dit appelé écrit dijo llamó
    escribió""".split()
CLASSES = {word: name for name, words in (("threat", THREATS), ("target", TARGETS), ("negation", NEGATIONS),
                                          ("report", REPORTS)) for word in words}
PRIOR = 4.0  # weight of the well-known insults
# Characters up to which a text's clauses add up in full.  In longer ones their sum
# counts by its share, and the strongest clause by half of its weight at least.
SHORT_TEXT = 2_000

CLAUSE_END = re.compile(r"[.!?;\n]")
TOKEN = re.compile(r"[^\W_]+(?:'[a-z]+)?")
STEMS = range(4, 9)  # lengths of word beginnings that can be learned as terms


# A transducer maps (state, class) to (next state, factor, bonus): the factor
# multiplies the insult that is read, and the bonus adds weight of its own.
Transducer = Callable[[int, str], tuple[int, float, float]]


def threat(state: int, kind: str) -> tuple[int, float, float]:
    """A threat followed by its target within four words."""
    if kind == "threat":
        return 4, 1, 0
    return (0, 1, 3) if state and kind == "target" else (max(0, state - 1), 1, 0)


def target(state: int, kind: str) -> tuple[int, float, float]:
    """An insult weighs more once somebody has been addressed."""
    return (1 if kind == "target" else state), 1.5 if state else 1, 0


def negation(state: int, kind: str) -> tuple[int, float, float]:
    """An insult up to two words after a negation weighs less."""
    return (2 if kind == "negation" else max(0, state - 1)), 0.4 if state else 1, 0


def report(state: int, kind: str) -> tuple[int, float, float]:
    """What follows a verb of speech is somebody else's."""
    return (1 if kind == "report" else state), 0.5 if state else 1, 0


def compose(*parts: Transducer) -> Callable[[tuple[int, ...], str], tuple[tuple[int, ...], float, float]]:
    """The transducer that runs all parts side by side; its states are built as they are met."""
    @cache
    def step(states: tuple[int, ...], kind: str) -> tuple[tuple[int, ...], float, float]:
        moves = [part(state, kind) for part, state in zip(parts, states)]
        return tuple(m[0] for m in moves), math.prod(m[1] for m in moves), sum(m[2] for m in moves)
    return step


GRAMMAR = compose(threat, target, negation, report)
# What lowers a threat, read where its verb stands.
DOUBT = compose(negation, report)


def clause_weight(words: list[str], weigh: Callable[[str], float]) -> float:
    """Weight of a clause: its insults and threats times their factors."""
    states, doubts, meant, total = (0, 0, 0, 0), (0, 0), 1.0, 0.0
    for word in words:
        weight = weigh(word)
        kind = "insult" if weight else CLASSES.get(word, "other")
        states, factor, bonus = GRAMMAR(states, kind)
        doubts, doubt, _ = DOUBT(doubts, kind)
        if kind == "threat":
            meant = doubt
        total += weight * factor + bonus * meant
    return total


class Scorer:
    """Finds clauses with an insult or a threat and weighs a text by them.

    ``terms`` maps whole words, and word beginnings that end in ``*``, to weights.
    """

    def __init__(self, terms: dict[str, float]):
        self.terms = {**dict.fromkeys(INSULTS, PRIOR), **terms}
        self.finder = ahocorasick.Automaton()
        for word in [*(t.rstrip("*") for t in self.terms), *THREATS]:
            self.finder.add_word(word, len(word))
        self.finder.make_automaton()

    def weigh(self, word: str) -> float:
        found = self.terms.get(word, 0.0)
        for size in STEMS:
            found = max(found, self.terms.get(word[:size] + "*", 0.0) if len(word) >= size else 0.0)
        return found

    def clauses(self, text: str) -> Iterator[float]:
        """Weights of the clauses that have any."""
        text, done = text.lower(), 0
        for end, size in self.finder.iter(text):
            start = end - size + 1
            if start < done or start and text[start - 1].isalnum():
                continue
            begin = max(text.rfind(mark, done, start) for mark in ".!?;\n") + 1
            stop = CLAUSE_END.search(text, end)
            stop = stop.start() if stop else len(text)
            yield clause_weight(TOKEN.findall(text, max(begin, done), stop), self.weigh)
            done = stop

    def weight(self, text: str) -> float:
        """Weight of a text for its length, so a few mild clauses don't decide a long one."""
        found = list(self.clauses(text))
        return max(sum(found) * min(1.0, SHORT_TEXT / max(1, len(text))), max(found, default=0.0) / 2)


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts each word and word beginning occurs."""
    for batch in batches:
        counts = Counter(), Counter()
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = set(TOKEN.findall((text or "").lower()))
            terms = {w[:n] + "*" for w in words for n in STEMS if len(w) >= n}
            counts[toxic].update(words | terms)
        terms = list(counts[0] | counts[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(terms, pa.string()), *(pa.array([c[t] for t in terms], pa.int64()) for c in counts)],
            names=["term", "other", "toxic"])


def learn_terms(labelled: DataFrame, evidence: float = 28.0, most_terms: int = 2_000) -> dict[str, float]:
    """Terms that mark toxic texts, with the log of how much likelier they are there.

    ``labelled(text, toxic)``.  A term needs a likelihood ratio statistic of
    ``evidence``, which chance hardly gives to any of a million terms; of more than
    ``most_terms`` the strongest are taken.
    """
    sizes = {r[0]: r[1] for r in labelled.groupBy("toxic").count().collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    if not bad or not good:
        return {}
    counts = labelled.mapInArrow(_term_counts, "term string, other long, toxic long").groupBy("term").agg(
        F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))
    n = F.col("other") + F.col("toxic")
    part = lambda seen, size: F.when(seen > 0, seen * F.log(seen * (bad + good) / (n * size))).otherwise(0.0)
    ratio = 2 * (part(F.col("toxic"), bad) + part(F.col("other"), good))
    weight = F.log((F.col("toxic") + 0.5) / (bad + 1)) - F.log((F.col("other") + 0.5) / (good + 1))
    # Only terms that are rare elsewhere are insults; others are merely more common here.
    found = counts.select("term", "toxic", ratio.alias("ratio"), weight.alias("weight")).where(
        (F.col("ratio") >= evidence) & (F.col("weight") >= 3))
    strongest = found.orderBy(F.col("ratio").desc(), "term").limit(most_terms).collect()
    return simplest({r["term"]: (r["toxic"], r["weight"]) for r in strongest})


def simplest(found: dict[str, tuple[int, float]]) -> dict[str, float]:
    """Leave one term for each stem: the longest beginning that still covers nearly
    all texts of the shorter ones, and nothing longer than that."""
    kept: dict[str, float] = {}
    for term in sorted(found, key=lambda t: (len(t.rstrip("*")), t)):
        word = term.rstrip("*")
        shorter = [word[:n] + "*" for n in STEMS if n < len(word) + (term != word + "*") and word[:n] + "*" in kept]
        if not shorter:
            kept[term] = found[term][1]
        elif found[term][0] >= 0.95 * found[shorter[-1]][0]:
            del kept[shorter[-1]]
            kept[term] = found[term][1]
    return kept


def _marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the smallest shingle hash of each text, which near copies tend to share."""
    for batch in batches:
        for lo, hi, data, offsets in text_groups(batch.column(0)):
            sets, counts = shingle_sets(data, offsets, 4)
            least = np.append(sets, np.uint64(0))[np.cumsum(counts) - counts].view(np.int64)
            part = batch.slice(lo, hi - lo)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(least)], names=["text", "toxic", "least"])


def score_of(weight: float, half: float) -> float:
    """From 0 to 1, and 0.5 where the weight is ``half``."""
    return weight / (weight + half)


def training_sample(docs: DataFrame, labels: DataFrame, learnable: Column, most: int) -> DataFrame:
    """Up to ``most`` toxic and twice as many other labelled texts, drawn by a hash
    of the id.  The chosen ids are few, so they are sent to the documents.  Of texts
    that are near copies, mostly one stays, as their words are no evidence of their own."""
    known = labels.where(learnable & F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select(
        "doc_id", F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["doc_id"])
    order = F.xxhash64("doc_id")
    chosen = known.where("toxic = 1").orderBy(order).limit(most).union(
        known.where("toxic = 0").orderBy(order).limit(2 * most))
    texts = docs.select("doc_id", "text").join(F.broadcast(stage(chosen, "chosen")), "doc_id").select("text", "toxic")
    return stage(texts.mapInArrow(_marked, "text string, toxic int, least long")
                      .dropDuplicates(["toxic", "least"]).drop("least"), "labelled")


def score_toxicity(docs: DataFrame, terms: dict[str, float], half: float = 5.0, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) to every row.

    The whole text is read.  Null and empty texts, and those without a matching
    clause, score 0.  Columns named like the results are replaced, others kept.
    """
    names = [c for c in docs.columns if c not in ("score", "predicted")]
    at = names.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(terms)
        for batch in batches:
            scores = [score_of(scorer.weight(t.as_py() or ""), half) for t in batch.column(at)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores, pa.float64()), pa.array([int(s >= 0.5) for s in scores], pa.int32())],
                names=[*names, "score", "predicted"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*names).schema.fields)
    return docs.select(*names).mapInArrow(run, f"{fields}, score double, predicted int")
