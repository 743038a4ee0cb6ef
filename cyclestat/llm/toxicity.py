"""Toxicity scores from a learned lexicon that also finds misspelled terms.

Terms (whole words and word beginnings) are learned from labelled texts. A
trie of the terms is intersected with Levenshtein automata, which gives one
automaton that reads a word once and tells whether it is a term, begins like
one, or is one edit away. Every hit is weighted by the words around it: terms
in quotation marks or after a reporting verb count less than terms thrown at
the reader.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclestat.llm.words import PLAIN_WORD, SpanHash, chunks, words
from cyclestat.session import ensure_checkpoint_dir

#: At most about this many labelled texts are read to learn the lexicon and its weights.
TRAINING_TEXTS = 20_000
#: At most this many terms are learned, the best first.
MAX_TERMS = 400
#: A term stands in at least this many toxic texts, and toxic texts use it at least this many times as often.
MIN_TOXIC_TEXTS = 5
MIN_ODDS = 20.0
#: Word beginnings from this length on can be terms.
MIN_STEM = 4
#: Terms from this length on also match with one edit, word beginnings only before their last letter.
MIN_FUZZY = 5

#: Words on either side of a hit that make up its context.
WINDOW = 6
#: How much a hit counts when its context quotes or reports it.
QUOTED_WEIGHT = 0.3
#: How much a hit counts when it is one edit away from its term.
FUZZY_WEIGHT = 0.7

#: Verbs and nouns that introduce somebody else's words.
REPORTING = ("said", "says", "called", "calls", "wrote", "quote", "quoted", "word", "term", "slur", "insult",
             "dit", "sagte", "nannte", "wort", "dijo", "palabra", "mot")
QUOTES = "\"“”„«»"

NOTHING, FUZZY, EXACT = 0, 1, 2
BEGUN = 2


class Lexicon(NamedTuple):
    """Terms with their log odds; ``stems`` match any word that begins with them.

    ``ordinary`` words are one edit away from a term but no misspellings of it.
    """

    terms: dict[str, float]
    stems: dict[str, float]
    ordinary: frozenset[str] = frozenset()


class Automaton(NamedTuple):
    """``step[state, letter]`` is the next state; ``found`` and ``weight`` tell what ending in a state means."""

    letters: np.ndarray
    step: np.ndarray
    found: np.ndarray
    weight: np.ndarray


def build_automaton(lexicon: Lexicon) -> Automaton:
    """Intersect the trie of the lexicon with Levenshtein automata of one edit.

    A state is the set of (trie node, edits) pairs reachable by the letters
    read so far. Its number is bounded by the lexicon, not by the texts. A pair
    with ``BEGUN`` says that the word began like a stem with one edit.
    """
    children: list[dict[str, int]] = [{}]
    term_of: dict[int, float] = {}
    stem_of: dict[int, float] = {}
    fuzzy, fuzzy_ends = {0}, set()
    for kind, entries in ((term_of, lexicon.terms), (stem_of, lexicon.stems)):
        for entry, weight in sorted(entries.items()):
            node, path = 0, [0]
            for letter in entry:
                if letter not in children[node]:
                    children[node][letter] = len(children)
                    children.append({})
                node = children[node][letter]
                path.append(node)
            kind[node] = weight
            if len(entry) >= MIN_FUZZY:
                fuzzy.update(path)
                fuzzy_ends.add((node, 1 if kind is term_of else BEGUN))
    alphabet = sorted({letter for node in children for letter in node})
    other = "\0"

    def close(pairs: set[tuple[int, int]]) -> frozenset:
        """Add what a letter missing from the word would reach."""
        reached = set(pairs)
        for node, edits in pairs:
            if edits == 0:
                reached.update((child, 1) for child in children[node].values() if child in fuzzy)
        begun = max((n for n, e in reached if e == BEGUN), key=lambda n: (stem_of[n], n), default=None)
        return frozenset((n, e) for n, e in reached if e == 0 or (e == 1 and (n, 0) not in reached) or (e == BEGUN and n == begun))

    def advance(state: frozenset, letter: str) -> frozenset:
        if -1 in state or any(e == 0 and n in stem_of for n, e in state if n >= 0):
            raise AssertionError("stems absorb the rest of the word")
        following = set()
        for node, edits in state:
            if edits == BEGUN:
                following.add((node, BEGUN))
                continue
            if letter in children[node] and (edits == 0 or children[node][letter] in fuzzy):
                following.add((children[node][letter], edits))
                if edits == 1 and (children[node][letter], BEGUN) in fuzzy_ends:
                    following.add((children[node][letter], BEGUN))
            if edits == 0 and node in fuzzy:
                following.add((node, 1))
                following.update((child, 1) for child in children[node].values() if child in fuzzy)
        return close(following)

    start = close({(0, 0)})
    states, order, rows = {start: 0}, [start], []
    found, weight = [], []
    for state in order:
        exact = [term_of[n] for n, e in state if e == 0 and n in term_of]
        stems = [stem_of[n] for n, e in state if e == 0 and n in stem_of]
        near = [(stem_of if e == BEGUN else term_of)[n] for n, e in state if (n, e) in fuzzy_ends]
        found.append(EXACT if exact or stems else FUZZY if near else NOTHING)
        weight.append(max(exact + stems) if exact or stems else max(near, default=0.0))
        row = []
        for letter in [other, *alphabet]:
            following = state if stems else advance(state, letter)
            if following not in states:
                states[following] = len(order)
                order.append(following)
            row.append(states[following])
        rows.append(row)
    return Automaton(np.array([ord(a) for a in alphabet], np.int32), np.array(rows, np.int32),
                     np.array(found, np.int8), np.array(weight))


def match_words(automaton: Automaton, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Run every word through the automaton, one letter of all words at a time."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    letters = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.int32)
    places = np.searchsorted(automaton.letters, letters)
    known = places < len(automaton.letters)
    known[known] = automaton.letters[places[known]] == letters[known]
    symbols = np.where(known, places + 1, 0)
    starts, state = np.cumsum(lengths) - lengths, np.zeros(len(texts), np.int32)
    dead = automaton.step[:, :].min(axis=1) == np.arange(len(automaton.step))
    dead &= automaton.step.max(axis=1) == np.arange(len(automaton.step))
    active, place = np.flatnonzero(lengths > 0), 0
    while len(active):
        state[active] = automaton.step[state[active], symbols[starts[active] + place]]
        place += 1
        active = active[(lengths[active] > place) & ~dead[state[active]]]
    return automaton.found[state], automaton.weight[state]


def match_lexicon(automaton: Automaton, lexicon: Lexicon, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """``match_words`` without ordinary words that are merely close to a term."""
    found, weight = match_words(automaton, texts)
    for i in np.flatnonzero(found == FUZZY).tolist():
        if texts[i] in lexicon.ordinary:
            found[i], weight[i] = NOTHING, 0.0
    return found, weight


def _texts_of(chunk, starts: np.ndarray, ends: np.ndarray) -> list[str]:
    raw = chunk.data.tobytes()
    return [raw[s:e].decode("utf-8", "replace").lower() for s, e in zip(starts.tolist(), ends.tolist())]


def term_hits(docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per text: words, exact and misspelled hits, quoted hits, and ``severity``, the weighted sum of the hits.

    One row per input row, ids as they are (null too); a null or empty text
    has zeros. Other columns are ignored.
    """
    automaton = build_automaton(lexicon)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Strings, not hashes: only the few words near a hit are looked at.
        quotes = np.array([ord(q) for q in QUOTES])
        for batch in batches:
            for original in chunks(batch.column(1)):
                chunk = original.lower()
                found = words(chunk, PLAIN_WORD)
                keys = SpanHash(chunk.data)(found.starts, found.ends)
                first, inverse = np.unique(keys, return_index=True, return_inverse=True)[1:]
                kinds, weights = match_lexicon(automaton, lexicon, _texts_of(chunk, found.starts[first], found.ends[first]))
                kind, weight = kinds[inverse], weights[inverse]
                row_of = found.row_of()
                hits = np.flatnonzero(kind)
                quoted = np.zeros(len(hits), bool)
                raw = chunk.data.tobytes()
                for i, hit in enumerate(hits.tolist()):
                    low = max(hit - WINDOW, int(found.rows[row_of[hit]]))
                    high = min(hit + WINDOW, int(found.rows[row_of[hit] + 1]) - 1)
                    before = raw[found.starts[low]:found.starts[hit]].decode("utf-8", "replace")
                    after = raw[found.ends[hit]:found.ends[high]].decode("utf-8", "replace")
                    last = raw[found.ends[high]:found.ends[high] + 3].decode("utf-8", "replace")
                    opened = sum(before.count(chr(q)) for q in quotes)
                    closed = sum((after + last).count(chr(q)) for q in quotes)
                    quoted[i] = (opened % 2 == 1 and closed > 0) or any(w in REPORTING for w in before.split()[-3:])
                value = weight[hits] * np.where(kind[hits] == FUZZY, FUZZY_WEIGHT, 1.0) \
                    * np.where(quoted, QUOTED_WEIGHT, 1.0)
                rows = row_of[hits]
                count = lambda chosen: np.bincount(rows[chosen], minlength=chunk.rows).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(chunk.first, chunk.rows), pa.array(np.diff(found.rows)),
                     pa.array(count(kind[hits] == EXACT)), pa.array(count(kind[hits] == FUZZY)),
                     pa.array(count(quoted)), pa.array(np.bincount(rows, value, chunk.rows).astype(float))],
                    names=[id_col, "n_words", "n_exact", "n_misspelled", "n_quoted", "severity"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(
        run, f"`{id_col}` {kind}, n_words bigint, n_exact bigint, n_misspelled bigint, n_quoted bigint, severity double")


def learn_lexicon(labelled: DataFrame, text_col: str = "text", label_col: str = "label",
                  max_terms: int = MAX_TERMS) -> Lexicon:
    """Learn terms that toxic texts use and others avoid.

    ``labelled`` is a bounded sample. Equal texts count once. Word beginnings
    are terms where the words that share them vary; the shortest beginning
    that sets toxic texts apart stands for all longer ones. Whole terms stay
    beside their beginnings, as they are also found misspelled. Words close to
    a term that clean texts use as readily as toxic ones are ordinary.
    """
    texts = labelled.select(F.lower(text_col).alias("text"), F.col(label_col).cast("int").alias("label")) \
        .where("text is not null and label is not null").distinct()
    totals = {row["label"]: row["count"] for row in texts.groupBy("label").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return Lexicon({}, {})
    found = texts.select("label", F.explode(F.array_distinct(
        F.split("text", "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"))).alias("word")).where("word != ''")
    # A word that no toxic text or hardly any uses cannot be a term, but still speaks against its beginnings.
    spelled = found.groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    prefixes = spelled.select("word", "toxic", "clean", F.explode(F.sequence(
        F.lit(MIN_STEM), F.greatest(F.lit(MIN_STEM), F.least(F.length("word"), F.lit(12))))).alias("n")) \
        .where(F.length("word") >= F.col("n")) \
        .groupBy(F.expr("substring(word, 1, n)").alias("entry")).agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.count("*").alias("spellings"))
    odds = F.log((F.col("toxic") + 0.5) / toxic) - F.log((F.col("clean") + 0.5) / clean)
    good = lambda df: df.withColumn("odds", odds).where(
        (F.col("toxic") >= MIN_TOXIC_TEXTS) & (F.col("odds") >= math.log(MIN_ODDS))) \
        .orderBy(F.desc(F.col("odds") * F.sqrt("toxic")), F.col("entry")).limit(max_terms)
    stems: dict[str, float] = {}
    for row in sorted(good(prefixes.where("spellings >= 5")).collect(), key=lambda r: (len(r["entry"]), r["entry"])):
        if not any(row["entry"].startswith(stem) for stem in stems):
            stems[row["entry"]] = row["odds"]
    terms = {row["entry"]: row["odds"] for row in good(spelled.withColumnRenamed("word", "entry")).collect()}
    automaton = build_automaton(Lexicon(terms, stems))

    def close_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(match_words(automaton, batch.column(0).to_pylist())[0] == FUZZY))

    usual = spelled.where(F.col("clean") * toxic >= F.col("toxic") * clean).select("word")
    return Lexicon(terms, stems, frozenset(row["word"] for row in usual.mapInArrow(close_words, "word string").collect()))


def _severity_features() -> list[Column]:
    """How much abuse a text holds, and how dense it is."""
    return [F.log1p("severity"), F.log1p(100 * F.col("severity") / F.greatest(F.col("n_words"), F.lit(1)))]


class ToxicityModel(NamedTuple):
    """A lexicon, and the logistic weights of a constant and the severity features."""

    lexicon: Lexicon
    weights: tuple[float, ...]

    def score(self) -> Column:
        """Probability that a row of ``term_hits`` is toxic."""
        total = F.lit(self.weights[0])
        for weight, feature in zip(self.weights[1:], _severity_features()):
            total = total + weight * feature
        return 1 / (1 + F.exp(-total))


def fit_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "label") -> ToxicityModel:
    """Learn the lexicon, then how likely a text of a given severity is toxic. ``labelled`` is a bounded sample."""
    lexicon = learn_lexicon(labelled, text_col, label_col)
    hits = term_hits(labelled.where(F.col(label_col).isNotNull()), lexicon, id_col=label_col, text_col=text_col)
    rows = hits.groupBy(F.col(label_col).alias("y"), *(F.round(x, 1).alias(f"x{i}")
                                                       for i, x in enumerate(_severity_features()))).count().collect()
    x = np.array([[1.0, row["x0"], row["x1"]] for row in rows], float).reshape(-1, 3)
    y = np.array([row["y"] for row in rows], float)
    n = np.array([row["count"] for row in rows], float)
    weights = np.zeros(3)
    for _ in range(100):  # Newton steps with a light penalty, so that separable data stay finite
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (n * (y - p)) - 0.01 * weights
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(3), gradient)
        weights += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return ToxicityModel(lexicon, tuple(weights.tolist()))


def is_held_out(id_col: str = "doc_id") -> Column:
    """A fixed fifth of the ids, kept from training to measure accuracy."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def training_sample(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_TEXTS) -> DataFrame:
    """About ``limit`` labelled texts at most, drawn by id and without held-out ones."""
    usable = labels.where(F.col("toxic").isNotNull() & ~is_held_out()).select("doc_id", F.col("toxic").alias("label"))
    share = min(1.0, limit / max(1, usable.count()))
    drawn = usable.where(F.pmod(F.xxhash64(F.lit("toxicity"), "doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select("doc_id", "text").join(drawn.dropDuplicates(["doc_id"]), "doc_id")


def toxicity_model(spark: SparkSession, root: str) -> ToxicityModel:
    """Fit a model on the labelled documents under ``root``."""
    ensure_checkpoint_dir(spark)
    sample = training_sample(spark.read.parquet(f"{root}/documents.parquet"),
                             spark.read.parquet(f"{root}/labels.parquet")).checkpoint()
    return fit_toxicity(sample)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for toxicity, and mark the ones that took no part in training."""
    return score_toxicity(spark.read.parquet(f"{root}/documents.parquet"), toxicity_model(spark, root))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``score`` from 0 to 1 and ``predicted`` (1 from one half on) for every text, with the hits behind it."""
    return term_hits(docs, model.lexicon).select(
        "doc_id", F.coalesce(is_held_out(), F.lit(False)).alias("held_out"),
        model.score().alias("score"),
        (model.score() >= 0.5).cast("int").alias("predicted"),
        "n_words", "n_exact", "n_misspelled", "n_quoted", "severity")
