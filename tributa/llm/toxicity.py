"""Toxicity scores from a weighted grammar of clauses.

Words are tagged as insult, threat, target, negation or speech verb. The word lists
below are a start; most insults are learned, as word beginnings that labelled documents
show to mark toxic texts, so inflected forms and other languages follow. Beginnings that
clean texts know too are tagged as doubtful.

For each role a small transducer reads the tags of a clause: one remembers the worst
offence, one whether somebody is addressed, one whether the clause is negated (a second
negation lifts the first), one whether it reports what others said. They are composed into
one table, which reads every clause that holds an offence once. The state at the clause's
end names its pattern, so words on either side of an offence count: ``an idiot he is not``
is a negated insult, ``idiot, they called him`` a reported one, ``to kill time`` a threat to
nobody. A pattern counts once for each offending word. A document's score is logistic in the
logarithms of these counts, with weights that labelled documents teach.

At most ``LABELLED`` labelled documents teach, chosen by a hash of their id. The driver gets
their pattern counts and the word beginnings that mark them. Every document is scored whole.

Defined cases: NULL and empty texts match nothing and get the score of a text
without patterns; rows without a label, or whose document is missing, teach nothing;
repeated rows are scored each; with no labelled rows the starting weights apply.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributa.llm.common import discard, labelled_texts, staged, table

# Words by role, in English, Spanish, French and German.
INSULTS = ["idiot", "moron", "imbecile", "scumbag", "bastard", "imbécil", "estúpido", "connard", "crétin", "arschloch", "dummkopf"]
THREATS = ["kill", "murder", "strangle", "matar", "matarte", "tuer", "töten", "umbringen"]
TARGETS = ["you", "your", "you're", "he", "she", "they", "them", "tú", "usted", "ustedes", "tu", "vous", "du", "ihr", "sie"]
NEGATIONS = ["not", "never", "no", "isn't", "aren't", "nunca", "jamás", "pas", "jamais", "nicht", "kein", "keine", "nie"]
SPEECH = ["said", "says", "called", "wrote", "quoted", "dijo", "llamó", "dit", "appelé", "sagte", "nannte"]

#: For each role, what its transducer remembers after a tag; other tags change nothing.
TRANSDUCERS = (
    {("", "doubtful"): "doubtful", ("", "insult"): "insult", ("doubtful", "insult"): "insult",
     ("", "threat"): "threat", ("doubtful", "threat"): "threat", ("insult", "threat"): "threat"},
    {("", "target"): "aimed"},
    {("", "negation"): "negated", ("negated", "negation"): ""},
    {("", "speech"): "reported"},
)
OFFENCES = ("doubtful", "insult", "threat")
#: What each part of a pattern adds to its starting weight.
WEIGHTS = {"doubtful": 1.0, "insult": 4.0, "threat": 3.0, "aimed": 1.0, "negated": -2.0, "reported": -2.0, "": 0.0}
BASE_WEIGHT = -3.0

#: Labelled documents that teach, at most.
LABELLED = 20_000
STEM_LENGTHS = range(4, 9)
#: A learned beginning is so many times as common in toxic texts, and chance would hardly give it that.
LEAST_RATIO = 8
LEAST_GAIN = 12.0

_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_CLAUSE_END = re.compile(r"[.;!?\n]")

State = tuple[str, ...]


def composed(transducers: Sequence[dict[tuple[str, str], str]]) -> dict[State, dict[str, State]]:
    """One transition table for all ``transducers`` reading the same tags: joint state, tag, next joint state."""
    tags = {tag for table in transducers for _, tag in table}
    table: dict[State, dict[str, State]] = {}
    reached = [("",) * len(transducers)]
    while reached:
        state = reached.pop()
        if state not in table:
            table[state] = {tag: tuple(t.get((own, tag), own) for t, own in zip(transducers, state, strict=True)) for tag in tags}
            reached += table[state].values()
    return table


GRAMMAR = composed(TRANSDUCERS)
#: The states that a clause with an offence can end in.
PATTERNS = sorted(state for state in GRAMMAR if state[0])


def learned_stems(labelled: DataFrame) -> dict[str, bool]:
    """Word beginnings that mark toxic texts, from ``(text, toxic)``; True where clean texts hardly have them.

    Equal texts count once. Of beginnings that start alike, the most telling one is kept.
    """
    texts = labelled.filter("text is not null").groupBy(F.xxhash64("text").alias("key")).agg(F.first("text").alias("text"), F.max("toxic").alias("toxic"))
    totals = texts.agg(F.sum("toxic"), F.count("*")).first()
    if not totals[0] or totals[0] == totals[1]:
        return {}
    share = totals[0] / totals[1]
    words = texts.select("toxic", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{4,}"), F.lit(0)))).alias("word"))
    stems = words.select("toxic", "word", F.explode(F.array(*[F.lit(n) for n in STEM_LENGTHS])).alias("n")).filter(F.length("word") >= F.col("n"))
    bad, good = F.col("bad"), F.col("good")
    # How much likelier the counts are if the beginning has a rate of its own than at the common rate.
    gain = bad * F.log(bad / (bad + good) / share) + F.when(good > 0, good * F.log(good / (bad + good) / (1 - share))).otherwise(0.0)
    found = (
        stems.groupBy(F.expr("substring(word, 1, n)").alias("stem"))
        .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
        .filter((bad >= 4) & (bad * (1 - share) > LEAST_RATIO * share * good))
        .withColumn("gain", gain)
        .filter(F.col("gain") >= LEAST_GAIN)
        .orderBy(F.desc("gain"), "stem")
        .collect()
    )
    kept: dict[str, bool] = {}
    longer: set[str] = set()
    for stem, bad, good, _ in found:
        starts = {stem[:n] for n in STEM_LENGTHS}
        if stem not in longer and not starts & kept.keys():
            kept[stem] = good * 50 <= bad
            longer |= starts
    return kept


class ClauseReader:
    """Tags words, and finds the clauses worth reading."""

    def __init__(self, stems: dict[str, bool]) -> None:
        import ahocorasick

        self.stems = stems
        roles = (("insult", INSULTS), ("threat", THREATS), ("target", TARGETS), ("negation", NEGATIONS), ("speech", SPEECH))
        self.tags = {word: tag for tag, words in roles for word in words}
        self.search = ahocorasick.Automaton()
        for word in {*stems, *INSULTS, *THREATS}:
            self.search.add_word(word, len(word))
        self.search.make_automaton()

    def tag(self, word: str) -> str | None:
        if word in self.tags:
            return self.tags[word]
        known = [self.stems[word[:n]] for n in STEM_LENGTHS if word[:n] in self.stems]
        return ("insult" if any(known) else "doubtful") if known else None

    def read(self, clause: str) -> tuple[State, int]:
        """The pattern of one clause, and its number of offending words."""
        state, offences = ("",) * len(TRANSDUCERS), 0
        for word in _WORD.findall(clause):
            tag = self.tag(word)
            if tag:
                state = GRAMMAR[state][tag]
                offences += tag in OFFENCES
        return state, offences

    def counts(self, text: str | None) -> list[int]:
        """How often each pattern occurs in the whole text."""
        found = dict.fromkeys(PATTERNS, 0)
        low, done = (text or "").lower(), 0
        for end, size in self.search.iter(low):
            start = end - size + 1
            if start < done or (start and low[start - 1].isalpha()):
                continue
            begin = max(low.rfind(mark, done, start) for mark in ".;!?\n") + 1
            stop = _CLAUSE_END.search(low, end)
            begin, done = max(begin, done), stop.start() if stop else len(low)
            pattern, offences = self.read(low[begin:done])
            if offences:
                found[pattern] += offences
        return list(found.values())


def pattern_counts(documents: DataFrame, stems: dict[str, bool], keep: list[str]) -> DataFrame:
    """The columns ``keep`` and an array ``patterns`` of counts for each row's whole ``text``."""
    rows = documents.select(*keep, F.col("text").alias("scanned"))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = ClauseReader(stems)
        for batch in batches:
            counts = [reader.counts(text.as_py()) for text in batch.column(len(keep))]
            yield pa.record_batch([*batch.columns[: len(keep)], pa.array(counts, pa.list_(pa.int32()))], [*keep, "patterns"])

    kinds = dict(rows.dtypes)
    return rows.mapInArrow(match, ", ".join([*(f"`{c}` {kinds[c]}" for c in keep), "patterns array<int>"]))


def fit_weights(counts: np.ndarray, toxic: np.ndarray) -> list[float]:
    """Logistic weights of the logarithms of pattern counts, base first, held near the starting ones."""
    prior = np.array([BASE_WEIGHT, *(sum(WEIGHTS[part] for part in pattern) for pattern in PATTERNS)])
    x = np.column_stack([np.ones(len(counts)), np.log1p(counts)])
    w = prior.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (x * (p * (1 - p))[:, None]) + np.eye(len(w))
        move = np.linalg.solve(slope, x.T @ (toxic - p) - (w - prior))
        w += np.clip(move, -2, 2)
        if np.abs(move).max() < 1e-6:
            break
    return w.tolist()


def score_toxicity(documents: DataFrame, labelled: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``documents`` and ``score``, taught by ``labelled`` (``text, toxic`` 0 or 1)."""
    labelled = staged(labelled.filter(F.col("toxic").isin(0, 1)).select("text", F.col("toxic").cast("int").alias("toxic")), "toxicity_labelled")
    stems = learned_stems(labelled)
    seen = pattern_counts(labelled, stems, ["toxic"]).toPandas()
    discard(labelled)
    counts = np.array(seen["patterns"].tolist(), dtype=float).reshape(len(seen), len(PATTERNS))
    base, *weights = fit_weights(counts, seen["toxic"].to_numpy(dtype=float))
    total = sum((F.log1p(F.get("patterns", F.lit(i))) * w for i, w in enumerate(weights)), F.lit(base))
    return pattern_counts(documents, stems, keep).select(*keep, (1 / (1 + F.exp(-total))).alias("score"))


def is_held_out(doc_id: Column) -> Column:
    """A quarter of all documents never teaches, so that scores can be judged on it."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def teaching_rows(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``(text, toxic)`` of labelled documents that are not held out; a document with several labels is toxic if one says so."""
    known = labels.filter(~is_held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("label"))
    return labelled_texts(documents, known, LABELLED).withColumnRenamed("label", "toxic")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents, taught by the labelled ones that are not held out."""
    documents = table(spark, tables_dir, "documents")
    scored = score_toxicity(documents, teaching_rows(documents, table(spark, tables_dir, "labels")), ["doc_id"])
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
