"""Find credentials in text and remove false findings with a random forest.

Candidates are runs of key-like characters with a digit, and whole values
assigned to a telling name, whatever they are made of. The forest is trained
on labelled findings and sees a candidate's length, how often its characters
change class, how much of it known words cover, whether it stands in a path,
and the words before it.
"""

from __future__ import annotations

import re
import zlib

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sublake.llm.frames import map_batches, materialise

KEY = "A-Za-z0-9_+/\\-"
CANDIDATE = re.compile(f"(?<![{KEY}])[A-Za-z_+/\\-]*+[0-9][{KEY}]*+={{0,2}}")
SHORTEST = 8
BEFORE = re.compile(r"[^\W\d_]+")
WORD_GROUPS = 24
FIT_FINDINGS = 4000
DICTIONARY_WORDS = 5000

KNOWN_FORMS = r"^(AKIA|ASIA)[0-9A-Z]{16}$|^gh[pousr]_[0-9A-Za-z]{36}$|^xox[abprs]-[0-9A-Za-z-]{10,}$|^sk_live_[0-9A-Za-z]{16,}$"
"""Published forms of access keys of common services."""

NAME = r"(?i)(password|passwd|pwd|secret|token|api.?key|access.?key)[\"']?\s*[:=]\s*"
"""An assignment to a name that says what the value is."""
NAMES = NAME + r"[\"']?$"
VALUE = re.compile(NAME + r"""(?:"(?P<double>(?:[^"\\\n]|\\.)+)"|'(?P<single>(?:[^'\\\n]|\\.)+)'|["']?(?P<bare>[^\s"']\S*))""")
QUERY = re.compile(r"[?&][\w.-]*$")
"""Before a name in a web address, whose value ends at the next ``&`` or ``#``."""


def character_class(c: str) -> int:
    return 0 if c.isdigit() else 1 if c.isupper() else 2 if c.islower() else 3


def features(text: str, start: int, end: int, words: frozenset[str]) -> list[float]:
    """Numbers the forest decides on; a candidate of any length is read whole."""
    value, before = text[start:end], text[max(0, start - 60) : start]
    kinds = [character_class(c) for c in value]
    n = len(value)
    covered = sum(len(w) for w in BEFORE.findall(value) if len(w) > 3 and w.lower() in words)
    near = [zlib.crc32(w.lower().encode()) % WORD_GROUPS for w in BEFORE.findall(before)[-2:]]
    last = before.rstrip("\"' ")[-1:]
    return [
        float(n), sum(a != b for a, b in zip(kinds, kinds[1:], strict=False)) / n, covered / n,
        kinds.count(0) / n, kinds.count(1) / n, len(set(value)) / min(n, 64),
        float(value.count("/")), float(last in "/.@" and last != ""), float(last in "=:" and last != ""), float(text[end : end + 1] in (".", "@", "/")),
        *(float(near.count(g)) for g in range(WORD_GROUPS)),
    ]


def candidate_spans(text: str) -> list[tuple[int, int]]:
    """Start and end of each candidate, in order; parts of a named value are not listed again."""
    named = []
    for m in VALUE.finditer(text):
        start, end = m.span(m.lastgroup)
        if m.lastgroup == "bare":
            value = m["bare"]
            if QUERY.search(text, max(0, m.start() - 40), m.start()):
                value = re.split("[&#]", value, maxsplit=1)[0]
            end = start + len(value.rstrip("\"',;.)]}>"))
        if end > start:
            named.append((start, end))
    spans, at = [], 0
    for m in CANDIDATE.finditer(text):
        while at < len(named) and named[at][1] <= m.start():
            at += 1
        if m.end() - m.start() >= SHORTEST and (at == len(named) or m.end() <= named[at][0]):
            spans.append(m.span())
    return sorted(spans + named)


def find_candidates(docs: DataFrame, words: frozenset[str] = frozenset(), text: str = "text", key: str = "doc_id") -> DataFrame:
    """A row for each candidate: key, ``start``, ``end`` (code points), ``value``, ``before`` and ``features``.

    Whole texts are read; null and empty ones have no candidates.
    """
    shared = docs.sparkSession.sparkContext.broadcast(words)
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.list_(pa.float64())]

    def find(batches):
        for b in batches:
            rows, found = [], []
            for row, t in enumerate(b.column(1).to_pylist()):
                for a, z in candidate_spans(t or ""):
                    rows.append(row)
                    found.append((a, z, t[a:z], t[max(0, a - 40) : a], features(t, a, z, shared.value)))
            columns = [pa.array([f[i] for f in found], kind) for i, kind in enumerate(types)]
            yield pa.RecordBatch.from_arrays([b.column(0).take(pa.array(rows, pa.int64())), *columns], ["key", "start", "end", "value", "before", "features"])

    own = docs.select(F.col(key).alias("key"), F.col(text).alias("t"))
    kind = own.schema["key"].dataType.simpleString()
    found = map_batches(own, find, f"key {kind}, start long, end long, value string, before string, features array<double>")
    return found.withColumnRenamed("key", key)


def plainly_secret() -> Column:
    """Label for findings nobody has reviewed: a published key form, or a telling name before it."""
    return (F.col("value").rlike(KNOWN_FORMS) | F.col("before").rlike(NAMES)).cast("double")


def common_words(texts: DataFrame) -> frozenset[str]:
    """The most frequent words of more than three letters in all texts."""
    words = texts.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("w")).where(F.length("w") > 3)
    return frozenset(r.w for r in words.groupBy("w").count().orderBy(F.desc("count"), "w").limit(DICTIONARY_WORDS).collect())


def train(labelled: DataFrame, most: int = FIT_FINDINGS):
    """A forest from ``features`` and ``label`` (0 or 1); None unless both labels occur.

    About ``most`` findings of each label are used at most, chosen by a hash.
    Both labels weigh the same, so rare secrets are not outvoted.
    """
    counts = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:
        return None
    total = F.when(F.col("label") == 1, counts[1.0]).otherwise(counts[0.0])
    place = F.xxhash64(*(c for c in labelled.columns if c not in ("label", "features")), "features")
    sample = labelled.where(F.pmod(place, total) < most)
    weight = F.when(F.col("label") == 1, max(1.0, min(counts[0.0], most) / min(counts[1.0], most))).otherwise(
        max(1.0, min(counts[1.0], most) / min(counts[0.0], most))
    )
    forest = RandomForestClassifier(numTrees=40, maxDepth=8, seed=11, featuresCol="vector", labelCol="label", weightCol="weight")
    return forest.fit(sample.select("label", weight.alias("weight"), array_to_vector("features").alias("vector")))


def without_false_findings(found: DataFrame, forest, least: float = 0.5) -> DataFrame:
    """Findings that the forest takes for secrets, with its ``score``; without a forest, the plain secrets."""
    if forest is None:
        return found.where(plainly_secret() == 1).withColumn("score", F.lit(None).cast("double"))
    scored = forest.transform(found.withColumn("vector", array_to_vector("features")))
    return scored.select(*found.columns, vector_to_array("probability")[1].alias("score")).where(F.col("score") >= least)


def scan(docs: DataFrame, most: int = FIT_FINDINGS) -> DataFrame:
    """Secrets in all documents; the forest is trained on about ``most`` findings of each label at most."""
    found = materialise(find_candidates(docs, common_words(docs)), "findings")
    return without_false_findings(found, train(found.withColumn("label", plainly_secret()), most))
