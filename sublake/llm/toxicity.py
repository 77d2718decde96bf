"""Toxicity scores from compression distance.

One zstandard dictionary is trained on ordinary text. A second one is trained
on the telling words of toxic text and stands in front of the same bytes. A
window of text that compresses better with the second dictionary sounds toxic;
a small logistic model turns the windows' savings into a calibrated score. It is
fitted on savings of labelled documents that the dictionaries used had not seen.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sublake.llm.frames import map_batches, schema_with

WINDOW = 25
"""Bytes of a window. One starts in front of every word."""

GRAM = 5
"""Shortest match that the compressor looks for."""

ORDINARY_BYTES, TOXIC_BYTES = 8192, 4096
FOLDS = 4
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

FIT_DOCUMENTS = 1500
"""Toxic documents used for fitting at most, and twice as many ordinary ones."""

FIT_BYTES = 1 << 15
"""Longer documents are scored but not fitted on, so the sample stays small."""


IN_WORD = np.array([bool(WORD.fullmatch(bytes([b]))) for b in range(256)])


def prepared(text: str) -> bytes:
    return b" " + text.lower().encode("utf-8", "replace") + b" "


def grams(data: bytes) -> np.ndarray:
    """Every ``GRAM`` consecutive bytes as one number."""
    b = np.frombuffer(data, np.uint8).astype(np.uint64)
    n = max(0, len(b) - GRAM + 1)
    codes = np.zeros(n, np.uint64)
    for k in range(GRAM):
        codes = (codes << np.uint64(8)) | b[k : k + n]
    return codes


def telling_words(toxic: list[bytes], ordinary: list[bytes]) -> set[bytes]:
    """Words of toxic texts that no ordinary text has.

    A word must follow several different words. Copies of one document add
    nothing, since their words follow the same ones.
    """
    usual = {w for t in ordinary for w in WORD.findall(t)}
    before = defaultdict(set)
    for t in toxic:
        words = WORD.findall(t)
        for last, word in zip([b"", *words], words, strict=False):
            if len(word) > 2 and word not in usual:
                before[word].add(last)
    least = min(4, 1 + len(toxic) // 20)
    return {w for w, others in before.items() if len(others) >= least}


def toxic_dictionary(toxic: list[bytes], ordinary: list[bytes]) -> bytes:
    """Trained on what is left of toxic texts when only their telling words stay."""
    telling = telling_words(toxic, ordinary)
    samples = [b" " + b" ".join(w for w in WORD.findall(t) if w in telling) + b" " for t in toxic]
    samples = [s for s in samples if len(s) > 2]
    try:
        return zstandard.train_dictionary(TOXIC_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few words to train on: use them as they are
        return b" ".join([b"", *sorted(telling), b""])[-TOXIC_BYTES:] if telling else b""


def ordinary_dictionary(texts: list[bytes]) -> bytes:
    samples = [t[i : i + 512] for t in texts for i in range(0, len(t), 512)][:20000]
    try:
        return zstandard.train_dictionary(ORDINARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: use it as it is
        return b"".join(texts)[-ORDINARY_BYTES:]


@lru_cache(maxsize=4)
def compressor(content: bytes) -> zstandard.ZstdCompressor:
    rules = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY, min_match=GRAM, window_log=16, hash_log=16, chain_log=16, search_log=6,
        target_length=64, write_content_size=0, write_checksum=0, write_dict_id=0,
    )
    words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    words.precompute_compress(compression_params=rules)
    return zstandard.ZstdCompressor(dict_data=words, compression_params=rules)


@lru_cache(maxsize=8)
def known_grams(content: bytes) -> np.ndarray:
    """For each of a million hashes, whether a gram of the content has it."""
    table = np.zeros(1 << 20, bool)
    table[hashed(grams(content))] = True
    return table


def hashed(codes: np.ndarray) -> np.ndarray:
    return (codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)


def savings(text: str, ordinary: bytes, toxic: bytes) -> np.ndarray:
    """Bytes that the toxic dictionary saves in the window at each word of the whole text.

    It can save nothing where a window shares no gram with it, so only the
    other windows are compressed.
    """
    data, plain, harsh = prepared(text), compressor(ordinary).compress, compressor(toxic + ordinary).compress
    codes = np.frombuffer(data, np.uint8)
    starts = np.flatnonzero(IN_WORD[codes[1:]] & ~IN_WORD[codes[:-1]])
    saved = np.zeros(max(1, len(starts)))
    shared = np.concatenate(([0], np.cumsum(known_grams(toxic)[hashed(grams(data))])))
    ends = np.minimum(starts + WINDOW - GRAM + 1, len(shared) - 1)
    for i in np.flatnonzero(shared[ends] > shared[np.minimum(starts, ends)]):
        window = data[starts[i] : starts[i] + WINDOW]
        saved[i] = len(plain(window)) - len(harsh(window))
    return saved


def evidence(saved: np.ndarray) -> list[float]:
    """What the score looks at: the largest savings and how frequent they are."""
    top = np.sort(saved)[::-1]
    often = [(saved >= least).sum() for least in (2, 3, 4, 5, 7)]
    return [top[0], top[:3].sum() / 3, top[:8].sum() / 8, *np.log1p(often), *(10 * n / len(saved) for n in often), np.log(len(saved))]


def dictionaries(toxic: list[bytes], ordinary: list[bytes]) -> dict[str, bytes]:
    return {"ordinary": ordinary_dictionary(ordinary), "toxic": toxic_dictionary(toxic, ordinary)}


def fit(toxic: list[str], ordinary: list[str]) -> dict | None:
    """Dictionaries from all documents; score weights from savings on documents left out in turn.

    Texts that begin alike are left out together. Without two documents of
    each kind, or without telling words, there is nothing to tell apart: None.
    """
    if min(len(toxic), len(ordinary)) < 2:
        return None
    rows = [(t, prepared(t), kind) for kind, texts in ((1, toxic), (0, ordinary)) for t in texts]
    model = dictionaries([d for _, d, kind in rows if kind], [d for _, d, kind in rows if not kind])
    if not model["toxic"]:
        return None
    x, y = [], []
    fold = [crc32(d[:60]) % FOLDS for _, d, _ in rows]
    for k in range(FOLDS):
        seen = [r for r, own in zip(rows, fold, strict=True) if own != k]
        partial = dictionaries([d for _, d, kind in seen if kind], [d for _, d, kind in seen if not kind])
        for (text, _, kind), own in zip(rows, fold, strict=True):
            if own == k:
                x.append(evidence(savings(text, **partial)))
                y.append(float(kind))
    x, y = np.array(x), np.array(y)
    middle, spread = x.mean(axis=0), x.std(axis=0)
    spread[spread == 0] = 1
    x = np.column_stack([(x - middle) / spread, np.ones(len(x))])
    weights = np.zeros(x.shape[1])
    for _ in range(30):  # Newton steps of ridge-penalised logistic regression
        p = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve(x.T * (p * (1 - p)) @ x + np.eye(len(weights)), x.T @ (y - p) - weights)
    return model | {"weights": weights, "middle": middle, "spread": spread}


def score(texts: list[str], model: dict | None) -> np.ndarray:
    """Scores from 0 to 1; 0 throughout when there is no model."""
    if model is None or not texts:
        return np.zeros(len(texts))
    x = np.array([evidence(savings(t, model["ordinary"], model["toxic"])) for t in texts])
    x = np.column_stack([(x - model["middle"]) / model["spread"], np.ones(len(x))])
    return 1 / (1 + np.exp(-np.clip(x @ model["weights"], -50, 50)))


def fit_on(docs: DataFrame, labels: DataFrame, most: int = FIT_DOCUMENTS) -> dict | None:
    """Fit on a sample of labelled documents, at most ``most`` toxic and twice as many ordinary.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null rows are left out).
    The sample follows a hash of the id, so it is the same in every run.
    """
    hashed = F.xxhash64("doc_id")
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    chosen = known.where("toxic = 1").orderBy(hashed, "doc_id").limit(most).unionByName(
        known.where("toxic = 0").orderBy(hashed, "doc_id").limit(2 * most)
    )
    rows = (
        docs.select("doc_id", "text").where(F.octet_length("text").between(1, FIT_BYTES))
        .join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
        .orderBy(hashed, "doc_id").collect()
    )
    return fit([r.text for r in rows if r.toxic == 1], [r.text for r in rows if r.toxic == 0])


def with_toxicity(docs: DataFrame, model: dict | None, text: str = "text", column: str = "toxicity") -> DataFrame:
    """``docs`` with the score of each whole text; null texts are scored as empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    where = docs.columns.index(text)

    def add(batches):
        for b in batches:
            found = score([t or "" for t in b.column(where).to_pylist()], shared.value)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(found, pa.float64())], [*b.schema.names, "score_"])

    return map_batches(docs, add, schema_with(docs, "score_ double")).toDF(*docs.columns, column)
