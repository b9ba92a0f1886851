"""A toxicity classifier that is indifferent to which group a text mentions.

Logistic regression on the presence of words and word pairs. Labelled texts
that mention a group are paired with copies in which the group's name is swapped
for another, and differences between the scores of a pair are penalized, so a
neutral mention of a group does not raise a score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitflow.llm.samples import labelled_sample
from hitflow.llm.text_arrays import byte_slices, mix, word_hashes
from hitflow.session import materialize

SLOTS = 1 << 20
SAMPLE_PER_LABEL = 4000
FEATURES = 1000
LEAST_DEVIATIONS = 5.0
RIDGES = (3.0, 1.0, 0.3)
FOLDS = 5
SWAP_PENALTY = 10.0
# Names of groups whose mention alone says nothing about toxicity; one list names
# persons or traits, the other several persons.
IDENTITY_TERMS = ("""american arab asian atheist bisexual black blind buddhist catholic chinese christian deaf
disabled elderly european female gay hindu hispanic homosexual immigrant indian jewish jew latino lesbian male man
mexican muslim old protestant queer refugee straight trans transgender white woman young""".split(),
                  """americans arabs asians atheists bisexuals blacks buddhists catholics christians europeans females
gays hindus hispanics homosexuals immigrants indians jews latinos lesbians males men mexicans muslims protestants queers
refugees whites women""".split())
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[b for b in range(128) if not chr(b).isalnum()]] = 32


def _identity_swaps() -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all group names in order, and for each that of another name of
    its list."""
    names, others = [], []
    for terms in IDENTITY_TERMS:
        data = np.frombuffer(" ".join(terms).encode(), np.uint8)
        hashes = np.sort(word_hashes(data, np.array([0, len(data)]))[0])
        names.append(hashes)
        others.append(np.roll(hashes, 7))
    names, others = np.concatenate(names), np.concatenate(others)
    order = np.argsort(names)
    return names[order], others[order]


def _slots(words: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    same = row[1:] == row[:-1]
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])[same]
    return ((np.concatenate((words, pairs)) % np.uint64(SLOTS)).astype(np.int64),
            np.concatenate((row, row[1:][same])))


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    words, ends = word_hashes(_PLAIN[data], offsets)
    return words, np.repeat(np.arange(len(offsets) - 1), np.diff(ends))


def _solve(x: np.ndarray, labels: np.ndarray, scale: np.ndarray, fixed: np.ndarray,
           weights: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, from the given weights."""
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (scale * (p - labels)) + fixed @ weights
        bend = (x * (scale * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + fixed
        step = np.linalg.solve(bend, slope)
        weights = weights - step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def _fits(rows: list[tuple[int, int, np.ndarray, np.ndarray | None]], scale: np.ndarray,
          ridges: tuple[float, ...]) -> tuple[np.ndarray, list[np.ndarray]]:
    """The slots of the telling words and pairs, and for each ridge the
    intercept and their weights."""
    labels = np.array([r[0] for r in rows])
    number = np.bincount(labels, minlength=2)
    seen = [np.bincount(np.concatenate([np.zeros(0, np.int64), *(r[2] for r in rows if r[0] == y)]),
                        minlength=SLOTS) / max(1, number[y]) for y in (0, 1)]
    pooled = (seen[0] * number[0] + seen[1] * number[1]) / number.sum()
    spread = np.sqrt(np.maximum(pooled * (1 - pooled), 1e-9) * (1 / np.maximum(number, 1)).sum())
    strength = np.abs(seen[1] - seen[0]) / spread
    chosen = np.argsort(-strength, kind="stable")[:FEATURES]
    chosen = np.sort(chosen[strength[chosen] >= LEAST_DEVIATIONS])

    x = np.column_stack((np.ones(len(rows)), _present(chosen, [r[2] for r in rows])))
    swapped = [r for r in rows if r[3] is not None]
    moved = np.column_stack((np.zeros(len(swapped)), _present(chosen, [r[2] for r in swapped])
                             - _present(chosen, [r[3] for r in swapped])))
    found, weights = [], np.zeros(x.shape[1])
    for ridge in ridges:
        fixed = SWAP_PENALTY * moved.T @ moved + ridge * np.diag([1e-6, *np.ones(len(chosen))])
        weights = _solve(x, labels, scale, fixed, weights)
        found.append(weights)
    return chosen, found


def _present(chosen: np.ndarray, slots: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.isin(chosen, s) for s in slots] + [np.zeros(len(chosen), bool)]).astype(float)[:-1]


def fit(rows: list[tuple[int, int, np.ndarray, np.ndarray | None]], totals: tuple[int, int]) -> tuple[np.ndarray, float]:
    """Weights by slot and the intercept, from (label, fold, slots, slots with
    groups swapped or None) of each text; ``totals`` are the numbers of texts with
    label 0 and 1 that the rows stand for.

    The ridge is the one that predicts left-out texts best, and the scores are
    calibrated on these predictions. Equal texts are left out together.
    """
    labels = np.array([r[0] for r in rows])
    scale = (np.array(totals) / np.maximum(np.bincount(labels, minlength=2), 1))[labels]
    scale *= len(rows) / scale.sum()
    fold = np.array([r[1] for r in rows])
    ridge, calibration = RIDGES[0], np.array([0.0, 1.0])
    if all(len(set(labels[fold != k])) == 2 for k in range(FOLDS)):
        left_out = np.zeros((len(RIDGES), len(rows)))
        for k in range(FOLDS):
            chosen, found = _fits([r for r, f in zip(rows, fold) if f != k], scale[fold != k], RIDGES)
            x = _present(chosen, [r[2] for r, f in zip(rows, fold) if f == k])
            left_out[:, fold == k] = [w[0] + x @ w[1:] for w in found]
        least = np.inf
        for tried, sums in zip(RIDGES, left_out):
            x = np.column_stack((np.ones(len(rows)), sums))
            line = _solve(x, labels, scale, np.diag([1e-3, 1e-3]), np.array([0.0, 0.5]))
            loss = (scale * np.logaddexp(0, np.where(labels == 1, -1, 1) * (x @ line))).sum()
            if loss < least:
                least, ridge, calibration = loss, tried, line
    chosen, (weights,) = _fits(rows, scale, (ridge,))
    by_slot = np.zeros(SLOTS, np.float32)
    by_slot[chosen] = calibration[1] * weights[1:]
    return by_slot, float(calibration[0] + calibration[1] * weights[0])


def _candidates(texts: DataFrame) -> np.ndarray:
    """The slots that tell the labels apart in all texts or in those outside one
    fold, counted on the cluster. ``texts``: toxic, fold, slots."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = np.array(batch["toxic"]) * FOLDS + np.array(batch["fold"])
            found = [p * SLOTS + np.frombuffer(s.as_py(), np.int32) for p, s in zip(part, batch["slots"])]
            key, number = np.unique(np.concatenate([np.zeros(0, np.int64), *found]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(key % SLOTS), pa.array(key // SLOTS), pa.array(number)],
                                             ["slot", "part", "n"])

    size = {(r["toxic"], r["fold"]): r["count"] for r in texts.groupBy("toxic", "fold").count().collect()}
    parts = [(y, k) for y in (0, 1) for k in range(FOLDS)]
    columns = [F.sum(F.when(F.col("part") == y * FOLDS + k, F.col("n")).otherwise(0)).alias(f"n{y}_{k}") for y, k in parts]
    counted = texts.mapInArrow(count, "slot long, part long, n long").groupBy("slot").agg(*columns)
    telling = F.lit(False)
    for left_out in (None, *range(FOLDS)):
        kept = [k for k in range(FOLDS) if k != left_out]
        number = [max(1, sum(size.get((y, k), 0) for k in kept)) for y in (0, 1)]
        seen = [sum(F.col(f"n{y}_{k}") for k in kept) for y in (0, 1)]
        pooled = (seen[0] + seen[1]) / sum(number)
        spread = F.sqrt(F.greatest(pooled * (1 - pooled), F.lit(1e-9)) * (1 / number[0] + 1 / number[1]))
        # A little below the limit, so that rounding excludes no slot that _fits would take.
        telling |= F.abs(seen[1] / number[1] - seen[0] / number[0]) / spread >= 0.99 * LEAST_DEVIATIONS
    return np.sort(np.array([r[0] for r in counted.where(telling).select("slot").collect()], np.int32))


def train(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Fits on about ``SAMPLE_PER_LABEL`` texts of each label. ``docs``:
    doc_id, text; ``labels``: doc_id, toxic (0 or 1; other rows are ignored).
    The sample's ids are broadcast, so no text is shuffled. The driver gets the
    telling slots of these texts only, however long they are. Without labels every
    score is 0.5."""
    labels = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int"))
    totals = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, others = _identity_swaps()
        for batch in batches:
            found = []
            for _, data, offsets in byte_slices(batch.column(1)):
                words, row = _words(data, offsets)
                at = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
                named = terms[at] == words
                swapped = np.where(named, others[at], words)
                with_names = np.zeros(len(offsets) - 1, bool)
                with_names[row[named]] = True
                for (slot, of), keep in ((_slots(words, row), None), (_slots(swapped, row), with_names)):
                    order = np.argsort(of, kind="stable")
                    parts = np.split(slot[order], np.searchsorted(of[order], np.arange(1, len(offsets) - 1)))
                    found.append([np.unique(p).astype(np.int32).tobytes() if keep is None or keep[i] else b""
                                  for i, p in enumerate(parts)])
            own = [x for f in found[::2] for x in f]
            fold = [int(np.frombuffer(x, np.int32).sum(dtype=np.int64)) % FOLDS for x in own]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(fold, pa.int32()), pa.array(own, pa.binary()),
                 pa.array([x for f in found[1::2] for x in f], pa.binary())], ["toxic", "fold", "slots", "swapped"])

    sample = labelled_sample(labels, "toxic", SAMPLE_PER_LABEL)
    texts = materialize(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("toxic", "text")
                        .mapInArrow(slots, "toxic int, fold int, slots binary, swapped binary"))
    candidates = _candidates(texts)

    def telling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Slots that are no candidate are left out; an empty entry stays empty."""
        kept = lambda s: np.intersect1d(np.frombuffer(s.as_py(), np.int32), candidates).tobytes()
        for batch in batches:
            swapped = [s.is_valid and len(s.as_py()) > 0 for s in batch["swapped"]]
            yield pa.RecordBatch.from_arrays(
                [batch["toxic"], batch["fold"], pa.array([kept(s) for s in batch["slots"]], pa.binary()),
                 pa.array([kept(s) if w else None for s, w in zip(batch["swapped"], swapped)], pa.binary())],
                ["toxic", "fold", "slots", "swapped"])

    rows = texts.mapInArrow(telling, "toxic int, fold int, slots binary, swapped binary").collect()
    if not rows:
        return np.zeros(SLOTS, np.float32), 0.0
    read = lambda s: None if s is None else np.frombuffer(s, np.int32)
    return fit([(r[0], r[1], read(r[2]), read(r[3])) for r in rows], (totals.get(0, 0), totals.get(1, 0)))


def toxicity(text: Column, model: tuple[np.ndarray, float]) -> Column:
    """The probability, 0 to 1, that a text is toxic. Null and empty texts have
    the score of a text without any telling word."""
    weights, intercept = model

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [np.zeros(0)]
        for _, data, offsets in byte_slices(texts):
            slot, row = _slots(*_words(data, offsets))
            telling = weights[slot] != 0
            once = np.unique(row[telling] * SLOTS + slot[telling])
            sums = np.bincount(once // SLOTS, weights[once % SLOTS], minlength=len(offsets) - 1)
            scores.append(1 / (1 + np.exp(-np.clip(sums + intercept, -30, 30))))
        return pa.array(np.concatenate(scores))

    return score(text)
