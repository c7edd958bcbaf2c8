"""Score texts for insults with a subsequence string kernel.

The kernel counts the three-letter subsequences that two strings share, less for
each character that a subsequence skips. A gapped or altered insult therefore
stays close to the plain one. A support vector machine needs the kernel only
between a text's words and a few landmarks (Nyström approximation). Landmarks are
strings clearly more frequent in training texts marked toxic than in others. Some
also turn up in clean texts now and then, so likenesses are added up over a
passage, and the machine learns how many of each landmark make an insult.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm import rolling
from wardbook.llm.ordering import read_table
from wardbook.llm.runs import slabs

ORDER, DECAY, POWER = 3, 0.8, 3
WIDTH, STEP = 24, 12  # longer words are read in overlapping stretches
LENGTHS = (5, 6, 7, 8)
LANDMARKS = 48
RARE = 0.25  # share of clean texts with a landmark, for its share of toxic ones
ENOUGH = 2.0  # a landmark's logarithmic odds beyond this don't make it better
CLEAR = 3.5  # logarithmic odds of landmarks that clean texts hardly have
HALF = 64  # words of half a passage
PENALTY = 1e-2  # of weights apart from a landmark's logarithmic odds
COMMON = 0.5  # share of toxic texts that scores assume
# A word less like a landmark than this counts as unlike; the second is for landmarks that clean texts have too.
LEAST, LEAST_COMMON = 0.2, 0.8
MOST = 3  # more likeness of a passage to one landmark than this adds nothing
SPELLED = re.compile(rb"(?<![^\s])(?:[^\s] ){2,}[^\s](?![^\s])")
LOWER = bytes(i + 32 if 65 <= i <= 90 else i for i in range(256))


def kernel(words: np.ndarray, other: bytes) -> np.ndarray:
    """The gap-weighted subsequence kernel of each row of bytes (padded with zeros) with ``other``."""
    letters = np.frombuffer(other, np.uint8)
    size = len(letters)
    apart = np.subtract.outer(np.arange(size), np.arange(size)).T
    steps = np.where(apart > 0, DECAY ** np.maximum(apart, 0), 0).astype(np.float32)
    total = np.zeros(len(words), np.float32)
    # ends[i]: weights of common subsequences of i + 1 letters by their last letter in ``other``.
    ends = np.zeros((ORDER - 1, len(words), size), np.float32)
    for column in words.T:
        same = column[:, None] == letters
        for i in range(ORDER - 1, 0, -1):
            now = np.where(same, ends[i - 1] @ steps, 0)
            if i == ORDER - 1:
                total += now.sum(axis=1)
            else:
                ends[i] += now
        ends[0] += same
        ends *= DECAY
    return total


def likeness(words: np.ndarray, landmark: bytes) -> np.ndarray:
    """The kernel as a share of the landmark's kernel with itself, 1 at most; cubed, so that chance likeness fades."""
    own = kernel(np.frombuffer(landmark, np.uint8)[None, :], landmark)[0]
    return np.minimum(kernel(words, landmark) / own, 1) ** POWER


def _letters(words: np.ndarray) -> np.ndarray:
    """A bit for each byte value modulo 64 that a word has."""
    bits = np.where(words > 0, np.uint64(1) << (words & 63).astype(np.uint64), np.uint64(0))
    return np.bitwise_or.reduce(bits, axis=1)


def _normal(text: bytes) -> bytes:
    """Lower case, words spelled out letter by letter put together, and a space before the first word."""
    text = text.translate(LOWER)
    return b" " + (SPELLED.sub(lambda m: m[0].replace(b" ", b""), text) if SPELLED.search(text) else text)


def passage_features(texts: list[bytes], landmarks: dict[bytes, float]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and summed likenesses to the landmarks of every passage that is like any.

    Passages are 128 words long and overlap by half. The space before a word
    counts as its first letter, so landmarks can stand for beginnings.
    """
    owners, features = [np.empty(0, np.int64)], [np.empty((0, len(landmarks)), np.float32)]
    wanted = [_letters(np.frombuffer(x, np.uint8)[None, :])[0] for x in landmarks]
    for first, _, data, begins in slabs([_normal(t) for t in texts]):
        start, end = rolling.words(data)
        if not len(start):
            continue
        owner, at = np.searchsorted(begins, start, "right") - 1, np.arange(len(start))
        opens = np.concatenate(([True], owner[1:] != owner[:-1]))
        half = (at - np.maximum.accumulate(np.where(opens, at, 0))) // HALF
        word, start = at, start - 1
        more = np.maximum(0, -(-(end - start - WIDTH) // STEP))
        if more.any():
            word = np.repeat(word, more + 1)
            place = np.arange(len(word)) - np.repeat(np.cumsum(np.append(0, more[:-1] + 1)), more + 1)
            start, end = start[word] + place * STEP, end[word]
            end = np.minimum(end, start + WIDTH)
        data = np.where(rolling.SPACE[data], np.uint8(32), data)
        sums = rolling.running(data)
        _, one, number = np.unique(rolling.between(sums, start, end), return_index=True, return_inverse=True)
        at = start[one][:, None] + np.arange(WIDTH)
        table = np.where(at < end[one][:, None], data[np.minimum(at, len(data) - 1)], 0).astype(np.uint8)
        letters = _letters(table)
        like = np.zeros((len(table), len(landmarks)), np.float32)
        for j, landmark in enumerate(landmarks):
            maybe = np.flatnonzero(np.bitwise_count(letters & wanted[j]) >= max(ORDER, int(wanted[j]).bit_count() - 1))
            if len(maybe):
                like[maybe, j] = likeness(table[maybe], landmark)
        like[like < np.array([*landmarks.values()], np.float32)] = 0
        hit = np.flatnonzero(like.any(axis=1)[number])
        if len(hit):
            # A long word is as like a landmark as its likest stretch.
            words, opens = np.unique(word[hit], return_index=True)
            likest = np.maximum.reduceat(like[number[hit]], opens)
            owner, half = owner[words], half[words]
            opens = np.flatnonzero(np.concatenate(([True], (owner[1:] != owner[:-1]) | (half[1:] != half[:-1]))))
            halves, owner, half = np.add.reduceat(likest, opens), owner[opens], half[opens]
            goes_on = np.flatnonzero((owner[1:] == owner[:-1]) & (half[1:] == half[:-1] + 1))
            passages = halves.copy()
            passages[goes_on] += halves[goes_on + 1]
            features.append(np.minimum(passages, MOST))
            owners.append(owner + first)
    return np.concatenate(owners), np.concatenate(features)


def _pieces(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct (text, string of ``length`` within a word, or with the space before it) pairs: hashes, text numbers, places; and the bytes."""
    for first, _, data, begins in slabs([_normal(t) for t in texts]):
        if len(data) < length:
            continue
        data = np.where(rolling.SPACE[data], np.uint8(32), data)
        hashes = rolling.windows(rolling.running(data), length)
        spaces = np.concatenate(([0], np.cumsum(data == 32)))
        inside = np.flatnonzero(spaces[length:] == spaces[1 : 1 - length])
        owner = np.searchsorted(begins, inside, "right") - 1
        order = np.lexsort((hashes[inside], owner))
        inside, owner = inside[order], owner[order]
        new = np.ones(len(order), bool)
        new[1:] = (hashes[inside[1:]] != hashes[inside[:-1]]) | (owner[1:] != owner[:-1])
        yield hashes[inside[new]], owner[new] + first, inside[new], data


def choose_landmarks(toxic: list[bytes], clean: list[bytes]) -> dict[bytes, float]:
    """Strings in many more toxic texts than clean ones; a text counts half as much with each landmark it has.

    No two share four letters in a row, so each stands for a word of its own.
    Each comes with the least likeness that counts.
    """
    names, rows, columns, clear = [], [], [], []
    support = max(3, len(toxic) // 50)
    for length in LENGTHS:
        found = list(_pieces(toxic, length))
        if not found:
            continue
        hashes = np.concatenate([f[0] for f in found])
        known, counts = np.unique(hashes, return_counts=True)
        known, counts = known[counts >= support], counts[counts >= support]
        if not len(known):
            continue
        where = lambda h: np.minimum(np.searchsorted(known, h), len(known) - 1)
        against = np.zeros(len(known), np.int64)
        for h, _, _, _ in _pieces(clean, length):
            against += np.bincount(where(h)[known[where(h)] == h], minlength=len(known))
        ratio = (against + 0.5) / (len(clean) + 1) * len(toxic) / counts
        rare = ratio <= RARE
        clear.append(-np.log(ratio[rare]))
        place = np.where(rare, np.cumsum(rare) - 1 + len(names), -1)
        text_of = {}
        for h, owner, at, data in found:
            mine = np.where(known[where(h)] == h, place[where(h)], -1)
            rows.append(owner[mine >= 0])
            columns.append(mine[mine >= 0])
            for number, begin in zip(mine[mine >= 0].tolist(), at[mine >= 0].tolist(), strict=True):
                if number not in text_of:
                    text_of[number] = data[begin : begin + length].tobytes()
        names += [text_of[i] for i in range(len(names), len(names) + int(rare.sum()))]
    if not names:
        return {}
    row, column = np.concatenate(rows), np.concatenate(columns)
    need = np.ones(len(toxic))
    length = np.array([len(n) for n in names])
    chosen: list[int] = []
    runs = lambda x: {x[i : i + 4] for i in range(len(x) - 3)}
    odds = np.concatenate(clear)
    worth = np.minimum(odds, ENOUGH) * (1 + 0.05 * length)
    free, own = np.ones(len(names), bool), [runs(n) for n in names]
    while len(chosen) < LANDMARKS:
        texts = np.bincount(column, need[row], minlength=len(names)) * free
        best = int((texts * worth).argmax())
        if texts[best] < support:
            break
        chosen.append(best)
        free &= np.array([own[best].isdisjoint(x) for x in own])
        need[row[column == best]] /= 2
    return {names[i]: LEAST if odds[i] >= CLEAR else LEAST_COMMON for i in chosen}


@dataclass
class Model:
    """A linear machine on the landmarks' whitened kernel values, with a logistic link."""

    landmarks: dict[bytes, float]
    weights: np.ndarray
    bias: float

    def worst(self, texts: list[bytes]) -> np.ndarray:
        """The machine's value of each text's worst passage."""
        worst = np.full(len(texts), self.bias)
        if self.landmarks:
            owner, features = passage_features(texts, self.landmarks)
            np.maximum.at(worst, owner, features @ self.weights + self.bias)
        return worst

    def score(self, texts: list[bytes]) -> np.ndarray:
        """From 0 to 1: how likely each text's worst passage is an insult."""
        return _logistic(self.worst(texts))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _link(values: np.ndarray, y: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and middle of the logistic function that turns the machine's values into likelihoods."""
    x = np.column_stack((np.clip(values, -3, 3), np.ones(len(values))))
    share = np.where(y, COMMON / max(1, y.sum()), (1 - COMMON) / max(1, (~y).sum()))
    w = np.array([1.0, 0.0])
    for _ in range(rounds):
        p = _logistic(x @ w)
        step = np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(2), x.T @ (share * (y - p)) - 1e-4 * w)
        w += np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-6:
            break
    return max(0.0, float(w[0])), float(w[1])


def _machine(x: np.ndarray, y: np.ndarray, rounds: int = 300) -> tuple[np.ndarray, float]:
    """Weights and bias that minimize the squared hinge loss, both classes weighing the same; the first column's weight is nearly free."""
    sign = np.where(y, 1.0, -1.0)
    share = np.where(y, 0.5 / max(1, y.sum()), 0.5 / max(1, (~y).sum()))
    x = np.column_stack((x, np.ones(len(x))))
    w, penalty = np.zeros(x.shape[1]), np.concatenate(([1e-4], np.full(x.shape[1] - 2, PENALTY), [0]))
    loss = lambda w: share @ np.maximum(0, 1 - sign * (x @ w)) ** 2 + penalty @ w**2
    for _ in range(rounds):
        active = (sign * (x @ w) < 1) * share
        step = np.linalg.solve((x * active[:, None]).T @ x + np.diag(penalty + 1e-9), (x * active[:, None]).T @ sign) - w
        while loss(w + step) > loss(w) and np.abs(step).max() >= 1e-6:
            step /= 2
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1], float(w[-1])


def train(toxic: list[bytes], clean: list[bytes]) -> Model:
    """Fit on the passage of each text that looks worst to the machine fitted so far.

    Toxic texts that are like no landmark teach nothing and are left out.
    """
    prior = Model({}, np.empty(0), -3.0)
    landmarks = choose_landmarks(toxic, clean) if toxic else {}
    if not landmarks:
        return prior
    padded = np.zeros((len(landmarks), WIDTH), np.uint8)
    for i, x in enumerate(landmarks):
        padded[i, : len(x)] = np.frombuffer(x, np.uint8)
    among = np.stack([likeness(padded, x) for x in landmarks], axis=1).astype(float)
    values, vectors = np.linalg.eigh((among + among.T) / 2)
    whiten = vectors / np.sqrt(np.maximum(values, 0.05)) @ vectors.T
    texts, y = toxic + clean, np.arange(len(toxic) + len(clean)) < len(toxic)
    owner, features = passage_features(texts, landmarks)
    found = np.zeros((len(texts), len(landmarks)), np.float32)
    np.maximum.at(found, owner, features)
    odds = np.log((found[y].sum(axis=0) + 0.5) / (len(toxic) + 1)) - np.log((found[~y].sum(axis=0) + 0.5) / (len(clean) + 1))
    base = np.column_stack((odds / 4, whiten))  # what the odds say, and corrections
    weights, bias = odds, 0.0
    for _ in range(4):
        order = np.lexsort((features @ weights, owner))
        worst = order[np.diff(owner[order], append=-1) != 0]
        insults = features[worst[y[owner[worst]]]]
        against = np.concatenate((np.zeros((1, features.shape[1]), np.float32), features[worst[~y[owner[worst]]]]))
        inner, bias = _machine(np.concatenate((insults, against)) @ base, np.arange(len(insults) + len(against)) < len(insults))
        weights = base @ inner
    slope, middle = _link(Model(landmarks, weights, bias).worst(texts), y)
    return Model(landmarks, slope * weights, slope * bias + middle)


def fit(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, most: int = 1500) -> Model:
    """Train on at most ``most`` labelled texts of each class, chosen by the hash of their key."""
    picked = labels.filter(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).filter("label in (0, 1)")
    some = None
    for value in (0, 1):
        part = picked.filter(F.col("label") == value).orderBy(F.xxhash64("key"), "key").limit(most)
        some = part if some is None else some.union(part)
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text")).join(F.broadcast(some), "key").filter("text is not null")
    found = {value: [] for value in (0, 1)}
    for row in sorted(rows.distinct().collect(), key=lambda r: (r["key"], bytes(r["text"]))):
        found[row["label"]].append(bytes(row["text"]))
    return train(found[1], found[0])


def score_texts(df: DataFrame, text: str, model: Model, score: str = "score") -> DataFrame:
    """Add ``score``, from 0 to 1, to every row; null and empty texts get the score of a text without insults."""
    machine = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(column):
        import pandas as pd

        parts = [machine.value.score([(t or "").encode("utf-8", "surrogatepass") for t in column[i : i + 512]]) for i in range(0, len(column), 512)]
        return pd.Series(np.concatenate(parts) if parts else np.empty(0))

    return df.withColumn(score, scored(F.col(text)))


def for_training(key: str) -> Column:
    """Whether a row's labels may be learned; a third of the rows is held out to measure accuracy."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 != 1


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, by a model trained on two thirds of the labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = fit(docs, labels.filter(for_training("doc_id")), "doc_id", "text", "toxic")
    scored = score_texts(docs.select("doc_id", "text"), "text", model)
    return scored.select("doc_id", (~for_training("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
