"""Toxic documents by a string-kernel support vector machine.

Words are compared by the letter sequences they share, gaps allowed but discounted, so
an insult stays recognisable with characters inserted or spaced out. A text is described
by how similar its worst words are to each of a few landmark words. Mapped by the
landmarks' similarities to each other (the Nyström method), these are features on which a
linear machine does the work of one with the kernel itself; it is trained on labelled texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.llm.hashing import slices
from bidscope.session import new_run_folder

#: Letters in a shared sequence, and the discount for each place that it spans.
SEQUENCE, DECAY = 3, 0.6
#: How many of a text's words count for each landmark.
WORST = 3
#: Beginnings of words that are tried as landmarks too, to catch inflected insults.
_STEMS = (4, 5, 6, 7)
#: Longer words are compared in overlapping parts of this length.
_PART = 24
_BLOCK = 512
_REMEMBERED_WORDS = 100_000
#: Three or more single characters with single spaces between them.
_SPACED = re.compile(rb"(?<![^\s])[^\s](?: [^\s]){2,}(?![^\s])")

# Lower-case letters, digits and all bytes of other scripts count; the rest is a gap.
_SYMBOL = np.zeros(256, np.uint8)
for _low, _high in ((48, 58), (97, 123), (128, 256)):
    _SYMBOL[_low:_high] = np.arange(_low, _high)
_SYMBOL[65:91] = np.arange(97, 123)
_GAPS = bytes(np.flatnonzero(_SYMBOL == 0).tolist())


def _matrix(words: list[bytes]) -> np.ndarray:
    width = max(map(len, words), default=1)
    joined = b"".join(w.ljust(width, b" ") for w in words)
    return _SYMBOL[np.frombuffer(joined, np.uint8)].reshape(len(words), width)


def sequence_kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Gap-weighted count of common sequences of ``SEQUENCE`` symbols.

    ``a`` and ``b`` hold symbols in their last dimension (0: gap); the others broadcast."""
    shape = np.broadcast_shapes(a.shape[:-1], b.shape[:-1])
    decay, square, width = np.float32(DECAY), np.float32(DECAY**2), b.shape[-1]
    b = np.ascontiguousarray(np.moveaxis(np.where(b > 0, b, 1), -1, 0))
    # partial[i, j]: common sequences of i + 1 symbols so far, within the first j of b.
    partial = np.zeros((SEQUENCE, width + 1, *shape), np.float32)
    equal = np.empty((width, *shape), np.float32)
    for x in np.moveaxis(a, -1, 0):
        np.multiply(x == b, square, out=equal)
        partial[-1, 1:] += equal * partial[-2, :-1]
        for i in reversed(range(SEQUENCE - 1)):
            new = equal * partial[i - 1, :-1] if i else equal
            partial[i, 1:] *= decay
            run = new[0].copy()
            partial[i, 1] += run
            for j in range(1, width):
                run *= decay
                run += new[j]
                partial[i, j + 1] += run
    return partial[-1].sum(0)


def similarity(words: list[bytes], landmarks: list[bytes]) -> np.ndarray:
    """How much of each landmark's letter sequences a word holds, at most 1, times the
    normalised kernel: near 1 for the landmark itself, high for words that contain it or
    spread it out, low for words that share a part."""
    marks = _matrix(landmarks)
    own_marks = sequence_kernel(marks, marks)
    out = np.zeros((len(words), len(landmarks)), np.float32)
    order = np.argsort([len(w) for w in words], kind="stable")
    for low in range(0, len(words), _BLOCK):
        rows = order[low:low + _BLOCK]
        part = _matrix([words[i] for i in rows])
        own = np.maximum(sequence_kernel(part, part), np.float32(1e-12))
        common = sequence_kernel(part[:, None], marks[None])
        out[rows] = (np.minimum(common / own_marks, 1)
                     * common / np.sqrt(own[:, None] * own_marks))
    return out


def landmark_map(landmarks: list[bytes]) -> np.ndarray:
    """The inverse square root of the landmarks' own kernel matrix. Products of similarities
    that it maps approximate the kernel between any two words."""
    near = similarity(landmarks, landmarks).astype(float)
    values, vectors = np.linalg.eigh((near + near.T) / 2)
    return vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T


def _mapped(features: np.ndarray, root: np.ndarray) -> np.ndarray:
    """The features with their similarities to the landmarks mapped by ``root``."""
    rows = features.reshape(len(features), WORST, len(root) + 1)
    return np.concatenate([rows[..., :-1] @ root, rows[..., -1:]], 2).reshape(features.shape)


@dataclass
class ToxicityModel:
    """Landmarks with their map, the weights of a document's mapped features and the scale
    of its score."""
    landmarks: list[bytes]
    root: np.ndarray
    weights: np.ndarray
    slope: float
    base: float

    def score(self, texts: pa.Array, features: Features) -> np.ndarray:
        """Chance that each text is toxic."""
        decision = np.zeros(len(texts))
        if self.landmarks:
            decision = _mapped(features(texts), self.root) @ self.weights[:-1] + self.weights[-1]
        return _logistic(decision * self.slope + self.base)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _words(text: bytes) -> set[bytes]:
    """The distinct words to judge, without the marks in and around them, with spaced-out
    ones joined and long ones in parts."""
    words = {w.translate(None, _GAPS) for w in set(text.split())}
    words.update(m.translate(None, _GAPS) for m in _SPACED.findall(text))
    for word in [w for w in words if len(w) > _PART]:
        words.remove(word)
        words.update(word[i:i + _PART] for i in range(0, len(word) - _PART // 2, _PART // 2))
    return {w for w in words if len(w) >= SEQUENCE}


class Features:
    """For each landmark, and for all together, how similar a text's ``WORST`` most similar
    words are. Remembers words between calls."""

    def __init__(self, landmarks: list[bytes]):
        self._landmarks = landmarks
        self._forget()

    def _forget(self) -> None:
        self._row: dict[bytes, int] = {}
        self._known = np.zeros((_REMEMBERED_WORDS, len(self._landmarks) + 1), np.float32)

    def __call__(self, texts: pa.Array) -> np.ndarray:
        width = len(self._landmarks) + 1
        out = [np.zeros((0, WORST * width), np.float32)]
        for low, high in slices(texts):
            own = [_words((t.as_py() or "").encode().lower()) for t in texts.slice(low, high - low)]
            words = set().union(*own)
            new = [w for w in words if w not in self._row]
            if len(self._row) + len(new) > len(self._known):
                self._forget()
                new = list(words)
                if len(new) > len(self._known):
                    self._known = np.zeros((len(new), len(self._landmarks) + 1), np.float32)
            start = len(self._row)
            self._row.update(zip(new, range(start, start + len(new))))
            near = similarity(new, self._landmarks)
            self._known[start:start + len(new)] = np.column_stack([near, near.max(1)])
            features = np.zeros((high - low, WORST, width), np.float32)
            for i, w in enumerate(own):
                near = self._known[[self._row[x] for x in w]]
                if len(near) > WORST:
                    near = np.partition(near, len(near) - WORST, axis=0)[-WORST:]
                features[i, WORST - len(near):] = np.sort(near, axis=0)
            out.append(features.reshape(high - low, -1))
        return np.concatenate(out)


def _fit_machine(features: np.ndarray, sign: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """A linear machine with squared hinge loss, by Newton steps; the last weight is the
    bias."""
    x = np.hstack([features, np.ones((len(features), 1))])
    ridge = np.diag([0.05] * features.shape[1] + [1e-3])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        miss = sign * (x @ w) < 1
        active, target = x[miss] * cost[miss, None], sign[miss]
        new = np.linalg.solve(ridge + active.T @ x[miss], active.T @ target)
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def _fit_scale(decision: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the label on the decision."""
    x = np.column_stack([decision, np.ones(len(decision))])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2),
                               x.T @ (toxic - p) - 1e-3 * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return max(float(w[0]), 0.0), float(w[1])


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, landmarks: int = 24,
          id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Trains on at most ``max_labelled`` labelled documents, drawn by a hash of their id.

    Each distinct sentence carries its document's label. Words that occur in toxic
    sentences far more often than chance allows, in ever new places, are the positive examples, the most
    frequent others the negative ones. Without labels, or without such words, every
    document gets the share of toxic labels as its score. Null labels and ids are
    ignored; an id with several labels is toxic if one of them says so."""
    spark = docs.sparkSession
    chosen = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).cast("int").alias("toxic"))
              .orderBy(F.xxhash64("_id"), "_id").limit(max_labelled))
    folder = new_run_folder(spark, "toxicity")
    (docs.join(F.broadcast(chosen), F.col(id_col) == F.col("_id"))
     .select("toxic", F.coalesce(F.col(text_col), F.lit("")).alias("text")).write.parquet(folder))
    sample = spark.read.parquet(folder)
    sentences = (sample.select("toxic", F.explode(F.split(F.lower("text"), r"[.!?\n]+")).alias("sentence"))
                 .groupBy("sentence").agg(F.max("toxic").alias("toxic")))
    # A word counts once for each pair of neighbours, so copies of a passage add nothing.
    spelled = sentences.select("toxic", F.filter(F.split("sentence", r"[^\p{L}]+"), lambda w: w != "").alias("w"))
    placed = spelled.where(F.size("w") > 0).select("toxic", F.explode(F.transform("w", lambda w, i: F.struct(
        w.alias("word"), F.slice(F.concat(F.array(F.lit("")), "w", F.array(F.lit(""))), i + 1, 3).alias("place")))).alias("x"))
    words = (placed.select("toxic", "x.word", "x.place").where(F.length("word") >= SEQUENCE)
             .groupBy("word", "place").agg((F.avg("toxic") >= 0.5).cast("int").alias("toxic"))
             .select("toxic", F.explode(F.array_distinct(F.concat(F.array("word"), F.transform(
                 F.array(*map(F.lit, _STEMS)), lambda n: F.substring("word", F.lit(1), n))))).alias("word"))
             .groupBy("word").agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("n")))
    words.write.parquet(f"{folder}-words")
    words = spark.read.parquet(f"{folder}-words")
    totals = words.agg(F.sum("bad") / F.sum("n")).first()[0]
    share = min(max(totals or 0.0, 1e-6), 1 - 1e-6)
    rate = (F.col("bad") + 0.5) / (F.col("n") + 1)
    gain = F.col("bad") * F.log(rate / share) + (F.col("n") - F.col("bad")) * F.log((1 - rate) / (1 - share))
    # Beyond chance even for the best of all words (Bonferroni), and mostly toxic.
    count = max(words.where("n >= 3").count(), 1)
    insults = (words.withColumn("gain", gain).where((rate > 0.5) & (gain > float(np.log(count) + 4)))
               .orderBy(F.desc("gain"), "word").limit(500).collect())
    chosen_marks = _different([(r.word, r.gain) for r in insults], landmarks)
    if chosen_marks:
        def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            features = Features(chosen_marks)
            for batch in batches:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(list(features(batch.column(1))), pa.list_(pa.float32()))],
                    ["toxic", "features"])

        seen = (sample.repartition(spark.sparkContext.defaultParallelism)
                .mapInArrow(featured, "toxic int, features array<float>").toArrow())
        x = seen.column("features").combine_chunks().values.to_numpy().reshape(seen.num_rows, -1)
        root = landmark_map(chosen_marks)
        x = _mapped(x.astype(float), root)
        toxic = seen.column("toxic").to_numpy().astype(float)
        weights = _fit_machine(x, 2 * toxic - 1, np.ones(len(x)))
        return ToxicityModel(chosen_marks, root, weights, *_fit_scale(x @ weights[:-1] + weights[-1], toxic))
    mean = min(max(sample.agg(F.avg("toxic")).first()[0] or 0.0, 1e-9), 1 - 1e-9)
    return ToxicityModel([], np.zeros((0, 0)), np.zeros(1), 0.0, float(np.log(mean / (1 - mean))))


def _different(words: list[tuple[str, float]], most: int) -> list[bytes]:
    """The first words, each with its gain, that are not variants of earlier ones. Of a
    word and its beginnings, the longest that gains nearly as much stands for all."""
    chosen: list[tuple[str, float]] = []
    for word, gain in words:
        kin = [i for i, (c, _) in enumerate(chosen) if c.startswith(word) or word.startswith(c)]
        if not kin:
            chosen.append((word, gain))
        elif word.startswith(chosen[kin[0]][0]) and gain >= 0.8 * chosen[kin[0]][1]:
            chosen[kin[0]] = word, chosen[kin[0]][1]
    return [w.encode() for w, _ in chosen[:most]]


def score_documents(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                    text_col: str = "text", threshold: float = 0.7) -> DataFrame:
    """``doc_id``, the ``score`` of every whole text (0 to 1, null texts are empty) and
    ``predicted`` (1 from ``threshold`` on)."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features(model.landmarks)
        for batch in batches:
            score = model.score(batch.column(1), features)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(score.astype(float)),
                 pa.array((score >= threshold).astype(np.int32))], ["doc_id", "score", "predicted"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(judge, f"doc_id {kind}, score double, predicted int")


def without_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text",
                  threshold: float = 0.7) -> DataFrame:
    """The documents, with all their columns, that score below ``threshold``."""
    place = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features(model.landmarks)
        for whole in batches:
            for low, high in slices(whole.column(place)):
                batch = whole.slice(low, high - low)
                yield batch.filter(pa.array(model.score(batch.column(place), features) < threshold))

    return docs.mapInArrow(keep, docs.schema)


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, from 0, by the CRC-32 of its id as text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds
