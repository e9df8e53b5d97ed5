"""Toxicity of texts by a small convolutional network over hashed word embeddings.

A word's embedding is the sum of those of its whole form and of its beginnings,
so that inflected forms of a stem share what is learnt. Filters of several
widths slide over the words, and each passes on its largest responses in the
whole text (max pooling, the few largest instead of one, as a single odd word
proves less than several). A logistic layer turns them into a score.

The network is trained on all labelled texts: tasks train copies of it on their
own texts, which are averaged after every pass. Each language, told from the
text alone, has a threshold of its own; scores are shifted so that every
threshold lies at 0.5.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.llm import language
from docflow.llm.text import slices
from docflow.operators.joins import broadcast_if_small
from docflow.session import stage

#: Word forms are hashed into two to the power of this many embeddings.
BITS = 18
#: A word counts as a whole and by this many first letters.
BEGINNINGS = (5, 7)
WIDTHS, FILTERS, SIZE, LARGEST = (1, 2, 3), 8, 8, 3
#: Up to so many texts are learnt from by a single task; k times as many are shared by about the square root of k tasks.
PER_TASK = 8000
_BASE, _MIX = 0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9
_PAD = max(WIDTHS) - 1
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _powers_up_to(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse; made once for the longest text so far."""
    global _powers
    if len(_powers[0]) < size:
        made = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            made.append(np.cumprod(steps, dtype=np.uint64))
        _powers = made[0], made[1]
    return _powers


def word_forms(text: str) -> np.ndarray:
    """For each word of a text, in order, the numbers of its forms: the whole word and its beginnings.

    Words are runs of letters, in lower case. All hashes come from one running
    sum over the letters.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = (points >= 97) & (points <= 122) | (points >= 0xC0) & ((points < 0x2000) | (points > 0x206F))
    edges = np.flatnonzero(np.diff(letters, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    power, inverse = _powers_up_to(len(points) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(points * power[:len(points)], dtype=np.uint64)))
    forms = np.empty((len(starts), 1 + len(BEGINNINGS)), np.int64)
    for place, length in enumerate((None, *BEGINNINGS)):
        until = ends if length is None else np.minimum(ends, starts + length)
        hashed = (sums[until] - sums[starts]) * inverse[starts] + np.uint64(place)
        hashed = (hashed ^ (hashed >> np.uint64(31))) * np.uint64(_MIX)
        forms[:, place] = (hashed >> np.uint64(64 - BITS)).astype(np.int64)
    return forms


class Network:
    """Embeddings of word forms, filters over words and the logistic layer."""

    def __init__(self, seed: int = 5):
        random = np.random.RandomState(seed)
        self.embeddings = np.zeros((1 << BITS, SIZE), np.float32)
        self.filters = [random.normal(0, 0.5, (width, SIZE, FILTERS)).astype(np.float32) for width in WIDTHS]
        self.weights = np.full((len(WIDTHS), LARGEST, FILTERS), 0.3, np.float32)
        self.bias = -2.0

    def responses(self) -> tuple[np.ndarray, np.ndarray]:
        """The embeddings, and what turns a word's into its response to every filter at each of its places."""
        return self.embeddings, np.concatenate([part for one in self.filters for part in one], 1)

    def logit(self, text: str, responses: tuple[np.ndarray, np.ndarray]) -> float:
        """Evidence that a whole text is toxic. Parts of long texts overlap by a filter's width."""
        embeddings, table = responses
        before = np.zeros((_PAD, SIZE), np.float32)
        largest = np.zeros((len(WIDTHS), FILTERS, LARGEST), np.float32)
        for part in slices(text, 100_000):
            forms = word_forms(part)
            if not len(forms):
                continue
            words = embeddings.take(forms[:, 0], 0)
            for place in range(1, forms.shape[1]):
                words += embeddings.take(forms[:, place], 0)
            words = np.concatenate((before, words))
            before, rows, row = words[-_PAD:], table.T @ words.T, 0
            for number, width in enumerate(WIDTHS):
                found = 0
                for place in range(width):
                    at = _PAD + 1 - width + place
                    found = found + rows[row:row + FILTERS, at:at + len(forms)]
                    row += FILTERS
                found = np.concatenate((largest[number], found), 1)
                found.partition(found.shape[1] - LARGEST, 1)
                largest[number] = found[:, -LARGEST:]
            largest.sort(2)
        return float((largest.transpose(0, 2, 1) * self.weights).sum() + self.bias)


class Learner:
    """A network in training, as rows of :data:`SIZE` numbers, so that copies of it can be averaged row by row.

    The first row is an empty word, then come the embeddings of the ``known``
    forms, the filters (all as wide as the widest, whose places they needn't
    use), the weights of the logistic layer and its bias. Steps follow the
    running sum of squared gradients (Adagrad), kept for each number.
    """

    PLACES, COUNT, PART = max(WIDTHS), len(WIDTHS) * FILTERS, 50_000
    #: Which places of the filters are in use.
    USED = np.repeat([[place >= max(WIDTHS) - width for width in WIDTHS] for place in range(max(WIDTHS))], FILTERS, axis=1)[..., None]

    def __init__(self, known: np.ndarray, toxic_share: float, seed: int = 5):
        random, start = np.random.RandomState(seed), Network(seed)
        self.known, self.share = known, min(max(toxic_share, 0.02), 0.98)
        kernel = random.normal(0, 0.5, (self.PLACES * self.COUNT, SIZE)) * self.USED.reshape(-1, 1)
        weights = start.weights.transpose(0, 2, 1).reshape(-1, SIZE)
        bias = np.full((1, SIZE), start.bias)
        self.rows = np.concatenate((np.zeros((1, SIZE)), random.normal(0, 0.1, (len(known), SIZE)), kernel, weights, bias)).astype(np.float32)
        self.squares = np.full_like(self.rows, 1e-3)

    def layers(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Views of the filters (place, filter, size), the weights (filter, rank of the response) and the bias."""
        begin = 1 + len(self.known)
        end = begin + self.PLACES * self.COUNT
        return self.rows[begin:end].reshape(self.PLACES, self.COUNT, SIZE), self.rows[end:-1].reshape(self.COUNT, LARGEST), self.rows[-1, :1]

    def row_of_forms(self) -> np.ndarray:
        """The row of each form; forms that aren't known are empty words."""
        rows = np.zeros(1 << BITS, np.int32)
        rows[self.known] = np.arange(1, len(self.known) + 1)
        return rows

    def strongest(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The largest responses of each filter in a whole text, ascending, and the rows of the words under it there."""
        kernel, each = self.layers()[0].reshape(-1, SIZE), np.arange(self.COUNT)
        empty = np.zeros((_PAD if len(words) else _PAD + 1, 1 + len(BEGINNINGS)), np.int32)
        words, values, under = np.concatenate((empty, words)), [], []
        for start in range(0, len(words) - _PAD, self.PART):
            part = words[start:start + self.PART + _PAD]
            vectors = self.rows.take(part[:, 0], 0)
            for place in range(1, part.shape[1]):
                vectors += self.rows.take(part[:, place], 0)
            shown, size = (kernel @ vectors.T).reshape(self.PLACES, self.COUNT, -1), len(part) - _PAD
            found = shown[0, :, :size]
            for place in range(1, self.PLACES):
                found += shown[place, :, place:place + size]
            for _ in range(LARGEST):
                at = found.argmax(1)
                values.append(found[each, at])
                under.append(part[at[:, None] + np.arange(self.PLACES)])
                found[each, at] = -1
        value, under = np.maximum(np.stack(values[::-1], 1), 0), np.stack(under[::-1], 1)
        if len(values) > LARGEST:
            order = value.argsort(1, kind="stable")[:, -LARGEST:]
            value, under = value[each[:, None], order], under[each[:, None], order]
        return value, under

    def step(self, texts: list[np.ndarray], toxic: np.ndarray, rate: float = 0.1) -> None:
        """Learn from the rows of the words of some texts. Both classes weigh the same in all."""
        value, under = map(np.stack, zip(*map(self.strongest, texts)))
        kernel, weights, bias = self.layers()
        guess = 1 / (1 + np.exp(-np.clip((value * weights).sum((1, 2)) + bias, -30, 30)))
        wrong = (guess - toxic) * np.where(toxic, 0.5 / self.share, 0.5 / (1 - self.share)) / len(texts)
        slope = (wrong[:, None, None] * weights * (value > 0)).astype(np.float32)
        seen = self.rows[under].sum(-2)
        of_kernel = np.einsum("nfk,nfkps->pfs", slope, seen, optimize=True) * self.USED
        of_bias = np.zeros((1, SIZE))
        of_bias[0, 0] = wrong.sum()
        layers = np.concatenate((of_kernel.reshape(-1, SIZE), (wrong[:, None, None] * value).sum(0).reshape(-1, SIZE), of_bias))
        moved = np.nonzero((under > 0) & (slope != 0)[..., None, None] & self.USED[:, :, 0].T[:, None, :, None])
        if len(moved[0]):
            text, one, rank, place, _ = moved
            change = slope[text, one, rank, None] * kernel[place, one]
            rows = under[moved]
            order = rows.argsort(kind="stable")
            rows, starts = np.unique(rows[order], return_index=True)
            self._move(rows, np.add.reduceat(change[order], starts), rate)
        self._move(slice(1 + len(self.known), None), layers, rate)
        np.maximum(weights, 0, out=weights)

    def _move(self, rows, change: np.ndarray, rate: float) -> None:
        self.squares[rows] += change ** 2
        self.rows[rows] -= rate * change / np.sqrt(self.squares[rows])

    def network(self) -> Network:
        """The network as learnt so far."""
        net, (kernel, weights, bias) = Network(), self.layers()
        net.embeddings[self.known] = self.rows[1:1 + len(self.known)]
        net.filters = [kernel[self.PLACES - width:, number * FILTERS:(number + 1) * FILTERS].transpose(0, 2, 1) for number, width in enumerate(WIDTHS)]
        net.weights = weights.reshape(len(WIDTHS), FILTERS, LARGEST).transpose(0, 2, 1)
        net.bias = float(bias[0])
        return net


def known_forms(texts: DataFrame, seen_in: int = 4) -> np.ndarray:
    """Forms found in at least ``seen_in`` texts. With rarer ones a network would learn texts by heart."""
    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << BITS, np.int64)
        for frame in frames:
            for text in frame["text"]:
                found = np.zeros(1 << BITS, bool) if len(text) > 1 << BITS else None
                for part in slices(text, 100_000):
                    forms = word_forms(part).ravel()
                    if found is None:
                        total[np.unique(forms)] += 1
                    else:
                        found[forms] = True
                if found is not None:
                    total += found
        yield pd.DataFrame({"form": (kept := np.flatnonzero(total)), "n": total[kept]})

    counts = texts.select("text").mapInPandas(counted, "form long, n long").groupBy("form").agg(F.sum("n").alias("n"))
    return np.sort(counts.where(F.col("n") >= seen_in).select("form").toPandas()["form"].to_numpy(np.int64))  # one of 2 ** BITS at most


def train(texts: DataFrame) -> Network:
    """A network trained on every row of ``texts`` (``text``, and ``toxic``, 1 or 0), in random order.

    Each task trains a copy on texts of its own. After every pass the copies are
    averaged, each embedding over the tasks that met its form. A copy is about
    as large however many texts it has seen, so the number of tasks grows with
    the square root of the texts: what they exchange grows more slowly than the
    input. Few texts are passed over more often than many.
    """
    size, toxic = texts.agg(F.count(F.lit(1)), F.avg("toxic")).first()
    if not size:
        return Network()
    texts, spark = texts.select("text", "toxic").coalesce(math.ceil(math.sqrt(size / PER_TASK))), texts.sparkSession
    learner = Learner(known_forms(texts), toxic)
    columns = [f"{kind}{place}" for kind in "vs" for place in range(SIZE)]
    for number in range(min(10, max(2, 30_000 // size))):
        shared = spark.sparkContext.broadcast(learner)  # a row for each known form

        def learn(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            own = copy.deepcopy(shared.value)
            row_of = own.row_of_forms()
            for frame in frames:
                frame = frame.sample(frac=1, random_state=number)
                for start in range(0, len(frame), 32):
                    some = frame[start:start + 32]
                    words = [np.concatenate([row_of[word_forms(part)] for part in slices(text, 100_000)]) for text in some["text"]]
                    own.step(words, some["toxic"].to_numpy() == 1)
            moved = np.flatnonzero((own.squares != shared.value.squares).any(1))
            # Rounded to a binary fraction, sums are exact, whatever their order.
            values = np.round(np.concatenate((own.rows[moved], own.squares[moved]), 1).astype(float) * 2**30) / 2**30
            yield pd.DataFrame(values, columns=columns).assign(row=moved)

        averages = texts.mapInPandas(learn, ", ".join(f"{name} double" for name in columns) + ", row long")
        averages = averages.groupBy("row").agg(*[F.avg(name).alias(name) for name in columns]).toPandas()
        learner.rows[averages["row"]] = averages[columns[:SIZE]]
        learner.squares[averages["row"]] = averages[columns[SIZE:]]
        shared.destroy()
    return learner.network()


def threshold(logits: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> float:
    """The cut between two classes that gets most texts right, a clean text counting as two toxic ones.

    ``toxic`` and ``clean`` count the texts with each of the ascending
    ``logits``. Both classes weigh the same otherwise. Of equally good cuts,
    the one in the widest gap.
    """
    right = 2 * np.cumsum(clean) / max(1, clean.sum()) - np.cumsum(toxic) / max(1, toxic.sum())
    gaps = np.append(np.diff(logits), 1.0)
    best = np.where(right >= right.max() - 1e-9, gaps, -1).argmax()
    return float(logits[best] + gaps[best] / 2)


class Model:
    """A network with a threshold for each language, and what tells languages apart."""

    def __init__(self, network: Network, languages: tuple[list[str], np.ndarray], thresholds: dict[str | None, float]):
        self.network, self.languages, self.thresholds = network, languages, thresholds


def logits_udf(network: Network, spark: SparkSession):
    """A column function: the evidence of ``network`` that a whole text is toxic; null counts as empty."""
    shared = spark.sparkContext.broadcast(network)  # a row for each form

    @F.pandas_udf("double")
    def logits(texts: pd.Series) -> pd.Series:
        net, responses = shared.value, shared.value.responses()
        return pd.Series([net.logit(text or "", responses) for text in texts], dtype=float)

    return logits


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """A model from ``docs`` (``doc_id, text, lang``) and ``labels`` (``doc_id, toxic``, 1 or 0).

    All labelled documents are learnt from, copies once. A quarter of them, by
    a hash of the text, sets the thresholds (to a hundredth), the others train
    the network. A language with fewer than five of either class in that
    quarter shares the threshold of all. Rows with nulls are passed over.
    Without texts of both classes, every text gets a low score.
    """
    languages = language.fit(docs)
    labels = labels.select("doc_id", "toxic").where("doc_id is not null and toxic in (0, 1)").distinct()
    texts = docs.select("doc_id", "text", "lang").where("text is not null").join(broadcast_if_small(labels), "doc_id")
    texts = texts.groupBy("text").agg(F.max("toxic").alias("toxic"), F.max("lang").alias("lang"))
    texts = stage(texts.withColumn("place", F.xxhash64("text")).sortWithinPartitions("place"), "labelled_texts")
    aside = F.pmod("place", F.lit(4)) == 0
    network = train(texts.where(~aside))
    logit = F.round(logits_udf(network, docs.sparkSession)("text"), 2)
    # A row for each language and hundredth.
    counts = texts.where(aside).groupBy("lang", logit.alias("logit")).agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean")).toPandas()

    def cut(some: pd.DataFrame) -> float:
        some = some.groupby("logit")[["toxic", "clean"]].sum()
        return threshold(some.index.to_numpy(), some["toxic"].to_numpy(), some["clean"].to_numpy())

    if not counts["toxic"].sum() or not counts["clean"].sum():
        return Model(network, languages, {None: 2.0 + max([0.0, *counts["logit"]])})
    thresholds: dict[str | None, float] = {None: cut(counts)}
    for name, some in counts.groupby("lang"):
        if min(some["toxic"].sum(), some["clean"].sum()) >= 5:
            thresholds[name] = cut(some)
    return Model(network, languages, thresholds)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1; toxic texts have 0.5 or more.

    Only the whole ``text`` is looked at; null counts as empty. A column of
    that name that ``docs`` already has is replaced.
    """
    logits = logits_udf(model.network, docs.sparkSession)
    told = language.identify(docs.select(F.struct("*").alias("__row"), "text"), model.languages)
    cut = F.lit(model.thresholds[None])
    for name, value in model.thresholds.items():
        if name is not None:
            cut = F.when(F.col("lang_pred") == name, value).otherwise(cut)
    scored = told.select("__row", (1 / (1 + F.exp(cut - logits("text")))).alias("__score"))
    return scored.select("__row.*", "__score").withColumn("score", F.col("__score")).drop("__score")
