"""Language of a document as a mixture inferred by expectation-maximisation.

A model holds the log-free likelihoods of hashed letter trigrams for each
language. A document's trigrams are seen as drawn from a mixture of languages;
expectation-maximisation finds its proportions. Languages enter the mixture
one at a time, each only if the likelihood gains more than a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docflow.llm.text import slices

#: Trigrams are hashed into this many classes.
CLASSES = 1 << 16
#: Prediction for a document without letters.
UNDETERMINED = "und"
_LETTER: np.ndarray | None = None


def _letters() -> np.ndarray:
    """Whether a code point is a letter; made once for each process."""
    global _LETTER
    if _LETTER is None:
        _LETTER = np.array([chr(i).isalpha() for i in range(0x110000)])
    return _LETTER


def trigrams(text: str | None) -> Iterator[np.ndarray]:
    """Classes of the letter trigrams of the whole text, lower-cased, part by part.

    Every run of other characters counts as one blank, which a trigram may
    begin, end or have in the middle.
    """
    for part in slices(text or ""):
        points = np.frombuffer(f" {part.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
        points = np.where(_letters()[points], points, 32)
        points = points[np.concatenate(([True], (points[1:] != 32) | (points[:-1] != 32)))].astype(np.uint64)
        if len(points) >= 3:
            mixed = points[:-2] * np.uint64(0x9E3779B1) + points[1:-1] * np.uint64(0x85EBCA6B) + points[2:] * np.uint64(0xC2B2AE35)
            yield (mixed * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.int64)


def trigram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Classes and counts of the :func:`trigrams` of the whole text."""
    parts = trigrams(text)
    first, more = next(parts, np.zeros(0, np.int64)), next(parts, None)
    if more is None and len(first) < CLASSES // 4:
        return np.unique(first, return_counts=True)
    total = np.bincount(first, minlength=CLASSES)
    while more is not None:
        total += np.bincount(more, minlength=CLASSES)
        more = next(parts, None)
    return (kept := np.flatnonzero(total)), total[kept]


def fit(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their trigram likelihoods, from ``text`` and ``lang``.

    Every row counts; those without a text or language are passed over. The
    result has :data:`CLASSES` rows and a column for each language.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for frame in frames:
            for lang, texts in frame.groupby("lang")["text"]:
                total = totals.setdefault(lang, np.zeros(CLASSES, np.int64))
                waiting, size = [], 0
                for text in texts:
                    for classes in trigrams(text):
                        waiting.append(classes)
                        size += len(classes)
                        if size > CLASSES:
                            total += np.bincount(np.concatenate(waiting), minlength=CLASSES)
                            waiting, size = [], 0
                if waiting:
                    total += np.bincount(np.concatenate(waiting), minlength=CLASSES)
        for lang, total in totals.items():
            # A text without letters names its language too.
            kept = np.flatnonzero(total) if total.any() else np.zeros(1, np.int64)
            yield pd.DataFrame({"lang": lang, "class": kept, "n": total[kept]})

    counts = labelled.mapInPandas(counted, "lang string, class long, n long").groupBy("lang", "class").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    likelihood = np.full((CLASSES, len(languages)), 0.1)
    likelihood[counts["class"], counts["lang"].map(languages.index).astype(int)] += counts["n"]
    return languages, likelihood / likelihood.sum(0)


def proportions(counts: np.ndarray, likelihood: np.ndarray, penalty: float = 0.05, rounds: int = 20) -> np.ndarray:
    """Share of each language in trigrams seen ``counts`` times with the given likelihoods.

    Starts from the single best language. Another language enters if it lifts
    the log-likelihood by over ``penalty`` for each trigram (ten at least:
    neighbouring trigrams overlap and a short text proves little). By
    concavity the gain can't exceed the slope towards the best newcomer, so
    most documents need no expectation-maximisation at all.
    """
    n, languages = counts.sum(), likelihood.shape[1]
    alone = counts @ np.log(likelihood)
    shares = np.zeros(languages)
    shares[alone.argmax()] = 1
    reached, price = alone.max(), max(10.0, penalty * n)
    while (shares > 0).sum() < languages:
        mixture = likelihood @ shares
        slope = np.where(shares > 0, -np.inf, (counts / mixture) @ likelihood - n)
        if slope.max() <= price:
            break
        trial = np.where(shares > 0, shares, 0) * 0.8
        trial[slope.argmax()] = 0.2
        used = np.flatnonzero(trial)
        part, share = likelihood[:, used], trial[used]
        for _ in range(rounds):
            share = share * ((counts / (part @ share)) @ part) / n
        gained = counts @ np.log(part @ share)
        if gained - reached <= price:
            break
        shares = np.zeros(languages)
        shares[used], reached = share, gained
    return shares


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """``docs`` with ``lang_pred``, the language of the largest share, and ``score``, that share.

    Only ``text`` is looked at. A text that is null or has no letters gets
    :data:`UNDETERMINED` and 0, as does every text if the model knows no
    language. Columns of these names that ``docs`` already has are replaced.
    """
    languages, likelihood = model
    shared = docs.sparkSession.sparkContext.broadcast(likelihood)  # CLASSES rows, a column for each language

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = []
        for text in texts:
            classes, counts = trigram_counts(text)
            if not len(counts) or not languages:
                found.append((UNDETERMINED, 0.0))
                continue
            shares = proportions(counts, shared.value[classes])
            found.append((languages[shares.argmax()], min(1.0, float(shares.max()))))
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    predicted = docs.withColumn("__language", predict("text"))
    return predicted.withColumns({name: F.col(f"__language.{name}") for name in ("lang_pred", "score")}).drop("__language")
