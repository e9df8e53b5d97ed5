"""Speaker roles of plain-text transcripts, recovered by a hidden Markov model.

Transcripts mark speakers in many ways and sometimes not at all. Each line is
reduced to what it shows: the kind of marker it opens with, whether a blank
line precedes it, and its rough length. The hidden state of a line is its
speaker's role and whether it opens a turn. Viterbi's algorithm finds the
likeliest course of states through the whole transcript, so an unmarked turn
is recovered from its surroundings.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
#: Speaker names in markers, and the role each stands for.
SPEAKERS = {
    "system": "system", "instructions": "system", "context": "system",
    "user": "user", "human": "user", "customer": "user", "q": "user", "question": "user",
    "assistant": "assistant", "ai": "assistant", "bot": "assistant", "agent": "assistant", "a": "assistant", "answer": "assistant",
}
#: Words before a colon or in a heading that label a text rather than name a speaker.
LABELS = frozenset("note notes warning example summary todo tip edit update ps step source sources conclusion introduction".split())
_MARKER = re.compile(r"\s*(?:<\|(\w+)\|>|\[(\w+)\]:?|#{1,4} *(\w+):?\s*$|\**(\w{1,20})\**:\**(?=\s|$))\s*")
_KINDS = (*ROLES, "name", "none")
_STATES = [(role, opens) for role in ROLES for opens in (True, False)]
_FEATURES = len(_KINDS) * 2 * 4


def speaker(line: str) -> str:
    """The name in a line's speaker marker, in lower case; empty if there is none."""
    found = _MARKER.match(line)
    return next(filter(None, found.groups())).lower() if found else ""


def marker(line: str) -> tuple[str, int]:
    """Kind of speaker marker a line opens with, and where the text after it begins.

    A marker with a known speaker has that role as its kind, any other name
    is ``name``, and a line without a marker is ``none``.
    """
    found = _MARKER.match(line)
    if not found:
        return "none", 0
    return SPEAKERS.get(next(filter(None, found.groups())).lower(), "name"), found.end()


def features(lines: list[str]) -> list[int]:
    """What each line shows, as one number."""
    shown, gap = [], True
    for line in lines:
        size = len(line.strip())
        kind = _KINDS.index(marker(line)[0])
        shown.append((kind * 2 + gap) * 4 + (size > 0) + (size > 30) + (size > 200))
        gap = not size
    return shown


class Model:
    """Log-probabilities of first states, state changes and what lines show, from counts."""

    def __init__(self, first: np.ndarray, change: np.ndarray, show: np.ndarray):
        self.first, self.change, self.show = (np.log((counts + 0.05) / (counts + 0.05).sum(-1, keepdims=True)) for counts in (first, change, show))

    def states(self, shown: list[int]) -> list[tuple[str, bool]]:
        """The likeliest state of each line."""
        if not shown:
            return []
        score, back = self.first + self.show[:, shown[0]], []
        for feature in shown[1:]:
            ways = score[:, None] + self.change
            back.append(ways.argmax(0))
            score = ways.max(0) + self.show[:, feature]
        course = [int(score.argmax())]
        for best in reversed(back):
            course.append(int(best[course[-1]]))
        return [_STATES[state] for state in reversed(course)]


def fit(labelled: DataFrame, most: int = 5000) -> Model:
    """A model from transcripts whose ``lines`` have a known ``text, role, opens``.

    About ``most`` transcripts are read, picked by a hash of their lines.
    Counts come back as one small row for each task. Rows with null lines or
    unknown roles are passed over.
    """
    labelled = labelled.select("lines").where("lines is not null")
    rate = min(1.0, most / max(1, labelled.count()))
    sample = labelled.where(F.shiftrightunsigned(F.xxhash64("lines"), 1) <= F.lit(rate * 2.0**63))
    sizes = (len(_STATES), len(_STATES) ** 2, len(_STATES) * _FEATURES)

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(sum(sizes), np.int64)
        for frame in frames:
            for lines in frame["lines"]:
                if any(line["role"] not in ROLES or line["text"] is None for line in lines):
                    continue
                states = [_STATES.index((line["role"], bool(line["opens"]))) for line in lines]
                counts[states[:1]] += 1
                for before, after in zip(states, states[1:]):
                    counts[sizes[0] + before * len(_STATES) + after] += 1
                for state, shown in zip(states, features([line["text"] for line in lines]), strict=True):
                    counts[sizes[0] + sizes[1] + state * _FEATURES + shown] += 1
        yield pd.DataFrame({"place": np.flatnonzero(counts), "n": counts[counts > 0]})

    total = np.zeros(sum(sizes))
    for place, n in sample.mapInPandas(counted, "place int, n long").groupBy("place").agg(F.sum("n")).collect():
        total[place] = n
    first, change, show = np.split(total, np.cumsum(sizes)[:-1])
    return Model(first, change.reshape(len(_STATES), -1), show.reshape(len(_STATES), -1))


def turns(transcript: str | None, model: Model) -> list[tuple[str, str]]:
    """Role and text of each turn, without speaker markers and outer blanks. Empty turns are left out.

    A marker is cut off if it names a known speaker, or a name that opens
    several turns of the transcript. Anything else that looks like one, such
    as "Note:", "[1]" or a heading, belongs to the turn.
    """
    lines = (transcript or "").split("\n")
    states = model.states(features(lines))
    starts = {at for at, (role, opens) in enumerate(states) if opens or not at or states[at - 1][0] != role}
    names = Counter(speaker(lines[at]) for at in starts)
    found: list[tuple[str, list[str]]] = []
    for at, (line, (role, _)) in enumerate(zip(lines, states, strict=True)):
        if at in starts:
            found.append((role, []))
            name = speaker(line)
            if name in SPEAKERS or name.isalpha() and name not in LABELS and names[name] > 1:
                line = line[marker(line)[1]:]
        found[-1][1].append(line)
    return [(role, text) for role, part in found if (text := "\n".join(part).strip())]


def render(parts: list[tuple[str, str]]) -> str:
    """Canonical form: a role tag, the text and an end tag for each turn."""
    return "".join(f"<|{role}|>\n{text}\n<|end|>\n" for role, text in parts)


def parse_transcripts(transcripts: DataFrame, model: Model) -> DataFrame:
    """``transcripts`` with ``turns`` (role and text) and their canonical ``rendered`` form, from ``transcript``.

    Null and blank transcripts have no turns and an empty form. Columns of
    these names that the table already has are replaced.
    """
    @F.pandas_udf("turns array<struct<role:string,text:string>>, rendered string")
    def parsed(texts: pd.Series) -> pd.DataFrame:
        found = [turns(text, model) for text in texts]
        return pd.DataFrame({"turns": [[{"role": role, "text": text} for role, text in one] for one in found], "rendered": [render(one) for one in found]})

    done = transcripts.withColumn("__parsed", parsed("transcript"))
    return done.withColumns({name: F.col(f"__parsed.{name}") for name in ("turns", "rendered")}).drop("__parsed")
