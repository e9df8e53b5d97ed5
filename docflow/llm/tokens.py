"""Token ids and counts of whole texts, exactly as the tokenizer's library gives them.

Two ways keep this fast and bounded without changing the result:

* A tokenizer that drops white space treats the pieces between blanks apart,
  so the ids of pieces seen before are remembered. If it also folds case and
  parts letters from punctuation, new pieces share the ids of their word.
* A huge document is encoded in overlapping chunks. Two neighbours are spliced
  where both begin a word at the same place of the overlap, away from cut
  edges; from there on both see the same text and so give the same tokens. If
  there is no such place, the overlap is widened.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from docflow.llm.text import slices

#: Documents of more code points are encoded in overlapping chunks.
HUGE = 50_000
_EDGE = 64  # characters near a cut edge whose tokens aren't trusted; longer than any special token
#: Pieces, and words, whose ids are remembered: about 400 MB for each process. Fewer take less memory and more time.
REMEMBERED = 600_000
#: A word of Latin letters (none of them combining) and the punctuation after it.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")


class Memory:
    """A mapping of strings to ids that forgets what wasn't used for long."""

    def __init__(self, limit: int):
        self.limit, self.recent, self.older = limit, {}, {}

    def missing(self, keys: set[str]) -> set[str]:
        """Those of ``keys`` that aren't known; the others become recent."""
        new = keys.difference(self.recent)
        known = new.intersection(filter(self.older.__contains__, new))
        self.recent.update((key, self.older[key]) for key in known)
        return new - known

    def trim(self) -> None:
        if len(self.recent) > self.limit:
            self.recent, self.older = {}, self.recent


class JsonTokenizer:
    """A tokenizer of the ``tokenizers`` library, without begin, end or padding tokens."""

    def __init__(self, path: str, remember: int = REMEMBERED):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks share the machine already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.pieces, self.words = Memory(remember), Memory(remember)
        probe = {text: self._encode(text).ids for text in ("Ab, c", "Ab,", "ab", ",", "c", " \n ")}
        self.splits_at_blanks = probe["Ab, c"] == probe["Ab,"] + probe["c"] and not probe[" \n "]
        self.folds_case = self.splits_at_blanks and probe["Ab,"] == probe["ab"] + probe[","]

    def _encode(self, text: str):
        return self.tokenizer.encode(text, add_special_tokens=False)

    def ids(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers.

        Giving many texts at once is faster, as their new pieces are learnt together.
        """
        if not self.splits_at_blanks:
            return [array("I", self._encode(text).ids).tobytes() for text in texts]
        found: list[list[bytes]] = [[] for _ in texts]
        parts = ((number, part) for number, text in enumerate(texts) for part in slices(text, 200_000))
        group, length = [], 0
        for number, part in parts:
            group.append((number, part))
            length += len(part)
            if length > 1_000_000:
                self._remembered(group, found)
                group, length = [], 0
        self._remembered(group, found)
        return [ids[0] if len(ids) == 1 else b"".join(ids) for ids in found]

    def _remembered(self, group: list[tuple[int, str]], found: list[list[bytes]]) -> None:
        """Append the ids of the numbered texts in ``group`` to their lists in ``found``."""
        pieces = " ".join([part for _, part in group]).replace("\n", " ").split(" ")
        self._learn(self.pieces.missing(set(pieces)))
        known, at = list(map(self.pieces.recent.__getitem__, pieces)), 0
        for number, part in group:
            end = at + part.count(" ") + part.count("\n") + 1
            found[number].append(b"".join(known[at:end]))
            at = end
        self.pieces.trim()
        self.words.trim()

    def _learn(self, pieces: set[str]) -> None:
        plain, others, match = [], [], _PLAIN.fullmatch
        for piece in pieces:
            if self.folds_case and (found := match(piece)):
                word, after = found.groups()
                lower = word.lower()
                plain.append((piece, piece if lower == piece else lower, after))  # one string in both memories
            else:
                others.append(piece)
        new = list(self.words.missing({word for _, word, _ in plain}))
        if new:
            encoded = self._encode(" ".join(new))
            ids: list[array] = [array("I") for _ in new]
            for token, word in zip(encoded.ids, encoded.word_ids, strict=True):
                ids[word].append(token)
            self.words.recent.update((word, part.tobytes()) for word, part in zip(new, ids, strict=True))
        others += self.pieces.missing({after for _, _, after in plain}.difference(others))
        for piece, encoded in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            self.pieces.recent[piece] = array("I", encoded.ids).tobytes()
        words, ends = self.words.recent, self.pieces.recent
        ends.update([(piece, words[word] + ends[after]) for piece, word, after in plain])

    def counts(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text."""
        short = iter(self.ids([text for text in texts if len(text) <= HUGE]))
        return [len(next(short)) // 4 if len(text) <= HUGE else self.count_in_chunks(text) for text in texts]

    def count_in_chunks(self, text: str, chunk: int = 16_384, overlap: int = 256) -> int:
        """Number of tokens of a huge text, encoding about ``chunk`` characters at a time.

        ``start`` is always a place where the whole text begins a word too, so
        the tokens from there to shortly before ``end`` are settled.
        """
        total, start, end = 0, 0, min(chunk, len(text))
        tokens, words = self._places(text, start, end)
        while end < len(text):
            wide = overlap
            while True:
                again = max(start, end - wide)
                ahead = min(len(text), end + max(chunk, wide))
                next_tokens, next_words = self._places(text, again, ahead)
                if again == start:  # no common place at all: the chunk has grown instead
                    break
                common = [at for at in set(words) & set(next_words) if at <= end - _EDGE]
                if common:
                    start = max(common)
                    break
                wide *= 2
            total += sum(at < start for at in tokens)
            tokens, words, end = [at for at in next_tokens if at >= start], [at for at in next_words if at >= start], ahead
        return total + len(tokens)

    def _places(self, text: str, start: int, end: int) -> tuple[list[int], list[int]]:
        """Where in ``text`` the tokens of its part from ``start`` to ``end`` begin, and where its words begin."""
        encoded = self._encode(text[start:end])
        tokens = [start + begin for begin, _ in encoded.offsets]
        numbers = encoded.word_ids
        words = [at for i, at in enumerate(tokens) if not i or numbers[i] is None or numbers[i] != numbers[i - 1]]
        return tokens, words


class PieceTokenizer:
    """A tokenizer of the ``sentencepiece`` library, without begin or end pieces."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_file=path)

    def ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", ids).tobytes() for ids in self.processor.encode(texts, num_threads=1)]

    def counts(self, texts: list[str]) -> list[int]:
        return [len(ids) // 4 for ids in self.ids(texts)]


@lru_cache(maxsize=4)
def tokenizer(path: str, remember: int = REMEMBERED) -> JsonTokenizer | PieceTokenizer:
    """The tokenizer of a file, loaded once for each process: ``.model`` or ``.json``."""
    return PieceTokenizer(path) if path.endswith(".model") else JsonTokenizer(path, remember)


def token_count(text: Column, path: str) -> Column:
    """Number of tokens of each whole text; null counts as empty."""

    @F.pandas_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        return pd.Series(tokenizer(path).counts([text or "" for text in texts]), dtype="int64")

    return counted(text)
