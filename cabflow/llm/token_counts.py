"""Token counts of byte-pair-encoded text from a finite-state transducer.

A merge vocabulary cuts every text prefix in one way only, and two neighbouring pieces decide by
themselves whether they may stand side by side. What must be remembered of a prefix is therefore
finite: its unfinished pieces, the piece before each, and the token count there. These are the
states of a deterministic transducer over characters; a transition carries the change in the token
count of the prefix. States and transitions are built when a text first needs them.

No piece continues past a blank that follows another character, so every state goes to the same
one there. A text cut at such blanks becomes chunks whose state maps are constant: composing them,
in any grouping, adds their counts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANK = "▁"  # how the vocabulary writes a blank
MOST_STATES = 400_000
MOST_CHUNKS = 1_000_000


@dataclass(frozen=True)
class MergeVocabulary:
    """Pieces with their merge scores. Characters outside it become one token for each UTF-8 byte."""

    scores: dict[str, float]

    @staticmethod
    def load(model_file: str) -> MergeVocabulary:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        return MergeVocabulary({
            model.id_to_piece(i): model.get_score(i) for i in ids
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
        })

    def merge(self, text: str) -> list[str]:
        """Join the best-scored neighbours, leftmost first, until no two make a piece."""
        parts = list(text)
        while True:
            best = max(((self.scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                        if a + b in self.scores), default=None)
            if best is None:
                return parts
            i = -best[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]


class CountingTransducer:
    """The transducer of one vocabulary, built on demand.

    A state is a tuple of (unfinished text, piece before it, tokens up to there less tokens so far).
    """

    def __init__(self, vocabulary: MergeVocabulary):
        self.vocabulary = vocabulary
        self.unfinished = {p[:i] for p in vocabulary.scores for i in range(1, len(p))}
        self.neighbours: dict[tuple[str, str], bool] = {}
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[tuple, int] = {}
        self.states: list[tuple] = []
        self.steps: list[dict[str, tuple[int, int]]] = []
        self.start = self._number((("", "", 0),))

    def _number(self, state: tuple) -> int:
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.steps.append({})
        return self.numbers[state]

    def _may_follow(self, left: str, right: str) -> bool:
        if not left:
            return self.vocabulary.merge(right) == [right]
        if (left, right) not in self.neighbours:
            self.neighbours[left, right] = self.vocabulary.merge(left + right) == [left, right]
        return self.neighbours[left, right]

    def _step(self, number: int, char: str) -> tuple[int, int]:
        """The next state, and by how much one more character changes the token count."""
        state, scores = self.states[number], self.vocabulary.scores
        for begun, before, tokens in state:
            piece = begun + char
            if (piece in scores or not begun) and self._may_follow(before, piece):
                change = tokens + (1 if piece in scores else len(piece.encode("utf-8", "replace")))
                break
        else:
            raise ValueError(f"no tokenization ends after {char!r}")
        live = tuple((begun + char, before, tokens - change) for begun, before, tokens in state
                     if begun + char in self.unfinished)
        found = self._number((*live, ("", piece, 0))), change
        self.steps[number][char] = found
        return found

    def count(self, chunk: str) -> int:
        """Tokens of one chunk, read from the start state."""
        if len(self.states) > MOST_STATES:
            self.clear()
        state, tokens, steps = self.start, 0, self.steps
        for char in chunk:
            state, change = steps[state].get(char) or self._step(state, char)
            tokens += change
        return tokens


def split_chunks(text: str | None) -> list[str]:
    """Cut a text at every blank that follows another character; each chunk comes without its first blank.

    Further blanks belong to the chunk they lead to.
    """
    if not text:
        return []
    chunks = text.replace(BLANK, " ").split(" ")
    if "" not in chunks:
        return chunks
    joined, blanks = [], 0
    for chunk in chunks[:-1]:
        if chunk:
            joined.append(BLANK * blanks + chunk)
            blanks = 0
        else:
            blanks += 1
    return [*joined, BLANK * blanks + chunks[-1]]


class ChunkCounts(dict):
    """Token counts by chunk; forgets them when there are too many and counts again."""

    def __init__(self, transducer: CountingTransducer):
        self.transducer = transducer

    def __missing__(self, chunk: str) -> int:
        if len(self) >= MOST_CHUNKS:
            self.clear()
        self[chunk] = n = self.transducer.count(BLANK + chunk)
        return n

    def of_text(self, text: str | None) -> int:
        return sum(map(self.__getitem__, split_chunks(text)))


def token_count(text: Column, model_file: str | None = None) -> Column:
    """Tokens of a text without begin or end tokens; 0 for null and empty texts.

    `model_file` names the vocabulary; by default it is `piece_bpe_32k.model` in $TOKENIZER_DIR.
    It is read once, by the calling process, and sent along.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = MergeVocabulary.load(path)

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = ChunkCounts(CountingTransducer(vocabulary))
        for texts in batches:
            yield pd.Series([counts.of_text(t) for t in texts], dtype="int64")

    return counted(text)


def count_tokens(docs: DataFrame, text: str = "text", model_file: str | None = None) -> DataFrame:
    """The documents with a column `n_tokens`, which replaces one of that name."""
    return docs.withColumn("n_tokens", token_count(F.col(text), model_file))
