"""Token counts under a unigram vocabulary, with one trie for all words.

The most likely split of a word into pieces is found by forward scores over its
characters.  Words with a common beginning share the scores of that beginning: distinct
words are sorted, which visits the trie of all words branch by branch, so only the current
branch is in memory.  Each word's end keeps its number of tokens.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, functions as F

from roadtime.llm.common import slices, table

SPACE = "▁"  # stands for the space before a word
BYTE_SCORE = -20.0  # of each byte of a character that no piece holds
CHARACTERS = 12_000_000  # of words whose counts a worker keeps
LONG = 1_000  # longer words are scored on their own, a stretch at a time


class WordTrie:
    """Numbers of tokens of words, from forward scores along the branches of a trie."""

    def __init__(self, scores: dict[str, float], characters: int = CHARACTERS):
        self.longest, self.limit = max(map(len, scores), default=0), characters
        self.letters = set("".join(scores))
        # Pieces from their last letter to their first; the score of a piece is at "".
        self.pieces: dict = {}
        for piece, score in scores.items():
            node = self.pieces
            for letter in reversed(piece):
                node = node.setdefault(letter, {})
            node[""] = score
        self.counts: dict[str, int] = {}
        self.held = 0

    def tokens(self, texts: list[list[str]]) -> list[int]:
        """The number of tokens of each text, given its words."""
        if self.held > self.limit:
            self.counts, self.held = {}, 0
        new = {word for words in texts for word in words if word not in self.counts}
        long = {word: self._long(SPACE + word) for word in new if len(word) > LONG}
        branch, best, fewest = "", [0.0], [0]
        for word in sorted(new - long.keys()):
            text, shared = SPACE + word, 0
            for a, b in zip(branch, text):
                if a != b:
                    break
                shared += 1
            del best[shared + 1:], fewest[shared + 1:]
            self._extend(text, shared, best, fewest)
            self.counts[word], branch = fewest[-1], text
            self.held += len(word) + 16
        if long:
            return [sum(long[word] if word in long else self.counts[word] for word in words) for words in texts]
        return [sum(map(self.counts.__getitem__, words)) for words in texts]

    def _long(self, text: str) -> int:
        best, fewest, at = [0.0], [0], 0
        while at < len(text):
            # Only the scores that the longest piece can reach back to are needed.
            begin = max(0, at - self.longest)
            best, fewest = best[begin - at - 1:], fewest[begin - at - 1:]
            self._extend(text[begin:at + LONG], at - begin, best, fewest)
            at += LONG
        return fewest[-1]

    def _extend(self, text: str, begin: int, best: list[float], fewest: list[int]) -> None:
        """Append the best score of each further beginning of ``text``, and its tokens; fewer win a tie."""
        for last in range(begin, len(text)):
            letter, start = text[last], last
            score, tokens, node = -math.inf, 0, self.pieces.get(letter)
            while node is not None:
                own = node.get("")
                if own is not None:
                    whole = best[start] + own
                    if whole > score or whole == score and fewest[start] + 1 < tokens:
                        score, tokens = whole, fewest[start] + 1
                if not start:
                    break
                start -= 1
                node = node.get(text[start])
            if letter not in self.letters:
                size = len(letter.encode())
                score, tokens = best[last] + size * BYTE_SCORE, fewest[last] + size
            best.append(score)
            fewest.append(tokens)


_tries: dict[int, WordTrie] = {}


def _count(scores: dict[str, float]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = hash(frozenset(scores.items()))
        trie = _tries.get(name) or _tries.setdefault(name, WordTrie(scores))
        for batch in slices(batches):
            words = [(t or "").split() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(len, words), pa.int64()), pa.array(trie.tokens(words), pa.int64())],
                                             names=["doc_id", "n_words", "n_tokens"])

    return run


def token_counts(docs: DataFrame, scores: dict[str, float]) -> DataFrame:
    """``doc_id, n_words, n_tokens`` of every whole text, by the best split under piece ``scores``.

    Words are separated by white space and begin with a piece that may hold the space.
    Every single letter of the vocabulary should be a piece; characters that no piece
    holds count as their UTF-8 bytes.  Null and empty texts have no tokens.  Repeated
    rows are counted each; other columns are ignored.  A very long word needs little memory.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(_count(scores), "doc_id long, n_words long, n_tokens long")


def piece_scores(folder: str | None = None) -> dict[str, float]:
    """Log probabilities of the pieces of a public 32,000-piece vocabulary; the folder defaults to TOKENIZER_DIR.

    Its file orders pieces by rank, from which Zipf's law gives their probabilities.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    size = model.get_piece_size()
    usual = [k for k in range(size) if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k))]
    total = math.log(math.log(size) + 0.5772)
    return {model.id_to_piece(k): -math.log(n + 1) - total for n, k in enumerate(usual)}


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and tokens of every document."""
    return token_counts(table(spark, data_dir, "documents"), piece_scores())
