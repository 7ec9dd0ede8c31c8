"""Token counts under a unigram model, scored once for each shared prefix of the words."""

from __future__ import annotations

import math
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from feedrank.llm.text_arrays import add_text_columns

#: Words remembered by a worker with their counts; beyond that it starts anew.
MAX_WORDS = 800_000
MARK = "▁"


class UnigramCounter:
    """Counts the tokens of words by their best segmentation into vocabulary pieces.

    The vocabulary file has ranks instead of frequencies, so a piece of rank r
    among n gets the probability 1 / (r H_n) of Zipf's law.  Characters outside
    the vocabulary cost one token for each UTF-8 byte.
    """

    def __init__(self, path: str) -> None:
        model = SentencePieceProcessor(model_file=path)
        usual = [i for i in range(model.get_piece_size()) if not (
            model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        norm = math.log(sum(1 / (r + 1) for r in range(len(usual))))
        self.scores = {model.id_to_piece(i): -math.log(r + 1) - norm for r, i in enumerate(usual)}
        for piece in list(self.scores):  # ends of pieces lead from one piece to the next longer one with the same end
            for start in range(1, len(piece)):
                self.scores.setdefault(piece[start:], -math.inf)
        self.byte_score = -math.log(len(usual) + 1) - norm
        self.counts: dict[str, int] = {}

    def _walk(self, words: set[str]) -> None:
        """Count the tokens of new words, going through their trie depth first.

        In sorted order the words pass every node of the trie once, so only the
        path to the present word is held: the best score and its number of
        tokens up to each depth.  A word goes on from the prefix it shares with
        the one before.
        """
        path, best, tokens, find = "", [0.0], [0], self.scores.get
        for word in sorted(words):
            key, depth = MARK + word, 0
            for a, b in zip(path, key):
                if a != b:
                    break
                depth += 1
            del best[depth + 1:], tokens[depth + 1:]
            for end in range(depth + 1, len(key) + 1):
                start = end - 1
                char = key[start]
                size = 1 if char < "\x80" else len(char.encode("utf-8", "replace"))
                top, count = best[start] + size * self.byte_score, tokens[start] + size
                score = find(char)
                while score is not None:
                    score += best[start]
                    if score >= top:
                        top, count = score, tokens[start] + 1
                    if not start:
                        break
                    start -= 1
                    score = find(key[start:end])
                best.append(top)
                tokens.append(count)
            path = key
            self.counts[word] = tokens[-1]

    def count(self, texts: list[str | None]) -> tuple[list[int], list[int]]:
        """Numbers of words and tokens of each text; words are separated by white space."""
        if len(self.counts) > MAX_WORDS:
            self.counts = {}
        words, counts = [(t or "").split() for t in texts], self.counts
        self._walk(set().union(*words).difference(counts))
        return [len(w) for w in words], [sum(map(counts.__getitem__, w)) for w in words]


@lru_cache(maxsize=2)
def _counter(path: str) -> UnigramCounter:
    return UnigramCounter(path)


def count_tokens(docs: DataFrame, vocabulary: str, keep: list[str] | None = None) -> DataFrame:
    """Add ``n_words`` and ``n_tokens`` (long) to every document, from its whole text.

    ``vocabulary`` is the path of a SentencePiece model file.  A null or empty
    text has zeros.
    """
    def compute(column: pa.Array) -> list:
        return list(_counter(vocabulary).count(column.to_pylist()))

    return add_text_columns(docs, compute, T.StructType([T.StructField(n, T.LongType()) for n in ("n_words", "n_tokens")]), keep)
