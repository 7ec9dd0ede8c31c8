"""Fast encoding of many texts with a `tokenizers` vocabulary file.

The two kinds of byte-pair vocabulary below split a text at spaces before they
merge anything, so the ids of a text are those of its space-separated pieces.
Each piece is encoded once and then looked up.  Other vocabularies encode whole
texts.  The ids are always those that the library gives for the whole text.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache
from itertools import islice

import numpy as np
from tokenizers import Tokenizer

#: Pieces remembered by a worker; beyond that it forgets all but the first ones, which hold most of the frequent words.
MAX_PIECES, FIRST_PIECES = 500_000, 300_000

#: Split pattern of the vocabularies that lower-case words and drop white space.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_IRREGULAR = re.compile(r" (?:\s|\Z)")
_BORDER = re.compile(r" (?=\S)")


def _byte_characters() -> dict[int, str]:
    """Characters that stand for bytes in byte-level vocabularies: printable ones for themselves, the rest from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(rest)}


class _Codes(dict):
    """Code of each piece; a new piece is encoded when it is first looked up."""

    def __init__(self, encoder: Encoder) -> None:
        super().__init__()
        self.add = encoder._add

    def __missing__(self, piece: str) -> int:
        return self.add(piece)


class Encoder:
    """Encodes texts and appends ``end_id`` to each."""

    def __init__(self, path: str, end_id: int) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker for each core
        self.tokenizer, self.end_id = Tokenizer.from_file(path), end_id
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        before = spec["pre_tokenizer"] or {}
        parts = before.get("pretokenizers", [{}])
        self.spaced = (before.get("type") == "ByteLevel" and before["use_regex"] and not before["add_prefix_space"]
                       and not spec["normalizer"])
        self.words = (parts[0].get("pattern") == {"Regex": WORD_PATTERN}
                      and [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
                      == ["NFC", "Replace", "Lowercase"])
        self.bytes = _byte_characters()
        vocabulary = self.tokenizer.get_vocab()
        self.ends_sentence = np.zeros(max(vocabulary.values()) + 2, bool)  # ids whose text ends like a sentence or line
        self.ends_sentence[[i for t, i in vocabulary.items() if t.removesuffix("</w>")[-1:] in (".", "!", "?", "Ċ", "\n")]] = True
        self.marks: dict[str, list[int]] = {}
        self.codes = _Codes(self)
        self.ids, self.ends = array("I", [self.end_id]), array("q", [0, 1])  # code 0 is the end of a text

    def _forget(self) -> None:
        """Keep the first pieces only; their codes ascend in the order in which they were added."""
        first = list(islice(self.codes.items(), FIRST_PIECES))
        self.codes = _Codes(self)
        self.codes.update(first)
        self.ends = self.ends[: len(first) + 2]
        self.ids = self.ids[: self.ends[-1]]

    def _add(self, piece: str) -> int:
        """Encode a new piece.  With spaced vocabularies a piece stands for itself after a space, " x" for a leading x."""
        text = piece if self.words else piece[1:] if piece[:1] == " " else " " + piece
        core = text.rstrip(".,;:!?")
        word = core.lstrip(" ")
        # in lower case, İ is an i and a mark, which is no letter
        if (self.words and word.lower() or word).isalpha() and len(core) - len(word) < 2 and (word.isascii() or max(word) < "ƀ"):
            mark = text[len(core):]
            known = self.codes.get(piece[: len(piece) - len(mark)]) if mark else None
            if known is None:
                found = self._merge(core.lower() if self.words else core)
            else:
                found = self.ids[self.ends[known]: self.ends[known + 1]].tolist()
            if mark:
                if mark not in self.marks:
                    self.marks[mark] = self._merge(mark)
                found += self.marks[mark]
        else:
            found = self.tokenizer.encode(text, add_special_tokens=False).ids
        self.ids.extend(found)
        self.ends.append(len(self.ids))
        self.codes[piece] = code = len(self.ends) - 2
        return code

    def _merge(self, word: str) -> list[int]:
        """Ids of a word, or of a run of punctuation, that the vocabulary's pattern does not split."""
        return [t.id for t in self.tokenizer.model.tokenize(word.encode().decode("latin-1").translate(self.bytes))]

    def _pieces(self, text: str) -> list[str]:
        if self.spaced:
            pieces = _BORDER.split(text) if _IRREGULAR.search(text) else text.split(" ")
            pieces[0] = " " + pieces[0]
            return pieces
        return text.split(" ")

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, as unsigned 32-bit integers, and the number of each text's ids; null is empty."""
        if not texts:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        if not (self.spaced or self.words):
            found = [[*self.tokenizer.encode(t or "", add_special_tokens=False).ids, self.end_id] for t in texts]
            return np.concatenate([np.array(x, np.uint32) for x in found]), np.array([len(x) for x in found])
        if len(self.codes) > MAX_PIECES:
            self._forget()
        code, codes = self.codes.__getitem__, []
        for text in texts:
            pieces = self._pieces(text or "")
            codes += [np.fromiter(map(code, pieces), np.int64, len(pieces)), np.zeros(1, np.int64)]
        borders = np.cumsum([len(a) + 1 for a in codes[::2]])
        codes = np.concatenate(codes)
        ids, ends = np.frombuffer(self.ids, np.uint32), np.frombuffer(self.ends, np.int64)
        sizes = ends[codes + 1] - ends[codes]
        total = np.cumsum(sizes)
        flat = ids[np.repeat(ends[codes] - total + sizes, sizes) + np.arange(total[-1])]
        return flat, np.diff(total[borders - 1], prepend=0)


@lru_cache(maxsize=2)
def encoder(path: str, end_id: int) -> Encoder:
    """The worker's encoder for a vocabulary file; it stays between tasks."""
    return Encoder(path, end_id)
