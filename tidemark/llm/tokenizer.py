"""Word splitting and word encoding with a BPE tokenizer file whose words end in a suffix.

The file's own components decide everything: its model encodes a word, its split
rule classifies a character.  Only the loop over characters is replaced, by the
array code of :mod:`tidemark.llm.text`.
"""

from __future__ import annotations

import re
import unicodedata
from functools import cache

import numpy as np
import pandas as pd
from tokenizers import Tokenizer

from tidemark.llm import text as tx

KNOWN_WORDS = 300_000  # encoded words a worker keeps before it starts anew
# Beyond these blocks (Latin to Cyrillic, punctuation, East Asian) Python's Unicode tables may differ from the
# tokenizer's.  Its own normaliser is always right, but 25 times slower.
UNSETTLED = re.compile(r"[^\x00-\u052f\u1e00-\u1eff\u2000-\u206f\u20a0-\u20bf\u3000-\u312f\u3400-\u4dbf\u4e00-\u9fff\uff00-\uffef]")
CONTRACTIONS = ("s", "t", "m", "d", "re", "ve", "ll")  # split off after a lone apostrophe


class WordTokenizer:
    """Splits texts as the tokenizer does and encodes single words."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = {t.content: i for i, t in sorted(self.tokenizer.get_added_tokens_decoder().items())}
        self.classes = np.full(tx.CODE_POINTS + 16, 255, np.uint8)
        self.classes[tx.SPECIAL:] = tx.SINGLE
        self.known: dict[int, np.ndarray] = {}

    def _classify(self, symbols: np.ndarray) -> np.ndarray:
        kinds = self.classes[symbols]
        if (unknown := kinds == 255).any():
            split = self.tokenizer.pre_tokenizer.pre_tokenize_str
            for c in np.unique(symbols[unknown]).tolist():
                if len(split("a" + chr(c))) == 1:
                    self.classes[c] = tx.WORD if split(chr(c)) else tx.SPACE
                else:
                    self.classes[c] = tx.SINGLE if len(split(chr(c) * 2)) == 2 else tx.OTHER
            kinds = self.classes[symbols]
        return kinds

    def _symbols(self, text: str) -> np.ndarray:
        if text.isascii():
            text = text.lower()
        elif UNSETTLED.search(text):
            text = self.tokenizer.normalizer.normalize_str(text)
        else:  # character by character, so a capital sigma has one lower case
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)

    def _all_symbols(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Normalised code points of all texts, each followed by a line feed, and the texts' ends."""
        gap, parts, ends, size = np.array([10], np.uint32), [], [], 0
        for text in texts:
            mine = []
            while text:
                at, token = min(((p, t) for t in self.special if (p := text.find(t)) >= 0), default=(len(text), ""))
                mine.append(self._symbols(text[:at]))
                if token:
                    mine.append(np.array([tx.SPECIAL + list(self.special).index(token)], np.uint32))
                text = text[at + len(token):]
            parts += [*mine, gap]
            size += sum(map(len, mine)) + 1
            ends.append(size)
        return np.concatenate(parts), np.array(ends, np.int64)

    def words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All words in order: fingerprints, the code points they lie in, starts, ends, words per text."""
        symbols, text_ends = self._all_symbols(texts)
        kinds = self._classify(symbols)
        first = np.diff(kinds, prepend=np.uint8(tx.SPACE)) != 0
        last = np.append(first[1:], True)
        first |= kinds == tx.SINGLE
        for i in np.flatnonzero((symbols == 39) & first & last & (np.append(kinds[1:], 0) == tx.WORD)).tolist():
            after = "".join(map(chr, symbols[i + 1 : i + 3].tolist()))
            if size := next((len(c) for c in CONTRACTIONS if after.startswith(c)), 0):
                first[i + 1] = False
                first[i + 1 + size] = True
        starts = np.flatnonzero(first)
        ends = np.append(starts[1:], len(symbols))
        keep = kinds[starts] != tx.SPACE
        starts, ends = starts[keep], ends[keep]
        counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
        return tx.fingerprints(symbols, starts, ends, tx.symbol_values()), symbols, starts, ends, counts

    def encode_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row and the number of ids of each; keeps the words it has encoded."""
        hashes, symbols, starts, ends, counts = self.words(texts)
        codes, found = pd.factorize(hashes)
        at = np.zeros(len(found), np.int64)
        at[codes] = np.arange(len(codes))
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = np.array([h not in self.known for h in found.tolist()], bool)
        special = list(self.special)
        for h, word in zip(found[new].tolist(), tx.cut_words(tx.cut(symbols, starts[at[new]], ends[at[new]]), special)):
            self.known[h] = np.array([self.special[word]] if word in self.special else self.encode_word(word), np.int32)
        ids = [self.known[h] for h in found.tolist()]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.concatenate(ids) if ids else np.zeros(0, np.int32)
        out = flat[tx.ragged((np.cumsum(sizes) - sizes)[codes], sizes[codes])]
        ends = np.concatenate([[0], np.cumsum(sizes[codes])])[np.cumsum(counts)]
        return out, np.diff(ends, prepend=0)

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word as :meth:`words` delimits it; a special token is one symbol."""
        return [t.id for t in self.tokenizer.model.tokenize(byte_letters(word))]


@cache
def _letters() -> list[str]:
    """The printable stand-in of each byte value in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


def byte_letters(word: str) -> str:
    if word.isascii() and word.isprintable() and " " not in word:
        return word
    letters = _letters()
    return "".join(letters[b] for b in word.encode("utf-8", "surrogatepass"))


@cache
def load(path: str) -> WordTokenizer:
    """One tokenizer per Python worker."""
    return WordTokenizer(path)
