"""Token ids of whole texts, with a bounded memory of the words met before.

The ids are always those of the tokenizer library.  A text is cut only where the tokenizer itself
never joins anything, between words, and each distinct word is encoded once; most words of a text
have been met before, which saves most of the work.
"""

from __future__ import annotations

import os
import re
import sys
from array import array
from hashlib import sha256
from itertools import islice
from unicodedata import is_normalized

import numpy as np

# White space beyond blank, tab and line breaks: texts that hold any are encoded in one go.
RARE_SPACE = re.compile("[\x0b\x0c\x1c-\x1f\x85\xa0  -     　]")
SPACED_WORD = re.compile(rb"[ \t\r\n]*[^ \t\r\n]+|[ \t\r\n]+")

# Byte-level vocabularies write each byte as a visible character: printable Latin-1 characters stand for
# themselves, the other bytes get the code points from 256 on, in order.
VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_CHARACTERS = {b: 256 + k for k, b in enumerate(sorted({*range(256)} - VISIBLE))}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def file_digest(path: str) -> str:
    """SHA-256 of a tokenizer's file: its version, whatever it is called."""
    with open(path, "rb") as f:
        return sha256(f.read()).hexdigest()


def id_bytes(ids: list[int]) -> bytes:
    """The ids as little-endian unsigned 32-bit integers; for a few ids this is faster than NumPy."""
    found = array("I", ids)
    if sys.byteorder == "big":
        found.byteswap()
    return found.tobytes()


class WordTokenizer:
    """Encodes texts with a ``tokenizers`` JSON file or a ``sentencepiece`` model.

    ``encode`` gives the ids as little-endian unsigned 32-bit integers, without special tokens
    added at the ends.  At most ``max_words`` words are remembered; when they are exceeded, the half
    met last is forgotten, since common words are met first.
    """

    def __init__(self, path: str, max_words: int = 800_000) -> None:
        self.max_words = max_words
        self.known: dict[bytes, bytes] = {}
        self.pieces = None
        if path.endswith(".model"):
            from sentencepiece import SentencePieceProcessor

            self.pieces = SentencePieceProcessor(model_file=path)
            return
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.special = [str(t.content).encode().lower() for t in self.library.get_added_tokens_decoder().values()]
        # Tokenizers that drop white space and cut off punctuation see the same words however spaced.
        apart = b"".join(self._ids(["a", "b", ",", "a", "."]))
        self.drops_space = self._ids(["a b, a."])[0] == apart

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.library.encode_batch_fast(texts, add_special_tokens=False)
        return [id_bytes(x.ids) for x in found]

    def _learn(self, words: list[bytes]) -> None:
        """Encode words not met before; a comma or full stop after a letter is looked up on its own."""
        known = self.known
        if not self.drops_space:
            known.update(zip(words, self._ids([w.decode() for w in words]), strict=True))
            return
        ended = [w for w in words if w.endswith((b".", b",")) and w[-2:-1].isalpha()]
        single = {*words, *(w[:-1] for w in ended), b".", b","}.difference(known, ended)
        # Normalised lower-case letters are never cut, so the merges alone give their ids.
        merge, other = self.library.model.tokenize, []
        for raw in single:
            word = raw.decode()
            if raw.isalpha():
                # ASCII letters, lower-cased already, stand for themselves.
                known[raw] = id_bytes([t.id for t in merge(word)])
            elif word.isalpha() and word == word.lower() and is_normalized("NFC", word):
                found = merge(raw.decode("latin-1").translate(BYTE_CHARACTERS))
                known[raw] = id_bytes([t.id for t in found])
            else:
                other.append(raw)
        known.update(zip(other, self._ids([w.decode() for w in other]), strict=True))
        known.update((w, known[w[:-1]] + known[w[-1:]]) for w in ended)

    def encode(self, text: str | None) -> bytes:
        text = text or ""
        if self.pieces is not None:
            return np.array(self.pieces.encode(text), "<u4").tobytes()
        if not self.drops_space and RARE_SPACE.search(text):
            return self._ids([text])[0]
        raw = text.encode("utf-8", "replace")
        lower = raw.lower()
        if any(s in lower for s in self.special):
            return self._ids([text])[0]
        words = lower.split() if self.drops_space else SPACED_WORD.findall(raw)
        known = self.known
        ids = list(map(known.get, words))
        if None in ids:
            new = [k for k, found in enumerate(ids) if found is None]
            self._learn(list({words[k] for k in new}))
            for k in new:
                ids[k] = known[words[k]]
        ids = b"".join(ids)
        if len(known) > self.max_words:
            for word in list(islice(reversed(known), self.max_words // 2)):
                del known[word]
        return ids


_loaded: dict[str, WordTokenizer] = {}


def tokenizer_for(path: str) -> WordTokenizer:
    """The process's tokenizer for a file; workers that Spark reuses keep the words they have met."""
    if path not in _loaded:
        _loaded[path] = WordTokenizer(path)
    return _loaded[path]
