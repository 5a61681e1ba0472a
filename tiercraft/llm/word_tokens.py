"""Token ids of whole texts for tokenizers that drop white space.

Such a tokenizer encodes each stretch between white space on its own.  The
strings of the vocabulary that encode alone as one token are found once, and
are then looked up.  Only the other stretches are merged, each once while it is
remembered.  Most are a word and the marks behind it, which never share a token
and are merged and remembered apart.
"""

from __future__ import annotations

import os
import string
import unicodedata
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Memory for stretches beside the vocabulary, in bytes, before starting afresh.
REMEMBERED_BYTES = 160 << 20
#: Longer stretches rarely come again, and are not remembered.
LONGEST_REMEMBERED = 60
#: What a remembered stretch takes beside its bytes: objects and table entries for it and its stem.
_ENTRY_BYTES = 400
_AT_ONCE = 20_000


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordTokens:
    """Encodes texts as bytes of little-endian 32-bit token ids, without added special tokens.

    Special strings inside a text become their own token, as the tokenizer's default has it.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        special = {i: t.content for i, t in self._tokenizer.get_added_tokens_decoder().items()}
        if not special or self._whole("a b") != self._whole("a") + self._whole("b"):
            raise ValueError("the tokenizer must drop white space and have a special token")
        self._special = [s.encode() for s in special.values()]
        self._fence, self._fence_text = next(iter(special.items()))
        self._letters = byte_letters()
        self._single = self._prove_single()
        self._forget()

    def _forget(self) -> None:
        self._known, self._remembered = dict(self._single), 0

    def _whole(self, text: str) -> bytes:
        found = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(found[0].ids, "<u4").tobytes()

    def _prove_single(self) -> dict[bytes, bytes]:
        """The strings of the vocabulary that encode alone as one token."""
        byte, end = {letter: b for b, letter in self._letters.items()}, self._model.end_of_word_suffix or ""
        words = []
        for token in self._tokenizer.get_vocab(with_added_tokens=False):
            word = bytes(byte[c] for c in token.removesuffix(end)) if token.endswith(end) else b""
            if word and word.decode(errors="replace").encode() == word and word.split() == [word]:
                words.append(word)
        found = self._encode(words)
        if any(self._merge(w.decode()) != ids for w, ids in found.items() if _is_plain(w.decode())):
            raise ValueError("the tokenizer must encode words of lower-case letters by its merges alone")
        return {w: ids for w, ids in found.items() if len(ids) == 4}

    def _encode(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Ids of each word: many are encoded as one text, with a special token between them."""
        plain = [w for w in words if not any(s in w for s in self._special)]
        out = {w: self._whole(w.decode()) for w in set(words) - set(plain)} if len(plain) < len(words) else {}
        for i in range(0, len(plain), _AT_ONCE):
            some = plain[i : i + _AT_ONCE]
            data = self._whole(self._fence_text.join(w.decode() for w in some))
            cuts = np.flatnonzero(np.frombuffer(data, "<u4") == self._fence)
            starts, ends = [0, *((cuts + 1) * 4).tolist()], [*(cuts * 4).tolist(), len(data)]
            out.update((w, data[a:b]) for w, a, b in zip(some, starts, ends))
        return out

    def _merge(self, word: str) -> bytes:
        """Ids of a word of lower-case letters."""
        shown = word if word.isascii() else "".join(map(self._letters.__getitem__, word.encode()))
        return np.array([t.id for t in self._model.tokenize(shown)], "<u4").tobytes()

    def _learn(self, words: set[bytes]) -> None:
        """Adds the ids of unknown words to those known."""
        known, rest = self._known, []
        for raw in words:
            word = raw.decode()
            stem = word.rstrip(string.punctuation)
            if len(raw) > LONGEST_REMEMBERED or not _is_plain(stem):
                rest.append(raw)
                continue
            key, marks = stem.encode(), word[len(stem) :].encode()
            if key not in known:
                known[key] = self._merge(stem)
            if marks:
                if marks not in known:
                    known[marks] = self._whole(marks.decode())
                known[raw] = known[key] + known[marks]
        known.update(self._encode(rest))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Token ids of each text."""
        # Capitals could turn into a special string if they were lowered first.
        split = [(t if b"<|" in t else t.lower()).split() for t in texts]
        known = self._known
        new = {w for words in split for w in words if w not in known}
        self._learn(new)
        ids = [b"".join(map(known.__getitem__, words)) for words in split]
        for word in new:
            if len(word) > LONGEST_REMEMBERED:
                del known[word]
            else:
                self._remembered += _ENTRY_BYTES + 2 * len(word)
        if self._remembered > REMEMBERED_BYTES:
            self._forget()
        return ids


def _is_plain(word: str) -> bool:
    """Whether a word has letters only, all in the form that the tokenizer turns them into."""
    return word.isalpha() and word == word.lower() and (word.isascii() or unicodedata.is_normalized("NFC", word))


@lru_cache(maxsize=2)
def word_tokens(path: str) -> WordTokens:
    """The encoder of one tokenizer file, kept for the life of the worker."""
    return WordTokens(path)


def tokenizer_path(name: str) -> str:
    """Path of a tokenizer file in the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
