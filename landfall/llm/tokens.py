"""Token ids of whole texts with a byte-level BPE file of the ``tokenizers`` library.

Texts repeat words, so a task encodes each distinct word once with the library and joins the
remembered ids. A word keeps the space before it. Byte-level BPE never merges across the start of
such a piece, so the joined ids equal those of the text encoded in one call. Texts with runs of
white space, where the library's split looks ahead, are encoded in one call, and so are texts that
name a special token.
"""

from __future__ import annotations

import functools
import os
import re

VOCABULARY_FILE = "byte_bpe_50k.json"
# Words remembered per Python worker. Frequent words come early, so later ones are not kept.
REMEMBERED_WORDS = 700_000
_MARKS = ".,;:!?*$&%#"

_WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# White space on both sides of a space, or before a last one: the split there depends on the run.
_RUN = re.compile(f"[{_WHITE}] (?:[{_WHITE}]|\\Z)")


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def _byte_names() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = {*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class TokenEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids; no special tokens are added.

    A special token's name inside a text becomes that token, as in the library, or is encoded like
    any other text with ``names_as_text``.
    """

    def __init__(self, vocabulary: str, names_as_text: bool = False):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.tokenizer.encode_special_tokens = names_as_text
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.names = [token.content for token in added if not (token.special and names_as_text)]
        self.model = self.tokenizer.model
        self.byte_names = _byte_names()
        self.words: dict[str, bytes] = {}
        self.tails: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return b"".join([i.to_bytes(4, "little") for i in ids])

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text``, four bytes each; nothing for an empty or NULL text."""
        if not text:
            return b""
        if _RUN.search(text) or any(name in text for name in self.names):
            return self._encode(text)
        first, *rest = text.split(" ")
        ids = list(map(self.words.get, rest))
        if None in ids:
            ids = [known or self._word(word) for known, word in zip(ids, rest)]
        return self._encode(first) + b"".join(ids)

    def _word(self, word: str) -> bytes:
        """The ids of a word after a space; marks at its end are pieces of their own."""
        bare = word.rstrip(_MARKS)
        if bare != word and bare[-1:].isalnum():
            tail = word[len(bare) :]
            ids = (self.words.get(bare) or self._word(bare)) + self._tail(tail)
        elif word.isalpha():  # one piece for certain, so the split is left out
            letters = (" " + word).encode().decode("latin-1").translate(self.byte_names)
            ids = b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(letters)])
        else:
            ids = self._encode(" " + word)
        if len(self.words) < REMEMBERED_WORDS:
            self.words[word] = ids
        return ids

    def _tail(self, marks: str) -> bytes:
        if marks not in self.tails:
            if len(self.tails) > 10_000:
                self.tails.clear()
            self.tails[marks] = self._encode(marks)
        return self.tails[marks]


@functools.lru_cache(maxsize=1)
def encoder(vocabulary: str) -> TokenEncoder:
    """The worker's encoder for a vocabulary file, kept between batches."""
    return TokenEncoder(vocabulary)
