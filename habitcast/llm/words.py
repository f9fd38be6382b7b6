"""Encoding word by word for tokenizers that lower-case and drop white space."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterable
from struct import pack

#: White space for Python that such tokenizers treat as ordinary characters.
SEPARATOR_CONTROLS = re.compile("[\x1c-\x1f]")
#: Where a comma or full stop ends a word: it is encoded apart from the word in any case.
CLOSING_MARK = re.compile(r"(?<=[^\W\d_])(?=[.,](?:\s|$))")
WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f]+")


class WordEncoder:
    """Ids of whole texts, put together from a bounded cache of encoded words.

    The tokenizer must lower-case texts, drop white space, and never merge across white space or
    between letters and marks, so that a text's ids are those of its words in turn.
    ``encode_words`` encodes words the cache does not hold, many at a time, into little-endian
    unsigned 32-bit ids. Words not used since the last ``most`` new ones are forgotten.
    """

    _shared: dict[tuple[str, str], WordEncoder] = {}

    def __init__(self, encode_words: Callable[[list[str]], Iterable[bytes]], special: dict[str, int],
                 most: int = 350_000):
        self._encode_words = encode_words
        self._special = {k: v.to_bytes(4, "little") for k, v in special.items()}
        self._split = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self._most = most
        self._recent: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    @classmethod
    def shared(cls, path: str, make: Callable[[str], Callable[[list[str]], Iterable[bytes]]]) -> WordEncoder:
        """The encoder of this process for the tokenizer file ``path``; workers keep it between tasks."""
        key = (path, make.__name__)
        if key not in cls._shared:
            with open(path, encoding="utf-8") as f:
                added = json.load(f)["added_tokens"]
            cls._shared[key] = cls(make(path), {t["content"]: t["id"] for t in added})
        return cls._shared[key]

    @classmethod
    def forget(cls) -> None:
        """Free what earlier tasks left in this process; workers serve one operator after another."""
        cls._shared.clear()

    def encode(self, text: str) -> bytes:
        if self._split and "<" in text and self._split.search(text):
            return b"".join(self._special.get(part) or self._plain(part) for part in self._split.split(text))
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        # fewer different words to encode; the lower case of a sigma would depend on its neighbours, and
        # special tokens are written in lower case only
        if "\u03a3" not in text and "<" not in text and (text.isascii() or unicodedata.is_normalized("NFC", text)):
            text = text.lower()
        text = CLOSING_MARK.sub(" ", text)
        words = WHITE_SPACE.split(text) if SEPARATOR_CONTROLS.search(text) else text.split()
        try:
            return b"".join([self._recent[w] for w in words])
        except KeyError:
            pass
        own = {}
        for word in dict.fromkeys(words):
            own[word] = self._recent.get(word) or self._older.get(word)
        new = [w for w, ids in own.items() if ids is None]
        own.update(zip(new, self._encode_words(new)))
        if len(self._recent) + len(own) > self._most:
            self._recent, self._older = {}, self._recent
        if len(own) <= self._most:
            self._recent.update(own)
        return b"".join([own[w] for w in words])


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


def library_encoder(path: str) -> Callable[[list[str]], Iterable[bytes]]:
    """Encode words with the ``tokenizers`` library.

    A word of letters only needs no splitting, so it goes straight to the tokenizer's merge model,
    spelled in the characters that stand for its bytes.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_padding()
    tokenizer.no_truncation()

    merge, spelling = tokenizer.model.tokenize, dict(enumerate(byte_characters()))

    def encode(words: list[str]) -> Iterable[bytes]:
        for word in words:
            if not word.isascii():
                word = unicodedata.normalize("NFC", word)
            plain = word.lower()
            if plain.isalpha() and "\u03a3" not in word:
                if not plain.isascii():
                    plain = plain.encode().decode("latin-1").translate(spelling)
                ids = [token.id for token in merge(plain)]
            else:
                ids = tokenizer.encode(word, add_special_tokens=False).ids
            yield pack(f"<{len(ids)}I", *ids)

    return encode
