"""Token ids of whole texts, with the ids of known words remembered."""

from __future__ import annotations

import os
import re
from array import array
from codecs import charmap_decode
from functools import lru_cache

START = "\ud800"  # marks a text's first word; no UTF-8 text holds it
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"  # the apostrophe can start a token with letters
LONG_GAP = re.compile(r"\s{3}|\s\s\Z")


def byte_letters() -> str:
    """The characters by which byte-level vocabularies write the 256 bytes: a byte's own if visible, else one from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return "".join(chr(b if b in visible else 256 + hidden.index(b)) for b in range(256))


class Known(dict):
    """Remembers what ``find`` gives for each key; of those not asked for lately, ``turn`` forgets."""

    def __init__(self, find):
        super().__init__()
        self.find, self.older = find, {}

    def __missing__(self, key):
        value = self[key] = self.older[key] if key in self.older else self.find(key)
        return value

    def turn(self) -> None:
        self.older = dict(self)
        self.clear()


class TextEncoder:
    """Encodes texts with a ``tokenizers`` file.

    The supported tokenizers are byte-level and never join two words over white
    space: they cut before a white-space character that follows or precedes a
    visible one, or drop white space.  So a text's ids are those of its words,
    each with the blank or line break before it, and each word is encoded once
    and looked up from then on.  Texts with longer gaps are encoded whole.

    Words of plain letters, which are most, go straight to the merging model,
    once for all their forms: with other marks behind them, and where the
    tokenizer ignores case and white space, capitals and line breaks.
    """

    def __init__(self, path: str, max_words: int = 450_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.vocab_size = self.tokenizer.get_vocab_size()
        self.letters = byte_letters()
        a, blank_a, capital = self._raw(["a", " a", "A"])
        self.lead = {" ": " " if a != blank_a else "", "\n": "", START: ""}
        self.lower = a == capital
        self.merged = Known(self._merge)
        self.marks = Known(lambda marks: self._raw([marks])[0])
        self.max_words = max_words
        self.known = Known(self._ids)
        self.blank: dict[str, bytes] = {}

    def _raw(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def _merge(self, word: str) -> bytes:
        """Ids of Latin letters, which a blank may precede."""
        word, _ = charmap_decode(word.encode(), "strict", self.letters)
        return array("I", [t.id for t in self.model.tokenize(word)]).tobytes()

    def _plain(self, word: str) -> bytes | None:
        """Ids of a word of Latin letters, with or without punctuation at its end; None for other words."""
        first = word[:1] if word[:1] in (START, "\n") else ""
        rest = word[1:] if first else word
        letters = rest.rstrip(MARKS)
        if not letters.isalpha() or not letters.isascii() and max(letters) > "\xff":
            return None
        ids = self.merged[self.lead[first or " "] + (letters.lower() if self.lower else letters)]
        if len(letters) < len(rest):
            ids += self.marks[rest[len(letters) :]]
        return self.marks["\n"] + ids if first == "\n" else ids

    def _ids(self, word: str) -> bytes | None:
        """Ids of a word with what stands before it; None, and an entry in ``blank``, if no visible character follows."""
        ids = self._plain(word)
        if ids is None:
            text = word[1:] if word[:1] == START else word if word[:1] == "\n" else " " + word
            ids = self._raw([text])[0]
            if word[:1] != START and (len(text) == 1 or text[1].isspace()):
                self.blank[word] = ids
                return None
        return ids

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; none for a null.

        Words are told apart by Arrow, so that each is looked up once for all texts given.
        """
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        if not texts:
            return []
        column = pc.fill_null(pa.array(texts, pa.large_string()), "")
        split = pc.split_pattern(pc.replace_substring(column, "\n", " \n"), " ")
        starts = split.offsets.to_numpy()
        words = split.values.dictionary_encode()
        codes, kinds = words.indices.to_numpy().copy(), words.dictionary.to_numpy(zero_copy_only=False).tolist()
        firsts = [START + kinds[i] for i in codes[starts[:-1]].tolist()]
        codes[starts[:-1]] = np.arange(len(kinds), len(kinds) + len(texts))
        found = [self.known[w] for w in kinds + firsts]
        gaps = np.fromiter((ids is None for ids in found), bool, len(found))
        for i in np.flatnonzero(gaps):
            found[i] = self.blank[kinds[i]]

        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        ids = np.frombuffer(b"".join(found), "<u4")
        n = sizes[codes]
        ends = np.concatenate([[0], np.cumsum(n)])
        ids = ids[np.repeat((np.cumsum(sizes) - sizes)[codes] - ends[:-1], n) + np.arange(ends[-1])]
        bounds = ends[starts].tolist()
        out = [ids[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
        for i in np.flatnonzero(np.add.reduceat(gaps[codes], starts[:-1], dtype=np.int64)).tolist():
            if LONG_GAP.search(texts[i]):
                out[i] = self._raw([texts[i]])[0]
        for cache, size in ((self.merged, self.max_words), (self.marks, self.max_words), (self.known, self.max_words // 3)):
            if len(cache) > size:
                cache.turn()
        return out


@lru_cache(maxsize=2)
def encoder(path: str, max_words: int = 450_000) -> TextEncoder:
    """The worker process's encoder for a tokenizer file, kept between tasks."""
    return TextEncoder(path, max_words)
