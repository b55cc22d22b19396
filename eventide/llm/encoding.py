"""Token ids of whole texts by a public tokenizer file, at several times the speed of encoding text by text.

Both supported kinds of vocabulary split a text at white space before they merge anything, so the ids of a
text are the ids of its space-separated parts, one after another.  Words repeat; each worker keeps the ids of
the parts it has met and encodes new ones only.  The rare texts for which this does not hold, and those with
"<|", which begins special tokens, are encoded whole.
"""

from __future__ import annotations

import os
import re
import string
import unicodedata
from array import array
from collections.abc import Callable

#: Bytes that a worker's store of text parts and their ids may take; beyond it, the store starts anew.  It bounds
#: memory and changes no result.
KEPT_BYTES = 200_000_000
#: What a part takes in the store besides its own bytes and those of its ids.
PART_BYTES = 170
#: A space followed by more white space can fall into one token with it; zero bytes are used to part a text.
IRREGULAR = re.compile(r" \s|\0")
#: A line end between two characters that are no white space is parted from both.
LINE_END = re.compile(r"(?<=\S)\n(?=\S)")
#: Marks that are always parted from a word before them; an apostrophe can belong to it.
MARKS = string.punctuation.replace("'", "")

# Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_CHARS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
SPACE = chr(_BYTE_CHARS[32])

_encoders: dict[str, TextEncoder] = {}


class TextEncoder:
    """Encodes texts by the tokenizer file at ``path``, without special tokens.

    ``spaces_count`` tells whether the vocabulary has tokens for white space; one without also ignores case.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        self.spaces_count = bool(self._whole(" "))
        self.known = _KnownParts(self._part)

    def ids(self, texts: list[str | None]) -> list[bytes]:
        """Every text's ids as little-endian unsigned 32-bit integers; a null text has none."""
        out = []
        for text in texts:
            text = text or ""
            if "<|" in text or self.spaces_count and IRREGULAR.search(text):
                out.append(self._whole(text))
                continue
            raw = text.encode()
            parts = raw.replace(b" ", b"\0 ").split(b"\0") if self.spaces_count else raw.lower().split(b" ")
            out.append(b"".join(map(self.known.__getitem__, parts)))
            if self.known.size > KEPT_BYTES:
                self.known.clear()
        return out

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _part(self, part: bytes) -> bytes:
        """The ids of a part, put together from those of its words, line ends and final marks where it has any."""
        text = part.decode()
        letters = text[1:] if self.spaces_count and text[:1] == " " else text
        if letters.isalpha():
            return self._letters(part, text, letters)
        lines = LINE_END.split(text) if "\n" in text else ()
        if len(lines) > 1:
            return self.known[b"\n"].join(self.known[line.encode()] for line in lines)
        word = text.rstrip(MARKS)
        if word != text and word[-1:].isalnum():
            return self.known[word.encode()] + self.known[text[len(word):].encode()]
        return self._whole(text)

    def _letters(self, part: bytes, text: str, letters: str) -> bytes:
        """One run of letters goes straight to the merge rules, unless its characters have to be changed first."""
        if text.isascii():
            written = SPACE + letters if len(letters) < len(text) else text
        elif self.spaces_count or letters == letters.lower() and unicodedata.is_normalized("NFC", letters):
            written = part.decode("latin-1").translate(_BYTE_CHARS)
        else:
            return self._whole(text)
        return array("I", [token.id for token in self.merge(written)]).tobytes()


class _KnownParts(dict):
    """Ids by text part; works out those it lacks."""

    def __init__(self, work_out: Callable[[bytes], bytes]):
        super().__init__()
        self.work_out = work_out
        self.size = 0

    def clear(self) -> None:
        super().clear()
        self.size = 0

    def __missing__(self, part: bytes) -> bytes:
        self[part] = ids = self.work_out(part)
        self.size += PART_BYTES + len(part) + len(ids)
        return ids


def encoder(path: str) -> TextEncoder:
    """This worker's encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]


def tokenizer_file(name: str) -> str:
    """A tokenizer file by name, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
