"""Token ids of whole texts through the tokenizers library, with repeated words encoded once.

A text is cut only where every byte-level or word BPE vocabulary cuts too:
before a single space, and between Latin words, ASCII marks and line breaks.
The pieces' ids joined are the text's ids.
"""

from __future__ import annotations

import os
import re
from struct import pack

from pyspark import Broadcast
from pyspark.sql import SparkSession

#: Words remembered in a generation; a worker holds at most two, about 120 MB.
GENERATION = 300_000
_LONGEST_REMEMBERED = 64
#: Latin letters that case folding leaves single characters, and ASCII marks but the apostrophe, which may start a contraction.
_LETTERS, _MARKS = "A-Za-zÀ-ÖØ-öø-įı-ɏ", r"!-&(-/:-@\[-`{-~"
#: A word or a run of marks with the space or line break before it; else all up to the next space.
_PIECE = re.compile(rf"[ \n]?[{_LETTERS}]++(?=[{_MARKS} \n]|\Z)| ?[{_MARKS}]++(?=[{_LETTERS} \n]|\Z)| ?[^ ]+| ")
_WORD = re.compile(rf"([ \n]?)([{_LETTERS}]+)")
#: Byte-level vocabularies write each byte as a character: printable Latin-1 as itself, the others from U+0100 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """Contents of a tokenizer file in ``folder`` (default: ``TOKENIZER_DIR``), read once where the job starts."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def shared_tokenizer(spark: SparkSession, name: str, folder: str | None = None) -> Broadcast:
    """A tokenizer file for ``worker_encoder``."""
    return spark.sparkContext.broadcast({"json": tokenizer_json(name, folder)})


def worker_encoder(shared: Broadcast) -> TextEncoder:
    """The encoder of this worker process.

    A worker keeps a broadcast value from task to task, and so the words
    that it has encoded.
    """
    if "encoder" not in shared.value:
        shared.value["encoder"] = TextEncoder(shared.value["json"])
    return shared.value["encoder"]


class _NotByWords(Exception):
    """The text can't be cut at its spaces: one stands beside other white space, or it holds a special token."""


class _Pieces(dict):
    """Ids (little-endian unsigned 32-bit) of a piece, with the space or line break that it begins with."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        if piece[-1].isspace() or piece[0] == " " and piece[1].isspace():
            raise _NotByWords
        ids = self.older.get(piece) or self.encode(piece)
        if len(piece) <= _LONGEST_REMEMBERED:
            if len(self) >= GENERATION:  # words in use move on, the others go with their generation
                self.older = dict(self)
                self.clear()
            self[piece] = ids
        return ids


class TextEncoder:
    """Encodes texts to bytes of token ids, the same that the library gives without adding special tokens."""

    def __init__(self, json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(json)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.normalize = self.tokenizer.normalizer.normalize_str if self.tokenizer.normalizer else str
        self.split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.model = self.tokenizer.model
        self.space = self.split(" a")[0][0][:-1]
        self.line_break = [token for token, _ in self.split(self.normalize("a\nb"))[1:-1]]
        self.fold = str.lower if self.normalize("A") == "a" else str
        self.pieces = _Pieces(self._piece)

    def _ids(self, tokens: list[str]) -> bytes:
        ids = [found.id for token in tokens for found in self.model.tokenize(token)]
        return pack(f"<{len(ids)}I", *ids)

    def _piece(self, piece: str) -> bytes:
        word = _WORD.fullmatch(piece)
        if not word:
            return self._ids([token for token, _ in self.split(self.normalize(piece))])
        before, letters = word.groups()
        folded = self.fold(letters)
        if folded != letters:
            return self.pieces[before + folded]  # often known
        if before == "\n":
            return self._ids([*self.line_break, self._letters(letters)])
        return self._ids([(self.space if before else "") + self._letters(letters)])

    def _letters(self, word: str) -> str:
        return word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_CHARACTERS)

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        try:
            if any(map(text.__contains__, self.special)):
                raise _NotByWords
            return b"".join(map(self.pieces.__getitem__, _PIECE.findall(text)))
        except _NotByWords:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return pack(f"<{len(ids)}I", *ids)
