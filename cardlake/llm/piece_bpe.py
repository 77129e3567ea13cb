"""Encoding and decoding with a byte-pair model of merge type, as SentencePiece stores them.

Instead of replaying merges, the encoder fills a table over the prefixes of a word.  Every
prefix has exactly one encoding, and so one last piece.  An Aho-Corasick automaton lists the
pieces that end at each position; the right one is the piece that merging leaves standing
next to the last piece of the prefix before it.  The ids are then read backwards from the end.

Pieces never reach across the start of a white-space run, which a model's vocabulary is
checked for, so texts are encoded word by word and the ids of frequent words are kept.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
UNKNOWN = -1
#: Entries after which a worker's memory of words or piece pairs starts anew.
KEPT_WORDS, KEPT_PAIRS = 900_000, 1_000_000


class KeptWords(dict):
    """Packed ids by word, found by ``encode`` when first asked for; long words are not kept."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(word)
        if len(word) <= 32:
            self[word] = ids
        return ids


class PieceModel:
    """The vocabulary of a model file and the two directions of its encoding."""

    def __init__(self, proto: bytes):
        self.library = model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        self.begin, self.end = model.bos_id(), model.eos_id()
        size = model.vocab_size()
        names = [model.id_to_piece(i) for i in range(size)]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(size)]
        self.ids = {names[i]: i for i in range(size) if not special[i]}
        self.scores = {names[i]: model.get_score(i) for i in self.ids.values()}
        self.names = names
        self.bytes = [0] * 256
        self.surface = []
        for i, name in enumerate(names):
            if model.is_byte(i):
                value = int(name[3:-1], 16)
                self.bytes[value] = i
                self.surface.append(bytes([value]))
            elif model.is_unknown(i):
                self.surface.append(" ⁇ ".encode())
            else:
                self.surface.append(b"" if model.is_control(i) else name.replace(SPACE, " ").encode())
        self.is_byte = [model.is_byte(i) for i in range(size)]
        self.is_control = [model.is_control(i) for i in range(size)]
        self.matches = ahocorasick.Automaton()
        for name, i in self.ids.items():
            self.matches.add_word(name, (i, len(name)))
        self.matches.make_automaton()
        inside = any(re.search(f"[^{SPACE}]{SPACE}", name) for name in self.ids)
        self.words = re.compile("(?s).+" if inside else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.kept = KeptWords(self.encode_word)
        self.pairs: dict[int, bool] = {}

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the joined text of two pieces gives back these two; ``left`` may be UNKNOWN.

        Merging joins the best-scored neighbours, leftmost first, and fails once it joins across the two pieces.
        """
        if len(self.pairs) >= KEPT_PAIRS:
            self.pairs.clear()
        pieces = [self.names[i] for i in (left, right) if i != UNKNOWN]
        score, never = self.scores.get, -np.inf
        parts = list("".join(pieces))
        scores = [score(a + b, never) for a, b in zip(parts, parts[1:])]
        border = len(pieces[0]) - 1 if len(pieces) == 2 else UNKNOWN
        while scores and (best := max(scores)) != never:
            at = scores.index(best)
            if at == border:
                break
            border -= at < border
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del scores[at]
            if at:
                scores[at - 1] = score(parts[at - 1] + parts[at], never)
            if at < len(scores):
                scores[at] = score(parts[at] + parts[at + 1], never)
        answer = self.pairs[left * len(self.names) + right] = parts == pieces
        return answer

    def encode_word(self, word: str) -> bytes:
        """Packed ids of a stretch of normalised text, by the table of last pieces."""
        last, size = [UNKNOWN] * (len(word) + 1), [1] * (len(word) + 1)
        pairs, width, done = self.pairs.get, len(self.names), UNKNOWN
        for at, (piece, length) in self.matches.iter(word):
            if at == done:
                continue
            before = last[at + 1 - length]
            fits = pairs(before * width + piece)
            if fits or fits is None and self.compatible(before, piece):
                last[at + 1], size[at + 1], done = piece, length, at
        ids: list[int] = []
        end = len(word)
        while end:
            if last[end] == UNKNOWN:  # no piece ends at a character outside the vocabulary
                ids.extend(self.bytes[b] for b in reversed(word[end - 1].encode()))
            else:
                ids.append(last[end])
            end -= size[end]
        return struct.pack(f"<{len(ids)}I", *reversed(ids))

    def encode(self, text: str | None) -> bytes:
        """Ids of a text between the begin and end ids, packed as little-endian unsigned 32-bit integers."""
        if len(self.kept) >= KEPT_WORDS:
            self.kept.clear()
        words = self.words.findall(self.library.normalize(text)) if text else ()
        return b"".join([struct.pack("<I", self.begin), *map(self.kept.__getitem__, words), struct.pack("<I", self.end)])

    def decode(self, packed: bytes | None) -> str:
        """The text of packed ids, as the library decodes them."""
        ids = np.frombuffer(packed or b"", "<u4").tolist()
        first = next((i for i, x in enumerate(ids) if not self.is_control[x]), len(ids))
        if first == len(ids):
            return ""
        surface = self.surface
        text = b"".join([surface[i] for i in ids[first:]])
        if self.names[ids[first]].startswith(SPACE):
            text = text[1:]  # the space that normalising puts before a text
        try:
            return text.decode()
        except UnicodeDecodeError:
            return self._decode_broken(ids[first:])

    def _decode_broken(self, ids: list[int]) -> str:
        """Byte pieces that form no character become one replacement character each."""
        return self.library.decode(ids)


@lru_cache(maxsize=2)
def _model(proto: bytes) -> PieceModel:
    return PieceModel(proto)


def read_model(path: str) -> bytes:
    """A model file's content, read once where the job starts; at most a few megabytes."""
    with open(path, "rb") as file:
        return file.read()


def default_model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode(spark: SparkSession, text: Column, proto: bytes) -> Column:
    """Packed ids of each text with begin and end ids; a NULL text counts as empty."""
    shared = spark.sparkContext.broadcast(proto)

    @F.pandas_udf("binary")
    def column(texts: pd.Series) -> pd.Series:
        model = _model(shared.value)
        return pd.Series([model.encode(t) for t in texts], dtype=object)

    return column(text)


def decode(spark: SparkSession, ids: Column, proto: bytes) -> Column:
    """The text of packed ids; NULL and empty ids give an empty text."""
    shared = spark.sparkContext.broadcast(proto)

    @F.pandas_udf("string")
    def column(packed: pd.Series) -> pd.Series:
        model = _model(shared.value)
        return pd.Series([model.decode(p) for p in packed], dtype=object)

    return column(ids)
