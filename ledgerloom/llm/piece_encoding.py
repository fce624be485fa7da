"""SentencePiece BPE encoding through a table of prefixes, and decoding.

In a BPE vocabulary every prefix of a text has one encoding, and two
neighbouring pieces can stand in an encoding exactly if they are what the
merges make of their joined text. So the last piece of each prefix is found
from left to right: among the pieces that end there (one automaton pass finds
them all) it is the one compatible with the last piece of the prefix before
it. Following these last pieces backwards gives the encoding.
"""

from __future__ import annotations

import re
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from .texts import map_texts

SPACE = "▁"  # stands for a blank in pieces
WORDS = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
# Entries of the tables of words and of piece pairs; beyond them, results are worked out again.
TABLE_SIZE = 600_000
LONGEST_WORD = 32  # longer ones seldom come again: a text without blanks is one word


class PieceEncoder:
    """Encodes and decodes as the ``sentencepiece`` library does with a BPE
    model that has byte fallback, a leading blank and no text normalisation."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = self.library.get_piece_size()
        special = [i for i in range(n) if self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i)]
        ordinary = sorted(set(range(n)).difference(special))
        self.ids = {self.library.id_to_piece(i): i for i in ordinary}
        self.pieces = {i: piece for piece, i in self.ids.items()}
        self.scores = {piece: self.library.get_score(i) for piece, i in self.ids.items()}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("the vocabulary has pieces that reach over a blank")
        self.byte_ids = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.end = np.int32(self.library.eos_id()).tobytes()
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()
        # Characters that stand side by side in some piece; merges cannot join any others.
        self.joined = {piece[k : k + 2] for piece in self.ids for k in range(len(piece) - 1)}
        self.spelled = [self.library.id_to_piece(i).replace(SPACE, " ").encode() for i in range(n)]
        for i in special:
            self.spelled[i] = b"\xff"  # never in a text, so that decoding notices them
        for b, i in enumerate(self.byte_ids):
            self.spelled[i] = bytes([b])
        self.pairs: dict[int, bool] = {}
        self.words: dict[str, bytes] = {}

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the joined text of two pieces gives these two again;
        ``left`` -1 asks the same of ``right`` alone."""
        first = self.pieces.get(left, "")
        return self.merges_keep(first + self.pieces[right], len(first))

    def merges_keep(self, text: str, border: int) -> bool:
        """Merge ``text`` best score first, leftmost on ties; True if exactly the border stays."""
        edges = list(range(len(text) + 1))
        while True:
            best, at = None, 0
            for k in range(len(edges) - 2):
                score = self.scores.get(text[edges[k] : edges[k + 2]])
                if score is not None and (best is None or score > best):
                    best, at = score, k + 1
            if best is None:
                return edges == ([0, border, len(text)] if border else [0, len(text)])
            if edges[at] == border:
                return False
            del edges[at]

    def prefix_table(self, text: str) -> tuple[list[int], list[int]]:
        """For each prefix of ``text``: its encoding's last piece, and that piece's length.

        A prefix that ends with a character without a piece has length 0 and
        piece -1, as the start has; merges cannot cross either.
        """
        size = len(text) + 1
        last, length, pairs = [-1] * size, [0] * size, self.pairs
        done = 0
        for end, (n, piece) in self.automaton.iter(text):
            if end < done:
                continue  # this prefix's last piece is found
            before = last[end + 1 - n]
            fits = pairs.get(before << 32 | piece)
            if fits is None:
                fits = self.compatible(before, piece)
                if len(pairs) < TABLE_SIZE:
                    pairs[before << 32 | piece] = fits
            if fits:
                done = end + 1
                last[done], length[done] = piece, n
        return last, length

    def word(self, text: str) -> bytes:
        """The ids of one word with its leading blanks, as packed int32."""
        ids = self.words.get(text)
        if ids is not None:
            return ids
        end = len(text)  # from here on, every character is a piece of its own
        while end > 1 and text[end - 2 : end] not in self.joined:
            end -= 1
        if end < len(text):
            ids = b"".join(map(self.word, [text[:end], *text[end:]]))
        else:
            ids = self.follow_back(text)
        if len(text) <= LONGEST_WORD and len(self.words) < TABLE_SIZE:
            self.words[text] = ids
        return ids

    def follow_back(self, text: str) -> bytes:
        last, length = self.prefix_table(text)
        ids: list[int] = []
        k = len(text)
        while k:
            if length[k]:
                ids.append(last[k])
                k -= length[k]
            else:
                ids += [self.byte_ids[b] for b in reversed(text[k - 1].encode())]
                k -= 1
        return array("i", reversed(ids)).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` and the end id, as packed int32."""
        if not text:
            return self.end
        marked = SPACE + text.replace(" ", SPACE)
        parts = WORDS.findall(marked) if SPACE * 2 in marked else [SPACE + part for part in marked[1:].split(SPACE)]
        known = self.words.get
        return b"".join([known(part) or self.word(part) for part in parts]) + self.end

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; one blank that encoding put first is taken off."""
        body = ids[:-1] if len(ids) and ids[-1] == self.library.eos_id() else ids
        try:
            return b"".join(map(self.spelled.__getitem__, body.tolist())).decode().removeprefix(" ")
        except UnicodeDecodeError:  # control ids or bytes in an order that no text gives
            return self.library.decode(ids.tolist())


def encode_and_decode(documents: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, ids, decoded`` for each document row.

    ``ids`` ends with the vocabulary's end id; ``decoded`` is the text made
    from ``ids`` again. ``model`` is the content of a SentencePiece model file.
    A NULL or empty text gives the end id alone and an empty ``decoded``.
    Repeated rows are encoded each; a NULL ``doc_id`` is kept.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    encoders: list[PieceEncoder] = []

    def work(names: list, texts: list) -> dict:
        if not encoders:
            encoders.append(PieceEncoder(shared.value))
        coded = [encoders[0].encode(text) for text in texts]
        ids = np.frombuffer(b"".join(coded), np.int32)
        edges = np.cumsum([0, *(len(c) // 4 for c in coded)]).astype(np.int32)
        decoded = [encoders[0].decode(ids[a:b]) for a, b in zip(edges, edges[1:], strict=False)]
        return {"doc_id": names, "ids": pa.ListArray.from_arrays(edges, ids), "decoded": decoded}

    return map_texts(documents, work, "doc_id long, ids array<int>, decoded string")
