"""Encode and decode text with a SentencePiece BPE model in linear time.

Merging pairs again and again costs time that grows faster than the text.
Here one pass over a chunk notes, for each of its prefixes, the last token of
that prefix's encoding.  The candidates are the vocabulary strings that end
there, found by an automaton; the right one is the only one that can follow the
last token of the prefix before it.  Going back from the end through that table
gives the ids.

Whether token b can follow token a: merges inside a and b build up the parts
that touch at the border.  If two touching parts would merge with each other
before one of them merges into a larger part of its own token, the border does
not survive, and b cannot follow a.
"""

from __future__ import annotations

import hashlib
import math

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame

from loomstat.llm.batches import map_texts
from loomstat.llm.pieces import SPACE, ChunkCache, chunks, load, ordinary_pieces
from loomstat.tasks import ship_with_tasks

ship_with_tasks(__name__)


class Vocabulary:
    """The tables that encoding needs, built once and sent to every task."""

    def __init__(self, model: bytes):
        sp = load(model)
        ids = ordinary_pieces(model)
        self.begin, self.end = sp.bos_id(), sp.eos_id()
        self.byte_ids = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        #: A lower rank merges first.
        self.rank = {p: -sp.get_score(i) for p, i in ids.items()}
        self.ids = {}
        #: Parts of a token that touch its right and its left border, from one character to the whole token.
        self.right_parts, self.left_parts = {}, {}
        for piece in sorted(ids, key=len):
            if len(piece) == 1:
                self.right_parts[piece] = self.left_parts[piece] = (piece,)
            elif pair := self.last_merge(piece):
                self.left_parts[piece] = (*self.left_parts[pair[0]], piece)
                self.right_parts[piece] = (*self.right_parts[pair[1]], piece)
            else:
                continue  # merging never ends in this piece
            self.ids[piece] = ids[piece]
        self.text = [b""] * sp.get_piece_size()
        for piece, i in ids.items():
            self.text[i] = piece.encode()
        for value, i in enumerate(self.byte_ids):
            self.text[i] = bytes([value])

    def last_merge(self, text: str) -> tuple[str, str] | None:
        """The two parts whose merge completes `text`, or None if merging stops earlier."""
        parts = list(text)
        while len(parts) > 2:
            rank, i = min((self.rank.get(parts[i] + parts[i + 1], math.inf), i) for i in range(len(parts) - 1))
            if rank == math.inf:
                return None
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts[0], parts[1]

    def can_follow(self, a: str, b: str) -> bool:
        left, right, rank = self.right_parts[a], self.left_parts[b], self.rank
        i = j = 0
        while True:
            left_next = rank[left[i + 1]] if i + 1 < len(left) else math.inf
            right_next = rank[right[j + 1]] if j + 1 < len(right) else math.inf
            across = rank.get(left[i] + right[j], math.inf)
            # Of equal merges the leftmost goes first.
            if across < left_next and across <= right_next and across < math.inf:
                return False
            if left_next == right_next == math.inf:
                return True
            if left_next <= right_next:
                i += 1
            else:
                j += 1


def chunk_encoder(vocabulary: Vocabulary):
    """A function from a chunk to its ids."""
    automaton = ahocorasick.Automaton()
    for piece in vocabulary.ids:
        automaton.add_word(piece, piece)
    automaton.make_automaton()
    follows: dict[tuple[str, str], bool] = {}
    ids, byte_ids, can_follow = vocabulary.ids, vocabulary.byte_ids, vocabulary.can_follow

    def encode(chunk: str) -> list[int]:
        if chunk in ids:
            return [ids[chunk]]
        last: list[str | None] = [None] * len(chunk)
        for end, piece in automaton.iter(chunk):
            if last[end] is None:
                before = end - len(piece)
                if before >= 0 and (previous := last[before]) is not None:
                    pair = (previous, piece)
                    fits = follows.get(pair)
                    if fits is None:
                        if len(follows) > 1_000_000:
                            follows.clear()
                        fits = follows[pair] = can_follow(previous, piece)
                    if not fits:
                        continue
                last[end] = piece
        out, at = [], len(chunk) - 1
        while at >= 0:
            if piece := last[at]:
                out.append(ids[piece])
                at -= len(piece)
            else:  # a character outside the vocabulary stands as its bytes
                out.extend(byte_ids[b] for b in reversed(chunk[at].encode()))
                at -= 1
        return out[::-1]

    return encode


def decode(ids: np.ndarray, vocabulary: Vocabulary) -> str:
    """The text of a sequence of ids; begin and end ids have none, and the space added before the text goes."""
    text = b"".join(map(vocabulary.text.__getitem__, ids.tolist())).decode(errors="replace")
    return text[1:] if text[:1] == " " else text


def text_encoder(vocabulary: Vocabulary):
    """A function from a text to its ids as a numpy array, with begin and end ids."""
    encode = chunk_encoder(vocabulary)
    packed = ChunkCache(lambda chunk: np.array(encode(chunk), "<u4").tobytes())
    begin, end = (np.array([i], "<u4").tobytes() for i in (vocabulary.begin, vocabulary.end))
    return lambda text: np.frombuffer(b"".join([begin, *map(packed.__getitem__, chunks(text)), end]), "<u4")


def read_vocabulary(model_path: str) -> Vocabulary:
    with open(model_path, "rb") as f:
        return Vocabulary(f.read())


def encode_documents(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: id and `ids`, little-endian 32-bit token ids with begin and end.

    Null and empty texts have the begin and end ids alone.
    """
    vocabulary = read_vocabulary(model_path)

    def start():
        encode = text_encoder(vocabulary)
        return lambda texts: [(encode(t).tobytes(),) for t in texts]

    return map_texts(docs, start, {"ids": "binary"}, id_col, text_col)


def round_trip(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode each text, decode its ids, and return the number of ids and the SHA-256 of ids and decoded text."""
    vocabulary = read_vocabulary(model_path)

    def start():
        encode = text_encoder(vocabulary)

        def compute(texts):
            for t in texts:
                ids = encode(t)
                decoded = decode(ids, vocabulary)
                yield len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()

        return lambda texts: list(compute(texts))

    return map_texts(docs, start, {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"}, id_col, text_col)
