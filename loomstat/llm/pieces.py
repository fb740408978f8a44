"""What a SentencePiece BPE model says about cutting text into independent chunks.

The model writes spaces as U+2581 and puts one before the text.  No piece holds
that sign after another character, and none holds a line feed, so no merge
ever crosses the start of a run of spaces or a line feed.  Each chunk between
such places is therefore encoded on its own, and equal chunks alike.
"""

from __future__ import annotations

import re

import sentencepiece

from loomstat.tasks import ship_with_tasks

ship_with_tasks(__name__)

SPACE = "▁"
CHUNK = re.compile(r" *[^ \n]+| +|\n")


def chunks(text: str) -> list[str]:
    """Chunks of a text in order, with plain spaces; none for the empty text."""
    return CHUNK.findall(" " + text.replace(SPACE, " ")) if text else []


class ChunkCache(dict):
    """Results by chunk; short chunks are kept, and all are forgotten when `limit` is reached."""

    def __init__(self, compute, limit: int = 600_000):
        self.compute, self.limit = compute, limit

    def __missing__(self, chunk: str):
        value = self.compute(chunk)
        if len(chunk) <= 40:
            if len(self) >= self.limit:
                self.clear()
            self[chunk] = value
        return value


def load(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def ordinary_pieces(model: bytes) -> dict[str, int]:
    """Id by string, with plain spaces, of the pieces that text can be merged into."""
    sp = load(model)
    found = {
        sp.id_to_piece(i).replace(SPACE, " "): i
        for i in range(sp.get_piece_size())
        if not (sp.is_control(i) or sp.is_byte(i) or sp.is_unknown(i) or sp.is_unused(i))
    }
    if any("\n" in p or " " in p.lstrip(" ") for p in found) or sp.normalize("  a ﬁ \n ") != f"{SPACE * 3}a ﬁ{SPACE}\n{SPACE}":
        raise ValueError("this model merges across spaces or line feeds, or alters the text before encoding")
    return found


def encode_alone(sp: sentencepiece.SentencePieceProcessor, chunk: str) -> list[int]:
    """Ids of a chunk by itself.  The library adds a space before a text, so other chunks are put behind a line feed."""
    if chunk[:1] == " " and len(chunk) > 1:
        return sp.encode(chunk[1:])
    return sp.encode("\n" + chunk)[2:]
