"""Count the tokens of texts without encoding most of their words.

Before the job starts, every vocabulary string is encoded alone; those that
come back as one token need no encoding when they occur as a chunk of text.
Only other chunks are merged, each distinct one once per batch of work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from loomstat.llm.batches import map_texts
from loomstat.llm.pieces import ChunkCache, chunks, encode_alone, load, ordinary_pieces
from loomstat.tasks import ship_with_tasks

ship_with_tasks(__name__)


def whole_tokens(model: bytes) -> set[str]:
    """Vocabulary strings that, as a chunk of their own, are encoded as a single token."""
    sp = load(model)
    return {p for p in ordinary_pieces(model) if len(encode_alone(sp, p)) == 1}


def token_counter(model: bytes, whole: set[str]):
    """A function from a text to its number of tokens."""
    sp = load(model)
    known = ChunkCache(lambda chunk: 1 if chunk in whole else len(encode_alone(sp, chunk)))
    return lambda text: sum(map(known.__getitem__, chunks(text)))


def count_tokens(docs: DataFrame, model_path: str, max_tokens: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: id, bytes in UTF-8, tokens, and whether they exceed `max_tokens`.

    `model_path` is a SentencePiece BPE model, read by the session's driver.
    Counts have no begin or end ids.  Null and empty texts have 0 tokens.
    """
    with open(model_path, "rb") as f:
        model = f.read()
    whole = whole_tokens(model)

    def start():
        count = token_counter(model, whole)

        def compute(texts):
            return [(len(t.encode()), n := count(t), n > max_tokens) for t in texts]

        return compute

    return map_texts(docs, start, {"n_bytes": "long", "n_tokens": "long", "over_limit": "boolean"}, id_col, text_col)
