"""Encoding texts to SentencePiece ids and back, each distinct marked word once.

SentencePiece writes every space as a marker in front of the word that follows.
When no piece has a marker behind another character, pieces never reach from
one word into the next, so a word with its marker always gets the same ids.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carteira.llm.chunk_table import ChunkTable

MARKER = "▁"
# Texts of a batch that are worked on together.
_TEXTS = 500


def marked_words(text: str) -> list[str]:
    """The text cut before every run of spaces; each part lacks the one space or start that marks it."""
    text = text.replace(MARKER, " ")
    if not text:
        return []
    if "  " in text or text[0] == " ":
        return [part[1:] for part in re.findall(" +[^ ]*", " " + text)]
    return text.split(" ")


def open_processor(model: str):
    """The SentencePiece model stored in the file ``model``, if its words can be encoded one by one."""
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_file=model)
    if any(re.search(f"[^{MARKER}]{MARKER}", processor.id_to_piece(i)) for i in range(processor.get_piece_size())):
        raise ValueError(f"{model} has pieces that cross a space; its words cannot be encoded one by one")
    if processor.encode("a  b ", out_type=str)[0][:1] != MARKER or processor.normalize("a  ﬁ ") != f"{MARKER}a{MARKER * 2}ﬁ{MARKER}":
        raise ValueError(f"{model} changes texts before it encodes them; its words cannot be encoded one by one")
    return processor


def encode_and_decode(docs: DataFrame, model: str) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``ids`` as the library encodes ``text``, and ``decoded``, the text of those ids.

    No begin or end ids are added. A null text counts as empty and has no ids. ``model`` is the path of a
    SentencePiece model that every executor can open.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = open_processor(model)
        marker = processor.piece_to_id(MARKER)

        def encode(words: list[str]) -> list[list[int]]:
            return [ids if word else [marker] for word, ids in zip(words, processor.encode(words, num_threads=1))]

        table = ChunkTable(encode)
        for batch in batches:
            for first in range(0, batch.num_rows, _TEXTS):
                part = batch.slice(first, _TEXTS)
                ids, bounds = table.lookup([marked_words(text or "") for text in part.column("text").to_pylist()])
                decoded = [processor.decode(ids[a:b].tolist()) if b > a else "" for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids)),
                     pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, decoded string")
