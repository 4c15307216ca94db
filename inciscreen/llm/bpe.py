"""Byte-pair encoding through tables of distinct words.

Most words of a text repeat, so each task keeps a table of the words it has met:
it splits its texts into words, encodes each new word once, and joins the ids back
by the words' positions. Texts are decoded by joining ids to the vocabulary's
pieces. Suits vocabularies that drop white space and treat words on their own.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inciscreen.llm.common import slices
from inciscreen.llm.tokens import runs
from inciscreen.settings import spread

#: Words a task remembers before it starts its table afresh.
TABLE_WORDS = 250_000
#: Words encoded at a time; the tokenizer's results take far more room than their ids.
BATCH_WORDS = 4096


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordTable:
    """Ids of the distinct words met so far, all in one array."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.clear()

    def clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.ends = np.zeros(1, np.int64)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(start, length) in `ids` of each distinct word of `words`."""
        if len(self.rows) > TABLE_WORDS:
            self.clear()
        new = [w for w in words if w not in self.rows]
        if new:
            ids, counts = [self.ids], []
            for k in range(0, len(new), BATCH_WORDS):
                coded = [e.ids for e in self.tokenizer.encode_batch_fast(new[k : k + BATCH_WORDS], add_special_tokens=False)]
                counts += map(len, coded)
                ids.append(np.fromiter(chain.from_iterable(coded), np.int32))
            self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
            self.ids = np.concatenate(ids)
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(counts)])
        rows = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))
        return self.ends[rows], self.ends[rows + 1] - self.ends[rows]


def encode_texts(texts: pa.Array, table: WordTable) -> pa.ListArray:
    """Token ids of each text; a null text counts as empty."""
    words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    coded = words.flatten().dictionary_encode()
    starts, lengths = table.encode(coded.dictionary.to_pylist())
    at = coded.indices.to_numpy(zero_copy_only=False)
    ids = table.ids[runs(starts[at], lengths[at])]
    word_ends = np.concatenate([[0], np.cumsum(lengths[at])])
    offsets = words.offsets.to_numpy() - words.offsets[0].as_py()
    return pa.ListArray.from_arrays(pa.array(word_ends[offsets], pa.int32()), pa.array(ids, pa.int32()))


def encode_decode(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Encode every whole text and decode the ids again.

    Returns per row of `docs` (columns doc_id and text): doc_id, ids
    (array<int>) and decoded (the pieces of the ids, joined by one space). A null,
    empty or blank text gives no ids and an empty string. Repeated rows are coded
    alike and kept; other columns are ignored. `vocabulary` is the path of a
    tokenizer file that every executor can open, by default the one in
    TOKENIZER_DIR."""
    path = vocabulary or default_vocabulary()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # a task has one core; more threads would each hold memory of their own
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        size = tokenizer.get_vocab_size(with_added_tokens=True)
        pieces = pa.array([tokenizer.id_to_token(i) for i in range(size)])
        table = WordTable(tokenizer)
        for batch in slices(batches, 1):
            ids = encode_texts(batch.column(1), table)
            parts = pa.ListArray.from_arrays(ids.offsets, pieces.take(ids.values))
            decoded = pc.binary_join(parts, " ")
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, decoded], ["doc_id", "ids", "decoded"])

    rows = spread(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    return rows.mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def digests(coded: DataFrame) -> DataFrame:
    """Token count and SHA-256 digests of the ids and of the decoded text."""
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
