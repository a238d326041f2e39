"""Token counts of whole texts, long ones in overlapping chunks.

The tokenizer merges neighbouring pieces by score, so whether two tokens may stand side by
side depends on these two alone. If two overlapping chunks have a token in common (the same
characters at the same place), the first chunk's tokens up to it, followed by the second's
after it, are therefore the tokens of the joined text. Where the overlap holds no common token,
it is widened, and the chunk with it, so that a text costs a few times its length at worst.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from quoteflow.llm import symbols

LIMIT = 4096
CHUNK = 1 << 16
OVERLAP = 1 << 8


class Chunk:
    """The tokens of text[start:stop]: their ids and where each ends in the text."""

    def __init__(self, counter: "TokenCounter", text: str, start: int, stop: int):
        self.start, self.stop = start, stop
        self.ids = np.array(counter.processor.encode(text[start:stop]), np.int64)
        ends = np.cumsum(counter.lengths[self.ids])
        # The tokenizer puts a blank before each chunk.
        self.ends = ends + start - 1
        self.aligned = bool(len(ends)) and int(ends[-1]) == stop - start + 1


def common_token(left: Chunk, right: Chunk, used: int = 0) -> tuple[int, int] | None:
    """The places in both chunks of the first token that they share, if any, after the first
    `used` tokens of the left one.

    A chunk's first token holds the blank that is not in the text, so it doesn't count."""
    if not (left.aligned and right.aligned):
        return None
    first = max(1, used, int(np.searchsorted(left.ends, right.start, "right")))
    ends, a, b = np.intersect1d(left.ends[first:], right.ends[1:], return_indices=True)
    a, b = a + first, b + 1
    same = (left.ids[a] == right.ids[b]) & (left.ends[a - 1] == right.ends[b - 1]) & (left.ends[a] > left.ends[a - 1])
    found = np.flatnonzero(same)
    return (int(a[found[0]]), int(b[found[0]])) if len(found) else None


class TokenCounter:
    """Counts tokens with a SentencePiece BPE model that takes characters as they are."""

    def __init__(self, path: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        self.processor = SentencePieceProcessor(model_file=path)
        self.chunk, self.overlap = chunk, overlap
        # A byte piece counts as a character unless it continues one.
        self.lengths = np.array([self._length(i) for i in range(self.processor.get_piece_size())])

    def _length(self, i: int) -> int:
        piece = self.processor.id_to_piece(i)
        return int(not 0x80 <= int(piece[3:5], 16) < 0xC0) if self.processor.is_byte(i) else len(piece)

    def count_long(self, text: str) -> int:
        """The number of tokens of a text, from chunks."""
        left = Chunk(self, text, 0, min(self.chunk, len(text)))
        total, used = 0, 0
        while left.stop < len(text):
            overlap = self.overlap
            while True:
                start = max(left.start, left.stop - overlap)
                right = Chunk(self, text, start, min(len(text), left.stop + max(self.chunk, overlap)))
                shared = common_token(left, right, used)
                if shared:
                    break
                if start == left.start:
                    return len(self.processor.encode(text))
                overlap *= 4
            total += shared[0] + 1 - used
            left, used = right, shared[1] + 1
        return total + len(left.ids) - used

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        short = iter(self.processor.encode([t for t in texts if len(t) <= self.chunk], num_threads=1))
        return [len(next(short)) if len(t) <= self.chunk else self.count_long(t) for t in texts]


def with_token_counts(docs: DataFrame, model: str, text_col: str = "text", output: str = "n_tokens") -> DataFrame:
    """Documents with the number of tokens of their text; a null or empty text has none.

    `model` is the path of a SentencePiece model that every executor can read. Other columns
    stay; one that has the output's name is replaced."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(model)
        for batch in batches:
            for part, _ in symbols.slices(iter([batch]), text_col):
                texts = pc.fill_null(part.column(part.schema.get_field_index(text_col)), "").to_pylist()
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(counter.count(texts), pa.int64())], [*part.schema.names, output])

    docs = docs.drop(output)
    return docs.mapInArrow(counted, T.StructType([*docs.schema, T.StructField(output, T.LongType())]))


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored document: its UTF-8 bytes, its tokens, and whether they exceed a training sequence."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    counted = with_token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return counted.select("doc_id", n_bytes.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > LIMIT).alias("over_limit"))
