"""Count the tokens of whole texts, huge ones in overlapping chunks.

A text longer than a chunk is encoded piece by piece.  Each chunk overlaps the
next; the two encodings are spliced where both end a token before the start of
a word.  That place is proven stable when no vocabulary entry holds a space
after another character, because then no token can reach across it.  If an
overlap holds no such place, it is widened until one is found or the text ends.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hourlens.llm.tables import documents

TOKENIZER = "piece_bpe_32k.model"
LIMIT = 4096
CHUNK = 20_000
OVERLAP = 200


class TokenCounter:
    """Token counts as the library of the tokenizer file gives them.

    ``definition`` holds the file: a tokenizers JSON or a sentencepiece model.
    Only sentencepiece models whose vocabulary proves word starts stable are
    spliced; any other tokenizer encodes whole texts.
    """

    def __init__(self, definition: bytes, chunk: int = CHUNK, overlap: int = OVERLAP):
        self.chunk, self.overlap, self.splices = chunk, overlap, False
        if definition.lstrip()[:1] == b"{":
            tokenizer = Tokenizer.from_str(definition.decode())
            self.counts = lambda texts: [len(e.ids) for e in tokenizer.encode_batch_fast(
                texts, add_special_tokens=False)]
            return
        self.model = SentencePieceProcessor(model_proto=definition)
        self.counts = lambda texts: [len(ids) for ids in self.model.encode(texts, num_threads=1)]
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.splices = not any("▁" in piece.lstrip("▁") for piece in pieces)

    def _ends(self, text: str, start: int, stop: int) -> np.ndarray:
        """Where the tokens of ``text[start:stop]`` end, in characters of the text."""
        spans = self.model.encode(text[start:stop], return_type="offset_mapping")["offsets"]
        return np.array([end for _, end in spans], np.int64) + start

    def count_long(self, text: str) -> int:
        start, stop, overlap = 0, self.chunk, self.overlap
        total, done, ends = 0, -1, self._ends(text, 0, stop)
        while stop < len(text):
            after = stop - overlap
            following = self._ends(text, after, after + self.chunk + overlap)
            both = np.intersect1d(ends[(ends > max(after, done)) & (ends < stop)], following)
            stable = [p for p in both.tolist() if text[p] == " " and text[p - 1] not in " ▁"]
            if not stable:
                overlap, stop = 2 * overlap, stop + 2 * overlap
                ends = self._ends(text, start, stop)
                continue
            total += int(np.count_nonzero((ends > done) & (ends <= stable[0])))
            done, start, stop, ends = stable[0], after, after + self.chunk + overlap, following
            overlap = self.overlap
        return total + int(np.count_nonzero(ends > done))

    def __call__(self, texts: list[str]) -> list[int]:
        if not self.splices:
            return self.counts(texts)
        counts = self.counts([t if len(t) <= self.chunk else "" for t in texts])
        return [n if len(t) <= self.chunk else self.count_long(t)
                for n, t in zip(counts, texts, strict=True)]


@lru_cache(maxsize=2)
def _counter(definition: bytes) -> TokenCounter:
    return TokenCounter(definition)


def n_tokens(text: Column, tokenizer: str) -> Column:
    """Tokens of each text, without begin, end or added special tokens; NULL has none."""
    with open(tokenizer, "rb") as file:
        definition = file.read()

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        counter = _counter(definition)
        for texts in batches:
            texts = texts.fillna("").tolist()
            yield pd.Series([n for at in range(0, len(texts), 256)
                             for n in counter(texts[at:at + 256])], dtype="int64")
    return count(text)


def document_token_counts(spark: SparkSession, tables_dir: str,
                          tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of every document of the corpus, and whether it exceeds the limit."""
    tokenizer = tokenizer or f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER}"
    counted = documents(spark, tables_dir).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        n_tokens(F.col("text"), tokenizer).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > LIMIT)
