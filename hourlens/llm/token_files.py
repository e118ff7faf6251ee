"""Tokenise a corpus into files of fixed-width packed token ids.

Every id takes the fewest bits that hold the vocabulary.  Ids lie in blocks of
1,024, so a block's offset follows from its number, and any range of ids is one
short read and one vectorised numpy unpacking.

A file is: the blocks; the documents' ids (int64 each; a NULL id is the
smallest number); the place of each document's first token, and the number of
all tokens (int64 each); a footer of six int64: a magic number, bits per id,
ids per block, documents, tokens, bytes of all blocks.  All is little-endian.

Documents are written in ascending order of their ids, each followed by an end
token.  Tasks name their files themselves and return a manifest row for each;
the stored manifest names files of successful attempts only.
"""

from __future__ import annotations

import os
import re
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hourlens.llm.tables import documents, input_file, output_file, stored
from hourlens.session import work_dir

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
BLOCK = 1024
FILE_TOKENS = 1 << 28
MAGIC = 0x314E454B4F54  # "TOKEN1"
NO_ID = -(1 << 63)
_TEXT_AT_ONCE = 1 << 21
_MOST_WORDS = 400_000  # remembered per Python worker
_WORD_AND_STOP = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each, lowest bit first."""
    wide = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1,
                         count=bits, bitorder="little") if bits not in (8, 16, 32) else None
    if wide is None:
        return ids.astype(f"<u{bits // 8}").tobytes()
    return np.packbits(wide.ravel(), bitorder="little").tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of ``data``."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", count).astype("<u4")
    wide = np.zeros((count, 32), np.uint8)
    wide[:, :bits] = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits,
                                   bitorder="little").reshape(count, bits)
    return np.packbits(wide, axis=1, bitorder="little").view("<u4").ravel()


class TokenWriter:
    """Writes one file; ``add`` takes documents, ``close`` the index and footer."""

    def __init__(self, path: str, bits: int):
        self.path, self.bits, self.out = path, bits, output_file(path)
        self.names: list[int] = []
        self.starts: list[int] = [0]
        self.rest, self.size = np.empty(0, np.uint32), 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.names.append(NO_ID if doc_id is None else doc_id)
        self.starts.append(self.starts[-1] + len(ids))
        self.rest = np.concatenate([self.rest, ids])
        self._flush(len(self.rest) // (64 * BLOCK) * 64 * BLOCK)

    def _flush(self, count: int) -> None:
        if count:
            self.size += self.out.write(pack(self.rest[:count], self.bits))
            self.rest = self.rest[count:]

    def close(self) -> tuple[str, int, int]:
        self._flush(len(self.rest))
        self.out.write(np.array(self.names, "<i8").tobytes())
        self.out.write(np.array(self.starts, "<i8").tobytes())
        self.out.write(np.array([MAGIC, self.bits, BLOCK, len(self.names), self.starts[-1],
                                 self.size], "<i8").tobytes())
        self.out.close()
        return self.path, len(self.names), self.starts[-1]


class TokenFile:
    """Random access to one file."""

    def __init__(self, path: str):
        self.file = input_file(path)
        end = self.file.size()
        magic, self.bits, self.block, docs, self.n_tokens, size = np.frombuffer(
            self.file.read_at(48, end - 48), "<i8").tolist()
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token file")
        index = np.frombuffer(self.file.read_at(8 * (2 * docs + 1), size), "<i8")
        self.doc_ids, self.starts = index[:docs], index[docs:]

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``, from the blocks that hold them."""
        first, step = start // self.block, self.block * self.bits // 8
        last = -(-stop // self.block)
        data = self.file.read_at((last - first) * step, first * step)
        skip = first * self.block
        return unpack(data, self.bits, stop - skip)[start - skip:]


class TokenEncoder:
    """Whole texts to token ids, as the tokenizer's own ``encode`` gives them.

    A tokenizer that drops white space treats the words around it alone, so
    each distinct word is encoded once and remembered.  Other tokenizers get
    the whole texts.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        whole, *parts = self._ids(["A b,\n\tc  d.", "a", "B", ",", "c", "d", "."])
        self.by_word = whole == b"".join(parts)
        self.known: dict[str, bytes] = {}
        # Do lower-case words reach the model itself as they are?
        letters = "abcdefghijklmnopqrstuvwxyz"
        self.direct = self.by_word and [letters] == [
            word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(
                self.tokenizer.normalizer.normalize_str(letters))]

    def _part_ids(self, parts: list[str]) -> dict[str, bytes]:
        """The ids of distinct words or pieces of words."""
        plain = [p for p in parts if p.isascii() and p.isalpha() and p.islower()] if self.direct else []
        model = self.tokenizer.model
        found = {p: array("I", [t.id for t in model.tokenize(p)]).tobytes() for p in plain}
        other = [p for p in parts if p not in found]
        found.update(zip(other, self._ids(other), strict=True))
        return found

    def _ids(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as unsigned 32-bit numbers."""
        return [array("I", e.ids).tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _words(self, words: list[str]) -> list[bytes]:
        """Ids of distinct words.

        Case doesn't matter to letters alone, and punctuation after them is apart.
        Early words, thus nearly all frequent ones, are those remembered.
        """
        known = self.known
        cuts = {w: _WORD_AND_STOP.fullmatch(w) for w in words if w not in known}
        parts = {w: (cut[1].lower(), cut[2]) if cut else (w, "") for w, cut in cuts.items()}
        new = list({p for pair in parts.values() for p in pair if p not in known})
        found = self._part_ids(new)
        for word, (letters, stop) in parts.items():
            found[word] = ((known.get(letters) or found.get(letters, b""))
                           + (known.get(stop) or found.get(stop, b"")))
        ids = [known[w] if w in known else found[w] for w in words]
        if len(known) < _MOST_WORDS:
            known.update(found)
        return ids

    def encode(self, texts: list[str], end_id: int) -> list[np.ndarray]:
        """The ids of each text, followed by ``end_id``."""
        end = np.array([end_id], "<u4").tobytes()
        if not self.by_word:
            return [np.frombuffer(ids + end, "<u4") for ids in self._ids(texts)]
        split = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        words = split.flatten().dictionary_encode()
        ids = [*self._words(words.dictionary.to_pylist()), end]
        size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), "<u4")
        ends = split.offsets.to_numpy()[1:] - split.offsets[0].as_py()
        code = np.insert(words.indices.to_numpy(), ends, len(ids) - 1)
        count = size[code]
        upto = np.cumsum(count)
        place = np.repeat((np.cumsum(size) - size)[code] - (upto - count), count)
        place += np.arange(len(place))
        return np.split(flat[place], upto[ends + np.arange(len(ends))][:-1])


@lru_cache(maxsize=2)
def _encoder(definition: str) -> TokenEncoder:
    return TokenEncoder(definition)


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Write the texts of ``docs`` (``doc_id, text``) below ``folder``; return the manifest.

    ``tokenizer`` is the path of a tokenizers JSON file.  The manifest has
    ``file, start, n_docs, n_tokens`` per file, ``start`` being the number of
    tokens in the files before it.  A NULL text is empty; NULL ids come first;
    repeated rows are written as often as they occur.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    largest = max(end_id, Tokenizer.from_str(definition).get_vocab_size() - 1)
    bits = max(1, int(largest).bit_length())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, part = _encoder(definition), TaskContext.get().partitionId()
        writer, done = None, []
        for names, texts in _pieces(batches):
            for name, ids in zip(names, encoder.encode(texts, end_id), strict=True):
                if writer is None:
                    writer = TokenWriter(f"{folder}/{part:06d}-{uuid.uuid4().hex}.tokens", bits)
                writer.add(name, ids)
                if writer.starts[-1] >= FILE_TOKENS:
                    done.append(writer.close())
                    writer = None
        if writer is not None:
            done.append(writer.close())
        yield pa.RecordBatch.from_pylist(
            [{"part": part, "number": i, "file": f, "n_docs": d, "n_tokens": t}
             for i, (f, d, t) in enumerate(done)],
            pa.schema([("part", pa.int32()), ("number", pa.int32()), ("file", pa.string()),
                       ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))

    # The place of a row in the input only spreads rows that share an id.
    spread = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                         F.monotonically_increasing_id().alias("place"))
    manifest = stored(spread.repartitionByRange("doc_id", "place")
                      .sortWithinPartitions("doc_id", "place").select("doc_id", "text")
                      .mapInArrow(write, "part int, number int, file string, n_docs long, n_tokens long"),
                      "manifest")
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return manifest.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"),
                           "n_docs", "n_tokens")


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of a few megabytes at a time, or of one longer text."""
    for batch in batches:
        names, texts, size = [], [], 0
        for name, text in zip(batch.column(0), batch.column(1), strict=True):
            names.append(name.as_py())
            texts.append(text.as_py())
            size += len(texts[-1])
            if size >= _TEXT_AT_ONCE:
                yield names, texts
                names, texts, size = [], [], 0
        if names:
            yield names, texts


def read_tokens(manifest: DataFrame) -> DataFrame:
    """``doc_id, start, tokens`` of every document in the manifest's files.

    ``start`` counts the tokens of all documents before; ``tokens`` holds the
    ids as little-endian unsigned 32-bit numbers.
    """
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path, start in zip(frame["file"], frame["start"], strict=True):
                file, at = TokenFile(path), 0
                while at < len(file.doc_ids):
                    # As many documents as a million tokens hold, one at least.
                    stop = max(at + 1, int(np.searchsorted(file.starts, file.starts[at] + (1 << 20))) - 1)
                    edges = file.starts[at:stop + 1]
                    tokens = file.tokens(int(edges[0]), int(edges[-1]))
                    yield pd.DataFrame({
                        "doc_id": pd.array([None if i == NO_ID else i for i in file.doc_ids[at:stop].tolist()],
                                           "Int64"),
                        "start": start + edges[:-1],
                        "tokens": [t.tobytes() for t in np.split(tokens, edges[1:-1] - edges[0])]})
                    at = stop

    files = manifest.select("file", "start")
    return (files.repartition(max(1, files.count()), "file")
            .mapInPandas(read, "doc_id long, start long, tokens binary"))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Tokenise the corpus to files and describe each document as the files hold it."""
    tokenizer = tokenizer or f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER}"
    manifest = write_tokens(documents(spark, tables_dir), work_dir(spark, "tokens"), tokenizer)
    return read_tokens(manifest).select(
        "doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"))
