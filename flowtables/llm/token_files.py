"""Token ids as flat binary files that training jobs map into memory.

A set of token files is a folder. Each part holds, for a run of documents,

* ``<part>.ids``: all their token ids as little-endian unsigned integers of
  ``width`` bytes, one document after another,
* ``<part>.offsets``: 64-bit positions (in ids) of every document's start,
  and the part's end,
* ``<part>.keys``: the documents' ids, as an Arrow file.

``parts.json`` names the parts in order with the number of ids before each
(prefix sums of the parts' totals), so any position in the whole sequence is
found without reading the files.
"""

from __future__ import annotations

import json
import re
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtables.llm.bpe import byte_symbols
from flowtables.sinks.files import shared_file_system

# A space before white space or the end belongs to a longer run of white space.
IRREGULAR_SPACE = re.compile(r" (?:\s|\Z)")
KEPT_WORDS = 1_000_000  # words whose ids a worker remembers before it starts anew
LONG_WORD = 64  # longer ones are not remembered
LATIN_END = "\u0250"  # letters before this have been letters in every version of Unicode


class WordEncoder(dict):
    """Ids of a text, looked up word by word.

    A byte-level tokenizer always cuts before a space that a word follows, so
    the ids of a text are the ids of such pieces put together. The tokenizer
    itself encodes each distinct piece once and any text with irregular
    spacing or special tokens as a whole. Keys are words that follow a space,
    values their ids as packed integers.
    """

    def __init__(self, tokenizer, width: int):
        super().__init__()
        self.tokenizer = tokenizer
        self.code = {2: "H", 4: "I"}[width]
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.marks = {m: self.whole(m) for m in ".,"}
        self.tokenize = tokenizer.model.tokenize
        self.symbols = {b: c for c, b in byte_symbols().items()}

    def whole(self, text: str) -> bytes:
        return array(self.code, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(word) > 1 and word[-1] in self.marks and word[-2].isalpha():
            ids = self[word[:-1]] + self.marks[word[-1]]  # a mark after a letter is a piece of its own
        elif len(word) <= LONG_WORD and word.isalpha() and max(word) < LATIN_END:  # never cut, so only to be merged
            symbols = f" {word}".encode().decode("latin-1").translate(self.symbols)
            ids = array(self.code, [t.id for t in self.tokenize(symbols)]).tobytes()
        else:
            ids = self.whole(" " + word)
        if len(word) <= LONG_WORD:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if IRREGULAR_SPACE.search(text) or any(s in text for s in self.special):
            return self.whole(text)
        first, *rest = text.split(" ")
        return (self.whole(first) if first else b"") + b"".join(map(self.__getitem__, rest))


@lru_cache(maxsize=2)
def word_encoder(tokenizer_json: str, width: int) -> WordEncoder:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return WordEncoder(tokenizer, width)


def write_token_files(df: DataFrame, key: str, text: str, tokenizer_path: str, end_id: int,
                      folder: str) -> None:
    """Encode every text, end it with ``end_id`` and write all ids in order of ``key``.

    A null text counts as empty and gives the end id alone. Rows with equal
    keys are ordered by text; null keys come first. An empty table gives a
    folder without parts. Each attempt of a task writes files of its own, and
    ``parts.json`` lists those that succeeded. The tokenizer must be a
    byte-level one without a normalizer; its file is read here and sent along.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    model = json.loads(tokenizer_json)
    ids = [*model["model"]["vocab"].values(), *(t["id"] for t in model["added_tokens"]), end_id]
    width = 2 if max(ids) < 1 << 16 else 4
    end = end_id.to_bytes(width, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = shared_file_system(folder)
        encoder = word_encoder(tokenizer_json, width)
        part = TaskContext.get().partitionId()
        name = f"{part:06d}-{uuid.uuid4().hex[:12]}"
        offsets, keys, out = [0], [], None
        for batch in batches:
            out = out or fs.open_output_stream(f"{root}/{name}.ids")
            keys.append(batch.column(0))
            for value in batch.column(1):
                data = encoder.encode(value.as_py() or "") + end
                out.write(data)
                offsets.append(offsets[-1] + len(data) // width)
        if out is None:
            return
        out.close()
        with fs.open_output_stream(f"{root}/{name}.offsets") as f:
            f.write(np.array(offsets, "<i8").tobytes())
        table = pa.Table.from_arrays([pa.chunked_array(keys)], ["key"])
        with fs.open_output_stream(f"{root}/{name}.keys") as f, pa.ipc.new_file(f, table.schema) as w:
            w.write_table(table)
        yield pa.RecordBatch.from_pydict({"part": [part], "name": [name], "n": [offsets[-1]]})

    fs, root = shared_file_system(folder)
    fs.create_dir(root)
    ordered = (df.select(F.col(key).alias("key"), F.col(text).alias("text"))
               .repartitionByRange("key").sortWithinPartitions("key", "text"))
    # One row per part comes back, not one per document.
    written = sorted(ordered.mapInArrow(write, "part long, name string, n long").collect())
    parts, base = [], 0
    for row in written:
        parts.append({"name": row.name, "base": base, "ids": row.n})
        base += row.n
    with fs.open_output_stream(f"{root}/parts.json") as f:
        f.write(json.dumps({"width": width, "ids": base, "parts": parts}).encode())


def open_part(fs, root: str, name: str, width: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """``(keys, offsets, ids)`` of a part; local files are mapped, not read."""
    def buffer(path: str) -> pa.Buffer:
        if fs.type_name == "local":
            return pa.memory_map(path).read_buffer()
        with fs.open_input_file(path) as f:
            return f.read_buffer()

    keys = pa.ipc.open_file(buffer(f"{root}/{name}.keys")).read_all().column("key").combine_chunks()
    return (keys, np.frombuffer(buffer(f"{root}/{name}.offsets"), "<i8"),
            np.frombuffer(buffer(f"{root}/{name}.ids"), f"<u{width}"))


def read_token_files(spark: SparkSession, folder: str, key_type: str = "bigint") -> DataFrame:
    """``(key, start, ids)`` per document, read from the files.

    ``start`` is the number of ids before the document in the whole sequence,
    ``ids`` are its token ids as packed little-endian unsigned 32-bit integers.
    """
    fs, root = shared_file_system(folder)
    with fs.open_input_stream(f"{root}/parts.json") as f:
        index = json.loads(f.read())
    parts, width = index["parts"], index["width"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = shared_file_system(folder)
        for batch in batches:
            for i in batch.column(0).to_pylist():
                keys, offsets, ids = open_part(fs, root, parts[i]["name"], width)
                for at in range(0, len(keys), 1000):
                    some = keys[at:at + 1000]
                    cuts = offsets[at:at + len(some) + 1]
                    rows = [ids[a:b].astype("<u4").tobytes() for a, b in zip(cuts, cuts[1:])]
                    yield pa.RecordBatch.from_arrays(
                        [some, pa.array(cuts[:-1] + parts[i]["base"]), pa.array(rows, pa.binary())],
                        ["key", "start", "ids"])

    n = len(parts)
    return (spark.range(0, n, 1, max(1, n))
            .mapInArrow(read, f"key {key_type}, start bigint, ids binary"))
