"""BPE encoding that reuses content-defined chunks.

Texts are cut at blanks chosen by a rolling hash of the bytes before them, so
equal passages give equal chunks of about sixteen words wherever they stand.  A
task encodes each distinct chunk once and keeps its ids for later documents; a
new chunk is put together from its words in the same way.  All of it goes when
the task ends, as Spark keeps the worker process for stages that need the memory.
A join between two chunks or words is right when encoding across it gives the ids
of both sides; this is tried once for each pair of bytes around a join, and what
lies on both sides of a join that fails is encoded as one.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import islice, pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martwright.runtime import returning_memory

#: One blank in so many ends a chunk.
WORDS_PER_CHUNK = 16
#: Chunks and words that a task keeps, about 200 bytes each; beyond it the older half goes.
KEPT_CHUNKS, KEPT_WORDS = 100_000, 400_000
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, 0x0A]] = True


class ChunkEncoder:
    """Encodes texts exactly as ``Tokenizer.encode`` does, without added special tokens."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunks: dict[bytes, bytes] = {}
        self.words: dict[bytes, bytes] = {}
        # Without a decoder of its own, a tokenizer joins the tokens' texts by blanks.
        self.texts = None if self.tokenizer.decoder else self._token_texts()
        # By the bytes before and after a join: 0 not tried, 1 right, 2 wrong.
        self.joins = np.zeros((256, 256), dtype=np.int8)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _try_join(self, data: bytes, cut: int) -> int:
        """Encode the words around a cut together and apart."""
        start = data.rfind(b" ", 0, cut) + 1
        end = data.find(b" ", cut + 1)
        before, after = data[start:cut].decode(), data[cut : None if end < 0 else end].decode()
        return 1 if self._ids(before + after) == self._ids(before) + self._ids(after) else 2

    def _token_texts(self) -> list[str]:
        known = self.tokenizer.get_vocab(with_added_tokens=True)
        texts = [""] * (max(known.values(), default=-1) + 1)
        for text, number in known.items():
            texts[number] = text
        return texts

    def _cut(self, data: bytes) -> tuple[list[int], list[int]]:
        """Where the words of ``data`` start and end, and which of these places, by number, end a chunk."""
        codes = np.frombuffer(data, dtype=np.uint8)
        blank = _BLANK[codes]
        cuts = np.flatnonzero(blank[1:-1] & ~blank[:-2] & ~blank[2:]) + 1
        sides = codes[cuts - 1], codes[cuts + 1]
        for k in np.flatnonzero(self.joins[sides] == 0).tolist():
            if not self.joins[sides[0][k], sides[1][k]]:
                self.joins[sides[0][k], sides[1][k]] = self._try_join(data, int(cuts[k]))
        cuts = cuts[self.joins[sides] == 1]
        back = [codes[np.maximum(cuts - k, 0)].astype(np.uint32) for k in (1, 2, 3, 4)]
        rolling = ((back[3] * 31 + back[2]) * 31 + back[1]) * 31 + back[0]
        ends = np.flatnonzero((rolling * np.uint32(2654435761) >> np.uint32(16)) % WORDS_PER_CHUNK == 0) + 1
        return [0, *cuts.tolist(), len(data)], [0, *ends.tolist(), len(cuts) + 1]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; null is empty."""
        # Some texts at a time bound the chunks held at once.
        return [ids for k in range(0, len(texts), 250) for ids in self._encode(texts[k : k + 250])]

    def _encode(self, texts: list[str | None]) -> list[bytes]:
        for kept, most in ((self.chunks, KEPT_CHUNKS), (self.words, KEPT_WORDS)):
            if len(kept) > most:
                for old in list(islice(kept, len(kept) // 2)):
                    del kept[old]
        cut, new = [], {}
        for text in texts:
            data = (text or "").encode("utf-8")
            places, ends = self._cut(data)
            chunks = [data[places[a] : places[b]] for a, b in pairwise(ends)]
            cut.append(chunks)
            for chunk, (a, b) in zip(chunks, pairwise(ends)):
                if chunk not in self.chunks and chunk not in new:
                    new[chunk] = [data[x:y] for x, y in pairwise(places[a : b + 1])]
        unknown = list({word for words in new.values() for word in words if word not in self.words})
        for k in range(0, len(unknown), 10_000):
            part = unknown[k : k + 10_000]
            found = self.tokenizer.encode_batch_fast([word.decode() for word in part], add_special_tokens=False)
            self.words.update((word, np.array(e.ids, dtype="<u4").tobytes()) for word, e in zip(part, found))
        self.chunks.update((chunk, b"".join(map(self.words.__getitem__, words))) for chunk, words in new.items())
        return [b"".join(map(self.chunks.__getitem__, chunks)) for chunks in cut]

    def decode(self, ids: bytes) -> str:
        numbers = np.frombuffer(ids, dtype="<u4").tolist()
        if self.texts is None:
            return self.tokenizer.decode(numbers, skip_special_tokens=False)
        return " ".join(map(self.texts.__getitem__, numbers))


def _encoded(batches: Iterator[pd.Series], path: str, decode: bool) -> Iterator[pd.DataFrame]:
    own = ChunkEncoder(path)
    for texts in batches:
        found = pd.DataFrame({"ids": own.encode(texts.tolist())})
        if decode:
            found["decoded"] = [own.decode(ids) for ids in found["ids"]]
        yield found


def encode_texts(docs: DataFrame, tokenizer_path: str, text: str = "text", decode: bool = True) -> DataFrame:
    """``docs`` plus ``ids`` (binary, see ``ChunkEncoder.encode``) and, unless turned off, ``decoded``.

    A null text has no ids.  ``tokenizer_path`` is a file that every executor
    can read.  Existing columns named ids or decoded are replaced.
    """
    kind = "ids binary, decoded string" if decode else "ids binary"

    @F.pandas_udf(kind)
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        return returning_memory(_encoded(batches, tokenizer_path, decode))

    columns = ["ids", "decoded"] if decode else ["ids"]
    kept = [c for c in docs.columns if c.lower() not in columns]
    return docs.select(*kept, encode(text).alias("ids")).select(*kept, *[F.col("ids")[c].alias(c) for c in columns])


def token_digests_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
