"""Byte-level BPE encoding and decoding of whole texts, long ones in overlapping chunks.

A text of up to ``chunk_chars`` characters is encoded as it is.  A longer one is cut into
chunks that overlap, and the chunks are pre-tokenised in parallel.  The split pattern has
no memory: once two runs over the same text share a pre-token boundary, they agree from
there on.  So a chunk takes over from its predecessor at the first boundary that both
have in their overlap.  If they have none (one pre-token fills it), the earlier run goes
on through the next chunk.  The pieces between those points are encoded one by one, and
their ids together are those of the whole text.

A null text counts as empty and has no ids.  Every input row has one output row.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.llm.frames import carried, lists, restored, slices, text_of
from growthlens.session import table_path

#: How a text is split before its bytes are merged; each match is encoded on its own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 65_536
OVERLAP_CHARS = 1_024


def read_ranks(name: str, folder: str | None = None) -> bytes:
    """Content of a ``.tiktoken`` rank file in ``folder`` (the variable TOKENIZER_DIR names the default)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def parse_ranks(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, ranks.splitlines())}


def encoding(ranks: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=parse_ranks(ranks), special_tokens={})


def splitter() -> regex.Pattern:
    """The split pattern, with white space as Unicode's property as the encoder has it."""
    return regex.compile(SPLIT_PATTERN.replace(r"\S", r"\P{White_Space}").replace(r"\s", r"\p{White_Space}"))


def boundaries(pattern: regex.Pattern, text: str, start: int, last: bool) -> list[int]:
    """Where pre-tokens of ``text`` begin, counted from ``start``, if the text may be cut there.

    It may not after white space, since how that is split depends on what follows, nor
    where the end of a chunk that is not the ``last`` could hide the rest of a pre-token.
    """
    end = len(text) - (0 if last else 8)
    return [start + at for at in (m.start() for m in pattern.finditer(text))
            if at < end and (at == 0 or not text[at - 1].isspace())]


def pieces(pattern: regex.Pattern, chunks: list[tuple[int, str, list[int]]]) -> Iterator[str]:
    """The text of a document in pieces that begin and end where its pre-tokens do.

    ``chunks`` are (start, text, boundaries), in order.
    """
    start, text, bounds = chunks[0]
    cut = start
    for number, (next_start, next_text, next_bounds) in enumerate(chunks[1:], 2):
        shared = min(set(bounds).intersection(next_bounds), default=None)
        if shared is not None:
            yield text[cut - start:shared - start]
            cut, start, text, bounds = shared, next_start, next_text, next_bounds
            continue
        text = text[:next_start - start] + next_text
        if len(next_bounds) > 1:
            bounds = [b for b in boundaries(pattern, text, start, number == len(chunks)) if b > cut]
        else:
            bounds = []
    yield text[cut - start:]


def encode_piece(coder: tiktoken.Encoding, pattern: regex.Pattern, text: str) -> list[np.ndarray]:
    """Ids of a piece; one far longer than a chunk is split here, pre-token by pre-token."""
    if len(text) <= 4 * CHUNK_CHARS:
        return [coder.encode_to_numpy(text, disallowed_special=())]
    return [coder.encode_to_numpy(m[0], disallowed_special=()) for m in pattern.finditer(text)]


def encode(docs: DataFrame, ranks: bytes, text_col: str = "text", chunk_chars: int = CHUNK_CHARS,
           overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """``docs`` with the ids of each whole text in ``tokens`` (array of int) in place of the text."""
    names = [c for c in docs.columns if c not in (text_col, "tokens")]
    rows = docs.select(carried(docs, text_col, "tokens"), text_of(text_col).alias("text"))
    size = F.length("text")
    kind = rows.schema["row"].dataType.simpleString()

    def encode_short(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoding(ranks)
        for batch in slices(batches):
            ids = [coder.encode_to_numpy(text, disallowed_special=()) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("row"), lists(ids, np.int32)], ["row", "tokens"])

    def cut_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (key, text) in enumerate(zip(batch.column("key").to_pylist(), batch.column("text").to_pylist())):
                starts = range(0, len(text), chunk_chars)
                for start in starts:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("row").slice(i, 1), pa.array([key]), pa.array([start]),
                         pa.array([start + chunk_chars >= len(text)]),
                         pa.array([text[start:start + chunk_chars + overlap_chars]])],
                        ["row", "key", "start", "last", "text"])

    def pre_tokenise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern = splitter()
        for batch in batches:
            found = []
            for text, start, last in zip(*(batch.column(c).to_pylist() for c in ("text", "start", "last"))):
                inside = boundaries(pattern, text, start, last)
                found.append(np.array([b for b in inside if b < start + overlap_chars or b >= start + chunk_chars],
                                      np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists(found, np.int64)],
                                             [*batch.schema.names, "bounds"])

    def encode_long(table: pa.Table) -> pa.Table:
        coder, pattern = encoding(ranks), splitter()
        table = table.sort_by("start")
        chunks = list(zip(*(table.column(c).to_pylist() for c in ("start", "text", "bounds"))))
        ids = [part for piece in pieces(pattern, chunks) for part in encode_piece(coder, pattern, piece)]
        return pa.table({"row": table.column("row").slice(0, 1), "tokens": lists([np.concatenate(ids)], np.int32)})

    short = rows.where(size <= chunk_chars).mapInArrow(encode_short, f"row {kind}, tokens array<int>")
    long = (rows.where(size > chunk_chars).withColumn("key", F.monotonically_increasing_id())
            .mapInArrow(cut_chunks, f"row {kind}, key bigint, start bigint, last boolean, text string")
            .repartition("key", "start")
            .mapInArrow(pre_tokenise, f"row {kind}, key bigint, start bigint, last boolean, text string, "
                                      "bounds array<bigint>")
            .groupBy("key").applyInArrow(encode_long, f"row {kind}, tokens array<int>"))
    return restored(short.unionByName(long), names, "tokens")


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``encoded`` with the bytes that its ``tokens`` stand for in ``decoded`` (binary); null ids give no bytes."""
    names = [c for c in encoded.columns if c not in ("tokens", "decoded")]
    rows = encoded.select(carried(encoded, "tokens", "decoded"), "tokens")

    def concatenate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = parse_ranks(ranks)
        piece_of = [b""] * (max(known.values()) + 1)
        for piece, rank in known.items():
            piece_of[rank] = piece
        for batch in slices(batches):
            texts = [b"".join(map(piece_of.__getitem__, ids.values.to_numpy().tolist() if ids.is_valid else ()))
                     for ids in batch.column("tokens")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             ["row", "tokens", "decoded"])

    kind = rows.schema["row"].dataType.simpleString()
    return restored(rows.mapInArrow(concatenate, f"row {kind}, tokens array<int>, decoded binary"),
                    names, "tokens", "decoded")


def document_tokens(spark: SparkSession, data_dir: str, docs: DataFrame | None = None,
                    rank_name: str = "byte_bpe_multi_50k.tiktoken") -> DataFrame:
    """Every document's ids and their round trip, as digests: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    docs = spark.read.parquet(table_path(data_dir, "documents")) if docs is None else docs
    ranks = read_ranks(rank_name)
    coded = decode(encode(docs.select("doc_id", "text"), ranks), ranks)
    return coded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
