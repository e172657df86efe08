"""Byte-level BPE encoding and decoding, with tree concatenation for long texts.

A long text is halved until its parts are short, the parts are encoded in
parallel, and neighbours are joined pairwise.  A join re-encodes a window of
tokens around the cut and widens it until the window begins and ends with
exactly the tokens that both sides already have; the tokens outside it are then
those of the whole text.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PART_CHARS = 1 << 16
_BATCH_CHARS = 1 << 22
_AGREE = 4
#: How a byte-level BPE vocabulary with the usual pre-tokeniser splits text into words.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _vocabulary_file(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@functools.cache
def load_encoding(path: str):
    """The encoder of a ``tokenizers`` JSON file with a byte-level BPE model."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    # The file writes each byte as a printable character: itself where it has one, else from U+0100 on.
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {token["content"]: token["id"] for token in stored["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in stored["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=_WORDS, mergeable_ranks=ranks, special_tokens=special)


def encode(encoding, text: str) -> np.ndarray:
    """Token ids of one text; the strings of special tokens become their ids."""
    return np.array(encoding.encode_to_numpy(text, allowed_special="all", disallowed_special=()), np.int32)


def halve(text: str, most: int = PART_CHARS) -> list[str]:
    """Halves of halves of a text, until none is longer than ``most``."""
    if len(text) <= most:
        return [text]
    middle = len(text) // 2
    return halve(text[:middle], most) + halve(text[middle:], most)


def join_tokens(encoding, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Tokens of two texts put together, from the tokens of each."""
    starts_character = lambda token: encoding.decode_single_token_bytes(int(token))[0] & 0xC0 != 0x80
    width = 4 * _AGREE
    while True:
        a, b = max(0, len(left) - width), min(len(right), width)
        while a and not starts_character(left[a]):
            a -= 1
        while b < len(right) and not starts_character(right[b]):
            b += 1
        window = encode(encoding, encoding.decode_bytes([*left[a:].tolist(), *right[:b].tolist()]).decode("utf-8"))
        if (not a or np.array_equal(window[:_AGREE], left[a:a + _AGREE])) and (
                b == len(right) or np.array_equal(window[-_AGREE:], right[b - _AGREE:b])):
            return np.concatenate([left[:a], window, right[b:]])
        width *= 2


def join_parts(encoding, parts: list[np.ndarray]) -> np.ndarray:
    """Join the tokens of consecutive parts pairwise, level by level."""
    while len(parts) > 1:
        parts = [join_tokens(encoding, *parts[i:i + 2]) if i + 1 < len(parts) else parts[i]
                 for i in range(0, len(parts), 2)]
    return parts[0]


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), pa.array(np.concatenate([*arrays, np.zeros(0, np.int32)])))


def _slices(batch: pa.RecordBatch, lengths: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Consecutive rows whose lengths together stay near a bound."""
    group = np.cumsum(lengths) // _BATCH_CHARS
    for value in np.unique(group):
        first, last = np.searchsorted(group, [value, value + 1])
        yield batch.slice(first, last - first)


def _encode_parts(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(path)
        for whole in batches:
            lengths = np.array([len(x) for x in whole.column("text").to_pylist()])
            for batch in _slices(whole, lengths):
                tokens = [encode(encoding, text) for text in batch.column("text").to_pylist()]
                names = [n for n in batch.schema.names if n != "text"]
                yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in names], _lists(tokens).cast(pa.list_(pa.int32()))],
                                                 [*names, "ids"])
    return run


def _cut(most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column("text")):
                parts = halve(text.as_py(), most)
                own = batch.slice(i, 1).take(pa.array([0] * len(parts)))
                yield pa.RecordBatch.from_arrays(
                    [own.column("row"), own.column("doc_id"), pa.array(range(len(parts)), pa.int32()), pa.array(parts)],
                    ["row", "doc_id", "part", "text"])
    return run


def _join(path: str):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        parts = [np.asarray(ids.values, np.int32) for ids in table.column("ids")]
        return pa.table({"doc_id": table.column("doc_id")[:1], "ids": [join_parts(load_encoding(path), parts)]})
    return run


def encode_texts(docs: DataFrame, vocabulary: str | None = None, part_chars: int = PART_CHARS) -> DataFrame:
    """Token ids of every text: ``doc_id`` and ``ids``, one row per row of ``docs``.

    ``vocabulary`` is the path of a ``tokenizers`` file that every executor can
    read, by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.  A null or
    empty text has no tokens.  Rows with equal or null ``doc_id`` stay apart.
    Texts of up to ``part_chars`` characters are encoded where they are read;
    only the parts of longer ones are dealt out.
    """
    path = _vocabulary_file(vocabulary)
    id_type = dict(docs.dtypes)["doc_id"]
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    short = texts.where(F.length("text") <= part_chars).mapInArrow(_encode_parts(path), f"doc_id {id_type}, ids array<int>")
    long = texts.where(F.length("text") > part_chars).withColumn("row", F.monotonically_increasing_id())
    parts = (long.mapInArrow(_cut(part_chars), f"row bigint, doc_id {id_type}, part int, text string")
             .repartition("row", "part")
             .mapInArrow(_encode_parts(path), f"row bigint, doc_id {id_type}, part int, ids array<int>"))
    joined = parts.groupBy("row").applyInArrow(_join(path), f"doc_id {id_type}, ids array<int>")
    return short.unionByName(joined)


def _digest(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(path)
        decimal = [str(i) for i in range(encoding.n_vocab)]
        for whole in batches:
            lengths = np.diff(whole.column("ids").offsets.to_numpy())
            for batch in _slices(whole, lengths):
                rows = []
                for ids in batch.column("ids"):
                    ids = ids.values.to_numpy().tolist()
                    text = encoding.decode_bytes(ids).decode("utf-8", "replace")
                    rows.append((len(ids), hashlib.sha256(",".join(map(decimal.__getitem__, ids)).encode()).hexdigest(),
                                 hashlib.sha256(text.encode()).hexdigest()))
                sizes, tokens, texts = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(tokens), pa.array(texts)],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    return run


def digest_tokens(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Decode ``ids`` and return ``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``."""
    return encoded.mapInArrow(_digest(_vocabulary_file(vocabulary)), (
        f"doc_id {dict(encoded.dtypes)['doc_id']}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"))


def token_digests_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode all documents; digests of their tokens and of the decoded texts."""
    return digest_tokens(encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet")))
