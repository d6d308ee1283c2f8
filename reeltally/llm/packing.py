"""Pack tokenized documents into fixed-length training sequences by concatenating and splitting.

The first pass tokenizes and counts tokens within each partition. Prefix sums over the partition
totals then give every document its offset in one global token stream, and the second pass splits
the documents at multiples of the sequence length. This requires no shuffle of token data.
"""

import itertools
import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    make_valid_utf8,
    repeat,
    sort_array,
    struct,
    transform,
    unhex,
)
from tokenizers import Tokenizer

from reeltally.llm import kernels
from reeltally.llm.fragments import TOKEN_ID_DTYPE, Encoder, FragmentCache
from reeltally.sources.workspace import materialize

_TOKENIZE_CHUNK_BYTES = 4 << 20
_WORDS_PER_CHUNK = 256
# There is a word boundary between these two bytes, so the pair never occurs within a word.
_SEPARATOR = b"!\n"
_ID_BYTES = TOKEN_ID_DTYPE.itemsize


def _make_encoder(tokenizer_json: str, by_word: bool) -> Encoder:
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = [], [0]
        for text in texts:
            ids += tokenizer.encode_batch_fast(
                [text.decode()], add_special_tokens=False
            )[0].ids
            offsets.append(len(ids))
        return np.array(ids, TOKEN_ID_DTYPE), np.array(offsets)

    def encode_words(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode batches of separator-terminated words to amortize the per-call overhead."""
        chunks = (
            _SEPARATOR.join([*batch, b""])
            for batch in itertools.batched(words, _WORDS_PER_CHUNK)
        )
        ids, _ = encode(chunks)
        ends = np.flatnonzero(ids == tokenizer.token_to_id(_SEPARATOR.decode()))
        return np.delete(ids, ends), np.append(0, ends - np.arange(len(words)))

    if not by_word:
        return encode
    tokenizer.add_special_tokens([_SEPARATOR.decode()])
    return encode_words


def _get_worker_cache(tokenizer_bc: Broadcast, by_word: bool) -> FragmentCache:
    """Get or create the cache, stored on the worker's broadcast copy for reuse across tasks."""
    if not hasattr(tokenizer_bc, "memo"):
        tokenizer_bc.memo = FragmentCache(
            _make_encoder(tokenizer_bc.value, by_word), by_word
        )
    return tokenizer_bc.memo


def _tokenize_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, by_word: bool
) -> DataFrame:
    """Return each document's token ids, partition id and token offset within that partition."""
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )
    eos_bytes = np.array([end_id], TOKEN_ID_DTYPE).tobytes()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for batch in batches:
            cache = _get_worker_cache(tokenizer_bc, by_word)
            row_offset = 0
            for texts in kernels.iter_text_chunks(batch["text"], _TOKENIZE_CHUNK_BYTES):
                ids = pc.binary_join_element_wise(cache(texts), eos_bytes, b"")
                offsets = token_offset + kernels.flatten_bytes(ids)[1] // _ID_BYTES
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_offset : row_offset + len(texts)],
                        "ids": ids,
                        "doc_tokens": np.diff(offsets),
                        "part": np.full(len(texts), TaskContext.get().partitionId()),
                        "in_part": offsets[:-1],
                    }
                )
                row_offset = row_offset + len(texts)
                token_offset = offsets[-1]

    texts = docs.select("doc_id", make_valid_utf8("text").alias("text"))
    schema = "ids binary, doc_tokens bigint, part bigint, in_part bigint"
    return texts.mapInArrow(tokenize, f"doc_id {texts.dtypes[0][1]}, {schema}")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    length: int = 2048,
    by_word: bool = False,
) -> DataFrame:
    """Split documents (doc_id, text) into segments that fill sequences of ``length`` tokens.

    Each document is tokenized in full and terminated by ``end_id``, so a null or empty text yields
    only that id, and a long text spans multiple sequences. Input order is preserved, and duplicate
    rows and rows with a null id are included. Only the last sequence can be short. Other columns
    are ignored, and empty input yields no segments. ``by_word`` tokenizes each distinct word once,
    which is several times faster; enable it only if no token can span a word boundary.

    Returns one row per segment: ``doc_id``, ``start`` and ``length`` within the document,
    ``doc_tokens``, ``sequence_id``, ``offset`` within the sequence, and ``ids`` as little-endian
    32-bit integers.
    """
    if length < 1:
        raise ValueError("a sequence must hold at least one token")
    # Materialize so that both passes see the same partitions even if an executor is lost.
    tokenized = materialize(_tokenize_documents(docs, tokenizer_file, end_id, by_word))
    # One row per partition, which keeps both the global window and the broadcast small.
    totals = tokenized.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    partition_offset = F.sum("total").over(Window.orderBy("part")) - col("total")
    return (
        tokenized.join(
            broadcast(totals.select("part", partition_offset.alias("earlier"))), "part"
        )
        .selectExpr("doc_id", "ids", "doc_tokens", "earlier + in_part AS origin")
        .selectExpr(
            "*",
            f"explode(sequence(origin div {length}, (origin + doc_tokens - 1) div {length}))"
            " AS sequence_id",
        )
        .withColumn("start", expr(f"greatest(sequence_id * {length} - origin, 0)"))
        .withColumn(
            "stop", expr(f"least((sequence_id + 1) * {length} - origin, doc_tokens)")
        )
        .selectExpr(
            "doc_id",
            "start",
            "stop - start AS length",
            "doc_tokens",
            "sequence_id",
            f"(origin + start) % {length} AS offset",
            f"substring(ids, int(start * {_ID_BYTES} + 1), int((stop - start) * {_ID_BYTES}))"
            " AS ids",
        )
    )


def assemble_sequences(
    segments: DataFrame, pad_id: int, length: int = 2048
) -> DataFrame:
    """Assemble the segments from :func:`pack_documents` into sequences for a data loader.

    Returns one row per ``sequence_id`` with its ``ids``, the number of trailing ``padding`` tokens,
    and ``boundaries``: the (offset, length, doc_id, start) of its segments in order. A short
    sequence is padded to ``length`` unless its token count is a power of two.
    """
    segment = struct("offset", "length", "doc_id", "start", "ids")
    grouped = segments.groupBy("sequence_id").agg(
        sort_array(collect_list(segment)).alias("pieces"),
        F.sum("length").alias("tokens"),
    )
    padding = expr(f"int(if(bit_count(tokens) = 1, 0, {length:d} - tokens))")
    pad_bytes = unhex(
        repeat(lit(np.array([pad_id], TOKEN_ID_DTYPE).tobytes().hex()), padding)
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return grouped.select(
        "sequence_id",
        concat(ids, pad_bytes).alias("ids"),
        padding.alias("padding"),
        transform("pieces", lambda x: x.dropFields("ids")).alias("boundaries"),
    )
