"""On-disk storage for token ids, compressed with one canonical Huffman code built from corpus-wide id counts.

A token file folder contains three Parquet tables, so it can live on any storage that Spark can access.

- ``code``: the code ``length`` of every ``id`` that occurs.
- ``blocks``: groups of whole documents, sorted by ``doc_id`` within and across files. Each block stores its
  ``doc_ids``, their ``lengths``, the encoded ``bits``, and the bit offsets of evenly spaced ``checkpoints``.
  Blocks can be decoded independently, starting from any checkpoint.
- ``index``: each block's ``start`` offset in the token stream and its token ``count``. This table is written
  last, so its presence marks the folder as complete.
"""

import json
import os
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.chunks import TOKEN_IDS_TYPE, ChunkEncoder
from tallyhouse.llm.corpus import deduplicate_by_doc_id
from tallyhouse.llm.huffman import CanonicalHuffmanCode, compute_code_lengths
from tallyhouse.llm.ragged import (
    iter_bounded_slices,
    unflatten_bytes,
    unflatten_lists,
    flatten_bytes,
    flatten_lists,
    lengths_to_offsets,
    pack_token_ids,
)
from tallyhouse.llm.tasks import (
    cache_per_worker,
    aggregate_slot_counts,
    rebatch_by_text_size,
)
from tallyhouse.operators.ordered import running_total, with_running_measures
from tallyhouse.sources.scratch import new_scratch_path

CODE_SCHEMA = "id int, length int"
BLOCKS_SCHEMA = "block long, count long, doc_ids array<long>, lengths array<long>, checkpoints array<long>, bits binary"
INDEX_SCHEMA = "block long, start long, count long"


class TokenFiles:
    """Reader for a folder of token files. Each block is keyed by its first ``doc_id``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.index = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")
        self.blocks = spark.read.schema(BLOCKS_SCHEMA).parquet(f"{folder}/blocks")
        code_table = spark.read.schema(CODE_SCHEMA).parquet(f"{folder}/code").toArrow()
        code_lengths = np.bincount(
            code_table["id"].to_numpy(), code_table["length"].to_numpy()
        ).astype(np.uint8)
        self._code = cache_per_worker(spark, CanonicalHuffmanCode, code_lengths)

    def documents(
        self, reduce: Callable[[Column], Column] = lambda ids: ids.alias("ids")
    ) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` (its offset in the token stream), ``n_tokens`` and ``ids``.

        The ids are packed as little-endian unsigned 32-bit integers. ``reduce`` replaces them with an aliased
        summary column before the join with the index.
        """
        get_code = self._code

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in _iter_rows(batches):
                offsets = lengths_to_offsets(block["lengths"].values.to_numpy())
                yield pa.record_batch(
                    {
                        "block": pa.repeat(block["block"], len(offsets) - 1),
                        "doc_id": block["doc_ids"].values,
                        "offset": offsets[:-1],
                        "ids": pack_token_ids(
                            unflatten_lists(
                                _decode_block(get_code(), block, 0, offsets[-1]),
                                offsets,
                            )
                        ),
                    }
                )

        decoded = self.blocks.mapInArrow(
            decode, "block long, doc_id long, offset long, ids binary"
        )
        content = F.struct(
            F.expr("length(ids) div 4 AS n_tokens"), reduce(F.col("ids"))
        )
        joined = decoded.select(
            "block", "doc_id", "offset", content.alias("content")
        ).join(self.index, "block")
        return joined.selectExpr("doc_id", "start + offset AS start", "content.*")

    def stream(self, start: int, stop: int) -> DataFrame:
        """Return the range ``[start, stop)`` of the token stream, as one row of ``start`` and ``ids`` per block.

        Only the blocks in that range are read, and each is decoded from the nearest checkpoint.
        """
        get_code = self._code

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in _iter_rows(batches):
                block_start = block["start"].as_py()
                ids = _decode_block(
                    get_code(),
                    block,
                    max(start - block_start, 0),
                    min(stop - block_start, block["count"].as_py()),
                )
                yield pa.record_batch(
                    {
                        "start": [max(start, block_start)],
                        "ids": pack_token_ids(pa.array([ids], TOKEN_IDS_TYPE)),
                    }
                )

        overlapping = self.index.filter(
            f"greatest(start, {start}) < least(start + count, {stop})"
        ).drop("count")
        first_block, last_block = overlapping.agg(
            F.min("block"), F.max("block")
        ).first()
        blocks = self.blocks.filter(
            F.col("block").between(first_block, last_block)
        ).join(overlapping, "block")
        return blocks.mapInArrow(decode, "start long, ids binary")


def write_token_files(
    documents: DataFrame,
    tokenizer_file: str,
    folder: str,
    end_id: int,
    max_code_bits: int = 20,
    block_ids: int = 1 << 18,
) -> TokenFiles:
    """Tokenize each text in full, append ``end_id``, and write the ids to a new ``folder``.

    ``tokenizer_file`` is a JSON file from the tokenizers library. No special tokens are added, and special token
    strings in the input are encoded as plain text. A block holds at most ``block_ids`` ids, or one longer document.

    Null and empty texts produce only ``end_id``. Rows with a null id are dropped, and rows that share an id are
    deduplicated. Other columns are ignored. Empty input produces files with no documents.
    """
    spark = documents.sparkSession
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    vocab_size = max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
    id_dtype = np.dtype("<u2" if vocab_size <= 1 << 16 else "<u4")
    tokenized = _stage_token_ids(
        deduplicate_by_doc_id(documents), definition, end_id, id_dtype
    )

    counts = aggregate_slot_counts(
        tokenized,
        F.col("ids"),
        vocab_size,
        lambda ids: [(flatten_bytes(ids)[0].view(id_dtype), 1)],
    )
    code_lengths = compute_code_lengths(counts, max_code_bits)
    used_ids = np.flatnonzero(code_lengths).astype(np.int32)
    code_table = pa.table(
        {"id": used_ids, "length": code_lengths[used_ids].astype(np.int32)}
    )
    spark.createDataFrame(code_table, CODE_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/code"
    )
    get_code = cache_per_worker(spark, CanonicalHuffmanCode, code_lengths)

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_slice in iter_bounded_slices(
                np.diff(flatten_bytes(batch["ids"])[1]), block_ids * id_dtype.itemsize
            ):
                yield _encode_block(get_code(), batch[block_slice], id_dtype)

    tokenized.orderBy("doc_id").mapInArrow(encode_blocks, BLOCKS_SCHEMA).write.parquet(
        f"{folder}/blocks"
    )
    block_sizes = (
        spark.read.schema(BLOCKS_SCHEMA)
        .parquet(f"{folder}/blocks")
        .select("block", "count")
    )
    cumulative_sizes = with_running_measures(
        block_sizes, [], ["block"], reached=running_total(F.col("count"))
    )
    cumulative_sizes.selectExpr(
        "block", "reached - count AS start", "count"
    ).write.parquet(f"{folder}/index")
    return TokenFiles(spark, folder)


def text_tokeniser(definition: str) -> Callable[[pa.Array], pa.Array]:
    """Build a function that maps texts to token ids. Plain byte-level tokenizers encode each distinct word once."""
    # Spark already runs one task per core, and each extra thread would keep its own heap.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_padding()
    tokenizer.no_truncation()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    if not _is_plain_byte_level(json.loads(definition)):
        return lambda texts: pa.array(encode(texts.to_pylist()), TOKEN_IDS_TYPE)
    # A byte-level vocabulary represents each byte as one character.
    token_byte_lengths = [
        len(tokenizer.id_to_token(token_id) or "")
        for token_id in range(max(tokenizer.get_vocab().values()) + 1)
    ]
    return ChunkEncoder(
        lambda texts: chain.from_iterable(encode(texts)), token_byte_lengths
    ).encode


def _is_plain_byte_level(config: dict) -> bool:
    """Check that the tokenizer splits only on the standard byte-level regex and its tokens reproduce the text exactly."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and all(token["special"] for token in config.get("added_tokens", []))
    )


def _stage_token_ids(
    texts: DataFrame, definition: str, end_id: int, id_dtype: np.dtype
) -> DataFrame:
    """Stage each document's token ids as raw binary, since both the counting and encoding passes read them."""
    spark = texts.sparkSession
    get_tokenizer = cache_per_worker(spark, text_tokeniser, definition)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            ids, offsets = flatten_lists(get_tokenizer()(batch["text"]))
            terminated_ids = np.insert(ids.astype(id_dtype), offsets[1:], end_id)
            byte_offsets = (offsets + np.arange(len(offsets))) * id_dtype.itemsize
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": unflatten_bytes(terminated_ids, byte_offsets).cast(
                        pa.binary()
                    ),
                }
            )

    tokenized = texts.mapInArrow(tokenize, "doc_id long, ids binary")
    path = new_scratch_path(spark, "ids")
    tokenized.write.parquet(path, compression="zstd")
    return spark.read.schema(tokenized.schema).parquet(path)


def _encode_block(
    code: CanonicalHuffmanCode, batch: pa.RecordBatch, id_dtype: np.dtype
) -> pa.RecordBatch:
    data, offsets = flatten_bytes(batch["ids"])
    bits, checkpoints = code.encode(data.view(id_dtype))
    return pa.record_batch(
        {
            "block": batch["doc_id"][:1],
            "count": [len(data) // id_dtype.itemsize],
            "doc_ids": [batch["doc_id"].to_numpy()],
            "lengths": [np.diff(offsets) // id_dtype.itemsize],
            "checkpoints": [checkpoints],
            "bits": [bits],
        }
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    for batch in batches:
        yield from batch.to_struct_array()


def _decode_block(
    code: CanonicalHuffmanCode, block: pa.StructScalar, start: int, stop: int
) -> np.ndarray:
    return code.decode(
        block["bits"].as_py(), block["checkpoints"].values.to_numpy(), start, stop
    )
