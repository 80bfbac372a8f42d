"""Binary token id files using patched frame-of-reference (PFOR) blocks (Zukowski et al., 2006).

A dataset is a directory of token files plus a Parquet ``manifest`` that records their order. All
numbers are little-endian. Each file contains these sections, in order:

    blocks     256 ids each. The header holds the minimum (u32), bit width (u8) and exception count
               (u8). It is followed by the exceptions, each a position (u8) and the high bits that
               overflow the width (u32), and then one 32-byte bit plane per bit of width. A plane
               holds that bit of all 256 ids after subtracting the minimum.
    index      the start offset of each block and the end offset of the last block (u64)
    documents  per document: id (i64), id validity flag (u8) and token count (i64)
    footer     block count and document count (u64), and the magic bytes

Tasks access the directory through Arrow: a shared mount, ``hdfs://``, ``s3://`` or ``gs://``.
"""

import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runledger.llm.corpus import chunk_by_text_size
from runledger.llm.tokens import (
    WordEncoder,
    default_tokenizer_path,
    read_byte_level_tokenizer,
    split_words,
)
from runledger.sources.storage import to_arrow_uri, new_work_folder

EOS_TOKEN_ID = 2
IDS_PER_BLOCK = 256

# This percentile allows at most six exceptions per block, which cost less than one extra bit plane.
WIDTH_PERCENTILE = 97.5

_MAGIC = b"TOKPFOR1"
_FOOTER_FORMAT = "<QQ8s"
_HEADER_DTYPE = np.dtype([("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1")])
_EXCEPTION_DTYPE = np.dtype([("position", "u1"), ("high_bits", "<u4")])
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
_BIT_PLANE_BYTES = IDS_PER_BLOCK // 8

# Pack and unpack ids in batches that fit in the CPU cache.
_IDS_PER_BATCH = 512 * IDS_PER_BLOCK
_CHUNK_BYTES = 24 << 20


def _stored_byte_mask(headers: np.ndarray) -> np.ndarray:
    """Return a mask of stored bytes, one row per block, padded to the max exceptions and width."""
    exception_bytes = (
        headers["exceptions"].astype(np.int16)[:, None] * _EXCEPTION_DTYPE.itemsize
    )
    plane_bytes = headers["width"].astype(np.int16)[:, None] * _BIT_PLANE_BYTES
    return np.hstack(
        [
            np.ones((len(headers), _HEADER_DTYPE.itemsize), bool),
            np.arange(exception_bytes.max(), dtype=np.int16) < exception_bytes,
            np.arange(plane_bytes.max(), dtype=np.int16) < plane_bytes,
        ]
    )


def pack_blocks(
    ids: np.ndarray, percentile: float = WIDTH_PERCENTILE
) -> tuple[bytes, np.ndarray]:
    """Encode a non-empty id array as PFOR blocks and return the bytes and each block's size.

    The final block is padded by repeating the last id.
    """
    blocks = np.pad(ids.astype(np.uint32), (0, -len(ids) % IDS_PER_BLOCK), "edge")
    blocks = blocks.reshape(-1, IDS_PER_BLOCK)
    headers = np.zeros(len(blocks), _HEADER_DTYPE)
    headers["minimum"] = blocks.min(axis=1)
    blocks -= headers["minimum"][:, None]

    rank = max(int(np.ceil(percentile / 100 * IDS_PER_BLOCK)) - 1, 0)
    _, headers["width"] = np.frexp(np.partition(blocks, rank, axis=1)[:, rank])
    high_bits = blocks >> headers["width"].astype(np.uint32)[:, None]
    block_indices, positions = np.divmod(np.flatnonzero(high_bits != 0), IDS_PER_BLOCK)
    headers["exceptions"] = np.bincount(block_indices, minlength=len(blocks))

    exceptions = np.zeros((len(blocks), headers["exceptions"].max()), _EXCEPTION_DTYPE)
    exception_mask = np.arange(exceptions.shape[1]) < headers["exceptions"][:, None]
    exceptions["position"][exception_mask] = positions
    exceptions["high_bits"][exception_mask] = high_bits[block_indices, positions]
    planes = [
        np.packbits(blocks & np.uint32(1 << bit) != 0, axis=1, bitorder="little")
        for bit in range(headers["width"].max())
    ]
    padded = np.hstack(
        [headers[:, None].view(np.uint8), exceptions.view(np.uint8), *planes]
    )
    byte_mask = _stored_byte_mask(headers)
    return padded[byte_mask].tobytes(), np.count_nonzero(byte_mask, axis=1)


def unpack_blocks(data: bytes, offsets: np.ndarray) -> np.ndarray:
    """Decode the ids from ``data``, which consists of consecutive blocks starting at ``offsets``."""
    raw_bytes = np.frombuffer(data, np.uint8)
    headers = raw_bytes[offsets[:, None] + np.arange(_HEADER_DTYPE.itemsize)].view(
        _HEADER_DTYPE
    )[:, 0]
    byte_mask = _stored_byte_mask(headers)
    padded = np.zeros(byte_mask.shape, np.uint8)
    padded[byte_mask] = raw_bytes

    planes_offset = (
        _HEADER_DTYPE.itemsize
        + int(headers["exceptions"].max()) * _EXCEPTION_DTYPE.itemsize
    )
    blocks = np.zeros((len(headers), IDS_PER_BLOCK), np.uint32)
    for bit, offset in enumerate(
        range(planes_offset, padded.shape[1], _BIT_PLANE_BYTES)
    ):
        plane = np.unpackbits(
            padded[:, offset : offset + _BIT_PLANE_BYTES], axis=1, bitorder="little"
        )
        blocks |= plane.astype(np.uint32) << bit

    exceptions = padded[:, _HEADER_DTYPE.itemsize : planes_offset][
        byte_mask[:, _HEADER_DTYPE.itemsize : planes_offset]
    ]
    exceptions = exceptions.view(_EXCEPTION_DTYPE)
    block_indices = np.repeat(np.arange(len(headers)), headers["exceptions"])
    blocks[block_indices, exceptions["position"]] |= (
        exceptions["high_bits"] << headers["width"][block_indices]
    )
    return (blocks + headers["minimum"][:, None]).ravel()


class TokenFile:
    """Token file reader. The block index gives training jobs random access to any range of ids."""

    def __init__(self, file: pa.NativeFile):
        self.file = file
        footer_offset = file.size() - struct.calcsize(_FOOTER_FORMAT)
        footer = file.read_at(struct.calcsize(_FOOTER_FORMAT), max(footer_offset, 0))
        if footer_offset < 0 or not footer.endswith(_MAGIC):
            raise ValueError("This is not a complete token file.")
        n_blocks, n_documents, _ = struct.unpack(_FOOTER_FORMAT, footer)
        index_bytes = 8 * (n_blocks + 1)
        document_bytes = _DOCUMENT_DTYPE.itemsize * n_documents
        index_offset = footer_offset - document_bytes - index_bytes
        metadata = file.read_at(footer_offset - index_offset, index_offset)
        self.block_starts = np.frombuffer(metadata[:index_bytes], "<i8")
        self.documents = np.frombuffer(metadata[index_bytes:], _DOCUMENT_DTYPE)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the ids at positions ``[start, stop)``, reading only the blocks that hold them."""
        id_batches = [np.empty(0, np.uint32)]
        for batch_start in range(start - start % IDS_PER_BLOCK, stop, _IDS_PER_BATCH):
            last_block = (min(batch_start + _IDS_PER_BATCH, stop) - 1) // IDS_PER_BLOCK
            offsets = self.block_starts[batch_start // IDS_PER_BLOCK : last_block + 2]
            data = self.file.read_at(offsets[-1] - offsets[0], offsets[0])
            id_batches.append(unpack_blocks(data, offsets[:-1] - offsets[0]))
        return np.concatenate(id_batches)[start % IDS_PER_BLOCK :][: stop - start]


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_token_id: int = EOS_TOKEN_ID,
    percentile: float = WIDTH_PERCENTILE,
) -> None:
    """Tokenize each ``text``, append ``eos_token_id``, and write the ids in ``doc_id`` order.

    Documents are range-partitioned by id in a single shuffle, and each task streams its partition
    into one file. Each task attempt uses a unique file name and only successful attempts are added
    to the manifest, so a lost executor leaves at most an orphaned file. Fails if the dataset already
    exists.

    A null or empty text produces only the EOS token. Duplicate rows are all written. Rows sharing an
    id are ordered by text hash, and null ids sort last. Very long texts are not truncated, and only
    that text's words need to fit in memory. Other columns are ignored, and empty input produces a
    dataset with no token files.
    """
    sc = documents.sparkSession.sparkContext
    tokenizer_broadcast = sc.broadcast(read_byte_level_tokenizer(tokenizer_path))
    dataset_uri = to_arrow_uri(path)

    def encode_chunks(
        chunks: Iterable[pa.RecordBatch], doc_tables: list
    ) -> Iterator[np.ndarray]:
        """Yield token ids in batches, appending each chunk's document table to ``doc_tables``."""
        encoder = WordEncoder(tokenizer_broadcast.value)
        eos = pa.array([[eos_token_id]], pa.list_(pa.int32()))
        for chunk in chunks:
            words = split_words(chunk["text"])
            dict_encoded = words.values.dictionary_encode()
            ids_by_code = pa.concat_arrays(
                [encoder.encode(dict_encoded.dictionary), eos]
            )
            word_offsets = words.offsets.to_numpy()
            codes = np.insert(
                dict_encoded.indices.to_numpy(), word_offsets[1:], len(ids_by_code) - 1
            )

            doc_table = np.zeros(chunk.num_rows, _DOCUMENT_DTYPE)
            doc_table["doc_id"] = chunk["doc_id"].fill_null(0).to_numpy()
            doc_table["has_id"] = (
                chunk["doc_id"].is_valid().to_numpy(zero_copy_only=False)
            )
            code_offsets = word_offsets[:-1] + np.arange(chunk.num_rows)
            token_counts = ids_by_code.value_lengths().to_numpy()[codes]
            doc_table["n_tokens"] = np.add.reduceat(
                token_counts, code_offsets, dtype=np.int32
            )
            doc_tables.append(doc_table)
            for offset in range(0, len(codes), _IDS_PER_BATCH // 2):
                yield ids_by_code.take(
                    codes[offset : offset + _IDS_PER_BATCH // 2]
                ).values.to_numpy()

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = chunk_by_text_size(batches, _CHUNK_BYTES)
        if (first_chunk := next(chunks, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        file_name = f"tokens-{partition_id:06d}-{uuid.uuid4().hex}.bin"
        file_system, dataset_dir = fs.FileSystem.from_uri(dataset_uri)
        file_system.create_dir(dataset_dir)

        doc_tables = []
        block_sizes = [[0]]
        buffer = np.empty(0, np.int32)
        with file_system.open_output_stream(f"{dataset_dir}/{file_name}") as file:

            def write_blocks(ids: np.ndarray) -> None:
                if len(ids):
                    data, sizes = pack_blocks(ids, percentile)
                    file.write(data)
                    block_sizes.append(sizes)

            for id_batch in encode_chunks(chain([first_chunk], chunks), doc_tables):
                buffer = np.concatenate([buffer, id_batch])
                full_blocks, buffer = np.split(
                    buffer, [len(buffer) - len(buffer) % IDS_PER_BLOCK]
                )
                write_blocks(full_blocks)
            write_blocks(buffer)

            index = np.cumsum(np.concatenate(block_sizes)).astype("<i8")
            doc_table = np.concatenate(doc_tables)
            file.write(index.tobytes() + doc_table.tobytes())
            file.write(
                struct.pack(_FOOTER_FORMAT, len(index) - 1, len(doc_table), _MAGIC)
            )
        totals = {
            "n_documents": len(doc_table),
            "n_tokens": int(doc_table["n_tokens"].sum()),
        }
        yield pa.RecordBatch.from_pylist(
            [{"number": partition_id, "file_name": file_name, **totals}]
        )

    sort_keys = [F.asc_nulls_last("doc_id"), F.asc("text_hash")]
    (
        documents.select(F.col("doc_id").cast("long"), "text")
        .withColumn("text_hash", F.xxhash64("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            write_partition,
            "number long, file_name string, n_documents long, n_tokens long",
        )
        .write.parquet(f"{path}/manifest")
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's ``doc_id``, global token offset ``start`` and 32-bit ``packed_ids``."""
    dataset_uri = to_arrow_uri(path)
    manifest_df = spark.read.parquet(f"{path}/manifest")

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, dataset_dir = fs.FileSystem.from_uri(dataset_uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with file_system.open_input_file(
                f"{dataset_dir}/{entry['file_name']}"
            ) as file:
                token_file = TokenFile(file)
                offsets = np.append(0, np.cumsum(token_file.documents["n_tokens"]))
                batch_starts = np.flatnonzero(
                    np.diff(offsets[:-1] // (8 * _IDS_PER_BATCH), prepend=-1)
                )
                for start, stop in pairwise([*batch_starts, len(token_file.documents)]):
                    doc_table = token_file.documents[start:stop]
                    ids = token_file.read(offsets[start], offsets[stop]).astype(
                        "<u4", copy=False
                    )
                    ids_per_document = np.split(
                        ids, offsets[start + 1 : stop] - offsets[start]
                    )
                    columns = {
                        "doc_id": pa.array(
                            doc_table["doc_id"].copy(), mask=~doc_table["has_id"]
                        ),
                        "start": entry["start"] + offsets[start:stop],
                        "packed_ids": [
                            token_ids.tobytes() for token_ids in ids_per_document
                        ],
                    }
                    yield pa.record_batch(columns)

    # The manifest has one row per writer task, so it is small enough for an unpartitioned window.
    preceding_files = Window.orderBy("number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        manifest_df.withColumn(
            "start", F.zeroifnull(F.sum("n_tokens").over(preceding_files))
        )
        .repartition(max(manifest_df.count(), 1))
        .mapInArrow(read_files, "doc_id long, start long, packed_ids binary")
    )


def export_token_files(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write all documents as token files, then read back each one's offset, length and checksum."""
    path = output_path or new_work_folder(spark, "token-files")
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    write_token_files(documents, path, default_tokenizer_path())
    return read_token_files(spark, path).select(
        "doc_id",
        "start",
        (F.length("packed_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("packed_ids").alias("ids_crc32"),
    )
