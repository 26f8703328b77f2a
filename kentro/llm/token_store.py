"""On-disk token id storage, with documents compressed individually using a shared zstandard dictionary.

A store is a directory containing:

``dictionary.zstd``
    The compression dictionary, trained on the serialized token ids of a document sample.
``frames/part-*.bin``
    A header of 8 magic bytes and the dictionary's SHA-256, followed by one zstandard frame per
    document, in ascending id order. A frame holds little-endian unsigned token ids of 2 or 4 bytes.
``index``
    A Parquet table with each document's ``file``, ``offset``, ``n_bytes``, ``n_tokens`` and
    ``start``, the total token count of all preceding documents.
``manifest.json``
    The token id width, the end-of-document token id, and hashes of the dictionary and the
    tokenizer. It is written last, so a store without it is incomplete.

The dictionary lets short documents compress well, and any document can be read with one seek. Each
task attempt writes its own file, and files not referenced by the index are ignored.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Callable, Iterator
from itertools import chain, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kentro.llm.batches import (
    to_binary_array,
    to_list_array,
    lengths_to_bounds,
    iter_chunks,
    valid_utf8_text,
)
from kentro.llm.byte_pairs import TokenEncoder
from kentro.llm.sampling import SampleSize, training_sample
from kentro.llm.tables import lookup_join, store
from kentro.plans.sizing import SizeLimits, estimate_table_bytes
from kentro.sources.folders import FileSystemClient

MAGIC = b"KENTOKS1"

_INDEX_SCHEMA = "doc_id bigint, file string, offset bigint, n_bytes bigint, n_tokens bigint, start bigint"
_READ_BYTES = 4 << 20
_BATCH_TOKENS = 1 << 20


def write_token_store(
    docs_df: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    dictionary_bytes: int = 112_640,
    sample_size: SampleSize = SampleSize(rows=4_000, bytes=6 << 20),
    compression_level: int = 3,
) -> None:
    """Tokenize each text, append ``end_id``, and write a new token store at ``path``.

    ``path`` must be accessible to both Spark and PyArrow from every executor. The texts are shuffled
    once, to range-partition them by id. ``sample_size`` applies only to dictionary training.

    Every row is stored, including duplicates. A null or empty text is encoded as just ``end_id``.
    Null ids sort last, and ties on id are broken by a hash of the text. Other columns are dropped.
    Empty input produces an empty store.
    """
    uri = FileSystemClient(docs_df.sparkSession).uri(path)
    fs, store_dir = _file_system(uri)
    if fs.get_file_info(store_dir).type != FileType.NotFound:
        raise FileExistsError(path)
    tokenizer_definition = Path(tokenizer_file).read_text("utf-8")
    encoder = TokenEncoder(tokenizer_definition, end_id)
    sample = (
        training_sample(docs_df, sample_size)
        .select("draw", "text")
        .toArrow()
        .sort_by("draw")
    )
    dictionary = _train_dictionary(
        encoder.encode(sample["text"].combine_chunks()),
        dictionary_bytes,
        compression_level,
    )
    fs.create_dir(f"{store_dir}/frames")
    _write_bytes(f"{uri}/dictionary.zstd", dictionary)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            encode = TokenEncoder(tokenizer_definition, end_id).encode
            yield from _write_frames(
                chain([first_batch], batches),
                uri,
                encode,
                dictionary,
                compression_level,
            )

    texts_df = docs_df.select(
        F.col("doc_id").cast("bigint"), valid_utf8_text().alias("text")
    )
    n_files = SizeLimits.of(docs_df.sparkSession).tasks(estimate_table_bytes(texts_df))
    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text")
    sorted_df = texts_df.repartitionByRange(n_files, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    _with_global_starts(
        sorted_df.mapInArrow(write_partition, _INDEX_SCHEMA)
    ).write.parquet(f"{path}/index")
    manifest = {
        "id_bytes": encoder.dtype.itemsize,
        "end_id": end_id,
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "tokenizer_sha256": hashlib.sha256(tokenizer_definition.encode()).hexdigest(),
    }
    _write_bytes(f"{uri}/manifest.json", json.dumps(manifest, indent=2).encode())


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read a store's index. Filter it to select the documents for :func:`read_tokens`."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")


def read_tokens(index_df: DataFrame, path: str, packed: bool = False) -> DataFrame:
    """Read the documents listed in ``index_df``, returning ``doc_id``, ``start`` and ``ids``.

    ``ids`` is an array, or a binary of little-endian unsigned 32-bit integers if ``packed`` is set.
    Reading fails if a file was written with a different dictionary or a frame is corrupt.
    """
    uri = FileSystemClient(index_df.sparkSession).uri(path)
    manifest = json.loads(_read_bytes(f"{uri}/manifest.json"))
    dictionary = _read_bytes(f"{uri}/dictionary.zstd")
    if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise ValueError(f"{path} holds another dictionary than it was written with")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )
        for entries in chain.from_iterable(map(_coalesce_reads, batches)):
            decompressed = [
                decompressor.decompress(frame)
                for frame in _read_frames(entries, uri, dictionary)
            ]
            ids = np.frombuffer(
                b"".join(decompressed), f"<u{manifest['id_bytes']}"
            ).astype("<u4")
            bounds = (
                lengths_to_bounds([len(document) for document in decompressed])
                // manifest["id_bytes"]
            )
            column = (
                to_binary_array(ids, 4 * bounds)
                if packed
                else to_list_array(ids.view("<i4"), bounds)
            )
            yield entries.select(["doc_id", "start"]).append_column("ids", column)

    regions_df = index_df.withColumn("region", F.floor(F.col("offset") / _READ_BYTES))
    n_partitions = SizeLimits.of(index_df.sparkSession).shuffle_partitions
    sorted_df = regions_df.repartition(
        n_partitions, "file", "region"
    ).sortWithinPartitions("file", "offset")
    ids_type = "binary" if packed else "array<int>"
    return sorted_df.mapInArrow(
        read_partition, f"doc_id bigint, start bigint, ids {ids_type}"
    )


def _file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _read_bytes(uri: str) -> bytes:
    fs, path = _file_system(uri)
    with fs.open_input_stream(path, compression=None) as stream:
        return stream.read()


def _write_bytes(uri: str, content: bytes) -> None:
    fs, path = _file_system(uri)
    with fs.open_output_stream(path, compression=None) as stream:
        stream.write(content)


def _build_header(dictionary: bytes) -> bytes:
    return MAGIC + hashlib.sha256(dictionary).digest()


def _train_dictionary(
    documents: list[np.ndarray], size: int, compression_level: int
) -> bytes:
    samples = [ids.tobytes() for ids in documents]
    try:
        return zstandard.train_dictionary(
            size, samples, k=256, d=8, level=compression_level
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data. Any bytes work as a dictionary, and the samples are most likely to match.
        return (MAGIC + b"".join(samples))[:size]


def _write_frames(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    encode: Callable[[pa.Array], list[np.ndarray]],
    dictionary: bytes,
    compression_level: int,
) -> Iterator[pa.RecordBatch]:
    """Write one frame file and yield its index entries, with ``start`` relative to that file."""
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    compressor = zstandard.ZstdCompressor(
        compression_level, compression_dict, write_checksum=True, write_dict_id=False
    )
    file_name = f"part-{TaskContext.get().partitionId():08}-{uuid.uuid4().hex[:8]}.bin"
    fs, store_dir = _file_system(uri)
    with fs.open_output_stream(
        f"{store_dir}/frames/{file_name}", compression=None
    ) as stream:
        byte_offset, token_offset = stream.write(_build_header(dictionary)), 0
        for batch in batches:
            for chunk in iter_chunks(batch["text"], most_bytes=4 << 20):
                documents = encode(batch["text"][chunk])
                frames = [compressor.compress(ids) for ids in documents]
                stream.write(b"".join(frames))
                byte_offsets = byte_offset + lengths_to_bounds(
                    [len(frame) for frame in frames]
                )
                token_offsets = token_offset + lengths_to_bounds(
                    [len(ids) for ids in documents]
                )
                byte_offset, token_offset = byte_offsets[-1], token_offsets[-1]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        "file": pa.repeat(file_name, len(frames)),
                        "offset": byte_offsets[:-1],
                        "n_bytes": np.diff(byte_offsets),
                        "n_tokens": np.diff(token_offsets),
                        "start": token_offsets[:-1],
                    }
                )


def _with_global_starts(places: DataFrame) -> DataFrame:
    index_table = store(places)
    # This table has one row per file.
    totals_df = index_table.rows.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    preceding_tokens = F.sum("total").over(Window.orderBy("file")) - F.col("total")
    file_offsets = store(totals_df.select("file", preceding_tokens.alias("before")))
    joined_df = lookup_join(
        index_table.rows, file_offsets, ["file"], index_table.n_rows
    )
    return joined_df.withColumn("start", F.col("start") + F.col("before")).select(
        places.columns
    )


def _coalesce_reads(places: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Group sorted index entries into batches that need one read and decompress to a bounded size."""
    token_buckets = (places["start"].to_numpy() // _BATCH_TOKENS).tolist()
    start = 0
    for _, group in groupby(
        zip(places["file"].to_pylist(), places["region"].to_pylist(), token_buckets)
    ):
        count = sum(1 for _ in group)
        yield places.slice(start, count)
        start += count


def _read_frames(places: pa.RecordBatch, uri: str, dictionary: bytes) -> list[bytes]:
    starts = places["offset"].to_numpy()
    ends = starts + places["n_bytes"].to_numpy()
    fs, path = _file_system(f"{uri}/frames/{places['file'][0].as_py()}")
    with fs.open_input_file(path) as file:
        if file.read(len(header := _build_header(dictionary))) != header:
            raise ValueError(f"{path} was not written with the dictionary of its store")
        data = file.read_at(ends[-1] - starts[0], starts[0])
    return [data[start:end] for start, end in zip(starts - starts[0], ends - starts[0])]
