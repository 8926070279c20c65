"""Store token ids in seekable zstandard files with random access to individual documents.

A folder contains `tokens-<number>-<attempt>.zst` files and a Parquet table `manifest` listing them
in order. Each document is one independent frame of little-endian ids, 16 bits wide if the
vocabulary allows and 32 otherwise. A file's trailing metadata records that width and its doc ids.

Tasks write and read the files directly, so the folder must be on storage shared by all executors.
Each task attempt writes to a unique file name, and the manifest lists only the attempts that Spark
committed. A lost executor therefore cannot leave a partially written file in use.
"""

import os
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coursemill.llm.batches import (
    Batches,
    Kernel,
    to_list_array,
    kernel_udf,
    lengths_to_offsets,
    text_or_empty,
)
from coursemill.llm.ordering import choose_file_count, split_by_quantiles
from coursemill.llm.seekable import FrameReader, FrameWriter, checksum
from coursemill.llm.word_cache import WordCache
from coursemill.sources.folders import as_uri, make_folder, open_folder

WORDS_PER_CALL = 500
BYTES_PER_BATCH = 4 << 20

# Matching words tokenize the same when joined by the separator, whose token id then delimits them.
_PLAIN_WORD_PATTERN = r"^[ \n][^,\pZ\pC]+$"
_SEPARATOR = " ,"

_FILES_SCHEMA = (
    "number int, name string, first_id bigint, n_documents bigint, n_tokens bigint"
)
_FRAME_SCHEMA = "struct<data: binary, content_size: bigint, checksum: bigint>"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, token_bytes binary"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    *,
    by_word: bool = False,
    documents_per_file: int = 100_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and write the results in id order to a new folder.

    Returns the manifest. `by_word` tokenizes each distinct word once, which is several times
    faster. Use it with tokenizers that split on whitespace and punctuation and add no prefix.

    Null or empty text is stored as just `end_id`. All rows are written: null ids sort first, and
    rows with duplicate ids are ordered by their frame bytes. Other columns are ignored.
    Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    spec = Path(tokenizer_file).read_text(encoding="utf-8")
    width = (
        2
        if max(end_id, *Tokenizer.from_str(spec).get_vocab().values()) < 1 << 16
        else 4
    )
    doc_id = F.col(id_column).cast("bigint")
    n_rows = docs.count()
    n_files = choose_file_count(spark, n_rows, n_rows / documents_per_file)
    file_ranges = split_by_quantiles(docs, [doc_id], n_rows, n_files)

    # Compress documents map-side so that the single shuffle moves only compressed frames.
    compress = kernel_udf(
        spark, _FRAME_SCHEMA, _build_compressor, spec, end_id, width, by_word
    )
    frames = docs.select(
        file_ranges.index_of(doc_id).alias("number"),
        doc_id.alias("doc_id"),
        compress(text_or_empty(text_column)).alias("frame"),
    ).select("number", "doc_id", "frame.*")
    make_folder(spark, folder)
    manifest = (
        frames.repartitionById(len(file_ranges), "number")
        .sortWithinPartitions("doc_id", "data")
        .mapInArrow(partial(_write_file, as_uri(spark, folder), width), _FILES_SCHEMA)
    )
    token_offset = F.sum("n_tokens").over(Window.orderBy("number")) - F.col("n_tokens")
    manifest.withColumn("start", token_offset).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file, where `start` is the total token count of all preceding files."""
    return spark.read.schema(f"{_FILES_SCHEMA}, start bigint").parquet(
        f"{folder}/manifest"
    )


def read_documents(
    spark: SparkSession, folder: str, doc_ids: DataFrame | None = None
) -> DataFrame:
    """Read all documents, or only those whose ids are in the first column of `doc_ids`.

    Returns `doc_id`, `start` (the global token offset), `n_tokens` and `token_bytes`
    (the token ids as little-endian unsigned 32-bit integers). Only the requested frames are read,
    and a corrupt frame fails the job. Null and unknown ids in `doc_ids` are ignored.
    """
    files = read_manifest(spark, folder)
    n_files = files.count()
    if doc_ids is not None:
        file_ranges = split_by_quantiles(files, [F.col("first_id")], n_files, n_files)
        ids = doc_ids.select(doc_ids[0].cast("bigint").alias("doc_id"))
        ids_by_file = ids.groupBy(file_ranges.index_of(F.col("doc_id")).alias("number"))
        files = files.join(
            ids_by_file.agg(F.collect_set("doc_id").alias("wanted")), "number"
        )
    partitioned_df = files.repartitionById(max(n_files, 1), "number")
    return partitioned_df.mapInArrow(
        partial(_read_files, as_uri(spark, folder)), _DOCUMENTS_SCHEMA
    )


class _Encoder:
    """Wraps a tokenizer to encode Arrow arrays."""

    def __init__(self, spec: str):
        # Spark runs one task per core already.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(spec)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator_ids = self._ids(_SEPARATOR)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def texts(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(map(self._ids, texts.to_pylist()), pa.list_(pa.int32()))

    def words(self, words: pa.Array) -> pa.ListArray:
        """Encode like `texts`, but batch plain words into fewer tokenizer calls."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain_words = words.filter(is_plain)
        starts = range(0, len(plain_words), WORDS_PER_CALL)
        chunks = [
            self._together(plain_words[start : start + WORDS_PER_CALL])
            for start in starts
        ]
        ids = pa.concat_arrays([self.texts(words.filter(~is_plain)), *chunks])
        return ids.take(np.argsort(np.argsort(is_plain, kind="stable")))

    def _together(self, words: pa.Array) -> pa.ListArray:
        joined = _SEPARATOR.join(words.to_numpy(zero_copy_only=False)) + _SEPARATOR
        ids = np.fromiter(self._ids(joined), np.int32)
        ends = np.flatnonzero(np.isin(ids, self._separator_ids))
        if len(ends) != len(words):
            return self.texts(words)
        return to_list_array(
            np.append(0, ends - np.arange(len(ends))), np.delete(ids, ends)
        )


def _build_compressor(spec: str, end_id: int, width: int, by_word: bool) -> Kernel:
    encoder = _Encoder(spec)
    zstd = zstandard.ZstdCompressor(level=1)
    encode = WordCache(encoder.words) if by_word else encoder.texts

    def compress(texts: pa.Array) -> pa.Array:
        id_lists = encode(texts)
        packed = id_lists.values.to_numpy().astype(f"<u{width}").tobytes()
        offsets = (id_lists.offsets.to_numpy().astype(np.int64) * width).tolist()
        end_token = end_id.to_bytes(width, "little")
        payloads = [
            packed[start:end] + end_token for start, end in zip(offsets, offsets[1:])
        ]
        fields = [pa.array(map(fn, payloads)) for fn in (zstd.compress, len, checksum)]
        return pa.StructArray.from_arrays(fields, ["data", "content_size", "checksum"])

    return compress


def _write_file(uri: str, width: int, batches: Batches) -> Batches:
    if (first_batch := next(batches, None)) is None:
        return
    fs, base_path = open_folder(uri)
    name = f"tokens-{first_batch['number'][0].as_py():06}-{uuid.uuid4().hex[:8]}.zst"
    metadata = bytearray([width])
    n_documents = 0
    n_bytes = 0
    with fs.open_output_stream(
        base_path + name, compression=None, buffer_size=1 << 20
    ) as stream:
        writer = FrameWriter(stream)
        for batch in chain([first_batch], batches):
            sizes = batch["content_size"].to_pylist()
            for frame in zip(
                batch["data"].to_pylist(), sizes, batch["checksum"].to_pylist()
            ):
                writer.add(*frame)
            metadata += batch["doc_id"].drop_null().to_numpy().astype("<i8").tobytes()
            n_documents, n_bytes = n_documents + len(batch), n_bytes + sum(sizes)
        writer.finish(bytes(metadata))
    yield pa.record_batch(
        {
            "number": first_batch["number"][:1],
            "name": [name],
            "first_id": first_batch["doc_id"][:1],
            "n_documents": [n_documents],
            "n_tokens": [n_bytes // width],
        }
    )


def _read_files(uri: str, batches: Batches) -> Batches:
    fs, base_path = open_folder(uri)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(base_path + entry["name"]) as file:
            yield from _read_frames(
                FrameReader(file), entry["start"], entry.get("wanted")
            )


def _read_frames(
    reader: FrameReader, start: int, doc_ids: list | None
) -> Iterator[pa.RecordBatch]:
    width = reader.note[0]
    non_null_ids = np.frombuffer(reader.note[1:], "<i8")
    n_tokens = reader.content_sizes // width
    n_null_ids = len(n_tokens) - len(non_null_ids)
    doc_metadata = pa.record_batch(
        {
            "doc_id": pa.concat_arrays(
                [pa.nulls(n_null_ids, pa.int64()), pa.array(non_null_ids)]
            ),
            "start": start + lengths_to_offsets(n_tokens)[:-1],
            "n_tokens": n_tokens,
        }
    )
    if doc_ids is None:
        frame_indices = np.arange(len(doc_metadata))
    else:
        frame_indices = n_null_ids + np.flatnonzero(np.isin(non_null_ids, doc_ids))
    batch_ids = np.cumsum(4 * n_tokens[frame_indices]) // BYTES_PER_BATCH
    for chunk in np.split(frame_indices, np.flatnonzero(np.diff(batch_ids)) + 1):
        id_arrays = (
            np.frombuffer(reader.content(index), f"<u{width}")
            for index in chunk.tolist()
        )
        token_bytes = pa.array(
            (ids.astype("<u4").tobytes() for ids in id_arrays), pa.binary()
        )
        yield doc_metadata.take(chunk).append_column("token_bytes", token_bytes)
