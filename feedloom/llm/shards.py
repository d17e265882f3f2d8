"""Write token ids in training order as binary shards that a trainer can read sequentially and resume at any point.

Documents are sorted by id, terminated with an end-of-text token and concatenated into one token stream, which is split
into fixed-length sequences. A keyed permutation assigns each sequence a slot, its global position in training order.
Each shard stores a range of slots as raw little-endian ids at a fixed stride, so the file and byte offset of a slot
can be computed without an index.
"""

import hashlib
import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.llm.batches import lengths_to_offsets, to_list_array, slice_by_bytes
from feedloom.llm.bpe import ENCODING_SLICE_BYTES, Tokenizer
from feedloom.llm.documents import text_or_empty
from feedloom.llm.permutation import FeistelPermutation
from feedloom.operators.distribution import join_lookup
from feedloom.operators.ordered import OrderedRows
from feedloom.scratch import stage, temporary_staging
from feedloom.sources.filesystem import Folder, resolve_arrow_path

MANIFEST_FILE = "manifest.json"

_BLOCKS_SCHEMA = "doc_id array<bigint>, text_hash array<bigint>, n_tokens array<bigint>, offset array<bigint>, tokens binary"
_PIECES_SCHEMA = "slot bigint, start bigint, byte_count int, packed binary"
_SEQUENCES_SCHEMA = "slot bigint, sequence bigint, shard bigint, byte_offset bigint, n_tokens bigint, sha256 string"
_MAX_PARTITIONS = 100_000
# Each block is a multi-megabyte row, so keep row groups small and check their size after every row.
_BLOCK_FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class ShardSet:
    """A set of written shards. All fields except ``folder`` are stored in its manifest."""

    folder: str
    data: str
    key: str
    dtype: str
    end_id: int
    token_count: int
    sequence_length: int
    sequences_per_shard: int

    @classmethod
    def open(cls, folder: str) -> "ShardSet":
        """Load the manifest from ``folder``. Neither this method nor ``read_from`` needs a Spark session."""
        filesystem, path = resolve_arrow_path(folder)
        with filesystem.open_input_stream(f"{path}/{MANIFEST_FILE}") as file:
            return cls(folder, **json.loads(file.read()))

    @property
    def sequence_count(self) -> int:
        return -(-self.token_count // self.sequence_length)

    @property
    def shard_count(self) -> int:
        return -(-self.sequence_count // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def order(self) -> FeistelPermutation:
        """The permutation that maps a sequence's index in the token stream to its slot."""
        return FeistelPermutation(self.sequence_count, self.key)

    def shard_file(self, shard_id: int) -> tuple[FileSystem, str]:
        filesystem, path = resolve_arrow_path(self.folder)
        return filesystem, f"{path}/{self.data}/shard-{shard_id:08d}.bin"

    def read_from(
        self, start_slot: int = 0, stop_slot: int | None = None
    ) -> Iterator[np.ndarray]:
        """Yield sequences in training order from ``start_slot``, using one seek followed by sequential reads."""
        slots = range(self.sequence_count)[start_slot:stop_slot]
        for shard_id, shard_slots in groupby(
            slots, lambda slot: slot // self.sequences_per_shard
        ):
            filesystem, path = self.shard_file(shard_id)
            with filesystem.open_input_file(path) as file:
                file.seek(
                    max(start_slot - shard_id * self.sequences_per_shard, 0)
                    * self.stride
                )
                for _ in shard_slots:
                    yield np.frombuffer(
                        file.read(self.stride), self.dtype, self.sequence_length
                    )

    def sequences(self, spark: SparkSession) -> DataFrame:
        """Read the shards in parallel and return the ``token_ids`` of every ``slot``."""

        def read_sequences(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for slots in np.array_split(
                    batch["id"].to_numpy(), -(-batch.num_rows // 256)
                ):
                    ids = np.concatenate(
                        list(self.read_from(int(slots[0]), int(slots[-1]) + 1))
                    ).astype(np.int32)
                    token_ids = to_list_array(
                        ids, np.arange(len(slots) + 1) * self.sequence_length
                    )
                    yield pa.record_batch({"slot": slots, "token_ids": token_ids})

        slots = spark.range(
            0, self.sequence_count, numPartitions=_partition_count(self)
        )
        return slots.mapInArrow(read_sequences, "slot bigint, token_ids array<int>")

    def sequence_index(self, spark: SparkSession) -> DataFrame:
        """Return each slot's sequence index in the stream, shard, byte offset, unpadded token count and checksum."""
        return spark.read.schema(_SEQUENCES_SCHEMA).parquet(
            f"{self.folder}/{self.data}/sequences"
        )

    def document_index(self, spark: SparkSession) -> DataFrame:
        """Return each document's ``start`` offset in the stream and ``n_tokens``, including the end-of-text token."""
        return spark.read.parquet(f"{self.folder}/{self.data}/documents").select(
            "doc_id", "start", "n_tokens"
        )


def write_shards(
    documents: DataFrame,
    tokenizer: Tokenizer,
    folder: str,
    key: str,
    sequence_length: int = 4096,
    sequences_per_shard: int = 2048,
    end_token: str = "<|endoftext|>",
) -> ShardSet:
    """Tokenize ``documents`` (doc_id, text) and write them to ``folder`` in the shuffled order seeded by ``key``.

    The shard contents depend only on the documents and arguments, not on partitioning or task retries. The manifest
    is written last, and ``FileExistsError`` is raised if the folder already has one. A null or empty text is encoded
    as just the end token, which also pads the last sequence of the stream. Null ids sort first, rows with the same id
    are ordered by text hash, and duplicate rows are all written. Other columns are ignored, and empty input produces
    no shards.
    """
    spark = documents.sparkSession
    target = Folder(documents.sparkSession, folder)
    if target.exists(MANIFEST_FILE):
        raise FileExistsError(f"{folder} holds shards already")
    data_dir = f"data-{uuid.uuid4().hex[:12]}"
    end_id = tokenizer.special_ids[end_token]
    dtype = "<u2" if tokenizer.size <= 2**16 else "<u4"
    texts = documents.select(
        F.col("doc_id").cast("bigint"), text_or_empty()
    ).withColumn("hash", F.xxhash64("text"))

    with temporary_staging():
        blocks = texts.mapInArrow(
            partial(_encode_blocks, tokenizer, end_id, dtype), _BLOCKS_SCHEMA
        )
        blocks = stage(
            blocks.withColumn("block", F.monotonically_increasing_id()),
            "tokens",
            _BLOCK_FILE_OPTIONS,
        )
        _assign_stream_offsets(blocks).write.parquet(
            f"{target.location}/{data_dir}/documents"
        )
        doc_offsets = spark.read.parquet(f"{target.location}/{data_dir}/documents")
        token_count = doc_offsets.agg(F.sum("n_tokens")).first()[0] or 0
        shards = ShardSet(
            target.location,
            data_dir,
            key,
            dtype,
            end_id,
            token_count,
            sequence_length,
            sequences_per_shard,
        )

        blocks_with_runs = join_lookup(
            blocks.select("block", "tokens"),
            _find_contiguous_runs(doc_offsets),
            ["block"],
        )
        pieces = blocks_with_runs.mapInArrow(
            partial(_split_at_sequence_boundaries, shards), _PIECES_SCHEMA
        )
        slots_per_partition = (
            -(-shards.shard_count // _partition_count(shards)) * sequences_per_shard
        )
        partition_id = F.expr(f"int(slot div {max(slots_per_partition, 1)})")
        sorted_pieces = pieces.repartitionById(
            _partition_count(shards), partition_id
        ).sortWithinPartitions("slot", "start")
        sequence_index = sorted_pieces.mapInArrow(
            partial(_write_slot_range, shards), _SEQUENCES_SCHEMA
        )
        sequence_index.write.parquet(f"{target.location}/{data_dir}/sequences")
    target.create_text(
        MANIFEST_FILE,
        json.dumps({name: v for name, v in asdict(shards).items() if name != "folder"}),
    )
    return shards


def _partition_count(shards: ShardSet) -> int:
    return min(max(shards.shard_count, 1), _MAX_PARTITIONS)


def _encode_blocks(
    tokenizer: Tokenizer, end_id: int, dtype: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize each slice of documents into one block, a single row that holds their concatenated tokens."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], ENCODING_SLICE_BYTES):
            encoded = tokenizer.encode(batch["text"][row_slice])
            end_offsets = encoded.offsets.to_numpy()[1:]
            counts = np.diff(end_offsets, prepend=0).astype(np.int64) + 1
            tokens = np.insert(
                encoded.values.to_numpy().astype(dtype), end_offsets, end_id
            )
            doc_columns = (
                batch["doc_id"][row_slice],
                batch["hash"][row_slice],
                counts,
                lengths_to_offsets(counts)[:-1],
            )
            columns = [
                *(to_list_array(values, [0, len(counts)]) for values in doc_columns),
                pa.array([tokens.tobytes()]),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "text_hash", "n_tokens", "offset", "tokens"]
            )


def _assign_stream_offsets(blocks: DataFrame) -> DataFrame:
    """Compute each document's ``start`` offset in the token stream with a distributed running sum."""
    doc_sizes = blocks.select(
        "block", F.inline(F.arrays_zip("doc_id", "text_hash", "n_tokens", "offset"))
    )
    ordered = OrderedRows.of(doc_sizes, [], ["doc_id", "text_hash", "block", "offset"])
    cumulative = ordered.running_sum("end", F.col("n_tokens")).rows
    return cumulative.select(
        "doc_id",
        (F.col("end") - F.col("n_tokens")).alias("start"),
        "n_tokens",
        "block",
        "offset",
    )


def _find_contiguous_runs(doc_offsets: DataFrame) -> DataFrame:
    """Find where each block's contiguous runs of the token stream start. Input sorted by id has one run per block."""
    offset_delta = F.col("start") - F.col("offset")
    is_run_start = ~offset_delta.eqNullSafe(
        F.lag(offset_delta).over(Window.partitionBy("block").orderBy("offset"))
    )
    run_starts = doc_offsets.withColumn("begins", is_run_start).filter("begins")
    return run_starts.groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("offset", "start"))).alias("stretches")
    )


def _split_at_sequence_boundaries(
    shards: ShardSet, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split runs into pieces at sequence boundaries and compress them, as the shuffle codec does poorly on token ids."""
    seq_len = shards.sequence_length
    codec = pa.Codec("zstd")
    for batch in batches:
        for token_bytes, runs in zip(batch["tokens"], batch["stretches"].to_pylist()):
            tokens = np.frombuffer(token_bytes.as_buffer(), shards.dtype)
            starts, pieces = [], []
            for run, run_tokens in zip(
                runs, np.split(tokens, [r["offset"] for r in runs[1:]])
            ):
                split_points = range(
                    seq_len - run["start"] % seq_len, len(run_tokens), seq_len
                )
                starts += [run["start"] + offset for offset in (0, *split_points)]
                pieces += np.split(run_tokens, split_points)
            yield pa.record_batch(
                {
                    "slot": shards.order.forward(np.array(starts) // seq_len),
                    "start": starts,
                    "byte_count": pa.array(
                        [piece.nbytes for piece in pieces], pa.int32()
                    ),
                    "packed": [codec.compress(piece, asbytes=True) for piece in pieces],
                }
            )


def _write_slot_range(
    shards: ShardSet, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream sorted pieces into shard files. Each shard is written atomically, and task retries are idempotent."""
    codec = pa.Codec("zstd")
    padding = np.full(shards.sequence_length, shards.end_id, shards.dtype)
    pieces = (piece for batch in batches for piece in batch.to_pylist())
    for shard_id, shard_pieces in groupby(
        pieces, lambda piece: piece["slot"] // shards.sequences_per_shard
    ):
        filesystem, path = shards.shard_file(shard_id)
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        slots = []
        token_counts = []
        checksums = []
        with filesystem.open_output_stream(temp_path, buffer_size=1024 * 1024) as file:
            for slot, slot_pieces in groupby(shard_pieces, itemgetter("slot")):
                content = b"".join(
                    codec.decompress(piece["packed"], piece["byte_count"])
                    for piece in slot_pieces
                )
                slots.append(slot)
                token_counts.append(len(content) // padding.itemsize)
                content += padding[token_counts[-1] :].tobytes()
                checksums.append(hashlib.sha256(content).hexdigest())
                file.write(content)
        filesystem.move(temp_path, path)
        yield pa.record_batch(
            {
                "slot": slots,
                "sequence": shards.order.backward(np.array(slots)),
                "shard": [shard_id] * len(slots),
                "byte_offset": np.arange(len(slots)) * shards.stride,
                "n_tokens": token_counts,
                "sha256": checksums,
            }
        )
