"""Write a corpus as binary token shards, pre-shuffled into training order.

Documents are tokenized and packed into fixed-length sequences. A keyed Feistel permutation assigns
each sequence a global slot, and each range of slots is written as a headerless file of fixed-size
records. A trainer reads the files sequentially and can resume at any slot by computing its offset::

    version=000001-5f3a9c1e/shard-000000.bin    sequences_per_shard x sequence_length token ids
    version=000001-5f3a9c1e/index/              one Parquet row per slot: location, documents and checksum
    version=000001-5f3a9c1e/_PUBLISHED          layout metadata as JSON, written last

Training can be split into phases, e.g. for curriculum learning. Each phase gets its own slot range
and is permuted only within that range, so shuffling preserves the phase order.

The output depends only on the rows, the vocabulary and the settings, never on partitioning or retries.
"""

from __future__ import annotations

import math
import uuid
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)

from pricemend.llm.batches import (
    Batches,
    lengths_to_offsets,
    group_batches_by_key,
    from_binary,
    concat_ranges,
    rebatch_by_text_size,
    to_binary,
    to_lists,
)
from pricemend.llm.byte_pairs import BytePairEncoder, end_token, token_dtype
from pricemend.llm.frames import (
    select_ids_and_texts,
    shuffle_cleanup,
    get_shuffle_partitions,
    stage,
    exclusive_running_sum,
)
from pricemend.llm.permutation import permute_within_ranges
from pricemend.sources import files
from pricemend.sources.published import current_version, new_version
from pricemend.sources.workspace import scratch_scope

MAX_PHASES = 1024

_CHUNK_BYTES = 6 << 20
_PACKS_PER_GROUP = 4096
_SEQUENCE_SCHEMA = "pack int, number long, n_tokens int, doc_ids array<long>, doc_starts array<long>, tokens binary"
_INDEX_SCHEMA = "slot long, shard long, sequence long, n_tokens int, doc_ids array<long>, doc_starts array<long>, crc32 long"


@dataclass(frozen=True)
class ShardSettings:
    """Shard writer settings. ``key`` seeds the shuffle; ``waves`` affects only the execution plan.

    Each pack holds about ``docs_per_pack`` documents, and only its last sequence is padded.
    Shards are written in ``waves`` passes to limit how much token data is shuffled at once.
    """

    sequence_length: int = 2048
    sequences_per_shard: int = 8192
    key: str = "0"
    docs_per_pack: int = 4096
    waves: int = 4


@dataclass(frozen=True)
class TokenShards:
    """Metadata and reader for a set of written shards. Reading does not require a Spark session.

    Phase ``p`` covers the slots from ``phase_bounds[p]`` to ``phase_bounds[p + 1]`` (exclusive).
    """

    folder: str
    phase_bounds: Sequence[int]
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    end_token: int
    key: str

    @property
    def n_sequences(self) -> int:
        """Total number of sequences, one per slot."""
        return self.phase_bounds[-1]

    @property
    def stride(self) -> int:
        """Size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def n_shards(self) -> int:
        """Number of shard files. Only the last one can be partially filled."""
        return -(-self.n_sequences // self.sequences_per_shard)

    def locate(self, shard: int) -> tuple[fs.FileSystem, str]:
        """Return the filesystem and path of a shard."""
        filesystem, folder = fs.FileSystem.from_uri(
            self.folder.replace("s3a://", "s3://", 1)
        )
        return filesystem, f"{folder}/shard-{shard:06d}.bin"

    def read(self, first_slot: int = 0) -> Iterator[np.ndarray]:
        """Yield sequences in training order, starting at ``first_slot``."""
        first_shard, n_skipped = divmod(
            min(first_slot, self.n_sequences), self.sequences_per_shard
        )
        for shard in range(first_shard, self.n_shards):
            filesystem, path = self.locate(shard)
            with filesystem.open_input_file(path) as stream:
                stream.seek(n_skipped * self.stride if shard == first_shard else 0)
                while record := stream.read(self.stride):
                    yield np.frombuffer(record, self.dtype)


def write_shards(
    docs: DataFrame,
    root: str,
    ranks: dict[bytes, int],
    settings: ShardSettings = ShardSettings(),
    phase: Column | None = None,
) -> TokenShards:
    """Tokenize ``docs`` with the BPE ``ranks`` and publish the shards as a new version under ``root``.

    Every row is written, followed by the end token, which is also the padding token. A null or empty
    text produces only the end token, and a long text spans multiple sequences. Duplicate rows are all
    written, at unrelated positions, and null ids stay null in the index. Other columns are ignored.
    Empty input produces no shards and an empty index.

    ``phase`` must be in ``[0, MAX_PHASES)``, with null treated as 0. All rows of a phase are read
    before any row of a later phase. If omitted, the whole corpus is shuffled as a single phase.
    """
    spark = docs.sparkSession
    phase = lit(0) if phase is None else coalesce(phase.cast("int"), lit(0))
    with scratch_scope(spark), new_version(spark, root) as draft:
        sequences = stage(
            _pack_sequences(
                select_ids_and_texts(docs, phase.alias("phase")), ranks, settings
            )
        )
        shards = TokenShards(
            files.to_qualified_url(spark, draft.folder),
            lengths_to_offsets(_count_rows_per_phase(sequences)).tolist(),
            settings.sequence_length,
            settings.sequences_per_shard,
            token_dtype(ranks),
            end_token(ranks),
            settings.key,
        )
        slotted_df = _assign_slots(sequences, shards)
        shards_per_wave = max(1, math.ceil(shards.n_shards / settings.waves))
        for first_shard in range(0, max(shards.n_shards, 1), shards_per_wave):
            with shuffle_cleanup(spark):
                _write_wave(
                    slotted_df, shards, first_shard, shards_per_wave
                ).write.parquet(f"{draft.folder}/index/wave={first_shard}")
        draft.notes = {
            name: value for name, value in asdict(shards).items() if name != "folder"
        }
    return shards


def open_shards(spark: SparkSession, root: str) -> TokenShards:
    """Open the latest published version of the shards under ``root``."""
    version = current_version(spark, root)
    return TokenShards(files.to_qualified_url(spark, version.folder), **version.notes)


def read_index(spark: SparkSession, root: str) -> DataFrame:
    """Read the shard index under ``root``, with one row per slot.

    ``sequence`` is the sequence number before shuffling, ``n_tokens`` is the unpadded length, and
    ``crc32`` is the checksum of the record at ``byte_offset`` in ``shard``. ``doc_starts`` holds the
    token offset of each of ``doc_ids``; it is negative if the document began in an earlier sequence.
    """
    shards = open_shards(spark, root)
    index = spark.read.parquet(f"{current_version(spark, root).folder}/index").drop(
        "wave"
    )
    return index.withColumn(
        "byte_offset", col("slot") % shards.sequences_per_shard * shards.stride
    )


def _count_rows_per_phase(df: DataFrame) -> np.ndarray:
    """Return the row count of each phase, up to the last non-empty one."""
    counts = dict(
        df.groupBy(when(col("phase").between(0, MAX_PHASES - 1), col("phase")))
        .count()
        .collect()
    )
    if None in counts:
        raise ValueError(
            f"{counts[None]} rows have a phase outside 0 to {MAX_PHASES - 1}"
        )
    return np.array(
        [counts.get(phase, 0) for phase in range(max(counts, default=0) + 1)]
    )


def _pack_sequences(
    docs: DataFrame, ranks: dict[bytes, int], settings: ShardSettings
) -> DataFrame:
    """Hash-partition each phase's documents into packs, then tokenize each pack into numbered sequences."""
    pack_offsets = lengths_to_offsets(
        -(-_count_rows_per_phase(docs) // settings.docs_per_pack)
    ).tolist()
    n_partitions = min(
        max(pack_offsets[-1], 1), 2 * get_shuffle_partitions(docs.sparkSession)
    )
    start_pack, end_pack = (lit(pack_offsets)[col("phase") + step] for step in (0, 1))
    salted_df = _salt_skewed_ids(docs, settings.docs_per_pack)
    assigned_df = salted_df.withColumn(
        "pack",
        (
            start_pack + pmod(xxhash64("doc_id", "text", "lot"), end_pack - start_pack)
        ).cast("int"),
    )
    occurrence_number = row_number().over(
        Window.partitionBy("pack", "doc_id").orderBy("text")
    )
    sorted_df = (
        assigned_df.repartitionById(n_partitions, "pack")
        .withColumn("copy", explode(sequence(lit(1), "n_rows")))
        .select("pack", "doc_id", "text", occurrence_number.alias("repeat"))
        .sortWithinPartitions("pack", xxhash64("repeat", "doc_id"), "doc_id", "repeat")
    )

    def tokenize_partition(batches: Batches) -> Batches:
        encoder = BytePairEncoder(ranks)
        for pack, pack_batches in group_batches_by_key(batches, "pack"):
            yield from _split_pack(
                pack, pack_batches, encoder, settings.sequence_length
            )

    phase = size(F.filter(lit(pack_offsets), lambda offset: offset <= col("pack"))) - 1
    return (
        sorted_df.drop("repeat")
        .mapInArrow(tokenize_partition, _SEQUENCE_SCHEMA)
        .withColumn("phase", phase)
    )


def _salt_skewed_ids(docs: DataFrame, limit: int) -> DataFrame:
    """Add a salt column, ``lot``, and ``n_rows``, the number of input rows each output row represents.

    For ids with more than ``limit`` rows, identical rows are aggregated and salted to spread them across packs.
    """
    skewed_ids = stage(
        docs.groupBy(col("doc_id").alias("crowded_id"))
        .count()
        .filter(col("count") > limit)
    )
    join_condition = col("doc_id").eqNullSafe(col("crowded_id"))
    unsalted_cols = {"lot": lit(0), "n_rows": lit(1)}
    if skewed_ids.isEmpty():
        return docs.withColumns(unsalted_cols)
    duplicate_counts = (
        docs.join(skewed_ids, join_condition, "left_semi")
        .groupBy(*docs.columns)
        .count()
    )
    salted_df = duplicate_counts.withColumn(
        "lot", explode(sequence(lit(0), col("count") - 1, lit(limit)))
    )
    salted_df = salted_df.withColumn(
        "n_rows", least(col("count") - col("lot"), lit(limit))
    ).drop("count")
    return (
        docs.join(skewed_ids, join_condition, "left_anti")
        .withColumns(unsalted_cols)
        .unionByName(salted_df)
    )


def _split_pack(
    pack: int, batches: Batches, encoder: BytePairEncoder, length: int
) -> Batches:
    """Stream one pack as sequences, carrying a partial sequence's tokens and documents over to the next chunk."""
    tokens, doc_ids, doc_starts = (
        np.zeros(0, encoder.dtype),
        pa.array([], pa.int64()),
        np.zeros(0, np.int64),
    )
    n_emitted = 0

    def build_batch(padded_tokens: np.ndarray, n_tokens: int) -> pa.RecordBatch:
        offsets = np.arange(0, len(padded_tokens) + 1, length)
        first_doc = np.searchsorted(doc_starts, offsets[:-1], "right") - 1
        n_docs = np.searchsorted(doc_starts, offsets[1:]) - first_doc
        doc_indices = concat_ranges(first_doc, n_docs)
        list_offsets = lengths_to_offsets(n_docs)
        return pa.record_batch(
            {
                "pack": np.full(len(n_docs), pack, np.int32),
                "number": n_emitted + np.arange(len(n_docs)),
                "n_tokens": np.full(len(n_docs), n_tokens, np.int32),
                "doc_ids": to_lists(doc_ids.take(doc_indices), list_offsets),
                "doc_starts": to_lists(
                    doc_starts[doc_indices] - np.repeat(offsets[:-1], n_docs),
                    list_offsets,
                ),
                "tokens": to_binary(padded_tokens, offsets),
            }
        )

    for chunk in rebatch_by_text_size(batches, _CHUNK_BYTES):
        encoded, doc_offsets = encoder.encode(chunk["text"])
        doc_ids = pa.concat_arrays([doc_ids, chunk["doc_id"]])
        doc_starts = np.append(doc_starts, len(tokens) + doc_offsets[:-1])
        tokens = np.append(tokens, encoded)
        n_full = len(tokens) // length
        n_consumed = n_full * length
        if n_full:
            yield build_batch(tokens[:n_consumed], length)
        carry_idx = int(np.searchsorted(doc_starts, n_consumed, "right")) - 1
        tokens, doc_ids, doc_starts, n_emitted = (
            tokens[n_consumed:],
            doc_ids[carry_idx:],
            doc_starts[carry_idx:] - n_consumed,
            n_emitted + n_full,
        )
    if len(tokens):
        yield build_batch(
            np.pad(tokens, (0, length - len(tokens)), constant_values=encoder.end),
            len(tokens),
        )


def _assign_slots(sequences: DataFrame, shards: TokenShards) -> DataFrame:
    """Number the sequences globally across packs, then permute them within each phase to assign slots."""

    @arrow_udf("long")
    def compute_slots(sequence_numbers: pa.Array) -> pa.Array:
        return pa.array(
            permute_within_ranges(
                sequence_numbers.to_numpy(), shards.phase_bounds, shards.key
            )
        )

    # Use a two-level prefix sum so that no single task has to process a row for every pack.
    pack_sizes = (
        sequences.groupBy("pack")
        .count()
        .withColumn("group", expr(f"pack div {_PACKS_PER_GROUP}"))
    )
    groups = pack_sizes.groupBy("group").agg(F.sum("count").alias("count"))
    groups = groups.select(
        "group",
        exclusive_running_sum("count", Window.orderBy("group")).alias("group_first"),
    )
    first_sequence = col("group_first") + exclusive_running_sum(
        "count", Window.partitionBy("group").orderBy("pack")
    )
    pack_starts = stage(
        pack_sizes.join(groups, "group").select("pack", first_sequence.alias("first"))
    )
    return (
        sequences.join(pack_starts, "pack")
        .withColumn("sequence", col("first") + col("number"))
        # Mark the UDF nondeterministic so that filtering on the slot does not evaluate it twice.
        .withColumn("slot", compute_slots.asNondeterministic()("sequence"))
        .withColumn("shard", expr(f"slot div {shards.sequences_per_shard}"))
        .select(
            "slot", "shard", "sequence", "n_tokens", "doc_ids", "doc_starts", "tokens"
        )
    )


def _write_wave(
    slotted_df: DataFrame, shards: TokenShards, first: int, count: int
) -> DataFrame:
    """Return the index rows for ``count`` shards starting at ``first``. Evaluating them writes the shard files."""

    def write_partition(batches: Batches) -> Batches:
        for shard, shard_batches in group_batches_by_key(batches, "shard"):
            filesystem, path = shards.locate(shard)
            folder, _, filename = path.rpartition("/")
            filesystem.create_dir(folder)
            # Retries are idempotent: each attempt writes the same bytes to its own temp file, renamed once complete.
            temp_path = f"{folder}/_{filename}.{uuid.uuid4().hex}"
            with filesystem.open_output_stream(temp_path, compression=None) as stream:
                for batch in shard_batches:
                    records = from_binary(batch["tokens"], np.uint8)[0]
                    stream.write(records)
                    checksums = [
                        zlib.crc32(record)
                        for record in records.reshape(-1, shards.stride)
                    ]
                    yield batch.drop_columns("tokens").append_column(
                        "crc32", pa.array(checksums, pa.int64())
                    )
            filesystem.move(temp_path, path)

    # Slots are contiguous, so balanced range partitions can be computed without sampling.
    n_partitions = min(count, get_shuffle_partitions(slotted_df.sparkSession))
    partition_id = expr(f"int((shard - {first}) * {n_partitions} div {count})")
    wave_df = slotted_df.filter(col("shard").between(first, first + count - 1))
    return (
        wave_df.repartitionById(n_partitions, partition_id)
        .sortWithinPartitions("slot")
        .mapInArrow(write_partition, _INDEX_SCHEMA)
    )
