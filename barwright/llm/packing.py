"""Pack tokenised documents into training sequences, splitting only those that are too long.

A single plan is built for the whole corpus from its histogram of chunk lengths, which has at most
``capacity`` rows. Each chunk is then indexed among the chunks of the same length, and that index
maps to one slot in the plan.
"""

import itertools
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwright.llm.batches import (
    RaggedArray,
    lengths_to_offsets,
    iter_slices,
    limit_arrow_batch_size,
)
from barwright.llm.bpe import LibraryCodec
from barwright.llm.columns import row_hash
from barwright.llm.packing_plan import PackingPattern, plan_packing
from barwright.operators.partitioning import get_shuffle_partitions
from barwright.sources.scratch import materialise

CAPACITY = 1024
SEPARATOR_ID = 2

# Chunks are indexed in roughly this many salt buckets per partition to balance the load.
SALTS_PER_PARTITION = 8


def chunk_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    capacity: int = CAPACITY,
    separator: int = SEPARATOR_ID,
) -> DataFrame:
    """Tokenise each ``text``, append ``separator``, and split it into chunks of ``capacity`` ids.

    Only a document's first chunk can be shorter. Returns ``doc_id``, ``piece`` (zero-based chunk
    index), ``start`` (token offset), ``length`` and ``ids`` as little-endian 32-bit integers; other
    columns are ignored. A null or empty text yields only the separator. Every row is chunked,
    including duplicates and rows with a null id.
    """
    codec = LibraryCodec(docs.sparkSession, tokenizer)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_slices(batch["text"]):
                encoded = codec.encode(batch["text"][rows])
                ids = np.insert(encoded.values, encoded.bounds[1:], separator).astype(
                    "<u4"
                )
                doc_lengths = encoded.lengths + 1
                chunk_counts = -(-doc_lengths // capacity)
                doc_index = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
                chunk_index = (
                    np.arange(len(doc_index))
                    - lengths_to_offsets(chunk_counts)[doc_index]
                )
                end = doc_lengths[doc_index] - capacity * (
                    chunk_counts[doc_index] - 1 - chunk_index
                )
                length = np.minimum(end, capacity)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(doc_index),
                        "piece": chunk_index.astype(np.int32),
                        "start": end - length,
                        "length": length,
                        "ids": RaggedArray(ids, lengths_to_offsets(length))
                        .to_binary()
                        .cast(pa.binary()),
                    }
                )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        chunk_batches, schema
    )


def pack_chunks(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and an ``offset`` within it, without gaps.

    ``chunks`` needs ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. All its columns
    are materialised and shuffled once, so drop the token ids if only the layout is needed.
    Identical and repeated chunks each get their own position.
    """
    with limit_arrow_batch_size(chunks):
        materialised = materialise(chunks.drop("sequence_id", "offset"), "pieces")
    # Out-of-range lengths are clamped into two histogram rows, which the planner rejects.
    clamped_length = F.least(F.greatest("length", F.lit(0)), F.lit(capacity + 1))
    histogram = dict(materialised.groupBy(clamped_length).count().collect())
    slots = _build_slots(chunks.sparkSession, plan_packing(histogram, capacity))

    index_in_slot = F.col("number") - F.col("first_number")
    per_sequence = F.col("per_sequence")
    with_slots = _index_chunks_by_length(materialised, histogram, capacity).join(
        F.broadcast(slots), "length"
    )
    return with_slots.filter(
        (index_in_slot >= 0) & (index_in_slot < per_sequence * F.col("sequences"))
    ).select(
        "row.*",
        (
            F.col("first_sequence")
            + F.call_function("div", index_in_slot, per_sequence)
        ).alias("sequence_id"),
        (F.col("first_offset") + index_in_slot % per_sequence * F.col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and its chunks' ``doc_ids`` and ``offsets``.

    The offsets mark boundaries that attention must not cross. A group is at most one sequence long.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    token_ids = F.aggregate(
        "parts", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk["ids"])
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def build_packing_layout(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Return each chunk's packed position, with the checksum ``ids_crc32`` in place of its ids."""
    chunks = chunk_documents(docs, tokenizer)
    return pack_chunks(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def _index_chunks_by_length(
    chunks: DataFrame, histogram: Mapping[int, int], capacity: int
) -> DataFrame:
    """Return each chunk as ``row``, with its ``length`` and index (``number``) within that length.

    Each length is salted in proportion to its count, so full-length chunks, often half the total,
    do not all land in one task. The totals per salt (``lane``) are broadcast: at most one row per
    length, plus ``SALTS_PER_PARTITION`` per partition.
    """
    rows_per_salt = (
        sum(histogram.values())
        // (SALTS_PER_PARTITION * get_shuffle_partitions(chunks))
        + 1
    )
    salts_per_length = [
        histogram.get(length, 0) // rows_per_salt + 1 for length in range(capacity + 1)
    ]
    salt = F.pmod(
        F.xxhash64("doc_id", "piece"),
        F.get(F.expr(f"array{tuple(salts_per_length)}"), "length"),
    )
    salted = chunks.select(
        "length",
        salt.alias("lane"),
        row_hash(chunks).alias("content"),
        F.struct("*").alias("row"),
    )

    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    totals = salted.groupBy("length", "lane").count()
    salt_offsets = totals.select("length", "lane", preceding_count.alias("earlier"))
    salt_window = Window.partitionBy("length", "lane").orderBy(
        "row.doc_id", "row.piece", "content"
    )
    index = F.col("earlier") + F.row_number().over(salt_window) - 1
    return salted.join(F.broadcast(salt_offsets), ["length", "lane"]).withColumn(
        "number", index
    )


def _build_slots(spark: SparkSession, plan: list[PackingPattern]) -> DataFrame:
    """Build one row per run of equal lengths in each pattern, with its range of chunk indices."""
    slots, next_index, sequence_id = [], Counter(), 0
    for lengths, num_sequences in plan:
        offset = 0
        for length, run in itertools.groupby(lengths):
            per_sequence = len(list(run))
            slots.append(
                (
                    length,
                    next_index[length],
                    per_sequence,
                    sequence_id,
                    num_sequences,
                    offset,
                )
            )
            next_index[length] += per_sequence * num_sequences
            offset += per_sequence * length
        sequence_id += num_sequences
    names = (
        "length first_number per_sequence first_sequence sequences first_offset".split()
    )
    columns = np.array(slots, np.int64).reshape(-1, len(names)).T
    return spark.createDataFrame(pa.table(dict(zip(names, columns))))
