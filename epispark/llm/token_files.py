"""Grammar-compressed token id files with random access to individual documents.

A ``.repair`` file is a sequence of self-contained shards. Each shard is ``MAGIC`` followed by eight arrays: the
five ``Grammar`` fields, the document ids, their null mask (1 for null), and the token count per document. Each
array is stored as a three-character ASCII NumPy dtype, such as ``<u2``, its length as a little-endian 64-bit
integer, and its values. ``index.parquet`` lists the shards.
"""

import struct
from collections.abc import Iterator, Sequence
from dataclasses import fields

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exists, lit

from epispark.llm.arrays import Batches, Ragged, rechunk_batches, lengths_to_offsets
from epispark.llm.files import INDEX_FILENAME, create_output_dir, open_file, write_file
from epispark.llm.frames import scratch_tables
from epispark.llm.grammar import Grammar, compress
from epispark.llm.sharding import (
    CHUNKS_PER_PARTITION,
    partition_by_size,
    with_prefix_sums,
)
from epispark.llm.tokenizing import broadcast_encoder
from epispark.session import shuffle_parallelism
from epispark.sources.filesystem import qualify_path
from epispark.sources.workspace import write_and_read

MAGIC = b"REPAIR\x00\x01"
_ARRAY_HEADER = "<3sQ"
_SHARD_INDEX_SCHEMA = (
    "stretch long, offset long, n_bytes long, n_docs long, n_tokens long, n_rules long, "
    "min_doc_id long, max_doc_id long, file string"
)


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    *,
    end_id: int,
    shard_bytes: int = 3 << 20,
) -> DataFrame:
    """Write each document's token ids followed by ``end_id``, in ``doc_id`` order, and return the shard index.

    Each shard covers about ``shard_bytes`` of text and has its own grammar. The index has one row per
    shard, with its ``file``, byte ``offset``, sizes and ``start``, the number of tokens in all preceding shards.
    ``output_dir`` must be new or empty.

    Null or empty text is encoded as just ``end_id``, and very long text produces a larger shard. Null ids sort first,
    and rows with duplicate ids are all written. Empty input gives an empty index. Other columns are ignored.
    """
    spark = docs.sparkSession
    output_dir, get_encoder = create_output_dir(spark, output_dir), broadcast_encoder(
        spark, tokenizer_file
    )

    def write_partition(batches: Batches) -> Batches:
        index_entries = []

        def generate_shards(offset: int = 0) -> Iterator[bytes]:
            for chunk in rechunk_batches(batches, shard_bytes):
                token_ids = get_encoder().encode(chunk["text"], end_id).ids
                grammar = compress(token_ids.values)
                shard = _serialize_shard(grammar, chunk["doc_id"], token_ids.lengths)
                sizes = (
                    len(shard),
                    len(chunk),
                    len(token_ids.values),
                    len(grammar.left),
                )
                index_entries.append(
                    (
                        partition_id,
                        offset,
                        *sizes,
                        *pc.min_max(chunk["doc_id"]).as_py().values(),
                    )
                )
                offset += len(shard)
                yield shard

        partition_id = TaskContext.get().partitionId()
        filename = write_file(
            output_dir, f"tokens-{partition_id:06d}", ".repair", generate_shards()
        )
        if index_entries:
            columns = [
                *(pa.array(values, pa.int64()) for values in zip(*index_entries)),
                pa.repeat(filename, len(index_entries)),
            ]
            yield pa.record_batch(
                columns, [field.split()[0] for field in _SHARD_INDEX_SCHEMA.split(",")]
            )

    with scratch_tables(spark, "token-files") as materialize:
        shards = materialize(
            partition_by_size(docs, CHUNKS_PER_PARTITION * shard_bytes).mapInArrow(
                write_partition, _SHARD_INDEX_SCHEMA
            )
        )
        index = with_prefix_sums(shards, ["stretch", "offset"], "n_tokens", "start")
    return write_and_read(index.drop("stretch"), f"{output_dir}/{INDEX_FILENAME}")


def read_token_files(
    spark: SparkSession, input_dir: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and little-endian 32-bit ``ids``.

    If ``doc_ids`` is given, shards are pruned by their id range and only those documents are decompressed.
    """
    input_dir = qualify_path(spark, input_dir)
    index = spark.read.parquet(f"{input_dir}/{INDEX_FILENAME}")
    if doc_ids is not None:
        requested_ids = lit(list(doc_ids)).cast("array<long>")
        index = index.where(
            exists(
                requested_ids,
                lambda doc_id: doc_id.between(col("min_doc_id"), col("max_doc_id")),
            )
        )

    def read_partition(batches: Batches) -> Batches:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with open_file(input_dir, entry["file"]) as file:
                grammar, shard_doc_ids, lengths = _deserialize_shard(
                    file.read_at(entry["n_bytes"], entry["offset"])
                )
            offsets = lengths_to_offsets(lengths)
            doc_metadata = pa.record_batch(
                {
                    "doc_id": shard_doc_ids,
                    "start": entry["start"] + offsets[:-1],
                    "n_tokens": lengths,
                }
            )
            if doc_ids is None:
                yield doc_metadata.append_column(
                    "ids", Ragged(grammar.expand(0, offsets[-1]), offsets).to_bytes()
                )
            else:
                matching_rows = np.flatnonzero(
                    pc.is_in(shard_doc_ids, pa.array(doc_ids, pa.int64()))
                )
                token_ids = [
                    grammar.expand(offsets[row], offsets[row + 1]).tobytes()
                    for row in matching_rows
                ]
                yield doc_metadata.take(matching_rows).append_column(
                    "ids", pa.array(token_ids, pa.binary())
                )

    shards = index.select("file", "offset", "n_bytes", "start").repartition(
        shuffle_parallelism(spark), "start"
    )
    return shards.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _serialize_shard(grammar: Grammar, doc_ids: pa.Array, lengths: np.ndarray) -> bytes:
    def downcast(values: np.ndarray) -> np.ndarray:
        return values.astype(
            np.min_scalar_type(int(values.max(initial=0))).newbyteorder("<")
        )

    arrays = [downcast(getattr(grammar, field.name)) for field in fields(Grammar)]
    arrays += [
        np.asarray(doc_ids.fill_null(0), "<i8"),
        downcast(np.asarray(doc_ids.is_null())),
        downcast(lengths),
    ]
    parts = (
        struct.pack(_ARRAY_HEADER, array.dtype.str.encode(), len(array))
        + array.tobytes()
        for array in arrays
    )
    return MAGIC + b"".join(parts)


def _deserialize_shard(shard: bytes) -> tuple[Grammar, pa.Array, np.ndarray]:
    if not shard.startswith(MAGIC):
        raise ValueError("not a shard of token ids")
    arrays, offset = [], len(MAGIC)
    while offset < len(shard):
        dtype, length = struct.unpack_from(_ARRAY_HEADER, shard, offset)
        offset += struct.calcsize(_ARRAY_HEADER)
        arrays.append(np.frombuffer(shard, dtype.decode(), length, offset))
        offset += arrays[-1].nbytes
    *grammar_arrays, doc_ids, is_null, lengths = arrays
    return (
        Grammar(*grammar_arrays),
        pa.array(doc_ids.copy(), mask=is_null.astype(bool)),
        lengths.astype(np.int64),
    )
