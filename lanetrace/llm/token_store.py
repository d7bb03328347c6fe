"""ORC storage for token ids, optimised for parallel scans and point lookups by document."""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    make_valid_utf8,
    spark_partition_id,
    substring,
)

from lanetrace.llm.arrays import slice_batches
from lanetrace.llm.documents import total_text_bytes, text_or_empty
from lanetrace.llm.token_encoder import TokenEncoder
from lanetrace.session import get_max_broadcast_bytes, ship_package
from lanetrace.sources import files

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_RANGE_KEY_CHARS = 64
_START_ROW_BYTES = 32

_ROWS_SCHEMA = "doc_id long, shard int, shard_start long, n_tokens long, ids array<int>"
_SHARDS_SCHEMA = "shard int, first_doc_id long, last_doc_id long, n_docs long, n_tokens long, start long"


@dataclass(frozen=True)
class OrcLayout:
    """ORC sizing: text per file, stripe size for parallel reads, and index stride for skipping."""

    shard_text_bytes: int = 256 << 20
    stripe_bytes: int = 16 << 20
    index_stride: int = 1000
    bloom_error: float = 0.01

    def options(self) -> dict[str, str]:
        """Return ORC writer options. Format 0.12 run-length encodes and bit-packs all integers."""
        return {
            "compression": "zstd",
            "orc.write.format": "0.12",
            "orc.stripe.size": str(self.stripe_bytes),
            "orc.rows.between.memory.checks": str(self.index_stride),
            "orc.create.index": "true",
            "orc.row.index.stride": str(self.index_stride),
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": str(self.bloom_error),
        }


@dataclass(frozen=True)
class TokenStore:
    """A directory of ORC shards sorted by ``doc_id``, plus a shard manifest that is written last."""

    spark: SparkSession
    path: str

    def shards(self) -> DataFrame:
        """Return one row per shard with its ``doc_id`` range, counts and global token offset."""
        return self._load("shards", _SHARDS_SCHEMA)

    def read(self, *tags: str) -> DataFrame:
        """Read each document's token ``ids``, token count, global token offset and ``tags``.

        Spark splits files at stripe boundaries. Filters on ``doc_id`` are pushed down to stripe
        statistics, row indexes and Bloom filters. Shard offsets are broadcast if small enough.
        """
        shard_offsets = self.shards().selectExpr("shard", "start AS tokens_before")
        if shard_offsets.count() * _START_ROW_BYTES <= get_max_broadcast_bytes(
            self.spark
        ):
            shard_offsets = broadcast(shard_offsets)
        tokens = self._load("tokens", _schema_with_tags(tags)).join(
            shard_offsets, "shard"
        )
        start_expr = "tokens_before + shard_start AS start"
        return tokens.selectExpr("doc_id", start_expr, "n_tokens", "ids", *tags)

    def fetch(self, doc_ids: Sequence[int]) -> DataFrame:
        """Look up documents by id, skipping row groups that cannot contain them."""
        return self.read().where(col("doc_id").isin(list(doc_ids)))

    def checksums(self) -> DataFrame:
        """Return ``read()`` with ``ids`` replaced by the CRC-32 of their little-endian int32 bytes."""
        ship_package(self.spark)
        schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
        return self.read().mapInArrow(_with_checksums, schema)

    def _load(self, subdir: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).orc(
            files.escape_glob(f"{self.path}/{subdir}")
        )


def _schema_with_tags(tags: Sequence[str]) -> str:
    return ", ".join([_ROWS_SCHEMA, *(f"{name} string" for name in tags)])


def _with_checksums(batches):
    for batch in batches:
        ids = batch["ids"].values.to_numpy().astype("<i4", copy=False)
        bounds = pairwise(batch["ids"].offsets.to_numpy().tolist())
        checksums = pa.array(
            [zlib.crc32(ids[start:end]) for start, end in bounds], pa.int64()
        )
        yield batch.drop_columns("ids").append_column("ids_crc32", checksums)


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | None = None,
    end_id: int = 2,
    layout: OrcLayout = OrcLayout(),
    special_tokens_as_text: bool = False,
    tags: Sequence[str] = (),
) -> TokenStore:
    """Tokenize each text, append ``end_id``, and write the ids to ``path``, which must be new.

    The tokenizer defaults to ``DEFAULT_TOKENIZER`` in the ``TOKENIZER_DIR`` directory and is read
    only on the driver. Texts are range-partitioned by id in a single shuffle, then encoded in the
    tasks that write them. Columns listed in ``tags`` are stored as strings alongside the token ids.

    Empty or null text encodes to just ``end_id``. Rows are not deduplicated. Null ``doc_id`` values
    sort first; rows sharing a ``doc_id`` are sorted by text and may span several files. Other
    columns are ignored. Invalid UTF-8 bytes are encoded as the replacement character.
    """
    spark = docs.sparkSession
    ship_package(spark)
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def encode_partition(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, tokens_written = None, 0
        for batch in slice_batches(batches):
            encoder = encoder or TokenEncoder(
                tokenizer_json.value, special_tokens_as_text
            )
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": batch["shard"],
                    "shard_start": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pa.ListArray.from_arrays(offsets, ids),
                    **{name: batch[name] for name in tags},
                }
            )
            tokens_written += len(ids)

    min_shards = math.ceil(total_text_bytes(docs) / layout.shard_text_bytes)
    texts = docs.select(
        col("doc_id").cast("long"),
        make_valid_utf8(text_or_empty()).alias("text"),
        *(col(name).cast("string") for name in tags),
    )
    # Range boundaries are computed from a sample collected on the driver, so keep the keys short.
    range_keys = "doc_id", substring("text", 1, _RANGE_KEY_CHARS)
    sorted_texts = (
        texts.repartitionByRange(
            max(min_shards, spark.sparkContext.defaultParallelism), *range_keys
        )
        .sortWithinPartitions("doc_id", "text", *tags)
        .withColumn("shard", spark_partition_id())
    )
    encoded = sorted_texts.mapInArrow(encode_partition, _schema_with_tags(tags))
    encoded.write.options(**layout.options()).orc(f"{path}/tokens")

    store = TokenStore(spark, path)
    shard_stats = (
        store._load("tokens", _ROWS_SCHEMA)
        .groupBy("shard")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            count("*").alias("n_docs"),
            F.sum("n_tokens").alias("n_tokens"),
        )
    )
    start_expr = "sum(n_tokens) OVER (ORDER BY shard) - n_tokens AS start"
    shard_stats.selectExpr("*", start_expr).write.orc(f"{path}/shards")
    return store
