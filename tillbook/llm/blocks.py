"""Partition a corpus into blocks of a few megabytes that tasks can process as arrays."""

from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import make_list_array, mark_run_starts, get_runs
from tillbook.llm.columns import null_to_empty
from tillbook.operators.joins import lookup
from tillbook.sources.scratch import Scratch

BLOCK_BYTES = 1 << 22
# A key has at most one row per block, so this caps group size. At the cap, blocks get larger.
MAX_BLOCKS = 1 << 22
ROW_OVERHEAD_BYTES = 32
MAX_DOC_ID = np.iinfo(np.int64).max


class Block(NamedTuple):
    """A block's distinct texts, in a deterministic order independent of input row order."""

    texts: pa.Array
    # Per distinct text: the minimum document ID and the row count.
    first_ids: np.ndarray
    copies: np.ndarray
    # Per row: the document ID (MAX_DOC_ID if null) and the index into `texts`.
    ids: np.ndarray
    text_of_row: np.ndarray


def assign_blocks(
    docs_df: DataFrame, block_bytes: int = BLOCK_BYTES
) -> tuple[DataFrame, int]:
    """Return a `(block, doc_id, text)` DataFrame with binary text, and the number of blocks.

    Duplicate texts are co-located in one block and processed once. Duplicates that would fill over
    a quarter of a block are salted by document ID. All consumers reuse the same shuffle.
    """
    scratch = Scratch(docs_df.sparkSession)
    hashed_df = docs_df.select(
        F.col("doc_id").cast("long"), null_to_empty("text").cast("binary").alias("text")
    ).withColumn("digest", F.xxhash64("text"))
    sizes_df = scratch.spill(
        hashed_df.groupBy("digest").agg(
            F.sum(F.length("text") + ROW_OVERHEAD_BYTES).alias("bytes")
        )
    )
    min_blocks = ceil((sizes_df.agg(F.sum("bytes")).first()[0] or 0) / block_bytes)
    num_blocks = min(
        max(min_blocks, 2 * docs_df.sparkSession.sparkContext.defaultParallelism),
        MAX_BLOCKS,
    )
    salt_counts_df = sizes_df.select(
        "digest", F.ceil(F.col("bytes") * 4 / block_bytes).alias("shares")
    )
    salt = F.pmod(F.xxhash64("doc_id"), F.coalesce("shares", F.lit(1)))
    assigned_df = lookup(
        hashed_df,
        scratch.spill(salt_counts_df.filter("shares > 1")),
        "digest",
        "doc_id",
    ).select(
        F.pmod(F.xxhash64("digest", salt), F.lit(num_blocks)).alias("block"),
        "doc_id",
        "text",
    )
    return assigned_df.repartition("block"), num_blocks


def read_block(table: pa.Table) -> Block:
    texts = table["text"].cast(pa.large_binary()).combine_chunks()
    ids = table["doc_id"].fill_null(MAX_DOC_ID).to_numpy()
    text_idx = pc.rank(texts, tiebreaker="dense").to_numpy().astype(np.int64) - 1
    order = np.lexsort((ids, text_idx))
    run_starts, counts = get_runs(mark_run_starts(text_idx[order]))
    return Block(
        texts.take(order[run_starts]), ids[order[run_starts]], counts, ids, text_idx
    )


def pack_by_key(key_col: str, keys: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Return one row per key, collecting each column's values into a list.

    This lets Spark shuffle a few large rows instead of many small ones.
    """
    order = np.argsort(keys, kind="stable")
    run_starts, sizes = get_runs(mark_run_starts(keys[order]))
    list_arrays = {
        name: make_list_array(sizes, values[order]) for name, values in columns.items()
    }
    return pa.table({key_col: keys[order[run_starts]], **list_arrays})


def flatten_list_columns(table: pa.Table, *columns: str) -> list[np.ndarray]:
    """Flatten each list column into a NumPy array."""
    return [pc.list_flatten(table[column]).to_numpy() for column in columns]


def repeat_per_element(table: pa.Table, value_col: str, list_col: str) -> np.ndarray:
    """Repeat each row's `value_col` once per element of its `list_col`."""
    return np.repeat(table[value_col].to_numpy(), pc.list_value_length(table[list_col]))
