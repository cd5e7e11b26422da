"""DataFrame helpers shared by the corpus operators."""

import threading
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from blotter.cluster import broadcast_if_small, checkpoint
from blotter.llm.kernels.batches import iter_slices

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CONF_LOCK = threading.Lock()

_MAX_HOT_KEYS = 1000
_ROWS_PER_SALT = 100
_MAX_SALTS = 4096


def settle(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` and immediately delete the upstream shuffle files.

    Spark would otherwise keep them until its next garbage collection, so a multi-step job would
    need disk space for all of its shuffles instead of just the largest.
    """
    conf = rows.sparkSession.conf
    with _CONF_LOCK:
        previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
        conf.set(_SHUFFLE_CLEANUP_KEY, "true")
        try:
            # A DataFrame captures this setting when it is created.
            df_with_cleanup = rows.select("*")
        finally:
            conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
    return checkpoint(df_with_cleanup)


def unique_column_name(candidate: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `dfs`."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while candidate in existing_names:
        candidate = f"_{candidate}"
    return candidate


def with_kernel_columns(
    rows: DataFrame,
    source: str,
    kernel: Callable[[pa.Array], Sequence[pa.Array]],
    output_ddl: str,
    keep_source: bool = False,
) -> DataFrame:
    """Add the columns in `output_ddl` by applying `kernel` to bounded slices of column `source`.

    Existing columns with the same names are replaced, and `source` is dropped unless `keep_source`
    is set. All other columns pass through.
    """
    new_fields = StructType.fromDDL(output_ddl)
    dropped_names = {
        name.lower()
        for name in (new_fields.names if keep_source else [*new_fields.names, source])
    }
    passthrough_indices = [
        i for i, name in enumerate(rows.columns) if name.lower() not in dropped_names
    ]
    output_fields = [*(rows.schema[i] for i in passthrough_indices), *new_fields]
    # Use positional column names, because mapInArrow does not support names containing dots.
    renamed = rows.toDF(*(f"c{i}" for i in range(len(rows.columns))))
    source = f"c{[name.lower() for name in rows.columns].index(source.lower())}"
    schema = StructType(
        [StructField(f"c{i}", field.dataType) for i, field in enumerate(output_fields)]
    )
    names = schema.names

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_slices(batches, source):
            columns = [
                *batch.select(passthrough_indices).columns,
                *kernel(batch.column(source)),
            ]
            yield pa.record_batch(columns, names=names)

    return renamed.mapInArrow(apply_kernel, schema).toDF(
        *(field.name for field in output_fields)
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    count_col: str,
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to `lookup` on `keys`, salting hot keys to spread them over many tasks.

    Column `count_col` of `lookup` holds the number of rows with each key. Only the hashes of the
    1,000 most frequent keys are broadcast; any other key accounts for under 0.1% of the rows. The
    join is null-safe. `lookup` is read twice.
    """
    hash_col, num_salts_col, salt_col = (
        unique_column_name(name, rows, lookup) for name in ("hash", "salts", "salt")
    )
    hot_keys = (
        lookup.filter(F.col(count_col) > _ROWS_PER_SALT)
        .select(F.xxhash64(*keys).alias(hash_col), count_col)
        .orderBy(F.desc(count_col), hash_col)
        .limit(_MAX_HOT_KEYS)
        .groupBy(hash_col)
        .agg(
            F.least(F.ceil(F.max(count_col) / _ROWS_PER_SALT), F.lit(_MAX_SALTS)).alias(
                num_salts_col
            )
        )
    )

    def add_salt(df: DataFrame, salt_expr: Column) -> DataFrame:
        hashed = df.withColumn(hash_col, F.xxhash64(*keys))
        joined = hashed.join(F.broadcast(hot_keys), hash_col, "left")
        return joined.withColumn(salt_col, salt_expr).drop(hash_col, num_salts_col)

    num_salts = F.coalesce(num_salts_col, F.lit(1))
    left = add_salt(rows, F.pmod(F.xxhash64(salt_by), num_salts))
    aliases = {
        key: unique_column_name(f"lookup_{key}", left, lookup)
        for key in [*keys, salt_col]
    }
    right = add_salt(
        lookup, F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).withColumnsRenamed(aliases)
    condition = reduce(
        and_, (F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items())
    )
    return left.join(right, condition, how).drop(salt_col, *aliases.values())


def keep_canonical_documents(
    documents: DataFrame,
    dedup_results: DataFrame,
    key: str,
    text: str,
    canonical_key: str,
) -> DataFrame:
    """Return the documents whose `key` equals their `canonical_key` in `dedup_results`.

    `dedup_results` has one row per row of `documents`. Rows with a null key are always kept. If
    several rows share a canonical key, every distinct text is kept, except that texts differing
    only in whitespace are reduced to the longest. Only those rows are shuffled for that step.
    """
    duplicate_keys = settle(
        dedup_results.filter(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("id"))
        .agg(
            F.bool_or(F.col(key) == F.col(canonical_key)).alias("wins"),
            F.count("*").alias("rows"),
        )
        .filter("NOT wins OR rows > 1")
    )

    def filter_by_keys(keys_df: DataFrame, how: str) -> DataFrame:
        keys = broadcast_if_small(keys_df.select("id"))
        return documents.join(keys, documents[key] == keys["id"], how)

    unique_docs = filter_by_keys(duplicate_keys, "left_anti")
    if not duplicate_keys.filter("wins").count():
        return unique_docs
    rank_col = unique_column_name("place", documents)
    window = Window.partitionBy(
        key, F.regexp_replace(F.coalesce(text, F.lit("")), WHITESPACE_PATTERN, "")
    )
    longest_first = window.orderBy(
        F.length(text).desc(), F.xxhash64(F.to_json(F.struct("*")))
    )
    shared_key_docs = filter_by_keys(duplicate_keys.filter("wins"), "left_semi")
    ranked = shared_key_docs.withColumn(rank_col, F.row_number().over(longest_first))
    return unique_docs.union(ranked.filter(F.col(rank_col) == 1).drop(rank_col))
