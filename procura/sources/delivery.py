"""Audit of a delivery folder before anything is loaded from it.

A delivery is a folder of Parquet extracts, ``<name>.parquet`` (a file or a folder
of part files).  Nothing declares its files besides the extract contracts, so the
contracts play the manifest's part:

- every data file is hashed (SHA-256 of its bytes) and its rows counted, giving a
  manifest of the delivery as received;
- the delivery is checked against the contracts: operational extracts that are
  missing block the load, evaluation-only and undeclared files are reported and
  never loaded, and each extract's columns must be exactly its declared columns
  with their declared types;
- a fingerprint over the per-file hashes and counts identifies the delivery, so a
  repeated delivery can be recognised.

Hashing runs in the executors, streaming each file in chunks; only the per-file
lines of the fingerprint meet in one place.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.functions.files import file_digests, list_files
from procura.sources.extracts import EVALUATION_ONLY, SCHEMAS, schema_of

MANIFEST_SCHEMA = (
    "dataset string, file_path string, byte_size bigint, content_sha256 string, row_count bigint, scope string"
)
FINDINGS_SCHEMA = "dataset string, code string, detail string, blocking boolean"

OPERATIONAL = tuple(name for name in SCHEMAS if name not in EVALUATION_ONLY)


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def extract_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def present_extracts(spark: SparkSession, folder: str) -> list[str]:
    """Declared extracts that exist in the folder (a metadata lookup per contract)."""
    return [name for name in SCHEMAS if _path_exists(spark, extract_path(folder, name))]


def dataset_of(path_col: str = "path") -> F.Column:
    """Dataset named by the first ``<name>.parquet`` component of a file path."""
    return F.regexp_extract(F.col(path_col), r"/([^/]+)\.parquet(/|$)", 1)


def scope_of(dataset: F.Column) -> F.Column:
    return (
        F.when(dataset.isin(*OPERATIONAL), F.lit("operational"))
        .when(dataset.isin(*EVALUATION_ONLY), F.lit("evaluation_only"))
        .otherwise(F.lit("undeclared"))
    )


def file_hashes(spark: SparkSession, folder: str) -> DataFrame:
    """Every Parquet data file under the folder with its size and content SHA-256."""
    return file_digests(spark, folder, "*.parquet").select(
        dataset_of("path").alias("dataset"),
        F.col("path").alias("file_path"),
        F.col("length").alias("byte_size"),
        "content_sha256",
    )


def file_row_counts(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    """Rows per data file of the given extracts, counted from the files' own metadata."""
    parts = [
        spark.read.parquet(extract_path(folder, name))
        .select(F.col("_metadata.file_path").alias("file_path"))
        .groupBy("file_path")
        .agg(F.count(F.lit(1)).alias("row_count"))
        for name in names
    ]
    if not parts:
        return spark.createDataFrame([], "file_path string, row_count bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def delivery_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """One row per data file: dataset, path, bytes, SHA-256, rows (declared extracts only) and scope."""
    counts = file_row_counts(spark, folder, present_extracts(spark, folder))
    return (
        file_hashes(spark, folder)
        .join(counts, "file_path", "left")
        .select("dataset", "file_path", "byte_size", "content_sha256", F.col("row_count").cast("bigint"),
                scope_of(F.col("dataset")).alias("scope"))
    )


def column_findings(spark: SparkSession, folder: str, names: list[str]) -> list[tuple]:
    """Declared columns a file lacks, columns it adds, and columns of another type (from file footers)."""
    rows = []
    for name in names:
        actual = {f.name: f.dataType.simpleString() for f in spark.read.parquet(extract_path(folder, name)).schema}
        declared = {f.name: f.dataType.simpleString() for f in schema_of(name)}
        missing = sorted(set(declared) - set(actual))
        extra = sorted(set(actual) - set(declared))
        retyped = sorted(c for c in set(declared) & set(actual) if declared[c] != actual[c])
        if missing:
            rows.append((name, "MISSING_REQUIRED_COLUMN", ", ".join(missing), True))
        if extra:
            rows.append((name, "UNDECLARED_COLUMN", ", ".join(extra), True))
        for c in retyped:
            rows.append((name, "COLUMN_TYPE_MISMATCH", f"{c}: {actual[c]} != {declared[c]}", True))
    return rows


def delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Findings on the delivery as a whole: scope, undeclared files and column contracts."""
    present = present_extracts(spark, folder)
    contract_rows = [(name, "MISSING_OPERATIONAL_DATASET", name, True) for name in OPERATIONAL if name not in present]
    contract_rows += column_findings(spark, folder, present)
    contracts = spark.createDataFrame(contract_rows, FINDINGS_SCHEMA)
    listed = list_files(spark, folder, "*.parquet").select(
        dataset_of("path").alias("dataset"), F.col("path").alias("file_path"))
    files = listed.filter(F.col("dataset").isin(*EVALUATION_ONLY)).select(
        "dataset", F.lit("NON_OPERATIONAL_FILE_SKIPPED").alias("code"), F.col("file_path").alias("detail"),
        F.lit(False).alias("blocking"),
    ).unionByName(
        listed.filter(~F.col("dataset").isin(*SCHEMAS)).select(
            "dataset", F.lit("UNDECLARED_FILE").alias("code"), F.col("file_path").alias("detail"),
            F.lit(False).alias("blocking"),
        )
    )
    return contracts.unionByName(files)


# Files of one dataset are grouped by the first hex digits of their SHA-256 before
# their lines are hashed, so no group holds more than a 1/4096 share of them.
BUCKET_HEX_DIGITS = 3


def _sha_of_lines(line: Column, order: Column) -> Column:
    """SHA-256 (hex) of the group's ``line`` values, each newline-terminated, in ``order``."""
    ordered = F.array_sort(F.collect_list(F.struct(order.alias("o"), line.alias("l"))))
    return F.sha2(F.array_join(F.transform(ordered, lambda s: F.concat(s["l"], F.lit("\n"))), ""), 256)


def bundle_fingerprint(manifest: DataFrame) -> DataFrame:
    """One SHA-256 identifying the declared files of a delivery by their content and row counts.

    The fingerprint is the SHA-256 of ``dataset:digest:rows`` lines in dataset order,
    where a dataset held in one file has that file's SHA-256 as its digest.  A dataset
    split into part files gets a digest built as a tree, so no group gathers all of
    its files: part files are bucketed by the leading hex digits of their SHA-256,
    each bucket is hashed over its ``sha:rows`` lines, and the dataset digest is the
    hash of its ``bucket:hash`` lines.  Paths never enter the hash, so a delivery
    copied elsewhere or with renamed part files keeps its fingerprint.

    Also returns the number of declared files and the rows of the operational extracts.
    """
    declared = manifest.filter(F.col("scope") != "undeclared").select(
        "dataset", "scope", "content_sha256", "row_count",
        F.substring("content_sha256", 1, BUCKET_HEX_DIGITS).alias("bucket"),
    )
    buckets = declared.groupBy("dataset", "scope", "bucket").agg(
        _sha_of_lines(F.concat_ws(":", "content_sha256", F.col("row_count").cast("string")),
                      F.struct("content_sha256", "row_count")).alias("bucket_sha256"),
        F.count(F.lit(1)).alias("files"),
        F.sum("row_count").alias("rows"),
        F.min("content_sha256").alias("only_sha256"),
    )
    datasets = buckets.groupBy("dataset", "scope").agg(
        _sha_of_lines(F.concat_ws(":", "bucket", "bucket_sha256"), F.col("bucket")).alias("tree_sha256"),
        F.sum("files").alias("files"),
        F.sum("rows").alias("rows"),
        F.min("only_sha256").alias("only_sha256"),
    ).select(
        "dataset", "scope", "files", "rows",
        F.when(F.col("files") == 1, F.col("only_sha256")).otherwise(F.col("tree_sha256")).alias("digest"),
    )
    return datasets.agg(
        _sha_of_lines(F.concat_ws(":", "dataset", "digest", F.col("rows").cast("string")), F.col("dataset"))
        .alias("bundle_fingerprint"),
        F.coalesce(F.sum("files"), F.lit(0)).cast("bigint").alias("file_count"),
        F.coalesce(F.sum(F.when(F.col("scope") == "operational", F.col("rows"))), F.lit(0))
        .cast("bigint").alias("operational_rows"),
    )
