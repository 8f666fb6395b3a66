"""Gated, idempotent loading of deliveries into one lasting warehouse.

Layout under a warehouse folder (shared storage):

    loads/<table>/run_id=<run>/      rows a run added to <table>, with a hash of their content
    quarantine/<table>/run_id=<run>/ rows a run rejected, with the reasons
    ledger/findings/run_id=<run>/    one row per finding (table, row id, check, field)
    ledger/conflicts/run_id=<run>/   delivered ids that the warehouse holds with other content
    ledger/reconciliations/          one row per run and table, counted from what was stored
    ledger/runs/, ledger/steps/      run and step records, refused runs too
    ledger/publications/             one row per published run

A table's content is the union of its ``loads`` partitions whose run is published.  The
publication row is written last and covers all tables of the delivery, so a refused,
failed or interrupted run leaves nothing that a reader sees, and a repeated delivery
inserts nothing because every id is compared with the published content first.  Loads
into the same warehouse must follow each other.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from uuid import uuid4

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from procura.config import AsOf
from procura.operators import quality
from procura.sources.extracts import EVALUATION_ONLY, SCHEMAS, Extracts

PARALLEL_WRITES = 6
# Outcomes sent to every task, so that whole rows need no shuffle to meet theirs.
SENT_OUTCOMES = 1_000_000

FINDINGS_SCHEMA = "table_name string, row_id bigint, check_name string, field_name string"
RECON_SCHEMA = (
    "run_id string, table_name string, source_rows bigint, rejected_rows bigint, loaded_rows bigint, "
    "inserted_rows bigint, existing_rows bigint, conflict_rows bigint, target_rows bigint, lost_rows bigint, "
    "skipped boolean, balanced boolean"
)
RUNS_SCHEMA = (
    "run_id string, run_type string, run_reference string, as_of timestamp, started_at timestamp, "
    "finished_at timestamp, status string, failure_reason string, source_rows bigint, rejected_rows bigint, "
    "loaded_rows bigint, inserted_rows bigint"
)
STEPS_SCHEMA = "run_id string, step_number int, step_name string, status string, row_count bigint"
CONFLICTS_SCHEMA = "table_name string, row_id bigint, run_id string"
PUBLICATIONS_SCHEMA = "run_id string, publication_reference string, published_at timestamp, payload_hash string"


# --------------------------------------------------------------------------- storage helpers


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet dataset, or an empty frame of ``schema`` when nothing was written yet.

    Any other fault of the storage is raised: taking it for an empty table would insert every row again.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def append(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode("append").option("compression", "zstd")  # halves the hashes, most of a stored row
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def ledger_path(warehouse: str, name: str) -> str:
    return os.path.join(warehouse, "ledger", name)


def published_runs(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_or_empty(spark, ledger_path(warehouse, "publications"), PUBLICATIONS_SCHEMA).select("run_id")


def published_rows(spark: SparkSession, warehouse: str, table: str, schema: str) -> DataFrame:
    """The fields of ``schema`` of a table's rows that published runs brought."""
    loads = read_or_empty(spark, os.path.join(warehouse, "loads", table), schema + ", run_id string")
    return loads.join(published_runs(spark, warehouse), "run_id", "left_semi").drop("run_id")


def published_table(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    """Current content of a loaded extract."""
    return published_rows(spark, warehouse, table, SCHEMAS[table])


# --------------------------------------------------------------------------- idempotent load


def idempotent_load(delivery: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Outcome per delivered id: 'inserted' (absent from target), 'existing' (equal in every column,
    NULL equal to NULL) or 'conflict' (same id, other content).  Nothing is overwritten."""
    cols = [c for c in delivery.columns if c != key]
    tgt = target.select(key, *[F.col(c).alias(f"_t_{c}") for c in cols], F.lit(True).alias("_present"))
    joined = delivery.join(tgt, key, "left")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(c).eqNullSafe(F.col(f"_t_{c}"))
    outcome = (
        F.when(F.col("_present").isNull(), F.lit("inserted"))
        .when(same, F.lit("existing"))
        .otherwise(F.lit("conflict"))
    )
    return joined.select(*delivery.columns, outcome.alias("outcome"))


def load_by_id(delivery: DataFrame, target_path: str, key: str, spark: SparkSession, schema: str) -> DataFrame:
    """Compare a delivery with the Parquet target at ``target_path`` and append its new rows.

    Nothing is written when any delivered row conflicts with stored content.
    Returns (key, outcome) per delivered row, as computed before the write.
    """
    target = read_or_empty(spark, target_path, schema)
    outcomes = idempotent_load(delivery, target, key).checkpoint()
    conflicts = outcomes.filter(F.col("outcome") == "conflict").limit(1).count()
    if conflicts == 0:
        append(outcomes.filter(F.col("outcome") == "inserted").drop("outcome"), target_path)
    return outcomes.select(key, "outcome")


# --------------------------------------------------------------------------- bundle checks


def rejection_findings(tables: Extracts, as_of: AsOf) -> DataFrame:
    """Every finding that rejects a source row, as (table_name, row_id, check_name, field_name)."""
    parts = [
        quality.required_field_check(tables).withColumn("check_name", F.lit("required_field_check")),
        quality.code_domain_check(tables).select("table_name", "row_id", "field_name").withColumn(
            "check_name", F.lit("code_domain_check")),
        quality.duplicate_key_rows(tables).withColumn("check_name", F.lit("duplicate_keys")),
        quality.fk_orphans(tables).select("table_name", "row_id", "field_name").withColumn(
            "check_name", F.lit("fk_orphans")),
        quality.future_leak_check(tables, as_of).select("table_name", "row_id", "field_name").withColumn(
            "check_name", F.lit("future_leak_check")),
        quality.line_value_check(tables.po_line_versions).select(
            F.lit("po_line_versions").alias("table_name"), F.col("line_version_id").alias("row_id"),
            F.lit("line_value_aud").alias("field_name"), F.lit("line_value_check").alias("check_name")),
        quality.allocation_bucket_check(tables.receipt_transactions).select(
            F.lit("receipt_transactions").alias("table_name"), F.col("receipt_id").alias("row_id"),
            F.lit("allocations").alias("field_name"), F.lit("allocation_bucket_check").alias("check_name")),
        quality.receipt_reconciliation(tables.receipt_transactions).select(
            F.lit("receipt_transactions").alias("table_name"), F.col("receipt_id").alias("row_id"),
            F.lit("allocations").alias("field_name"), F.lit("receipt_reconciliation").alias("check_name")),
    ]
    out = parts[0].select("table_name", "row_id", "check_name", "field_name")
    for p in parts[1:]:
        out = out.unionByName(p.select("table_name", "row_id", "check_name", "field_name"))
    return out.distinct()


def delivery_reference(base_dir: str, as_of: AsOf) -> str:
    digest = hashlib.sha256(f"{os.path.abspath(base_dir)}|{as_of.instant.isoformat()}".encode()).hexdigest()
    return f"LOAD-{digest[:12]}"


def new_attempt_id(reference: str) -> str:
    """A name no other attempt has, so that what a failed attempt wrote never becomes visible."""
    return f"{reference}-{uuid4().hex}"


def content_hash(columns: Sequence[str]) -> Column:
    """SHA-256 of a row's columns as JSON with NULLs kept, so equal rows and no others share it."""
    row = F.to_json(F.struct(*columns), {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})
    return F.sha2(row, 256)


def judged_contents(delivered: DataFrame, stored: DataFrame, rejected: DataFrame | None = None) -> DataFrame:
    """Each different delivered row as its id and ``content``, a hash, with its ``copies``, ``reasons`` and ``outcome``.

    The first column is the id.  ``stored`` holds the id and content hash of every stored row, ``rejected`` an id
    (``row_id``) and its ``reasons``.  A row is ``rejected``, else ``conflict`` if its id is stored or delivered with
    other content, else ``existing`` or ``inserted``.
    """
    key = delivered.columns[0]
    # Distributed by id from the start, as the joins and the count of versions need it.
    rows = delivered.select(key, F.unhex(content_hash(delivered.columns)).alias("content")).repartition(F.col(key)).groupBy(
        key, "content").agg(F.count(F.lit(1)).alias("copies"))
    held = stored.select(F.col(key).alias("_stored"), F.unhex("content_sha256").alias("_content"))
    joined = rows.join(held, F.col(key) == F.col("_stored"), "left")
    if rejected is None:
        joined = joined.withColumn("reasons", F.lit(None).cast("array<string>"))
    else:
        joined = joined.join(rejected.withColumnRenamed("row_id", "_rejected"), F.col(key) == F.col("_rejected"), "left")
    versions = F.count(F.lit(1)).over(Window.partitionBy(key))
    outcome = (
        F.when(F.col("reasons").isNotNull(), F.lit("rejected"))
        .when((versions > 1) | (F.col("_content") != F.col("content")), F.lit("conflict"))
        .when(F.col("_stored").isNotNull(), F.lit("existing"))
        .otherwise(F.lit("inserted"))
    )
    return joined.withColumn("outcome", outcome).drop("_stored", "_content", "_rejected")


def rows_of(delivered: DataFrame, contents: DataFrame) -> DataFrame:
    """The delivered rows with one of ``contents``, each once, with the further columns of ``contents``."""
    rows = delivered.withColumn("content", F.unhex(content_hash(delivered.columns)))
    return rows.join(contents, "content").dropDuplicates(["content"])


def append_rows(name: str, rows: DataFrame, path: str) -> None:
    append(rows, path)


def stored_counts(spark: SparkSession, warehouse: str, names: Iterable[str], run_id: str) -> dict[str, tuple[int, int]]:
    """Per table, the rows that ``run_id`` stored and all that the table holds with them, as read back from storage."""
    published = published_runs(spark, warehouse).withColumn("_published", F.lit(True))
    parts = [read_or_empty(spark, os.path.join(warehouse, "loads", name), "run_id string").groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n")).withColumn("table_name", F.lit(name)) for name in names]
    own = F.col("run_id") == run_id
    rows = reduce(DataFrame.unionByName, parts).join(published, "run_id", "left").filter(own | F.col("_published")).groupBy(
        "table_name").agg(F.sum(F.when(own, F.col("n")).otherwise(0)).alias("inserted"), F.sum("n").alias("held"))
    return {row["table_name"]: (row["inserted"], row["held"]) for row in rows.collect()}


def load_delivery(spark: SparkSession, frames: dict[str, DataFrame], warehouse: str, reference: str,
                  findings: DataFrame | None = None, as_of: AsOf | None = None, skipped: Sequence[str] = (),
                  write: Callable[[str, DataFrame, str], None] = append_rows) -> DataFrame:
    """Load one delivery of several tables into the warehouse, wholly or not at all.

    Rows named in ``findings`` go to quarantine.  The others are compared by id with the published
    content.  If any id conflicts, nothing is stored.  Else ``write(name, rows, path)`` stores the new rows of
    each table, and what really lies in storage is counted: a table is balanced when every delivered row was
    rejected, held before or found stored.  Only a delivery whose tables all balance is published.
    Tables in ``skipped`` are counted but never loaded.

    Returns the reconciliation rows of the run, with ``published``.
    """
    started = dt.datetime.now(dt.timezone.utc)
    run_id = new_attempt_id(reference)
    own = f"run_id={run_id}"
    rejected = None
    if findings is not None:
        path = os.path.join(ledger_path(warehouse, "findings"), own)
        append(findings, path)
        rejected = spark.read.schema(FINDINGS_SCHEMA).parquet(path).groupBy("table_name", "row_id").agg(
            F.array_sort(F.collect_set("check_name")).alias("reasons"))

    judged = {}
    for name, rows in frames.items():
        key = rows.columns[0]
        stored = published_rows(spark, warehouse, name, f"{key} {dict(rows.dtypes)[key]}, content_sha256 string")
        reasons = None if rejected is None else rejected.filter(F.col("table_name") == name).drop("table_name")
        judged[name] = judged_contents(rows, stored, reasons).persist(StorageLevel.MEMORY_AND_DISK)
    counts = reduce(DataFrame.unionByName, [
        rows.groupBy("outcome").agg(F.count(F.lit(1)).alias("n"), F.sum("copies").alias("copies"),
                                    F.count_if(F.col("copies") > 1).alias("repeated")).withColumn(
            "table_name", F.lit(name)) for name, rows in judged.items()]).collect()
    found = Counter({(row["table_name"], row["outcome"]): row["n"] for row in counts})
    repeated = {row["table_name"]: row["repeated"] for row in counts if row["outcome"] == "inserted"}
    delivered = Counter()
    for row in counts:
        delivered[row["table_name"]] += row["copies"]

    loaded = [name for name in frames if name not in skipped]
    conflicts = [name for name in loaded if found[name, "conflict"]]

    def divide(name: str) -> None:
        """Writes the table's rejected rows to quarantine and, unless the load is refused, its new ones to the warehouse."""
        rows, rejects = frames[name], found[name, "rejected"]
        new = 0 if conflicts or name in skipped else found[name, "inserted"]
        quarantined, loads = (os.path.join(warehouse, part, name, own) for part in ("quarantine", "loads"))
        if new and new == delivered[name]:  # all are new and none is repeated
            write(name, rows.withColumn("content_sha256", content_hash(rows.columns)), loads)
        elif new or rejects:
            # In a load that is not refused, a new row that came once is the only one with its id, so its id finds it.  If
            # the other ids are few, such rows are all those without one of them.
            others = rejects + found[name, "existing"] + repeated.get(name, 0)
            apart = others <= min(new, SENT_OUTCOMES)
            key = F.col(rows.columns[0])
            by_id = (F.col("outcome") == "inserted") & (F.col("copies") == 1) & (F.lit(apart) | key.isNotNull())
            wanted = F.col("outcome").isin(*["rejected"] * bool(rejects), *["inserted"] * bool(new)) & ~by_id
            contents = judged[name].filter(wanted).select("content", "outcome", "reasons")
            ids = judged[name].filter("outcome <> 'inserted' or copies > 1" if apart else wanted).select(key.alias("_id"))
            # Only the others are matched by their content, once for both writes.
            few = rejects + repeated.get(name, 0) <= SENT_OUTCOMES
            sought = rows.join(F.broadcast(ids), key.eqNullSafe(F.col("_id")), "left_semi") if few else rows
            chosen = rows_of(sought, F.broadcast(contents) if few else contents)
            chosen = chosen.persist(StorageLevel.MEMORY_AND_DISK) if rejects and new else chosen
            if rejects:
                append(chosen.filter("outcome = 'rejected'").drop("content", "outcome"), quarantined)
            if new:
                stored_hash = F.lower(F.hex("content")).alias("content_sha256")
                if apart:
                    once = rows.join(F.broadcast(ids), key.eqNullSafe(F.col("_id")), "left_anti").withColumn(
                        "content_sha256", content_hash(rows.columns))
                else:  # their hashes are known already
                    known = judged[name].filter(by_id).select(key.alias("_id"), "content")
                    once = rows.join(known, key == F.col("_id")).select(*rows.columns, stored_hash)
                write(name, once.unionByName(chosen.filter("outcome = 'inserted'").select(*rows.columns, stored_hash)), loads)
            chosen.unpersist()

    # Tables are written side by side, so that small ones do not leave the cluster idle.
    with ThreadPoolExecutor(PARALLEL_WRITES) as pool:
        list(pool.map(divide, frames))
    if conflicts:
        append(reduce(DataFrame.unionByName, [
            judged[name].filter(F.col("outcome") == "conflict").select(
                F.lit(name).alias("table_name"), F.col(frames[name].columns[0]).cast("bigint").alias("row_id"))
            for name in conflicts]).distinct(), os.path.join(ledger_path(warehouse, "conflicts"), own))
    for rows in judged.values():
        rows.unpersist()

    stored = stored_counts(spark, warehouse, loaded, run_id) if loaded else {}
    recon = []
    for name in frames:
        source = sum(found[name, outcome] for outcome in ("rejected", "conflict", "existing", "inserted"))
        inserted, held = stored.get(name, (0, 0))
        skip = name in skipped
        lost = 0 if skip or conflicts else source - found[name, "rejected"] - found[name, "existing"] - inserted
        recon.append((run_id, name, source, found[name, "rejected"], 0 if skip else source - found[name, "rejected"],
                      inserted, 0 if skip else found[name, "existing"], 0 if skip else found[name, "conflict"], held, lost,
                      skip, lost == 0))
    balanced = all(row[-1] for row in recon)
    publishable = balanced and not conflicts
    reason = None if publishable else "source_identity_conflict" if conflicts else "reconciliation_failed"
    result = spark.createDataFrame(recon, RECON_SCHEMA)
    append(result, ledger_path(warehouse, "reconciliations"))

    finished = dt.datetime.now(dt.timezone.utc)
    names = ["read", "check", "quarantine", "load", "reconcile", "publish"]
    append(spark.createDataFrame([
        (run_id, i + 1, step, "skipped" if step == "publish" and not publishable else "succeeded", None)
        for i, step in enumerate(names)], STEPS_SCHEMA), ledger_path(warehouse, "steps"))
    totals = [sum(row[column] for row in recon) for column in (2, 3, 4, 5)]
    append(spark.createDataFrame(
        [(run_id, "load", reference, as_of.instant if as_of else None, started, finished,
          "published" if publishable else "failed", reason, *totals)], RUNS_SCHEMA), ledger_path(warehouse, "runs"))
    if publishable:
        payload = hashlib.sha256(repr(sorted(row[1:] for row in recon)).encode()).hexdigest()
        append(spark.createDataFrame([(run_id, f"PUB-{run_id}", finished, payload)], PUBLICATIONS_SCHEMA),
               ledger_path(warehouse, "publications"))
    return result.withColumn("published", F.lit(publishable))


def ingest_bundle(tables: Extracts, warehouse: str, as_of: AsOf, reference: str | None = None) -> DataFrame:
    """Check one delivery of all extracts and load it; returns its reconciliation rows.

    Rows that any check finds fault with are rejected; the outcome labels are checked but never loaded.
    """
    return load_delivery(
        tables.spark, {name: tables.table(name) for name in SCHEMAS}, warehouse,
        reference or delivery_reference(tables.base_dir, as_of), rejection_findings(tables, as_of), as_of, EVALUATION_ONLY)


def run_ledgers(spark: SparkSession, warehouse: str) -> dict[str, DataFrame]:
    return {
        "runs": read_or_empty(spark, ledger_path(warehouse, "runs"), RUNS_SCHEMA),
        "steps": read_or_empty(spark, ledger_path(warehouse, "steps"), STEPS_SCHEMA),
        "reconciliations": read_or_empty(spark, ledger_path(warehouse, "reconciliations"), RECON_SCHEMA),
        "publications": read_or_empty(spark, ledger_path(warehouse, "publications"), PUBLICATIONS_SCHEMA),
        "findings": read_or_empty(spark, ledger_path(warehouse, "findings"), FINDINGS_SCHEMA + ", run_id string"),
    }


def run_history_report(ledgers: dict[str, DataFrame]) -> DataFrame:
    """Per run: duration and counts of loads, steps, blocking reconciliations, rejects and publications."""
    recon = ledgers["reconciliations"].groupBy("run_id").agg(
        F.count_if(~F.col("skipped")).alias("load_count"),
        F.count_if(~F.col("balanced") | (F.col("conflict_rows") > 0)).alias("blocking_reconciliation_count"),
    )
    steps = ledgers["steps"].groupBy("run_id").agg(F.count(F.lit(1)).alias("step_count"))
    rejects = ledgers["findings"].select("run_id", "table_name", "row_id").distinct().groupBy("run_id").agg(
        F.count(F.lit(1)).alias("reject_count"))
    pubs = ledgers["publications"].groupBy("run_id").agg(F.count(F.lit(1)).alias("publication_count"))
    j = ledgers["runs"].join(recon, "run_id", "left").join(steps, "run_id", "left").join(
        rejects, "run_id", "left").join(pubs, "run_id", "left")
    return j.select(
        "run_id", "run_type", "run_reference", "status", "failure_reason", "started_at", "finished_at",
        ((F.unix_micros("finished_at") - F.unix_micros("started_at")) / 1e6).alias("duration_seconds"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in (
            "load_count", "step_count", "blocking_reconciliation_count", "reject_count", "publication_count")],
    )


def kpi_run_health(report: DataFrame) -> DataFrame:
    """Runs, loads and rejects by run type and status."""
    return report.groupBy("run_type", "status").agg(
        F.count(F.lit(1)).cast("bigint").alias("run_count"),
        F.sum("load_count").cast("bigint").alias("load_count"),
        F.sum("reject_count").cast("bigint").alias("reject_count"),
    )


def run_status(ledgers: dict[str, DataFrame], run_id: str | None = None) -> DataFrame:
    """Latest run, latest publication and the reconciliation rows of a named run (default: latest load), in long form."""
    runs = ledgers["runs"]
    newest = [F.col("finished_at").desc(), F.col("run_id").desc()]
    latest = runs.orderBy(*newest).limit(1)
    latest_pub = ledgers["publications"].orderBy(F.col("published_at").desc(), F.col("run_id").desc()).limit(1)
    named = runs.filter(F.col("run_id") == run_id) if run_id else runs.filter("run_type = 'load'").orderBy(*newest).limit(1)
    recon = ledgers["reconciliations"].join(named.select("run_id"), "run_id", "left_semi")
    return (
        latest.select(F.lit("latest_run").alias("entry"), "run_id", F.lit(None).cast("string").alias("table_name"),
                      "status", F.lit(None).cast("bigint").alias("source_rows"),
                      F.lit(None).cast("bigint").alias("rejected_rows"), F.lit(None).cast("bigint").alias("loaded_rows"),
                      F.lit(None).cast("boolean").alias("balanced"))
        .unionByName(latest_pub.select(F.lit("latest_publication").alias("entry"), "run_id",
                                       F.lit(None).cast("string").alias("table_name"),
                                       F.col("publication_reference").alias("status"),
                                       F.lit(None).cast("bigint").alias("source_rows"),
                                       F.lit(None).cast("bigint").alias("rejected_rows"),
                                       F.lit(None).cast("bigint").alias("loaded_rows"),
                                       F.lit(None).cast("boolean").alias("balanced")))
        .unionByName(recon.select(F.lit("reconciliation").alias("entry"), "run_id", "table_name",
                                  F.when(F.col("balanced"), "balanced").otherwise("unbalanced").alias("status"),
                                  "source_rows", "rejected_rows", "loaded_rows", "balanced"))
    )
