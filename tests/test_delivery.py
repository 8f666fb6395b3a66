"""The delivery manifest, audit and fingerprint against a brute-force reading of the files."""

from __future__ import annotations

import hashlib
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from procura.sources import delivery
from procura.sources.extracts import EVALUATION_ONLY, SCHEMAS


@pytest.fixture(scope="module")
def odd_delivery(small, tmp_path_factory):
    """A delivery with one extract missing, one with a dropped and an added column, a retyped column,
    an evaluation-only file and a file no contract declares."""
    folder = tmp_path_factory.mktemp("delivery")
    for name in SCHEMAS:
        if name not in ("users", "inventory_policies", "supplier_performance", "demand_requirements"):
            shutil.copy(os.path.join(small, f"{name}.parquet"), folder / f"{name}.parquet")
    policies = pq.read_table(os.path.join(small, "inventory_policies.parquet"))
    policies = policies.drop(["criticality"]).append_column("buyer_note", pa.array(["x"] * policies.num_rows))
    pq.write_table(policies, folder / "inventory_policies.parquet")
    performance = pq.read_table(os.path.join(small, "supplier_performance.parquet"))
    counts = performance.column("numerator_count").cast(pa.int64())
    performance = performance.set_column(performance.schema.get_field_index("numerator_count"),
                                         "numerator_count", counts)
    pq.write_table(performance, folder / "supplier_performance.parquet")
    # demand_requirements is delivered as a folder of two part files.
    demand = pq.read_table(os.path.join(small, "demand_requirements.parquet"))
    os.makedirs(folder / "demand_requirements.parquet")
    half = demand.num_rows // 2
    pq.write_table(demand.slice(0, half), folder / "demand_requirements.parquet" / "part-0.parquet")
    pq.write_table(demand.slice(half), folder / "demand_requirements.parquet" / "part-1.parquet")
    shutil.copy(os.path.join(small, "region.parquet"), folder / "region.parquet")
    return str(folder)


def _files(folder):
    out = {}
    for root, _, names in os.walk(folder):
        for n in names:
            if n.endswith(".parquet"):
                path = os.path.join(root, n)
                dataset = os.path.relpath(path, folder).split(os.sep)[0][: -len(".parquet")]
                with open(path, "rb") as fh:
                    digest = hashlib.sha256(fh.read()).hexdigest()
                rows = pq.read_metadata(path).num_rows if dataset in SCHEMAS else None
                out[os.path.abspath(path)] = (dataset, os.path.getsize(path), digest, rows)
    return out


def test_manifest_hashes_and_counts_every_file(spark, odd_delivery):
    want = _files(odd_delivery)
    got = {
        r["file_path"].removeprefix("file:"): (r["dataset"], r["byte_size"], r["content_sha256"], r["row_count"])
        for r in delivery.delivery_manifest(spark, odd_delivery).collect()
    }
    assert got == want


def test_audit_reports_scope_and_column_contracts(spark, odd_delivery):
    got = {(r["dataset"], r["code"], r["blocking"]) if r["code"] not in ("MISSING_REQUIRED_COLUMN",
           "UNDECLARED_COLUMN", "COLUMN_TYPE_MISMATCH") else (r["dataset"], r["code"], r["detail"])
           for r in delivery.delivery_audit(spark, odd_delivery).collect()}
    assert got == {
        ("users", "MISSING_OPERATIONAL_DATASET", True),
        ("inventory_policies", "MISSING_REQUIRED_COLUMN", "criticality"),
        ("inventory_policies", "UNDECLARED_COLUMN", "buyer_note"),
        ("supplier_performance", "COLUMN_TYPE_MISMATCH", "numerator_count: bigint != int"),
        ("line_outcomes", "NON_OPERATIONAL_FILE_SKIPPED", False),
        ("region", "UNDECLARED_FILE", False),
    }


def expected_fingerprint(files):
    """The fingerprint spelled out: per dataset the single file's hash, or for part files the hash of
    bucket lines, each bucket hashing its files' sha:rows lines; then dataset:digest:rows lines."""
    def sha_of(lines):
        return hashlib.sha256("".join(f"{line}\n" for line in sorted(lines)).encode()).hexdigest()

    by_dataset = {}
    for ds, digest, rows in files:
        by_dataset.setdefault(ds, []).append((digest, rows))
    lines = []
    for ds, parts in by_dataset.items():
        if len(parts) == 1:
            digest = parts[0][0]
        else:
            buckets = {}
            for d, r in sorted(parts):
                buckets.setdefault(d[:delivery.BUCKET_HEX_DIGITS], []).append(f"{d}:{r}")
            digest = sha_of(f"{b}:{hashlib.sha256(''.join(x + chr(10) for x in ls).encode()).hexdigest()}"
                            for b, ls in buckets.items())
        lines.append(f"{ds}:{digest}:{sum(r for _, r in parts)}")
    return sha_of(lines)


def test_fingerprint_is_the_tree_hash_of_file_digests(spark, odd_delivery):
    files = [(ds, digest, rows) for ds, _, digest, rows in _files(odd_delivery).values() if ds in SCHEMAS]
    row = delivery.bundle_fingerprint(delivery.delivery_manifest(spark, odd_delivery)).first()
    assert row["bundle_fingerprint"] == expected_fingerprint(files)
    assert row["file_count"] == len(files)
    assert row["operational_rows"] == sum(rows for ds, _, rows in files if ds not in EVALUATION_ONLY)


def test_fingerprint_of_one_file_per_dataset_hashes_its_file_lines(spark, small):
    files = sorted((ds, digest, rows) for ds, _, digest, rows in _files(small).values() if ds in SCHEMAS)
    text = "".join(f"{ds}:{digest}:{rows}\n" for ds, digest, rows in files)
    row = delivery.bundle_fingerprint(delivery.delivery_manifest(spark, small)).first()
    assert row["bundle_fingerprint"] == hashlib.sha256(text.encode()).hexdigest()


def test_fingerprint_ignores_where_the_delivery_lies(spark, odd_delivery, tmp_path):
    copy = tmp_path / "elsewhere"
    shutil.copytree(odd_delivery, copy)
    os.rename(copy / "demand_requirements.parquet" / "part-0.parquet",
              copy / "demand_requirements.parquet" / "part-9.parquet")
    first = delivery.bundle_fingerprint(delivery.delivery_manifest(spark, odd_delivery)).first()
    again = delivery.bundle_fingerprint(delivery.delivery_manifest(spark, str(copy))).first()
    assert first == again
