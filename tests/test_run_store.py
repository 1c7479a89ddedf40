"""Reading a run store of metadata documents and per-task files in place."""

import datetime as dt
import json
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from epitrend.operators import runs


@pytest.fixture(scope="module")
def store(spark, data_dir, tmp_path_factory):
    """A run store built from the smallest tables: one JSON document per task,
    a copy under a retry path, and one draws file per task."""
    root = f"{data_dir}/sf0.001"
    out = tmp_path_factory.mktemp("store")
    meta = spark.read.parquet(f"{root}/run_metadata.parquet").collect()
    for i, r in enumerate(meta):
        doc = {
            "job_id": r.job_id, "task_id": r.task_id, "disease": r.disease,
            "geo_value": r.geo_value, "production_date": str(r.production_date),
            "report_date": str(r.report_date), "run_at": r.run_at, "model": r.model,
        }
        folder = out / r.job_id / "tasks" / r.task_id
        if i == 0:
            folder = out / r.job_id / "retry-1" / "tasks" / r.task_id
        folder.mkdir(parents=True, exist_ok=True)
        (folder / "metadata.json").write_text(json.dumps(doc, indent=2))
    for kind in ("samples", "summaries"):
        rows = pq.read_table(f"{root}/{kind}.parquet")
        pairs = {(str(j), str(t)) for j, t in zip(rows["job_id"].to_pylist(), rows["task_id"].to_pylist())}
        for job, task in sorted(pairs):
            mask = pc.and_(
                pc.equal(rows["job_id"].cast("string"), job), pc.equal(rows["task_id"].cast("string"), task)
            )
            folder = out / job / kind
            folder.mkdir(parents=True, exist_ok=True)
            pq.write_table(rows.filter(mask), folder / f"{task}.parquet")
    return str(out), root


def test_release_from_the_store_equals_release_from_tables(spark, store, tmp_path):
    from epitrend.plans import release

    path, root = store
    from_tables = release.build_release(spark, root, out_root=str(tmp_path / "tables"), production=False)
    from_store = release.build_release(
        spark, root, out_root=str(tmp_path / "store"), production=False, store_root=path
    )
    assert from_store.count() > 0
    assert from_store.exceptAll(from_tables).count() == 0 and from_tables.exceptAll(from_store).count() == 0
