import time
from pathlib import Path
from urllib.parse import urlparse

from reelwright.concurrency import side_by_side
from reelwright.jobs import nightly
from reelwright.jobs.run import Run
from reelwright.sources.scratch import materialize


def test_completed_nightly_job_removes_scratch_and_shuffle_files(
    spark, tables, tmp_path, monkeypatch
):
    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir) for local_dir in disk_block_manager.localDirsString()]
    temp_files = []

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    def job(spark, tables, **settings):
        existing_files = list_shuffle_files()
        dfs = side_by_side(
            spark, lambda count: materialize(spark.range(count).repartition(2)), [5, 7]
        )
        temp_files.extend(
            Path(urlparse(file).path) for df in dfs for file in df.inputFiles()
        )
        temp_files.extend(list_shuffle_files() - existing_files)
        return Run(spark, tables, **settings).publish("numbers", dfs[0].union(dfs[1]))

    monkeypatch.setattr(nightly, "_stages", lambda run: {"only": [job]})
    monkeypatch.setattr(nightly, "_search_stages", lambda *_, **__: {})
    monkeypatch.setattr(
        nightly, "served_summary", lambda run: run.store.read("numbers")
    )
    assert nightly.nightly_serving_run(spark, tables, store=str(tmp_path)).count() == 12
    assert {file.suffix for file in temp_files} == {".parquet", ".data"}
    # Spark removes shuffle files in a background thread, so poll until they are gone.
    deadline = time.monotonic() + 20
    while any(file.exists() for file in temp_files) and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not [file for file in temp_files if file.exists()]
