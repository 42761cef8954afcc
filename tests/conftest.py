from functools import cache

import pytest

from reelwright.cli import discover_jobs
from reelwright.jobs.run import Run
from reelwright.session import build_session
from tests.support import Expected, sample_tables_path


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn700m -XX:MetaspaceSize=512m",
        "spark.buffer.pageSize": "1m",
        # Results must not depend on the time zone, so run the tests in one with daylight saving time.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables():
    return sample_tables_path("sf0.01")


@pytest.fixture(scope="session")
def expected(tables):
    return Expected(tables)


@pytest.fixture(scope="session")
def run(spark, tables, tmp_path_factory):
    """Return a ``Run`` on the sample tables, with one store shared across the session as in a nightly run."""
    return Run(spark, tables, store=str(tmp_path_factory.mktemp("store")))


@pytest.fixture(scope="session")
def job(run):
    """Return a function that runs a job by name on the shared store, caching the result for each set of options."""
    jobs_by_name = discover_jobs()

    @cache
    def run_job(name, **options):
        return jobs_by_name[name](
            run.spark, run.tables, store=run.settings.store, **options
        )

    return run_job
