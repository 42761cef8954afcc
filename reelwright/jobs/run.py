"""Job execution context: settings, input tables, and the datasets published by other jobs."""

import threading
from collections.abc import Callable, Mapping, Sequence
from contextvars import ContextVar
from dataclasses import asdict, dataclass, replace
from datetime import date, datetime
from weakref import WeakValueDictionary

from pyspark.sql import DataFrame, SparkSession

from reelwright.concurrency import side_by_side
from reelwright.plans.search.keys import MAX_SPELLINGS
from reelwright.sources import documents, files
from reelwright.sources.keyed import KeyedTable
from reelwright.sources.scratch import new_scratch_path
from reelwright.sources.store import Store, Version
from reelwright.sources.tables import SCHEMAS, read_table, table_path

Dataset = Callable[["Run"], DataFrame]

_build_locks: WeakValueDictionary = WeakValueDictionary()
_build_locks_guard = threading.Lock()
_RUN_IDENTITY_KEYS = ("setting:run_day", "setting:seed")
_REVISION_KEY = "setting:revision"
_FORCE_SKEW_JOIN_CONF = "spark.sql.adaptive.forceOptimizeSkewedJoin"


@dataclass(frozen=True)
class Settings:
    """Settings shared by all jobs.

    Attributes:
        run_day: The run date. Lookback windows ("the last N days") end on the previous day.
        seed: Random seed for all sampling and model initialisation.
        store: Shared output directory. Defaults to a new directory per job under the checkpoint directory.
        environment: Namespace that, together with ``product``, isolates results within a store.
        product: The product line.
        clusters: A cluster table, as the name of a published dataset or an absolute Parquet path. By default,
            titles are grouped by the dominant dimension of their embedding.
        factors: A factor model, specified like ``clusters``. By default, factors are derived from the embeddings.
        vector_files: A directory of embedding text files to read instead of the ``vector_lines`` table.
        recall: Target recall for nearest-neighbour searches. Values below 1 enable approximate search.
        last_log_day: Log cutoff date. Rows that arrived later are ignored.
        most_spellings: Maximum spellings per word. A word over the limit fails the batch jobs that generate search
            keys and is quarantined by the streaming jobs. None disables the limit.
        state_partitions: Number of state partitions per stream, which cannot change once a checkpoint exists.
            Defaults to the session's number of shuffle partitions.
        key_buckets: Number of buckets in the lookup tables used by streams. A micro-batch reads only the buckets
            for its keys, so set this well above the number of keys per batch. Defaults to one per shuffle task.
        revision: Arbitrary version label. Change it to force a rebuild of all results, e.g. after a code change.
    """

    run_day: date = date(2024, 7, 1)
    seed: int = 0
    store: str | None = None
    environment: str = "prod"
    product: str = "default"
    clusters: str | None = None
    factors: str | None = None
    vector_files: str | None = None
    recall: float = 1.0
    last_log_day: date | None = None
    most_spellings: int | None = MAX_SPELLINGS
    state_partitions: int | None = None
    key_buckets: int | None = None
    revision: str = ""


def _is_path(name_or_path: str) -> bool:
    return name_or_path.startswith("/") or ":/" in name_or_path


class Run:
    """Execution context that gives one job access to the input tables and the store.

    A *dataset* is a function from a run to a DataFrame, published under the function's name. A job reads the
    latest version of each dataset it needs and builds any that are missing, so it can run as a step of the
    nightly pipeline or standalone against an empty store.

    An explicitly published dataset stays valid until it is republished, even if new logs arrive; only a reader
    with different settings or models rebuilds it. A dataset built implicitly as a dependency becomes stale as
    soon as any of its upstream tables, datasets or settings changes.
    """

    def __init__(self, spark: SparkSession, tables: str, **settings):
        config = Settings(**settings)
        self.spark = spark
        self.tables = str(tables)
        self.settings = replace(
            config, store=str(config.store or new_scratch_path(spark))
        )
        self.store = Store(
            spark,
            self.settings.store,
            config.environment,
            config.product,
            config.key_buckets,
        )
        self.live_store = self.store
        self._tables: dict[str, DataFrame] = {}
        self._fingerprints: dict[str, str] = {}
        self._datasets: dict[str, tuple[Version, DataFrame]] = {}
        # Inputs read so far by the dataset the current thread is building, or by the job itself outside a build.
        self._inputs: ContextVar[dict[str, str]] = ContextVar("inputs", default={})
        # One title can account for a third of all plays, so force skew join optimisation unless the session opts out.
        if spark.conf.get(_FORCE_SKEW_JOIN_CONF, None) is None:
            spark.conf.set(_FORCE_SKEW_JOIN_CONF, "true")

    def setting(self, name: str):
        """Return a setting and record it as a dependency."""
        self.depend_on(f"setting:{name}")
        return getattr(self.settings, name)

    @property
    def day(self) -> date:
        return self.setting("run_day")

    @property
    def seed(self) -> int:
        return self.setting("seed")

    def table(self, name: str) -> DataFrame:
        """Read a raw input table and validate its schema."""
        self.depend_on(f"table:{name}")
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.tables, name)
        return self._tables[name]

    def latest(self, dataset: Dataset) -> DataFrame:
        """Return a dataset's latest version or its backup, building and publishing it first if missing or stale."""
        return self.gather(dataset)[0]

    def gather(self, *datasets: Dataset) -> list[DataFrame]:
        """Return the ``latest`` version of several datasets, building the missing ones concurrently."""
        side_by_side(
            self.spark,
            self._obtain,
            [dataset for dataset in datasets if dataset.__name__ not in self._datasets],
        )
        return [self._use(dataset.__name__) for dataset in datasets]

    def current(self, name: str) -> Version | None:
        """Return the latest version of ``name``, or None if it is missing or stale."""
        version = self.store.find(name)
        if version is None or "inputs" not in version.manifest:
            return None
        return (
            version
            if all(
                self.state_of(key) == state
                for key, state in self._conditions(version).items()
            )
            else None
        )

    def version_of(self, dataset: Dataset) -> Version:
        """Return the version of a dataset that this run has read."""
        return self._datasets[dataset.__name__][0]

    def stored(self, name_or_path: str) -> DataFrame:
        """Read the Parquet table at an absolute path, or a dataset's latest version without a staleness check."""
        self.depend_on(f"stored:{name_or_path}")
        return (
            self.spark.read.parquet(name_or_path)
            if _is_path(name_or_path)
            else self.live_store.read(name_or_path)
        )

    def publish(
        self,
        dataset: Dataset | str,
        df: DataFrame | None = None,
        by: Sequence[str] = (),
        **manifest,
    ) -> DataFrame:
        """Publish ``df`` as the latest version and read it back. If ``df`` is omitted, rebuild the dataset."""
        name = dataset if isinstance(dataset, str) else dataset.__name__
        rows, inputs = (
            self._build(dataset) if df is None else (df, dict(self._inputs.get()))
        )
        self._write(name, rows, inputs, by, published=True, **manifest)
        return self._use(name)

    def publish_all(self, *datasets: Dataset) -> list[DataFrame]:
        """Publish several datasets concurrently."""
        return side_by_side(self.spark, self.publish, datasets)

    def publish_parts(
        self, dataset: Dataset, partition_col: str, parts: Mapping[str, Dataset]
    ) -> DataFrame:
        """Publish a partitioned dataset and expose each partition as its dataset in ``parts``, without copying data."""
        rows = self.publish(dataset, by=[partition_col])
        version = self.version_of(dataset)
        inputs = {
            **self._conditions(version),
            f"dataset:{dataset.__name__}": version.label,
        }
        inputs[_REVISION_KEY] = self.settings.revision
        for value, part in parts.items():
            part_version = self.store.share(
                part.__name__, version, {partition_col: value}, inputs=inputs
            )
            self._datasets[part.__name__] = part_version, self.store.load(part_version)
        return rows

    def served(self, name: str) -> KeyedTable:
        """Return the document table, keyed by ``doc_key``, from which the serving layer is loaded."""
        return KeyedTable(self.store, f"served/{name}", ["doc_key"])

    def serve(self, name: str, rows: DataFrame) -> DataFrame:
        """Upsert documents into a serving table by key."""
        return self.served(name).upsert(rows)

    def serve_night(self, name: str, rows: DataFrame) -> None:
        """Upsert the nightly documents, bucketed by key, and write a completion marker for the run day."""
        self.served(name).upsert(rows, lookup_key=["doc_key"])
        files.ensure_directory(self.spark, self._night_marker(name))

    def has_served_night(self, name: str) -> bool:
        return files.exists(self.spark, self._night_marker(name))

    def in_service(self, name: str, at: datetime) -> DataFrame:
        """Return the documents in a serving table that are neither deleted nor expired at the given time."""
        return documents.filter_unexpired(self.served(name).read(), at)

    def as_of(self, day: date) -> "Run":
        """Return a point-in-time run for an earlier day, which ignores later logs and publishes to its own namespace.

        Day-partitioned tables and tables named in the settings are still read from ``live_store``. Anything that
        uses the returned run is treated as depending on all tables and settings.
        """
        for source in (
            *(f"table:{name}" for name in SCHEMAS),
            *(f"setting:{name}" for name in asdict(self.settings)),
        ):
            self.depend_on(source)
        for model in filter(None, (self.settings.clusters, self.settings.vector_files)):
            self.depend_on(f"stored:{model}")
        as_of_settings = replace(
            self.settings,
            run_day=day,
            last_log_day=day - date.resolution,
            product=f"{self.settings.product}/as_of_{day:%Y%m%d}",
        )
        as_of_run = Run(self.spark, self.tables, **asdict(as_of_settings))
        as_of_run.live_store = self.live_store
        return as_of_run

    def state_of(self, source: str) -> str:
        """Return the current version of an input, given as a name prefixed by setting:, table:, dataset: or stored:."""
        kind, _, name = source.partition(":")
        if kind == "setting":
            return str(getattr(self.settings, name))
        if kind == "table" or _is_path(name):
            if source not in self._fingerprints:
                path = table_path(self.tables, name) if kind == "table" else name
                self._fingerprints[source] = files.fingerprint(self.spark, path)
            return self._fingerprints[source]
        version = (self.store if kind == "dataset" else self.live_store).find(name)
        return version.label if version else "missing"

    def depend_on(self, source: str) -> None:
        """Record an input as a dependency of the dataset being built or, outside a build, of the job's outputs."""
        self._inputs.get()[source] = self.state_of(source)

    def _night_marker(self, name: str) -> str:
        return self.store.path(f"progress/served/{name}/{self.settings.run_day}")

    def _conditions(self, version: Version) -> dict[str, str]:
        """Return the inputs of a version that must be unchanged for this run to reuse it."""
        inputs = dict(version.manifest["inputs"])
        if not self.settings.revision:
            del inputs[_REVISION_KEY]
        if not version.manifest.get("published"):
            return inputs
        checked_keys = {
            key
            for key in inputs
            if key.startswith("setting:") and key not in _RUN_IDENTITY_KEYS
        }
        checked_keys |= {
            f"stored:{model}"
            for model in (self.settings.clusters, self.settings.factors)
        }
        return {key: state for key, state in inputs.items() if key in checked_keys}

    def _use(self, name: str) -> DataFrame:
        version, df = self._datasets[name]
        self._inputs.get().update(
            {**self._conditions(version), f"dataset:{name}": version.label}
        )
        return df

    def _obtain(self, dataset: Dataset) -> None:
        name = dataset.__name__
        with _build_locks_guard:
            lock = _build_locks.setdefault(self.store.path(name), threading.Lock())
        with lock:
            if name in self._datasets:
                return
            if version := self.current(name):
                self._datasets[name] = version, self.store.load(version)
            else:
                self._write(name, *self._build(dataset))

    def _build(self, dataset: Dataset) -> tuple[DataFrame, dict[str, str]]:
        token = self._inputs.set(inputs := {})
        try:
            return dataset(self), inputs
        finally:
            self._inputs.reset(token)

    def _write(
        self,
        name: str,
        rows: DataFrame,
        inputs: dict[str, str],
        by: Sequence[str] = (),
        **manifest,
    ) -> None:
        inputs = {**inputs, _REVISION_KEY: self.settings.revision}
        inputs.pop(f"dataset:{name}", None)
        version = self.store.write(
            name,
            rows,
            by,
            inputs=inputs,
            run_day=str(self.settings.run_day),
            **manifest,
        )
        self._datasets[name] = version, self.store.load(version)
