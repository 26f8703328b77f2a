"""Tables written in atomic, named steps, so that jobs can be stopped and restarted safely."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kentro.sources.folders import FileSystemClient, publishing

# Retain enough state versions for a slow reader to finish the one it started reading.
RETAINED_VERSIONS = 10
# Compact the changes into a full state version after this many steps.
STEPS_PER_VERSION = 20

_PARTITION_PREFIX = "step="
# Sentinel that sorts after any step name.
_END = "~"


def format_step_name(number: int) -> str:
    """Zero-pad a non-negative number so that step names sort in numeric order."""
    return f"{number:010d}"


class StepTable:
    """A directory with one partition per step, which any Spark job can read as a plain table.

    Commits are atomic and idempotent: retrying a committed step after a failure is a no-op.
    Steps are either increments of an append-only history or successive versions of a state. For
    a state, ``keep`` is the number of versions to retain among those written by this instance.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keep: int | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self._folders = FileSystemClient(spark)
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self._format = file_format
        self._keep, self._written = keep, deque()

    def _step_path(self, step: str) -> str:
        return f"{self.path}/{_PARTITION_PREFIX}{step}"

    def load(self, steps: list[str]) -> DataFrame:
        """Load the rows of the given steps."""
        reader = self.spark.read.schema(self.schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.load([self._step_path(step) for step in steps], self._format)

    def steps(self, after: str = "", before: str = _END, ending: str = "") -> list[str]:
        """List committed step names in order, optionally filtered by exclusive bounds and suffix."""
        names = self._folders.names(self.path, f"{_PARTITION_PREFIX}*{ending}")
        return [
            step
            for name in names
            if after < (step := name.removeprefix(_PARTITION_PREFIX)) < before
        ]

    def has(self, step: str) -> bool:
        return self._folders.exists(self._step_path(step))

    def commit(self, step: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Compute and write ``step`` unless it is already committed, then read it back."""
        if not self.has(step):
            with publishing(self.spark, self._step_path(step)) as staging_path:
                compute().select(*self.schema.names).write.save(
                    staging_path, self._format
                )
            self._retire_old_versions(step)
        return self.load([step])

    def _retire_old_versions(self, latest_step: str) -> None:
        if self._keep is not None:
            self._written.append(latest_step)
            if len(self._written) > self._keep:
                self._folders.remove(self._step_path(self._written.popleft()))

    def read(self, after: str = "", before: str = _END) -> DataFrame:
        """Read the rows of all :meth:`steps` between the given bounds."""
        return self.load(self.steps(after, before))

    def latest(self, before: str = _END, default: DataFrame | None = None) -> DataFrame:
        """Read the latest step preceding ``before``, falling back to ``default`` or no rows."""
        return self.latest_step(before, default)[1]

    def latest_step(
        self, before: str = _END, default: DataFrame | None = None
    ) -> tuple[str, DataFrame]:
        """Like :meth:`latest`, but also return the step name, which is empty if there is no step."""
        latest = self.steps(before=before)[-1:]
        return "".join(latest), (
            self.load(latest) if latest or default is None else default
        )


class UpsertTable:
    """A state table in which each step replaces all rows of the changed keys and writes only those.

    Changes are stored in a step table at ``path``. Every ``compact_every`` steps they are compacted
    into a full version in a sibling directory, which bounds the merge-on-read cost. ``initial`` is
    the state before the first step.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = ("model_key",),
        initial: DataFrame | None = None,
        compact_every: int = STEPS_PER_VERSION,
    ):
        n_retained_steps = compact_every * RETAINED_VERSIONS
        self._changes = StepTable(
            spark, path, f"{schema}, as_of string", keep=n_retained_steps
        )
        self._versions = StepTable(
            spark, f"{path}_compacted", schema, keep=RETAINED_VERSIONS
        )
        self._keys = list(keys)
        self._initial = initial
        self._compact_every = compact_every

    def upsert(self, step: str, compute: Callable[[], DataFrame]) -> None:
        """Write the new rows for the keys that ``step`` changes, unless it is already committed."""
        version = max(self._versions.steps(), default="")
        if step > version:
            self._changes.commit(
                step, lambda: compute().withColumn("as_of", F.lit(step))
            )
            pending = self._changes.steps(after=version)
            if pending[-1] == step and len(pending) >= self._compact_every:
                self._versions.commit(step, self.current)

    def last_step(self) -> str:
        """Return the latest step name, or an empty string if there is none. Runs no Spark job."""
        return max([*self._changes.steps(), *self._versions.steps()], default="")

    def current(
        self,
        before: str = _END,
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return the state now or ``before`` a step, applying ``key_filter`` before the merge."""
        version, base_state = self._versions.latest_step(before, self._initial)
        if not (pending := self._changes.steps(version, before)):
            return key_filter(base_state)
        changes = key_filter(self._changes.load(pending))
        is_latest = F.col("as_of") == F.max("as_of").over(
            Window.partitionBy(*self._keys)
        )
        latest_changes = changes.withColumn("is_newest", is_latest).filter("is_newest")
        unchanged = key_filter(base_state).join(changes, self._keys, "left_anti")
        return latest_changes.select(base_state.columns).unionByName(unchanged)
