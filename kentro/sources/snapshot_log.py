"""Worker logs that list a model's highest-weight centers on one line, by ascending weight::

    2025-05-06 16:20:20,267 INFO  logger - 7.kms: [[1.0, 2.0], [3.0, 4.5]] [5, 9]

The name before the colon is the gauge. The list of weights is optional.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kentro.functions.formatting import format_array, format_vector
from kentro.functions.parsing import NUMBER
from kentro.functions.vectors import is_valid
from kentro.plans.lineage import materialize, with_column_once
from kentro.plans.skew import skew_safe_left_join
from kentro.sources.lines import with_line_numbers, read_lines, scan_text
from kentro.sources.steps import StepTable

# The fixed parts of a snapshot line, and the header of each snapshot in a centroid report.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss,SSS"
LOGGER = "kentro.snapshots"
GAUGE_SUFFIX = ".kms"
REPORT_HEADER = "=======Centroids======="
# Repeat marker: followed by the name of an earlier step, it repeats all snapshots of that step.
REPEAT_MESSAGE = "same snapshots as in step "

_VECTOR_PATTERN = rf"\[ *+{NUMBER} *+(?:, *+{NUMBER} *+)*+\]"
_VECTOR_LIST_PATTERN = rf"\A\[{_VECTOR_PATTERN}(?: *+, *+{_VECTOR_PATTERN})*+\]"
_WEIGHT_PATTERN = r" *+[+-]?+[0-9]++ *+"
_WEIGHT_LIST_PATTERN = rf"\A \[({_WEIGHT_PATTERN}(?:,{_WEIGHT_PATTERN})*+)\]"
_TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}"
_GAUGE_PATTERN = r"(?s)\A(?>.*? - )(.*?): "
_REPEAT_PATTERN = rf"{_TIMESTAMP_PATTERN} INFO  {LOGGER} - {REPEAT_MESSAGE}(\w+)\z"


def filter_snapshot_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that contain the start of a vector list, including malformed ones."""
    return lines.filter(F.col("line").contains("[["))


def _parse_timestamp(line: Column) -> Column:
    return F.translate(
        F.regexp_extract(line, _TIMESTAMP_PATTERN, 0), ",", "."
    ).try_cast("timestamp_ntz")


def parse_snapshots(lines: DataFrame) -> DataFrame:
    """Add ``snapshot_ts``, ``gauge``, ``centers`` and ``weights`` to snapshot lines.

    Fields missing from a line are null. Null ``centers`` indicate a malformed snapshot.
    """
    line = F.col("line")
    payload = F.substr(line, F.instr(line, "[["))
    lines = with_column_once(
        lines, "_list", F.regexp_extract(payload, _VECTOR_LIST_PATTERN, 0)
    )

    vector_texts = F.split(F.btrim("_list", F.lit("[]")), r"\] *, *\[")
    vectors = F.transform(
        vector_texts, lambda text: F.split(text, ",").cast("array<double>")
    )
    lines = with_column_once(lines, "_vectors", F.when(F.col("_list") != "", vectors))

    weight_text = F.regexp_extract(
        F.substr(payload, F.length("_list") + 1), _WEIGHT_LIST_PATTERN, 1
    )
    lines = with_column_once(
        lines, "_weights", F.split(weight_text, ",").try_cast("array<bigint>")
    )
    has_valid_weights = (F.size("_weights") == F.size("_vectors")) & F.forall(
        "_weights", F.isnotnull
    )

    return lines.withColumns(
        {
            "snapshot_ts": _parse_timestamp(line),
            "gauge": F.when(
                line.rlike(_GAUGE_PATTERN), F.regexp_extract(line, _GAUGE_PATTERN, 1)
            ),
            "centers": F.when(F.forall("_vectors", is_valid), F.col("_vectors")),
            "weights": F.when(has_valid_weights, F.col("_weights")),
        }
    ).drop("_list", "_vectors", "_weights")


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Deduplicate and parse the snapshot rows of a line table or a directory of log files."""
    return parse_snapshots(filter_snapshot_lines(read_lines(spark, path)).distinct())


def get_valid_snapshots(parsed: DataFrame) -> DataFrame:
    """Return one row per valid snapshot."""
    return parsed.filter("centers IS NOT NULL").select(
        "line_id", "snapshot_ts", "gauge", "centers", "weights"
    )


def filter_malformed_snapshots(parsed: DataFrame) -> DataFrame:
    """Return the lines whose snapshot is truncated or contains invalid vectors."""
    return parsed.filter("centers IS NULL").select("line_id", "file_name", "line")


def format_snapshot_messages(snapshots: DataFrame) -> DataFrame:
    """Return each model's ``n_centers`` and ``message``, e.g. ``7.kms: [[1.0], [3.0, 4.5]] [5, 9]``."""
    message = F.concat(
        F.col("model_key").cast("string"),
        F.lit(f"{GAUGE_SUFFIX}: "),
        format_array(F.transform("centers", format_vector)),
        F.lit(" "),
        F.col("weights").cast("string"),
    )
    return snapshots.select(
        "model_key", F.size("centers").alias("n_centers"), message.alias("message")
    )


def format_log_line(timestamp: Column, message: Column, level: str = "INFO") -> Column:
    """Prefix a message with its timestamp, log level and logger name."""
    return F.concat(
        F.date_format(timestamp, TIME_FORMAT), F.lit(f" {level:5} {LOGGER} - "), message
    )


class SnapshotLog(StepTable):
    """A text step table in which one ``REPEAT_MESSAGE`` can reference any number of snapshots.

    Storage grows with how often the snapshots change, not how often they are logged.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, "line string", file_format="text")

    def _stored(self, steps: list[str]) -> DataFrame:
        step = F.regexp_extract("_metadata.file_path", r"step=([^/]*)/[^/]*\z", 1)
        return self.load(steps).select("line", step.alias("step"))

    def _repeats(self, steps: list[str]) -> DataFrame:
        """Return each ``repeat`` marker in ``steps`` with the ``source`` step it references."""
        source_step = F.regexp_extract("line", _REPEAT_PATTERN, 1).alias("source")
        lines = self.load(steps).filter(F.col("line").rlike(_REPEAT_PATTERN))
        return materialize(lines.select(source_step, F.col("line").alias("repeat")))

    def read(self, *bounds: str, **named_bounds: str) -> DataFrame:
        """Read every ``line`` of the selected :meth:`steps`, expanding repeat markers."""
        steps = self.steps(*bounds, **named_bounds)
        sources = filter_snapshot_lines(self._stored(self.steps())).withColumnRenamed(
            "step", "source"
        )
        repeated = skew_safe_left_join(
            sources, self._repeats(steps), ["source"], "line"
        ).dropna(subset="repeat")
        line = F.overlay("line", F.regexp_extract("repeat", _TIMESTAMP_PATTERN, 0), 1)
        return (
            self.load(steps)
            .filter(~F.col("line").rlike(_REPEAT_PATTERN))
            .union(repeated.select(line))
        )

    def snapshots(self) -> DataFrame:
        """Return ``snapshot_ts``, ``gauge``, ``centers`` and ``weights`` for every logged snapshot.

        These are the same snapshots as in :meth:`read`, but repeated ones are parsed only once.
        """
        steps = self.steps()
        repeats = self._repeats(steps).withColumnRenamed("source", "step")
        occurrences = repeats.unionByName(
            repeats.select("step").distinct(), allowMissingColumns=True
        )
        parsed = parse_snapshots(filter_snapshot_lines(self._stored(steps))).drop(
            "line"
        )
        timestamp = F.coalesce(_parse_timestamp(F.col("repeat")), "snapshot_ts").alias(
            "snapshot_ts"
        )
        return skew_safe_left_join(parsed, occurrences, ["step"], "gauge").select(
            timestamp, "gauge", "centers", "weights"
        )


def format_report_block(centroids: Column, *title: Column | str) -> Column:
    """Format a header and one line per centroid as a single string, so they stay together."""
    header = F.concat_ws(" ", F.lit(REPORT_HEADER), *title)
    return F.concat_ws("\n", header, F.transform(centroids, format_vector))


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``centroid`` in a report, with its 1-based ``block_no`` and its ``cluster_id``."""
    counters = {
        "line_id": F.lit(True),
        "centroid_no": ~F.col("line").startswith(REPORT_HEADER),
    }
    lines = with_line_numbers(scan_text(spark, path), path, counters).filter(
        "centroid_no IS NOT NULL"
    )
    n_headers = F.col("line_id") - F.col("centroid_no")
    row_number = F.row_number().over(Window.partitionBy(n_headers).orderBy("line_id"))
    centroid = F.split(F.btrim("line", F.lit("[]")), ",").cast("array<double>")
    return lines.select(n_headers, row_number - 1, centroid).toDF(
        "block_no", "cluster_id", "centroid"
    )
