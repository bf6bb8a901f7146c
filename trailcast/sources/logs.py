"""Read and write experiment logs: a block of ranking metrics per try and a training line per epoch.

The parsers take one row per file (``log_path``, ``study``, ``log_text``) and never shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcast.functions import ColumnOrName
from trailcast.functions.numbers import is_finite
from trailcast.functions.ranking import METRICS
from trailcast.operators.cleaning import with_computed_columns
from trailcast.sources import files

# Try number i runs with seed 10 * i.
SEED_STEP = 10
# Each metric spans two lines of a block; the first line ends at this cutoff.
_LAST_CUTOFF_OF_LINE = 20

# Optional fields of a training line, mapping each output column to its label in the log.
EPOCH_LABELS = {
    "loss": "Loss",
    "val_loss": "Val loss",
    "train_accuracy": "Train Accuracy",
    "test_accuracy": "Test Accuracy",
    "hits_at_1": "Hits@1",
    "recall_at_2": "Recall@2",
}

_NUMBER = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
_BLANKS = r"[ \t\r\f\x0B]*+"
_ENTRY = (
    rf"(?<![^,\n]){_BLANKS}((?:{'|'.join(METRICS)})@\d+: {_NUMBER}){_BLANKS}(?![^,\n])"
)
_HEADER = rf"{_BLANKS}Try: (\d+),? Seed: (\d+){_BLANKS}(?![^\n])"


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file under a directory or glob as one row, with its parent directory name as ``study``."""
    logs = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    log_path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return logs.select(
        log_path.alias("log_path"),
        F.element_at(F.split(log_path, "/"), -2).alias("study"),
        F.col("value").alias("log_text"),
    )


def _extract_entries(text: ColumnOrName) -> Column:
    return F.regexp_extract_all(text, F.lit(_ENTRY))


def _parse_entry(entry: Column) -> Column:
    """Parse a ``metric@k: number`` string into a struct of ``metric``, ``k`` and ``metric_value``."""
    cutoff = F.substring_index(F.substring_index(entry, ":", 1), "@", -1)
    return F.struct(
        F.substring_index(entry, "@", 1).alias("metric"),
        cutoff.try_cast("int").alias("k"),
        F.substring_index(entry, " ", -1).try_cast("double").alias("metric_value"),
    )


def _is_in_range(entry: Column) -> Column:
    return entry.k.isNotNull() & is_finite(entry.metric_value)


def parse_metric_values(logs: DataFrame) -> DataFrame:
    """Return one row per metric entry: ``log_path``, ``study``, ``metric``, ``k`` and ``metric_value``."""
    raw_entries = logs.select(
        "log_path", "study", F.explode(_extract_entries("log_text")).alias("text")
    )
    entries = with_computed_columns(raw_entries, entry=_parse_entry(F.col("text")))
    return entries.filter(_is_in_range(F.col("entry"))).select(
        "log_path", "study", "entry.*"
    )


def parse_metric_entries(logs: DataFrame) -> DataFrame:
    """Return one row per metric entry, numbered in file order, with the try and seed of the preceding header."""

    def parse_block(block: Column) -> Column:
        return F.struct(
            F.regexp_extract(block, rf"\A{_HEADER}", 1).try_cast("int").alias("try_no"),
            F.regexp_extract(block, rf"\A{_HEADER}", 2)
            .try_cast("bigint")
            .alias("run_seed"),
            F.filter(
                F.transform(_extract_entries(block), _parse_entry), _is_in_range
            ).alias("entries"),
        )

    def add_header_to_entries(block: Column) -> Column:
        header = block.try_no.alias("try_no"), block.run_seed.alias("run_seed")
        return F.transform(
            block.entries, lambda entry: F.struct(*header, entry.alias("entry"))
        )

    blocks = F.transform(F.split("log_text", rf"\n(?={_HEADER})"), parse_block)
    entries = logs.select(
        "log_path", F.posexplode(F.flatten(F.transform(blocks, add_header_to_entries)))
    )
    entry_no = (F.col("pos") + 1).alias("entry_no")
    return entries.select(
        "log_path", entry_no, "col.try_no", "col.run_seed", "col.entry.*"
    )


def parse_epoch_lines(logs: DataFrame) -> DataFrame:
    """Return one row per ``Epoch:`` line, with a column for each of ``EPOCH_LABELS``."""

    def extract_value(label: str) -> Column:
        # A missing label yields an empty string. Convert it to null first, because failed casts are slow.
        return F.nullif(
            F.regexp_extract("line", f"{label}: ({_NUMBER})?", 1), F.lit("")
        ).try_cast("double")

    patterns = {**EPOCH_LABELS, "hits_at_1": "[Hh]its@1"}
    lines = logs.select(
        "log_path", F.posexplode(F.split("log_text", "\n")).alias("pos", "line")
    )
    return lines.filter(F.col("line").rlike(r"\AEpoch: \d")).select(
        "log_path",
        (F.col("pos") + 1).alias("line_no"),
        F.regexp_extract("line", r"(\d+)", 1).try_cast("int").alias("epoch_no"),
        *[extract_value(label).alias(name) for name, label in patterns.items()],
    )


def format_metric_log_lines(metrics: DataFrame) -> DataFrame:
    """Format the ``metric``, ``k`` and ``metric_value`` rows of each experiment and try as seven log lines."""
    metric_no = F.array_position(F.lit(list(METRICS)), F.col("metric"))
    line_no = (2 * metric_no + (F.col("k") > _LAST_CUTOFF_OF_LINE).cast("int")).cast(
        "int"
    )
    entry = F.struct(
        "k", F.format_string("%s@%d: %.6f", "metric", "k", "metric_value").alias("text")
    )
    blocks = metrics.groupBy("experiment", "try_no").agg(
        F.sort_array(
            F.collect_list(F.struct(line_no.alias("line_no"), entry.alias("entry")))
        ).alias("rows")
    )
    header = F.format_string(
        "Try: %d, Seed: %d", "try_no", F.col("try_no").cast("bigint") * SEED_STEP
    )
    body = F.transform(
        F.sequence(F.lit(2), F.lit(2 * len(METRICS) + 1)),
        lambda number: F.array_join(
            F.filter("rows", lambda row: row.line_no == number).entry.text, ", "
        ),
    )
    lines = blocks.select(
        "experiment", "try_no", F.posexplode(F.concat(F.array(header), body))
    )
    return lines.select(
        "experiment",
        "try_no",
        (F.col("pos") + 1).alias("line_no"),
        F.col("col").alias("line_text"),
    )


def write_metric_log_files(lines: DataFrame, path: str) -> None:
    """Write one file per experiment, seven lines per try, under ``path/experiment=<name>``."""
    sorted_lines = lines.repartition("experiment").sortWithinPartitions(
        "experiment", "try_no", "line_no"
    )
    sorted_lines.select("experiment", "line_text").write.mode("overwrite").partitionBy(
        "experiment"
    ).text(path)


def format_epoch_line(epoch_no: int, metrics: dict[str, float]) -> str:
    fields = [
        f"{label}: {metrics[name]:.6f}"
        for name, label in EPOCH_LABELS.items()
        if name in metrics
    ]
    return " ".join([f"Epoch: {epoch_no}", *fields])


def write_training_log(
    spark: SparkSession, history: list[dict[str, float]], path: str
) -> None:
    """Write one line per epoch, in the format that ``parse_epoch_lines`` reads."""
    files.write_text(
        spark,
        path,
        "".join(f"{format_epoch_line(*epoch)}\n" for epoch in enumerate(history)),
    )
