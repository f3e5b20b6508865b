"""The landing zone: NDJSON objects under
``source=<src>/org=<org>/year=/month=/day=/hour=/<object>.ndjson``.

A landing zone reaches the jobs as a *lines* DataFrame with columns
``file_key, line_no, line, landed_at``: either the ``landed_lines`` table or
the NDJSON files themselves, read by :func:`read_ndjson_objects`.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.config import DEFAULT_PREFIX
from eventide.functions.json import event_fields, is_object, parse_items
from eventide.functions.text import (
    NDJSON_SUFFIX,
    is_ndjson_key,
    strip_line,
    under_prefix,
)


# Renames that wait for the storage at the same time.
MOVES_AT_ONCE = 8


def _bad_line_error(file_key: Column, line_no: Column) -> Column:
    return F.raise_error(F.concat(
        F.lit("malformed NDJSON line (not a JSON object) in object "),
        file_key, F.lit(" line "), line_no.cast("string"),
    ))


def parsed_event_lines(lines: DataFrame, prefix: str = DEFAULT_PREFIX,
                       keep_blank: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every non-blank line of the ``.ndjson`` objects under ``prefix``
    (with ``keep_blank``, blank lines too, as an empty ``event``).

    Columns: ``file_key, line_no, landed_at, event`` (the stripped text) and
    ``fields`` (the parsed event struct). A line that is not a JSON object
    raises an error naming its object and line when the rows are computed.
    One ``from_json`` per line serves both the check and the field access.
    ``carry`` names further input columns to keep.
    """
    stripped = strip_line(F.col("line"))
    kept = (
        lines
        .where(under_prefix(F.col("file_key"), prefix) & is_ndjson_key(F.col("file_key")))
        .select("file_key", "line_no", "landed_at", *carry, stripped.alias("event"))
    )
    if not keep_blank:
        kept = kept.where(F.col("event") != "")
    parsed = kept.withColumn("items", parse_items(F.col("event")))
    ok = is_object(F.col("event"), F.col("items")) | (F.col("event") == "")
    return parsed.select(
        "file_key", "line_no", "landed_at", *carry,
        F.when(ok, F.col("event"))
        .otherwise(_bad_line_error(F.col("file_key"), F.col("line_no")).cast("string"))
        .alias("event"),
        event_fields(F.col("items")).alias("fields"),
    )


def scan_ndjson(lines: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """One row per event line of the ``.ndjson`` objects under ``prefix``:
    ``file_key, line_no, event``. Blank lines are skipped; repeated lines are
    kept; a non-object line fails the scan naming its object and line."""
    return parsed_event_lines(lines, prefix).select("file_key", "line_no", "event")


def landed_objects(lines: DataFrame, prefix: str = "") -> DataFrame:
    """Distinct ``.ndjson`` object keys under ``prefix`` with their landing time
    (the largest for the key) and non-blank line count."""
    return (
        lines
        .where(under_prefix(F.col("file_key"), prefix) & is_ndjson_key(F.col("file_key")))
        .groupBy("file_key")
        .agg(
            F.max("landed_at").alias("landed_at"),
            F.count_if(strip_line(F.col("line")) != "").alias("event_count"),
        )
    )


def new_objects(lines: DataFrame, loaded_files: DataFrame, prefix: str = "") -> DataFrame:
    """Landed ``.ndjson`` objects absent from the loader's checkpoint
    (exact, case-sensitive key match): ``file_key, landed_at, event_count``."""
    loaded = loaded_files.select("file_key").where(F.col("file_key").isNotNull())
    return landed_objects(lines, prefix).join(loaded, "file_key", "left_anti")


def load_new_files(lines: DataFrame, loaded_files: DataFrame, prefix: str = "") -> DataFrame:
    """The objects a restarted load takes: ``file_key, event_count``."""
    return new_objects(lines, loaded_files, prefix).select(
        "file_key", F.col("event_count").cast("bigint").alias("event_count"))


# ---------------------------------------------------------------------------
# NDJSON files on storage
# ---------------------------------------------------------------------------

def write_ndjson_objects(lines: DataFrame, root: str) -> None:
    """Write landed lines (``file_key, line_no, line``) as NDJSON text files,
    each at ``<root>/<file_key>`` with its lines in ``line_no`` order.

    Spark writes the files under a hidden folder; each is then renamed to its
    key, so an object appears whole or not at all. An object of the same key is
    replaced.
    """
    spark = lines.sparkSession
    attempt = f"{root.rstrip('/')}/_written/{uuid.uuid4().hex}"
    # Sorting by the folder column first, then the line number, satisfies
    # the writer's own ordering, so it keeps the lines in this order.
    (
        lines.repartition("file_key").sortWithinPartitions("file_key", "line_no")
        .select("file_key", "line").write.partitionBy("file_key").text(attempt)
    )
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    path = hadoop.Path
    fs = path(attempt).getFileSystem(conf)
    files = hadoop.FileContext.getFileContext(fs.makeQualified(path(attempt)).toUri(), conf)
    overwrite = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    overwrite[0] = hadoop.Options.Rename.OVERWRITE

    def move(written) -> None:
        source = written.getPath()
        target = path(f"{root.rstrip('/')}/{unquote(source.getParent().getName().split('=', 1)[1])}")
        fs.mkdirs(target.getParent())
        # A rename that replaces is many times slower on some storages, so only a landed key gets it.
        if fs.exists(target) or not fs.rename(source, target):
            files.rename(fs.makeQualified(source), fs.makeQualified(target), overwrite)

    # One rename an object: an ingest run lands at most one object a poll.
    with ThreadPoolExecutor(MOVES_AT_ONCE) as pool:
        list(pool.map(move, fs.globStatus(path(f"{attempt}/file_key=*/part-*"))))


def _key_below(spark: SparkSession, root: str) -> Column:
    """The key of a file below ``root``, from the file's metadata."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(path)
    below = len(fs.makeQualified(path).toUri().getPath()) + 2
    name = F.url_decode(F.regexp_replace(F.regexp_replace("_metadata.file_path", r"\+", "%2B"), r"^[a-zA-Z0-9+.-]+:(//[^/]*)?(?=/)", ""))
    return F.substring(name, below, 2**31 - 1).alias("file_key")


def _literal(path: str) -> str:
    """A path for a reader that takes patterns, with its special characters escaped."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def read_ndjson_objects(spark: SparkSession, root: str, keys: list[str] | None = None) -> DataFrame:
    """The ``.ndjson`` files under ``root`` as landed lines: all, or only those with the given keys.

    Each file is read whole (an object holds at most a few hundred events, the
    API's page limit) and split into lines, so line numbers come from the file
    itself without a shuffle. Returns ``file_key, line_no, line, landed_at``:
    the path below ``root`` and the file's modification time.
    """
    key = _key_below(spark, root)
    paths = [root] if keys is None else [_literal(f"{root}/{k}") for k in keys]
    if not paths:
        return spark.createDataFrame([], "file_key string, line_no int, line string, landed_at timestamp")
    files = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", f"*{NDJSON_SUFFIX}").text(paths, wholetext=True)
    # A final newline ends the last line; it does not start an empty one.
    body = F.regexp_replace("value", r"\n\z", "")
    return files.select(
        key, F.col("_metadata.file_modification_time").alias("landed_at"), F.posexplode(F.split(body, "\n")).alias("pos", "line"),
    ).select("file_key", (F.col("pos") + 1).cast("int").alias("line_no"), "line", "landed_at")


def list_ndjson_objects(spark: SparkSession, root: str, since: dt.date | None = None) -> DataFrame:
    """``file_key, landed_at`` of the ``.ndjson`` files under ``root``, without opening any.

    With ``since``, only the folders of that day and later ones are listed.
    """
    key = _key_below(spark, root)
    folders = [root]
    if since is not None:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/source=*/org=*/year=*/month=*/day=*")
        found = [f.getPath().toString() for f in path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []]
        day = lambda folder: "-".join(part.split("=", 1)[1] for part in folder.split("/")[-3:])
        folders = [_literal(f) for f in found if day(f) >= since.isoformat()]
    if not folders:
        return spark.createDataFrame([], "file_key string, landed_at timestamp")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", f"*{NDJSON_SUFFIX}")
    return files.load(folders).select(key, F.col("modificationTime").alias("landed_at"))


def loaded_lines(lines: DataFrame, loaded_files: DataFrame) -> DataFrame:
    """Only the lines of objects listed in the loader's checkpoint: the
    landing zone as the previous loads saw it."""
    keys = loaded_files.select("file_key").where(F.col("file_key").isNotNull())
    return lines.join(keys, "file_key", "left_semi")
