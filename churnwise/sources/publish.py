"""Versioned, append-only publication of result tables.

A publish writes the data into a fresh folder ``<target>/v<n>-<token>`` and
only then appends one row to ``<target>/_commits``.  Readers take the highest
committed version, so a write that stops half-way is never visible, earlier
versions stay readable, and nothing that exists is ever deleted or
overwritten.  "Replacing" a table is publishing its next version.

A table can also be kept in partition folders (``publish_parts``).  Its
versions are lists of folders, so a new version writes only the partitions
that changed and shares all others with the version before it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.session import output_dir, work_dir

_COMMITS = T.StructType([
    T.StructField("version", T.IntegerType(), False),
    T.StructField("folder", T.StringType(), False),
    T.StructField("format", T.StringType(), False),
    T.StructField("run_date", T.DateType(), True),
    T.StructField("committed_at", T.TimestampNTZType(), False),
    T.StructField("batch_id", T.LongType(), True),
    T.StructField("measures", T.StringType(), True),
    T.StructField("schema", T.StringType(), True),
])

# Format name of versions that list partition folders, and the columns of such a list.
PARTS = "parts"
_PARTS = T.StructType([T.StructField("value", T.StringType(), False), T.StructField("folder", T.StringType(), False)])
_NULL_PART = "__HIVE_DEFAULT_PARTITION__"


def read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A log that rows are appended to; empty before its first row.  Any other fault is raised."""
    try:
        return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def append_log(spark: SparkSession, path: str, schema: T.StructType, rows: list) -> None:
    """Add ``rows`` to the log at ``path`` in a folder of their own, so that several jobs can write at once."""
    folder = f"{path}/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(folder)


def commits(spark: SparkSession, target: str) -> DataFrame:
    """The commit log of ``target``; empty when nothing was published yet."""
    return read_log(spark, f"{target}/_commits", _COMMITS)


def latest_commit(spark: SparkSession, target: str) -> dict | None:
    """Version, folder and run date of the newest committed version (a one-row aggregate)."""
    row = commits(spark, target).orderBy(F.desc("version"), F.desc("committed_at")).limit(1).collect()
    return row[0].asDict() if row else None


def commit(spark: SparkSession, target: str, version: int, folder: str, fmt: str,
           run_date: dt.date | None = None, batch_id: int | None = None, measures: dict | None = None,
           schema: T.StructType | None = None) -> None:
    """Append the commit row that makes ``folder`` the given version of ``target``."""
    row = [(version, folder, fmt, run_date, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), batch_id,
            None if measures is None else json.dumps(measures, default=str), None if schema is None else schema.json())]
    append_log(spark, f"{target}/_commits", _COMMITS, row)


def publish(df: DataFrame, target: str, fmt: str = "parquet", partition_by: list[str] | None = None,
            options: dict[str, str] | None = None, run_date: dt.date | None = None,
            batch_id: int | None = None, measures: dict[str, Column] | None = None) -> int:
    """Write ``df`` as the next version of ``target`` and commit it; returns the version.

    ``batch_id`` records which stream batch produced the version, so a
    replayed batch can tell that its output is already committed.
    ``measures`` are aggregates taken while the rows are written, at no
    further pass; ``measured`` returns them.
    """
    spark = df.sparkSession
    df, seen = observed(df, measures)
    last = latest_commit(spark, target)
    version = 1 if last is None else last["version"] + 1
    folder = f"{target}/v{version}-{uuid.uuid4().hex[:12]}"
    writer = df.write.format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(folder)
    commit(spark, target, version, folder, fmt, run_date, batch_id, seen())
    return version


def observed(df: DataFrame, measures: dict[str, Column] | None) -> tuple[DataFrame, Callable[[], dict | None]]:
    """``df`` with aggregates that its next action fills, and the function that returns them afterwards."""
    if not measures:
        return df, lambda: None
    watch = Observation()
    return df.observe(watch, *[c.alias(name) for name, c in measures.items()]), lambda: watch.get


def measured(spark: SparkSession, target: str) -> dict:
    """The measures and notes kept with the newest version of ``target``; dates as ISO text."""
    last = latest_commit(spark, target)
    return json.loads(last["measures"]) if last and last["measures"] else {}


def publish_parts(df: DataFrame, target: str, by: str, replaced: list | None = None,
                  measures: dict[str, Column] | None = None, notes: dict[str, str] | None = None) -> int:
    """Publish the next version of a table that has one folder per value of ``by``: a date, whole number or text.

    Without ``replaced``, ``df`` is the whole table.  With it, ``df`` holds all
    rows of just those values (a value without rows is emptied), and the new
    version takes every other folder from the last one, unread.  Empty texts
    fail, as a folder name cannot tell them from NULL.  ``notes`` are kept
    beside the measures.
    """
    kind = df.schema[by].dataType
    if not isinstance(kind, (T.DateType, T.IntegerType, T.LongType, T.StringType)):
        raise ValueError(f"partition column {by!r} must be a date, a whole number or text")
    spark, fields = df.sparkSession, list(df.schema.fields)
    last = latest_commit(spark, target)
    kept = []
    if last is not None and replaced is not None:
        if last["format"] != PARTS:
            raise ValueError(f"{target} is not kept in partition folders")
        gone = {_NULL_PART if v is None else str(v) for v in replaced}
        kept = [(r["value"], r["folder"]) for r in _parts(spark, last) if r["value"] not in gone]
        fields += [f for f in T.StructType.fromJson(json.loads(last["schema"])) if f.name not in df.columns]
    # Named like a partition, so that folders of several loads read as one dataset.
    load = f"{target}/load=p{uuid.uuid4().hex[:12]}"
    df, seen = observed(df, measures)
    if isinstance(kind, T.StringType):
        df = df.withColumn(by, F.when(F.col(by) == "", F.raise_error(F.lit(f"empty text in {by}"))).otherwise(F.col(by)))
    df.write.partitionBy(by).parquet(load)
    # Lists the files without opening them.
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(load)
    names = files.select(F.element_at(F.split("path", "/"), -2).alias("name")).distinct().collect()
    written = [r["name"] for r in names if r["name"].startswith(f"{by}=")]
    parts = kept + [(unquote(name.removeprefix(f"{by}=")), f"{load}/{name}") for name in written]
    version = 1 if last is None else last["version"] + 1
    listing = f"{target}/v{version}-{uuid.uuid4().hex[:12]}"
    spark.createDataFrame(parts, _PARTS).coalesce(1).write.parquet(listing)
    commit(spark, target, version, listing, PARTS, measures={**(notes or {}), **(seen() or {})}, schema=T.StructType(fields))
    return version


def _parts(spark: SparkSession, commit: dict) -> list:
    """Value and folder of every partition of a version: as many rows as partitions."""
    return spark.read.schema(_PARTS).parquet(commit["folder"]).collect()


def read_latest(spark: SparkSession, target: str, schema: T.StructType | None = None,
                options: dict[str, str] | None = None) -> DataFrame:
    """The newest committed version of ``target``."""
    last = latest_commit(spark, target)
    if last is None:
        raise FileNotFoundError(f"nothing committed under {target}")
    return read_version(spark, last, schema, options)


def read_version(spark: SparkSession, commit: dict, schema: T.StructType | None = None,
                 options: dict[str, str] | None = None) -> DataFrame:
    if commit["format"] == PARTS:
        known = T.StructType.fromJson(json.loads(commit["schema"]))
        folders = [r["folder"] for r in _parts(spark, commit)]
        if not folders:
            return spark.createDataFrame([], schema or known)
        base = folders[0].rsplit("/load=", 1)[0]
        return (spark.read.schema(known).option("basePath", base).parquet(*folders)
                .select(*(schema or known).fieldNames()))
    reader = spark.read.format(commit["format"]).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(commit["folder"])


def read_numbered(spark: SparkSession, target: str, version: int) -> DataFrame:
    """A given committed version of ``target``."""
    rows = commits(spark, target).filter(F.col("version") == version).limit(1).collect()
    if not rows:
        raise FileNotFoundError(f"version {version} of {target} is not committed")
    return read_version(spark, rows[0].asDict())


def table_target(spark: SparkSession, root: str, name: str, *state: str) -> str:
    """Where the named result of the tables under ``root`` is published, in every job.

    ``state`` ties a result to more than its name, such as the version of its
    inputs or its settings: another state is another place.
    """
    key = hashlib.sha256("|".join([root.rstrip("/"), *state]).encode()).hexdigest()[:16]
    return f"{output_dir(spark)}/{name}/{key}"


def fresh_target(spark: SparkSession, name: str) -> str:
    """A new folder name under the session's shared work folder, for what only this job needs."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
