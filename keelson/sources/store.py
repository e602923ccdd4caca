"""Versioned table storage for production and isolated data branches.

Parquet has no ``MERGE`` and a plan must never overwrite the path it reads.
So each load writes its whole result to a new numbered folder under the
table's location, and Spark's ``_SUCCESS`` marker is the commit point:
readers take the highest numbered folder that has it.  A failed or stopped
load leaves only an uncommitted folder behind, so the stored table keeps its
previous contents.  Folder names also carry the id of the run that wrote
them, which lets a rerun of the same run skip loads it already committed.

A version of a partitioned table (the trip fact, by pick-up month) is a
small manifest instead: it lists one data folder per partition and carries
untouched partitions over from the previous version by reference, so a load
rewrites only the partitions it changes.  The manifest and then the marker
are written after all data, so the commit stays atomic.

A :class:`Layout` resolves a table in order: the branch's own copy once it
has one, else production's, else the seed copy in the input zone.  Writes go
only to the branch when one is given, else to production.  All file-system
calls go through Hadoop's ``FileSystem`` so object stores work as well.
"""

from __future__ import annotations

import json
import re
import urllib.parse
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from keelson import specs
from keelson.sources.files import read_files

_VERSION = re.compile(r"^v(\d{6,})(?:-(.+))?$")
_MARKER = "_SUCCESS"
MANIFEST = "_manifest.json"


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop(spark, path)
    return bool(fs.exists(p))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    fs, p = _hadoop(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file (for markers and registries)."""
    fs, p = _hadoop(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _hadoop(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


@dataclass(frozen=True)
class Version:
    number: int
    run_id: str | None
    path: str
    committed: bool


def _version_names(spark: SparkSession, location: str) -> list[tuple[int, str | None, str]]:
    found = []
    for name in list_dir(spark, location):
        m = _VERSION.match(name)
        if m:
            found.append((int(m.group(1)), m.group(2), f"{location}/{name}"))
    return sorted(found)


def versions(spark: SparkSession, location: str) -> list[Version]:
    """All version folders of a table location, oldest first."""
    return [
        Version(n, run, path, path_exists(spark, f"{path}/{_MARKER}"))
        for n, run, path in _version_names(spark, location)
    ]


def committed_run(spark: SparkSession, location: str, run_id: str) -> str | None:
    """The committed folder written under ``run_id``, if any (only folders
    of that run are probed for their marker)."""
    for _, run, path in reversed(_version_names(spark, location)):
        if run == run_id and path_exists(spark, f"{path}/{_MARKER}"):
            return path
    return None


def latest_committed(spark: SparkSession, location: str, accept) -> Version | None:
    """The newest committed version whose run id passes ``accept``."""
    for n, run, path in reversed(_version_names(spark, location)):
        if accept(run) and path_exists(spark, f"{path}/{_MARKER}"):
            return Version(n, run, path, True)
    return None


def current_version(spark: SparkSession, location: str) -> Version | None:
    """The newest committed version; markers are checked from the newest
    folder down, so a long history costs one listing and a few lookups."""
    for n, run, path in reversed(_version_names(spark, location)):
        if path_exists(spark, f"{path}/{_MARKER}"):
            return Version(n, run, path, True)
    return None


def write_version(
    df: DataFrame, location: str, run_id: str | None = None, on_commit=None
) -> str:
    """Write ``df`` as the next version of the table at ``location``.

    Returns the committed folder.  If the write fails, no committed version
    is added and the exception propagates.  ``on_commit`` runs after the
    commit with the new folder (used to repoint registered names).
    """
    spark = df.sparkSession
    existing = _version_names(spark, location)
    number = (existing[-1][0] + 1) if existing else 1
    suffix = f"-{_safe(run_id)}" if run_id else ""
    path = f"{location}/v{number:06d}{suffix}"
    df.write.mode("errorifexists").parquet(path)
    if not path_exists(spark, f"{path}/{_MARKER}"):
        write_text(spark, f"{path}/{_MARKER}", "")
    if on_commit is not None:
        on_commit(path)
    return path


def read_manifest(spark: SparkSession, path: str) -> dict | None:
    """The manifest of a partitioned version folder, or None for a plain one."""
    text = read_text(spark, f"{path}/{MANIFEST}")
    return None if text is None else json.loads(text)


def read_parts(spark: SparkSession, manifest: dict, keys=None) -> DataFrame:
    """The rows of a partitioned version, optionally only some partitions
    (partition pruning without a scan of the others)."""
    schema = T.StructType.fromJson(manifest["schema"])
    folders = [p["path"] for p in manifest["parts"] if keys is None or p["key"] in keys]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*folders)


def read_version(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a committed version folder, plain or partitioned."""
    manifest = read_manifest(spark, path)
    if manifest is None:
        return spark.read.parquet(path)
    return read_parts(spark, manifest)


def version_sql(spark: SparkSession, path: str) -> str:
    """A SQL query over the rows of a version folder (for views)."""
    def rel(p: str) -> str:
        return "parquet.`" + p.replace("`", "``") + "`"

    manifest = read_manifest(spark, path)
    if manifest is None:
        return f"SELECT * FROM {rel(path)}"
    schema = T.StructType.fromJson(manifest["schema"])
    cols = ", ".join("`" + f.name.replace("`", "``") + "`" for f in schema.fields)
    if not manifest["parts"]:
        nulls = ", ".join(
            f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields
        )
        return f"SELECT {nulls} WHERE false"
    return " UNION ALL ".join(f"SELECT {cols} FROM {rel(p['path'])}" for p in manifest["parts"])


def write_manifest_version(
    spark: SparkSession, location: str, manifest: dict, run_id: str | None = None, on_commit=None
) -> str:
    """Commit a partitioned version whose data folders are already written."""
    existing = _version_names(spark, location)
    number = (existing[-1][0] + 1) if existing else 1
    suffix = f"-{_safe(run_id)}" if run_id else ""
    path = f"{location}/v{number:06d}{suffix}"
    write_text(spark, f"{path}/{MANIFEST}", json.dumps(manifest))
    write_text(spark, f"{path}/{_MARKER}", "")
    if on_commit is not None:
        on_commit(path)
    return path


def stage_rows(rows: DataFrame, location: str) -> dict:
    """Write ``rows`` beside a table's versions and return their manifest.  No
    reader sees them until that is committed."""
    spark, folder = rows.sparkSession, f"{location}/data/{uuid.uuid4().hex}"
    rows.write.parquet(folder)
    n = spark.read.schema(rows.schema).parquet(folder).count()
    return {"schema": json.loads(rows.schema.json()), "parts": [{"key": None, "path": folder, "rows": n}]}


PART_COLUMN = "__part"
_NULL_PART = "__HIVE_DEFAULT_PARTITION__"


def write_partitions(
    df: DataFrame,
    location: str,
    part_key,
    keys: list,
    carried: list[dict],
    count_columns=(),
) -> tuple[dict, dict]:
    """Write ``df`` (the new contents of partitions ``keys``) under a fresh
    data folder of ``location`` and build the manifest listing those plus the
    ``carried`` parts of the previous version.  Nothing is committed yet.

    ``part_key`` is the column expression giving each row's partition key;
    ``count_columns`` are extra named aggregate expressions observed during
    the same write.  Returns (manifest, observed metrics).
    """
    from pyspark.sql import Observation
    from pyspark.sql import functions as F

    part = F.col(PART_COLUMN)
    obs = Observation(f"parts_{uuid.uuid4().hex[:8]}")
    keyed = df.withColumn(PART_COLUMN, part_key)
    observed = keyed.observe(
        obs,
        F.count(F.lit(1)).alias("__all"),
        *count_columns,
        *[F.count_if(part.eqNullSafe(F.lit(k))).alias(f"__rows_{i}") for i, k in enumerate(keys)],
    )
    data_dir = f"{location}/data/{uuid.uuid4().hex}"
    drop = [c for c in observed.columns if c.startswith("__drop_")]
    observed.drop(*drop).write.partitionBy(PART_COLUMN).parquet(data_dir)
    metrics = obs.get
    listed = sum(int(metrics[f"__rows_{i}"]) for i in range(len(keys)))
    if listed != int(metrics["__all"]):
        # Readers would never see the others, so nothing may be committed.
        raise ValueError(f"{int(metrics['__all']) - listed} rows lie outside the partitions {keys}")
    parts = list(carried)
    for i, k in enumerate(keys):
        n = int(metrics[f"__rows_{i}"])
        if n:
            folder = f"{data_dir}/{PART_COLUMN}={_NULL_PART if k is None else k}"
            parts.append({"key": k, "path": folder, "rows": n})
    parts.sort(key=lambda p: (p["key"] is None, p["key"] or ""))
    schema = df.drop(*drop).schema
    manifest = {"schema": json.loads(schema.json()), "parts": parts}
    return manifest, metrics


def _safe(part: str) -> str:
    return urllib.parse.quote(str(part), safe="")


@dataclass(frozen=True)
class Layout:
    """Where star tables live for one target: production or one branch.

    ``inputs`` is the shared input zone: raw feeds and lookups, plus the copy
    of each star table that production starts from.  ``root`` is the
    writable store for production tables, branches and the audit log; a
    layout without one can only read (previews).
    ``repo``/``branch`` both given select a branch; both absent select
    production.  A repo without a branch is rejected.  ``formats`` names the
    format of feeds and lookups that aren't Parquet, as in ``{"yellow_trips":
    "csv"}``; they lie in ``<table>.<format>`` and are read strictly.
    """

    inputs: str
    root: str | None = None
    repo: str | None = None
    branch: str | None = None
    formats: Mapping[str, str] = field(default_factory=dict, hash=False)

    def __post_init__(self) -> None:
        if (self.repo is None) != (self.branch is None):
            raise ValueError("a branch needs both a repo and a branch name")

    @property
    def is_production(self) -> bool:
        return self.repo is None

    def on_branch(self, repo: str | None, branch: str | None) -> Layout:
        return replace(self, repo=repo, branch=branch)

    def production(self) -> Layout:
        return replace(self, repo=None, branch=None)

    def input_path(self, name: str) -> str:
        return f"{self.inputs.rstrip('/')}/{name}.parquet"

    def _store(self) -> str:
        if self.root is None:
            raise ValueError("this layout has no writable store")
        return self.root.rstrip("/")

    def production_location(self, table: str) -> str:
        return f"{self._store()}/production/{table}"

    def location(self, table: str) -> str:
        """Where writes of ``table`` go for this layout."""
        if self.is_production:
            return self.production_location(table)
        return f"{self._store()}/branches/{_safe(self.repo)}/{_safe(self.branch)}/{table}"

    @property
    def audit_log_path(self) -> str:
        return f"{self._store()}/audit/data_quality_results"

    def resolve(self, spark: SparkSession, table: str) -> str | None:
        """Path of the contents this layout sees for ``table``, or None."""
        chain = []
        if self.root is not None:
            chain.append(self.location(table))
            if not self.is_production:
                chain.append(self.production_location(table))
        for location in chain:
            v = current_version(spark, location)
            if v is not None:
                return v.path
        seed = self.input_path(table)
        return seed if path_exists(spark, seed) else None

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        path = self.resolve(spark, table)
        if path is None:
            raise FileNotFoundError(f"table {table} has no stored contents")
        return read_version(spark, path)

    def read_input(self, spark: SparkSession, name: str) -> DataFrame:
        fmt = self.formats.get(name)
        if fmt is None:
            return spark.read.parquet(self.input_path(name))
        return read_files(spark, f"{self.inputs.rstrip('/')}/{name}.{fmt}", specs.INPUT_SCHEMAS[name], fmt)

    def write(self, df: DataFrame, table: str, run_id: str | None = None) -> str:
        """Commit ``df`` as the new contents of ``table`` for this layout."""
        from keelson.sources.catalog import repoint_registered

        location = self.location(table)
        return write_version(
            df, location, run_id, on_commit=lambda p: repoint_registered(df.sparkSession, location, p)
        )

    def write_manifest(self, spark: SparkSession, table: str, manifest: dict, run_id: str | None = None) -> str:
        """Commit a partitioned version of ``table`` for this layout."""
        from keelson.sources.catalog import repoint_registered

        location = self.location(table)
        return write_manifest_version(
            spark, location, manifest, run_id, on_commit=lambda p: repoint_registered(spark, location, p)
        )

    def committed_by(self, spark: SparkSession, table: str, run_id: str) -> str | None:
        """The folder of ``table`` that run ``run_id`` committed, if any."""
        return committed_run(spark, self.location(table), _safe(run_id))
