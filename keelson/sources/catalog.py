"""Making stored tables queryable by name: live names, snapshots, publishing.

* A *registered* name is a view over the newest committed version of a
  table; every later commit to that table location repoints it (names are
  recorded in a small ``_registered`` file at the location).
* A *snapshot* is a view over one committed, immutable version (its folder,
  or the data folders its manifest lists), so later loads, which always write
  new folders, never change it.  Nothing is copied.
* *Publishing* puts a branch's snapshot in a schema named after its repo and
  branch.  The name is sanitised to a valid identifier and suffixed with a
  short hash of the exact pair, so distinct pairs never share a schema.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import SparkSession

from keelson.sources.store import Layout, current_version, read_text, version_sql, write_text

_REGISTRY = "_registered"


def quote(name: str) -> str:
    """Backtick-quote each part of a dotted table name."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def branch_schema(repo: str, branch: str, prefix: str = "data_quality", namespace: str = "") -> str:
    """A valid, collision-free schema name for a repo and branch.

    ``namespace`` (the store's root) keeps two stores sharing one catalog
    apart.
    """
    def clean(s: str) -> str:
        return re.sub(r"[^a-z0-9_]", "_", s.lower())

    digest = hashlib.sha1(f"{namespace}\x00{repo}\x00{branch}".encode()).hexdigest()[:8]
    return f"{prefix}_{clean(repo)}_{clean(branch)}_{digest}"


def register_table(spark: SparkSession, layout: Layout, table: str, name: str) -> str:
    """Make ``table`` as ``layout`` sees it queryable as ``name``.

    An existing name is left as it is.  The name follows every later commit
    to the table's location in this layout.
    """
    path = layout.resolve(spark, table)
    if path is None:
        raise FileNotFoundError(f"table {table} has no stored contents")
    if spark.catalog.tableExists(name):
        return name  # an existing name is left pointing where it points
    spark.sql(f"CREATE VIEW IF NOT EXISTS {quote(name)} AS {version_sql(spark, path)}")
    own = layout.location(table)
    _add_line(spark, f"{own}/{_REGISTRY}", name)
    if not layout.is_production:
        # Until the branch's first write the name follows production.
        _add_line(spark, f"{layout.production_location(table)}/{_REGISTRY}", f"{name}\t{own}")
    return name


def _add_line(spark: SparkSession, path: str, line: str) -> None:
    lines = (read_text(spark, path) or "").splitlines()
    if line not in lines:
        write_text(spark, path, "\n".join([*lines, line]) + "\n")


def repoint_registered(spark: SparkSession, location: str, path: str) -> None:
    """Point every name registered on ``location`` at the folder ``path``, but
    for names of branches that have contents of their own."""
    for line in (read_text(spark, f"{location}/{_REGISTRY}") or "").splitlines():
        name, _, branch = line.partition("\t")
        if branch and current_version(spark, branch) is not None:
            continue
        if spark.catalog.tableExists(name):
            spark.sql(f"CREATE OR REPLACE VIEW {quote(name)} AS {version_sql(spark, path)}")


def snapshot_table(spark: SparkSession, layout: Layout, table: str, name: str) -> str:
    """Replace the view ``name`` with ``table``'s current contents in ``layout``."""
    path = layout.resolve(spark, table)
    if path is None:
        raise FileNotFoundError(f"table {table} has no stored contents")
    spark.sql(f"CREATE OR REPLACE VIEW {quote(name)} AS {version_sql(spark, path)}")
    return name


def publish_branch_table(spark: SparkSession, layout: Layout, table: str, catalog: str | None = None) -> str:
    """Register the branch's live table and publish a snapshot of it.

    The live name is ``<schema>_live.<table>`` and the snapshot
    ``<schema>.<table>``, with ``<schema>`` from :func:`branch_schema`.
    Both are in ``catalog``, by default the session's current one.  Returns the
    snapshot's name.
    """
    if layout.is_production:
        raise ValueError("only a branch is published")
    schema = branch_schema(layout.repo, layout.branch, namespace=layout.root or "")
    if catalog:
        schema = f"{catalog}.{schema}"
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quote(schema)}")
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quote(schema + '_live')}")
    register_table(spark, layout, table, f"{schema}_live.{table}")
    return snapshot_table(spark, layout, table, f"{schema}.{table}")
