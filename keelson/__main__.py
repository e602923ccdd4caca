"""Command line: run a load, a star refresh or an audit.

    python -m keelson refresh --inputs DIR --root DIR [--repo R --branch B] [--run-id ID] [--only T ...]
    python -m keelson load TABLE --inputs DIR --root DIR [--repo R --branch B]
    python -m keelson audit --inputs DIR --root DIR --repo R --branch B [--tables T ...]
    python -m keelson refresh-and-audit --inputs DIR --root DIR [--repo R --branch B]

Feeds and lookups are Parquet unless named with their format, as in
``--formats yellow_trips=csv zone_lookup=json``.

Prints the action counts or the audit rows.  Use ``spark-submit -m`` style
launching on a cluster, where ``--root`` is a shared folder.
"""

from __future__ import annotations

import argparse
import sys

from keelson import specs
from keelson.plans import audit, loads
from keelson.session import build_session
from keelson.sources.store import Layout


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="keelson")
    parser.add_argument("command", choices=["refresh", "load", "audit", "refresh-and-audit"])
    parser.add_argument("table", nargs="?", help="table to load (for 'load')")
    parser.add_argument("--inputs", required=True, help="input zone folder")
    parser.add_argument("--root", required=True, help="store folder for production and branches")
    parser.add_argument("--repo")
    parser.add_argument("--branch")
    parser.add_argument("--run-id")
    parser.add_argument("--tables", nargs="*", help="tables to audit (default all)")
    parser.add_argument("--only", nargs="*", help="tables to refresh (default all)")
    parser.add_argument("--suites", default=audit.SUITES_DIR, help="folder of the branch's check suites")
    parser.add_argument("--job-id", help="id that ties the audit log's rows to a scheduler's run")
    parser.add_argument("--formats", nargs="*", default=[], metavar="TABLE=FORMAT", help="inputs that aren't Parquet")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    spark = build_session(args.master) if args.master else build_session()
    layout = Layout(args.inputs, args.root, args.repo, args.branch, dict(f.split("=", 1) for f in args.formats))
    if args.command == "load":
        if args.table not in specs.SPECS:
            parser.error(f"unknown table {args.table}; one of {sorted(specs.SPECS)}")
        result = loads.load_table(spark, layout, specs.SPECS[args.table], run_id=args.run_id)
        print(result.table, result.status, result.counts or result.error)
        return 0 if result.status == "ok" else 1
    if args.command == "refresh":
        for r in loads.run_refresh(spark, layout, run_id=args.run_id, only=args.only):
            print(r.table, r.status, r.counts)
        return 0
    checked = {"job_id": args.job_id, "suite_dir": args.suites}
    if args.command == "audit":
        rows = audit.audit(spark, layout, args.tables or "all", **checked).collect()
    else:
        loads.run_refresh(spark, layout, run_id=args.run_id)
        rows = [] if layout.is_production else audit.audit(spark, layout, "all", **checked).collect()
    for row in rows:
        print(row.table_name, row.status)
    return 0


if __name__ == "__main__":
    sys.exit(main())
