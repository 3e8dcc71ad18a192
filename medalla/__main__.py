"""Command line: ``python -m medalla <command> --input DIR [--output DIR]``.

Commands:
  publish   write staging and every curated relation under --output, print row counts
  refresh   like publish, as a new version that readers see once it is complete
  publish-runs  replace only the rows of --run-id (repeatable) in a published --output
  validate  validate a run (--run-id, default the latest) and exit 1 on failures
  sync      run the end-to-end sync of one run (--run-id) into --output
  job NAME  run a named job from ``medalla.jobs`` and print up to --limit rows
"""

from __future__ import annotations

import argparse
import sys

from medalla import jobs
from medalla.plans import publish, quality, sync
from medalla.session import build_session
from medalla.sources.tables import TableSet


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="medalla")
    p.add_argument("command", choices=["publish", "refresh", "publish-runs", "validate", "sync", "job"])
    p.add_argument("name", nargs="?")
    p.add_argument("--input", required=True)
    p.add_argument("--output")
    p.add_argument("--run-id", action="append")
    p.add_argument("--master")
    p.add_argument("--limit", type=int, default=50)
    a = p.parse_args(argv)
    spark = build_session(a.master)
    tables = TableSet(spark, a.input)
    if a.command in ("publish", "refresh"):
        if not a.output:
            p.error("--output is required")
        write = publish.refresh_published if a.command == "refresh" else publish.publish_curated_layer
        write(tables, a.output).show(100, truncate=False)
    elif a.command == "publish-runs":
        if not a.output or not a.run_id:
            p.error("--output and at least one --run-id are required")
        publish.publish_runs(tables, a.output, a.run_id).show(100, truncate=False)
    elif a.command == "validate":
        try:
            quality.validate_strict(tables, a.run_id[0] if a.run_id else None)
        except quality.ValidationFailed as e:
            print(f"validation failed: {e}", file=sys.stderr)
            return 1
        print("validation passed")
    elif a.command == "sync":
        if not a.output:
            p.error("--output is required")
        report = sync.sync_instance_run(tables, a.output, a.run_id[0] if a.run_id else None)
        report.show(truncate=False)
        return int(not report.filter("status = 'failed'").isEmpty())
    else:
        if not a.name or a.name.startswith("_") or not hasattr(jobs, a.name):
            p.error("job NAME must name a function of medalla.jobs")
        getattr(jobs, a.name)(spark, a.input).show(a.limit, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
