"""Command line: ``python -m flockrank <command> DATA_FOLDER [options]``.

Commands:

* ``analyze``: selection run for a preset (``--raw`` for the quick run on
  typed records); writes the result tables and prints the run summary;
* ``validate``: schema, value and duplicate findings of the upload table;
* ``kpis``: the KPI job (clean, group, indicators) and its summary;
* ``presets``: the selection presets with their weights.
"""

from __future__ import annotations

import argparse
import sys

from flockrank import queries
from flockrank.session import build_session, run_folder


def _session(args):
    conf = {}
    if args.checkpoint_dir:
        conf["spark.checkpoint.dir"] = args.checkpoint_dir
    return build_session(args.master, **conf)


def main(argv=None) -> int:
    p = argparse.ArgumentParser(prog="flockrank", description="Ranking and selection of breeding animals on Spark.")
    p.add_argument("command", choices=["analyze", "validate", "kpis", "presets"])
    p.add_argument("data", help="folder holding animal_uploads, upload_files and selection_presets")
    p.add_argument("--preset", default="balanced")
    p.add_argument("--raw", action="store_true", help="quick run without cleaning, groups or indicators")
    p.add_argument("--master", default=None, help="Spark master; the session default when omitted")
    p.add_argument("--checkpoint-dir", default=None, help="shared folder for written tables")
    args = p.parse_args(argv)
    spark = _session(args)
    try:
        if args.command == "analyze":
            from flockrank.operators.presets import load_preset
            from flockrank.plans import selection
            from flockrank.plans.export import write_selection_outputs
            from flockrank.plans.stages import animal_kpis, current_from_uploads, materialize
            from flockrank.sources.tables import read_presets, read_uploads

            preset = load_preset(read_presets(spark, args.data), args.preset)
            uploads = read_uploads(spark, args.data)
            if args.raw:
                run = selection.raw_selection(materialize(current_from_uploads(uploads)), preset)
            else:
                run = selection.full_selection(materialize(animal_kpis(uploads)), preset)
            out = run_folder(spark, "analyze")
            paths = write_selection_outputs(spark, run, out)
            spark.read.parquet(paths["run_summary"]).show(truncate=False)
            print(f"results written under {out}")
        elif args.command == "validate":
            queries.validation_summary(spark, args.data).show(truncate=False)
            queries.validate_command(spark, args.data).orderBy("severity", "rule", "subject").show(50, truncate=False)
        elif args.command == "kpis":
            queries.kpi_only_run(spark, args.data).show(truncate=False)
        else:
            queries.list_presets(spark, args.data).show(truncate=False)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
