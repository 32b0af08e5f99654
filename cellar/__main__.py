"""Command line: ``python -m cellar <command> ...``.

Commands:
  job NAME INPUT OUTPUT [--input-format parquet|sequence]
  lines JOB INPUT OUTPUT [--records wine|adult] [--input-format parquet|sequence]
        with the job's settings: --fields F ..., --field F --value V, --by F --measure F,
        --tag F --left V --right V [--on F]
  load LAYOUT SOURCE TABLE [--records wine|adult]
  load-incremental SOURCE TABLE [--runs-per-batch N] [--max-batches N]
  scan LAYOUT TABLE [--output OUT] [--start KEY] [--stop KEY] [--families F ...] [--prefix PART ...]
  upsert TABLE PUTS OUTPUT
  compact-puts TABLE PUTS OUTPUT [--first] [--before TIME]
  history TABLE PUTS OUTPUT
  split TABLE [--ranges N]
  rekey TABLE OUTPUT
  compact TABLE OUTPUT [--max-versions N]
  export TABLE OUTPUT
  train wine_type|salary DATA_DIR MODEL_PATH
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import logging

from cellar.operators import history, keyed
from cellar.plans import compaction, jobs, line_settings, records, table_jobs
from cellar.plans.loads import IncrementalKeyDesignLoad
from cellar.session import build_session, staged


def main(argv: list[str] | None = None) -> dict:
    parser = argparse.ArgumentParser(prog="cellar")
    parser.add_argument("--master", default=None)
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("job")
    p.add_argument("name")
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("--input-format", default="parquet", choices=["parquet", "sequence"])
    p = sub.add_parser("lines")
    p.add_argument("job", choices=list(line_settings.SETTINGS))
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("--records", default="wine", choices=list(line_settings.LAYOUTS))
    p.add_argument("--input-format", default="parquet", choices=["parquet", "sequence"])
    p.add_argument("--fields", nargs="+")
    for name in ("field", "value", "by", "measure", "tag", "left", "right", "on"):
        p.add_argument(f"--{name}")
    p = sub.add_parser("load")
    p.add_argument("layout", choices=["plain", "vertical", "key_design"])
    p.add_argument("source")
    p.add_argument("table")
    p.add_argument("--records", default="wine", choices=["wine", "adult"])
    p = sub.add_parser("load-incremental")
    p.add_argument("source")
    p.add_argument("table")
    p.add_argument("--runs-per-batch", type=int, default=1)
    p.add_argument("--max-batches", type=int, default=None)
    p = sub.add_parser("scan")
    p.add_argument("layout", choices=list(jobs.SCAN_LAYOUTS))
    p.add_argument("table")
    p.add_argument("--output")
    p.add_argument("--start")
    p.add_argument("--stop")
    p.add_argument("--families", nargs="+")
    p.add_argument("--prefix", nargs="+")
    p = sub.add_parser("upsert")
    p.add_argument("table")
    p.add_argument("puts")
    p.add_argument("output")
    p = sub.add_parser("compact-puts")
    p.add_argument("table")
    p.add_argument("puts")
    p.add_argument("output")
    p.add_argument("--first", action="store_true", help="the table is a keyed table, not the result of a compaction")
    p.add_argument("--before", type=dt.datetime.fromisoformat)
    p = sub.add_parser("history")
    p.add_argument("table")
    p.add_argument("puts")
    p.add_argument("output")
    p = sub.add_parser("split")
    p.add_argument("table")
    p.add_argument("--ranges", type=int, default=table_jobs.KEY_RANGES)
    p = sub.add_parser("rekey")
    p.add_argument("table")
    p.add_argument("output")
    p = sub.add_parser("compact")
    p.add_argument("table")
    p.add_argument("output")
    p.add_argument("--max-versions", type=int, default=2)
    p = sub.add_parser("export")
    p.add_argument("table")
    p.add_argument("output")
    p = sub.add_parser("train")
    p.add_argument("model", choices=["wine_type", "salary"])
    p.add_argument("data_dir")
    p.add_argument("model_path")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO)
    spark = build_session(args.master)
    if args.command == "job":
        report = jobs.run_job(spark, args.name, args.input, args.output, args.input_format)
    elif args.command == "lines":
        names = {name for setting in line_settings.SETTINGS.values() for name in setting}
        settings = {name: value for name, value in vars(args).items() if name in names}
        lines = jobs.read_lines(spark, args.input, args.input_format)
        result = line_settings.build_line_job(lines, args.job, args.records, settings)
        line_settings.write_line_job(result, args.job, settings, args.output)
        report = {"lines": spark.read.text(args.output).count()}
    elif args.command == "compact-puts":
        table = keyed.read_keyed_table(spark, args.table) if args.first else args.table
        compaction.compact_puts(spark, table, spark.read.parquet(args.puts), args.output, args.before)
        number, before = compaction.read_manifest(spark, args.output)
        report = {"compaction": number, "received_before": str(before)}
    elif args.command == "history":
        table_jobs.write_history(keyed.read_keyed_table(spark, args.table), spark.read.parquet(args.puts), args.output)
        report = {"periods": spark.read.parquet(f"{args.output}/periods").count()}
    elif args.command == "split":
        ranges = history.split_keys(keyed.read_keyed_table(spark, args.table), args.ranges)
        report = {"ranges": [r.asDict() for r in ranges.orderBy("range_no").collect()]}
    elif args.command == "rekey":
        cells = staged(keyed.newest_cells(keyed.read_keyed_table(spark, args.table)), "current-cells")
        table_jobs.write_rekeyed(cells, ["type", "region"], args.output)
        report = {"cells": spark.read.parquet(f"{args.output}/table").count()}
    elif args.command == "load":
        report = jobs.run_load(spark, args.layout, args.source, args.table, args.records)
    elif args.command == "load-incremental":
        load = IncrementalKeyDesignLoad(spark, spark.read.parquet(args.source), args.table,
                                        args.runs_per_batch)
        report = {"batches": load.run(args.max_batches), "cells": load.cells().count()}
    elif args.command == "scan":
        rows = jobs.scan_table(spark, args.layout, args.table, args.output, args.start, args.stop,
                               args.families, args.prefix)
        report = {"rows": rows.count()}
    elif args.command == "upsert":
        report = jobs.run_upsert(spark, args.table, args.puts, args.output)
    elif args.command == "compact":
        report = jobs.run_compaction(spark, args.table, args.output, args.max_versions)
    elif args.command == "train":
        train = records.train_wine_type if args.model == "wine_type" else records.train_salary
        predictions, accuracy = train(spark, args.data_dir, args.model_path)
        report = {"held_out": predictions.count(), "accuracy": accuracy,
                  "model": args.model_path}
    else:
        report = jobs.export_lines(spark, args.table, args.output)
    print(json.dumps(report))
    return report


if __name__ == "__main__":
    main()
