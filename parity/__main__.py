"""Command line.

    python -m parity verify <folder> [--mode 1|2|3] [--instance I --schema S --table T] [--work folder]
    python -m parity report <folder> <job-name>
    python -m parity compare-text <source path> <copy path> <output folder> [--mode multiset|pair]
    python -m parity compare-keyed <source path> <copy path> <output folder> --columns c1,c2,... --keys c1
    python -m parity verify-tables <source table> <catalog table> <work folder> --instance I --schema S
                                   --table T --prefix P [--mode 1|3] [--history audit table]

``verify`` runs the full (1), sample (2) or count (3) verification of a
workspace table and prints its audit record or updated register;
``verify-tables`` verifies metastore tables: the copy is found by its
derived name ``<prefix>__<instance>__<schema>__<table>``;
``report`` runs any named workspace job; ``compare-text`` diffs two text
datasets line by line; ``compare-keyed`` diffs two raw U+0001-separated
exports by key.  Output folders must not exist yet for ``compare-text``.
"""

from __future__ import annotations

import argparse

from parity.session import get_session


def _jobs():
    from parity.plans import all_tables, catalog, deliveries, exports, integrity, keyed, lines, sampling, streams, verify

    jobs = {}
    for module in (all_tables, catalog, deliveries, exports, integrity, keyed, lines, sampling, streams):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
                jobs.setdefault(name, fn)
    jobs.update({"verify_full": verify.verify_full_job, "verify_sample": verify.verify_sample_job,
                 "verify_count": verify.verify_count_job, "write_diff_report": verify.write_diff_report})
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="parity")
    sub = parser.add_subparsers(dest="command", required=True)
    v = sub.add_parser("verify", help="verify a workspace table")
    v.add_argument("folder")
    v.add_argument("--mode", type=int, choices=(1, 2, 3), default=1)
    v.add_argument("--instance")
    v.add_argument("--schema")
    v.add_argument("--table")
    v.add_argument("--work", help="lasting folder for the audit history, reports and run state")
    r = sub.add_parser("report", help="run a named workspace job")
    r.add_argument("folder")
    r.add_argument("job")
    r.add_argument("--rows", type=int, default=50)
    t = sub.add_parser("compare-text", help="line diff of two text datasets")
    t.add_argument("source")
    t.add_argument("copy")
    t.add_argument("out")
    t.add_argument("--mode", choices=("multiset", "pair"), default="multiset")
    k = sub.add_parser("compare-keyed", help="keyed diff of two raw delimited exports")
    k.add_argument("source")
    k.add_argument("copy")
    k.add_argument("out")
    k.add_argument("--columns", required=True)
    k.add_argument("--keys", required=True)
    m = sub.add_parser("verify-tables", help="verify a metastore table against its copy")
    m.add_argument("source_table")
    m.add_argument("catalog_table")
    m.add_argument("work")
    m.add_argument("--instance", required=True)
    m.add_argument("--schema", required=True)
    m.add_argument("--table", required=True)
    m.add_argument("--prefix", required=True)
    m.add_argument("--mode", type=int, choices=(1, 3), default=1)
    m.add_argument("--history")
    args = parser.parse_args(argv)

    spark = get_session("parity-cli")
    if args.command == "verify":
        from parity.plans import workspace as ws
        from parity.plans.verify import verify_by_mode
        from parity.workdir import work_root

        table = ws.DEFAULT_TABLE
        if args.instance or args.schema or args.table:
            table = ws.TableId(args.instance or table.instance, args.schema or table.schema, args.table or table.table)
        verify_by_mode(spark, args.folder, args.mode, table=table, wall_clock=True,
                       work=args.work or f"{work_root(spark)}/verification").show(truncate=False)
    elif args.command == "verify-tables":
        from parity.plans import workspace as ws
        from parity.plans.verify import run_verification
        from parity.sources.tables import read_replica

        table = ws.TableId(args.instance, args.schema, args.table)
        dst = read_replica(spark, args.instance, args.schema, args.table, args.prefix)
        history = spark.table(args.history) if args.history else None
        run_verification(spark, spark.table(args.source_table), dst, spark.table(args.catalog_table), table,
                         args.mode, args.work, history=history).show(truncate=False)
    elif args.command == "report":
        _jobs()[args.job](spark, args.folder).show(args.rows, truncate=False)
    elif args.command == "compare-text":
        from parity.plans.lines import compare_text_paths

        diff = compare_text_paths(spark, args.source, args.copy, args.out, args.mode)
        print(f"{diff.count()} lines differ; written to {args.out}")
    else:
        from parity.plans.exports import compare_keyed_paths

        out = compare_keyed_paths(spark, args.source, args.copy, args.columns.split(","), args.keys.split(","),
                                  args.out)
        out.show(50, truncate=False)


if __name__ == "__main__":
    main()
