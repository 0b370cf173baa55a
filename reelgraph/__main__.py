"""Command line: build, check or read back film bundles.

    python -m reelgraph build  IN_DIR OUT_DIR [--format tsv|parquet] [--clean] [--overwrite]
    python -m reelgraph check  IN_DIR [--format tsv|parquet]
    python -m reelgraph read   BUNDLE_DIR

Spark settings come from the usual places (spark-submit, SPARK_CONF_DIR);
on a cluster set spark.checkpoint.dir to a shared folder.
"""

from __future__ import annotations

import argparse
import sys

from reelgraph.plans.checks import validate_dumps
from reelgraph.plans.export import build_clean_film_bundle, build_film_bundle
from reelgraph.session import build_session
from reelgraph.sinks.bundle import loader_arguments
from reelgraph.sources.bundle import read_bundle_rows
from reelgraph.sources.dumps import load_dumps


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reelgraph", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build", help="turn four dumps into a bulk-import bundle")
    b.add_argument("in_dir")
    b.add_argument("out_dir")
    b.add_argument("--format", default="tsv", choices=["tsv", "parquet"])
    b.add_argument("--clean", action="store_true", help="one node per id, no dangling relationships")
    b.add_argument("--overwrite", action="store_true", help="replace an existing bundle")
    c = sub.add_parser("check", help="validate the dumps and print counts per check")
    c.add_argument("in_dir")
    c.add_argument("--format", default="tsv", choices=["tsv", "parquet"])
    r = sub.add_parser("read", help="print the row count of every folder of a bundle")
    r.add_argument("bundle_dir")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "build":
        mode = "overwrite" if args.overwrite else "error"
        if args.clean:
            result = build_clean_film_bundle(spark, args.in_dir, args.out_dir, args.format, mode)
            for entry, rejected in result:
                print(f"{entry.folder}\t{entry.kind}\t{entry.rows}\trejected={rejected}")
            manifest = [e for e, _ in result]
        else:
            manifest = build_film_bundle(spark, args.in_dir, args.out_dir, args.format, mode)
            for entry in manifest:
                print(f"{entry.folder}\t{entry.kind}\t{entry.rows}")
        print(" ".join(loader_arguments(manifest)))
    elif args.command == "check":
        rows = validate_dumps(load_dumps(spark, args.in_dir, args.format)).collect()
        for row in rows:
            print(f"{row.table_name}\t{row.check}\t{row.rows}\t{row.failing}")
        return 1 if any(row.failing for row in rows) else 0
    else:
        for row in read_bundle_rows(spark, args.bundle_dir).groupBy("folder").count().orderBy("folder").collect():
            print(f"{row.folder}\t{row['count']}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
