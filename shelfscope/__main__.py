"""Command line: run the main jobs on one export folder.

    python -m shelfscope full-run  --input /data/delivery --output /shared/runs/2024-06
    python -m shelfscope prepare   --input /data/delivery --output /shared/prepared
    python -m shelfscope report    --input /data/delivery --output /shared/report
    python -m shelfscope stream    --input /data/delivery --output /shared/stream

Use ``spark-submit`` (or set ``--master``) to run on a cluster; outputs and
checkpoints go to shared storage.
"""

from __future__ import annotations

import argparse

from .session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shelfscope", description=__doc__.split("\n")[0])
    parser.add_argument("command", choices=["full-run", "prepare", "report", "stream"])
    parser.add_argument("--input", required=True, help="folder with the catalogue, review shards and views")
    parser.add_argument("--output", required=True, help="folder for the published outputs (shared storage)")
    parser.add_argument("--master", default=None, help="Spark master when not launched by spark-submit")
    parser.add_argument("--rating-model", choices=["gbt", "forest"], default="gbt")
    args = parser.parse_args(argv)

    spark = _session(args.master)
    from .plans import jobs, models
    from .streaming import incremental

    if args.command == "full-run":
        report = models.full_run(spark, args.input, out=args.output, rating_kind=args.rating_model)
        print(f"report rows: {report.count()}; outputs in {args.output}")
    elif args.command == "prepare":
        features = jobs.prepare_data(spark, args.input, out=args.output)
        print(f"feature rows: {features.count()}; outputs in {args.output}")
    elif args.command == "report":
        report = jobs.publish_report_csv(spark, args.input, out=args.output)
        print(f"report rows: {report.count()}; outputs in {args.output}")
    else:
        state = incremental.run_review_stream(spark, args.input, args.output, max_files=None)
        print(f"clean reviews: {state.clean_table().count()}; state in {args.output}")


def _session(master: str | None):
    """A local session for ``--master``; otherwise the session spark-submit configured."""
    from pyspark.sql import SparkSession
    if master:
        return build_session(master)
    return SparkSession.builder.appName("shelfscope").getOrCreate()


if __name__ == "__main__":
    main()
