"""Command line for the main jobs, for schedulers and ``spark-submit``.

    python -m quoteflow batch-report  --tables DIR --out DIR
    python -m quoteflow landing       --root DIR --out DIR
    python -m quoteflow train         --tables DIR --out DIR
    python -m quoteflow score         --tables DIR --out DIR [--model DIR] [--strict]
    python -m quoteflow window-report --source DIR --sink DIR --checkpoint DIR [--latest] [--dedupe]
    python -m quoteflow file-export   --watched DIR --target DIR --overflow DIR --checkpoint DIR [--every "15 minutes"]

``--tables`` is a folder of stored tables (``daily_quotes.parquet``,
``scoring_requests.parquet``, ...). Topic folders given to ``window-report``
are Parquet folders of topic records; with ``--kafka SERVERS`` they are
topic names on that broker instead. Each command prints a one-line summary.
"""

from __future__ import annotations

import argparse
import json
import sys


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quoteflow", description="Market-quote jobs on Spark.")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit or the environment)")
    jobs = parser.add_subparsers(dest="job", required=True)

    p = jobs.add_parser("batch-report", help="clean daily quotes; write mean close (CSV) and daily leaders (Parquet)")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)

    p = jobs.add_parser("landing", help="load a CSV landing tree and write both reports")
    p.add_argument("--root", required=True)
    p.add_argument("--out", required=True)

    p = jobs.add_parser("train", help="split, fit, evaluate and save the close-on-volume model")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)

    p = jobs.add_parser("score", help="validate, score and publish scoring requests")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--model", default=None, help="a saved model folder (default: the recipe model)")
    p.add_argument("--strict", action="store_true", help="also apply the entry form's rule")

    p = jobs.add_parser("window-report", help="one run of the windowed mean stream (or always on with --every)")
    p.add_argument("--source", required=True)
    p.add_argument("--sink", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--kafka", default=None, help="bootstrap servers; --source and --sink are then topic names")
    p.add_argument("--latest", action="store_true", help="a fresh query starts at the end of the topic")
    p.add_argument("--dedupe", action="store_true", help="count a resent payload once")
    p.add_argument("--every", default=None, help="stay up and fire on this period")

    p = jobs.add_parser("file-export", help="export newly landed files as CSV with their lineage")
    p.add_argument("--watched", required=True)
    p.add_argument("--target", required=True)
    p.add_argument("--overflow", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--every", default=None, help="stay up and fire on this period")
    return parser


def main(argv: list[str] | None = None, stop: bool = True) -> int:
    """Run one job; ``stop=False`` leaves the session running for the caller."""
    args = _parser().parse_args(argv)
    from quoteflow.session import build_session

    spark = build_session(f"quoteflow-{args.job}", master=args.master)
    summary: dict = {"job": args.job}
    if args.job == "batch-report":
        from quoteflow.plans.daily import batch_report

        summary["assets"] = batch_report(spark, args.tables, args.out).count()
    elif args.job == "landing":
        from quoteflow.plans.landing_jobs import landing_to_reports

        summary["assets"] = landing_to_reports(spark, args.root, args.out).count()
    elif args.job == "train":
        from quoteflow.plans.model_jobs import train_evaluate

        summary.update(train_evaluate(spark, args.tables, args.out).first().asDict())
    elif args.job == "score":
        from quoteflow.plans.requests_jobs import score_publish

        summary["accepted"] = score_publish(spark, args.tables, args.out, model_path=args.model, strict=args.strict).count()
    elif args.job == "window-report":
        from quoteflow.sources.topics import Topic
        from quoteflow.streaming.window_report import report_of, run_window_report

        if args.kafka:
            options = {"kafka.bootstrap.servers": args.kafka}
            source, sink = Topic(args.source, options=options), Topic(args.sink, options=options)
        else:
            source = Topic("quotes", format="parquet", path=args.source)
            sink = Topic("window-means", format="parquet", path=args.sink)
        query = run_window_report(
            spark, source, sink, args.checkpoint, starting="latest" if args.latest else "earliest",
            dedupe=args.dedupe, trigger=args.every or "availableNow",
        )
        query.awaitTermination()
        summary.update(vars(report_of(query)))
    elif args.job == "file-export":
        from quoteflow.streaming.export import start_file_export

        query = start_file_export(spark, args.watched, args.target, args.overflow, args.checkpoint, every=args.every)
        query.awaitTermination()
        summary["batches_with_rows"] = sum(1 for p in query.recentProgress if p["numInputRows"] > 0)
    print(json.dumps(summary, default=str))
    if stop:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
