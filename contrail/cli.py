"""Command-line entry for ``spark-submit``: one sub-command per job.

Example::

    spark-submit --py-files contrail.zip contrail/cli.py delay-report \\
        --flights s3a://landing/flights --airlines s3a://landing/airlines \\
        --output s3a://reports/delays
"""

from __future__ import annotations

import argparse
import json
import signal
import sys
from datetime import datetime

from contrail.plans import jobs
from contrail.plans.reports import SELECTED_AIRPORT
from contrail.session import build_session
from contrail.streaming import jobs as stream_jobs
from contrail.streaming.leaderboard import latest_board


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="contrail", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="job", required=True)

    def job(name: str, *args: str, help: str, writes: bool = True) -> argparse.ArgumentParser:
        s = sub.add_parser(name, help=help)
        for a in args:
            s.add_argument(f"--{a}", required=a not in ("profile", "n"))
        if writes:
            s.add_argument("--mode", default="errorifexists",
                           help="errorifexists (default) or overwrite")
        return s

    job("delay-report", "flights", "airlines", "output", "n", help="most delayed airlines")
    job("airline-delay-means", "flights", "airlines", "output", help="per-code means from raw lines")
    job("top-delay-airlines", "results", "n", help="top distinct means from result files",
        writes=False)
    job("delay-top5", "flights", "airlines", "output", help="five distinct means, ascending")
    job("delay-report-sql", "db", "flights", "airlines", "table", "output", "n",
        help="delay report in SQL over catalog tables", writes=False).add_argument(
            "--reset", action="store_true", help="first drop the database with all its tables")
    job("popular-airports", "flights", "airports", "output", "profile",
        help="tied monthly leaders with month profiles")
    job("busiest-airport", "flights", "airports", "output", "profile",
        help="one leader per month from raw lines")
    for name, text in (("cancellation-report", "named cancellation shares, CSV and JSON lines"),
                       ("cancellation-nested", "cancellation shares as one nested JSON document")):
        job(name, "flights", "airports", "airlines", "output", help=text).add_argument(
            "--airport", default=SELECTED_AIRPORT, help="name of the airport that gets its own file")
    job("flight-reports", "input", "output", "run_time",
        help="both flight reports into time-stamped folders", writes=False)
    for name, out, text in (("trade-stats-stream", "output", "per-minute trade statistics as JSON"),
                            ("top-price-stream", "board", "running list of the ten dearest orders")):
        s = job(name, "source", out, "checkpoint", help=text, writes=False)
        s.add_argument("--kind", default="kafka", choices=["kafka", "files"])
        s.add_argument("--bootstrap-servers")
        s.add_argument("--available-now", action="store_true",
                       help="process what is there now, then stop")
        s.add_argument("--trigger", help="time between micro-batches, such as '60 seconds'")
        s.add_argument("--starting", help="latest, earliest or offsets as JSON")
        s.add_argument("--option", action="append", default=[], metavar="NAME=VALUE",
                       help="further option of the source, such as minPartitions=64")
        if name == "top-price-stream":
            s.add_argument("--k", type=int, default=10, help="length of the list")
    return p


def main(argv: list[str] | None = None) -> None:
    a = _parser().parse_args(argv)
    spark = build_session(app_name=f"contrail-{a.job}")
    n = int(a.n) if getattr(a, "n", None) not in (None, "all") else 5
    if a.job == "delay-report":
        jobs.run_delay_report(spark, a.flights, a.airlines, a.output,
                              None if a.n == "all" else n, a.mode)
    elif a.job == "airline-delay-means":
        counts = jobs.run_airline_delay_means(spark, a.flights, a.airlines, a.output, a.mode)
        print(json.dumps({"seen": counts.seen, "parsed": counts.parsed,
                          "bad_number": counts.bad_number}))
    elif a.job == "top-delay-airlines":
        jobs.run_top_delay_airlines(spark, a.results, n).show(truncate=False)
    elif a.job == "delay-top5":
        _, parsed = jobs.run_delay_top5_single_pass(spark, a.flights, a.airlines, a.output,
                                                    mode=a.mode)
        print(json.dumps({"parsed": parsed}))
    elif a.job == "delay-report-sql":
        jobs.run_delay_report_sql(spark, a.db, a.flights, a.airlines, a.table, a.output, n,
                                  reset=a.reset).show()
    elif a.job == "popular-airports":
        jobs.run_popular_airports(spark, a.flights, a.airports, a.output, a.profile, a.mode)
    elif a.job == "busiest-airport":
        jobs.run_busiest_airport_by_month(spark, a.flights, a.airports, a.output, a.profile, a.mode)
    elif a.job == "cancellation-report":
        jobs.run_cancellation_report(spark, a.flights, a.airports, a.airlines, a.output,
                                     a.airport, a.mode)
    elif a.job == "cancellation-nested":
        jobs.run_cancellation_report_nested(spark, a.flights, a.airlines, a.airports, a.output,
                                            a.airport, a.mode)
    elif a.job == "flight-reports":
        run_time = datetime.strptime(a.run_time, "%Y-%m-%dT%H:%M:%S")
        jobs.run_flight_reports(spark, a.input, a.output, run_time).show()
    elif a.job in ("trade-stats-stream", "top-price-stream"):
        # A plain stop signal unwinds like an interrupt, so the final list is printed.
        signal.signal(signal.SIGTERM, lambda *_: sys.exit(0))
        options = {"kafka.bootstrap.servers": a.bootstrap_servers} if a.kind == "kafka" else {}
        options |= dict(option.split("=", 1) for option in a.option)
        if a.starting:
            options["starting"] = a.starting
        if a.trigger:
            options["trigger"] = a.trigger
        if a.job == "trade-stats-stream":
            query = stream_jobs.trade_stats_job(spark, a.source, a.output, a.checkpoint,
                                                kind=a.kind, available_now=a.available_now,
                                                **options)
        else:
            query = stream_jobs.top_price_job(spark, a.source, a.board, a.checkpoint, a.k,
                                              kind=a.kind, available_now=a.available_now,
                                              **options)
        try:
            query.awaitTermination()
        finally:
            if a.job == "top-price-stream":
                stream_jobs.show_price_list(latest_board(spark, a.board), -1)


if __name__ == "__main__":
    main()
