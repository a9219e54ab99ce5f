"""File-to-file jobs, run the way a scheduler would run them."""

from __future__ import annotations

import glob
import json
import os
from datetime import datetime

import pytest

from contrail.cli import main
from contrail.plans import jobs


def _flight_line(airline, origin, dest, month, delay, cancelled):
    fields = [""] * 31
    fields[0], fields[1], fields[4], fields[7], fields[8] = "2015", month, airline, origin, dest
    fields[11], fields[24] = delay, cancelled
    return ",".join(fields)


def _lines(folder):
    out = []
    for part in sorted(glob.glob(f"{folder}/part-*")):
        out += open(part, encoding="utf-8").read().splitlines()
    return out


def test_scheduled_run_writes_stamped_folders_once(spark, sf001, scratch):
    out = f"{scratch}/reports"
    first = {r.report: r for r in jobs.run_flight_reports(
        spark, sf001, out, datetime(2026, 1, 2, 3, 4, 5)).collect()}
    assert first["pop_airports"].stamp == "20260102-030405"
    assert os.path.isdir(f"{out}/pop_airports/20260102-030405")
    assert os.path.isdir(f"{out}/canceled/20260102-030405")
    jobs.run_flight_reports(spark, sf001, out, datetime(2026, 1, 2, 4, 4, 5))
    assert sorted(os.listdir(f"{out}/canceled")) == ["20260102-030405", "20260102-040405"]
    with pytest.raises(FileExistsError):
        jobs.run_flight_reports(spark, sf001, out, datetime(2026, 1, 2, 3, 4, 5))
    written = sum(len(_lines(f)) for f in glob.glob(f"{out}/canceled/20260102-030405/output_json"))
    csv_rows = len(_lines(f"{out}/canceled/20260102-030405/output_csv")) - 1
    assert written + csv_rows == first["canceled"].rows


def test_stream_commands_drain_a_folder(spark, scratch, capsys):
    os.makedirs(f"{scratch}/feed")
    # Made-up order messages, two minutes apart, plus one that is not JSON.
    lines = ['{"data":{"id_str":"a","datetime":"60","price":2,"amount":1}}',
             '{"data":{"id_str":"b","datetime":"61","price":4,"amount":1}}',
             "not json",
             '{"data":{"id_str":"c","datetime":"400","price":3,"amount":1}}']
    with open(f"{scratch}/feed/m.txt", "w") as fh:
        fh.write("\n".join(lines) + "\n")
    main(["trade-stats-stream", "--kind", "files", "--source", f"{scratch}/feed",
          "--output", f"{scratch}/windows", "--checkpoint", f"{scratch}/c1", "--available-now"])
    windows = [json.loads(x) for x in _lines(f"{scratch}/windows")]
    assert [(w["Count"], w["AvgPrice"]) for w in windows] == [(2, 3.0)]
    main(["top-price-stream", "--kind", "files", "--source", f"{scratch}/feed",
          "--board", f"{scratch}/board", "--checkpoint", f"{scratch}/c2", "--available-now"])
    printed = capsys.readouterr().out
    assert "1 of 4 messages skipped" in printed
    assert "4.00" in printed and "2.00" in printed
