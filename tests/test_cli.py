"""The command-line runner lists jobs and writes a job's result as Parquet."""

from __future__ import annotations

import tempfile

from tripflow.__main__ import available, main
from tripflow.plans.ingest import COLUMNS, PICKUP


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "monthly_zone_revenue" in listed and "route_sessions" in listed
    assert sorted(listed) == sorted(available())


def test_runs_a_job(spark, tiny):
    out = tempfile.mkdtemp(prefix="cli-") + "/out"
    assert main(["quarterly_revenue", tiny, out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["pickup_year", "pickup_quarter", "service_type", "quarterly_total_amount"]
    assert written.count() > 0


def test_failed_checks_fail_the_run(spark, tiny):
    out = tempfile.mkdtemp(prefix="cli-") + "/out"
    code = main(["quality_report", tiny, out])
    failed = spark.read.parquet(out).where("status = 'error'").count()
    assert code == int(failed > 0)


def test_loads_a_month_once(spark, capsys):
    root = tempfile.mkdtemp(prefix="cli-")
    header = ",".join(COLUMNS["yellow"])
    row = ",".join({"VendorID": "1", PICKUP["yellow"]: "2020-01-02 03:04:05"}.get(c, "") for c in COLUMNS["yellow"])
    with open(f"{root}/yellow_tripdata_2020-01_000.csv", "w") as f:
        f.write(f"{header}\n{row}\n")
    for _ in range(2):
        assert main(["load", "yellow", root, f"{root}/master", "2020-01"]) == 0
    assert main(["load", "yellow", root, f"{root}/master", "2020-01", "2020-02"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines() if "rows added" in line] == ["1", "0", "0"]
    assert spark.read.parquet(f"{root}/master").count() == 1
