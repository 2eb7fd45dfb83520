"""Alert incidents against the single checks, run day by day."""

import datetime as dt

from sitepulse.plans import incidents
from sitepulse.sources import sinks

SCHEMA = "check string, day date, status string, severity string"
FOUND = "check string, opened_on date, last_alert_on date, alert_days int, worst_severity string, closed_on date"


def test_runs_of_days_become_incidents(spark):
    day = lambda n: dt.date(2025, 3, n)
    alert = {("a", 1): "warning", ("a", 2): "critical", ("a", 4): "warning", ("b", 5): "warning"}
    rows = [(check, day(n), "alert" if (check, n) in alert else "ok", alert.get((check, n))) for check in "ab" for n in range(1, 6)]
    found = incidents.incidents_of(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, found.collect())) == [("a", day(1), day(2), 2, "critical", day(3)), ("a", day(4), day(4), 1, "warning", day(5)), ("b", day(5), day(5), 1, "warning", None)]
    stored = spark.createDataFrame([("b", day(5), day(5), 1, "warning", None), ("c", day(2), day(3), 2, "warning", None)], FOUND)
    merged = incidents.merged_incidents(stored, found)
    assert merged.count() == 4 and [r.closed_on for r in merged.where("check = 'c'").collect()] == [day(4)]
    assert merged.exceptAll(incidents.merged_incidents(merged, found)).count() == 0


def test_rerun_adds_nothing(spark, sf0001, tmp_path):
    first = incidents.alert_incidents(spark, sf0001, root=str(tmp_path))
    rows = sinks.read_existing(spark, str(tmp_path), "alert_incidents").count()
    incidents.alert_incidents(spark, sf0001, root=str(tmp_path))
    assert rows == first.count() == sinks.read_existing(spark, str(tmp_path), "alert_incidents").count() > 0
