"""Dense keys that never change."""

from pyspark.sql import functions as F
from sitepulse.plans import warehouse
from sitepulse.sources import sinks


def test_stored_facts_find_their_pages(spark, sf0001, tmp_path):
    root, ids = str(tmp_path), []
    for _ in range(2):
        steps = warehouse.run_daily_load(spark, sf0001, root=root).collect()
        assert {r.status for r in steps} == {"success"}, steps
        pages = sinks.read_existing(spark, root, "dim_pages")
        found = sorted(r.page_id for r in pages.collect())
        assert found == list(range(1, len(found) + 1))
        facts, loaded = sinks.read_existing(spark, root, "fct_sessions"), sinks.read_existing(spark, root, "sessions")
        assert facts.count() == loaded.count() and facts.where("page_id IS NULL").count() == loaded.where("landing_page IS NULL").count()
        assert facts.join(pages, "page_id", "left_anti").where("page_id IS NOT NULL").count() == 0
        ids.append({r.url: r.page_id for r in pages.collect()})
    assert ids[0] == ids[1]
    assert sinks.read_existing(spark, root, "dim_dates").agg(F.max("date")).first()[0].year == 2025
