"""An incremental refresh leaves the star of a full load, logs each changed value and writes only changed years."""

from __future__ import annotations

import datetime
import glob

import pytest

from monthwise.errors import StarNotLoadedError
from monthwise.operators import star
from monthwise.plans import load_jobs, long_reports
from monthwise.sinks import star_refresh, star_store
from monthwise.sources.storage import run_folder
from tests.oracle import normalise

LINES = "part_file string, line_no bigint, series_key string, series_id string, series_name string, unit string, source string, date string, value string, yoy_change string, rolling_3m string"


def kept(spark, facts: dict[tuple[str, str], tuple[str | None, str | None]]):
    """Made-up long lines: value and yearly change by series and date."""
    rows = [("p", at, key, key, key, "percent", "s", date, value, change, None) for at, ((key, date), (value, change)) in enumerate(facts.items())]
    return star.keep_keyed_rows(spark.createDataFrame(rows, LINES))


def files(target: str, table: str) -> dict[str, set[str]]:
    found = {}
    for path in glob.glob(f"{target.removeprefix('file:')}/{table}/**/*.parquet", recursive=True):
        folder, name = path.rsplit("/", 1)
        found.setdefault(folder.rsplit("/", 1)[1], set()).add(name)
    return found


def rows_of(spark, target: str) -> dict[str, list[tuple]]:
    return {name: sorted(normalise(table.collect()), key=str) for name, table in star_store.read_star(spark, target).tables().items()}


OLD = {("a", "2001-01-01"): ("1", "1"), ("a", "2002-01-01"): ("2", None), ("a", "2003-01-01"): (None, None), ("a", "2004-01-01"): ("4", "1"), ("b", "2005-01-01"): ("5", None), ("a", "2006-02-01"): ("6", None)}
NEW = {("a", "2001-01-01"): ("1.0", "1"), ("a", "2002-01-01"): ("2.5", None), ("a", "2003-01-01"): (None, None), ("a", "2004-01-01"): ("4", "7"), ("a", "2006-02-01"): (None, None), ("c", "2007-01-01"): (None, None)}


@pytest.mark.parametrize("by_year", [True, False])
def test_refresh_writes_what_changed(spark, by_year):
    target, whole = run_folder(spark, "star"), run_folder(spark, "star")
    assert star_store.load_star(spark, kept(spark, OLD), target, by_year=by_year).written
    before = files(target, star_refresh.FACT)
    log = star_refresh.refresh_star(spark, kept(spark, NEW), target)
    day = datetime.date
    assert sorted(normalise(log.collect()), key=str) == sorted(normalise([
        ("a", day(2002, 1, 1), "revised", "2.000000", "2.500000"), ("b", day(2005, 1, 1), "removed", "5.000000", None),
        ("a", day(2006, 2, 1), "revised", "6.000000", None), ("c", day(2007, 1, 1), "added", None, None),
    ]), key=str)
    assert star_store.load_star(spark, kept(spark, NEW), whole).written
    assert rows_of(spark, target) == rows_of(spark, whole)
    after = files(target, star_refresh.FACT)
    if by_year:
        assert {year for year in before if after[year] == before[year]} == {"year=2001", "year=2003"}
    stored = [files(target, name) for name in star_store.LOAD_ORDER]
    assert star_refresh.refresh_star(spark, kept(spark, NEW), target).isEmpty()
    assert [files(target, name) for name in star_store.LOAD_ORDER] == stored


def test_refused_refresh_changes_nothing(spark):
    target = run_folder(spark, "star")
    assert star_store.load_star(spark, kept(spark, OLD), target, by_year=True).written
    stored = [files(target, name) for name in star_store.LOAD_ORDER]
    with pytest.raises(StarNotLoadedError):
        star_refresh.refresh_star(spark, kept(spark, NEW | {("a", "2009-01-01"): ("1e13", None)}), target)
    assert [files(target, name) for name in star_store.LOAD_ORDER] == stored


def test_stopped_refresh_is_completed_by_the_next(spark):
    target, whole = run_folder(spark, "star"), run_folder(spark, "star")
    assert star_store.load_star(spark, kept(spark, OLD), target, by_year=True).written
    # As a job stopped after the first dimension would leave it.
    star_store.write_load_record(spark, target, "stopped", "loading", {})
    star.build_star(kept(spark, NEW)).dim_series.write.mode("overwrite").parquet(star_store.table_path(target, "dim_series"))
    assert star_refresh.refresh_star(spark, kept(spark, NEW), target).count() == 4
    assert star_store.load_star(spark, kept(spark, NEW), whole).written
    assert rows_of(spark, target) == rows_of(spark, whole)


def test_delivered_star_is_refreshed_from_the_landing_area(spark, medium_folder):
    old = long_reports.dedupe_fact(spark, medium_folder).count()
    log = load_jobs.incremental_refresh(spark, medium_folder)
    target = log.inputFiles()[0].rsplit("-changes/", 1)[0]
    counts = {row["change"]: row["count"] for row in log.groupBy("change").count().collect()}
    assert counts
    new = star_store.read_star(spark, target).fact_series_values
    assert new.count() == old + counts.get("added", 0) - counts.get("removed", 0)
    assert load_jobs.refresh_from_landing(spark, medium_folder, target).isEmpty()
    whole = run_folder(spark, "star")
    path = run_folder(spark, "long-dataset")
    load_jobs.write_long_dataset(spark, medium_folder, path)
    lines = load_jobs.storable_growth(load_jobs.read_long_csv(spark, path), f"{path}-too-large")
    assert star_store.load_star(spark, star.keep_keyed_rows(lines), whole).written
    assert rows_of(spark, target) == rows_of(spark, whole)
