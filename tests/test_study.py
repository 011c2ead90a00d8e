import pytest

import golden
from footfall import study
from footfall.plans.common import GridOptions

GRID = GridOptions(cell_size=0.001, source_srid=4326)
EXPECTED = [
    (1, "busiest_amenity_building", 1, 5),
    (2, "visits_by_date", 4, 6),
    (3, "visits_by_day_type", 2, 6),
    (4, "visits_by_day_type_and_part", 5, 6),
    (5, "friend_counts", 2, 6),
    (6, "covisiting_friends", 3, None),
    (7, "cohort_visit_times", 3, None),
    (8, "cohort_visits_by_day_part", 3, 3),
    (9, "cohort_place_profile", 4, 8),
    (10, "cohort_building_visits", 9, None),
    (11, "most_active_member", 1, 6),
    (12, "multi_checkin_days", 1, None),
    (13, "sequenced_checkins", 3, None),
    (14, "trajectory_legs", 2, None),
    (15, "daily_travel_stats", 1, None),
    (16, "longest_travel_days", 1, None),
    (17, "trajectory_lines", 1, None),
]


def _write(folder, frames):
    for name, df in zip(("checkins", "osm_polygons", "friends"), frames):
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def _report(df):
    return [tuple(r) for r in df.orderBy("step").collect()]


def test_stopped_run_continues_and_rerun_replaces(spark, tmp_path, monkeypatch):
    tables = _write(tmp_path / "city", golden.frames(spark))
    workspace = str(tmp_path / "tables")

    def stop(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(study.trajectory, "most_active_member", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            study.run_study(spark, tables, workspace, GRID)
    with monkeypatch.context() as patched:
        # stored by the stopped run, so the next one does not join again
        patched.setattr(study.places, "building_pairs", stop)
        assert _report(study.run_study(spark, tables, workspace, GRID)) == EXPECTED
        # a finished run is not continued but run anew
        with pytest.raises(RuntimeError, match="stopped"):
            study.run_study(spark, tables, workspace, GRID)
    assert _report(study.run_study(spark, tables, workspace, GRID)) == EXPECTED


def test_no_checkins(spark, tmp_path):
    checkins, polygons, friends = golden.frames(spark)
    tables = _write(tmp_path / "city", (checkins.limit(0), polygons, friends))
    report = _report(study.run_study(spark, tables, str(tmp_path / "tables"), GRID))
    assert [(step, name) for step, name, _, _ in report] == [r[:2] for r in EXPECTED]
    assert all(n_rows == 0 for _, _, n_rows, _ in report)
    assert [total for *_, total in report] == [None if r[3] is None else 0 for r in EXPECTED]


def test_results_are_counted_while_they_are_written(spark, tmp_path, monkeypatch):
    # nothing to read back: the counts can only come from the write
    monkeypatch.setattr(study, "replace_table", lambda df, location: df.write.parquet(location))
    run = study.StudyRun(spark, "city", str(tmp_path))
    run.result("some", lambda: spark.sql("select * from values (2L), (null), (3L), (3L) t(count)"))
    run.result("only_null", lambda: spark.sql("select cast(null as bigint) num_checkins"))
    run.result("empty", lambda: spark.range(0).withColumnRenamed("id", "number_of_friends"))
    run.result("no_count", lambda: spark.range(2))
    assert _report(run.report()) == [(1, "some", 4, 8), (2, "only_null", 1, 0), (3, "empty", 0, 0), (4, "no_count", 2, None)]


def test_shared_rows_are_filtered_once(spark, tmp_path, monkeypatch):
    tables = _write(tmp_path / "city", golden.frames(spark))
    read = {}

    def noted(module, name):
        make = getattr(module, name)

        def noting(rows, *others):
            read[name] = {f.split("/")[-2] for f in rows.inputFiles()}
            return make(rows, *others)

        monkeypatch.setattr(module, name, noting)

    of_category = ("visits_by_date", "visits_by_day_type", "visits_by_day_type_and_part")
    of_member = ("multi_checkin_days", "sequenced_checkins", "trajectory_lines")
    for name in of_category:
        noted(study.places, name)
    for name in of_member:
        noted(study.trajectory, name)
    assert _report(study.run_study(spark, tables, str(tmp_path / "tables"), GRID)) == EXPECTED
    assert read == dict.fromkeys(of_category, {"category_visits"}) | dict.fromkeys(of_member, {"member_events"})
