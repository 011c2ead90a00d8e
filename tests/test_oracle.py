"""Each analysis against an independent DuckDB statement over the same raw tables."""

import pytest

from compare import diff, duckdb_rows
from footfall import jobs
from footfall.plans import reference_sql

CASES = [
    ("checkin_polygon_matches", reference_sql.CHECKIN_POLYGON_MATCHES),
    ("busiest_amenity_building", reference_sql.BUSIEST_AMENITY_BUILDING),
    ("visits_by_date", reference_sql.VISITS_BY_DATE),
    ("visits_by_day_type", reference_sql.VISITS_BY_DAY_TYPE),
    ("visits_by_day_type_and_part", reference_sql.VISITS_BY_DAY_TYPE_AND_PART),
    ("friend_counts", reference_sql.FRIEND_COUNTS),
    ("covisiting_friends", reference_sql.COVISITING_FRIENDS),
    ("cohort_visit_times", reference_sql.COHORT_VISIT_TIMES),
    ("cohort_visits_by_day_part", reference_sql.COHORT_VISITS_BY_DAY_PART),
    ("cohort_place_profile", reference_sql.COHORT_PLACE_PROFILE),
    ("most_active_member", reference_sql.MOST_ACTIVE_MEMBER),
    ("multi_checkin_days", reference_sql.MULTI_CHECKIN_DAYS),
    ("sequenced_checkins", reference_sql.SEQUENCED_CHECKINS),
    ("triangle_counts", reference_sql.TRIANGLE_COUNTS),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, sf0001, name, sql):
    df = getattr(jobs, name)(spark, sf0001)
    cols, expected = duckdb_rows(sf0001, sql)
    assert df.columns == cols
    problem = diff(df.collect(), expected, digits=5)
    assert not problem, problem


def test_triangles_match_duckdb_on_odd_rows(spark, data_dir):
    odd = f"{data_dir}/odd"
    cols, expected = duckdb_rows(odd, reference_sql.TRIANGLE_COUNTS)
    df = jobs.triangle_counts(spark, odd)
    assert df.columns == cols
    problem = diff(df.collect(), expected)
    assert not problem, problem
