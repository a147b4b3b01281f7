"""Worked examples with results computed by hand."""

from blotter.plans import age, distance, income
from tests.util import code_lines, crimes, stations


def test_age_bands_by_hand(spark):
    ages = [None, -1, 0, 1, 17, 18, 24, 25, 64, 65]
    rows = [{"crm_cd_desc": "X AGGRAVATED ASSAULT", "vict_age": a} for a in ages]
    rows += [{"crm_cd_desc": "x aggravated assault", "vict_age": 30}, {"crm_cd_desc": None, "vict_age": 30}]
    df = crimes(spark, rows)
    want = [("Adults", 2), ("Kids", 2), ("Young Adults", 2), ("Elderly", 1)]
    assert [tuple(r) for r in age.count_age_bands(df).collect()] == want
    assert [tuple(r) for r in age.count_age_bands_with_rule(df).collect()] == want


def _closure_input(spark):
    day = "01/08/2020 12:00:00 AM"
    rows = [(day, 1, "Arrest"), (day, 2, "Arrest"), (day, 2, "Invest Cont"), (day, 3, "Arrest"),
            (day, 3, "UNK"), (day, 4, None), (day, 9, "Arrest"), (day, 9, "Arrest"), (day, 9, "Arrest"),
            (day, 9, "UNK"), ("not a date", 1, "Arrest")]
    df = crimes(spark, [{"date_occ": d, "area": a, "status_desc": s} for d, a, s in rows])
    st = stations(spark, [(i, name, i, -118.0, 34.0) for i, name in enumerate("ABCD", start=1)])
    return df, st


def test_income_per_capita_by_hand(spark):
    census = spark.createDataFrame(
        [(1, 100, 40), (2, 0, 40), (3, None, 40), (4, 100, None), (5, 100, 40), (6, 100, 40)],
        "zip_code int, total_population int, total_households int",
    )
    inc = spark.createDataFrame(
        [(1, "$50,000"), (2, "$50,000"), (3, "$50,000"), (4, "$50,000"), (5, "---")],
        "zip_code int, estimated_median_income string",
    )
    got = dict(income.income_per_capita_rows(census, inc).collect())
    assert got == {1: 20000.0, 2: 0.0, 3: 0.0, 4: None, 5: None}
    zero = [tuple(r) for r in income.income_per_capita_rows(census, inc, missing="zero").orderBy("zip_code").collect()]
    assert zero == [(1, 20000.0), (2, 0.0), (3, 0.0), (4, 0.0), (5, 0.0)]


def test_null_zip_pairs_only_in_null_safe_join(spark):
    census = spark.createDataFrame([(None, 10, 5), (7, 10, 5), (7, 20, 5)], "zip_code int, total_population int, total_households int")
    inc = spark.createDataFrame([(None, "$1"), (7, "$2")], "zip_code int, estimated_median_income string")
    assert income.joined_zip_rows(census, inc).count() == 2
    pairs = income.null_safe_zip_pairs(census, inc).collect()
    assert len(pairs) == 3 and sum(r.zip_code is None for r in pairs) == 1


def test_weapon_distance_by_hand(spark):
    lines = code_lines(spark, ["0100 Handgun shown", "0200 WEAPON hidden", "0300 Work begun", "0400 Took bag", "0500"])
    st = stations(spark, [(1, "A", 1, -118.0, 34.0)])
    rows = [
        {"area": 1, "mocodes": "0100 0200", "lat": 35.0, "lon": -118.0},
        {"area": 1, "mocodes": "0300  0400", "lat": 34.0, "lon": -118.0},
        {"area": 1, "mocodes": "0100", "lat": 0.0, "lon": -118.0},
        {"area": 1, "mocodes": None, "lat": 34.0, "lon": -118.0},
        {"area": 1, "mocodes": "0500", "lat": 34.0, "lon": -118.0},
        {"area": 9, "mocodes": "0100", "lat": 34.0, "lon": -118.0},
    ]
    out = distance.weapon_distance(crimes(spark, rows), distance.parse_code_lines(lines), st).collect()
    assert [tuple(r) for r in out] == [("A", 3, 74.13)]


def test_nearest_station_ties_go_to_smallest_objectid(spark):
    st = stations(spark, [(5, "FAR", 1, -118.5, 34.0), (3, "TWIN B", 2, -118.0, 34.1), (2, "TWIN A", 3, -118.0, 34.1)])
    rows = [{"dr_no": 1, "area": 1, "lat": 34.1, "lon": -118.0}, {"dr_no": 2, "area": 7, "lat": 34.1, "lon": -118.0}]
    out = {r.dr_no: r for r in distance.nearest_stations(crimes(spark, rows), st).collect()}
    assert out[1].nearest_division == "TWIN A" and out[1].nearest_km == 0.0
    assert out[1].own_km > out[1].nearest_km
    assert out[2].own_km is None
