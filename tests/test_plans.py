"""Physical plans: pushed filters, pruned columns, broadcast joins, Python only where asked."""

from blotter.plans import age, distance, places


def plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_filters_and_columns_reach_the_scan(spark, sf01):
    p = plan(age.age_band_counts(spark, sf01))
    assert "PushedFilters: [IsNotNull(crm_cd_desc), IsNotNull(vict_age), StringContains(crm_cd_desc,AGGRAVATED ASSAULT), GreaterThan(vict_age,0)]" in p
    assert "ReadSchema: struct<crm_cd_desc:string,vict_age:int>" in p


def test_python_runs_only_in_the_rule_variant(spark, sf01):
    assert "ArrowEvalPython" in plan(age.age_band_counts_udf(spark, sf01)) or "BatchEvalPython" in plan(
        age.age_band_counts_udf(spark, sf01)
    )
    for df in (age.age_band_counts(spark, sf01), distance.weapon_distance_by_division(spark, sf01),
               places.repeat_locations_top10_by_area(spark, sf01)):
        p = plan(df)
        assert "EvalPython" not in p and "PythonUDF" not in p


def test_top_k_limits_rows_before_the_shuffle(spark, sf01):
    text = plan(places.repeat_locations_top10_by_area(spark, sf01))
    assert "WindowGroupLimit" in text


def test_station_lookups_pair_and_move_no_reports(spark, sf01):
    nearest = plan(distance.nearest_station_per_incident(spark, sf01))
    assert nearest.count("BroadcastHashJoin") >= 2 and "hashpartitioning" not in nearest
    agreement = plan(distance.weapon_mo_agreement(spark, sf01))
    assert "Subquery" in agreement
    for p in (nearest, agreement):
        assert "NestedLoopJoin" not in p and "CartesianProduct" not in p and "SortMergeJoin" not in p
