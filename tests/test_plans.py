"""Plan shape: typing stays native, country names join by broadcast, filters reach the scan."""

from __future__ import annotations

from ludex.operators import tables
from ludex.sources.landing import LandingTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_games_table_runs_without_python(spark, small_dir):
    plan = _plan(tables.games_table(LandingTables.from_dir(spark, small_dir)))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_country_names_use_broadcast_join(spark, small_dir):
    plan = _plan(tables.companies_table(LandingTables.from_dir(spark, small_dir)))
    assert "BroadcastHashJoin" in plan and "LeftOuter" in plan


def test_line_scans_read_only_needed_columns(spark, small_dir):
    t = LandingTables.from_dir(spark, small_dir)
    plan = _plan(tables.lookup_table(t))
    assert "ReadSchema: struct<landing_id:bigint,pos:int,payload:string>" in plan
