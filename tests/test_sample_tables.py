"""Each job against its reference SQL on the sample tables, and plan checks at scale-relevant points."""

import bisect
import os

import pyarrow.parquet as pq
import pytest

from panelmart import jobs
from panelmart.operators.profile import audit_join_key, join_key_quality
from panelmart.oracles import oracle_queries
from panelmart.sources.tables import load_sources
from tests.compare import diff, duck

# Jobs whose reference SQL is stated over the raw tables; the streaming jobs are tested elsewhere.
JOB_NAMES = {"build_star": "build_star_job"}
NAMES = sorted(n for n in oracle_queries() if not n.startswith("stream_"))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sample(data_root, request):
    """The small scale factor, and the copy with NULLs, repeated rows and repeated keys."""
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(sample):
    return duck(sample)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, sample, con, name):
    df = getattr(jobs, JOB_NAMES.get(name, name))(spark, sample)
    res = con.execute(oracle_queries()[name])
    assert [c[0] for c in res.description] == df.columns
    problems = diff([tuple(r) for r in df.collect()], res.fetchall(), df.columns)
    assert not problems, problems


def test_scan_prunes_columns_and_pushes_filters(spark, sample):
    plan = jobs.names_containing(spark, sample)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(country_name), StringContains(country_name,Old )]" in plan
    assert "ReadSchema: struct<country_name:string,market_year:smallint>" in plan


def test_fact_plan_aggregates_before_the_mapping_join(spark, sample):
    fact = jobs.build_measure_fact(spark, sample)
    plan = fact._jdf.queryExecution().executedPlan().toString()
    first_agg = plan.rfind("HashAggregate")
    assert first_agg > plan.rfind("Join") or "partial_sum" in plan[plan.rfind("Join"):]
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan.split("Scan parquet")[0].split("Join")[0]


def test_unresolved_gate_fires_on_the_sample(spark, sample):
    assert jobs.unresolved_names(spark, sample).count() == 0


def test_double_counts_compare_two_rankings(spark, sample, con):
    """Each side equals the reference ranking over its own source, one of which holds every observation once."""
    once = duck(sample)
    once.execute("CREATE OR REPLACE VIEW supply_obs AS SELECT DISTINCT * EXCLUDE (load_batch, loaded_at), 1 AS load_batch "
                 f"FROM read_parquet('{sample}/supply_obs.parquet')")
    df = jobs.double_count_impact(spark, sample)
    got = {r.iso3: r for r in df.collect()}
    for side, source in (("published", con), ("corrected", once)):
        composites = {iso3: composite for iso3, *_, composite in source.execute(oracle_queries()["composite_scores"]).fetchall()}
        sizes = dict(source.execute(f"SELECT iso3, market_size_kg FROM ({oracle_queries()['ranking_candidates']})").fetchall())
        order = sorted(composites, key=lambda iso3: (-round(composites[iso3] * 1e9), iso3))
        assert set(got) == set(order)
        for rank, iso3 in enumerate(order, 1):
            row = got[iso3]
            assert row[f"rank_{side}"] == rank
            assert row[f"composite_{side}"] == pytest.approx(composites[iso3], abs=1e-9)
            assert row[f"market_size_{side}_kg"] == sizes[iso3]


def profiled_in_steps(spark, sample, scratch):
    """The profile from sketches stored over three runs, the last of which finds nothing new."""
    for last in (20, None):
        jobs.profile_new_loads(spark, sample, up_to=last, warehouse=scratch)
    return jobs.profile_new_loads(spark, sample, warehouse=scratch)


@pytest.mark.parametrize("profile", [lambda spark, sample, _: jobs.approx_source_profile(spark, sample), profiled_in_steps])
def test_approximate_profile_keeps_its_error_bounds(spark, sample, con, scratch, profile):
    df = profile(spark, sample, scratch)
    assert df.dtypes == jobs.approx_source_profile(spark, sample).dtypes
    got = {r.attribute_description: r for r in df.collect()}
    exact = con.execute(
        "SELECT attribute_description, count(*), count(DISTINCT country_name), count(DISTINCT reporting_area) "
        "FROM supply_obs GROUP BY 1"
    ).fetchall()
    assert set(got) == {e[0] for e in exact}
    for attr, n_rows, n_names, n_areas in exact:
        row = got[attr]
        assert row.n_rows == n_rows
        assert abs(row.approx_names - n_names) <= 0.05 * n_names
        assert abs(row.approx_areas - n_areas) <= 0.05 * n_areas
        values = sorted(v for (v,) in con.execute(
            "SELECT CAST(value AS DOUBLE) FROM supply_obs WHERE attribute_description IS NOT DISTINCT FROM ? "
            "AND value IS NOT NULL", [attr]).fetchall())
        if not values:
            assert row.median_value is None
            continue
        # Any rank the value holds among ties may count; the exact median's rank is (n + 1) / 2.
        lo, hi = bisect.bisect_left(values, row.median_value) + 1, bisect.bisect_right(values, row.median_value)
        assert lo <= hi, "the median is not one of the values"
        mid = (len(values) + 1) / 2
        assert min(abs(r - mid) for r in (lo, hi, min(max(mid, lo), hi))) <= 0.01 * len(values)


def test_shapes_match_the_stored_files(spark, sample):
    got = {r.table_name: r for r in jobs.profile_shape(spark, sample).collect()}
    assert set(got) == {"supply_obs", "area_codes", "population_wide", "name_overrides"}
    for name, row in got.items():
        f = pq.ParquetFile(os.path.join(sample, f"{name}.parquet"))
        assert (row.n_rows, row.n_columns, list(row.column_names)) == (
            f.metadata.num_rows, len(f.schema_arrow.names), f.schema_arrow.names)


def test_join_key_quality_counts_the_audit(spark, sample):
    src = load_sources(spark, sample)
    rows = audit_join_key(src.observations, src.spine_raw).collect()
    assert tuple(join_key_quality(src.observations, src.spine_raw).first()) == (sum(r.correct for r in rows), len(rows))


def test_source_profile_reports_every_section(spark, sample):
    rows = jobs.profile_sources(spark, sample).collect()
    sections = {r.section for r in rows}
    assert {"shape", "panel"} <= sections
    shape = {r.item: r.value for r in rows if r.section == "shape"}
    n = pq.ParquetFile(os.path.join(sample, "supply_obs.parquet")).metadata.num_rows
    assert shape["supply_obs"].startswith(f"{n} rows,")
