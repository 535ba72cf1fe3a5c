"""Every job and report with an exact result must match its reference SQL query."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from claimstrata import crosscheck
from claimstrata.cli import REPORTS
from claimstrata.model import catalog
from claimstrata.model.access import DerivedModel
from claimstrata.model.catalog import BUILT_TABLES, Warehouse
from claimstrata.operators.frames import pack_numbered_columns
from claimstrata.plans import bronze, deliveries, gold, lookup, refresh, silver
from claimstrata.plans.build import Build
from claimstrata.streaming import (
    landing,
    physician_totals,
    prescriptions,
    readmission_flags,
)
from tests.records import make_edge_case_tables
from tests.support import (
    assert_same_but_for_keys,
    assert_same_rows,
    large_data_paths,
    collect_sorted,
    sample_dir,
    run_crosscheck_sql,
    write_extracts,
)

_JOB_MODULES = (bronze, silver, gold, deliveries, refresh, lookup)
_STREAM_MODULES = (landing, prescriptions, physician_totals, readmission_flags)

CROSSCHECKED_REPORTS = {
    name: report for name, report in REPORTS.items() if name in crosscheck.names()
}
CROSSCHECKED_JOBS = CROSSCHECKED_REPORTS | {
    name: getattr(module, name)
    for module in (*_JOB_MODULES, *_STREAM_MODULES)
    for name in crosscheck.names()
    if hasattr(module, name)
}


def run_selected(spark, request, data_dir):
    """Return a future per selected test's job. Small jobs mostly wait, so run them concurrently."""
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]

    def run_job(name):
        return CROSSCHECKED_JOBS[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(5) as pool:
        job_names = [test.callspec.params["name"] for test in tests]
        return {name: pool.submit(run_job, name) for name in job_names}


@pytest.fixture(scope="module")
def sample_results(spark, request):
    return run_selected(spark, request, sample_dir("sf0.01"))


@pytest.mark.parametrize("name", CROSSCHECKED_JOBS)
def test_job_matches_sql_on_sample_extracts(sample_results, name):
    expected = run_crosscheck_sql(name, sample_dir("sf0.01"))
    assert expected.num_rows
    is_gold = any(spec.name == name for spec in catalog.GOLD)
    assert_matches = assert_same_but_for_keys if is_gold else assert_same_rows
    assert_matches(sample_results[name].result(), expected)


@pytest.fixture(scope="module")
def odd_extracts(tmp_path_factory):
    return write_extracts(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="module")
def odd_warehouse(spark, odd_extracts, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    for name in catalog.STAGING:
        staging_df = DerivedModel(spark, odd_extracts).staging(name)
        warehouse.staging(name).replace(
            staging_df.selectExpr("*", "'made up' AS _source_path")
        )
    Build(warehouse).run()
    return warehouse


@pytest.mark.parametrize(
    "spec", BUILT_TABLES, ids=lambda spec: f"{spec.layer}.{spec.name}"
)
def test_table_matches_sql_on_edge_cases(odd_warehouse, odd_extracts, spec):
    aliases = {
        "prescription_drug_events": "prescriptions",
        "hospital_encounters": "encounters",
    }
    name = (
        spec.name
        if spec.layer == "gold"
        else f"{spec.layer}_{aliases.get(spec.name, spec.name)}"
    )
    df = odd_warehouse.table(spec).content()
    df = df if spec.layer == "gold" else pack_numbered_columns(df)
    assert_same_but_for_keys(df, run_crosscheck_sql(name, odd_extracts))


@pytest.mark.parametrize(
    "spec", [*catalog.FACTS, *catalog.AGGREGATES], ids=lambda spec: spec.name
)
def test_surrogate_keys_resolve_to_matching_natural_keys(odd_warehouse, spec):
    for dimension in set(spec.references.values()) - {catalog.DIM_TIME}:
        key_columns = (dimension.surrogate, *dimension.key)
        referenced_keys, dimension_keys = (
            set(collect_sorted(odd_warehouse.table(s).read(), *key_columns))
            for s in (spec, dimension)
        )
        assert referenced_keys and referenced_keys <= dimension_keys | {(None, None)}


@pytest.fixture(scope="module")
def odd_results(spark, request, odd_warehouse):
    with large_data_paths(spark):
        return run_selected(spark, request, odd_warehouse.root.path)


@pytest.mark.parametrize("name", CROSSCHECKED_REPORTS)
def test_report_matches_sql_on_edge_case_warehouse(odd_results, odd_extracts, name):
    assert_same_rows(odd_results[name].result(), run_crosscheck_sql(name, odd_extracts))
