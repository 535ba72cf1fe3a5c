"""Command-line interface to build and update a warehouse and run reports on it."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimstrata.learning import (
    billing_anomalies,
    cost_forecast,
    readmission_risk,
    segments,
)
from claimstrata.model import catalog
from claimstrata.model.access import DerivedModel
from claimstrata.model.catalog import Warehouse
from claimstrata.model.feeds import CLAIM_FEEDS, PRESCRIPTIONS
from claimstrata.plans import bronze, deliveries, lookup, refresh, silver
from claimstrata.plans.build import Build, run_warehouse
from claimstrata.plans.running import table_sizes
from claimstrata.plans.sql_access import register_tables
from claimstrata.reports import (
    adherence,
    carrier,
    dashboard,
    estimates,
    history,
    networks,
    outcomes,
    prevalence,
    providers,
    quality,
    readmissions,
    reconciliation,
    utilization,
)
from claimstrata.session import build_session
from claimstrata.sources.landing import (
    FILE_TYPES,
    NAMING_CONVENTIONS,
    LandingFolder,
    Selection,
)
from claimstrata.sources.layouts import STAGING_LAYOUTS, text_schema
from claimstrata.streaming.landing import ingest_stream
from claimstrata.streaming.physician_totals import COUNTED_CLAIMS, TOTALS
from claimstrata.streaming.readmission_flags import FLAGS

REPORTS = {
    report.__name__: report
    for report in (
        adherence.adherence_by_drug,
        adherence.adherence_covered_days,
        billing_anomalies.provider_billing_anomalies,
        carrier.carrier_claim_lines,
        carrier.carrier_totals_all_lines,
        cost_forecast.next_year_cost_model,
        dashboard.dashboard_export,
        estimates.approx_provider_patients,
        estimates.approx_payment_percentiles,
        estimates.approx_frequent_drugs,
        history.beneficiary_history,
        networks.physician_billing_groups,
        networks.provider_flow_rank,
        outcomes.adherence_outcomes,
        outcomes.condition_incidence,
        outcomes.hospital_case_mix,
        prevalence.prevalence_by_gender,
        prevalence.prevalence_by_age_group,
        prevalence.prevalence_gender_gap,
        prevalence.prevalence_age_trend,
        providers.top_providers_by_patients,
        providers.top_providers_by_reimbursement,
        providers.top_providers_by_claims,
        providers.agg_provider_year_all_claims,
        providers.provider_distinct_patients,
        quality.row_hashes,
        quality.quarantine_summary,
        quality.dq_duplicate_keys,
        quality.dq_missing_values,
        quality.dq_unreadable_values,
        quality.dq_date_order,
        quality.dq_decode_distribution,
        quality.dq_declared_lengths,
        readmission_risk.readmission_risk_model,
        readmissions.readmission_rates,
        readmissions.readmission_trend,
        readmissions.readmission_stays,
        readmissions.hospital_readmission_rates,
        readmissions.inpatient_episodes,
        readmissions.post_discharge_followup,
        reconciliation.dq_orphan_records,
        reconciliation.dq_fact_reconciliation,
        reconciliation.reimbursement_reconciliation,
        reconciliation.agg_beneficiary_year_literal,
        segments.beneficiary_segments,
        utilization.claims_by_type,
        utilization.diagnosis_frequency,
        utilization.monthly_utilization,
        utilization.cost_per_member_month,
        utilization.cost_by_condition_count,
        utilization.encounter_summary,
        utilization.high_cost_beneficiaries,
    )
}
REDELIVERABLE_FEEDS = {
    feed.name: feed for feed in (*CLAIM_FEEDS.values(), PRESCRIPTIONS)
}


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Reload staging from landed files, then build silver and gold."""
    folder = LandingFolder(spark, args.landing, args.naming)
    return run_warehouse(Warehouse(spark, args.warehouse), folder, args.selection)


def _check(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Report which landed files would be rejected, without loading any."""
    folder = LandingFolder(spark, args.landing, args.naming)
    return folder.check(folder.data_files(args.selection)).drop(
        "location", "blank_header"
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append landed files that have not yet been loaded into staging."""
    warehouse = Warehouse(spark, args.warehouse)
    folder = LandingFolder(spark, args.landing, args.naming)
    if args.watch:
        stream = ingest_stream(warehouse, folder, args.selection)
        stream.trigger(processingTime=args.watch).start().awaitTermination()
    else:
        bronze.ingest(warehouse, folder, folder.data_files(args.selection))
    return table_sizes(warehouse, catalog.STAGING.values())


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load CSV files with arbitrary names into one staging table."""
    return bronze.load_files(
        Warehouse(spark, args.warehouse), args.files, args.table, args.mode
    )


def _build(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build silver and gold from staging, or resume an interrupted build."""
    build = Build(Warehouse(spark, args.warehouse), args.build_id)
    build.run(DerivedModel(spark, args.extracts).staging if args.extracts else None)
    return build.status()


def _deliver(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load an incremental delivery into silver and refresh gold."""
    warehouse = Warehouse(spark, args.warehouse)
    feed = REDELIVERABLE_FEEDS[args.feed]
    delivery_df = spark.read.schema(text_schema(feed.layout)).parquet(args.rows)
    load = deliveries.upsert if args.overwrite_changed else silver.load_feed
    load(warehouse, feed, delivery_df, args.delivery_no)
    deliveries.mark_recovered(warehouse, feed)
    refresh.refresh_gold(warehouse)
    return table_sizes(
        warehouse, [catalog.SILVER[feed], catalog.QUARANTINE[feed], *catalog.GOLD]
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compact partitions fragmented by merges and appends. Pause other writers first."""
    warehouse = Warehouse(spark, args.warehouse)
    specs = (*catalog.BUILT_TABLES, TOTALS, COUNTED_CLAIMS, FLAGS)
    existing_specs = [spec for spec in specs if warehouse.table(spec).version()]
    refresh.compact(warehouse, existing_specs)
    return table_sizes(warehouse, existing_specs)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a SQL query on the tables silver.*, silver.*_quarantine and gold.*."""
    register_tables(spark, args.warehouse)
    return spark.sql(args.query)


def _lookup(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Look up claims and prescription fills by date range or patient ID."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.period:
        return lookup.services_between(warehouse, *args.period)
    return lookup.services_for_patients(warehouse, args.patients)


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a report or model on a warehouse or on a folder of raw extracts."""
    report = REPORTS[args.name]
    if "warehouse_dir" in inspect.signature(report).parameters:
        return report(spark, args.data, args.keep_in)
    return report(spark, args.data)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="claimstrata", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, job, landing: bool, warehouse: bool
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        if landing:
            subparser.add_argument(
                "--landing", required=True, help="folder of delivered CSV files"
            )
            subparser.add_argument(
                "--samples", nargs="+", default=["all"], help="1 to 20, or all"
            )
            subparser.add_argument(
                "--file-types", nargs="+", choices=FILE_TYPES, help="default: all"
            )
            subparser.add_argument(
                "--naming",
                choices=NAMING_CONVENTIONS,
                default="table",
                help="file name scheme",
            )
        if warehouse:
            subparser.add_argument(
                "--warehouse", required=True, help="root folder of the warehouse"
            )
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=50, help="rows to print without --output"
        )
        return subparser

    add_command("run", _run, landing=True, warehouse=True)
    add_command("check", _check, landing=True, warehouse=False)

    ingest_parser = add_command("ingest", _ingest, landing=True, warehouse=True)
    ingest_parser.add_argument(
        "--watch", metavar="INTERVAL", help="keep watching, such as '1 minute'"
    )

    load_parser = add_command("load", _load, landing=False, warehouse=True)
    load_parser.add_argument("table", choices=STAGING_LAYOUTS)
    load_parser.add_argument("files", nargs="+", help="CSV files with a header line")
    load_parser.add_argument("--mode", choices=bronze.LOAD_MODES, required=True)

    build_parser = add_command("build", _build, landing=False, warehouse=True)
    build_parser.add_argument(
        "--build-id", help="name of the build; give it again to resume"
    )
    build_parser.add_argument(
        "--extracts", help="read raw Parquet extracts instead of staging"
    )

    deliver_parser = add_command("deliver", _deliver, landing=False, warehouse=True)
    deliver_parser.add_argument("feed", choices=REDELIVERABLE_FEEDS)
    deliver_parser.add_argument(
        "rows", help="Parquet file or folder with the feed's raw columns"
    )
    deliver_parser.add_argument(
        "--delivery-no", type=int, required=True, help="the first load is 1"
    )
    deliver_parser.add_argument(
        "--overwrite-changed", action="store_true", help="let corrections win"
    )

    add_command("compact", _compact, landing=False, warehouse=True)
    add_command("sql", _sql, landing=False, warehouse=True).add_argument("query")

    lookup_parser = add_command("lookup", _lookup, landing=False, warehouse=True)
    filter_group = lookup_parser.add_mutually_exclusive_group(required=True)
    filter_group.add_argument(
        "--period", nargs=2, type=date.fromisoformat, metavar=("FIRST", "LAST")
    )
    filter_group.add_argument("--patients", nargs="+", metavar="ID")

    report_parser = add_command("report", _report, landing=False, warehouse=False)
    report_parser.add_argument(
        "name", choices=REPORTS, metavar="NAME", help=", ".join(REPORTS)
    )
    report_parser.add_argument(
        "--data", required=True, help="a warehouse or a folder of raw extracts"
    )
    report_parser.add_argument(
        "--keep-in", help="warehouse for exports, sketches and quality reports"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and print or write its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "samples" in args:
        try:
            samples = (
                "all" if args.samples == ["all"] else [int(n) for n in args.samples]
            )
            args.selection = Selection.of(samples, args.file_types or "all")
        except ValueError as error:
            parser.error(str(error))

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("claimstrata").setLevel(logging.INFO)
    result_df = args.job(SparkSession.getActiveSession() or build_session(), args)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=False)
