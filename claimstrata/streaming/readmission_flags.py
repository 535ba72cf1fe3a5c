"""Flag readmissions in a stream of inpatient claims that may arrive out of order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import bool_or, col, count, expr
from pyspark.sql.streaming import DataStreamWriter

from claimstrata.model.access import open_model
from claimstrata.model.catalog import Warehouse
from claimstrata.model.cleaning import IS_VALID
from claimstrata.model.feeds import INPATIENT
from claimstrata.operators.frames import union_all
from claimstrata.operators.joins import lookup_join
from claimstrata.reports.readmissions import (
    STAY_COLUMNS,
    select_valid_stays,
    flag_readmissions,
)
from claimstrata.sources.scratch import materialize
from claimstrata.sources.tables import Partitioning, TableSpec
from claimstrata.streaming.backfill import backfill
from claimstrata.streaming.survivors import (
    IS_CORRECTION,
    apply_changes,
    deduplicate_stream,
    get_superseded_rows,
)

FLAGS = TableSpec(
    "live",
    "readmission_flags",
    {
        "clm_id": "string",
        "segment": "smallint",
        "desynpuf_id": "string",
        "clm_admsn_dt": "date",
        "nch_bene_dschrg_dt": "date",
        "dx_code": "string",
        "stay_year": "smallint",
        "prior_discharge_dt": "date",
        "gap_days": "int",
        "is_readmission": "boolean",
    },
    {"bucket": "int"},
    partition_by=Partitioning.by_hash("desynpuf_id"),
    key=INPATIENT.key,
)


def _get_adjacent_stays(stored: DataFrame, changed: DataFrame) -> DataFrame:
    """Return stored stays on each ``changed`` admission date and the patient's adjacent ones.

    Only stays on a changed admission date or the next one can get a different prior stay, so they
    are marked ``affected``. The previous admission date only supplies that prior stay. This limits
    recomputation to a few dates, even for a patient with a very long history.
    """
    patients = changed.select("desynpuf_id").distinct()
    history = lookup_join(
        stored, patients, ["desynpuf_id"], "semi", spread_by=["clm_id"]
    )
    date_key = ["desynpuf_id", "clm_admsn_dt"]
    dates = union_all(
        [history.select(*date_key), changed.selectExpr(*date_key, "1 AS change")]
    )
    patient_window = Window.partitionBy("desynpuf_id").orderBy("clm_admsn_dt")
    adjacent_dates = (
        dates.groupBy(*date_key)
        .agg((count("change") > 0).alias("changed"))
        .select(
            *date_key,
            bool_or("changed")
            .over(patient_window.rowsBetween(-1, 0))
            .alias("affected"),
            bool_or("changed").over(patient_window.rowsBetween(-1, 1)).alias("needed"),
        )
        .filter("needed")
    )
    return lookup_join(
        history, adjacent_dates, date_key, spread_by=["clm_id"], census=stored
    )


def readmission_flags_stream(warehouse: Warehouse, raw: DataFrame) -> DataStreamWriter:
    """Incrementally maintain the readmission flag of every stay.

    A late or corrected stay can affect adjacent stays, so each micro-batch recomputes the flags
    around every change from the affected patients' partitions. It upserts only new stays and those
    whose prior discharge date has changed.
    """
    flags = warehouse.table(FLAGS).create()
    key_columns = list(FLAGS.key)

    def merge_batch(changes: DataFrame, commit_label: str) -> None:
        corrected_keys = changes.filter(IS_CORRECTION).select(*key_columns)
        incoming = select_valid_stays(changes.filter(IS_VALID).select(*STAY_COLUMNS))
        superseded = get_superseded_rows(flags, corrected_keys)
        changed = union_all([incoming, superseded])
        existing = (
            _get_adjacent_stays(
                flags.read(partitions=FLAGS.partitions_of(changed)), changed
            )
            .join(corrected_keys, key_columns, "anti")
            .withColumnRenamed("prior_discharge_dt", "stored_prior")
            .select(*incoming.columns, "bucket", "affected", "stored_prior")
        )
        is_new = col("affected").isNull()
        prior_changed = expr(
            "affected AND stored_prior IS DISTINCT FROM prior_discharge_dt"
        )
        flagged = flag_readmissions(union_all([existing, incoming])).drop("next")
        upserts = materialize(flagged.filter(is_new | prior_changed))
        flags.merge(
            upserts,
            union_all([superseded, upserts.filter(prior_changed)]),
            commit_label,
        )

    changes = deduplicate_stream(INPATIENT, raw, STAY_COLUMNS)
    return apply_changes(changes, flags, merge_batch)


def stream_readmission_flags(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream inpatient claims and return every stay with its final readmission flag."""
    warehouse = Warehouse(spark, warehouse_dir)
    raw = open_model(spark, data_dir).staged(INPATIENT)
    table = warehouse.table(FLAGS)
    backfill(
        raw, table.location / "inbox", partial(readmission_flags_stream, warehouse)
    )
    return table.content()
