"""Load the silver and quarantine tables. Existing rows take precedence, so loads are idempotent.

The functions that take ``(spark, data_dir, warehouse_dir)`` load from a directory of raw extracts
and return the resulting table contents, with numbered columns packed into arrays.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, spark_partition_id

from claimstrata.functions.hashing import fingerprint
from claimstrata.model import cleaning, feeds
from claimstrata.model.access import open_model
from claimstrata.model.catalog import ENCOUNTER_ID, Warehouse
from claimstrata.model.cleaning import FINGERPRINT, IS_REJECTED, IS_VALID
from claimstrata.model.feeds import Feed, StagingReader
from claimstrata.operators.frames import (
    pack_numbered_columns,
    row_counts,
    create_local_frame,
    union_all,
)
from claimstrata.operators.joins import lookup_join
from claimstrata.operators.ordering import number_rows, with_running_totals
from claimstrata.plans.audit import audit
from claimstrata.plans.running import map_concurrently, run_concurrently
from claimstrata.sources.scratch import materialize, scratch_scope
from claimstrata.sources.tables import Table, Versions


def with_delivery_metadata(judged: DataFrame, delivery_no: int) -> DataFrame:
    """Add the delivery metadata columns to newly ingested rows."""
    return judged.selectExpr(
        "*",
        f"{delivery_no:d} AS _first_delivery",
        f"{delivery_no:d} AS _delivery",
        "timestamp(NULL) AS _recovered_at",
    )


def add_to_quarantine(
    warehouse: Warehouse,
    feed: Feed,
    judged: DataFrame,
    label: str = "",
    sources: Versions = {},
) -> None:
    """Append rejected rows that are not already quarantined, keeping duplicates in the batch."""
    quarantine = warehouse.quarantine(feed)
    rejected = judged.filter(IS_REJECTED)
    if feed.key and quarantine.commits():
        # Rows with a missing key can have any number of duplicates, so both sides may be skewed.
        existing = quarantine.read().select(FINGERPRINT).distinct()
        rejected = rejected.withColumn("_origin", spark_partition_id())
        rejected = lookup_join(
            rejected, existing, [FINGERPRINT], "anti", spread_by=["_origin"]
        )
    # Few rows are rejected; without a rebalance every task would write a tiny file.
    quarantine.append(rejected.hint("rebalance"), label, sources=sources)


def _new_encounters(
    feed: Feed, staged: DataFrame, tables: Sequence[Table]
) -> DataFrame:
    """Return the raw encounters that are not stored yet, assigning each the lowest unused id.

    Encounters have no natural key and duplicates can be legitimate, so a row is identified by its
    content hash and occurrence number. Ids are assigned in hash order, so they are deterministic.
    """
    hashed = staged.selectExpr("*", f"{fingerprint(feed.layout)} AS _content")
    stored_dfs = [table.read() for table in tables if table.commits()]
    if not stored_dfs:
        return number_rows(hashed, ["_content"], ENCOUNTER_ID)

    stored = union_all(stored_dfs).select(
        ENCOUNTER_ID, col(FINGERPRINT).alias("_content")
    )
    numbered = with_running_totals(hashed, ["_content"], [], {"_repeat_no": lit(1)})
    stored_counts = stored.groupBy("_content").agg(count("*").alias("_held"))
    joined = lookup_join(
        numbered, stored_counts, ["_content"], "left", spread_by=["_repeat_no"]
    )
    new_rows = number_rows(
        joined.filter("_repeat_no > coalesce(_held, 0)"), ["_content"], "_rank"
    )

    id_count, max_id = stored.agg(count("*"), F.max(ENCOUNTER_ID)).first()
    if not id_count or id_count == max_id:
        return new_rows.withColumn(ENCOUNTER_ID, col("_rank") + id_count)
    # A load interrupted between its two table writes left id gaps; fill them with its missing rows.
    all_ids = staged.sparkSession.range(1, max_id + 1).toDF(ENCOUNTER_ID)
    unused_ids = number_rows(
        all_ids.join(stored, ENCOUNTER_ID, "anti"), [ENCOUNTER_ID], "_rank"
    )
    return new_rows.join(unused_ids, "_rank", "left").withColumn(
        ENCOUNTER_ID, coalesce(ENCOUNTER_ID, col("_rank") + id_count)
    )


def _validate_delivery(
    warehouse: Warehouse, feed: Feed, staged: DataFrame
) -> DataFrame:
    """Validate a delivery's potentially invalid rows, or all new rows if the feed has no key."""
    if feed.key:
        return cleaning.validate_failing_keys(
            feed, materialize(cleaning.find_invalid_rows(feed, staged)), staged
        )
    new_rows = _new_encounters(
        feed, staged, [warehouse.silver(feed), warehouse.quarantine(feed)]
    )
    return cleaning.with_rejection_reason(feed, new_rows, kept=[ENCOUNTER_ID])


def prefilter_by_delivery_keys(
    feed: Feed, silver: Table, staged: DataFrame
) -> DataFrame:
    """Filter the silver scan to a superset of the rows that match the delivery's keys.

    The filter is skipped if the delivery is at least half the table's size. It would prune few
    rows and waste driver memory when all feeds are reloaded concurrently.
    """
    if 2 * staged.count() >= silver.written_rows():
        return silver.read()
    return cleaning.build_key_filter(feed, staged).passing(silver.read())


def _exclude_existing_keys(feed: Feed, staged: DataFrame, silver: Table) -> DataFrame:
    """Validate an incremental delivery and drop valid rows whose key already exists in silver."""
    keyed = cleaning.with_rejection_reason(
        feed, cleaning.deduplicate_by_key(feed, staged)
    ).alias("new")
    existing_keys = (
        prefilter_by_delivery_keys(feed, silver, staged).select(*feed.key).alias("old")
    )
    join_condition = " AND ".join(
        [IS_VALID, *(f"new.{name} = old.{name}" for name in feed.key)]
    )
    keyless = cleaning.with_rejection_reason(
        feed, staged.filter(f"NOT ({cleaning.has_key(feed)})")
    )
    return keyed.join(existing_keys, expr(join_condition), "anti").union(keyless)


def load_feed(
    warehouse: Warehouse,
    feed: Feed,
    staged: DataFrame,
    delivery_no: int = 1,
    label: str = "",
    validate: bool = False,
    sources: Versions = {},
) -> None:
    """Clean one delivery and append its new rows to the feed's silver and quarantine tables.

    The large initial delivery is shuffled once and written directly to silver with no cache or
    copy. With ``validate``, rows are published only if they pass silver's constraints. Quarantine
    is written last, and records the ``sources`` versions that both tables have ingested.
    """
    silver = warehouse.silver(feed).create()
    audit_fn = partial(audit, warehouse, silver.spec) if validate else None

    def write_silver(valid_rows: DataFrame) -> None:
        if cleaning.is_wide(feed):
            # The write sorts within each task, and scan partitions would be too large for that.
            valid_rows = valid_rows.hint("rebalance", *feed.key)
        silver.append(with_delivery_metadata(valid_rows, delivery_no), label, audit_fn)

    with scratch_scope():
        if not feed.key:
            validated = _validate_delivery(warehouse, feed, staged)
            write_silver(validated.filter(IS_VALID))
        elif not silver.commits():
            _, invalid_rows = run_concurrently(
                warehouse.spark,
                lambda: write_silver(cleaning.clean(feed, staged)),
                lambda: materialize(cleaning.find_invalid_rows(feed, staged)),
            )
            validated = cleaning.rejects(feed, invalid_rows, silver.read())
        else:
            validated = materialize(_exclude_existing_keys(feed, staged, silver))
            write_silver(validated.filter(IS_VALID))
        add_to_quarantine(
            warehouse,
            feed,
            with_delivery_metadata(validated, delivery_no),
            label,
            sources,
        )


def load_rejects(
    warehouse: Warehouse, feed: Feed, staged: DataFrame, delivery_no: int = 1
) -> None:
    """Quarantine a delivery's rejected rows, so it can be reviewed before loading into silver."""
    with scratch_scope():
        validated = _validate_delivery(warehouse, feed, staged)
        add_to_quarantine(
            warehouse, feed, with_delivery_metadata(validated, delivery_no)
        )


def load_layer(
    warehouse: Warehouse,
    read_staging: StagingReader,
    selected_feeds: Sequence[Feed] = feeds.FEEDS,
    label: str = "",
) -> None:
    """Load and validate the feeds concurrently from the tables returned by ``read_staging``."""

    def load(feed: Feed) -> None:
        load_feed(
            warehouse, feed, feed.staged(read_staging), label=label, validate=True
        )

    map_concurrently(warehouse.spark, load, selected_feeds)


def load_new_staging(warehouse: Warehouse, feed: Feed, label: str = "") -> None:
    """Incrementally load the warehouse's unprocessed staging commits into silver as one delivery.

    Encounters have no key, so identifying a new occurrence of a row requires the full staging
    table. They are therefore read in full whenever there is a new commit.
    """
    quarantine = warehouse.quarantine(feed)
    loaded_versions = quarantine.snapshot().sources
    current_versions = {}

    def read_incremental(name: str) -> DataFrame:
        table = warehouse.staging(name).create()
        current_versions[table.spec.full_name] = table.version()
        last_version = loaded_versions.get(table.spec.full_name)
        return (
            table.added_since(last_version)
            if feed.key and last_version
            else table.read()
        )

    staged = feed.staged(read_incremental).select(*feed.layout)
    if current_versions == loaded_versions:
        warehouse.silver(feed).confirm(label)
        quarantine.confirm(label)
    else:
        load_feed(
            warehouse,
            feed,
            staged,
            label=label,
            validate=True,
            sources=current_versions,
        )


def _count_staged_and_duplicates(feed: Feed, staged: DataFrame) -> DataFrame:
    """Count staged rows and dropped duplicates from the keys alone, to reconcile a feed's load."""
    key = [
        expr(f"IF({cleaning.has_key(feed)}, {feed.typed(name)}, NULL)")
        for name in feed.key
    ]
    key_counts = staged.groupBy(
        expr(f"{cleaning.has_key(feed)} AS keyed"), *key
    ).count()
    return key_counts.selectExpr(
        f"'{feed.name}' AS table_name",
        "coalesce(sum(count), 0) AS staged_rows",
        f"coalesce(sum(count - 1) FILTER (WHERE keyed AND {bool(feed.key)}), 0) AS dropped_copies",
    )


def _count_stored_rows(warehouse: Warehouse) -> dict[str, tuple[int, int]]:
    tables = {
        table.spec.full_name: table.read()
        for feed in feeds.FEEDS
        for table in (warehouse.silver(feed), warehouse.quarantine(feed))
    }
    counts = dict(row_counts(tables).collect())
    return {
        f.name: (counts[f"silver.{f.name}"], counts[f"quarantine.{f.name}"])
        for f in feeds.FEEDS
    }


def silver_layer_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all six feeds, rerun the load to check idempotency, and reconcile the row counts.

    Per feed, ``staged_rows = dropped_copies + loaded_rows + quarantined_rows``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    model = open_model(spark, data_dir)
    load_layer(warehouse, model.staging)
    initial_counts = _count_stored_rows(warehouse)
    load_layer(warehouse, model.staging)
    rerun_counts = _count_stored_rows(warehouse)
    stored_counts = create_local_frame(
        spark,
        [
            (name, *counts, sum(counts) - sum(initial_counts[name]))
            for name, counts in rerun_counts.items()
        ],
        "table_name string, loaded_rows bigint, quarantined_rows bigint, added_on_rerun bigint",
    )
    staged_counts = union_all(
        _count_staged_and_duplicates(feed, model.staged(feed)) for feed in feeds.FEEDS
    )
    return staged_counts.join(stored_counts, "table_name")


def _build_silver_table(
    feed: Feed, spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> DataFrame:
    warehouse = Warehouse(spark, warehouse_dir)
    load_feed(warehouse, feed, open_model(spark, data_dir).staged(feed))
    return pack_numbered_columns(warehouse.silver(feed).content())


def _quarantine(
    feed: Feed, spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> DataFrame:
    warehouse = Warehouse(spark, warehouse_dir)
    load_rejects(warehouse, feed, open_model(spark, data_dir).staged(feed))
    return pack_numbered_columns(warehouse.quarantine(feed).content())


def silver_beneficiary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the three yearly summaries into one decoded table, one row per patient and year."""
    return _build_silver_table(feeds.BENEFICIARY, spark, data_dir, warehouse_dir)


def silver_inpatient_claims(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load inpatient claims, one row per claim and segment."""
    return _build_silver_table(feeds.INPATIENT, spark, data_dir, warehouse_dir)


def silver_outpatient_claims(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load outpatient claims, one row per claim and segment."""
    return _build_silver_table(feeds.OUTPATIENT, spark, data_dir, warehouse_dir)


def silver_carrier_claims(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load carrier (physician) claims, one row per claim including its 13 service lines."""
    return _build_silver_table(feeds.CARRIER, spark, data_dir, warehouse_dir)


def silver_prescriptions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load prescription fills, one row per fill."""
    return _build_silver_table(feeds.PRESCRIPTIONS, spark, data_dir, warehouse_dir)


def silver_encounters(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load hospital encounters, keeping duplicates and assigning a surrogate ``encounter_id``."""
    return _build_silver_table(feeds.ENCOUNTERS, spark, data_dir, warehouse_dir)


def quarantine_beneficiary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine summaries with a missing id, an amount overflow, or death before birth."""
    return _quarantine(feeds.BENEFICIARY, spark, data_dir, warehouse_dir)


def quarantine_inpatient_claims(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine inpatient claims with a missing key, amount overflow, or inverted date range."""
    return _quarantine(feeds.INPATIENT, spark, data_dir, warehouse_dir)


def quarantine_outpatient_claims(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine outpatient claims with a missing key, amount overflow, or inverted date range."""
    return _quarantine(feeds.OUTPATIENT, spark, data_dir, warehouse_dir)


def quarantine_carrier_claims(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine carrier claims with an invalid key, amount or dates, including all their lines."""
    return _quarantine(feeds.CARRIER, spark, data_dir, warehouse_dir)


def quarantine_prescriptions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine fills with a missing key, an amount or quantity overflow, or a negative cost."""
    return _quarantine(feeds.PRESCRIPTIONS, spark, data_dir, warehouse_dir)


def quarantine_encounters(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine encounters with a malformed date, amount overflow, or discharge before admission."""
    return _quarantine(feeds.ENCOUNTERS, spark, data_dir, warehouse_dir)
