"""Load landed CSV files into the eight string-typed staging tables.

Functions that take ``(spark, data_dir)`` read the archived ``landing_lines`` delivery from an
extract folder. :func:`reload_staging` and :func:`ingest` accept any landing folder, and
:func:`load_files` accepts arbitrary files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from claimstrata.functions.measures import zero_if_null
from claimstrata.model.access import open_model
from claimstrata.model.catalog import Warehouse
from claimstrata.operators.frames import (
    pack_numbered_columns,
    row_counts,
    create_local_frame,
    union_all,
)
from claimstrata.operators.profiles import profile_columns
from claimstrata.plans.running import log, map_concurrently
from claimstrata.sources import line_archive
from claimstrata.sources.extracts import read_extract
from claimstrata.sources.landing import (
    CsvFileReader,
    LandingFolder,
    Selection,
    validate_lines,
    file_half,
    empty_staging_df,
    sample_no,
)
from claimstrata.sources.layouts import STAGING_LAYOUTS
from claimstrata.sources.location import Location
from claimstrata.sources.scratch import scratch_scope
from claimstrata.sources.tables import TableSpec

LOAD_MODES = ("replace", "append")

LOADED_FILES = TableSpec(
    "control",
    "loaded_files",
    {"path": "string", "table_name": "string", "loaded_in_run": "int"},
)

# Phase the initial load to limit risk: a small subset, then a larger one, then all files.
INGESTION_RUNS = (
    Selection.of([1], ["beneficiary", "inpatient"]),
    Selection.of(
        [1, 2, 3], ["beneficiary", "inpatient", "outpatient", "carrier", "pde"]
    ),
    Selection.of("all", "all"),
)


def _validate_files(source: CsvFileReader, candidates: DataFrame) -> DataFrame:
    """Return the validation status of each file, logging a warning if any are rejected."""
    statuses = source.check(candidates)
    count, example = (
        statuses.filter("status = 'refused'").agg(F.count("*"), F.min("path")).first()
    )
    if count:
        log.warning("refused %d malformed or empty files, such as %s", count, example)
    return statuses


def _register_run_files(warehouse: Warehouse, statuses: DataFrame) -> str:
    """Record a new run's valid files in the manifest, and return the label for its commits."""
    manifest = warehouse.table(LOADED_FILES)
    run_no = len(manifest.commits()) + 1
    manifest.append(
        statuses.filter("status = 'ok'").withColumn("loaded_in_run", lit(run_no))
    )
    return f"ingest-{run_no}"


def loaded_files(warehouse: Warehouse) -> DataFrame:
    """Return ``path``, ``table_name`` and ``loaded_in_run`` for the files loaded into staging.

    A run records its files in the manifest before loading them. An entry only counts once the
    staging table has a commit with that run's label, so a failure between the two steps neither
    skips a file nor loads it twice.
    """
    committed = [
        (name, label)
        for name in STAGING_LAYOUTS
        for label in warehouse.staging(name).labels()
    ]
    manifest_df = warehouse.table(LOADED_FILES).create().read()
    return (
        manifest_df.withColumn("label", expr("concat('ingest-', loaded_in_run)"))
        .join(
            create_local_frame(
                warehouse.spark, committed, "table_name string, label string"
            ),
            ["table_name", "label"],
            "semi",
        )
        .select(*LOADED_FILES.columns)
    )


def reload_staging(
    warehouse: Warehouse, folder: LandingFolder, selection: Selection = Selection()
) -> None:
    """Overwrite each selected staging table with the records from all its valid files."""
    with scratch_scope():
        statuses = _validate_files(folder, folder.data_files(selection))
        records = folder.read(statuses)
        label = _register_run_files(warehouse, statuses)

        def overwrite_table(name: str) -> None:
            warehouse.staging(name).replace(
                records.get(name, empty_staging_df(folder.spark, name)), label
            )

        map_concurrently(warehouse.spark, overwrite_table, selection.tables)


def ingest(warehouse: Warehouse, folder: LandingFolder, files: DataFrame) -> None:
    """Append the ``files`` not loaded by an earlier run. Rejected files can be retried later."""
    tables = {name: warehouse.staging(name).create() for name in STAGING_LAYOUTS}
    with scratch_scope():
        statuses = _validate_files(
            folder, files.join(loaded_files(warehouse), "path", "anti")
        )
        records = folder.read(statuses)
        label = _register_run_files(warehouse, statuses)
        map_concurrently(
            warehouse.spark,
            lambda name: tables[name].append(records[name], label),
            records,
        )


def load_files(
    warehouse: Warehouse,
    files: Sequence[str] | DataFrame,
    table_name: str,
    mode: str,
    source: CsvFileReader | None = None,
) -> DataFrame:
    """Overwrite or append to a staging table from arbitrary CSV files; return each file's status.

    ``files`` is a sequence of paths, or a DataFrame of ``path`` and ``location`` as listed by
    ``source``. A rejected file adds no rows and does not block the other files.
    """
    if table_name not in STAGING_LAYOUTS:
        raise ValueError(
            f"the table must be one of {list(STAGING_LAYOUTS)}, not {table_name!r}"
        )
    if mode not in LOAD_MODES:
        raise ValueError(f"the mode must be one of {LOAD_MODES}, not {mode!r}")
    spark = warehouse.spark
    table = warehouse.staging(table_name)
    if not isinstance(files, DataFrame):
        paths = {Location(spark, path).qualified_path(): path for path in files}
        files = create_local_frame(
            spark, list(paths.items()), "location string, path string"
        )
    source = source or CsvFileReader(spark)
    candidates = files.select("path", "location", lit(table_name).alias("table_name"))
    statuses = _validate_files(source, candidates)
    write = table.replace if mode == "replace" else table.append
    write(source.read(statuses).get(table_name, empty_staging_df(spark, table_name)))
    return statuses.selectExpr(
        "path",
        "table_name",
        f"'{mode}' AS load_mode",
        "IF(status = 'ok', 'loaded', status) AS status",
        "record_count",
        "malformed_count",
    )


def restore_landing_folder(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> LandingFolder:
    """Restore the selected files from the archived delivery into a landing folder."""
    return line_archive.restore_archive(
        read_extract(spark, data_dir, "landing_lines"), selection
    )


def staged_file_stats(warehouse: Warehouse) -> DataFrame:
    """Return ``staged_rows``, ``null_count`` and ``char_count`` per source ``path`` and table."""

    def compute_row_stats(name: str) -> DataFrame:
        columns = STAGING_LAYOUTS[name]
        df = warehouse.staging(name).read()
        return df.selectExpr(
            f"'{name}' AS table_name",
            "_source_path AS path",
            f"{len(columns)} - size(array_compact(array({', '.join(columns)}))) AS nulls",
            f"length(concat_ws('', {', '.join(columns)})) AS chars",
        )

    return (
        union_all(map(compute_row_stats, STAGING_LAYOUTS))
        .groupBy("path", "table_name")
        .agg(
            F.count("*").alias("staged_rows"),
            F.sum("nulls").alias("null_count"),
            F.sum("chars").alias("char_count"),
        )
    )


def landing_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each delivered file as ``ok``, ``refused`` (malformed record) or ``ignored``."""
    return validate_lines(read_extract(spark, data_dir, "landing_lines"))


def bronze_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reload all staging tables, and return row, null and character counts for every column."""
    warehouse = Warehouse(spark, warehouse_dir)
    with scratch_scope():
        reload_staging(warehouse, restore_landing_folder(spark, data_dir))
    return profile_columns(
        {name: warehouse.staging(name).content() for name in STAGING_LAYOUTS},
        {
            "row_count": "1",
            "null_count": "int(value IS NULL)",
            "char_count": "length(value)",
        },
    )


def _reload_and_read(
    file_type: str, spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> DataFrame:
    warehouse = Warehouse(spark, warehouse_dir)
    selection = Selection.of("all", [file_type])
    with scratch_scope():
        reload_staging(
            warehouse, restore_landing_folder(spark, data_dir, selection), selection
        )
    table = warehouse.staging(*selection.tables)
    return table.read().selectExpr("_source_path AS source_path", *table.spec.columns)


def bronze_load_carrier_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load both halves of each sample's physician claims into one table, with source metadata."""
    claims = pack_numbered_columns(
        _reload_and_read("carrier", spark, data_dir, warehouse_dir)
    )
    path, *fields = claims.columns
    return claims.select(
        path,
        sample_no(path).alias("sample_no"),
        file_half(path).alias("file_half"),
        *fields,
    )


def bronze_load_encounters(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the hospital encounter files, preserving quotes, commas and long text exactly."""
    return _reload_and_read("encounters", spark, data_dir, warehouse_dir)


def landing_select_and_resume(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    runs: Sequence[Selection] = INGESTION_RUNS,
) -> DataFrame:
    """Ingest a delivery incrementally, and return each file's run number and staged row count."""
    warehouse = Warehouse(spark, warehouse_dir)
    with scratch_scope():
        folder = restore_landing_folder(spark, data_dir)
        for selection in runs:
            ingest(warehouse, folder, folder.data_files(selection))
    return (
        loaded_files(warehouse)
        .join(staged_file_stats(warehouse), ["path", "table_name"], "left")
        .select(*LOADED_FILES.columns, zero_if_null("staged_rows").alias("staged_rows"))
    )


def bronze_load_named_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load every file into its table twice with :func:`load_files`, and return per-file stats.

    Each table is overwritten, and the second halves of the physician claims are then appended.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    is_second_half = file_half("path") == "b"
    folder = restore_landing_folder(spark, data_dir)

    def load_table(name: str) -> DataFrame:
        files = folder.data_files(Selection(tables=(name,)))
        loads = {"replace": files.filter(~is_second_half)}
        if name == "carrier_claims":
            loads["append"] = files.filter(is_second_half)
        return union_all(
            load_files(warehouse, loads[mode], name, mode, folder) for mode in loads
        )

    map_concurrently(spark, load_table, STAGING_LAYOUTS)
    results = union_all(map_concurrently(spark, load_table, STAGING_LAYOUTS))
    statuses = results.drop("record_count", "malformed_count")
    return statuses.join(
        staged_file_stats(warehouse), ["path", "table_name"], "left"
    ).fillna(0)


def bronze_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each staging table."""
    model = open_model(spark, data_dir)
    return row_counts({name: model.staging(name) for name in STAGING_LAYOUTS})
