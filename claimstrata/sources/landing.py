"""Discover, validate and read the CSV files in a landing folder.

One malformed record rejects the whole file, since it usually indicates a truncated transfer.
Validation and reading both split large files across tasks. Validation results stay in a DataFrame;
only the paths to read are collected to the driver, where Spark holds them for any read anyway.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    create_map,
    expr,
    length,
    lit,
    lower,
    min_by,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    try_element_at,
    url_decode,
    when,
)

from claimstrata.operators.frames import create_local_frame, union_all
from claimstrata.operators.joins import lookup_join
from claimstrata.sources.extracts import file_stream
from claimstrata.sources.layouts import STAGING_LAYOUTS, SUMMARY_YEARS, text_schema
from claimstrata.sources.location import Location
from claimstrata.sources.scratch import materialize

SAMPLES = range(1, 21)

# The staging tables for each file type that a run can select.
FILE_TYPES = {
    "beneficiary": tuple(f"beneficiary_{year}" for year in SUMMARY_YEARS),
    "inpatient": ("inpatient_claims",),
    "outpatient": ("outpatient_claims",),
    "carrier": ("carrier_claims",),
    "pde": ("prescription_drug_events",),
    "encounters": ("hospital_encounters",),
}

# Files are named <stem>_sample_<n>.csv. Each convention maps stems to staging tables. A stem is
# either the table name or the name under which the CMS public use files are published.
NAMING_CONVENTIONS = {
    "table": {name: name for name in STAGING_LAYOUTS},
    "cms": {
        **{
            f"de1_0_{y}_beneficiary_summary_file": f"beneficiary_{y}"
            for y in SUMMARY_YEARS
        },
        "de1_0_2008_to_2010_inpatient_claims": "inpatient_claims",
        "de1_0_2008_to_2010_outpatient_claims": "outpatient_claims",
        "de1_0_2008_to_2010_carrier_claims": "carrier_claims",
        "de1_0_2008_to_2010_prescription_drug_events": "prescription_drug_events",
        "hospital_encounters": "hospital_encounters",
    },
}

_FILE_NAME_PATTERN = r"(?i)(?:\A|/)(\w+)_sample_([1-9][0-9]?)([ab]?)\.csv\z"
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

# No field can contain a line break, so using one as the null marker means only an unquoted empty
# field is read as null, while a quoted one stays an empty string.
_CSV_OPTIONS = {"escape": '"', "nullValue": "\n", "emptyValue": "", "mode": "FAILFAST"}


@dataclass(frozen=True)
class Selection:
    """The samples and staging tables to process in a run."""

    samples: tuple[int, ...] = tuple(SAMPLES)
    tables: tuple[str, ...] = tuple(STAGING_LAYOUTS)

    @classmethod
    def of(
        cls,
        samples: Iterable[int] | str = "all",
        file_types: Iterable[str] | str = "all",
    ) -> Selection:
        """Validate and select samples (1 to 20) and file types; either may be ``"all"``."""
        samples = tuple(SAMPLES if samples == "all" else samples)
        file_types = tuple(FILE_TYPES if file_types == "all" else file_types)
        if not samples or any(type(n) is not int or n not in SAMPLES for n in samples):
            raise ValueError(
                f"samples must be 'all' or numbers from 1 to 20, not {samples}"
            )
        if not file_types or not set(file_types) <= set(FILE_TYPES):
            raise ValueError(
                f"file types must be among {list(FILE_TYPES)}, not {file_types}"
            )
        tables = (
            table for name in dict.fromkeys(file_types) for table in FILE_TYPES[name]
        )
        return cls(samples, tuple(tables))

    def among(self, files: DataFrame) -> DataFrame:
        """Filter to the rows with a selected ``table_name`` and ``sample_no``."""
        table_files = files.filter(col("table_name").isin(*self.tables))
        return table_files.filter(col("sample_no").isin(*self.samples))


def sample_no(path_col: str) -> Column:
    """Extract the sample number from a data file's name."""
    return regexp_extract(path_col, _FILE_NAME_PATTERN, 2).try_cast("int")


def file_half(path_col: str) -> Column:
    """Return ``a`` or ``b`` for a sample's two carrier files, otherwise an empty string."""
    return lower(regexp_extract(path_col, _FILE_NAME_PATTERN, 3))


def _map_lookup(mapping: Mapping[str, object], key: Column) -> Column:
    return try_element_at(
        create_map(*(lit(x) for pair in mapping.items() for x in pair)), key
    )


def parse_file_names(files: DataFrame, naming: str = "table") -> DataFrame:
    """Add ``table_name`` and ``sample_no`` parsed from ``path``; null for non-data files."""
    table = _map_lookup(
        NAMING_CONVENTIONS[naming], lower(regexp_extract("path", _FILE_NAME_PATTERN, 1))
    )
    has_valid_suffix = (table == "carrier_claims") == (file_half("path") != "")
    is_data = has_valid_suffix & (sample_no("path") <= SAMPLES[-1])
    return files.withColumns(
        {
            "table_name": when(is_data, table),
            "sample_no": when(is_data, sample_no("path")),
        }
    )


def field_count(line: Column) -> Column:
    """Count the fields in a CSV record, or return null if its quoting is malformed."""

    def count_commas(text: Column) -> Column:
        return octet_length(text) - octet_length(replace(text, lit(",")))

    return when(~line.contains('"'), count_commas(line) + 1).when(
        line.rlike(rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"),
        length(regexp_replace(line, '"[^"]*+"|[^",]++', "")) + 1,
    )


def _is_malformed() -> Column:
    expected_counts = {name: len(layout) for name, layout in STAGING_LAYOUTS.items()}
    return ~col("fields").eqNullSafe(_map_lookup(expected_counts, col("table_name")))


def _file_status() -> Column:
    status = when(col("table_name").isNull(), "ignored")
    return (
        status.when(col("malformed_count") == 0, "ok")
        .otherwise("refused")
        .alias("status")
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return one validation result per file, from rows of ``path``, ``line_no`` and ``line``."""
    is_record = col("line_no") > 1
    counts = lines.groupBy("path", field_count(col("line")).alias("fields")).agg(
        count_if(is_record).alias("records"),
        F.min(when(is_record, col("line_no"))).alias("first_line"),
    )
    metrics = {
        "record_count": F.sum("records"),
        "malformed_count": F.sum(when(_is_malformed(), col("records")).otherwise(0)),
        "first_malformed_line": F.min(when(_is_malformed(), col("first_line"))),
    }
    is_data = col("table_name").isNotNull()
    return (
        parse_file_names(counts)
        .groupBy("path", "table_name", "sample_no")
        .agg(*(when(is_data, metric).alias(name) for name, metric in metrics.items()))
        .select("path", _file_status(), "table_name", "sample_no", *metrics)
    )


def _escape_glob_paths(locations: Iterable[str]) -> list[str]:
    """Escape special characters, because Spark interprets paths as glob patterns."""
    return [
        re.sub(r"([\\*?\[\]{}])", r"\\\1", location) for location in sorted(locations)
    ]


def empty_staging_df(spark: SparkSession, table_name: str) -> DataFrame:
    """Return an empty DataFrame with the staging table's schema."""
    return create_local_frame(
        spark, [], f"{text_schema(STAGING_LAYOUTS[table_name])}, _source_path string"
    )


class CsvFileReader:
    """Validates and reads CSV files regardless of how they are named.

    Each file is described by a row with its logical ``path``, its ``table_name`` and its fully
    qualified ``location``.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def check(self, files: DataFrame) -> DataFrame:
        """Add each file's ``status``, ``record_count`` and ``malformed_count``, in one pass.

        A file with no readable lines, not even a header, is also rejected, with null counts.
        """
        locations = _escape_glob_paths(files.agg(collect_set("location")).first()[0])
        lines = self.spark.read.text(locations, recursiveFileLookup=True).select(
            "_metadata.file_path",
            field_count(col("value")).alias("fields"),
            col("value").rlike(r"\A[\x00-\x20]*+\z").alias("is_blank"),
            expr(
                "IF(_metadata.file_block_start = 0, monotonically_increasing_id(), NULL) AS at"
            ),
        )
        counts = lines.groupBy("file_path", "fields", "is_blank").agg(
            count("*").alias("lines"), F.min("at").alias("at")
        )
        counts = counts.withColumn("location", self._location("file_path"))
        malformed = _is_malformed().cast("int")
        # The header is the first line of a file's first block and is excluded from the counts.
        part_stats = (
            files.join(counts, "location", "left")
            .groupBy(*files.columns, "file_path")
            .agg(
                (F.sum("lines") - 1).alias("records"),
                (F.sum(malformed * col("lines")) - min_by(malformed, "at")).alias(
                    "malformed"
                ),
                min_by("is_blank", "at").alias("blank_header"),
            )
        )
        file_stats = part_stats.groupBy(*files.columns).agg(
            F.sum("records").alias("record_count"),
            F.sum("malformed").alias("malformed_count"),
            F.max("blank_header").alias("blank_header"),
        )
        return materialize(file_stats.select("*", _file_status()))

    def read(self, validation_results: DataFrame) -> dict[str, DataFrame]:
        """Read the valid files by table, mapping columns by position and adding the source path."""
        valid_files = validation_results.filter("status = 'ok'")
        source_paths = valid_files.selectExpr(
            "location AS _location", "path AS _source_path"
        )
        dfs_by_table = {}
        groups = valid_files.groupBy("table_name", "blank_header").agg(
            collect_set("location")
        )
        for table_name, blank_header, locations in groups.collect():
            layout = STAGING_LAYOUTS[table_name]
            # Spark treats the first non-blank line as the header, so the option must be off when
            # the header is blank.
            reader = self.spark.read.options(header=not blank_header, **_CSV_OPTIONS)
            records = reader.csv(
                _escape_glob_paths(locations),
                text_schema(layout),
                recursiveFileLookup=True,
            )
            field_exprs = (f"{self._field(name)} AS {name}" for name in layout)
            with_location = records.withColumn("_location", self._location())
            with_location = with_location.selectExpr(*field_exprs, "_location")
            joined = lookup_join(
                with_location, source_paths, ["_location"], spread_by=list(layout)
            )
            dfs_by_table.setdefault(table_name, []).append(joined)
        return {table_name: union_all(dfs) for table_name, dfs in dfs_by_table.items()}

    def _location(self, uri: str = "_metadata.file_path") -> Column:
        """Return the decoded, normalised location of a scanned row's source file."""
        decoded = url_decode(replace(uri, lit("+"), lit("%2B")))
        return regexp_replace(decoded, r"\A([^/]++)///", "$1/")

    def _field(self, name: str) -> str:
        """Return the SQL expression for a parsed field's original value."""
        return name


class LandingFolder(CsvFileReader):
    """A directory tree of source files, identified by name. Every ``path`` is relative to it."""

    def __init__(self, spark: SparkSession, root: str, naming: str = "table"):
        if naming not in NAMING_CONVENTIONS:
            raise ValueError(
                f"naming must be one of {list(NAMING_CONVENTIONS)}, not {naming!r}"
            )
        super().__init__(spark)
        self.root = Location(spark, root)
        self.naming = naming

    def data_files(self, selection: Selection = Selection()) -> DataFrame:
        """Recursively list the selected files and their ``sample_no``, without opening them."""
        listing = create_local_frame(
            self.spark, list(zip(self.root.files())), "location string"
        )
        return self._recognised(listing, selection)

    def arrivals(self) -> DataFrame:
        """Return a streaming DataFrame with the ``location`` of each new file."""
        reader = (
            file_stream(self.spark)
            .schema(_FILE_LISTING_SCHEMA)
            .option("recursiveFileLookup", True)
        )
        files = reader.load(*_escape_glob_paths([self.root.path]), "binaryFile")
        return files.select(self._location().alias("location"))

    def announced(
        self, new_files: DataFrame, selection: Selection = Selection()
    ) -> DataFrame:
        """Return the selected files from an :meth:`arrivals` micro-batch and from hidden paths.

        Spark file streams skip directories starting with ``_`` or ``.``, so every batch lists them.
        """
        hidden = self.data_files(selection).filter(
            col("path").rlike(r"(?:\A|/)[_.]|\._COPYING_/")
        )
        return self._recognised(new_files, selection).union(hidden).distinct()

    def _recognised(self, files: DataFrame, selection: Selection) -> DataFrame:
        path = substr("location", lit(len(self.root.qualified_path()) + 2))
        return selection.among(
            parse_file_names(files.select(path.alias("path"), "location"), self.naming)
        )
