"""Restore source files from an archive that stores them as rows of path, line number and line.

Archived paths are arbitrary and may be invalid on the file system or hidden by Spark. Each file is
therefore written under the hash of its path, and a manifest maps it back to the original path.
Regardless of size, a file is restored as a directory of part files that each start with the header,
so nothing has to be concatenated after the write tasks finish.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import crc32, expr, format_string, lit, regexp_replace, sha2

from claimstrata.sources.landing import LandingFolder, Selection, parse_file_names
from claimstrata.sources.scratch import ScratchFolder

LINES_PER_PART = 2_000_000

# An archived line is one record even if it contains line breaks, so those are percent-encoded.
_ESCAPES = {"%": "%25", r"\n": "%0A", r"\r": "%0D"}


class ArchivedDelivery(LandingFolder):
    """An archive's selected data files, moved to a new landing folder in batches by :meth:`land`.

    A file archived without its header gets an empty one.
    """

    def __init__(
        self, lines: DataFrame, selection: Selection = Selection(), instalments: int = 1
    ):
        scratch_dir = ScratchFolder(lines.sparkSession)
        super().__init__(lines.sparkSession, (scratch_dir / "landing").path)
        self.root.make_folder()
        self._waiting = scratch_dir / "waiting"

        part_no = expr(f"greatest(line_no, 0) div {LINES_PER_PART}")
        lines = selection.among(parse_file_names(lines)).withColumn("part", part_no)
        header_expr = "max(line) FILTER (WHERE line_no = 1)"
        headers = scratch_dir.keep(
            lines.groupBy("path", "part").agg(
                expr(
                    f"coalesce(max({header_expr}) OVER (PARTITION BY path), '') AS line"
                )
            )
        )
        partition_cols = {
            "instalment": crc32("path") % instalments,
            "file": sha2("path", 256),
        }
        escaped_line = "line"
        for char, escape in _ESCAPES.items():
            escaped_line = f"replace({escaped_line}, '{char}', '{escape}')"
        (
            headers.selectExpr("*", "1L AS line_no")
            .unionByName(
                lines.filter("line_no > 1").select(*headers.columns, "line_no")
            )
            .repartition("path", "part")
            .withColumns(partition_cols)
            .sortWithinPartitions(*partition_cols, "part", "line_no")
            .selectExpr(*partition_cols, "part", escaped_line)
            .write.partitionBy(*partition_cols, "part")
            .option("maxRecordsPerFile", 0)
            .text(self._waiting.path)
        )
        root = lit(self.root.qualified_path())
        location = format_string(
            "%s/instalment=%d/file=%s", root, *partition_cols.values()
        )
        self._manifest = parse_file_names(
            headers.select("path", location.alias("location")).distinct()
        )

    def land(self, instalment: int) -> None:
        """Move one batch of files into the landing folder with a single rename."""
        name = f"instalment={instalment}"
        if (self._waiting / name).exists():
            (self._waiting / name).move_to(self.root / name)

    def data_files(self, selection: Selection = Selection()) -> DataFrame:
        return selection.among(self._manifest)

    def announced(
        self, new_files: DataFrame, selection: Selection = Selection()
    ) -> DataFrame:
        return self.data_files(selection).join(new_files, "location", "semi")

    def _location(self, uri: str = "_metadata.file_path") -> Column:
        return regexp_replace(super()._location(uri), r"/part=\d+/[^/]+\z", "")

    def _field(self, name: str) -> str:
        for char, escape in reversed(_ESCAPES.items()):
            name = f"replace({name}, '{escape}', '{char}')"
        return name


def restore_archive(
    lines: DataFrame, selection: Selection = Selection()
) -> ArchivedDelivery:
    """Restore all selected data files from an archive into a new landing folder."""
    delivery = ArchivedDelivery(lines, selection)
    delivery.land(0)
    return delivery
