"""End-to-end CLI tests, from landing files to a report. All file contents are synthetic."""

from __future__ import annotations

import csv

import pytest

from claimstrata.cli import main
from claimstrata.sources.layouts import STAGING_LAYOUTS
from tests.records import fill, stay, summary
from tests.support import collect_sorted, write_extracts


def test_end_to_end_from_landing_files_to_report(spark, tmp_path, capsys):
    landing_dir = tmp_path / "landing"
    warehouse_arg = f"--warehouse={tmp_path}/warehouse"
    landing_dir.mkdir()
    rows_by_table = {
        "beneficiary_2008": [summary()],
        "prescription_drug_events": [fill("a")],
    }
    for table, rows in rows_by_table.items():
        with open(landing_dir / f"{table}_sample_1.csv", "w", newline="") as file:
            writer = csv.DictWriter(file, STAGING_LAYOUTS[table])
            writer.writeheader()
            writer.writerows(rows)
    (landing_dir / "inpatient_claims_sample_2.csv").write_text("header\ncut\n")

    main(["check", f"--landing={landing_dir}", "--samples", "2"])
    assert "refused" in capsys.readouterr().out
    main(
        [
            "ingest",
            f"--landing={landing_dir}",
            warehouse_arg,
            "--file-types",
            "beneficiary",
        ]
    )
    main(
        [
            "run",
            f"--landing={landing_dir}",
            warehouse_arg,
            "--file-types",
            "pde",
            "inpatient",
        ]
    )

    resent_dir = write_extracts(
        tmp_path / "later",
        prescription_resent=[fill("a", cost="7")],
        inpatient_resent=[stay("s")],
    )
    deliver_args = ["deliver", warehouse_arg, "--delivery-no=2", "--overwrite-changed"]
    main(
        [
            *deliver_args,
            "prescription_drug_events",
            f"{resent_dir}/prescription_resent.parquet",
        ]
    )
    main([*deliver_args, "inpatient_claims", f"{resent_dir}/inpatient_resent.parquet"])

    output = str(tmp_path / "report")
    main(
        [
            "report",
            "cost_by_condition_count",
            f"--data={tmp_path}/warehouse",
            "--output",
            output,
        ]
    )
    assert collect_sorted(spark.read.parquet(output), "claims_paid", "drug_cost") == [
        (100, 7)
    ]

    main(["compact", warehouse_arg])
    main(
        [
            "sql",
            warehouse_arg,
            "SELECT concat('paid ', total_paid) FROM gold.agg_beneficiary_year",
        ]
    )
    assert "paid 100.00" in capsys.readouterr().out
    main(["lookup", warehouse_arg, "--period", "2008-03-01", "2008-03-01"])
    assert capsys.readouterr().out.count("prescription") == 2


@pytest.mark.parametrize(
    "option", [["--samples", "21"], ["--samples", "x"], ["--file-types", "x"]]
)
def test_invalid_options_fail_fast(option):
    with pytest.raises(SystemExit):
        main(["run", "--landing=nowhere", "--warehouse=nowhere", *option])
