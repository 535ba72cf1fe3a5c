"""Reports on hospital readmissions, inpatient episodes and post-discharge follow-up."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    lit,
    unix_date,
    when,
)

from claimstrata.functions.measures import zero_if_null, percent, total, year_of
from claimstrata.model.access import Model, open_model
from claimstrata.model.feeds import CARRIER, INPATIENT, OUTPATIENT, PRESCRIPTIONS, Feed
from claimstrata.model.star import CALENDAR_YEARS
from claimstrata.operators.bloom import KeyBloomFilter
from claimstrata.operators.frames import union_all
from claimstrata.operators.joins import lookup_join
from claimstrata.operators.ordering import is_max, with_adjacent_rows

WINDOW_DAYS = 30
TOP_DIAGNOSES = 5

ADMITTED = "clm_admsn_dt"
DISCHARGED = "nch_bene_dschrg_dt"
STAY_COLUMNS = (
    "clm_id",
    "segment",
    "desynpuf_id",
    ADMITTED,
    DISCHARGED,
    "admtng_icd9_dgns_cd",
)
STAY_ORDER = (ADMITTED, "clm_id", "segment")


def within_window(gap_days: Column) -> Column:
    """Check whether a gap is within the readmission window: true for overlaps, false for null."""
    return coalesce(gap_days <= WINDOW_DAYS, lit(False))


def _filter_with_diagnosis(inpatient: DataFrame) -> DataFrame:
    return inpatient.withColumnRenamed("admtng_icd9_dgns_cd", "dx_code").dropna(
        subset="dx_code"
    )


def select_valid_stays(inpatient: DataFrame) -> DataFrame:
    """Return inpatient rows with both stay dates and an admitting diagnosis (as ``dx_code``)."""
    return _filter_with_diagnosis(inpatient).dropna(subset=[ADMITTED, DISCHARGED])


def flag_readmissions(stays: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Flag readmissions by comparing each stay with the patient's previous stay.

    The ``next`` struct holds the following stay's dates and its ``carried`` columns.
    """
    gap_days = datediff(ADMITTED, f"previous.{DISCHARGED}")
    return (
        with_adjacent_rows(
            stays, ["desynpuf_id"], STAY_ORDER, [ADMITTED, DISCHARGED, *carried]
        )
        .withColumns(
            {
                "stay_year": year_of(ADMITTED),
                "prior_discharge_dt": col(f"previous.{DISCHARGED}"),
                "gap_days": gap_days,
                "is_readmission": within_window(gap_days),
            }
        )
        .drop("previous")
    )


def is_followed_by_readmission() -> Column:
    """Check whether the next stay is a readmission, for rows from :func:`flag_readmissions`."""
    return within_window(datediff(f"next.{ADMITTED}", DISCHARGED))


def rates_by_diagnosis(model: Model, k: int = TOP_DIAGNOSES) -> DataFrame:
    """Compute :func:`readmission_rates` for a model's top ``k`` diagnoses.

    Stays are flagged before filtering to the top diagnoses, because the stay preceding a
    readmission may have any diagnosis. Undated claims are not stays but do count towards the
    diagnosis ranking; they are kept with a null patient ID so that silver is read only once.
    """
    has_dates = col(ADMITTED).isNotNull() & col(DISCHARGED).isNotNull()
    flagged = flag_readmissions(
        _filter_with_diagnosis(model.silver(INPATIENT, STAY_COLUMNS)).withColumn(
            "desynpuf_id", when(has_dates, col("desynpuf_id"))
        )
    )
    top_diagnoses = (
        flagged.groupBy("dx_code").count().orderBy(desc("count"), "dx_code").limit(k)
    )
    return (
        flagged.filter(has_dates)
        .join(broadcast(top_diagnoses), "dx_code", "semi")
        .groupBy("dx_code", "stay_year")
        .agg(
            count("*").alias("total_stays"),
            count_if("is_readmission").alias("readmissions"),
        )
        .withColumn("readmission_rate_pct", percent("readmissions", "total_stays"))
    )


def readmission_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stays, flagging admissions within 30 days of the patient's previous discharge."""
    inpatient = open_model(spark, data_dir).silver(INPATIENT, STAY_COLUMNS)
    return flag_readmissions(select_valid_stays(inpatient)).drop("next")


def readmission_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly 30-day readmission rates for the five most common admitting diagnoses."""
    return rates_by_diagnosis(open_model(spark, data_dir)).orderBy(
        "dx_code", "stay_year"
    )


def readmission_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year rate changes per top diagnosis; flag the highest and lowest rates."""
    rates = rates_by_diagnosis(open_model(spark, data_dir))
    rate = col("readmission_rate_pct")
    diagnosis_window = Window.partitionBy("dx_code")
    prior_year_window = diagnosis_window.orderBy("stay_year").rangeBetween(-1, -1)
    decrease_count = count_if(col("change_pp") < 0).over(diagnosis_window)
    return (
        rates.filter(col("stay_year").isin(*CALENDAR_YEARS))
        .select("dx_code", "stay_year", rate)
        .withColumn(
            "change_pp",
            (rate - F.max(rate).over(prior_year_window)).cast("decimal(5,2)"),
        )
        .withColumns(
            {
                "is_highest": is_max(rate),
                "is_lowest": is_max(-rate),
                "always_improves": decrease_count == len(CALENDAR_YEARS) - 1,
            }
        )
    )


def hospital_readmission_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of discharges readmitted within 30 days, by hospital and year."""
    inpatient = open_model(spark, data_dir).silver(
        INPATIENT, [*STAY_COLUMNS, "prvdr_num"]
    )
    is_readmitted = is_followed_by_readmission()
    is_other_hospital = col("next.prvdr_num") != col("prvdr_num")
    return (
        flag_readmissions(select_valid_stays(inpatient), carried=["prvdr_num"])
        .filter("prvdr_num IS NOT NULL")
        .groupBy("prvdr_num", year_of(DISCHARGED).alias("discharge_year"))
        .agg(
            count("*").alias("discharges"),
            count_if(is_readmitted).alias("readmitted"),
            count_if(is_readmitted & is_other_hospital).alias("readmitted_elsewhere"),
        )
        .withColumn("readmission_rate_pct", percent("readmitted", "discharges"))
    )


def inpatient_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge stays that share a day into episodes so transfers do not count as readmissions.

    Stays are pre-aggregated by admission date, so the windows process at most one row per
    patient and day regardless of claim volume.
    """
    columns = ["desynpuf_id", ADMITTED, DISCHARGED, "clm_pmt_amt"]
    inpatient = open_model(spark, data_dir).silver(INPATIENT, columns)
    stays = inpatient.filter(f"{ADMITTED} <= {DISCHARGED}")
    daily_stays = stays.groupBy("desynpuf_id", col(ADMITTED).alias("start_dt")).agg(
        F.max(DISCHARGED).alias("end_dt"),
        count("*").alias("claim_rows"),
        F.sum("clm_pmt_amt").alias("total_paid"),
    )
    patient_window = Window.partitionBy("desynpuf_id").orderBy("start_dt")
    max_prior_end = F.max("end_dt").over(
        patient_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_episode_start = expr("gap_days IS NULL OR gap_days > 0")
    return (
        daily_stays.withColumn("gap_days", datediff("start_dt", max_prior_end))
        .withColumn(
            "episode_no", count_if(is_episode_start).over(patient_window).cast("int")
        )
        .groupBy("desynpuf_id", "episode_no")
        .agg(
            F.min("start_dt").alias("start_dt"),
            F.max("end_dt").alias("end_dt"),
            F.sum("claim_rows").alias("claim_rows"),
            total("total_paid").alias("total_paid"),
            F.max(when(is_episode_start, col("gap_days"))).alias("gap_days"),
        )
        .withColumn("is_readmission", within_window(col("gap_days")))
    )


def post_discharge_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits and prescription fills on days 1 to 30 after each hospital discharge.

    To avoid a range join between stays and events, both are aggregated to one row per patient
    and day, then scanned with a forward-looking sliding window. A Bloom filter prunes the many
    patients who were never admitted before the aggregation.
    """
    model = open_model(spark, data_dir)

    def read_events(feed: Feed, date_column: str, event_type: str) -> DataFrame:
        df = model.silver(feed, ["desynpuf_id", date_column]).toDF("desynpuf_id", "day")
        return df.dropna().withColumn("kind", lit(event_type))

    stays = model.silver(
        INPATIENT, ["clm_id", "segment", "desynpuf_id", DISCHARGED]
    ).dropna()
    events = union_all(
        [
            stays.selectExpr(
                "desynpuf_id", f"{DISCHARGED} AS day", "'discharges' AS kind"
            ),
            read_events(OUTPATIENT, "clm_from_dt", "visits"),
            read_events(CARRIER, "clm_from_dt", "visits"),
            read_events(PRESCRIPTIONS, "srvc_dt", "fills"),
        ]
    )
    event_types = ("discharges", "visits", "fills")
    inpatient_filter = KeyBloomFilter(
        model.patient_census(INPATIENT).toDF("desynpuf_id")
    )
    daily_counts = (
        inpatient_filter.passing(events)
        .groupBy("desynpuf_id", "day")
        .agg(*(count_if(col("kind") == name).alias(name) for name in event_types))
    )
    patient_window = Window.partitionBy("desynpuf_id").orderBy(unix_date("day"))
    followup_window = patient_window.rangeBetween(1, WINDOW_DAYS)
    first_visit = F.min(when(col("visits") > 0, col("day"))).over(followup_window)
    metrics = {
        "visit_count": zero_if_null(F.sum("visits").over(followup_window)),
        "days_to_first_visit": datediff(first_visit, "day"),
        "fill_count": zero_if_null(F.sum("fills").over(followup_window)),
    }
    discharge_days = daily_counts.withColumns(metrics).filter("discharges > 0")
    followup = discharge_days.withColumnRenamed("day", DISCHARGED)
    enriched_stays = lookup_join(
        stays, followup, ["desynpuf_id", DISCHARGED], spread_by=["clm_id"]
    )
    return enriched_stays.select(*stays.columns, *metrics)
