"""Runnable jobs: each takes a session and the folder holding the tables.

A job reads the tables it needs from ``<tables>/<name>.parquet``, runs one
plan with its default parameters and returns the result DataFrame.  Jobs
that persist output (loads, snapshots, stream sinks) write below the shared
folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.functions.dates import in_year
from paystar.operators import corrections, counters, integrity, load, monthly_cycle, person_buckets, warehouse
from paystar.operators import people as people_operators
from paystar.plans import anomaly, distribution, exits, forecast, monthly, people, quality, reports, rollups, spend_change
from paystar.plans import staging as staging_plans
from paystar.schema import Star, read_staging, read_star, read_table, table_path
from paystar.sources import flatfiles
from paystar.session import new_work_dir, stored
from paystar.streaming import jobs as streams
from paystar.streaming.common import run_until_done


def _star(spark: SparkSession, tables: str) -> Star:
    return read_star(spark, tables)


def history_subject(star: Star, year: int = 2024) -> tuple[int, int]:
    """The (person, municipality) with the most back-pay rows booked in ``year``.

    Default subject of ``payment_history`` when none is given; ties go to the
    smallest ids.  Reads one aggregated row.
    """
    retro = star.payments.where(in_year("posting_month", year) & in_year("reference_month", year - 1))
    known = (retro.join(star.beneficiaries.select("beneficiary_id"), "beneficiary_id", "left_semi")
             .join(star.municipalities.select("municipality_id"), "municipality_id", "left_semi"))
    top = (known.groupBy("beneficiary_id", "municipality_id").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), "beneficiary_id", "municipality_id").first())
    if top is None:
        any_row = star.payments.orderBy("beneficiary_id", "municipality_id").first()
        return int(any_row["beneficiary_id"]), int(any_row["municipality_id"])
    return int(top["beneficiary_id"]), int(top["municipality_id"])


def payment_history(spark: SparkSession, tables: str, beneficiary_id: int | None = None,
                    municipality_id: int | None = None, year: int = 2024) -> DataFrame:
    star = _star(spark, tables)
    if beneficiary_id is None or municipality_id is None:
        beneficiary_id, municipality_id = history_subject(star, year)
    return reports.payment_history(star, beneficiary_id, municipality_id, year)


def payment_history_from_buckets(spark: SparkSession, tables: str, year: int = 2024) -> DataFrame:
    """Keep the payments in buckets by person, then answer ``payment_history`` from one bucket of each month."""
    star = _star(spark, tables)
    folder = new_work_dir(spark, "payments_by_person")
    table = folder.rsplit("/", 1)[1].replace("-", "_")
    by_person = person_buckets.save_by_person(star.payments, table, folder)
    return reports.payment_history(star.replace(payments=by_person), *history_subject(star, year), year)


def pareto_by_state(spark: SparkSession, tables: str, year: int = 2024) -> DataFrame:
    return reports.pareto_by_state(_star(spark, tables), year)


def city_vs_state_trend(spark: SparkSession, tables: str, city: str | None = None, state: str = "SP",
                        year: int = 2024) -> DataFrame:
    return reports.city_vs_state_trend(_star(spark, tables), city, state, year)


def continuous_dependency(spark: SparkSession, tables: str, city: str | None = None, state: str = "SP",
                          year: int = 2024, months: int = 6) -> DataFrame:
    return reports.continuous_dependency(_star(spark, tables), city, state, year, months)


def payment_outliers(spark: SparkSession, tables: str, year: int = 2024, factor: float = 2) -> DataFrame:
    return reports.payment_outliers(_star(spark, tables), year, factor)


def high_volume_municipalities(spark: SparkSession, tables: str, threshold: float = 50_000_000) -> DataFrame:
    return reports.high_volume_municipalities(_star(spark, tables), threshold)


def capital_vs_interior(spark: SparkSession, tables: str, state: str = "SP", capital: str | None = None,
                        year: int = 2024) -> DataFrame:
    return reports.capital_vs_interior(_star(spark, tables), state, capital, year)


def beneficiary_change(spark: SparkSession, tables: str) -> DataFrame:
    return reports.beneficiary_change(_star(spark, tables))


def median_beneficiaries(spark: SparkSession, tables: str, exclude_states=("DF",)) -> DataFrame:
    return reports.median_beneficiaries(_star(spark, tables), exclude_states)


def top_average_payment(spark: SparkSession, tables: str, focus_states=reports.FOCUS_STATES,
                        year: int = 2024, k: int = 10) -> DataFrame:
    return reports.top_average_payment(_star(spark, tables), focus_states, year, k)


def payment_bands(spark: SparkSession, tables: str, focus_states=reports.FOCUS_STATES, year: int = 2024,
                  cutoff: float = 700) -> DataFrame:
    return reports.payment_bands(_star(spark, tables), focus_states, year, cutoff)


def state_statistics(spark: SparkSession, tables: str, year: int = 2024) -> DataFrame:
    return reports.state_statistics(_star(spark, tables), year)


# ---------------------------------------------------------------- load

def _staging(spark: SparkSession, tables: str) -> DataFrame:
    return read_staging(spark, tables)


def add_new_municipalities(spark: SparkSession, tables: str) -> DataFrame:
    star = _star(spark, tables)
    return load.add_new_municipalities(_staging(spark, tables), star.municipalities)


def add_new_beneficiaries(spark: SparkSession, tables: str) -> DataFrame:
    star = _star(spark, tables)
    return load.add_new_beneficiaries(_staging(spark, tables), star.beneficiaries)


def build_payments(spark: SparkSession, tables: str) -> DataFrame:
    return load.build_payments(_staging(spark, tables))


def assign_payment_ids(spark: SparkSession, tables: str) -> DataFrame:
    star = _star(spark, tables)
    typed = load.build_payments(_staging(spark, tables))
    return load.assign_payment_ids(typed, load.max_payment_id(star.payments))


def load_star(spark: SparkSession, tables: str) -> DataFrame:
    """Load the landed batch into a new snapshot below the shared work folder."""
    result, _ = load.load_star(spark, _staging(spark, tables), _star(spark, tables),
                               new_work_dir(spark, "load_star"))
    return result


def load_new_files(spark: SparkSession, tables: str) -> DataFrame:
    """Start a warehouse with the star and load every landed file into it, in order of arrival."""
    root = new_work_dir(spark, "warehouse")
    warehouse.open_warehouse(spark, root, _star(spark, tables))
    return warehouse.load_new_files(spark, _staging(spark, tables), root)


def withdraw_file(spark: SparkSession, tables: str, source_file: str | None = None) -> DataFrame:
    """Load all landed files into a warehouse, then take one (by default the first) back out."""
    root, staging = new_work_dir(spark, "warehouse"), _staging(spark, tables)
    warehouse.open_warehouse(spark, root, _star(spark, tables))
    warehouse.load_new_files(spark, staging, root)
    return warehouse.withdraw_file(spark, staging, root, source_file)


def beneficiary_versions(spark: SparkSession, tables: str) -> DataFrame:
    """Every version of each person's name and tax id, stored so that later deliveries can extend them."""
    return people_operators.extend_versions(spark, new_work_dir(spark, "versions"), _staging(spark, tables),
                                            _star(spark, tables).beneficiaries)


def recover_skipped_payments(spark: SparkSession, tables: str) -> DataFrame:
    """Find the person behind every raw line without a beneficiary id."""
    return people_operators.recover_skipped_payments(spark, _staging(spark, tables), _star(spark, tables).beneficiaries,
                                                     new_work_dir(spark, "recovery"))


# ---------------------------------------------------------------- integrity

def check_primary_keys(spark: SparkSession, tables: str) -> DataFrame:
    return integrity.check_primary_keys(_star(spark, tables))


def check_required_columns(spark: SparkSession, tables: str) -> DataFrame:
    return integrity.check_required_columns(_star(spark, tables))


def find_orphan_payments(spark: SparkSession, tables: str) -> DataFrame:
    return integrity.find_orphan_payments(_star(spark, tables))


def list_unparseable_staging_rows(spark: SparkSession, tables: str) -> DataFrame:
    return integrity.unparseable_staging_rows(_staging(spark, tables))


def apply_removal_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Judge the removal requests and write both dimensions without the removed keys."""
    star = _star(spark, tables)
    decisions, after = integrity.apply_removal_requests(read_table(spark, tables, "removal_requests"), star)
    out = new_work_dir(spark, "removals")
    after.beneficiaries.write.parquet(table_path(out, "beneficiaries"))
    after.municipalities.write.parquet(table_path(out, "municipalities"))
    return decisions


def apply_municipality_recodes(spark: SparkSession, tables: str) -> DataFrame:
    """Re-key municipalities, write the new star snapshot and rebuild the counter."""
    star = _star(spark, tables)
    decisions, after = integrity.apply_municipality_recodes(
        spark, read_table(spark, tables, "municipality_recodes"), star)
    out = new_work_dir(spark, "recodes")
    after.municipalities.write.parquet(table_path(out, "municipalities"))
    load.append_payments(after.payments, table_path(out, "payments"))
    star.beneficiaries.write.parquet(table_path(out, "beneficiaries"))
    rebuilt = counters.beneficiary_counts_full(read_star(spark, out))
    rebuilt.write.parquet(table_path(out, "beneficiary_counts"))
    return decisions


def merge_duplicate_beneficiaries(spark: SparkSession, tables: str) -> DataFrame:
    """Merge people registered twice into a new snapshot of the star."""
    return people_operators.merge_duplicate_beneficiaries(spark, _star(spark, tables), new_work_dir(spark, "merged"))


def enforce_star_constraints(spark: SparkSession, tables: str) -> DataFrame:
    """Move the star into one that keeps every declared rule, and list what could not enter."""
    return corrections.enforce_constraints(spark, _star(spark, tables), new_work_dir(spark, "constrained"))


def apply_pending_corrections(spark: SparkSession, tables: str) -> DataFrame:
    """Recodes, removals and merges in one run, and the keys of all rows that changed."""
    return corrections.apply_pending_corrections(
        spark, _star(spark, tables), read_table(spark, tables, "municipality_recodes"),
        read_table(spark, tables, "removal_requests"), new_work_dir(spark, "corrected"))


# ---------------------------------------------------------------- counter

def beneficiary_counts_full(spark: SparkSession, tables: str) -> DataFrame:
    """Build the counter and store it as its own table."""
    counts = counters.beneficiary_counts_full(_star(spark, tables))
    path = table_path(new_work_dir(spark, "counts"), "beneficiary_counts")
    counts.write.parquet(path)
    return spark.read.parquet(path)


def apply_count_delta(spark: SparkSession, tables: str) -> DataFrame:
    star = _star(spark, tables)
    full = stored(counters.beneficiary_counts_full(star), "counts")
    return counters.apply_count_delta(full, _staging(spark, tables), star)


def median_from_counts(spark: SparkSession, tables: str, exclude_states=("DF",)) -> DataFrame:
    star = _star(spark, tables)
    full = stored(counters.beneficiary_counts_full(star), "counts")
    return counters.median_from_counts(full, star.municipalities, exclude_states)


def counter_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Maintained counter after the batch against a rebuild over the loaded star."""
    star = _star(spark, tables)
    staging = _staging(spark, tables)
    full = stored(counters.beneficiary_counts_full(star), "counts")
    maintained = stored(counters.apply_count_delta(full, staging, star), "counts")
    _, after = load.load_star(spark, staging, star, new_work_dir(spark, "drift_load"))
    rebuilt = counters.beneficiary_counts_full(after)
    return counters.counter_drift(maintained, rebuilt)


def monthly_counter_cycle(spark: SparkSession, tables: str, exclude_states=("DF",)) -> DataFrame:
    """Load month after month, and report every state's median head count from the counter carried along."""
    return monthly_cycle.run_months(spark, _staging(spark, tables), _star(spark, tables), new_work_dir(spark, "months"),
                                    exclude_states)


# ---------------------------------------------------------------- raw batch reports

def staging_profile(spark: SparkSession, tables: str) -> DataFrame:
    return staging_plans.staging_profile(_staging(spark, tables))


def find_repeated_staging_rows(spark: SparkSession, tables: str) -> DataFrame:
    return staging_plans.find_repeated_staging_rows(_staging(spark, tables))


def find_staging_key_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    return staging_plans.find_staging_key_conflicts(_staging(spark, tables))


def dimension_drift(spark: SparkSession, tables: str) -> DataFrame:
    star = _star(spark, tables)
    return staging_plans.dimension_drift(_staging(spark, tables), star.beneficiaries, star.municipalities)


def late_file_report(spark: SparkSession, tables: str) -> DataFrame:
    return staging_plans.late_file_report(_staging(spark, tables))


def load_audit_by_file(spark: SparkSession, tables: str) -> DataFrame:
    star = _star(spark, tables)
    return staging_plans.load_audit_by_file(_staging(spark, tables), star.beneficiaries, star.municipalities)


# ---------------------------------------------------------------- month views and cohorts

def monthly_spend_by_state(spark: SparkSession, tables: str) -> DataFrame:
    return monthly.monthly_spend_by_state(_star(spark, tables))


def retroactive_payments_summary(spark: SparkSession, tables: str) -> DataFrame:
    return monthly.retroactive_payments_summary(_star(spark, tables))


def posting_lag_distribution(spark: SparkSession, tables: str) -> DataFrame:
    return monthly.posting_lag_distribution(_star(spark, tables))


def back_pay_revisions(spark: SparkSession, tables: str) -> DataFrame:
    return monthly.back_pay_revisions(_star(spark, tables))


def posting_month_cash_totals(spark: SparkSession, tables: str) -> DataFrame:
    return monthly.posting_month_cash_totals(_star(spark, tables))


def municipality_month_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Build the summary and store it as a table partitioned by month."""
    path = table_path(new_work_dir(spark, "month_summary"), "municipality_month_summary")
    monthly.write_month_summary(monthly.municipality_month_summary(_star(spark, tables).payments), path)
    return spark.read.parquet(path).select(*MONTH_SUMMARY_COLUMNS)


MONTH_SUMMARY_COLUMNS = ["municipality_id", "month", "payments", "beneficiaries", "total_amount",
                         "first_posting_month", "last_posting_month"]


def refresh_month_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Store the summary of the star, then upsert it with the typed raw batch."""
    star = _star(spark, tables)
    path = table_path(new_work_dir(spark, "month_summary"), "municipality_month_summary")
    monthly.write_month_summary(monthly.municipality_month_summary(star.payments), path)
    batch = load.build_payments(_staging(spark, tables))
    return monthly.refresh_month_summary(path, star.payments, batch)


def cohort_retention(spark: SparkSession, tables: str) -> DataFrame:
    return monthly.cohort_retention(_star(spark, tables))


def entries_and_exits_by_month(spark: SparkSession, tables: str) -> DataFrame:
    return monthly.entries_and_exits_by_month(_star(spark, tables))


# ---------------------------------------------------------------- people

def beneficiary_tenure(spark: SparkSession, tables: str) -> DataFrame:
    return people.beneficiary_tenure(_star(spark, tables))


def payment_interruptions(spark: SparkSession, tables: str) -> DataFrame:
    return people.payment_interruptions(_star(spark, tables))


def benefit_amount_changes(spark: SparkSession, tables: str) -> DataFrame:
    return people.benefit_amount_changes(_star(spark, tables))


def interstate_moves(spark: SparkSession, tables: str) -> DataFrame:
    return people.interstate_moves(_star(spark, tables))


def multi_municipality_beneficiaries(spark: SparkSession, tables: str, year: int = 2024) -> DataFrame:
    return people.multi_municipality_beneficiaries(_star(spark, tables), year)


def repeated_instalments(spark: SparkSession, tables: str) -> DataFrame:
    return people.repeated_instalments(_star(spark, tables))


def consecutive_dependency(spark: SparkSession, tables: str, year: int = 2024, months: int = 6) -> DataFrame:
    return people.consecutive_dependency(_star(spark, tables), year, months)


def top_beneficiaries_by_total(spark: SparkSession, tables: str, year: int = 2024, k: int = 100) -> DataFrame:
    return people.top_beneficiaries_by_total(_star(spark, tables), year, k)


# ---------------------------------------------------------------- distributions

def amount_quartiles_by_state(spark: SparkSession, tables: str, year: int = 2024) -> DataFrame:
    return distribution.amount_quartiles_by_state(_star(spark, tables), year)


def amount_median_by_municipality(spark: SparkSession, tables: str, year: int = 2024) -> DataFrame:
    return distribution.amount_median_by_municipality(_star(spark, tables), year)


def amount_histogram(spark: SparkSession, tables: str, year: int = 2024, width: float = 100) -> DataFrame:
    return distribution.amount_histogram(_star(spark, tables), year, width)


def spend_gini_by_state(spark: SparkSession, tables: str, year: int = 2024) -> DataFrame:
    return distribution.spend_gini_by_state(_star(spark, tables), year)


def approx_amount_quartiles_by_state(spark: SparkSession, tables: str, year: int = 2024) -> DataFrame:
    return distribution.approx_amount_quartiles_by_state(_star(spark, tables), year)


def approx_distinct_beneficiaries_by_state_month(spark: SparkSession, tables: str) -> DataFrame:
    return distribution.approx_distinct_beneficiaries_by_state_month(_star(spark, tables))


def distinct_beneficiaries_from_sketches(spark: SparkSession, tables: str) -> DataFrame:
    """Store per (state, month) sketches of paid people, then answer distinct counts from them alone."""
    path = table_path(new_work_dir(spark, "sketches"), "state_month_sketches")
    distribution.state_month_sketches(_star(spark, tables)).write.parquet(path)
    return distribution.distinct_beneficiaries_from_sketches(spark.read.parquet(path))


def approx_median_beneficiaries(spark: SparkSession, tables: str, exclude_states=("DF",)) -> DataFrame:
    return distribution.approx_median_beneficiaries(_star(spark, tables), exclude_states)


def approx_heavy_municipalities(spark: SparkSession, tables: str, share: float = 0.01,
                                error: float = 0.001) -> DataFrame:
    return distribution.approx_heavy_municipalities(_star(spark, tables), share, error)


def audit_sample_by_state(spark: SparkSession, tables: str, k: int = 50, year: int = 2024,
                          seed: int = 17) -> DataFrame:
    return distribution.audit_sample_by_state(_star(spark, tables), k, year, seed)


# ---------------------------------------------------------------- rollups

def state_municipality_rollup(spark: SparkSession, tables: str, year: int = 2024) -> DataFrame:
    return rollups.state_municipality_rollup(_star(spark, tables), year)


def top_municipalities_per_state(spark: SparkSession, tables: str, year: int = 2024, k: int = 5) -> DataFrame:
    return rollups.top_municipalities_per_state(_star(spark, tables), year, k)


def year_over_year_municipality_change(spark: SparkSession, tables: str, year_a: int = 2023,
                                       year_b: int = 2024) -> DataFrame:
    return rollups.year_over_year_municipality_change(_star(spark, tables), year_a, year_b)


def unpaid_municipalities(spark: SparkSession, tables: str, year: int = 2024) -> DataFrame:
    return rollups.unpaid_municipalities(_star(spark, tables), year)


def spend_change_drivers(spark: SparkSession, tables: str) -> DataFrame:
    return spend_change.spend_change_drivers(_star(spark, tables))


# ---------------------------------------------------------------- people registered twice

def possible_duplicate_beneficiaries(spark: SparkSession, tables: str) -> DataFrame:
    return quality.possible_duplicate_beneficiaries(_star(spark, tables).beneficiaries)


def beneficiary_name_clusters(spark: SparkSession, tables: str) -> DataFrame:
    return quality.beneficiary_name_clusters(_star(spark, tables).beneficiaries)


def cluster_payment_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster the beneficiary dimension, store the clusters, then summarize each cluster's payments."""
    star = _star(spark, tables)
    path = table_path(new_work_dir(spark, "clusters"), "beneficiary_clusters")
    quality.beneficiary_name_clusters(star.beneficiaries).write.parquet(path)
    return quality.cluster_payment_summary(star, spark.read.parquet(path))


# ---------------------------------------------------------------- forecasting and scoring

def spend_forecast_by_state(spark: SparkSession, tables: str, horizon: int = 3) -> DataFrame:
    return forecast.spend_forecast_by_state(_star(spark, tables), horizon)


def forecast_backtest(spark: SparkSession, tables: str, horizon: int = 3) -> DataFrame:
    return forecast.forecast_backtest(_star(spark, tables), horizon)


def programme_exit_risk(spark: SparkSession, tables: str) -> DataFrame:
    """Chance of leaving within three months, stored with its accuracy for the month whose outcome is known."""
    root = new_work_dir(spark, "exit_risk")
    exits.programme_exit_risk(_star(spark, tables).payments).write.parquet(f"{root}/risk")
    risk = spark.read.parquet(f"{root}/risk")
    exits.exit_accuracy(risk).write.parquet(f"{root}/accuracy")
    return risk


def payment_anomaly_scoring(spark: SparkSession, tables: str) -> DataFrame:
    return anomaly.payment_anomaly_scoring(_star(spark, tables))


# ---------------------------------------------------------------- flat files

def publish_flat_extract(spark: SparkSession, tables: str) -> DataFrame:
    """Write the star as raw-layout text files by state and month; return the published rows."""
    flat = stored(flatfiles.to_flat_rows(_star(spark, tables)), "flat-rows")
    flatfiles.write_payment_files(flat, f"{new_work_dir(spark, 'extract')}/payments")
    return flat


# ---------------------------------------------------------------- streams

def _landing(tables: str) -> str:
    """The landed raw batch as a stream source.

    A file stream source takes a folder or a glob, not a single file; the
    one-character class turns the table's path into a glob matching just it.
    """
    path = table_path(tables, "payment_staging")
    return f"{path[:-1]}[{path[-1]}]"


def _stream_dirs(spark: SparkSession, label: str) -> tuple[str, str]:
    root = new_work_dir(spark, label)
    return f"{root}/out", f"{root}/checkpoint"


def stream_beneficiary_counts(spark: SparkSession, tables: str) -> DataFrame:
    star = _star(spark, tables)
    out, ck = _stream_dirs(spark, "stream_counts")
    run_until_done(streams.stream_beneficiary_counts(spark, _landing(tables), star, out, ck))
    return streams.stream_beneficiary_counts_result(spark, out)


def stream_new_beneficiaries(spark: SparkSession, tables: str) -> DataFrame:
    out, ck = _stream_dirs(spark, "stream_new_people")
    run_until_done(streams.stream_new_beneficiaries(spark, _landing(tables), _star(spark, tables).beneficiaries,
                                                    out, ck))
    return streams.stream_new_beneficiaries_result(spark, out)


def stream_daily_arrivals(spark: SparkSession, tables: str) -> DataFrame:
    out, ck = _stream_dirs(spark, "stream_arrivals")
    run_until_done(streams.stream_daily_arrivals(spark, _landing(tables), out, ck))
    return streams.stream_daily_arrivals_result(spark, out)


def stream_monthly_totals(spark: SparkSession, tables: str) -> DataFrame:
    out, ck = _stream_dirs(spark, "stream_monthly")
    run_until_done(streams.stream_monthly_totals(spark, _landing(tables), out, ck))
    return streams.stream_monthly_totals_result(spark, out)


def stream_payment_outliers(spark: SparkSession, tables: str, factor: float = 2) -> DataFrame:
    out, ck = _stream_dirs(spark, "stream_outliers")
    run_until_done(streams.stream_payment_outliers(spark, _landing(tables), out, ck, factor))
    return streams.stream_payment_outliers_result(spark, out, factor)


def stream_load_star(spark: SparkSession, tables: str) -> DataFrame:
    star = _star(spark, tables)
    out, ck = _stream_dirs(spark, "stream_load")
    run_until_done(streams.stream_load_star(spark, _landing(tables), star, out, ck))
    return streams.stream_load_star_result(spark, star, out)
