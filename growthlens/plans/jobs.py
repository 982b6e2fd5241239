"""Named jobs over a data folder holding ``<table>.parquet`` files.

Each job takes ``(spark, data_dir)``, reads the raw tables it needs with explicit
schemas and returns a lazy DataFrame.  Analytics over the event log first keep the
earliest-received copy of every event id; a scheduled refresh instead builds the clean
events table once and runs every report over it (see ``plans.refresh``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.operators import (anomalies, carts, cohorts, customers, daily_kpis, experiment_events,
                                  experiment_interactions, experiment_outcomes, experiment_readout, experiments, funnel, growth,
                                  products, profiles, quality, sessions, trends)
from growthlens.plans import adhoc, refresh
from growthlens.session import new_output_dir
from growthlens.operators.dedup import first_received_whole, split_by_key
from growthlens.schemas import AB_ASSIGNMENT_SCHEMA, EVENT_COLUMNS
from growthlens.sources import events_store, landing, tables, upload, writers

# Relative standard deviation of the HyperLogLog sketches behind the approximate counts:
# about 1 % error, so counts stay well within 5 % of the exact value.
APPROX_RSD = 0.01


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw collector log; the operators keep each event id's earliest-received copy."""
    return tables.read_event_log(spark, data_dir)


# ---- funnels and KPIs -------------------------------------------------------------------

def funnel_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users reaching each funnel stage, with conversion against the top and previous stage."""
    return funnel.funnel_metrics(_events(spark, data_dir))


def funnel_metrics_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The funnel with all four stages always present, unreached ones as zero."""
    return funnel.funnel_metrics_all_stages(_events(spark, data_dir))


def funnel_dropoff_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The funnel with a green / yellow / red band on each stage's drop-off."""
    return funnel.funnel_dropoff_severity(_events(spark, data_dir))


def segmented_funnel_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage users, revenue, conversion and value per buyer for each device type."""
    return funnel.segmented_funnel(_events(spark, data_dir), ["device_type"])


def segmented_funnel_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage users, revenue, conversion and value per buyer for each country value."""
    return funnel.segmented_funnel(_events(spark, data_dir), ["country"])


def segmented_funnel_device_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage users, revenue, conversion and value per buyer for each device and country."""
    return funnel.segmented_funnel(_events(spark, data_dir), ["device_type", "country"])


def segmented_funnel_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage users, revenue, conversion and value per buyer for each product category."""
    return funnel.segmented_funnel(_events(spark, data_dir), ["category"], stage_events_only=True)


def device_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: stage users, purchase revenue and conversion, best converting first."""
    return funnel.device_breakdown(_events(spark, data_dir))


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per purchase category: buyers, purchases, revenue and revenue per order."""
    return funnel.category_revenue(_events(spark, data_dir))


def kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline totals: users, sessions, orders and revenue."""
    return funnel.kpi_overview(_events(spark, data_dir))


def approx_kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline totals with sketched distinct users and sessions, for very large logs."""
    return funnel.kpi_overview(_events(spark, data_dir), approx_rsd=APPROX_RSD)


def approx_funnel_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The funnel from sketched distinct users per stage."""
    return funnel.funnel_from_counts(funnel.stage_users(_events(spark, data_dir), approx_rsd=APPROX_RSD))


def approx_segmented_funnel_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device, sketched stage users with exact purchase revenue."""
    return (funnel.segmented_funnel(_events(spark, data_dir), ["device_type"], approx_rsd=APPROX_RSD)
            .drop("avg_order_value"))


# ---- products -----------------------------------------------------------------------------

def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest-revenue products (ties kept) with their category's rank."""
    return products.top_products(_events(spark, data_dir), k=20)


def category_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase category ranked by the sum of its products' rounded revenue."""
    return products.category_revenue_rank(_events(spark, data_dir))


def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: viewers, carters, buyers, purchases, revenue and view-to-buy conversion."""
    return products.product_funnel(_events(spark, data_dir))


# ---- cohorts -------------------------------------------------------------------------------

def user_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's first event and acquisition week."""
    return cohorts.user_cohorts(_events(spark, data_dir))


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users acquired per week, newest cohort ranked first."""
    return cohorts.cohort_sizes(_events(spark, data_dir))


def approx_cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users acquired per week; one row per user is left to count, so a sketch would save nothing."""
    return cohorts.cohort_sizes(_events(spark, data_dir)).select("cohort_week", "cohort_size")


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each weekly cohort purchasing in weeks 0 to 8 after acquisition."""
    return cohorts.cohort_retention(_events(spark, data_dir))


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per weekly cohort and week 0 to 8, with a running total."""
    return cohorts.cohort_revenue(_events(spark, data_dir))


def cohort_retention_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly retention split by the device of each user's first event."""
    return cohorts.cohort_retention_by_device(_events(spark, data_dir))


def retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide retention table of the ten newest cohorts with purchases."""
    return cohorts.retention_matrix(_events(spark, data_dir), last=10)


def retention_matrix_censored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide retention of every active cohort, with not-yet-observable weeks left empty."""
    return cohorts.retention_matrix_censored(_events(spark, data_dir))


def retention_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention curves of the five newest active cohorts, one row per week."""
    return cohorts.retention_curves(_events(spark, data_dir), last=5)


def retention_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean retention at weeks 0, 1, 4 and 8 with health labels."""
    return cohorts.retention_summary(_events(spark, data_dir), last=10)


# ---- trends and sessions -------------------------------------------------------------------

def weekly_kpi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline numbers and visitor-to-buyer conversion per calendar week."""
    return trends.weekly_kpi_trend(_events(spark, data_dir))


def daily_funnel_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per stage per day, with conversion against that day's page views."""
    return trends.daily_funnel_trend(_events(spark, data_dir))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per day with sketched distinct users and sessions."""
    return trends.daily_active_users(_events(spark, data_dir), approx_rsd=APPROX_RSD)


def purchase_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week of first page view: viewers, later buyers and hours from first view to first purchase."""
    return trends.purchase_latency(_events(spark, data_dir))


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day: how many events arrived over an hour late, and the largest lag."""
    return trends.late_event_report(_events(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per session: users, events, time span, deepest stage and revenue."""
    return sessions.session_summary(_events(spark, data_dir))


def session_ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions passing the four stages in time order, with step conversion."""
    return sessions.session_ordered_funnel(_events(spark, data_dir))


def heavy_user_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 users with the most events (ties kept), with sessions, purchases, revenue."""
    return sessions.heavy_user_report(_events(spark, data_dir), k=20)


# ---- experiments ---------------------------------------------------------------------------

def _results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every experiment evaluated (unrounded), with registry parameters."""
    return experiments.experiment_results(tables.read_ab_assignment(spark, data_dir),
                                          tables.read_experiment_registry(spark, data_dir))


def ab_arm_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment arm: assignments, conversions and order-value moments."""
    return experiments.arm_stats(experiments.arm_rows(tables.read_ab_assignment(spark, data_dir)))


def ab_srm_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample-ratio check of each experiment's arm sizes against its planned split."""
    return experiments.srm_check(_results(spark, data_dir))


def ab_conversion_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson chi-square test of conversion between the arms of each experiment."""
    return experiments.conversion_test(_results(spark, data_dir))


def ab_wilson_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wilson interval of each arm's conversion rate."""
    return experiments.wilson_intervals(_results(spark, data_dir))


def ab_ci_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each arm's conversion rate in percent with error-bar lengths."""
    return experiments.ci_bars(ab_wilson_intervals(spark, data_dir))


def ab_cohens_h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohen's h of each experiment's conversion difference."""
    return _results(spark, data_dir).select("experiment_id", F.round("cohens_h", 4).alias("cohens_h"))


def ab_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute and relative conversion uplift of treatment over control."""
    return _results(spark, data_dir).select("experiment_id", F.round("abs_uplift", 4).alias("absolute_uplift"),
                                            F.round("rel_uplift", 2).alias("relative_uplift_pct"))


def ab_power_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Achieved power of each experiment's conversion comparison."""
    return _results(spark, data_dir).select("experiment_id", F.round("conv_power", 4).alias("power"))


def ab_welch_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch t-test of converters' order value, treatment minus control."""
    return experiments.welch_order_value(_results(spark, data_dir))


def ab_mean_diff_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confidence interval and relative uplift of the order-value difference."""
    return experiments.mean_diff_ci(_results(spark, data_dir))


def ab_cohens_d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohen's d of the order-value difference, with the pooled standard deviation."""
    return _results(spark, data_dir).select("experiment_id", F.round("pooled_std", 2).alias("pooled_std"),
                                            F.round("cohens_d", 4).alias("cohens_d"))


def ab_power_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Achieved power of each experiment's order-value comparison."""
    return _results(spark, data_dir).select("experiment_id", F.round("aov_power", 4).alias("power"))


def ab_mde(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum detectable order-value effect at 80 % power, standardised and in money."""
    return _results(spark, data_dir).select("experiment_id", F.round("mde_effect", 4).alias("mde_effect_size"),
                                            F.round("mde_dollars", 2).alias("mde_dollars"))


def ab_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning arm on conversion and on order value, or no winner."""
    return _results(spark, data_dir).select("experiment_id", "conversion_winner", "aov_winner")


def ab_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ship decision per experiment, with its colour band."""
    return _results(spark, data_dir).select("experiment_id", "recommendation", "band")


def ab_metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline experiment metrics as one row per experiment and metric."""
    return experiments.metrics_long(_results(spark, data_dir))


def aov_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density histogram of converters' order values per arm, 40 bins per experiment."""
    return experiments.aov_histogram(experiments.arm_rows(tables.read_ab_assignment(spark, data_dir)))


def evaluate_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every experiment, write the full results table, and return the verdict rows."""
    path = new_output_dir(spark, "experiment_results")
    experiments.results_table(_results(spark, data_dir)).write.parquet(path)
    written = spark.read.parquet(path)
    return written.select(
        "experiment_id", F.col("summary.total_users").alias("total_users"), "summary.duration_days",
        "summary.alpha", "srm.srm_detected", F.col("conversion.p_value").alias("conversion_p_value"),
        F.col("order_value.p_value").alias("aov_p_value"), "summary.conversion_winner", "summary.aov_winner",
        "summary.recommendation")


# ---- uploads --------------------------------------------------------------------------------

def ab_upload_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of uploaded result files; the rejected lines are written beside with their reasons."""
    raw = tables.read_ab_upload_raw(spark, data_dir)
    upload.rejected_lines(raw).write.parquet(new_output_dir(spark, "ab_upload_rejected_lines"))
    return upload.parse_upload(raw)


def ab_upload_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each uploaded result file evaluated as one two-arm experiment; rejected lines are counted beside, per upload."""
    raw = tables.read_ab_upload_raw(spark, data_dir)
    upload.rejected_line_counts(raw).write.parquet(new_output_dir(spark, "ab_upload_rejected_counts"))
    return upload.evaluate_uploads(raw)


# ---- data quality ---------------------------------------------------------------------------

def event_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the raw event log breaking each rule of the events schema."""
    return quality.event_constraint_check(_events(spark, data_dir))


def ab_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the raw assignments breaking each rule of the A/B schema."""
    return quality.ab_constraint_check(tables.read_ab_assignment(spark, data_dir))


def load_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of both tables and distinct users after a load."""
    return quality.load_verification(_events(spark, data_dir), tables.read_ab_assignment(spark, data_dir))


def duplicate_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids delivered more than once, and whether the copies differ."""
    return quality.duplicate_event_report(_events(spark, data_dir))


def assignment_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users assigned more than once in one experiment, and whether they switched arm."""
    return quality.assignment_conflicts(tables.read_ab_assignment(spark, data_dir))


def assignment_window_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assignments outside each experiment's registered run window or unregistered."""
    return quality.assignment_window_check(tables.read_ab_assignment(spark, data_dir),
                                           tables.read_experiment_registry(spark, data_dir))


def unknown_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored values outside the documented event type, device and arm domains."""
    return quality.unknown_value_report(_events(spark, data_dir), tables.read_ab_assignment(spark, data_dir))


# ---- ingest and table builds -----------------------------------------------------------------

def events_landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing lines the ingest rejects, with the first failed rule."""
    return landing.quarantine(tables.read_event_landing(spark, data_dir))


def _stored_events(spark: SparkSession, data_dir: str, table_dir: str) -> DataFrame:
    """The lasting events table with the arrival time of events that no landing line had."""
    lines = landing.accepted(tables.read_event_landing(spark, data_dir)).select("event_id").distinct()
    some, others = split_by_key(events_store.stored_events(spark, table_dir).select(*EVENT_COLUMNS, "received_at"), lines)
    landed = some.join(lines.withColumn("landed", F.lit(True)), "event_id", "left")
    return others.unionByName(landed.withColumn("received_at", F.when(F.col("landed").isNull(), F.col("received_at"))).drop("landed"))


def events_landing_ingest(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Apply all pending landing files to the events table in ``table_dir`` (by default a new one) and return the table."""
    table_dir = table_dir or new_output_dir(spark, "events_store")
    events_store.create(spark, _events(spark, data_dir), table_dir)
    events_store.apply_files(spark, tables.read_event_landing(spark, data_dir), table_dir)
    return _stored_events(spark, data_dir, table_dir)


def events_ingest_resume(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Like ``events_landing_ingest``, with a stop after the first pending file."""
    table_dir = table_dir or new_output_dir(spark, "events_store")
    events_store.create(spark, _events(spark, data_dir), table_dir)
    events_store.apply_files(spark, tables.read_event_landing(spark, data_dir), table_dir, max_files=1)
    return events_landing_ingest(spark, data_dir, table_dir)


def events_table_upsert(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Apply all pending landing files to the events table; what each applied file changed on each event date."""
    table_dir = table_dir or new_output_dir(spark, "events_store")
    events_store.create(spark, _events(spark, data_dir), table_dir)
    events_store.apply_files(spark, tables.read_event_landing(spark, data_dir), table_dir)
    return events_store.changed_dates(spark, table_dir)


def daily_kpi_incremental(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Apply the days of arrivals that ``state_dir`` (by default a new one) lacks and return its daily KPI table."""
    state_dir = state_dir or new_output_dir(spark, "daily_kpis")
    daily_kpis.apply_batches(spark, _events(spark, data_dir), state_dir)
    return daily_kpis.daily_kpis(spark, state_dir)


def user_profile_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and register the table of users, and the funnel and cohort reports that follow from it."""
    out = new_output_dir(spark, "user_profiles")
    table = profiles.user_profiles(_events(spark, data_dir))
    writers.write_snapshot(table, f"{out}/table", table.schema)
    stored = writers.register_table(spark, "user_profiles", f"{out}/table", table.schema)
    activity = profiles.cohort_activity(stored)
    writers.write_snapshot(activity, f"{out}/cohort_activity", activity.schema)
    for name, report in profiles.profile_reports(stored, spark.read.parquet(f"{out}/cohort_activity")).items():
        report.write.parquet(f"{out}/{name}")
    return stored


def events_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean events table by event date and register it."""
    path = new_output_dir(spark, "events_table")
    return writers.build_events_table(spark, _events(spark, data_dir), path)


def ab_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid first assignments and a quarantine of the rest; register the table."""
    path = new_output_dir(spark, "ab_table")
    return writers.build_ab_table(spark, tables.read_ab_assignment(spark, data_dir), path)


def events_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the clean events as CSV and return what reading the files back gives."""
    path = new_output_dir(spark, "events_csv")
    writers.export_events_csv(first_received_whole(_events(spark, data_dir)), path)
    return writers.read_events_csv(spark, path)


# ---- experiments joined to the clickstream ---------------------------------------------------

def experiment_funnel_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel, purchases and revenue per assigned user of each experiment arm after assignment."""
    return experiment_events.experiment_funnel_by_arm(tables.read_ab_assignment(spark, data_dir),
                                                      _events(spark, data_dir))


def experiment_srm_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample-ratio check per experiment and device at assignment."""
    return experiment_events.srm_by_device(tables.read_ab_assignment(spark, data_dir), _events(spark, data_dir),
                                           tables.read_experiment_registry(spark, data_dir))


def cohort_retention_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly retention split by the country of each user's first event."""
    return cohorts.cohort_retention_by_country(_events(spark, data_dir))


def experiment_conversion_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion per arm by the device of the user's last event before assignment."""
    return experiment_events.experiment_conversion_by_device(tables.read_ab_assignment(spark, data_dir),
                                                             _events(spark, data_dir))


def experiment_outcomes_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the A/B table with outcomes taken from the clickstream, and register it in place of an earlier one."""
    path = new_output_dir(spark, "ab_outcomes")
    rows = experiment_outcomes.outcomes(tables.read_ab_assignment(spark, data_dir), tables.read_experiment_registry(spark, data_dir),
                                        _events(spark, data_dir))
    writers.write_snapshot(rows, path, AB_ASSIGNMENT_SCHEMA)
    return writers.register_table(spark, "ab_test", path, AB_ASSIGNMENT_SCHEMA)


def experiment_revenue_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per assigned user compared between arms, adjusted for spending before the experiment."""
    return experiment_outcomes.revenue_adjusted(experiment_outcomes.spending(
        tables.read_ab_assignment(spark, data_dir), tables.read_experiment_registry(spark, data_dir), _events(spark, data_dir)))


def experiment_daily_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each experiment's conversion test as it stood at the end of each day."""
    return experiment_readout.daily_readout(tables.read_ab_assignment(spark, data_dir),
                                            tables.read_experiment_registry(spark, data_dir))


def experiment_interactions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of experiments on common users, and how much one changes the other's uplift."""
    return experiment_interactions.interactions(tables.read_ab_assignment(spark, data_dir),
                                                tables.read_experiment_registry(spark, data_dir))


# ---- customers and monitoring ------------------------------------------------------------------

def growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each week's active users as new, retained, returning and lost ones, with their revenue."""
    return growth.growth_accounting(_events(spark, data_dir))


def open_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that known users put in the cart and neither bought nor removed."""
    return carts.open_carts(_events(spark, data_dir))


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every buyer scored from 1 to 5 on recency, orders and revenue."""
    return customers.value_scores(_events(spark, data_dir))


def kpi_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily metrics per device against their last 28 days; the alerts are also written apart."""
    out = new_output_dir(spark, "kpi_anomalies")
    anomalies.kpi_deviations(_events(spark, data_dir)).write.parquet(f"{out}/all")
    rows = spark.read.parquet(f"{out}/all")
    rows.where("is_alert").write.parquet(f"{out}/alerts")
    return rows


# ---- scheduled refresh and ad-hoc SQL --------------------------------------------------------

def growth_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the clean events table and every dashboard table in a new folder; list what was written."""
    return refresh.refresh(spark, _events(spark, data_dir), tables.read_ab_assignment(spark, data_dir),
                           tables.read_experiment_registry(spark, data_dir), new_output_dir(spark, "growth_report"))


def ad_hoc_parameterised_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The example parameterised query over clean events and valid assignments."""
    return adhoc.ad_hoc_parameterised_query(spark, data_dir)
