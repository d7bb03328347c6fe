"""Queries over saved run reports."""

from pyspark.sql import DataFrame, SparkSession

from lanetrace.operators.evaluation import error_histograms
from lanetrace.plans.rescoring import load_runs
from lanetrace.session import new_work_folder, repartition_for_parallelism
from lanetrace.sources import saved_runs
from lanetrace.sources.tables import read_table


def _read_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    reports = read_table(spark, data_dir, "run_reports")
    return saved_runs.join_runs_with_metrics(
        read_table(spark, data_dir, "saved_models"), reports
    )


def load_saved_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved forecasting model with the metrics from its latest readable report."""
    inputs = (
        read_table(spark, data_dir, name) for name in ("saved_models", "run_reports")
    )
    return load_runs(*inputs, new_work_folder(spark, "run_problems"))


def saved_run_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """List malformed reports and runs with no readable report."""
    reports = read_table(spark, data_dir, "run_reports")
    return saved_runs.run_problems(_read_run_metrics(spark, data_dir), reports)


def best_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear baseline and the top three recurrent models by lowest reported test error."""
    return saved_runs.select_best_runs(_read_run_metrics(spark, data_dir))


def run_error_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram of the test errors in each report."""
    metrics = saved_runs.parse_report_metrics(
        repartition_for_parallelism(read_table(spark, data_dir, "run_reports"))
    )
    return error_histograms(
        metrics.select("report_id", "file_name", "test_error"), "test_error"
    )
