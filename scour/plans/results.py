"""Report and summary queries over saved result sets, and run-log queries,
each a function of (spark, base_dir)."""

from __future__ import annotations

from scour.operators import findings as FD
from scour.operators import runs
from scour.session import run_dir
from scour.sources import results as R
from scour.sources.tables import read_table


def results_load(spark, base_dir):
    return R.findings(spark, base_dir)


def stats_load(spark, base_dir):
    return R.stats(spark, base_dir)


def top_findings(spark, base_dir):
    return FD.top_findings(R.findings(spark, base_dir), 3)


def findings_summary(spark, base_dir):
    return FD.findings_summary(R.findings(spark, base_dir))


def report_recommendations(spark, base_dir):
    styles = FD.run_styles(read_table(spark, base_dir, "run_log"))
    return FD.report_recommendations(R.findings(spark, base_dir), styles)


def report_quality_notes(spark, base_dir):
    return FD.report_quality_notes(R.stats(spark, base_dir))


def report_sections(spark, base_dir):
    return FD.report_sections(R.findings(spark, base_dir), R.saved(spark, base_dir, "saved_correlations"),
                              R.saved(spark, base_dir, "saved_trends"),
                              R.saved(spark, base_dir, "saved_segments"))


def key_metrics(spark, base_dir):
    return FD.key_metrics(R.stats(spark, base_dir), R.saved(spark, base_dir, "saved_trends"))


def summary_actions(spark, base_dir):
    return FD.summary_actions(R.findings(spark, base_dir))


def summary_risks(spark, base_dir):
    return FD.summary_risks(R.stats(spark, base_dir), R.findings(spark, base_dir),
                            R.saved(spark, base_dir, "saved_results"))


def headline(spark, base_dir):
    return FD.headlines(R.findings(spark, base_dir), R.saved(spark, base_dir, "saved_trends"),
                        R.saved(spark, base_dir, "saved_results"))


def audience_view(spark, base_dir):
    return FD.audience_view(R.findings(spark, base_dir))


def resume_point(spark, base_dir):
    """Resume table per run, written to the shared folder and returned."""
    from scour.plans import steps
    out = steps.write(spark, "resume_point", {"resume": runs.resume_points(read_table(spark, base_dir, "run_log"))})
    return spark.read.parquet(f"{out}/resume")


def run_manifest(spark, base_dir):
    """Run records, appended to the run audit log in the shared folder and returned."""
    from scour.plans import steps
    records = runs.run_manifest(read_table(spark, base_dir, "run_log"))
    return spark.read.schema(records.schema).parquet(steps.append(spark, "run_audit", "run_manifest", records))


def run_comparison(spark, base_dir):
    """How each column's mean changed since the file's last analysis."""
    return runs.compare_runs(R.saved(spark, base_dir, "saved_results"), R.saved(spark, base_dir, "saved_stats"))


def latest_run_per_source(spark, base_dir):
    return runs.latest_run_per_source(read_table(spark, base_dir, "run_log"))


def finding_history(spark, base_dir):
    """Findings of each source file followed over its analysis runs."""
    return FD.finding_history(R.findings(spark, base_dir), R.saved(spark, base_dir, "saved_results"))


def result_documents(spark, base_dir):
    """Every saved result set as one nested document, written as JSON and read back from there."""
    path = f"{run_dir(spark, 'result_documents')}/results.json"
    R.write_documents(R.documents(spark, base_dir), path)
    return R.read_documents(spark, path)
