"""Job, stage and application history from parsed listener events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewflow.sources.eventlog import parse_events


def _ms(c):
    return F.timestamp_millis(c)


def job_history(lines: DataFrame) -> DataFrame:
    """Per (app, job): submission, completion, duration, stage count and result ('Unknown' without end)."""
    ev = parse_events(lines).filter("valid")
    e = F.col("_e")
    starts = ev.filter(e.Event == "SparkListenerJobStart").groupBy("app_id", e["Job ID"].alias("job_id")).agg(
        F.min_by(F.struct(e["Submission Time"].alias("st"), F.size(e["Stage IDs"]).alias("ns")), F.col("line_no")).alias("_s"))
    ends = ev.filter(e.Event == "SparkListenerJobEnd").groupBy("app_id", e["Job ID"].alias("job_id")).agg(
        F.max_by(F.struct(e["Completion Time"].alias("ct"), e["Job Result"]["Result"].alias("res")),
                 e["Completion Time"]).alias("_end"))
    apps = ev.filter(e.Event == "SparkListenerApplicationStart").groupBy("app_id").agg(
        F.min_by(e["App Name"], F.col("line_no")).alias("app_name"))
    j = starts.join(ends, ["app_id", "job_id"], "left").join(apps, "app_id", "left")
    return j.select(
        "app_id", "app_name", "job_id", _ms(F.col("_s.st")).alias("submit_time"), _ms(F.col("_end.ct")).alias("end_time"),
        (F.col("_end.ct") - F.col("_s.st")).alias("duration_ms"), F.col("_s.ns").cast("int").alias("num_stages"),
        F.coalesce(F.col("_end.res"), F.lit("Unknown")).alias("result"))


def app_history(lines: DataFrame) -> DataFrame:
    """Per application: name, start and end, finished, duration, jobs, failed and unended jobs, lines."""
    parsed = parse_events(lines)
    n_lines = parsed.groupBy("app_id").agg(F.count(F.lit(1)).alias("n_lines"))
    ev = parsed.filter("valid")
    e = F.col("_e")
    app = ev.groupBy("app_id").agg(
        F.min_by(F.when(e.Event == "SparkListenerApplicationStart", F.struct(e["App Name"].alias("name"), e.Timestamp.alias("ts"))),
                 F.when(e.Event == "SparkListenerApplicationStart", F.col("line_no"))).alias("_start"),
        F.max(F.when(e.Event == "SparkListenerApplicationEnd", e.Timestamp)).alias("_end"))
    jobs = ev.filter(e.Event.isin("SparkListenerJobStart", "SparkListenerJobEnd")).groupBy("app_id", e["Job ID"].alias("job_id")).agg(
        F.max((e.Event == "SparkListenerJobStart").cast("int")).alias("started"),
        F.max((e.Event == "SparkListenerJobEnd").cast("int")).alias("ended"),
        F.max_by(e["Job Result"]["Result"], F.when(e.Event == "SparkListenerJobEnd", e["Completion Time"])).alias("res"))
    per_app_jobs = jobs.filter("started = 1").groupBy("app_id").agg(
        F.count(F.lit(1)).alias("n_jobs"),
        F.count(F.when(F.col("res") == "JobFailed", 1)).alias("n_failed"),
        F.count(F.when(F.col("ended") == 0, 1)).alias("n_unended"))
    j = n_lines.join(app, "app_id", "left").join(per_app_jobs, "app_id", "left")
    start = F.col("_start.ts")
    return j.select(
        "app_id", F.col("_start.name").alias("app_name"), _ms(start).alias("start_time"), _ms(F.col("_end")).alias("end_time"),
        F.col("_end").isNotNull().alias("finished"), (F.col("_end") - start).alias("duration_ms"),
        F.coalesce("n_jobs", F.lit(0)).cast("bigint").alias("n_jobs"),
        F.coalesce("n_failed", F.lit(0)).cast("bigint").alias("n_failed"),
        F.coalesce("n_unended", F.lit(0)).cast("bigint").alias("n_unended"), "n_lines")


def stage_history(lines: DataFrame) -> DataFrame:
    """Every completed stage attempt with duration, tasks, failure reason and the job that contains it."""
    ev = parse_events(lines).filter("valid")
    e = F.col("_e")
    si = e["Stage Info"]
    stages = ev.filter(e.Event == "SparkListenerStageCompleted").groupBy(
        "app_id", si["Stage ID"].alias("stage_id"), si["Stage Attempt ID"].alias("attempt_id")).agg(
        F.min_by(F.struct(si["Submission Time"].alias("st"), si["Completion Time"].alias("ct"),
                          si["Number of Tasks"].alias("nt"), si["Failure Reason"].alias("fr")), F.col("line_no")).alias("_s"))
    owners = (ev.filter(e.Event == "SparkListenerJobStart")
              .select("app_id", e["Job ID"].alias("job_id"), F.explode(e["Stage IDs"]).alias("stage_id"))
              .groupBy("app_id", "stage_id").agg(F.min("job_id").alias("job_id")))
    j = stages.join(owners, ["app_id", "stage_id"], "left")
    return j.select("app_id", "stage_id", F.col("attempt_id").cast("int"), "job_id",
                    _ms(F.col("_s.st")).alias("submit_time"), _ms(F.col("_s.ct")).alias("completion_time"),
                    (F.col("_s.ct") - F.col("_s.st")).alias("duration_ms"), F.col("_s.nt").cast("int").alias("num_tasks"),
                    F.col("_s.fr").alias("failure_reason"), F.col("_s.fr").isNotNull().alias("failed"))
