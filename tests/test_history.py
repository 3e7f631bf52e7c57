"""Job history from hand-made event-log lines, including a truncated one."""

from reviewflow.operators import history as H

# Made-up listener events for the test.
LINES = [
    ("a1", 1, '{"Event":"SparkListenerApplicationStart","App Name":"load","Timestamp":1000}'),
    ("a1", 2, '{"Event":"SparkListenerJobStart","Job ID":0,"Submission Time":1100,"Stage IDs":[0,1]}'),
    ("a1", 3, '{"Event":"SparkListenerStageCompleted","Stage Info":{"Stage ID":1,"Stage Attempt ID":0,"Number of Tasks":4,"Submission Time":1100,"Completion Time":1150,"Failure Reason":"lost"}}'),
    ("a1", 4, '{"Event":"SparkListenerJobEnd","Job ID":0,"Completion Time":1200,"Job Result":{"Result":"JobFailed"}}'),
    ("a1", 5, '{"Event":"SparkListenerJobStart","Job ID":1,"Submission Time":1300,"Stage IDs":[2]}'),
    ("a1", 6, '{"Event":"SparkListenerJobEnd","Job ID":1,"Compl'),
    ("a2", 1, '{"Event":"SparkListenerJobStart","Job ID":0,"Submission Time":5,"Stage IDs":[]}'),
    ("a2", 2, '{"Event":"SparkListenerApplicationEnd","Timestamp":9}'),
]


def _df(spark):
    return spark.createDataFrame(LINES, "app_id string, line_no long, line string")


def test_jobs(spark):
    got = {(r.app_id, r.job_id): r for r in H.job_history(_df(spark)).collect()}
    assert got[("a1", 0)].result == "JobFailed" and got[("a1", 0)].duration_ms == 100
    assert got[("a1", 1)].result == "Unknown" and got[("a1", 1)].end_time is None
    assert got[("a2", 0)].app_name is None and got[("a2", 0)].num_stages == 0


def test_apps_and_stages(spark):
    apps = {r.app_id: r for r in H.app_history(_df(spark)).collect()}
    assert (apps["a1"].n_jobs, apps["a1"].n_failed, apps["a1"].n_unended, apps["a1"].n_lines) == (2, 1, 1, 6)
    assert apps["a1"].finished is False and apps["a2"].finished is True and apps["a2"].duration_ms is None
    st = H.stage_history(_df(spark)).collect()
    assert len(st) == 1 and st[0].job_id == 0 and st[0].failed and st[0].duration_ms == 50
