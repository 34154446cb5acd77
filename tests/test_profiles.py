"""Starting ingestion from settings profiles: checks before any start, and equal results of all runs."""

import os

import pytest

from logweave.__main__ import main
from logweave.operators.events import decode_events
from logweave.operators.parse import parse_logs
from logweave.operators.settings import InvalidSettings
from logweave.plans.settings import launch_ingest_profiles
from logweave.schema import AGENT_EVENT
from logweave.sources import fs
from logweave.sources.tables import read_event_log, read_event_stream, read_properties
from logweave.streaming.profiles import launch_profiles, plan_runs, run_profiles
from tests.compare import rows

U = "0a1b2c3d-0000-4000-8000-00000000abcd"
# Made-up pushed events: valid, redelivered, rejected and ill-encoded ones.
BODIES = [f"20260310101112345 INFO - R {U} ping - {{a:{i % 3}}}".encode() for i in range(7)] + [b"", b"\xff\xfe", f"20260310101112345 INFO -7 {U}\n".encode()]
ENTRIES = [
    ("fast", 1, "spark.stream.batch_interval", "1"),
    ("fast", 2, "dataset.coalesce_partition", "2"),
    ("plain", 1, "spark.checkpoint.enabled", "no"),
    ("plain", 2, "spark.stream.batch_interval", "1"),
    ("never", 1, "spark.stream.batch_interval", "0"),
]


@pytest.fixture()
def events(spark, scratch):
    path = os.path.join(scratch, "events")
    spark.createDataFrame([(i, None, None, b) for i, b in enumerate(BODIES)], AGENT_EVENT).repartition(3).write.parquet(path)
    return path


def _settings(spark, entries):
    return spark.createDataFrame(entries, "profile string, line_no int, name string, value string")


def _lines(spark, events, **kw):
    return decode_events(read_event_stream(spark, events, body_only=True, **kw))


def test_every_valid_profile_stores_the_same(spark, scratch, events):
    root = os.path.join(scratch, "runs")
    report = {r.profile: tuple(r)[1:] for r in run_profiles(_settings(spark, ENTRIES), _lines(spark, events), root).collect()}
    assert report == {"fast": (True, True, 7), "plain": (True, False, 7), "never": (False, False, None)}
    expected = rows(parse_logs(_lines(spark, events, streaming=False)))
    assert rows(read_event_log(spark, f"{root}/fast/event_log")) == rows(read_event_log(spark, f"{root}/plain/event_log")) == expected
    assert len(fs.list_data_files(spark, f"{root}/fast/event_log")) <= 2
    assert sorted(os.listdir(root)) == ["fast", "plain"] and os.listdir(f"{root}/plain") == ["event_log"]


def test_a_backlog_of_events_is_read_in_bounded_batches(spark, scratch):
    tables, root = os.path.join(scratch, "tables"), os.path.join(scratch, "runs")
    _settings(spark, ENTRIES).write.parquet(f"{tables}/job_settings.parquet")
    pushed = spark.createDataFrame([(i, None, None, b) for i, b in enumerate(BODIES)], AGENT_EVENT)
    pushed.repartition(3).write.parquet(f"{tables}/agent_events.parquet")
    report = {r.profile: r.records for r in launch_ingest_profiles(spark, tables, root, batch_bytes=1).collect()}
    assert report == {"fast": 7, "plain": 7, "never": None}
    assert len([f for f in os.listdir(f"{root}/fast/checkpoint/commits") if f.isdigit()]) == 3


def test_nothing_starts_if_a_setting_is_wrong(spark, events):
    before = len(spark.streams.active)
    settings, lines = _settings(spark, ENTRIES), _lines(spark, events)
    for profiles, reason in ((["plain", "never"], "cannot start"), (["plain", "absent"], "no profile named 'absent'")):
        with pytest.raises(InvalidSettings, match=reason):
            launch_profiles(settings, lines, profiles)
    with pytest.raises(InvalidSettings, match="both use"):  # neither names a table of its own
        launch_profiles(settings, lines)
    same = _settings(spark, [("p", 1, "hdfs.path", "/x/y"), ("p", 2, "spark.checkpoint.dir", "/x/y")])
    with pytest.raises(InvalidSettings, match="checkpoint in its table"):
        plan_runs(same)
    assert len(spark.streams.active) == before


def test_equal_application_names_are_told_apart(spark, scratch):
    planned = plan_runs(_settings(spark, ENTRIES), root=scratch)
    assert len({arguments["name"] for arguments in planned.values()}) == 2


def test_one_profile_from_the_command_line(spark, scratch, events):
    table, path = os.path.join(scratch, "table"), os.path.join(scratch, "nightly.properties")
    with open(path, "w") as f:
        f.write(f"# Made up\nspark.stream.batch_interval = 9\nspark.stream.batch_interval:1\nhdfs.path={table}\nspark.checkpoint.dir={scratch}/ck\n")
    assert {r.name: r.value for r in read_properties(spark, path).collect()}["spark.stream.batch_interval"] == "1"
    assert main(["launch", events, "--settings", path, "--profile", "nightly", "--drain"]) == 0
    expected = rows(parse_logs(_lines(spark, events, streaming=False)))
    assert rows(read_event_log(spark, table)) == expected
    other = os.path.join(scratch, "other")
    assert main(["ingest", events, other, "--events", "--checkpoint", f"{scratch}/ck2", "--interval", "1", "--drain"]) == 0
    assert rows(read_event_log(spark, other)) == expected
