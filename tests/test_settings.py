"""Settings profiles resolved with defaults and validity."""

import pytest

from logweave.operators.settings import (
    DEFAULT_APP_NAME,
    DEFAULT_CHECKPOINT_DIR,
    DEFAULT_OUTPUT_PATH,
    InvalidSettings,
    ingest_arguments,
    resolve_job_settings,
)

# Made-up properties entries, including odd values and a comment-only profile.
ENTRIES = [
    ("p", 1, "spark.appname", "  Name "),
    ("p", 2, "spark.stream.batch_interval", "5"),
    ("p", 3, "spark.stream.batch_interval", "+7"),
    ("p", 4, "spark.checkpoint.enabled", "TRUE"),
    ("p", 5, "dataset.coalesce_partition", "3"),
    ("bad", 1, "spark.stream.batch_interval", "10s"),
    ("bad", 2, "spark.checkpoint.enabled", "True "),
    ("zero", 1, "dataset.coalesce_partition", "0"),
    ("zero", 2, "spark.checkpoint.enabled", "yes"),
    ("huge", 1, "spark.stream.batch_interval", "99999999999"),
    ("empty", 1, "# nothing here", None),
]


def test_profiles(spark):
    df = spark.createDataFrame(ENTRIES, "profile string, line_no int, name string, value string")
    got = {r.profile: r for r in resolve_job_settings(df).collect()}
    assert set(got) == {"p", "bad", "zero", "huge", "empty"}
    p = got["p"]
    assert (p.app_name, p.batch_interval_s, p.checkpoint_enabled, p.output_files, p.valid) == ("Name ", 7, True, 3, True)
    assert (got["bad"].batch_interval_s, got["bad"].checkpoint_enabled, got["bad"].valid) == (None, False, False)
    assert (got["zero"].output_files, got["zero"].checkpoint_enabled, got["zero"].valid) == (0, False, False)
    assert (got["huge"].batch_interval_s, got["huge"].valid) == (None, False)
    e = got["empty"]
    assert (e.app_name, e.checkpoint_enabled, e.checkpoint_dir, e.batch_interval_s, e.output_files, e.output_path, e.valid) == (
        DEFAULT_APP_NAME, True, DEFAULT_CHECKPOINT_DIR, 10, 1, DEFAULT_OUTPUT_PATH, True,
    )


def test_profiles_become_job_arguments(spark):
    df = spark.createDataFrame(ENTRIES, "profile string, line_no int, name string, value string")
    got = {r.profile: r for r in resolve_job_settings(df).collect()}
    args = ingest_arguments(got["p"])
    assert args == {"path": DEFAULT_OUTPUT_PATH, "checkpoint": DEFAULT_CHECKPOINT_DIR, "interval": 7, "max_files": 3, "name": "Name "}
    with pytest.raises(InvalidSettings):
        ingest_arguments(got["bad"])
