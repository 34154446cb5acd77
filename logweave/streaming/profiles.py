"""Starting ingestion runs from settings profiles.

All settings are read and checked before the first stream starts, so a faulty
profile never leaves half of a launch running.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logweave.operators.settings import InvalidSettings, ingest_arguments, resolve_job_settings
from logweave.sources import fs
from logweave.sources.tables import read_event_log
from logweave.streaming.ingest import ingest_stream
from logweave.streaming.triggers import drain


class Run(NamedTuple):
    """A started profile: where its records go, its checkpoint if it keeps one, and its queries."""

    profile: str
    table: str
    checkpoint: str | None
    queries: list[StreamingQuery]


def _refuse_shared_folders(spark: SparkSession, planned: dict[str, dict]) -> None:
    owners: dict[str, str] = {}
    for profile, arguments in planned.items():
        for folder in {arguments["path"], arguments["checkpoint"]} - {None}:
            other = owners.setdefault(fs.qualify(spark, folder), profile)
            if other != profile:
                raise InvalidSettings(f"profiles {other!r} and {profile!r} both use {folder}")
        if arguments["path"] == arguments["checkpoint"]:
            raise InvalidSettings(f"profile {profile!r} has its checkpoint in its table {arguments['path']}")


def plan_runs(entries: DataFrame, profiles: list[str] | None = None, root: str | None = None) -> dict[str, dict]:
    """Arguments of :func:`logweave.streaming.ingest.ingest_stream` for each profile that is to start.

    ``entries`` are settings as :func:`resolve_job_settings` takes them.  Without
    ``profiles``, every valid profile starts and the others are passed over; a
    profile asked for by name must exist and be valid.  ``root`` stands in for
    the folders that the settings name: each profile then has its table and its
    checkpoint under ``<root>/<profile>``.  Two profiles, or a table and a
    checkpoint, may not share a folder.
    """
    spark = entries.sparkSession
    # One row for each profile, that is, for each properties file of the job.
    found = {row["profile"]: row for row in resolve_job_settings(entries).collect()}
    unknown = sorted(set(profiles or []) - set(found))
    if unknown:
        raise InvalidSettings(f"no profile named {', '.join(map(repr, unknown))}; there are {sorted(found)}")
    wanted = profiles if profiles is not None else sorted(p for p, row in found.items() if row["valid"])
    planned = {profile: ingest_arguments(found[profile]) for profile in wanted}
    if root:
        for profile, arguments in planned.items():
            home = f"{root.rstrip('/')}/{profile}"
            arguments["path"] = f"{home}/event_log"
            arguments["checkpoint"] = arguments["checkpoint"] and f"{home}/checkpoint"
    else:
        _refuse_shared_folders(spark, planned)
    # Running queries need different names; profiles may have the same application name.
    names = [arguments["name"] for arguments in planned.values()]
    for profile, arguments in planned.items():
        if names.count(arguments["name"]) > 1:
            arguments["name"] += f" ({profile})"
    return planned


def launch_profiles(entries: DataFrame, lines: DataFrame, profiles: list[str] | None = None, root: str | None = None) -> list[Run]:
    """Start the ingestion of the stream ``lines`` once for each profile; see :func:`plan_runs`.

    Each run has the profile's application name, batch interval, output file cap
    and checkpoint setting.  If a run fails to start, those already started are
    stopped and the error is raised.
    """
    runs: list[Run] = []
    try:
        for profile, arguments in plan_runs(entries, profiles, root).items():
            runs.append(Run(profile, arguments["path"], arguments["checkpoint"], ingest_stream(lines, **arguments)))
    except Exception:
        for run in runs:
            for query in run.queries:
                query.stop()
        raise
    return runs


def run_profiles(entries: DataFrame, lines: DataFrame, root: str) -> DataFrame:
    """Run every valid profile until ``lines`` is consumed and account for all profiles.

    One row per profile: whether it ``started``, whether it ``checkpointed``,
    and the ``records`` in its table afterwards, NULL if it did not start.
    """
    spark = entries.sparkSession
    runs = launch_profiles(entries, lines, root=root)
    drain([query for run in runs for query in run.queries])
    started = {run.profile: (run.checkpoint is not None, _records(spark, run.table)) for run in runs}
    rows = [(row[0], row[0] in started, *started.get(row[0], (False, None))) for row in entries.select("profile").distinct().collect()]
    return spark.createDataFrame(rows, "profile string, started boolean, checkpointed boolean, records bigint")


def _records(spark: SparkSession, table: str) -> int:
    # A run without a checkpoint creates its table with the first batch that has input.
    return read_event_log(spark, table).count() if fs.exists(spark, table) else 0
