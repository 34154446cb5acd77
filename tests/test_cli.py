"""The command line runs a backfill and a drained ingestion over landed files."""

import os

from logweave.__main__ import main
from logweave.operators.parse import parse_logs
from logweave.sources.tables import read_event_log
from tests.compare import rows
from tests.test_streaming import FILES, all_lines, land


def test_backfill_and_drained_ingest(spark, scratch):
    landing = os.path.join(scratch, "landing")
    land(landing, FILES)
    expected = rows(parse_logs(all_lines(spark, FILES)))
    assert main(["backfill", landing, os.path.join(scratch, "backfilled"), "--by-date"]) == 0
    assert rows(read_event_log(spark, os.path.join(scratch, "backfilled"))) == expected
    table = os.path.join(scratch, "streamed")
    assert main(["ingest", landing, table, "--checkpoint", os.path.join(scratch, "ck"), "--interval", "1", "--drain"]) == 0
    assert rows(read_event_log(spark, table)) == expected
