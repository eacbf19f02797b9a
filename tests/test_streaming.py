"""Continuous ingestion: arrivals in waves, a stop part-way, a restart from the checkpoint."""

from __future__ import annotations

from ledgerlake import storage
from ledgerlake.plans import ingest, jobs
from ledgerlake.sources import live
from ledgerlake.sources.tables import read_table
from ledgerlake.streaming.uploads import ARRIVAL_SCHEMA, read_reports, start_upload_stream
from tests.test_ingest import FILES, HISTORY, LINES
from tests.warehouse import write_tables


def _land(spark, rows, folder, start):
    for i, r in enumerate(rows):
        aside = storage.scratch_dir(spark, "arrival")
        spark.createDataFrame([r], ARRIVAL_SCHEMA).coalesce(1).write.parquet(aside)
        part = next(n for n in storage.list_names(spark, aside) if n.startswith("part-"))
        storage.rename(spark, f"{aside}/{part}", f"{folder}/arrival-{start + i:06d}.parquet")
    return start + len(rows)


def test_stream_survives_a_stop_and_matches_batch(spark, scratch):
    wh = write_tables(spark, scratch + "/wh", history=HISTORY, files=FILES, lines=LINES)
    expected = sorted(jobs.csv_upload_ingest(spark, wh).collect())
    batch_table, _, _ = jobs.run_upload_ingest(spark, wh)
    expected_rows = sorted(live.scan(spark, batch_table).collect())

    table = jobs.seeded_live_table(spark, wh)
    outputs = ingest.IngestOutputs.under(scratch + "/out")
    lines = read_table(spark, wh, "upload_lines")
    arrivals, reports, checkpoint = scratch + "/arrivals", scratch + "/reports", scratch + "/ckpt"
    storage.mkdirs(spark, arrivals)
    ordered = sorted(FILES, key=lambda f: (f[2], f[0]))

    def run(stop=None):
        q = start_upload_stream(spark, arrivals, lines, table, outputs, reports, checkpoint, max_files_per_trigger=2, before_publish=stop)
        try:
            q.awaitTermination()
            return True
        except Exception:
            return False

    n = _land(spark, ordered[:3], arrivals, 0)
    assert run()
    _land(spark, ordered[3:], arrivals, n)

    def stop(load_id):
        raise RuntimeError("stopped")

    assert not run(stop)
    assert run()
    assert sorted(read_reports(spark, reports).collect()) == expected
    assert sorted(live.scan(spark, table).collect()) == expected_rows
