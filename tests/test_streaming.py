"""Streams and incremental runs end where the batch jobs are, across restarts and batch sizes."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from arbor.functions.columns import is_default_time
from arbor.plans.activity import daily_comment_counts_of
from arbor.plans.context import Inputs
from arbor.streaming import incremental, snapshots
from arbor.streaming import text as text_stream
from arbor.streaming import threads as thread_stream
from arbor.streaming.versions import finished


def land(raw, folder, files):
    raw.where(F.col("src_file").isin(files)).write.mode("append").parquet(folder)


def file_waves(raw, n):
    names = [r.src_file for r in raw.groupBy("src_file").agg(F.min("landed_at").alias("t"))
             .orderBy("t", "src_file").collect()]
    size = -(-len(names) // n)
    return [names[i:i + size] for i in range(0, len(names), size)]


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_text_stream_restarts_load_each_file_once(spark, small_dir, scratch):
    s = Inputs(spark, small_dir)
    landing, table, ckpt = f"{scratch}/land", f"{scratch}/table", f"{scratch}/ckpt"
    for i, files in enumerate(file_waves(s.comment_texts, 3)):
        land(s.comment_texts, f"{landing}/w{i}", files)
        text_stream.start_text_ingest(spark, landing, table, ckpt, max_files=1).awaitTermination()
        # a second start with nothing new must add nothing
        text_stream.start_text_ingest(spark, landing, table, ckpt).awaitTermination()
    assert bag(text_stream.comment_text_table(spark, table)) == bag(s.comment_text)


def test_thread_stream_equals_batch_load(spark, small_dir, scratch):
    s = Inputs(spark, small_dir)
    landing, state, ckpt = f"{scratch}/land", f"{scratch}/state", f"{scratch}/ckpt"
    for i, files in enumerate(file_waves(s.thread_lines, 2)):
        land(s.thread_lines, f"{landing}/w{i}", files)
        thread_stream.start_thread_ingest(spark, landing, state, ckpt, max_files=1).awaitTermination()
    assert bag(thread_stream.comment_info_table(spark, state)) == bag(s.comment_info)
    assert thread_stream.thread_rejects_table(spark, state).count() == s.thread_rejects.count()


def test_daily_counts_stream_equals_batch(spark, small_dir, scratch):
    s = Inputs(spark, small_dir)
    landing, state, ckpt = f"{scratch}/land", f"{scratch}/state", f"{scratch}/ckpt"
    for i, files in enumerate(file_waves(s.thread_lines, 3)):
        land(s.thread_lines, f"{landing}/w{i}", files)
        thread_stream.start_daily_comment_counts(spark, landing, state, ckpt).awaitTermination()
    got = thread_stream.read_result(spark, state, "daily_comment_counts")
    assert bag(got) == bag(daily_comment_counts_of(s.tree))


def test_snapshot_merge_ignores_batch_sizes_and_reruns(spark, small_dir, scratch):
    s = Inputs(spark, small_dir)
    nodes = s.nodes.checkpoint()
    one = f"{scratch}/one"
    snapshots.merge_snapshots(spark, one, nodes)
    many = f"{scratch}/many"
    days = sorted(r[0] for r in nodes.select(F.to_date("landed_at")).distinct().collect())
    for day in days:
        batch = nodes.where(F.to_date("landed_at") == F.lit(day))
        snapshots.merge_snapshots(spark, many, batch)
        snapshots.merge_snapshots(spark, many, batch)
    assert bag(snapshots.snapshot_table(spark, one)) == bag(snapshots.snapshot_table(spark, many))


def test_incremental_runs_survive_a_restart(spark, small_dir, scratch):
    cutoffs = [dt.datetime(2017, 12, 1), dt.datetime(2018, 1, 15), dt.datetime(2018, 3, 1)]
    state = f"{scratch}/inc"
    incremental.run_incremental(spark, small_dir, state, cutoffs[:2])
    # the job is restarted with the full list; finished runs are not redone
    progress = incremental.run_incremental(spark, small_dir, state, cutoffs).collect()
    files = [r.src_file for r in progress]
    assert len(files) == len(set(files))
    s = Inputs(spark, small_dir)
    landed = (s.comment_texts.select("src_file", "landed_at")
              .unionByName(s.post_records.select("src_file", "landed_at"))
              .unionByName(s.thread_lines.select("src_file", "landed_at")))
    eligible = {r.src_file for r in landed.where(F.col("landed_at") <= F.lit(cutoffs[-1])).collect()}
    assert set(files) == eligible
    texts = incremental.loaded_table(spark, state, "comment_text")
    assert texts.count() == sum(r.rows_loaded for r in progress if r.src_file.startswith("comment_text"))
    assert os.path.isdir(f"{state}/progress")


def test_delta_result_survives_replayed_batches(spark, small_dir, scratch):
    s = Inputs(spark, small_dir)
    state = thread_stream._tree_state(spark, scratch)
    result = thread_stream._daily_result(spark, scratch)
    waves = file_waves(s.thread_lines, 3)
    for batch_id, files in enumerate(waves):
        batch = thread_stream._tree_updates(s.thread_lines.where(F.col("src_file").isin(files)))
        result.update(state, batch, batch_id)
        # the same batch again, as after a failure between the merge and the commit
        result.update(state, batch, batch_id)
    assert bag(result.read()) == bag(daily_comment_counts_of(s.tree))


def test_runs_with_one_new_cutoff_each_load_what_one_call_loads(spark, small_dir, scratch):
    cutoffs = [dt.datetime(2018, 1, 1), dt.datetime(2018, 3, 1)]
    for cutoff in cutoffs:
        apart = incremental.run_incremental(spark, small_dir, f"{scratch}/apart", [cutoff])
    together = incremental.run_incremental(spark, small_dir, f"{scratch}/together", cutoffs)
    assert sorted(apart.collect()) == sorted(together.collect())


def test_files_that_land_between_runs_of_one_cutoff_are_loaded_once(spark, small_dir, scratch):
    s = Inputs(spark, small_dir)
    cutoffs = [dt.datetime(2018, 6, 1)]
    early, late = file_waves(s.comment_texts, 2)
    for i, files in enumerate([early, early + late, early + late]):
        s.comment_texts.where(F.col("src_file").isin(files)).write.parquet(f"{scratch}/data{i}/comment_texts.parquet")
        s.thread_lines.limit(0).write.parquet(f"{scratch}/data{i}/thread_lines.parquet")
        s.post_records.limit(0).write.parquet(f"{scratch}/data{i}/post_records.parquet")
        progress = incremental.run_incremental(spark, f"{scratch}/data{i}", f"{scratch}/state", cutoffs)
        assert sorted(r.src_file for r in progress.collect()) == sorted(files)
    assert bag(incremental.loaded_table(spark, f"{scratch}/state", "comment_text")) == bag(s.comment_text)


def test_hourly_counts_hold_open_windows_and_each_comment_once(spark, small_dir, scratch):
    s = Inputs(spark, small_dir)
    landing, sink, ckpt = f"{scratch}/land", f"{scratch}/counts", f"{scratch}/ckpt"
    for i, files in enumerate(file_waves(s.thread_lines, 2)):
        land(s.thread_lines, f"{landing}/w{i}", files)
        # no comment is late for so wide a bound
        thread_stream.start_windowed_comment_counts(spark, landing, sink, ckpt, lateness="400 days").awaitTermination()
    comments = s.tree.where(~is_default_time(F.col("created_time")))
    want = comments.groupBy(F.date_trunc("hour", F.col("created_time").cast("timestamp")).cast("timestamp_ntz")).count()
    assert bag(thread_stream.windowed_comment_counts(spark, sink).drop("window_end")) == bag(want)


def test_a_stopped_merge_leaves_the_state_as_it_was(spark, small_dir, scratch):
    nodes = Inputs(spark, small_dir).nodes.checkpoint()
    early, late = (nodes.where(when) for when in ("landed_at < '2018-01-15'", "landed_at >= '2018-01-15'"))
    snapshots.merge_snapshots(spark, scratch, early)
    before = bag(snapshots.snapshot_table(spark, scratch))
    snapshots.merge_snapshots(spark, scratch, late)
    after = bag(snapshots.snapshot_table(spark, scratch))
    newest = os.path.join(scratch, finished(spark, scratch)[-1])
    os.remove(f"{newest}/_SUCCESS")  # as if the merge had been stopped before its last step
    assert bag(snapshots.snapshot_table(spark, scratch)) == before != after
    snapshots.merge_snapshots(spark, scratch, late)
    assert bag(snapshots.snapshot_table(spark, scratch)) == after
