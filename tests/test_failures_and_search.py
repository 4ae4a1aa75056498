"""Jobs that follow failures, rewrite lines or search them, on small made-up log tables worked out by hand."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from logstats.plans import incidents, rewrites, search, sketches
from logstats.session import shared_root
from logstats.sources import fs
from logstats.streaming import incidents as stream_incidents

DAY = dt.date(2026, 2, 1)
FILES = "file_id long, host string, service string, path string, log_date date, arrived_at timestamp"
SHARDS = {1: ("web-1", "web", DAY), 2: ("web-2", "web", DAY), 3: ("db-1", "db", DAY), 4: ("db-1", "db", DAY + dt.timedelta(days=5)),
          5: ("old", None, None)}


def at(clock: str, day: dt.date = DAY) -> dt.datetime:
    return dt.datetime.combine(day, dt.time.fromisoformat(clock))


def write_tables(spark, folder: str, lines: dict[int, list[str]], part: str = "") -> str:
    """``lines`` of each shard, numbered from 1; a shard named here but not in ``SHARDS`` is unlisted."""
    rows = [(f, n, SHARDS.get(f, ("lost",))[0], text) for f, own in lines.items() for n, text in enumerate(own, 1)]
    spark.createDataFrame(rows, "file_id long, line_no long, host string, value string").coalesce(1) \
        .write.parquet(f"{folder}/log_lines{part}.parquet")
    if not part:
        files = [(f, host, service, "a/b.log", day, at("06:00")) for f, (host, service, day) in SHARDS.items()]
        spark.createDataFrame(files, FILES).write.parquet(f"{folder}/log_files.parquet")
    return folder


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture()
def failures(spark, scratch):
    return write_tables(spark, scratch, {
        1: ["10:00:00 [t] ERROR a - x", "10:05:00 [t] ERROR a - x", "10:10:00.000001 [t] ERROR a - x", "10:11:00 [t] INFO a - x"],
        2: ["10:05:00 [t] ERROR a - x"],
        3: ["09:00:00 [t] WARN a - x", "10:00:30 [t] ERROR a - x", "10:00:30 [t] INFO a - x", "10:01:31 [t] ERROR a - x", "nonsense"],
        4: ["12:00:00 [t] ERROR a - x"], 5: ["10:00:00 [t] ERROR a - x"], 9: ["10:00:01 [t] ERROR a - x"]})


INCIDENTS = [("db", at("10:00:30"), at("10:01:31"), 2, 1), ("web", at("10:00:00"), at("10:05:00"), 3, 2),
             ("web", at("10:10:00.000001"), at("10:10:00.000001"), 1, 1)]


def test_incidents_part_after_a_quiet_period(spark, failures):
    last = ("db", at("12:00:00", DAY + dt.timedelta(days=5)), at("12:00:00", DAY + dt.timedelta(days=5)), 1, 1)
    assert rows(incidents.error_incidents(spark, failures)) == sorted([*INCIDENTS, last], key=str)


def test_streamed_incidents_are_written_when_over(spark, failures, scratch):
    # The newest error is days later, so all but its own incident are over.
    assert rows(stream_incidents.stream_error_incidents(spark, failures, f"{scratch}-work")) == INCIDENTS


def test_stream_of_incidents_goes_on_after_a_stop(spark, scratch):
    work = f"{scratch}-work"
    write_tables(spark, scratch, {1: ["10:00:00 [t] ERROR a - x", "10:01:00 [t] ERROR a - x"]})
    assert rows(stream_incidents.stream_error_incidents(spark, scratch, work)) == []
    # The same lines once more, a later line of the same incident, and a much later one that ends it.
    write_tables(spark, scratch, {1: ["10:00:00 [t] ERROR a - x", "10:01:00 [t] ERROR a - x"], 2: ["10:03:00 [t] ERROR a - x"],
                                  4: ["12:00:00 [t] ERROR a - x"]}, "_2")
    assert rows(stream_incidents.stream_error_incidents(spark, scratch, work)) == [("web", at("10:00:00"), at("10:03:00"), 3, 2)]


def test_cascades_between_services(spark, failures, scratch):
    # (service, other, errors, followed within a minute, preceded within a minute)
    assert rows(incidents.error_cascades_between_services(spark, failures)) == [("db", "web", 3, 0, 1), ("web", "db", 4, 1, 0)]
    got = rows(stream_incidents.stream_error_cascades(spark, failures, f"{scratch}-work"))
    assert got == [("web", at("10:00:00"), 1, "db", at("10:00:30"), 1)]


def test_state_of_other_services_at_an_error(spark, failures):
    got = {(r.file_id, r.line_no): (r.other_service, r.other_file_id, r.other_line_no, r.other_level)
           for r in incidents.state_at_error(spark, failures).collect()}
    assert got == {(1, 1): ("db", 3, 1, "WARN"), (2, 1): ("db", 3, 4, "ERROR"), (1, 2): ("db", 3, 4, "ERROR"), (1, 3): ("db", 3, 4, "ERROR"),
                   (3, 2): ("web", 1, 1, "ERROR"), (3, 4): ("web", 1, 1, "ERROR"), (4, 1): ("web", 1, 4, "INFO")}


def test_crashes_with_one_call_path_count_together(spark, scratch):
    trace = ["\tat app.Run.go(Run.java:{})", "Caused by: java.io.IOException: file {}", "\tat app.Read.all(Read.java:7)"]
    folder = write_tables(spark, scratch, {
        1: ["10:00 [t] ERROR a - x", *[t.format(1) for t in trace], "10:01 [t] ERROR a - x", *[t.format(2) for t in trace]],
        4: [t.format(3) for t in trace] + ["", "\tat app.Run.go(Native)"]})
    path = "at app.Run.go\nCaused by: java.io.IOException\nat app.Read.all"
    assert rows(incidents.crash_groups(spark, folder)) == [
        ("at app.Run.go", 1, 1, DAY + dt.timedelta(days=5), DAY + dt.timedelta(days=5)), (path, 3, 2, DAY, DAY + dt.timedelta(days=5))]


def test_records_take_in_the_lines_after_them(spark, scratch):
    folder = write_tables(spark, scratch, {1: ["lost line", "10:00 [main] ERROR app.Db - it broke", "\tat x", "", "99:00 [] INFO  a.B - ok \r"]})
    records = rewrites.build_log_records_table(spark, folder, f"{scratch}-out")
    assert rows(records.select("line_no", "ts", "service", "thread", "level", "logger", "text", "continuation")) == [
        (2, at("10:00"), "web", "main", "ERROR", "app.Db", "it broke", ["\tat x", ""]), (5, None, "web", "", "INFO", "a.B", "ok", [])]
    assert rows(spark.read.parquet(f"{scratch}-out/quarantine")) == [(1, 1, "web-1", "lost line")]


def test_timeline_of_a_service_reads_in_order(spark, scratch):
    folder = write_tables(spark, scratch, {1: ["first, without a time", "10:00 a", "  more of a", "10:09 d"], 2: ["10:01 b", "10:05 c", "10:00 late"]})
    told = rewrites.merge_service_timelines(spark, folder, f"{scratch}-out")
    in_order = ["first, without a time", "10:00 a", "  more of a", "10:00 late", "10:01 b", "10:05 c", "10:09 d"]
    assert [r.value for r in told.orderBy("position").collect()] == in_order
    assert [r.position for r in told.orderBy("position").collect()] == list(range(1, 8))
    written = sorted(glob.glob(f"{scratch}-out/log_date={DAY}/service=web/*.txt"), key=os.path.basename)
    assert "".join(open(f).read() for f in written).splitlines() == in_order


def test_timeline_of_odd_lines(spark, scratch):
    # Made-up lines: a shard delivered twice that begins without a time and has midnight later, lines without a number or a shard.
    twice = [(2, 1, "no time"), (2, 2, "nor here"), (2, 3, "00:00 midnight"), (2, 4, "  more"), (2, 5, "")] * 2
    once = [(1, 7, "00:00 first shard"), (1, 8, "10:00 late"), (2, None, "no number"), (None, 1, "10:00 no shard"), (9, 1, "10:00 unlisted")]
    folder = write_tables(spark, scratch, {})
    spark.createDataFrame(twice + once, "file_id long, line_no long, value string").withColumn("host", F.lit("h")) \
        .write.mode("append").parquet(f"{folder}/log_lines.parquet")
    told = rewrites.merge_service_timelines(spark, folder, f"{scratch}-out").orderBy("service", "position")
    assert [(r.service, r.position, r.value) for r in told.collect()] == [(None, 1, "10:00 unlisted")] + [
        ("web", i, v) for i, v in enumerate(["00:00 first shard", "no number", *[r[2] for r in twice[:5]], "10:00 late"], 1)]


def copies_of_text(spark, job, folder, out) -> int:
    """How many tables between its steps ``job`` fills with the text of the lines."""
    root = f"{shared_root(spark)}/logstats"
    before = set(fs.list_names(spark, root))
    job(spark, folder, out)
    made = [f"{root}/{name}" for name in fs.list_names(spark, root) if name not in before and f"{root}/{name}" != out]
    return sum(bool({"value", "line"} & set(spark.read.parquet(path).columns)) for path in made)


def test_records_are_built_without_storing_the_text_between_steps(spark, scratch):
    folder = write_tables(spark, scratch, {1: ["10:00 [main] ERROR app.Db - it broke", "\tat x"]})
    assert copies_of_text(spark, rewrites.build_log_records_table, folder, f"{scratch}-out") == 0


def test_records_of_odd_lines(spark, scratch):
    # Made-up lines: a shard delivered twice that begins without a record, records without a number or a shard, and a wrong time.
    twice = [(2, 1, "lost line"), (2, 2, "10:00 [a b] INFO x.Y - said \r"), (2, 3, "\tat x"), (2, 4, "24:00 [] WARN z - w")] * 2
    once = [(1, 1, "10:00:01.5 [m]  INFO   x.Y - a - b"), (2, None, "10:00 [t] INFO a - x"), (None, 1, "10:00 [t] INFO a - x"), (9, 1, "?")]
    folder = write_tables(spark, scratch, {})
    spark.createDataFrame(twice + once, "file_id long, line_no long, value string").withColumn("host", F.lit("h")) \
        .write.mode("append").parquet(f"{folder}/log_lines.parquet")
    # Only what is left of the shard delivered twice is stored between the steps, once for all of them.
    assert copies_of_text(spark, rewrites.build_log_records_table, folder, f"{scratch}-out") == 1
    columns = ["file_id", "line_no", "thread", "level", "logger", "text", "continuation", "ts"]
    assert rows(spark.read.parquet(f"{scratch}-out/records").select(columns)) == [
        (1, 1, "m", "INFO", "x.Y", "a - b", [], at("10:00:01.500000")), (2, 2, "a b", "INFO", "x.Y", "said", ["\tat x"], at("10:00")),
        (2, 4, "", "WARN", "z", "w", [], None)]
    assert rows(spark.read.parquet(f"{scratch}-out/quarantine").select("file_id", "line_no")) == [(2, 1), (2, None), (9, 1), (None, 1)]


def test_timelines_store_the_text_once_between_steps(spark, scratch):
    folder = write_tables(spark, scratch, {1: ["10:00 a", "  more of a", "10:09 d"]})
    assert copies_of_text(spark, rewrites.merge_service_timelines, folder, f"{scratch}-out") == 1


def test_masked_copies(spark, scratch):
    secret = "ce2" * 5
    folder = write_tables(spark, scratch, {1: [f"a {secret} b {secret}!", "plain"]})
    assert rows(rewrites.redact_log_lines(spark, folder, mask="$1")) == [(1, 1, "a $1 b $1!", 2), (1, 2, "plain", 0)]


def test_phrases_are_found_word_for_word(spark, scratch):
    index = f"{scratch}-index"
    folder = write_tables(spark, scratch, {1: ["The QUEUE is full.", "queue-full queue full", "full queue", "Straße frei, straße frei"],
                                           9: ["queue... full"]})
    asked = ("queue full", "straße frei", "full queue full", "full", "never said", "--")
    got = rows(search.search_log_lines(spark, folder, asked, index).select("phrase", "file_id", "line_no", "n_times"))
    assert got == sorted([("queue full", 1, 2, 2), ("queue full", 9, 1, 1), ("straße frei", 1, 4, 2), ("full queue full", 1, 2, 1),
                          ("full", 1, 1, 1), ("full", 1, 2, 2), ("full", 1, 3, 1), ("full", 9, 1, 1)], key=str)


def test_an_index_is_used_again_and_grows(spark, scratch):
    index = f"{scratch}-index"
    first = write_tables(spark, f"{scratch}/a", {1: ["disk full"]})
    both = write_tables(spark, f"{scratch}/b", {1: ["never read again"], 2: ["disk  FULL"]})
    for folder, shards, batches in ((first, [1], 1), (first, [1], 1), (both, [1, 2], 2)):
        search.index_new_lines(spark, spark.read.parquet(f"{folder}/log_lines.parquet"), index)
        assert [r[1] for r in rows(search.find_phrases(spark, index, ("disk full",)))] == shards
        assert len(glob.glob(f"{index}/batch_id=*")) == batches


def test_daily_sketches_answer_for_any_days(spark, scratch):
    kept = f"{scratch}-sketches"
    later = DAY + dt.timedelta(days=5)
    folder = write_tables(spark, scratch, {1: [f"10:00 [t] INFO a - m{i}" for i in range(3000)] * 2,
                                           4: [f"10:00 [t] INFO a - m{i}" for i in range(2000, 6000)] + ["10:00 [t] WARN a - m", "x"]})
    for days, expected in (((None, None), {"INFO": 6000, "WARN": 1}), ((None, DAY), {"INFO": 3000}), ((later, later), {"INFO": 4000, "WARN": 1})):
        got = {r.level: r.n_distinct for r in sketches.distinct_messages_in_period(spark, folder, *days, sketch_dir=kept).collect()}
        assert got.keys() == expected.keys() and all(abs(got[k] - n) <= 0.03 * n for k, n in expected.items())
    assert len(glob.glob(f"{kept}/batch_id=*")) == 1
