"""Incremental loads over several runs, on lines invented for the test."""

import datetime as dt
import os
import time
from pathlib import Path

from zonalake.streaming.incremental import (clean_pixel_table, feature_table, load_features_incrementally,
                                            upsert_pixels_incrementally, write_compacted_pixels)

LINE = '{"type":"Feature","properties":{"name":"%s"},"geometry":{"type":"Point","coordinates":[77.5,12.9]}}'


def test_later_file_with_smaller_line_id_wins(spark, out_dir):
    schema = "line_id bigint, path string, line_no int, text string"
    source, sink, progress = f"{out_dir}/in", f"{out_dir}/sink", f"{out_dir}/progress"
    runs = [[(9, "a", 1, LINE % "x"), (10, "a", 2, LINE % "y")], [(2, "a", 1, LINE % "x"), (11, "a", 2, LINE % "y"), (3, "b", 1, LINE % "z")], []]
    for rows, want in zip(runs, ([9, 10], [2, 3, 10], [2, 3, 10])):
        if rows:
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        load_features_incrementally(spark, source, sink, progress)
        assert sorted(r.line_id for r in feature_table(spark, sink).collect()) == want


def _deliver(df, source, days_old):
    """Append one file to `source` whose modification time lies `days_old` days back."""
    before = set(Path(source).glob("*.parquet"))
    df.coalesce(1).write.mode("append").parquet(source)
    for path in set(Path(source).glob("*.parquet")) - before:
        os.utime(path, (time.time() - days_old * 86_400,) * 2)


def test_files_of_any_age_are_loaded(spark, out_dir):
    lines, pixels = f"{out_dir}/lines", f"{out_dir}/pixels"
    when = dt.datetime(2024, 1, 1)
    for n, days_old in enumerate((0, 30, 15_000), start=1):
        _deliver(spark.createDataFrame([(n, "a", n, LINE % n)], "line_id bigint, path string, line_no int, text string"), lines, days_old)
        load_features_incrementally(spark, lines, f"{out_dir}/layer", f"{out_dir}/layer-progress")
        assert feature_table(spark, f"{out_dir}/layer").count() == n
        _deliver(spark.createDataFrame([("p", 1, 1, when + dt.timedelta(n), 1.0, n, when)],
                                       "product string, px int, py int, ts timestamp, value double, obs_id bigint, ingested_at timestamp"),
                 pixels, days_old)
        upsert_pixels_incrementally(spark, pixels, f"{out_dir}/clean", f"{out_dir}/clean-progress")
        assert clean_pixel_table(spark, f"{out_dir}/clean").count() == n


def test_bad_line_is_refused_once(spark, out_dir):
    schema, sink = "line_id bigint, path string, line_no int, text string", f"{out_dir}/sink"
    bad = LINE % "x" + "trailing"
    for rows in ([(9, "a", 1, bad), (10, "a", 1, bad)], [(2, "a", 1, bad), (11, "a", 1, bad), (12, "a", 2, bad)]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{out_dir}/in")
        load_features_incrementally(spark, f"{out_dir}/in", sink, f"{out_dir}/progress")
    rejects = spark.read.parquet(f"{sink}/rejects")
    assert sorted((r.line_id, r.line_no, r.reason) for r in rejects.collect()) == [(9, 1, "invalid_json"), (12, 2, "invalid_json")]


def test_corrections_in_any_order(spark, out_dir):
    """The newest delivery of a pixel wins, also over an older one that arrives late; ties go to the larger id."""
    schema = "product string, px int, py int, ts timestamp, value double, obs_id bigint, ingested_at timestamp"
    when = lambda day: dt.datetime(2024, 1, day)
    runs = [[("p", 1, 1, when(1), 5.0, 3, when(5)), ("p", 1, 1, when(1), 4.0, 9, when(4)), ("p", -1, 1, when(1), 1.0, 4, when(5))],
            [("p", 1, 1, when(1), 7.0, 2, when(3)), ("p", -1, 1, when(1), 1.0, 4, when(5)), ("p", 2, 1, when(1), -9999.0, 5, when(5))],
            [("p", 1, 1, when(1), 8.0, 6, when(5))]]
    sink, progress = f"{out_dir}/sink", f"{out_dir}/progress"
    for rows, value in zip(runs, (5.0, 5.0, 8.0)):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{out_dir}/in")
        upsert_pixels_incrementally(spark, f"{out_dir}/in", sink, progress)
        assert {r.px: r.value for r in clean_pixel_table(spark, sink).collect()}[1] == value
    assert [r.obs_id for r in spark.read.parquet(f"{sink}/quarantine").collect()] == [4]
    write_compacted_pixels(spark, sink, f"{out_dir}/compact")
    assert {(r.px, r.value) for r in spark.read.parquet(f"{out_dir}/compact/clean").collect()} == {(1, 8.0), (2, None)}


def test_table_that_is_one_file(spark, out_dir):
    spark.createDataFrame([(1, "a", 1, LINE % "x")], "line_id bigint, path string, line_no int, text string").coalesce(1).write.parquet(f"{out_dir}/made")
    made = next(Path(f"{out_dir}/made").glob("*.parquet"))
    folder = Path(out_dir) / "one file"
    folder.mkdir()
    for name in ("lines.parquet", "other.parquet"):
        (folder / name).write_bytes(made.read_bytes())
    for n, path in enumerate((f"{folder}/lines.parquet", f"file://{folder}/lines.parquet")):
        load_features_incrementally(spark, path, f"{out_dir}/sink{n}", f"{out_dir}/progress{n}")
        assert spark.read.parquet(f"{out_dir}/sink{n}/layer").count() == 1
