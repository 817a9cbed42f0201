"""The append-only batch sink: replays count once, unfinished attempts are never read."""

from __future__ import annotations

import pytest

from tabula.session import fresh_dir
from tabula.streaming import word_count
from tabula.streaming.sinks import batch_writer, latest_per_key, read_batches


def test_replayed_and_unfinished_batches(spark):
    sink = fresh_dir(spark, "sink-test")
    write = batch_writer(sink)
    first = spark.createDataFrame([("a", 1), ("b", 2)], "word string, cnt long")
    second = spark.createDataFrame([("a", 5)], "word string, cnt long")
    write(first, 0)
    write(first, 0)
    write(second, 1)
    # An attempt that wrote rows but never committed, as a crash would leave it.
    spark.createDataFrame([("z", 99)], "word string, cnt long").write.parquet(f"{sink}/data/batch_id=2/attempt=aunfinished")
    rows = sorted((r.batch_id, r.word, r.cnt) for r in read_batches(spark, sink).collect())
    assert rows == [(0, "a", 1), (0, "b", 2), (1, "a", 5)]
    latest = sorted(tuple(r) for r in latest_per_key(spark, sink, ["word"], "cnt").collect())
    assert latest == [("a", 5), ("b", 2)]


def test_readers_start_from_the_last_merged_totals(spark, tmp_path):
    sink = tmp_path / "sink"
    write = batch_writer(str(sink), totals=(["word"], "cnt"), merge_every=3)
    for n in range(8):
        write(spark.createDataFrame([("every", n), (f"only {n}", 1)], "word string, cnt long"), n)
    # Spark takes the schema from batch 0; rows of the other merged batches can no longer be read.
    for n in range(1, 6):
        for part in sink.glob(f"data/batch_id={n}/*/*.parquet"):
            part.write_text("made unreadable by the test")
    latest = latest_per_key(spark, str(sink), ["word"], "cnt")
    assert {tuple(r) for r in latest.collect()} == {("every", 7)} | {(f"only {n}", 1) for n in range(8)}
    with pytest.raises(Exception):
        read_batches(spark, str(sink)).collect()


def test_restart_after_a_crash_between_the_sink_and_the_checkpoint(spark, tmp_path, monkeypatch):
    corpus, sink, checkpoint = tmp_path / "corpus", str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    corpus.mkdir()
    (corpus / "one.txt").write_text("a b\n")
    word_count.start_word_count(spark, str(corpus), sink, checkpoint).awaitTermination()

    def crashing(*args, **options):
        write = batch_writer(*args, **options)

        def run(batch, batch_id):
            write(batch, batch_id)
            raise RuntimeError("stopped after the sink's commit")

        return run

    (corpus / "two.txt").write_text("a c\n")
    with monkeypatch.context() as patched:
        patched.setattr(word_count, "batch_writer", crashing)
        with pytest.raises(Exception, match="stopped after"):
            word_count.start_word_count(spark, str(corpus), sink, checkpoint).awaitTermination()
    (corpus / "three.txt").write_text("a d\n")
    word_count.start_word_count(spark, str(corpus), sink, checkpoint).awaitTermination()
    counts = {r.word: r.cnt for r in word_count.current_counts(spark, sink).collect()}
    assert counts == {"a": 3, "b": 1, "c": 1, "d": 1}
