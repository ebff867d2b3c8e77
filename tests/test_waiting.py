"""Streams that wait for each other up to a limit. All rows are made up."""

import datetime as dt

from tablewright.streaming.waiting import join_waiting, pass_time, read_waited


def test_late_partners_join_and_the_rest_expires(spark, tmp_path):
    base = str(tmp_path)

    def day(n):
        return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)

    def run(reviews, people):
        for name, rows, schema in (("r", reviews, "id long, who long, r_at timestamp"), ("p", people, "who long, name string, p_at timestamp")):
            spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{base}/{name}")
        return join_waiting(*(spark.readStream.schema(spark.read.parquet(f"{base}/{n}").schema).parquet(f"{base}/{n}")
                              for n in "rp"), "who", "r_at", "p_at", "10 days", base)

    def results():
        return {(r.id, r.name, r.status) for r in read_waited(spark, base).collect()}

    first = {(1, "early", "joined")}
    run([(1, 1, day(5)), (2, 2, day(5)), (3, 3, day(5)), (4, None, day(5))], [(1, "early", day(0))])
    assert results() == first
    # the tenth day still counts, the eleventh does not
    kept = run([(5, 9, day(17))] * 5, [(2, "late", day(15)), (3, "too late", day(16)), (8, "other", day(18))])
    assert results() == first | {(2, "late", "joined"), (3, None, "expired"), (4, None, "expired")}
    pass_time(spark, base, day(60))
    assert run([], []) < kept
    assert results() == first | {(2, "late", "joined"), (3, None, "expired"), (4, None, "expired"), (5, None, "expired")}
    assert read_waited(spark, base).count() == 9  # repeated rows are kept
