import datetime as dt

from tablewright.functions import columns as C


def test_rounding_on_decimal_values(spark):
    df = spark.createDataFrame([(215577.05, 10, 22.45), (113824.89, 6, 12.45), (1.0, 0, None)],
                               "amt double, qty int, price double")
    out = df.select(C.divide_round("amt", "qty", 2).alias("per"),
                    C.scale_round("price", "0.9", 2).alias("scaled")).collect()
    assert out[0].per == 21557.71 and out[1].per == 18970.82 and out[2].per is None
    assert out[0].scaled == 20.21 and out[1].scaled == 11.21 and out[2].scaled is None


def test_discount_ties_to_even_and_floor(spark):
    df = spark.createDataFrame([(15.0, 90), (25.0, 90), (3.0, 150), (None, 10), (19.99, 0)],
                               "p double, pct int")
    got = [r.d for r in df.select(C.discounted_price("p", "pct").alias("d")).collect()]
    assert got == [2.0, 2.0, 1.0, None, 20.0]


def test_strict_int_and_clock(spark):
    # Made-up raw clock and delay texts for the test.
    df = spark.createDataFrame([(" 845",), ("2400",), ("NA",), ("12.0",), ("-5",), ("+7",),
                                ("99999999999",), (None,)], "t string")
    got = [r.v for r in df.select(C.strict_int("t").alias("v")).collect()]
    assert got == [845, 2400, None, None, -5, 7, None, None]
    clocks = spark.createDataFrame([(2024, 2, 29, 745), (2024, 2, 30, 745), (2024, 1, 1, 2400),
                                    (2024, 1, 1, 1260), (2024, 1, 1, 0)], "y int, m int, d int, c int")
    ts = [r.ts for r in clocks.select(C.timestamp_from_hhmm("y", "m", "d", "c").alias("ts"))
          .collect()]
    assert ts == [dt.datetime(2024, 2, 29, 7, 45), None, None, None, dt.datetime(2024, 1, 1, 0, 0)]


def test_bands_and_calendar(spark):
    df = spark.createDataFrame([(250000.0,), (250000.01,), (1000000.0,), (None,)], "a double")
    got = [r.b for r in df.select(C.band("a", C.AMOUNT_BANDS, C.AMOUNT_BAND_OTHERWISE).alias("b"))
           .collect()]
    assert got == ["Low", "Middle", "High", "High"]
    t = spark.createDataFrame([(dt.datetime(2024, 7, 1, 12, 0),)], "t timestamp")
    row = t.select(*[c.alias(n) for n, c in C.calendar_parts("t", "o").items()],
                   C.iso_weekday("t").alias("wd")).first()
    assert (row.o_year_quarter, row.o_dayofweek, row.o_quarter, row.wd) == ("2024-Q3", "Mon", 3, 1)
    e = spark.createDataFrame([("a@b.com",), ("x@y@Z.org",), ("nobody",), (None,)], "e string")
    assert [r.d for r in e.select(C.email_domain("e").alias("d")).collect()] == [
        "b.com", "Z.org", "nobody", None]


def test_blank_texts(spark):
    texts = [None, "", " ", "\t\n\x0b\f\r ", "a", "  a", "\n\n.\n", " ", "a" * 5000]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    out = df.select("i", C.is_blank("t").alias("blank"))
    assert [r.blank for r in out.orderBy("i").collect()] == [True] * 4 + [False] * 5
    # a search stops at the first character that counts; a replacement copies the text
    assert "replace" not in out._jdf.queryExecution().optimizedPlan().toString()
