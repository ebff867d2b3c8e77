import pytest

from oracle import assert_same_rows
from tablewright.functions.columns import mask_personal_data
from tablewright.plans import reviews, sales

CASES = [
    (reviews.review_lang_pivot, reviews.REVIEW_LANG_PIVOT_SQL),
    (reviews.mask_review_personal_data, reviews.MASK_PERSONAL_DATA_SQL),
    (sales.export_orders_csv, sales.EXPORT_ORDERS_CSV_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, sf_dir, odd_dir, job, sql, which):
    d = sf_dir if which == "sf" else odd_dir
    assert_same_rows(job(spark, d), sql, d)


def test_masking_cases(spark):
    # Made-up review texts for the test, with invented contact details.
    rows = [("Mail me: ana.b+x@mail.example.com now",), ("call 555 123-4567 or 5551234",),
            ("short 123-456 and héllo ☃",), (None,), ("a@b c@d.e",)]
    df = spark.createDataFrame(rows, "review string")
    masked, count = mask_personal_data("review")
    out = df.select(masked.alias("m"), count.alias("n")).collect()
    assert out[0].m == "Mail me: [EMAIL] now" and out[0].n == 1
    assert out[1].m == "call [PHONE] or [PHONE]" and out[1].n == 2
    assert out[2].m == "short 123-456 and héllo ☃" and out[2].n == 0
    assert out[3].m is None and out[3].n is None
    assert out[4].m == "a@b [EMAIL]" and out[4].n == 1
    again = spark.createDataFrame([(r.m,) for r in out], "review string").select(
        masked.alias("m2")).collect()
    assert [r.m2 for r in again] == [r.m for r in out]


def test_csv_keeps_null_and_empty_text_apart(spark, tmp_path):
    from tablewright.sources.files import export_csv, read_csv

    rows = [(1, None, None), (2, "", 2.5), (3, " a \"b\",\nc", None), (None, "NULL", 0.0)]
    df = spark.createDataFrame(rows, "id int, name string, value double")
    export_csv(df, str(tmp_path / "csv"))
    for options in ({"schema": df.schema}, {"infer": True}):
        back = read_csv(spark, str(tmp_path / "csv"), **options)
        assert back.dtypes == df.dtypes
        assert sorted(map(repr, map(tuple, back.collect()))) == sorted(map(repr, rows))
