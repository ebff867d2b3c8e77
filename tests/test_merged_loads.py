"""Loads whose files change the types of their columns; made up for the test."""

from tablewright.sources.loads import load_merge_schema, read_merged


def test_columns_may_widen_and_fill(spark, tmp_path):
    loads = ['{"x": 1, "y": null, "s": "a", "n": {"p": 1}}', '{"x": 1.5, "y": 2, "s": 7}', '{"x": 3, "z": "new", "n": {"p": 2, "q": "r"}}', '{"x": null}']
    for i, line in enumerate(loads):
        (tmp_path / f"{i}.json").write_text(line)
        assert load_merge_schema(spark, [f"{tmp_path}/{j}.json" for j in range(i + 1)], "json", f"{tmp_path}/table") == 1
    table = read_merged(spark, f"{tmp_path}/table")
    assert dict(table.dtypes) | {"n": ""} == {"x": "double", "y": "bigint", "s": "string", "z": "string", "n": ""}
    rows = {(r.x, r.y, r.s, r.z, r.n and (r.n.p, r.n.q)) for r in table.collect()}
    assert rows == {(1.0, None, "a", None, (1, None)), (1.5, 2, "7", None, None), (3.0, None, None, "new", (2, "r")),
                    (None, None, None, None, None)}


def test_csv_columns_without_values(spark, tmp_path):
    for name, text in (("a", "k,v\n1,\n"), ("b", "k,v\n2,0.5\n")):
        (tmp_path / f"{name}.csv").write_text(text)
        load_merge_schema(spark, [f"{tmp_path}/{name}.csv"], "csv", f"{tmp_path}/table", {"header": "true", "inferSchema": "true"})
    assert {tuple(r) for r in read_merged(spark, f"{tmp_path}/table").select("k", "v").collect()} == {(1, None), (2, 0.5)}
