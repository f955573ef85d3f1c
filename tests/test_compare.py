import pytest

from chronofeat.operators.compare import SchemasDiffer, compare_copies, differing_ranges

SCHEMA = "cpf string, n int, day int"
ROWS = [(f"u{n}", n if n % 7 else None, n % 5) for n in range(400)] + [("u1", 1, 1), (None, None, None)]


def found(original, copy):
    return {(r["cpf"], r["n"], r["day"], r["original_rows"], r["copy_rows"]) for r in compare_copies(original, copy, ["day"], "cpf").collect()}


def test_finds_every_difference_in_few_ranges(spark):
    original = spark.createDataFrame(ROWS, SCHEMA)
    assert found(original, original.repartition(3).select("n", "day", "cpf")) == set()
    rows = [row for row in ROWS if row[0] != "u10"] + [("u20", 20, 0), ("u30", 31, 0), ("new", None, None)]
    rows.remove(("u30", 30, 0))
    rows.remove(("u1", 1, 1))
    copy = spark.createDataFrame(rows, SCHEMA)
    want = {("u10", 10, 0, 1, 0), ("u20", 20, 0, 1, 2), ("u30", 30, 0, 1, 0), ("u30", 31, 0, 0, 1), ("new", None, None, 0, 1), ("u1", 1, 1, 2, 1)}
    assert found(original, copy) == want
    assert found(copy, original) == {(*row, c, o) for *row, o, c in want}
    ranges = differing_ranges(original, copy, ["day"], "cpf").collect()
    assert len(ranges) <= 5 and {r["partition"] for r in ranges} == {"0", "1", ""}


def test_a_null_is_not_moved_between_columns(spark):
    one, other = (spark.createDataFrame([(*row, 1)], "cpf string, n int, m int, day int") for row in (("a", None, 5), ("a", 5, None)))
    assert compare_copies(one, other, ["day"], "cpf").count() == 2


def test_other_schemas_are_refused(spark):
    original = spark.createDataFrame(ROWS, SCHEMA)
    with pytest.raises(SchemasDiffer, match="n: int and bigint"):
        compare_copies(original, original.withColumn("n", original["n"].cast("long")), ["day"], "cpf")
