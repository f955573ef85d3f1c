"""Loading CSV exports, written here by hand with awkward made-up text."""

import datetime as dt

import pytest

from chronofeat.session import ensure_utc
from chronofeat.sources.csv_exports import load_csv_exports

HEADER = "order_id,order_timestamp,cpf,chargeback_timestamp,amount,received_at\n"
FIRST = HEADER + '" a,""b"" \\\n\r\nc ",,007,n/a,NULL,2024-01-01 10:00:00.000001\nd,x, y ,"",1.50,2024-01-01 11:00:00.000000\n'
SECOND = HEADER + "e,,,,,2024-01-02 00:00:00.000000\n" * 2


@pytest.fixture
def landing(spark, tmp_path):
    ensure_utc(spark)

    def deliver(day, text, name="orders.csv"):
        folder = tmp_path / "landing" / f"export_date={day}"
        folder.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())

    deliver.path, deliver.table = str(tmp_path / "landing"), str(tmp_path / "orders")
    return deliver


def load(spark, landing):
    rows = load_csv_exports(spark, landing.path, landing.table).collect()
    return sorted((tuple(row) for row in rows), key=str)


def test_text_is_kept_and_files_load_once(spark, landing):
    landing("2024-01-01", FIRST)
    first = load(spark, landing)
    assert first == [
        (' a,"b" \\\n\r\nc ', None, "007", "n/a", "NULL", dt.datetime(2024, 1, 1, 10, 0, 0, 1), dt.date(2024, 1, 1)),
        ("d", "x", " y ", None, "1.50", dt.datetime(2024, 1, 1, 11), dt.date(2024, 1, 1)),
    ]
    landing("2024-01-02", SECOND)
    second = load(spark, landing)
    assert len(second) == 4 and [row for row in second if row[-1].day == 1] == first
    assert load(spark, landing) == second
    # Another delivery of a day replaces that day, also if it is empty.
    landing("2024-01-02", SECOND + "f,,,,,2024-01-02 01:00:00.000000\n")
    assert len(load(spark, landing)) == 5
    landing("2024-01-02", HEADER)
    assert load(spark, landing) == first


@pytest.mark.parametrize("header", [HEADER.replace("cpf", "user"), HEADER.replace("\n", ",more\n")])
def test_other_headers_fail_before_the_table_changes(spark, landing, header):
    landing("2024-01-01", FIRST)
    before = load(spark, landing)
    landing("2024-01-02", header)
    with pytest.raises(Exception, match="(?i)header"):
        load(spark, landing)
    assert sorted((tuple(row) for row in spark.read.parquet(landing.table).collect()), key=str) == before
