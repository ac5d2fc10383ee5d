"""Tests for writing and reading the CSV landing zone. All malformed input here is synthetic."""

import pytest

from tests.builders import NOON, at, make_df, raw, make_txn
from tests.comparison import (
    assert_same_rows,
    collect_in_id_order,
    get_physical_plan,
    collect_sorted_rows,
)
from tillwatch.schemas import FILE_ARCHIVE_SCHEMA
from tillwatch.sources.archive import restore_uploads
from tillwatch.sources.landing import (
    CSV_HEADER,
    land,
    read_landed_hours,
    read_landing_zone,
)

HEADER = ",".join(CSV_HEADER)


def test_landing_zone_round_trip_preserves_values(spark, tmp_path):
    unchanged_cities = [
        " padded ",
        'a,"b"',
        "back\\",
        '\\"',
        '""',
        "Åby \U0001d400",
        "#",
        "null",
        "x" * 5000,
    ]
    cities = {city: city for city in unchanged_cities} | {
        "": None,
        None: None,
        "a\r\nb": "a  b",
    }
    amounts = [
        None,
        float("nan"),
        float("inf"),
        float("-inf"),
        -0.0,
        1e-7,
        1.005,
        1e22,
    ] * 2
    rows = [make_txn(city=city, amount=amount) for city, amount in zip(cities, amounts)]
    assert land(raw(spark, rows), str(tmp_path)) == len(rows)
    landed_df = read_landed_hours(spark, str(tmp_path)).select("city", "amount")
    assert_same_rows(
        collect_sorted_rows(landed_df), list(zip(cities.values(), amounts))
    )


def test_landing_partitions_by_hour_and_overwrites_only_matching_partitions(
    spark, tmp_path
):
    first_txn = make_txn(landed_at=at(3599.5))
    second_txn = make_txn(landed_at=at(3600))
    land(raw(spark, [first_txn, second_txn]), str(tmp_path))
    land(raw(spark, [second_txn]), str(tmp_path))
    landed_df = read_landed_hours(spark, str(tmp_path))
    assert collect_in_id_order(landed_df, "landing_hour") == [NOON, at(3600)]
    (csv_file,) = tmp_path.glob("year=2025/month=01/day=06/hour=13/*.csv")
    assert csv_file.read_text().splitlines()[0] == HEADER
    filtered_df = landed_df.filter("landing_hour > '2025-01-06 12:00:00'")
    assert "PartitionFilters: []" not in get_physical_plan(filtered_df)


def test_reads_uploads_recursively_and_maps_columns_by_position(spark, tmp_path):
    uploads = {
        "top.csv": "\ufeff\n\nnot a header\nt1,,C,A,B,5",
        "2025/01/06/12/deep.csv": f'{HEADER}\r\nt2,,C,A,B,"1,000",,,,Elm,surplus\r\n \r\nt3\r\n',
        "2025/empty.csv": "",
    }
    restore_uploads(make_df(spark, uploads.items(), FILE_ARCHIVE_SCHEMA), str(tmp_path))
    df = read_landing_zone(spark, str(tmp_path)).select(
        "transaction_id", "amount", "city"
    )
    assert collect_sorted_rows(df) == [
        ("t1", 5.0, None),
        ("t2", None, "Elm"),
        ("t3", None, None),
    ]


def test_reordered_columns_fail_only_with_header_validation(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text(",".join(reversed(CSV_HEADER)) + "\nElm\n")
    assert read_landing_zone(spark, str(tmp_path)).first().transaction_id == "Elm"
    with pytest.raises(Exception, match="swapped.csv"):
        read_landing_zone(spark, str(tmp_path), check_headers=True).collect()


def test_restore_prevents_path_traversal_and_hidden_files(spark, tmp_path):
    paths = [
        "../outside.csv",
        "/rooted.csv",
        "_hidden/.file",
        "a*[1].csv",
        "%5Fhidden/.file",
    ]
    paths += ["plain.gz", "plain.gz.csv", "plain.gz/inner"]
    landing_dir = tmp_path / "zone"
    restore_uploads(
        make_df(spark, [(path, "head\nline") for path in paths], FILE_ARCHIVE_SCHEMA),
        str(landing_dir),
    )
    assert list(tmp_path.iterdir()) == [landing_dir]
    assert read_landing_zone(spark, str(landing_dir)).count() == len(paths)
