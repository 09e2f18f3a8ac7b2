"""Tests for parsing the zone lookup CSV."""

import pytest

from farehouse.sources.zone_files import parse_snapshots, read_zone_file
from tests.builders import FIRST_LOAD, ZONE_HEADER, make_df

CSV_LINE_CASES = {
    '1,"Aldmere","St. Mary\'s, ""Old"" Quay","Core"': (
        1,
        "Aldmere",
        'St. Mary\'s, "Old" Quay',
        "Core",
    ),
    '2,"N/A","N/A",N/A': (2, "N/A", "N/A", "N/A"),
    '"3",,"",': (3, None, None, None),
    '4," corvale ","Fünf\\Höfe"': (4, " corvale ", "Fünf\\Höfe", None),
    '5,"Dunholt","Pier","Outer","surplus"': (5, "Dunholt", "Pier", "Outer"),
    '6.5,"Dunholt","Half","Outer"': (None, "Dunholt", "Half", "Outer"),
    '#7,"Dunholt","No comment","Outer"': (None, "Dunholt", "No comment", "Outer"),
    ",,,": (None, None, None, None),
}


@pytest.mark.parametrize(
    ("line_end", "ending"), [("\n", ""), ("\r\n", "\r\n\r\n"), ("\n\n", "\n")]
)
def test_csv_file_and_stored_snapshot_parse_identically(
    spark, tmp_path, line_end, ending
):
    content = line_end.join([ZONE_HEADER, *CSV_LINE_CASES]) + ending
    path = tmp_path / "zones.csv"
    path.write_bytes(content.encode())
    assert list(map(tuple, read_zone_file(spark, str(path)).collect())) == list(
        CSV_LINE_CASES.values()
    )
    snapshot_df = parse_snapshots(
        make_df(spark, "zone_files", [{"fetched_at": FIRST_LOAD, "content": content}])
    )
    assert [row[2:] for row in snapshot_df.orderBy("line_number").collect()] == list(
        CSV_LINE_CASES.values()
    )
