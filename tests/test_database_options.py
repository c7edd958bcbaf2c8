"""How database tables are named and split; no database is needed for that."""

from wardbook.sources import database


def test_reads_are_split_by_ranges_of_the_key():
    assert database.split_by_key("resident", 1, 1000, 8) == {
        "partitionColumn": "id", "lowerBound": "1", "upperBound": "1001", "numPartitions": "8",
    }
    assert database.split_by_key("attendance", 5, 7, 8)["partitionColumn"] == "meeting_id"
    assert database.split_by_key("attendance", 5, 7, 8)["numPartitions"] == "3"


def test_small_tables_are_read_at_once():
    assert database.split_by_key("meeting", None, None, 8) == {}
    assert database.split_by_key("meeting", 4, 4, 8) == {}
    assert database.split_by_key("meeting", 1, 9, 1) == {}


def test_versions_have_tables_of_their_own():
    assert database.versioned("household", 3) == "household_v3"
