import datetime as dt

from tests.helpers import make_root
from zonalake.plans import history

LISTING = ("listing_id long, host string, fetched_at timestamp, tag_name string, "
           "assets array<struct<name:string,url:string,size:long,id:long>>")


def _asset(name, size):
    return {"name": name, "url": f"https://h/{name}", "size": size, "id": 1}


def _renames(spark, rows):
    return spark.createDataFrame(rows, "state_ut string, decade string, change_type string, old_name string, "
                                       "new_name string, unnamed_5 string")


def test_renames_of_one_decade_and_repeated_rows(spark):
    rows = [("S", "1961-1971", "Renamed", "A", "B", None), ("S", "1961-1971", "Renamed", "B", "C", None),
            ("S", "1961-1971", "Renamed", "B", "C", None), ("S", "1971-1981", "Renamed", "D", "E", None),
            ("S", "1971-1981", "Renamed", "E", "D", None)]
    root = make_root(spark, {"name_changes": _renames(spark, rows)})
    got = {r.name: r.name_in_year for r in history.resolve_names_asof(spark, root, 2011).collect()}
    assert got["A"] == "C" and got["B"] == "C"
    ranges = [(r.name, r.valid_from, r.valid_to) for r in history.name_validity_ranges(spark, root).collect()]
    assert len(ranges) == len(set(ranges)) and [r for r in ranges if r[0] == "C"] == [("C", 1971, None)]


def test_rename_chain_and_cycle(spark):
    rows = [("K ", "1951-1961", "Renamed", "Veldra", "Upper Veldra", None),
            ("K", "1971-1981", "renamed", "Upper Veldra", "Veldrapur", None),
            ("K", "1981-1991", "Renamed", "Veldrapur ", "Veldrapura", None),
            ("C", "1961-1971", "Renamed", "A", "B", None), ("C", "1981-1991", "Renamed", "B", "A", None),
            (None, None, None, None, None, None)]
    root = make_root(spark, {"name_changes": _renames(spark, rows)})
    for year, want in [(1961, "Upper Veldra"), (1981, "Veldrapur"), (1991, "Veldrapura"), (1955, "Veldra")]:
        got = {(r.state_ut, r.name): r.name_in_year for r in history.resolve_names_asof(spark, root, year).collect()}
        assert got[("K", "Veldra")] == want
    got = {(r.state_ut, r.name): r.name_in_year for r in history.resolve_names_asof(spark, root, 2011).collect()}
    assert got[("C", "A")] == "A" and got[("C", "B")] == "A"
    ranges = sorted(((r.name, r.valid_from, r.valid_to) for r in history.name_validity_ranges(spark, root).collect()
                     if r.state_ut == "C"), key=lambda t: (t[0], t[1] or 0))
    assert ranges == [("A", None, 1971), ("A", 1991, None), ("B", 1971, 1991)]


def test_parent_parsing_keeps_known_names_with_and(spark):
    rows = [("S", "1981-1991", "1985.0", "A and B", "C", None),
            ("S", "1991-2001", "1995", "C, D, E.", "F", None),
            ("S", "2001-2011", None, "F, G, H, and Rock and Roll", "I", None),
            ("S", "1971-1981", "1975", "X", "Rock and Roll", None)]
    nd = spark.createDataFrame(rows, "state_ut string, decade string, year string, old_districts string, "
                                     "new_district string, unnamed_5 string")
    root = make_root(spark, {"new_districts": nd})
    parents = {r.new_district: sorted(r.parents) for r in history.creation_records(spark, root).collect()}
    assert parents["C"] == ["A", "B"]
    assert parents["F"] == ["C", "D", "E"]
    assert parents["I"] == ["F", "G", "H", "Rock and Roll"]
    g = {(r.district, r.ancestor): r.depth for r in history.district_history_graph(spark, root).collect()}
    assert g[("I", "F")] == 1 and g[("I", "C")] == 2 and g[("I", "A")] == 3 and g[("I", "X")] == 2
    units = {r.district: (r.unit_id, r.size) for r in history.stable_units(spark, root).collect()}
    assert units["I"] == ("a", 11) and units["X"] == ("a", 11)


def test_later_path_opens_more_creations(spark):
    rows = [("S", None, "1991", "B and C", "D", None), ("S", None, "1960", "A", "B", None), ("S", None, "1985", "E", "C", None),
            ("S", None, "1980", "A", "E", None), ("S", None, "1970", "X", "A", None),
            # Reached both from a dated record and from one without a year.
            ("T", None, "1950", "Q", "P", None), ("T", None, None, "Q", "P", None), ("T", None, "1960", "R", "Q", None)]
    nd = spark.createDataFrame(rows, "state_ut string, decade string, year string, old_districts string, "
                                     "new_district string, unnamed_5 string")
    root = make_root(spark, {"new_districts": nd})
    got = sorted(tuple(r) for r in history.district_history_graph(spark, root).collect())
    assert [r[2:] for r in got if r[1] == "D"] == [("A", 2), ("B", 1), ("C", 1), ("E", 2), ("X", 4)]
    assert [r[2:] for r in got if r[1] == "P"] == [("Q", 1), ("R", 2)]
