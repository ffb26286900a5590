"""The command line lists the catalogue and stores a query result."""

from __future__ import annotations

import json
import os

from conftest import sample

from reviewhouse.__main__ import main, query_names
from reviewhouse.sources import read_table


def test_list_names_every_query(capsys):
    main(["list"])
    printed = capsys.readouterr().out.split()
    assert printed == query_names()
    assert "report_regional" in printed and "warehouse_end_to_end" in printed


def test_query_writes_its_result(spark, scratch_dir):
    target = os.path.join(scratch_dir, "review_count")
    main(["query", "review_count", "--input", sample("sf0.001"), "--output", target])
    stored = spark.read.parquet(target)
    assert stored.columns == ["review_yearmonth", "review_count"]
    assert stored.count() > 0


def test_query_takes_slicer_values(spark, scratch_dir):
    target = os.path.join(scratch_dir, "sliced")
    main(["query", "report_sliced", "--input", sample("sf0.001"), "--output", target, "--set", "years=[2023]", "--set", "stars=null"])
    months = {r.review_yearmonth[:4] for r in spark.read.parquet(target).collect()}
    assert months == {"2023"}


def test_build_takes_a_file_of_its_own_for_one_input_and_stores_orc(spark, scratch_dir):
    lookup, target = os.path.join(scratch_dir, "lookup.csv"), os.path.join(scratch_dir, "warehouse")
    with open(lookup, "w") as f:  # one state made up for this test
        f.write("Name;Abbreviation;Region\nNowhere;NW;Beyond\n")
    source = json.dumps({"path": lookup, "format": "csv", "options": {"sep": ";"}})
    main(["build", "--input", sample("sf0.001"), "--output", target, "--source", f"state={source}", "--table-format", "orc"])
    states = read_table(spark, f"{target}/gold/dim_state_mapping", fmt="orc").collect()
    assert [(r.state, r.region_name) for r in states] == [("NW", "Beyond")]
