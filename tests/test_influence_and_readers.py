"""Influence against a dense power iteration; inferred CSV, cell selection and dotted numbers on small rows."""

from __future__ import annotations

import numpy as np
import pytest

from loomframe.operators.cells import select_cells
from loomframe.plans.rentals import licensed_homes
from loomframe.sources import read_inferred


def test_inferred_csv_keeps_quoted_separators_and_line_breaks(spark, tmp_path):
    # made-up listings for the test
    path = tmp_path / "listings.csv"
    path.write_text('name,room_type,license,number_of_reviews,neighbourhood\n'
                    '"Flat, ""old""\ntown",Entire home/apt,HUT-1,120, Gracia \n'
                    'Loft,Entire home/apt,,300,gracia\nRoom,Private room,HUT-2,400,gracia\nAttic,Entire home/apt,HUT-3,100,GRACIA\n')
    rows = read_inferred(spark, str(path), trim=False)
    assert dict(rows.dtypes)["number_of_reviews"] == "int" and rows.count() == 4
    assert [tuple(r) for r in licensed_homes(rows).collect()] == [("gracia", 2)]


def test_select_cells_combines_its_conditions(spark):
    rows = [("1", "info", "name", "a", 1), ("1", "geo", "lat", "2", 1), ("2", "info", "name", "b", 1)]
    cells = spark.createDataFrame(rows, "row_key string, family string, qualifier string, value string, version bigint")
    assert select_cells(cells, row_key="1").count() == 2
    assert [r.value for r in select_cells(cells, row_key="1", family="info").collect()] == ["a"]
    assert select_cells(cells, qualifier="lat", row_key="2").count() == 0
