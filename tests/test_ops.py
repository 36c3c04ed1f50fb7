"""Onboarding, filter version swap, fixture seeding, and the CSV file readers."""

from __future__ import annotations

import os
import tempfile

import pytest

from veil.operators import ops
from veil.sources.files import read_positional_csv, union_result_files


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_onboarded_table_shows_the_seed_under_the_new_policy(spark, folder):
    rows = ops.onboard_table(spark, folder).collect()
    assert [r.entity_id for r in rows if r.seeded] != []
    assert len({r.entity_id for r in rows}) == len(rows)


def test_version_swap_reads_follow_current_definition(spark, folder):
    rows = ops.filter_version_swap(spark, folder).collect()
    assert [r.version for r in rows] == ["v1", "v2", "v1"]
    assert all(r.consistent for r in rows)
    assert rows[0].direct_rows == rows[2].direct_rows


def test_fixture_seed_and_cleanup_are_idempotent(spark, folder):
    rows = {(r.table_name, r.phase): r for r in ops.fixture_seed_cleanup(spark, folder).collect()}
    for t in ops.FIXTURE_TABLES:
        before, seeded, again = rows[(t, "before")], rows[(t, "seeded")], rows[(t, "seeded_again")]
        assert seeded.rows == again.rows == before.rows + seeded.fixture_rows
        assert seeded.fixture_rows == 1
        assert rows[(t, "cleaned")].rows == rows[(t, "cleaned_again")].rows == before.rows
        assert rows[(t, "cleaned_again")].restored


def _write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_positional_csv_rejects_other_field_counts(spark):
    d = tempfile.mkdtemp(prefix="csv-")
    # made-up sample rows; the header names are deliberately not the field names
    _write(os.path.join(d, "a.csv"), 'Id,Label,Amount\n1,"x, y",3\n2,,\n3,z\n4,w,5,extra\n')
    _write(os.path.join(d, "b.csv"), 'whatever\n5,"q ""quoted""",7\n')
    rows = {r.id: r for r in read_positional_csv(spark, d, ["id", "label", "amount"]).collect()}
    assert {k: r.accepted for k, r in rows.items()} == {"1": True, "2": True, "3": False, "4": False, "5": True}
    assert rows["1"].label == "x, y" and rows["5"].label == 'q "quoted"'
    # empty fields read as NULL; the row still has its three fields
    assert rows["2"].label is None and rows["2"].amount is None


def test_union_result_files_one_header(spark):
    d = tempfile.mkdtemp(prefix="res-")
    for i in range(3):
        os.makedirs(os.path.join(d, f"r{i}"))
        _write(os.path.join(d, f"r{i}", "part.csv"), f"k,v\na{i},{i}\nb{i},{i * 10}\n")
    out = os.path.join(d, "out")
    got = union_result_files(spark, [os.path.join(d, f"r{i}") for i in range(3)], out)
    assert sorted((r.k, r.v) for r in got.collect()) == sorted(
        [(f"a{i}", str(i)) for i in range(3)] + [(f"b{i}", str(i * 10)) for i in range(3)]
    )
    header_files = [f for f in os.listdir(os.path.join(out, "0-header")) if f.endswith(".csv")]
    with open(os.path.join(out, "0-header", header_files[0]), encoding="utf-8") as f:
        assert f.read().strip() == "k,v"


def test_union_result_files_rejects_other_header(spark):
    d = tempfile.mkdtemp(prefix="res-")
    for name, text in (("r0", "k,v\na,1\n"), ("r1", "k,w\nb,2\n")):
        os.makedirs(os.path.join(d, name))
        _write(os.path.join(d, name, "part.csv"), text)
    with pytest.raises(ValueError):
        union_result_files(spark, [os.path.join(d, "r0"), os.path.join(d, "r1")], os.path.join(d, "out"))
