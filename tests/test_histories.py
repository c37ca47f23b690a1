"""Histories kept from the feeds: the same result however files arrive, compared with a plain walk over all records."""

from __future__ import annotations

import itertools
import os
import random
import shutil

import pytest

from builders import employee, employees_df, land_pages
from conftest import DATA_ROOT, assert_same
from presswork.operators.history import TRACKED
from presswork.plans import history as plans
from presswork.streaming import history


@pytest.mark.parametrize("job", [plans.employee_history, plans.leave_request_timeline], ids=lambda job: job.__name__)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_matches_sql(spark, job, scale):
    base = os.path.join(DATA_ROOT, scale)
    assert_same(job(spark, base), base, getattr(plans, f"{job.__name__.upper()}_SQL"))


def _person(id, name, machine=None, title=None, resigned=None):
    groups = [{"id": "g", "title": machine, "groupType": 4}] if machine else []
    return {"id": id, "displayName": name, "groups": groups, "jobTitle": {"title": title}, "resignationSubmittedDate": resigned}


def _chains(pages, stored):
    """Versions by walking over the records of each page in turn; ``stored`` has name and machine per id."""
    found = {id: [(*values, None)] for id, values in stored.items()}
    for no, page in enumerate(pages):
        for record in page:
            if not record["id"] or record["resignationSubmittedDate"] is not None:
                continue
            chain = found.setdefault(record["id"], [])
            machine = record["groups"][0]["title"] if record["groups"] else chain[-1][1] if chain else None
            if not chain or chain[-1][:2] != (record["displayName"], machine):
                chain.append((record["displayName"], machine, f"page-{no}.json"))
    return {(id, no + 1, *version) for id, chain in found.items() for no, version in enumerate(chain)}


def _versions(df):
    return {(r.employee_id, r.version, r.name, r.machine, r.valid_from_file and os.path.basename(r.valid_from_file)) for r in df.collect()}


@pytest.mark.parametrize("max_files", [1, 1000])
def test_versions_do_not_depend_on_when_files_arrive(spark, tmp_path, max_files):
    """Pages are read last name first, one by one or together; made-up people change back and forth."""
    draw = random.Random(7)
    pages = [
        [_person(draw.choice("abc"), draw.choice("xy"), draw.choice([None, "K", "R"])) for _ in range(4)] for _ in range(3)
    ] + [[_person("", "x"), _person(None, "x"), _person("gone", "x", resigned="2024-01-01"), _person("d", "x")]]
    stored = {"a": ("x", "K"), "unfed": ("y", None)}
    people = employees_df(spark, [employee(n, id, *values[:1], machine=values[1], division=None, jobtitle=None)
                                  for n, (id, values) in enumerate(stored.items())])
    landing = land_pages(tmp_path / "in", pages)
    got = history.employee_history(spark, landing, people, str(tmp_path / "out"), "json", max_files)
    assert _versions(got) == _chains(pages, stored)
    for r in got.collect():
        following = [v.valid_from_file for v in got.collect() if (v.employee_id, v.version) == (r.employee_id, r.version + 1)]
        assert r.valid_to_file == (following[0] if following else None)


def test_a_late_record_can_leave_fewer_versions(spark, tmp_path):
    """A press named late makes the press named after it no change."""
    pages = [[_person("a", "x", "K")], [_person("a", "y", "R")], [_person("a", "y")], [_person("a", "y", "R")]]
    none = employees_df(spark, [])
    os.makedirs(tmp_path / "in")
    land_pages(tmp_path / "all", pages)
    sizes = []
    for name in ("page-0.json", "page-2.json", "page-3.json", "page-1.json"):
        shutil.copy(tmp_path / "all" / name, tmp_path / "in" / name)
        got = history.employee_history(spark, str(tmp_path / "in"), none, str(tmp_path / "out"), "json")
        sizes.append(got.count())
    assert sizes == [1, 2, 3, 2]
    assert _versions(got) == _chains(pages, {})


def test_a_second_run_repeats_nothing(spark, tmp_path):
    landing = land_pages(tmp_path / "in", [[_person("a", "x")], [_person("a", "y")]])
    runs = [
        history.employee_history(spark, landing, employees_df(spark, []), str(tmp_path / "out"), "json").collect() for _ in range(2)
    ]
    assert len(runs[0]) == 2 and runs[0] == runs[1]


def test_an_interrupted_batch_is_done_again(spark, tmp_path):
    """Without its entry in the stream's commits, the last batch runs again under the same number."""
    landing = land_pages(tmp_path / "in", [[_person("a", "x")], [_person("a", "y")]])
    people, out = employees_df(spark, []), str(tmp_path / "out")
    history.employee_history(spark, landing, people, out, "json", 1)
    before = _versions(history.employee_history(spark, landing, people, out, "json", 1))
    for file in (tmp_path / "out" / "employee_history" / "_checkpoint" / "commits").glob("*1*"):
        file.unlink()
    assert _versions(history.employee_history(spark, landing, people, out, "json", 1)) == before


def _request(status, to, employee="a", types=("Annual",)):
    return {
        "employeeIdentifier": employee, "fromDate": "2024-03-04T00:00:00Z", "toDate": f"2024-03-{to:02}T00:00:00Z", "status": status,
        "selection": [{"leaveTypeName": t, "count": 1.0} for t in types],
    }


@pytest.mark.parametrize("max_files", [1, 1000])
def test_timelines_count_changes_between_neighbouring_reads(spark, tmp_path, max_files):
    """Made-up reads of two requests, with repeats, missing statuses and a change inside one file."""
    draw = random.Random(3)
    pages = [
        [_request(draw.choice([None, "Pending", "Approved"]), draw.randint(5, 9), draw.choice("ab")) for _ in range(3)]
        for _ in range(5)
    ]
    landing = land_pages(tmp_path / "in", pages)
    got = history.leave_request_timeline(spark, landing, str(tmp_path / "out"), "json", max_files).collect()
    for r in got:
        reads = [(f"page-{no}.json", q["status"], int(q["toDate"][8:10])) for no, page in enumerate(pages) for q in page
                 if q["employeeIdentifier"] == r.employee_identifier]
        changes = sum(a[1] != b[1] for a, b in itertools.pairwise(reads))
        assert (r.reads, r.status_changes) == (len(reads), changes)
        assert (os.path.basename(r.first_file), r.first_status, r.first_to_date.day) == reads[0]
        assert (os.path.basename(r.last_file), r.last_status, r.last_to_date.day) == reads[-1]
    assert sum(r.reads for r in got) == 15


def test_tracked_attributes_are_those_of_the_versions(spark, small_dir, tmp_path):
    assert [c for c in plans.employee_history(spark, small_dir, str(tmp_path)).columns if c in TRACKED] == list(TRACKED)
