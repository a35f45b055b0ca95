"""The command-line runner lists the jobs, runs one into a new folder, and
refuses to write into a folder that already exists."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from cafebook.__main__ import jobs, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == sorted(jobs()) and "admit_submissions" in listed


def test_runs_a_job_and_keeps_existing_output(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="cafebook-runner-test-"), "idea_count")
    assert main(["idea_count", sf001, out]) == 0
    rows = pq.read_table(out).to_pylist()
    assert len(rows) == 1 and rows[0]["label"].endswith("idées")
    with pytest.raises(Exception):
        main(["idea_count", sf001, out])
    assert pq.read_table(out).to_pylist() == rows
