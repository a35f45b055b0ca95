"""Lasting tables: runs add up, overlapping and repeated runs add nothing twice,
and a run that fails leaves nothing. The sign-ups and ideas are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cafebook.plans.upkeep import add_ideas, add_members, idea_tables, member_tables, take_over
from cafebook.sources.storage import new_run_dir
from cafebook.sources.tables import schema_of

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def idea(i, hours, client=1, website=None, pseudo="Léa"):
    at = T0 + dt.timedelta(hours=hours)
    return (i, client, at, at, pseudo, " Un jardin ", "lea@example.org", website, True)


def attempts(spark, rows):
    return spark.createDataFrame(rows, schema_of("idea_attempts"))


def statuses(tables):
    return {r["attempt_id"]: (r["status"], r["run"]) for r in tables.read("decisions").collect()}


def test_quota_goes_on_from_run_to_run(spark):
    tables = idea_tables(spark, new_run_dir(spark, "ideas"))
    first = attempts(spark, [idea(i, i) for i in range(3)] + [idea(20, 40), idea(21, 41), idea(22, 1, website="x")])
    assert add_ideas(tables, first) == 0
    # Two acceptances lie after the new attempts and count all the same: until 24 hours
    # after the first one there is no room, then there is room for one at a time.
    assert add_ideas(tables, first.unionByName(attempts(spark, [idea(10, 23), idea(11, 24), idea(12, 24.5), idea(13, 25)]))) == 1
    before = tables.read("ideas").count()
    assert add_ideas(tables, first) == 2
    assert tables.read("ideas").count() == before
    assert statuses(tables) == {0: ("accepted", 0), 1: ("accepted", 0), 2: ("accepted", 0), 20: ("accepted", 0),
                                21: ("accepted", 0), 22: ("spam", 0), 10: ("limited", 1), 11: ("accepted", 1),
                                12: ("limited", 1), 13: ("accepted", 1)}


def test_a_failed_run_leaves_nothing(spark):
    tables = idea_tables(spark, new_run_dir(spark, "ideas"))
    take_over(tables, "ideas", spark.createDataFrame(
        [(5, "A", "B", None, None, None)], schema_of("ideas")))
    run = tables.start()
    run.write("ideas", tables.read("ideas"))  # written, but never finished
    broken = attempts(spark, [idea(1, 1)]).withColumn("pseudo", F.raise_error(F.lit("stop")).cast("string"))
    with pytest.raises(Exception, match="stop"):
        add_ideas(tables, broken)
    assert [(r["source"], r["id"], r["run"]) for r in tables.read("ideas").collect()] == [("stored", 5, 0)]
    add_ideas(tables, attempts(spark, [idea(1, 1)]))
    assert sorted((r["source"], r["id"], r["idee"], r["run"]) for r in tables.read("ideas").collect()) == [
        ("form", 1, "Un jardin", 1), ("stored", 5, "B", 0)]


def test_members_refusals_and_mails_once(spark):
    def signup(i, email="a@example.org", website=None):
        return (i, T0 + dt.timedelta(hours=i), "Léa", "Roy", email, None, "", "1980", website, True)

    tables = member_tables(spark, new_run_dir(spark, "members"))
    rows = spark.createDataFrame([signup(1), signup(2, "bad"), signup(3, website="trap"), signup(4)], schema_of("membership_attempts"))
    for part in (rows.where("attempt_id < 3"), rows, rows):
        add_members(tables, part)
    assert sorted((r["id"], r["run"]) for r in tables.read("members").collect()) == [(1, 0), (4, 1)]
    assert [(r["attempt_id"], r["errors"], r["run"]) for r in tables.read("refused").collect()] == [(2, ["email"], 0)]
    assert sorted((r["attempt_id"], r["to_name"]) for r in tables.read("mails").collect()) == [(1, "Léa Roy"), (4, "Léa Roy")]
