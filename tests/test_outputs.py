"""Every job keeps its published output columns: names, order and types.
Changing a job's output is a breaking change for the tables built on it."""

import os

import pytest


def test_a_folder_of_part_files_streams_like_one_file(spark, sf001, tmp_path):
    from cafebook.streaming import hourly
    table = spark.read.parquet(f"{sf001}/idea_attempts.parquet")
    table.repartition(3).write.parquet(str(tmp_path / "idea_attempts.parquet"))
    partials = hourly.run_hourly_stream(spark, str(tmp_path), str(tmp_path / "out"), 1)
    counted = hourly.hourly_counts(spark, partials).groupBy().sum("arrivals").first()[0]
    assert counted == table.select("attempt_id").distinct().count()


def test_long_chain_is_one_identity_group(spark):
    from cafebook.operators.identity import identity_groups
    # Made-up people: each row shares its e-mail with the one before or its name and phone with the one after.
    rows = [(i, f"p{(i + 1) // 2}", "n", f"m{i // 2}@example.org", f"{(i + 1) // 2:010d}") for i in range(2000)]
    people = spark.createDataFrame(rows, "id long, prenom string, nom string, email string, telephone string")
    assert {tuple(r) for r in identity_groups(people).select("group_id", "group_size").collect()} == {(0, 2000)}


def test_kelvin_sign_in_an_attribute_name_does_not_stop_the_job(spark):
    from cafebook.operators import markup
    page = spark.createDataFrame([(1, "u", '<a K="x" href="y">t</a>')], "page_id long, url string, html string")
    assert markup.markup_tokens(page).count() == 3
