"""Published race documents against the reference SQL, and their replacement."""

import os

import compare
import pytest

from paddock.plans.race_archive import publish_documents, race_archive_documents_job
from paddock.plans.reference_sql import reference_sql


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_documents_equal_the_reference(spark, tables):
    folder = compare.data_dir(tables)
    documents = race_archive_documents_job(spark, folder)
    assert compare.diff(documents, compare.duck(folder), reference_sql("race_archive_documents"), limit=1) is None


def test_publishing_replaces_earlier_seasons(spark, scratch):
    documents = spark.createDataFrame([(1, 2001, None), (2, 2002, "a\n\\N")], "race_id long, race_year int, race_name string")
    publish_documents(documents, f"{scratch}/documents")
    kept = publish_documents(documents.where("race_year = 2002"), f"{scratch}/documents")
    assert [tuple(r) for r in kept.collect()] == [(2, 2002, "a\n\\N")]
    assert [f for f in os.listdir(f"{scratch}/documents") if f.startswith("season")] == ["season=2002"]


def test_published_documents_are_compressed(spark, scratch):
    documents = spark.createDataFrame([(1, 2001, "x" * 10_000)], "race_id long, race_year int, race_name string")
    assert publish_documents(documents, f"{scratch}/documents").first() == documents.first()
    (file,) = (f for f in os.listdir(f"{scratch}/documents/season=2001") if f.startswith("part"))
    assert file.endswith(".json.gz") and os.path.getsize(f"{scratch}/documents/season=2001/{file}") < 1000
