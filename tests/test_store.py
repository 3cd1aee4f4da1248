"""The versioned store: only committed versions are read, a write never
touches the version being read, plain tables are used until a first version."""

import os

from medreg.sources.store import Store


def test_versions_and_commits(spark, scratch, sf0001):
    store = Store(spark, sf0001, scratch)
    assert store.current_path("specialites") == f"{sf0001}/specialites.parquet"
    base_rows = store.table("specialites").count()
    first = store.write("specialites", store.table("specialites").limit(5))
    assert store.current_path("specialites") == first and store.table("specialites").count() == 5
    # a half-written version (no _SUCCESS marker) is never read
    os.makedirs(f"{scratch}/specialites/v00000009")
    assert store.current_path("specialites") == first
    # the next write goes past every existing folder, committed or not
    second = store.write("specialites", store.table("specialites").limit(2))
    assert second.endswith("v00000010") and store.table("specialites").count() == 2
    assert store.read_path("specialites", first).count() == 5
    assert Store(spark, sf0001, scratch + "-other").table("specialites").count() == base_rows


def test_missing_table_reads_empty_with_schema(spark, scratch):
    store = Store(spark, None, scratch)
    assert not store.exists("alertes")
    empty = store.table("alertes")
    assert empty.count() == 0 and empty.columns == ["id", "cis", "type_info", "lien_html", "updated_at"]
