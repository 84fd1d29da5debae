"""Tests for landing source tables from the database or from an export."""

import pytest
from fibershift.sources.inventory import InputValidationError, Inventory
from fibershift.sources.landing import land_plan_mapping, land_source_tables
from fibershift.sources.schemas import SOURCE_TABLES
from tests.support import rows


def test_landing_preserves_values_and_restart_rewrites_only_incomplete_tables(
    spark, awkward_dir, out
):
    manifest = rows(land_source_tables(spark, awkward_dir, str(out)))
    complete_files, incomplete_files = (
        set((out / f"{name}.parquet").glob("part-*")) for name in ("usuarios", "nap")
    )
    (out / "nap.parquet" / "_SUCCESS").unlink()
    assert rows(land_source_tables(spark, awkward_dir, str(out))) == manifest
    assert set((out / "usuarios.parquet").glob("part-*")) == complete_files
    assert incomplete_files.isdisjoint((out / "nap.parquet").glob("part-*"))
    for name in SOURCE_TABLES:
        assert rows(spark.read.parquet(str(out / f"{name}.parquet"))) == rows(
            Inventory(spark, awkward_dir)[name]
        )


@pytest.mark.parametrize(
    ("ids", "complaint"), [([1, 1], "nap has 2 row"), ([None], "with id None")]
)
def test_landing_rejects_null_and_duplicate_ids(spark, data, out, ids, complaint):
    with pytest.raises(InputValidationError, match=complaint):
        land_source_tables(
            spark, data(nap=[{"id_nap": nap_id} for nap_id in ids]), str(out)
        )
    assert not out.exists()


def test_landing_rejects_missing_and_mistyped_columns(spark, data):
    data_dir = data()
    spark.sql("SELECT 1 AS id").write.parquet(f"{data_dir}/ciudades.parquet")
    with pytest.raises(
        InputValidationError,
        match="ciudades.id should be bigint but is int; ciudades.nombre .* missing",
    ):
        land_source_tables(spark, data_dir)


def test_plan_mapping_supplied_later_is_landed_in_line_order(spark, tmp_path, out):
    (tmp_path / "mapping.csv").write_text(
        "plan,olt_ip,package_n,package_tel\nZ,192.0.2.1,N,\nA,192.0.2.2,,T\n"
    )
    for csv_path in (None, str(tmp_path / "mapping.csv"), None):
        land_plan_mapping(spark, csv_path, str(out))
    assert rows(Inventory(spark, str(out))["plan_mapping"]) == [
        (0, "Z", "192.0.2.1", "N", None),
        (1, "A", "192.0.2.2", None, "T"),
    ]


def test_landing_rejects_same_source_and_destination(spark, empty_dir):
    with pytest.raises(ValueError, match="from which they are read"):
        land_source_tables(spark, empty_dir, f"file:{empty_dir}/")
