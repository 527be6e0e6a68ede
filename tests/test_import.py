"""Test importing feature views from Parquet files written by external tools."""

from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cutline.cli import main
from cutline.plans.registration import import_view
from cutline.sources.schemas import SchemaError
from cutline.store.definitions import PRODUCT_CATALOG
from cutline.store.feature_store import FeatureStore
from tests.builders import at, frame
from tests.compare import collect_sorted_tuples

# Falls in the daylight saving time gap of the session time zone.
DST_GAP_TIME = at("2023-03-12 02:30:00.000001")
DST_GAP_MICROS = 1_678_588_200_000_001


def write_external_parquet(path, codes, timestamps, **overrides):
    columns = {
        "stock_code": pa.array(codes, pa.string()),
        "event_timestamp": timestamps,
        "list_price": [1.5] * len(codes),
        "units_in_stock": range(len(codes)),
    }
    path.parent.mkdir(exist_ok=True)
    output_columns = {
        name: values
        for name, values in (columns | overrides).items()
        if values is not None
    }
    pq.write_table(
        pa.table(output_columns),
        path,
        use_deprecated_int96_timestamps="int96" in path.name,
    )
    return str(path)


def test_imports_and_retrieves_mixed_timestamp_precisions_and_time_zones(
    spark, tmp_path
):
    source_dir = tmp_path / "an export"
    store_dir = f"{tmp_path}/store"
    nanos = pa.array([DST_GAP_MICROS * 1000 + 999, -1, None, 0], pa.timestamp("ns"))
    write_external_parquet(source_dir / "nanos.parquet", ["a", "b", "c", None], nanos)
    write_external_parquet(
        source_dir / "zoned.parquet",
        ["d"],
        pa.array([DST_GAP_MICROS], pa.timestamp("us", "Asia/Tokyo")),
    )
    write_external_parquet(
        source_dir / "both.parquet",
        ["e"],
        pa.array([DST_GAP_MICROS * 1000], pa.timestamp("ns", "UTC")),
    )
    write_external_parquet(
        source_dir / "int96.parquet",
        ["f"],
        pa.array([DST_GAP_MICROS], pa.timestamp("us")),
    )
    write_external_parquet(
        source_dir / "plain.parquet",
        ["g"],
        pa.array([DST_GAP_MICROS], pa.timestamp("us")),
    )
    for _ in range(2):
        main(
            [
                "import",
                PRODUCT_CATALOG.name,
                "--files",
                str(source_dir),
                "--store",
                store_dir,
            ]
        )

    store = FeatureStore.load(spark, store_dir)
    timestamps = dict(
        collect_sorted_tuples(
            store.views[0].read(spark), "stock_code", "event_timestamp"
        )
    )
    assert timestamps == dict.fromkeys("adefg", DST_GAP_TIME) | {
        "b": at("1969-12-31 23:59:59.999999")
    }
    assert (
        spark.read.parquet(f"{store_dir}/unkeyed_rows/{PRODUCT_CATALOG.name}").count()
        == 2
    )
    request_rows = [("a", DST_GAP_TIME.replace(microsecond=0)), ("a", DST_GAP_TIME)]
    requests = frame(
        spark, "stock_code string, event_timestamp timestamp_ntz", request_rows
    )
    assert collect_sorted_tuples(
        store.retrieve(requests, store.feature_refs), "list_price"
    ) == [(None,), (1.5,)]


@pytest.mark.parametrize(
    ("changes", "problem"),
    [
        ({"event_timestamp": [DST_GAP_MICROS]}, "event_timestamp is bigint"),
        (
            {"units_in_stock": pa.array([1], pa.timestamp("ns"))},
            "units_in_stock is timestamp",
        ),
        ({"list_price": None}, "list_price is missing"),
    ],
)
def test_import_rejects_other_schema_mismatches(spark, tmp_path, changes, problem):
    path = write_external_parquet(
        tmp_path / "view.parquet", ["a"], pa.array([1], pa.timestamp("ns")), **changes
    )
    with pytest.raises(SchemaError, match=problem):
        import_view(spark, PRODUCT_CATALOG, path, f"{tmp_path}/store")


def test_regular_read_rejects_timezone_aware_timestamps(spark, tmp_path):
    path = write_external_parquet(
        tmp_path / "view.parquet", ["a"], pa.array([1], pa.timestamp("us", "UTC"))
    )
    with pytest.raises(SchemaError, match="is timestamp, not timestamp_ntz"):
        replace(PRODUCT_CATALOG, path=path).read(spark)
