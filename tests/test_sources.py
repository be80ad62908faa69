from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import day, collect_rows, table
from tillwise import Catalog
from tillwise.operators.quality import profile_columns
from tillwise.session import run_concurrently
from tillwise.sources import schemas, single_shop, storage

# Synthetic strings that cover CSV parsing edge cases.
TRICKY_TEXTS = [
    *["a,b", '"', 'say "hi"', "back\\", '\\"', "#1", "NULL"],
    *[" edge ", "x\ny", "x\r\ny", "x\r", "Đẹp 😀", "é" * 20_000],
]
GEOGRAPHY_CSV = "zip,city,region_name\n1,Alder,North\n1,Alder,North\n2,,South\n"


def data_file(table_dir: Path) -> Path:
    return next(table_dir.glob("part-*.parquet"))


# Deliberate corruptions of a staged table, used to simulate an interrupted load.
CORRUPTIONS = {
    "cut short": lambda table_dir: data_file(table_dir).write_bytes(
        data_file(table_dir).read_bytes()[:100]
    ),
    "emptied": lambda table_dir: data_file(table_dir).write_bytes(b""),
    "second file broken": lambda table_dir: (
        table_dir / "part-99999.parquet"
    ).write_bytes(b"PAR1 and no more"),
    "lost": lambda table_dir: data_file(table_dir).unlink(),
    "write interrupted": lambda table_dir: (table_dir / "_temporary").mkdir(),
    "rows doubled": lambda table_dir: (table_dir / "part-99999.parquet").write_bytes(
        data_file(table_dir).read_bytes()
    ),
}


def test_column_profiles_count_code_points_and_cover_empty_tables(spark):
    areas = table(
        spark,
        schemas.GEOGRAPHY,
        "zip city",
        [(1, "Đà😀"), (1, "Đà😀"), (2, ""), (3, None)],
    )
    profile = profile_columns(
        {
            "areas": areas.select("zip", "city"),
            "none": areas.select("zip", "city").limit(0),
        }
    )
    assert collect_rows(profile, *profile.columns) == [
        ("areas", "city", "string", 4, 1, 2, 6),
        ("areas", "zip", "bigint", 4, 0, 3, None),
        ("none", "city", "string", 0, 0, 0, 0),
        ("none", "zip", "bigint", 0, 0, 0, None),
    ]


# Synthetic single-shop export containing one order.
EXPORT = {
    "sales": "Date,Revenue,COGS\n2020-01-01,100.5,80",
    "orders": "order_id,order_date,customer_id,zip,order_status,payment_method,device_type,order_source\n"
    "1,2020-01-01,5,9,placed,card,desk,mail",
    "payments": "order_id,payment_method,payment_value,installments\n1,card,100.5,3\n1,card,100.5,3",
    "order_items": "order_id,product_id,quantity,unit_price,discount_amount,promo_id,promo_id_2\n1,7,2,50.25,0,,",
    "customers": "customer_id,zip,signup_date,gender,age_group,acquisition_channel\n5,9,2019-01-01,,,",
    "products": "product_id,product_name,category,segment,size,color,price,cogs\n"
    "7,Tee,Basics,Day,M,red,50.25,39.123456",
    "geography": "zip,region\n9,East",
    "promotions": ",".join(schemas.TABLES[schemas.PROMOTIONS].columns),
    "shipments": "order_id,ship_date,delivery_date\n1,2020-01-02,",
    "returns": ",".join(schemas.TABLES[schemas.RETURNS].columns),
    "reviews": "order_id,product_id,customer_id,review_date,rating\n1,7,5,2020-01-09,4",
    "inventory": "snapshot_date,product_id,category,year,month,stock_on_hand,units_sold,stockout_days,stockout_flag,"
    "overstock_flag,fill_rate,sell_through_rate\n2020-01-31,7,Basics,2020,1,3,2,0,0,0,1.0,0.4",
    "web_traffic": "date,sessions,unique_visitors,page_views,bounce_rate,avg_session_duration_sec,traffic_source\n"
    "2020-01-01,10,8,30,0.4,61.5,mail",
}


def test_imports_single_shop_export_into_catalog(spark, tmp_path):
    for name, text in EXPORT.items():
        (tmp_path / f"{name}.csv").write_text(text + "\n")
    catalog = Catalog(spark, str(tmp_path / "staged"))
    assert {
        staged.table_name
        for staged in single_shop.import_export(str(tmp_path), catalog)
    } == set(schemas.TABLES)
    assert collect_rows(catalog.ledger, *catalog.ledger.columns) == [
        (1, day("2020-01-01"), 100.5, 80)
    ]
    assert collect_rows(
        catalog.raw(schemas.ORDERS), "payment_value", "installments"
    ) == [(100.5, 3)]
    assert collect_rows(catalog.products, "product_name", "size_label") == [
        ("Tee", "M")
    ]
    assert collect_rows(catalog.stored(schemas.CUSTOMERS), "zip") == [("9",)]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    root = storage.get_checkpoint_root(spark).removeprefix("file:")
    assert all(
        root in file
        for file in storage.materialize(spark.range(3), "numbers").inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert storage.get_checkpoint_root(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_local_session_without_checkpoint_dir_falls_back_to_warehouse():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "file:/data/warehouse"}
    )
    assert storage.get_checkpoint_root(session) == "file:/data/warehouse/scratch"


def test_scratch_scope_removes_only_folders_created_in_scope(spark):
    outside = storage.create_scratch_folder(spark, "outside")
    with storage.scratch_scope(spark):
        inside = list(
            run_concurrently(
                spark, lambda label: storage.create_scratch_folder(spark, label), "ab"
            ).values()
        )
        assert all(storage.exists(spark, folder) for folder in inside)
    assert [storage.exists(spark, folder) for folder in (outside, *inside)] == [
        True,
        False,
        False,
    ]
