import os

from shelfwise.sources.schemas import STORES
from shelfwise.sources.tables import (
    metrics_table,
    read_csv,
    read_parquet,
    read_raw,
    register_views,
    write_csv,
    write_parquet,
)


def test_csv_null_token_booleans_and_carriage_returns(spark, tmp_path):
    path = tmp_path / "stores.csv"
    # Made-up rows, one CSV line per store, lines ended by bare carriage returns.
    path.write_bytes(b"store,store_type,store_size,open\r1,A,151315,TRUE\r2,NA,,FALSE\r")
    typed = read_csv(spark, str(path),
                     "store bigint, store_type string, store_size int, open boolean")
    assert [tuple(r) for r in typed.orderBy("store").collect()] == [
        (1, "A", 151315, True), (2, None, None, False)]
    inferred = read_csv(spark, str(path))
    assert dict(inferred.dtypes)["open"] == "boolean"


def test_csv_and_parquet_round_trips(spark, sf001, tmp_path):
    stores = read_raw(spark, sf001).stores
    write_csv(stores, str(tmp_path / "csv"))
    back = read_csv(spark, str(tmp_path / "csv"), STORES)
    assert sorted(back.collect(), key=str) == sorted(stores.collect(), key=str)
    write_csv(stores, str(tmp_path / "one"), single_file=True)
    assert len([f for f in os.listdir(tmp_path / "one") if f.endswith(".csv")]) == 1
    write_parquet(stores, str(tmp_path / "pq"))
    write_parquet(stores, str(tmp_path / "pq"))
    again = read_parquet(spark, str(tmp_path / "pq"), STORES)
    assert sorted(again.collect(), key=str) == sorted(stores.collect(), key=str)


def test_views_and_metric_tables(spark, sf001):
    raw = read_raw(spark, sf001)
    register_views(stores=raw.stores, dept_sales=raw.dept_sales)
    n = spark.sql("SELECT COUNT(*) FROM dept_sales d JOIN stores s USING (store)").first()[0]
    assert n == raw.dept_sales.join(raw.stores, "store").count()
    m = metrics_table(spark, [("no_cache", 1.5), ("with_cache", 0.5)], "label string, seconds double")
    assert m.count() == 2
