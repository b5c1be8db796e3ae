"""The nightly warehouse load writes every table once and reruns idempotently."""

from pyspark.sql import functions as F

from retail_metrics.plans import customers, quality, warehouse


def test_build_counts_match_each_table(spark, small_root, scratch_dir):
    out = f"{scratch_dir}/warehouse"
    first = {r.table_name: r.row_count for r in warehouse.warehouse_build(spark, small_root, out=out).collect()}
    jobs = {name: getattr(warehouse, name, None) or getattr(customers, name) for name in first}
    for name, job in jobs.items():
        written = spark.read.parquet(f"{out}/{name}").count()
        assert first[name] == written == job(spark, small_root).count(), name
    again = {r.table_name: r.row_count for r in warehouse.warehouse_build(spark, small_root, out=out).collect()}
    assert again == first


def test_build_over_odd_feeds(spark, odd_root, scratch_dir):
    out = f"{scratch_dir}/warehouse"
    counts = {r.table_name: r.row_count for r in warehouse.warehouse_build(spark, odd_root, out=out).collect()}
    assert counts["fct_orders"] == warehouse.fct_orders(spark, odd_root).count()
    assert counts["customer_quarantine"] == warehouse.customer_quarantine(spark, odd_root).count()


def test_dated_facts_are_read_by_month(spark, small_root, scratch_dir):
    out = f"{scratch_dir}/warehouse"
    warehouse.warehouse_build(spark, small_root, out=out)
    written = spark.read.parquet(f"{out}/fct_orders")
    expected = warehouse.fct_orders(spark, small_root)
    assert written.drop("month").exceptAll(expected).count() == 0
    month = written.agg(F.min("month")).first()[0]
    found = written.where(F.col("month") == month)
    assert found.count() == expected.where(F.trunc("order_date", "month") == month).count() > 0
    assert 0 < len(found.select("_metadata.file_path").distinct().collect()) < len(written.inputFiles())


def test_rule_check_sees_damage_in_written_tables(spark, small_root, scratch_dir):
    out = f"{scratch_dir}/warehouse"
    warehouse.warehouse_build(spark, small_root, out=out)
    sound = {(r.table_name, r.rule): r for r in quality.table_rule_check(spark, small_root, out).collect()}
    assert all(r.schema_ok for r in sound.values())
    # Damage made for this test: text amounts and one more bad quantity per line.
    items = spark.read.parquet(f"{out}/fct_order_items")
    items = items.withColumn("net_amount", F.col("net_amount").cast("string")).withColumn("quantity", F.lit(-1))
    damaged = f"{scratch_dir}/damaged"
    for name in ("fct_orders", "fct_returns", "fct_inventory_daily"):
        spark.read.parquet(f"{out}/{name}").write.parquet(f"{damaged}/{name}")
    items.write.parquet(f"{damaged}/fct_order_items")
    found = {(r.table_name, r.rule): r for r in quality.table_rule_check(spark, small_root, damaged).collect()}
    assert {t for (t, _), r in found.items() if not r.schema_ok} == {"fct_order_items"}
    broken = found["fct_order_items", "quantity_positive"]
    assert broken.violations == broken.rows > 0
    assert found["fct_orders", "status_known"] == sound["fct_orders", "status_known"]
