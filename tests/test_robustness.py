"""Ids that do not depend on partitioning, exact large-basket pairs, atomic
publishing, and resumable incremental and streaming upkeep."""

import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import compare_frames, duckdb_for
from tillroll import schemas
from tillroll.operators.cleaning import prepare_lines
from tillroll.operators.ids import number_rows
from tillroll.functions.time import clock_hour, sale_timestamp
from tillroll.operators import baskets as bk
from tillroll.operators import cleaning, grading
from tillroll.plans import etl_sql, incremental, landing, market_basket
from tillroll.plans.incremental import LineStateStore, incremental_pos_merge
from tillroll.plans.warehouse import PosWarehouse
from tillroll.sources.store import TableStore
from tillroll.streaming import pos_streams


def test_number_rows_matches_global_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"), F.col("id"))
    shuffled = df.repartition(13)
    got = number_rows(shuffled, ["k", "id"], "rid", partitions=7)
    assert got.rows == 5000
    expected = df.select(F.row_number().over(Window.orderBy("k", "id")).alias("rid"), "k", "id")
    assert sorted(got.frame.collect()) == sorted(expected.collect())


def test_pairs_of_a_very_large_basket(spark):
    names = [(1, f"item {i:04d}", 1.0, 1) for i in range(2000)] + [(2, "item 0001", 2.0, 1), (2, "item 0000", 3.0, 1)]
    items = spark.createDataFrame(names, "check_id long, item_name string, revenue double, n_lines long")
    pairs = bk.pair_aggregates(bk.basket_pairs(items))
    assert pairs.count() == 2000 * 1999 // 2
    top = pairs.where("frequency > 1").collect()
    assert [(r["item_a"], r["item_b"], r["frequency"], r["total_revenue"]) for r in top] == [("item 0000", "item 0001", 2, 7.0)]


def _copy_tables(spark, source, target, lines):
    for name in ("export_files", "pos_categories"):
        shutil.copyfile(f"{source}/{name}.parquet", f"{target}/{name}.parquet")
    lines.toPandas().to_parquet(f"{target}/pos_lines.parquet")


def test_kept_state_follows_an_input_replaced_in_place(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    whole = spark.read.parquet(f"{source}/pos_lines.parquet")
    jobs = [pos_streams.stream_clean_lines, pos_streams.stream_site_hourly_revenue, pos_streams.stream_pair_counts, incremental_pos_merge]
    _copy_tables(spark, source, landing_dir, whole.where("src_row % 2 = 0"))
    for job in jobs:
        job(spark, str(landing_dir))
    _copy_tables(spark, source, landing_dir, whole)
    for job in jobs:
        fresh = job(spark, source, store_root=f"{tmp_path}/fresh-{job.__name__}")
        assert sorted(map(str, job(spark, str(landing_dir)).collect())) == sorted(map(str, fresh.collect())), job.__name__


def test_exported_reports_read_back(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.001")
    landing.export_bi_reports(spark, tables, store_root=str(tmp_path))
    paths = TableStore(spark, str(tmp_path)).current()
    for name in ("same_site_pairs", "item_revenue_in_multi"):
        wanted = getattr(market_basket, name)(spark, tables)
        schema = ", ".join(f"`{c}` {t}" for c, t in wanted.dtypes)
        got = spark.read.schema(schema).options(**landing.CSV_OPTIONS, enforceSchema="true", multiLine="true").csv(paths[name])
        assert sorted(map(str, got.collect())) == sorted(map(str, wanted.collect()))


def test_times_end_where_the_text_ends(spark):
    rows = spark.createDataFrame([("2025-03-09", "02:30:15"), ("2025-03-09", "02:30:15\n"), ("2025-03-09", "02:30\n")], "date string, time string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # where this hour was skipped
    try:
        found = rows.select(clock_hour(sale_timestamp(F.col("date"), F.col("time"))).cast("string").alias("hour")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r["hour"] for r in found] == ["2025-03-09 02:00:00", None, None]


def test_prompt_follows_the_keyword_lists():
    text = grading.prompt_for("Iced Tea", "Drinks", None)
    assert "Iced Tea" in text and all(word in text for word in grading.A_WORDS + grading.E_WORDS)


def test_store_ignores_unfinished_publish(spark, scratch):
    root = os.path.join(scratch, "store-test")
    store = TableStore(spark, root)
    store.publish({"a": spark.range(3), "b": spark.range(5)})
    # A version folder written without a commit record stays invisible.
    spark.range(100).write.parquet(os.path.join(root, "versions", "99999999999999999999-dead", "a"))
    assert store.read("a").count() == 3
    store.publish({"a": spark.range(4)})
    assert store.read("a").count() == 4 and store.read("b").count() == 5


def _clean_sql_over(tables_dir, where=""):
    con = duckdb_for(tables_dir)
    if where:
        con.execute(f"CREATE OR REPLACE VIEW pos_lines AS SELECT * FROM read_parquet("
                    f"'{tables_dir}/pos_lines.parquet') WHERE {where}")
    return con.sql(etl_sql.CLEAN_POS_LINES_SQL).df()


def test_incremental_merge_resumes_and_ignores_reapplied_files(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    root = os.path.join(scratch, "incremental-test")
    files = spark.read.parquet(f"{tables}/export_files.parquet").orderBy("exported_at", "file_id").collect()
    state = LineStateStore(spark, root)
    first = files[0]
    lines = spark.read.schema(schemas.POS_LINES).parquet(f"{tables}/pos_lines.parquet")
    assert state.apply(f"file:{first.file_id}", prepare_lines(lines.where(F.col("src_file") == first.src_file)))
    compare_frames(state.cleaned(), _clean_sql_over(tables, f"src_file = '{first.src_file}'"))
    # Stopped after one file: the job resumes with the rest, and a second run changes nothing.
    out = incremental.incremental_pos_merge(spark, tables, store_root=root)
    in_manifest = "src_file IN (SELECT src_file FROM read_parquet('{}/export_files.parquet'))".format(tables)
    expected = _clean_sql_over(tables, in_manifest)
    compare_frames(out, expected)
    assert not state.apply(f"file:{first.file_id}", prepare_lines(lines))
    compare_frames(incremental.incremental_pos_merge(spark, tables, store_root=root), expected)


def test_added_files_are_read_merged_and_rewrite_the_parts_once(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.001")
    files = spark.read.parquet(f"{tables}/export_files.parquet").orderBy("exported_at", "file_id").collect()
    lines = spark.read.schema(schemas.POS_LINES).parquet(f"{tables}/pos_lines.parquet")
    state = LineStateStore(spark, str(tmp_path / "two"))
    place = F.when(F.col("src_file") == files[0].src_file, 1).when(F.col("src_file") == files[1].src_file, 2)
    state.add({1: "first", 2: "second", 3: "without lines"}, lines.withColumn("file_place", place).where("file_place > 0"))
    expected = _clean_sql_over(tables, f"src_file IN ('{files[0].src_file}', '{files[1].src_file}')")
    compare_frames(state.cleaned(), expected)
    state.merge_added()
    compare_frames(LineStateStore(spark, str(tmp_path / "two")).cleaned(), expected)
    assert state.applied() == {"first", "second", "without lines"}
    incremental.incremental_pos_merge(spark, tables, store_root=str(tmp_path / "all"))
    paths = LineStateStore(spark, str(tmp_path / "all/g0")).store.current()
    assert len({os.path.dirname(p) for n, p in paths.items() if n.startswith("lines_")}) == 1 < len(files)


def test_stream_restart_counts_each_line_once(spark, data_root, scratch):
    source = os.path.join(data_root, "sf0.001")
    landing = os.path.join(scratch, "stream-landing")
    lines = spark.read.schema(schemas.POS_LINES).parquet(f"{source}/pos_lines.parquet")
    bounds = lines.agg(F.max("src_row")).first()[0]
    cut = bounds // 2
    lines.where(F.col("src_row") <= cut).coalesce(1).write.parquet(f"{landing}/pos_lines.parquet/part=1")
    root = os.path.join(scratch, "stream-store")
    first = pos_streams.stream_clean_lines(spark, landing, store_root=root)
    compare_frames(first, _clean_sql_over(source, f"src_row <= {cut}"))
    # More lines land (repeats and late lines included); the restarted stream adds only those.
    lines.where(F.col("src_row") > cut).coalesce(1).write.parquet(f"{landing}/pos_lines.parquet/part=2")
    second = pos_streams.stream_clean_lines(spark, landing, store_root=root)
    compare_frames(second, _clean_sql_over(source))


def test_independent_builds_give_identical_ids(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    first = PosWarehouse(spark, tables)
    second = PosWarehouse(spark, tables)
    second.fact_partitions = 3  # another range split of the same rows
    for stage in ("dim_items", "fact_transactions", "fact_line_items"):
        a, b = getattr(first, stage), getattr(second, stage)
        assert sorted(getattr(a, "frame", a).collect()) == sorted(getattr(b, "frame", b).collect()), stage


def test_another_session_starts_from_the_published_stages(spark, data_root, tmp_path, monkeypatch):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    source = os.path.join(data_root, "sf0.001")
    whole = spark.read.parquet(f"{source}/pos_lines.parquet")
    _copy_tables(spark, source, landing_dir, whole.where("src_row % 2 = 0"))
    half = market_basket.top_pairs(spark, str(landing_dir)).collect()
    built = []
    clean = cleaning.clean_pos_lines
    monkeypatch.setattr(cleaning, "clean_pos_lines", lambda raw: built.append(1) or clean(raw))
    monkeypatch.setattr(PosWarehouse, "_shared", {})  # as in a new process
    again = market_basket.top_pairs(spark, str(landing_dir))
    assert again.collect() == half and not built
    assert not any("pos_lines" in f for f in again.inputFiles())
    _copy_tables(spark, source, landing_dir, whole)
    assert market_basket.top_pairs(spark, str(landing_dir)).collect() == market_basket.top_pairs(spark, source).collect() != half
    assert built


def test_publishers_keep_each_others_tables(spark, tmp_path):
    one, other = TableStore(spark, str(tmp_path)), TableStore(spark, str(tmp_path))
    one.publish({"a": spark.range(1)})
    # The second publisher starts before the first has committed, and commits after it.
    version = other.new_folder("b")
    spark.range(2).write.parquet(version)
    one.publish({"a": spark.range(3)})
    other.publish({}, written={"b": version})
    assert one.read("a").count() == 3 and one.read("b").count() == 2


def test_stream_pair_counts_follow_each_arrival(spark, data_root, scratch):
    from tillroll.plans.market_basket_sql import PAIR_COUNTS_SQL
    source = os.path.join(data_root, "odd")
    landing = os.path.join(scratch, "pairs-landing")
    root = os.path.join(scratch, "pairs-store")
    lines = spark.read.schema(schemas.POS_LINES).parquet(f"{source}/pos_lines.parquet")
    top = lines.agg(F.max("src_row")).first()[0]
    cuts = [top // 3, 2 * top // 3, top]
    low = -1
    for i, cut in enumerate(cuts):
        # Each arrival holds later lines, repeats and late lines of earlier checks included.
        (lines.where((F.col("src_row") > low) & (F.col("src_row") <= cut)).coalesce(1)
         .write.parquet(f"{landing}/pos_lines.parquet/part={i}"))
        got = pos_streams.stream_pair_counts(spark, landing, store_root=root)
        con = duckdb_for(source)
        con.execute(f"CREATE OR REPLACE VIEW pos_lines AS SELECT * FROM read_parquet("
                    f"'{source}/pos_lines.parquet') WHERE src_row <= {cut}")
        compare_frames(got, con.sql(PAIR_COUNTS_SQL).df())
        low = cut
