"""Named queries over a folder of Parquet tables.

Each function takes a session and the folder holding the tables (staging
``mock_data``, landed files ``mock_files`` and the stored star ``wh_*``) and
returns a DataFrame.  Queries that write (jobs, merges, streams) write under
a fresh folder inside the session's shared checkpoint folder and return what
they wrote, read back.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.plans import analytics as A
from martwright.plans import buyer_sketches as B
from martwright.plans import customer_history as H
from martwright.plans import customer_merge as CM
from martwright.plans import daily_update as D
from martwright.plans import incremental as I
from martwright.plans import marts as M
from martwright.plans import mart_documents as MD
from martwright.plans import pipeline as P
from martwright.plans import purchasing as PU
from martwright.plans import quality as Q
from martwright.plans import reports as R
from martwright.plans import star as S
from martwright.plans import store_report as SR
from martwright.plans.affinity import product_affinity as frequent_pairs
from martwright.plans.misspelt_names import misspelt_names as similar_names
from martwright.runtime import work_path
from martwright.schemas import STAGING_NAMES
from martwright.sources import recovery
from martwright.sources.landed_csv import load_history
from martwright.sources.tables import TableStore, read_table
from martwright.streaming import fact_load, file_ingest, lapses, totals
from martwright.streaming.sources import read_stream

# Packages whose folders hold ``<query>.sql`` beside the code of each query.
SQL_PACKAGES = ("martwright.plans", "martwright.streaming")


def expected_result_sql() -> dict[str, str]:
    """DuckDB SQL stating what a query returns, by query name.

    Each statement is a ``<query>.sql`` file kept beside the module that
    builds the query, and runs over views named like the input tables
    (``mock_data``, ``wh_fact_sales`` ...).  Only queries whose result plain
    SQL can state have one; the tests compare each such query with it.
    """
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for package in SQL_PACKAGES
        for entry in resources.files(package).iterdir()
        if entry.name.endswith(".sql")
    }


STORED_STAR = {
    "fact_sales": "wh_fact_sales",
    "dim_customer": "wh_dim_customer",
    "dim_seller": "wh_dim_seller",
    "dim_product": "wh_dim_product",
    "dim_store": "wh_dim_store",
    "dim_supplier": "wh_dim_supplier",
    "dim_date": "wh_dim_date",
}


def staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mock_data")


def stored_star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, table) for name, table in STORED_STAR.items()}


def _store(spark: SparkSession, purpose: str) -> TableStore:
    return TableStore(spark, work_path(spark, purpose))


# ------------------------------------------------------------------ star
def dim_customer(spark, data_dir):
    return S.dim_customer(staging(spark, data_dir))


def dim_seller(spark, data_dir):
    return S.dim_seller(staging(spark, data_dir))


def dim_product(spark, data_dir):
    return S.dim_product(staging(spark, data_dir))


def dim_store(spark, data_dir):
    return S.dim_store(staging(spark, data_dir))


def dim_supplier(spark, data_dir):
    return S.dim_supplier(staging(spark, data_dir))


def dim_date(spark, data_dir):
    return S.dim_date(staging(spark, data_dir))


def fact_sales(spark, data_dir):
    st = staging(spark, data_dir)
    return S.fact_sales(st, S.dim_store(st), S.dim_supplier(st), S.dim_date(st))


def build_star(spark, data_dir):
    return P.star_job(spark, staging(spark, data_dir), _store(spark, "star"))


def dim_customer_history(spark, data_dir):
    return H.customer_history_job(staging(spark, data_dir), _store(spark, "customer-history"))


# ----------------------------------------------------------------- marts
def _fact(spark, data_dir):
    return read_table(spark, data_dir, "wh_fact_sales")


def _dim(spark, data_dir, name):
    return read_table(spark, data_dir, f"wh_dim_{name}")


def dm_product_sales(spark, data_dir):
    mart = M.dm_product_sales(_fact(spark, data_dir), _dim(spark, data_dir, "product"))
    return P.write_mart(_store(spark, "marts"), "dm_product_sales", mart)


def dm_customer_sales(spark, data_dir):
    mart = M.dm_customer_sales(_fact(spark, data_dir), _dim(spark, data_dir, "customer"))
    return P.write_mart(_store(spark, "marts"), "dm_customer_sales", mart)


def dm_time_sales(spark, data_dir):
    mart = M.dm_time_sales(_fact(spark, data_dir), _dim(spark, data_dir, "date"))
    return P.write_mart(_store(spark, "marts"), "dm_time_sales", mart)


def dm_store_sales(spark, data_dir):
    mart = M.dm_store_sales(_fact(spark, data_dir), _dim(spark, data_dir, "store"))
    return P.write_mart(_store(spark, "marts"), "dm_store_sales", mart)


def dm_supplier_sales(spark, data_dir):
    mart = M.dm_supplier_sales(
        _fact(spark, data_dir), _dim(spark, data_dir, "supplier"), _dim(spark, data_dir, "product")
    )
    return P.write_mart(_store(spark, "marts"), "dm_supplier_sales", mart)


def dm_product_quality(spark, data_dir):
    mart = M.dm_product_quality(_fact(spark, data_dir), _dim(spark, data_dir, "product"))
    return P.write_mart(_store(spark, "marts"), "dm_product_quality", mart)


def dm_seller_sales(spark, data_dir):
    return M.dm_seller_sales(_fact(spark, data_dir), _dim(spark, data_dir, "seller"))


def build_marts(spark, data_dir):
    return P.marts_job(spark, stored_star(spark, data_dir), _store(spark, "marts"))


def refresh_warehouse(spark, data_dir, stage: str = "all"):
    return P.refresh_warehouse(
        spark, staging(spark, data_dir), _store(spark, "star"), _store(spark, "marts"), stage
    )


def load_and_refresh(spark, data_dir):
    return P.load_and_refresh(
        spark,
        read_table(spark, data_dir, "mock_files"),
        _store(spark, "staging"),
        _store(spark, "star"),
        _store(spark, "marts"),
    )


def export_mart_documents(spark, data_dir):
    marts = _store(spark, "marts")
    P.marts_job(spark, stored_star(spark, data_dir), marts)
    return MD.export_mart_documents(marts, _store(spark, "mart-documents"))


def list_mart_tables(spark, data_dir):
    """Build the marts into a reporting store, then list the tables it holds."""
    store = _store(spark, "marts")
    P.marts_job(spark, stored_star(spark, data_dir), store)
    rows = []
    for name in store.tables():
        df = store.read(name)
        rows.append((name, len(df.columns), df.count()))
    return spark.createDataFrame(rows, "table_name string, column_count int, row_count bigint")


# --------------------------------------------------------------- reports
def _product_base(spark, data_dir):
    return M.product_sales_base(_fact(spark, data_dir), _dim(spark, data_dir, "product"))


def _customer_base(spark, data_dir):
    return M.customer_sales_base(_fact(spark, data_dir), _dim(spark, data_dir, "customer"))


def _time_base(spark, data_dir):
    return M.time_sales_base(_fact(spark, data_dir), _dim(spark, data_dir, "date"))


def _store_base(spark, data_dir):
    return M.store_sales_base(_fact(spark, data_dir), _dim(spark, data_dir, "store"))


def _supplier_base(spark, data_dir):
    return M.supplier_sales_base(
        _fact(spark, data_dir), _dim(spark, data_dir, "supplier"), _dim(spark, data_dir, "product")
    )


def _quality_base(spark, data_dir):
    return M.product_quality_base(_fact(spark, data_dir), _dim(spark, data_dir, "product"))


def best_selling_products(spark, data_dir):
    return R.best_selling_products(_product_base(spark, data_dir))


def revenue_by_category(spark, data_dir):
    return R.revenue_by_category(_product_base(spark, data_dir))


def top_rated_catalogue(spark, data_dir):
    return R.top_rated_catalogue(_product_base(spark, data_dir))


def top_customers(spark, data_dir):
    return R.top_customers(_customer_base(spark, data_dir))


def customers_by_country(spark, data_dir):
    return R.customers_by_country(_customer_base(spark, data_dir))


def top_average_check(spark, data_dir):
    return R.top_average_check(_customer_base(spark, data_dir))


def monthly_trend(spark, data_dir):
    return R.monthly_trend(_time_base(spark, data_dir))


def yearly_trend(spark, data_dir):
    return R.yearly_trend(_time_base(spark, data_dir))


def top_stores(spark, data_dir):
    return R.top_stores(_store_base(spark, data_dir))


def sales_by_city(spark, data_dir):
    return R.sales_by_city(_store_base(spark, data_dir))


def top_suppliers(spark, data_dir):
    return R.top_suppliers(_supplier_base(spark, data_dir))


def sales_by_supplier_country(spark, data_dir):
    return R.sales_by_supplier_country(_supplier_base(spark, data_dir))


def highest_rated_products(spark, data_dir):
    return R.highest_rated_products(_quality_base(spark, data_dir))


def lowest_rated_products(spark, data_dir):
    return R.lowest_rated_products(_quality_base(spark, data_dir))


def rating_vs_sales_list(spark, data_dir):
    return R.rating_vs_sales_list(_quality_base(spark, data_dir))


def most_reviewed_products(spark, data_dir):
    return R.most_reviewed_products(_quality_base(spark, data_dir))


def top_products_report(spark, data_dir):
    return R.top_products_report(dm_product_sales(spark, data_dir))


def top_products_per_category(spark, data_dir):
    return R.top_products_per_category(_product_base(spark, data_dir))


# ------------------------------------------------------------- analytics
def rating_sales_correlation(spark, data_dir):
    return A.rating_sales_correlation(_quality_base(spark, data_dir))


def rating_sales_regression(spark, data_dir):
    return A.rating_sales_regression(_quality_base(spark, data_dir))


def month_over_month_revenue(spark, data_dir):
    return A.month_over_month_revenue(dm_time_sales(spark, data_dir))


def year_over_year_revenue(spark, data_dir):
    return A.year_over_year_revenue(_time_base(spark, data_dir))


def pet_type_category_sales(spark, data_dir):
    return A.pet_type_category_sales(staging(spark, data_dir))


def customer_purchase_cohorts(spark, data_dir):
    return A.customer_purchase_cohorts(_fact(spark, data_dir), _dim(spark, data_dir, "date"))


def customer_segments(spark, data_dir):
    return A.customer_segments(
        _fact(spark, data_dir), _dim(spark, data_dir, "customer"), _dim(spark, data_dir, "date")
    )


def seller_customer_country_revenue(spark, data_dir):
    return A.seller_customer_country_revenue(
        _fact(spark, data_dir), _dim(spark, data_dir, "seller"), _dim(spark, data_dir, "customer")
    )


def store_weekday_sales(spark, data_dir):
    return A.store_weekday_sales(_fact(spark, data_dir), _dim(spark, data_dir, "store"), _dim(spark, data_dir, "date"))


def monthly_seasonality(spark, data_dir):
    return A.monthly_seasonality(_time_base(spark, data_dir))


def revenue_by_country_at_sale(spark, data_dir):
    return H.revenue_by_country_at_sale(
        _fact(spark, data_dir), _dim(spark, data_dir, "date"), dim_customer_history(spark, data_dir)
    )


def store_revenue_levels(spark, data_dir):
    return SR.store_revenue_levels(_fact(spark, data_dir), _dim(spark, data_dir, "store"))


def unusual_store_days(spark, data_dir):
    return SR.unusual_store_days(_fact(spark, data_dir), _dim(spark, data_dir, "date"))


def buyers_by_month_span(spark, data_dir):
    store = _store(spark, "month-buyers")
    B.add_sales(_fact(spark, data_dir), _dim(spark, data_dir, "customer"), _dim(spark, data_dir, "date"), store)
    return B.buyers_by_month_span(store)


def product_affinity(spark, data_dir):
    return frequent_pairs(_fact(spark, data_dir))


def stock_cover(spark, data_dir):
    return PU.stock_cover(staging(spark, data_dir))


def revenue_forecast(spark, data_dir):
    return PU.revenue_forecast(
        PU.monthly_category_revenue(_fact(spark, data_dir), _dim(spark, data_dir, "product"), _dim(spark, data_dir, "date"))
    )


def missing_sale_months(spark, data_dir):
    return A.missing_sale_months(_fact(spark, data_dir), _dim(spark, data_dir, "date"))


def approx_buyers_by_country(spark, data_dir):
    return A.approx_buyers_by_country(_fact(spark, data_dir), _dim(spark, data_dir, "customer"))


def approx_check_quantiles_by_store(spark, data_dir):
    return A.approx_check_quantiles_by_store(_fact(spark, data_dir), _dim(spark, data_dir, "store"))


def customer_email_entities(spark, data_dir):
    return A.customer_email_entities(staging(spark, data_dir))


# --------------------------------------------------------------- quality
def primary_key_violations(spark, data_dir):
    return Q.primary_key_violations(
        {table: read_table(spark, data_dir, table) for table in STORED_STAR.values()}
    )


def foreign_key_orphans(spark, data_dir):
    star = stored_star(spark, data_dir)
    return Q.foreign_key_orphans(
        star["fact_sales"],
        {
            "customer_id": star["dim_customer"],
            "seller_id": star["dim_seller"],
            "product_id": star["dim_product"],
            "store_id": star["dim_store"],
            "supplier_id": star["dim_supplier"],
            "date_id": star["dim_date"],
        },
    )


def table_row_counts(spark, data_dir):
    names = ["mock_data", *[f"wh_{n}" for n in
             ["dim_customer", "dim_seller", "dim_product", "dim_store", "dim_supplier", "dim_date", "fact_sales"]]]
    return Q.row_counts({n: read_table(spark, data_dir, n) for n in names})


def staging_row_count(spark, data_dir):
    return staging(spark, data_dir).agg(F.count(F.lit(1)).alias("rows"))


def sample_fact_rows(spark, data_dir):
    return Q.sample_rows(_fact(spark, data_dir))


def sample_product_rows(spark, data_dir):
    return Q.sample_rows(_dim(spark, data_dir, "product"))


def sample_customer_rows(spark, data_dir):
    return Q.sample_rows(_dim(spark, data_dir, "customer"))


def relation_check_sample(spark, data_dir):
    star = stored_star(spark, data_dir)
    return Q.relation_check_sample(
        star["fact_sales"], star["dim_customer"], star["dim_product"], star["dim_store"], star["dim_date"]
    )


def staging_length_violations(spark, data_dir):
    return Q.staging_length_violations(staging(spark, data_dir))


def staging_null_profile(spark, data_dir):
    return Q.staging_null_profile(staging(spark, data_dir))


def staging_exact_duplicates(spark, data_dir):
    return Q.staging_exact_duplicates(staging(spark, data_dir))


def dedup_staging(spark, data_dir):
    store = _store(spark, "staging")
    P.dedup_staging_job(spark, staging(spark, data_dir), store)
    return store.read("staging").select(*STAGING_NAMES)


def price_total_mismatches(spark, data_dir):
    return Q.price_total_mismatches(staging(spark, data_dir))


def returned_quantity_report(spark, data_dir):
    return Q.returned_quantity_report(staging(spark, data_dir))


def product_lifecycle_violations(spark, data_dir):
    return Q.product_lifecycle_violations(staging(spark, data_dir))


def attribute_version_conflicts(spark, data_dir):
    return Q.attribute_version_conflicts(staging(spark, data_dir))


def date_parse_rejects(spark, data_dir):
    return Q.date_parse_rejects(staging(spark, data_dir))


def lost_sales_report(spark, data_dir):
    return Q.lost_sales_report(staging(spark, data_dir))


def store_name_variants(spark, data_dir):
    return Q.store_name_variants(staging(spark, data_dir))


def misspelt_names(spark, data_dir):
    return similar_names(staging(spark, data_dir))


def mart_revenue_reconciliation(spark, data_dir):
    return Q.mart_revenue_reconciliation(
        _fact(spark, data_dir),
        {
            "dm_product_sales": _product_base(spark, data_dir).select("total_revenue"),
            "dm_customer_sales": _customer_base(spark, data_dir).select("total_spent"),
            "dm_time_sales": _time_base(spark, data_dir).select("monthly_revenue"),
            "dm_store_sales": _store_base(spark, data_dir).select("total_revenue"),
            "dm_supplier_sales": _supplier_base(spark, data_dir).select("total_revenue"),
        },
    )


# ------------------------------------------------- loads, merges, streams
def load_staging_csv(spark, data_dir):
    store = _store(spark, "staging")
    P.load_staging_job(spark, read_table(spark, data_dir, "mock_files"), store)
    return store.read_appended("staging")


def append_landed_files(spark, data_dir):
    """The staging table with the landed files added; only their rows are written."""
    store = _store(spark, "staging")
    P.load_staging_job(spark, read_table(spark, data_dir, "mock_files"), store, existing=staging(spark, data_dir))
    return staging(spark, data_dir).unionByName(store.read_appended("staging").drop("source_file"))


def recover_rejected_files(spark, data_dir):
    return recovery.recover_rejected_files(read_table(spark, data_dir, "mock_files"), _store(spark, "staging"))


def update_warehouse(spark, data_dir):
    base = stored_star(spark, data_dir) | {"staging": staging(spark, data_dir)}
    return D.update_warehouse(spark, read_table(spark, data_dir, "mock_files"), base, _store(spark, "warehouse"))


def staging_load_history(spark, data_dir):
    files = read_table(spark, data_dir, "mock_files")
    return load_history(files).orderBy("landed_at", "file_name")


def append_star_batch(spark, data_dir):
    return I.append_star_batch(
        spark, staging(spark, data_dir), stored_star(spark, data_dir), _store(spark, "star")
    )


def upsert_dim_customer(spark, data_dir):
    return I.upsert_dim_customer_job(
        spark, _dim(spark, data_dir, "customer"), staging(spark, data_dir), _store(spark, "customers")
    )


def merge_duplicate_customers(spark, data_dir):
    return CM.merge_duplicate_customers(
        _dim(spark, data_dir, "customer"),
        _fact(spark, data_dir),
        A.customer_email_entities(staging(spark, data_dir)),
        _store(spark, "merged-customers"),
    )


def _stream_paths(spark, purpose):
    root = work_path(spark, purpose)
    return f"{root}/table", f"{root}/_checkpoint"


def streaming_customer_spend(spark, data_dir):
    target, checkpoint = _stream_paths(spark, "customer-spend")
    totals.customer_spend_stream(read_stream(spark, f"{data_dir}/wh_fact_sales.parquet"), target, checkpoint)
    return totals.read_totals(spark, target)


def streaming_product_totals(spark, data_dir):
    target, checkpoint = _stream_paths(spark, "product-totals")
    totals.product_totals_stream(read_stream(spark, f"{data_dir}/wh_fact_sales.parquet"), target, checkpoint)
    return totals.read_totals(spark, target)


def streaming_monthly_revenue(spark, data_dir):
    target, checkpoint = _stream_paths(spark, "monthly-revenue")
    totals.monthly_revenue_stream(
        read_stream(spark, f"{data_dir}/wh_fact_sales.parquet"), _dim(spark, data_dir, "date"), target, checkpoint
    )
    return totals.read_totals(spark, target)


def customer_lapses(spark, data_dir):
    target, checkpoint = _stream_paths(spark, "customer-lapses")
    sales = read_stream(spark, f"{data_dir}/wh_fact_sales.parquet")
    lapses.run_lapse_stream(sales, _dim(spark, data_dir, "date"), target, checkpoint)
    return lapses.read_lapses(spark, target)


def streaming_fact_load(spark, data_dir):
    target, checkpoint = _stream_paths(spark, "fact-load")
    fact_load.run_fact_load_stream(
        read_stream(spark, f"{data_dir}/mock_data.parquet"),
        _dim(spark, data_dir, "store"),
        _dim(spark, data_dir, "supplier"),
        _dim(spark, data_dir, "date"),
        target,
        checkpoint,
    )
    return fact_load.read_loaded_fact(spark, target)


def incremental_file_ingest(spark, data_dir):
    target, checkpoint = _stream_paths(spark, "file-ingest")
    file_ingest.run_file_ingest_stream(read_stream(spark, f"{data_dir}/mock_files.parquet"), target, checkpoint)
    return file_ingest.read_ingested(spark, target)
