"""Jobs that run the full refresh or a single stage, write the output and return its metrics.

Each job overwrites its layers under `output`, which defaults to a new folder in shared storage.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.columns import sum_or_zero
from martwright.functions.money import TOTAL_TYPE
from martwright.operators.audit import profile_columns, mart_summary
from martwright.operators.cleaning import count_nulls
from martwright.operators.relational import select_existing, union_with_labels
from martwright.operators.reports import unpivot_reports
from martwright.plans.refresh import refresh
from martwright.plans.retail import Retail
from martwright.plans.stages import (
    QUALITY_REPORT,
    Tables,
    get_report_builders,
    write_cleaned,
    get_transformed_builders,
)
from martwright.schemas import DATASETS, LINEAGE_COLUMNS
from martwright.session import bounded_tasks, for_each_table
from martwright.settings import DEFAULT_SETTINGS, Settings
from martwright.sinks.layers import open_layer
from martwright.sinks.warehouse import (
    VIEWS,
    CatalogSchema,
    create_session_views,
    publish,
)
from martwright.sources.extraction import FROM_LAKE, RawFolder, add_lineage
from martwright.workspace import materialize, new_folder_path

# A fixed default keeps lineage timestamps comparable across runs.
RUN_TIME = datetime(2021, 4, 1, 6)

# Example of alternative business rules: recent orders, higher prices, lower discounts and euros.
TRIAL_SETTINGS = Settings(
    target_currency="EUR",
    price_range=(20, 250_000),
    discount_range=(0, 0.25),
    quantity_range=(0.5, 10),
    order_window=(date(2017, 1, 1), date(2099, 12, 31)),
)


def full_refresh(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
    currency: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run a full refresh, and return the row count and control total of each output table."""
    output = output or new_folder_path(spark, "refresh")
    settings = settings.in_currency(currency)
    result = refresh(spark, RawFolder(spark, folder), output, run_time, settings)
    return result.summary().drop("reused")


def clean_catalog(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the cleaned layer, and return its stored quality report."""
    return _write_cleaned(RawFolder(spark, folder), output, run_time, settings)[
        QUALITY_REPORT
    ]


def transform_catalog(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the cleaned and transformed layers, and return row and null counts per dataset."""
    source = RawFolder(spark, folder)
    layer = open_layer(spark, "transformed", output)
    cleaned_tables = _write_cleaned(source, output, run_time, settings)
    with bounded_tasks(spark, source.paths()), layer.rewriting():
        transformed_tables = layer.build_all(
            get_transformed_builders(cleaned_tables, settings)
        )
    table_metrics = {
        name: df.agg(
            F.count("*").alias("rows_out"),
            sum_or_zero(count_nulls(df.drop(*LINEAGE_COLUMNS).columns)).alias(
                "null_cells"
            ),
        )
        for name, df in transformed_tables.items()
    }
    input_counts = cleaned_tables[QUALITY_REPORT].select(
        "dataset", F.col("rows_after").alias("rows_in")
    )
    return input_counts.join(union_with_labels(table_metrics, "dataset"), "dataset")


def star_schema(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the mart, and return each table's type (fact or dimension) and row and column counts."""
    return mart_summary(_write_mart(Retail(spark, folder, settings), output))


def report_catalog(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write all eight reports from a single snapshot of the mart, and return their metrics."""
    retail = Retail(spark, folder, settings).storing("orders")
    reports = _build_reports(retail, materialize(retail.sales))
    return unpivot_reports(_store(spark, "reports", reports, output), "report")


def warehouse_load(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    schema: str = "trial_mart",
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the mart, overwriting any previous load, and count nulls per warehouse column."""
    output = output or new_folder_path(spark, "warehouse")
    mart = _write_mart(Retail(spark, folder, settings), output)
    warehouse = CatalogSchema(spark, schema, f"{output}/warehouse")
    profiles = {
        name: profile_columns(df) for name, df in publish(mart, warehouse).items()
    }
    return union_with_labels(profiles, "table_name").select(
        "table_name",
        "column_name",
        "row_count",
        F.col("null_cells").alias("null_count"),
    )


def warehouse_views(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Create the SQL views in this session, query them and return their metrics."""
    retail = Retail(spark, folder, settings).storing("orders")
    tables = {
        "fact_sales": retail.sales,
        "dim_product": retail.product_names,
        "dim_order": retail.order_states,
        "dim_store": retail.dim_store,
        "orders": retail.cleaned("orders"),
    }
    create_session_views(spark, tables)
    return unpivot_reports(
        {view: spark.sql(f"SELECT * FROM {view}") for view in VIEWS}, "view_name"
    )


def export_csv_layer(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Export cleaned customers as CSV, overwriting any previous export, and read the files back."""
    customers_with_lineage = add_lineage(
        Retail(spark, folder, settings).cleaned("customers"), FROM_LAKE, run_time
    )
    return open_layer(spark, "export", output, "csv").write(
        "customers_cleaned", customers_with_lineage
    )


def settings_impact(
    spark: SparkSession, folder: str, settings: Settings = TRIAL_SETTINGS
) -> DataFrame:
    """Compare each report metric under the default settings with its value under `settings`."""
    scenarios = {"default_value": Settings(), "changed_value": settings}

    def compute_metrics(scenario: str) -> DataFrame:
        return _compute_all_metrics(
            Retail(spark, folder, scenarios[scenario])
        ).withColumnRenamed("value", scenario)

    with bounded_tasks(spark, RawFolder(spark, folder).paths()):
        default_metrics, changed_metrics = for_each_table(
            spark, scenarios, compute_metrics
        ).values()
    return default_metrics.join(changed_metrics, ["report", "label", "measure"], "full")


def _compute_all_metrics(retail: Retail) -> DataFrame:
    """Compute report metrics, cleaned row counts and total revenue in the target currency."""
    local_price_column = f"final_price_{retail.settings.target_currency.lower()}"
    sales = retail.storing("orders", "order_items").fact_sales
    report_columns = [
        "date_id",
        "product_id",
        "discount",
        "final_price_usd",
        local_price_column,
    ]
    fact_sales = materialize(select_existing(sales, report_columns))
    row_counts = {
        name: retail.cleaned(name).agg(F.count("*").alias("rows_after"))
        for name in DATASETS
    }
    local_price = F.col(local_price_column).cast(TOTAL_TYPE)
    total_revenue = fact_sales.agg(
        F.lit("total").alias("rows"), sum_or_zero(local_price).alias("revenue_local")
    )
    control_totals = {
        QUALITY_REPORT: union_with_labels(row_counts, "dataset"),
        "fact_sales": total_revenue,
    }
    return materialize(
        unpivot_reports(
            {**_build_reports(retail, fact_sales), **control_totals}, "report"
        )
    )


def _build_reports(retail: Retail, fact_sales: DataFrame) -> Tables:
    """Build the eight reports from materialized facts and column-pruned dimensions."""
    dimensions = {
        "dim_customer": retail.dim_customer.select("customer_id", "state"),
        "dim_product": retail.product_categories,
        "dim_store": retail.dim_store,
        "dim_order": retail.order_states.select(
            "order_id", "order_status_label", "delivery_status"
        ),
    }
    mart = {"fact_sales": fact_sales, **_store(retail.spark, "mart", dimensions)}
    builders = get_report_builders(mart, retail.cleaned("orders"))
    return for_each_table(retail.spark, builders, lambda name: builders[name]())


def _store(
    spark: SparkSession, name: str, tables: Tables, output: str | None = None
) -> Tables:
    with open_layer(spark, name, output).rewriting() as layer:
        return layer.write_all(tables)


def _write_cleaned(
    source: RawFolder, output: str | None, run_time: datetime, settings: Settings
) -> Tables:
    raw_tables = source.extract(run_time, settings)
    layer = open_layer(source.spark, "cleaned", output)
    with bounded_tasks(source.spark, source.paths()), layer.rewriting():
        return write_cleaned(raw_tables, layer, settings)


def _write_mart(retail: Retail, output: str | None) -> Tables:
    with retail.bounded_tasks():
        return _store(
            retail.spark, "mart", retail.storing("orders", "customers").mart(), output
        )
