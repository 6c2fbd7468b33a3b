"""Full-table copy and export jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, regexp_extract

from stockpot.functions.text import or_blank
from stockpot.loading.copying import copy_datasets, describe_copy
from stockpot.operators.sets import union_all
from stockpot.runtime import map_concurrently
from stockpot.shop.sources import open_catalog, order_month
from stockpot.sources.connections import Connection
from stockpot.sources.datasets import FORMATS, Dataset
from stockpot.sources.folders import ManagedFolder

COPIED_TABLES = ("crm_customers", "erp_orders", "products_catalog", "web_sessions")
PARTITION_COLUMNS = {"web_sessions": ["session_date"]}
EXCHANGED_COLUMNS = (
    "internal_id",
    "customer_id",
    "cust_nm",
    "eml_addr",
    "phone_number",
    "address_line_1",
    "zip_code",
    "full_address",
    "changed_at",
)


def dataset_full_copy(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    modes: Sequence[str] = ("overwrite", "overwrite"),
) -> DataFrame:
    """Copy the main tables via staging files, once per load mode, and profile every column of the copies.

    The default loads twice to demonstrate that the copy is idempotent.
    """
    catalog = open_catalog(spark, source_dir, output_dir)
    loads = [
        copy_datasets(
            catalog, COPIED_TABLES, catalog.folder("lake"), mode, PARTITION_COLUMNS
        )
        for mode in modes
    ]
    return union_all(describe_copy(spark, copy) for copy in loads[-1])


def file_format_exchange(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Write the customer feed in every supported file format and read the contact columns back from each."""
    catalog = open_catalog(spark, source_dir, output_dir)
    feed = catalog.read("raw_customer_import")

    def round_trip(file_format: str) -> DataFrame:
        dataset = Dataset(
            catalog.folder(f"exchange/{file_format}"),
            feed.schema,
            file_format,
            compression=compression,
        )
        dataset.write(feed)
        return dataset.read(spark, EXCHANGED_COLUMNS).select(
            lit(file_format).alias("file_format"), "*"
        )

    return union_all(map_concurrently(spark, round_trip, FORMATS))


def folder_archive_listing(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive order IDs and amounts as text partitioned by month; return file, line and byte counts per month."""
    catalog = open_catalog(spark, source_dir, output_dir)
    archive = ManagedFolder(
        Connection("filesystem", {"root": catalog.folder("exports")}), "order_archive"
    )
    line = concat_ws(
        ",",
        col("order_id").cast("string"),
        or_blank(col("total_amount").cast("string")),
    )
    lines = catalog.read("erp_orders").select(
        line.alias("line"), order_month().alias("order_month")
    )
    archive.write_lines(lines, "line", ["order_month"])

    line_counts = (
        archive.read_lines(spark).groupBy("path").agg(count("*").alias("lines"))
    )
    file_stats = union_all([archive.files(spark).select("path", "length"), line_counts])
    return file_stats.groupBy(
        regexp_extract("path", "order_month=([^/]*)/[^/]*$", 1).alias("order_month")
    ).agg(
        count("length").alias("file_count"),
        F.sum("lines").alias("line_count"),
        F.sum("length").alias("size_bytes"),
    )
