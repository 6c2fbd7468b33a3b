"""Map source connections to their target platform equivalents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    lower,
    struct,
    to_json,
    try_element_at,
    when,
)

from stockpot.functions.columns import all_matching_labels, lookup, record
from stockpot.functions.text import format_template
from stockpot.migration.assets import (
    ASSET_KEY,
    Projects,
    has_type,
    open_output_catalog,
    read_assets,
)

# The supported connection types by category.
CATEGORIES = {
    "database": ("oracle", "postgresql", "sqlserver", "mysql"),
    "cloud_storage": ("s3", "azure_blob", "azure_datalake"),
    "hadoop": ("hdfs",),
    "cloud_database": ("bigquery", "snowflake"),
    "local": ("filesystem",),
    "remote": ("ftp",),
}
# Target connection string templates by type, and placeholders for missing parameters.
CONNECTION_STRING_TEMPLATES = {
    "oracle": "Data Source={host}:{port}/{database};",
    "postgresql": "Host={host};Port={port};Database={database};",
    "mysql": "Server={host};Port={port};Database={database};",
    "sqlserver": "Server={host},{port};Database={database};",
    "s3": "{bucket}",
    "azure_blob": "https://{account}.dfs.core.windows.net/{container}",
    "azure_datalake": "https://{account}.dfs.core.windows.net/{container}",
}
PLACEHOLDERS = {
    "host": "<HOST>",
    "port": "<PORT>",
    "database": "<DATABASE>",
    "bucket": "<S3_BUCKET>",
    "account": "<STORAGE_ACCOUNT>",
    "container": "<CONTAINER>",
}
# The target's access method (route) for each connection type, and the manual setup steps for each route.
ROUTES = {
    **dict.fromkeys(["oracle", "postgresql", "mysql"], "OnPremisesDataGateway"),
    "sqlserver": "DirectConnection",
    "s3": "Shortcut_S3",
    **dict.fromkeys(["azure_blob", "azure_datalake"], "Shortcut_ADLS"),
    "hdfs": "FileCopy",
    **dict.fromkeys(["bigquery", "snowflake", "ftp"], "CopyActivity"),
    "filesystem": "Lakehouse_Files",
}
MANUAL_STEPS = {
    "OnPremisesDataGateway": (
        "install a gateway",
        "install the database client",
        "enter the login",
        "test it",
    ),
    "DirectConnection": ("open the firewall", "enter the login"),
    "Shortcut_S3": ("grant read access", "enter the keys", "create the shortcut"),
    "Shortcut_ADLS": (
        "give the workspace an identity",
        "grant it read access",
        "create the shortcut",
    ),
    "FileCopy": ("export the files", "upload them", "compare their sizes"),
    "CopyActivity": (
        "create the connection",
        "enter the login",
        "define the copy",
        "schedule it",
    ),
    "Lakehouse_Files": ("upload the files", "point the recipes at them"),
}
# Required secrets default to a username and password, with overrides by connection type.
LOGIN_SECRETS = ("username", "password")
SECRETS_BY_TYPE = {
    "s3": ("aws_access_key_id", "aws_secret_access_key"),
    "azure_blob": (),
    "azure_datalake": (),
    "bigquery": ("service_account_json",),
    "snowflake": (*LOGIN_SECRETS, "account"),
}
SETUP_SCHEMA = (
    "route string, manual_steps array<string>, required_secrets array<string>"
)


def connection_setup() -> Column:
    """Return a connection's setup requirements as a `SETUP_SCHEMA` struct, with null fields for unsupported types."""
    source_type = lower("source_type")
    route = lookup(source_type, ROUTES)
    secrets = lookup(
        source_type, dict.fromkeys(ROUTES, LOGIN_SECRETS) | SECRETS_BY_TYPE
    )
    return record(
        route=route, manual_steps=lookup(route, MANUAL_STEPS), required_secrets=secrets
    )


def parameter(name: str) -> Column:
    """Return the value for `name` in an asset's `params` map, or null if the key is missing."""
    return try_element_at("params", lit(name))


def convert_connections(connections: DataFrame) -> DataFrame:
    """Convert connection assets, adding `category`, `address` and `sub_path`.

    The artifact is a JSON object containing these columns and the `connection_setup` fields.
    """
    source_type = lower("source_type")
    is_unsupported = col("category").isNull()
    params = {
        name: coalesce(parameter(name), lit(placeholder))
        for name, placeholder in PLACEHOLDERS.items()
    }
    mapped_columns = {
        "category": lookup(
            source_type,
            {
                name: category
                for category, names in CATEGORIES.items()
                for name in names
            },
        ),
        "address": coalesce(
            *(
                when(source_type == name, format_template(template, **params))
                for name, template in CONNECTION_STRING_TEMPLATES.items()
            )
        ),
        "sub_path": when(
            source_type.isin(*CATEGORIES["cloud_storage"]),
            coalesce(parameter("path"), lit("/")),
        ),
    }
    is_incomplete = col("address").rlike("|".join(PLACEHOLDERS.values()))
    return connections.withColumns(
        mapped_columns | {"setup": connection_setup()}
    ).withColumns(
        {
            "artifact": when(
                ~is_unsupported, to_json(struct(*mapped_columns, "setup.*"))
            ),
            "flags": all_matching_labels(
                {
                    "unsupported_connection": is_unsupported,
                    "incomplete_address": is_incomplete,
                }
            ),
            "failure": when(is_unsupported, "unsupported_type"),
        }
    )


def connection_mapping(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    projects: Projects = (),
) -> DataFrame:
    """Return each connection's category and address, and write review flags to `connection_review_flags`."""
    converted_df = convert_connections(
        read_assets(spark, source_dir, projects).filter(has_type("connection"))
    )
    flags_df = converted_df.select(*ASSET_KEY, explode("flags").alias("flag"))
    open_output_catalog(spark, output_dir).write("connection_review_flags", flags_df)
    return converted_df.select(
        *ASSET_KEY,
        "category",
        col("failure").isNull().alias("supported"),
        "address",
        "sub_path"
    )
