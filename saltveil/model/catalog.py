"""Table specs for catalog exports: columns, draft views, grants and role memberships across databases.

Names are scoped to their ``database_id`` and compared by exact match.
"""

from saltveil.model.tables import TableSpec

# Schema and role names for a database with a curated layer.
RAW_SCHEMA = "shop"
CURATED_SCHEMA = "ai_curated"
PRIVATE_SCHEMA = "ai_private"
READ_ONLY_ROLE = "analyst_ro"
CURATED_ROLE = "ai_agent"

# The only schema that each reader role should have access to.
ROLE_SCOPES = {READ_ONLY_ROLE: RAW_SCHEMA, CURATED_ROLE: CURATED_SCHEMA}

# Standard SQL keywords as they appear in the exports.
PUBLIC_ROLE = "PUBLIC"
BASE_TABLE = "BASE TABLE"
WRITE_PRIVILEGES = ("INSERT", "UPDATE", "DELETE", "TRUNCATE")

NOT_SENSITIVE = "none"

TABLE_KEY = ("database_id", "table_schema", "table_name")
COLUMN_KEY = (*TABLE_KEY, "column_name")

CATALOG_COLUMNS = TableSpec(
    name="catalog_columns",
    columns={
        "database_id": "bigint",
        "table_schema": "string",
        "table_name": "string",
        "column_name": "string",
        "table_type": "string",
        "ordinal_position": "int",
        "data_type": "string",
        "sensitivity": "string",
    },
    key=COLUMN_KEY,
    nullable=("sensitivity",),
)

VIEW_COLUMNS = TableSpec(
    name="view_columns",
    columns={
        "database_id": "bigint",
        "view_schema": "string",
        "view_name": "string",
        "view_column": "string",
        "source_schema": "string",
        "source_table": "string",
        "source_column": "string",
        "treatment": "string",
    },
)

ROLE_GRANTS = TableSpec(
    name="role_grants",
    columns={
        "database_id": "bigint",
        "grantee": "string",
        "table_schema": "string",
        "table_name": "string",
        "privilege_type": "string",
    },
    nullable=("table_name",),
)

ROLE_MEMBERS = TableSpec(
    name="role_members",
    columns={
        "database_id": "bigint",
        "member_role": "string",
        "granted_role": "string",
        "inherit_option": "boolean",
    },
)

# Each database's extracted tables, plus any tables and views not covered by CATALOG_COLUMNS and VIEW_COLUMNS.
ADDED_CATALOG = TableSpec(
    name="added_catalog",
    columns={
        "database_id": "bigint",
        "table_schema": "string",
        "table_name": "string",
        "table_type": "string",
        "extract_name": "string",
        "entity_column": "string",
        "columns": "array<struct<column_name:string,ordinal_position:int,data_type:string,sensitivity:string>>",
        "links": (
            "array<struct<view_column:string,source_schema:string,source_table:string,"
            "source_column:string,treatment:string>>"
        ),
    },
    key=TABLE_KEY,
    nullable=("extract_name", "entity_column"),
)
