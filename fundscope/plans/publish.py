"""Publishing the cleaned table to a catalog and querying it with SQL.

A published table lives at a fixed location under the shared folder, so a
later session (or a re-run after a stop) replaces it instead of failing on
an existing location or appending a second copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.plans.cleaning import clean_exports
from fundscope.session import checkpoint_dir
from fundscope.sources import sinks

DATABASE = "campaigns"
WAREHOUSE_DATABASE = "campaigns_warehouse"

# The stored queries of the analysis, in Spark SQL over the published table.
COUNT_BY_CATEGORY_QUERY = (
    "SELECT main_category, COUNT(*) AS n FROM {table} GROUP BY main_category ORDER BY n DESC")
TOP_SUCCESS_RATE_QUERY = """
SELECT main_category,
       AVG(INT(state = 'successful')) AS success_rate
FROM {table}
GROUP BY main_category
ORDER BY success_rate DESC, main_category ASC NULLS LAST
LIMIT 5"""
CATEGORY_GOAL_QUERY = """
SELECT COUNT(*) AS n, AVG(usd_goal_real) AS avg_goal
FROM {table}
WHERE main_category = :category"""
COUNT_BY_SNAPSHOT_QUERY = (
    "SELECT snapshot_year, COUNT(*) AS n FROM {table} GROUP BY snapshot_year ORDER BY snapshot_year")
TOP_SUCCESS_RATE_WITH_N_QUERY = """
SELECT main_category,
       COUNT(*) AS n,
       AVG(INT(state = 'successful')) AS success_rate
FROM {table}
GROUP BY main_category
ORDER BY success_rate DESC, main_category ASC NULLS LAST
LIMIT 5"""
DEFAULT_USER_QUERY = """
SELECT main_category, COUNT(*) AS n, AVG(usd_goal_real) AS avg_goal
FROM {table}
WHERE snapshot_year >= :min_year
GROUP BY main_category
ORDER BY n DESC, main_category"""


def table_location(spark: SparkSession, database: str, table: str) -> str:
    """A stable location for a published table under the shared folder."""
    root = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/fundscope/tables/{database}/{table}"


def publish_projects(spark: SparkSession, projects: DataFrame, database: str = DATABASE,
                     table: str = "projects", location: str | None = None) -> str:
    """Store the cleaned rows as a catalog table, replacing any earlier version.

    The table is partitioned by export year, so SQL filters on
    ``snapshot_year`` read only the matching folders.
    """
    return sinks.publish_table(projects, table=table, database=database,
                               path=location or table_location(spark, database, table),
                               partition_by=["snapshot_year"])


def read_published(spark: SparkSession, name: str, columns: list[str]) -> DataFrame:
    """A published table through SQL, in the given column order (partition columns come last)."""
    return spark.sql(f"SELECT {', '.join('`' + c + '`' for c in columns)} FROM {name}")


def run_sql(spark: SparkSession, text: str, args: dict | None = None, table: str | None = None) -> DataFrame:
    """A user's SQL text with named parameters; ``{table}`` in the text names the table."""
    if table is not None:
        text = text.replace("{table}", table)
    return spark.sql(text, args=args or None)


def publish_projects_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the cleaned table as ``campaigns.projects`` and read it back through SQL."""
    projects = clean_exports(spark, tables_dir)
    name = publish_projects(spark, projects)
    return read_published(spark, name, sinks.sanitize_identifiers(projects).columns)


def cloud_publish_top_categories(spark: SparkSession, tables_dir: str, database: str = WAREHOUSE_DATABASE,
                                 fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Publish with dates as text to a warehouse table, then report the top five categories.

    The connector is a parameter (format and options); the write replaces the
    table, and a NULL date stays NULL rather than becoming text.
    """
    rows = sinks.timestamps_to_text(clean_exports(spark, tables_dir))
    name = sinks.publish_table(rows, table="projects", database=database, fmt=fmt, options=options,
                               path=table_location(spark, database, "projects"))
    return run_sql(spark, TOP_SUCCESS_RATE_WITH_N_QUERY, table=name)


def sql_over_projects(spark: SparkSession, tables_dir: str, text: str = DEFAULT_USER_QUERY,
                      args: dict | None = None) -> DataFrame:
    """Publish the cleaned table and run a parameterized SQL text over it."""
    name = publish_projects(spark, clean_exports(spark, tables_dir))
    return run_sql(spark, text, args if args is not None else {"min_year": 2016}, table=name)


def example_queries_report(spark: SparkSession, tables_dir: str, category: str = "Games") -> DataFrame:
    """Store the cleaned table, then run the four example queries as one long result.

    Columns: query, key (the group, as text), n and value (the query's measure).
    """
    name = publish_projects(spark, clean_exports(spark, tables_dir))
    by_category = run_sql(spark, COUNT_BY_CATEGORY_QUERY, table=name).select(
        F.lit("count_by_category").alias("query"), F.col("main_category").alias("key"),
        F.col("n").cast("bigint").alias("n"), F.lit(None).cast("double").alias("value"))
    top = run_sql(spark, TOP_SUCCESS_RATE_QUERY, table=name).select(
        F.lit("top_success_rate").alias("query"), F.col("main_category").alias("key"),
        F.lit(None).cast("bigint").alias("n"), F.col("success_rate").cast("double").alias("value"))
    goal = run_sql(spark, CATEGORY_GOAL_QUERY, {"category": category}, table=name).select(
        F.lit("category_goal_stats").alias("query"), F.lit(category).alias("key"),
        F.col("n").cast("bigint").alias("n"), F.col("avg_goal").alias("value"))
    years = run_sql(spark, COUNT_BY_SNAPSHOT_QUERY, table=name).select(
        F.lit("count_by_snapshot").alias("query"), F.col("snapshot_year").cast("string").alias("key"),
        F.col("n").cast("bigint").alias("n"), F.lit(None).cast("double").alias("value"))
    return by_category.unionByName(top).unionByName(goal).unionByName(years)
