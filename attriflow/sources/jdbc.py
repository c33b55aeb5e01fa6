"""Loading serving tables into a relational database through Spark's JDBC writer.

``reload_table`` is the truncate-and-load used for dimension tables: the table is created
when absent (with its primary key, through a DDL statement issued on the driver), emptied,
then filled by the executors in batches. Spark's JDBC writer commits per partition, so
the number of writing partitions is capped to keep the database's connection count sane.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def _execute(df: DataFrame, url: str, sql: str, properties: dict[str, str]) -> None:
    jvm = df.sparkSession.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        stmt.execute(sql)
        stmt.close()
    finally:
        conn.close()


def create_table_if_absent(df: DataFrame, url: str, table: str, column_types: dict[str, str], key: str,
                           properties: dict[str, str] | None = None) -> None:
    cols = ", ".join(f"{c} {t}" for c, t in column_types.items())
    ddl = f"CREATE TABLE {table} ({cols}, PRIMARY KEY ({key}))"
    try:
        _execute(df, url, ddl, properties or {})
    except Exception as e:
        if "exist" not in str(e).lower():
            raise


def reload_table(df: DataFrame, url: str, table: str, column_types: dict[str, str], key: str,
                 properties: dict[str, str] | None = None, batch_size: int = 500, max_connections: int = 8) -> None:
    """Create ``table`` if absent, empty it and insert all rows of ``df`` in one load."""
    properties = dict(properties or {})
    create_table_if_absent(df, url, table, column_types, key, properties)
    opts = {**properties, "truncate": "true", "batchsize": str(batch_size), "numPartitions": str(max_connections)}
    df.write.mode("overwrite").options(**opts).jdbc(url, table)


def replace_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Drop and recreate ``table`` with the rows of ``df``."""
    df.write.mode("overwrite").options(**(properties or {})).jdbc(url, table)
