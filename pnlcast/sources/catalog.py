"""Catalog entries of stored tables: SQL reads and fills them by name.

The entry is an external table partitioned by batch. Each committed batch is a
partition at the folder that holds its newest copy, and the table's own location is its
current generation. So SQL sees exactly the committed rows, and what it inserts
as a new batch lands where the stored table keeps its batches::

    INSERT INTO pnl_mart PARTITION (batch = 'manual-1') (complete_date, ...) SELECT ...
"""

from __future__ import annotations

from typing import TYPE_CHECKING

if TYPE_CHECKING:
    from pnlcast.sources.store import StoredTable


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def follow(table: StoredTable) -> None:
    """Bring the catalog entry of ``table`` in line with its committed batches, creating it if absent.

    The entry remembers up to which generation it was followed, so only batches
    added, removed or rewritten since then are touched. A name that stands for other
    files is an error.
    """
    spark, name, current = table.spark, table.name, table.current_generation()
    location = f"{table.path}/gen={current}"
    if spark.catalog.tableExists(name):
        properties = {row["key"]: row["value"] for row in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
        if properties.get("stored_at") != table.path:
            raise ValueError(f"{name} is another table in the catalog")
        seen = int(properties["generation"])
    else:
        columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in table.schema.fields)
        spark.sql(f"CREATE TABLE {name} ({columns}, batch STRING) USING parquet PARTITIONED BY (batch) LOCATION {_quoted(location)}")
        seen = -1
    live = {batch: folder for batch, folder in table.live_batches().items() if folder}
    known = {row["partition"].split("=", 1)[1] for row in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    moved = {batch for batch in known & set(live) if int(live[batch].split("/gen=", 1)[1].split("/", 1)[0]) > seen}
    gone, new = sorted((known - set(live)) | moved), sorted((set(live) - known) | moved)
    if gone:
        spark.sql(f"ALTER TABLE {name} DROP " + ", ".join(f"PARTITION (batch = {_quoted(batch)})" for batch in gone))
    if new:
        spark.sql(f"ALTER TABLE {name} ADD " + " ".join(f"PARTITION (batch = {_quoted(batch)}) LOCATION {_quoted(live[batch])}" for batch in new))
    spark.sql(f"ALTER TABLE {name} SET LOCATION {_quoted(location)}")
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('stored_at' = {_quoted(table.path)}, 'generation' = '{current}')")
    spark.catalog.refreshTable(name)
