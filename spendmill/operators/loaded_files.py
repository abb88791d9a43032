"""Track which source files are loaded into a fact table, and which parts contain their rows.

A full scan for file names would make load time grow with table size. Instead, new names are appended to an index
table every few writes, and only the parts written since are scanned. The fact table remains the source of truth: the
index records which table version it covers, and may lag by any number of writes.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmill.operators.upkeep import compact_fragmented_partitions
from spendmill.sources.stored_table import ADOPTED, StoredTable

WRITES_PER_INDEX_UPDATE = 4

_FILE_INDEX_SCHEMA = "source_file_name string, fact_part string"
_INDEXED_VERSION_KEY = "fact table version"
_MAX_INDEX_PARTS = 64


def loaded_files(table: StoredTable) -> DataFrame:
    """Return every (source_file_name, fact_part) pair in the table. The result may contain duplicates."""
    if table.version < (1 if ADOPTED in table.parts else WRITES_PER_INDEX_UPDATE):
        return _scan_file_names(table, table.parts)

    file_index = StoredTable.open_or_create(
        table.spark, f"{table.path}/loaded_files", _FILE_INDEX_SCHEMA
    )
    indexed_version = file_index.marks.get(_INDEXED_VERSION_KEY, 0)
    unindexed_parts = set(table.parts).difference(
        table.parts_at(indexed_version) if indexed_version else ()
    )
    if (
        ADOPTED in unindexed_parts
        or table.version - indexed_version >= WRITES_PER_INDEX_UPDATE
    ):
        file_index.write(
            _scan_file_names(table, unindexed_parts).distinct(),
            marks={_INDEXED_VERSION_KEY: table.version},
        )
        compact_fragmented_partitions(file_index, max_parts=_MAX_INDEX_PARTS)
        unindexed_parts = set()

    entries = file_index.read().filter(F.col("fact_part").isin(table.parts))
    is_adopted = F.col("fact_part") == ADOPTED
    valid_entries = entries.filter(~is_adopted).union(
        table.without_withdrawn(entries.filter(is_adopted))
    )
    return valid_entries.union(_scan_file_names(table, unindexed_parts).distinct())


def _scan_file_names(table: StoredTable, parts: Collection[str]) -> DataFrame:
    return table.scan(parts).selectExpr("source_file_name", "part AS fact_part")
