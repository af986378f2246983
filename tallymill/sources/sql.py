"""DuckDB reference queries that the tests use to verify the source jobs' results."""

from tallymill.sources.integrity import FOREIGN_KEYS, ForeignKey
from tallymill.sources.schemas import SOURCE_COLUMNS

LOAD_TABLES = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,"
    f' count(*) FILTER ("{column}" IS NULL) AS null_count FROM {table}'
    for table, columns in SOURCE_COLUMNS.items()
    for column in columns
)


def _build_audit_query(link: ForeignKey) -> str:
    kind_filter = f"AND kind = '{link.kind}'" if link.kind else ""
    target_query = f"SELECT {link.target_column} FROM {link.target_table} WHERE {link.target_column} IS NOT NULL {kind_filter}"
    return f"""
    SELECT '{link.table}' AS table_name, '{link.column}' AS column_name, '{link.target}' AS target,
           count(*) AS row_count, count(*) - count(used) AS null_rows, count(used) FILTER (dangles) AS dangling_rows,
           count(DISTINCT used) FILTER (dangles) AS dangling_ids
    FROM (SELECT {link.column} AS used, {link.column} NOT IN ({target_query}) AS dangles FROM {link.table})"""


INTEGRITY_AUDIT = "\nUNION ALL".join(map(_build_audit_query, FOREIGN_KEYS))
