"""DuckDB reference query for the incremental merge, whose result must match cleaning all rows in a single batch."""

from counterweight.plans.common_sql import DATA_LIST, IS_COMPLETE

INCREMENTAL_CLEAN_MERGE = f"""
SELECT min(txn_id) AS txn_id, {DATA_LIST}, count(*) AS copies,
    min(loaded_at::DATE) AS first_day, max(loaded_at::DATE) AS last_day
FROM card_txns WHERE {IS_COMPLETE} GROUP BY ALL
"""
