"""DuckDB SQL for the sales after merging all filings in a single batch."""

from deedstat.plans.cleaning_sql import COLUMNS, clean_sales_sql


def latest_clean_sales_sql(versions: str) -> str:
    """Build SQL that deduplicates sales to their latest version, then keeps the clean ones."""
    return clean_sales_sql(f"""(SELECT DISTINCT ON (row_id) * FROM {versions}
             ORDER BY filed_at DESC NULLS LAST, filing_id DESC)""")


MERGED_SALES = latest_clean_sales_sql(
    "(SELECT * FROM property_sales UNION ALL BY NAME SELECT * FROM sale_feed)"
)

MERGE_SALE_FILINGS = f"SELECT {COLUMNS}, filing_id FROM {MERGED_SALES}"
