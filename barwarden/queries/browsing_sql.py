"""DuckDB SQL equivalents of ``queries.browsing``."""

from barwarden.queries.common_sql import BY_DATE, BY_DATE_DESC, IN_UNIVERSE

BROWSE_BARS = """
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY ticker, date DESC) AS row_no, stored_bars.*
FROM (SELECT DISTINCT request_id, start_date, end_date, unnest(tickers) AS symbol FROM browse_requests)
JOIN stored_bars ON ticker = symbol AND date BETWEEN start_date AND end_date"""

LATEST_N = f"SELECT *, row_number() OVER {BY_DATE_DESC} AS recency FROM stored_bars QUALIFY recency <= 5"

PRICE_SERIES = f"""
SELECT ticker, date, row_number() OVER {BY_DATE} AS point_no, close
FROM (SELECT * FROM stored_bars WHERE {IN_UNIVERSE} QUALIFY row_number() OVER {BY_DATE_DESC} <= 30)"""
