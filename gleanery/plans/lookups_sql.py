"""DuckDB reference queries for stored-lookup jobs, reused as bucketing does not affect results."""

from gleanery.plans.searches_sql import SEARCH_STATS_BY_AGE
from gleanery.plans.web_sessions_sql import LAST_WEB_ACTION

SEARCH_STATS_FROM_STORED_USERS = SEARCH_STATS_BY_AGE

LAST_WEB_ACTION_FROM_STORED_LINKS = LAST_WEB_ACTION
