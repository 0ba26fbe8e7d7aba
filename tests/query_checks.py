"""Check queries against reference SQL concurrently, as one small query leaves most cores idle."""

from __future__ import annotations

import traceback
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from footprint_mart.catalog import all_queries, get_expected_sql
from tests.building import start_session
from tests.comparing import assert_matches_sql

# (query name, input data directory)
Check = tuple[str, str]


def failures_of(checks: Sequence[Check]) -> dict[Check, str | None]:
    """Map each check to its failure traceback, or None if it passed.

    A query without reference SQL passes if it runs without error.
    """
    spark, queries = start_session(), all_queries()

    def run_check(check: Check) -> str | None:
        name, data_dir = check
        try:
            result = queries[name](spark, data_dir)
            if sql := get_expected_sql(queries[name]):
                assert_matches_sql(result, sql, data_dir)
            else:
                result.collect()
        except Exception:
            return traceback.format_exc()
        return None

    with spark, ThreadPoolExecutor(max_workers=3) as pool:
        return dict(zip(checks, pool.map(run_check, checks)))
