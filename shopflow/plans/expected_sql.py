"""DuckDB statements that state what the table-form queries return.

Each ``sql/<name>.sql`` file computes the result of the query function of
the same name in :mod:`shopflow.plans.queries`, over the raw tables
registered as views under their own names. They are used to test the
Spark plans; parameters are the defaults of :mod:`shopflow.plans.defaults`.
"""

from __future__ import annotations

import os
from string import Template

from shopflow.plans import defaults

SQL_FOLDER = os.path.join(os.path.dirname(__file__), "sql")


def _parameters() -> dict:
    keys = [str(int(k)) for k in defaults.SKU_KEYS if k is not None]
    return {
        "REPORT_DAY": defaults.REPORT_DAY,
        "AS_OF": defaults.AS_OF,
        "PRIOR_BUYER_CUTOFF": defaults.PRIOR_BUYER_CUTOFF,
        "SEARCH_KEYWORD": defaults.SEARCH_KEYWORD.replace("'", "''"),
        "PAGE_START": str(defaults.PAGE_START),
        "PAGE_SIZE": str(defaults.PAGE_SIZE),
        "RANGE_START": defaults.RANGE_START,
        "RANGE_END": defaults.RANGE_END,
        "PERIOD_START": defaults.PERIOD_START,
        "PERIOD_END": defaults.PERIOD_END,
        "SKU_KEY_LIST": ", ".join(keys) if keys else "NULL",
        "TOPIC_START_CONDITION": " OR ".join(
            f"(msg_partition = {int(p)} AND msg_offset >= {int(o)})" for p, o in sorted(defaults.TOPIC_START_OFFSETS.items())
        )
        or "FALSE",
    }


def names() -> list:
    """Names of the queries that have a statement of their expected result."""
    return sorted(f[:-4] for f in os.listdir(SQL_FOLDER) if f.endswith(".sql"))


def statement(name: str) -> str:
    """The statement of the expected result of query ``name``, with default parameters filled in."""
    with open(os.path.join(SQL_FOLDER, f"{name}.sql"), encoding="utf-8") as f:
        return Template(f.read()).safe_substitute(_parameters())
