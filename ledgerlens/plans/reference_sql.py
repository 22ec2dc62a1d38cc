"""Reference SQL (DuckDB dialect) restating what a job computes.

``sql/model.sql`` defines the model relations as common table expressions
over the raw feed tables; ``sql/<name>.sql`` selects one job's result from
them.  Tests run both engines over the same feed tables and compare.
"""

from __future__ import annotations

from importlib import resources

FEED_TABLES = ("customer_feed", "product_enrollment_feed", "crm_interaction_feed", "transaction_history_feed")


def _read(name: str) -> str:
    return resources.files("ledgerlens.plans").joinpath("sql", f"{name}.sql").read_text()


def names() -> list[str]:
    folder = resources.files("ledgerlens.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and p.name != "model.sql")


def with_model(query: str) -> str:
    """Prefix a SELECT (or a WITH list) over the model relations with the
    model's common table expressions."""
    model = _read("model").rstrip()
    query = query.strip()
    if query.upper().startswith("WITH"):
        return f"{model},\n{query[4:].lstrip()}"
    return f"{model}\n{query}"


def reference_sql(name: str) -> str:
    """Complete DuckDB query for job ``name``."""
    return with_model(_read(name))
