"""Reference SQL kept beside the jobs: DuckDB statements of what a query returns.

Each `<query>.sql` file sits next to the module holding the query and reads views named after
the input tables; another file's name in braces stands for its statement. Tests run it as an independent check of the Spark plan.
"""

from __future__ import annotations

import re
from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_SHORT = "SELECT layer, table_name, column_name, rule, failures, passed FROM results"
# What each rule query selects from the shared results of rule_results.sql.
RULE_SELECTIONS = {
    "check_not_null": "SELECT * FROM results WHERE rule = 'not_null'",
    "check_unique": "SELECT * FROM results WHERE rule = 'unique'",
    "check_silver_layer": "SELECT * FROM results WHERE layer = 'silver'",
    "check_gold_layer": "SELECT * FROM results WHERE layer = 'gold'",
    "test_all_layers": "SELECT * FROM results",
    "refresh_silver_layer": f"{_SHORT} WHERE layer = 'silver'",
    "refresh_gold_layer": f"{_SHORT} WHERE layer = 'gold'",
    # Gold results only when every Silver rule passed.
    "full_refresh": f"{_SHORT} WHERE layer = 'silver' OR (layer = 'gold' AND NOT EXISTS ("
                    "SELECT 1 FROM results WHERE layer = 'silver' AND NOT passed))",
}


def reference_sql_path(name: str) -> Path:
    matches = sorted(_ROOT.glob(f"**/{name}.sql"))
    if len(matches) != 1:
        raise KeyError(f"expected one reference SQL file for {name!r}, found {len(matches)}")
    return matches[0]


def reference_sql(name: str) -> str:
    if name in RULE_SELECTIONS:
        shared = reference_sql_path("rule_results").read_text()
        return shared.removesuffix("SELECT * FROM results\n") + RULE_SELECTIONS[name]
    text = reference_sql_path(name).read_text()
    return re.sub(r"\{([a-z_]{3,})\}", lambda other: f"\n{reference_sql(other[1])}\n", text)


def reference_sql_names() -> list[str]:
    return sorted({p.stem for p in _ROOT.glob("**/*.sql")} - {"rule_results"} | set(RULE_SELECTIONS))
