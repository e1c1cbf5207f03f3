"""Reference implementations of the jobs in DuckDB SQL, not optimized for scale.

The statements in each package's `sql` folder serve as concise specifications and independent test oracles.
Each file contains one SELECT over the landing tables and any other SQL files it lists as dependencies
after `-- uses:`. Macros such as `<<instant x>>` expand to the expressions in `SQL_MACROS`.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_SPACE = r"[\t-\r\x{85}\p{Z}]"
_TRIMMED = rf"regexp_replace(@, '^{_SPACE}+|{_SPACE}+$', '', 'g')"
_DECIMAL = rf"regexp_extract({_TRIMMED}, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')"
_TIME = (
    rf"^{_SPACE}*(\d{{4}}-\d\d-\d\d)"
    rf"(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?)(?:Z|([+-])(\d\d)(?::([0-5]\d))?)?)?{_SPACE}*$"
)

SQL_MACROS = {
    "trimmed": _TRIMMED,
    "finite": "CASE WHEN isfinite(@) THEN @ END",
    "utc": "make_timestamp(epoch_us(@))",
    "number": f"list_filter([try_cast({_DECIMAL} AS DOUBLE)], lambda n: isfinite(n))[1]",
    "whole": (
        f"try_cast(list_filter([try_cast({_DECIMAL} AS DECIMAL(38, 19))], lambda n: n = floor(n))[1] AS BIGINT)"
    ),
    "lines": r"list_filter(regexp_split_to_array(regexp_replace(@, '^\x{FEFF}', ''), '\r?\n'), lambda l: l <> '')",
    "instant": (
        f"list_transform([regexp_extract(@, '{_TIME}', ['date', 'clock', 'sign', 'hours', 'minutes'])], "
        "lambda t: try_cast(trim(t.date || ' ' || t.clock) AS TIMESTAMP) - to_minutes("
        "(t.sign || '1')::INT * (('0' || t.hours)::INT * 60 + ('0' || t.minutes)::INT)))[1]"
    ),
}


def load_statement(name: str) -> str:
    """Load the named SQL file and expand it into a self-contained statement."""
    return expand_sql(_find_sql_files()[name].read_text(encoding="utf-8"))


def expand_sql(sql: str) -> str:
    """Make a SELECT self-contained by prepending its dependencies as CTEs and expanding macros."""
    ctes: dict[str, str] = {}

    def collect_dependencies(text: str) -> None:
        for dependency_list in re.findall(r"^-- uses: (.+)$", text, re.MULTILINE):
            for name in dependency_list.split(", "):
                dependency_sql = _find_sql_files()[name].read_text(encoding="utf-8")
                collect_dependencies(dependency_sql)
                ctes.setdefault(name, dependency_sql)

    collect_dependencies(sql)
    if ctes:
        definitions = ",\n".join(f"{name} AS (\n{text})" for name, text in ctes.items())
        sql = f"WITH {definitions}\nSELECT * FROM (\n{sql})"
    return re.sub(
        r"<<(\w+) (.+?)>>",
        lambda match: SQL_MACROS[match[1]].replace("@", match[2]),
        sql,
    )


def names() -> list[str]:
    return sorted(_find_sql_files())


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
