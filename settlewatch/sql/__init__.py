"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<query>.sql`` file reads the raw tables through two shared views,
``latest_trades`` and ``score_view``, which ``reference_sql`` puts in front.
The tests run the SQL over the same tables and compare it with the Spark job.
"""

from __future__ import annotations

from importlib import resources

# Current trade version and current score, as the Spark jobs define them.
SHARED_VIEWS = """
WITH latest_trades AS (
    SELECT * EXCLUDE (_rn), try_strptime(trade_date, '%Y-%m-%d')::DATE AS day
    FROM (SELECT *, row_number() OVER (PARTITION BY trade_reference ORDER BY received_at DESC) AS _rn FROM trades)
    WHERE _rn = 1
),
score_view AS (
    SELECT * EXCLUDE (_rn), try_strptime(trade_date, '%Y-%m-%d')::DATE AS day
    FROM (SELECT *, row_number() OVER (PARTITION BY trade_reference
                                       ORDER BY suspension_probability IS NULL, predicted_at DESC) AS _rn
          FROM predictions)
    WHERE _rn = 1
)
"""


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    body = resources.files(__package__).joinpath(f"{name}.sql").read_text().strip().rstrip(";")
    return f"{SHARED_VIEWS}\nSELECT * FROM (\n{body}\n) AS q"
