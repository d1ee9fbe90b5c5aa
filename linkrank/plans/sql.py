"""DuckDB SQL building blocks for the check queries that test the jobs.

The check queries restate each job's result in plain SQL over the same
input tables (registered as views under their table names); tests run them
in DuckDB and compare. They are not used by the jobs themselves.
"""

from __future__ import annotations

# Pieces of every dump line, split at runs of ASCII whitespace (RE2 syntax).
TOKENS_CTE = r"""tok AS (
  SELECT line_id, file_name, regexp_split_to_array(value, '[ \t\n\r\x0B\f]+') AS t
  FROM triple_lines
)"""

# Lines that give a triple, and the distinct link set.
TRIPLES_CTE = TOKENS_CTE + r""",
trip AS (
  SELECT line_id, file_name, t[1] AS subject, t[2] AS predicate, t[3] AS object
  FROM tok WHERE len(t) >= 3
),
e AS (SELECT DISTINCT subject AS src, object AS dst FROM trip),
d AS (SELECT src, count(*) AS deg FROM e GROUP BY src)"""


def rank_ctes(rounds: int, edges: str = "e", degrees: str = "d", prefix: str = "r") -> str:
    """CTEs {prefix}0 .. {prefix}{rounds} of the fixed-round ranking rule over ``edges``."""
    parts = [f"{prefix}0 AS (SELECT src AS url, 1.0::DOUBLE AS rank FROM {degrees})"]
    for k in range(1, rounds + 1):
        parts.append(
            f"{prefix}{k} AS (SELECT x.dst AS url, 0.15 + 0.85 * sum(r.rank / y.deg) AS rank "
            f"FROM {edges} x JOIN {degrees} y ON y.src = x.src JOIN {prefix}{k - 1} r ON r.url = x.src "
            f"GROUP BY x.dst)"
        )
    return ",\n".join(parts)


def ranked_sql(rounds: int) -> str:
    """``(url, rank)`` after ``rounds`` rounds over all of triple_lines."""
    return f"WITH {TRIPLES_CTE},\n{rank_ctes(rounds)}\nSELECT url, rank FROM r{rounds}"
