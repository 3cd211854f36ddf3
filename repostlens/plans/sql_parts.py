"""Shared fragments of the DuckDB SQL texts that restate query results."""

# Valid edge lines: exactly two comma-separated fields, each trimmed of spaces,
# tabs, CR and LF, made of ASCII digits, valued 1 .. 2^63-1. First the author.
EDGES_CTE = r"""
parsed_lines AS (
  SELECT line_no,
         TRY_CAST(regexp_extract(line, '^[ \t\r\n]*([0-9]+)[ \t\r\n]*,[ \t\r\n]*([0-9]+)[ \t\r\n]*$', 2) AS BIGINT) AS src,
         TRY_CAST(regexp_extract(line, '^[ \t\r\n]*([0-9]+)[ \t\r\n]*,[ \t\r\n]*([0-9]+)[ \t\r\n]*$', 1) AS BIGINT) AS dst
  FROM edge_lines
),
e AS (SELECT line_no, src, dst FROM parsed_lines WHERE src > 0 AND dst > 0)"""

# Edges of the post archive: one per distinct repost post id.
ARCHIVE_EDGES_CTE = r"""
e AS (
  SELECT DISTINCT id AS post_id, "user".id AS src, reposted_status."user".id AS dst
  FROM post_archive
  WHERE reposted_status."user".id IS NOT NULL
)"""


def id_value(expr: str) -> str:
    """SQL for a strictly parsed id line: a BIGINT, or NULL when invalid."""
    digits = rf"regexp_extract({expr}, '^[ \t\r\n]*([0-9]+)[ \t\r\n]*$', 1)"
    return f"(CASE WHEN TRY_CAST({digits} AS BIGINT) > 0 THEN TRY_CAST({digits} AS BIGINT) END)"


DEGREES_CTE = """
degs AS (
  SELECT id, sum(is_in)::BIGINT AS in_degree, sum(is_out)::BIGINT AS out_degree FROM (
    SELECT src AS id, 0 AS is_in, 1 AS is_out FROM e
    UNION ALL
    SELECT dst AS id, 1 AS is_in, 0 AS is_out FROM e
  ) GROUP BY id
)"""


def pagerank_ctes(rounds: int = 10, reset: float = 0.1) -> str:
    """CTEs v, w, r0 .. r<rounds> and pr (scaled scores) over the edge CTE ``e``."""
    parts = [
        "v AS (SELECT src AS id FROM e UNION SELECT dst AS id FROM e)",
        "w AS (SELECT src, dst, count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY src) AS share "
        "FROM e GROUP BY src, dst)",
        "r0 AS MATERIALIZED (SELECT id, 1.0::DOUBLE AS r FROM v)",
    ]
    for i in range(1, rounds + 1):
        parts.append(
            f"r{i} AS MATERIALIZED (SELECT v.id, {reset} + {1 - reset} * coalesce(c.s, 0.0) AS r FROM v "
            f"LEFT JOIN (SELECT w.dst, sum(p.r * w.share) AS s FROM w JOIN r{i - 1} p ON w.src = p.id "
            f"GROUP BY w.dst) c ON c.dst = v.id)"
        )
    parts.append(
        f"pr AS (SELECT id, r * (SELECT count(*) FROM r{rounds}) / (SELECT sum(r) FROM r{rounds}) "
        f"AS pagerank FROM r{rounds})"
    )
    return ",\n".join(parts)


def ranked_cte(top: int = 1000) -> str:
    """CTE ``ranked`` over ``pr``: the ``top`` best scores numbered from 1, ties by id."""
    return (
        "ranked AS (SELECT * FROM (SELECT row_number() OVER (ORDER BY round(pagerank, 9) DESC, id) "
        f"AS rank, id, pagerank FROM pr) WHERE rank <= {top})"
    )


def band_cte(keep: int = 700) -> str:
    """CTE ``band`` over ``ranked``: the lowest ``keep`` of the ranked rows."""
    return f"band AS (SELECT * FROM ranked WHERE rank > (SELECT count(*) FROM ranked) - {keep})"
