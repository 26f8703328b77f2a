"""DuckDB SQL fragments shared by the ``*_SQL`` statements in the query modules."""

from __future__ import annotations

NUMBER_SQL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def is_valid_sql(vector: str) -> str:
    """Build a SQL predicate that checks whether a vector is non-empty and finite."""
    finite_values = f"list_filter({vector}, lambda x: isfinite(x))"
    return (
        f"coalesce(len({vector}) > 0 AND len({finite_values}) = len({vector}), false)"
    )


def elementwise_sql(left: str, operator: str, right: str) -> str:
    """Build SQL that applies ``operator`` element-wise, zero-padding the shorter vector."""
    component = f"coalesce(z[1], 0) {operator} coalesce(z[2], 0)"
    return f"list_transform(list_zip({left}, {right}), lambda z: {component})"


def distance_sql(left: str, right: str) -> str:
    """Build SQL for the Euclidean distance, zero-padding the shorter vector."""
    max_dim = f"greatest(len({left}), len({right}))"
    return f"list_distance(list_resize({left}, {max_dim}, 0), list_resize({right}, {max_dim}, 0))"


def random_draw_sql(row_id: str) -> str:
    """Build SQL for a row's deterministic stage 1 random draw, using the default seed."""
    return f"(('0x' || left(md5('42:1:' || {row_id}), 13))::BIGINT / pow(2, 52))"


def screened_sql(matches: str) -> str:
    """Build the screening query over points joined to their nearest center and model cost."""
    return f"""
        SELECT point_id, model_key, is_candidate, if(is_candidate, NULL, center_id) AS center_id,
               distance
        FROM (SELECT *, CASE WHEN distance IS NOT NULL AND isfinite(cost) AND cost > 0
                             THEN {random_draw_sql("point_id")} <= sqrt(distance * distance / cost)
                             ELSE true END AS is_candidate
              FROM {matches})
    """


# Shared input CTEs. Append either a SELECT, or a comma and additional CTEs.
WITH_INPUTS_SQL = rf"""
WITH valid_points AS (
    SELECT DISTINCT model_key, point_id, features, batch_no FROM points
    WHERE model_key IS NOT NULL AND {is_valid_sql("features")}
), centers AS (
    SELECT * FROM saved_centers WHERE {is_valid_sql("center")}
), feed AS (
    SELECT DISTINCT * FROM center_feed WHERE {is_valid_sql("center")}
), matches AS (
    SELECT p.*, c.center_id, c.center, {distance_sql("features", "center")} AS distance
    FROM valid_points p LEFT JOIN centers c USING (model_key)
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY distance, center_id) = 1
), parsed_lines AS (
    SELECT * EXCLUDE (numbers), CASE WHEN {is_valid_sql("numbers")} THEN numbers END AS features
    FROM (
        SELECT *, list_transform(
            string_split(rtrim(line, ','), ','),
            lambda f: CASE WHEN regexp_full_match(f, '[ \t]*{NUMBER_SQL}[ \t]*')
                           THEN try_cast(f AS DOUBLE) END
        ) AS numbers
        FROM vector_lines
    )
), snapshot_texts AS (
    SELECT DISTINCT line_id, line, regexp_extract(line, '(?s)\[(\[.*?\])\]', 1) AS body,
           regexp_extract(line, '(?s)\[\[.*?\]\](.*)', 1) AS rest
    FROM report_log
), snapshots AS (
    SELECT line_id, centers,
           try_strptime(left(line, 23), '%Y-%m-%d %H:%M:%S,%g') AS snapshot_ts,
           regexp_extract_all(line, '(?s) - (.*?): ', 1)[1] AS gauge,
           CASE WHEN len(listed) = len(centers) AND list_count(listed) = len(listed)
                THEN listed END AS weights
    FROM (
        SELECT *,
               list_transform(regexp_extract_all(body, '\[(.*?)\]', 1),
                              lambda v: try_cast(string_split(v, ',') AS DOUBLE[])) AS centers,
               try_cast(string_split(regexp_extract(rest, '^ \[([-+0-9, ]+)\]', 1), ',')
                        AS BIGINT[]) AS listed
        FROM snapshot_texts
        WHERE regexp_full_match(',' || body, '( *, *\[ *{NUMBER_SQL} *(, *{NUMBER_SQL} *)*\])+')
    )
    WHERE {is_valid_sql("flatten(centers)")}
)"""

# Two additional CTEs that compute the initial cost. Requires a preceding ``seeds`` CTE.
INITIAL_COST_CTES_SQL = f"""seed_distances AS (
    SELECT model_key, list(distance * distance / 2 ORDER BY distance) AS halves
    FROM (SELECT a.model_key, {distance_sql("a.center", "b.center")} AS distance
          FROM seeds a JOIN seeds b ON a.model_key = b.model_key AND a.center_id < b.center_id)
    GROUP BY model_key
), first_costs AS (
    SELECT model_key, nullif(list_sum(halves[:10]), 0) AS smallest,
           list_sum(list_filter(halves, lambda h: h > 0)[:10]) AS positive,
           coalesce(smallest, positive, 1e-9) AS first_cost
    FROM seed_distances
)"""
