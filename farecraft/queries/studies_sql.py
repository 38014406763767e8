"""DuckDB SQL for the queries in ``studies`` that do not require a fitted model."""

from farecraft.queries.pricing_sql import RECOMMENDED_CELLS, ZONE_TIERS


def build_curves_sql(scenarios_sql: str) -> str:
    """Build SQL for the revenue curves of a scenario table keyed by study and segment."""
    return f"""
    WITH elasticities AS (
        SELECT * EXCLUDE (eps), unnest(eps) AS eps, unnest(range(len(eps))) AS eps_position
        FROM ({scenarios_sql}))
    SELECT study_id, zone_seg, rush_seg, eps_position::INTEGER AS eps_position,
           i::INTEGER AS factor_position, eps,
           if(i = factor_points - 1, factor_hi,
              i * ((factor_hi - factor_lo) / (factor_points - 1)) + factor_lo) AS factor,
           pow(factor, 1 + eps) AS revenue_multiplier
    FROM (SELECT *, unnest(range(factor_points)) AS i FROM elasticities)"""


def build_factor_selection_sql(scenarios_sql: str) -> str:
    """Build SQL selecting the factor with the best worst-case revenue per study and segment."""
    return f"""
    WITH offers AS (
        SELECT study_id, zone_seg, rush_seg, factor_position, factor,
               min(revenue_multiplier) AS worst
        FROM ({build_curves_sql(scenarios_sql)}) GROUP BY ALL),
    folded AS (
        SELECT study_id, zone_seg, rush_seg, list_reduce(
                   list(struct_pack(factor, worst) ORDER BY factor_position),
                   lambda held, offer: if(
                       offer.worst > held.worst
                       OR (abs(offer.worst - held.worst) <= 1e-8 + 1e-5 * held.worst
                           AND abs(offer.factor - 1) < abs(held.factor - 1)),
                       offer, held)) AS best
        FROM offers GROUP BY study_id, zone_seg, rush_seg)
    SELECT study_id, zone_seg, rush_seg, best.factor AS factor_robust,
           best.worst AS worst_case_multiplier
    FROM folded"""


CURRENT_SCENARIOS = """
    SELECT study_id, zone_seg, rush_seg, scenario_id, eps, revised_at,
           count(*) OVER (PARTITION BY study_id, zone_seg, rush_seg) AS revisions
    FROM (SELECT DISTINCT * FROM elasticity_scenarios)
    WHERE zone_seg IN ('core', 'mid', 'outer') AND rush_seg IN (0, 1)
      AND len(eps) > 0 AND len([e FOR e IN eps IF isfinite(e)]) = len(eps)
    QUALIFY row_number() OVER (PARTITION BY study_id, zone_seg, rush_seg
                               ORDER BY revised_at DESC NULLS LAST, scenario_id DESC) = 1"""

VALIDATE_STUDIES = f"""
    WITH filled AS (
        SELECT study_id,
               CASE WHEN factor_lo IS NULL THEN 0.8 WHEN isfinite(factor_lo) THEN factor_lo END
                   AS factor_lo,
               CASE WHEN factor_hi IS NULL THEN 1.2 WHEN isfinite(factor_hi) THEN factor_hi END
                   AS factor_hi,
               coalesce(factor_points, 21) AS factor_points,
               coalesce(core_max_rank, 30) AS core_max_rank,
               coalesce(mid_max_rank, 100) AS mid_max_rank, coalesce(min_trips, 20) AS min_trips,
               coalesce(segments, 0)::INTEGER AS segments
        FROM pricing_studies
        LEFT JOIN (SELECT study_id, count(*) AS segments FROM ({CURRENT_SCENARIOS}) GROUP BY ALL)
            USING (study_id))
    SELECT *, CASE WHEN factor_lo IS NULL OR factor_hi IS NULL OR factor_lo <= 0
                        OR factor_hi <= factor_lo OR factor_points NOT BETWEEN 2 AND 1001
                        THEN 'bad_grid'
                   WHEN core_max_rank < 0 OR mid_max_rank < core_max_rank THEN 'bad_tiers'
                   WHEN segments < 6 THEN 'missing_segment' ELSE 'ok' END AS status
    FROM filled"""

RUNNABLE_STUDIES = f"SELECT * FROM ({VALIDATE_STUDIES}) WHERE status = 'ok'"

RUNNABLE_SCENARIOS = f"""
    SELECT * FROM ({RUNNABLE_STUDIES}) JOIN ({CURRENT_SCENARIOS}) USING (study_id)"""

SCENARIO_CURVES = build_curves_sql(RUNNABLE_SCENARIOS)

POLICY_SEGMENTS = f"""
    WITH scenarios AS ({RUNNABLE_SCENARIOS})
    SELECT study_id, zone_seg, rush_seg, array_to_string(eps, ',') AS eps_list, factor_robust,
           worst_case_multiplier
    FROM scenarios JOIN ({build_factor_selection_sql("FROM scenarios")}) USING (study_id, zone_seg, rush_seg)"""

POLICY_STRESS_TEST = f"""
    WITH outcomes AS (
        SELECT study_id, trips, [pow(factor_robust, 1 + e) FOR e IN scenarios.eps] AS multipliers
        FROM ({RUNNABLE_SCENARIOS}) AS scenarios
        LEFT JOIN ({RECOMMENDED_CELLS}) USING (zone_seg, rush_seg))
    SELECT study_id, weighted_avg((list_min(multipliers) - 1) * 100, trips) AS worst_uplift_pct,
           weighted_avg((list_max(multipliers) - 1) * 100, trips) AS best_uplift_pct,
           coalesce(sum(trips) FILTER (list_min(multipliers) < 1 - 1e-9), 0)::BIGINT
               AS trips_at_risk
    FROM outcomes GROUP BY study_id"""

ZONE_FACTOR_CONSENSUS = f"""
    WITH zones AS (
        SELECT pulocationid, zone_rank, unnest([0, 1]) AS rush_seg
        FROM ({ZONE_TIERS}) WHERE zone_rank IS NOT NULL),
    opinions AS (
        SELECT pulocationid, rush_seg, study_id,
               CASE WHEN zone_rank <= core_max_rank THEN 'core'
                    WHEN zone_rank <= mid_max_rank THEN 'mid' END AS zone_seg
        FROM zones LEFT JOIN ({RUNNABLE_STUDIES}) ON true)
    SELECT pulocationid, rush_seg, count(*) FILTER (factor_robust - 1 > 1e-9) AS studies_raise,
           count(*) FILTER (abs(factor_robust - 1) <= 1e-9) AS studies_hold,
           count(*) FILTER (1 - factor_robust > 1e-9) AS studies_cut,
           count(study_id) FILTER (zone_seg IS NULL) AS studies_outer,
           avg(factor_robust) AS mean_factor
    FROM opinions LEFT JOIN ({POLICY_SEGMENTS}) USING (study_id, zone_seg, rush_seg)
    GROUP BY ALL"""
