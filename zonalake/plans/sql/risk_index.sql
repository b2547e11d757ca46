-- Flood risk: product of the three factors over the largest product of the
-- same unit kind, ranked within the kind. Views: risk_factors.
WITH p AS (
    SELECT unit_id, unit_kind, vulnerability * hazard * exposure AS product FROM risk_factors
),
r AS (
    SELECT unit_id, unit_kind,
           CASE WHEN max(product) OVER (PARTITION BY unit_kind) = 0 THEN 0
                ELSE product / max(product) OVER (PARTITION BY unit_kind) END AS risk
    FROM p
)
SELECT unit_id, unit_kind, risk, CAST(rank() OVER (PARTITION BY unit_kind ORDER BY risk DESC) AS INTEGER) AS rank
FROM r
