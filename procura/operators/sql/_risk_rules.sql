-- with: _risk_features
-- Fragment: the twelve rules of every candidate in long form (CTE rules), with rule_order 1-12.
, rules AS (
  SELECT po_line_id, 1 AS rule_order, 'RPR-DLY-01' AS component_code, 'delivery' AS component_family,
         CASE WHEN confirmed_date IS NULL THEN 'unavailable'
              WHEN as_of_date > confirmed_date THEN 'triggered' ELSE 'available-not-triggered' END AS status,
         CASE WHEN confirmed_date IS NOT NULL AND as_of_date > confirmed_date THEN 30 ELSE 0 END AS gross,
         'DLY_OVERDUE' AS explanation
  FROM feat
  UNION ALL
  SELECT po_line_id, 2, 'RPR-DLY-02', 'delivery',
         CASE WHEN expected_receipt_date IS NULL THEN 'unavailable'
              WHEN expected_receipt_date - need_date >= 1 THEN 'triggered' ELSE 'available-not-triggered' END,
         CASE WHEN expected_receipt_date - need_date >= 4 THEN 20 WHEN expected_receipt_date - need_date >= 1 THEN 10
              ELSE 0 END,
         CASE WHEN expected_receipt_date IS NULL OR expected_receipt_date - need_date >= 4
              THEN 'DLY_ETA_AFTER_NEED_4PLUS' ELSE 'DLY_ETA_AFTER_NEED_1_3' END
  FROM feat
  UNION ALL
  SELECT po_line_id, 3, 'RPR-DLY-03', 'delivery', 'unavailable', 0, 'SIG_LT_BASELINE_UNAVAILABLE' FROM feat
  UNION ALL
  SELECT po_line_id, 4, 'RPR-INV-01', 'inventory',
         CASE WHEN inv_missing THEN 'unavailable' WHEN pab < 0 THEN 'triggered' ELSE 'available-not-triggered' END,
         CASE WHEN NOT inv_missing AND pab < 0 THEN 25 ELSE 0 END, 'INV_STOCKOUT_BEFORE_RECEIPT'
  FROM feat
  UNION ALL
  SELECT po_line_id, 5, 'RPR-INV-02', 'inventory',
         CASE WHEN inv_missing THEN 'unavailable'
              WHEN pab < 0 AND abs(pab) >= 0.25 * greatest(residual_quantity, 1) THEN 'triggered'
              ELSE 'available-not-triggered' END,
         CASE WHEN NOT inv_missing AND pab < 0 AND abs(pab) >= 0.25 * greatest(residual_quantity, 1) THEN 5 ELSE 0 END,
         'INV_SHORTFALL_MATERIAL'
  FROM feat
  UNION ALL
  SELECT po_line_id, 6, 'RPR-VIS-01', 'visibility_data',
         CASE WHEN residual_quantity > 0 AND need_date - as_of_date BETWEEN 0 AND 7 AND confirmed_date IS NULL
                   AND expected_receipt_date IS NULL THEN 'triggered' ELSE 'available-not-triggered' END,
         CASE WHEN residual_quantity > 0 AND need_date - as_of_date BETWEEN 0 AND 7 AND confirmed_date IS NULL
                   AND expected_receipt_date IS NULL THEN 15 ELSE 0 END,
         'VIS_CONFIRMATION_MISSING_NEAR_NEED'
  FROM feat
  UNION ALL
  SELECT po_line_id, 7, 'RPR-DAT-01', 'visibility_data',
         CASE WHEN stale OR available_quantity IS NULL OR demand_unavailable THEN 'triggered'
              ELSE 'available-not-triggered' END,
         CASE WHEN (stale OR available_quantity IS NULL OR demand_unavailable)
                   AND need_date - as_of_date BETWEEN 0 AND 7 THEN 15
              WHEN stale OR available_quantity IS NULL OR demand_unavailable THEN 5 ELSE 0 END,
         'DAT_CORE_COVERAGE_UNAVAILABLE'
  FROM feat
  UNION ALL
  SELECT po_line_id, 8, 'RPR-SUP-01', 'supplier',
         CASE WHEN otif_count IS NULL OR otif_count < 20 THEN 'unavailable'
              WHEN otif_rate < 0.85 THEN 'triggered' ELSE 'available-not-triggered' END,
         CASE WHEN otif_count >= 20 AND otif_rate < 0.85 THEN 15 ELSE 0 END, 'SUP_OTIF_BELOW_85'
  FROM feat
  UNION ALL
  SELECT po_line_id, 9, 'RPR-SUP-02', 'supplier',
         CASE WHEN NOT coalesce(recent_count >= 8 AND prior_count >= 12, false) THEN 'unavailable'
              WHEN prior_rate - recent_rate >= 0.10 AND recent_rate < 0.90 THEN 'triggered'
              ELSE 'available-not-triggered' END,
         CASE WHEN coalesce(recent_count >= 8 AND prior_count >= 12, false)
                   AND prior_rate - recent_rate >= 0.10 AND recent_rate < 0.90 THEN 5 ELSE 0 END,
         'SUP_OTIF_DETERIORATING'
  FROM feat
  UNION ALL
  SELECT po_line_id, 10, 'RPR-CON-01', 'consequence',
         CASE WHEN criticality IS NULL THEN 'invalid'
              WHEN replace(lower(trim(criticality)), '_', '-') IN ('service-critical', 'production-critical')
                THEN 'triggered' ELSE 'available-not-triggered' END,
         CASE WHEN replace(lower(trim(criticality)), '_', '-') IN ('service-critical', 'production-critical')
              THEN 5 ELSE 0 END,
         'CON_ITEM_CRITICAL'
  FROM feat
  UNION ALL
  SELECT po_line_id, 11, 'RPR-CON-02', 'consequence',
         CASE WHEN residual_value_aud IS NULL THEN 'invalid' WHEN residual_value_aud >= 50000 THEN 'triggered'
              ELSE 'available-not-triggered' END,
         CASE WHEN residual_value_aud >= 150000 THEN 10 WHEN residual_value_aud >= 50000 THEN 5 ELSE 0 END,
         CASE WHEN residual_value_aud >= 150000 THEN 'CON_VALUE_VERY_HIGH' ELSE 'CON_VALUE_HIGH' END
  FROM feat
  UNION ALL
  SELECT po_line_id, 12, 'RPR-MIT-01', 'mitigation', 'available-not-triggered', 0, 'MIT_FULL_COVERAGE_APPROVED'
  FROM feat
), capped AS (
  SELECT r.*,
         CASE r.component_family WHEN 'delivery' THEN 40 WHEN 'inventory' THEN 30 WHEN 'visibility_data' THEN 15
              WHEN 'supplier' THEN 15 WHEN 'consequence' THEN 15 END AS cap,
         coalesce(sum(r.gross) OVER (PARTITION BY r.po_line_id, r.component_family ORDER BY r.rule_order
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier
  FROM rules r
), applied AS (
  SELECT *, CASE WHEN cap IS NULL THEN gross ELSE least(gross, greatest(cap - earlier, 0)) END AS applied_points
  FROM capped
), scored AS (
  SELECT po_line_id, least(greatest(sum(applied_points), 0), 100) AS score,
         count(*) FILTER (WHERE status IN ('unavailable', 'invalid')) AS missing,
         bool_or(rule_order = 10 AND status = 'triggered') AS critical
  FROM applied GROUP BY po_line_id
)
