-- with: _decisions, _episodes, _line_exposure
-- Urgent cases and candidate lines of sites 1 to 3 whose line key, supplier or product mentions "co", ranked per queue.
, latest_product AS (
  SELECT * FROM (SELECT product_id, description, row_number() OVER (PARTITION BY product_id
      ORDER BY effective_from DESC NULLS LAST, product_version_id DESC NULLS LAST) AS rn FROM product_versions) WHERE rn = 1
), found AS (
  SELECT l.po_line_id
  FROM lx_l l LEFT JOIN lx_h h ON h.po_id = l.po_id LEFT JOIN latest_product p ON p.product_id = l.product_id
  WHERE contains(lower(l.canonical_line_key), 'co') OR contains(lower(h.supplier_name), 'co')
     OR contains(lower(p.description), 'co')
)
SELECT 'exception' AS queue, episode_id AS item_id,
       CAST(row_number() OVER (ORDER BY candidate_score DESC NULLS LAST, opened_at DESC, episode_id) AS INTEGER) AS queue_rank
FROM episodes
WHERE current_state IN ('open', 'assigned', 'investigating', 'action_agreed', 'monitoring', 'resolved')
  AND severity IN ('high', 'critical') AND site_id IN (1, 2, 3) AND po_line_id IN (SELECT po_line_id FROM found)
UNION ALL
SELECT 'candidate', po_line_id,
       CAST(row_number() OVER (ORDER BY score DESC, residual_value_aud DESC NULLS LAST, po_line_id) AS INTEGER)
FROM decisions
WHERE disposition = 'opening-eligible-no-workflow' AND linked_episode_id IS NULL AND site_id IN (1, 2, 3)
  AND po_line_id IN (SELECT po_line_id FROM found)
