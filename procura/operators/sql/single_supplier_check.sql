-- Orders whose header versions name more than one supplier.
SELECT po_id, count(DISTINCT supplier_id) AS supplier_count, 'MULTI_SUPPLIER_PO' AS defect
FROM po_versions GROUP BY po_id HAVING count(DISTINCT supplier_id) > 1
