-- One finding per row and mandatory field that is NULL.
WITH f AS (
  SELECT DISTINCT 'po_versions' AS table_name, po_version_id AS row_id, field_name FROM po_versions,
    (VALUES ('po_id'), ('supplier_id'), ('amendment_version'), ('order_date'), ('order_status'), ('effective_at'))
      v(field_name)
  WHERE (field_name = 'po_id' AND po_id IS NULL) OR (field_name = 'supplier_id' AND supplier_id IS NULL)
     OR (field_name = 'amendment_version' AND amendment_version IS NULL)
     OR (field_name = 'order_date' AND order_date IS NULL) OR (field_name = 'order_status' AND order_status IS NULL)
     OR (field_name = 'effective_at' AND effective_at IS NULL)
  UNION ALL
  SELECT DISTINCT 'po_line_versions', line_version_id, field_name FROM po_line_versions,
    (VALUES ('po_line_id'), ('product_id'), ('site_id'), ('ordered_quantity'), ('need_date'), ('line_status'),
            ('base_quantity')) v(field_name)
  WHERE (field_name = 'po_line_id' AND po_line_id IS NULL) OR (field_name = 'product_id' AND product_id IS NULL)
     OR (field_name = 'site_id' AND site_id IS NULL) OR (field_name = 'ordered_quantity' AND ordered_quantity IS NULL)
     OR (field_name = 'need_date' AND need_date IS NULL) OR (field_name = 'line_status' AND line_status IS NULL)
     OR (field_name = 'base_quantity' AND base_quantity IS NULL)
  UNION ALL
  SELECT DISTINCT 'delivery_schedules', schedule_id, field_name FROM delivery_schedules,
    (VALUES ('po_line_id'), ('scheduled_quantity')) v(field_name)
  WHERE (field_name = 'po_line_id' AND po_line_id IS NULL)
     OR (field_name = 'scheduled_quantity' AND scheduled_quantity IS NULL)
  UNION ALL
  SELECT DISTINCT 'receipt_transactions', receipt_id, field_name FROM receipt_transactions,
    (VALUES ('po_line_id'), ('posted_at'), ('base_quantity')) v(field_name)
  WHERE (field_name = 'po_line_id' AND po_line_id IS NULL) OR (field_name = 'posted_at' AND posted_at IS NULL)
     OR (field_name = 'base_quantity' AND base_quantity IS NULL)
  UNION ALL
  SELECT DISTINCT 'inventory_snapshots', snapshot_id, field_name FROM inventory_snapshots,
    (VALUES ('snapshot_at'), ('available_quantity')) v(field_name)
  WHERE (field_name = 'snapshot_at' AND snapshot_at IS NULL)
     OR (field_name = 'available_quantity' AND available_quantity IS NULL)
  UNION ALL
  SELECT DISTINCT 'demand_requirements', requirement_id, field_name FROM demand_requirements,
    (VALUES ('required_date'), ('required_quantity')) v(field_name)
  WHERE (field_name = 'required_date' AND required_date IS NULL)
     OR (field_name = 'required_quantity' AND required_quantity IS NULL)
)
SELECT table_name, row_id, field_name FROM f
