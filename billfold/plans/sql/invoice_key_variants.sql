WITH keys AS (
SELECT 'invoice_stats' AS extract, InvoiceNumber AS invoice_id, src_file, src_line, extracted_at FROM invoice_stats
UNION ALL
SELECT 'outbound_usage' AS extract, invoice_id AS invoice_id, src_file, src_line, extracted_at FROM outbound_usage
UNION ALL
SELECT 'inbound_usage' AS extract, invoice_id AS invoice_id, src_file, src_line, extracted_at FROM inbound_usage
UNION ALL
SELECT 'directory_usage' AS extract, invoice_id AS invoice_id, src_file, src_line, extracted_at FROM directory_usage
UNION ALL
SELECT 'calling_card_usage' AS extract, invoice_id AS invoice_id, src_file, src_line, extracted_at FROM calling_card_usage
UNION ALL
SELECT 'ring_to_usage' AS extract, invoice_id AS invoice_id, src_file, src_line, extracted_at FROM ring_to_usage
UNION ALL
SELECT 'nonusage_charges' AS extract, invoice_id AS invoice_id, src_file, src_line, extracted_at FROM nonusage_charges
), orphans AS (
  SELECT extract, invoice_id AS raw_key, count(*) AS rows
  FROM keys WHERE invoice_id IS NOT NULL AND invoice_id NOT IN (SELECT invoice_no FROM invoice_register)
  GROUP BY extract, invoice_id
)
SELECT o.extract, o.raw_key, r.invoice_no AS register_key, o.rows
FROM orphans o JOIN invoice_register r
  ON translate(trim(o.raw_key, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
   = translate(trim(r.invoice_no, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
