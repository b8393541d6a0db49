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
), totals AS (
  SELECT extract, count(*) AS total FROM keys GROUP BY extract
), counts AS (
  SELECT extract, invoice_id, count(*) AS rows FROM keys WHERE invoice_id IS NOT NULL GROUP BY extract, invoice_id
), ranked AS (
  SELECT c.extract, CAST(row_number() OVER (PARTITION BY c.extract ORDER BY rows DESC, invoice_id) AS INTEGER) AS rank,
    c.invoice_id, c.rows, c.rows / t.total AS share
  FROM counts c JOIN totals t ON t.extract = c.extract
)
SELECT * FROM ranked WHERE rank <= 10
