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
), distinct_rows AS (
  SELECT DISTINCT extract, invoice_id, src_file, src_line, extracted_at FROM keys WHERE invoice_id IS NOT NULL
), prior AS (
  SELECT *, max(extracted_at) OVER (PARTITION BY extract, invoice_id ORDER BY src_file, src_line
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM distinct_rows
)
SELECT extract, invoice_id, src_file, src_line, extracted_at, prior_max FROM prior WHERE extracted_at < prior_max
