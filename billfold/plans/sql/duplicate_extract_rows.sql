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
)
SELECT extract, src_file, src_line, max(invoice_id) AS invoice_id, count(*) AS copies
FROM keys GROUP BY extract, src_file, src_line HAVING count(*) > 1
