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
), both_keys AS (
  SELECT extract, invoice_id FROM keys
  UNION ALL SELECT 'invoice_register', invoice_no FROM invoice_register
)
SELECT invoice_id, bool_or(extract = 'invoice_register') AS in_register,
  bool_or(extract = 'invoice_stats') AS in_stats,
  bool_or(extract = 'outbound_usage') AS in_outbound,
  bool_or(extract = 'inbound_usage') AS in_inbound,
  bool_or(extract = 'directory_usage') AS in_directory,
  bool_or(extract = 'calling_card_usage') AS in_calling_card,
  bool_or(extract = 'ring_to_usage') AS in_ring_to,
  bool_or(extract = 'nonusage_charges') AS in_nonusage,
  CAST(CASE WHEN bool_or(extract = 'invoice_stats') THEN 0 ELSE 1 END + CASE WHEN bool_or(extract = 'outbound_usage') THEN 0 ELSE 1 END + CASE WHEN bool_or(extract = 'inbound_usage') THEN 0 ELSE 1 END + CASE WHEN bool_or(extract = 'directory_usage') THEN 0 ELSE 1 END + CASE WHEN bool_or(extract = 'calling_card_usage') THEN 0 ELSE 1 END + CASE WHEN bool_or(extract = 'ring_to_usage') THEN 0 ELSE 1 END + CASE WHEN bool_or(extract = 'nonusage_charges') THEN 0 ELSE 1 END AS INTEGER) AS sections_missing
FROM both_keys WHERE invoice_id IS NOT NULL GROUP BY invoice_id
