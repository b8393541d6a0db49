WITH long AS (
SELECT InvoiceNumber AS invoice_id, src_file, src_line, 1 AS field_no, 'CurrentGrossCharges' AS field, CurrentGrossCharges AS value FROM invoice_stats
UNION ALL
SELECT InvoiceNumber AS invoice_id, src_file, src_line, 2 AS field_no, 'DiscountsPromotionsFees' AS field, DiscountsPromotionsFees AS value FROM invoice_stats
UNION ALL
SELECT InvoiceNumber AS invoice_id, src_file, src_line, 3 AS field_no, 'Taxes' AS field, Taxes AS value FROM invoice_stats
UNION ALL
SELECT InvoiceNumber AS invoice_id, src_file, src_line, 4 AS field_no, 'CurrentNetCharges' AS field, CurrentNetCharges AS value FROM invoice_stats
UNION ALL
SELECT InvoiceNumber AS invoice_id, src_file, src_line, 5 AS field_no, 'PreviousBalance' AS field, PreviousBalance AS value FROM invoice_stats
UNION ALL
SELECT InvoiceNumber AS invoice_id, src_file, src_line, 6 AS field_no, 'PaymentsReceived' AS field, PaymentsReceived AS value FROM invoice_stats
UNION ALL
SELECT InvoiceNumber AS invoice_id, src_file, src_line, 7 AS field_no, 'Adjustments' AS field, Adjustments AS value FROM invoice_stats
UNION ALL
SELECT InvoiceNumber AS invoice_id, src_file, src_line, 8 AS field_no, 'TotalBalance' AS field, TotalBalance AS value FROM invoice_stats
)
SELECT invoice_id, field, count(DISTINCT value) AS distinct_values,
  first(value ORDER BY src_file, src_line) AS first_value, last(value ORDER BY src_file, src_line) AS last_value
FROM long WHERE invoice_id IS NOT NULL AND value IS NOT NULL
GROUP BY invoice_id, field HAVING count(DISTINCT value) >= 2
