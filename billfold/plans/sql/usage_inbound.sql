WITH invoices AS (
  SELECT invoice_no AS invoice_id FROM invoice_register
  UNION
  SELECT invoice_id FROM inbound_usage WHERE invoice_id IS NOT NULL
),
last_inbound AS (
  SELECT invoice_id, count(*) AS n, first({'g1_calls': switched_calls, 'g1_minsec': switched_minsec, 'g1_charges': switched_charges, 'g2_calls': dedicated_calls, 'g2_minsec': dedicated_minsec, 'g2_charges': dedicated_charges, 'g3_calls': intl_calls, 'g3_minsec': intl_minsec, 'g3_charges': intl_charges} ORDER BY src_file DESC, src_line DESC) AS r
  FROM inbound_usage WHERE invoice_id IS NOT NULL GROUP BY invoice_id
)
SELECT i.invoice_id, 3 AS section_no, 0 AS row_no, 'Inbound' AS Description, CAST(NULL AS INTEGER) AS Calls, CAST(NULL AS VARCHAR) AS MinSec, CAST(NULL AS DOUBLE) AS Charges FROM invoices i
UNION ALL
SELECT i.invoice_id, 3, 1, 'Domestic Switched', l.r.g1_calls, l.r.g1_minsec, l.r.g1_charges FROM invoices i JOIN last_inbound l ON l.invoice_id = i.invoice_id
UNION ALL
SELECT i.invoice_id, 3, 2, 'Domestic Dedicated', l.r.g2_calls, l.r.g2_minsec, l.r.g2_charges FROM invoices i JOIN last_inbound l ON l.invoice_id = i.invoice_id
UNION ALL
SELECT i.invoice_id, 3, 3, 'International(including Canada & Mexico', l.r.g3_calls, l.r.g3_minsec, l.r.g3_charges FROM invoices i JOIN last_inbound l ON l.invoice_id = i.invoice_id
UNION ALL
SELECT i.invoice_id, 3, 1, '', 0, '', 0.0 FROM invoices i WHERE i.invoice_id NOT IN (SELECT invoice_id FROM last_inbound)
