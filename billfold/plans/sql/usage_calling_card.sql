WITH invoices AS (
  SELECT invoice_no AS invoice_id FROM invoice_register
  UNION
  SELECT invoice_id FROM calling_card_usage WHERE invoice_id IS NOT NULL
),
last_callingcard AS (
  SELECT invoice_id, count(*) AS n, first({'g1_calls': domestic_calls, 'g1_minsec': domestic_minsec, 'g1_charges': domestic_charges, 'g2_calls': intl_calls, 'g2_minsec': intl_minsec, 'g2_charges': intl_charges, 'g3_calls': assist_calls, 'g3_minsec': assist_minsec, 'g3_charges': assist_charges} ORDER BY src_file DESC, src_line DESC) AS r
  FROM calling_card_usage WHERE invoice_id IS NOT NULL GROUP BY invoice_id
)
SELECT i.invoice_id, 5 AS section_no, 0 AS row_no, 'Calling Card' AS Description, CAST(NULL AS INTEGER) AS Calls, CAST(NULL AS VARCHAR) AS MinSec, CAST(NULL AS DOUBLE) AS Charges FROM invoices i
UNION ALL
SELECT i.invoice_id, 5, 1, 'Domestic', l.r.g1_calls, l.r.g1_minsec, l.r.g1_charges FROM invoices i JOIN last_callingcard l ON l.invoice_id = i.invoice_id
UNION ALL
SELECT i.invoice_id, 5, 2, 'International(including Canada & Mexico)', l.r.g2_calls, l.r.g2_minsec, l.r.g2_charges FROM invoices i JOIN last_callingcard l ON l.invoice_id = i.invoice_id
UNION ALL
SELECT i.invoice_id, 5, 3, 'Directory Assistance', l.r.g3_calls, l.r.g3_minsec, l.r.g3_charges FROM invoices i JOIN last_callingcard l ON l.invoice_id = i.invoice_id
UNION ALL
SELECT i.invoice_id, 5, 1, '', 0, '', 0.0 FROM invoices i WHERE i.invoice_id NOT IN (SELECT invoice_id FROM last_callingcard)
