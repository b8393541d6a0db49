WITH invoices AS (
  SELECT invoice_no AS invoice_id FROM invoice_register
  UNION
  SELECT invoice_id FROM directory_usage WHERE invoice_id IS NOT NULL
),
last_directoryassistance AS (
  SELECT invoice_id, count(*) AS n, first({'g1_calls': assist_calls, 'g1_minsec': assist_minsec, 'g1_charges': assist_charges} ORDER BY src_file DESC, src_line DESC) AS r
  FROM directory_usage WHERE invoice_id IS NOT NULL GROUP BY invoice_id
)
SELECT i.invoice_id, 4 AS section_no, 0 AS row_no, 'Directory Assistance' AS Description, CAST(NULL AS INTEGER) AS Calls, CAST(NULL AS VARCHAR) AS MinSec, CAST(NULL AS DOUBLE) AS Charges FROM invoices i
UNION ALL
SELECT i.invoice_id, 4, 1, 'Directory Assistance', l.r.g1_calls, l.r.g1_minsec, l.r.g1_charges FROM invoices i JOIN last_directoryassistance l ON l.invoice_id = i.invoice_id
UNION ALL
SELECT i.invoice_id, 4, 1, '', 0, '', 0.0 FROM invoices i WHERE i.invoice_id NOT IN (SELECT invoice_id FROM last_directoryassistance)
