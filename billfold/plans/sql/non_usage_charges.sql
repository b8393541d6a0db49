WITH invoices AS (
  SELECT invoice_no AS invoice_id FROM invoice_register
  UNION
  SELECT invoice_id FROM nonusage_charges WHERE invoice_id IS NOT NULL
),
last_nonusage AS (
  SELECT invoice_id, count(*) AS n, first({'g1_nonrecurring': dedicated_nonrecurring, 'g1_monthly': dedicated_monthly, 'g2_nonrecurring': equipment_nonrecurring, 'g2_monthly': equipment_monthly, 'g3_nonrecurring': dial_nonrecurring, 'g3_monthly': dial_monthly, 'g4_nonrecurring': vpn_nonrecurring, 'g4_monthly': vpn_monthly} ORDER BY src_file DESC, src_line DESC) AS r
  FROM nonusage_charges WHERE invoice_id IS NOT NULL GROUP BY invoice_id
)
SELECT i.invoice_id, 7 AS section_no, 0 AS row_no, 'Non-Usages' AS Description, CAST(NULL AS DOUBLE) AS NonrecurringCharges, CAST(NULL AS DOUBLE) AS MonthlyCharges FROM invoices i
UNION ALL
SELECT i.invoice_id, 7, 1, 'Dedicated Services', l.r.g1_nonrecurring, l.r.g1_monthly FROM invoices i JOIN last_nonusage l ON l.invoice_id = i.invoice_id
UNION ALL
SELECT i.invoice_id, 7, 2, 'Equipment/Other Charges', l.r.g2_nonrecurring, l.r.g2_monthly FROM invoices i JOIN last_nonusage l ON l.invoice_id = i.invoice_id
UNION ALL
SELECT i.invoice_id, 7, 3, 'Dial Services', l.r.g3_nonrecurring, l.r.g3_monthly FROM invoices i JOIN last_nonusage l ON l.invoice_id = i.invoice_id
UNION ALL
SELECT i.invoice_id, 7, 4, 'VPN Services', l.r.g4_nonrecurring, l.r.g4_monthly FROM invoices i JOIN last_nonusage l ON l.invoice_id = i.invoice_id
UNION ALL
SELECT i.invoice_id, 7, 1, '', 0.0, 0.0 FROM invoices i WHERE i.invoice_id NOT IN (SELECT invoice_id FROM last_nonusage)
